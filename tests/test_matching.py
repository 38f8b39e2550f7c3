"""Tests for nearest-neighbor and one-to-one matching against brute-force reference implementations."""

import math
import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hearthlift.operators.level_matching import (
    FLOW_COLUMNS,
    SIDES,
    match_in_passes,
    match_levels,
)
from hearthlift.operators.matching import matched_lift, find_nearest_controls
from hearthlift.operators.pairing import CALIPER, pair_households
from hearthlift.queries import adjustment, adjustment_sql
from tests.support import make_df, sql_rows, tuples

SCHEMA = "household_id string, ps double, exposed int"

# These scores are small enough, or close enough together, that floating-point rounding produces tied distances.
NEAR_TIE_SCORES = [
    0.0,
    1e-300,
    1e-20,
    2e-20,
    1e-19,
    0.001,
    math.nextafter(0.001, 1),
    0.009,
    math.nextafter(0.009, 1),
]


def make_households(exposed_scores, control_scores):
    scores = [(ps, 1) for ps in exposed_scores] + [(ps, 0) for ps in control_scores]
    random.Random(0).shuffle(scores)
    return [(f"H{index}", ps, exposed) for index, (ps, exposed) in enumerate(scores)]


def load_dataset_households(data_dir):
    return [
        (row[0], row[7], row[8])
        for row in sql_rows(data_dir, adjustment_sql.MATCHING_INPUT)
    ]


def compute_greedy_pairs(households, caliper=CALIPER):
    controls, exposed = (
        [row for row in households if row[2] == group] for group in (0, 1)
    )
    candidates = sorted(
        (abs(ps - control_ps), ps, control_ps, exposed_id, control_id)
        for exposed_id, ps, _ in exposed
        for control_id, control_ps, _ in controls
        if abs(ps - control_ps) <= caliper
    )
    matched_ids, pairs = set(), []
    for distance, ps, control_ps, exposed_id, control_id in candidates:
        if matched_ids.isdisjoint((exposed_id, control_id)):
            matched_ids.update((exposed_id, control_id))
            pairs.append((exposed_id, control_id, ps, control_ps, distance))
    return sorted(pairs)


def assert_nearest_neighbor_matches(result_df, households):
    controls = {
        household_id: ps for household_id, ps, exposed in households if not exposed
    }
    control_scores = np.array(list(controls.values()))
    rows = tuples(result_df)
    assert sorted(row[:2] for row in rows) == sorted(
        (household_id, ps) for household_id, ps, exposed in households if exposed
    )
    for _, ps, control_id, distance, tie_count in rows:
        distances = np.abs(ps - control_scores)
        assert distance == distances.min() == abs(ps - controls[control_id])
        assert tie_count == (distances == distance).sum()


@pytest.mark.parametrize("dataset", ["sample", "awkward"])
def test_nearest_control_match(spark, request, as_if_large, dataset):
    data_dir = request.getfixturevalue(dataset)
    assert_nearest_neighbor_matches(
        adjustment.nearest_control_match(spark, data_dir),
        load_dataset_households(data_dir),
    )


@pytest.mark.parametrize(
    "households",
    [
        make_households([0.25, 0.5, 0.5, 0.0, 1.0], [0.125, 0.125, 0.375, 0.5]),
        make_households([0.0004, 0.004, 0.3, 0.9, 1.5e-20], NEAR_TIE_SCORES),
        make_households(
            [2.0**-54, 3 * 2.0**-54], [0.75 + step * 2.0**-53 for step in range(4)]
        ),
    ],
    ids=["on both sides", "blurred below", "blurred above"],
)
def test_tie_count_includes_all_controls_at_minimum_distance(spark, households):
    assert_nearest_neighbor_matches(
        find_nearest_controls(make_df(spark, households, SCHEMA)), households
    )


def test_no_matches_without_controls(spark):
    households_df = make_df(spark, [("A", 0.5, 1)], SCHEMA)
    assert tuples(find_nearest_controls(households_df)) == [("A", 0.5, None, None, 0)]
    assert tuples(pair_households(households_df)) == []
    lift_df = matched_lift(
        households_df.selectExpr(
            "*", "1 AS tvonly", "0 AS webonly", "0 AS tvandweb", "1 AS response"
        )
    )
    assert tuples(lift_df)[:2] == [
        ("tvonly", 1, 1.0, None, None),
        ("webonly", 0, None, None, None),
    ]


@pytest.mark.parametrize("dataset", ["sample", "awkward"])
def test_one_to_one_match(spark, request, as_if_large, dataset):
    data_dir = request.getfixturevalue(dataset)
    assert sorted(
        tuples(adjustment.one_to_one_match(spark, data_dir))
    ) == compute_greedy_pairs(load_dataset_households(data_dir))


@pytest.mark.parametrize(
    ("households", "levels_per_task"),
    [
        (
            make_households(
                *np.random.default_rng(0).integers(0, 300, (2, 150)) / 2048
            ),
            40,
        ),
        (
            make_households(
                [0.5 + n / 4096 for n in range(1, 13)],
                [0.5 - n / 4096 for n in range(12)],
            ),
            12,
        ),
        (make_households([0.005, 0.005, 0.006], [n * 1e-25 for n in range(15)]), 8),
        (make_households([0.5] * 30, [0.5 - n / 8192 for n in range(-9, 40)]), 10),
        (
            make_households(
                [0.004 + n / 8192 for n in range(14)],
                NEAR_TIE_SCORES + [0.003 - n / 8192 for n in range(9)],
            ),
            8,
        ),
    ],
    ids=[
        "mixed",
        "nested across blocks",
        "a tie longer than a block",
        "a level across bands",
        "nested ties",
    ],
)
def test_small_blocks_match_greedy_reference(spark, households, levels_per_task):
    pairs_df = pair_households(
        make_df(spark, households, SCHEMA), levels_per_task=levels_per_task
    )
    assert sorted(tuples(pairs_df)) == compute_greedy_pairs(households)


def test_pass_count_is_bounded_when_groups_are_separated_by_threshold(spark):
    levels_df = spark.range(40_000).selectExpr(
        "0.496 + id / 5e6 AS ps", "int(id >= 20000) AS exposed", "1L AS free"
    )
    passes = match_in_passes(levels_df, CALIPER, 500)
    flows = sorted(flow for pass_df in passes for flow in tuples(pass_df))
    sorted_scores = sorted(ps for (ps,) in tuples(levels_df.select("ps")))
    assert len(passes) <= 3
    assert flows == [
        (high, low, 1)
        for high, low in zip(sorted_scores[20_000:], reversed(sorted_scores[:20_000]))
    ]


scores = (
    st.sampled_from(NEAR_TIE_SCORES)
    | st.integers(0, 40).map(lambda step: step / 1024)
    | st.floats(0, 0.03)
)
level_sets = st.dictionaries(
    scores, st.tuples(st.integers(0, 1), st.integers(1, 4)), min_size=1, max_size=16
)


@settings(max_examples=400, deadline=None, derandomize=True, database=None)
@given(level_sets, st.lists(st.sets(st.integers(1, 15)), max_size=3))
def test_any_block_partitioning_matches_greedy_reference(levels, boundaries_per_pass):
    def make_household_id(ps, index):
        return f"{ps}#{index}"

    matched_counts, pairs = Counter(), []
    levels_pdf = pd.DataFrame(
        sorted((ps, *level) for ps, level in levels.items()),
        columns=["ps", "exposed", "free"],
    )
    for boundaries in [*boundaries_per_pass, set()]:
        for exposed, side in enumerate(SIDES):
            side_scores = (
                levels_pdf["ps"].where(levels_pdf["exposed"] == exposed).astype(float)
            )
            levels_pdf[f"{side}_below"], levels_pdf[f"{side}_above"] = (
                side_scores.shift(1).ffill(),
                side_scores.shift(-1).bfill(),
            )
        blocks = pairwise(
            sorted(
                {
                    0,
                    len(levels_pdf),
                    *(
                        boundary
                        for boundary in boundaries
                        if boundary < len(levels_pdf)
                    ),
                }
            )
        )
        result_pdf = pd.concat(
            [
                match_levels(levels_pdf[start:end].assign(unsure=False), CALIPER)
                for start, end in blocks
            ]
        )
        for ps, control_ps, count in (
            result_pdf[list(FLOW_COLUMNS)].dropna().itertuples(index=False)
        ):
            pairs += [
                (
                    make_household_id(ps, matched_counts[ps] + n),
                    make_household_id(control_ps, matched_counts[control_ps] + n),
                )
                for n in range(int(count))
            ]
            matched_counts.update({ps: int(count), control_ps: int(count)})
        levels_pdf = (
            result_pdf.drop(columns=list(FLOW_COLUMNS))
            .dropna(ignore_index=True)
            .astype({"exposed": int})
        )
        if levels_pdf.empty:
            break

    households = [
        (make_household_id(ps, index), ps, group)
        for ps, (group, size) in levels.items()
        for index in range(size)
    ]
    assert sorted(pairs) == [pair[:2] for pair in compute_greedy_pairs(households)]
