"""Tests for ranks, running totals, neighbours and percentiles on groups that span multiple partitions."""

import random
from collections import Counter

import numpy as np
import pytest

from hearthlift.operators.ordering import running_totals, with_neighbours, with_position
from hearthlift.operators.quantiles import exact_percentiles, with_quantile_band
from tests.support import assert_same_rows, make_df, tuples

pytestmark = pytest.mark.usefixtures("as_if_large")

SCHEMA = "team string, value double, weight bigint"


@pytest.fixture(scope="module")
def records():
    rng = random.Random(1)
    teams = ["large"] * 400 + [f"small{n % 30}" for n in range(199)] + ["single"]
    return [(team, rng.gauss(0, 1), rng.randint(1, 9)) for team in teams]


def test_running_totals(spark, records):
    def sum_weights_below(team, upper_bound):
        return sum(
            weight
            for row_team, value, weight in records
            if row_team == team and value < upper_bound
        )

    totals_df = running_totals(
        make_df(spark, records, SCHEMA), ["team"], ["value"], weight="weight"
    )
    expected = [
        (*row, sum_weights_below(row[0], row[1]), sum_weights_below(row[0], np.inf))
        for row in records
    ]
    assert_same_rows(tuples(totals_df), expected)


def test_large_group_is_distributed_across_partitions(spark, records):
    ranked_df = with_position(make_df(spark, records, SCHEMA), ["team"], ["value"])
    partition_sizes = Counter(
        row[-1]
        for row in tuples(ranked_df.selectExpr("*", "spark_partition_id()"))
        if row[0] == "large"
    )
    assert max(partition_sizes.values()) < 120


def test_global_positions_are_contiguous(spark, records):
    ranked_df = with_position(make_df(spark, records, SCHEMA), [], ["team", "value"])
    assert sorted(tuples(ranked_df)) == [
        (*row, position, len(records)) for position, row in enumerate(sorted(records))
    ]


def test_neighbours_are_found_across_all_null_partitions(spark):
    non_null_values = [20, 21, 170]
    df = make_df(spark, zip(range(200)), "n int")
    expected = [
        (
            n,
            max((m for m in non_null_values if m < n), default=None),
            min((m for m in non_null_values if m > n), default=None),
        )
        for n in range(200)
    ]
    assert_same_rows(
        tuples(with_neighbours(df, "n", mark="IF(n IN (20, 21, 170), n, NULL)")),
        expected,
    )


def test_weighted_percentiles_match_numpy_on_repeated_values(spark, records):
    quantiles = {"lowest": 0, "low": 0.025, "third": 1 / 3, "median": 0.5, "highest": 1}
    expected = []
    for team in {team for team, _, _ in records}:
        values = [
            value
            for row_team, value, weight in records
            if row_team == team
            for _ in range(weight)
        ]
        expected.append((team, *np.quantile(values, list(quantiles.values())).tolist()))
    result_df = exact_percentiles(
        make_df(spark, records, SCHEMA), ["team"], "value", "weight", quantiles
    )
    assert_same_rows(tuples(result_df), expected)


def test_rejects_quantile_outside_unit_interval(spark, records):
    with pytest.raises(ValueError, match="from 0 to 1"):
        exact_percentiles(
            make_df(spark, records, SCHEMA), [], "value", "weight", {"median": 50}
        )


def test_large_tie_skips_quantile_bands(spark):
    counts_df = make_df(
        spark, [(0.1, 1), (0.2, 7), (0.3, 1), (0.4, 1)], "value double, weight bigint"
    )
    assert sorted(
        tuples(
            with_quantile_band(counts_df, "value", "weight", 5, "band").drop("weight")
        )
    ) == [
        (0.1, 1),
        (0.2, 1),
        (0.3, 5),
        (0.4, 5),
    ]
