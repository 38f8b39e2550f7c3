"""Tests for curriculum mixing, checked against iterative redistribution and closed-form positions."""

import numpy as np
import pytest

from hearthlift.llm import queries, queries_sql
from hearthlift.llm.curriculum import (
    TokenBudget,
    apply_training_order,
    assign_schedules_round_robin,
    compute_source_targets,
    build_training_order,
    with_shard_position,
)
from hearthlift.sources.storage import materialize
from tests.llm import corpora
from tests.support import (
    assert_same_rows,
    make_df,
    to_pandas,
    get_physical_plan,
    tuples,
)


def expected_redistributed_targets(sizes):
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[rank % 3] for rank, source in enumerate(sources)}
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        remaining_budget = 1.5 * sum(sizes.values()) - sum(capped.values())
        shares = {
            source: remaining_budget * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        newly_capped = {
            source: 2 * sizes[source]
            for source, share in shares.items()
            if share > 2 * sizes[source]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped


def test_mix_meets_source_targets(spark, corpus):
    result = queries.curriculum_mix(spark, corpus)
    rows = tuples(result)
    assert "Python" not in get_physical_plan(
        result
    ) and "ExistingRDD" not in get_physical_plan(result)
    assert_same_rows(
        [row[:3] for row in rows],
        corpora.sql_rows(corpus, queries_sql.DOCUMENT_AND_SOURCE_SIZES),
    )
    source_by_id = {row["doc_id"]: row["source"] for row in corpora.read(corpus)}
    for source, expected in expected_redistributed_targets(
        {source_by_id[row[0]]: row[2] for row in rows}
    ).items():
        _, size, _, target, sampled = np.array(
            [row[:5] for row in rows if source_by_id[row[0]] == source]
        ).T
        assert target == pytest.approx(expected)
        assert abs(sampled.sum() - expected) <= size.max() / 2
        assert np.all((sampled == 0) | (sampled == size) | (sampled == 2 * size))
    step_positions = sorted(
        pair for *_, positions, steps in rows for pair in zip(steps, positions)
    )
    assert [step for step, _ in step_positions] == list(range(len(step_positions)))
    assert step_positions == sorted(step_positions, key=lambda pair: pair[1])


def test_positions_match_inverse_schedule_cdf_regardless_of_partitioning(
    spark, as_if_large
):
    sizes = spark.range(600).selectExpr(
        "id AS doc_id", "string(id % 3) AS source", "10L AS size"
    )
    rising = [(0, 0), (1, 2)]
    late = [(0, 0), (0.5, 0), (0.5, 2), (1, 2)]
    falling = [(0, 2), (0.25, 1.5), (1, 0)]
    targets = compute_source_targets(
        sizes,
        assign_schedules_round_robin(sizes, [rising, late, falling]),
        TokenBudget(),
    )
    order = to_pandas(build_training_order(sizes, targets)).sort_values(
        "step", ignore_index=True
    )
    quantiles = (np.arange(200) + 0.5) / 200
    for source, expected in {
        "0": np.sqrt(quantiles),
        "1": 0.5 + quantiles / 2,
        "2": 1 - np.sqrt(1 - quantiles),
    }.items():
        assert order.loc[
            order["source"] == source, "position"
        ].to_numpy() == pytest.approx(expected)
    assert order["token_offset"].tolist() == list(range(0, 6000, 10))
    assert order.equals(
        to_pandas(build_training_order(sizes.repartition(3), targets)).sort_values(
            "step", ignore_index=True
        )
    )


def build_constant_schedule_order(sizes, budget):
    return to_pandas(
        build_training_order(
            sizes,
            compute_source_targets(
                sizes, assign_schedules_round_robin(sizes, [[(0, 1), (1, 1)]]), budget
            ),
        )
    )


@pytest.mark.parametrize("scale", [0.2, 0.5, 1.8])
def test_source_with_long_document_meets_target(spark, scale):
    sizes = spark.range(3_000).selectExpr(
        "id AS doc_id", "string(id % 30) AS source", "IF(id < 30, 610L, 10L) AS size"
    )
    sampled_tokens = (
        build_constant_schedule_order(sizes, TokenBudget(scale, max_epochs=2))
        .groupby("source")["size"]
        .sum()
    )
    assert sampled_tokens.tolist() == pytest.approx([1_600 * scale] * 30, abs=5)


def test_partial_epoch_has_no_length_bias_and_epoch_orders_are_uncorrelated(spark):
    sizes = spark.range(9_000).selectExpr(
        "id AS doc_id", "'web' AS source", "bigint(pow(20, id % 3)) AS size"
    )
    order = build_constant_schedule_order(sizes, TokenBudget(scale=1.3, max_epochs=2))
    assert (order.groupby("size").size() / 3_000).tolist() == pytest.approx(
        [1.3] * 3, abs=0.04
    )
    assert (
        abs(
            order.pivot(index="doc_id", columns="epoch", values="step").corr().loc[0, 1]
        )
        < 0.1
    )


def test_oversized_budget_and_missing_or_unordered_schedules(spark):
    sizes = make_df(
        spark,
        [(1, "a", 10), (2, "b", 30), (3, "c", 5)],
        "doc_id bigint, source string, size bigint",
    )
    schedules = assign_schedules_round_robin(
        sizes.where("source != 'c'"), [[(0, 1), (1, 1)]]
    )
    targets = compute_source_targets(
        sizes, schedules, TokenBudget(scale=9, max_epochs=2.5)
    )
    assert dict(tuples(targets.select("source", "target"))) == {
        "a": 25,
        "b": 75,
        "c": 0,
    }
    with pytest.raises(ValueError, match="in order"):
        assign_schedules_round_robin(sizes, [[(1, 1), (0, 1)]])


def test_dirty_rows_are_returned_in_training_order(unruly):
    *_, order = queries.build_default_mix(unruly)
    mixed_df = apply_training_order(unruly, order, shard_tokens=5_000)
    rows = tuples(unruly)
    sampled_keys = tuples(order.orderBy("step").select("doc_id", "source"))
    expected = [row for key in sampled_keys for row in rows if (row[0], row[3]) == key]
    actual = tuples(mixed_df)
    assert mixed_df.columns == unruly.columns
    assert [row[0] for row in actual] == [row[0] for row in expected] and (
        None,
        "web",
    ) in sampled_keys
    assert_same_rows(actual, expected)

    stored = tuples(
        with_shard_position(materialize(mixed_df)).orderBy("shard", "shard_row")
    )
    assert [row[0] for row in stored] == [row[0] for row in expected] and stored[-1][
        -2
    ] > 2
    assert set(tuples(with_shard_position(unruly).select("shard", "shard_row"))) == {
        (None, None)
    }
