"""Tests for incremental batch merges: idempotent replays, failure recovery and compaction."""

from dataclasses import replace
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from hearthlift.columns import COVARIATES, ID_COLUMN
from hearthlift.plans.incremental import (
    CurrentExposure,
    CurrentUniverse,
    split_by_delivery_time,
)
from hearthlift.queries import audiences_sql, households_sql
from hearthlift.queries.inputs import Inputs
from hearthlift.sources.merge_table import MergeTable
from tests.support import assert_same_rows, make_df, sql_rows, tuples

SCHEMA = "key string, amount bigint"


@pytest.fixture
def totals(spark, tmp_path):
    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("amount").alias("amount"))

    return MergeTable(spark, str(tmp_path), SCHEMA, sum_by_key, max_changes=2)


def with_evaluation_error(df):
    """Return ``df`` with a filter that raises an error when evaluated."""
    return df.filter("IF(spark_partition_id() >= 0, raise_error('stopped'), true)")


def test_new_table_is_empty_with_declared_schema(totals):
    assert totals.read().dtypes == [("key", "string"), ("amount", "bigint")]
    assert totals.read().isEmpty()


def test_merge_is_idempotent_after_compaction(spark, totals):
    for batch_id in ["a/1", "b_2", "c 3", "d:4", "a/1", "d:4", "e"]:
        totals.merge(
            batch_id, make_df(spark, [("all", 1), ("all", 1), (batch_id, 1)], SCHEMA)
        )
    assert dict(tuples(totals.read())) == {
        "all": 10,
        "a/1": 1,
        "b_2": 1,
        "c 3": 1,
        "d:4": 1,
        "e": 1,
    }
    assert (
        len({file.rsplit("/", 1)[0] for file in totals.read().inputFiles()})
        <= 1 + totals.max_changes
    )


def test_replay_returns_originally_stored_batch(spark, totals):
    totals.merge("a", make_df(spark, [("x", 1), ("x", 2)], SCHEMA))
    assert tuples(totals.merge("a", make_df(spark, [("y", 9)], SCHEMA))) == [("x", 3)]


def test_failed_or_uncommitted_merge_preserves_previous_version(
    spark, totals, tmp_path
):
    batch_df = make_df(spark, [("x", 1)], SCHEMA)
    totals.merge("a", batch_df)
    with pytest.raises(Exception, match="stopped"):
        totals.merge("b", with_evaluation_error(batch_df))
    totals.merge("c", batch_df)
    [success_marker] = tmp_path.glob("*_c/_SUCCESS")
    success_marker.unlink()
    assert tuples(totals.read()) == [("x", 1)]
    for batch_id in "bc":
        totals.merge(batch_id, batch_df)
    assert tuples(totals.read()) == [("x", 3)]


def test_writer_cleans_up_only_its_own_superseded_directories(spark, totals, tmp_path):
    def list_dirs_with_data():
        return sorted(
            directory.name.partition("_")[2]
            for directory in tmp_path.iterdir()
            if any(directory.glob("part*"))
        )

    batch_df = make_df(spark, [("x", 1)], SCHEMA)
    new_writer = replace(totals)
    totals.merge("old", batch_df)
    for batch_id in "abcdef":
        previous_df = new_writer.read()
        new_writer.merge(batch_id, batch_df)
    assert list_dirs_with_data() == [
        "change_e",
        "change_f",
        "change_old",
        "snapshot",
        "snapshot",
    ]
    assert new_writer.superseded()[-1].endswith("change_old")
    new_writer.merge("a", batch_df)
    assert (tuples(previous_df), tuples(new_writer.read())) == ([("x", 6)], [("x", 7)])


def test_compaction_preserves_partitioning(spark, totals):
    table = replace(totals, part="length(key)")
    for batch_id in "abcd":
        table.merge(batch_id, make_df(spark, [("x", 1), ("yy", 1)], SCHEMA))
    assert sorted(tuples(table.scan(lambda partition: partition == 2))) == [
        ("yy", 1),
        ("yy", 3),
    ]


def test_compacted_table_is_readable_as_plain_parquet(spark, totals):
    for batch_id in "ab":
        totals.merge(batch_id, make_df(spark, [("x", 1)], SCHEMA))
    assert tuples(spark.read.parquet(totals.compact())) == [("x", 2)]


def test_universe_upsert_is_order_independent_and_idempotent(spark, awkward, tmp_path):
    sources = Inputs(spark, awkward).sources()
    for source_name in ("universe_b", "universe_a", "universe_a"):
        CurrentUniverse(spark, str(tmp_path)).merge(source_name, sources[source_name])
    current_universe = CurrentUniverse(spark, str(tmp_path))
    assert_same_rows(
        tuples(current_universe.read()),
        sql_rows(awkward, households_sql.UPSERT_UNIVERSE),
    )
    with pytest.raises(ValueError, match="universe_c"):
        current_universe.merge("universe_c", sources["universe_a"])


def test_merge_resumes_without_rereading_committed_deliveries(spark, awkward, tmp_path):
    inputs = Inputs(spark, awkward)
    deliveries = dict(
        reversed(split_by_delivery_time(inputs.table("exposure_lines"), 4).items())
    )
    first_id, second_id = list(deliveries)[:2]
    with pytest.raises(Exception, match="stopped"):
        CurrentExposure(str(tmp_path), inputs.universe()).merge(
            deliveries | {second_id: with_evaluation_error(deliveries[second_id])}
        )

    resumed = CurrentExposure(str(tmp_path), with_evaluation_error(inputs.universe()))
    resumed.merge(
        deliveries
        | {
            first_id: with_evaluation_error(deliveries[first_id]),
            "sent again": deliveries[first_id],
        }
    )
    assert_same_rows(
        tuples(resumed.read()),
        sql_rows(awkward, audiences_sql.MERGE_EXPOSURE_DELIVERIES),
    )


def test_delivery_updates_all_rows_for_hot_key(spark, tmp_path):
    covariate_exprs = (f"string(id) AS {name}" for name in COVARIATES)
    universe_df = spark.range(90_000).selectExpr(
        f"IF(id % 3 = 0, 'busy', string(id)) AS {ID_COLUMN}", *covariate_exprs
    )
    lines = [
        ("tvonly", f"{household_id}|a|b|c", datetime(2024, 3, 5))
        for household_id in ("busy", "1")
    ]
    current_exposure = CurrentExposure(str(tmp_path), universe_df)
    current_exposure.merge(
        {
            "first": make_df(
                spark,
                lines,
                "channel string, raw_line string, delivered_ts timestamp_ntz",
            )
        }
    )
    assert dict(tuples(current_exposure.read().groupBy("exposurestatus").count())) == {
        0: 59_999,
        1: 30_001,
    }


@pytest.mark.parametrize(
    ("times", "sizes"),
    [
        ([datetime(2024, 3, 10, 2, 30, 0, 5)] * 2, [0, 0, 2]),
        ([datetime(2024, 3, day) for day in (1, 2, 3, 4)], [1, 1, 2]),
        ([datetime(2024, 3, 1), datetime.max], [1, 0, 1]),
    ],
    ids=["all at once", "on the bounds", "at the end of time"],
)
def test_each_line_is_assigned_to_one_time_window(spark, times, sizes):
    lines_df = make_df(spark, zip(times), "delivered_ts timestamp_ntz")
    assert [
        batch_df.count() for batch_df in split_by_delivery_time(lines_df).values()
    ] == sizes
