"""Tests for joins and row replication on skewed data, where one key holds at least a third of the rows."""

import pytest
from pyspark.sql import functions as F

from hearthlift.operators.skew import repeat_rows, spread_join
from tests.support import make_df, get_physical_plan, tuples

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def left(spark):
    """Return a skewed DataFrame in which a third of the rows are identical and another third have a null join key."""
    return spark.range(90_000, numPartitions=32).selectExpr(
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id % 700 END AS key",
        "IF(id % 3 = 0, 0, id) AS payload",
    )


@pytest.fixture
def right(spark):
    return spark.range(1_000).selectExpr("id % 500 AS key", "id AS partner")


def get_max_partition_fraction(df):
    partition_sizes = [
        size for _, size in tuples(df.groupBy(F.spark_partition_id()).count())
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join_and_reduces_skew(left, right, how):
    salted_df = spread_join(left, right, "key", how)
    plain_df = left.join(right, "key", how)
    assert salted_df.columns == plain_df.columns
    assert (
        salted_df.exceptAll(plain_df).isEmpty()
        and plain_df.exceptAll(salted_df).isEmpty()
    )
    assert (
        get_max_partition_fraction(salted_df)
        < 0.25
        < 0.4
        < get_max_partition_fraction(plain_df)
    )


def test_skips_salting_without_hot_keys(right):
    assert "_salt" not in get_physical_plan(
        spread_join(right, right.toDF("key", "other"), "key")
    )


def test_salted_join_supports_struct_key(left, right):
    left, right = (
        df.withColumn("key", F.expr("struct(coalesce(key, 1) AS n, '' AS t)"))
        for df in (left, right)
    )
    salted_df = spread_join(left, right, "key")
    assert "_salt" in get_physical_plan(salted_df)
    assert salted_df.count() == left.join(right, "key").count()


def test_salted_join_rejects_full_outer_join(left, right):
    with pytest.raises(ValueError, match="full"):
        spread_join(left, right, "key", "full")


def test_repeated_rows_are_numbered_and_distributed_across_partitions(spark, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "true")
    repeat_counts = {"none": 0, "one": 1, "whole chunk": 10, "many": 2_005}
    repeated_df = repeat_rows(
        make_df(spark, repeat_counts.items(), "name string, times bigint"),
        "times",
        copies_per_task=160,
    )
    assert sorted(tuples(repeated_df)) == sorted(
        (name, n, copy_index)
        for name, n in repeat_counts.items()
        for copy_index in range(n)
    )
    assert get_max_partition_fraction(repeated_df) < 0.25


def test_small_repeat_counts_avoid_shuffle(spark):
    repeated_df = repeat_rows(spark.range(4), "id")
    assert tuples(repeated_df) == [(1, 0), (2, 0), (2, 1), (3, 0), (3, 1), (3, 2)]
    assert "Exchange" not in get_physical_plan(repeated_df)
