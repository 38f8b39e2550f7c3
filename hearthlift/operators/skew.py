"""Joins and row replication that stay parallel under key skew."""

import math

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key outside the 1,000 most frequent holds at most 0.1% of the rows and needs no skew handling.
MAX_HOT_KEYS = 1_000
SKEW_SAMPLE_FRACTION = 0.01
HOT_KEY_ROWS = 20_000
SALTS_PER_PARTITION = 4

# Salting a group replicates no rows, so it pays off at a much lower threshold than salting a join.
HOT_GROUP_ROWS = 1_000

MAX_UNCHUNKED_COPIES = 16
COPIES_PER_TASK = 250_000
CHUNKS_PER_TASK = 16


def spread_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    how: str = "inner",
    busy_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Perform an inner or left equi-join, salting hot keys to distribute their left rows across tasks.

    The result matches a plain join. Adaptive query execution cannot split a skewed partition when the other
    side is an aggregate on the same key, which is the usual case here. Instead, the left side is sampled to
    find keys with more than about ``busy_rows`` rows; their left rows are salted, and only their right
    rows are replicated, once per salt. The left side is read twice and should be cheap to read.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"Only inner and left joins can be spread, not {how}")
    hot_keys = find_hot_keys(left, key, busy_rows)
    if not hot_keys.num_rows:
        return left.join(right, key, how)

    salt_counts = F.broadcast(left.sparkSession.createDataFrame(hot_keys))

    def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        joined = df.join(salt_counts, F.expr(f"{key} <=> _busy_key"), "left")
        return joined.selectExpr("*", f"{salt_expr} AS _salt").drop(
            "_busy_key", "_salts", "_origin"
        )

    # Hashing the partition id spreads out exact duplicates and, unlike a random number, is stable across task retries.
    hash_expr = f"xxhash64({', '.join(left.columns)}, _origin)"
    salted_left = add_salt(
        left.withColumn("_origin", F.spark_partition_id()),
        f"coalesce(pmod({hash_expr}, _salts), 0)",
    )
    replicated_right = add_salt(right, "explode(sequence(0L, coalesce(_salts, 1) - 1))")
    return salted_left.join(replicated_right, [key, "_salt"], how).drop("_salt")


def repeat_rows(
    df: DataFrame, count_col: str, copies_per_task: int = COPIES_PER_TASK
) -> DataFrame:
    """Repeat each row the number of times given in ``count_col``, numbering the copies from 0 in ``copy_no``.

    Unless all counts are small, the copies are split into chunks and repartitioned according to the output
    size, because Spark would otherwise size the tasks by the input. The input is read twice.
    """
    df = df.filter(f"{count_col} > 0")
    max_copies, total_copies = df.selectExpr(
        f"max({count_col})", f"sum({count_col})"
    ).first()
    if (max_copies or 0) <= MAX_UNCHUNKED_COPIES:
        return df.selectExpr("*", f"explode(sequence(0L, {count_col} - 1)) AS copy_no")

    chunk_size = math.ceil(copies_per_task / CHUNKS_PER_TASK)
    chunks = df.selectExpr(
        "*", f"explode(sequence(0L, {count_col} - 1, {chunk_size}L)) AS _start"
    )
    copy_no_expr = f"explode(sequence(_start, least(_start + {chunk_size}, {count_col}) - 1)) AS copy_no"
    repartitioned = chunks.repartition(
        math.ceil(total_copies / copies_per_task), *chunks.columns
    )
    return repartitioned.selectExpr("* EXCEPT (_start)", copy_no_expr)


def find_hot_keys(df: DataFrame, key: str, busy_rows: int = HOT_KEY_ROWS) -> pa.Table:
    """Return sampled hot keys (``_busy_key``) and their salt counts (``_salts``). These affect only partitioning."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        df.select(key)
        .sample(SKEW_SAMPLE_FRACTION, seed=0)
        .groupBy(key)
        .count()
        .filter(F.col("count") >= busy_rows * SKEW_SAMPLE_FRACTION)
        .orderBy(F.desc("count"))
        .limit(MAX_HOT_KEYS)
        .selectExpr(
            f"{key} AS _busy_key",
            f"least(count, {SALTS_PER_PARTITION * num_partitions}) AS _salts",
        )
        .toArrow()
    )


def find_hot_values(sample_df: DataFrame) -> list[list]:
    """Return each column's non-null hot values, in one pass over a sample taken at ``SKEW_SAMPLE_FRACTION``."""
    hot_groups = (
        sample_df.groupingSets(
            [[name] for name in sample_df.columns], *sample_df.columns
        )
        .count()
        .filter(F.col("count") >= HOT_GROUP_ROWS * SKEW_SAMPLE_FRACTION)
        .orderBy(F.desc("count"))
        .take(MAX_HOT_KEYS)
    )
    return [
        [row[name] for row in hot_groups if row[name] is not None]
        for name in sample_df.columns
    ]
