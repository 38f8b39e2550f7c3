"""Ranks, running totals and neighbour lookups that scale to groups of any size.

A standard window sorts each group in a single task. Here the rows are range-partitioned into *slices*, so a large
group is distributed across many tasks. One window runs within each slice, and a second, over a single
summary row per group and slice, adds the contribution of the other slices.

Group columns must not be null. Rows with equal sort keys share a slice, so pre-aggregate heavily tied rows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from hearthlift.functions.expressions import named
from hearthlift.operators.skew import find_hot_keys
from hearthlift.sources.storage import materialize

SLICE_COLUMN = "_slice"
WHOLE = "_whole"


def running_totals(
    rows: DataFrame, group: Sequence[str], order_by: Sequence[str], **measures: str
) -> DataFrame:
    """For each measure, add ``<name>_before`` (its sum over the group's preceding rows) and ``<name>_total``."""
    sliced, group = _slice(rows, group, order_by)
    keys = [*group, SLICE_COLUMN]
    slice_exprs, row_exprs = {}, {}
    for name, expr in measures.items():
        slice_exprs[f"{name}_offset"] = (
            f"coalesce(sum({name}) {_preceding_rows_window(group, [SLICE_COLUMN])}, 0)"
        )
        slice_exprs[f"{name}_total"] = (
            f"sum({name}) OVER (PARTITION BY {', '.join(group)})"
        )
        row_exprs[f"{name}_before"] = (
            f"{name}_offset + coalesce(sum({expr}) {_preceding_rows_window(keys, order_by)}, 0)"
        )
        row_exprs[f"{name}_total"] = f"{name}_total"
    slice_aggs = named(**{name: f"sum({expr})" for name, expr in measures.items()})
    offsets = (
        sliced.groupBy(*keys).agg(*slice_aggs).select(*keys, *named(**slice_exprs))
    )
    return _join_by_slice(sliced, offsets, keys).select(
        *rows.columns, *named(**row_exprs)
    )


def running_totals_per_key(
    rows: DataFrame, key: str, order_by: Sequence[str], **measures: str
) -> DataFrame:
    """Compute ``running_totals`` for a high-cardinality key. Only hot keys are sliced; the rest use a standard window."""
    rows = materialize(rows)
    window_exprs = {}
    for name, expr in measures.items():
        window_exprs[f"{name}_before"] = (
            f"coalesce(sum({expr}) {_preceding_rows_window([key], order_by)}, 0)"
        )
        window_exprs[f"{name}_total"] = f"sum({expr}) OVER (PARTITION BY {key})"
    hot_keys = find_hot_keys(rows, key)["_busy_key"].to_pylist()
    if not hot_keys:
        return rows.select("*", *named(**window_exprs))
    hot_key_totals = running_totals(
        rows.filter(rows[key].isin(hot_keys)), [key], order_by, **measures
    )
    return (
        rows.filter(~rows[key].isin(hot_keys))
        .select("*", *named(**window_exprs))
        .unionByName(hot_key_totals)
    )


def with_position(
    rows: DataFrame, group: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add each row's zero-based ``position`` within its group, and the ``group_size``."""
    ranked = running_totals(rows, group, order_by, _rows="1")
    return ranked.withColumnsRenamed(
        {"_rows_before": "position", "_rows_total": "group_size"}
    )


def with_neighbours(rows: DataFrame, order_by: str, **value_exprs: str) -> DataFrame:
    """For each expression, add ``<name>_below`` and ``<name>_above``: its previous and next non-null values.

    To exclude a row as a neighbour, make the expression evaluate to null for it.
    """
    sliced, group = _slice(rows, [], [order_by])
    keys = [*group, SLICE_COLUMN]
    slice_aggs, slice_exprs, row_exprs = {}, {}, {}
    for name, expr in value_exprs.items():
        for side, agg_fn, direction in (
            ("below", "max_by", "ASC"),
            ("above", "min_by", "DESC"),
        ):
            boundary_col = f"{name}_{side}_slice"
            slice_aggs[boundary_col] = (
                f"{agg_fn}({expr}, IF({expr} IS NULL, NULL, {order_by}))"
            )
            slice_exprs[boundary_col] = (
                f"last({boundary_col}) IGNORE NULLS {_preceding_rows_window(group, [f'{SLICE_COLUMN} {direction}'])}"
            )
            local_expr = f"last({expr}) IGNORE NULLS {_preceding_rows_window(keys, [f'{order_by} {direction}'])}"
            row_exprs[f"{name}_{side}"] = f"coalesce({local_expr}, {boundary_col})"
    boundaries = (
        sliced.groupBy(*keys)
        .agg(*named(**slice_aggs))
        .select(*keys, *named(**slice_exprs))
    )
    return _join_by_slice(sliced, boundaries, keys).select(
        *rows.columns, *named(**row_exprs)
    )


def _slice(
    rows: DataFrame, group: Sequence[str], order_by: Sequence[str]
) -> tuple[DataFrame, list[str]]:
    # Range bounds are sampled and may differ between runs, so materialize the rows to keep slice ids stable.
    partitioned = rows.repartitionByRange(*group, *order_by)
    sliced = partitioned.selectExpr(
        "*", f"spark_partition_id() AS {SLICE_COLUMN}", f"0 AS {WHOLE}"
    )
    return materialize(sliced), list(group) or [WHOLE]


def _join_by_slice(
    sliced: DataFrame, summaries: DataFrame, join_keys: list[str]
) -> DataFrame:
    # Each slice is one file. Partitioning by slice id gives each its own task, whereas hashing would cause collisions.
    num_slices = len(sliced.inputFiles())
    if num_slices > 1:
        sliced, summaries = (
            df.repartitionById(num_slices, SLICE_COLUMN) for df in (sliced, summaries)
        )
    return sliced.join(summaries, join_keys)


def _preceding_rows_window(partition_by: Sequence[str], order_by: Sequence[str]) -> str:
    return (
        f"OVER (PARTITION BY {', '.join(partition_by)} ORDER BY {', '.join(order_by)} "
        "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
