"""Reproducible splits and class balancing."""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthlift.columns import DEFAULT_SEED
from hearthlift.functions.expressions import double, flag, named, text
from hearthlift.functions.randomness import uniform
from hearthlift.operators.ordering import with_position
from hearthlift.operators.skew import repeat_rows
from hearthlift.sources.storage import materialize


def with_split(
    rows: DataFrame,
    weights: Mapping[str, float],
    key_cols: Sequence[str],
    seed: int = DEFAULT_SEED,
    purpose: str = "split",
) -> DataFrame:
    """Add ``split``: one of the names in ``weights``, chosen with probability proportional to its weight.

    The assignment depends only on ``key_cols``, ``seed`` and ``purpose``. Rows with the same key get the same
    split, and reordering or adding rows does not change existing assignments.
    """
    total_weight = sum(weights.values())
    if total_weight <= 0 or min(weights.values()) < 0:
        raise ValueError(
            "Split weights must not be negative, and at least one must be positive"
        )
    when_clauses = " ".join(
        f"WHEN _draw < {double(cumulative_weight / total_weight)} THEN {text(name)}"
        for name, cumulative_weight in zip(weights, accumulate(weights.values()))
    )
    last_split = text(list(weights)[-1])
    rows_with_draw = rows.selectExpr(
        "*", f"{uniform(key_cols, seed, purpose)} AS _draw"
    )
    return rows_with_draw.selectExpr(
        "* EXCEPT (_draw)", f"CASE {when_clauses} ELSE {last_split} END AS split"
    )


def number_duplicates(rows: DataFrame) -> DataFrame:
    """Number duplicate rows in ``copy_no``, so that each can get an independent random draw."""
    row_counts = materialize(
        rows.groupBy(*rows.columns).agg(*named(_copies="count(*)"))
    )
    return repeat_rows(row_counts, "_copies").drop("_copies")


def with_resample_counts(
    rows: DataFrame, label_col: str, max_growth: float = 2.0, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add the ``class_weight`` and ``copies`` needed to resample all classes to the same size.

    Every class is oversampled to the majority class size, unless the output would exceed ``max_growth`` times
    the input; then that budget is split equally. ``copies`` is the class weight rounded down or up, with the
    rows to round up chosen at random so that each class reaches its target size exactly. The rows must be
    distinct and labeled. They are read several times, so materialize them first.
    """
    class_counts = rows.groupBy(label_col).count()
    row_count, num_classes, majority_size = class_counts.selectExpr(
        "sum(count)", "count(*)", "max(count)"
    ).first()
    target_size = (
        min(majority_size, int(max_growth * row_count) // num_classes)
        if num_classes
        else 0
    )

    rows_with_draw = rows.withColumn(
        "_draw", F.expr(uniform(rows.columns, seed, "balance"))
    )
    return with_position(rows_with_draw, [label_col], ["_draw"]).select(
        *rows.columns,
        *named(
            class_weight=f"{target_size}L / group_size",
            copies=f"{target_size}L DIV group_size + {flag(f'position < {target_size}L % group_size')}",
        ),
    )


def resample(rows_with_counts: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times, as computed by ``with_resample_counts``."""
    return repeat_rows(rows_with_counts, "copies").drop(
        "class_weight", "copies", "copy_no"
    )
