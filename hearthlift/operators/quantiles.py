"""Exact percentiles and quantile bands, computed without collecting a group's values into a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from hearthlift.functions.expressions import double, named
from hearthlift.operators.ordering import running_totals


def exact_percentiles(
    counts: DataFrame,
    group: Sequence[str],
    value_col: str,
    weight: str,
    quantiles: Mapping[str, float],
    **also: str,
) -> DataFrame:
    """Return one row per group, with a column for each of ``quantiles`` and each extra aggregate in ``also``.

    ``counts`` has one row per group and value, and the ``weight`` column holds that value's frequency.
    Quantile p is interpolated linearly at position p * (n - 1) of the n sorted values. The result matches
    Spark's ``percentile`` without holding all of a group's distinct values in one task's memory.
    """
    percentile_exprs = {}
    for name, quantile in quantiles.items():
        if not 0 <= quantile <= 1:
            raise ValueError(f"A share must be from 0 to 1, not {quantile}")
        position = f"({double(quantile)} * (_count_total - 1))"
        lower = f"max(IF(_count_before <= floor({position}), {value_col}, NULL))"
        upper = f"max(IF(_count_before <= ceil({position}), {value_col}, NULL))"
        percentile_exprs[name] = (
            f"least({lower} + max({position} % 1) * ({upper} - {lower}), {upper})"
        )
    cumulative_df = running_totals(counts, group, [value_col], _count=weight)
    return cumulative_df.groupBy(*group).agg(*named(**percentile_exprs, **also))


def with_quantile_band(
    counts: DataFrame, value_col: str, weight: str, num_bands: int, output_col: str
) -> DataFrame:
    """Add each distinct value's 1-based quantile band. Equal values share a band, so some bands may be skipped."""
    cumulative_df = running_totals(counts, [], [value_col], _count=weight)
    return cumulative_df.selectExpr(
        *counts.columns,
        f"int(1 + {int(num_bands)} * _count_before DIV _count_total) AS {output_col}",
    )


def approx_percentile_exprs(
    value_col: str, quantiles: Mapping[str, float], accuracy: int = 10_000
) -> dict[str, str]:
    """Build approximate percentile aggregates from one mergeable sketch, with relative rank error 1 / ``accuracy``."""
    sketch = f"approx_percentile({value_col}, array({', '.join(map(double, quantiles.values()))}), {int(accuracy)})"
    return {name: f"double({sketch}[{index}])" for index, name in enumerate(quantiles)}
