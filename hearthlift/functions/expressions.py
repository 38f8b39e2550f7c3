"""General helpers for building column expressions as Spark SQL strings."""

import re
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def named(**expressions: str) -> list[Column]:
    """Build aliased columns for ``select`` or ``agg`` from ``name="SQL expression"`` arguments."""
    return [
        F.expr(f"{expression} AS `{name}`") for name, expression in expressions.items()
    ]


def text(value: str) -> str:
    """Build a string literal. Hex-encode values with special characters to avoid escapes and variable substitution."""
    return (
        f"'{value}'"
        if re.fullmatch(r"[\w ,.-]*", value, re.ASCII)
        else f"string(X'{value.encode().hex()}')"
    )


def texts(values: Iterable[str]) -> str:
    """Build a comma-separated list of string literals."""
    return ", ".join(text(value) for value in values)


def double(value: float) -> str:
    """Build a full-precision double literal; Spark would parse a bare ``0.1`` as a decimal."""
    return f"{float(value)!r}D"


def flag(condition: str) -> str:
    """Build an indicator that is 1 when the condition is true and 0 when it is false or null."""
    return f"IF({condition}, 1, 0)"


def any_flag(flags: Iterable[str]) -> str:
    """Build an indicator that is 1 if any of the 0/1 flags is set and 0 otherwise."""
    return flag(" OR ".join(f"{name} = 1" for name in flags))


def total(value: str, condition: str = "true") -> str:
    """Sum a value over the rows matching a condition, returning 0 instead of null if none match."""
    return f"coalesce(sum(IF({condition}, {value}, NULL)), 0)"


def clamp(value: str, low: float, high: float) -> str:
    """Clamp a value to the closed interval ``[low, high]``."""
    return f"least(greatest({value}, {double(low)}), {double(high)})"


def explode_rows(row_specs: Iterable[Mapping[str, str]]) -> Column:
    """Build a generator that explodes each input row into one row per ``{column: expression}`` mapping."""
    return F.expr(f"inline({_array_of_structs(row_specs)})")


def aggregate_to_rows(
    df: DataFrame, row_specs: Iterable[Mapping[str, str]]
) -> DataFrame:
    """Aggregate in a single pass, returning one row per ``{column: aggregate}`` mapping even for empty input."""
    return df.agg(*named(rows=_array_of_structs(row_specs))).selectExpr("inline(rows)")


def _array_of_structs(row_specs: Iterable[Mapping[str, str]]) -> str:
    structs = (
        ", ".join(f"{value} AS `{name}`" for name, value in spec.items())
        for spec in row_specs
    )
    return "array({})".format(", ".join(f"struct({fields})" for fields in structs))
