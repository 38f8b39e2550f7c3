"""Ingest feeds and Monte Carlo runs from separate locations, and audit their line counts."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from hearthlift.functions.expressions import named, text, total
from hearthlift.sources.layouts import EXPOSURE_FEED, LIFT_REPLICATES, LINE, Layout
from hearthlift.sources.text_files import read_lines

LAYOUTS = {"feed": EXPOSURE_FEED, "run": LIFT_REPLICATES}


@dataclass(frozen=True)
class Ingestion:
    """Accepted ``feeds`` and ``replicates`` rows tagged by source name, with a line count audit in ``account``.

    The audit has one row per source and directory. Its ``new_keys`` counts the households or iterations not seen in
    an earlier directory of that source, so it is 0 for a duplicate delivery.
    """

    feeds: DataFrame
    replicates: DataFrame
    account: DataFrame


def ingest(
    spark: SparkSession, feeds: Mapping[str, str], runs: Mapping[str, str]
) -> Ingestion:
    """Read feeds and runs from mappings of name to path pattern. Fail fast if a pattern matches no files.

    The exposure and lift summary jobs accept the same mappings in place of a root directory.
    """
    lines_by_kind = {
        kind: _lines(spark, sources, LAYOUTS[kind])
        for kind, sources in zip(LAYOUTS, (feeds, runs))
    }
    accepted_dfs = (
        LAYOUTS[kind].accepted(lines_df.drop("folder"))
        for kind, lines_df in lines_by_kind.items()
    )
    return Ingestion(
        *accepted_dfs,
        _summarize_line_counts(
            reduce(DataFrame.union, (_keys(*item) for item in lines_by_kind.items()))
        ),
    )


def _lines(
    spark: SparkSession, sources: Mapping[str, str], layout: Layout
) -> DataFrame:
    if not sources:
        return spark.range(0).select(
            *named(**dict.fromkeys([layout.folder_column, LINE, "folder"], "''"))
        )
    return read_lines(spark.read, sources, layout, folder="folder")


def _keys(kind: str, lines_df: DataFrame) -> DataFrame:
    """Return each line's source and directory, with its first field as ``key`` (null for rejected lines)."""
    layout = LAYOUTS[kind]
    key_expr = f"IF(reason IS NULL, {next(iter(layout.fields))}, NULL)"
    columns = named(
        source_kind=text(kind), source_name=layout.folder_column, key=key_expr
    )
    return layout.parse(lines_df).select(*columns, "folder")


def _summarize_line_counts(keys_df: DataFrame) -> DataFrame:
    group_columns = ["source_kind", "source_name", "folder"]
    # Aggregate before the window, so even a hot key has only one row per directory.
    first_seen_expr = "folder = min(folder) OVER (PARTITION BY source_kind, source_name, key) AS first"
    counts_df = (
        keys_df.groupBy(*group_columns, "key")
        .agg(*named(lines="count(*)"))
        .selectExpr("*", first_seen_expr)
    )
    return counts_df.groupBy(*group_columns).agg(
        *named(
            line_count="sum(lines)",
            accepted=total("lines", "key IS NOT NULL"),
            rejected=total("lines", "key IS NULL"),
            new_keys="count_if(first AND key IS NOT NULL)",
        )
    )
