"""Data quality checks on raw text lines, to run before relying on the parsed output."""

from pyspark.sql import DataFrame

from hearthlift.functions.expressions import aggregate_to_rows, named
from hearthlift.sources.layouts import Layout, with_fields


def field_counts(lines: DataFrame, layout: Layout) -> DataFrame:
    """Count lines per folder with too few or too many fields, which suggests a wrong delimiter or truncated file."""
    expected = len(layout.fields)
    folder_expr = f"string({layout.folder_column})" if layout.folder_column else "''"
    counts_df = with_fields(lines).select(
        *named(folder=folder_expr, found="size(fields)")
    )
    return counts_df.groupBy("folder").agg(
        *named(
            expected_fields=str(expected),
            line_count="count(*)",
            too_few=f"count_if(found < {expected})",
            too_many=f"count_if(found > {expected})",
        )
    )


def missing_fields(lines: DataFrame, layout: Layout) -> DataFrame:
    """Count the lines in which each field is missing or empty. ``field_no`` is 1-based; 0 means any field."""
    missing_conditions = [
        f"coalesce(get(fields, {index}), '') = ''"
        for index in range(len(layout.fields))
    ]
    field_aggs = (
        {
            "field_no": str(field_no),
            "missing_lines": f"count_if({condition})",
            "line_count": "count(*)",
        }
        for field_no, condition in enumerate(
            [" OR ".join(missing_conditions), *missing_conditions]
        )
    )
    return aggregate_to_rows(with_fields(lines), field_aggs)


def count_rejections(lines: DataFrame, layout: Layout) -> DataFrame:
    """Count rejected lines by reason."""
    return layout.rejected(lines).groupBy("reason").agg(*named(line_count="count(*)"))
