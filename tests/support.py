"""Test helpers for building small DataFrames and comparing results with each other and with DuckDB."""

import math
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa

from hearthlift.sources.dataset import SCHEMAS

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
}


def arrow_table(records, schema):
    """Build an Arrow table from tuples and a DDL schema string such as ``"id string, n int"``."""
    fields = [field.split() for field in schema.split(",")]
    return pa.table(
        {
            name: pa.array([row[i] for row in records], ARROW_TYPES[dtype])
            for i, (name, dtype) in enumerate(fields)
        }
    )


def make_df(spark, records, schema):
    return spark.createDataFrame(arrow_table(list(records), schema), schema)


def tuples(result):
    """Collect a DataFrame's rows as plain tuples."""
    return list(zip(*(column.to_pylist() for column in result.toArrow().columns)))


def to_pandas(result):
    return result.toArrow().to_pandas()


def run_sql(data_dir, statement):
    """Run a SQL statement in DuckDB against a dataset directory and return the column names and rows."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir) / f"{name}.parquet"
        connection.execute(
            f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    result = connection.sql(statement)
    return list(result.columns), result.fetchall()


def sql_rows(data_dir, statement):
    return run_sql(data_dir, statement)[1]


def assert_same_rows(actual, expected):
    """Assert that two multisets of rows are equal, ignoring order and comparing floats with a small tolerance."""

    def sort_key(row):
        exact_values = [repr(value) for value in row if not isinstance(value, float)]
        return exact_values, [
            float(f"{value:.9g}") for value in row if isinstance(value, float)
        ]

    def values_match(left, right):
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
        return left == right and type(left) is type(right)

    assert len(actual) == len(expected)
    for row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert len(row) == len(expected_row) and all(
            map(values_match, row, expected_row)
        ), f"{row} != {expected_row}"


def get_physical_plan(result):
    """Return the DataFrame's physical plan as a string."""
    return result._jdf.queryExecution().executedPlan().toString()


def collect_shuffle_metrics(result):
    """Execute the DataFrame and return the records written and bytes per partition for each shuffle."""

    def iter_shuffle_metrics(node):
        if node.nodeName() == "ShuffleQueryStage":
            records_written = (
                node.shuffle().metrics().apply("shuffleRecordsWritten").value()
            )
            yield records_written, list(node.mapStats().get().bytesByPartitionId())
        if node.nodeName().endswith("QueryStage"):
            yield from iter_shuffle_metrics(node.plan())
        for index in range(node.children().size()):
            yield from iter_shuffle_metrics(node.children().apply(index))

    result.collect()
    return list(
        iter_shuffle_metrics(result._jdf.queryExecution().executedPlan().executedPlan())
    )


def assert_label_proportions(labels, proportions):
    """Assert that only expected labels occur, each within five binomial standard deviations of its expected count."""
    counts = Counter(list(labels))
    assert set(counts) <= set(proportions)
    for label, p in proportions.items():
        assert abs(counts[label] - p * counts.total()) <= 5 * math.sqrt(
            counts.total() * p * (1 - p)
        )


def assert_score_constant_per_group(pdf, group_cols, score_col):
    """Assert that each group in a pandas DataFrame has exactly one distinct score."""
    assert (pdf.groupby(list(group_cols))[score_col].nunique() == 1).all()
