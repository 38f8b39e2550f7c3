"""Streaming readers for file sources."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from hearthlift.sources.dataset import SCHEMAS, Dataset
from hearthlift.sources.layouts import Layout
from hearthlift.sources.text_files import PART_FILES, read_records

# Maximum number of files per micro-batch when processing a backlog.
FILES_PER_BATCH = 10_000

# By default Spark ignores files over a week older than the newest one. Raise the limit so late files are always read.
MAX_FILE_AGE = "36500d"


def read_parquet_stream(
    spark: SparkSession, path: str, schema: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream Parquet files from a directory or glob."""
    return _build_stream_reader(spark, files_per_batch).schema(schema).parquet(path)


def read_record_stream(
    spark: SparkSession,
    root: str,
    layout: Layout,
    pattern: str = PART_FILES,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream text files under ``root``, parsing well-formed lines into typed rows."""
    return read_records(
        _build_stream_reader(spark, files_per_batch), root, layout, pattern
    )


def read_table_stream(dataset: Dataset, name: str) -> DataFrame:
    """Read a dataset table as a file stream."""
    # A streaming source path must be a directory or a glob; using a glob also supports single-file tables.
    return read_parquet_stream(
        dataset.spark, dataset.path(f"{{{name}}}"), SCHEMAS[name]
    )


def _build_stream_reader(spark: SparkSession, files_per_batch: int) -> DataStreamReader:
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=MAX_FILE_AGE
    )
