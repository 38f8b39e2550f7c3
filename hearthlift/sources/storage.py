"""Utilities for Hadoop-compatible file systems and the shared directory for intermediate results."""

import tempfile
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_intermediates: list[str] = []


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="hearthlift-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def make_unique_name(label: str) -> str:
    """Generate a directory, table or view name that is unique across runs."""
    return f"{label}_{uuid.uuid4().hex[:16]}"


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared directory, without creating it."""
    return (
        f"{get_shared_folder(spark).rstrip('/')}/hearthlift/{make_unique_name(label)}"
    )


def new_intermediate_path(spark: SparkSession, label: str) -> str:
    """Return a scratch path for internal use, registered for cleanup by ``remove_intermediates``."""
    path = new_scratch_path(spark, label)
    _intermediates.append(path)
    return path


def remove_intermediates(spark: SparkSession) -> None:
    """Delete only the intermediate results written by this process.

    DataFrames and running streams read from them, so call this only after all results are saved or collected.
    """
    while _intermediates:
        fs, hadoop_path = _resolve_hadoop_path(spark, _intermediates.pop())
        fs.delete(hadoop_path, True)


def write_with_cleanup(
    spark: SparkSession, writer: DataFrameWriter, folder: str
) -> Callable[[], None]:
    """Write a new Parquet directory with a commit marker. Return a callback that deletes only this write's data."""
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True).parquet(
        folder, mode="errorifexists"
    )
    data_entries = [
        name for name in list_folder(spark, folder) if not name.startswith("_")
    ]

    def delete_data() -> None:
        for name in data_entries:
            fs, hadoop_path = _resolve_hadoop_path(spark, f"{folder}/{name}")
            fs.delete(hadoop_path, True)

    return delete_data


def materialize(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Materialize a DataFrame by writing it to Parquet and reading it back.

    This truncates the lineage and, unlike caching, survives executor loss.
    """
    spark = rows.sparkSession
    path = path or new_intermediate_path(spark, "rows")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def as_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified, percent-encoded URI of a path, as it appears in Spark's file metadata."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toString()


def size_in_bytes(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def list_folder(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of a directory's direct children, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    children = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        fs.listStatus(hadoop_path)
    )
    if not len(children):
        return []
    # Join the paths in the JVM as "{a,b}", because one Py4J call per name takes seconds for thousands of entries.
    joined_paths = spark._jvm.org.apache.commons.lang3.ArrayUtils.toString(children)
    return sorted(
        f",{joined_paths[1:-1]}".split(
            f",{children[0].toString().rpartition('/')[0]}/"
        )[1:]
    )


def check_safe_to_overwrite(spark: SparkSession, path: str) -> None:
    """Raise if the directory contains anything other than previous Spark output, to guard against mistyped paths."""
    unexpected_entries = [
        name
        for name in list_folder(spark, path)
        if not name.startswith(("part-", "_", "."))
    ]
    if unexpected_entries:
        raise FileExistsError(
            f"Refusing to overwrite {path}, which holds {unexpected_entries[0]}"
        )


def write_text_atomic(spark: SparkSession, path: str, content: str) -> None:
    """Create a small text file atomically by writing a temporary file and renaming it."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    temp_path = hadoop_path.suffix(make_unique_name(".draft"))
    stream = fs.create(temp_path, False)
    try:
        stream.write(content.encode())
    finally:
        stream.close()
    if not fs.rename(temp_path, hadoop_path):
        raise OSError(f"Could not create {path}")


def read_text_file(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
