"""CSV exports for consumers outside Spark, with lossless round trips."""

from collections.abc import Iterable, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hearthlift.execution import run_concurrently
from hearthlift.sources import storage

# By default, Spark trims whitespace and escapes quotes with a backslash. This dialect doubles quotes,
# writes null as an empty field and writes the empty string as "".
DIALECT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Marker file for exports with no embedded line breaks. Only these files are splittable across read tasks.
SINGLE_LINE_MARKER = "_one_line_per_row"


def check_paths_absent(spark: SparkSession, paths: Iterable[str]) -> None:
    """Fail fast if any export path already exists."""
    existing_paths = [path for path in paths if storage.exists(spark, path)]
    if existing_paths:
        raise FileExistsError(f"Refusing to replace {', '.join(existing_paths)}")


def write_csv(rows: DataFrame, path: str) -> None:
    """Write CSV files with headers to a new directory, one file per partition."""
    concatenated = F.concat_ws(
        "", *(rows[name] for name, dtype in rows.dtypes if dtype == "string")
    )
    observation = Observation()
    observed_df = rows.observe(
        observation,
        F.count_if(concatenated.contains("\n") | concatenated.contains("\r")).alias(
            "broken"
        ),
    )
    observed_df.write.options(**DIALECT).csv(path, mode="errorifexists")
    if not observation.get["broken"]:
        storage.write_text_atomic(rows.sparkSession, f"{path}/{SINGLE_LINE_MARKER}", "")


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a CSV export. Fails on a malformed record or a header that does not match the schema."""
    multi_line = not storage.exists(spark, f"{path}/{SINGLE_LINE_MARKER}")
    # With the default nullValue, Spark also reads "" as null. A unique sentinel preserves empty strings.
    return spark.read.options(**DIALECT, multiLine=multi_line).csv(
        path,
        schema,
        enforceSchema=False,
        mode="FAILFAST",
        nullValue=storage.make_unique_name("null"),
    )


def write_splits(
    rows: DataFrame, root: str, splits: Sequence[str], files: int = 1
) -> None:
    """Export the rows for each ``split`` value to a new directory under ``root``.

    By default each split is written as a single file regardless of size; increase ``files`` to write in parallel.
    ``rows`` is scanned once per split, so materialize it first.
    """
    spark = rows.sparkSession
    check_paths_absent(spark, (f"{root}/{split}" for split in splits))

    def write_split(split: str) -> None:
        write_csv(
            rows.filter(F.col("split") == split).drop("split").repartition(files),
            f"{root}/{split}",
        )

    run_concurrently(spark, *(partial(write_split, split) for split in splits))


def read_splits(
    spark: SparkSession, root: str, splits: Sequence[str], schema: StructType | str
) -> DataFrame:
    """Read and union the output of ``write_splits``, restoring the ``split`` column."""
    split_dfs = (
        read_csv(spark, f"{root}/{split}", schema).withColumn("split", F.lit(split))
        for split in splits
    )
    return reduce(DataFrame.unionByName, split_dfs)
