"""A campaign's raw inputs, stored as Parquet tables in a single directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hearthlift.columns import CODED_COLUMNS, COVARIATES, ID_COLUMN
from hearthlift.sources import storage
from hearthlift.sources.layouts import EXPOSURE_FEED, LIFT_REPLICATES, PRESCORED_FILE
from hearthlift.sources.text_files import PART_FILES, read_lines, write_lines

RAW_HOUSEHOLD_SCHEMA = ", ".join(f"{name} string" for name in (ID_COLUMN, *COVARIATES))
TYPED_HOUSEHOLD_SCHEMA = ", ".join(
    f"{name} {'int' if name in CODED_COLUMNS else 'string'}"
    for name in (ID_COLUMN, *COVARIATES)
)
SOURCE_SCHEMA = f"{RAW_HOUSEHOLD_SCHEMA}, dma string, refreshed_ts timestamp_ntz"
VISIT_SCHEMA = f"visit_id bigint, {ID_COLUMN} string, visit_duration_minutes int, visit_ts timestamp_ntz, received_ts timestamp_ntz"

SCHEMAS = {
    "universe_a": SOURCE_SCHEMA,
    "universe_b": SOURCE_SCHEMA,
    "visits": VISIT_SCHEMA,
    "prior_scores": f"{TYPED_HOUSEHOLD_SCHEMA}, probability_1 double",
    "exposure_lines": "line_id bigint, channel string, delivered_ts timestamp_ntz, raw_line string",
    "lift_lines": "line_id bigint, run_id bigint, raw_line string",
    "prescored_lines": "line_id bigint, raw_line string",
}

SOURCES = ("universe_a", "universe_b")

# Delivered text files are archived as tables with one row per line.
LINE_TABLES = {
    "exposure_lines": EXPOSURE_FEED,
    "lift_lines": LIFT_REPLICATES,
    "prescored_lines": PRESCORED_FILE,
}


def with_numeric_run_id(df: DataFrame) -> DataFrame:
    """Cast ``run_id`` from the unpacked run directory name back to bigint."""
    return df.withColumn("run_id", df["run_id"].cast("bigint"))


@dataclass(frozen=True)
class Dataset:
    """A directory that stores each table in ``SCHEMAS`` as a Parquet file or directory named ``<name>.parquet``."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def view(self, name: str) -> str:
        """Register a table as a uniquely named temp view and return the view name."""
        view_name = storage.make_unique_name(name)
        self.table(name).createTempView(view_name)
        return view_name

    def sources(self) -> dict[str, DataFrame]:
        """Return the household source tables, keyed by name."""
        return {name: self.table(name) for name in SOURCES}

    def records(self, name: str) -> DataFrame:
        """Parse a raw line table into typed rows, dropping malformed lines."""
        return LINE_TABLES[name].accepted(self.table(name))

    def archive(self, name: str, root: str, pattern: str = PART_FILES) -> None:
        """Ingest the text files under ``root`` into a raw line table, including malformed lines.

        ``delivered_ts`` is the file modification time. Run directories must be named by their numeric run id.
        """
        metadata_exprs = {
            "line_id": "monotonically_increasing_id()",
            "delivered_ts": "_metadata.file_modification_time",
        }
        lines_df = read_lines(
            self.spark.read, root, LINE_TABLES[name], pattern, **metadata_exprs
        )
        columns = (
            lines_df[field.name].cast(field.dataType)
            for field in StructType.fromDDL(SCHEMAS[name])
        )
        lines_df.select(*columns).write.parquet(self.path(name))

    def unpack(self, name: str) -> str:
        """Write a raw line table back to text files in the original directory layout and return the root path."""
        root = storage.new_intermediate_path(self.spark, name)
        write_lines(self.table(name), root, LINE_TABLES[name])
        return root
