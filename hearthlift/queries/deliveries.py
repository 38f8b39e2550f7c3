"""Queries that read and audit the delivered text files."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from hearthlift.functions.expressions import text
from hearthlift.operators import audits
from hearthlift.plans.lift_studies import read_replicates
from hearthlift.queries.inputs import Inputs
from hearthlift.sources import storage
from hearthlift.sources.dataset import LINE_TABLES, with_numeric_run_id
from hearthlift.sources.layouts import EXPOSURE_FEED, LINE, PRESCORED_FILE, Layout
from hearthlift.sources.text_files import read_records


def read_exposure_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the three channel feed directories as rows of four raw string fields.

    One row per valid line, including duplicates, with the directory name as ``channel``. Lines with fewer than four
    fields and files in other directories are skipped. Values are not trimmed or unquoted, because ids must be
    compared exactly as delivered.
    """
    return read_records(
        spark.read, Inputs(spark, data_dir).unpack("exposure_lines"), EXPOSURE_FEED
    )


def read_lift_replicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the Monte Carlo result directories as typed replicates through a SQL view.

    One row per line whose two rates and lift are finite numbers. ``iteration`` is ``itr_idx`` parsed as an integer,
    or null if parsing fails.
    """
    view = storage.make_unique_name("lift_replicates")
    read_replicates(spark, Inputs(spark, data_dir).unpack("lift_lines"), view)
    return with_numeric_run_id(spark.sql(f"SELECT * FROM {view}"))


def read_prescored_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read an external tool's score file as typed rows, dropping lines with a missing or invalid numeric field.

    One row per valid line, with no nulls. ``p1`` is the tool's exposure probability and ``predict`` its predicted
    class. The id and channel flags remain strings, and value ranges are not validated.
    """
    return read_records(
        spark.read, Inputs(spark, data_dir).unpack("prescored_lines"), PRESCORED_FILE
    )


def audit_field_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines with too few or too many fields in each delivery directory.

    One row per line table and directory. Many short lines in one directory suggest a wrong delimiter or a truncated
    file; many long lines suggest a schema change.
    """
    return _for_each_line_table(Inputs(spark, data_dir), audits.field_counts)


def audit_missing_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines with a missing or empty value, by delivery type and field.

    Fields are numbered from 1, and ``field_no`` 0 counts the lines missing any field. Placeholders such as ``NA``
    count as present; the readers handle those.
    """
    return _for_each_line_table(Inputs(spark, data_dir), audits.missing_fields)


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every rejected line and its rejection reason to a quarantine table for the supplier to correct.

    The reason is ``unknown_channel``, ``too_few_fields`` or ``bad_number``, whichever applies first. For
    ``bad_number``, ``field_no`` is the position of the first invalid field.
    """
    inputs = Inputs(spark, data_dir)
    rejected_df = _for_each_line_table(
        inputs,
        lambda lines_df, layout: layout.rejected(lines_df).select(
            "line_id", LINE, "reason", "field_no"
        ),
    )
    return inputs.new_table("quarantine").overwrite(rejected_df)


def _for_each_line_table(
    inputs: Inputs, check: Callable[[DataFrame, Layout], DataFrame]
) -> DataFrame:
    result_dfs = (
        check(inputs.table(name), layout).selectExpr(f"{text(name)} AS table_name", "*")
        for name, layout in LINE_TABLES.items()
    )
    return reduce(DataFrame.unionByName, result_dfs)
