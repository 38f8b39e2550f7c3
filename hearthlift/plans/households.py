"""Jobs that build the household tables: universe, exposure, response and training splits."""

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthlift.columns import (
    CHANNELS,
    COVARIATES,
    DEFAULT_SEED,
    ID_COLUMN,
    QUALIFYING_MINUTES,
)
from hearthlift.execution import run_concurrently
from hearthlift.functions.expressions import named
from hearthlift.operators.exposure import (
    EXCLUSIVE_AUDIENCE,
    assign_exclusive_audiences,
    with_exposure,
)
from hearthlift.operators.response import with_response
from hearthlift.operators.sampling import resample, with_resample_counts, with_split
from hearthlift.operators.universe import get_distinct_households, with_typed_covariates
from hearthlift.plans.reporting import JobResult, log_rejected_lines
from hearthlift.sources import csv_exports
from hearthlift.sources.dataset import TYPED_HOUSEHOLD_SCHEMA
from hearthlift.sources.layouts import EXPOSURE_FEED
from hearthlift.sources.storage import materialize
from hearthlift.sources.tables import ExternalTable, read_table
from hearthlift.sources.text_files import PART_FILES, Locations, read_lines

UNIVERSE_COLUMNS = (ID_COLUMN, *COVARIATES)
EXPOSURE_COLUMNS = (*UNIVERSE_COLUMNS, *CHANNELS, "exposurestatus")
VISIT_COLUMNS = (ID_COLUMN, "visit_duration_minutes")

RESPONSE_FLAGS = (*CHANNELS, "exposed", "response")
RESPONSE_SCHEMA = ", ".join(
    [TYPED_HOUSEHOLD_SCHEMA, *(f"{name} int" for name in RESPONSE_FLAGS)]
)

# Split fractions for the response exports and the training tables.
RESPONSE_SPLITS = {"train": 0.6, "test": 0.2, "validation": 0.2}
TRAINING_SPLITS = {"train": 0.2, "test": 0.2, "hold": 0.6}


def run_universe(
    spark: SparkSession, sources: Sequence[str], output: ExternalTable
) -> JobResult:
    """Overwrite ``output`` with the source tables' distinct households that have complete covariates."""
    universe_df = get_distinct_households(
        read_table(spark, source, UNIVERSE_COLUMNS) for source in sources
    )
    return JobResult(output.overwrite(universe_df))


def run_exposure(
    spark: SparkSession,
    universe: str,
    feeds: Locations,
    output: ExternalTable,
    csv_folder: str,
    pattern: str = PART_FILES,
    strict: bool = False,
) -> JobResult:
    """Add exposure flags to ``universe`` from ``feeds``: a root of channel directories, or a pattern per channel.

    Distinct rows with non-null income overwrite ``output`` and are exported to ``csv_folder``, which must
    not exist. Invalid lines are reported and skipped or, in strict mode, fail the job.
    """
    csv_exports.check_paths_absent(spark, [csv_folder])
    lines_df = read_lines(spark.read, feeds, EXPOSURE_FEED, pattern)
    known_income_df = read_table(spark, universe, UNIVERSE_COLUMNS).filter(
        "estimated_hh_income IS NOT NULL"
    )
    # The join output is already partitioned by id, so deduplicating here needs no extra shuffle.
    flagged_df = with_exposure(
        known_income_df, EXPOSURE_FEED.accepted(lines_df, strict), spread=True
    ).distinct()
    saved_df, rejection_report = run_concurrently(
        spark,
        lambda: output.overwrite(flagged_df),
        lambda: log_rejected_lines(feeds, lines_df, EXPOSURE_FEED),
    )
    csv_exports.write_csv(saved_df, csv_folder)
    return JobResult(saved_df, {"rejected_lines": rejection_report})


def run_response(
    spark: SparkSession,
    exposure: str,
    visits: str,
    csv_root: str,
    minutes: tuple[int, int] = QUALIFYING_MINUTES,
    seed: int = DEFAULT_SEED,
    rows_path: str | None = None,
    files_per_split: int = 1,
) -> JobResult:
    """Add response labels to the ``exposure`` rows from ``visits``, and export three splits under ``csv_root``.

    The labelled rows are also materialized as Parquet at ``rows_path``, or in the shared directory by default.
    """
    csv_exports.check_paths_absent(
        spark, (f"{csv_root}/{split}" for split in RESPONSE_SPLITS)
    )
    df = read_table(spark, exposure, EXPOSURE_COLUMNS)
    # Split before casting, while the rows are still distinct, so each gets an independent random draw.
    df = with_split(df, RESPONSE_SPLITS, UNIVERSE_COLUMNS, seed, "response")
    typed_df = with_typed_covariates(df).withColumnRenamed("exposurestatus", "exposed")
    labelled_df = with_response(
        typed_df, read_table(spark, visits, VISIT_COLUMNS), minutes
    )
    labelled_df = materialize(
        labelled_df.select(*UNIVERSE_COLUMNS, *RESPONSE_FLAGS, "split"), rows_path
    )
    csv_exports.write_splits(
        labelled_df, csv_root, list(RESPONSE_SPLITS), files_per_split
    )
    return JobResult(labelled_df)


def read_response_exports(spark: SparkSession, csv_root: str) -> DataFrame:
    """Read the rows exported by ``run_response``, with their ``split`` column."""
    return csv_exports.read_splits(
        spark, csv_root, list(RESPONSE_SPLITS), RESPONSE_SCHEMA
    )


def run_training_tables(
    spark: SparkSession,
    exposure: str,
    outputs: Mapping[str, ExternalTable],
    weights: Mapping[str, float] = TRAINING_SPLITS,
    seed: int = DEFAULT_SEED,
) -> JobResult:
    """Split the ``exposure`` table by household id, and overwrite one table per split with its distinct rows."""
    if set(outputs) != set(weights):
        raise ValueError(
            f"Give exactly one output table for each of {', '.join(weights)}"
        )
    df = with_split(
        read_table(spark, exposure, EXPOSURE_COLUMNS),
        weights,
        [ID_COLUMN],
        seed,
        "training tables",
    )

    def save_split(split: str) -> DataFrame:
        saved_df = outputs[split].overwrite(
            df.filter(F.col("split") == split).drop("split").distinct()
        )
        return saved_df.withColumn("split", F.lit(split))

    return JobResult(
        reduce(
            DataFrame.unionByName,
            run_concurrently(spark, *(partial(save_split, split) for split in weights)),
        )
    )


def run_audience_export(feeds: DataFrame, root: str) -> JobResult:
    """Write one row per feed household to a new ``root``, as Parquet partitioned by audience."""
    audiences_df = assign_exclusive_audiences(feeds)
    audiences_df.write.partitionBy("audience").parquet(root)
    return JobResult(
        feeds.sparkSession.read.schema(audiences_df.schema)
        .parquet(root)
        .select(*audiences_df.columns)
    )


def run_class_balancing(
    flagged_df: DataFrame,
    output: ExternalTable,
    max_growth: float = 2.0,
    seed: int = DEFAULT_SEED,
) -> JobResult:
    """Resample the flagged rows to equal audience sizes, and overwrite ``output`` with the result.

    Returns the resampling plan: each input row once, with its ``class_weight`` and ``copies``.
    """
    classified_df = materialize(
        flagged_df.select(*UNIVERSE_COLUMNS, *named(audience=EXCLUSIVE_AUDIENCE))
    )
    resample_plan_df = materialize(
        with_resample_counts(classified_df, "audience", max_growth, seed)
    )
    output.overwrite(resample(resample_plan_df))
    return JobResult(resample_plan_df)
