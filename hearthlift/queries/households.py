"""Queries that build and audit the household universe."""

from pyspark.sql import DataFrame, SparkSession

from hearthlift.operators import universe
from hearthlift.plans.households import run_universe
from hearthlift.plans.incremental import CurrentUniverse
from hearthlift.queries.inputs import Inputs


def build_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union both sources, drop rows with null covariates, deduplicate and save the result as a table.

    This is the study population for all downstream jobs. Raw values and null ids are preserved, and a household
    with two conflicting sets of covariates has two rows.
    """
    inputs = Inputs(spark, data_dir)
    return run_universe(spark, inputs.source_views(), inputs.new_table("universe")).rows


def covariate_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute raw value counts for every covariate in each source to detect invalid codes.

    One row per source, covariate and value, including null. ``typed_value`` is the integer that a coded value is
    cast to for the models.
    """
    return universe.profile_covariate_values(Inputs(spark, data_dir).sources())


def universe_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the source rows dropped as incomplete or duplicate, and the households present in both sources.

    A single row, in which the incomplete, duplicate and universe row counts sum to the total source row count.
    ``households_lost`` counts the ids with no complete record in any source.
    """
    return universe.compute_attrition(*Inputs(spark, data_dir).sources().values())


def universe_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the households with conflicting covariates, which downstream jobs would double-count.

    One row per affected id. ``differing`` is a comma-separated list of the conflicting covariates.
    """
    return universe.find_covariate_conflicts(Inputs(spark, data_dir).universe())


def audit_household_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the feed and visit ids with no match in the universe, and how many would match after normalisation.

    One row per input and ``status``: ``known``, ``misspelt``, ``unknown`` or ``missing``. Ids are matched exactly
    everywhere else, so a malformed feed id can misclassify an exposed household as a control.
    """
    inputs = Inputs(spark, data_dir)
    return universe.summarize_id_matches(
        {"exposure_lines": inputs.feeds(), "visits": inputs.table("visits")},
        inputs.described(),
    )


def assign_row_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each universe row a stable 64-bit id to use as the join key for external predictions.

    The household id is unsuitable because it may be null or duplicated. Row ids are unique but not
    consecutive.
    """
    return universe.with_row_ids(Inputs(spark, data_dir).universe())


def upsert_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each source in turn into a table that holds the latest record for each household.

    One row per id, from the complete record with the latest ``refreshed_ts``. Unlike the universe, this table has no
    conflicts, and a weekly incremental load processes only the incoming rows.
    """
    inputs = Inputs(spark, data_dir)
    current_universe = CurrentUniverse(spark, inputs.new_folder("current_universe"))
    for source_name, source_df in inputs.sources().items():
        current_universe.merge(source_name, source_df)
    return current_universe.read()
