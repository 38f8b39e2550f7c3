"""Queries on household visits to the advertiser."""

from pyspark.sql import DataFrame, SparkSession

from hearthlift.operators import response
from hearthlift.plans.households import run_response
from hearthlift.queries.inputs import Inputs


def label_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each exposure row by whether it has a qualifying visit, and export a 60/20/20 split as CSV.

    A visit qualifies if it lasts from 30 to 240 minutes, regardless of its timestamp. Coded covariates are cast to
    int (null if unparseable), and ``exposurestatus`` is renamed to ``exposed``.
    """
    inputs = Inputs(spark, data_dir)
    return run_response(
        spark,
        inputs.saved_exposure(),
        inputs.view("visits"),
        inputs.new_folder("response_csv"),
    ).rows


def household_visit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count visit reports and visits per household, including how many pass or fail the duration filter.

    Returns one row per id. ``reports`` counts rows and ``visit_count`` counts distinct visits; an unusually high
    value for either suggests a placeholder id.
    """
    return response.summarize_visits(Inputs(spark, data_dir).table("visits"))


def post_exposure_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the response flag and time to visit from visits at or after each household's first exposure.

    Returns one row per universe household with a valid exposure timestamp. ``visited_before`` flags existing
    customers.
    """
    inputs = Inputs(spark, data_dir)
    return response.compute_post_exposure_response(
        inputs.described(), inputs.feeds(), inputs.table("visits")
    )


def approx_visit_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate visit duration percentiles by exposure, to validate the qualifying visit thresholds.

    Returns one row for exposed ids and one for all others, over all reports with a non-null duration. Counts, min
    and max are exact.
    """
    inputs = Inputs(spark, data_dir)
    return response.estimate_duration_percentiles(
        inputs.table("visits"), inputs.feeds()
    )
