"""Queries that generate and summarise Monte Carlo replicates of lift."""

from pyspark.sql import DataFrame, SparkSession

from hearthlift.operators import replicates
from hearthlift.plans.lift_studies import run_bootstrap, run_lift_summary
from hearthlift.queries.inputs import Inputs
from hearthlift.sources.dataset import with_numeric_run_id
from hearthlift.sources.layouts import LIFT_REPLICATES


def lift_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's lift range, quartiles, mean, exact 90% and 95% intervals and maximum iteration.

    One row per run with at least one valid line; duplicate lines are included. An interval that excludes 0 is
    evidence that the campaign had an effect.
    """
    return with_numeric_run_id(
        run_lift_summary(spark, Inputs(spark, data_dir).unpack("lift_lines")).rows
    )


def pooled_lift_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ``lift_summary`` statistics over all runs pooled, for studies that generate replicates in batches.

    Always returns a single row.
    """
    return replicates.summarise_replicates(
        Inputs(spark, data_dir).records("lift_lines"), group=[]
    )


def bootstrap_lift_replicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw 2,000 bootstrap replicates of the campaign's lift, and write them as a run that can be summarised.

    One row per replicate, with both response rates and their difference. The output is deterministic for a given
    input.
    """
    inputs = Inputs(spark, data_dir)
    return run_bootstrap(inputs.households(), inputs.new_folder("replicates")).rows


def lift_interval_convergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's 95% interval after each quarter of its iterations to check for convergence.

    Four rows per run, each covering all iterations up to ``up_to_iteration``. If the bounds still change in the last
    quarter, the run needs more iterations.
    """
    return replicates.summarise_convergence(
        Inputs(spark, data_dir).records("lift_lines")
    )


def replicate_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each run's unparseable, duplicate and missing iterations.

    One row per run, even if it has no valid lines. ``lost`` counts the iteration numbers missing between 1 and the
    maximum iteration.
    """
    return replicates.audit_completeness(
        LIFT_REPLICATES.parse(Inputs(spark, data_dir).table("lift_lines"))
    )


def approx_lift_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each run's median and intervals with a quantile sketch, avoiding a full sort.

    One row per run. The count and mean are exact, and each percentile is within 0.01% of the true rank.
    """
    return replicates.approx_intervals(Inputs(spark, data_dir).records("lift_lines"))
