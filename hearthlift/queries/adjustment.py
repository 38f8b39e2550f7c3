"""Queries that adjust lift for targeting bias, using propensity score matching or weighting."""

from pyspark.sql import DataFrame, SparkSession

from hearthlift.columns import COVARIATES, ID_COLUMN
from hearthlift.models import propensity
from hearthlift.operators import lift, matching, pairing, raking, weighting
from hearthlift.plans import lift_studies
from hearthlift.queries.inputs import Inputs


def matching_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per scored household, with its highest score, exposure and response.

    These rows are the input to this module's other queries on saved scores, which refer to unexposed households
    as controls.
    """
    return (
        Inputs(spark, data_dir)
        .scored_households()
        .select(ID_COLUMN, *COVARIATES, "ps", "exposed", "response")
    )


def common_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count exposed households and controls in 20 propensity bins, to show the region of common support.

    Every bin has a row. Exposed households in a bin that is not ``supported`` have no similar controls, so any
    estimate for them is an extrapolation.
    """
    return matching.common_support(Inputs(spark, data_dir).scored_households())


def nearest_control_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each exposed household to a control with the nearest score, with replacement.

    Returns one row per exposed household; no caliper is applied. ``tied_controls`` counts the controls tied at
    the minimum distance.
    """
    return matching.find_nearest_controls(Inputs(spark, data_dir).scored_households())


def matched_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lift per channel using nearest-neighbour matching on the propensity score.

    Returns one row per channel and one for ``any``. Each exposed household is compared with the mean of all its
    tied nearest controls, which avoids random tie-breaking.
    """
    return matching.matched_lift(Inputs(spark, data_dir).scored_households())


def one_to_one_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedily match exposed households to controls by closest score, without replacement, within a 0.01 caliper.

    Returns one row per pair. Households with no available match within the caliper are dropped, leaving two groups
    of equal size with similar scores.
    """
    return pairing.pair_households(Inputs(spark, data_dir).scored_households())


def exact_match_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lift using exact matching on all six covariates.

    Returns a single row. No model is involved, but exposed households with no exact match are excluded and counted
    in ``unmatched_exposed``.
    """
    return lift.exact_match_lift(Inputs(spark, data_dir).scored_households())


def stratified_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lift within each propensity score quintile.

    Returns one row per stratum; tied scores share a stratum. Shows whether the effect differs between lightly and
    heavily targeted households.
    """
    return lift.stratified_lift(Inputs(spark, data_dir).scored_households())


def weighted_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lift with inverse propensity weighting, for exposed households and for all households.

    Returns two rows, one per ``population``. Weights are not trimmed, so an effective sample size far below the
    actual size means that a few households dominate the estimate. Scores of exactly 0 or 1 are excluded.
    """
    return weighting.weighted_lift(Inputs(spark, data_dir).scored_households())


def doubly_robust_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute doubly robust lift among exposed households by combining a response model with propensity weights.

    Returns a single row. ``model_lift`` uses the response model alone, and ``lift`` corrects it with the weighted
    controls, so only one of the two models needs to be correctly specified.
    """
    return propensity.doubly_robust_lift(Inputs(spark, data_dir).scored_households())


def covariate_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the balance between exposed and control groups per covariate level, before and after weighting.

    Reports standardized mean differences. By convention the groups are balanced if all are within 0.1 after
    weighting.
    """
    return weighting.covariate_balance(Inputs(spark, data_dir).scored_households())


def matched_covariate_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the remaining imbalance per covariate level after one-to-one matching.

    Reports standardized mean differences, as in ``covariate_balance``.
    """
    pairs_df = pairing.pair_households(
        Inputs(spark, data_dir).scored_households(), carry=COVARIATES
    )
    return weighting.compute_pair_balance(pairs_df)


def raking_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rake the control weights for 20 iterations to match the exposed group's marginal totals on every covariate.

    Returns one row per control. Unlike propensity weights, these target balance directly; a control with a
    covariate level absent from the exposed group gets weight 0.
    """
    return raking.compute_raking_weights(Inputs(spark, data_dir).scored_households())


def campaign_lift_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate lift with 90% and 95% intervals from raw inputs: score, match one-to-one, and bootstrap the pairs.

    Returns one row per channel and one for ``any``, with both the unadjusted ``raw_lift`` and the matched ``lift``.
    Fits the campaign's own propensity model, so no saved scores are needed.
    """
    inputs = Inputs(spark, data_dir)
    households_df = lift_studies.build_study_households(
        inputs.described(), inputs.feeds(), inputs.table("visits")
    )
    return lift_studies.run_matched_study(households_df)
