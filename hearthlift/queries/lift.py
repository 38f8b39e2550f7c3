"""Queries that compute unadjusted lift by comparing the response of exposed and unexposed households."""

from pyspark.sql import DataFrame, SparkSession

from hearthlift.columns import ID_COLUMN
from hearthlift.operators import lift, timeline
from hearthlift.operators.response import build_household_outcomes, latest_reports
from hearthlift.queries.inputs import Inputs

# Each duration bound of a qualifying visit at 0.5x, 1x and 2x its default.
SENSITIVITY_WINDOWS = {
    f"within_{low}_{high}": (low, high)
    for low in (15, 30, 60)
    for high in (120, 240, 480)
}


def response_rates_by_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the response rates of exposed and unexposed households.

    Each id in the universe is counted once. The difference between the two rates is the unadjusted lift, before any
    correction for targeting bias.
    """
    return lift.response_rates(Inputs(spark, data_dir).households())


def channel_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each channel's lift over the unexposed control group, with its standard error.

    One row per channel and one for ``any``. ``lift`` is the difference in response rates, and ``relative_lift`` is
    that difference divided by the control rate.
    """
    return lift.channel_lift(Inputs(spark, data_dir).households())


def placebo_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each channel's apparent lift in pre-campaign visits, which is entirely due to targeting bias.

    The schema matches ``channel_lift``. A clear lift here means the unadjusted estimates need one of the corrections
    in ``adjustment``. The campaign start is the first day on which cumulative reach among known households exceeds
    1% of its final value, so misdated lines don't shift it. Rates are null if there are no pre-campaign visits.
    """
    inputs = Inputs(spark, data_dir)
    universe = inputs.described()
    feeds = inputs.feeds()
    return timeline.compute_placebo_lift(
        universe,
        feeds,
        inputs.table("visits"),
        timeline.infer_campaign_start(universe, feeds),
    )


def response_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily lift around first exposure to show the onset and duration of the campaign's effect.

    One row per day offset from -14 to 14. Exposed and unexposed households are compared on the same dates.
    ``net_lift`` subtracts the mean pre-exposure lift, which is due to targeting bias.
    """
    inputs = Inputs(spark, data_dir)
    return timeline.compute_response_timeline(
        inputs.described(), inputs.feeds(), inputs.table("visits")
    )


def revised_channel_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each channel's lift from the latest record per visit, so a revision can disqualify a visit.

    The schema matches ``channel_lift``, which counts a visit if any of its records qualifies.
    """
    inputs = Inputs(spark, data_dir)
    latest_visits_df = latest_reports(inputs.table("visits"))
    return lift.channel_lift(
        build_household_outcomes(inputs.described(), inputs.feeds(), latest_visits_df)
    )


def segment_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lift for each household segment defined by a covariate value.

    One row per covariate and value, showing which segments responded most to the campaign. Lift is null where
    either the exposed or the unexposed group is empty.
    """
    inputs = Inputs(spark, data_dir)
    return lift.segment_lift(inputs.with_outcomes(inputs.typed_universe()))


def market_reach_and_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute reach and lift per market, counting a household in every market it is listed in.

    One row per ``dma`` in the household sources, including null. The ``dma`` in the feeds is ignored.
    """
    inputs = Inputs(spark, data_dir)
    household_markets_df = (
        inputs.described("dma")
        .select(ID_COLUMN, "dma")
        .filter(f"{ID_COLUMN} IS NOT NULL")
        .distinct()
    )
    return lift.reach_and_lift(inputs.with_outcomes(household_markets_df), ["dma"])


def duration_window_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lift under nine definitions of a qualifying visit as a sensitivity analysis.

    One row per pair of duration bounds, both inclusive. The default, 30 to 240 minutes, is the middle one.
    """
    return lift.window_lift(
        Inputs(spark, data_dir).households(SENSITIVITY_WINDOWS), SENSITIVITY_WINDOWS
    )
