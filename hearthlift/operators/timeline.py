"""Lift over time: around each household's first exposure, and before the campaign began."""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthlift.columns import ID_COLUMN
from hearthlift.functions.expressions import double, named, total
from hearthlift.functions.parsing import to_time
from hearthlift.operators.lift import channel_lift, with_lift
from hearthlift.operators.response import build_household_outcomes, qualifying_visits
from hearthlift.sources.storage import materialize

DAYS_AROUND = 14

# Fraction of first exposures that can be misdated without shifting the inferred campaign start.
EARLY_OUTLIER_SHARE = 0.01


def get_first_exposure_dates(universe: DataFrame, feeds: DataFrame) -> DataFrame:
    """Return the universe's households with a valid ``first_day`` of exposure, plus controls, for which it is null."""
    exposures = feeds.groupBy(ID_COLUMN).agg(
        *named(first_day=f"date(min({to_time('first_exposed_ts')}))", exposed="true")
    )
    households = (
        universe.select(ID_COLUMN)
        .filter(f"{ID_COLUMN} IS NOT NULL")
        .distinct()
        .join(exposures, ID_COLUMN, "left")
    )
    return households.filter("exposed IS NULL OR first_day IS NOT NULL").drop("exposed")


def compute_response_timeline(
    universe: DataFrame,
    feeds: DataFrame,
    visits: DataFrame,
    days_around: int = DAYS_AROUND,
) -> DataFrame:
    """Compute the exposed visit rate per ``day_offset`` from first exposure, and the control rate on the same dates.

    ``net_lift`` subtracts the mean pre-exposure lift. Households are aggregated into *cohorts* by first exposure date,
    and controls into daily visitor counts, so the size of every downstream table is bounded by the date range.
    """
    households = materialize(get_first_exposure_dates(universe, feeds))
    visit_days = (
        qualifying_visits(visits)
        .filter("visit_ts IS NOT NULL")
        .select(ID_COLUMN, *named(day="date(visit_ts)"))
    )
    daily_visitors = materialize(
        visit_days.distinct()
        .join(households, ID_COLUMN)
        .groupBy("first_day", "day")
        .count()
    )
    num_controls = households.filter("first_day IS NULL").count()

    offset_expr = (
        f"explode(sequence({-int(days_around)}, {int(days_around)})) AS day_offset"
    )
    cohorts = (
        households.filter("first_day IS NOT NULL")
        .groupBy("first_day")
        .agg(*named(members="count(*)"))
    )
    cohort_days = (
        cohorts.selectExpr("*", offset_expr)
        .selectExpr("*", "first_day + day_offset AS day")
        .join(
            daily_visitors.selectExpr("first_day", "day", "count AS own"),
            ["first_day", "day"],
            "left",
        )
        .join(
            daily_visitors.filter("first_day IS NULL").selectExpr(
                "day", "count AS others"
            ),
            "day",
            "left",
        )
        .unionByName(
            households.sparkSession.range(1).selectExpr(offset_expr),
            allowMissingColumns=True,
        )
    )
    control_visitors = total("double(members) * others")
    rates = cohort_days.groupBy("day_offset").agg(
        *named(
            households=total("members"),
            visitors=total("own"),
            exposed_response_rate="try_divide(visitors, households)",
            nonexposed_response_rate=f"try_divide({control_visitors}, households * {double(num_controls)})",
        )
    )
    return with_lift(rates).selectExpr(
        "*", "lift - avg(IF(day_offset < 0, lift, NULL)) OVER () AS net_lift"
    )


def infer_campaign_start(
    universe: DataFrame, feeds: DataFrame, outlier_share: float = EARLY_OUTLIER_SHARE
) -> date | None:
    """Return the first day cumulative reach in the universe exceeds one household and ``outlier_share`` of total reach."""
    daily_counts = (
        get_first_exposure_dates(universe, feeds)
        .filter("first_day IS NOT NULL")
        .groupBy("first_day")
        .count()
    )
    # The unpartitioned window is safe because there is only one row per calendar day.
    has_started = f"sum(count) OVER (ORDER BY first_day) > greatest(1, {double(outlier_share)} * sum(count) OVER ())"
    return (
        daily_counts.selectExpr(f"IF({has_started}, first_day, NULL) AS day")
        .selectExpr("min(day)")
        .first()[0]
    )


def compute_placebo_lift(
    universe: DataFrame,
    feeds: DataFrame,
    visits: DataFrame,
    campaign_start: date | datetime | None,
) -> DataFrame:
    """Compute ``channel_lift`` from visits that began before ``campaign_start``, which no ad can have caused.

    Without a start date or any qualifying visit before it, targeting bias cannot be measured and all rates are null.
    """
    is_pre_campaign = (
        f"visit_ts < TIMESTAMP_NTZ '{campaign_start.isoformat()}'"
        if campaign_start
        else "false"
    )
    pre_campaign_visits = qualifying_visits(visits).filter(is_pre_campaign)
    lifts = channel_lift(build_household_outcomes(universe, feeds, pre_campaign_visits))
    null_metrics = {
        name: F.lit(None).cast(dtype)
        for name, dtype in lifts.dtypes
        if dtype == "double"
    }
    return lifts.withColumns(null_metrics) if pre_campaign_visits.isEmpty() else lifts
