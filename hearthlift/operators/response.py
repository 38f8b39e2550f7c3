"""Household campaign response, derived from visit reports."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthlift.columns import CHANNELS, ID_COLUMN, QUALIFYING_MINUTES
from hearthlift.functions.expressions import any_flag, flag, named
from hearthlift.functions.parsing import to_time
from hearthlift.operators.exposure import LINE_FLAGS, get_exposed_ids
from hearthlift.operators.quantiles import approx_percentile_exprs
from hearthlift.operators.skew import SKEW_SAMPLE_FRACTION, find_hot_values, spread_join
from hearthlift.sources.storage import materialize

# Response definitions: map a 0/1 column name to the minimum and maximum qualifying visit duration.
Windows = Mapping[str, tuple[int, int]]
RESPONSE: Windows = {"response": QUALIFYING_MINUTES}


def is_qualifying_visit(minutes: tuple[int, int] = QUALIFYING_MINUTES) -> str:
    """Return a SQL predicate that checks whether a visit's duration is within the inclusive bounds."""
    min_minutes, max_minutes = minutes
    return f"visit_duration_minutes >= {int(min_minutes)} AND visit_duration_minutes <= {int(max_minutes)}"


def qualifying_visits(
    visits: DataFrame, minutes: tuple[int, int] = QUALIFYING_MINUTES
) -> DataFrame:
    """Filter to reports with a non-null household id and a qualifying duration."""
    return visits.filter(f"{ID_COLUMN} IS NOT NULL AND {is_qualifying_visit(minutes)}")


def with_response(
    df: DataFrame, visits: DataFrame, minutes: tuple[int, int] = QUALIFYING_MINUTES
) -> DataFrame:
    """Add ``response``: 1 if the household made any qualifying visit, else 0. Each row is kept exactly once."""
    responders = (
        qualifying_visits(visits, minutes)
        .select(ID_COLUMN)
        .distinct()
        .selectExpr(ID_COLUMN, "1 AS response")
    )
    return spread_join(df, responders, ID_COLUMN, "left").fillna(0, ["response"])


def with_outcomes(
    df: DataFrame, feeds: DataFrame, visits: DataFrame, windows: Windows = RESPONSE
) -> DataFrame:
    """Add the channel flags, ``exposed``, and one response flag per window. Each row is kept exactly once.

    Feeds and visits are reduced to one row per household in a single aggregation, so only one join is needed.
    """
    response_exprs = {
        name: flag(is_qualifying_visit(minutes)) for name, minutes in windows.items()
    }
    overall_bounds = (
        min(low for low, _ in windows.values()),
        max(high for _, high in windows.values()),
    )
    events = feeds.select(ID_COLUMN, *named(**LINE_FLAGS)).unionByName(
        qualifying_visits(visits, overall_bounds).select(
            ID_COLUMN, *named(**response_exprs)
        ),
        allowMissingColumns=True,
    )
    flag_cols = [*CHANNELS, *response_exprs]
    outcomes = events.groupBy(ID_COLUMN).agg(
        *named(**{name: f"max({name})" for name in flag_cols})
    )
    return (
        df.join(outcomes, ID_COLUMN, "left")
        .fillna(0, flag_cols)
        .select("*", *named(exposed=any_flag(CHANNELS)))
    )


def build_household_outcomes(
    universe: DataFrame,
    feeds: DataFrame,
    visits: DataFrame,
    windows: Windows = RESPONSE,
) -> DataFrame:
    """Return one row per non-null id in the universe, with the columns added by ``with_outcomes``."""
    return with_outcomes(
        universe.select(ID_COLUMN).filter(f"{ID_COLUMN} IS NOT NULL").distinct(),
        feeds,
        visits,
        windows,
    )


def summarize_visits(
    visits: DataFrame, minutes: tuple[int, int] = QUALIFYING_MINUTES
) -> DataFrame:
    """Summarize each household's qualifying visits and the reports rejected by the duration filter.

    Reports are partitioned by household, so one task reduces them to a single row of totals. An initial sampling
    pass over the ids detects skew: hot households are salted by visit id, and hot visits are pre-aggregated map-side.
    """
    min_minutes, max_minutes = minutes
    count_conditions = {
        "reports": "true",
        "too_short": f"visit_duration_minutes < {int(min_minutes)}",
        "too_long": f"visit_duration_minutes > {int(max_minutes)}",
        "no_duration": "visit_duration_minutes IS NULL",
    }
    is_qualifying = is_qualifying_visit(minutes)
    reports = visits.filter(f"{ID_COLUMN} IS NOT NULL").select(
        ID_COLUMN,
        "visit_id",
        "visit_duration_minutes",
        *named(start=f"IF({is_qualifying}, visit_ts, NULL)"),
    )
    hot_household_ids, hot_visit_ids = find_hot_values(
        reports.select(ID_COLUMN, "visit_id").sample(SKEW_SAMPLE_FRACTION, seed=0)
    )
    is_hot_visit = F.col("visit_id").isin(hot_visit_ids).eqNullSafe(True)

    flag_exprs = {name: flag(condition) for name, condition in count_conditions.items()}
    partial_counts = _mask_duplicate_visit_ids(
        reports.filter(~is_hot_visit), is_qualifying, hot_household_ids
    ).select(
        ID_COLUMN,
        "visit_id",
        *named(**flag_exprs, kept=is_qualifying, earliest="start", latest="start"),
    )
    if hot_visit_ids:
        count_exprs = {
            name: f"count_if({condition})"
            for name, condition in count_conditions.items()
        }
        visit_aggs = named(
            **count_exprs,
            kept=f"any({is_qualifying})",
            earliest="min(start)",
            latest="max(start)",
        )
        partial_counts = partial_counts.unionByName(
            reports.filter(is_hot_visit).groupBy(ID_COLUMN, "visit_id").agg(*visit_aggs)
        )
    return partial_counts.groupBy(ID_COLUMN).agg(
        *named(
            **{name: f"sum({name})" for name in count_conditions},
            visit_count="count(visit_id)",
            qualifying_visits="count(IF(kept, visit_id, NULL))",
            first_qualifying_ts="min(earliest)",
            last_qualifying_ts="max(latest)",
        )
    )


def _mask_duplicate_visit_ids(
    reports: DataFrame, is_preferred: str, hot_household_ids: list[str]
) -> DataFrame:
    """Repartition by household and keep ``visit_id`` on only one report per visit, ranking ``is_preferred`` first."""
    # Always treat the empty id as hot. Without any salt, the sort tasks would also hold the final aggregation state.
    salted_reports = reports.withColumn(
        "_salt",
        F.when(F.col(ID_COLUMN).isin("", *hot_household_ids), F.col("visit_id")),
    )
    rank_expr = f"row_number() OVER (PARTITION BY visit_id, {ID_COLUMN}, _salt ORDER BY {flag(is_preferred)} DESC)"
    return salted_reports.repartition(ID_COLUMN, "_salt").withColumn(
        "visit_id", F.expr(f"IF({rank_expr} = 1, visit_id, NULL)")
    )


def latest_reports(visits: DataFrame) -> DataFrame:
    """Return the last received report per visit. Break ties by greatest duration, start time and id, nulls last."""
    latest_expr = (
        f"max(struct(received_ts, visit_duration_minutes, visit_ts, {ID_COLUMN}))"
    )
    output_cols = (ID_COLUMN, "visit_duration_minutes", "visit_ts", "received_ts")
    return (
        visits.groupBy("visit_id")
        .agg(*named(latest=latest_expr))
        .select("visit_id", *(f"latest.{name}" for name in output_cols))
    )


def compute_post_exposure_response(
    universe: DataFrame,
    feeds: DataFrame,
    visits: DataFrame,
    minutes: tuple[int, int] = QUALIFYING_MINUTES,
) -> DataFrame:
    """Return each exposed household's first exposure, first qualifying visit at or after it, and prior-visit flag."""
    exposures = materialize(
        feeds.groupBy(ID_COLUMN)
        .agg(*named(first_exposed_ts=f"min({to_time('first_exposed_ts')})"))
        .filter("first_exposed_ts IS NOT NULL")
        .join(universe.select(ID_COLUMN).distinct(), ID_COLUMN)
    )
    visit_starts = (
        qualifying_visits(visits, minutes)
        .filter("visit_ts IS NOT NULL")
        .select(ID_COLUMN, "visit_ts")
    )
    first_visits = (
        spread_join(visit_starts, exposures, ID_COLUMN)
        .groupBy(ID_COLUMN)
        .agg(
            *named(
                first_visit_ts="min(IF(visit_ts >= first_exposed_ts, visit_ts, NULL))",
                earliest="min(visit_ts)",
            )
        )
    )
    return exposures.join(first_visits, ID_COLUMN, "left").select(
        ID_COLUMN,
        "first_exposed_ts",
        "first_visit_ts",
        *named(
            seconds_to_visit="bigint(first_visit_ts - first_exposed_ts)",
            response=flag("first_visit_ts IS NOT NULL"),
            visited_before=flag("earliest < first_exposed_ts"),
        ),
    )


def estimate_duration_percentiles(visits: DataFrame, feeds: DataFrame) -> DataFrame:
    """Return the range and approximate percentiles of reported visit durations, by exposure status."""
    reports = visits.filter("visit_duration_minutes IS NOT NULL").select(
        ID_COLUMN, "visit_duration_minutes"
    )
    quantiles = {"p05": 0.05, "q1": 0.25, "q2": 0.5, "q3": 0.75, "p95": 0.95}
    flagged_reports = spread_join(
        reports, get_exposed_ids(feeds), ID_COLUMN, "left"
    ).fillna(0, ["exposed"])
    return flagged_reports.groupBy("exposed").agg(
        *named(
            reports="count(*)",
            minimum="min(visit_duration_minutes)",
            maximum="max(visit_duration_minutes)",
            **approx_percentile_exprs("visit_duration_minutes", quantiles),
        )
    )
