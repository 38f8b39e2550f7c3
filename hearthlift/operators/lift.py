"""Lift: the response rate of exposed households minus that of unexposed households.

``households`` must have the 0/1 columns ``exposed`` and ``response``, as added by ``response.with_outcomes``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from hearthlift.columns import COVARIATES, ID_COLUMN
from hearthlift.functions.expressions import aggregate_to_rows, named, text, total
from hearthlift.operators.exposure import AUDIENCES
from hearthlift.operators.features import explode_levels
from hearthlift.operators.quantiles import with_quantile_band
from hearthlift.operators.response import Windows


def outcome_count_exprs(
    exposed_predicate: str = "exposed = 1", response: str = "response"
) -> dict[str, str]:
    """Build the four outcome count aggregates. ``exposed_predicate`` can restrict the exposed group to an audience."""
    return {
        "exposed_households": f"count_if({exposed_predicate})",
        "exposed_responders": f"count_if({exposed_predicate} AND {response} = 1)",
        "controls": "count_if(exposed = 0)",
        "control_responders": f"count_if(exposed = 0 AND {response} = 1)",
    }


COUNT_EXPRS = outcome_count_exprs()
RATE_EXPRS = {
    "exposed_response_rate": "try_divide(exposed_responders, exposed_households)",
    "nonexposed_response_rate": "try_divide(control_responders, controls)",
}
RATES_AND_LIFT = (*RATE_EXPRS, "lift")


def outcome_counts(households: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Count exposed households, controls and the responders among each, per group."""
    return households.groupBy(*group_cols).agg(*named(**COUNT_EXPRS))


def with_lift(rates: DataFrame) -> DataFrame:
    """Add ``lift`` to a DataFrame that has both response rate columns."""
    return rates.selectExpr(
        "*", "exposed_response_rate - nonexposed_response_rate AS lift"
    )


def with_rates(counts: DataFrame) -> DataFrame:
    """Add both response rates and ``lift`` to outcome counts. An empty group has a null rate."""
    return with_lift(counts.select("*", *named(**RATE_EXPRS)))


def response_rates(households: DataFrame) -> DataFrame:
    """Compute the response rates of exposed and unexposed households."""
    return households.groupBy("exposed").agg(
        *named(
            households="count(*)",
            responders="sum(response)",
            response_rate="sum(response) / count(*)",
        )
    )


def channel_lift(households: DataFrame) -> DataFrame:
    """Compute each audience's lift over unexposed households, with its standard error."""
    audience_aggs = (
        {"audience": text(name), **outcome_count_exprs(predicate)}
        for name, predicate in AUDIENCES.items()
    )
    variance = " + ".join(
        f"try_divide({rate} * (1 - {rate}), {size})"
        for rate, size in zip(RATE_EXPRS, ("exposed_households", "controls"))
    )
    return with_rates(aggregate_to_rows(households, audience_aggs)).select(
        "audience",
        *named(households="exposed_households"),
        "controls",
        *RATES_AND_LIFT,
        *named(
            relative_lift="try_divide(lift, nonexposed_response_rate)",
            std_error=f"sqrt({variance})",
        ),
    )


def segment_lift(rows: DataFrame, covariates: Sequence[str] = COVARIATES) -> DataFrame:
    """Compute lift for every value of every covariate, counting a household once per distinct value.

    The input must be deduplicated, so that an id has at most one row per covariate combination.
    """
    # Only ids with multiple rows can repeat a value. Null out the other ids so their rows aggregate directly to counts.
    segment_cols = ["covariate", "level_text"]
    outcome_cols = ["exposed", "response"]
    flagged = rows.select(
        "*",
        *named(
            repeated_id=f"IF(count(*) OVER (PARTITION BY {ID_COLUMN}) > 1, {ID_COLUMN}, NULL)"
        ),
    )
    exploded = flagged.select("repeated_id", *outcome_cols, explode_levels(covariates))
    dedup_aggs = {
        name: f"sum(IF(repeated_id IS NULL, {name}, least({name}, 1)))"
        for name in COUNT_EXPRS
    }
    counts = (
        outcome_counts(exploded, [*segment_cols, "repeated_id"])
        .groupBy(*segment_cols)
        .agg(*named(**dedup_aggs))
    )
    return with_rates(counts).select(
        *segment_cols,
        "exposed_households",
        *named(nonexposed_households="controls"),
        *RATES_AND_LIFT,
    )


def reach_and_lift(households: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute reach (the share of households exposed) and lift per group."""
    total_households = "(exposed_households + controls)"
    return with_rates(outcome_counts(households, group_cols)).select(
        *group_cols,
        *named(households=total_households),
        "exposed_households",
        *named(reach=f"exposed_households / {total_households}"),
        *RATES_AND_LIFT,
    )


def window_lift(households: DataFrame, windows: Windows) -> DataFrame:
    """Compute lift for each definition of a qualifying visit. ``households`` must have one response flag per window."""
    window_aggs = (
        {
            "min_minutes": str(min_minutes),
            "max_minutes": str(max_minutes),
            **outcome_count_exprs(response=name),
        }
        for name, (min_minutes, max_minutes) in windows.items()
    )
    return with_rates(aggregate_to_rows(households, window_aggs)).select(
        "min_minutes",
        "max_minutes",
        "exposed_responders",
        *named(nonexposed_responders="control_responders"),
        *RATES_AND_LIFT,
    )


def exact_match_lift(
    households: DataFrame, covariates: Sequence[str] = COVARIATES
) -> DataFrame:
    """Estimate lift among exposed households by exact matching on all covariates."""
    has_both_groups = "exposed_households > 0 AND controls > 0"
    matched_exposed = total("exposed_households", has_both_groups)
    expected_responders = total(
        "exposed_households * (control_responders / controls)", has_both_groups
    )
    estimate = outcome_counts(households, covariates).agg(
        *named(
            cells=f"count_if({has_both_groups})",
            exposed_households=matched_exposed,
            controls=total("controls", has_both_groups),
            unmatched_exposed=total("exposed_households", "controls = 0"),
            exposed_response_rate=f"try_divide({total('exposed_responders', has_both_groups)}, {matched_exposed})",
            nonexposed_response_rate=f"try_divide({expected_responders}, {matched_exposed})",
        )
    )
    return with_lift(estimate)


def stratified_lift(households: DataFrame, strata: int = 5) -> DataFrame:
    """Compute lift within quantile strata of the propensity score ``ps``. Tied scores share a stratum."""
    banded = with_quantile_band(
        outcome_counts(households, ["ps"]),
        "ps",
        "exposed_households + controls",
        strata,
        "stratum",
    )
    counts = banded.groupBy("stratum").agg(
        *named(
            min_ps="min(ps)",
            max_ps="max(ps)",
            **{name: f"sum({name})" for name in COUNT_EXPRS},
        )
    )
    return with_rates(counts).select(
        "stratum", "min_ps", "max_ps", "exposed_households", "controls", *RATES_AND_LIFT
    )
