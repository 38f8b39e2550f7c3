"""Propensity score weighting to make controls comparable to exposed households.

``households`` has one row per id, with its covariates, propensity score ``ps``, ``exposed`` and ``response``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from hearthlift.columns import COVARIATES
from hearthlift.functions.expressions import (
    aggregate_to_rows,
    explode_rows,
    named,
    text,
    total,
)
from hearthlift.operators.features import level_shares
from hearthlift.operators.lift import COUNT_EXPRS

ODDS = "(ps / (1 - ps))"
GROUP_SHARES = {"exposed_share": "exposed", "control_share": "1 - exposed"}

# (exposed weight, control weight) for each target population: the exposed (ATT) and all households (ATE).
POPULATION_WEIGHTS = {"exposed": ("1D", ODDS), "all": ("(1 / ps)", "(1 / (1 - ps))")}


def weighable(households: DataFrame) -> DataFrame:
    """Filter to households with a propensity score strictly between 0 and 1, so that all weights are finite."""
    return households.filter("ps > 0 AND ps < 1")


def weighted_lift(households: DataFrame) -> DataFrame:
    """Estimate inverse propensity weighted lift and effective sample sizes, for exposed and for all households."""

    def build_group_exprs(weight: str, exposed: int) -> tuple[str, str]:
        weight_sum, weighted_response_sum, squared_weight_sum = (
            total(expr, f"exposed = {exposed}")
            for expr in (weight, f"{weight} * response", f"pow({weight}, 2)")
        )
        return (
            f"try_divide({weighted_response_sum}, {weight_sum})",
            f"try_divide(pow({weight_sum}, 2), {squared_weight_sum})",
        )

    def build_estimate_exprs(
        population: str, exposed_weight: str, control_weight: str
    ) -> dict[str, str]:
        exposed_rate, effective_exposed = build_group_exprs(exposed_weight, 1)
        control_rate, effective_controls = build_group_exprs(control_weight, 0)
        return {
            "population": text(population),
            "exposed_response_rate": exposed_rate,
            "nonexposed_response_rate": control_rate,
            "lift": f"{exposed_rate} - {control_rate}",
            "effective_exposed": effective_exposed,
            "effective_controls": effective_controls,
        }

    estimates = (
        build_estimate_exprs(population, *weights)
        for population, weights in POPULATION_WEIGHTS.items()
    )
    return aggregate_to_rows(weighable(households), estimates)


def covariate_balance(
    households: DataFrame, covariates: Sequence[str] = COVARIATES
) -> DataFrame:
    """Compute the groups' standardised difference per covariate level, before and after odds-weighting the controls."""
    weight_exprs = GROUP_SHARES | {"weighted_control_share": f"(1 - exposed) * {ODDS}"}
    difference_exprs = named(
        difference_before=_standardised_difference_sql("control_share"),
        difference_after=_standardised_difference_sql("weighted_control_share"),
    )
    return level_shares(weighable(households), covariates, **weight_exprs).select(
        "*", *difference_exprs
    )


def compute_pair_balance(
    pairs: DataFrame, covariates: Sequence[str] = COVARIATES
) -> DataFrame:
    """Compute the standardised difference per covariate level for matched pairs that include both sides' covariates."""
    unpivot_expr = explode_rows(
        {"exposed": exposed, **{name: f"{side}_{name}" for name in covariates}}
        for side, exposed in (("exposed", "1"), ("control", "0"))
    )
    shares = level_shares(pairs.select(unpivot_expr), covariates, **GROUP_SHARES)
    return shares.select(
        "*", *named(difference=_standardised_difference_sql("control_share"))
    )


def aggregate_outcome_cells(
    households: DataFrame, covariates: Sequence[str] = COVARIATES
) -> DataFrame:
    """Aggregate outcome counts and total control odds per covariate combination, for ``compute_doubly_robust_lift``."""
    odds_exprs = {
        "control_odds": total(ODDS, "exposed = 0"),
        "responder_odds": total(ODDS, "exposed = 0 AND response = 1"),
    }
    return (
        weighable(households)
        .groupBy(*covariates)
        .agg(*named(**COUNT_EXPRS, **odds_exprs))
    )


def compute_doubly_robust_lift(cells: DataFrame, baseline_expr: str) -> DataFrame:
    """Estimate lift among the exposed from ``aggregate_outcome_cells`` and the predicted response without exposure.

    ``model_lift`` relies only on the outcome model's prediction, ``baseline_expr``. ``lift`` subtracts the odds-weighted
    mean residual of the controls, and is consistent if either the outcome model or the propensity model is correct.
    """
    exposed_count = total("exposed_households")
    control_count = total("controls")
    exposed_residual = f"try_divide(sum(exposed_responders - exposed_households * {baseline_expr}), {exposed_count})"
    control_residual = f"try_divide(sum(responder_odds - control_odds * {baseline_expr}), sum(control_odds))"
    return cells.agg(
        *named(
            exposed_households=exposed_count,
            controls=control_count,
            model_lift=f"IF({control_count} > 0, {exposed_residual}, NULL)",
            lift=f"{exposed_residual} - {control_residual}",
        )
    )


def _standardised_difference_sql(comparison_col: str) -> str:
    pooled_stddev = "sqrt((exposed_share * (1 - exposed_share) + control_share * (1 - control_share)) / 2)"
    return f"try_divide(exposed_share - {comparison_col}, {pooled_stddev})"
