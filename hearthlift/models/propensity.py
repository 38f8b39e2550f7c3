"""Propensity and response models. Materialize inputs first, as they are read twice: to fit and to score."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from hearthlift.columns import COVARIATES, DEFAULT_SEED, ID_COLUMN
from hearthlift.functions.expressions import explode_rows, named, text
from hearthlift.functions.randomness import uniform_choice
from hearthlift.models.logistic import (
    INTERCEPT,
    fit_logistic,
    fit_logistic_models,
    fit_to_cells,
    sigmoid,
)
from hearthlift.operators import weighting
from hearthlift.operators.features import level_totals
from hearthlift.sources.storage import materialize

TREATMENT = "webonly"
FOLDS = 5


def mask_label_to_train_split(label: str) -> str:
    """Return a label expression that is null outside the train split, excluding those rows from fitting."""
    return f"IF(split = 'train', {label}, NULL)"


def with_treatment_propensities(df: DataFrame, treatments: Sequence[str]) -> DataFrame:
    """Return one row per input row and treatment, with its ``treated`` flag and propensity ``probability_1``."""
    models = fit_logistic_models(df, treatments)
    scores = explode_rows(
        {
            "treatment": text(treatment),
            "treated": treatment,
            "probability_1": sigmoid(model.log_odds),
        }
        for treatment, model in zip(treatments, models)
    )
    return models[0].vocabulary.with_indices(df).select(ID_COLUMN, *COVARIATES, scores)


def with_cross_fitted_propensity(
    df: DataFrame,
    treatment: str = TREATMENT,
    num_folds: int = FOLDS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Assign a ``fold`` by household ID and add ``probability_1`` from a model fitted on the other folds."""
    if num_folds < 2:
        raise ValueError("Cross-fitting needs at least two folds")
    folds_df = df.select(
        "*", *named(fold=f"1 + {uniform_choice(num_folds, [ID_COLUMN], seed, 'fold')}")
    )
    fold_ids = range(1, num_folds + 1)
    models = fit_logistic_models(
        folds_df, [f"IF(fold <> {fold}, {treatment}, NULL)" for fold in fold_ids]
    )
    cases = " ".join(
        f"WHEN {fold} THEN {model.log_odds}" for fold, model in zip(fold_ids, models)
    )
    scores = named(probability_1=sigmoid(f"CASE fold {cases} END"))
    return (
        models[0].vocabulary.with_indices(folds_df).select(*folds_df.columns, *scores)
    )


def effects(df: DataFrame, treatment: str = TREATMENT) -> DataFrame:
    """Return the row count, treated count and fitted ``log_odds`` per covariate level, plus an intercept row."""
    count_exprs = {
        "row_count": "count(*)",
        "treated_rows": f"count_if({treatment} = 1)",
    }
    cells = materialize(df.groupBy(*COVARIATES).agg(*named(**count_exprs)))
    [model] = fit_to_cells(cells, [("treated_rows", "row_count - treated_rows")])
    cells_with_intercept = cells.select("*", *named(**{INTERCEPT: "''"}))
    level_counts = level_totals(
        cells_with_intercept,
        [INTERCEPT, *COVARIATES],
        **{name: name for name in count_exprs},
    )
    effects_df = model.coefficients(df.sparkSession).join(
        level_counts, ["covariate", "level_text"], "left"
    )
    return effects_df.fillna(0, list(count_exprs)).select(
        "covariate", "level_text", *count_exprs, "log_odds"
    )


def with_response_probability(df: DataFrame) -> DataFrame:
    """Add ``p_response`` from a model of ``response`` on the covariates and ``exposed``, fitted on the train split."""
    return fit_logistic(
        df, mask_label_to_train_split("response"), [*COVARIATES, "exposed"]
    ).score(df, "p_response")


def doubly_robust_lift(households: DataFrame) -> DataFrame:
    """Fit a response model on the controls and combine it with propensity weights. The input is read once."""
    cells = materialize(weighting.aggregate_outcome_cells(households))
    [model] = fit_to_cells(
        cells, [("control_responders", "controls - control_responders")]
    )
    return weighting.compute_doubly_robust_lift(
        model.score(cells, "expected"), "expected"
    )
