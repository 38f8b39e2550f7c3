"""Queries that fit logistic regression models of exposure and response."""

from pyspark.sql import DataFrame, SparkSession

from hearthlift.columns import CHANNELS, COVARIATES, ID_COLUMN
from hearthlift.models import propensity
from hearthlift.models.logistic import LogisticModel, fit_logistic
from hearthlift.models.propensity import TREATMENT
from hearthlift.operators.evaluation import roc_auc
from hearthlift.operators.exposure import with_exposure
from hearthlift.operators.universe import is_complete
from hearthlift.plans.households import read_response_exports, run_response
from hearthlift.plans.scoring import run_propensity, split_and_score
from hearthlift.queries.inputs import Inputs
from hearthlift.sources.storage import materialize


def propensity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a web-only propensity model on 80% of the households, report its metrics and score all households.

    One row per model input row, with its ``split`` and ``probability_1``. All covariates are treated as categorical.
    The train split's scores are saved as the forest's training table.
    """
    inputs = Inputs(spark, data_dir)
    return run_propensity(
        spark, inputs.saved_exposure(), inputs.new_table("propensity_scores")
    ).rows


def propensity_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ROC AUC of the propensity scores on the train and holdout splits.

    One row per split. An AUC near 0.5 indicates little targeting on these covariates, and a gap between the splits
    indicates overfitting.
    """
    return roc_auc(
        split_and_score(Inputs(spark, data_dir).model_rows()),
        "probability_1",
        TREATMENT,
        ["split"],
    )


def logistic_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each covariate level's effect on the log-odds of web-only exposure, relative to the most frequent level.

    One row per covariate level and one for the intercept, fitted on all rows. Interpret ``log_odds`` alongside
    ``row_count``: a rare level with only one outcome class gets an extreme coefficient.
    """
    return propensity.effects(Inputs(spark, data_dir).model_rows())


def score_with_saved_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a model on the prior campaign's households, then load it and score the current universe.

    One row per typed universe row, with the margin and probability of both classes and a 0/1 ``prediction``.
    ``unseen`` flags rows with a category not seen in training.
    """
    inputs = Inputs(spark, data_dir)
    train_df = with_exposure(
        inputs.table("prior_scores").select(ID_COLUMN, *COVARIATES).distinct(),
        inputs.feeds(),
    )
    path = inputs.new_folder("logistic_model")
    fit_logistic(train_df, TREATMENT).save(spark, path)
    return LogisticModel.load(spark, path).score_in_full(inputs.typed_universe())


def channel_propensities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each household's propensity score for each of the three channels and for any exposure.

    Four rows per model input row, one per ``treatment``. Each treatment has a separate model, since channels are
    targeted differently.
    """
    df = materialize(Inputs(spark, data_dir).model_rows())
    return propensity.with_treatment_propensities(df, [*CHANNELS, "exposurestatus"])


def cross_fitted_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute out-of-fold propensity scores using five-fold cross-fitting.

    Folds are assigned by household id. Unlike in-sample scores, these cannot leak the household's own exposure
    label.
    """
    return propensity.with_cross_fitted_propensity(
        materialize(
            Inputs(spark, data_dir)
            .model_rows()
            .select(ID_COLUMN, *COVARIATES, TREATMENT)
        )
    )


def response_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model the probability of a qualifying visit on the exported train split, and score all three exported splits.

    One row per labelled row whose covariates all parse. ``p_response`` comes from a logistic regression on
    the covariates and ``exposed``.
    """
    inputs = Inputs(spark, data_dir)
    export_dir = inputs.new_folder("response_csv")
    run_response(spark, inputs.saved_exposure(), inputs.view("visits"), export_dir)
    df = read_response_exports(spark, export_dir).filter(is_complete())
    return propensity.with_response_probability(
        materialize(df.select(ID_COLUMN, *COVARIATES, "exposed", "response", "split"))
    )
