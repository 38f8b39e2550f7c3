"""Queries that join and evaluate scores saved by previous models."""

from pyspark.sql import DataFrame, SparkSession

from hearthlift.columns import ID_COLUMN
from hearthlift.operators import evaluation, scores
from hearthlift.operators.universe import with_typed_covariates
from hearthlift.queries.inputs import Inputs


def attach_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join saved propensity scores to current household attributes.

    Unscored households are dropped. Those with multiple attribute records or scores get one row per combination.
    """
    inputs = Inputs(spark, data_dir)
    return scores.attach_scores(
        with_typed_covariates(inputs.described()), inputs.table("prior_scores")
    )


def align_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join universe rows to external predictions, flagging unmatched rows on either side.

    Rows are matched by id, never by position. ``pairing`` is ``paired``, ``no_prediction`` or ``no_row``.
    """
    inputs = Inputs(spark, data_dir)
    predictions_df = (
        inputs.records("prescored_lines").selectExpr(ID_COLUMN, "p1 AS ps").distinct()
    )
    return scores.align_predictions(inputs.universe(), predictions_df)


def preview_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 rows of the saved scores, untruncated.

    Rows are ordered by id and then by the remaining columns, so the preview is deterministic.
    """
    return scores.preview(Inputs(spark, data_dir).table("prior_scores"))


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute regression metrics between external probabilities and saved scores for the same households.

    Returns a single row with five error metrics, over all pairs of prediction and saved score that share an id.
    Records with ``p1`` outside [0, 1] are excluded.
    """
    inputs = Inputs(spark, data_dir)
    predictions_df = (
        inputs.records("prescored_lines")
        .filter("p1 BETWEEN 0 AND 1")
        .selectExpr(ID_COLUMN, "p1 AS probability_1")
    )
    return evaluation.paired_regression_metrics(
        predictions_df, inputs.table("prior_scores"), "probability_1"
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact area under the ROC curve for the external scores.

    Returns a single row with the probability that an exposed record scores higher than an unexposed one, counting
    ties as 0.5. Records with an exposure status other than 0 or 1 are excluded.
    """
    auc_df = evaluation.roc_auc(
        Inputs(spark, data_dir).records("prescored_lines"), "p1", "exposurestatus"
    )
    return auc_df.selectExpr("'areaUnderROC' AS metric_name", "*")


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the true and false positive rates at each external score, for threshold selection.

    Returns one row per distinct score. A record is predicted exposed if its score is at least ``threshold``.
    """
    return evaluation.roc_curve(
        Inputs(spark, data_dir).records("prescored_lines"), "p1", "exposurestatus"
    )


def truth_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix for the external scores at a threshold of 0.5.

    Always returns four rows, keyed by ``actual`` and ``predicted``. The predicted label is derived from ``p1``
    because the file's own prediction uses an unknown threshold.
    """
    return evaluation.confusion_matrix(
        Inputs(spark, data_dir).records("prescored_lines"), "p1", "exposurestatus"
    )


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the mean external score with the observed exposure rate in each score decile.

    Returns one row per decile; tied scores share a decile. Propensity weighting is valid only if the scores are
    well calibrated.
    """
    return evaluation.calibration(
        Inputs(spark, data_dir).records("prescored_lines"), "p1", "exposurestatus"
    )
