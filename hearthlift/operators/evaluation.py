"""Exact evaluation metrics for classification and regression."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from hearthlift.columns import ID_COLUMN
from hearthlift.functions.expressions import (
    aggregate_to_rows,
    double,
    flag,
    named,
    total,
)
from hearthlift.operators.ordering import running_totals, running_totals_per_key
from hearthlift.operators.quantiles import with_quantile_band


def class_counts(
    scored_df: DataFrame, score: str, label: str, group: Sequence[str] = ()
) -> DataFrame:
    """Count positives and negatives per distinct ``score``, ignoring null scores and labels other than 0 or 1."""
    return (
        scored_df.filter(f"{label} IN (0, 1) AND {score} IS NOT NULL")
        .groupBy(*group, *named(score=score))
        .agg(
            *named(
                positives=f"count_if({label} = 1)", negatives=f"count_if({label} = 0)"
            )
        )
    )


def roc_auc(
    scored_df: DataFrame, score: str, label: str, group: Sequence[str] = ()
) -> DataFrame:
    """Compute ROC AUC: the fraction of positive-negative pairs where the positive scores higher. Ties count as half.

    Pairs are counted with a running total over the distinct scores, without a cross join or binning.
    """
    cumulative_df = running_totals(
        class_counts(scored_df, score, label, group),
        group,
        ["score"],
        negatives="negatives",
    )
    u_statistic = "sum(positives * (negatives_before + negatives / 2))"
    return cumulative_df.groupBy(*group).agg(
        *named(
            positives=total("positives"),
            negatives=total("negatives"),
            auc=f"try_divide({u_statistic}, double(sum(positives)) * sum(negatives))",
        )
    )


def roc_curve(scored_df: DataFrame, score: str, label: str) -> DataFrame:
    """Return true and false positive counts and rates, using each distinct score as an inclusive threshold."""
    counts_df = class_counts(scored_df, score, label)
    return running_totals(
        counts_df, [], ["score"], positives="positives", negatives="negatives"
    ).select(
        *named(
            threshold="score",
            true_positives="positives_total - positives_before",
            false_positives="negatives_total - negatives_before",
            true_positive_rate="try_divide(positives_total - positives_before, positives_total)",
            false_positive_rate="try_divide(negatives_total - negatives_before, negatives_total)",
        )
    )


def confusion_matrix(
    scored_df: DataFrame, score: str, label: str, threshold: float = 0.5
) -> DataFrame:
    """Return the confusion matrix as four rows. Scores above the threshold are classified as 1."""
    prediction_expr = flag(f"{score} > {double(threshold)}")

    def build_cell(actual: int, predicted: int) -> dict[str, str]:
        count = f"count_if({label} = {actual} AND {prediction_expr} = {predicted})"
        share = f"try_divide({count}, count_if({label} = {actual}))"
        return {
            "actual": str(actual),
            "predicted": str(predicted),
            "line_count": count,
            "share_of_actual": share,
        }

    return aggregate_to_rows(
        scored_df,
        (build_cell(actual, predicted) for actual in (0, 1) for predicted in (0, 1)),
    )


def calibration(scored_df: DataFrame, score: str, label: str) -> DataFrame:
    """Return the mean score and observed positive rate for each score decile."""
    counts_df = class_counts(scored_df, score, label).selectExpr(
        "*", "positives + negatives AS lines"
    )
    return (
        with_quantile_band(counts_df, "score", "lines", 10, "decile")
        .groupBy("decile")
        .agg(
            *named(
                line_count="sum(lines)",
                positives="sum(positives)",
                min_score="min(score)",
                max_score="max(score)",
                mean_score="sum(score * lines) / sum(lines)",
                observed_rate="sum(positives) / sum(lines)",
            )
        )
    )


def error_metric_exprs(
    prediction: str, target: str, weight: str = "1"
) -> dict[str, str]:
    """Return aggregate expressions for the five regression error metrics. Rows with a null prediction are skipped."""

    def weighted_mean(error: str) -> str:
        return f"try_divide(sum({weight} * {error}), sum(IF({error} IS NULL, NULL, {weight})))"

    return _derive_error_metrics(
        mse=weighted_mean(f"pow({prediction} - {target}, 2)"),
        mae=weighted_mean(f"abs({prediction} - {target})"),
        msle=weighted_mean(f"pow(log1p({prediction}) - log1p({target}), 2)"),
    )


def regression_metrics(
    scored_df: DataFrame, prediction: str, target: str, group: Sequence[str] = ()
) -> DataFrame:
    """Compute ``row_count`` and the five error metrics per group."""
    return scored_df.groupBy(*group).agg(
        *named(row_count="count(*)", **error_metric_exprs(prediction, target))
    )


def paired_regression_metrics(
    predictions: DataFrame, targets: DataFrame, value: str, key: str = ID_COLUMN
) -> DataFrame:
    """Compute the five error metrics over all prediction-target pairs that share a key.

    This avoids a many-to-many join, so keys duplicated on both sides cause no row explosion. Squared errors
    are derived from each side's mean and variance. For absolute errors, a value is added once for each smaller
    value on the other side and subtracted once for each larger one.
    """
    combined_df = predictions.selectExpr(
        key, f"{value} AS value", "true AS predicted"
    ).unionByName(targets.selectExpr(key, f"{value} AS value", "false AS predicted"))
    counts_df = (
        combined_df.filter(f"{key} IS NOT NULL AND value IS NOT NULL")
        .groupBy(key, "value")
        .agg(*named(p="count_if(predicted)", t="count_if(NOT predicted)"))
    )

    def sum_squared_errors(x: str) -> str:
        cross_term = f"2 * sum(p * {x}) * sum(t * {x})"
        return f"greatest(sum(t) * sum(p * {x} * {x}) + sum(p) * sum(t * {x} * {x}) - {cross_term}, 0)"

    def net_count_below(side: str) -> str:
        return f"double(2 * {side}_before + {side} - {side}_total)"

    # Subtract each key's mean to avoid catastrophic cancellation in the sums of squares when errors are small.
    key_mean = "mass_total / (p_total + t_total)"
    per_key_df = (
        running_totals_per_key(
            counts_df, key, ["value"], p="p", t="t", mass="(p + t) * value"
        )
        .select(
            "*",
            *named(
                deviation=f"value - {key_mean}",
                log_deviation=f"log1p(value) - log1p({key_mean})",
            ),
        )
        .groupBy(key)
        .agg(
            *named(
                pairs="sum(p) * sum(t)",
                absolute=f"sum(deviation * (p * {net_count_below('t')} + t * {net_count_below('p')}))",
                squared=sum_squared_errors("deviation"),
                squared_log=sum_squared_errors("log_deviation"),
            )
        )
    )

    def mean(error: str) -> str:
        return f"try_divide(sum({error}), sum(pairs))"

    metrics = _derive_error_metrics(
        mse=mean("squared"), mae=mean("absolute"), msle=mean("squared_log")
    )
    return per_key_df.agg(*named(pairs=total("pairs"), **metrics))


def _derive_error_metrics(mse: str, mae: str, msle: str) -> dict[str, str]:
    return {
        "mse": mse,
        "rmse": f"sqrt({mse})",
        "mean_residual_deviance": mse,
        "mae": mae,
        "rmsle": f"sqrt({msle})",
    }
