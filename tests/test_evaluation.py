"""Tests for evaluation metrics against hand-computed and brute-force pairwise results."""

import numpy as np
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator

from hearthlift.functions.expressions import named
from hearthlift.operators.evaluation import (
    error_metric_exprs,
    paired_regression_metrics,
    roc_auc,
    confusion_matrix,
)
from hearthlift.operators.ordering import SLICE_COLUMN
from hearthlift.operators.scores import align_predictions
from hearthlift.queries import households, households_sql
from tests.support import assert_same_rows, make_df, get_physical_plan, sql_rows, tuples

SCORED_SCHEMA = "score double, label int"


def compute_regression_metrics(predictions, targets):
    errors = predictions - targets
    log_errors = np.log1p(predictions) - np.log1p(targets)
    mse = (errors**2).mean()
    return (
        mse,
        np.sqrt(mse),
        mse,
        np.abs(errors).mean(),
        np.sqrt((log_errors**2).mean()),
    )


def test_auc_counts_ties_as_half(spark):
    scored_df = make_df(
        spark,
        [(0.1, 0), (0.4, 0), (0.4, 1), (0.8, 1), (0.9, -1), (None, 1)],
        SCORED_SCHEMA,
    )
    assert tuples(roc_auc(scored_df, "score", "label")) == [(2, 2, 0.875)]


def test_auc_is_null_for_single_class(spark):
    assert tuples(
        roc_auc(make_df(spark, [(0.1, 1)], SCORED_SCHEMA), "score", "label")
    ) == [(1, 0, None)]


def test_auc_matches_spark_ml_without_binning(spark, as_if_large):
    scored_df = spark.range(5_000).selectExpr(
        "pmod(xxhash64(id), 3000) / 3000 AS score", "int(id % 7 < 7 * score) AS label"
    )
    expected = BinaryClassificationEvaluator(
        rawPredictionCol="score", numBins=0
    ).evaluate(scored_df)
    assert roc_auc(scored_df, "score", "label").first().auc == pytest.approx(
        expected, abs=1e-12
    )


def test_score_at_threshold_predicts_negative_class(spark):
    matrix_df = confusion_matrix(
        make_df(spark, [(0.5, 1), (0.51, 1)], SCORED_SCHEMA), "score", "label"
    )
    assert tuples(matrix_df) == [
        (0, 0, 0, None),
        (0, 1, 0, None),
        (1, 0, 1, 0.5),
        (1, 1, 1, 0.5),
    ]


def test_error_metrics_apply_weights_and_skip_null_predictions(spark):
    df = make_df(
        spark,
        [(0.1, 0.3, 2), (0.9, 0.5, 1), (None, 0.5, 5)],
        "guess double, truth double, n int",
    )
    actual = df.agg(*named(**error_metric_exprs("guess", "truth", "n"))).first()
    assert tuple(actual) == pytest.approx(
        compute_regression_metrics(np.array([0.1, 0.1, 0.9]), np.array([0.3, 0.3, 0.5]))
    )


@pytest.mark.parametrize("spread", [0.4, 1e-7])
def test_paired_metrics_with_many_to_many_key(spark, as_if_large, spread):
    rng = np.random.default_rng(0)
    predictions, targets = (
        0.5 + spread * rng.integers(-500, 500, size) / 500 for size in (1_500, 2_000)
    )
    dfs = (
        make_df(spark, [("busy", x) for x in side], "key string, p double")
        for side in (predictions, targets)
    )
    pair_count, *metrics = paired_regression_metrics(*dfs, "p", "key").first()
    assert pair_count == 3_000_000
    assert metrics == pytest.approx(
        compute_regression_metrics(predictions[:, None], targets), rel=1e-6, abs=0
    )


def test_paired_metrics_use_sliced_window_for_skewed_key(spark, as_if_large):
    rng = np.random.default_rng(1)
    values_by_key = {
        "busy": (rng.random(40_000), rng.random(25)),
        "quiet": (rng.random(900), rng.random(800) / 2),
    }
    records = (
        [(key, x) for key in values_by_key for x in values_by_key[key][side]]
        for side in (0, 1)
    )
    metrics_df = paired_regression_metrics(
        *(make_df(spark, side, "key string, p double") for side in records), "p", "key"
    )
    pairs = np.hstack(
        [np.reshape(np.meshgrid(*sides), (2, -1)) for sides in values_by_key.values()]
    )
    assert SLICE_COLUMN in get_physical_plan(metrics_df)
    assert list(metrics_df.first()) == pytest.approx(
        [pairs.shape[1], *compute_regression_metrics(*pairs)], rel=1e-9
    )


def test_row_ids_are_unique_and_align_repartitioned_predictions(
    spark, awkward, as_if_large
):
    indexed_df = households.assign_row_ids(spark, awkward)
    rows = tuples(indexed_df)
    assert_same_rows(
        [row[1:] for row in rows], sql_rows(awkward, households_sql.BUILD_UNIVERSE)
    )
    assert len({row[0] for row in rows if row[0] >= 0}) == len(rows)

    predictions_df = indexed_df.selectExpr(
        "row_id", "home_property_type AS echo"
    ).repartition(3)
    aligned_df = align_predictions(indexed_df, predictions_df, "row_id")
    assert (
        aligned_df.filter("pairing = 'paired' AND echo = home_property_type").count()
        == aligned_df.count()
        == len(rows)
    )
