"""Tests for logistic regression against closed-form results and a Newton's method fit on unaggregated rows."""

import numpy as np
import pandas as pd
import pytest

from hearthlift.columns import COVARIATES, ID_COLUMN
from hearthlift.models.logistic import LogisticModel, fit_logistic
from hearthlift.operators.exposure import with_exposure
from hearthlift.operators.features import Vocabulary
from hearthlift.queries import adjustment, propensity, responses, training_sql
from hearthlift.queries.inputs import Inputs
from tests.support import (
    assert_score_constant_per_group,
    assert_same_rows,
    assert_label_proportions,
    make_df,
    to_pandas,
    sql_rows,
    tuples,
)

FEATURES = list(COVARIATES)


def predict_with_reference_mle(train_pdf, label_col, eval_pdf):
    """Fit a reference model to ``train_pdf`` with damped Newton steps and return probabilities for ``eval_pdf``."""
    design = pd.get_dummies(
        pd.concat([train_pdf, eval_pdf])[FEATURES].astype(str)
    ).to_numpy(float)
    x_train = design[: len(train_pdf)]
    x_eval = design[len(train_pdf) :]
    weights = np.zeros(design.shape[1])
    for _ in range(60):
        fitted = 1 / (1 + np.exp(-x_train @ weights))
        hessian = (x_train.T * (fitted * (1 - fitted))) @ x_train + 1e-6 * np.eye(
            len(weights)
        )
        weights += np.linalg.solve(
            hessian, x_train.T @ (train_pdf[label_col].to_numpy() - fitted)
        )
    return 1 / (1 + np.exp(-x_eval @ weights))


def assert_matches_reference_mle(train_pdf, label_col, scored_pdf):
    """Assert that the predicted probabilities match the reference fit.

    Only compares rows whose feature values all occur with both labels often enough for the MLE to be finite.
    """
    has_support = np.ones(len(scored_pdf), dtype=bool)
    for feature in FEATURES:
        counts = pd.crosstab(train_pdf[feature], train_pdf[label_col])
        has_support &= (
            scored_pdf[feature].isin(counts.index[counts.min(axis=1) >= 10]).to_numpy()
        )
    assert has_support.mean() > 0.5
    assert (
        np.abs(
            scored_pdf["probability_1"]
            - predict_with_reference_mle(train_pdf, label_col, scored_pdf)
        )[has_support].max()
        < 1e-4
    )


def assert_level_means_match(
    pdf, label_col, score_col="probability_1", covariates=FEATURES
):
    for covariate in covariates:
        means = pdf.groupby(covariate)[[label_col, score_col]].mean()
        assert (means[label_col] - means[score_col]).abs().max() < 1e-3


def test_single_covariate_predicts_group_means_with_positive_majority(spark):
    labels = {"a": [1, 1, 1, 0], "": [1, 0, 1, 0, None, None], "c": [1] * 9 + [0]}
    df = make_df(
        spark,
        [(kind, label) for kind in labels for label in labels[kind]],
        "kind string, label int",
    )
    scores = dict(
        tuples(
            fit_logistic(df, "label", ["kind"])
            .score(df)
            .select("kind", "probability_1")
        )
    )
    assert scores == pytest.approx({"a": 0.75, "": 0.5, "c": 0.9}, abs=1e-6)


@pytest.mark.parametrize(
    ("labels", "expected"),
    [([0, 0], 0), ([1, 1], 1), ([None], 0.5), ([0, 1, 1, 1], 0.75)],
)
def test_constant_labels_and_covariates_give_finite_margins(spark, labels, expected):
    df = make_df(spark, [("a", label) for label in labels], "kind string, label int")
    scored_row = fit_logistic(df, "label", ["kind"]).score_in_full(df).first()
    assert np.isfinite(scored_row.raw_1)
    assert scored_row.probability_1 == pytest.approx(expected, abs=1e-6)


def test_scores_derive_from_margin_and_unseen_values_use_most_frequent_level(spark):
    model = LogisticModel(
        Vocabulary({"kind": ["a", "b", "c"]}),
        -np.log(3),
        {"kind": [0, np.log(3), np.log(12)]},
    )
    scored_df = model.score_in_full(make_df(spark, zip("abcz"), "kind string"))
    assert_same_rows(
        tuples(
            scored_df.selectExpr(
                "kind",
                "unseen",
                "raw_0 + raw_1",
                "probability_0",
                "probability_1",
                "prediction",
            )
        ),
        [
            ("a", 0, 0.0, 0.75, 0.25, 0),
            ("b", 0, 0.0, 0.5, 0.5, 0),
            ("c", 0, 0.0, 0.2, 0.8, 1),
            ("z", 1, 0.0, 0.75, 0.25, 0),
        ],
    )


def test_saved_model_round_trips_and_overwrites_existing_model(
    spark, awkward, tmp_path
):
    df = Inputs(spark, awkward).model_rows()
    path = str(tmp_path / "model")
    LogisticModel(Vocabulary({}), 1.0, {}).save(spark, path)
    model = fit_logistic(df, "tvonly")
    model.save(spark, path)
    assert LogisticModel.load(spark, path) == model
    assert spark.read.parquet(path).count() == model.vocabulary.size + 1


@pytest.fixture(scope="module")
def scores(spark, sample):
    return to_pandas(propensity.propensity_scores(spark, sample))


def test_propensity_scores(scores, sample):
    expected = [
        (*row[:7], row[8]) for row in sql_rows(sample, training_sql.MODEL_INPUT)
    ]
    assert_same_rows(
        [row[:8] for row in scores.itertuples(index=False, name=None)], expected
    )
    assert_label_proportions(scores["split"], {"train": 0.8, "validation": 0.2})
    assert_score_constant_per_group(scores, FEATURES, "probability_1")
    train_pdf = scores[scores["split"] == "train"]
    assert_level_means_match(train_pdf, "webonly")
    assert_matches_reference_mle(train_pdf, "webonly", scores)


def test_propensity_auc_matches_pairwise_auc_of_propensity_scores(
    spark, sample, scores
):
    expected = []
    for split, split_pdf in scores.groupby("split"):
        negative, positive = (
            split_pdf.loc[split_pdf["webonly"] == label, "probability_1"].to_numpy()
            for label in (0, 1)
        )
        concordance = (np.sign(positive[:, None] - negative) + 1) / 2
        expected.append(
            (split, len(positive), len(negative), float(concordance.mean()))
        )
    assert_same_rows(tuples(propensity.propensity_auc(spark, sample)), expected)


def test_logistic_effects(spark, sample):
    effects = (
        to_pandas(propensity.logistic_effects(spark, sample))
        .set_index(["covariate", "level_text"])
        .sort_index()
    )
    input_pdf = to_pandas(Inputs(spark, sample).model_rows())
    row_count, treated_rows, margin = effects.loc["intercept", ""]
    assert (row_count, treated_rows) == (len(input_pdf), input_pdf["webonly"].sum())
    for feature in FEATURES:
        levels = effects.loc[feature]
        values = input_pdf[feature].astype(str)
        assert levels["row_count"].to_dict() == values.value_counts().to_dict()
        assert (
            levels["treated_rows"].to_dict()
            == input_pdf.groupby(values)["webonly"].sum().to_dict()
        )
        assert levels.loc[levels["row_count"].idxmax(), "log_odds"] == 0
        margin = margin + values.map(levels["log_odds"])
    assert np.isfinite(effects["log_odds"]).all()
    assert_level_means_match(
        input_pdf.assign(probability_1=1 / (1 + np.exp(-margin))), "webonly"
    )


def test_score_with_saved_logistic(spark, sample):
    inputs = Inputs(spark, sample)
    train_pdf = to_pandas(
        with_exposure(
            inputs.table("prior_scores").drop("probability_1").distinct(),
            inputs.feeds(),
        )
    )
    scored_pdf = to_pandas(propensity.score_with_saved_logistic(spark, sample))
    assert len(scored_pdf) == inputs.typed_universe().count()
    seen = np.all(
        [scored_pdf[feature].isin(train_pdf[feature]) for feature in FEATURES], axis=0
    )
    assert (scored_pdf["unseen"] == ~seen).all() and not seen.all()
    assert_matches_reference_mle(train_pdf, "webonly", scored_pdf)


def test_channel_propensities(spark, sample):
    input_pdf = to_pandas(Inputs(spark, sample).model_rows())
    scored_pdf = to_pandas(propensity.channel_propensities(spark, sample)).merge(
        input_pdf, on=[ID_COLUMN, *FEATURES]
    )
    assert scored_pdf["treatment"].value_counts().to_dict() == dict.fromkeys(
        input_pdf.columns[7:], len(input_pdf)
    )
    for treatment, treatment_pdf in scored_pdf.groupby("treatment"):
        assert (treatment_pdf["treated"] == treatment_pdf[treatment]).all()
        assert_level_means_match(treatment_pdf, "treated")


def test_cross_fitted_propensity(spark, sample):
    scored_pdf = to_pandas(propensity.cross_fitted_propensity(spark, sample))
    assert_score_constant_per_group(scored_pdf, [ID_COLUMN], "fold")
    assert_label_proportions(
        scored_pdf.groupby(ID_COLUMN)["fold"].first(), dict.fromkeys(range(1, 6), 0.2)
    )
    assert scored_pdf["probability_1"].between(0, 1).all()
    for fold, holdout_pdf in scored_pdf.groupby("fold"):
        assert_matches_reference_mle(
            scored_pdf[scored_pdf["fold"] != fold], "webonly", holdout_pdf
        )


def test_response_model_ranks_held_out_rows_better_than_chance(spark, sample):
    scored_pdf = to_pandas(propensity.response_model(spark, sample))
    assert_level_means_match(
        scored_pdf[scored_pdf["split"] == "train"],
        "response",
        "p_response",
        [*FEATURES, "exposed"],
    )
    holdout_pdf = scored_pdf[scored_pdf["split"] != "train"]
    negative, positive = (
        holdout_pdf.loc[holdout_pdf["response"] == label, "p_response"].to_numpy()
        for label in (0, 1)
    )
    assert (positive[:, None] > negative).mean() > 0.55


def test_response_model_round_trips_edge_case_values_through_csv(spark, awkward):
    scored_df = propensity.response_model(spark, awkward)
    labelled_df = (
        responses.label_response(spark, awkward)
        .dropna(subset=FEATURES)
        .select(*scored_df.columns[:-1])
    )
    assert_same_rows(
        tuples(scored_df.where("p_response BETWEEN 0 AND 1").drop("p_response")),
        tuples(labelled_df),
    )


def test_doubly_robust_lift(spark, sample):
    households = to_pandas(adjustment.matching_input(spark, sample)).query("0 < ps < 1")
    predicted_response = predict_with_reference_mle(
        households.query("exposed == 0"), "response", households
    )
    households = households.assign(miss=households["response"] - predicted_response)
    controls = households.query("exposed == 0")
    exposed = households.query("exposed == 1")
    correction = np.average(
        controls["miss"], weights=controls["ps"] / (1 - controls["ps"])
    )
    assert tuple(adjustment.doubly_robust_lift(spark, sample).first()) == pytest.approx(
        (
            len(exposed),
            len(controls),
            exposed["miss"].mean(),
            exposed["miss"].mean() - correction,
        ),
        abs=1e-5,
    )


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        (propensity.propensity_scores, []),
        (propensity.cross_fitted_propensity, []),
        (propensity.logistic_effects, [("intercept", "", 0, 0, 0.0)]),
        (adjustment.doubly_robust_lift, [(0, 0, None, None)]),
    ],
)
def test_empty_tables(spark, empty, query, expected):
    assert tuples(query(spark, empty)) == expected
