"""Test both classifiers on held-out rows and against their reference formulas. Toxic examples are synthetic."""

import math
import os
import zlib

import numpy as np
import pyarrow as pa
import pytest

from hearthlift.llm import queries, subword_classifier, toxicity
from hearthlift.llm.samples import Sample, SampleLimits, sample_labelled_texts
from tests.llm import corpora
from tests.llm.corpora import prose
from tests.support import make_df, to_pandas, tuples


@pytest.mark.parametrize(
    ("query", "label", "recall"),
    [
        (queries.toxicity_scores, "toxic", 0.75),
        (queries.quality_scores, "quality", 0.99),
    ],
)
def test_accuracy_on_held_out_documents(spark, query, label, recall):
    corpus_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    held_out_pdf = to_pandas(
        query(spark, corpus_dir)
        .where("held_out")
        .join(queries.read_table(spark, corpus_dir, "labels"), "doc_id")
    )
    positive_rates = held_out_pdf.groupby(label)["predicted"].mean()
    assert positive_rates[1] >= recall and positive_rates[0] <= 0.01


@pytest.mark.parametrize("corpus", ["odd_corpus", "empty_corpus"], indirect=True)
@pytest.mark.parametrize(
    ("query", "folds", "fold", "threshold"),
    [(queries.toxicity_scores, 3, 1, 0.7), (queries.quality_scores, 5, 0, 0.3)],
)
def test_scores_all_rows_without_label_leakage(
    spark, corpus, tmp_path, query, folds, fold, threshold
):
    def is_held_out(doc_id):
        return zlib.crc32(str(doc_id).encode()) % folds == fold

    rows = sorted(tuples(query(spark, corpus)))
    assert [row[:2] for row in rows] == [
        (doc_id, is_held_out(doc_id)) for doc_id in corpora.texts_by_id(corpus)
    ]
    assert all(
        0 <= score <= 1 and predicted == (score >= threshold)
        for _, _, score, predicted in rows
    )

    labels = [
        tuple(row.values())
        for row in corpora.read(corpus, "labels")
        if not is_held_out(row["doc_id"])
    ]
    labels += [(doc_id, 1, 1) for doc_id, held_out, *_ in rows if held_out]
    modified_docs = [
        (doc_id, text, "other", "other", 0)
        for doc_id, text in corpora.texts_by_id(corpus).items()
    ]
    assert (
        sorted(tuples(query(spark, corpora.write(tmp_path, modified_docs, labels))))
        == rows
    )


@pytest.mark.parametrize(
    "fit", [toxicity.fit_toxicity, subword_classifier.fit_subword_classifier]
)
def test_dirty_rows_score_one_half_without_labels(spark, unruly, fit):
    scored_df = fit(unruly, make_df(spark, [(None, 1, 1)], corpora.LABEL_SCHEMA)).score(
        unruly
    )
    assert scored_df.columns == unruly.columns
    assert tuples(scored_df.select("score")) == [(0.5,)] * unruly.count()


def test_sampling_respects_limits_and_ignores_invalid_labels(spark):
    docs_df = spark.range(300).selectExpr(
        "id % 200 AS doc_id", "rpad(doc_id, IF(doc_id % 2 = 0, 10, 100), ' ') AS text"
    )
    labels_df = spark.range(400).selectExpr("id AS doc_id", "id % 2 AS y")
    labels_df = labels_df.union(spark.range(100).selectExpr("id", "1 - id % 2"))
    limits = SampleLimits(rows=20, text_bytes=450)
    sample = sample_labelled_texts(docs_df, labels_df, "y", limits)
    ids = np.array([int(text) for text in sample.texts.to_pylist()])
    assert np.bincount(sample.labels).tolist() == [20, 5]
    assert len(set(ids)) == 25 and ids.min() >= 100 and (ids % 2 == sample.labels).all()
    assert (
        sample_labelled_texts(docs_df.repartition(3), labels_df, "y", limits).texts
        == sample.texts
    )


def test_ftrl_matches_published_per_coordinate_update():
    rng = np.random.default_rng(0)
    config = toxicity.FtrlConfig(l1=4, l2=0.5)
    feature_values = rng.uniform(0.5, 2, 12)
    examples = [
        (feature_ids, int(0 in feature_ids))
        for feature_ids in (rng.choice(12, 4, replace=False) for _ in range(200))
    ]
    z = [0.0] * 12
    n = [0.0] * 12
    intercept = 0.0
    sum_squared_errors = 0.0

    def compute_weight(i):
        denominator = (config.beta + math.sqrt(n[i])) / config.alpha + config.l2
        return (
            0
            if abs(z[i]) <= config.l1
            else -(z[i] - math.copysign(config.l1, z[i])) / denominator
        )

    for feature_ids, label in examples:
        error = (
            1
            / (
                1
                + math.exp(
                    -intercept
                    - sum(compute_weight(i) * feature_values[i] for i in feature_ids)
                )
            )
            - label
        )
        for i in feature_ids:
            gradient = error * feature_values[i]
            z[i] += gradient - (
                math.sqrt(n[i] + gradient**2) - math.sqrt(n[i])
            ) / config.alpha * compute_weight(i)
            n[i] += gradient**2
        sum_squared_errors += error**2
        intercept -= (
            config.alpha / (config.beta + math.sqrt(sum_squared_errors)) * error
        )
    weights, actual_intercept = toxicity.fit_ftrl(
        iter(examples), feature_values, config
    )
    assert [*weights, actual_intercept] == pytest.approx(
        [*map(compute_weight, range(12)), intercept]
    )
    assert weights[0] > 0 and (weights == 0).any()


def test_skip_grams_detect_toxic_word_pairs():
    def make_text(seed):
        phrase = (
            f"you {prose(-seed, 1)} turnip"
            if seed % 2
            else f"turnip {prose(-seed, 1)} you"
        )
        return f"{prose(seed, 30)} {phrase} {prose(seed + 0.5, 30)}"

    model = toxicity.train(
        Sample(pa.array(map(make_text, range(300))), np.arange(300) % 2)
    )
    long_text = prose(0, 20_000)
    scores = model.probabilities(
        pa.array(
            [*map(make_text, range(300, 400)), long_text, make_text(401) + long_text]
        )
    )
    assert (scores.to_numpy() >= 0.7).tolist() == [False, True] * 51
    assert len(model.keys) < 30


def test_stems_generalize_to_unseen_inflections():
    def make_text(seed):
        return f"{prose(seed, 30)} {'turnip' if seed % 2 else 'carrot'}{prose(-seed, 1)} {prose(seed + 0.5, 30)}"

    sample = Sample(pa.array(map(make_text, range(300))), np.arange(300) % 2)
    unseen_texts = pa.array(
        [f"{prose('new', 30)} {word}" for word in ("Turnipöz", "Carrotöz", "tur")]
    )
    assert (
        toxicity.train(sample).probabilities(unseen_texts).to_numpy() >= 0.7
    ).tolist() == [True, False, False]
    assert (
        toxicity.train(sample, toxicity.FeatureConfig(stems=()))
        .probabilities(unseen_texts)
        .unique()
        .to_numpy()
        .size
        == 1
    )


def test_subword_scores_match_softmax_of_mean_embeddings(spark):
    train_texts = [
        prose(seed, 40) if seed % 2 else prose(seed, 40).upper() for seed in range(40)
    ]
    sample = Sample(pa.array(train_texts), np.arange(40) % 2)
    model = subword_classifier.train(
        sample, sgd=subword_classifier.SgdConfig(steps=1_000)
    )
    eval_texts = [
        prose(50),
        prose(50).upper(),
        "again again",
        "again",
        *corpora.EDGE_CASE_TEXTS,
    ]
    expected = []
    for text in eval_texts:
        feature_ids, weights = model.subwords.shares(pa.array([text or ""]))
        exp_logits = np.exp(model.output @ (weights @ model.embeddings[feature_ids]))
        expected.append(exp_logits[1] / exp_logits.sum())
    actual = [
        row.score
        for row in model.score(
            make_df(spark, zip(eval_texts), "text string").coalesce(1)
        ).collect()
    ]
    assert (
        actual == pytest.approx(expected, abs=1e-5)
        and actual[0] > 0.9 > 0.1 > actual[1]
    )
