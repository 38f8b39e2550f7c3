"""Toxicity scoring with logistic regression on hashed word n-grams and skip-grams, trained with FTRL-proximal.

FTRL-proximal (McMahan et al., 2013) uses per-feature learning rates, and its L1 penalty keeps most weights at
exactly zero. The resulting sparse model is small enough to ship with each task, so scoring needs no shuffle.
Features are binary (present or absent), so an insult is not diluted by a long text. Hashes keep all 64 bits to
prevent long texts from matching toxic features through hash collisions.

Both classes are weighted equally in training. A null or empty text is scored from the intercept alone, and a model
trained without labelled texts scores everything 0.5. Each row is scored independently, using only its text.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from hearthlift.llm.arrays import (
    hash_to_buckets,
    combine_hashes,
    hash_texts,
    offsets,
    terms,
    chunk_texts,
)
from hearthlift.llm.frames import make_text_udf, clean_text
from hearthlift.llm.samples import LABELS, Sample, SampleLimits, sample_labelled_texts

_COUNTER_BITS = 25
_FILTER_BITS = 20


@dataclass(frozen=True)
class FeatureConfig:
    """Feature settings: lowercase n-grams of up to ``longest`` words, and skip-grams with gaps of up to ``skips`` words.

    Each word also produces a prefix for every length in ``stems`` that does not exceed its own. This lets the model
    generalise across inflected forms in any language that inflects with suffixes.
    """

    longest: int = 2
    skips: int = 2
    stems: tuple[int, ...] = (4, 5, 6)

    def occurrences(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the row indices and hashes of all feature occurrences, one pair of arrays per feature type."""
        tokens = terms(texts)
        rows = tokens.rows
        word_hashes = hash_texts(tokens.vocabulary)[tokens.ids]
        yield rows, word_hashes
        lengths = pc.utf8_length(tokens.vocabulary).to_numpy()[tokens.ids]
        for length in self.stems:
            stems = pc.utf8_slice_codeunits(
                tokens.vocabulary, 0, length
            ).dictionary_encode()
            stem_hashes = combine_hashes(hash_texts(stems.dictionary), 0)[
                stems.indices.to_numpy()
            ]
            long_enough = lengths >= length
            yield rows[long_enough], stem_hashes[tokens.ids[long_enough]]
        ngrams = word_hashes
        for distance in range(1, self.longest):
            ngrams = combine_hashes(ngrams[:-1], word_hashes[distance:])
            same_row = rows[distance:] == rows[:-distance]
            yield rows[distance:][same_row], ngrams[same_row]
        salted_hashes = combine_hashes(word_hashes, 1)
        for distance in range(2, self.skips + 2):
            same_row = rows[distance:] == rows[:-distance]
            yield rows[distance:][same_row], combine_hashes(
                salted_hashes[:-distance], word_hashes[distance:]
            )[same_row]

    def per_text(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the distinct feature hashes of each text."""
        for chunk in chunk_texts(texts):
            rows, hashes = map(np.concatenate, zip(*self.occurrences(texts[chunk])))
            bounds = offsets(np.bincount(rows, minlength=chunk.stop - chunk.start))
            for features in np.split(
                hashes[np.argsort(rows, kind="stable")], bounds[1:-1]
            ):
                yield pa.array(features).unique().to_numpy()


@dataclass(frozen=True)
class FtrlConfig:
    """Training settings: ``steps`` updates with per-feature rates ``alpha / (beta + sqrt(sum of squared gradients))``.

    A feature is included only if a counting filter finds it in at least ``min_texts`` texts of the ``sample``. Its
    value is its absolute log-count ratio between the classes (Wang and Manning, 2012), with additive ``smoothing``,
    so that L1 first drops the features common to both classes.
    """

    alpha: float = 0.3
    beta: float = 1.0
    l1: float = 8.0
    l2: float = 0.0
    steps: int = 12_000
    min_texts: int = 3
    smoothing: float = 4.0
    sample: SampleLimits = SampleLimits(rows=5_000, text_bytes=10_000_000)


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse logistic regression model: sorted feature hashes, their non-zero weights, and the intercept."""

    features: FeatureConfig
    keys: np.ndarray
    weights: np.ndarray
    intercept: float

    def score(
        self, docs: DataFrame, text: str = "text", output_col: str = "score"
    ) -> DataFrame:
        """Add a column with each text's probability of being toxic."""
        return docs.withColumn(
            output_col, make_text_udf(self.probabilities, "double")(clean_text(text))
        )

    def probabilities(self, texts: pa.Array) -> pa.Array:
        prefilter = np.zeros(1 << _FILTER_BITS, bool)
        prefilter[hash_to_buckets(self.keys, _FILTER_BITS)] = True
        matches = []
        for rows, hashes in self.features.occurrences(texts):
            candidates = np.flatnonzero(
                prefilter[hash_to_buckets(hashes, _FILTER_BITS)]
            )
            key_indices = np.searchsorted(self.keys[:-1], hashes[candidates])
            matches.append(
                (key_indices * len(texts) + rows[candidates])[
                    self.keys[key_indices] == hashes[candidates]
                ]
            )
        key_indices, rows = np.divmod(np.unique(np.concatenate(matches)), len(texts))
        margins = self.intercept + np.bincount(
            rows, self.weights[key_indices], len(texts)
        )
        return pa.array((1 + np.tanh(margins / 2)) / 2)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    features: FeatureConfig = FeatureConfig(),
    ftrl: FtrlConfig = FtrlConfig(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> ToxicityModel:
    """Fit a model on a sample of the labelled documents, capped by ``ftrl.sample``; see ``sample_labelled_texts``."""
    return train(
        sample_labelled_texts(docs, labels, label, ftrl.sample, doc_id, text),
        features,
        ftrl,
    )


def train(
    sample: Sample,
    features: FeatureConfig = FeatureConfig(),
    ftrl: FtrlConfig = FtrlConfig(),
) -> ToxicityModel:
    """Train a toxicity model on a sample with FTRL-proximal."""
    keys, examples = _index_features(sample.texts, features, ftrl.min_texts)
    training_examples = (
        (examples[row], sample.labels[row])
        for row in sample.lessons(ftrl.steps, ftrl.sample.seed)
    )
    feature_values = _log_count_ratios(
        examples, sample.labels, len(keys), ftrl.smoothing
    )
    weights, intercept = fit_ftrl(training_examples, feature_values, ftrl)
    active = np.flatnonzero(weights)
    active = active[np.argsort(keys[active])]
    return ToxicityModel(
        features, keys[active], weights[active] * feature_values[active], intercept
    )


def fit_ftrl(
    examples: Iterator[tuple[np.ndarray, int]],
    feature_values: np.ndarray,
    ftrl: FtrlConfig,
) -> tuple[np.ndarray, float]:
    """Train on (distinct feature indices, label) examples and return the weights and unregularised intercept."""

    def compute_weights(z: np.ndarray, grad_norm: np.ndarray) -> np.ndarray:
        return (z.clip(-ftrl.l1, ftrl.l1) - z) / (
            (ftrl.beta + grad_norm) / ftrl.alpha + ftrl.l2
        )

    z_sums = np.zeros(len(feature_values))
    grad_norms = np.zeros(len(feature_values))
    intercept = intercept_grad_norm = 0.0
    for indices, label in examples:
        z, grad_norm, values = (
            z_sums[indices],
            grad_norms[indices],
            feature_values[indices],
        )
        weights = compute_weights(z, grad_norm)
        error = (1 + math.tanh((intercept + (weights * values).sum()) / 2)) / 2 - label
        gradient = error * values
        new_norm = np.sqrt(grad_norm * grad_norm + gradient * gradient)
        z_sums[indices], grad_norms[indices] = (
            z + gradient - (new_norm - grad_norm) / ftrl.alpha * weights,
            new_norm,
        )
        intercept_grad_norm = math.hypot(intercept_grad_norm, error)
        intercept -= ftrl.alpha / (ftrl.beta + intercept_grad_norm) * error
    return compute_weights(z_sums, grad_norms), float(intercept)


def _log_count_ratios(
    examples: Sequence[np.ndarray],
    labels: np.ndarray,
    num_features: int,
    smoothing: float,
) -> np.ndarray:
    counts = np.zeros((len(LABELS), num_features))
    for indices, label in zip(examples, labels):
        counts[label, indices] += 1
    totals = counts.sum(axis=1, keepdims=True) + 1
    negative, positive = np.log(counts * totals.sum() / totals + smoothing)
    return np.abs(positive - negative)


def _index_features(
    texts: pa.Array, features: FeatureConfig, min_texts: int
) -> tuple[np.ndarray, Sequence[np.ndarray]]:
    """Return the hashes with an estimated document frequency of at least ``min_texts``, and each text's indices into them."""
    doc_freqs = np.zeros(1 << _COUNTER_BITS, np.min_scalar_type(min_texts + 1))
    for hashes in features.per_text(texts):
        buckets = hash_to_buckets(hashes, _COUNTER_BITS)
        doc_freqs[buckets] = np.minimum(doc_freqs[buckets] + 1, min_texts)
    frequent = [
        hashes[doc_freqs[hash_to_buckets(hashes, _COUNTER_BITS)] == min_texts]
        for hashes in features.per_text(texts)
    ]
    encoded = (
        pa.chunked_array(frequent, pa.uint64()).combine_chunks().dictionary_encode()
    )
    return encoded.dictionary.to_numpy(), np.split(
        encoded.indices.to_numpy(), offsets(list(map(len, frequent)))[1:-1]
    )
