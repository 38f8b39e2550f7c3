"""Quality scoring with fastText-style supervised subword embeddings (Joulin et al., 2017; Bojanowski et al., 2017).

Each word and each of its character n-grams is hashed to a learned embedding. A text's embeddings are mean-pooled,
and a softmax layer maps the result to label probabilities. Case and punctuation are preserved because they are strong
quality signals. Mean pooling ignores order, so a word that repeats the previous word maps to a dedicated bucket.

Both labels are weighted equally in training. A text that is null or has no words maps to the zero vector and scores
0.5, as does every text if the model was fitted without labelled data. Each row is scored independently from its text
alone. The model has a fixed size and is shipped with the tasks, so scoring needs no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from hearthlift.llm.arrays import (
    Tokens,
    hash_to_buckets,
    combine_hashes,
    to_code_points,
    hash_texts,
    owners,
    tokenize,
)
from hearthlift.llm.frames import make_text_udf, clean_text
from hearthlift.llm.samples import LABELS, Sample, SampleLimits, sample_labelled_texts


@dataclass(frozen=True)
class SubwordConfig:
    """Settings for hashing words and their character n-grams into ``2 ** bits`` buckets.

    N-grams are ``shortest`` to ``longest`` characters long, including the word boundary markers.
    """

    shortest: int = 2
    longest: int = 4
    bits: int = 18

    @property
    def ditto(self) -> int:
        """The extra bucket, after the hash buckets, that receives all features of a consecutively repeated word."""
        return 1 << self.bits

    def of_words(self, words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (word indices, buckets) arrays for whole words and then for each n-gram length."""
        yield np.arange(len(words)), hash_to_buckets(hash_texts(words), self.bits)
        code_points, lengths = to_code_points(
            pc.binary_join_element_wise("", words.cast(pa.string()), "", " ")
        )
        word_ids = owners(lengths)
        ngram_hashes = code_points.astype(np.uint64)
        for offset in range(self.longest):
            ngram_hashes = (
                combine_hashes(ngram_hashes[:-1], code_points[offset:])
                if offset
                else ngram_hashes
            )
            if offset + 1 >= self.shortest:
                within_word = word_ids[offset:] == word_ids[: len(ngram_hashes)]
                yield word_ids[offset:][within_word], hash_to_buckets(
                    ngram_hashes[within_word], self.bits
                )

    def shares(self, text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct feature buckets of a single text and their relative frequencies."""
        tokens = tokenize(text)
        is_repeat = _flag_repeats(tokens)
        word_ids, buckets = map(np.concatenate, zip(*self.of_words(tokens.vocabulary)))
        non_repeat_counts, repeat_counts = (
            np.bincount(tokens.ids[mask], minlength=len(word_ids))
            for mask in (~is_repeat, is_repeat)
        )
        unique_buckets, inverse = np.unique(
            np.append(buckets, self.ditto), return_inverse=True
        )
        counts = np.bincount(
            inverse,
            np.append(non_repeat_counts[word_ids], repeat_counts[word_ids].sum()),
        )
        return unique_buckets.astype(np.int32), (counts / max(counts.sum(), 1)).astype(
            np.float32
        )


@dataclass(frozen=True)
class SgdConfig:
    """SGD settings: ``steps`` updates on one ``sample`` text each, with the learning rate decaying linearly to zero."""

    dimensions: int = 16
    rate: float = 2.0
    steps: int = 8_000
    sample: SampleLimits = SampleLimits(rows=2_000, text_bytes=5_000_000)


@dataclass(frozen=True)
class SubwordClassifier:
    """A fitted model with one embedding per bucket and one ``output`` weight vector per label."""

    subwords: SubwordConfig
    embeddings: np.ndarray
    output: np.ndarray

    def score(
        self, docs: DataFrame, text: str = "text", score: str = "score"
    ) -> DataFrame:
        """Add a score column with each text's predicted probability of label 1."""
        # Mean pooling and the output layer are both linear, so the per-bucket logits can be precomputed.
        logits = (self.output @ self.embeddings.T).astype(np.float64)
        score_udf = make_text_udf(
            partial(probabilities, subwords=self.subwords, logits=logits), "double"
        )
        return docs.withColumn(score, score_udf(clean_text(text)))


def fit_subword_classifier(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    subwords: SubwordConfig = SubwordConfig(),
    sgd: SgdConfig = SgdConfig(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> SubwordClassifier:
    """Fit a classifier on a sample of labelled documents bounded by ``sgd.sample``; see ``sample_labelled_texts``."""
    return train(
        sample_labelled_texts(docs, labels, label, sgd.sample, doc_id, text),
        subwords,
        sgd,
    )


def train(
    sample: Sample,
    subwords: SubwordConfig = SubwordConfig(),
    sgd: SgdConfig = SgdConfig(),
) -> SubwordClassifier:
    """Train a classifier on a sample using stochastic gradient descent with cross-entropy loss."""
    rng = np.random.default_rng(sgd.sample.seed)
    embeddings = (
        2 * rng.random((subwords.ditto + 1, sgd.dimensions), np.float32) - 1
    ) / sgd.dimensions
    output_weights = np.zeros((len(LABELS), sgd.dimensions), np.float32)
    examples = [
        subwords.shares(sample.texts[row : row + 1]) for row in range(len(sample.texts))
    ]
    for step, row in enumerate(sample.lessons(sgd.steps, sgd.sample.seed)):
        buckets, frequencies = examples[row]
        vectors = embeddings.take(buckets, axis=0)
        hidden = frequencies @ vectors
        gradient = _softmax(output_weights @ hidden)
        gradient[sample.labels[row]] -= 1
        gradient *= sgd.rate * (1 - step / sgd.steps)
        embeddings[buckets] = vectors - np.outer(frequencies, gradient @ output_weights)
        output_weights -= np.outer(gradient, hidden)
    return SubwordClassifier(subwords, embeddings, output_weights)


def probabilities(
    texts: pa.Array, subwords: SubwordConfig, logits: np.ndarray
) -> pa.Array:
    """Return each text's probability of label 1 from per-bucket logits, which are summed once per distinct word."""
    tokens = tokenize(texts)
    word_ids, buckets = map(np.concatenate, zip(*subwords.of_words(tokens.vocabulary)))
    features_per_word = np.bincount(word_ids)
    lookup_indices = tokens.ids + len(features_per_word) * _flag_repeats(tokens)
    word_logits = (
        np.append(
            np.bincount(word_ids, label_logits[buckets]),
            features_per_word * label_logits[subwords.ditto],
        )
        for label_logits in logits
    )
    logit_sums = np.stack(
        [
            np.bincount(tokens.rows, totals[lookup_indices], len(texts))
            for totals in word_logits
        ]
    )
    features_per_text = np.bincount(
        tokens.rows, features_per_word[tokens.ids], len(texts)
    )
    return pa.array(_softmax(logit_sums / np.maximum(features_per_text, 1))[1])


def _flag_repeats(tokens: Tokens) -> np.ndarray:
    return (np.diff(tokens.ids, prepend=-1) == 0) & (
        np.diff(tokens.rows, prepend=-1) == 0
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=0))
    return exp_logits / exp_logits.sum(axis=0)
