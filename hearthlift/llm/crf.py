"""A linear-chain conditional random field, vectorized over batches of texts (Lafferty et al., 2001).

A *step* is the matrix of tag-to-tag scores (log potentials) at one token. Texts are concatenated into one sequence;
the first step of each ignores the previous tag, which keeps them independent. The Viterbi and forward recursions are
associative, so adjacent steps are merged pairwise and recursively, as in a parallel scan. The result matches the
sequential algorithm, and the number of array operations is logarithmic in the sequence length.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np

# Weights are rounded to multiples of this value so that their sums are exact and independent of neighbouring texts.
_WEIGHT_QUANTIZATION_STEP = 2.0**-10


@dataclass(frozen=True)
class Observations:
    """Features for a batch of tokens, with ``firsts`` identifying the first token of each text.

    Each feature is a pair: a lookup table of weight indices, and each token's index into that table.
    """

    features: Sequence[tuple[np.ndarray, np.ndarray]]
    firsts: np.ndarray


@dataclass(frozen=True)
class LinearChainCrf:
    """A CRF with ``weights[tag, feature]`` and ``transitions[prev_tag, tag]``, whose last row holds start scores."""

    weights: np.ndarray
    transitions: np.ndarray

    def steps(self, observations: Observations) -> np.ndarray:
        """Compute log potentials indexed by (previous tag, tag, token)."""
        emissions = sum(
            self.weights.take(table, axis=1).take(indices, axis=1)
            for table, indices in observations.features
        )
        steps = self.transitions[:-1, :, None] + emissions
        steps[:, :, observations.firsts] = (
            self.transitions[-1, :, None] + emissions[:, observations.firsts]
        )
        return steps

    def decode(self, observations: Observations) -> np.ndarray:
        """Return the most likely tag sequence."""
        return viterbi(self.steps(observations))


def fit_crf(
    batches: Iterable[tuple[Observations, np.ndarray]],
    num_tags: int,
    num_features: int,
    learning_rate: float = 0.5,
) -> LinearChainCrf:
    """Fit a CRF by gradient ascent on the log likelihood, with one AdaGrad update per batch."""
    model = LinearChainCrf(
        np.zeros((num_tags, num_features), np.float32),
        np.zeros((num_tags + 1, num_tags)),
    )
    accumulators = [np.ones_like(model.weights), np.ones_like(model.transitions)]
    for observations, labels in batches:
        gradients = compute_gradient(model, observations, labels)
        for param, gradient, accumulator in zip(
            (model.weights, model.transitions), gradients, accumulators
        ):
            accumulator += gradient * gradient
            param += learning_rate * gradient / np.sqrt(accumulator)
    return LinearChainCrf(
        *(
            np.round(param / _WEIGHT_QUANTIZATION_STEP) * _WEIGHT_QUANTIZATION_STEP
            for param in (model.weights, model.transitions)
        )
    )


def compute_gradient(
    model: LinearChainCrf, observations: Observations, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the log-likelihood gradients for weights and transitions as observed minus expected counts."""
    residuals = -compute_pairwise_marginals(model.steps(observations))
    residuals[np.roll(labels, 1), labels, np.arange(len(labels))] += 1
    emission_grad = residuals.sum(axis=0)
    start_grad = residuals[:, :, observations.firsts].sum(axis=2)
    feature_ids = np.concatenate(
        [table[indices] for table, indices in observations.features]
    )
    weight_grad = [
        np.bincount(
            feature_ids,
            np.tile(row, len(observations.features)),
            model.weights.shape[1],
        )
        for row in emission_grad
    ]
    return np.array(weight_grad, model.weights.dtype), np.vstack(
        [residuals.sum(axis=2) - start_grad, start_grad.sum(axis=0)]
    )


def viterbi(steps: np.ndarray) -> np.ndarray:
    """Return the tag sequence with the highest total score."""
    num_tokens = steps.shape[2]
    if num_tokens <= 1:
        return steps[0].argmax(axis=0)
    num_pairs = num_tokens // 2
    merged_tags = viterbi(_merge_adjacent_steps(steps, np.maximum))
    tags = np.repeat(merged_tags, 2)[:num_tokens]
    # Backtrack: given the tags on either side, each pair's first token takes the tag that produced the merged score.
    prev_tags = np.append(0, merged_tags[: num_pairs - 1])
    next_tags = merged_tags[:num_pairs]
    token_idx = np.arange(0, 2 * num_pairs, 2)
    tags[token_idx] = (
        steps[prev_tags, :, token_idx] + steps[:, next_tags, token_idx + 1].T
    ).argmax(axis=1)
    return tags


def compute_pairwise_marginals(steps: np.ndarray) -> np.ndarray:
    """Compute the probability of each (previous tag, tag) pair at each token using the forward-backward algorithm."""
    padding = np.zeros((len(steps), 1))
    log_alpha = np.hstack([padding, _forward(steps)])[:, :-1]
    log_beta = np.hstack(
        [_forward(steps.transpose(1, 0, 2)[:, :, ::-1])[:, ::-1], padding]
    )[:, 1:]
    scores = log_alpha[:, None] + steps + log_beta
    exp_scores = np.exp(scores - scores.max(axis=(0, 1)))
    return exp_scores / exp_scores.sum(axis=(0, 1))


def _forward(steps: np.ndarray) -> np.ndarray:
    """Compute forward scores: the log-sum-exp over all paths ending at each (tag, token)."""
    num_tags, _, num_tokens = steps.shape
    log_alpha = np.zeros((num_tags, num_tokens + 1))
    if num_tokens > 1:
        log_alpha[:, 2::2] = _forward(_merge_adjacent_steps(steps, np.logaddexp))[
            :, : num_tokens // 2
        ]
    log_alpha[:, 1::2] = np.logaddexp.reduce(
        log_alpha[:, None, :-1:2] + steps[:, :, ::2]
    )
    return log_alpha[:, 1:]


def _merge_adjacent_steps(steps: np.ndarray, reduce_op: np.ufunc) -> np.ndarray:
    """Merge adjacent steps pairwise by reducing over the intermediate tag. An unpaired last step is left unchanged."""
    paired_length = steps.shape[2] // 2 * 2
    first = steps[:, :, :paired_length:2].copy()
    second = steps[:, :, 1::2].copy()
    merged = reduce(
        reduce_op, (first[:, tag, None] + second[tag] for tag in range(len(steps)))
    )
    return np.concatenate([merged, steps[:, :, paired_length:]], axis=2)
