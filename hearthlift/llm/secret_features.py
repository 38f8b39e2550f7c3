"""Token features for the secret tagger: word shape, neighbouring tokens and document type.

A token is either a single ASCII punctuation character or a run of other characters delimited by punctuation or
whitespace. A key containing dashes, dots or slashes is therefore split into several tokens.
"""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hearthlift.llm.arrays import (
    Tokens,
    hash_to_buckets,
    combine_hashes,
    hash_texts,
    offsets,
    tokenize,
    to_utf8_buffer,
)
from hearthlift.llm.crf import Observations

# Words hash into the first half of the feature space and all other features into the second, so the two never collide.
_HALF_BITS = 16
NUM_FEATURES = 2 << _HALF_BITS

WORD_OFFSETS = (-4, -3, -2, -1, 0, 1)
SHAPE_OFFSETS = (-2, -1, 0, 1, 2)

_LOWER, _UPPER, _DIGIT, _NOT_HEX, _FOREIGN = (1 << bit for bit in range(5))
_BYTE_FLAGS = bytes(
    (
        _FOREIGN | _LOWER | _NOT_HEX
        if byte > 127
        else _LOWER * chr(byte).islower()
        | _UPPER * chr(byte).isupper()
        | _DIGIT * chr(byte).isdigit()
        | _NOT_HEX * (chr(byte) not in string.hexdigits)
    )
    for byte in range(256)
)

_LENGTH_EDGES = (2, 4, 6, 9, 13, 18, 26)
_SWITCH_EDGES = (1, 2, 4, 7, 12)
_DENSITY_EDGES = (0.03, 0.1)
_GAP_TYPES = _TOUCHING, _SPACED, _NEW_LINE = range(3)


def observe(texts: pa.Array) -> tuple[Tokens, Observations]:
    """Tokenize the texts and return the tokens with their CRF features."""
    tokens = tokenize(texts, alone=string.punctuation.encode())
    sequence_starts = offsets(tokens.counts)[:-1][tokens.counts > 0]
    char_flags, shapes = _compute_word_shapes(tokens.vocabulary)
    unique_shapes, word_shape_ids = np.unique(shapes, return_inverse=True)
    gaps = _classify_gaps(texts, tokens, sequence_starts)
    shape_gap_hashes = combine_hashes(
        unique_shapes[:, None], np.array(_GAP_TYPES, np.uint64)
    ).ravel()
    shape_gap_ids = word_shape_ids[tokens.ids] * len(_GAP_TYPES) + gaps

    # Tokens with digits rarely recur, so hash only their prefix, which may identify the issuer.
    prefixes = pc.utf8_slice_codeunits(tokens.vocabulary, 0, 3)
    word_hashes = hash_texts(
        pc.if_else(
            pa.array(char_flags & _DIGIT > 0),
            prefixes,
            pc.utf8_lower(tokens.vocabulary),
        )
    )

    cluster_ids = np.cumsum(gaps != _TOUCHING)
    cluster_length_buckets = np.digitize(
        np.bincount(cluster_ids, tokens.ends - tokens.starts), _LENGTH_EDGES
    )
    is_assignment_op = pc.is_in(tokens.vocabulary, pa.array(["=", ":"])).to_numpy(
        zero_copy_only=False
    )
    context_features = [
        (cluster_length_buckets, cluster_ids),
        (_bucket_density(tokens, is_assignment_op), tokens.rows),
        (_bucket_density(tokens, char_flags & _DIGIT > 0), tokens.rows),
    ]
    word_features = [
        _get_neighbour_feature(word_hashes, tokens.ids, sequence_starts, offset)
        for offset in WORD_OFFSETS
    ]
    non_word_features = [
        _get_neighbour_feature(shape_gap_hashes, shape_gap_ids, sequence_starts, offset)
        for offset in SHAPE_OFFSETS
    ] + context_features
    features = [
        (
            hash_to_buckets(
                combine_hashes(values.astype(np.uint64), feature_index), _HALF_BITS
            )
            + (group_index << _HALF_BITS),
            indices,
        )
        for group_index, feature_group in enumerate((word_features, non_word_features))
        for feature_index, (values, indices) in enumerate(feature_group)
    ]
    return tokens, Observations(features, sequence_starts)


def _compute_word_shapes(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's character-class flags and a shape code of its flags, length and class transition count."""
    data, byte_offsets = to_utf8_buffer(vocabulary)
    byte_flags = np.frombuffer(data.translate(_BYTE_FLAGS), np.uint8)
    char_flags = np.bitwise_or.reduceat(byte_flags, byte_offsets[:-1])
    cumulative_transitions = offsets(
        np.diff(byte_flags & (_LOWER | _UPPER | _DIGIT)) != 0
    )
    transition_buckets = np.digitize(
        cumulative_transitions[byte_offsets[1:] - 1]
        - cumulative_transitions[byte_offsets[:-1]],
        _SWITCH_EDGES,
    )
    return char_flags, (
        np.digitize(np.diff(byte_offsets), _LENGTH_EDGES) << 16
        | transition_buckets << 8
        | char_flags
    ).astype(np.uint64)


def _classify_gaps(
    texts: pa.Array, tokens: Tokens, sequence_starts: np.ndarray
) -> np.ndarray:
    """Classify the separator before each token as none, whitespace or newline."""
    gaps = np.where(tokens.starts == np.roll(tokens.ends, 1), _TOUCHING, _SPACED)
    gaps[
        np.frombuffer(to_utf8_buffer(texts)[0], np.uint8)[tokens.starts - 1]
        == ord("\n")
    ] = _NEW_LINE
    gaps[sequence_starts] = _NEW_LINE
    return gaps


def _bucket_density(tokens: Tokens, vocab_mask: np.ndarray) -> np.ndarray:
    """Bucket each text by its fraction of tokens in ``vocab_mask``: low for prose, high for code and config files."""
    match_counts = np.bincount(
        tokens.rows[vocab_mask[tokens.ids]], minlength=len(tokens.counts)
    )
    return np.digitize(match_counts / np.maximum(tokens.counts, 1), _DENSITY_EDGES)


def _get_neighbour_feature(
    values: np.ndarray, indices: np.ndarray, sequence_starts: np.ndarray, offset: int
) -> tuple[np.ndarray, ...]:
    """Return the feature of the token at ``offset``, using a padding value past the text boundaries."""
    shifted_indices = np.roll(indices, -offset)
    for pad_offset in range(min(-offset, 0), max(-offset, 0)):
        shifted_indices.put(sequence_starts + pad_offset, len(values), mode="wrap")
    return np.append(values, np.uint64(0)), shifted_indices
