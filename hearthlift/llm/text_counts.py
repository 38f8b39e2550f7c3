"""Per-text statistics for the quality rules: character classes, duplicate lines and repeated phrases."""

import string
import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from hearthlift.llm.arrays import Tokens, to_code_points, owners, tokenize

PHRASE_WORDS = 8

CHAR_CLASSES = (
    "space",
    "newline",
    "symbol",
    "emphasis",
    "lower",
    "upper",
    "caseless",
    "digit",
    "punctuation",
    "other",
)
_CHARS_BY_CLASS = {
    "newline": "\n",
    "space": string.whitespace,
    "symbol": "#*$%&|<>",
    "emphasis": "!?",
}
_CLASS_BY_UNICODE_CATEGORY = {
    "Ll": "lower",
    "Lu": "upper",
    "L": "caseless",
    "M": "caseless",
    "N": "digit",
    "P": "punctuation",
}

# Sentence punctuation, brackets and quotes to strip from both ends of a word.
_WORD_STRIP_CHARS = ".,;:!?¡¿()[]\"'«»„“”‘’"


@dataclass(frozen=True)
class TextCounts:
    """The words in a batch of texts, with per-text counts of characters by class and of words in repeated phrases."""

    words: Tokens
    classes: np.ndarray
    repeat_words: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "TextCounts":
        words = tokenize(texts)
        return cls(
            words, _compute_class_histograms(texts), _count_repeated_phrase_words(words)
        )

    def characters(self, char_class: str) -> np.ndarray:
        return self.classes[:, CHAR_CLASSES.index(char_class)]

    def word_characters(self) -> np.ndarray:
        return (
            self.classes.sum(axis=1)
            - self.characters("space")
            - self.characters("newline")
        )

    def spellings(self) -> pa.Array:
        """Return the vocabulary lowercased and stripped of leading and trailing punctuation."""
        return pc.utf8_lower(
            pc.utf8_trim(self.words.vocabulary, _WORD_STRIP_CHARS)
        ).cast(pa.string())


def count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    """Count the non-blank lines in each text that duplicate an earlier line."""
    lines = tokenize(texts, b"\n")
    duplicate_mask = (
        pc.binary_length(pc.ascii_trim_whitespace(lines.vocabulary)).to_numpy() > 0
    )[lines.ids]
    duplicate_mask[
        np.unique(lines.rows * len(lines.vocabulary) + lines.ids, return_index=True)[1]
    ] = False
    return np.bincount(lines.rows[duplicate_mask], minlength=len(texts))


def _classify_char(character: str) -> int:
    category = unicodedata.category(character)
    matching_classes = [
        name for name, chars in _CHARS_BY_CLASS.items() if character in chars
    ]
    matching_classes += [
        name
        for prefix, name in _CLASS_BY_UNICODE_CATEGORY.items()
        if category.startswith(prefix)
    ]
    return CHAR_CLASSES.index(matching_classes[0] if matching_classes else "other")


def _compute_class_histograms(texts: pa.Array) -> np.ndarray:
    code_points, lengths = to_code_points(texts)
    code_points = code_points.astype(np.int64)
    class_lookup = np.bincount(code_points)
    unique_code_points = np.flatnonzero(class_lookup)
    class_lookup[unique_code_points] = [
        _classify_char(chr(code_point)) for code_point in unique_code_points
    ]
    flat_indices = owners(lengths) * len(CHAR_CLASSES) + class_lookup[code_points]
    return np.bincount(flat_indices, minlength=len(texts) * len(CHAR_CLASSES)).reshape(
        -1, len(CHAR_CLASSES)
    )


def _count_repeated_phrase_words(words: Tokens) -> np.ndarray:
    """Count the words in each text that belong to a phrase repeated within that text. Phrases must match exactly."""
    in_repeated_phrase = np.zeros(len(words.ids), bool)
    if len(words.ids) >= PHRASE_WORDS:
        # Scope word IDs to each text, so phrases from different texts or spanning a text boundary never match.
        scoped_ids = (
            pa.array(words.rows * len(words.vocabulary) + words.ids)
            .dictionary_encode()
            .indices.to_numpy()
        )
        cumulative_repeats = np.concatenate(
            [[0], np.cumsum(np.bincount(scoped_ids)[scoped_ids] > 1)]
        )
        candidate_starts = np.flatnonzero(
            cumulative_repeats[PHRASE_WORDS:] - cumulative_repeats[:-PHRASE_WORDS]
            == PHRASE_WORDS
        )
        phrases = (
            sliding_window_view(scoped_ids, PHRASE_WORDS)[candidate_starts]
            .view(f"V{PHRASE_WORDS * scoped_ids.itemsize}")
            .ravel()
        )
        _, phrase_ids, phrase_counts = np.unique(
            phrases, return_inverse=True, return_counts=True
        )
        in_repeated_phrase[
            candidate_starts[phrase_counts[phrase_ids] > 1, None]
            + np.arange(PHRASE_WORDS)
        ] = True
    return np.bincount(words.rows[in_repeated_phrase], minlength=len(words.counts))
