"""Quality rules that reject documents that are too short, repetitive, or atypical of their language.

A language's *reference* holds two distributions fitted on its prose: one over character classes, and one over its
most common words plus a bucket for all others. A document's two histograms are compared with these by Jensen-Shannon
distance, which ranges from 0 to 1. Fitting and evaluation each scan the texts once, and only word counts are shuffled.

Words are delimited by ASCII whitespace. Null or empty text has no words and is rejected. A document whose language
is null or has no reference is compared with the nearest reference. If there are no references, distances are null and
only the base rules apply. Rows are evaluated independently, so duplicate rows get the same verdict.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthlift.functions.expressions import named
from hearthlift.llm.arrays import partial_sums, records, chunk_texts
from hearthlift.llm.frames import make_text_udf, clean_text, with_struct_fields
from hearthlift.llm.text_counts import CHAR_CLASSES, TextCounts, count_duplicate_lines

VERDICT_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, "
    "kept boolean, reference string, class_distance double, word_distance double"
)

_TOTAL, _CLASS, _WORD = range(3)


@dataclass(frozen=True)
class DistanceLimit:
    """Maximum allowed distance between a histogram and its reference.

    Sampling noise adds a term proportional to 1 / words to the squared distance, so the threshold is
    ``sqrt(distance**2 + allowance / words)``. The check is skipped for texts shorter than ``min_words``.
    """

    distance: float
    allowance: float
    min_words: int

    def exceeded(self, distances: np.ndarray, n_words: np.ndarray) -> np.ndarray:
        return (n_words >= self.min_words) & (
            distances**2 > self.distance**2 + self.allowance / np.maximum(n_words, 1)
        )


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the base rules (length and repetition) and the character-class and common-word distances."""

    min_words: int = 20
    max_repeat_percent: int = 30
    classes: DistanceLimit = DistanceLimit(0.14, 4.5, 20)
    common_words: DistanceLimit = DistanceLimit(0.32, 6.0, 50)

    def base_failed(self, counts: TextCounts) -> np.ndarray:
        n_words = counts.words.counts
        return (n_words < self.min_words) | (
            100 * counts.repeat_words > self.max_repeat_percent * n_words
        )


@dataclass(frozen=True)
class LanguageReference:
    """A language's character-class and common-word histograms. The last ``word_counts`` bin counts all other words."""

    language: str | None
    class_counts: Sequence[int]
    common_words: Sequence[str]
    word_counts: Sequence[int]


def fit_references(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    text: str = "text",
    language: str = "lang",
    n_common_words: int = 24,
    max_symbols_per_word: float = 0.1,
    min_language_words: int = 1_000,
    max_languages: int = 10_000,
) -> list[LanguageReference]:
    """Fit language references on all documents that pass the base rules and the symbol-to-word ratio limit.

    A language needs at least ``min_language_words`` words in these documents. Null is treated as a separate language.
    Word frequency ties are broken by code point. References are serialized with each task, so exceeding
    ``max_languages`` raises ``ValueError``; the default is higher than the number of languages in the world.
    """
    texts_df = docs.select(
        clean_text(text).alias("text"), F.col(language).cast("string").alias("language")
    )
    counts_df = texts_df.mapInArrow(
        lambda batches: partial_sums(
            _count_reference_stats(batches, rules, max_symbols_per_word)
        ),
        "language string, kind byte, item string, n long",
    )
    language_stats_df = (
        counts_df.groupBy("language", "kind", "item")
        .agg(F.sum("n").alias("n"))
        .filter(f"kind != {_WORD} OR item != ''")
        .withColumn(
            "rank",
            F.expr(
                "row_number() OVER (PARTITION BY language, kind ORDER BY n DESC, item)"
            ),
        )
        .filter(F.col("rank") <= max(n_common_words, len(CHAR_CLASSES)))
        .groupBy("language")
        .agg(
            *named(
                total=f"sum(n) FILTER (WHERE kind = {_TOTAL})",
                classes=f"map_from_entries(collect_list(struct(item, n)) FILTER (WHERE kind = {_CLASS}))",
                words=f"sort_array(collect_list(struct(rank, item, n)) FILTER (WHERE kind = {_WORD}))",
            )
        )
        .filter(F.col("total") >= max(min_language_words, 1))
    )
    rows = language_stats_df.orderBy(F.desc("total"), "language").take(
        max_languages + 1
    )
    if len(rows) > max_languages:
        raise ValueError(
            f"The column {language} names more than {max_languages} languages"
        )
    references = []
    for row in rows:
        top_words = {word.item: word.n for word in row.words[:n_common_words]}
        word_counts = [*top_words.values(), row.total - sum(top_words.values())]
        references.append(
            LanguageReference(
                row.language,
                [row.classes[name] for name in CHAR_CLASSES],
                list(top_words),
                word_counts,
            )
        )
    return references


def with_verdicts(
    docs: DataFrame,
    references: Sequence[LanguageReference],
    rules: QualityRules = QualityRules(),
    text: str = "text",
    language: str = "lang",
) -> DataFrame:
    """Add the ``VERDICT_SCHEMA`` columns: base counts, both verdicts, the reference used and the distances to it."""
    return with_struct_fields(
        docs, _build_verdict_column(references, rules, text, language)
    )


def filter_by_quality(
    docs: DataFrame,
    references: Sequence[LanguageReference],
    rules: QualityRules = QualityRules(),
    text: str = "text",
    language: str = "lang",
) -> DataFrame:
    """Return the rows that pass all quality rules, unchanged."""
    return docs.filter(_build_verdict_column(references, rules, text, language)["kept"])


def jensen_shannon_distance(
    histograms: np.ndarray, reference: Sequence[int]
) -> np.ndarray:
    """Return the Jensen-Shannon distance from each row of counts to the reference, or NaN for an all-zero row."""
    totals = histograms.sum(axis=1)
    observed = histograms / np.maximum(totals, 1)[:, None]
    expected = np.divide(reference, sum(reference))
    divergence = (
        _entropy((observed + expected) / 2)
        - (_entropy(observed) + _entropy(expected)) / 2
    )
    return np.where(totals > 0, np.sqrt(divergence.clip(0, 1)), np.nan)


def _entropy(probs: np.ndarray) -> np.ndarray:
    return -(probs * np.log2(np.where(probs > 0, probs, 1))).sum(axis=-1)


def _build_verdict_column(
    references: Sequence[LanguageReference],
    rules: QualityRules,
    text: str,
    language: str,
) -> Column:
    verdict_udf = make_text_udf(
        partial(_evaluate_rules, references=references, rules=rules), VERDICT_SCHEMA
    )
    return verdict_udf(clean_text(text), F.col(language).cast("string"))


def _count_reference_stats(
    batches: Iterator[pa.RecordBatch], rules: QualityRules, max_symbols_per_word: float
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in chunk_texts(batch["text"]):
            counts = TextCounts.of(batch["text"][chunk])
            words = counts.words
            vocabulary = counts.spellings()
            is_prose = ~rules.base_failed(counts) & (
                counts.characters("symbol") <= max_symbols_per_word * words.counts
            )
            languages = batch["language"][chunk].dictionary_encode(
                null_encoding="encode"
            )
            for language_idx, language in enumerate(languages.dictionary):
                row_mask = is_prose & (languages.indices.to_numpy() == language_idx)
                word_freqs = np.bincount(words.ids[row_mask[words.rows]])
                word_ids = np.flatnonzero(word_freqs)
                kinds = np.repeat(
                    np.int8([_TOTAL, _CLASS, _WORD]),
                    [1, len(CHAR_CLASSES), len(word_ids)],
                )
                items = pa.concat_arrays(
                    [pa.array(["", *CHAR_CLASSES]), vocabulary.take(word_ids)]
                )
                totals = np.concatenate(
                    [
                        [word_freqs.sum()],
                        counts.classes[row_mask].sum(axis=0),
                        word_freqs[word_ids],
                    ]
                )
                yield pa.record_batch(
                    {
                        "language": pa.repeat(language, len(items)),
                        "kind": kinds,
                        "item": items,
                        "n": totals,
                    }
                )


def _evaluate_rules(
    texts: pa.Array,
    languages: pa.Array,
    references: Sequence[LanguageReference],
    rules: QualityRules,
) -> pa.Array:
    counts = TextCounts.of(texts)
    ref_languages = pa.array(
        [reference.language for reference in references], pa.string()
    )
    language_indices = pc.index_in(languages, ref_languages).fill_null(-1).to_numpy()
    ref_indices, (class_distances, word_distances) = _compute_reference_distances(
        counts, np.where(languages.is_valid(), language_indices, -1), references
    )
    n_words = counts.words.counts
    base_failed = rules.base_failed(counts)
    diverges = rules.classes.exceeded(
        class_distances, n_words
    ) | rules.common_words.exceeded(word_distances, n_words)
    return records(
        n_words=n_words,
        word_chars=counts.word_characters(),
        n_symbols=counts.characters("symbol"),
        n_dup_lines=count_duplicate_lines(texts),
        n_repeat_words=counts.repeat_words,
        base_failed=base_failed,
        kept=~(base_failed | diverges),
        reference=ref_languages.take(pa.array(ref_indices, mask=ref_indices < 0)),
        class_distance=pa.array(class_distances, mask=ref_indices < 0),
        word_distance=pa.array(word_distances, mask=ref_indices < 0),
    )


def _compute_reference_distances(
    counts: TextCounts,
    language_indices: np.ndarray,
    references: Sequence[LanguageReference],
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's reference index and both distances. A language index of -1 selects the nearest reference."""
    words = counts.words
    vocabulary = counts.spellings()
    ref_indices = np.full(len(language_indices), -1)
    best_distances = np.full((2, len(language_indices)), np.nan)
    for ref_idx, reference in enumerate(references):
        is_eligible = ((language_indices == ref_idx) | (language_indices < 0)) & (
            words.counts > 0
        )
        if not is_eligible.any():
            continue
        n_bins = len(reference.word_counts)
        bins = (
            pc.index_in(vocabulary, pa.array(reference.common_words, pa.string()))
            .fill_null(n_bins - 1)
            .to_numpy()
        )
        histograms = np.bincount(
            words.rows * n_bins + bins[words.ids],
            minlength=len(language_indices) * n_bins,
        ).reshape(-1, n_bins)
        distances = np.stack(
            [
                jensen_shannon_distance(counts.classes, reference.class_counts),
                jensen_shannon_distance(histograms, reference.word_counts),
            ]
        )
        is_closer = is_eligible & (
            (ref_indices < 0) | (distances.sum(axis=0) < best_distances.sum(axis=0))
        )
        ref_indices[is_closer], best_distances[:, is_closer] = (
            ref_idx,
            distances[:, is_closer],
        )
    return ref_indices, best_distances
