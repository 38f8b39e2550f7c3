"""Detection and redaction of credentials in text.

Regex patterns catch the obvious cases. A conditional random field (CRF) then assigns each token a BIO (begin, inside,
outside) tag, and the spans from its best path are added with the kind ``tagged``. Spans of different kinds may
overlap. The model has a fixed size and is shipped with the tasks, so scanning needs no shuffle.

Null or empty texts have no secrets and are left unchanged. Each row is scanned independently.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from hearthlift.llm.arrays import Tokens, offsets, to_utf8_buffer
from hearthlift.llm.crf import LinearChainCrf, Observations, fit_crf
from hearthlift.llm.frames import make_text_udf, clean_text
from hearthlift.llm.samples import SampleLimits, sample_distinct_texts
from hearthlift.llm.secret_examples import Example, generate_synthetic_examples
from hearthlift.llm.secret_features import NUM_FEATURES, observe
from hearthlift.llm.secret_patterns import Span, find_pattern_spans

TAGS = OUTSIDE, BEGIN, INSIDE = range(3)
TAGGED_KIND = "tagged"
TRAINING_BATCH_SIZE = 50

_SPANS_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
)


@dataclass(frozen=True)
class SecretScanner:
    """Detects secrets by combining the regex patterns with a fitted CRF tagger."""

    tagger: LinearChainCrf

    def with_secrets(
        self, docs: DataFrame, text: str = "text", whole_matches: bool = False
    ) -> DataFrame:
        """Add a ``secrets`` column of (kind, start, end) spans, with offsets in code points.

        Spans are sorted by start offset, with pattern matches first on ties. An assignment's span covers only its
        value, which is what ``redact`` masks. With ``whole_matches`` it starts at the keyword, such as ``password``.
        """
        scan_udf = make_text_udf(
            lambda texts: pa.array(self.spans(texts, whole_matches), _SPANS_TYPE),
            from_arrow_type(_SPANS_TYPE),
        )
        return docs.withColumn("secrets", scan_udf(clean_text(text)))

    def redact(
        self, docs: DataFrame, text: str = "text", mask: str = "[SECRET]"
    ) -> DataFrame:
        """Replace each secret with ``mask``, merging overlapping spans into a single mask."""

        def redact_batch(texts: pa.Array) -> pa.Array:
            texts_with_spans = zip(texts, self.spans(texts))
            redacted = [
                _mask_spans(original.as_py(), spans, mask) if spans else None
                for original, spans in texts_with_spans
            ]
            return pa.array(redacted, pa.string())

        return docs.withColumn(
            text,
            F.coalesce(make_text_udf(redact_batch, "string")(clean_text(text)), text),
        )

    def spans(self, texts: pa.Array, whole_matches: bool = False) -> list[list[Span]]:
        """Return each text's secret spans from both the patterns and the tagger, sorted by start offset."""
        span_lists = zip(
            find_pattern_spans(texts, whole_matches), self.tagged_spans(texts)
        )
        return [
            sorted(matched + tagged, key=lambda span: span.start)
            for matched, tagged in span_lists
        ]

    def tagged_spans(self, texts: pa.Array) -> list[list[Span]]:
        """Return each text's secret spans from the tagger only. An ``INSIDE`` tag with no open span starts one."""
        tokens, observations = observe(texts)
        tags = self.tagger.decode(observations)
        is_secret = tags != OUTSIDE
        is_continuation = (tags == INSIDE) & np.roll(is_secret, 1)
        is_continuation[observations.firsts] = False
        first_tokens = np.flatnonzero(is_secret & ~is_continuation)
        last_tokens = np.flatnonzero(is_secret & ~np.roll(is_continuation, -1))
        spans_by_row = [[] for _ in range(len(texts))]
        for row, start, end in zip(
            tokens.rows[first_tokens],
            *_to_code_point_offsets(texts, tokens, first_tokens, last_tokens).tolist(),
        ):
            spans_by_row[row].append(Span(TAGGED_KIND, start, end))
        return spans_by_row


def fit_scanner(
    docs: DataFrame,
    text: str = "text",
    limits: SampleLimits = SampleLimits(rows=300, text_bytes=2_000_000),
    num_examples: int = 2_000,
) -> SecretScanner:
    """Fit the tagger on synthetic secrets injected into passages from a corpus sample bounded by ``limits``."""
    return train(
        generate_synthetic_examples(
            sample_distinct_texts(docs, limits, text).to_pylist(),
            num_examples,
            limits.seed,
        )
    )


def train(examples: Sequence[Example], epochs: int = 3) -> SecretScanner:
    """Fit the tagger on texts whose secrets are labelled with (start, end) code point offsets."""
    batches = [
        _build_training_batch(batch) for batch in batched(examples, TRAINING_BATCH_SIZE)
    ]
    return SecretScanner(fit_crf(batches * epochs, len(TAGS), NUM_FEATURES))


def _build_training_batch(
    examples: Sequence[Example],
) -> tuple[Observations, np.ndarray]:
    texts = pa.array([text for text, _ in examples], pa.string())
    tokens, observations = observe(texts)
    token_indices = np.arange(len(tokens.ids))
    starts, ends = _to_code_point_offsets(texts, tokens, token_indices, token_indices)
    is_secret = np.zeros(len(token_indices), bool)
    row_offsets = offsets(tokens.counts)
    for (_, spans), row_slice in zip(
        examples, map(slice, row_offsets, row_offsets[1:])
    ):
        for start, end in spans:
            is_secret[row_slice] |= (starts[row_slice] < end) & (
                ends[row_slice] > start
            )
    is_continuation = np.roll(is_secret, 1) & (starts == np.roll(ends, 1))
    return observations, np.where(
        is_secret, np.where(is_continuation, INSIDE, BEGIN), OUTSIDE
    )


def _to_code_point_offsets(
    texts: pa.Array, tokens: Tokens, first_tokens: np.ndarray, last_tokens: np.ndarray
) -> np.ndarray:
    """Convert inclusive token index ranges to start and end code point offsets within their texts."""
    data, byte_offsets = to_utf8_buffer(texts)
    continuation_bytes = np.flatnonzero(np.frombuffer(data, np.uint8) >> 6 == 0b10)
    positions = np.stack(
        [
            byte_offsets[tokens.rows[first_tokens]],
            tokens.starts[first_tokens],
            tokens.ends[last_tokens],
        ]
    )
    positions -= np.searchsorted(continuation_bytes, positions)
    return positions[1:] - positions[0]


def _mask_spans(text: str, spans: Sequence[Span], mask: str) -> str:
    parts, cursor = [], 0
    for _, start, end in spans:
        if start >= cursor:
            parts += [text[cursor:start], mask]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]
