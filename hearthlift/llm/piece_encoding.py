"""Shuffle-free SentencePiece encoding and decoding. See ``piece_model`` for the segmentation algorithm.

Token ids match the SentencePiece library with one exception: a literal U+2581, which the library treats as a space,
uses byte fallback so that every text round-trips exactly. Null or empty text encodes to an empty array, and a null
or empty array decodes to an empty string. Null, control and out-of-vocabulary ids are skipped when decoding, and
byte ids that form invalid UTF-8 decode to U+FFFD. Rows are processed independently.
"""

from array import array
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthlift.llm.arrays import (
    from_utf8_buffer,
    to_list_array,
    offsets,
    records,
    to_utf8_buffer,
)
from hearthlift.llm.frames import make_text_udf, clean_text, with_struct_fields
from hearthlift.llm.piece_model import PieceModel, Segmenter

WORD_CACHE_SIZE = 500_000
MAX_CACHED_WORD_LENGTH = 64


def with_token_ids(docs: DataFrame, model: PieceModel, text: str = "text") -> DataFrame:
    """Add ``n_tokens``, ``token_ids`` and ``round_trip`` (whether the ids decode to the original text)."""
    encode = make_text_udf(
        _Codec(model).encode_and_verify,
        "n_tokens long, token_ids array<int>, round_trip boolean",
    )
    return with_struct_fields(docs, encode(clean_text(text)))


def with_decoded_text(
    df: DataFrame, model: PieceModel, ids: str = "token_ids", text: str = "text"
) -> DataFrame:
    """Add a text column decoded from each row's token ids."""
    codec = _Codec(model)

    @F.arrow_udf("binary")
    def decode(sequences: pa.Array) -> pa.Array:
        return codec.decode(sequences)

    return df.withColumn(text, F.make_valid_utf8(decode(ids).cast("string")))


class _TokenIdCache(dict):
    """Bounded cache mapping words to token ids packed as bytes. Only short words are cached."""

    def __init__(self, model: PieceModel):
        super().__init__()
        self._segmenter = Segmenter(model)

    def __missing__(self, word: str) -> bytes:
        packed = array("i", self._segmenter.ids(word)).tobytes()
        if len(self) >= WORD_CACHE_SIZE:
            self.clear()
        if len(word) <= MAX_CACHED_WORD_LENGTH:
            self[word] = packed
        return packed


class _Codec:
    """Arrow array codec that splits text into words at safe boundaries. Lookup tables are built lazily in the task."""

    def __init__(self, model: PieceModel):
        self._model = model
        self._safe_cuts = model.safe_cuts()

    @cached_property
    def _packed_ids(self) -> _TokenIdCache:
        return _TokenIdCache(self._model)

    @cached_property
    def _spellings(self) -> pa.Array:
        return pa.array([*self._model.spellings(), b""], pa.large_binary())

    def encode_and_verify(self, texts: pa.Array) -> pa.Array:
        ids = self.encode(texts)
        is_lossless = pc.equal(self.decode(ids), texts.cast(pa.binary()))
        return records(
            n_tokens=ids.value_lengths().cast(pa.int64()),
            token_ids=ids,
            round_trip=is_lossless,
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        prefixed = pc.utf8_replace_slice(texts, 0, 0, self._model.prefix)
        data, text_offsets = to_utf8_buffer(
            pc.if_else(pc.equal(texts, ""), texts, prefixed)
        )
        byte_values = np.frombuffer(data, np.uint8)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._safe_cuts[byte_values[:-1], byte_values[1:]]
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = from_utf8_buffer(data, word_offsets).dictionary_encode()
        encoded_words = list(
            map(
                self._packed_ids.__getitem__,
                words.dictionary.to_numpy(zero_copy_only=False),
            )
        )
        packed, id_offsets = to_utf8_buffer(
            pa.array(encoded_words, pa.large_binary()).take(words.indices)
        )
        ids = np.frombuffer(packed, np.int32)
        return to_list_array(
            np.diff(id_offsets[np.searchsorted(word_offsets, text_offsets)])
            // ids.itemsize,
            ids,
        )

    def decode(self, sequences: pa.Array) -> pa.Array:
        empty_id = len(self._spellings) - 1
        ids = sequences.flatten().fill_null(empty_id).to_numpy()
        data, token_offsets = to_utf8_buffer(
            self._spellings.take(np.where((ids >= 0) & (ids < empty_id), ids, empty_id))
        )
        decoded = from_utf8_buffer(
            data,
            token_offsets[offsets(sequences.value_lengths().fill_null(0).to_numpy())],
        ).cast(pa.binary())
        trimmed = pc.binary_replace_slice(decoded, 0, len(self._model.prefix), "")
        return pc.if_else(pc.starts_with(decoded, self._model.prefix), trimmed, decoded)
