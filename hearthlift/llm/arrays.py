"""Vectorized NumPy and Arrow helpers for processing batches of text without per-token Python loops."""

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

WHITESPACE = string.whitespace.encode()
NOT_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())

# Intermediate arrays are many times larger than the input text, so batches are processed in chunks of this size.
MAX_CHUNK_BYTES = 1 << 19

ROWS_PER_PARTIAL_SUM = 1 << 19

# 2^64 divided by the golden ratio, the standard multiplier for multiplicative hashing.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def owners(sizes: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the sizes of consecutive segments."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``sizes``."""
    bounds = offsets(sizes)
    indices = np.repeat(starts - bounds[:-1], sizes)
    indices += np.arange(bounds[-1])
    return indices


def chunk_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices with a total size of at most ``max_size``. An oversized item gets its own slice."""
    bounds, start = offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(bounds, bounds[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def chunk_texts(texts: pa.Array) -> Iterator[slice]:
    """Return slices that chunk the array by ``MAX_CHUNK_BYTES`` without splitting any text."""
    return chunk_by_size(pc.binary_length(texts).to_numpy(), MAX_CHUNK_BYTES)


def to_utf8_buffer(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and their offsets into that buffer."""
    texts = texts.cast(pa.large_binary())
    _, bounds, data = texts.buffers()
    bounds = np.frombuffer(bounds, np.int64, len(texts) + 1, texts.offset * 8)
    return data[bounds[0] : bounds[-1]].to_pybytes(), bounds - bounds[0]


def from_utf8_buffer(data: bytes, bounds: np.ndarray) -> pa.Array:
    """Build a string array from a UTF-8 buffer and offsets; the inverse of ``to_utf8_buffer``."""
    return pa.LargeStringArray.from_buffers(
        len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(data)
    )


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all texts and the code point count per text."""
    return (
        np.frombuffer(to_utf8_buffer(texts)[0].decode().encode("utf-32-le"), np.uint32),
        pc.utf8_length(texts).to_numpy(),
    )


def to_list_array(sizes: np.ndarray, values: pa.Array | np.ndarray) -> pa.Array:
    """Group consecutive values into lists of the given sizes."""
    return pa.ListArray.from_arrays(pa.array(offsets(sizes), pa.int32()), values)


def records(**fields: pa.Array | np.ndarray) -> pa.Array:
    """Build a struct array from equal-length field arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def partial_sums(
    batches: Iterable[pa.RecordBatch], flush_rows: int = ROWS_PER_PARTIAL_SUM
) -> Iterator[pa.RecordBatch]:
    """Sum the last column grouped by all others (including null keys), about ``flush_rows`` rows at a time.

    This keeps memory bounded, but a key may be emitted more than once, so Spark must do the final aggregation.
    """

    def sum_by_key(table: pa.Table) -> list[pa.RecordBatch]:
        *key_cols, value_col = table.column_names
        sums = table.group_by(key_cols, use_threads=False).aggregate(
            [(value_col, "sum")]
        )
        return (
            sums.select([*key_cols, f"{value_col}_sum"])
            .rename_columns(table.column_names)
            .to_batches()
        )

    buffer, row_count = [], 0
    for batch in batches:
        buffer.append(batch)
        row_count += len(batch)
        if row_count >= flush_rows:
            yield from sum_by_key(pa.Table.from_batches(buffer))
            buffer, row_count = [], 0
    if buffer:
        yield from sum_by_key(pa.Table.from_batches(buffer))


def hash_texts(texts: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each text."""
    encoded = texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(texts))


def combine_hashes(first: np.ndarray, second: np.ndarray | int) -> np.ndarray:
    """Combine hashes element-wise into an order-sensitive hash of each pair."""
    return (first ^ (first >> 29)) * _GOLDEN_RATIO_64 + second


def hash_to_buckets(hashes: np.ndarray, num_bits: int) -> np.ndarray:
    """Map each hash to one of ``2 ** num_bits`` buckets."""
    return (hashes * _GOLDEN_RATIO_64 >> 64 - num_bits).view(np.int64)


@dataclass(frozen=True)
class Tokens:
    """Tokens for a batch of texts, in input order.

    ``ids`` index into the deduplicated ``vocabulary``, ``rows`` holds each token's text index, and ``starts`` and
    ``ends`` are byte offsets into the concatenated texts. ``counts`` holds the number of tokens per text.
    """

    vocabulary: pa.Array
    ids: np.ndarray
    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    counts: np.ndarray


def tokenize(
    texts: pa.Array, separators: bytes = WHITESPACE, alone: bytes = b""
) -> Tokens:
    """Split texts on ASCII ``separators``. Each ASCII character in ``alone`` becomes a standalone token."""
    data, bounds = to_utf8_buffer(texts)
    in_token = np.frombuffer(
        data.translate(bytes(byte not in separators for byte in range(256))), bool
    )
    can_merge = in_token & np.frombuffer(
        data.translate(bytes(byte not in alone for byte in range(256))), bool
    )
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = ~(can_merge[1:] & can_merge[:-1])
    is_boundary[bounds] = True
    starts = np.flatnonzero(in_token & is_boundary[:-1])
    ends = np.flatnonzero(in_token & is_boundary[1:]) + 1
    encoded = from_utf8_buffer(
        data.translate(None, separators), offsets(ends - starts)
    ).dictionary_encode()
    counts = np.diff(np.searchsorted(starts, bounds))
    return Tokens(
        encoded.dictionary,
        encoded.indices.to_numpy().astype(np.int64),
        owners(counts),
        starts,
        ends,
        counts,
    )


def terms(texts: pa.Array) -> Tokens:
    """Tokenize texts into lowercase terms made of Unicode letters, marks and digits."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7f\pL\pM\pN]", " "
    )
    return tokenize(normalized, NOT_ALPHANUMERIC)
