"""Inverted index blocks, each holding all postings for a few hundred documents.

The index is partitioned by document, so a block holds one segment of each posting list and can be searched
independently. Documents of similar length share a block, which keeps the block-max score bounds tight.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hearthlift.llm.arrays import to_list_array, offsets, chunk_by_size, terms

# ``frequencies`` counts each term's postings. A posting is a block-local document index (``places``) and the term
# frequency in that document (``counts``).
BLOCK_SCHEMA = (
    "documents long, words long, ids array<long>, lengths array<long>, "
    "terms array<string>, frequencies array<int>, places binary, counts binary"
)
PLACE, COUNT = np.dtype("<u2"), np.dtype("<u4")

BLOCK_BYTES = 1 << 21


@dataclass(frozen=True)
class Block:
    """A deserialized block. Postings for term ``t`` span ``bounds[t]:bounds[t + 1]``, sorted by document index."""

    ids: np.ndarray
    lengths: np.ndarray
    terms: pa.Array
    bounds: np.ndarray
    places: np.ndarray
    counts: np.ndarray


def build_blocks(
    batches: Iterator[pa.RecordBatch], block_documents: int
) -> Iterator[pa.RecordBatch]:
    """Build ``BLOCK_SCHEMA`` rows from ``id`` and ``text`` rows, processing each batch's longest texts first."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy()
        order = np.argsort(-sizes, kind="stable")
        for chunk in chunk_by_size(
            np.maximum(sizes[order], -(-BLOCK_BYTES // block_documents)), BLOCK_BYTES
        ):
            yield _build_posting_block(batch.take(order[chunk]))


def read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
    for batch in batches:
        for row in batch.to_struct_array():
            yield Block(
                row["ids"].values.to_numpy(),
                row["lengths"].values.to_numpy(),
                row["terms"].values,
                offsets(row["frequencies"].values.to_numpy()),
                np.frombuffer(row["places"].as_buffer(), PLACE).astype(np.int64),
                np.frombuffer(row["counts"].as_buffer(), COUNT),
            )


def _build_posting_block(documents: pa.RecordBatch) -> pa.RecordBatch:
    tokens = terms(documents["text"])
    postings, term_freqs = np.unique(
        tokens.ids * len(documents) + tokens.rows, return_counts=True
    )
    term_ids, doc_indices = np.divmod(postings, len(documents))
    list_columns = {
        "ids": documents["id"],
        "lengths": tokens.counts,
        "terms": tokens.vocabulary.cast(pa.string()),
        "frequencies": np.bincount(term_ids).astype(np.int32),
    }
    return pa.record_batch(
        {
            "documents": [len(documents)],
            "words": [len(tokens.ids)],
            **{
                name: to_list_array([len(values)], values)
                for name, values in list_columns.items()
            },
            "places": [doc_indices.astype(PLACE).tobytes()],
            "counts": [term_freqs.astype(COUNT).tobytes()],
        }
    )
