"""Block-max WAND over one index shard (Broder et al., 2003; Ding and Suel, 2011).

Each query tracks its top-k hits, and the lowest of their scores is its *threshold*. Posting lists advance together,
one block at a time. Within a block, a query's lists are ordered and their block maxima summed until they reach the
threshold; the list that reaches it is the *pivot*. If there is no pivot, the block is skipped. Otherwise only
documents in the essential lists, from the pivot onward, can qualify. A candidate's upper bound is its partial score
from those lists plus the block maxima of the non-essential lists. Only candidates whose bound reaches the threshold
are looked up in the non-essential lists, whose remaining postings are skipped.

The papers advance cursors one document at a time; this implementation vectorises over all of a block's pivot
documents for many queries. Scores are fixed-point integers, so sums are exact in any order, bounds have no rounding
error, and identical documents tie exactly.
"""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hearthlift.llm.arrays import offsets, owners, concat_ranges, chunk_by_size
from hearthlift.llm.posting_blocks import Block

SCORE_UNIT = 2.0**-30

# Any list before the true pivot is also a safe pivot. An earlier one reads a few more postings but avoids most lookups.
PIVOT_SHARE = 0.4

LISTS_PER_STEP = 1 << 16
POSTINGS_PER_STEP = 1 << 17


@dataclass(frozen=True)
class Bm25Params:
    """BM25 parameters for term frequency saturation (``k1``) and document length normalisation (``b``)."""

    k1: float = 1.2
    b: float = 0.75

    def saturation(
        self, term_freqs: np.ndarray, relative_lengths: np.ndarray
    ) -> np.ndarray:
        return (
            term_freqs
            * (self.k1 + 1)
            / (term_freqs + self.k1 * (1 - self.b + self.b * relative_lengths))
        )


@dataclass(frozen=True)
class QueryBatch:
    """A batch of queries with corpus-wide statistics for their terms.

    The terms of query ``q`` are ``terms[bounds[q]:bounds[q + 1]]``, in ascending order. They are indices into
    ``vocabulary`` and ``idf``, which are sorted by descending frequency.
    """

    ids: np.ndarray
    bounds: np.ndarray
    terms: np.ndarray
    vocabulary: pa.Array
    idf: np.ndarray
    mean_length: float


class ShardSearch:
    """Tracks each query's top ``k`` ``scores`` and document ``ids``. Unused slots score 0, and smaller ids win ties."""

    def __init__(self, queries: QueryBatch, k: int, bm25: Bm25Params):
        self._queries, self._bm25 = queries, bm25
        self.scores = np.zeros((len(queries.ids), k), np.int64)
        self.ids = np.zeros_like(self.scores)
        self.postings_read = 0

    def run(self, blocks: Iterable[Block]) -> "ShardSearch":
        queries = self._queries
        query_lengths = np.diff(queries.bounds)
        for block in blocks:
            posting_lists = _Lists(block, queries, self._bm25)
            for chunk in chunk_by_size(query_lengths, LISTS_PER_STEP):
                terms = queries.terms[
                    queries.bounds[chunk.start] : queries.bounds[chunk.stop]
                ]
                in_block = posting_lists.sizes[terms] > 0
                self._search(
                    posting_lists,
                    chunk.start,
                    owners(query_lengths[chunk])[in_block],
                    terms[in_block],
                )
        return self

    def _search(
        self,
        posting_lists: "_Lists",
        query_offset: int,
        query_indices: np.ndarray,
        terms: np.ndarray,
    ) -> None:
        """Search one block for consecutive queries starting at ``query_offset``. Long posting lists are ordered first."""
        bounds = offsets(np.bincount(query_indices))
        thresholds = np.maximum(
            self.scores[query_offset : query_offset + len(bounds) - 1, -1], 1
        )
        cumulative_maxima = offsets(posting_lists.maxima[terms])
        base = cumulative_maxima[bounds[:-1]]
        active = np.flatnonzero(cumulative_maxima[bounds[1:]] - base >= thresholds)
        starts = bounds[active]
        ends = bounds[active + 1]
        base = base[active]
        thresholds = thresholds[active]
        pivots = (
            np.searchsorted(
                cumulative_maxima,
                base + np.ceil(PIVOT_SHARE * thresholds).astype(np.int64),
            )
            - 1
        )
        min_partial_scores = thresholds - (cumulative_maxima[pivots] - base)

        posting_offsets = offsets(posting_lists.sizes[terms])
        postings_to_read = posting_offsets[ends] - posting_offsets[pivots]
        self.postings_read += postings_to_read.sum()
        for chunk in chunk_by_size(
            postings_to_read + len(posting_lists.ids), POSTINGS_PER_STEP
        ):
            num_essential = ends[chunk] - pivots[chunk]
            partial_scores = posting_lists.totals(
                terms[concat_ranges(pivots[chunk], num_essential)], num_essential
            )
            rows, doc_indices = np.nonzero(
                partial_scores >= min_partial_scores[chunk, None]
            )
            scores = partial_scores[rows, doc_indices].astype(np.int64)
            rows = rows + chunk.start
            num_nonessential = (pivots - starts)[rows]
            for subchunk in chunk_by_size(num_nonessential, POSTINGS_PER_STEP):
                nonessential_terms = terms[
                    concat_ranges(starts[rows[subchunk]], num_nonessential[subchunk])
                ]
                scores[subchunk] += posting_lists.look_up(
                    nonessential_terms,
                    num_nonessential[subchunk],
                    doc_indices[subchunk],
                )
            qualifies = scores >= thresholds[rows]
            if qualifies.any():
                self._admit(
                    query_offset + active[rows[qualifies]],
                    scores[qualifies],
                    posting_lists.ids[doc_indices[qualifies]],
                )

    def _admit(
        self, query_indices: np.ndarray, scores: np.ndarray, ids: np.ndarray
    ) -> None:
        k = self.scores.shape[1]
        updated_queries, hit_counts = np.unique(query_indices, return_counts=True)
        scores = np.append(self.scores[updated_queries], scores)
        ids = np.append(self.ids[updated_queries], ids)
        order = np.lexsort(
            (ids, -scores, np.append(np.repeat(updated_queries, k), query_indices))
        )
        top_k = order[offsets(hit_counts + k)[:-1, None] + np.arange(k)]
        self.scores[updated_queries], self.ids[updated_queries] = (
            scores[top_k],
            ids[top_k],
        )


class _Lists:
    """A block's posting lists, indexed by query term, with their lengths (``sizes``) and maximum scores (``maxima``)."""

    def __init__(self, block: Block, queries: QueryBatch, bm25: Bm25Params):
        self.ids = block.ids
        list_indices = (
            pc.index_in(queries.vocabulary, block.terms).fill_null(-1).to_numpy()
        )
        self.sizes = np.append(np.diff(block.bounds), 0)[list_indices]
        self._starts = offsets(self.sizes)[:-1]
        postings = concat_ranges(block.bounds[list_indices], self.sizes)
        term_indices = owners(self.sizes)
        self._places = block.places[postings]
        self._keys = term_indices * len(self.ids) + self._places
        saturation = bm25.saturation(
            block.counts[postings], block.lengths[self._places] / queries.mean_length
        )
        self._scores = np.maximum(
            np.rint(queries.idf[term_indices] * saturation / SCORE_UNIT), 1
        )
        self.maxima = np.zeros(len(list_indices), np.int64)
        self.maxima[list_indices >= 0] = np.maximum.reduceat(
            self._scores, self._starts[list_indices >= 0]
        )

    def totals(self, terms: np.ndarray, group_sizes: np.ndarray) -> np.ndarray:
        """Sum the scores of each consecutive group of terms for every document in the block."""
        sizes, num_docs = self.sizes[terms], len(self.ids)
        postings = concat_ranges(self._starts[terms], sizes)
        flat_indices = self._places.take(postings)
        flat_indices += np.repeat(
            np.arange(len(group_sizes)) * num_docs,
            np.diff(offsets(sizes)[offsets(group_sizes)]),
        )
        return np.bincount(
            flat_indices, self._scores.take(postings), len(group_sizes) * num_docs
        ).reshape(-1, num_docs)

    def look_up(
        self, terms: np.ndarray, group_sizes: np.ndarray, doc_indices: np.ndarray
    ) -> np.ndarray:
        """Sum the scores of each consecutive group of terms for that group's document in ``doc_indices``."""
        group_indices = owners(group_sizes)
        keys = terms * len(self.ids) + doc_indices[group_indices]
        positions = np.searchsorted(self._keys[:-1], keys)
        return np.bincount(
            group_indices,
            self._scores[positions] * (self._keys[positions] == keys),
            len(group_sizes),
        ).astype(np.int64)
