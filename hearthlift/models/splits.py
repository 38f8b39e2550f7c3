"""Histogram aggregation and split selection, the two steps of growing all trees by one level.

Node ``n`` has children ``2n + 1`` and ``2n + 2``. Thresholds here are bin indices, and targets are quantized integers.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from hearthlift.execution import register_pickle_by_value
from hearthlift.models.bags import TREES_PER_GROUP, unpack_rows
from hearthlift.models.tree_walk import Trees, find_leaves

register_pickle_by_value(__name__)

HISTOGRAM_SCHEMA = (
    "tree_no int, node_no bigint, feature int, bin bigint, rows bigint, total bigint"
)

GROWING_NODE_SCHEMA = pa.schema(
    {
        "tree_no": pa.int32(),
        "node_no": pa.int64(),
        "depth": pa.int32(),
        "feature": pa.int32(),
        "threshold": pa.float64(),
        "left_levels": pa.list_(pa.int32()),
        "left_node": pa.int64(),
        "right_node": pa.int64(),
        "prediction": pa.float64(),
        "error_reduction": pa.float64(),
    }
)


def build_node_table(**columns: np.ndarray | pa.Array) -> pa.Table:
    """Build a table with ``GROWING_NODE_SCHEMA``, filling omitted columns with nulls."""
    nulls = pa.nulls(len(columns["node_no"]))
    return pa.table(
        {name: columns.get(name, nulls) for name in GROWING_NODE_SCHEMA.names}
    ).cast(GROWING_NODE_SCHEMA)


def compute_histograms(
    batches: Iterator[pa.RecordBatch], trees: Trees, depth: int
) -> Iterator[pa.RecordBatch]:
    """Aggregate cells into partial row counts and target sums per feature and bin, for each node at ``depth``."""
    for batch in batches:
        group_ids = batch["grove"].to_numpy()
        for group in np.unique(group_ids):
            cells = batch.filter(group_ids == group)
            roots = trees["roots"][group * TREES_PER_GROUP :][:TREES_PER_GROUP]
            bins = unpack_rows(cells["bins"], np.int32)
            totals = unpack_rows(cells["totals"], np.int64).reshape(len(cells), -1, 2)[
                :, : len(roots)
            ]
            leaves = find_leaves(trees, bins.astype(np.float64), roots)
            cell_idx, tree_idx = np.nonzero(
                (totals[:, :, 0] > 0) & (trees["depth"].take(leaves) == depth)
            )
            node_prefix = leaves[cell_idx, tree_idx] << 32
            stats = totals[cell_idx, tree_idx].T.copy()
            for feature, feature_bins in enumerate(bins.T):
                bin_keys = pa.array(
                    node_prefix | feature_bins[cell_idx]
                ).dictionary_encode()
                sums = np.zeros((2, len(bin_keys.dictionary)), np.int64)
                for column, values in zip(sums, stats):
                    np.add.at(column, bin_keys.indices.to_numpy(), values)
                node_idx, bin_no = np.divmod(bin_keys.dictionary.to_numpy(), 2**32)
                tree_no, node_no = np.divmod(trees["keys"][node_idx], 2**32)
                columns = [
                    tree_no.astype(np.int32),
                    node_no,
                    np.full(len(node_idx), feature, np.int32),
                    bin_no,
                    *sums,
                ]
                yield pa.record_batch(
                    columns, ["tree_no", "node_no", "feature", "bin", "rows", "total"]
                )


@dataclass(frozen=True)
class Splitter:
    """Selects each node's best split from ``candidates`` features, sampled from those that vary within the node.

    The first ``numeric`` features are split at bin boundaries. The rest are categorical and are split after sorting
    their categories by mean target, which finds the optimal subset. Each feature's last bin, which holds null or
    unknown values, always goes to the right child.
    """

    last_bins: Sequence[int]
    numeric: int
    candidates: int
    seed: int

    def split(self, histogram: pa.Table, depth: int) -> pa.Table:
        """Return one tree's nodes at ``depth``, split where this reduces the squared error, plus the new leaves."""
        tree_no = histogram["tree_no"][0].as_py()
        splits = _SplitCandidates(histogram, self.last_bins, self.numeric)
        best, gain = splits.best(
            np.random.default_rng([self.seed % 2**64, tree_no, depth]), self.candidates
        )
        is_split = gain > 0
        is_categorical = is_split & (splits.feature[best] >= self.numeric)
        # List the side of a categorical split with fewer rows, so that unseen values go to the larger child.
        swap = (
            is_categorical
            & (splits.sizes[0, best] > splits.sizes[1, best])
            & ~splits.ends_unnamed[best]
        )
        children = 2 * splits.node[best] + [[1], [2]]
        parents = build_node_table(
            tree_no=np.full(len(best), tree_no),
            node_no=splits.node[best],
            depth=np.full(len(best), depth),
            feature=pa.array(splits.feature[best], mask=~is_split),
            threshold=pa.array(splits.bins[best], mask=~is_split | is_categorical),
            left_levels=splits.bins_on_one_side(best, is_categorical, swap),
            left_node=pa.array(children[0], mask=~is_split),
            right_node=pa.array(children[1], mask=~is_split),
            prediction=pa.array(
                splits.sums[:, best].sum(axis=0) / splits.sizes[:, best].sum(axis=0),
                mask=is_split,
            ),
            error_reduction=pa.array(gain, mask=~is_split),
        )
        new_leaves = build_node_table(
            tree_no=np.full(2 * is_split.sum(), tree_no),
            node_no=children[:, is_split].ravel(),
            depth=np.full(2 * is_split.sum(), depth + 1),
            prediction=np.where(swap, splits.means[::-1, best], splits.means[:, best])[
                :, is_split
            ].ravel(),
        )
        return pa.concat_tables([parents, new_leaves]).combine_chunks()


class _SplitCandidates:
    """A tree's candidate splits, one after each histogram entry, with ``sizes``, ``sums`` and ``means`` per side.

    The entries for one node and feature form a contiguous *run*, in split order. Every node has a run per feature.
    """

    def __init__(self, histogram: pa.Table, last_bins: Sequence[int], numeric: int):
        entries = np.stack(
            [
                histogram[name].to_numpy()
                for name in ("node_no", "feature", "bin", "rows", "total")
            ]
        )
        node, feature, bins, row_counts, target_sums = entries
        is_unknown = bins == np.take(last_bins, feature)
        order = np.lexsort(
            (
                bins,
                np.where(feature < numeric, 0, target_sums / row_counts),
                is_unknown,
                feature,
                node,
            )
        )
        self.node, self.feature, self.bins, row_counts, target_sums = entries[:, order]

        self._inputs = len(last_bins)
        is_run_start = np.diff(self.node * self._inputs + self.feature, prepend=-1) > 0
        self._run = np.cumsum(is_run_start) - 1
        self._starts = np.flatnonzero(is_run_start)
        self._ends = np.append(self._starts[1:], len(is_run_start)) - 1
        self.ends_unnamed = is_unknown[order][self._ends][self._run]
        self.sizes, self.sums = self._sides(row_counts), self._sides(target_sums)
        self.means = self.sums / np.maximum(self.sizes, 1)

    def best(
        self, rng: np.random.Generator, features_per_split: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the index and gain of each node's best split over a random subset of features.

        Means that differ by less than one quantization step are treated as equal.
        """
        sort_keys = rng.random(len(self._starts)) + (self._starts == self._ends)
        is_sampled = (
            sort_keys.reshape(-1, self._inputs).argsort(axis=1).argsort(axis=1).ravel()
            < features_per_split
        )
        (left, right), mean_diff = self.sizes, np.abs(self.means[0] - self.means[1])
        gain = np.where(
            is_sampled[self._run] & (mean_diff >= 1),
            mean_diff**2 * left * right / (left + right),
            0,
        )
        best = np.lexsort((sort_keys[self._run], -gain, self.node))[
            self._starts[:: self._inputs]
        ]
        return best, gain[best]

    def bins_on_one_side(
        self, splits: np.ndarray, mask: np.ndarray, after: np.ndarray
    ) -> pa.Array:
        """Return each node's bins up to its split, or past it if ``after`` is set. Null where ``mask`` is false."""
        node = self._run // self._inputs
        keep = (
            mask[node]
            & (self._run == self._run[splits][node])
            & ((np.arange(len(node)) > splits[node]) == after[node])
        )
        offsets = np.searchsorted(node[keep], np.arange(len(splits) + 1)).astype(
            np.int32
        )
        return pa.ListArray.from_arrays(offsets, self.bins[keep], mask=pa.array(~mask))

    def _sides(self, values: np.ndarray) -> np.ndarray:
        # The cumulative sum may overflow, but differences within a run are still exact.
        cumulative = np.cumsum(values)
        start_sums = (cumulative - values)[self._starts]
        end_sums = cumulative[self._ends]
        return np.stack(
            [cumulative - start_sums[self._run], end_sums[self._run] - cumulative]
        )
