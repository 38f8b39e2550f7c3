"""Hamming-distance self-join of 64-bit fingerprints using a binary trie.

The join traverses pairs of nodes in lockstep. Descending to children with different bits adds one to the pair's
distance, and a pair is pruned as soon as it exceeds the distance budget. Pairs that reach the leaves become edges.

Very few pairs can be pruned near the root. However, fingerprints within distance d match exactly in at least one of
d + 1 bit blocks. The join therefore uses d + 1 tries, each rotated to start with a different block, and requires an
exact match on that block. Below it, node pairs with too many leaves for one task are expanded with DataFrame
operations, regardless of skew, and all others are traversed within tasks. No matches are missed.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthlift.functions.expressions import named
from hearthlift.llm.arrays import offsets, owners, chunk_by_size
from hearthlift.sources.storage import materialize

FINGERPRINT_BITS = 64
LEAVES_PER_WALK = 1 << 17
PAIRS_PER_STEP = 1 << 16
LEVELS_PER_PASS = 3

# Identifies a node pair: ``turn`` is the rotation, ``flips`` the XOR of the two prefixes, and ``prefix`` the smaller one.
_NODE_PAIR_KEYS = ["turn", "flips", "prefix"]


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, leaves_per_walk: int = LEAVES_PER_WALK
) -> DataFrame:
    """Return edges ``a``, ``b`` with the same connected components as all pairs within ``max_distance`` bits.

    The ``fingerprint`` column must be distinct and cheap to read. Each task reduces the pairs it finds to a spanning
    forest, so a cluster of near-duplicates produces about as many edges as it has members.
    """
    if not 0 <= max_distance < FINGERPRINT_BITS or leaves_per_walk < 2:
        raise ValueError(
            f"The distance must be from 0 to {FINGERPRINT_BITS - 1}, and a walk must take two leaves or more"
        )
    depth = FINGERPRINT_BITS // (max_distance + 1)
    rotations = fingerprints.selectExpr(
        "fingerprint", f"explode(sequence(0, {max_distance * depth}, {depth})) AS turn"
    )
    leaves = rotations.selectExpr(
        "turn", f"{_rotate_left('fingerprint', 'turn')} AS key", "0L AS flips"
    )

    pair_dfs = []
    while True:
        node = f"(key & shiftleft(-1L, {FINGERPRINT_BITS - depth}))"
        leaves = leaves.select(
            "*", *named(node=node, prefix=f"least({node}, {node} ^ flips)")
        )
        sizes = leaves.groupBy(*_NODE_PAIR_KEYS).agg(
            *named(size="count(*)", exists="flips = 0 OR min(node) < max(node)")
        )
        oversized = materialize(sizes.filter(F.col("size") > leaves_per_walk))
        if oversized.isEmpty():
            pair_dfs.append(_group_by_node_pair(leaves))
            break
        pair_dfs.append(
            _group_by_node_pair(
                materialize(leaves.join(oversized, _NODE_PAIR_KEYS, "left_anti"))
            )
        )
        next_depth = min(depth + LEVELS_PER_PASS, FINGERPRINT_BITS)
        leaves = leaves.join(oversized.filter("exists"), _NODE_PAIR_KEYS, "left_semi")
        leaves = materialize(_descend(leaves, depth, next_depth, max_distance))
        depth = next_depth

    # Traversal is expensive relative to the input size, so AQE must not coalesce these partitions.
    num_partitions = int(
        fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    pairs = (
        reduce(DataFrame.union, pair_dfs)
        .repartition(num_partitions, *_NODE_PAIR_KEYS)
        .select("turn", "keys", "first_size")
    )
    edges = pairs.mapInArrow(
        partial(_emit_edges, budget=max_distance), "turn int, a long, b long"
    )
    return edges.select(
        *named(
            a=_rotate_left("a", f"{FINGERPRINT_BITS} - turn"),
            b=_rotate_left("b", f"{FINGERPRINT_BITS} - turn"),
        )
    )


def find_close_leaf_pairs(
    keys: np.ndarray, pairs: np.ndarray, budget: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Traverse node pairs to the leaves and yield the indices of key pairs within Hamming distance ``budget``.

    A node is a range of sorted keys. ``pairs`` has five rows: the start and end of one node, the start and end of
    the other, and the distance so far. Large frontiers are processed in chunks to bound memory use.
    """
    cumulative_ones = np.zeros((FINGERPRINT_BITS, len(keys) + 1), np.int32)
    for depth in range(FINGERPRINT_BITS):
        np.cumsum(
            (keys >> FINGERPRINT_BITS - 1 - depth) & 1, out=cumulative_ones[depth, 1:]
        )
    stack = [(0, pairs.astype(np.int32))]
    while stack:
        depth, (a_start, a_end, b_start, b_end, distances) = stack.pop()
        if depth == FINGERPRINT_BITS:
            yield a_start, b_start
            continue
        a_middle = a_end - (
            cumulative_ones[depth][a_end] - cumulative_ones[depth][a_start]
        )
        b_middle = b_end - (
            cumulative_ones[depth][b_end] - cumulative_ones[depth][b_start]
        )
        # For a node paired with itself, skip the (1, 0) child pair because it duplicates (0, 1).
        mirrored_end = np.where(a_start == b_start, a_middle, a_end)
        children = np.hstack(
            [
                [a_start, a_middle, b_start, b_middle, distances],
                [a_middle, a_end, b_middle, b_end, distances],
                [a_start, a_middle, b_middle, b_end, distances + 1],
                [a_middle, mirrored_end, b_start, b_middle, distances + 1],
            ]
        )
        a_start, a_end, b_start, b_end, distances = children
        children = children[
            :,
            (distances <= budget)
            & (b_end > b_start)
            & (a_end - a_start > (a_start == b_start)),
        ]
        for offset in range(0, children.shape[1], PAIRS_PER_STEP):
            stack.append((depth + 1, children[:, offset : offset + PAIRS_PER_STEP]))


def _rotate_left(value: str, bits: str) -> str:
    return f"shiftleft({value}, {bits}) | shiftrightunsigned({value}, {FINGERPRINT_BITS} - ({bits}))"


def _descend(leaves: DataFrame, depth: int, next_depth: int, budget: int) -> DataFrame:
    """Replicate each leaf to its descendant node pairs at ``next_depth``, pruning those over the distance budget."""
    branched = leaves.selectExpr(
        "*", f"explode(sequence(0L, {2 ** (next_depth - depth) - 1}L)) AS branch"
    )
    candidates = branched.selectExpr(
        "turn",
        "key",
        f"flips | shiftleft(branch, {FINGERPRINT_BITS - next_depth}) AS flips",
    )
    return candidates.filter(F.bit_count("flips") <= budget)


def _group_by_node_pair(leaves: DataFrame) -> DataFrame:
    """Return one row per node pair, with its keys and the number of keys in the node that sorts first."""
    # Flipping the sign bit makes signed numbers compare like unsigned ones.
    in_first_node = f"(node ^ {-(2**63)}L) <= (node ^ flips ^ {-(2**63)}L)"
    pairs = leaves.groupBy(*_NODE_PAIR_KEYS).agg(
        *named(keys="collect_list(key)", first_size=f"count_if({in_first_node})")
    )
    return pairs.filter(
        "IF(flips = 0, first_size > 1, first_size BETWEEN 1 AND size(keys) - 1)"
    )


def _emit_edges(
    batches: Iterator[pa.RecordBatch], budget: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in chunk_by_size(
            batch["keys"].value_lengths().to_numpy(), LEAVES_PER_WALK
        ):
            pair_rows = batch[chunk]
            sizes = pair_rows["keys"].value_lengths().to_numpy()
            keys = pair_rows["keys"].flatten().to_numpy().view(np.uint64)
            pair_indices = owners(sizes)
            bounds = offsets(sizes)
            keys = keys[np.lexsort((keys, pair_indices))]
            start = bounds[:-1]
            middle = bounds[:-1] + pair_rows["first_size"].to_numpy()
            end = bounds[1:]
            pairs = np.stack(
                [
                    start,
                    middle,
                    np.where(middle == end, start, middle),
                    end,
                    np.zeros_like(end),
                ]
            )
            roots = _find_roots(len(keys), find_close_leaf_pairs(keys, pairs, budget))
            non_roots = np.flatnonzero(roots != np.arange(len(keys)))
            signed_keys = keys.view(np.int64)
            yield pa.record_batch(
                {
                    "turn": pair_rows["turn"].take(pair_indices[non_roots]),
                    "a": signed_keys[non_roots],
                    "b": signed_keys[roots[non_roots]],
                }
            )


def _find_roots(
    size: int, edges: Iterator[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Return the smallest index in each element's connected component, using union-find over batches of edges."""
    roots = np.arange(size)
    for a, b in edges:
        while (unmerged := roots[a] != roots[b]).any():
            a, b = roots[a[unmerged]], roots[b[unmerged]]
            np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
            while not np.array_equal(grandparents := roots[roots], roots):
                roots = grandparents
    return roots
