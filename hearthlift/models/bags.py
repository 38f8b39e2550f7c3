"""Poisson bootstrap samples (*bags*), derived from row hashes instead of being stored.

Sample counts are Poisson with mean 1 and independent across rows and trees, so a different 1/e of the rows is
out-of-bag for each tree. Training and out-of-bag scoring compute the same counts regardless of partitioning.
"""

import math
from collections.abc import Iterator, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa

from hearthlift.execution import register_pickle_by_value

register_pickle_by_value(__name__)

# Number of trees whose totals for a cell are packed into one row. The ``grove`` column identifies the tree group.
TREES_PER_GROUP = 16
ROWS_PER_DRAW = 512

_POISSON_BOUNDS = [
    round(2**16 * partial_sum / math.e)
    for partial_sum in accumulate(1 / math.factorial(n) for n in range(7))
]

# The increment and the two mixing steps of the SplitMix64 generator (Steele et al., 2014).
_SPLITMIX_INCREMENT = np.uint64(0x9E3779B97F4A7C15)
_SPLITMIX_ROUNDS = (
    (30, np.uint64(0xBF58476D1CE4E5B9)),
    (27, np.uint64(0x94D049BB133111EB)),
)


def bagging_hash(key_cols: Sequence[str], seed: int) -> str:
    """Return a SQL expression for the hash that determines a row's sample count in every bag."""
    return f"xxhash64({int(seed)}L, 'bag', {', '.join(f'`{name}`, `{name}` IS NULL' for name in key_cols)})"


def compute_bag_counts(row_hashes: np.ndarray, trees: int) -> np.ndarray:
    """Return bootstrap sample counts as a matrix of shape (rows, trees). Each count uses 16 random bits."""
    state = (
        row_hashes.view(np.uint64)[:, None]
        + np.arange(1, trees // 4 + 2, dtype=np.uint64) * _SPLITMIX_INCREMENT
    )
    for shift, multiplier in _SPLITMIX_ROUNDS:
        state = (state ^ state >> shift) * multiplier
    uniform_draws = (state ^ state >> 31).view(np.uint16)[:, :trees]
    return sum((uniform_draws >= bound).view(np.uint8) for bound in _POISSON_BOUNDS)


def cell_totals(
    batches: Iterator[pa.RecordBatch], edges: Sequence[np.ndarray], trees: int
) -> Iterator[pa.RecordBatch]:
    """Aggregate rows of features, a ``draw`` hash and an integer ``target`` into a count and target sum per bag.

    Consecutive rows with the same ``bins`` form a cell. Each cell yields one row of packed ``totals`` per tree
    group (``grove``).
    """
    num_groups = math.ceil(trees / TREES_PER_GROUP)
    for batch in batches:
        for offset in range(0, len(batch), ROWS_PER_DRAW):
            rows = batch.slice(offset, ROWS_PER_DRAW)
            inputs = (column.to_numpy(zero_copy_only=False) for column in rows.columns)
            bins = np.column_stack(list(map(np.searchsorted, edges, inputs))).astype(
                np.int32
            )
            cell_starts = np.flatnonzero(np.diff(bins, axis=0, prepend=-1).any(axis=1))
            counts = compute_bag_counts(
                rows["draw"].to_numpy(), num_groups * TREES_PER_GROUP
            ).astype(np.int64)
            row_stats = (counts, counts * rows["target"].to_numpy()[:, None])
            totals = np.stack(
                [np.add.reduceat(stat, cell_starts) for stat in row_stats], axis=-1
            )
            yield pa.record_batch(
                {
                    "grove": np.tile(
                        np.arange(num_groups, dtype=np.int32), len(cell_starts)
                    ),
                    "bins": pack_rows(np.repeat(bins[cell_starts], num_groups, axis=0)),
                    "totals": pack_rows(
                        totals.reshape(len(cell_starts) * num_groups, -1)
                    ),
                }
            )


def pack_rows(matrix: np.ndarray) -> pa.Array:
    """Serialize each row of a matrix as a binary value."""
    row_type = pa.binary(matrix.shape[1] * matrix.itemsize)
    data = pa.py_buffer(np.ascontiguousarray(matrix))
    return pa.Array.from_buffers(row_type, len(matrix), [None, data]).cast(pa.binary())


def unpack_rows(rows: pa.Array, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(rows.to_numpy(zero_copy_only=False)), dtype).reshape(
        len(rows), -1
    )
