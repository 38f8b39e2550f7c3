"""Sending batches of rows down all trees of a forest at once, inside a task."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from hearthlift.execution import register_pickle_by_value
from hearthlift.models.bags import compute_bag_counts, pack_rows

register_pickle_by_value(__name__)

ROWS_PER_WALK = 128
PREDICTION_CACHE_SIZE = 100_000

# A split lists its most frequent categories as the bits of one integer, and all others in a sorted array.
BIT_LEVELS = 63

Trees = dict[str, np.ndarray]


def node_keys(nodes: pa.Table, column: str = "node_no") -> np.ndarray:
    """A number for each node, or for the child that ``column`` names, that sorts by tree. A leaf is its own child."""
    return (
        nodes["tree_no"].to_numpy().astype(np.int64) << 32
        | pc.coalesce(nodes[column], nodes["node_no"]).to_numpy()
    )


def flatten(nodes: pa.Table) -> Trees:
    """Lay the nodes of all trees out as arrays, whose size follows the nodes and the categories that they list."""
    nodes = nodes.take(np.argsort(node_keys(nodes))).combine_chunks()
    keys = node_keys(nodes)
    children = [
        np.searchsorted(keys, node_keys(nodes, side))
        for side in ("right_node", "left_node")
    ]
    owner = pc.list_parent_indices(nodes["left_levels"]).to_numpy()
    level = pc.list_flatten(nodes["left_levels"]).to_numpy().astype(np.int64)
    frequent = level < BIT_LEVELS
    level_bits = np.zeros(len(keys), np.int64)
    np.bitwise_or.at(level_bits, owner[frequent], 1 << level[frequent])
    return {
        "keys": keys,
        "roots": np.flatnonzero(nodes["node_no"].to_numpy() == 0),
        "depth": nodes["depth"].to_numpy().astype(np.int8),
        "steps": np.array(pc.max(nodes["depth"]).as_py()),
        "children": np.column_stack(children).astype(np.int32).ravel(),
        "feature": nodes["feature"].fill_null(0).to_numpy(),
        "threshold": nodes["threshold"].fill_null(np.nan).to_numpy(),
        "level_bits": level_bits,
        "rare_levels": np.sort((owner << 32 | level)[~frequent]),
        "prediction": nodes["prediction"].fill_null(np.nan).to_numpy(),
    }


def find_leaves(trees: Trees, features: np.ndarray, roots: np.ndarray) -> np.ndarray:
    """The leaf in which each row ends in each of some trees, as a matrix of rows by trees."""
    levels = np.nan_to_num(features).clip(0, 2**31).astype(np.int64)
    rare = trees["rare_levels"]
    bits = (levels < BIT_LEVELS) << levels.clip(max=BIT_LEVELS)
    row_start = np.arange(len(features))[:, None] * features.shape[1]
    node = np.tile(roots, (len(features), 1))
    for _ in range(trees["steps"]):
        tested = row_start + trees["feature"].take(node)
        left = features.take(tested) <= trees["threshold"].take(node)
        left |= trees["level_bits"].take(node) & bits.take(tested) != 0
        if len(rare):
            wanted = node << 32 | levels.take(tested)
            left |= rare[np.searchsorted(rare[:-1], wanted)] == wanted
        node = trees["children"].take(2 * node + left).astype(np.int64)
    return node


def predict_batches(
    trees: Trees, batches: Iterator[pd.DataFrame]
) -> Iterator[pd.Series]:
    """Each row's mean prediction. Covariates repeat heavily, so a task walks each distinct row only once."""
    known, answers = [], np.empty(0)
    for batch in batches:
        if len(answers) > PREDICTION_CACHE_SIZE:
            known, answers = [], np.empty(0)
        features = batch.to_numpy(np.float64)
        # Rows are numbered in the order in which they first occur, so the known ones keep their numbers.
        numbered = pa.concat_arrays([*known, pack_rows(features)]).dictionary_encode()
        numbers = numbered.indices.to_numpy()[len(answers) :]
        distinct, firsts = np.unique(numbers, return_index=True)
        new = features[firsts[distinct >= len(answers)]]
        walked = (
            _masked_mean(_votes(trees, new[at : at + ROWS_PER_WALK]))
            for at in range(0, len(new), ROWS_PER_WALK)
        )
        known = [numbered.dictionary]
        answers = np.concatenate([answers, *walked])
        yield pd.Series(answers[numbers])


def predict_by_bag(
    trees: Trees, features: pd.DataFrame, draws: pd.Series, trained: pd.Series
) -> pd.DataFrame:
    """Each row's mean prediction over all trees, over those whose bag lacks it, and over the others."""
    values = features.to_numpy(np.float64)
    draws = draws.to_numpy()
    trained = trained.to_numpy()
    numbers = pack_rows(values).dictionary_encode().indices.to_numpy()
    order = np.argsort(numbers)
    result = np.empty((4, len(values)))
    for at in range(0, len(order), ROWS_PER_WALK):
        rows = order[at : at + ROWS_PER_WALK]
        _, firsts, places = np.unique(
            numbers[rows], return_index=True, return_inverse=True
        )
        votes = _votes(trees, values[rows[firsts]])[places]
        inside = (compute_bag_counts(draws[rows], votes.shape[1]) > 0) & trained[
            rows, None
        ]
        result[:, rows] = (
            _masked_mean(votes),
            (~inside).sum(axis=1),
            _masked_mean(votes, ~inside),
            _masked_mean(votes, inside),
        )
    return pd.DataFrame(
        result.T, columns=["ps", "out_trees", "out_ps", "in_ps"]
    ).astype({"out_trees": np.int32})


def _votes(trees: Trees, features: np.ndarray) -> np.ndarray:
    return trees["prediction"].take(find_leaves(trees, features, trees["roots"]))


def _masked_mean(votes: np.ndarray, counted: np.ndarray | bool = True) -> np.ndarray:
    """Each row's mean of the counted votes, which rounding may not carry beyond them; NaN if there are none."""
    counted = np.broadcast_to(counted, votes.shape)
    with np.errstate(invalid="ignore"):
        return ((votes * counted).sum(axis=1) / counted.sum(axis=1)).clip(
            votes.min(axis=1), votes.max(axis=1)
        )
