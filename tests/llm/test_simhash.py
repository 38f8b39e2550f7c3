"""Tests for SimHash near-duplicate grouping, checked against per-bit fingerprints and all-pairs comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from hearthlift.llm import queries, trie_join
from hearthlift.llm.components import connected_components
from hearthlift.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from tests.llm import corpora
from tests.support import assert_same_rows, make_df, tuples


def fingerprint(text):
    words = re.findall(
        r"\S+", re.sub("[A-Z]", lambda match: match[0].lower(), text or ""), re.ASCII
    )
    shingles = [
        " ".join(words[i : i + 3])
        for i in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = np.array(
        [xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes >> bit & 1) > len(hashes)
    )


def find_pairs_within_distance(values, max_distance):
    return [
        (a, b)
        for a, b in combinations(values, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def roots(edges):
    components = {}
    for a, b in edges:
        if b not in components.get(a, ()):
            merged = components.get(a, {a}) | components.get(b, {b})
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def expected_groups(rows):
    fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in rows]
    root = {value: value for _, value in fingerprints}
    root |= roots(find_pairs_within_distance(root, 3))
    descending = sorted(
        (row for row in fingerprints if row[0] is not None), reverse=True
    )
    min_id_by_root = {root[value]: doc_id for doc_id, value in descending}
    return [
        (doc_id, f"{value:016x}", min_id_by_root.get(root[value]))
        for doc_id, value in fingerprints
    ]


def make_clustered_fingerprints(count, seed):
    """Generate distinct signed fingerprints within a few bits of cluster centers, about half in one cluster."""
    rng = random.Random(seed)
    centers = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(20))]
    centers += centers[-1:] * len(centers)
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 4)))
        for _ in range(count)
    )
    return np.unique(
        np.array([rng.choice(centers) ^ mask for mask in flip_masks], np.uint64)
    ).view(np.int64)


def test_groups_match_brute_force(spark, corpus):
    expected = expected_groups(corpora.texts_by_id(corpus).items())
    assert_same_rows(tuples(queries.simhash_groups(spark, corpus)), expected)


@pytest.mark.parametrize("distance", [0, 1, 3, 7])
def test_trie_traversal_finds_each_pair_within_distance_once(monkeypatch, distance):
    monkeypatch.setattr(trie_join, "PAIRS_PER_STEP", 500)
    values = make_clustered_fingerprints(700, distance)
    root_pair = np.array([[0], [len(values)], [0], [len(values)], [0]])
    batches = trie_join.find_close_leaf_pairs(
        values.view(np.uint64), root_pair, distance
    )
    actual = [
        pair for a, b in batches for pair in zip(values[a].tolist(), values[b].tolist())
    ]
    assert sorted(actual) == sorted(
        find_pairs_within_distance(values.tolist(), distance)
    )


@pytest.mark.parametrize(
    ("distance", "leaves_per_walk"), [(3, 80), (4, 10_000), (0, 10)]
)
def test_splitting_skewed_trie_nodes_preserves_connectivity(
    spark, distance, leaves_per_walk
):
    values = make_clustered_fingerprints(800, 5).tolist()
    edges = tuples(
        trie_join.find_spanning_edges(
            make_df(spark, zip(values), "fingerprint bigint"), distance, leaves_per_walk
        )
    )
    assert roots(edges) == roots(find_pairs_within_distance(values, distance))


def test_connected_components_on_chain_star_and_cycles(spark):
    chain = random.Random(2).sample(range(-30, 30), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(100, 200)),
        (70, 71),
        (71, 70),
        (70, 70),
    ]
    assert dict(
        tuples(connected_components(make_df(spark, edges, "a bigint, b bigint")))
    ) == roots(edges)


def test_deduplicates_dirty_rows_to_one_per_group(unruly, as_if_large):
    rows = tuples(unruly)
    expected = expected_groups([row[:2] for row in rows])
    assert_same_rows(tuples(find_near_duplicate_groups(unruly)), expected)
    deduplicated = tuples(drop_near_duplicates(unruly))
    assert set(deduplicated) <= set(rows)
    groups = {(group_id, fingerprint_hex) for _, fingerprint_hex, group_id in expected}
    assert_same_rows(
        [(row[0], f"{fingerprint(row[1]):016x}") for row in deduplicated], list(groups)
    )
