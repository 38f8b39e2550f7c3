"""Near-duplicate detection and removal using SimHash.

Shingles are sequences of ``shingle_words`` consecutive words, ASCII-lowercased and joined by spaces, repeats included;
a shorter text forms a single shingle. A fingerprint bit is set if it is set in more than half of the shingles' XXH64
hashes. Documents are linked if their fingerprints are within Hamming distance ``max_distance``, and each connected
component is a group. Exact duplicates share a fingerprint, so the search processes them only once.

A text that is null or has no words gets fingerprint zero and is linked like any other. IDs are only used to label
groups: rows with a null or duplicate ID are still grouped by their own text.
"""

from dataclasses import dataclass
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthlift.llm.components import connected_components
from hearthlift.llm.frames import make_text_udf, clean_text
from hearthlift.llm.trie_join import LEAVES_PER_WALK, find_spanning_edges
from hearthlift.sources.storage import materialize


@dataclass(frozen=True)
class SimHashConfig:
    """Near-duplicate matching settings. ``leaves_per_walk`` bounds task memory and does not affect the result."""

    shingle_words: int = 3
    max_distance: int = 3
    seed: int = 42
    leaves_per_walk: int = LEAVES_PER_WALK

    def fingerprint(self, text: str) -> Column:
        """Compute the SimHash fingerprint of a text column as a signed 64-bit integer."""
        return make_text_udf(self._fingerprints, "long")(clean_text(text))

    def _fingerprints(self, texts: pa.Array) -> pa.Array:
        fingerprint_bits = [
            self._majority(text.as_py().lower().split())
            for text in texts.cast(pa.large_binary())
        ]
        return pa.array(np.packbits(fingerprint_bits).view(np.int64))

    def _majority(self, words: list[bytes]) -> np.ndarray:
        shifted_words = (
            islice(words, offset, None)
            for offset in range(min(self.shingle_words, len(words)))
        )
        shingle_hashes = np.fromiter(
            map(
                xxhash.xxh64_intdigest,
                map(b" ".join, zip(*shifted_words)),
                repeat(self.seed),
            ),
            np.uint64,
        )
        return (
            np.unpackbits(shingle_hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint32)
            > len(shingle_hashes) // 2
        )


def find_near_duplicate_groups(
    docs: DataFrame,
    simhash: SimHashConfig = SimHashConfig(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's ID, ``fingerprint`` (16 hex digits) and ``component_id`` (the minimum ID in its group).

    ``component_id`` is null only if every ID in the group is null.
    """
    fingerprints = materialize(
        docs.select(
            F.col(doc_id).alias("name"), simhash.fingerprint(text).alias("fingerprint")
        )
    )
    clustered = _cluster_fingerprints(fingerprints, simhash)
    component_ids = materialize(
        clustered.groupBy("root").agg(F.min("name").alias("component_id"))
    )
    groups = materialize(
        clustered.join(component_ids, "root").select("fingerprint", "component_id")
    )
    fingerprint_hex = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    labelled = fingerprints.join(groups, "fingerprint")
    return labelled.select(
        F.col("name").alias(doc_id),
        fingerprint_hex.alias("fingerprint"),
        "component_id",
    )


def drop_near_duplicates(
    docs: DataFrame,
    simhash: SimHashConfig = SimHashConfig(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep one unmodified row per group: the one with the lowest ID (nulls last), then the lowest row hash."""
    non_text_cols = (
        F.col(f"`{col_name.replace('`', '``')}`")
        for col_name in docs.columns
        if col_name != text
    )
    digest = F.unhex(
        F.md5(F.to_json(F.struct(*non_text_cols, F.xxhash64(text), F.isnull(text))))
    ).alias("digest")
    sort_key = F.struct(
        F.isnull(doc_id).alias("unnamed"), F.col(doc_id).alias("id"), digest
    ).alias("name")
    fingerprints = materialize(
        docs.select(sort_key, simhash.fingerprint(text).alias("fingerprint"))
    )
    canonical_digests = (
        _cluster_fingerprints(fingerprints, simhash)
        .groupBy("root")
        .agg(F.min("name")["digest"].alias("digest"))
    )
    # Deduplication and the join share a single shuffle on digest.
    distinct_rows = docs.select(digest, F.struct("*").alias("row")).dropDuplicates(
        ["digest"]
    )
    return distinct_rows.join(canonical_digests, "digest", "left_semi").select("row.*")


def _cluster_fingerprints(fingerprints: DataFrame, simhash: SimHashConfig) -> DataFrame:
    """Return each distinct ``fingerprint`` with its minimum ``name`` and its component's ``root`` fingerprint."""
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("name").alias("name"))
    )
    components = connected_components(
        find_spanning_edges(
            distinct_fingerprints, simhash.max_distance, simhash.leaves_per_walk
        )
    )
    clustered = distinct_fingerprints.join(
        components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    return materialize(clustered.withColumn("root", F.coalesce("root", "fingerprint")))
