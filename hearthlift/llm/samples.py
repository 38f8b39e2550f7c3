"""Size-bounded samples of full texts for training the classifiers."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthlift.functions.expressions import named
from hearthlift.llm.arrays import offsets
from hearthlift.llm.frames import clean_text
from hearthlift.sources.storage import materialize

LABELS = (0, 1)


@dataclass(frozen=True)
class SampleLimits:
    """Per-label limits: sampling stops after ``rows`` texts or once their total size reaches ``text_bytes``."""

    rows: int
    text_bytes: int
    seed: int = 0


@dataclass(frozen=True)
class Sample:
    """Texts with their 0/1 labels, in a seeded random order."""

    texts: pa.Array
    labels: np.ndarray

    def lessons(self, steps: int, seed: int) -> np.ndarray:
        """Return class-balanced training indices, alternating labels and reshuffling each class every epoch."""
        rng = np.random.default_rng(seed)
        class_indices = [
            indices
            for label in LABELS
            if len(indices := np.flatnonzero(self.labels == label))
        ]
        if not class_indices:
            return np.arange(0)
        steps_per_class = steps // len(class_indices)
        class_epochs = (
            rng.permuted(
                np.tile(indices, (steps_per_class // len(indices) + 1, 1)), axis=1
            )
            for indices in class_indices
        )
        return np.column_stack(
            [epochs.ravel()[:steps_per_class] for epochs in class_epochs]
        ).ravel()


def sample_labelled_texts(
    docs: DataFrame,
    labels: DataFrame,
    label: str,
    limits: SampleLimits,
    doc_id: str = "doc_id",
    text: str = "text",
) -> Sample:
    """Return a random sample of the documents whose ``label`` is 0 or 1. Only the sampled texts are shuffled.

    Rows with a null id or any other label are ignored, as are ids with conflicting labels. Texts that share an id
    are deduplicated by keeping the lexicographically largest.
    """
    texts_df = docs.select(F.col(doc_id).alias("key"), clean_text(text).alias("text"))
    keyed_labels_df = labels.select(
        F.col(doc_id).alias("key"), F.col(label).try_cast("int").alias("label")
    )
    # Use a union and aggregation instead of a join, so skewed keys are partially aggregated before the shuffle.
    valid_df = materialize(
        keyed_labels_df.filter(F.col("label").isin(*LABELS))
        .unionByName(texts_df.select("key"), allowMissingColumns=True)
        .groupBy("key")
        .agg(
            *named(
                label="IF(min(label) = max(label) AND any(label IS NULL), min(label), NULL)"
            )
        )
        .dropna()
        .withColumn("draw", F.xxhash64(F.lit(limits.seed), "key"))
    )
    negative_df, positive_df = (
        valid_df.filter(valid_df.label == value).orderBy("draw").limit(limits.rows)
        for value in LABELS
    )
    sampled_df = texts_df.join(F.broadcast(negative_df.union(positive_df)), "key")
    sampled_df = materialize(
        sampled_df.groupBy("draw", "label").agg(F.max("text").alias("text"))
    )

    sizes = (
        sampled_df.select("draw", "label", F.octet_length("text"))
        .toArrow()
        .sort_by("draw")
    )
    hashes, classes, lengths = (column.to_numpy() for column in sizes.columns)
    within_budget = F.lit(False)
    for value in LABELS:
        selected_hashes = hashes[classes == value][
            offsets(lengths[classes == value])[:-1] < limits.text_bytes
        ]
        if len(selected_hashes):
            within_budget |= (sampled_df.label == value) & (
                sampled_df.draw <= int(selected_hashes[-1])
            )
    sample = sampled_df.filter(within_budget).toArrow().sort_by("draw")
    return Sample(sample["text"].combine_chunks(), sample["label"].to_numpy())


def sample_distinct_texts(
    docs: DataFrame, limits: SampleLimits, text: str = "text"
) -> pa.Array:
    """Return a random sample of the distinct texts."""
    keyed_df = docs.select(
        F.xxhash64(text).alias("doc_id"),
        F.col(text).alias("text"),
        F.lit(0).alias("label"),
    )
    return sample_labelled_texts(keyed_df, keyed_df, "label", limits).texts
