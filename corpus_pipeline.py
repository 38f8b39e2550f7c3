"""Pipeline from raw documents to token ids in training order: filter, deduplicate, redact, mix and encode.

Each stage is a function of ``(spark, docs, sf_dir)`` that processes the previous stage's full output and fits any
models it needs on that data. All stages except the last preserve the input columns. Empty input produces empty output.
Null and duplicate handling is summarised per stage below and documented in full on the underlying operators.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthlift.llm import curriculum, quality_rules, simhash
from hearthlift.llm.piece_encoding import with_token_ids
from hearthlift.llm.queries import (
    read_table,
    build_default_mix,
    load_default_piece_model,
)
from hearthlift.llm.secret_scan import fit_scanner
from hearthlift.sources.storage import materialize


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short (including null or empty text), repetitive, or atypical of their language."""
    return quality_rules.filter_by_quality(docs, quality_rules.fit_references(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each group (nulls last)."""
    return simhash.drop_near_duplicates(
        docs, simhash.SimHashConfig(shingle_words=3, max_distance=3)
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and recompute ``n_chars``. No rows are dropped, and null text stays null."""
    return (
        fit_scanner(docs)
        .redact(docs)
        .withColumn("n_chars", F.length("text").cast("long"))
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document copy sampled by the curriculum, in training order. Skip documents with no words."""
    *_, order_df = build_default_mix(docs)
    return curriculum.apply_training_order(docs, order_df)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with token ids, validated by round-trip decoding. Null text produces no tokens.

    Spark does not guarantee file read order, so ``shard`` and ``shard_row`` are added as sort keys for training.
    """
    return with_token_ids(
        curriculum.with_shard_position(docs), load_default_piece_model()
    ).drop("text")


STAGES = [
    ("quality_rules", drop_low_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("source_mix", mix_sources),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet for the next."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
