"""Corpus operators with their production settings, exposed as functions of ``(spark, data_dir)``.

``data_dir`` contains ``documents.parquet`` (``doc_id``, ``text``, ``lang``, ``source``, ``n_chars``) and, for the two
classifiers, ``labels.parquet`` (``doc_id``, ``quality``, ``toxic``). Every query processes all rows and full texts.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthlift.functions.expressions import named
from hearthlift.llm import curriculum, licenses, quality_rules
from hearthlift.llm.piece_encoding import with_token_ids
from hearthlift.llm.piece_model import PieceModel
from hearthlift.llm.search import build_index
from hearthlift.llm.secret_patterns import PATTERNS
from hearthlift.llm.secret_scan import TAGGED_KIND, fit_scanner
from hearthlift.llm.simhash import find_near_duplicate_groups
from hearthlift.llm.subword_classifier import fit_subword_classifier
from hearthlift.llm.toxicity import fit_toxicity

# Weights average 5, 2 and 1 over training: the first decays, the second is constant, and the third ramps up late.
SCHEDULES = (
    [(0.0, 7.5), (1.0, 2.5)],
    [(0.0, 2.0), (1.0, 2.0)],
    [(0.0, 0.5), (0.5, 0.5), (1.0, 2.5)],
)
BUDGET = curriculum.TokenBudget(scale=1.5, max_epochs=2)

PIECE_MODEL_FILE = "piece_bpe_32k.model"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_default_piece_model(model_dir: str | None = None) -> PieceModel:
    """Load the 32,000-piece vocabulary from ``model_dir``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    return PieceModel.load(
        os.path.join(model_dir or os.environ["TOKENIZER_DIR"], PIECE_MODEL_FILE)
    )


def build_default_mix(docs: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return document sizes, source targets and the training order for ``SCHEDULES`` and ``BUDGET``."""
    sizes_df = curriculum.compute_document_sizes(docs)
    targets_df = curriculum.compute_source_targets(
        sizes_df, curriculum.assign_schedules_round_robin(sizes_df, SCHEDULES), BUDGET
    )
    return sizes_df, targets_df, curriculum.build_training_order(sizes_df, targets_df)


def curriculum_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's size, source size and target, sampled word count, and training positions and steps."""
    sizes_df, targets_df, order_df = build_default_mix(
        read_table(spark, data_dir, "documents")
    )
    sampled_df = order_df.groupBy(F.struct("doc_id", "source").alias("document")).agg(
        *named(
            taken="sum(size)", copies="sort_array(collect_list(struct(step, position)))"
        )
    )
    return (
        sizes_df.select(
            "*", *named(document="struct(doc_id, source)", origin="struct(source)")
        )
        .join(
            targets_df.selectExpr("struct(source) AS origin", "source_size", "target"),
            "origin",
        )
        .join(sampled_df, "document", "left")
        .select(
            "doc_id",
            "size",
            "source_size",
            "target",
            *named(
                taken="coalesce(taken, 0)",
                positions="coalesce(copies.position, array())",
                steps="coalesce(copies.step, array())",
            ),
        )
    )


def divergence_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base rule counts, distances from its language reference, and quality verdict."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    return quality_rules.with_verdicts(docs, quality_rules.fit_references(docs)).drop(
        "text", "lang"
    )


def piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return with_token_ids(docs, load_default_piece_model()).drop("text")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash over 3-word shingles and the minimum id in its connected component.

    Documents are connected if their fingerprints are within a Hamming distance of 3.
    """
    return find_near_duplicate_groups(read_table(spark, data_dir, "documents"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret counts by pattern, full-match span digest, and all spans as ``kind:start:end``."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")

    def format_spans_sql(spans: str) -> str:
        return f"array_join(transform({spans}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    count_exprs = {
        f"n_{kind}": f"bigint(size(filter(secrets, span -> span.kind = '{kind}')))"
        for kind in PATTERNS
    }
    pattern_spans_sql = format_spans_sql(
        f"filter(secrets, span -> span.kind != '{TAGGED_KIND}')"
    )
    report_cols = named(
        **count_exprs,
        base_sha256=f"sha2({pattern_spans_sql}, 256)",
        spans=format_spans_sql("secrets"),
    )
    return (
        fit_scanner(docs)
        .with_secrets(docs, whole_matches=True)
        .select("doc_id", *report_cols)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and prediction at threshold 0.7, holding out a third of the labels."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = _assign_fold(3) == 1
    return _select_predictions(
        fit_toxicity(docs, labels.filter(~held_out)).score(docs), held_out, 0.7
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 BM25 hits, including self-matches, for each document whose id is divisible by 100."""
    docs = read_table(spark, data_dir, "documents")
    return build_index(docs).search(
        docs.filter("doc_id % 100 = 0"), k=10, query_id="doc_id"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and prediction at threshold 0.3, holding out a fifth of the labels."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = _assign_fold(5) == 0
    return _select_predictions(
        fit_subword_classifier(docs, labels.filter(~held_out)).score(docs),
        held_out,
        0.3,
    )


def license_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's canonical digest and its full-text and notice matches against the built-in licenses."""
    digests = licenses.build_license_digests(licenses.load_builtin_licenses(spark))
    return licenses.scan_licenses(read_table(spark, data_dir, "documents"), digests)


def _assign_fold(n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_folds


def _select_predictions(
    scored_df: DataFrame, held_out: Column, threshold: float
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored_df.select(
        "doc_id",
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        "score",
        predicted,
    )
