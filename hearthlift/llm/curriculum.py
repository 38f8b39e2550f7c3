"""Source mixing with target weights that vary over training. Uses only built-in Spark SQL functions.

Training progress ranges from 0 to 1. A source's *schedule* defines its weight at given progress points, linearly
interpolated between them and zero outside. The schedule's integral determines the source's share of the token budget.
Its running integral is the source's cumulative demand, whose inverse gives each token's position in training.

Tokens are words delimited by ASCII whitespace. Documents are sampled whole: all of a source's documents for each full
epoch of its target, plus a seeded random sample for the remainder. A source therefore misses its target by at most half
a document, usually a short one, and its documents' copy counts differ by at most one. Each epoch is reshuffled.

A null source is treated as a regular source. Rows with the same id and source, including null ids, count as one
document and are sampled together. Documents with no words, or whose source has no schedule, are never sampled.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthlift.functions.expressions import double, named
from hearthlift.functions.randomness import uniform
from hearthlift.operators.ordering import running_totals, with_position
from hearthlift.sources.storage import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# A document is considered long if it exceeds this fraction of its source's token target.
LONG_SHARE = 0.02

SHARD_TOKENS = 4_000_000
MAX_SHARDS = 200_000

Schedule = Sequence[tuple[float, float]]

# One entry per segment between consecutive schedule points, with its demand (the area under the segment).
_SEGMENTS_SQL = """
    transform(slice(schedule, 2, size(schedule)), (point, i) -> struct(
        schedule[i].progress AS start, point.progress - schedule[i].progress AS span,
        schedule[i].weight AS opening, point.weight AS closing,
        (point.progress - schedule[i].progress) * (schedule[i].weight + point.weight) / 2 AS area))"""
_DEMAND_CURVE_SQL = """
    filter(transform(stretches, (stretch, i) -> struct(
        stretch, aggregate(slice(stretches, 1, i), 0D, (sum, earlier) -> sum + earlier.area) AS before)),
        step -> step.stretch.area > 0)"""


@dataclass(frozen=True)
class TokenBudget:
    """A budget of ``scale`` times the corpus token count, with each source capped at ``max_epochs`` epochs."""

    scale: float = 1.0
    max_epochs: float = 1.0

    def __post_init__(self):
        if self.scale < 0 or self.max_epochs <= 0:
            raise ValueError(
                "The scale must not be negative, and max_epochs must be positive"
            )


def compute_document_sizes(
    docs: DataFrame,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
) -> DataFrame:
    """Materialize each document's ``doc_id``, ``source`` and ``size`` in tokens, so planning never rescans the text."""
    token_count = F.coalesce(F.regexp_count(text_col, F.lit(WORD_PATTERN)), F.lit(0))
    sizes_df = docs.select(
        F.col(id_col).alias("doc_id"),
        F.col(source_col).alias("source"),
        token_count.alias("size"),
    )
    return materialize(
        sizes_df.groupBy("doc_id", "source").agg(F.sum("size").alias("size"))
    )


def assign_schedules_round_robin(
    sizes_df: DataFrame, schedules: Sequence[Schedule]
) -> DataFrame:
    """Assign schedules, each a list of (progress, weight), round-robin to sources in code point order (nulls last)."""
    for schedule in schedules:
        breakpoints = [0, *(progress for progress, _ in schedule), 1]
        if (
            len(schedule) < 2
            or breakpoints != sorted(breakpoints)
            or any(weight < 0 for _, weight in schedule)
        ):
            raise ValueError(
                "A schedule needs two or more points in order from 0 to 1, and no negative weight"
            )
    point_lists = (
        ", ".join(
            f"struct({double(progress)} AS progress, {double(weight)} AS weight)"
            for progress, weight in schedule
        )
        for schedule in schedules
    )
    schedules_sql = ", ".join(f"array({points})" for points in point_lists)
    sources_df = sizes_df.selectExpr("source", "source IS NULL AS unnamed").distinct()
    ranked_df = with_position(sources_df, [], ["unnamed", "source"])
    return ranked_df.selectExpr(
        "source",
        f"array({schedules_sql})[int(position % {len(schedules)})] AS schedule",
    )


def compute_source_targets(
    sizes_df: DataFrame, schedules_df: DataFrame, budget: TokenBudget
) -> DataFrame:
    """Compute each source's ``source_size``, integrated ``weight``, token ``target`` and ``demand`` curve.

    ``schedules_df`` maps each ``source`` to a ``schedule``, an ordered array of (progress, weight). If a source has
    several, the maximum is used. Any shortfall in a source's supply is redistributed to the others by weight.
    """
    empty_schedule = "CAST(array() AS array<struct<progress: double, weight: double>>)"
    combined_df = sizes_df.select("source", "size").unionByName(
        schedules_df.select("source", "schedule"), allowMissingColumns=True
    )
    sources_df = (
        combined_df.groupBy("source")
        .agg(
            *named(
                source_size="sum(size)",
                schedule=f"coalesce(max(schedule), {empty_schedule})",
            )
        )
        .filter("source_size IS NOT NULL")
        .withColumn("stretches", F.expr(_SEGMENTS_SQL))
        .select(
            "source",
            "source_size",
            *named(
                supply=f"source_size * {double(budget.max_epochs)}",
                weight="aggregate(stretches, 0D, (sum, stretch) -> sum + stretch.area)",
                demand=_DEMAND_CURVE_SQL,
            ),
        )
        .withColumn(
            "runs_out_at", F.expr("coalesce(try_divide(supply, weight), double('inf'))")
        )
    )
    # Water-filling: sources are exhausted in order of supply per weight. Assuming only those before a given source
    # are exhausted gives a lower bound on tokens per unit of weight, and that bound is exact for one of the sources.
    ranked_df = running_totals(
        sources_df,
        [],
        ["runs_out_at", "source"],
        tokens="source_size",
        weights="weight",
    )
    remaining_budget = f"tokens_total * {double(budget.scale)} - tokens_before * {double(budget.max_epochs)}"
    tokens_per_weight_df = ranked_df.filter("weight > 0").selectExpr(
        f"max(({remaining_budget}) / greatest(weights_total - weights_before, weight))"
    )
    target_expr = f"least(supply, weight * {double(tokens_per_weight_df.first()[0] or 0)}) AS target"
    return materialize(
        ranked_df.selectExpr("source", "source_size", "weight", target_expr, "demand")
    )


def build_training_order(
    sizes_df: DataFrame, targets_df: DataFrame, seed: int = 0
) -> DataFrame:
    """Build the training order, with one row per sampled document copy.

    Each row has ``doc_id``, ``source``, ``size``, ``epoch`` and a training ``position`` from 0 to 1. A range sort
    by position then assigns the zero-based ``step`` and the ``token_offset`` at which the copy starts.
    """
    random_sort_key = uniform(["doc_id", "epoch"], seed, "turn")
    sampled_df = _sample_epochs(sizes_df, targets_df, seed).withColumn(
        "turn", F.expr(random_sort_key)
    )
    # Range partitioning spreads a source of any size across tasks. Materializing also lets a skewed join be split.
    cumulative_df = materialize(
        running_totals(
            sampled_df, ["origin"], ["epoch", "turn", "doc_id"], tokens="size"
        )
    )
    joined_df = cumulative_df.join(
        targets_df.selectExpr("struct(source) AS origin", "weight", "demand"), "origin"
    )
    positions_df = _with_positions(joined_df).select(
        "doc_id", "source", "size", "epoch", "position"
    )
    ordered_df = running_totals(
        positions_df,
        [],
        ["position", "source", "doc_id", "epoch"],
        steps="1",
        tokens="size",
    )
    return ordered_df.select(
        *positions_df.columns, *named(step="steps_before", token_offset="tokens_before")
    )


def apply_training_order(
    docs: DataFrame,
    order_df: DataFrame,
    id_col: str = "doc_id",
    source_col: str = "source",
    shard_tokens: int = SHARD_TOKENS,
) -> DataFrame:
    """Return each document's rows once per occurrence in ``order_df``, range-partitioned and sorted by step.

    Token offsets give exact range boundaries, so no sampling pass over the text is needed. Partitions (*shards*) are
    balanced by token count, up to about ``shard_tokens`` each, or more if needed to stay within ``MAX_SHARDS``.
    """
    join_key = F.struct(
        F.col(id_col).alias("doc_id"), F.col(source_col).alias("source")
    )
    keyed_df = docs.select(join_key.alias("key"), F.struct("*").alias("row"))
    steps_df = materialize(
        order_df.selectExpr("struct(doc_id, source) AS key", "token_offset", "size")
    )
    [total_tokens] = steps_df.selectExpr("coalesce(sum(size), 1)").first()
    num_shards = min(math.ceil(total_tokens / shard_tokens), MAX_SHARDS)
    shard_id = F.expr(f"int(token_offset DIV {math.ceil(total_tokens / num_shards)})")
    return (
        keyed_df.join(steps_df, "key")
        .repartitionById(num_shards, shard_id)
        .sortWithinPartitions("token_offset")
        .select("row.*")
    )


def with_shard_position(df: DataFrame) -> DataFrame:
    """Add ``shard`` and ``shard_row`` to restore a materialized mix's order; both are null for non-Parquet input."""
    try:
        metadata = df.metadataColumn("_metadata")
        shard_id = F.regexp_extract(metadata["file_name"], r"^part-(\d+)", 1).try_cast(
            "int"
        )
        return df.withColumns({"shard": shard_id, "shard_row": metadata["row_index"]})
    except AnalysisException:
        return df.withColumns(
            {"shard": F.lit(None).cast("int"), "shard_row": F.lit(None).cast("long")}
        )


def _sample_epochs(sizes_df: DataFrame, targets_df: DataFrame, seed: int) -> DataFrame:
    """Materialize each row of ``sizes_df`` once per ``epoch`` in which it is sampled.

    For the final partial epoch, documents are sorted by a random draw and selected while their midpoint fits the quota.
    A long document sorts to the front if its draw is below the epoch's sampling fraction, and otherwise to the back.
    This preserves its inclusion probability while placing the cutoff between short documents.
    """
    quotas_df = (
        targets_df.filter("source_size > 0")
        .select(
            "source_size",
            "target",
            *named(origin="struct(source)", epochs="int(target / source_size)"),
        )
        .withColumn("rest", F.expr("target - epochs * source_size"))
    )
    # Skip the random draw for documents that are too long to include or too long to exclude.
    is_oversized = "size > least(rest, source_size - rest)"
    draw_expr = f"IF({is_oversized}, IF(2 * rest > source_size, 0, 1), {uniform(['doc_id'], seed, 'lot')})"
    sort_key = f"({draw_expr} - rest / source_size) * IF(size > target * {double(LONG_SHARE)}, size, 1)"
    candidates_df = (
        sizes_df.filter("size > 0")
        .selectExpr("doc_id", "size", "struct(source) AS origin")
        .join(quotas_df, "origin")
        .select("origin", "doc_id", "size", "epochs", "rest", *named(place=sort_key))
    )
    sampled_df = (
        running_totals(candidates_df, ["origin"], ["place", "doc_id"], tokens="size")
        .withColumn("epoch", F.expr("explode(sequence(0, epochs))"))
        .filter("epoch < epochs OR tokens_before + size / 2 < rest")
    )
    return materialize(
        sampled_df.select("origin", "doc_id", "origin.source", "size", "epoch")
    )


def _with_positions(sampled_df: DataFrame) -> DataFrame:
    """Add ``position`` by inverting the cumulative demand: find each row's schedule segment and solve its quadratic."""
    with_segment_df = (
        sampled_df.withColumn(
            "due", F.expr("(tokens_before + size / 2) / tokens_total * weight")
        )
        .withColumn(
            "step", F.expr("element_at(filter(demand, step -> step.before < due), -1)")
        )
        .selectExpr(
            "*", "step.stretch.*", "(due - step.before) / step.stretch.span AS rest"
        )
    )
    # This form of the quadratic formula remains valid when the weight is constant.
    root_expr = "2 * rest / (opening + sqrt(greatest(opening * opening + 2 * (closing - opening) * rest, 0)))"
    return with_segment_df.withColumn(
        "position", F.expr(f"start + span * least({root_expr}, 1)")
    )
