"""Random forest regression (Breiman, 2001) with a reproducible bootstrap sample for each tree.

Spark ML does not expose its samples and would scan all rows at each level. Here the rows are aggregated once into
*cells*: groups with identical features, holding the row count and target sum for each tree's bag. All trees are then
grown together, one Spark job per level: cells are aggregated into per-node histograms, from which each tree's splits
are chosen (Panda et al., 2009). Targets are finely quantized to integers, so sums are exact and the trees do not
depend on the partitioning.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from hearthlift.columns import CATEGORICAL_COLUMNS, CODED_COLUMNS, DEFAULT_SEED
from hearthlift.execution import run_concurrently
from hearthlift.functions.expressions import double, named
from hearthlift.models.bags import cell_totals, bagging_hash
from hearthlift.models.forest import NODE_SCHEMA, Forest, ForestInputs
from hearthlift.models.splits import (
    GROWING_NODE_SCHEMA,
    HISTOGRAM_SCHEMA,
    Splitter,
    compute_histograms,
    build_node_table,
)
from hearthlift.models.tree_walk import flatten, node_keys
from hearthlift.operators.features import Vocabulary
from hearthlift.operators.sampling import number_duplicates
from hearthlift.sources.storage import materialize

# Limit the size of the broadcast forest: about 45 bytes per node, plus 8 per category listed in a split.
MAX_NODES = 10_000_000
MAX_LISTED_CATEGORIES = 50_000_000

TARGET_BITS = 40


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters.

    ``feature_share`` is the fraction of features considered at each split. ``thresholds`` is the maximum number of
    distinct values randomly sampled as split candidates per numeric feature; usually this covers all of them.
    """

    trees: int = 500
    max_depth: int = 8
    feature_share: float = 2 / 3
    thresholds: int = 1_000
    seed: int = DEFAULT_SEED

    def __post_init__(self) -> None:
        if min(self.trees, self.max_depth, self.thresholds) < 1:
            raise ValueError("Trees, depth and thresholds must be at least 1")
        if not 0 < self.feature_share <= 1:
            raise ValueError("The feature share must be above 0 and at most 1")
        if self.trees * 2 ** (self.max_depth + 1) > MAX_NODES:
            raise ValueError(
                f"{self.trees} trees of depth {self.max_depth} could exceed {MAX_NODES} nodes"
            )


@dataclass(frozen=True)
class _Encoding:
    """Parameters for encoding rows as integers: each feature's upper bin ``edges`` and the target range."""

    inputs: ForestInputs
    edges: Sequence[np.ndarray]
    row_count: int
    lowest: float
    highest: float

    @property
    def steps(self) -> int:
        """Number of quantization steps in the target range, capped so that all sums fit in 64 bits."""
        return 2 ** min(TARGET_BITS, 59 - self.row_count.bit_length())

    @property
    def step(self) -> float:
        return self.highest / self.steps - self.lowest / self.steps or 1.0


def fit_forest(
    df: DataFrame,
    target: str,
    numeric: Sequence[str] = CODED_COLUMNS,
    categorical: Sequence[str] = CATEGORICAL_COLUMNS,
    settings: ForestSettings = ForestSettings(),
    key: Sequence[str] | None = None,
) -> Forest:
    """Fit a forest on rows with a finite target. If there are none, each tree is a single leaf that predicts null.

    Bootstrap samples are derived from the ``key`` columns, which must uniquely identify each row. Without a key,
    duplicate rows are numbered first, which requires a shuffle. Null feature values always go to the right child.
    The input is scanned several times.
    """
    df = df.where(f"abs({target}) < double('inf')")
    if key is None:
        df = number_duplicates(df)
    key = list(key or df.columns)
    encoding = _fit_encoding(df, target, numeric, categorical, settings)
    feature_exprs = {
        f"input_{i}": expr for i, expr in enumerate(encoding.inputs.values.values())
    }
    step = double(encoding.step)
    quantized_target = (
        f"bigint(rint({target} / {step} - {double(encoding.lowest)} / {step}))"
    )
    encoded_df = encoding.inputs.vocabulary.with_indices(df).select(
        *named(
            **feature_exprs,
            draw=bagging_hash(key, settings.seed),
            target=quantized_target,
        )
    )

    # Sorting makes each cell's rows contiguous, and the bagging hash acts as a salt that spreads large cells across
    # tasks. Rows are expensive to process relative to their size, so set the partition count instead of relying on AQE.
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sorted_df = encoded_df.repartitionByRange(
        num_partitions, *feature_exprs, "draw"
    ).sortWithinPartitions(*feature_exprs)
    aggregate_cells = partial(cell_totals, edges=encoding.edges, trees=settings.trees)
    cells = sorted_df.mapInArrow(
        aggregate_cells, "grove int, bins binary, totals binary"
    )
    cells = materialize(cells.hint("rebalance", "grove").sortWithinPartitions("grove"))

    features_per_split = math.ceil(settings.feature_share * len(feature_exprs))
    splitter = Splitter(
        list(map(len, encoding.edges)), len(numeric), features_per_split, settings.seed
    )
    # A tree with an empty bootstrap sample keeps this baseline prediction.
    zeros = np.zeros(settings.trees)
    baseline = encoding.steps / 2 if encoding.row_count else np.nan
    nodes = build_node_table(
        tree_no=np.arange(settings.trees),
        node_no=zeros,
        depth=zeros,
        prediction=zeros + baseline,
    )
    for depth in range(settings.max_depth):
        if pc.max(nodes["depth"]).as_py() == depth:
            nodes = _grow_level(
                cells, nodes, depth, splitter, min(num_partitions, settings.trees)
            )
    nodes_df = df.sparkSession.createDataFrame(
        _decode_nodes(nodes, encoding), NODE_SCHEMA
    )
    return Forest(
        nodes_df,
        encoding.inputs,
        settings.trees,
        encoding.row_count,
        key,
        settings.seed,
    )


def _fit_encoding(
    df: DataFrame,
    target: str,
    numeric: Sequence[str],
    categorical: Sequence[str],
    settings: ForestSettings,
) -> _Encoding:
    numeric_values = F.array(*(F.col(name).cast("double") for name in numeric)).cast(
        "array<double>"
    )
    random_rank = f"row_number() OVER (PARTITION BY pos ORDER BY xxhash64({int(settings.seed)}L, col), col)"
    distinct_df = df.select(F.posexplode(numeric_values)).dropna().distinct()
    vocabulary, thresholds, (row_count, target_min, target_max) = run_concurrently(
        df.sparkSession,
        lambda: Vocabulary.fit(df, categorical),
        distinct_df.withColumn("luck", F.expr(random_rank))
        .where(F.col("luck") <= settings.thresholds)
        .collect,
        df.selectExpr(
            "count(*)", f"double(min({target}))", f"double(max({target}))"
        ).first,
    )
    edges = [
        np.sort([row.col for row in thresholds if row.pos == i])
        for i in range(len(numeric))
    ]
    edges += [np.arange(len(levels)) for levels in vocabulary.levels.values()]
    return _Encoding(
        ForestInputs(list(numeric), vocabulary),
        edges,
        row_count,
        target_min or 0.0,
        target_max or 0.0,
    )


def _grow_level(
    cells: DataFrame,
    nodes: pa.Table,
    depth: int,
    splitter: Splitter,
    num_partitions: int,
) -> pa.Table:
    """Split the nodes at ``depth`` and return all nodes. Each tree's histogram has at most nodes * bins entries."""
    trees_bc = cells.sparkSession.sparkContext.broadcast(flatten(nodes))
    updates = (
        cells.mapInArrow(
            lambda batches: compute_histograms(batches, trees_bc.value, depth),
            HISTOGRAM_SCHEMA,
        )
        .repartition(num_partitions, "tree_no")
        .groupBy("tree_no", "node_no", "feature", "bin")
        .agg(*named(rows="sum(rows)", total="sum(total)"))
        .groupBy("tree_no")
        .applyInArrow(
            lambda histogram: splitter.split(histogram, depth),
            from_arrow_schema(GROWING_NODE_SCHEMA),
        )
        .toArrow()
        .cast(GROWING_NODE_SCHEMA)
    )
    trees_bc.unpersist()
    nodes = pa.concat_tables(
        [nodes.filter(~np.isin(node_keys(nodes), node_keys(updates))), updates]
    ).combine_chunks()
    if len(pc.list_flatten(nodes["left_levels"])) > MAX_LISTED_CATEGORIES:
        raise ValueError(
            f"The splits list over {MAX_LISTED_CATEGORIES} categories; use fewer or shallower trees"
        )
    return nodes


def _decode_nodes(nodes: pa.Table, encoding: _Encoding) -> pa.Table:
    """Convert nodes to the ``Forest.nodes`` schema, decoding features, thresholds, categories and predictions."""
    feature = nodes["feature"].fill_null(0).to_numpy()
    levels = nodes["left_levels"].combine_chunks()
    offsets = np.cumsum([0, *map(len, encoding.edges)])[feature]
    labels = [None] * sum(map(len, encoding.edges[: len(encoding.inputs.numeric)]))
    labels += [
        level
        for feature_levels in encoding.inputs.vocabulary.levels.values()
        for level in feature_levels
    ]
    left_values = pa.array(labels, pa.string()).take(
        offsets[levels.value_parent_indices()] + levels.flatten().to_numpy()
    )
    prediction = (
        encoding.lowest + nodes["prediction"].to_numpy() * encoding.step
    ).clip(encoding.lowest, encoding.highest)
    return pa.table(
        {
            **{name: nodes[name] for name in ("tree_no", "node_no", "depth")},
            "covariate": pa.array(encoding.inputs.names).take(nodes["feature"]),
            "threshold": pc.take(
                np.hstack([*encoding.edges, 0.0]),
                pc.add(nodes["threshold"].cast("int64"), offsets),
            ),
            "left_values": pa.ListArray.from_arrays(
                levels.offsets, left_values, mask=levels.is_null()
            ),
            **{name: nodes[name] for name in ("left_node", "right_node")},
            "prediction": pa.array(prediction, from_pandas=True),
            "error_reduction": pc.multiply(
                nodes["error_reduction"], encoding.step * encoding.step
            ),
        }
    )
