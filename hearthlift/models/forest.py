"""A fitted random forest, stored as a node table that any job or SQL engine can read."""

import json
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthlift.functions.expressions import named, text, total
from hearthlift.models.bags import bagging_hash
from hearthlift.models.tree_walk import flatten, predict_batches, predict_by_bag
from hearthlift.operators.features import Vocabulary, index_column
from hearthlift.sources import storage

MODEL_METADATA_FILE = "_model.json"

NODE_SCHEMA = (
    "tree_no int, node_no bigint, depth int, covariate string, threshold double, left_values array<string>, "
    "left_node bigint, right_node bigint, prediction double, error_reduction double"
)


@dataclass(frozen=True)
class ForestInputs:
    """A forest's input features: the numeric columns, followed by the vocabulary's categorical columns."""

    numeric: Sequence[str]
    vocabulary: Vocabulary

    @property
    def names(self) -> list[str]:
        return [*self.numeric, *self.vocabulary.levels]

    @property
    def values(self) -> dict[str, str]:
        """SQL expression for each feature's numeric value, as used in splits. Requires the vocabulary's index columns."""
        return {
            name: f"double({name if name in self.numeric else index_column(name)})"
            for name in self.names
        }

    def numbered(self, nodes: pa.Table) -> pa.Table:
        """Add each node's feature index as ``feature``, and the category indices of ``left_values`` as ``left_levels``."""
        feature_indices = pc.index_in(nodes["covariate"], pa.array(self.names))
        left_values = nodes["left_values"].combine_chunks()
        categories = left_values.flatten()
        split_features = feature_indices.take(
            left_values.value_parent_indices()
        ).to_numpy()
        level_indices = np.zeros(len(categories), np.int32)
        for i, levels in enumerate(self.vocabulary.levels.values(), len(self.numeric)):
            level_indices[split_features == i] = pc.index_in(
                categories.filter(split_features == i), pa.array(levels, pa.string())
            )
        left_levels = pa.ListArray.from_arrays(left_values.offsets, level_indices)
        return nodes.append_column("feature", feature_indices).append_column(
            "left_levels", left_levels
        )


@dataclass(frozen=True)
class Forest:
    """A regression forest, stored with one row per node in ``nodes``.

    At an internal node, a row goes to ``left_node`` if its ``covariate`` is at most ``threshold`` or is in
    ``left_values``. All other values, including nulls and unseen categories, go to ``right_node``. The forest
    predicts the mean ``prediction`` of the leaves reached. ``row_count`` is the number of training rows. Their
    ``key`` columns and the ``seed`` determine each tree's bootstrap sample.
    """

    nodes: DataFrame
    inputs: ForestInputs
    trees: int
    row_count: int
    key: Sequence[str]
    seed: int

    def save(self, path: str) -> "Forest":
        """Overwrite the model at ``path`` and return the forest reloaded from there.

        The node table is written as Parquet. The metadata file with the category values is written last, so a
        partially written model cannot be loaded.
        """
        spark = self.nodes.sparkSession
        storage.check_safe_to_overwrite(spark, path)
        self.nodes.write.parquet(path, mode="overwrite")
        metadata = {
            "numeric": self.inputs.numeric,
            "levels": self.inputs.vocabulary.levels,
            "trees": self.trees,
            "row_count": self.row_count,
            "key": self.key,
            "seed": self.seed,
        }
        storage.write_text_atomic(
            spark, f"{path}/{MODEL_METADATA_FILE}", json.dumps(metadata)
        )
        return Forest.load(spark, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Forest":
        metadata = json.loads(
            storage.read_text_file(spark, f"{path}/{MODEL_METADATA_FILE}")
        )
        inputs = ForestInputs(metadata["numeric"], Vocabulary(metadata["levels"]))
        nodes = spark.read.schema(NODE_SCHEMA).parquet(path)
        return cls(
            nodes,
            inputs,
            metadata["trees"],
            metadata["row_count"],
            metadata.get("key", []),
            metadata.get("seed", 0),
        )

    def score(self, df: DataFrame, output_col: str = "ps") -> DataFrame:
        """Add the forest's prediction without a shuffle. Supports streaming DataFrames."""
        broadcast_trees = self._broadcast

        @F.pandas_udf("double")
        def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.Series]:
            return predict_batches(broadcast_trees.value, batches)

        features = F.struct(*named(**self.inputs.values))
        return self.inputs.vocabulary.with_indices(df).select(
            *df.columns, predict(features).alias(output_col)
        )

    def score_by_bag(self, df: DataFrame, training_filter: str = "true") -> DataFrame:
        """Add ``ps``, the out-of-bag tree count ``out_trees``, and the out-of-bag and in-bag means ``out_ps`` and ``in_ps``.

        ``training_filter`` is a SQL predicate that selects the training rows; all other rows are out-of-bag for every
        tree. ``df`` must have the ``key`` columns. If the forest was fitted without a key, these are the columns of
        ``number_duplicates``.
        """
        if not self.key:
            raise ValueError("This export does not record how its bags were drawn")
        broadcast_trees = self._broadcast

        @F.pandas_udf("ps double, out_trees int, out_ps double, in_ps double")
        def predict(
            features: pd.DataFrame, row_hashes: pd.Series, is_training_row: pd.Series
        ) -> pd.DataFrame:
            return predict_by_bag(
                broadcast_trees.value, features, row_hashes, is_training_row
            )

        bag_cols = named(
            draw=bagging_hash(self.key, self.seed), seen=f"({training_filter}) IS TRUE"
        )
        predictions = predict(F.struct(*named(**self.inputs.values)), *bag_cols).alias(
            "_votes"
        )
        return (
            self.inputs.vocabulary.with_indices(df)
            .select("*", predictions)
            .select(*df.columns, "_votes.*")
        )

    def with_unseen(self, df: DataFrame) -> DataFrame:
        """Add ``unseen``: 1 if any of the row's categories did not occur in training, else 0."""
        vocabulary = self.inputs.vocabulary
        return vocabulary.with_indices(df).select(
            *df.columns, *named(unseen=vocabulary.unseen)
        )

    def importance(self) -> DataFrame:
        """Return each feature's importance (squared error reduction) as a raw value, scaled value, fraction and rank."""
        losses = ", ".join(
            f"struct(-{total('error_reduction', f'covariate = {text(name)}')} AS loss, {text(name)} AS covariate)"
            for name in self.inputs.names
        )
        ranking = self.nodes.agg(
            *named(
                ranking=f"sort_array(array({losses}))", overall="sum(error_reduction)"
            )
        )
        return ranking.selectExpr("*", "posexplode(ranking) AS (place, input)").select(
            "input.covariate",
            *named(
                relative_importance="abs(input.loss)",
                scaled_importance="coalesce(try_divide(relative_importance, abs(ranking[0].loss)), 0)",
                percentage="least(coalesce(try_divide(relative_importance, overall), 0), 1)",
                importance_rank="place + 1",
            ),
        )

    def summary(self) -> DataFrame:
        """Return one row with the counts of trees, training rows, nodes and leaves, plus tree depth statistics."""
        per_tree = self.nodes.groupBy("tree_no").agg(
            *named(
                nodes="count(*)",
                leaves="count_if(covariate IS NULL)",
                deepest="max(depth)",
            )
        )
        return per_tree.agg(
            *named(
                trees="int(count(*))",
                row_count=f"{self.row_count}L",
                total_nodes="sum(nodes)",
                total_leaves="sum(leaves)",
                min_depth="min(deepest)",
                mean_depth="avg(deepest)",
                max_depth="max(deepest)",
            )
        )

    @cached_property
    def _broadcast(self) -> Broadcast:
        # Safe to collect to the driver: fitting already enforced the limits on node and split category counts.
        return self.nodes.sparkSession.sparkContext.broadcast(
            flatten(self.inputs.numbered(self.nodes.toArrow()))
        )
