"""Categorical indexing and one-hot encoding of covariates."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthlift.columns import COVARIATES
from hearthlift.functions.expressions import explode_rows, flag, named, text, texts
from hearthlift.operators.ordering import with_position
from hearthlift.sources.storage import materialize

# The vocabulary is shipped to every task with its model. Higher cardinality indicates an id, not an attribute.
MAX_LEVELS = 100_000

# Up to this many levels use an inline array search, most frequent first; larger sets use a broadcast hash join.
MAX_INLINE_LEVELS = 256


def explode_levels(covariates: Sequence[str]) -> Column:
    """Return a generator column that unpivots each covariate into a ``(covariate, level_text)`` row."""
    return explode_rows(
        {"covariate": text(name), "level_text": f"string({name})"}
        for name in covariates
    )


def level_totals(
    rows: DataFrame, covariates: Sequence[str], **measures: str
) -> DataFrame:
    """Sum each measure by ``covariate`` and ``level_text``."""
    return (
        rows.select(explode_levels(covariates), *named(**measures))
        .groupBy("covariate", "level_text")
        .agg(*named(**{name: f"sum({name})" for name in measures}))
    )


def level_shares(
    rows: DataFrame, covariates: Sequence[str], **measures: str
) -> DataFrame:
    """Return ``level_totals`` as shares of each measure's grand total, or null if that total is 0."""
    levels = materialize(level_totals(rows, covariates, **measures))
    # Every row has one value for the first covariate, so that covariate's levels sum to the grand total.
    sum_exprs = ", ".join(f"sum({name}) AS {name}" for name in measures)
    grand_totals = (
        levels.filter(f"covariate = {text(covariates[0])}")
        .selectExpr(f"struct({sum_exprs})")
        .scalar()
    )
    shares = named(**{name: f"try_divide({name}, whole.{name})" for name in measures})
    return levels.withColumn("whole", grand_totals).select(
        "covariate", "level_text", *shares
    )


def measure_drift(
    baseline: DataFrame, current: DataFrame, covariates: Sequence[str] = COVARIATES
) -> DataFrame:
    """Measure each covariate's distribution drift between two populations.

    ``moved_share`` is the total variation distance, and ``unseen_share`` is the share of current rows with a new value.
    ``stability_index`` is the population stability index over the values present in both populations.
    """
    combined = baseline.selectExpr(*covariates, "1 AS old").unionByName(
        current.selectExpr(*covariates, "0 AS old")
    )
    return (
        level_shares(combined, covariates, was="old", now="1 - old")
        .groupBy("covariate")
        .agg(
            *named(
                moved_share="sum(abs(now - was)) / 2",
                unseen_share="sum(now * int(was = 0))",
                stability_index="sum(IF(was > 0 AND now > 0, (now - was) * ln(now / was), NULL))",
            )
        )
    )


def index_levels(rows: DataFrame, covariates: Sequence[str] = COVARIATES) -> DataFrame:
    """Index each covariate's values in ``Vocabulary`` order, as a DataFrame with no cardinality limit."""
    counts = materialize(level_totals(rows, covariates, row_count="1"))
    cardinalities = counts.agg(
        *named(**{name: f"count_if(covariate = {text(name)})" for name in covariates})
    ).first()
    offsets = ", ".join(str(offset) for offset in accumulate(cardinalities, initial=0))
    offset_expr = f"element_at(array({offsets}), int(array_position(array({texts(covariates)}), covariate)))"
    ranked = with_position(
        counts.selectExpr("*", "-row_count AS rarity"),
        ["covariate"],
        ["rarity", "level_text"],
    )
    return ranked.select(
        *counts.columns,
        *named(
            level_index="int(position)",
            feature_position=f"int({offset_expr} + position)",
        ),
    )


def with_one_hot_positions(
    rows: DataFrame, levels: DataFrame, covariates: Sequence[str] = COVARIATES
) -> DataFrame:
    """Add ``feature_count`` and ``active_positions``, a portable sparse representation of the one-hot vector.

    ``levels`` is ``index_levels`` output of any size; values missing from it get no position. It is materialized so
    that Spark broadcasts it only if it is small, and can otherwise split skewed join partitions.
    """
    levels, indexed = materialize(levels), rows
    for name in covariates:
        lookup = levels.filter(f"covariate = {text(name)}").select(
            "level_text", "feature_position"
        )
        indexed = indexed.join(
            lookup.toDF("_level", index_column(name)),
            F.expr(f"string({name}) = _level"),
            "left",
        )
        indexed = indexed.drop("_level")
    positions_expr = f"array_compact(array({', '.join(map(index_column, covariates))}))"
    return indexed.select(
        *rows.columns,
        *named(feature_count=str(levels.count()), active_positions=positions_expr),
    )


def index_column(covariate: str) -> str:
    """Return the name of the index column that ``Vocabulary.with_indices`` adds for a covariate."""
    return f"_{covariate}_index"


def as_category(index: Column, name: str, num_categories: int) -> Column:
    """Alias an index column and mark it as categorical in its Spark ML metadata."""
    return index.alias(
        name, metadata={"ml_attr": {"type": "nominal", "num_vals": num_categories}}
    )


@dataclass(frozen=True)
class Vocabulary:
    """The known values of each covariate as strings, ordered by descending frequency, then by code point.

    A value's index is its position in that order. All unseen values map to one extra index at the end.
    """

    levels: Mapping[str, Sequence[str]]

    @classmethod
    def fit(
        cls, rows: DataFrame, covariates: Sequence[str], weight: str = "1"
    ) -> "Vocabulary":
        """Learn the values of each covariate. ``weight`` is a SQL expression for each row's frequency weight."""
        if not covariates:
            return cls({})
        counts = level_totals(rows, covariates, row_count=weight).filter(
            "level_text IS NOT NULL"
        )
        level_rows = (
            counts.orderBy(F.desc("row_count"), "level_text")
            .limit(MAX_LEVELS + 1)
            .collect()
        )
        if len(level_rows) > MAX_LEVELS:
            raise ValueError(
                f"{', '.join(covariates)} have more than {MAX_LEVELS} values between them"
            )
        return cls.of(
            covariates, ((row.covariate, row.level_text) for row in level_rows)
        )

    @classmethod
    def of(
        cls, covariates: Iterable[str], pairs: Iterable[tuple[str, str]]
    ) -> "Vocabulary":
        """Build a vocabulary from presorted ``(covariate, level_text)`` pairs."""
        levels = {name: [] for name in covariates}
        for covariate, level in pairs:
            levels[covariate].append(level)
        return cls(levels)

    @property
    def size(self) -> int:
        """The length of the one-hot feature vector."""
        return sum(map(len, self.levels.values()))

    @property
    def offsets(self) -> dict[str, int]:
        """The start offset of each covariate in the feature vector."""
        return dict(
            zip(self.levels, accumulate(map(len, self.levels.values()), initial=0))
        )

    @property
    def index_columns(self) -> list[str]:
        return [index_column(name) for name in self.levels]

    @property
    def unseen(self) -> str:
        """A SQL expression over the index columns: 1 if any value is out of vocabulary, else 0."""
        conditions = [
            f"{index_column(name)} = {len(levels)}"
            for name, levels in self.levels.items()
        ]
        return flag(" OR ".join(conditions) or "false")

    def with_indices(self, rows: DataFrame) -> DataFrame:
        """Add an index column per covariate. Supports streaming DataFrames."""
        dtypes, indices = dict(rows.dtypes), {}
        for name, levels in self.levels.items():
            column = index_column(name)
            if len(levels) <= MAX_INLINE_LEVELS:
                # Casting the levels to int once is far cheaper than casting every row's value to string.
                dtype = "int" if dtypes.get(name) == "int" else "string"
                position_expr = f"array_position(try_cast(array({texts(levels)}) AS array<{dtype}>), {dtype}({name}))"
            else:
                lookup = rows.sparkSession.createDataFrame(
                    pa.table({"_level": levels, column: range(len(levels))})
                )
                rows = rows.join(
                    F.broadcast(lookup), F.expr(f"string({name}) = _level"), "left"
                ).drop("_level")
                position_expr = f"{column} + 1"
            # Positions are 1-based, with 0 for unseen values, which pmod wraps to the extra index at the end.
            indices[column] = F.expr(
                f"int(pmod(coalesce({position_expr}, 0) - 1, {len(levels) + 1}))"
            )
        return rows.withColumns(indices)

    def with_features(self, rows: DataFrame) -> DataFrame:
        """Add ``features``, a Spark ML vector with one indicator for every known value."""
        sizes = {
            index_column(name): len(levels) + 1 for name, levels in self.levels.items()
        }
        categorical_cols = (
            as_category(F.col(column), column, size) for column, size in sizes.items()
        )
        indexed = self.with_indices(rows).select(*rows.columns, *categorical_cols)
        encoded_cols = [f"{column}_block" for column in sizes]
        # The last index is reserved for unseen values, so dropping it encodes them as all zeros.
        encoder = OneHotEncoder(
            inputCols=list(sizes), outputCols=encoded_cols, dropLast=True
        ).fit(indexed)
        assembled = VectorAssembler(
            inputCols=encoded_cols, outputCol="features"
        ).transform(encoder.transform(indexed))
        return assembled.drop(*sizes, *encoded_cols)
