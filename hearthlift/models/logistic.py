"""Unpenalised logistic regression with an intercept, treating all covariates as categorical."""

import json
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame, SparkSession

from hearthlift.columns import COVARIATES
from hearthlift.execution import run_concurrently
from hearthlift.functions.expressions import explode_rows, double, flag, named, total
from hearthlift.models.cells import repartition_for_fitting
from hearthlift.operators.features import Vocabulary, index_column
from hearthlift.sources import storage

INTERCEPT = "intercept"
MODEL_METADATA_FILE = "_model.json"

# Fitting stops when both the mean and the total loss have converged. The total tolerance ensures that rare levels
# converge in large tables, where they barely affect the mean loss.
ROW_TOLERANCE = 1e-8
TOTAL_TOLERANCE = 1e-3
MAX_ITERATIONS = 300

# Finite substitute for the infinite log-odds of a constant label. The absent class gets a probability of about 1e-9.
SATURATED_LOG_ODDS = 21.0


def sigmoid(log_odds: str) -> str:
    return f"(1 / (1 + exp(-({log_odds}))))"


@dataclass(frozen=True)
class LogisticModel:
    """A fitted model with an intercept and a log-odds coefficient for each level of each covariate.

    Each covariate's most frequent value is its reference level, with coefficient 0. Unseen values map to that level.
    """

    vocabulary: Vocabulary
    intercept: float
    effects: Mapping[str, Sequence[float]]

    @property
    def log_odds(self) -> str:
        """SQL expression that computes the log-odds from the vocabulary's index columns."""
        terms = [
            f"array({', '.join(map(double, [*effects, 0]))})[{index_column(name)}]"
            for name, effects in self.effects.items()
        ]
        return " + ".join([double(self.intercept), *terms])

    def score(self, df: DataFrame, output_col: str = "probability_1") -> DataFrame:
        """Add the probability of class 1. This projection needs no shuffle or Python UDF and supports streaming."""
        return self.vocabulary.with_indices(df).select(
            *df.columns, *named(**{output_col: sigmoid(self.log_odds)})
        )

    def score_in_full(self, df: DataFrame) -> DataFrame:
        """Add ``unseen``, the margins and probabilities of both classes, and the 0/1 ``prediction``."""
        margins = named(unseen=self.vocabulary.unseen, _margin=self.log_odds)
        scored_df = self.vocabulary.with_indices(df).select(*df.columns, *margins)
        positive_prob = sigmoid("_margin")
        return scored_df.select(
            *df.columns,
            "unseen",
            *named(
                raw_0="-_margin",
                raw_1="_margin",
                probability_0=f"1 - {positive_prob}",
                probability_1=positive_prob,
                prediction=flag(f"{positive_prob} > 0.5D"),
            ),
        )

    def coefficients(self, spark: SparkSession) -> DataFrame:
        """Return the ``log_odds`` for each ``covariate`` and ``level_text``, plus a row for the intercept."""
        rows = [(INTERCEPT, "", self.intercept)]
        for name, levels in self.vocabulary.levels.items():
            rows += [
                (name, level, effect)
                for level, effect in zip(levels, self.effects[name])
            ]
        return spark.createDataFrame(
            pa.table(dict(zip(("covariate", "level_text", "log_odds"), zip(*rows))))
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Overwrite ``path`` with a Parquet table of coefficients and the JSON metadata file that ``load`` reads."""
        storage.check_safe_to_overwrite(spark, path)
        self.coefficients(spark).coalesce(1).write.parquet(path, mode="overwrite")
        metadata = {
            "levels": self.vocabulary.levels,
            "intercept": self.intercept,
            "effects": self.effects,
        }
        storage.write_text_atomic(
            spark, f"{path}/{MODEL_METADATA_FILE}", json.dumps(metadata)
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LogisticModel":
        metadata = json.loads(
            storage.read_text_file(spark, f"{path}/{MODEL_METADATA_FILE}")
        )
        return cls(
            Vocabulary(metadata["levels"]), metadata["intercept"], metadata["effects"]
        )


def fit_logistic(
    df: DataFrame, label: str, covariates: Sequence[str] = COVARIATES
) -> LogisticModel:
    """Fit a logistic regression for ``label``, a 0/1 SQL expression. Rows with a null label are ignored."""
    return fit_logistic_models(df, [label], covariates)[0]


def fit_logistic_models(
    df: DataFrame, labels: Sequence[str], covariates: Sequence[str] = COVARIATES
) -> list[LogisticModel]:
    """Fit one model per label in a single pass over the input. The models share a vocabulary."""
    count_exprs = {}
    for i, label in enumerate(labels):
        count_exprs[f"positives_{i}"] = f"count_if(({label}) = 1)"
        count_exprs[f"negatives_{i}"] = f"count_if(({label}) = 0)"
    outcomes = [(f"positives_{i}", f"negatives_{i}") for i in range(len(labels))]
    return fit_to_cells(
        storage.materialize(df.groupBy(*covariates).agg(*named(**count_exprs))),
        outcomes,
        covariates,
    )


def fit_to_cells(
    cells: DataFrame,
    outcomes: Sequence[tuple[str, str]],
    covariates: Sequence[str] = COVARIATES,
) -> list[LogisticModel]:
    """Fit one model per outcome on materialized cells (rows aggregated by covariate values).

    Each outcome is a pair of SQL expressions for a cell's positive and negative counts.
    """
    spark = cells.sparkSession
    cell_size = " + ".join(f"({count})" for outcome in outcomes for count in outcome)
    cells = cells.filter(f"{cell_size} > 0")
    count_exprs = (
        f"array({total(positives)}, {total(negatives)})"
        for positives, negatives in outcomes
    )
    vocabulary, (cell_count, *class_sizes) = run_concurrently(
        spark,
        lambda: Vocabulary.fit(cells, covariates, cell_size),
        cells.selectExpr("count(*)", *count_exprs).first,
    )
    train_df = (
        repartition_for_fitting(vocabulary.with_features(cells), covariates, cell_count)
        if cell_count
        else None
    )

    def fit(outcome: tuple[str, str], positives: int, negatives: int) -> LogisticModel:
        if positives and negatives:
            return _fit(
                train_df,
                vocabulary,
                *outcome,
                min(ROW_TOLERANCE, TOTAL_TOLERANCE / (positives + negatives)),
            )
        intercept = (
            math.copysign(SATURATED_LOG_ODDS, positives - negatives)
            if positives or negatives
            else 0.0
        )
        return _rebase_coefficients(vocabulary, intercept, [0.0] * vocabulary.size)

    return run_concurrently(
        spark,
        *(
            partial(fit, outcome, *sizes)
            for outcome, sizes in zip(outcomes, class_sizes)
        ),
    )


def _fit(
    df: DataFrame,
    vocabulary: Vocabulary,
    positives: str,
    negatives: str,
    tolerance: float,
) -> LogisticModel:
    weighted_labels = explode_rows(
        [{"label": "1D", "weight": positives}, {"label": "0D", "weight": negatives}]
    )
    estimator = LogisticRegression(
        family="binomial", weightCol="weight", maxIter=MAX_ITERATIONS, tol=tolerance
    )
    model = estimator.fit(df.select("features", weighted_labels).filter("weight > 0"))
    return _rebase_coefficients(
        vocabulary, model.intercept, model.coefficients.toArray().tolist()
    )


def _rebase_coefficients(
    vocabulary: Vocabulary, intercept: float, coefficients: list[float]
) -> LogisticModel:
    """Express coefficients relative to each covariate's reference level and adjust the intercept to match.

    With full one-hot encoding, a covariate's coefficients are only identifiable up to an additive constant.
    """
    effects = {}
    for name, offset in vocabulary.offsets.items():
        level_coefs = coefficients[offset : offset + len(vocabulary.levels[name])]
        effects[name] = [coef - level_coefs[0] for coef in level_coefs]
        intercept += sum(level_coefs[:1])
    return LogisticModel(vocabulary, intercept, effects)
