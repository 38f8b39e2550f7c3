"""Joins between saved scores and household rows."""

from pyspark.sql import DataFrame

from hearthlift.columns import COVARIATES, ID_COLUMN
from hearthlift.functions.expressions import named
from hearthlift.operators.skew import spread_join
from hearthlift.sources.storage import materialize

PREVIEW_ROWS = 20

# A many-to-many join multiplies an id's row counts from both sides, so the hot-key threshold is much lower.
HOT_KEY_MIN_VARIANTS = 500


def attach_scores(
    households: DataFrame, scores: DataFrame, score_col: str = "probability_1"
) -> DataFrame:
    """Inner join distinct household rows to distinct scores on id, dropping unscored rows."""
    distinct_households = materialize(
        households.filter(f"{ID_COLUMN} IS NOT NULL").distinct()
    )
    return spread_join(
        distinct_households,
        scores.select(ID_COLUMN, score_col).distinct(),
        ID_COLUMN,
        busy_rows=HOT_KEY_MIN_VARIANTS,
    )


def align_predictions(
    households: DataFrame, predictions: DataFrame, join_key: str = ID_COLUMN
) -> DataFrame:
    """Join households to external predictions on ``join_key``, keeping unmatched rows from both sides.

    ``pairing`` is ``paired``, ``no_prediction`` or ``no_row``. The result is independent of row order and partitioning.
    """
    household_rows = materialize(households)
    tagged_predictions = predictions.selectExpr("*", "'paired' AS pairing")
    joined = spread_join(
        household_rows, tagged_predictions, join_key, "left", HOT_KEY_MIN_VARIANTS
    ).fillna("no_prediction", ["pairing"])
    unmatched = predictions.join(
        household_rows.select(join_key).distinct(), join_key, "left_anti"
    ).selectExpr("*", "'no_row' AS pairing")
    return joined.unionByName(unmatched, allowMissingColumns=True)


def select_highest_scores(
    scores: DataFrame, score_col: str = "probability_1"
) -> DataFrame:
    """Return each household's highest score as ``ps``, with that row's covariates (the smallest on ties)."""
    # Aggregate ps separately, so that the covariate columns can be pruned when the caller does not use them.
    top_scores = scores.groupBy(ID_COLUMN).agg(
        *named(
            best=f"min(struct(-{score_col}, {', '.join(COVARIATES)}))",
            ps=f"max({score_col})",
        )
    )
    return top_scores.select(ID_COLUMN, *(f"best.{name}" for name in COVARIATES), "ps")


def preview(df: DataFrame, num_rows: int = PREVIEW_ROWS) -> DataFrame:
    """Return the first ``num_rows`` rows sorted by all columns, numbered from 1. Each task keeps only its local top N."""
    top_rows = (
        df.orderBy(*df.columns)
        .limit(num_rows)
        .agg(*named(first="sort_array(collect_list(struct(*)))"))
    )
    return top_rows.selectExpr("posexplode(first)").selectExpr(
        "pos + 1 AS row_no", "col.*"
    )
