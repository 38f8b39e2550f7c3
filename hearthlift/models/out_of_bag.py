"""Out-of-bag error estimation for random forests, which needs no holdout set."""

from pyspark.sql import DataFrame

from hearthlift.functions.expressions import named
from hearthlift.operators.evaluation import error_metric_exprs


def out_of_bag_errors(scored_df: DataFrame, target: str, trees: int) -> DataFrame:
    """Return one row of error metrics for ``out_ps``, given training data scored by ``Forest.score_by_bag``.

    Rows that are in-bag for every tree have no out-of-bag prediction. They count toward ``row_count`` but not
    ``scored_rows``.
    """
    return scored_df.agg(
        *named(
            trees=str(trees),
            row_count="count(*)",
            scored_rows="count(out_ps)",
            mean_trees_per_row="avg(nullif(out_trees, 0))",
            **error_metric_exprs("out_ps", target),
        )
    )
