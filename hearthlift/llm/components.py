"""Connected components using alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame

from hearthlift.functions.expressions import named
from hearthlift.sources.storage import materialize


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return each ``node`` in the edge list (``a``, ``b``) with the smallest node in its component as ``root``.

    The iteration count is logarithmic in component size, and the edge count never grows. Each node's minimum
    neighbour is computed with partial aggregation and materialized before being joined back, which lets adaptive
    query execution split the skewed join for a high-degree node across several tasks.
    """
    edges_df = edges_df.filter("a != b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS neighbour"
    )
    while True:
        edges_df = materialize(edges_df.distinct())
        reversed_df = edges_df.selectExpr("neighbour AS node", "node AS neighbour")
        agg_exprs = named(root="least(node, min(neighbour))", degree="count(*)")
        nodes_df = materialize(
            edges_df.union(reversed_df).groupBy("node").agg(*agg_exprs)
        )
        if nodes_df.filter("root < node AND degree > 1").isEmpty():
            return nodes_df.select("node", "root")

        # Connect each node's minimum neighbour to the node's larger neighbours (large-star),
        # then to the node itself and its smaller neighbours (small-star).
        edges_df = materialize(
            reversed_df.join(nodes_df, "node").selectExpr(
                "neighbour AS node", "root AS neighbour"
            )
        )
        min_neighbours_df = materialize(
            edges_df.groupBy("node").agg(*named(root="min(neighbour)"))
        )
        joined_df = edges_df.join(min_neighbours_df, "node")
        edges_df = joined_df.selectExpr(
            "IF(neighbour = root, node, neighbour) AS node", "root AS neighbour"
        )
