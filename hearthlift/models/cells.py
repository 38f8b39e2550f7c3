"""Training on pre-aggregated cells: distinct combinations of covariates, each with totals over its rows.

Rows in the same cell are indistinguishable to a model, so a weighted fit on the cells has the same objective as
a fit on the rows. The rows are aggregated once, with a map-side combine, and are not rescanned on each iteration.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from hearthlift.sources.storage import materialize

CELLS_PER_PARTITION = 25_000


def repartition_for_fitting(
    cells: DataFrame, covariates: Sequence[str], num_cells: int
) -> DataFrame:
    """Materialize the cells in partitions of about ``CELLS_PER_PARTITION`` rows, sorted for reproducible fits."""
    num_partitions = max(1, math.ceil(num_cells / CELLS_PER_PARTITION))
    materialized = materialize(
        cells.repartition(num_partitions, *covariates).sortWithinPartitions(*covariates)
    )
    return materialized.coalesce(num_partitions)
