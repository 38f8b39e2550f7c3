"""Raking (iterative proportional fitting; Deming and Stephan, 1940) of controls to the exposed group's marginals."""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from hearthlift.columns import COVARIATES, ID_COLUMN
from hearthlift.functions.expressions import named
from hearthlift.models.cells import repartition_for_fitting
from hearthlift.operators.features import Vocabulary, index_column
from hearthlift.operators.lift import outcome_counts
from hearthlift.sources.storage import materialize

DEFAULT_SWEEPS = 20


def compute_raking_weights(
    households: DataFrame,
    covariates: Sequence[str] = COVARIATES,
    num_sweeps: int = DEFAULT_SWEEPS,
) -> DataFrame:
    """Return each control's ``response`` and its raking ``weight`` after ``num_sweeps`` sweeps.

    Weights start at 1. Each sweep iterates over the covariates and rescales the control weights at each level to
    sum to the number of exposed households at that level. Null is treated as its own level.

    A weight is therefore a product of one factor per covariate level. Only these factors, whose number is bounded
    by the vocabulary size limit, are kept between steps. Each step is one aggregation over the materialized *cells*
    (distinct covariate combinations), and the final weights are applied to the controls without a join.
    """
    households = materialize(
        households.select(ID_COLUMN, *covariates, "exposed", "response")
    )
    cells = materialize(
        outcome_counts(households, covariates).select(
            *covariates, "exposed_households", "controls"
        )
    )
    vocabulary = Vocabulary.fit(cells, covariates, "controls")
    indexed_cells = vocabulary.with_indices(cells).drop(*covariates)
    cells = repartition_for_fitting(
        indexed_cells, vocabulary.index_columns, cells.count()
    )

    factors: dict[str, list[float]] = {}
    for name in list(covariates) * num_sweeps:
        factors.pop(name, None)
        factor_expr = (
            f"try_divide(sum(exposed_households), sum(controls * {_product(factors)}))"
        )
        factor_by_index = dict(
            cells.groupBy(index_column(name)).agg(*named(factor=factor_expr)).collect()
        )
        factors[name] = [
            factor_by_index.get(index) or 0.0
            for index in range(len(vocabulary.levels[name]) + 1)
        ]
    controls = vocabulary.with_indices(households.filter("exposed = 0"))
    return controls.select(ID_COLUMN, "response", *named(weight=_product(factors)))


def _product(factors: Mapping[str, Sequence[float]]) -> str:
    # Pass each array as one JSON literal: even a long one parses quickly and is then constant-folded.
    terms = (
        f"from_json('{json.dumps(values)}', 'array<double>')[{index_column(name)}]"
        for name, values in factors.items()
    )
    return " * ".join(["1D", *terms])
