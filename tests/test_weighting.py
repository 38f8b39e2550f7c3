"""Tests for raking, matched covariate balance, and lift estimators when the exposed or control group is missing."""

import pandas as pd
import pytest

from hearthlift.columns import COVARIATES, ID_COLUMN
from hearthlift.models.propensity import doubly_robust_lift
from hearthlift.operators import lift, weighting
from hearthlift.operators.raking import compute_raking_weights
from hearthlift.queries import adjustment
from hearthlift.queries.inputs import Inputs
from tests.support import assert_same_rows, to_pandas, tuples


def compute_reference_raking_weights(households, num_iterations):
    exposed = households.query("exposed == 1")
    controls = households.query("exposed == 0")
    weights = pd.Series(1.0, index=controls.index)
    for covariate in COVARIATES * num_iterations:
        target_counts = (
            controls[covariate].map(exposed[covariate].value_counts()).fillna(0)
        )
        weights = (
            weights
            * target_counts
            / weights.groupby(controls[covariate]).transform("sum")
        ).fillna(0)
    return list(zip(controls[ID_COLUMN], controls["response"], weights))


@pytest.mark.parametrize("dataset", ["sample", "awkward", "empty"])
def test_raking_weights(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    expected = compute_reference_raking_weights(
        to_pandas(adjustment.matching_input(spark, data_dir)), 20
    )
    assert_same_rows(tuples(adjustment.raking_weights(spark, data_dir)), expected)


def test_multi_partition_raking_treats_null_as_category(spark, sample, monkeypatch):
    monkeypatch.setattr("hearthlift.models.cells.CELLS_PER_PARTITION", 200)
    households = adjustment.matching_input(spark, sample).where(
        "exposed = 0 OR number_adults < 6"
    )
    expected = compute_reference_raking_weights(to_pandas(households), 20)
    assert {weight > 0 for _, _, weight in expected} == {True, False}
    assert_same_rows(
        tuples(compute_raking_weights(households.replace("R", None, "owner_renter"))),
        expected,
    )


@pytest.mark.parametrize("exposed", [0, 1])
@pytest.mark.parametrize(
    ("estimator", "column"),
    [
        (lift.channel_lift, "lift"),
        (lift.exact_match_lift, "lift"),
        (lift.stratified_lift, "lift"),
        (weighting.weighted_lift, "lift"),
        (weighting.covariate_balance, "difference_after"),
        (doubly_robust_lift, "coalesce(model_lift, lift)"),
    ],
)
def test_estimate_is_null_when_either_group_is_missing(
    spark, awkward, estimator, column, exposed
):
    households = (
        Inputs(spark, awkward).scored_households().where(f"exposed = {exposed}")
    )
    assert set(tuples(estimator(households).selectExpr(column))) == {(None,)}


def test_matched_covariate_balance(spark, sample):
    households = to_pandas(adjustment.matching_input(spark, sample)).set_index(
        ID_COLUMN
    )
    pairs = to_pandas(adjustment.one_to_one_match(spark, sample))
    balance = to_pandas(adjustment.matched_covariate_balance(spark, sample))
    for row in balance.itertuples():
        has_level = households[row.covariate].astype(str) == row.level_text
        exposed, control = (
            has_level[pairs[id_column]] for id_column in ("exposed_id", "control_id")
        )
        standardized_diff = (exposed.mean() - control.mean()) / (
            (exposed.var(ddof=0) + control.var(ddof=0)) / 2
        ) ** 0.5
        assert row[3:] == pytest.approx(
            (exposed.mean(), control.mean(), standardized_diff)
        )
    pre_match_diffs = to_pandas(adjustment.covariate_balance(spark, sample))[
        "difference_before"
    ]
    assert balance["difference"].abs().max() < pre_match_diffs.abs().max() / 2
