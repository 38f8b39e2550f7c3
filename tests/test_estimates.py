"""Tests that sketch-based estimates stay within their error bounds."""

import math

import numpy as np
import pytest

from hearthlift.operators.exposure import approx_reach
from hearthlift.operators.replicates import approx_intervals
from hearthlift.queries import (
    audiences,
    audiences_sql,
    replicates,
    replicates_sql,
    responses,
    responses_sql,
)
from tests.support import to_pandas, sql_rows, tuples

LIFT_QUANTILES = (0.025, 0.05, 0.5, 0.95, 0.975)


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_quantiles_within_rank_error(estimates, quantiles, sorted_values):
    assert list(estimates) == sorted(estimates)
    for estimate, quantile in zip(estimates, quantiles, strict=True):
        min_rank = max(math.floor((quantile - 0.001) * len(sorted_values)), 1)
        max_rank = min(
            math.ceil((quantile + 0.001) * len(sorted_values) + 1), len(sorted_values)
        )
        assert sorted_values[min_rank - 1] <= estimate <= sorted_values[max_rank - 1]


def test_approx_market_reach(spark, data_dir):
    exact = {
        row[:2]: row[2:] for row in sql_rows(data_dir, audiences_sql.EXACT_MARKET_REACH)
    }
    actual = tuples(audiences.approx_market_reach(spark, data_dir))
    assert len(actual) == len(exact)
    for channel, dma, lines, households in actual:
        assert (lines, households) == (
            exact[channel, dma][0],
            pytest.approx(exact[channel, dma][1], rel=0.03),
        )


def test_approx_reach_with_high_cardinality_overlapping_markets(spark):
    feeds = spark.range(600_000).selectExpr(
        "'tvonly' AS channel",
        "string(id % 3) AS dma",
        "string(id % 200000) AS household_id",
    )
    assert to_pandas(approx_reach(feeds))["households"].to_numpy() == pytest.approx(
        [200_000] * 8, rel=0.03
    )


def test_approx_lift_intervals(spark, data_dir):
    lifts_by_run = dict(sql_rows(data_dir, replicates_sql.SORTED_LIFTS))
    actual = tuples(replicates.approx_lift_intervals(spark, data_dir))
    assert len(actual) == len(lifts_by_run)
    for run_id, count, average, *estimates in actual:
        assert (count, average) == (
            len(lifts_by_run[run_id]),
            pytest.approx(np.mean(lifts_by_run[run_id])),
        )
        assert_quantiles_within_rank_error(
            estimates, LIFT_QUANTILES, lifts_by_run[run_id]
        )


def test_approx_intervals_when_run_exceeds_sketch_capacity(spark):
    run_df = spark.range(500_000).selectExpr(
        "1 AS run_id", "double(id * 7919 % 500000) AS lift"
    )
    assert_quantiles_within_rank_error(
        approx_intervals(run_df).first()[3:], LIFT_QUANTILES, range(500_000)
    )


def test_approx_visit_durations(spark, data_dir):
    durations = dict(sql_rows(data_dir, responses_sql.SORTED_DURATIONS))
    actual = tuples(responses.approx_visit_durations(spark, data_dir))
    assert len(actual) == len(durations)
    for exposed, count, minimum, maximum, *estimates in actual:
        assert (count, minimum, maximum) == (
            len(durations[exposed]),
            durations[exposed][0],
            durations[exposed][-1],
        )
        assert_quantiles_within_rank_error(
            estimates, (0.05, 0.25, 0.5, 0.75, 0.95), durations[exposed]
        )
