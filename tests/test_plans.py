"""Tests for physical plan properties that determine job performance at scale."""

import re

import pytest

from hearthlift.columns import ID_COLUMN
from hearthlift.operators.exposure import with_exposure
from hearthlift.operators.pairing import pair_households
from hearthlift.operators.response import with_response
from hearthlift.queries import adjustment, households, lift, scores
from hearthlift.queries.inputs import Inputs
from hearthlift.sources import storage
from hearthlift.sources.tables import ExternalTable
from tests.support import get_physical_plan

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture(autouse=True)
def unabridged_scans(setting):
    setting("spark.sql.maxMetadataStringLength", "10000")


def parse_table_scan(plan, table_name):
    """Return the columns read and the pushed filters for a table, which the plan must scan exactly once."""
    [scan_line] = [
        line for line in plan.splitlines() if f"{table_name}.parquet" in line
    ]
    filters, schema = re.search(
        r"PushedFilters: \[(.*)\], ReadSchema: struct<(.*)>", scan_line
    ).groups()
    return re.findall(r"(\w+):", schema), filters


def test_response_rates_scan_each_table_once_with_predicate_pushdown(spark, awkward):
    plan = get_physical_plan(lift.response_rates_by_exposure(spark, awkward))
    columns, filters = parse_table_scan(plan, "visits")
    assert columns == [ID_COLUMN, "visit_duration_minutes"]
    assert "GreaterThanOrEqual(visit_duration_minutes,30)" in filters
    assert "IsNotNull(home_property_type)" in parse_table_scan(plan, "universe_b")[1]
    assert parse_table_scan(plan, "exposure_lines")[0] == ["channel", "raw_line"]


def test_response_rates_aggregate_before_every_shuffle(spark, awkward):
    exchange_children = re.findall(
        r"Exchange .*\n\W*(\w+)",
        get_physical_plan(lift.response_rates_by_exposure(spark, awkward)),
    )
    assert exchange_children == ["HashAggregate"] * 3


def test_universe_conflicts_scan_each_source_once_without_joins(spark, awkward):
    plan = get_physical_plan(households.universe_conflicts(spark, awkward))
    assert (
        f"IsNotNull({ID_COLUMN})" in parse_table_scan(plan, "universe_a")[1]
        and "Join" not in plan
    )


def test_weighted_lift_prunes_unused_covariate_columns(spark, awkward):
    assert parse_table_scan(
        get_physical_plan(adjustment.weighted_lift(spark, awkward)), "prior_scores"
    )[0] == [ID_COLUMN, "probability_1"]


def test_preview_avoids_global_sort(spark, awkward):
    plan = get_physical_plan(scores.preview_scores(spark, awkward))
    assert "TakeOrderedAndProject" in plan and "Exchange" not in plan


def test_expanded_pairs_are_never_broadcast(spark, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "10MB")
    households_df = spark.range(1_000).selectExpr(
        f"string(id) AS {ID_COLUMN}", "0.5D AS ps", "int(id % 2) AS exposed"
    )
    assert (
        re.findall(
            r"(\w+Join) .*_position", get_physical_plan(pair_households(households_df))
        )
        == ["SortMergeJoin"] * 2
    )


def test_bucketed_universe_is_not_shuffled_when_labelled(spark, awkward, tmp_path):
    inputs = Inputs(spark, awkward)
    universe_df = ExternalTable(
        storage.make_unique_name("universe"), str(tmp_path), bucketed=True
    ).overwrite(inputs.universe())
    labelled_df = with_response(
        with_exposure(universe_df, inputs.feeds()).distinct(), inputs.table("visits")
    )
    plan = get_physical_plan(labelled_df)
    assert "Exchange" not in plan[: plan.index("Bucketed: true")]
