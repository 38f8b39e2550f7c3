"""Test that the visit summary shuffles each report once and stays exact and balanced under household or visit skew."""

import pytest

from hearthlift.columns import ID_COLUMN
from hearthlift.operators.response import summarize_visits
from hearthlift.queries import responses, responses_sql
from tests import datasets
from tests.support import assert_same_rows, collect_shuffle_metrics, sql_rows, tuples

pytestmark = pytest.mark.usefixtures("as_if_large")

REPORTS, HOUSEHOLDS = 60_000, 1_999

# SQL expressions for the household ID and visit ID assigned to every third report.
SKEW_SCENARIOS = {
    "nothing busy": (ID_COLUMN, "visit_id"),
    "a busy id": ("'catch-all'", "visit_id"),
    "the empty id": ("''", "visit_id"),
    "one visit reported endlessly": ("'7'", "7L"),
    "one visit id in all households": (ID_COLUMN, "7L"),
}
parametrize_skew_scenarios = pytest.mark.parametrize("crowd", SKEW_SCENARIOS)


def make_synthetic_reports(spark, scenario):
    """Generate visit reports with duplicates, revisions, and null IDs, durations and timestamps."""
    household_id_expr, visit_id_expr = SKEW_SCENARIOS[scenario]
    base_df = spark.range(REPORTS, numPartitions=4).selectExpr(
        "id",
        f"IF(id % 101 = 0, NULL, id % {10 * HOUSEHOLDS}) AS visit_id",
        f"IF(id % 97 = 0, NULL, string(id % {HOUSEHOLDS})) AS {ID_COLUMN}",
    )
    return base_df.selectExpr(
        f"IF(id % 3 = 0, {visit_id_expr}, visit_id) AS visit_id",
        f"IF(id % 3 = 0, {household_id_expr}, {ID_COLUMN}) AS {ID_COLUMN}",
        "get(array(NULL, -5, 29, 30, 240, 241), pmod(hash(id), 6)) AS visit_duration_minutes",
        "timestampadd(HOUR, nullif(pmod(hash(-id), 5), 0), TIMESTAMP_NTZ '2024-03-10 00:30:00') AS visit_ts",
        "TIMESTAMP_NTZ '2024-03-11 00:00:00' AS received_ts",
    )


@parametrize_skew_scenarios
@pytest.mark.parametrize("ansi", ["true", "false"])
def test_null_duplicate_and_revised_reports_are_counted_exactly(
    spark, setting, tmp_path, crowd, ansi
):
    setting("spark.sql.ansi.enabled", ansi)
    data_dir = datasets.write(
        tmp_path, {"visits": tuples(make_synthetic_reports(spark, crowd))}
    )
    result = responses.household_visit_summary(spark, data_dir)
    assert_same_rows(
        tuples(result), sql_rows(data_dir, responses_sql.HOUSEHOLD_VISIT_SUMMARY)
    )


@pytest.mark.parametrize(
    ("crowd", "busy_ids"), [("nothing busy", 0), ("a busy id", 1), ("the empty id", 1)]
)
def test_only_hot_keys_emit_multiple_partial_aggregates(spark, crowd, busy_ids):
    (shuffled_row_count, partition_sizes), _ = collect_shuffle_metrics(
        summarize_visits(make_synthetic_reports(spark, crowd))
    )
    assert shuffled_row_count == HOUSEHOLDS + busy_ids * len(partition_sizes)


@parametrize_skew_scenarios
def test_shuffle_partitions_stay_balanced_under_skew(spark, setting, crowd):
    setting("spark.sql.shuffle.partitions", "32")
    _, partition_sizes = max(
        collect_shuffle_metrics(summarize_visits(make_synthetic_reports(spark, crowd)))
    )
    assert max(partition_sizes) < 1.5 * sum(partition_sizes) / len(partition_sizes)
