"""Tests for bootstrap replicates, replicate summaries and the matched lift study that uses both."""

import numpy as np
import pytest

from hearthlift.operators import bootstrap
from hearthlift.operators.replicates import summarise_replicates
from hearthlift.plans import lift_studies
from hearthlift.queries import adjustment, lift_sql, replicates
from hearthlift.queries.inputs import Inputs
from tests.support import assert_same_rows, make_df, to_pandas, sql_rows, tuples


def test_summary_matches_hand_computed_values(spark):
    lifts = {"99": 0.01, "119": 0.02, "x": 0.04, "3": 0.05, "4": 0.08, "5": None}
    summary_df = summarise_replicates(
        make_df(spark, lifts.items(), "itr_idx string, lift double"), []
    )
    assert_same_rows(
        tuples(summary_df),
        [(5, 0.01, 0.02, 0.04, 0.05, 0.08, 0.04, 0.011, 0.077, 0.012, 0.074, 119)],
    )


def test_bootstrap_lift_replicates(spark, sample):
    pdf = to_pandas(replicates.bootstrap_lift_replicates(spark, sample))
    assert sorted(pdf["itr_idx"]) == list(range(1, 2_001))
    assert (
        pdf["lift"] == pdf["exposed_response_rate"] - pdf["nonexposed_response_rate"]
    ).all()
    expected_variance = 0
    for exposed, household_count, _, rate in sql_rows(
        sample, lift_sql.RESPONSE_RATES_BY_EXPOSURE
    ):
        rates = pdf["exposed_response_rate" if exposed else "nonexposed_response_rate"]
        assert rates.mean() == pytest.approx(
            rate, abs=0.1 * np.sqrt(rate * (1 - rate) / household_count)
        )
        expected_variance += rate * (1 - rate) / household_count
    assert pdf["lift"].var() == pytest.approx(expected_variance, rel=0.12)


def test_replicates_depend_on_seed_not_partitioning(spark, awkward):
    households_df = Inputs(spark, awkward).households()
    baseline, repartitioned, reseeded = (
        sorted(tuples(bootstrap.bootstrap_households(df, 50, seed)))
        for df, seed in (
            (households_df, 1),
            (households_df.repartition(5), 1),
            (households_df, 2),
        )
    )
    assert baseline == repartitioned != reseeded


def test_empty_group_has_null_rates(spark):
    households_df = make_df(spark, [(1, 1)], "exposed int, response int")
    assert tuples(bootstrap.bootstrap_households(households_df, 2)) == [
        (1, 1.0, None, None),
        (2, 1.0, None, None),
    ]


def test_written_replicates_can_be_summarised_and_queried(spark, sample, tmp_path):
    root = str(tmp_path / "runs")
    lifts = to_pandas(
        lift_studies.run_bootstrap(
            Inputs(spark, sample).households(), root, 200, seed=5
        ).rows
    )["lift"]
    summary = lift_studies.run_lift_summary(spark, root, strict=True)
    [run] = summary.rows.collect()
    assert (run.run_id, run.replicates, run.max_iteration, summary.reports) == (
        "5",
        200,
        200,
        {"rejected_lines": []},
    )
    assert [run.lo_95, run.lo_90, run.hi_90, run.hi_95] == pytest.approx(
        np.quantile(lifts, [0.025, 0.05, 0.95, 0.975])
    )

    lift_studies.read_replicates(spark, root, view="draws")
    assert spark.sql("SELECT max(lift) FROM draws").first()[0] == lifts.max()


def test_malformed_replicates_are_reported_or_raise_in_strict_mode(spark, tmp_path):
    (tmp_path / "spring").mkdir()
    # The second and third lines are intentionally malformed.
    (tmp_path / "spring" / "part-0").write_text("1|0.3|0.1|0.2\n2|NaN|0.1|0.2\n3|0.3\n")
    rejected = lift_studies.run_lift_summary(spark, str(tmp_path)).reports[
        "rejected_lines"
    ]
    assert {row["reason"]: row["line_count"] for row in rejected} == {
        "bad_number": 1,
        "too_few_fields": 1,
    }
    with pytest.raises(Exception, match="bad_number"):
        lift_studies.read_replicates(spark, str(tmp_path), strict=True).count()


def test_paired_bootstrap_preserves_within_pair_correlation(spark):
    counts_df = make_df(
        spark,
        [(400, 60, 40, 500)],
        ", ".join(f"{name} bigint" for name in bootstrap.PAIR_OUTCOMES),
    )
    lifts = to_pandas(bootstrap.bootstrap_pairs(counts_df, []))["lift"]
    assert lifts.mean() == pytest.approx(0.02, abs=0.001)
    assert lifts.var() == pytest.approx((0.1 - 0.02**2) / 1_000, rel=0.12)


def test_matched_study_recovers_known_effect_under_confounding(spark):
    # Synthetic campaign: high-income households have higher exposure and baseline visit rates. The true lift is 0.1.
    population_df = spark.range(40_000).selectExpr(
        "md5(string(id)) AS household_id",
        "id % 2 AS rich",
        "pmod(xxhash64(id, 1), 100) < 20 + 40 * rich AS saw",
        "pmod(xxhash64(id, 2), 100) < 10 + 50 * rich + 10 * int(saw) AS came",
    )
    constant_cols = (
        "household_size",
        "number_adults",
        "number_children",
        "owner_renter",
        "home_property_type",
    )
    households_df = lift_studies.build_study_households(
        population_df.selectExpr(
            "household_id",
            "string(rich) AS estimated_hh_income",
            *(f"'1' AS {c}" for c in constant_cols),
        ),
        population_df.where("saw").selectExpr("household_id", "'tvonly' AS channel"),
        population_df.where("came").selectExpr(
            "household_id", "60 AS visit_duration_minutes"
        ),
    )
    results = {
        row.audience: row
        for row in lift_studies.run_matched_study(households_df).collect()
    }
    assert results["any"].raw_lift > 0.28
    assert results["any"].lift == results["tvonly"].lift == pytest.approx(0.1, abs=0.02)
    assert results["any"].hi_95 - results["any"].lo_95 < 0.03
    assert (results["webonly"].matched_pairs, results["webonly"].lift) == (0, None)


def test_campaign_lift_study(spark, sample):
    results = adjustment.campaign_lift_study(spark, sample).collect()
    assert sorted(row.audience for row in results) == [
        "any",
        "tvandweb",
        "tvonly",
        "webonly",
    ]
    for row in results:
        assert 0.6 * row.households < row.matched_pairs <= row.households
        assert row.replicates == 2_000
        assert row.lo_95 < row.lo_90 < row.lift < row.hi_90 < row.hi_95
