"""Test queries against hand-computed results for a small campaign. All IDs and records are synthetic.

Households A and B were exposed on TV, and B also on the web; C and D are unexposed. E has incomplete covariates,
and X is not in the household universe.
"""

import math
from datetime import date, datetime

import pytest

from hearthlift.operators import timeline
from hearthlift.queries import (
    audiences,
    households,
    lift,
    replicates,
    responses,
    training,
)
from hearthlift.queries.inputs import Inputs
from tests import datasets
from tests.support import assert_same_rows, tuples


def march_datetime(day, hour=12):
    return datetime(2024, 3, day, hour)


def described(household_id, income="1"):
    return household_id, income, "2", "2", "0", "O", "HOUSE", "501", None


def exposure(channel, household_id, exposed_ts):
    return channel, march_datetime(20), f"{household_id}|501|{exposed_ts}|{exposed_ts}"


EXPOSURES = [
    exposure("tvonly", "A", march_datetime(10)),
    exposure("tvonly", "A", march_datetime(12)),
    exposure("tvonly", "B", march_datetime(11)),
    exposure("webonly", "B", march_datetime(10, 18)),
    exposure("webonly", '"c"', march_datetime(11)),
    exposure("tvonly", "X", "never"),
    ("tvonly", march_datetime(20), "D|501"),
]
REPLICATES = [
    (1, f"{iteration}|0.2|0.1|0.1") for iteration in ("1", "2", "002", "5", "last")
] + [(1, "3|0.2"), (2, "")]


def campaign(data_dir, extra_exposures=()):
    tables = {
        "universe_a": [
            described("A"),
            described("A"),
            described("B"),
            described("C"),
            described("E", None),
        ],
        "universe_b": [described("B", "2"), described("D", "2"), described(None)],
        "exposure_lines": [
            (line_id, *line)
            for line_id, line in enumerate([*EXPOSURES, *extra_exposures])
        ],
        "visits": [
            (1, "A", 30, march_datetime(8), march_datetime(8)),
            (2, "A", 240, march_datetime(11, 13), march_datetime(11)),
            (3, "B", 60, march_datetime(10, 9), march_datetime(10)),
            (3, "B", 10, march_datetime(10, 9), march_datetime(15)),
            (4, "C", 45, march_datetime(11), march_datetime(11)),
            (5, "D", 241, march_datetime(8), march_datetime(8)),
            (6, None, 60, march_datetime(8), march_datetime(8)),
        ],
        "lift_lines": [(line_id, *line) for line_id, line in enumerate(REPLICATES)],
        "prior_scores": [
            (household_id, income, 2, 2, 0, "O", "FLAT", 0.5)
            for household_id, income in zip("ABCD", (1, 1, 1, 2))
        ],
    }
    return datasets.write(data_dir, tables)


@pytest.fixture(scope="module")
def tiny(tmp_path_factory):
    return campaign(tmp_path_factory.mktemp("tiny"))


def collect_lift_by_audience(lift_df):
    return dict(tuples(lift_df.select("audience", "lift")))


def test_universe_attrition(spark, tiny):
    assert tuples(households.universe_attrition(spark, tiny)) == [
        (5, 3, 1, 1, 6, 1, 4, 1, 1)
    ]


def test_audit_household_ids(spark, tiny):
    feed_rows = [
        ("exposure_lines", *row)
        for row in [("known", 2, 4), ("misspelt", 1, 1), ("unknown", 1, 1)]
    ]
    visit_rows = [("visits", "known", 4, 6), ("visits", "missing", 0, 1)]
    assert_same_rows(
        tuples(households.audit_household_ids(spark, tiny)), feed_rows + visit_rows
    )


def test_cumulative_reach(spark, tiny):
    reach_by_day = [
        ("tvonly", 10, 1, 1),
        ("tvonly", 11, 1, 2),
        ("webonly", 10, 1, 1),
        ("webonly", 11, 1, 2),
    ]
    reach_by_day += [("any", 10, 2, 2), ("any", 11, 1, 3)]
    expected = [
        (audience, date(2024, 3, day), *counts)
        for audience, day, *counts in reach_by_day
    ]
    assert_same_rows(tuples(audiences.cumulative_reach(spark, tiny)), expected)


def test_post_exposure_response(spark, tiny):
    expected = [
        ("A", march_datetime(10), march_datetime(11, 13), 25 * 3600, 1, 1),
        ("B", march_datetime(10, 18), None, None, 0, 1),
    ]
    assert_same_rows(tuples(responses.post_exposure_response(spark, tiny)), expected)


def test_segment_lift_counts_household_once_per_covariate_value(spark, tiny):
    lift_by_segment = {
        row[:2]: row[2:] for row in tuples(lift.segment_lift(spark, tiny))
    }
    assert lift_by_segment.pop(("estimated_hh_income", "1")) == (2, 1, 1.0, 1.0, 0.0)
    assert lift_by_segment.pop(("estimated_hh_income", "2")) == (1, 1, 1.0, 0.0, 1.0)
    assert list(lift_by_segment.values()) == [(2, 2, 1.0, 0.5, 0.5)] * 5


def test_revised_lift_excludes_visit_disqualified_by_revision(spark, tiny):
    assert collect_lift_by_audience(lift.channel_lift(spark, tiny)) == {
        "tvonly": 0.5,
        "webonly": 0.5,
        "tvandweb": None,
        "any": 0.5,
    }
    assert collect_lift_by_audience(lift.revised_channel_lift(spark, tiny)) == {
        "tvonly": 0,
        "webonly": -0.5,
        "tvandweb": None,
        "any": 0,
    }


@pytest.mark.parametrize("strays", ["", "Y", "XYZ"])
def test_placebo_lift_ignores_early_exposures_of_unknown_households(
    spark, tmp_path, strays
):
    data_dir = campaign(
        tmp_path,
        [
            exposure("tvonly", household_id, datetime(1970, 1, 1))
            for household_id in strays
        ],
    )
    assert collect_lift_by_audience(lift.placebo_lift(spark, data_dir)) == {
        "tvonly": 0.5,
        "webonly": 0,
        "tvandweb": None,
        "any": 0.5,
    }


def test_campaign_start_ignores_single_outlier_timestamp(spark, tmp_path):
    inputs = Inputs(
        spark, campaign(tmp_path, [exposure("tvonly", "A", datetime(1970, 1, 1))])
    )
    assert timeline.infer_campaign_start(inputs.described(), inputs.feeds()) == date(
        2024, 3, 10
    )


def test_placebo_lift_is_null_without_pre_campaign_visits(spark, tiny):
    inputs = Inputs(spark, tiny)
    result = timeline.compute_placebo_lift(
        inputs.described(), inputs.feeds(), inputs.table("visits"), march_datetime(8)
    )
    assert tuples(result)[0] == ("tvonly", 2, 2, None, None, None, None, None)


def test_response_timeline(spark, tiny):
    rates = dict.fromkeys(range(-14, 15), (0.0, 0.0)) | {
        -2: (0.5, 0.0),
        0: (0.5, 0.0),
        1: (0.5, 0.5),
    }
    expected = [
        (
            day,
            2,
            int(2 * exposed),
            exposed,
            control,
            exposed - control,
            exposed - control - 0.5 / 14,
        )
        for day, (exposed, control) in rates.items()
    ]
    assert_same_rows(tuples(lift.response_timeline(spark, tiny)), expected)


def test_covariate_drift(spark, tiny):
    drift_by_covariate = {
        row[0]: row[1:] for row in tuples(training.covariate_drift(spark, tiny))
    }
    stability_index = 0.15 * math.log(0.75 / 0.6) + 0.15 * math.log(0.4 / 0.25)
    assert drift_by_covariate.pop("estimated_hh_income") == pytest.approx(
        (0.15, 0, stability_index)
    )
    assert drift_by_covariate.pop("home_property_type") == (1, 1, None)
    assert list(drift_by_covariate.values()) == [(0, 0, 0)] * 4


def test_replicate_completeness(spark, tiny):
    expected = [(1, 6, 5, 1, 3, 1, 5, 2), (2, 1, 0, 0, 0, 0, None, 0)]
    assert_same_rows(tuples(replicates.replicate_completeness(spark, tiny)), expected)
