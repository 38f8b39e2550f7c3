"""Tests for strict text parsing. All malformed values and lines are synthetic."""

from datetime import datetime

import pytest

from hearthlift.functions.expressions import any_flag, double, text
from hearthlift.functions.parsing import (
    split_fields,
    to_code,
    to_integer,
    to_number,
    to_time,
)
from hearthlift.sources.dataset import LINE_TABLES, Dataset
from hearthlift.sources.layouts import EXPOSURE_FEED, LIFT_REPLICATES
from tests.support import make_df, get_physical_plan, tuples

VALID_CODES = {
    "3": 3,
    " 3 ": 3,
    "3.7": 3,
    "3.": 3,
    "03": 3,
    "+2": 2,
    "-1.9": -1,
    "2147483647.9": 2**31 - 1,
}
INVALID_CODES = ["A", "", ".5", "9+", "３", "3\n", "\t3", "1e1", "2147483648", None]

VALID_INTEGERS = {
    "007": 7,
    " -7 ": -7,
    "+7": 7,
    "-2147483648": -(2**31),
    "0" * 40 + "1": 1,
}
INVALID_INTEGERS = ["3.0", "", "+", "2147483648", "7 ", "1 2", None]

VALID_NUMBERS = {"1": 1.0, " .5 ": 0.5, "5.": 5.0, "-2.5E-1": -0.25, "1e-999": 0.0}
INVALID_NUMBERS = [
    "NaN",
    "Infinity",
    "1e999",
    "1d",
    "0x1p3",
    ".",
    "1e",
    "",
    "1" * 50_000 + "x",
    None,
]

VALID_TIMESTAMPS = {
    "2024-02-29 23:59:59": datetime(2024, 2, 29, 23, 59, 59),
    "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
}
INVALID_TIMESTAMPS = [
    "2023-02-29 00:00:00",
    "2024-03-01 24:00:00",
    "2024-03-01",
    "2024-3-1 1:00:00",
    "2024-03-01 10:00:00 ",
]

FIELD_SPLIT_CASES = {
    "a|b": ["a", "b"],
    "|a|| b||": ["", "a", "", " b"],
    '"a|b"': ['"a', 'b"'],
    "": [],
    "|||": [],
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    ("reader", "accepted", "refused"),
    [
        (to_code, VALID_CODES, INVALID_CODES),
        (to_integer, VALID_INTEGERS, INVALID_INTEGERS),
        (to_number, VALID_NUMBERS, INVALID_NUMBERS),
        (to_time, VALID_TIMESTAMPS, INVALID_TIMESTAMPS),
        (split_fields, FIELD_SPLIT_CASES, []),
    ],
    ids=["code", "integer", "number", "time", "fields"],
)
def test_parsers_convert_valid_input_and_return_null_for_invalid(
    spark, setting, ansi, reader, accepted, refused
):
    setting("spark.sql.ansi.enabled", ansi)
    expected = accepted | dict.fromkeys(refused)
    values_df = make_df(spark, zip(expected), "value string")
    assert dict(tuples(values_df.selectExpr("value", reader("value")))) == expected


def test_literals_round_trip_through_sql(spark):
    strings = ["", "plain", "it's a \\n", "${env:HOME}", "é\0"]
    numbers = [0.1 + 0.2, -1e-300]
    assert (
        list(
            spark.range(1)
            .selectExpr(*map(text, strings), *map(double, numbers))
            .first()
        )
        == strings + numbers
    )


def test_any_flag(spark):
    flags_df = make_df(spark, [(0, 0), (0, 1), (1, 1), (None, 0)], "a int, b int")
    assert tuples(flags_df.selectExpr(any_flag(["a", "b"]))) == [(0,), (1,), (1,), (0,)]


def test_rejected_lines_report_first_validation_error(spark):
    lines = [
        "1|0.2|0.1|0.1|extra",
        "2|0.2|0.1|",
        "3|x",
        "4|0.2|NaN|n/a",
        "|0.2|0.1|0.1",
    ]
    rejected_df = LIFT_REPLICATES.rejected(
        make_df(spark, zip(lines), "raw_line string")
    )
    assert tuples(rejected_df) == [
        ("2|0.2|0.1|", "too_few_fields", None),
        ("3|x", "too_few_fields", None),
        ("4|0.2|NaN|n/a", "bad_number", 3),
    ]


def test_unknown_channel_takes_precedence_over_too_few_fields(spark):
    lines_df = make_df(
        spark, [("radio", "a"), (None, "a|b|c|d")], "channel string, raw_line string"
    )
    assert (
        tuples(EXPOSURE_FEED.rejected(lines_df).select("reason"))
        == [("unknown_channel",)] * 2
    )


@pytest.mark.parametrize("table", LINE_TABLES)
def test_each_line_is_either_accepted_or_rejected(spark, awkward, table):
    lines_df = Dataset(spark, awkward).table(table)
    layout = LINE_TABLES[table]
    accepted, rejected = (
        tuples(filter_fn(lines_df).select("line_id"))
        for filter_fn in (layout.accepted, layout.rejected)
    )
    assert accepted and rejected
    assert sorted(accepted + rejected) == sorted(tuples(lines_df.select("line_id")))


def test_line_is_split_only_once(spark, awkward):
    assert (
        get_physical_plan(Dataset(spark, awkward).records("prescored_lines")).count(
            "split("
        )
        == 1
    )
