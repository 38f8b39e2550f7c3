"""Small test datasets. All ids, records and corrupted lines are synthetic."""

import random
from datetime import datetime, timedelta

import pyarrow.parquet as pq

from hearthlift.sources.dataset import SCHEMAS
from tests.support import arrow_table

HOT_KEY_ID = "CATCHALL"
PLAIN_IDS = [f"H{i:02d}" for i in range(60)]
EDGE_CASE_IDS = [
    "h01",
    " H01",
    "H01 ",
    '"H02"',
    "",
    "é",
    "～",
    "\U0001f3e0",
    "#7",
    "household_id",
]

PLAIN_CODES = ["1", "2", "3", "10"]
EDGE_CASE_CODES = [
    " 3 ",
    "3.0",
    "3.7",
    "3.",
    "03",
    "+2",
    "-1",
    "-0.5",
    ".5",
    "U",
    "9+",
    "",
    "2147483648",
    "３",
    "3\n",
    "\t3",
]

PLAIN_TENURES = ["O", "R"]
EDGE_CASE_TENURES = ["o", "O ", ""]
PLAIN_HOMES = ["HOUSE", "FARM, RANCH", 'LOFT "A"']
EDGE_CASE_HOMES = [
    "",
    "DÚ",
    "DÚ",
    "two\nlines",
    "it's",
    "back\\",
    "${env:HOME}",
    "\\N",
    "x" * 2000,
]

EDGE_CASE_TIMESTAMPS = [
    "2024-02-30 10:00:00",
    "2024-03-05 24:00:00",
    "2024-03-05 10:00:60",
    "2024-3-5 10:00:00",
    "2024-03-05T10:00:00",
    " 2024-03-01 10:00:00",
    "2024-03-01 10:00:00.5",
    "2024-03-01",
    "0000-01-01 00:00:00",
    "2024-03-10 02:30:00",
    "",
]
EDGE_CASE_INTEGERS = [
    "007",
    " 7 ",
    "+7",
    "-3",
    "0",
    "7.0",
    "x",
    "",
    "2147483648",
    "9223372036854775808",
    "\t7",
]
EDGE_CASE_NUMBERS = [
    " 0.25 ",
    "+.5",
    "5.",
    "25e-2",
    "-0.0",
    "0",
    "1",
    "NaN",
    "Infinity",
    "1e999",
    "1d",
    "0x1p3",
    "n/a",
    "",
]

START = datetime(2024, 3, 8)


def write(dataset_dir, tables):
    """Write each table as Parquet and return the dataset path. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            arrow_table(tables.get(name, []), schema), dataset_dir / f"{name}.parquet"
        )
    return str(dataset_dir)


def make_edge_case_tables(seed=7):
    """Generate tables with nulls, duplicates, ties, malformed text and a hot key on about a third of the rows."""
    rng = random.Random(seed)

    def sample_value(normal_values, edge_cases, edge_case_rate=0.15):
        return rng.choice(
            edge_cases if rng.random() < edge_case_rate else normal_values
        )

    def maybe_null(value, null_rate=0.04):
        return None if rng.random() < null_rate else value

    def sample_household_id(ids=PLAIN_IDS):
        return HOT_KEY_ID if rng.random() < 1 / 3 else sample_value(ids, EDGE_CASE_IDS)

    def sample_timestamp():
        return START + timedelta(hours=6 * rng.randrange(20))

    def make_line(*fields):
        full_line = "|".join(fields)
        truncated_line = "|".join(fields[:-1])
        malformed_lines = [
            "",
            "|||",
            full_line + "||",
            full_line + "|extra|" + "é" * 3000,
            full_line.replace("|", ","),
            truncated_line,
        ]
        return sample_value([full_line], malformed_lines)

    def with_duplicates(rows):
        return rows + rng.choices(rows, k=len(rows) // 5)

    def with_duplicates_and_line_ids(rows):
        return [(line_id, *row) for line_id, row in enumerate(with_duplicates(rows))]

    def make_universe_row():
        codes = [sample_value(PLAIN_CODES, EDGE_CASE_CODES, 0.08) for _ in range(4)]
        categories = [
            sample_value(PLAIN_TENURES, EDGE_CASE_TENURES),
            sample_value(PLAIN_HOMES, EDGE_CASE_HOMES),
        ]
        refreshed_ts = START - timedelta(weeks=rng.randrange(2))
        return tuple(
            map(
                maybe_null,
                [
                    sample_household_id(),
                    *codes,
                    *categories,
                    rng.choice(["1", "2", ""]),
                    refreshed_ts,
                ],
            )
        )

    def make_exposure_row():
        timestamps = (
            sample_value([str(sample_timestamp())], EDGE_CASE_TIMESTAMPS, 0.25)
            for _ in range(2)
        )
        channel = sample_value(
            ["tvonly", "tvonly", "webonly", "tvandweb"],
            ["TVONLY", "tvonly ", "", "a/b"],
            0.06,
        )
        return (
            channel,
            sample_timestamp(),
            make_line(
                sample_household_id(PLAIN_IDS[:40]),
                rng.choice(["1", "2", "", " 1"]),
                *timestamps,
            ),
        )

    def make_visit_row():
        duration = rng.choice(
            [-5, 14, 15, 29, 30, 60, 120, 121, 240, 241, 480, 2**31 - 1]
        )
        visit_ts = sample_timestamp() + timedelta(milliseconds=rng.choice([0, 0, 1500]))
        return (
            rng.randrange(200),
            maybe_null(sample_household_id()),
            maybe_null(duration),
            maybe_null(visit_ts, 0.1),
            sample_timestamp(),
        )

    def make_lift_row():
        iteration = sample_value([str(rng.randrange(1, 120))], EDGE_CASE_INTEGERS)
        metrics = (
            sample_value([str(rng.randrange(-20, 60) / 100)], EDGE_CASE_NUMBERS, 0.08)
            for _ in range(3)
        )
        return rng.choice([1, 1, 1, -2, 2**40]), make_line(iteration, *metrics)

    def make_prescored_row():
        codes = [sample_value(PLAIN_CODES, EDGE_CASE_INTEGERS, 0.03) for _ in range(4)]
        flags = [sample_value(["0", "1"], ["-1", "", "1.0"], 0.05) for _ in range(2)]
        scores = [
            sample_value([str(rng.randrange(21) / 20)], EDGE_CASE_NUMBERS, 0.1)
            for _ in range(2)
        ]
        return (
            make_line(sample_household_id(), *codes, "0", "", "NA", *flags, *scores),
        )

    def make_score_row():
        codes = (int(rng.choice(PLAIN_CODES[2:])) for _ in range(4))
        score = sample_value(
            [rng.randrange(20, 40) / 128], [0.0, 1.0, 0.05, 0.95, 0.3, 0.1 + 0.2]
        )
        return (
            sample_household_id(),
            *codes,
            "O",
            sample_value(PLAIN_HOMES[:2], EDGE_CASE_HOMES, 0.05),
            score,
        )

    return {
        "universe_a": with_duplicates([make_universe_row() for _ in range(200)]),
        "universe_b": with_duplicates([make_universe_row() for _ in range(150)]),
        "exposure_lines": with_duplicates_and_line_ids(
            [make_exposure_row() for _ in range(160)]
        ),
        "visits": with_duplicates([make_visit_row() for _ in range(350)]),
        "lift_lines": with_duplicates_and_line_ids(
            [make_lift_row() for _ in range(300)]
            + [(3, "only|0.2|0.1|0.1"), (4, "broken")]
        ),
        "prescored_lines": with_duplicates_and_line_ids(
            [make_prescored_row() for _ in range(250)]
        ),
        "prior_scores": sorted({make_score_row() for _ in range(180)}),
    }
