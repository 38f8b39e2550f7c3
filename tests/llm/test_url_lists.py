"""Tests for point-in-time URL list lookups, checked against hand-computed cases and log replay. All URLs are fake."""

import random
from datetime import datetime, timedelta

from hearthlift.llm.url_lists import (
    ACTIONS,
    build_validity_intervals,
    with_list_verdicts,
)
from tests.llm.corpora import with_colliding_columns
from tests.support import assert_same_rows, make_df, tuples

ENTRY_SCHEMA = (
    "list_name string, pattern string, action string, effective_at timestamp_ntz"
)
CAPTURE_SCHEMA = "url string, fetched_at timestamp_ntz"


def day(offset):
    return None if offset is None else datetime(2024, 1, 1) + timedelta(days=offset)


def compute_verdicts(spark, entries, captures):
    intervals_df = build_validity_intervals(
        make_df(
            spark, [(*entry, day(offset)) for *entry, offset in entries], ENTRY_SCHEMA
        )
    )
    captures_df = with_colliding_columns(
        make_df(spark, [(url, day(offset)) for url, offset in captures], CAPTURE_SCHEMA)
    )
    return with_list_verdicts(captures_df, intervals_df)


def test_verdicts_match_hand_computed_cases(spark):
    entries = [
        ("spam", "bad.example", "block", 10),
        ("spam", "bad.example", "block", 10),
        ("spam", "BAD.example.", "remove", 20),
        ("spam", "https://bad.example/", " Block", 30),
        ("appeals", "bad.example/news", "allow", 15),
        (None, "old.example", "block", None),
        ("spam", "tie.example", "remove", 5),
        ("spam", "tie.example", "block", 5),
        ("spam", "2.1", "block", None),
        ("spam", "[::1]", "block", None),
        ("spam", None, "block", 1),
        ("spam", "fine.example", None, 1),
    ]
    expected = [
        ("http://bad.example", 9, "unlisted", None),
        ("http://bad.example", 10, "block", "bad.example"),
        ("http://bad.example", 10, "block", "bad.example"),
        ("http://bad.example", 20, "unlisted", None),
        ("http://bad.example", None, "block", "bad.example"),
        (" HTTPS://me:pw@WWW.Bad.Example.:8080?q=/news ", 19, "block", "bad.example"),
        ("//bad.example//news/today#top", 15, "allow", "bad.example/news"),
        ("bad.example/news", 14, "block", "bad.example"),
        ("bad.example/newsletter", 15, "block", "bad.example"),
        ("bad.example" + "/deep" * 20_000, 15, "block", "bad.example"),
        ("http://notbad.example", 15, "unlisted", None),
        ("http://bad.example@fine.example/bad.example", 15, "unlisted", None),
        ("http://old.example", -9000, "block", "old.example"),
        ("http://tie.example", 5, "block", "tie.example"),
        ("http://192.0.2.1/", 5, "unlisted", None),
        ("http://[::1]:80/", 5, "block", "[::1]"),
        ("http://", 5, "invalid", None),
        ("not a url", 5, "invalid", None),
        ("", 5, "invalid", None),
        (None, None, "invalid", None),
    ]
    result = compute_verdicts(spark, entries, [row[:2] for row in expected])
    assert_same_rows(
        tuples(
            result.select("url", "fetched_at", "verdict", "pattern", "kept", "request")
        ),
        [
            (
                url,
                day(offset),
                verdict,
                pattern,
                verdict in ("allow", "unlisted"),
                "mine",
            )
            for url, offset, verdict, pattern in expected
        ],
    )


def test_skewed_host_with_long_history_matches_log_replay(spark, as_if_large):
    rng = random.Random(1)

    def random_url_parts():
        return rng.choice(["a.example"] * 3 + ["w.a.example", "b.example"]), rng.choice(
            ["", "", "/x", "/x/y"]
        )

    log = [
        (rng.choice("pq"), random_url_parts(), rng.choice(ACTIONS), rng.randrange(60))
        for _ in range(300)
    ]
    captures = [(random_url_parts(), rng.randrange(-2, 62)) for _ in range(600)]

    def replay_log(host, path, fetch_day):
        state = {}
        for name, (domain, prefix), action, effective_day in sorted(
            log, key=lambda entry: (entry[3], ACTIONS.index(entry[2]))
        ):
            if (
                effective_day <= fetch_day
                and f".{host}".endswith(f".{domain}")
                and path.startswith(prefix)
            ):
                state[name, domain, prefix] = len(domain), len(prefix), action, name
        return max(
            (entry for entry in state.values() if entry[2] != "remove"),
            default=(0, 0, "unlisted", None),
        )[2:]

    entries = [
        (name, "".join(pattern), action, effective_day)
        for name, pattern, action, effective_day in log
    ]
    result = compute_verdicts(
        spark, entries, [("".join(url), fetch_day) for url, fetch_day in captures]
    )
    expected = [
        ("".join(url), day(fetch_day), *replay_log(*url, fetch_day))
        for url, fetch_day in captures
    ]
    assert_same_rows(
        tuples(result.select("url", "fetched_at", "verdict", "list_name")), expected
    )


def test_empty_tables(spark):
    assert tuples(
        compute_verdicts(spark, [], [("a.example", 1)]).select("verdict")
    ) == [("unlisted",)]
    assert (
        tuples(compute_verdicts(spark, [("spam", "a.example", "block", 1)], [])) == []
    )
