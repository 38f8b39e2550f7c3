"""Tests for license detection and which text edits change a digest. All copyright holders are fictional."""

import hashlib
import textwrap

import pytest

from hearthlift.llm import license_texts, queries
from hearthlift.llm.licenses import (
    load_builtin_licenses,
    build_license_digests,
    read_licenses,
    scan_licenses,
)
from tests.llm import corpora
from tests.support import assert_same_rows, make_df, get_physical_plan, tuples

NOTICES = {
    "Released under the MIT License.": "MIT",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "All rights reserved.": license_texts.RIGHTS_RESERVED,
}


@pytest.fixture(scope="module")
def digests(spark):
    return build_license_digests(load_builtin_licenses(spark))


def run_license_scan(spark, texts, digests):
    return sorted(
        tuples(
            scan_licenses(
                make_df(spark, enumerate(texts), "doc_id bigint, text string"), digests
            )
        )
    )


def test_detects_license_notices_in_corpus(spark, corpus):
    result = queries.license_matches(spark, corpus)
    expected = [
        (
            doc_id,
            None,
            sorted({NOTICES[line] for line in text.split("\n") if line in NOTICES}),
        )
        for doc_id, text in corpora.texts_by_id(corpus).items()
    ]
    assert_same_rows(tuples(result.drop("digest")), expected)
    assert "Python" not in get_physical_plan(
        result
    ) and "ExistingRDD" not in get_physical_plan(result)


def test_matching_ignores_formatting_but_not_wording(spark, digests):
    mit = license_texts.MIT
    bsd = license_texts.FULL_TEXTS["BSD-3-Clause"][0]
    bulleted = (
        bsd.replace("1. ", "* ")
        .replace("2. ", "(b) ")
        .replace("3. ", "(c) ")
        .replace("HOLDER OR", "OWNER OR")
    )
    cases = {
        f"MIT Licence\n\nCopyright (c) 2031 Nobody Ltd.\n{mit}": ("MIT", ["MIT"]),
        "/* © Nobody\r\n * "
        + "\r\n * ".join(textwrap.wrap(mit.upper(), 22))
        + " */": ("MIT", ["MIT"]),
        mit.replace("sublicense", "sub-licence")
        .replace(" and ", " & ")
        .replace('"', "”"): ("MIT", ["MIT"]),
        mit.replace(" ", "\n"): ("MIT", ["MIT"]),
        f"Copyright 1999, Nobody\nAll rights reserved.\n{bulleted}": (
            "BSD-3-Clause",
            ["BSD-3-Clause"],
        ),
        mit.replace("free of charge", "for a fee"): (None, []),
        f"{mit}\nThe Software shall not be used on Sundays.": (None, []),
        textwrap.indent(f"{license_texts.HEADERS['GPL-3.0']}\n\n", "# ")
        + "x = 1": (None, ["GPL-3.0"]),
        "// SPDX-License-Identifier: MPL-2.0\nReleased under the GPLv2!\nint x;": (
            None,
            ["GPL-2.0", "MPL-2.0"],
        ),
        "This is not released under the MIT License.": (None, []),
    }
    assert [row[2:] for row in run_license_scan(spark, cases, digests)] == list(
        cases.values()
    )


def test_large_catalog_from_directory_is_not_broadcast(
    spark, tmp_path, monkeypatch, as_if_large
):
    monkeypatch.setattr("hearthlift.llm.licenses.MAX_BROADCAST_DIGESTS", 0)
    for name, text in {
        "Own-1.0.txt": "Do as you like.",
        "Twin": "DO AS\nYOU LIKE",
        "Blank.txt": "...",
    }.items():
        (tmp_path / name).write_text(text)
    digests = build_license_digests(read_licenses(spark, str(tmp_path)))
    assert run_license_scan(spark, ["Do as you like!", None], digests) == [
        (0, hashlib.sha256(b"doasyoulike").hexdigest(), "Own-1.0", ["Own-1.0"]),
        (1, hashlib.sha256(b"").hexdigest(), None, []),
    ]
    assert "ShuffledHashJoin" in get_physical_plan(
        scan_licenses(make_df(spark, [(1, "x")], "doc_id bigint, text string"), digests)
    )


def test_dirty_rows_are_deduplicated_by_id_and_text(unruly, digests):
    expected = [
        (doc_id, None, [])
        for doc_id, _ in {row[:2] for row in corpora.make_dirty_documents()}
    ]
    assert_same_rows(tuples(scan_licenses(unruly, digests).drop("digest")), expected)
