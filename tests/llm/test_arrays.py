"""Test the array helpers against regex and pure-Python reference implementations."""

import re
from collections import Counter
from itertools import batched

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from hearthlift.llm.arrays import (
    partial_sums,
    concat_ranges,
    chunk_by_size,
    terms,
    tokenize,
    to_utf8_buffer,
)


def group_tokens_by_text(tokens):
    words = tokens.vocabulary.take(tokens.ids).to_pylist()
    return [
        [word for word, token_row in zip(words, tokens.rows) if token_row == row]
        for row in range(len(tokens.counts))
    ]


@settings(deadline=None)
@given(st.lists(st.text("ab é🏠\n\t\v =.")))
def test_tokenize_matches_regex_on_sliced_array(texts):
    array = pa.array(["before", *texts, "after"])[1:-1]
    assert group_tokens_by_text(tokenize(array)) == [
        re.findall(r"\S+", text, re.ASCII) for text in texts
    ]
    tokens = tokenize(array, alone=b"=.")
    assert group_tokens_by_text(tokens) == [
        re.findall(r"[=.]|[^\s=.]+", text, re.ASCII) for text in texts
    ]
    data = to_utf8_buffer(array)[0]
    assert [
        data[start:end].decode() for start, end in zip(tokens.starts, tokens.ends)
    ] == sum(group_tokens_by_text(tokens), [])


def test_terms_ignore_case_and_unicode_punctuation():
    assert group_tokens_by_text(
        terms(pa.array(["«Élan»—it's 4_2", "", "日本、語"]))
    ) == [["élan", "it", "s", "4", "2"], [], ["日本", "語"]]


def test_chunk_by_size_respects_limit_and_keeps_oversized_items():
    chunks = chunk_by_size(np.array([2, 3, 9, 0, 0, 5, 1]), 5)
    assert [(chunk.start, chunk.stop) for chunk in chunks] == [
        (0, 2),
        (2, 3),
        (3, 6),
        (6, 7),
    ]


def test_concat_ranges():
    assert concat_ranges(np.array([7, 0, 2]), np.array([2, 0, 3])).tolist() == [
        7,
        8,
        2,
        3,
        4,
    ]


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.none() | st.text("ab", max_size=1), st.integers(1, 9))),
    st.integers(1, 20),
)
def test_partial_sums_preserve_totals_in_bounded_batches(pairs, row_limit):
    schema = pa.schema([("key", pa.string()), ("n", pa.int64())])
    batches = (
        pa.record_batch(list(map(list, zip(*chunk))), schema)
        for chunk in batched(pairs, 2)
    )
    summed_batches = [batch.to_pydict() for batch in partial_sums(batches, row_limit)]
    assert all(
        len(set(batch["key"])) == len(batch["key"]) <= row_limit + 1
        for batch in summed_batches
    )
    totals = sum(
        (Counter(dict(zip(batch["key"], batch["n"]))) for batch in summed_batches),
        Counter(),
    )
    assert totals == Counter(key for key, n in pairs for _ in range(n))
