"""Tests for top-k search, checked against brute-force BM25 scoring of every query-document pair."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import regex

from hearthlift.llm import queries, wand
from hearthlift.llm.posting_blocks import build_blocks, read_blocks
from hearthlift.llm.search import SearchIndex, build_index
from tests.llm import corpora
from tests.support import make_df, tuples


def words(text):
    return regex.findall(r"[\pL\pM\pN]+", (text or "").lower())


def brute_force_search(docs, query_rows, k):
    term_counts = [
        (doc_id, Counter(words(text))) for doc_id, text in docs if doc_id is not None
    ]
    doc_freq = Counter(term for _, counts in term_counts for term in counts)
    idf = {
        term: math.log(1 + (len(term_counts) - n + 0.5) / (n + 0.5))
        for term, n in doc_freq.items()
    }
    total_terms = sum(counts.total() for _, counts in term_counts)
    length_norms = [
        1.2 * (0.25 + 0.75 * counts.total() * len(term_counts) / max(total_terms, 1))
        for _, counts in term_counts
    ]
    for query_id in sorted({row_id for row_id, _ in query_rows} - {None}):
        query_terms = {
            term
            for row_id, text in query_rows
            if row_id == query_id
            for term in words(text)
        }
        neg_scores = [
            (
                -math.fsum(
                    idf[term] * counts[term] * 2.2 / (counts[term] + norm)
                    for term in matched_terms
                ),
                doc_id,
            )
            for (doc_id, counts), norm in zip(term_counts, length_norms)
            if (matched_terms := counts.keys() & query_terms)
        ]
        yield from (
            (query_id, rank, doc_id, -neg_score)
            for rank, (neg_score, doc_id) in enumerate(sorted(neg_scores)[:k], 1)
        )


def assert_matches_brute_force(result, docs, query_rows, k):
    actual = sorted(tuples(result))
    expected = list(brute_force_search(docs, query_rows, k))
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3] for row in actual] == pytest.approx([row[3] for row in expected])


def test_whole_documents_as_queries(spark, corpus):
    docs = list(corpora.texts_by_id(corpus).items())
    assert_matches_brute_force(
        queries.similar_documents(spark, corpus),
        docs,
        [row for row in docs if row[0] % 100 == 0],
        10,
    )


@pytest.mark.parametrize("k", [1, 7, 500])
def test_matches_brute_force_across_shards_blocks_batches_and_ties(
    spark, unruly, monkeypatch, tmp_path, k
):
    monkeypatch.setattr("hearthlift.llm.search.SHARDS_PER_MERGE", 2)
    query_rows = [
        (query_id, corpora.prose(query_id, 3 * query_id)) for query_id in range(10)
    ]
    query_rows += [(3, "ONE words"), (20, None), (21, "unheard"), (None, "the")]
    build_index(unruly.repartition(5), str(tmp_path / "index"), block_documents=4)
    index = SearchIndex(spark.read.parquet(str(tmp_path / "index")))
    result = index.search(
        make_df(spark, query_rows, "query_id bigint, text string"),
        k,
        terms_per_batch=50,
    )
    assert_matches_brute_force(
        result, [row[:2] for row in corpora.make_dirty_documents()], query_rows, k
    )


def test_wand_skips_most_postings_of_common_term():
    rng = random.Random(0)
    texts = [
        "common " * rng.randint(1, 3)
        + "rare " * (doc_id % 100 == 0)
        + "x " * rng.randrange(40)
        for doc_id in range(5_000)
    ]
    blocks = read_blocks(
        build_blocks(iter([pa.record_batch({"id": range(5_000), "text": texts})]), 50)
    )
    vocabulary = pa.array(["common", "rare"])
    idf = np.array([0.1, 5])
    query_batch = wand.QueryBatch(
        np.arange(1), np.array([0, 2]), np.arange(2), vocabulary, idf, mean_length=22
    )
    search = wand.ShardSearch(query_batch, 3, wand.Bm25Params()).run(blocks)
    assert (search.ids % 100 == 0).all() and (search.scores > 0).all()
    assert search.postings_read < 1_000
