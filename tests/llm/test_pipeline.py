"""Tests for each stage of the corpus pipeline. The credential used here is fake."""

from collections import Counter

import corpus_pipeline
from hearthlift.llm import queries
from hearthlift.llm.piece_encoding import with_decoded_text
from hearthlift.sources.storage import materialize
from tests.llm import corpora
from tests.support import assert_same_rows, make_df, tuples


def test_each_stage_transforms_dirty_rows(spark, unruly):
    secret_template = f"{corpora.prose('leak')} password={{}} end"
    long_text = corpora.prose("long", 60_000)
    injected = [
        (9001, secret_template.format("q7Rw2x9Lm4"), "en", "web", 0),
        (9002, f"{long_text} and more", "en", "web", 0),
    ]
    docs = unruly.union(
        corpora.with_colliding_columns(
            make_df(spark, injected, corpora.DOCUMENT_SCHEMA)
        )
    )
    results = [docs]
    for _, stage in corpus_pipeline.STAGES:
        assert results[-1].dtypes == docs.dtypes
        results.append(materialize(stage(spark, results[-1], "unused")))
    _, filtered, deduplicated, redacted, mixed = map(tuples, results[:-1])

    assert len(filtered) == 101 and not {row[1] for row in filtered} & set(
        corpora.EDGE_CASE_TEXTS
    )
    assert sorted(row[1] for row in deduplicated) == sorted(
        {row[1] for row in filtered if row[0] != 9002}
    )
    redacted_text = secret_template.format("[SECRET]")
    expected_texts = [
        redacted_text if row[0] == 9001 else row[1] for row in deduplicated
    ]
    assert_same_rows(
        [(row[1], row[4]) for row in redacted],
        [(text, len(text)) for text in expected_texts],
    )
    assert set(mixed) <= set(redacted) and max(Counter(mixed).values()) == 2
    decoded_df = with_decoded_text(
        results[-1].filter("round_trip"), queries.load_default_piece_model()
    )
    assert_same_rows(
        tuples(decoded_df.select("doc_id", "text")), [row[:2] for row in mixed]
    )


def test_sample_output_is_deduplicated_and_passes_quality_rules(spark, sample):
    output_ids = {
        doc_id
        for (doc_id,) in tuples(corpus_pipeline.run(spark, sample).select("doc_id"))
    }
    valid_ids = {
        doc_id
        for (doc_id,) in tuples(
            queries.divergence_rules(spark, sample).filter("kept").select("doc_id")
        )
    }
    texts = corpora.texts_by_id(sample)
    assert output_ids <= valid_ids and len(
        {texts[doc_id] for doc_id in output_ids}
    ) == len(output_ids) > 0.8 * len(valid_ids)


def test_empty_corpus_returns_empty_result(spark, empty_corpus):
    result = corpus_pipeline.run(spark, empty_corpus)
    assert "token_ids" in result.columns and result.isEmpty()
