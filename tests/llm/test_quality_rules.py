"""Tests for quality rules, checked against SQL, closed-form values and sample labels. Low-quality text is synthetic."""

import math

import numpy as np
import pytest

from hearthlift.llm import queries, queries_sql
from hearthlift.llm.quality_rules import (
    fit_references,
    jensen_shannon_distance,
    filter_by_quality,
    with_verdicts,
)
from tests.llm import corpora
from tests.llm.corpora import prose
from tests.support import assert_same_rows, make_df, to_pandas, tuples


def test_base_counts_match_sql(spark, corpus):
    rows = tuples(queries.divergence_rules(spark, corpus))
    assert_same_rows(
        [row[:7] for row in rows],
        corpora.sql_rows(corpus, queries_sql.BASE_RULE_COUNTS),
    )
    assert not any(
        base_failed and is_kept for base_failed, is_kept in (row[6:8] for row in rows)
    )


def test_jensen_shannon_distances():
    identical, disjoint, overlapping, empty = jensen_shannon_distance(
        np.array([[3, 0], [0, 2], [1, 1], [0, 0]]), [5, 0]
    )
    assert (identical, disjoint) == (0, 1) and math.isnan(empty)
    assert overlapping == pytest.approx(math.sqrt(1.5 - 0.75 * math.log2(3)))


def test_keeps_high_quality_and_drops_most_low_quality_documents(spark, sample):
    labeled = to_pandas(
        queries.divergence_rules(spark, sample).join(
            queries.read_table(spark, sample, "labels"), "doc_id"
        )
    )
    assert labeled.query("quality == 1 and not base_failed")["kept"].all()
    assert labeled.query("quality == 0 and not base_failed")["kept"].mean() < 0.2


def test_verdicts_for_each_histogram_and_guard_condition(spark):
    def to_fake_language(text):
        return text.translate(str.maketrans("etaoin", "kuvwyz"))

    clean_rows = [(prose(seed), "en") for seed in range(30)] + [
        (to_fake_language(prose(seed)), "xx") for seed in range(30)
    ]
    noisy_rows = [(prose(0).replace(" ", " | "), "en")] * 100
    references = fit_references(
        make_df(spark, clean_rows + noisy_rows, "text string, lang string")
    )
    assert references == fit_references(
        make_df(spark, clean_rows, "text string, lang string").repartition(3)
    )
    cases = {
        (prose("new", 400), "en"): (True, "en"),
        (prose("new", 400).upper(), "en"): (False, "en"),
        (to_fake_language(prose("new", 400)), "en"): (False, "en"),
        (to_fake_language(prose("new", 40)), "en"): (True, "en"),
        (to_fake_language(prose("new", 400)), None): (True, "xx"),
        (prose("new", 400), "unknown"): (True, "en"),
        (None, "en"): (False, None),
    }
    docs = make_df(spark, cases, "text string, lang string")
    verdicts = with_verdicts(docs, references).collect()
    assert {
        (row.text, row.lang): (row.kept, row.reference) for row in verdicts
    } == cases
    assert filter_by_quality(docs, []).count() == len(cases) - 1


def test_fit_references_covers_every_language_or_raises(spark):
    docs = make_df(
        spark,
        [(prose(seed, 30), f"l{seed}") for seed in range(600)],
        "text string, lang string",
    )
    assert len(fit_references(docs, min_language_words=30)) == 600
    with pytest.raises(ValueError, match="more than 599 languages"):
        fit_references(docs, min_language_words=30, max_languages=599)


def test_filter_leaves_retained_dirty_rows_unchanged(unruly):
    references = fit_references(unruly)
    filtered = tuples(filter_by_quality(unruly, references))
    expected = tuples(with_verdicts(unruly, references).where("kept"))
    assert len(filtered) == 99 and set(filtered) <= set(tuples(unruly))
    assert_same_rows([row[:5] for row in filtered], [row[:5] for row in expected])
