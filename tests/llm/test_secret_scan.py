"""Tests for the secret scanner and its conditional random field (CRF) tagger. All credentials are fake."""

import hashlib
import random
import re
import string
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from hearthlift.llm import crf, queries
from hearthlift.llm.secret_examples import generate_synthetic_examples
from hearthlift.llm.secret_patterns import find_pattern_spans
from hearthlift.llm.secret_scan import fit_scanner, train
from tests.llm import corpora
from tests.llm.corpora import prose
from tests.support import assert_same_rows, make_df, tuples

REFERENCE_PATTERNS = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]+", 0, 24),
]


def matched(text, whole=False):
    spans = [
        (kind, *match.span(0 if whole else group))
        for kind, pattern, group, min_length in REFERENCE_PATTERNS
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def random_alphanumeric(length):
    return "".join(
        random.Random(length).choices(string.ascii_letters + string.digits, k=length)
    )


@pytest.fixture(scope="module")
def scanner():
    return train(
        generate_synthetic_examples([prose(seed) for seed in range(50)], 2_000, seed=0)
    )


def test_reported_pattern_and_tagger_spans_match_reference_regexes(spark, corpus):
    def format_spans(spans):
        return ",".join(
            f"{kind}:{start}:{end}"
            for kind, start, end in sorted(spans, key=lambda span: span[1])
        )

    expected = []
    for doc_id, text in corpora.texts_by_id(corpus).items():
        spans = matched(text, whole=True)
        counts = (
            sum(span[0] == kind for span in spans) for kind, *_ in REFERENCE_PATTERNS
        )
        tagged_spans = {("tagged", *span[1:]) for span in matched(text)}
        digest = hashlib.sha256(format_spans(spans).encode()).hexdigest()
        expected.append(
            (doc_id, *counts, digest, format_spans([*spans, *tagged_spans]))
        )
    assert_same_rows(tuples(queries.secret_spans(spark, corpus)), expected)


def test_reported_assignment_span_covers_keyword_and_value(spark, tmp_path):
    # These credentials are fake test data.
    cases = [
        ("password=abcdef", (1, 0, 0), "assign:0:15"),
        ("password=abcde", (0, 0, 0), ""),
        ("🏠 my_API_KEY\" : 'abcdef'", (1, 0, 0), "assign:5:23"),
        (f'token = "{"0f" * 12}"', (1, 0, 1), "assign:0:33,hex:9:33"),
        (f"secret:AKIA{'Z' * 16}", (1, 1, 0), "assign:0:27,access:7:27"),
        (f"{'0' * 23}apikey=abcdef", (1, 0, 1), "hex:0:24,assign:23:36"),
        (None, (0, 0, 0), ""),
    ]
    corpus_dir = corpora.write(
        tmp_path,
        [(doc_id, case[0], "en", "web", 0) for doc_id, case in enumerate(cases)],
    )
    rows = sorted(queries.secret_spans(spark, corpus_dir).collect())
    for row, (_, expected_counts, expected_spans) in zip(rows, cases, strict=True):
        assert (row.n_assign, row.n_access, row.n_hex) == expected_counts
        assert (
            ",".join(
                span for span in row.spans.split(",") if not span.startswith("tagged:")
            )
            == expected_spans
        )
        assert row.base_sha256 == hashlib.sha256(expected_spans.encode()).hexdigest()


def test_pattern_matching_edge_cases():
    texts = [
        "🏠é API_KEY\" : 'abcdef' apikey=abcde",
        "token=token: abcdefgh",
        "toKen=abcdefgh ſecret=abcdefgh passwd\t=abcdefgh",
        f"secret={'a1' * 12} {'f' * 23} {'F' * 30}",
        f"token=AKIA{'0' * 24} AKIA{'Z' * 15} xAKIAAKIA{'Z' * 12}",
    ]
    assert find_pattern_spans(pa.array(texts)) == list(map(matched, texts))
    assert matched(texts[0]) == [("assign", 15, 21)] and matched(texts[3]) == [
        ("assign", 7, 31),
        ("hex", 7, 31),
    ]


@pytest.mark.parametrize("tokens", range(1, 8))
def test_crf_decoding_and_gradient_match_brute_force(tokens):
    rng = np.random.default_rng(tokens)
    model = crf.LinearChainCrf(rng.normal(size=(3, 5)), rng.normal(size=(4, 3)))
    feature_ids = rng.integers(5, size=tokens)
    sequence_starts = np.unique([0, tokens // 2])
    observations = crf.Observations([(np.arange(5), feature_ids)], sequence_starts)

    def count_features(path):
        emissions = np.zeros((3, 5))
        transitions = np.zeros((4, 3))
        for i, tag in enumerate(path):
            emissions[tag, feature_ids[i]] += 1
            transitions[3 if i in sequence_starts else path[i - 1], tag] += 1
        return np.append(emissions, transitions)

    paths = np.array(list(product(range(3), repeat=tokens)))
    features = np.array([count_features(path) for path in paths])
    potentials = np.exp(features @ np.append(model.weights, model.transitions))
    assert model.decode(observations).tolist() == paths[potentials.argmax()].tolist()
    gradient = np.append(*crf.compute_gradient(model, observations, paths[1]))
    assert gradient == pytest.approx(
        features[1] - potentials @ features / potentials.sum()
    )


def test_tagger_precision_and_recall_on_held_out_examples(scanner):
    examples = generate_synthetic_examples(
        [prose(seed) for seed in range(50, 100)], 500, seed=1
    )
    tagged_spans = scanner.tagged_spans(pa.array([text for text, _ in examples]))
    predicted = {
        (row, *span[1:]) for row, spans in enumerate(tagged_spans) for span in spans
    }
    expected = {
        (row, *span) for row, (_, spans) in enumerate(examples) for span in spans
    }
    assert len(predicted & expected) > 0.9 * max(len(predicted), len(expected))


def test_redacts_secrets_missed_by_patterns_without_false_positives(spark, scanner):
    cases = {
        "Clone 🏠 with {} today": f"ghp_{random_alphanumeric(36)}",
        "Authorization: Bearer {}": random_alphanumeric(32),
        "postgres://admin:{}@db.example.com": random_alphanumeric(18),
        'token = "{}"': "0f" * 20,
        "Call +1 (555) 555-0100 or pay 4000123412341234 from 192.0.2.17": "",
        "the password is required, see 123e4567-e89b-42d3-a456-426614174000": "",
    }
    texts = [f"{prose(1, 30)} {case} {prose(2, 30)}" for case in cases]
    docs = make_df(spark, zip(map(str.format, texts, cases.values())), "text string")
    assert [row.text for row in scanner.redact(docs).collect()] == [
        text.format("[SECRET]") for text in texts
    ]


def test_dirty_rows_without_secrets_are_unchanged(unruly):
    assert_same_rows(tuples(fit_scanner(unruly).redact(unruly)), tuples(unruly))
