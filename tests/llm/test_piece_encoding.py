"""Tests for subword tokenization, checked against SentencePiece, brute-force segmentation and round trips."""

import os

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from hearthlift.llm import queries
from hearthlift.llm.piece_encoding import with_decoded_text, with_token_ids
from hearthlift.llm.piece_model import PieceModel, Segmenter
from tests.llm import corpora
from tests.support import make_df, tuples


@pytest.fixture(scope="module")
def library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], queries.PIECE_MODEL_FILE)
    return sentencepiece.SentencePieceProcessor(model_file=path)


@pytest.fixture(scope="module")
def model():
    return queries.load_default_piece_model()


@pytest.fixture(scope="module")
def segmenter(model):
    return Segmenter(model)


def test_token_ids_match_sentencepiece(spark, corpus, library):
    encoded = {
        doc_id: library.encode(text)
        for doc_id, text in corpora.texts_by_id(corpus).items()
    }
    expected = [(doc_id, len(ids), ids, True) for doc_id, ids in encoded.items()]
    assert sorted(tuples(queries.piece_ids(spark, corpus))) == sorted(expected)


@settings(deadline=None, max_examples=500)
@given(
    st.text(" =-.aenst\n\r")
    | st.text(st.characters(codec="utf-8", exclude_characters="▁"))
)
def test_single_pass_segmentation_matches_bpe_merges(segmenter, library, text):
    assert segmenter.ids(f" x{text}") == library.encode(f"x{text}")


@settings(deadline=None)
@given(
    st.dictionaries(st.text("ab", min_size=1, max_size=4), st.floats(-9, -0.1)),
    st.text("ab", max_size=10),
)
def test_unigram_model_returns_most_probable_segmentation(scores, text):
    scores = {"a": -3.0, "b": -3.0} | scores

    def best_score(suffix):
        return max(
            (
                scores[piece] + best_score(suffix[len(piece) :])
                for piece in filter(suffix.startswith, scores)
            ),
            default=0,
        )

    pieces = {
        piece: (token_id, score)
        for token_id, (piece, score) in enumerate(scores.items())
    }
    tokens = [
        list(scores)[token_id]
        for token_id in Segmenter(PieceModel(pieces, [], merges=False)).ids(text)
    ]
    assert "".join(tokens) == text and sum(map(scores.get, tokens)) == pytest.approx(
        best_score(text)
    )


def test_dirty_rows_and_whitespace_marker_round_trip(spark, unruly, model):
    marker_df = make_df(spark, [("▁a▁ <s> <0x41>",)], "text string")
    docs = unruly.unionByName(marker_df, allowMissingColumns=True)
    decoded_df = with_decoded_text(with_token_ids(docs, model), model, text="size")
    rows = tuples(decoded_df.select("text", "size", "round_trip"))
    assert len(rows) == docs.count()
    assert all(decoded == (text or "") and verified for text, decoded, verified in rows)


def test_decodes_empty_sequences_and_special_or_invalid_ids(spark, model, library):
    word_ids = library.encode("word")
    sequences = [None, [], [1, None, -5, *word_ids, 99_999, 2], [model.byte_ids[0xC3]]]
    df = spark.createDataFrame(zip(sequences), "token_ids array<int>")
    assert [row.text for row in with_decoded_text(df, model).collect()] == [
        "",
        "",
        "word",
        "�",
    ]
