"""Tests for categorical vocabularies and one-hot encoding."""

import pytest

from hearthlift.columns import COVARIATES
from hearthlift.operators import features
from hearthlift.operators.features import (
    MAX_INLINE_LEVELS,
    Vocabulary,
    index_levels,
    with_one_hot_positions,
)
from hearthlift.queries.inputs import Inputs
from tests.support import make_df, tuples


def test_levels_are_sorted_by_frequency_then_lexicographically(spark):
    df = make_df(spark, zip([10, 2, 10, 2, 7, 7, 7, None]), "n int")
    assert Vocabulary.fit(df, ["n"]).levels == {"n": ["7", "10", "2"]}


def test_index_levels_matches_vocabulary(spark, awkward):
    df = Inputs(spark, awkward).typed_universe()
    actual = tuples(
        index_levels(df).orderBy("feature_position").select("covariate", "level_text")
    )
    levels = Vocabulary.fit(df, COVARIATES).levels
    assert actual == [(name, level) for name in COVARIATES for level in levels[name]]


def test_one_hot_keeps_all_known_levels_and_encodes_unseen_as_zero(spark):
    vocabulary = Vocabulary({"tenure": ["O", ""], "size": ["2", "1", "3"]})
    df = make_df(
        spark, [("O", 2), ("", 3), ("o", 1), (None, 9)], "tenure string, size int"
    )
    train_df = make_df(
        spark, [("O", 2), ("O", 2), ("O", 1), ("", 3)], "tenure string, size int"
    )
    encoded = vocabulary.with_features(
        with_one_hot_positions(df, index_levels(train_df, df.columns), df.columns)
    ).collect()
    assert [row.active_positions for row in encoded] == [[0, 2], [1, 4], [3], []]
    for row in encoded:
        assert row.features.toArray().tolist() == [
            index in row.active_positions for index in range(row.feature_count)
        ]


def test_one_hot_positions_are_not_capped_by_max_levels(spark):
    size = features.MAX_LEVELS + 20_000
    df = spark.range(size).selectExpr("lpad(id, 6, '0') AS code", "id % 2 AS parity")
    encoded_df = with_one_hot_positions(df, index_levels(df, df.columns), df.columns)
    is_correct = f"feature_count = {size + 2} AND active_positions = array(int(code), int({size} + parity))"
    assert encoded_df.filter(is_correct).count() == size


@pytest.mark.parametrize("size", [0, MAX_INLINE_LEVELS, MAX_INLINE_LEVELS + 1])
def test_indexing_is_consistent_across_inline_threshold(spark, size):
    indexed_df = Vocabulary({"id": [str(n) for n in range(size)]}).with_indices(
        spark.range(size + 5)
    )
    assert dict(tuples(indexed_df)) == {n: min(n, size) for n in range(size + 5)}


def test_fit_rejects_high_cardinality_column(spark, monkeypatch):
    monkeypatch.setattr(features, "MAX_LEVELS", 10)
    with pytest.raises(ValueError, match="more than 10 values"):
        Vocabulary.fit(spark.range(11), ["id"])
