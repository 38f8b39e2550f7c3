"""Tests for dataset splitting and class balancing."""

import math
from collections import Counter

import pytest

from hearthlift.operators.sampling import (
    number_duplicates,
    resample,
    with_resample_counts,
    with_split,
)
from hearthlift.queries import audiences_sql, training, training_sql
from tests.support import (
    assert_same_rows,
    assert_label_proportions,
    make_df,
    to_pandas,
    sql_rows,
    tuples,
)

SPLIT_FRACTIONS = {"train": 0.6, "test": 0.2, "validation": 0.2}


def get_split_assignments(rows, **options):
    return dict(tuples(with_split(rows, SPLIT_FRACTIONS, ["id"], **options)))


def test_split_weights_are_normalized(spark):
    splits = to_pandas(
        with_split(
            spark.range(20_000), {"a": 3, "never": 0, "b": 1, "nor this": 0}, ["id"]
        )
    )["split"]
    assert_label_proportions(splits, {"a": 0.75, "b": 0.25})


def test_splits_are_stable_after_repartitioning_and_adding_rows(spark):
    assert (
        get_split_assignments(spark.range(500)).items()
        <= get_split_assignments(spark.range(900).repartition(7)).items()
    )


@pytest.mark.parametrize("other", [{"seed": 1}, {"purpose": "another job"}])
def test_different_seed_or_purpose_gives_independent_splits(spark, other):
    default_splits = get_split_assignments(spark.range(20_000))
    other_splits = get_split_assignments(spark.range(20_000), **other)
    assert_label_proportions(
        [other_splits[key] for key, split in default_splits.items() if split == "test"],
        SPLIT_FRACTIONS,
    )


def test_rejects_negative_weights(spark):
    with pytest.raises(ValueError, match="negative"):
        with_split(spark.range(1), {"a": 2, "b": -1}, ["id"])


def test_numbered_duplicates_are_split_independently(spark):
    duplicates_df = number_duplicates(spark.range(5_000).selectExpr("'same' AS line"))
    assert_label_proportions(
        to_pandas(with_split(duplicates_df, SPLIT_FRACTIONS, duplicates_df.columns))[
            "split"
        ],
        SPLIT_FRACTIONS,
    )


@pytest.mark.parametrize(
    ("sizes", "target"),
    [
        ({"a": 50, "b": 30}, 50),
        ({"a": 90, "b": 7, "c": 3, "d": 1}, 50),
        ({"a": 4}, 4),
        ({}, 0),
    ],
    ids=["grown to the largest", "held to twice the input", "one class", "no rows"],
)
def test_resamples_every_class_to_exact_target_size(spark, as_if_large, sizes, target):
    df = make_df(
        spark,
        [(label, n) for label, size in sizes.items() for n in range(size)],
        "label string, n int",
    )
    counts_df = with_resample_counts(df, "label")
    for label, _, weight, copies in tuples(counts_df):
        assert weight == target / sizes[label]
        assert copies in (math.floor(weight), math.ceil(weight))
    assert Counter(label for label, _ in tuples(resample(counts_df))) == dict.fromkeys(
        sizes, target
    )


def test_balance_classes(spark, sample):
    counts_pdf = to_pandas(training.balance_classes(spark, sample))
    class_sizes = counts_pdf["audience"].value_counts()
    audience_by_flags = {(0, 0, 0): "none", (1, 0, 0): "tvonly", (0, 1, 0): "webonly"}
    expected = [
        (*row[:7], audience_by_flags.get(row[7:10], "tvandweb"))
        for row in sql_rows(sample, training_sql.MODEL_INPUT)
    ]
    assert_same_rows(
        [row[:8] for row in counts_pdf.itertuples(index=False, name=None)], expected
    )
    assert set(counts_pdf.groupby("audience")["copies"].sum()) == {
        min(class_sizes.max(), 2 * len(counts_pdf) // len(class_sizes))
    }
    rounding_error = counts_pdf["copies"] - counts_pdf["class_weight"]
    assert abs(rounding_error.corr(counts_pdf["estimated_hh_income"])) < 5 / math.sqrt(
        len(counts_pdf)
    )


@pytest.mark.parametrize("dataset", ["sample", "awkward"])
def test_split_training_tables(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    rows = tuples(training.split_training_tables(spark, data_dir))
    assert_same_rows(
        [row[:-1] for row in rows], sql_rows(data_dir, audiences_sql.LABEL_EXPOSURE)
    )
    assignments = {(row[0], row[-1]) for row in rows}
    assert len(assignments) == len(dict(assignments))
    assert_label_proportions(
        dict(assignments).values(), {"train": 0.2, "test": 0.2, "hold": 0.6}
    )
