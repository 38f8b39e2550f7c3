"""Tests for random forests against closed-form results, exhaustive split search and traversal of exported nodes."""

from itertools import combinations

import numpy as np
import pytest

from hearthlift.columns import CATEGORICAL_COLUMNS, CODED_COLUMNS, COVARIATES, ID_COLUMN
from hearthlift.models.bags import compute_bag_counts, bagging_hash
from hearthlift.models.forest import Forest
from hearthlift.models.forest_fitting import ForestSettings, fit_forest
from hearthlift.models.out_of_bag import out_of_bag_errors
from hearthlift.queries import deliveries_sql, forests, streams
from hearthlift.queries.inputs import Inputs
from tests.support import (
    assert_score_constant_per_group,
    assert_same_rows,
    assert_label_proportions,
    make_df,
    to_pandas,
    sql_rows,
    tuples,
)

SMALL_FOREST_SETTINGS = ForestSettings(trees=7, max_depth=5)
SPLIT_FRACTIONS = {"train": 0.6, "test": 0.2, "validation": 0.2}


def build_reference_predictor(nodes):
    """Return a function that scores one record from a pandas DataFrame of exported nodes using the documented rule."""
    nodes_by_id = {(node.tree_no, node.node_no): node for node in nodes.itertuples()}
    tree_ids = nodes["tree_no"].unique()

    def predict_tree(tree_id, record):
        node = nodes_by_id[tree_id, 0]
        while node.covariate is not None:
            value = record[node.covariate]
            go_left = (
                value <= node.threshold
                if node.left_values is None
                else value in list(node.left_values)
            )
            node = nodes_by_id[tree_id, node.left_node if go_left else node.right_node]
        return node.prediction

    return lambda record: np.mean(
        [predict_tree(tree_id, record) for tree_id in tree_ids]
    )


def assert_scores_match_exported_nodes(scored_pdf, nodes):
    assert scored_pdf["ps"].to_numpy() == pytest.approx(
        list(map(build_reference_predictor(nodes), scored_pdf.to_dict("records"))),
        abs=1e-12,
    )


def assert_scores_approximate_target(scored_pdf, target_col):
    assert (
        np.sqrt(((scored_pdf["ps"] - scored_pdf[target_col]) ** 2).mean())
        < 0.25 * scored_pdf[target_col].std()
    )


@pytest.fixture(scope="module")
def small_forest(spark, awkward):
    return fit_forest(
        Inputs(spark, awkward).table("prior_scores"),
        "probability_1",
        settings=SMALL_FOREST_SETTINGS,
    )


def get_bootstrap_counts(forest, df):
    """Return the rows as a pandas DataFrame, along with each row's count in each tree's bootstrap sample."""
    pdf = to_pandas(
        df.selectExpr("*", f"{bagging_hash(forest.key, forest.seed)} AS draw")
    )
    return pdf, compute_bag_counts(pdf["draw"].to_numpy(), forest.trees).astype(int)


def test_splits_maximize_gain_on_in_bag_rows(spark):
    columns = (
        "id % 7 AS n",
        "nullif(id % 5, 4) / 2 AS m",
        "string(id % 11 % 4) AS kind",
        "sin(id) + n % 2 AS target",
    )
    df = spark.range(300).selectExpr("id", *columns)
    forest = fit_forest(
        df,
        "target",
        ["n", "m"],
        ["kind"],
        ForestSettings(18, 3, feature_share=1),
        ["id"],
    )
    pdf, bag_counts = get_bootstrap_counts(forest, forest.score_by_bag(df))
    nodes_by_id = {
        (node.tree_no, node.node_no): node
        for node in to_pandas(forest.nodes).itertuples()
    }
    split_masks = [pdf[name] <= value for name in "nm" for value in pdf[name].unique()]
    split_masks += [
        pdf["kind"].isin(subset)
        for size in (1, 2)
        for subset in combinations("0123", size)
    ]
    target, split_masks, tree_predictions = (
        pdf["target"].to_numpy(),
        np.array(split_masks),
        np.zeros(bag_counts.shape),
    )

    def compute_gain(weights, left_mask):
        explained = [
            (w @ target) ** 2 / max(w.sum(), 1)
            for w in (weights * left_mask, weights * ~left_mask, weights)
        ]
        return explained[0] + explained[1] - explained[2]

    def check_subtree(tree_id, node_id, node_mask):
        node = nodes_by_id[tree_id, node_id]
        weights = bag_counts[:, tree_id] * node_mask
        if node.covariate is None:
            assert (node.depth, node.prediction) == (
                3,
                pytest.approx(np.average(target, weights=weights)),
            )
            tree_predictions[node_mask, tree_id] = node.prediction
            return
        values = pdf[node.covariate]
        left_mask = (
            values <= node.threshold
            if node.left_values is None
            else values.isin(node.left_values)
        ).to_numpy()
        best_gain = max(compute_gain(weights, mask) for mask in split_masks)
        assert (
            node.error_reduction,
            compute_gain(weights, left_mask),
        ) == pytest.approx((best_gain, best_gain))
        check_subtree(tree_id, node.left_node, node_mask & left_mask)
        check_subtree(tree_id, node.right_node, node_mask & ~left_mask)

    for tree_id in range(forest.trees):
        check_subtree(tree_id, 0, np.ones(len(pdf), bool))
    assert pdf["out_trees"].tolist() == (bag_counts == 0).sum(axis=1).tolist()
    for name, tree_mask in {
        "ps": bag_counts >= 0,
        "out_ps": bag_counts == 0,
        "in_ps": bag_counts > 0,
    }.items():
        assert pdf[name].to_numpy() == pytest.approx(
            tree_predictions.mean(axis=1, where=tree_mask), nan_ok=True
        )


def test_bags_are_independent_bootstrap_samples():
    bag_counts = compute_bag_counts(
        np.random.default_rng(0).integers(-(2**63), 2**63, 5_000), 500
    )
    assert len(np.unique(bag_counts, axis=1).T) == 500
    assert (
        bag_counts.mean(),
        bag_counts.var(),
        (bag_counts == 0).mean(),
    ) == pytest.approx((1, 1, 1 / np.e), abs=0.01)
    assert np.abs(np.corrcoef(bag_counts.T) - np.eye(500)).max() < 0.1


def test_save_load_round_trip_preserves_scores(spark, awkward, small_forest, tmp_path):
    df = Inputs(spark, awkward).typed_universe()
    path = str(tmp_path / "forest")
    small_forest.save(path)
    small_forest.save(path)
    loaded = Forest.load(spark, path)
    assert sorted(tuples(loaded.score(df.repartition(5)))) == sorted(
        tuples(small_forest.score(df))
    )


def test_fit_is_deterministic_for_same_seed(spark, awkward, small_forest):
    refitted = fit_forest(
        Inputs(spark, awkward).table("prior_scores").repartition(5),
        "probability_1",
        settings=SMALL_FOREST_SETTINGS,
    )
    assert sorted(tuples(refitted.nodes), key=repr) == sorted(
        tuples(small_forest.nodes), key=repr
    )


def test_categorical_splits_separate_categories_by_target(spark):
    df = spark.range(20_000).selectExpr(
        "'kind' || id % 400 AS kind", "double(id % 400 % 3 = 0) AS target"
    )
    forest = fit_forest(df, "target", [], ["kind"], SMALL_FOREST_SETTINGS)
    unseen_df = make_df(spark, [("new", 0.0), (None, 0.0)], "k string, t double")
    scored_pdf = to_pandas(
        forest.score(forest.with_unseen(df.distinct().union(unseen_df)))
    )
    assert_scores_match_exported_nodes(scored_pdf, to_pandas(forest.nodes))
    assert (scored_pdf["ps"] == scored_pdf["target"]).all()
    assert set(scored_pdf.loc[scored_pdf["unseen"] == 1, "kind"]) == {"new", None}


@pytest.mark.parametrize(
    ("values", "numeric", "categorical"),
    [(2, ["n"], []), (1, [], ["n"]), (5, [], ["n"])],
)
def test_every_tree_samples_large_groups_of_duplicate_rows(
    spark, values, numeric, categorical
):
    df = spark.range(200_000).selectExpr(
        f"int(id % {values}) AS n", "double(n) AS target"
    )
    forest = fit_forest(df, "target", numeric, categorical, ForestSettings(trees=50))
    assert sorted(tuples(forest.score(df).distinct())) == [
        (n, n, pytest.approx(n)) for n in range(values)
    ]


def test_importance_is_assigned_only_to_informative_feature(spark):
    df = spark.range(400).selectExpr(
        "int(id % 20) AS cause", "1 AS constant", "'x' AS also", "cause / 20 AS target"
    )
    forest = fit_forest(
        df, "target", ["constant", "cause"], ["also"], SMALL_FOREST_SETTINGS
    )
    ranking = tuples(forest.importance().drop("relative_importance"))
    assert ranking == [
        ("cause", 1.0, 1.0, 1),
        ("also", 0.0, 0.0, 2),
        ("constant", 0.0, 0.0, 3),
    ]


@pytest.mark.parametrize("size", [1, 30])
def test_constant_target_produces_single_leaf_trees(spark, size):
    df = spark.range(size).selectExpr("int(id % 7) AS n", "0.1D AS target")
    forest = fit_forest(df, "target", ["n"], [], SMALL_FOREST_SETTINGS)
    assert tuples(forest.summary()) == [(7, size, 7, 7, 0, 0.0, 0)]
    assert tuples(forest.importance()) == [("n", 0.0, 0.0, 0.0, 1)]
    assert set(tuples(forest.score(df).select("ps"))) == {(0.1,)}


def test_out_of_bag_error_reveals_overfitting(spark):
    df = spark.range(32).selectExpr(
        "int(id) AS n", "double(pmod(xxhash64(id), 2)) AS target"
    )
    scored_df = fit_forest(
        df, "target", ["n"], [], ForestSettings(trees=40, max_depth=12), ["n"]
    ).score_by_bag(df)
    scored_pdf = to_pandas(scored_df)
    oob_metrics = out_of_bag_errors(scored_df, "target", 40).first()
    assert oob_metrics[:4] == (40, 32, 32, pytest.approx(40 / np.e, rel=0.15))
    assert (
        (scored_pdf["ps"] - scored_pdf["target"]) ** 2
    ).mean() < 0.15 and oob_metrics.mse > 0.25


@pytest.mark.parametrize(
    "signal",
    ["double(a > 9) + double(b > 4)", "sin(a / 6) + b / 10"],
    ids=["stepped", "smooth"],
)
def test_out_of_bag_error_matches_holdout_error(spark, signal):
    target_expr = f"{signal} + pmod(xxhash64(id), 100) / 300 AS target"
    df = spark.range(8_000).selectExpr(
        "id", "id % 20 AS a", "id % 11 AS b", target_expr, "id < 3000 AS trained"
    )
    forest = fit_forest(
        df.where("trained"), "target", ["a", "b"], [], ForestSettings(60, 6), ["id"]
    )
    scored_pdf = to_pandas(forest.score_by_bag(df, "trained"))
    holdout_rmse, oob_rmse = np.sqrt(
        ((scored_pdf["out_ps"] - scored_pdf["target"]) ** 2)
        .groupby(scored_pdf["trained"])
        .mean()
    )
    assert oob_rmse == pytest.approx(holdout_rmse, rel=0.05) and holdout_rmse < 0.12


def test_settings_reject_excessive_max_depth():
    with pytest.raises(ValueError, match="could exceed"):
        ForestSettings(max_depth=20)


def test_empty_input_produces_single_leaf_trees_and_no_scores(spark, empty):
    ranking = [
        (name, 0.0, 0.0, 0.0, rank) for rank, name in enumerate(sorted(COVARIATES), 1)
    ]
    assert tuples(forests.forest_importance(spark, empty)) == ranking
    assert forests.forest_summary(spark, empty).first()[:-1] == (
        500,
        0,
        500,
        500,
        0,
        0.0,
        0,
    )
    assert tuples(forests.forest_out_of_bag_metrics(spark, empty)) == [
        (500, 0, 0, *[None] * 6)
    ]
    for query in (
        forests.surrogate_scores,
        forests.prescored_surrogate,
        forests.score_with_saved_forest,
    ):
        assert tuples(query(spark, empty)) == []


@pytest.fixture(scope="module")
def prior(spark, sample):
    return to_pandas(Inputs(spark, sample).table("prior_scores"))


@pytest.fixture(scope="module")
def nodes(spark, sample):
    return to_pandas(forests.export_forest_nodes(spark, sample))


def test_export_forest_nodes(nodes, prior):
    internal_nodes = nodes[nodes["covariate"].notna()]
    leaves = nodes[nodes["covariate"].isna()]
    assert (
        internal_nodes["threshold"].isna()
        == internal_nodes["covariate"].isin(CATEGORICAL_COLUMNS)
    ).all()
    assert (
        internal_nodes["left_values"].isna()
        == internal_nodes["covariate"].isin(CODED_COLUMNS)
    ).all()
    assert internal_nodes["prediction"].isna().all()
    assert (
        leaves[["threshold", "left_values", "left_node", "right_node"]]
        .isna()
        .all(axis=None)
    )
    assert (
        leaves["prediction"]
        .between(prior["probability_1"].min(), prior["probability_1"].max())
        .all()
    )

    expected_nodes = [(tree_id, 0, 0) for tree_id in range(500)]
    for side in ("left_node", "right_node"):
        expected_nodes += zip(
            internal_nodes["tree_no"],
            internal_nodes[side].astype(int),
            internal_nodes["depth"] + 1,
        )
    assert sorted(expected_nodes) == sorted(
        zip(nodes["tree_no"], nodes["node_no"], nodes["depth"])
    )


def test_forest_summary_matches_exported_nodes(spark, sample, nodes, prior):
    *stats, model_bytes = forests.forest_summary(spark, sample).first()
    depths = nodes.groupby("tree_no")["depth"].max()
    leaf_count = nodes["prediction"].count()
    assert stats == pytest.approx(
        [
            500,
            len(prior),
            2 * leaf_count - 500,
            leaf_count,
            *depths.agg(["min", "mean", "max"]),
        ]
    )
    assert model_bytes > leaf_count


def test_score_with_saved_forest(spark, sample, nodes, prior):
    scored_pdf = to_pandas(forests.score_with_saved_forest(spark, sample))
    assert len(scored_pdf) == Inputs(spark, sample).typed_universe().count()
    seen_mask = np.all(
        [scored_pdf[name].isin(prior[name]) for name in CATEGORICAL_COLUMNS], axis=0
    )
    assert (scored_pdf["unseen"] == ~seen_mask).all() and not seen_mask.all()
    assert_scores_match_exported_nodes(scored_pdf.groupby("unseen").head(40), nodes)
    assert_scores_approximate_target(
        prior.merge(scored_pdf, on=[ID_COLUMN, *COVARIATES]), "probability_1"
    )


def test_stream_score_households(spark, sample, nodes, prior):
    scored_pdf = to_pandas(streams.stream_score_households(spark, sample))
    assert_scores_match_exported_nodes(scored_pdf.head(40), nodes)
    assert_scores_approximate_target(
        prior.merge(scored_pdf, on=[ID_COLUMN, *COVARIATES]), "probability_1"
    )


def test_surrogate_scores(spark, sample, prior):
    scored_pdf = to_pandas(forests.surrogate_scores(spark, sample))
    assert len(scored_pdf) == len(scored_pdf.merge(prior)) == len(prior)
    assert_label_proportions(scored_pdf["split"], SPLIT_FRACTIONS)
    assert_score_constant_per_group(scored_pdf, COVARIATES, "ps")
    assert (
        scored_pdf["ps"]
        .between(
            *scored_pdf.query("split == 'train'")["probability_1"].agg(["min", "max"])
        )
        .all()
    )
    assert_scores_approximate_target(
        scored_pdf.query("split == 'validation'"), "probability_1"
    )

    squared_errors = ((scored_pdf["ps"] - scored_pdf["probability_1"]) ** 2).groupby(
        scored_pdf["split"]
    )
    expected = [
        (split, len(errors), float(errors.mean())) for split, errors in squared_errors
    ]
    actual_df = forests.surrogate_errors_by_split(spark, sample).select(
        "split", "row_count", "mse"
    )
    assert_same_rows(tuples(actual_df), expected)


def test_validate_exported_forest(spark, sample, prior):
    pdf = to_pandas(forests.validate_exported_forest(spark, sample))
    train_pdf = pdf.query("split == 'train'")
    holdout_pdf = pdf.query("split != 'train'")
    assert len(pdf) == len(pdf.merge(prior)) == len(prior)
    assert (holdout_pdf["out_trees"] == 500).all() and holdout_pdf["in_ps"].isna().all()
    assert (
        170 < train_pdf["out_trees"].mean() < 200
        and 9 < train_pdf["out_trees"].std() < 13
    )
    assert (
        9 < np.sqrt(train_pdf.groupby(list(COVARIATES))["out_trees"].var().mean()) < 13
    )
    prediction_sums = pdf["out_trees"] * pdf["out_ps"] + (500 - pdf["out_trees"]) * pdf[
        "in_ps"
    ].fillna(0)
    assert prediction_sums.to_numpy() == pytest.approx(500 * pdf["ps"].to_numpy())
    oob_rmse, holdout_rmse = (
        np.sqrt(((split["out_ps"] - split["probability_1"]) ** 2).mean())
        for split in (train_pdf, holdout_pdf)
    )
    assert oob_rmse == pytest.approx(holdout_rmse, rel=0.25)


def test_prescored_surrogate(spark, sample):
    scored_pdf = to_pandas(forests.prescored_surrogate(spark, sample))
    expected = [
        (*row[1:5], row[-1])
        for row in sql_rows(sample, deliveries_sql.READ_PRESCORED_FILE)
    ]
    assert_same_rows(
        [row[:5] for row in scored_pdf.itertuples(index=False, name=None)], expected
    )
    assert_label_proportions(scored_pdf["split"], SPLIT_FRACTIONS)
    assert_score_constant_per_group(scored_pdf, CODED_COLUMNS, "ps")
    holdout_pdf = scored_pdf.query("split == 'validation'")
    assert (
        np.sqrt(((holdout_pdf["ps"] - holdout_pdf["p1"]) ** 2).mean())
        < 0.5 * holdout_pdf["p1"].std()
    )


def test_forest_importance(spark, sample):
    ranking_pdf = to_pandas(forests.forest_importance(spark, sample)).sort_values(
        "importance_rank"
    )
    importances = ranking_pdf["relative_importance"].to_numpy()
    assert sorted(ranking_pdf["covariate"]) == sorted(COVARIATES)
    assert ranking_pdf["covariate"].iloc[0] == "estimated_hh_income"
    assert (np.diff(importances) <= 0).all()
    assert ranking_pdf["scaled_importance"].to_numpy() == pytest.approx(
        importances / importances.max()
    )
    assert ranking_pdf["percentage"].to_numpy() == pytest.approx(
        importances / importances.sum()
    )


def test_forest_out_of_bag_metrics(spark, sample, prior):
    metrics = forests.forest_out_of_bag_metrics(spark, sample).first()
    assert (metrics.trees, metrics.row_count, metrics.scored_rows) == (
        500,
        len(prior),
        len(prior),
    )
    assert metrics.mean_trees_per_row == pytest.approx(500 / np.e, rel=0.03)
    assert (
        metrics.mse == metrics.mean_residual_deviance == pytest.approx(metrics.rmse**2)
    )
    assert (
        0
        < max(metrics.mae, metrics.rmsle)
        < metrics.rmse
        < 0.25 * prior["probability_1"].std()
    )
