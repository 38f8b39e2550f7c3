"""Queries that fit, export and apply a 500-tree random forest as a surrogate for saved propensity scores."""

from pyspark.sql import DataFrame, SparkSession

from hearthlift.models.forest import Forest
from hearthlift.models.out_of_bag import out_of_bag_errors
from hearthlift.operators.evaluation import regression_metrics
from hearthlift.plans import campaign
from hearthlift.plans.scoring import (
    run_forest_scoring,
    run_forest_validation,
    run_prescored_surrogate,
    run_surrogate,
)
from hearthlift.queries.inputs import Inputs
from hearthlift.sources import storage


def surrogate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the forest on 60% of the saved scores, report its metrics, export it and score every row.

    Adds ``split`` and the forest's prediction ``ps`` to each row of the saved scores. The forest uses the covariates
    directly, without one-hot encoding, and the id is not a feature.
    """
    inputs = Inputs(spark, data_dir)
    output_table = inputs.new_table("surrogate_scores")
    model_path = inputs.new_folder("forest")
    return run_surrogate(
        spark, inputs.view("prior_scores"), output_table, model_path
    ).rows


def surrogate_errors_by_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the surrogate forest on the train, test and validation splits to check for overfitting.

    One row per split, with its row count and the five error metrics.
    """
    return regression_metrics(
        surrogate_scores(spark, data_dir), "ps", "probability_1", ["split"]
    )


def prescored_surrogate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the forest on an external tool's score file, using its four numeric attributes as features.

    One row per valid line, with the target ``p1``, its ``split`` and the forest's ``ps``. Rejected lines are
    reported.
    """
    inputs = Inputs(spark, data_dir)
    return run_prescored_surrogate(
        spark, inputs.unpack("prescored_lines"), inputs.new_folder("forest")
    ).rows


def run_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline from raw sources to the forest, and return the households with their flags and scores.

    One row per model input row. The forest is trained on this run's logistic scores, so ``ps`` approximates
    ``probability_1``.
    """
    inputs = Inputs(spark, data_dir)
    settings = campaign.Campaign(
        sources=inputs.source_views(),
        feeds=inputs.unpack("exposure_lines"),
        visits=inputs.view("visits"),
        output=inputs.new_folder("campaign"),
        tables=campaign.TableNames.with_prefix(
            f"{storage.make_unique_name('campaign')}_"
        ),
    )
    return campaign.run_campaign(spark, settings).rows


def forest_out_of_bag_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the forest's out-of-bag error, which requires no holdout set.

    A single row with the five error metrics and the mean number of out-of-bag trees per row.
    """
    inputs = Inputs(spark, data_dir)
    forest = inputs.forest()
    return out_of_bag_errors(
        forest.score_by_bag(inputs.table("prior_scores")), "probability_1", forest.trees
    )


def validate_exported_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the forest and compute out-of-bag predictions, so the reported error applies to the exported model.

    Extends the ``surrogate_scores`` output with ``out_trees`` (the number of out-of-bag trees), ``out_ps`` (their
    mean prediction) and ``in_ps`` (the mean in-bag prediction). The gap between the two means measures overfitting.
    """
    inputs = Inputs(spark, data_dir)
    return run_forest_validation(
        spark, inputs.view("prior_scores"), inputs.new_folder("forest")
    ).rows


def forest_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the covariates by feature importance, measured as the reduction in squared error from their splits.

    One row per covariate. ``scaled_importance`` is relative to the maximum, and ``percentage`` is the fraction of
    the total, from 0 to 1.
    """
    return Inputs(spark, data_dir).forest().importance()


def forest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the forest's tree, node and leaf counts, depth statistics and exported size.

    A single row, useful for estimating the cost of deploying the model to another job.
    """
    path = Inputs(spark, data_dir).exported_forest()
    return (
        Forest.load(spark, path)
        .summary()
        .selectExpr("*", f"{storage.size_in_bytes(spark, path)}L AS model_bytes")
    )


def export_forest_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the forest and return the saved nodes, from which any engine can reproduce its predictions.

    One row per node. A household takes the left branch if its covariate is at most ``threshold`` or is in
    ``left_values``. Its score is the mean ``prediction`` of the leaves it reaches.
    """
    return Forest.load(spark, Inputs(spark, data_dir).exported_forest()).nodes.drop(
        "error_reduction"
    )


def score_with_saved_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the exported forest, score every household in the current universe and save the scores.

    One row per typed universe row. Rows with a category not seen in training are still scored and flagged ``unseen``.
    """
    inputs = Inputs(spark, data_dir)
    output_table = inputs.new_table("forest_scores")
    return run_forest_scoring(
        spark, inputs.source_views(), inputs.exported_forest(), output_table
    ).rows
