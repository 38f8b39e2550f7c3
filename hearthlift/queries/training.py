"""Queries that prepare model training data."""

from pyspark.sql import DataFrame, SparkSession

from hearthlift.columns import COVARIATES, ID_COLUMN
from hearthlift.functions.expressions import named
from hearthlift.models.propensity import TREATMENT
from hearthlift.operators.features import (
    measure_drift,
    index_levels,
    with_one_hot_positions,
)
from hearthlift.plans.households import (
    TRAINING_SPLITS,
    run_class_balancing,
    run_training_tables,
)
from hearthlift.queries.inputs import Inputs
from hearthlift.sources.storage import materialize


def model_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated, typed and complete household rows with their exposure flags.

    This is the training data for the logistic models. Equivalent values such as ``3`` and ``3.0`` are normalized,
    and rows with a missing id or an unparseable code are dropped.
    """
    return Inputs(spark, data_dir).model_rows()


def split_training_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the exposure table 20/20/60 by household and save it as train, test and holdout tables.

    Returns every exposure row with its ``split``. The split depends only on the id, which prevents leakage between
    tables and keeps assignments stable as the universe grows.
    """
    inputs = Inputs(spark, data_dir)
    outputs = {split: inputs.new_table(split) for split in TRAINING_SPLITS}
    return run_training_tables(spark, inputs.saved_exposure(), outputs).rows


def index_covariates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index each covariate's levels by frequency and assign each a position in the feature vector.

    Returns one row per covariate and level. Use it as a lookup table for the positions from ``one_hot_features``.
    """
    return index_levels(Inputs(spark, data_dir).typed_universe())


def one_hot_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each model input row as a label and the active indices of its one-hot vector.

    The label is ``webonly``. The vector has length ``feature_count``, with one element per covariate level.
    """
    labelled_df = materialize(
        Inputs(spark, data_dir)
        .model_rows()
        .select(ID_COLUMN, *COVARIATES, *named(label=TREATMENT))
    )
    return with_one_hot_positions(labelled_df, index_levels(labelled_df))


def covariate_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure covariate drift between previously scored and current households, to decide when to retrain.

    Returns one row per covariate. By convention, a ``stability_index`` above 0.1 warrants investigation and one
    above 0.25 warrants retraining.
    """
    inputs = Inputs(spark, data_dir)
    return measure_drift(
        inputs.table("prior_scores").select(ID_COLUMN, *COVARIATES).distinct(),
        inputs.typed_universe(),
    )


def balance_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a resample with balanced audience classes, and return how many times each row was sampled.

    This prevents the large unexposed and TV classes from dominating training. The resample is at most twice the
    input size; ``class_weight`` has the same effect without duplicating rows.
    """
    inputs = Inputs(spark, data_dir)
    return run_class_balancing(inputs.model_rows(), inputs.new_table("balanced")).rows
