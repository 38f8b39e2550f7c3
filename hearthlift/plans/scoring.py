"""Jobs that fit, evaluate and apply the propensity model and its surrogate forest."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from hearthlift.columns import CATEGORICAL_COLUMNS, CODED_COLUMNS, DEFAULT_SEED
from hearthlift.execution import run_concurrently
from hearthlift.models.forest import Forest
from hearthlift.models.forest_fitting import ForestSettings, fit_forest
from hearthlift.models.logistic import fit_logistic
from hearthlift.models.out_of_bag import out_of_bag_errors
from hearthlift.models.propensity import TREATMENT, mask_label_to_train_split
from hearthlift.operators import audits
from hearthlift.operators.evaluation import regression_metrics, roc_auc
from hearthlift.operators.sampling import number_duplicates, with_split
from hearthlift.operators.scores import preview
from hearthlift.operators.universe import union_complete_rows, prepare_model_rows
from hearthlift.plans.households import UNIVERSE_COLUMNS
from hearthlift.plans.reporting import JobResult, log_report, log_rejected_lines
from hearthlift.sources.layouts import PRESCORED_FILE
from hearthlift.sources.storage import materialize
from hearthlift.sources.tables import ExternalTable, read_table
from hearthlift.sources.text_files import read_lines

SCORE_COLUMNS = (*UNIVERSE_COLUMNS, "probability_1")

# Split fractions for training and evaluating the logistic model and the forest.
LOGISTIC_SPLITS = {"train": 0.8, "validation": 0.2}
FOREST_SPLITS = {"train": 0.6, "test": 0.2, "validation": 0.2}

BAG_COLUMNS = ("out_trees", "out_ps", "in_ps")


def split_and_score(
    model_df: DataFrame,
    treatment: str = TREATMENT,
    seed: int = DEFAULT_SEED,
    model_path: str | None = None,
) -> DataFrame:
    """Return the typed, distinct rows with their treatment flag, ``split``, and ``probability_1`` fitted on train."""
    df = materialize(model_df.select(*UNIVERSE_COLUMNS, treatment))
    df = with_split(df, LOGISTIC_SPLITS, UNIVERSE_COLUMNS, seed, "logistic")
    model = fit_logistic(df, mask_label_to_train_split(treatment))
    if model_path:
        model.save(df.sparkSession, model_path)
    return model.score(df)


def run_propensity(
    spark: SparkSession,
    exposure: str,
    output: ExternalTable,
    treatment: str = TREATMENT,
    seed: int = DEFAULT_SEED,
    model_path: str | None = None,
) -> JobResult:
    """Score every household in the ``exposure`` table, and overwrite ``output`` with the train split's scores."""
    model_df = prepare_model_rows(
        read_table(spark, exposure, [*UNIVERSE_COLUMNS, treatment])
    ).distinct()
    scored_df = split_and_score(model_df, treatment, seed, model_path)
    _, auc_report, preview_report = run_concurrently(
        spark,
        lambda: output.overwrite(
            scored_df.filter("split = 'train'").select(*SCORE_COLUMNS)
        ),
        lambda: log_report(
            "Area under the ROC curve",
            roc_auc(scored_df, "probability_1", treatment, ["split"]),
        ),
        lambda: log_report("Scored household", preview(scored_df)),
    )
    return JobResult(scored_df, {"auc": auc_report, "preview": preview_report})


def run_forest_validation(
    spark: SparkSession,
    scores: str,
    model_path: str,
    settings: ForestSettings = ForestSettings(),
) -> JobResult:
    """Fit and export a forest on the train split of the ``scores`` table, whose rows must be distinct.

    Returns all rows with their ``split``, plus ``ps`` and the ``BAG_COLUMNS`` from the exported model.
    """
    df = with_split(
        read_table(spark, scores, SCORE_COLUMNS),
        FOREST_SPLITS,
        SCORE_COLUMNS,
        settings.seed,
        "forest",
    )
    return _train_surrogate(
        df, SCORE_COLUMNS, "probability_1", CATEGORICAL_COLUMNS, model_path, settings
    )


def run_surrogate(
    spark: SparkSession,
    scores: str,
    output: ExternalTable,
    model_path: str,
    settings: ForestSettings = ForestSettings(),
) -> JobResult:
    """Fit and export a surrogate forest for the ``scores`` table.

    ``output`` is overwritten with the forest's scores for the validation rows; all rows are returned.
    """
    result = run_forest_validation(spark, scores, model_path, settings)
    output.overwrite(
        result.rows.filter("split = 'validation'")
        .select(*UNIVERSE_COLUMNS, "ps")
        .distinct()
    )
    return JobResult(result.rows.drop(*BAG_COLUMNS), result.reports)


def run_prescored_surrogate(
    spark: SparkSession,
    path: str,
    model_path: str,
    settings: ForestSettings = ForestSettings(),
) -> JobResult:
    """Fit and export a surrogate forest for an external tool's ``p1``, read from the file or directory at ``path``."""
    lines_df = read_lines(spark.read, path, PRESCORED_FILE, pattern="*")
    records_df, rejection_report, field_counts, missing_fields = run_concurrently(
        spark,
        lambda: number_duplicates(
            PRESCORED_FILE.accepted(lines_df).select(*CODED_COLUMNS, "p1")
        ),
        lambda: log_rejected_lines(path, lines_df, PRESCORED_FILE),
        lambda: log_report(
            "Field counts", audits.field_counts(lines_df, PRESCORED_FILE)
        ),
        lambda: log_report(
            "Missing fields", audits.missing_fields(lines_df, PRESCORED_FILE)
        ),
    )
    split_df = with_split(
        records_df, FOREST_SPLITS, records_df.columns, settings.seed, "forest"
    )
    result = _train_surrogate(
        split_df, records_df.columns, "p1", (), model_path, settings
    )
    audit_reports = {
        "rejected_lines": rejection_report,
        "field_counts": field_counts,
        "missing_fields": missing_fields,
    }
    return JobResult(
        result.rows.drop("copy_no", *BAG_COLUMNS), audit_reports | result.reports
    )


def run_forest_scoring(
    spark: SparkSession, sources: Sequence[str], model_path: str, output: ExternalTable
) -> JobResult:
    """Overwrite ``output`` with an exported forest's score for every distinct modelable row of the source tables."""
    forest = Forest.load(spark, model_path)
    df = prepare_model_rows(
        union_complete_rows(
            read_table(spark, source, UNIVERSE_COLUMNS) for source in sources
        )
    ).distinct()
    return JobResult(output.overwrite(forest.score(forest.with_unseen(df))))


def _train_surrogate(
    rows: DataFrame,
    key: Sequence[str],
    target: str,
    categorical_columns: Sequence[str],
    path: str,
    settings: ForestSettings,
) -> JobResult:
    spark = rows.sparkSession
    train_filter = "split = 'train'"
    forest = fit_forest(
        rows.filter(train_filter),
        target,
        CODED_COLUMNS,
        categorical_columns,
        settings,
        key,
    ).save(path)
    scored_df, importance, summary = run_concurrently(
        spark,
        lambda: materialize(forest.score_by_bag(rows, train_filter)),
        lambda: log_report("Forest importance", forest.importance()),
        lambda: log_report("Forest summary", forest.summary()),
    )
    errors, oob_errors = run_concurrently(
        spark,
        lambda: log_report(
            "Forest errors", regression_metrics(scored_df, "ps", target, ["split"])
        ),
        lambda: log_report(
            "Forest errors, out-of-bag",
            out_of_bag_errors(scored_df.filter(train_filter), target, forest.trees),
        ),
    )
    reports = {
        "errors": errors,
        "out_of_bag_errors": oob_errors,
        "importance": importance,
        "summary": summary,
    }
    return JobResult(scored_df, reports)
