"""Tests for batch job outputs, reports and input validation, and for resuming the campaign pipeline."""

import json
from dataclasses import asdict, replace
from pathlib import Path

import pytest

from hearthlift.columns import COVARIATES
from hearthlift.models.forest import Forest
from hearthlift.models.forest_fitting import ForestSettings
from hearthlift.plans import households, scoring
from hearthlift.plans.campaign import (
    COMPLETION_MARKER,
    Campaign,
    TableNames,
    run_campaign,
)
from hearthlift.queries import (
    audiences_sql,
    forests,
    households_sql,
    responses,
    responses_sql,
    training_sql,
)
from hearthlift.queries.inputs import Inputs
from hearthlift.sources import csv_exports, storage
from hearthlift.sources.layouts import EXPOSURE_FEED
from tests.datasets import HOT_KEY_ID
from tests.support import (
    assert_score_constant_per_group,
    assert_same_rows,
    assert_label_proportions,
    to_pandas,
    sql_rows,
    tuples,
)


@pytest.fixture
def inputs(spark, awkward):
    return Inputs(spark, awkward)


@pytest.fixture
def campaign(inputs, tmp_path):
    return Campaign(
        sources=[inputs.path("universe_a"), inputs.view("universe_b")],
        feeds=inputs.unpack("exposure_lines"),
        visits=inputs.path("visits"),
        output=str(tmp_path / "campaign"),
        tables=TableNames.with_prefix(storage.make_unique_name("test")),
        forest=ForestSettings(trees=4, max_depth=3),
        bucketed=True,
    )


def get_file_mtimes(directory):
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def test_universe_job_is_idempotent_with_reordered_sources(spark, inputs, awkward):
    sources = inputs.source_views()
    output = inputs.new_table("universe")
    households.run_universe(spark, sources, output)
    households.run_universe(spark, [*reversed(sources), sources[0]], output)
    assert_same_rows(
        tuples(spark.read.parquet(output.path)),
        sql_rows(awkward, households_sql.BUILD_UNIVERSE),
    )
    assert spark.catalog.getTable(output.name).tableType == "EXTERNAL"


def test_exposure_job_exports_table_and_reports_rejected_lines(
    spark, inputs, awkward, tmp_path
):
    output = inputs.new_table("exposure")
    csv_path = str(tmp_path / "csv")
    result = households.run_exposure(
        spark,
        inputs.saved_universe(),
        inputs.unpack("exposure_lines"),
        output,
        csv_path,
    )
    for saved_df in (
        spark.table(output.name),
        csv_exports.read_csv(spark, csv_path, result.rows.schema),
    ):
        assert_same_rows(
            tuples(saved_df), sql_rows(awkward, audiences_sql.LABEL_EXPOSURE)
        )
    rejected_df = (
        EXPOSURE_FEED.rejected(inputs.table("exposure_lines")).groupBy("reason").count()
    )
    assert {
        row["reason"]: row["line_count"] for row in result.reports["rejected_lines"]
    } == dict(tuples(rejected_df))


def test_exposure_job_cleans_and_deduplicates_universe(spark, inputs, tmp_path):
    duplicates_df = spark.range(60_000).selectExpr(
        f"'{HOT_KEY_ID}' AS household_id",
        *(f"nullif(string(id % 2), '0') AS {name}" for name in COVARIATES),
    )
    duplicates_df.createOrReplaceTempView("copies")
    feeds = inputs.unpack("exposure_lines")
    output = inputs.new_table("exposure")
    result = households.run_exposure(
        spark, "copies", feeds, output, str(tmp_path / "csv")
    )
    assert tuples(result.rows) == [(HOT_KEY_ID, *"111111", 1, 1, 1, 1)]


def test_jobs_fail_before_writing_if_export_exists(spark, inputs, tmp_path):
    (tmp_path / "validation").mkdir()
    feeds = inputs.unpack("exposure_lines")
    output = inputs.new_table("exposure")
    with pytest.raises(FileExistsError):
        households.run_exposure(
            spark, inputs.view("universe_a"), feeds, output, str(tmp_path)
        )
    with pytest.raises(FileExistsError):
        households.run_response(
            spark, inputs.saved_exposure(), inputs.view("visits"), str(tmp_path)
        )
    assert not spark.catalog.tableExists(output.name) and not get_file_mtimes(tmp_path)


def test_response_exports_contain_each_row_once(spark, inputs, tmp_path):
    labelled_df = households.run_response(
        spark, inputs.saved_exposure(), inputs.view("visits"), str(tmp_path)
    ).rows
    assert sorted(file.parent.name for file in tmp_path.glob("*/*.csv")) == [
        "test",
        "train",
        "validation",
    ]
    assert_same_rows(
        tuples(households.read_response_exports(spark, str(tmp_path))),
        tuples(labelled_df),
    )


@pytest.mark.parametrize("dataset", ["sample", "awkward", "empty"])
def test_label_response(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    rows = tuples(responses.label_response(spark, data_dir))
    assert_same_rows(
        [row[:-1] for row in rows], sql_rows(data_dir, responses_sql.LABELLED_ROWS)
    )
    assert_label_proportions(
        [row[-1] for row in rows], {"train": 0.6, "test": 0.2, "validation": 0.2}
    )


def test_audience_export_is_partitioned_by_audience(inputs, tmp_path):
    households.run_audience_export(inputs.feeds(), str(tmp_path / "out"))
    partition_dirs = {file.parent.name for file in tmp_path.glob("out/*/*.parquet")}
    assert partition_dirs == {
        "audience=tvonly",
        "audience=webonly",
        "audience=tvandweb",
    }


def test_balanced_table_matches_resampling_plan(spark, inputs):
    output = inputs.new_table("balanced")
    plan = tuples(households.run_class_balancing(inputs.model_rows(), output).rows)
    assert_same_rows(
        tuples(spark.table(output.name)),
        [row[:-2] for row in plan for _ in range(row[-1])],
    )


@pytest.mark.parametrize(
    ("fault", "message"),
    [
        (
            lambda inputs: {"visits": inputs.path("universe_a")},
            "lacks the columns visit_duration_minutes",
        ),
        (lambda inputs: {"sources": ["no_such_table"]}, "no_such_table"),
        (lambda inputs: {"feeds": inputs.new_folder("absent")}, "no feed folder"),
        (lambda inputs: {"treatment": "radio"}, "not an exposure flag"),
    ],
)
def test_campaign_validates_inputs_before_writing(
    spark, inputs, campaign, fault, message
):
    with pytest.raises(Exception, match=message):
        run_campaign(spark, replace(campaign, **fault(inputs)))
    assert not Path(campaign.output).exists()


def test_interrupted_campaign_resumes_in_new_catalog(
    spark, campaign, awkward, monkeypatch
):
    def interrupt_after(job):
        def wrapper(*args, **kwargs):
            job(*args, **kwargs)
            raise InterruptedError

        return wrapper

    for module, job_name in ((households, "run_exposure"), (scoring, "run_propensity")):
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(module, job_name, interrupt_after(getattr(module, job_name)))
            run_campaign(spark, campaign)
    for name in asdict(campaign.tables).values():
        spark.sql(f"DROP TABLE IF EXISTS {name}")

    mtimes_before_resume = get_file_mtimes(campaign.output)
    result = run_campaign(spark, campaign)
    assert mtimes_before_resume.items() <= get_file_mtimes(campaign.output).items()
    attempts = {
        job_name: Path(path).name.removeprefix("attempt-")
        for job_name, path in result.folders.items()
    }
    assert attempts == {
        "universe": "1",
        "exposure": "2",
        "response": "1",
        "propensity": "2",
        "surrogate": "1",
    }

    rows = tuples(result.rows)
    expected = [
        (*row[:7], row[8], row[10])
        for row in sql_rows(awkward, training_sql.MODEL_INPUT)
    ]
    assert_same_rows([row[:9] for row in rows], expected)
    assert_same_rows(
        tuples(spark.table(campaign.tables.exposure)),
        sql_rows(awkward, audiences_sql.LABEL_EXPOSURE),
    )
    train_rows = [row for row in rows if row[10] == "train"]
    assert_same_rows(
        tuples(spark.table(campaign.tables.propensity)),
        [(*row[:7], row[11]) for row in train_rows],
    )
    assert (
        set()
        < set(tuples(spark.table(campaign.tables.surrogate)))
        < {(*row[:7], row[12]) for row in train_rows}
    )
    assert Forest.load(spark, f"{result.folders['surrogate']}/model").trees == 4

    job_reports = [
        json.loads(Path(path, COMPLETION_MARKER).read_text())
        for path in result.folders.values()
    ]
    report_lengths = {
        name: len(report) for reports in job_reports for name, report in reports.items()
    }
    forest_report_lengths = {
        "errors": 3,
        "out_of_bag_errors": 1,
        "importance": 6,
        "summary": 1,
    }
    assert report_lengths == {
        "rejected_lines": 2,
        "auc": 2,
        "preview": 20,
        **forest_report_lengths,
    }

    mtimes_after_resume = get_file_mtimes(campaign.output)
    assert sorted(tuples(run_campaign(spark, campaign).rows)) == sorted(rows)
    with pytest.raises(ValueError, match="other settings"):
        run_campaign(spark, replace(campaign, seed=1))
    assert get_file_mtimes(campaign.output) == mtimes_after_resume


def test_run_campaign(spark, sample):
    scored_pdf = to_pandas(forests.run_campaign(spark, sample))
    labelled_rows = sql_rows(sample, responses_sql.LABELLED_ROWS)
    expected = {
        (*row[:7], row[8], *row[10:]) for row in labelled_rows if None not in row
    }
    assert_same_rows(
        [row[:10] for row in scored_pdf.itertuples(index=False, name=None)],
        list(expected),
    )
    assert_label_proportions(scored_pdf["split"], {"train": 0.8, "validation": 0.2})
    assert_score_constant_per_group(scored_pdf, COVARIATES, "ps")
    assert scored_pdf["ps"].between(0, 1).all()
    assert scored_pdf["ps"].corr(scored_pdf["probability_1"]) > 0.8
