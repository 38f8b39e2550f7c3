"""Tests for the command-line interface."""

import pytest

from hearthlift.cli import main
from hearthlift.queries import catalog, lift_sql
from hearthlift.queries.inputs import Inputs
from tests.support import assert_same_rows, sql_rows, tuples


def test_list_describes_every_query(capsys):
    main(["list"])
    query_names = [
        line.split()[0]
        for line in capsys.readouterr().out.splitlines()
        if line.endswith(".")
    ]
    assert query_names == list(catalog.get_all_queries())


def test_rejects_unknown_query(capsys):
    with pytest.raises(SystemExit):
        main(["query", "nothing", "anywhere"])
    assert "invalid choice" in capsys.readouterr().err


def test_query_writes_parquet_output(spark, awkward, tmp_path):
    main(["query", "channel_lift", awkward, "--output", str(tmp_path / "out")])
    assert_same_rows(
        tuples(spark.read.parquet(str(tmp_path / "out"))),
        sql_rows(awkward, lift_sql.CHANNEL_LIFT),
    )


def test_archived_files_can_be_queried(spark, tmp_path, capsys):
    (tmp_path / "feeds" / "tvonly").mkdir(parents=True)
    (tmp_path / "feeds" / "tvonly" / "part-0").write_text("A|1|t|u\nB|1\n")
    main(
        [
            "archive",
            "exposure_lines",
            str(tmp_path / "feeds"),
            str(tmp_path / "dataset"),
        ]
    )
    main(["query", "audience_overlap", str(tmp_path / "dataset")])
    assert "|1|0|0|1|1.0|1|" in capsys.readouterr().out.replace(" ", "")


def test_intervals_are_printed(spark, tmp_path, capsys):
    (tmp_path / "spring").mkdir()
    (tmp_path / "spring" / "part-0").write_text("1|0.5|0.25|0.25\n2|1|0.25|0.75\n")
    main(["intervals", str(tmp_path)])
    assert "|spring|2|0.25|0.375|0.5|0.625|0.75|" in capsys.readouterr().out.replace(
        " ", ""
    )


def test_campaign_exports_surrogate_model_that_scores_other_tables(
    spark, awkward, tmp_path, capsys
):
    inputs = Inputs(spark, awkward)
    path_args = [
        "--source",
        inputs.path("universe_a"),
        "--feeds",
        inputs.unpack("exposure_lines"),
    ]
    path_args += [
        "--visits",
        inputs.path("visits"),
        "--output",
        str(tmp_path / "campaign"),
    ]
    main(
        [
            "campaign",
            *path_args,
            "--table-prefix",
            "cli_",
            "--treatment",
            "exposurestatus",
            "--trees",
            "2",
        ]
    )
    output_dirs = dict(
        line.split(": ") for line in capsys.readouterr().out.splitlines()
    )

    score_args = [
        "--source",
        inputs.path("universe_b"),
        "--model",
        f"{output_dirs['surrogate']}/model",
    ]
    main(
        [
            "score",
            *score_args,
            "--table",
            "cli_scores",
            "--output",
            str(tmp_path / "scores"),
        ]
    )
    assert spark.table("cli_universe").count() > 0
    assert (
        spark.table("cli_scores").filter("ps BETWEEN 0 AND 1").count()
        == spark.table("cli_scores").count()
        > 0
    )
