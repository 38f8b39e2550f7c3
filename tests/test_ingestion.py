"""Tests for ingesting feeds and runs from nested directories and per-source paths. All data is synthetic."""

import pytest

from hearthlift.cli import main
from hearthlift.plans.campaign import Campaign, run_campaign
from hearthlift.plans.households import run_exposure
from hearthlift.plans.ingestion import ingest
from hearthlift.plans.lift_studies import run_lift_summary
from hearthlift.queries.inputs import Inputs
from hearthlift.sources.layouts import EXPOSURE_FEED
from hearthlift.sources.text_files import read_records
from tests.support import tuples

FILES = {
    "feeds/tvonly/2024/03/04/part-0": "H01|1|t|u\nH01|1|t|u\n|1|t|u\nH02|1\n\n",
    "feeds/tvonly/2024/03/05/part-0": "H01|1|t|u\nH02|1|t|u\n",
    "feeds/tvonly/2024/03/05/notes.txt": "H09|1|t|u\n",
    "élan 50%+/2024/03/04/é a+b%.dat": "H01|1|t|u\n",
    "élan 50%+/late é+/more.dat": "H03|1|t|u\n",
    "runs/a/lift/results/part-0": "1|0.5|0.25|0.25\n01|0.5|0.25|0.25\n2|0.5|NaN|0\n",
    "runs/b/lift/results/part-0": "1|0.5|0.25|0.25\n",
    "runs/c/lift/results/_SUCCESS": "",
}


@pytest.fixture
def root(tmp_path):
    for name, content in FILES.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text(content)
    return tmp_path


@pytest.fixture
def feeds(root):
    return {
        "tvonly": f"{root}/feeds/tvonly/*/*/*/part*",
        "webonly": f"file://{root}/élan 50%+/",
    }


def test_ingest_reports_counts_per_directory(spark, root, feeds):
    result = ingest(
        spark, feeds, {"spring": f"{root}/runs/a/*/*/part*", "autumn": f"{root}/runs/b"}
    )
    assert sorted(tuples(result.account)) == [
        ("feed", "tvonly", "2024/03/04", 5, 3, 2, 2),
        ("feed", "tvonly", "2024/03/05", 2, 2, 0, 1),
        ("feed", "webonly", "2024/03/04", 1, 1, 0, 1),
        ("feed", "webonly", "late é+", 1, 1, 0, 1),
        ("run", "autumn", "lift/results", 1, 1, 0, 1),
        ("run", "spring", "lift/results", 3, 2, 1, 2),
    ]
    assert (
        result.feeds.columns == ["channel", *EXPOSURE_FEED.fields]
        and result.feeds.count() == 7
    )
    assert sorted(row[:2] for row in tuples(result.replicates)) == [
        ("autumn", "1"),
        ("spring", "01"),
        ("spring", "1"),
    ]


def test_nested_directories_preserve_channel_and_run_id(spark, root):
    assert [
        row[0]
        for row in tuples(read_records(spark.read, f"{root}/feeds/", EXPOSURE_FEED))
    ] == ["tvonly"] * 5
    for runs in (
        f"{root}/runs",
        f"{root}/runs/*/lift",
        {name: f"{root}/runs/{name}/*/*/part*" for name in "ab"},
    ):
        assert dict(
            tuples(run_lift_summary(spark, runs).rows.select("run_id", "replicates"))
        ) == {"a": 2, "b": 1}


def test_exposure_job_labels_universe_from_named_feeds(spark, awkward, feeds):
    inputs = Inputs(spark, awkward)
    result = run_exposure(
        spark,
        inputs.saved_universe(),
        feeds,
        inputs.new_table("named"),
        inputs.new_folder("csv"),
    )
    exposed_df = result.rows.filter("exposurestatus = 1").select(
        "household_id", "tvonly", "webonly"
    )
    assert set(tuples(exposed_df)) == {
        ("", 1, 0),
        ("H01", 1, 1),
        ("H02", 1, 0),
        ("H03", 0, 1),
    }


@pytest.mark.parametrize("pattern", ["absent", "feeds/*/nothing*", "runs/c"])
def test_named_source_without_files_fails_before_writing(
    spark, awkward, root, feeds, pattern
):
    inputs = Inputs(spark, awkward)
    feeds = feeds | {"tvandweb": f"{root}/{pattern}"}
    with pytest.raises(FileNotFoundError, match="tvandweb"):
        run_campaign(
            spark,
            Campaign(
                [inputs.path("universe_a")],
                feeds,
                inputs.path("visits"),
                str(root / "out"),
            ),
        )
    assert not (root / "out").exists()


def test_ingest_rejects_unknown_channel(spark, root):
    with pytest.raises(ValueError, match="tvonly"):
        ingest(spark, {"radio": str(root)}, {})


def test_cli_accepts_uniquely_named_sources(spark, root, capsys):
    main(["ingest", "--runs", f"spring={root}/runs/a"])
    assert "|run|spring|lift/results|3|2|1|2|" in capsys.readouterr().out.replace(
        " ", ""
    )
    with pytest.raises(SystemExit, match="once"):
        main(["intervals", f"a={root}/runs/a", f"a={root}/runs/b"])
