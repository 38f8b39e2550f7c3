"""Test that streaming jobs match batch results regardless of micro-batch boundaries, input order and batch replays."""

import os
import random
from datetime import datetime
from pathlib import Path
from unittest.mock import Mock
from urllib.parse import quote

import pyarrow.parquet as pq
import pytest

from hearthlift.columns import COVARIATES, ID_COLUMN
from hearthlift.models.forest_fitting import ForestSettings, fit_forest
from hearthlift.operators.skew import spread_join
from hearthlift.operators.universe import prepare_model_rows
from hearthlift.queries import streams, streams_sql
from hearthlift.queries.inputs import Inputs
from hearthlift.sources.dataset import LINE_TABLES, SCHEMAS, with_numeric_run_id
from hearthlift.sources.merge_table import MergeTable
from hearthlift.streaming import attribution
from hearthlift.streaming.arrivals import read_record_stream, read_parquet_stream
from hearthlift.streaming.attribution import AttributedVisits
from hearthlift.streaming.monitors import AudienceReach, LiftMonitor
from hearthlift.streaming.scoring import HouseholdScores
from hearthlift.streaming.visits import DailyVisits, LatestVisits, Responders
from tests.support import arrow_table, assert_same_rows, sql_rows, tuples

NUM_BATCHES = 3


class StreamInputDirectory:
    """A streaming source directory that receives a table's rows in randomly ordered batches.

    Each batch's files have a modification time one year earlier than the previous batch's.
    """

    def __init__(self, inputs, name, root):
        self.spark = inputs.spark
        self.name = name
        self.folder = root / name
        self.table = pq.read_table(inputs.path(name))
        self.order = random.Random(name).sample(
            range(self.table.num_rows), self.table.num_rows
        )
        self.folder.mkdir()

    def stream(self):
        if self.name in LINE_TABLES:
            return read_record_stream(
                self.spark, str(self.folder), LINE_TABLES[self.name]
            )
        return read_parquet_stream(self.spark, str(self.folder), SCHEMAS[self.name])

    def deliver(self, batch_id, records=None):
        rows = (
            arrow_table(records, SCHEMAS[self.name])
            if records
            else self.table.take(self.order[batch_id::NUM_BATCHES])
        )
        if self.name in LINE_TABLES:
            partition_column = LINE_TABLES[self.name].folder_column
            for row in rows.to_pylist():
                folder = (
                    self.folder
                    / f"{partition_column}={quote(str(row[partition_column]), safe='')}"
                )
                folder.mkdir(exist_ok=True)
                with open(folder / f"part-{batch_id}", "a", encoding="utf-8") as file:
                    print(row["raw_line"], file=file)
        else:
            pq.write_table(rows, self.folder / f"part-{batch_id}")
        mtime = 1_700_000_000 - batch_id * 365 * 86_400
        for file in self.folder.rglob(f"part-{batch_id}"):
            os.utime(file, (mtime, mtime))


def simulate_crash_before_commit(job, batch_id):
    """Delete a batch's commit log entry to simulate a crash between writing its output and committing it."""
    commits_dir = Path(job.folder, "checkpoint", "commits")
    (commits_dir / str(batch_id)).unlink()
    (commits_dir / f".{batch_id}.crc").unlink(missing_ok=True)


def simulate_crash_during_write(job, batch_id):
    """Delete a batch's _SUCCESS markers to simulate a crash while writing to the job's result table."""
    for marker in Path(job.table.path).glob(f"*_batch-{batch_id}/_SUCCESS"):
        marker.unlink()


@pytest.fixture
def inputs(spark, awkward):
    return Inputs(spark, awkward)


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "job")


@pytest.fixture
def run_with_crashes(inputs, tmp_path):
    def run(job, *tables):
        sources = [StreamInputDirectory(inputs, name, tmp_path) for name in tables]
        for batch_id in range(NUM_BATCHES):
            for source in sources:
                source.deliver(batch_id)
            job.catch_up(*(source.stream() for source in sources))
            simulate_crash_before_commit(job, batch_id)
            if batch_id == 1 and hasattr(job, "table"):
                simulate_crash_during_write(job, batch_id)
            job.catch_up(*(source.stream() for source in sources))
        return job.read()

    return run


def test_latest_visits(spark, folder, awkward, run_with_crashes):
    result = run_with_crashes(LatestVisits(spark, folder), "visits")
    assert_same_rows(
        tuples(result), sql_rows(awkward, streams_sql.STREAM_UPSERT_VISITS)
    )


def test_responders(spark, folder, inputs, awkward, run_with_crashes):
    result = run_with_crashes(
        Responders(spark, folder, inputs.universe(), inputs.feeds()), "visits"
    )
    assert_same_rows(tuples(result), sql_rows(awkward, streams_sql.STREAM_RESPONDERS))


def test_daily_visits(spark, folder, inputs, awkward, run_with_crashes):
    result = run_with_crashes(DailyVisits(spark, folder, inputs.feeds()), "visits")
    assert_same_rows(tuples(result), sql_rows(awkward, streams_sql.STREAM_DAILY_VISITS))


def test_attributed_visits(spark, folder, awkward, run_with_crashes):
    result = run_with_crashes(
        AttributedVisits(spark, folder), "exposure_lines", "visits"
    )
    assert_same_rows(
        tuples(result), sql_rows(awkward, streams_sql.STREAM_ATTRIBUTED_VISITS)
    )


@pytest.fixture
def parts_read(monkeypatch):
    """Record the (table, partition) of every file read through MergeTable.scan."""
    scanned_partitions = set()
    original_scan = MergeTable.scan

    def scan_spy(table, *args):
        df = original_scan(table, *args)
        scanned_partitions.update(
            (Path(table.path).name, Path(file).parent.name) for file in df.inputFiles()
        )
        return df

    monkeypatch.setattr(MergeTable, "scan", scan_spy)
    return scanned_partitions


def visit(household, epoch_day):
    """Build a qualifying visit record. Days are counted from the Unix epoch, matching the table partitions."""
    return (
        100 * household + epoch_day,
        f"H{household}",
        60,
        datetime(1970, 1, 1 + epoch_day, 12),
        datetime(1970, 2, 1),
    )


def test_late_reports_scan_only_their_day_partitions(
    spark, folder, inputs, tmp_path, parts_read
):
    source = StreamInputDirectory(inputs, "visits", tmp_path)
    job = DailyVisits(spark, folder, inputs.feeds())
    for batch_id, reports in enumerate(
        [[visit(1, day) for day in range(20)], [visit(1, 2), visit(2, 18)]]
    ):
        source.deliver(batch_id, reports)
        result = job.catch_up(source.stream())
    assert parts_read == {("ledger", "part=2"), ("ledger", "part=18")}
    assert sum(row.visit_count for row in result.collect()) == 21


def test_late_exposure_scans_only_its_bucket_and_days_since_exposure(
    spark, folder, inputs, tmp_path, parts_read
):
    def make_exposure_line(household, day):
        return (
            0,
            "tvonly",
            datetime(1970, 2, 1),
            f"H{household}|1|{datetime(1970, 1, 1 + day)}|u",
        )

    feeds, visits = (
        StreamInputDirectory(inputs, name, tmp_path)
        for name in ("exposure_lines", "visits")
    )
    job = AttributedVisits(spark, folder)
    visits.deliver(0, [visit(1, day) for day in range(20)])
    for batch_id, lines in enumerate(
        [
            [make_exposure_line(household, 19) for household in range(100)],
            [make_exposure_line(1, 17)],
        ]
    ):
        parts_read.clear()
        feeds.deliver(batch_id, lines)
        result = job.catch_up(feeds.stream(), visits.stream())
    bucket, *day_partitions = sorted(parts_read)
    assert bucket[0] == "exposures" and day_partitions == [
        ("visits", f"part={day}") for day in (17, 18, 19)
    ]
    assert [row.first_exposed_ts for row in result.collect()] == [
        datetime(1970, 1, 18)
    ] * 3


@pytest.fixture
def attribute(spark, folder, inputs, tmp_path):
    """Return a function that runs one attribution micro-batch and returns its input row count and the result rows."""
    feeds, visits = (
        StreamInputDirectory(inputs, name, tmp_path)
        for name in ("exposure_lines", "visits")
    )
    job = AttributedVisits(spark, folder)

    def run_batch(batch_id, lines, reports):
        if lines:
            feeds.deliver(
                batch_id,
                [(0, channel, datetime(1970, 2, 1), line) for channel, line in lines],
            )
        visits.deliver(batch_id, reports)
        query = job.start(feeds.stream(), visits.stream())
        query.awaitTermination()
        return sum(progress.numInputRows for progress in query.recentProgress), tuples(
            job.read()
        )

    return run_batch


def make_exposure_record(household_id, epoch_day, channel="tvonly"):
    return channel, f"{household_id}|1|{datetime(1970, 1, 1 + epoch_day)}|u"


def test_attribution_reads_each_input_row_once(attribute):
    for batch_id, lines in enumerate(
        [
            [make_exposure_record("H1", 2), make_exposure_record("H2", 0)],
            [make_exposure_record("H1", 1)],
            [],
        ]
    ):
        rows_read, result = attribute(batch_id, lines, [visit(1, 5 + batch_id)])
        assert (rows_read, len(result)) == (len(lines) + 1, batch_id + 1)


def test_attribution_skips_join_to_empty_exposure_state(attribute, monkeypatch):
    monkeypatch.setattr(attribution, "spread_join", join_spy := Mock(wraps=spread_join))
    for batch_id, expected_calls in enumerate([1, 2]):
        join_spy.reset_mock()
        attribute(batch_id, [make_exposure_record("H1", 0)], [visit(1, batch_id)])
        assert join_spy.call_count == expected_calls


def test_attribution_handles_null_duplicate_and_invalid_rows(attribute):
    visit_ts = datetime(1970, 1, 3, 12)
    received_ts = datetime(1970, 2, 1)
    reports = [(1, "", 30, visit_ts, received_ts)] * 2 + [
        (2, None, 60, visit_ts, received_ts),
        (3, "", 60, None, received_ts),
    ]
    assert (
        attribute(
            0,
            [("tvonly", "|1|never|u"), ("tvonly", "")],
            [(4, "", None, visit_ts, received_ts)],
        )[1]
        == []
    )
    assert attribute(1, [make_exposure_record("", 9)], reports)[1] == []
    _, result = attribute(
        2,
        [
            make_exposure_record("", 1, "webonly"),
            make_exposure_record("", 1),
            make_exposure_record("", 1),
        ],
        reports,
    )
    assert result == [(1, "", visit_ts, datetime(1970, 1, 2), "tvonly")]


def test_attribution_unpersists_cached_data_even_if_batch_fails(
    spark, attribute, monkeypatch
):
    get_persistent_rdds = spark.sparkContext._jsc.getPersistentRDDs
    initial_rdd_ids = set(get_persistent_rdds())
    attribute(0, [make_exposure_record("H1", 1)], [visit(1, 2)])
    monkeypatch.setattr(
        attribution, "spread_join", Mock(side_effect=RuntimeError("stopped"))
    )
    with pytest.raises(Exception, match="stopped"):
        attribute(1, [make_exposure_record("H1", 0)], [visit(1, 3)])
    assert set(get_persistent_rdds()) <= initial_rdd_ids


def test_attribution_preserves_session_cache_config(spark, setting, attribute):
    setting(config_key := "spark.sql.inMemoryColumnarStorage.batchSize", "777")
    attribute(0, [make_exposure_record("H1", 1)], [visit(1, 2)])
    assert spark.conf.get(config_key) == "777"


def test_audience_reach(spark, folder, awkward, run_with_crashes):
    result = run_with_crashes(AudienceReach(spark, folder), "exposure_lines")
    assert_same_rows(
        tuples(result), sql_rows(awkward, streams_sql.STREAM_AUDIENCE_REACH)
    )


def test_lift_monitor(spark, folder, awkward, run_with_crashes):
    result = with_numeric_run_id(
        run_with_crashes(LiftMonitor(spark, folder), "lift_lines")
    )
    assert_same_rows(tuples(result), sql_rows(awkward, streams_sql.STREAM_LIFT_MONITOR))


def test_streamed_scores_equal_batch_scores(spark, folder, inputs, run_with_crashes):
    model_path = inputs.new_folder("forest")
    settings = ForestSettings(trees=5, max_depth=4)
    forest = fit_forest(
        inputs.table("prior_scores"), "probability_1", settings=settings
    ).save(model_path)
    result = run_with_crashes(HouseholdScores(spark, folder, model_path), "universe_b")
    expected = forest.score(
        prepare_model_rows(inputs.table("universe_b").select(ID_COLUMN, *COVARIATES))
    )
    assert sorted(tuples(result)) == sorted(tuples(expected))


def test_multi_file_parquet_table_can_be_streamed(spark, inputs, awkward, tmp_path):
    inputs.table("visits").repartition(3).write.parquet(
        str(tmp_path / "visits.parquet")
    )
    result = streams.stream_upsert_visits(spark, str(tmp_path))
    assert_same_rows(
        tuples(result), sql_rows(awkward, streams_sql.STREAM_UPSERT_VISITS)
    )


def test_running_job_output_is_readable_between_batches(
    spark, folder, inputs, tmp_path
):
    source = StreamInputDirectory(inputs, "visits", tmp_path)
    job = LatestVisits(spark, folder)
    query = job.start(source.stream(), every="100 milliseconds")
    try:
        counts = [job.read().count()]
        for batch_id in range(2):
            source.deliver(batch_id)
            query.processAllAvailable()
            counts.append(job.read().count())
    finally:
        query.stop()
    assert 0 == counts[0] < counts[1] < counts[2]
