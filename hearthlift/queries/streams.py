"""Queries that run a streaming job over all available data and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from hearthlift.queries.inputs import Inputs
from hearthlift.sources.dataset import with_numeric_run_id
from hearthlift.sources.layouts import EXPOSURE_FEED, LIFT_REPLICATES
from hearthlift.streaming.arrivals import read_record_stream, read_table_stream
from hearthlift.streaming.attribution import AttributedVisits
from hearthlift.streaming.monitors import AudienceReach, LiftMonitor
from hearthlift.streaming.scoring import HouseholdScores
from hearthlift.streaming.visits import DailyVisits, LatestVisits, Responders


def stream_upsert_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest report for each visit.

    Returns one row per ``visit_id``. All columns, including ``qualifies``, come from the last report received.
    """
    inputs = Inputs(spark, data_dir)
    return LatestVisits(spark, inputs.new_folder("latest_visits")).catch_up(
        read_table_stream(inputs, "visits")
    )


def stream_responders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a table of responding households with their exposure status and earliest visit.

    Returns one row per universe household with a qualifying report. Later revisions never remove a household.
    """
    inputs = Inputs(spark, data_dir)
    job = Responders(
        spark, inputs.new_folder("responders"), inputs.described(), inputs.feeds()
    )
    return job.catch_up(read_table_stream(inputs, "visits"))


def stream_daily_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain daily counts of qualifying visits and visiting households by exposure status.

    Returns one row per date and exposure status. Late reports count toward their visit date with no cutoff, and
    duplicates are ignored.
    """
    inputs = Inputs(spark, data_dir)
    job = DailyVisits(spark, inputs.new_folder("daily_visits"), inputs.feeds())
    return job.catch_up(read_table_stream(inputs, "visits"))


def stream_attributed_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute visits to a preceding exposure, regardless of the order in which the events arrive.

    Returns one row per qualifying visit, with the timestamp and channel of the household's first exposure.
    """
    inputs = Inputs(spark, data_dir)
    feeds_df = read_record_stream(spark, inputs.unpack("exposure_lines"), EXPOSURE_FEED)
    return AttributedVisits(spark, inputs.new_folder("attribution")).catch_up(
        feeds_df, read_table_stream(inputs, "visits")
    )


def stream_audience_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain exact audience reach per channel and market.

    Returns one row per channel and ``dma`` in the feeds, with a running count of distinct ids.
    """
    inputs = Inputs(spark, data_dir)
    feeds_df = read_record_stream(spark, inputs.unpack("exposure_lines"), EXPOSURE_FEED)
    return AudienceReach(spark, inputs.new_folder("audience_reach")).catch_up(feeds_df)


def stream_lift_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track progress and lift summary statistics for each Monte Carlo run.

    Returns one row per run. Malformed lines are skipped without failing the stream.
    """
    inputs = Inputs(spark, data_dir)
    replicates_df = read_record_stream(
        spark, inputs.unpack("lift_lines"), LIFT_REPLICATES
    )
    return with_numeric_run_id(
        LiftMonitor(spark, inputs.new_folder("lift_monitor")).catch_up(replicates_df)
    )


def stream_score_households(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score ``universe_b`` records as they arrive, using a previously exported random forest.

    Returns one row per record with an id and parseable covariates, including duplicates. Scores match those from
    batch scoring.
    """
    inputs = Inputs(spark, data_dir)
    job = HouseholdScores(
        spark, inputs.new_folder("household_scores"), inputs.exported_forest()
    )
    return job.catch_up(read_table_stream(inputs, "universe_b"))
