"""Queries on campaign exposure, audiences and reach."""

from pyspark.sql import DataFrame, SparkSession

from hearthlift.operators import exposure
from hearthlift.plans.households import run_audience_export, run_exposure
from hearthlift.plans.incremental import CurrentExposure, split_by_delivery_time
from hearthlift.queries.inputs import Inputs


def label_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add channel exposure flags to each universe row, and save the result as a table and as CSV.

    Adds a 0/1 flag per channel, and ``exposurestatus`` for exposure on any channel. Several flags may be
    set, and feed ids outside the universe add no rows.
    """
    inputs = Inputs(spark, data_dir)
    universe = inputs.saved_universe()
    feeds = inputs.unpack("exposure_lines")
    return run_exposure(
        spark,
        universe,
        feeds,
        inputs.new_table("exposure"),
        inputs.new_folder("exposure_csv"),
    ).rows


def audience_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lines and households per channel, with their match rate against the universe.

    Returns one row per channel and one for ``any``. A low ``match_rate`` means that lift represents only a small
    part of that audience.
    """
    inputs = Inputs(spark, data_dir)
    return exposure.audience_sizes(inputs.feeds(), inputs.described())


def audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count households per channel combination, to check whether the feeds are mutually exclusive.

    Returns one row per combination observed in the feeds, including ids outside the universe.
    """
    return exposure.audience_overlap(Inputs(spark, data_dir).feeds())


def exclusive_audiences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each exposed household to exactly one audience, and write the result partitioned by audience.

    A household seen in more than one channel is assigned to ``tvandweb``. Its first and last exposure are the
    minimum and maximum of its valid timestamps, or null if it has none.
    """
    inputs = Inputs(spark, data_dir)
    return run_audience_export(inputs.feeds(), inputs.new_folder("audiences")).rows


def cumulative_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily cumulative reach per audience.

    Returns one row per audience (including ``any``) and date on which it gained households. A flattening curve
    means that further adverts mostly reach households that were already exposed.
    """
    return exposure.cumulative_reach(Inputs(spark, data_dir).feeds())


def approx_market_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct households per channel and market, with totals, without shuffling any ids.

    A null channel or market marks a total. ``line_count`` is exact, and ``households`` has a standard error of
    about 0.8%.
    """
    return exposure.approx_reach(Inputs(spark, data_dir).feeds())


def merge_exposure_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally merge feed deliveries into an initially unexposed universe, one time interval per batch.

    Returns the rows of ``label_exposure``, plus ``first_delivered_ts``: the delivery time of the household's
    first feed line.
    """
    inputs = Inputs(spark, data_dir)
    current_exposure = CurrentExposure(
        inputs.new_folder("current_exposure"), inputs.universe()
    )
    current_exposure.merge(split_by_delivery_time(inputs.table("exposure_lines")))
    return current_exposure.read()
