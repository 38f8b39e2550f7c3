"""Household tables maintained incrementally by upserting each delivery, instead of by full rebuilds."""

from collections.abc import Mapping, Sequence
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from hearthlift.columns import CHANNELS, COVARIATES, ID_COLUMN
from hearthlift.functions.expressions import any_flag, named, text
from hearthlift.operators.exposure import aggregate_channel_flags
from hearthlift.operators.skew import spread_join
from hearthlift.operators.universe import current_records, union_complete_rows
from hearthlift.sources import storage
from hearthlift.sources.dataset import SOURCES, RAW_HOUSEHOLD_SCHEMA
from hearthlift.sources.layouts import EXPOSURE_FEED
from hearthlift.sources.merge_table import MergeTable


class CurrentUniverse:
    """The latest record per household. On timestamp ties, the source listed last takes precedence."""

    def __init__(
        self, spark: SparkSession, path: str, sources: Sequence[str] = SOURCES
    ):
        schema = (
            f"{RAW_HOUSEHOLD_SCHEMA}, refreshed_ts timestamp_ntz, source_name string"
        )
        self.sources = sources
        self.table = MergeTable(
            spark, path, schema, partial(current_records, precedence=sources)
        )

    def merge(self, source_name: str, records_df: DataFrame) -> None:
        """Upsert household records. Merges are idempotent and order-independent."""
        if source_name not in self.sources:
            raise ValueError(f"{source_name} is not one of {', '.join(self.sources)}")
        valid_df = union_complete_rows([records_df], also=["refreshed_ts"]).filter(
            f"{ID_COLUMN} IS NOT NULL"
        )
        self.table.merge(
            storage.make_unique_name(source_name),
            valid_df.select("*", *named(source_name=text(source_name))),
        )

    def read(self) -> DataFrame:
        return self.table.read()


class CurrentExposure:
    """The exposure table for a fixed universe, with each household's first delivery timestamp.

    A new path is initialized from ``universe`` with all flags 0. An existing path resumes from its stored state.
    """

    FLAGS = (*CHANNELS, "exposurestatus")

    def __init__(self, path: str, universe: DataFrame):
        flag_schema = ", ".join(f"{name} int" for name in self.FLAGS)
        schema = (
            f"{RAW_HOUSEHOLD_SCHEMA}, {flag_schema}, first_delivered_ts timestamp_ntz"
        )
        self.table = MergeTable(universe.sparkSession, path, schema, self._combine)
        default_columns = named(
            **dict.fromkeys(self.FLAGS, "0"),
            first_delivered_ts="CAST(NULL AS TIMESTAMP_NTZ)",
        )
        stored_df = self.table.merge(
            "universe", universe.select(ID_COLUMN, *COVARIATES, *default_columns)
        )
        self._universe = stored_df.select(ID_COLUMN, *COVARIATES)

    def merge(self, deliveries: Mapping[str, DataFrame]) -> None:
        """Merge each named delivery of feed lines. Previously merged names are skipped without reading their data."""
        for name, lines_df in deliveries.items():
            flags_df = aggregate_channel_flags(
                EXPOSURE_FEED.accepted(lines_df), first_delivered_ts="min(delivered_ts)"
            )
            updates_df = spread_join(self._universe, flags_df, ID_COLUMN).select(
                "*", *named(exposurestatus=any_flag(CHANNELS))
            )
            self.table.merge(f"delivery-{name}", updates_df)

    def read(self) -> DataFrame:
        return self.table.read()

    @classmethod
    def _combine(cls, df: DataFrame) -> DataFrame:
        flag_aggs = {name: f"max({name})" for name in cls.FLAGS}
        return df.groupBy(ID_COLUMN, *COVARIATES).agg(
            *named(**flag_aggs, first_delivered_ts="min(first_delivered_ts)")
        )


def split_by_delivery_time(
    lines_df: DataFrame, num_batches: int = 3
) -> dict[str, DataFrame]:
    """Split a backlog of feed lines into equal-length ``delivered_ts`` intervals, named by their bounds."""
    min_ts, max_ts = lines_df.selectExpr(
        "min(delivered_ts)", "max(delivered_ts)"
    ).first()
    if min_ts is None:
        return {}
    bounds = [
        min_ts + (max_ts - min_ts) // num_batches * i for i in range(num_batches)
    ] + [max_ts]
    deliveries = {}
    for batch_number, (start, end) in enumerate(pairwise(bounds), 1):
        end_operator = "<=" if batch_number == num_batches else "<"
        predicate = f"delivered_ts >= TIMESTAMP_NTZ '{start}' AND delivered_ts {end_operator} TIMESTAMP_NTZ '{end}'"
        deliveries[
            f"{batch_number}-{start:%Y%m%dT%H%M%S.%f}-{end:%Y%m%dT%H%M%S.%f}"
        ] = lines_df.filter(predicate)
    return deliveries
