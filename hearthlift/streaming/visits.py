"""Streaming jobs that handle duplicate, revised and late-arriving visit reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from hearthlift.columns import ID_COLUMN
from hearthlift.functions.expressions import explode_rows, flag, named
from hearthlift.operators.exposure import get_exposed_ids
from hearthlift.operators.response import (
    latest_reports,
    is_qualifying_visit,
    qualifying_visits,
)
from hearthlift.operators.skew import spread_join
from hearthlift.sources.dataset import VISIT_SCHEMA
from hearthlift.sources.storage import materialize
from hearthlift.streaming.job import StreamJob, foreach_batch_sink


class LatestVisits(StreamJob):
    """Maintain the latest report for each visit. A revision can disqualify a previously qualifying visit."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = self._table("visits", VISIT_SCHEMA, latest_reports)

    def read(self) -> DataFrame:
        return self.table.read().select(
            "*", *named(qualifies=flag(is_qualifying_visit()))
        )

    def _writer(self, visits: DataFrame) -> DataStreamWriter:
        return foreach_batch_sink(visits, self.table.merge)


class Responders(StreamJob):
    """Track universe households that made a qualifying visit, with their exposure status and earliest timestamps."""

    def __init__(
        self, spark: SparkSession, folder: str, universe: DataFrame, feeds: DataFrame
    ):
        super().__init__(spark, folder)
        self.households = (
            universe.select(ID_COLUMN)
            .distinct()
            .join(get_exposed_ids(feeds), ID_COLUMN, "left")
            .fillna(0, ["exposed"])
        )
        schema = f"{ID_COLUMN} string, exposed int, first_visit_ts timestamp_ntz, first_received_ts timestamp_ntz"
        self.table = self._table(
            "responders", schema, lambda df: self._earliest(df, ID_COLUMN, "exposed")
        )

    def read(self) -> DataFrame:
        return self.table.read()

    def _writer(self, visits: DataFrame) -> DataStreamWriter:
        households_df = materialize(self.households)
        visit_times_df = qualifying_visits(visits).select(
            ID_COLUMN,
            *named(first_visit_ts="visit_ts", first_received_ts="received_ts"),
        )

        def upsert_batch(batch_name: str, batch_df: DataFrame) -> None:
            self.table.merge(
                batch_name,
                self._earliest(batch_df, ID_COLUMN).join(households_df, ID_COLUMN),
            )

        return foreach_batch_sink(visit_times_df, upsert_batch)

    @staticmethod
    def _earliest(df: DataFrame, *key_cols: str) -> DataFrame:
        agg_exprs = named(
            first_visit_ts="min(first_visit_ts)",
            first_received_ts="min(first_received_ts)",
        )
        return df.groupBy(*key_cols).agg(*agg_exprs)


class DailyVisits(StreamJob):
    """Maintain distinct counts of qualifying visits and visiting households per day and exposure status.

    A ledger table, partitioned by day, records the visit and household ids already counted. Each micro-batch scans
    only the affected partitions, inserts unseen ids and increments the counts accordingly.
    """

    DAY = ("visit_date", "exposed")

    def __init__(self, spark: SparkSession, folder: str, feeds: DataFrame):
        super().__init__(spark, folder)
        self.feeds = feeds
        key_schema = "visit_date date, exposed int"
        ledger_schema = f"{key_schema}, is_visit boolean, member string"
        self.ledger = self._table(
            "ledger", ledger_schema, DataFrame.distinct, part="unix_date(visit_date)"
        )
        self.table = self._table(
            "days", f"{key_schema}, visit_count bigint, households bigint", self._add_up
        )

    def read(self) -> DataFrame:
        return self.table.read()

    def _writer(self, visits: DataFrame) -> DataStreamWriter:
        exposed_df = materialize(get_exposed_ids(self.feeds))
        dated_visits_df = qualifying_visits(visits).select(
            "visit_id", ID_COLUMN, *named(visit_date="date(visit_ts)")
        )

        def update_counts(batch_name: str, batch_df: DataFrame) -> None:
            inserted_df = self.ledger.merge(
                batch_name, self._new_members(batch_df, exposed_df)
            )
            increments = named(
                visit_count=flag("is_visit"), households=flag("NOT is_visit")
            )
            self.table.merge(batch_name, inserted_df.select(*self.DAY, *increments))

        return foreach_batch_sink(
            dated_visits_df.filter("visit_date IS NOT NULL"), update_counts
        )

    def _new_members(self, batch_df: DataFrame, exposed_df: DataFrame) -> DataFrame:
        flagged_df = spread_join(batch_df, exposed_df, ID_COLUMN, "left").fillna(
            0, ["exposed"]
        )
        exploded_ids = explode_rows(
            [
                {"is_visit": "true", "member": "string(visit_id)"},
                {"is_visit": "false", "member": ID_COLUMN},
            ]
        )
        members_df = flagged_df.select(*self.DAY, exploded_ids).distinct()
        affected_days = self.ledger.parts_of(batch_df)
        return members_df.join(
            self.ledger.scan(lambda day: day in affected_days),
            members_df.columns,
            "left_anti",
        )

    @classmethod
    def _add_up(cls, df: DataFrame) -> DataFrame:
        return df.groupBy(*cls.DAY).agg(
            *named(visit_count="sum(visit_count)", households="sum(households)")
        )
