"""Attribute visits to prior exposures when both streams can arrive out of order."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from hearthlift.columns import ID_COLUMN
from hearthlift.execution import run_concurrently
from hearthlift.functions.expressions import named
from hearthlift.operators.exposure import get_timestamped_exposures
from hearthlift.operators.response import qualifying_visits
from hearthlift.operators.skew import spread_join
from hearthlift.streaming.job import StreamJob, foreach_batch_sink

VISIT_COLUMN_TYPES = {
    "visit_id": "bigint",
    ID_COLUMN: "string",
    "visit_ts": "timestamp_ntz",
}
EXPOSURE_COLUMN_TYPES = {"first_exposed_ts": "timestamp_ntz", "channel": "string"}

BUCKETS = 32

# Keep cache blocks small: a task that reads or writes cached rows holds up to 100 blocks in memory.
ROWS_PER_BLOCK = 1_000


class AttributedVisits(StreamJob):
    """Maintain a table of qualifying visits that began at or after their household's first exposure.

    A stream-stream join would keep every exposure and visit report in state and produce every pair per household.
    Instead, one table stores each household's first exposure and another stores visits. Each micro-batch joins new
    visits to stored exposures and new exposures to stored visits. A first exposure can only move earlier,
    so an attribution may be updated but is never retracted.

    Exposures are hash-partitioned by id, and ``buckets`` must not change for an existing folder. Each micro-batch
    scans the buckets for its ids once. Visits are partitioned by day and scanned only from the earliest new exposure on.
    """

    def __init__(self, spark: SparkSession, folder: str, buckets: int = BUCKETS):
        super().__init__(spark, folder)
        exposure_schema = _to_schema_ddl({ID_COLUMN: "string"} | EXPOSURE_COLUMN_TYPES)
        bucket_sql = f"pmod(xxhash64({ID_COLUMN}), {int(buckets)})"
        self.exposures = self._table(
            "exposures",
            exposure_schema,
            lambda rows: _get_earliest_exposures(rows, ID_COLUMN),
            part=bucket_sql,
        )
        self.visits = self._table(
            "visits",
            _to_schema_ddl(VISIT_COLUMN_TYPES),
            DataFrame.distinct,
            part=_epoch_day_sql("visit_ts"),
        )
        self.table = self._table(
            "attributed",
            _to_schema_ddl(VISIT_COLUMN_TYPES | EXPOSURE_COLUMN_TYPES),
            lambda rows: _get_earliest_exposures(rows, *VISIT_COLUMN_TYPES),
        )

    def read(self) -> DataFrame:
        return self.table.read()

    def _writer(self, feeds: DataFrame, visits: DataFrame) -> DataStreamWriter:
        visit_starts_df = (
            qualifying_visits(visits)
            .filter("visit_ts IS NOT NULL")
            .select(*VISIT_COLUMN_TYPES)
        )
        return foreach_batch_sink(
            get_timestamped_exposures(feeds).unionByName(
                visit_starts_df, allowMissingColumns=True
            ),
            self._attribute,
        )

    def _attribute(self, batch_name: str, events_df: DataFrame) -> None:
        # Micro-batches run in the stream's cloned session, so this does not affect the caller's config.
        events_df.sparkSession.conf.set(
            "spark.sql.inMemoryColumnarStorage.batchSize", ROWS_PER_BLOCK
        )
        # Filters are not pushed down to a micro-batch's sources, so persist to avoid rereading and parsing both on each use.
        with _persist_on_disk(events_df), _persist_on_disk(
            self._known_exposures(events_df)
        ) as stored_exposures_df:
            new_exposures_df, new_visits_df = run_concurrently(
                self.spark,
                lambda: self.exposures.merge(
                    batch_name,
                    _filter_earlier_exposures(
                        stored_exposures_df, events_df.filter("channel IS NOT NULL")
                    ),
                ),
                lambda: self.visits.merge(
                    batch_name,
                    events_df.filter("channel IS NULL").select(*VISIT_COLUMN_TYPES),
                ),
            )
            [min_exposure_day] = new_exposures_df.selectExpr(
                _epoch_day_sql("min(first_exposed_ts)")
            ).first()
            later_visits_df = self.visits.scan(
                lambda day: min_exposure_day is not None and day >= min_exposure_day
            )
            candidates_df = spread_join(later_visits_df, new_exposures_df, ID_COLUMN)
            if not stored_exposures_df.isEmpty():
                candidates_df = candidates_df.unionByName(
                    spread_join(new_visits_df, stored_exposures_df, ID_COLUMN)
                )
            self.table.merge(
                batch_name, candidates_df.filter("visit_ts >= first_exposed_ts")
            )

    def _known_exposures(self, events_df: DataFrame) -> DataFrame:
        """Return stored exposures for the batch's households, skipping the id shuffle if their buckets are empty."""
        buckets = self.exposures.parts_of(events_df)
        stored_df = self.exposures.scan(lambda bucket: bucket in buckets)
        return (
            stored_df
            if stored_df.isEmpty()
            else stored_df.join(
                events_df.select(ID_COLUMN).distinct(), ID_COLUMN, "left_semi"
            )
        )


@contextmanager
def _persist_on_disk(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame on executor disks to avoid recomputation, and unpersist it on exit."""
    try:
        yield rows.persist(StorageLevel.DISK_ONLY)
    finally:
        rows.unpersist()


def _filter_earlier_exposures(known: DataFrame, lines: DataFrame) -> DataFrame:
    """Keep only new or earlier first exposures, so a hot key's visits are not reprocessed on every exposure."""
    exposure_sql = f"struct({', '.join(EXPOSURE_COLUMN_TYPES)})"
    known = known.select(*named(known_id=ID_COLUMN, known=exposure_sql))
    return _get_earliest_exposures(lines, ID_COLUMN).join(
        known,
        F.expr(f"{ID_COLUMN} = known_id AND known <= {exposure_sql}"),
        "left_anti",
    )


def _epoch_day_sql(timestamp_sql: str) -> str:
    return f"unix_date(date({timestamp_sql}))"


def _get_earliest_exposures(rows: DataFrame, *key: str) -> DataFrame:
    """Return the earliest exposure per key, breaking ties alphabetically by channel."""
    return (
        rows.groupBy(*key)
        .agg(*named(first=f"min(struct({', '.join(EXPOSURE_COLUMN_TYPES)}))"))
        .select(*key, "first.*")
    )


def _to_schema_ddl(columns: dict[str, str]) -> str:
    return ", ".join(f"{name} {sql_type}" for name, sql_type in columns.items())
