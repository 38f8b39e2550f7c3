"""Base class and sinks for checkpointed streaming jobs whose micro-batches may be replayed."""

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from hearthlift.sources.merge_table import MergeTable


class StreamJob(ABC):
    """Base class for streaming jobs that store their checkpoint and tables under one shared ``folder``.

    A job restarted on the same folder resumes from its checkpoint. Spark replays the in-flight micro-batch,
    and the tables skip batches they have already committed, so input is neither lost nor double-counted.
    No job sets a watermark, because late-arriving reports must always be counted.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval ``every`` ("5 minutes"). If unset, process available files and stop."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = self._writer(*streams).option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        return writer.trigger(**trigger).start()

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all available files and return the result."""
        self.start(*streams).awaitTermination()
        return self.read()

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the last completed micro-batch. Safe to call while the job runs."""

    @abstractmethod
    def _writer(self, *streams: DataFrame) -> DataStreamWriter:
        """Build the job's query plan and sink."""

    def _table(
        self,
        name: str,
        schema: str,
        combine: Callable[[DataFrame], DataFrame],
        part: str | None = None,
    ) -> MergeTable:
        return MergeTable(
            self.spark, f"{self.folder}/{name}", schema, combine, part=part
        )


def foreach_batch_sink(
    stream_df: DataFrame, process_batch: Callable[[str, DataFrame], object]
) -> DataStreamWriter:
    """Build a sink that passes each micro-batch to ``process_batch`` with a name that is stable across replays."""
    return stream_df.writeStream.foreachBatch(
        lambda batch_df, batch_id: process_batch(f"batch-{batch_id}", batch_df)
    )


def upsert_sink(aggregates_df: DataFrame, table: MergeTable) -> DataStreamWriter:
    """Build a sink that upserts the updated rows of a streaming aggregation into ``table``."""

    def upsert_batch(batch_name: str, batch_df: DataFrame) -> None:
        if table.has_batch(batch_name):
            # A replayed batch must still be evaluated so that Spark commits its state.
            batch_df.write.save(format="noop", mode="append")
        else:
            table.merge(batch_name, batch_df)

    return foreach_batch_sink(aggregates_df, upsert_batch).outputMode("update")
