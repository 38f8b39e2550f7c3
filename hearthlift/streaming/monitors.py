"""Running metrics over text file streams, maintained as streaming aggregations in Spark's state store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from hearthlift.columns import ID_COLUMN
from hearthlift.functions.expressions import named
from hearthlift.operators.replicates import ITERATION
from hearthlift.streaming.job import StreamJob, upsert_sink


class AudienceReach(StreamJob):
    """Maintain an exact count of distinct households per channel and market.

    State holds one entry per channel, market and id, so use the RocksDB state store for large feeds.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = self._table(
            "reach", "channel string, dma string, households bigint", self._add_up
        )

    def read(self) -> DataFrame:
        return self.table.read()

    def _writer(self, feeds: DataFrame) -> DataStreamWriter:
        # dropDuplicates would shuffle every row of a hot key to one task; groupBy does a partial aggregation first.
        # The batch timestamp is checkpointed, and a key is new if its first and last batch timestamps are equal.
        seen_keys_df = (
            feeds.select(
                "channel", "dma", ID_COLUMN, *named(batch_time="current_timestamp()")
            )
            .groupBy("channel", "dma", ID_COLUMN)
            .agg(*named(first_seen="min(batch_time)", last_seen="max(batch_time)"))
        )
        new_households_df = seen_keys_df.filter("first_seen = last_seen").selectExpr(
            "channel", "dma", "1 AS households"
        )
        return upsert_sink(new_households_df, self.table)

    @staticmethod
    def _add_up(df: DataFrame) -> DataFrame:
        return df.groupBy("channel", "dma").agg(*named(households="sum(households)"))


class LiftMonitor(StreamJob):
    """Track progress and lift statistics for each Monte Carlo run. State holds one small row per run."""

    FIGURES = {
        "replicates": ("bigint", "count(*)"),
        "minimum": ("double", "min(lift)"),
        "average": ("double", "avg(lift)"),
        "maximum": ("double", "max(lift)"),
        "std_dev": ("double", "stddev_samp(lift)"),
        "max_iteration": ("bigint", f"max({ITERATION})"),
    }

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        metrics_schema = ", ".join(
            f"{name} {sql_type}" for name, (sql_type, _) in self.FIGURES.items()
        )
        self.table = self._table(
            "runs", f"run_id string, {metrics_schema}", self._most_advanced
        )

    def read(self) -> DataFrame:
        return self.table.read()

    def _writer(self, replicates_df: DataFrame) -> DataStreamWriter:
        agg_exprs = named(
            **{name: aggregate for name, (_, aggregate) in self.FIGURES.items()}
        )
        return upsert_sink(replicates_df.groupBy("run_id").agg(*agg_exprs), self.table)

    @classmethod
    def _most_advanced(cls, df: DataFrame) -> DataFrame:
        agg_exprs = named(
            latest=f"max_by(struct({', '.join(cls.FIGURES)}), replicates)"
        )
        return df.groupBy("run_id").agg(*agg_exprs).select("run_id", "latest.*")
