"""Score a stream of household records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from hearthlift.columns import COVARIATES, ID_COLUMN
from hearthlift.models.forest import Forest
from hearthlift.operators.universe import prepare_model_rows
from hearthlift.sources.dataset import TYPED_HOUSEHOLD_SCHEMA
from hearthlift.streaming.job import StreamJob


class HouseholdScores(StreamJob):
    """Score each eligible record with an exported forest model and append it to a Parquet table exactly once."""

    def __init__(self, spark: SparkSession, folder: str, model_path: str):
        super().__init__(spark, folder)
        self.model_path = model_path
        self.path = f"{folder}/scores"

    def read(self) -> DataFrame:
        return self.spark.read.schema(f"{TYPED_HOUSEHOLD_SCHEMA}, ps double").parquet(
            self.path
        )

    def _writer(self, records_df: DataFrame) -> DataStreamWriter:
        scored_df = Forest.load(self.spark, self.model_path).score(
            prepare_model_rows(records_df.select(ID_COLUMN, *COVARIATES))
        )
        return scored_df.writeStream.format("parquet").option("path", self.path)
