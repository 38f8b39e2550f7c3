"""Read and write the catalog tables that jobs use as inputs and outputs."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from hearthlift.columns import ID_COLUMN
from hearthlift.sources.storage import check_safe_to_overwrite


def read_table(
    spark: SparkSession, source: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Read a catalog table or view by name, or a Parquet path if ``source`` contains a slash."""
    df = spark.read.parquet(source) if "/" in source else spark.table(source)
    if columns is None:
        return df
    available_columns = {name.lower() for name in df.columns}
    missing_columns = [
        name for name in columns if name.lower() not in available_columns
    ]
    if missing_columns:
        raise ValueError(f"{source} lacks the columns {', '.join(missing_columns)}")
    return df.select(*columns)


@dataclass(frozen=True)
class ExternalTable:
    """An external Parquet table, registered in the catalog and stored at a user-specified path.

    With ``bucketed``, the table is bucketed by household id to avoid a shuffle when joining on that key. It uses one
    bucket per shuffle partition, because Spark ignores bucketing if the other side of the join has more partitions.
    """

    name: str
    path: str
    bucketed: bool = False

    def overwrite(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and return the saved table."""
        spark, writer = df.sparkSession, df.write
        check_safe_to_overwrite(spark, self.path)
        if self.bucketed:
            num_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
            writer = df.repartition(num_buckets, ID_COLUMN).write.bucketBy(
                num_buckets, ID_COLUMN
            )
        writer.saveAsTable(
            self.name, format="parquet", mode="overwrite", path=self.path
        )
        return spark.table(self.name)

    def register(self, spark: SparkSession) -> None:
        """Register files from a previous session in the catalog. Raise if the name already refers to other files."""
        if not spark.catalog.tableExists(self.name):
            spark.catalog.createTable(self.name, path=self.path, source="parquet")
        elif set(spark.table(self.name).inputFiles()) != set(
            spark.read.parquet(self.path).inputFiles()
        ):
            raise ValueError(f"The table {self.name} holds other data than {self.path}")
