"""Column helpers shared by the corpus operators."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from hearthlift.llm.arrays import chunk_texts
from hearthlift.sources.storage import make_unique_name


def clean_text(text_col: str) -> Column:
    """Cast a column to string, replacing invalid UTF-8 with U+FFFD and nulls with empty strings."""
    return F.coalesce(F.make_valid_utf8(F.col(text_col).cast("string")), F.lit(""))


def make_text_udf(
    func: Callable[..., pa.Array], return_type: DataType | str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` to size-bounded chunks of whole texts and any additional columns."""

    def apply_in_chunks(*columns: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(*(column[chunk] for column in columns))
                for chunk in chunk_texts(columns[0])
            ]
        )

    # The UDF is deterministic; marking it otherwise only stops Spark from re-evaluating it for filters on its output.
    return F.arrow_udf(apply_in_chunks, return_type).asNondeterministic()


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of a struct as a top-level column, evaluating the struct only once."""
    temp_col = make_unique_name("record")
    struct_df = df.withColumn(temp_col, struct_col)
    return struct_df.withColumns(
        {
            field: F.col(temp_col)[field]
            for field in struct_df.schema[temp_col].dataType.names
        }
    ).drop(temp_col)
