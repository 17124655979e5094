"""Build small DataFrames from literal rows."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct
from pyspark.sql.types import ArrayType, StructType


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Like `createDataFrame`, but inlines the rows in the plan to avoid starting Python workers."""
    schema = StructType.fromDDL(ddl)
    structs = array(*(struct(*map(lit, row)).cast(schema) for row in rows))
    return spark.range(1, numPartitions=1).select(
        inline(structs.cast(ArrayType(schema)))
    )
