"""Heavy-hitter detection: finding the values that account for a large fraction of a column."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, pmod, xxhash64

_SKETCH_CAPACITY = 16_384


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], min_fraction: float
) -> DataFrame:
    """Return exact counts of the values in at least `min_fraction` of a column's non-null rows.

    Counting every value would shuffle all distinct values. Instead, a first pass counts a fixed
    number of hash buckets, and a second pass counts only the values in buckets large enough to
    contain a frequent value.

    Args:
        columns: Columns of the same type, each counted independently.

    Returns:
        `column_name`, `value` and `count`.
    """
    unpivoted = df.unpivot([], list(columns), "column_name", "value").dropna()
    unpivoted = unpivoted.withColumn(
        "slot", pmod(xxhash64("value"), lit(_SKETCH_CAPACITY))
    )
    total = F.sum("count").over(Window.partitionBy("column_name"))
    is_frequent = col("count") / col("total") >= min_fraction

    bucket_counts = (
        unpivoted.groupBy("column_name", "slot").count().withColumn("total", total)
    )
    # At most 1 / min_fraction buckets per column can qualify, which bounds the broadcast size.
    frequent_buckets = broadcast(bucket_counts.filter(is_frequent).drop("count"))
    candidates = unpivoted.join(frequent_buckets, ["column_name", "slot"])
    value_counts = candidates.groupBy("column_name", "value", "total").count()
    return value_counts.filter(is_frequent).drop("total")
