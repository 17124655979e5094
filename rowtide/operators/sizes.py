"""DataFrame size estimates based on file statistics, obtained without running a Spark job."""

from pyspark.sql import DataFrame

# Spark's minimum input split size.
_MIN_SPLIT_BYTES = 4 * 2**20
_MIN_TASK_BYTES = 2**17


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate.

    The estimate accounts for column and partition pruning, but not for row filters.
    """
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def can_broadcast(df: DataFrame) -> bool:
    """Whether the estimate is within `spark.sql.autoBroadcastJoinThreshold`."""
    return (
        estimate_size_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a batch ahead of expensive work if its files are too small to use all cores.

    Messages compress so well that a single small file can take many seconds to parse.
    """
    if df.isStreaming:
        return df
    size_bytes = estimate_size_bytes(df)
    num_splits = size_bytes // _MIN_SPLIT_BYTES + 1
    num_partitions = min(
        size_bytes // _MIN_TASK_BYTES, df.sparkSession.sparkContext.defaultParallelism
    )
    return df.repartition(num_partitions) if num_partitions >= 2 * num_splits else df
