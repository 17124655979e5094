"""Latest-record and top-k selection."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, desc_nulls_last, row_number


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the top row for each key by descending `order_by`, with nulls last.

    Spark plans the `row_number() == 1` filter as a group limit on both sides of the shuffle. Each
    task emits at most one row per key, so a hot key costs no more than any other.
    """
    window = Window.partitionBy(*keys).orderBy(*map(desc_nulls_last, order_by))
    ranked = df.withColumn("_rank", row_number().over(window))
    return ranked.filter(col("_rank") == 1).drop("_rank")


def get_top_k_distinct(df: DataFrame, order_by: Sequence[str], k: int) -> DataFrame:
    """Return the top `k` distinct rows by descending `order_by`.

    The first sort column must not be null. Only rows with one of its top `k` values can qualify,
    so only those rows are deduplicated.
    """
    if k == 1:
        return df.orderBy(*map(desc, order_by)).limit(1)
    leading_col = order_by[0]
    top_values = df.select(leading_col).distinct().orderBy(desc(leading_col)).limit(k)
    candidates = df.filter(
        col(leading_col) >= top_values.agg(F.min(leading_col)).scalar()
    )
    return candidates.distinct().orderBy(*map(desc, order_by)).limit(k)
