"""Data profiling and freshness metrics. Sketches keep aggregation state small for any group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    struct,
    trunc,
    unix_millis,
    when,
    xxhash64,
)

from rowtide.functions.times import HOUR_MS, utc_day
from rowtide.operators.frequent import find_frequent_values

# Each HyperLogLog (HLL) sketch has 2**14 registers: 8 KB, for a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14
# The relative rank error of an approximate percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 1_000


def daily_buyer_sketches(orders: DataFrame) -> DataFrame:
    """Build a mergeable HLL sketch of the distinct buyers for each UTC day."""
    valid_df = orders.dropna(subset=["customer_id", "order_date"])
    return valid_df.groupBy(utc_day("order_date").alias("day")).agg(
        hll_sketch_agg("customer_id", _HLL_LG_CONFIG_K).alias("buyers")
    )


def active_customers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct buyers per day, week and month by merging the daily sketches."""
    period_starts_df = sketches.withColumns(
        {grain: trunc("day", grain) for grain in ("week", "month")}
    )
    periods_df = period_starts_df.unpivot(
        "buyers", ["day", "week", "month"], "grain", "period_start"
    )
    return periods_df.groupBy("grain", "period_start").agg(
        hll_sketch_estimate(hll_union_agg("buyers")).alias("active_customers")
    )


def compute_order_value_percentiles(orders: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 order values per UTC day, since outliers distort the average."""
    valid_df = orders.filter(col("amount").isNotNull())
    return valid_df.groupBy(utc_day("order_date").alias("order_date_day")).agg(
        count("*").alias("order_count"),
        *_approx_percentiles(col("amount"), p50=0.5, p90=0.9, p99=0.99),
    )


def compute_ingest_lag(bronze: DataFrame, overdue_ms: int = 3 * HOUR_MS) -> DataFrame:
    """Summarize the lag from event time to bronze ingestion, per ingestion day."""
    lag_ms = unix_millis("_ingested_at") - col("_cdc_ts_ms")
    timestamped_df = bronze.filter(col("_cdc_ts_ms").isNotNull())
    return timestamped_df.groupBy(utc_day("_ingested_at").alias("ingest_day")).agg(
        count("*").alias("event_count"),
        F.max(lag_ms).alias("max_lag_ms"),
        count_if(lag_ms > overdue_ms).alias("overdue_count"),
        *_approx_percentiles(lag_ms, p50_lag_ms=0.5, p99_lag_ms=0.99),
    )


def profile_columns(bronze: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute row, null and approximate distinct counts for each column, per ingestion day."""

    def build_profile(name: str) -> Column:
        # Hash first: HLL sketches don't support decimals or timestamps and skip empty strings.
        hashed = when(col(name).isNotNull(), xxhash64(name))
        return struct(
            lit(name).alias("column_name"),
            count("*").alias("row_count"),
            count_if(col(name).isNull()).alias("null_count"),
            hll_sketch_estimate(hll_sketch_agg(hashed, _HLL_LG_CONFIG_K)).alias(
                "approx_distinct"
            ),
        )

    events_by_day = bronze.groupBy(utc_day("_ingested_at").alias("ingest_day"))
    profiles_df = events_by_day.agg(
        array(*map(build_profile, columns)).alias("profiles")
    )
    return profiles_df.select("ingest_day", inline("profiles"))


def find_hot_keys(
    bronze: DataFrame, columns: Sequence[str], min_share: float = 0.005
) -> DataFrame:
    """Find key values that make up at least `min_share` of the log and skew merges and joins."""
    frequent_df = find_frequent_values(bronze, columns, min_share)
    return frequent_df.withColumnsRenamed(
        {"value": "key_value", "count": "approx_rows"}
    )


def _approx_percentiles(column: Column, **quantiles: float) -> list[Column]:
    """Return one aggregate column per named quantile, all computed from the same sketch."""
    percentiles = percentile_approx(
        column, list(quantiles.values()), _PERCENTILE_ACCURACY
    )
    return [percentiles[index].alias(name) for index, name in enumerate(quantiles)]
