"""Queries for approximate aggregates, customer clustering and ML models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_millis, when

from rowtide.entities import ORDERS
from rowtide.functions.times import utc_day
from rowtide.learning import segments
from rowtide.learning.deletion_risk import DeletionRiskModel, label_create_events
from rowtide.learning.forecast import forecast_revenue
from rowtide.plans import monitoring
from rowtide.plans.accounts import find_linked_accounts
from rowtide.plans.gold import compute_daily_revenue
from rowtide.queries.shared import (
    LOG_TABLES,
    WEEK_4,
    union_entity_results,
    current,
    read_entity_tables,
)
from rowtide.sources.datasets import read_table
from rowtide.storage.lake import Lake
from rowtide.storage.scratch import materialize


def approx_active_customers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate distinct buyers per day, week and month from stored daily sketches.

    Daily distinct counts are not additive, but their sketches can be merged.
    """
    sketch_table = Lake.scratch(spark).table("gold", "daily_buyer_sketches")
    sketch_table.replace(
        monitoring.daily_buyer_sketches(current(spark, sf_dir, ORDERS))
    )
    return monitoring.active_customers(sketch_table.read())


def approx_order_value_percentiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of order values per day."""
    return monitoring.compute_order_value_percentiles(current(spark, sf_dir, ORDERS))


def approx_ingest_lag(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the ingestion lag from source change to bronze, per table and day.

    A change is overdue if its lag exceeds the three-hour interval between runs.
    """
    logs = read_entity_tables(spark, sf_dir, LOG_TABLES)
    return union_entity_results(
        {
            entity: monitoring.compute_ingest_lag(log_df)
            for entity, log_df in logs.items()
        }
    )


def approx_hot_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the order and customer keys that each account for at least 0.5% of the order log.

    These hot keys cause data skew in merges and joins.
    """
    return monitoring.find_hot_keys(
        read_table(spark, sf_dir, "order_log"), ["order_id", "customer_id"]
    )


HOT_KEYS_SQL = """
    SELECT column_name, key_value, count(*) AS approx_rows
    FROM order_log UNPIVOT (key_value FOR column_name IN (order_id, customer_id))
    GROUP BY 1, 2 QUALIFY approx_rows * 200 >= sum(approx_rows) OVER (PARTITION BY column_name)"""


def bronze_column_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return row, null and approximate distinct counts per bronze column and ingestion day.

    A sudden shift in these metrics reveals an upstream change before any data quality check fails.
    """
    profiles = {
        entity: monitoring.profile_columns(
            log_df, [entity.key, *entity.values, "_cdc_op"]
        )
        for entity, log_df in read_entity_tables(spark, sf_dir, LOG_TABLES).items()
    }
    return union_entity_results(profiles)


def linked_customer_accounts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find groups of customer accounts connected by reassigned orders.

    Accounts in the same group are likely to be duplicates or to have been merged.
    """
    return find_linked_accounts(read_table(spark, sf_dir, "order_log"))


def daily_revenue_forecast(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Forecast daily revenue for two weeks, starting on the latest ingestion date.

    The forecast extrapolates the trend and day-of-week seasonality of all complete days.
    """
    (last_ingest_date,) = (
        read_table(spark, sf_dir, "order_log")
        .agg(utc_day(F.max("_ingested_at")))
        .first()
    )
    daily_revenue_df = compute_daily_revenue(current(spark, sf_dir, ORDERS))
    return forecast_revenue(daily_revenue_df, lit(last_ingest_date).cast("date"))


def order_deletion_risk(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each created order's deletion risk with a saved model fit on the first three weeks.

    Weighted by amount, the scores estimate how much recent revenue is likely to be reversed. Orders
    in the `test` split are held out from training.
    """
    labeled_df = materialize(
        label_create_events(read_table(spark, sf_dir, "order_log"))
    )
    is_train = col("created_ms") < unix_millis(lit(WEEK_4))
    model_table = Lake.scratch(spark).table("models", "deletion_risk")
    DeletionRiskModel.fit(labeled_df.filter(is_train)).save(model_table)
    return labeled_df.select(
        "order_id",
        when(is_train, "train").otherwise("test").alias("split"),
        "was_deleted",
        DeletionRiskModel.load(model_table).risk().alias("risk"),
    )


def customer_segments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group customers into five segments by recency, order count and spend (RFM)."""
    return segments.segment_customers(current(spark, sf_dir, ORDERS))
