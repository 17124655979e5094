"""Dashboard time series built from the silver and gold layers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_sub,
    explode,
    lag,
    lead,
    sequence,
    trunc,
    when,
)

from rowtide.functions.numbers import MONEY_TOTAL_TYPE, money_or_zero, money_sum
from rowtide.functions.times import utc_day


def compute_revenue_trend(daily_revenue: DataFrame) -> DataFrame:
    """Return gap-filled daily revenue with 7-day rolling, cumulative and week-over-week metrics.

    The windows are unpartitioned, but the series has one row per day regardless of order volume.
    """
    day = col("order_date_day")
    revenue = col("total_revenue")
    day_window = Window.orderBy(day)

    # Fill date gaps by expanding each observed day up to the day before the next observed one.
    range_end = coalesce(date_sub(lead(day).over(day_window), 1), day)
    date_ranges_df = daily_revenue.filter(day.isNotNull()).withColumn(
        "covered", sequence(day, range_end)
    )
    is_observed = col("calendar_day") == day
    gap_filled_df = date_ranges_df.withColumn(
        "calendar_day", explode("covered")
    ).select(
        col("calendar_day").alias("order_date_day"),
        when(is_observed, col("total_orders")).otherwise(0).alias("total_orders"),
        money_or_zero(when(is_observed, revenue)).alias("total_revenue"),
    )

    metrics = {
        "revenue_7d": F.sum(revenue).over(day_window.rowsBetween(-6, 0)),
        "revenue_to_date": F.sum(revenue).over(
            day_window.rowsBetween(Window.unboundedPreceding, 0)
        ),
        "week_change": revenue - lag(revenue, 7).over(day_window),
    }
    return gap_filled_df.withColumns(
        {name: value.cast(MONEY_TOTAL_TYPE) for name, value in metrics.items()}
    )


def compute_cohort_revenue(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Aggregate active customers, orders and revenue by signup cohort and order month."""
    cohorts_df = customers.filter(col("join_date").isNotNull()).select(
        "customer_id", trunc(utc_day("join_date"), "month").alias("join_month")
    )
    # Pre-aggregate to one row per customer and month so a large account can't skew the join.
    customer_months_df = (
        orders.filter(col("order_date").isNotNull())
        .groupBy(
            "customer_id", trunc(utc_day("order_date"), "month").alias("order_month")
        )
        .agg(count("*").alias("orders"), F.sum("amount").alias("revenue"))
    )
    activity_df = (
        customer_months_df.join(cohorts_df, "customer_id")
        .groupBy("join_month", "order_month")
        .agg(
            count("*").alias("active_customers"),
            F.sum("orders").alias("total_orders"),
            money_sum("revenue").alias("total_revenue"),
        )
    )
    cohort_sizes_df = cohorts_df.groupBy("join_month").agg(
        count("*").alias("cohort_size")
    )
    return activity_df.join(cohort_sizes_df, "join_month").select(
        "join_month",
        "order_month",
        "cohort_size",
        "active_customers",
        "total_orders",
        "total_revenue",
    )
