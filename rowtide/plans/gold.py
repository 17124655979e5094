"""Gold-layer models and the BI extracts derived from them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, desc_nulls_last

from rowtide.functions.numbers import money_mean, money_sum
from rowtide.functions.times import utc_day, utc_midnight
from rowtide.operators.skew import lookup_join


def fact_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Enrich each silver order with its customer's current name, or null if none matches."""
    customer_names_df = customers.select("customer_id", "customer_name")
    return lookup_join(
        orders.drop("_cdc_ts_ms"), customer_names_df, ["customer_id"]
    ).select(
        "order_id",
        "customer_id",
        "customer_name",
        "amount",
        utc_day("order_date").alias("order_date"),
        "last_operation",
        "_ingested_at",
    )


def compute_daily_revenue(orders: DataFrame) -> DataFrame:
    """Aggregate orders, revenue and average order value per UTC day. Null dates form one group."""
    orders_by_day = orders.groupBy(utc_day("order_date").alias("order_date_day"))
    return orders_by_day.agg(*_build_order_aggregates("total_revenue"))


def customer_order_detail(fact_df: DataFrame) -> DataFrame:
    """Aggregate order count, total spend, average order value and last order date per customer."""
    return fact_df.groupBy("customer_id", "customer_name").agg(
        *_build_order_aggregates("total_spent"),
        F.max("order_date").alias("last_order_date")
    )


def by_day(daily_revenue: DataFrame, newest_first: bool = False) -> DataFrame:
    """Sort daily revenue by date. A null date sorts as the oldest."""
    return daily_revenue.orderBy("order_date_day", ascending=not newest_first)


def sort_by_spend(customer_detail: DataFrame) -> DataFrame:
    """Sort customer detail by total spend, descending."""
    return customer_detail.orderBy(
        desc_nulls_last("total_spent"), asc_nulls_last("customer_id")
    )


def cast_to_bi_types(daily_revenue: DataFrame) -> DataFrame:
    """Cast daily revenue columns for BI datasets that support neither date nor decimal types."""
    return daily_revenue.select(
        utc_midnight("order_date_day").alias("order_date_day"),
        "total_orders",
        col("total_revenue").cast("double"),
        col("avg_order_value").cast("double"),
    )


def find_order(fact_df: DataFrame, order_id: int | None) -> DataFrame:
    """Return the fact row for `order_id`. The predicate is pushed down to the Parquet scan."""
    return fact_df.filter(col("order_id") == order_id)


def _build_order_aggregates(total_alias: str) -> list[Column]:
    # Orders with a null amount are included in the count but excluded from the average.
    total = money_sum("amount")
    return [
        count("*").alias("total_orders"),
        total.alias(total_alias),
        money_mean(total, count("amount")).alias("avg_order_value"),
    ]
