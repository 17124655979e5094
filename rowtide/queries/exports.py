"""Queries that export gold data for BI tools."""

from pyspark.sql import DataFrame, SparkSession

from rowtide.entities import ORDERS
from rowtide.jobs.exports import GOLD_EXPORTS, export, run_exports
from rowtide.layers.gold import rebuild_daily_revenue, rebuild_fact_orders, rebuild_gold
from rowtide.plans.gold import compute_daily_revenue, cast_to_bi_types
from rowtide.queries.gold import DAILY_REVENUE_SQL, FACT_ORDERS_SQL
from rowtide.queries.shared import materialize_silver_tables, current
from rowtide.queries.sql_parts import MEAN_AMOUNT
from rowtide.sources.literals import create_literal_df
from rowtide.storage.csv_files import read_csv
from rowtide.storage.lake import Lake


def daily_revenue_summary_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export daily revenue to CSV, sorted by date, and read the files back."""
    lake = Lake.scratch(spark)
    rebuild_daily_revenue(lake, current(spark, sf_dir, ORDERS))
    return _read_export(lake, "daily_revenue_summary")


def customer_order_detail_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export per-customer totals to CSV, sorted by descending spend, and read the files back."""
    lake = Lake.scratch(spark)
    rebuild_fact_orders(lake, *materialize_silver_tables(lake, sf_dir))
    return _read_export(lake, "customer_order_detail")


CUSTOMER_DETAIL_SQL = f"""
    SELECT customer_id, nullif(customer_name, '') AS customer_name, count(*) AS total_orders,
        sum(amount)::DECIMAL(20, 2) AS total_spent, {MEAN_AMOUNT} AS avg_order_value,
        max(order_date) AS last_order_date
    FROM ({FACT_ORDERS_SQL}) GROUP BY 1, 2"""


def bi_export_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run three exports, the second of which reads a missing table, and return the status report.

    The report shows that a failed export does not affect the others.
    """
    lake = Lake.scratch(spark)
    rebuild_gold(lake, *materialize_silver_tables(lake, sf_dir))
    queries = {
        "daily_revenue_summary": GOLD_EXPORTS["daily_revenue_summary"],
        "missing_table": lambda source_lake: source_lake.table(
            "gold", "missing_table"
        ).read(),
        "customer_order_detail": GOLD_EXPORTS["customer_order_detail"],
    }
    return create_literal_df(
        spark,
        run_exports(lake, _get_output_dir(lake), queries),
        "export_name string, succeeded boolean, row_count bigint, error_text string",
    )


EXPORT_REPORT_SQL = f"""
    SELECT 'daily_revenue_summary' AS export_name, true AS succeeded, count(*) AS row_count
    FROM ({DAILY_REVENUE_SQL})
    UNION ALL SELECT 'missing_table', false, NULL
    UNION ALL SELECT 'customer_order_detail', true, count(*) FROM ({CUSTOMER_DETAIL_SQL})"""


def bi_typed_extract(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return daily revenue cast to BI-compatible types: a timestamp, a bigint and two doubles.

    Many BI datasets support neither date nor decimal types. The metrics are computed with exact
    arithmetic and cast only afterwards.
    """
    return cast_to_bi_types(compute_daily_revenue(current(spark, sf_dir, ORDERS)))


TYPED_REVENUE_SQL = f"""
    SELECT to_timestamp(epoch(order_date_day)) AS order_date_day, total_orders,
        total_revenue::DOUBLE AS total_revenue, avg_order_value::DOUBLE AS avg_order_value
    FROM ({DAILY_REVENUE_SQL})"""


def _read_export(lake: Lake, export_name: str) -> DataFrame:
    export_df = GOLD_EXPORTS[export_name](lake)
    export(export_df, _get_output_dir(lake), export_name)
    return read_csv(lake.spark, _get_output_dir(lake), export_name, export_df.schema)


def _get_output_dir(lake: Lake) -> str:
    return (lake.root / "exports").path
