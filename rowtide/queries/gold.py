"""Queries for the gold tables, their publishing jobs and downstream dashboards."""

import uuid
from collections.abc import Callable
from contextlib import suppress
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from rowtide.concurrency import run_concurrently, map_concurrently
from rowtide.entities import CUSTOMERS, ORDERS, Entity
from rowtide.functions.numbers import MONEY_TOTAL_TYPE
from rowtide.jobs.transform import (
    summarize_published_gold,
    run_transform,
    compute_table_totals,
)
from rowtide.layers.gold import (
    DAILY_REVENUE,
    FACT_ORDERS,
    IncrementalFactTable,
    IncrementalRevenueTable,
    rebuild_daily_revenue,
    rebuild_fact_orders,
    rebuild_gold,
)
from rowtide.layers.silver import SilverTable
from rowtide.operators.combine import union_with_label
from rowtide.plans.bronze import as_of_time, as_of_version
from rowtide.plans.dashboards import compute_cohort_revenue, compute_revenue_trend
from rowtide.plans.gold import compute_daily_revenue, find_order
from rowtide.queries.shared import (
    LOG_TABLES,
    MID_MONTH,
    WEEK_2,
    WEEK_4,
    PlannedStop,
    as_seen_by_three_runs,
    materialize_silver_tables,
    current,
    read_entity_tables,
    materialize_silver,
)
from rowtide.queries.sql_parts import (
    CURRENT_CUSTOMERS,
    CURRENT_ORDERS,
    ORDER_DAY,
    current_rows_sql,
    daily_revenue_sql,
    to_date_sql,
    fact_sql,
    timestamp_literal_sql,
)
from rowtide.sources.datasets import read_table
from rowtide.sources.literals import create_literal_df
from rowtide.storage.lake import Lake


def _filtered_silver_sql(predicate: str) -> tuple[str, str]:
    """Return SQL for the current orders and customers, using only log rows matching `predicate`."""
    orders_sql, customers_sql = (
        current_rows_sql(name, entity.key, predicate)
        for entity, name in LOG_TABLES.items()
    )
    return orders_sql, customers_sql


def _last_changed_sql(sql_per_run: list[str]) -> str:
    run_1_sql, run_2_sql, run_3_sql = sql_per_run
    return f"""
        WITH run_3 AS ({run_3_sql}),
        since_2 AS (FROM run_3 INTERSECT ({run_2_sql})),
        since_1 AS (FROM since_2 INTERSECT ({run_1_sql}))
        SELECT *, 1 AS last_changed_run FROM since_1
        UNION ALL SELECT *, 2 FROM (FROM since_2 EXCEPT FROM since_1)
        UNION ALL SELECT *, 3 FROM (FROM run_3 EXCEPT FROM since_2)"""


_SILVER_SQL_PER_RUN = [
    _filtered_silver_sql(f"_ingested_at < {timestamp_literal_sql(WEEK_2)}"),
    _filtered_silver_sql(f"_ingested_at < {timestamp_literal_sql(WEEK_4)}"),
    _filtered_silver_sql("true"),
]


def fact_orders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rebuild the fact table by joining each current order to its customer's current name.

    Orders with an unknown or deleted customer are kept with a null name, so no revenue is lost.
    """
    lake = Lake.scratch(spark)
    return rebuild_fact_orders(lake, *materialize_silver_tables(lake, sf_dir)).read()


FACT_ORDERS_SQL = fact_sql(CURRENT_ORDERS, CURRENT_CUSTOMERS)


def agg_daily_revenue(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rebuild the daily aggregate table of order count, revenue and average order value."""
    lake = Lake.scratch(spark)
    return rebuild_daily_revenue(lake, materialize_silver(lake, sf_dir, ORDERS)).read()


DAILY_REVENUE_SQL = daily_revenue_sql(CURRENT_ORDERS)


def gold_catalog_publish(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return gold table totals, queried through the catalog, after each of three publish runs.

    The first run reads the logs up to mid-month. The second reads the full logs but fails between
    the two table writes, leaving both catalog entries unchanged. The third succeeds.
    """
    lake = Lake.scratch(spark)
    namespace = f"gold_{uuid.uuid4().hex}"
    reader_session = spark.newSession()
    log_dfs = read_entity_tables(spark, sf_dir, LOG_TABLES)

    def build_silver(filter_log: Callable[[DataFrame], DataFrame]) -> list[DataFrame]:
        def merge_entity(entity: Entity) -> DataFrame:
            return (
                SilverTable(lake, entity)
                .catch_up(filter_log(log_dfs[entity]), "_ingested_at")
                .current()
            )

        return list(map_concurrently(spark, log_dfs, merge_entity).values())

    def collect_totals(run_no: int) -> list[Row]:
        totals_queries = (
            f"SELECT {run_no}, '{table_name}', count(*), sum({amount_column}) FROM {namespace}.{table_name}"
            for table_name, amount_column in {
                FACT_ORDERS: "amount",
                DAILY_REVENUE: "total_revenue",
            }.items()
        )
        return reader_session.sql(" UNION ALL ".join(totals_queries)).collect()

    def simulate_failure(table_name: str) -> None:
        raise PlannedStop(f"after writing {table_name}")

    rebuild_gold(
        lake, *build_silver(lambda df: as_of_time(df, MID_MONTH)), 1, namespace
    )
    rows = collect_totals(1)
    full_silver_dfs = build_silver(lambda df: df)
    with suppress(PlannedStop):
        rebuild_gold(lake, *full_silver_dfs, 2, namespace, after_write=simulate_failure)
    rows += collect_totals(2)
    rebuild_gold(lake, *full_silver_dfs, 3, namespace)
    schema = f"run_no int, table_name string, row_count bigint, amount_total {MONEY_TOTAL_TYPE}"
    return create_literal_df(spark, rows + collect_totals(3), schema)


_MID_MONTH_ORDER_LOG = (
    f"(FROM order_log WHERE _ingested_at <= {timestamp_literal_sql(MID_MONTH)})"
)
GOLD_BY_NAME_SQL = " UNION ALL ".join(
    f"""SELECT {run_no} AS run_no, '{table_name}' AS table_name, {count_sql} AS row_count,
        sum(amount)::DECIMAL(20, 2) AS amount_total FROM {current_rows_sql(log_sql, "order_id")}"""
    for run_no, log_sql in enumerate(
        [_MID_MONTH_ORDER_LOG, _MID_MONTH_ORDER_LOG, "order_log"], start=1
    )
    for table_name, count_sql in [
        (FACT_ORDERS, "count(*)"),
        (DAILY_REVENUE, f"count(DISTINCT [{ORDER_DAY}])"),
    ]
)


def order_point_lookup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Look up the order with the highest ID in the materialized fact table.

    This is the quickest end-to-end check that a new order has reached gold.
    """
    fact_df = fact_orders(spark, sf_dir)
    (max_order_id,) = fact_df.agg(F.max("order_id")).first()
    return find_order(fact_df, max_order_id)


LATEST_ORDER_SQL = f"{FACT_ORDERS_SQL} ORDER BY order_id DESC LIMIT 1"


def daily_revenue_incremental(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return daily revenue after three incremental runs that each update only the affected days.

    `last_changed_run` tells downstream consumers which days to reload.
    """
    revenue_table = IncrementalRevenueTable(Lake.scratch(spark))
    run_inputs = as_seen_by_three_runs(read_table(spark, sf_dir, "order_log"))
    for run_no, bronze_df in enumerate(run_inputs, start=1):
        revenue_table.orders.catch_up(bronze_df, cursor_column="_ingested_at")
        revenue_table.refresh(run_no)
    return revenue_table.read()


INCREMENTAL_REVENUE_SQL = _last_changed_sql(
    [daily_revenue_sql(orders_sql) for orders_sql, _ in _SILVER_SQL_PER_RUN]
)


def fact_orders_incremental(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the fact table after three incremental runs that apply order and customer changes.

    Customer renames and deletes propagate even to orders that have no new events.
    `last_changed_run` tells downstream consumers which rows to reload.
    """
    fact_table = IncrementalFactTable(Lake.scratch(spark))
    run_inputs = zip(
        *map(
            as_seen_by_three_runs,
            read_entity_tables(spark, sf_dir, LOG_TABLES).values(),
        )
    )
    for run_no, (order_log_df, customer_log_df) in enumerate(run_inputs, start=1):
        merge_tasks = [
            partial(
                fact_table.orders.catch_up, order_log_df, cursor_column="_ingested_at"
            ),
            partial(
                fact_table.customers.catch_up,
                customer_log_df,
                cursor_column="_ingested_at",
            ),
        ]
        run_concurrently(spark, merge_tasks)
        fact_table.refresh(run_no)
    return fact_table.read()


INCREMENTAL_FACT_SQL = _last_changed_sql(
    [fact_sql(*silver_sql) for silver_sql in _SILVER_SQL_PER_RUN]
)


def silver_gold_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return row counts and amount totals for the four tables after a mid-month and a final run.

    Each run merges into silver, runs the quality checks and rebuilds gold. The amount totals of the
    three order tables should reconcile; a mismatch means data was lost between layers.
    """
    lake = Lake.scratch(spark)
    log_dfs = read_entity_tables(spark, sf_dir, LOG_TABLES)
    mid_month_dfs = {
        entity: as_of_time(df, MID_MONTH) for entity, df in log_dfs.items()
    }
    reports = {}
    for run_no, bronze_dfs in enumerate([mid_month_dfs, log_dfs], start=1):
        run_transform(lake, bronze_dfs, cursor_column="_ingested_at", run_no=run_no)
        reports[run_no] = compute_table_totals(lake)
    return union_with_label("run_no", reports)


def _table_totals_sql(run_no: int, predicate: str) -> str:
    orders_sql, customers_sql = _filtered_silver_sql(predicate)
    total_sql = "sum(amount)::DECIMAL(20, 2)"
    return f"""
        SELECT {run_no} AS run_no, unnest(['orders_silver', 'fact_orders']) AS table_name,
            count(*) AS row_count, {total_sql} AS amount_total FROM {orders_sql}
        UNION ALL SELECT {run_no}, 'customers_silver', count(*), NULL FROM {customers_sql}
        UNION ALL SELECT {run_no}, 'agg_daily_revenue', count(DISTINCT [{ORDER_DAY}]), {total_sql}
            FROM {orders_sql}"""


TABLE_TOTALS_SQL = f"""
    {_table_totals_sql(1, f"_ingested_at <= {timestamp_literal_sql(MID_MONTH)}")}
    UNION ALL {_table_totals_sql(2, "true")}"""


def gated_gold_publish(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize published gold after quality-gated runs on the first four batches and on all batches.

    A run that fails its checks leaves the previous gold tables in place, so dashboards show stale
    rather than incorrect data.
    """
    lake = Lake.scratch(spark)
    log_dfs = read_entity_tables(spark, sf_dir, LOG_TABLES)
    first_batches_dfs = {entity: as_of_version(df, 3) for entity, df in log_dfs.items()}
    reports = {}
    for run_no, bronze_dfs in enumerate([first_batches_dfs, log_dfs], start=1):
        result = run_transform(lake, bronze_dfs, gated=True, run_no=run_no)
        gate_passed = lit(result.checks_passed).alias("gate_passed")
        reports[run_no] = summarize_published_gold(lake).select(gate_passed, "*")
    return union_with_label("run_no", reports)


def _quality_gate_sql(run_no: int, predicate: str) -> str:
    orders_sql, customers_sql = _filtered_silver_sql(predicate)
    return f"""
        SELECT {run_no} AS run_no,
            count(*) = count(*) FILTER (
                amount > 0 AND o._cdc_op IN ('c', 'u', 'r') AND c.customer_id IS NOT NULL)
            AND NOT EXISTS (FROM {customers_sql} WHERE customer_name IS NULL) AS gate_passed,
            struct_pack(gold_run := {run_no}, fact_rows := count(*),
                day_rows := count(DISTINCT [{ORDER_DAY}]),
                total_revenue := sum(amount)::DECIMAL(20, 2)) AS built
        FROM {orders_sql} o LEFT JOIN {customers_sql} c ON o.customer_id = c.customer_id"""


GATED_GOLD_SQL = f"""
    SELECT run_no, gate_passed, gold.* FROM (
        SELECT *, max(built) FILTER (gate_passed) OVER (ORDER BY run_no) AS gold
        FROM ({_quality_gate_sql(1, "_batch_id <= 3")} UNION ALL {_quality_gate_sql(2, "true")}))"""


def daily_revenue_trend(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return gap-filled daily revenue with rolling 7-day, cumulative and week-over-week metrics."""
    return compute_revenue_trend(compute_daily_revenue(current(spark, sf_dir, ORDERS)))


REVENUE_TREND_SQL = f"""
    WITH daily AS ({DAILY_REVENUE_SQL}),
    calendar AS (
        SELECT unnest(generate_series(
            min(order_date_day), max(order_date_day), INTERVAL 1 DAY))::DATE AS order_date_day
        FROM daily),
    filled AS (
        SELECT order_date_day, coalesce(total_orders, 0) AS total_orders,
            coalesce(total_revenue, 0)::DECIMAL(20, 2) AS total_revenue
        FROM calendar LEFT JOIN daily USING (order_date_day))
    SELECT *,
        (sum(total_revenue) OVER (by_day ROWS 6 PRECEDING))::DECIMAL(20, 2) AS revenue_7d,
        (sum(total_revenue) OVER by_day)::DECIMAL(20, 2) AS revenue_to_date,
        (total_revenue - lag(total_revenue, 7) OVER by_day)::DECIMAL(20, 2) AS week_change
    FROM filled WINDOW by_day AS (ORDER BY order_date_day)"""


def customer_cohort_revenue(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate active customers, orders and revenue by signup-month cohort and order month."""
    return compute_cohort_revenue(
        current(spark, sf_dir, ORDERS), current(spark, sf_dir, CUSTOMERS)
    )


COHORT_REVENUE_SQL = f"""
    WITH members AS (
        SELECT *, count(*) OVER (PARTITION BY join_month) AS cohort_size FROM (
            SELECT customer_id, date_trunc('month', {to_date_sql("join_date")})::DATE AS join_month
            FROM {CURRENT_CUSTOMERS} WHERE join_date IS NOT NULL))
    SELECT join_month, date_trunc('month', {ORDER_DAY})::DATE AS order_month, cohort_size,
        count(DISTINCT customer_id) AS active_customers, count(*) AS total_orders,
        sum(amount)::DECIMAL(20, 2) AS total_revenue
    FROM {CURRENT_ORDERS} JOIN members USING (customer_id)
    WHERE order_date IS NOT NULL GROUP BY 1, 2, 3"""
