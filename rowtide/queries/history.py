"""Time travel and version history queries over the change logs."""

from pyspark.sql import DataFrame, SparkSession

from rowtide.entities import CUSTOMERS, ORDERS, Entity
from rowtide.plans import bronze, history
from rowtide.queries.shared import (
    LOG_TABLES,
    MID_MONTH,
    WEEK_4,
    union_entity_results,
    read_entity_tables,
    materialize_silver,
)
from rowtide.queries.sql_parts import (
    COMBINED_LOGS,
    CURRENT_ORDERS,
    current_rows_sql,
    daily_revenue_sql,
    timestamp_literal_sql,
)
from rowtide.sources.datasets import read_table
from rowtide.storage.lake import Lake

_MID_MONTH_FILTER = f"_ingested_at <= {timestamp_literal_sql(MID_MONTH)}"
_MID_MONTH_ORDERS = current_rows_sql("order_log", "order_id", _MID_MONTH_FILTER)


def bronze_as_of_version(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the bronze orders table as of version 3."""
    return bronze.as_of_version(read_table(spark, sf_dir, "order_log"), 3)


BRONZE_AT_VERSION_SQL = "SELECT * FROM order_log WHERE _batch_id <= 3"


def bronze_as_of_timestamp(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the bronze orders table as of mid-month."""
    return bronze.as_of_time(read_table(spark, sf_dir, "order_log"), MID_MONTH)


BRONZE_AT_TIME_SQL = (
    f"SELECT * FROM order_log WHERE _ingested_at <= {timestamp_literal_sql(MID_MONTH)}"
)


def bronze_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the commit history of both bronze tables, with timestamps and row counts by operation."""
    log_dfs = read_entity_tables(spark, sf_dir, LOG_TABLES)
    return union_entity_results(
        {entity: bronze.get_commit_history(df) for entity, df in log_dfs.items()}
    )


COMMIT_HISTORY_SQL = f"""
    SELECT table_name, _batch_id, max(_ingested_at) AS committed_at, count(*) AS row_count,
        count(*) FILTER (_cdc_op = 'c') AS creates, count(*) FILTER (_cdc_op = 'u') AS updates,
        count(*) FILTER (_cdc_op = 'd') AS deletes,
        count(*) FILTER (_cdc_op = 'r') AS snapshot_reads,
        row_count - creates - updates - deletes - snapshot_reads AS other_ops
    FROM {COMBINED_LOGS} GROUP BY 1, 2"""


def latest_ingested(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the most recently ingested order event, as an ingestion liveness check."""
    return bronze.get_last_ingested(read_table(spark, sf_dir, "order_log"), ORDERS, k=1)


LAST_INGESTED_SQL = """
    SELECT * FROM order_log ORDER BY _ingested_at DESC, _seq DESC, order_id DESC LIMIT 1"""


def _version_history_sql(entity: Entity) -> str:
    key = entity.key
    value_columns = ", ".join(entity.values)
    window_clause = f"WINDOW w AS (PARTITION BY {key} ORDER BY _cdc_ts_ms)"
    return f"""
        WITH states AS (
            SELECT *, if(_cdc_op <> 'd', struct_pack({value_columns}), NULL) AS state
            FROM {LOG_TABLES[entity]} WHERE _cdc_ts_ms IS NOT NULL
            QUALIFY row_number() OVER (PARTITION BY {key}, _cdc_ts_ms ORDER BY _seq DESC) = 1),
        turns AS (FROM states {window_clause} QUALIFY state IS DISTINCT FROM lag(state) OVER w),
        periods AS (SELECT *, lead(_cdc_ts_ms) OVER w AS valid_to_ms FROM turns {window_clause})
        SELECT {key}, {value_columns}, (row_number() OVER w)::INT AS version_no,
            _cdc_ts_ms AS valid_from_ms, valid_to_ms, valid_to_ms IS NULL AS is_current
        FROM periods WHERE state IS NOT NULL {window_clause}"""


def orders_version_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Materialize the SCD Type 2 order history, with a validity interval for each version.

    Silver holds only the current state; this table supports point-in-time lookups of an order.
    """
    return _materialize_history(spark, sf_dir, ORDERS)


ORDER_VERSIONS_SQL = _version_history_sql(ORDERS)


def customers_version_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Materialize an SCD Type 2 customer dimension that keeps each name with its validity interval."""
    return _materialize_history(spark, sf_dir, CUSTOMERS)


CUSTOMER_VERSIONS_SQL = _version_history_sql(CUSTOMERS)


def fact_orders_point_in_time(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join each current order to its customer's name as of the time the order was placed.

    Unlike the fact table, the result still matches past invoices after a customer is renamed.
    """
    orders_df = materialize_silver(Lake.scratch(spark), sf_dir, ORDERS)
    return history.join_customer_name_as_of_order(
        orders_df, read_table(spark, sf_dir, "customer_log")
    )


NAMES_AT_ORDER_TIME_SQL = f"""
    WITH events AS (
        SELECT customer_id AS id, _cdc_ts_ms AS at_ms, _seq,
            if(_cdc_op <> 'd', customer_name, NULL) AS name
        FROM customer_log WHERE _cdc_ts_ms IS NOT NULL),
    known AS (FROM events QUALIFY row_number() OVER (PARTITION BY id, at_ms ORDER BY -_seq) = 1),
    earliest AS (FROM events QUALIFY row_number() OVER (PARTITION BY id ORDER BY at_ms, _seq) = 1)
    SELECT order_id, customer_id, amount, order_date,
        if(known.id IS NULL, earliest.name, known.name) AS customer_name,
        CASE WHEN known.id IS NOT NULL THEN 'as_of' WHEN earliest.id IS NOT NULL THEN 'earliest'
            ELSE 'none' END AS name_basis
    FROM (SELECT *, if(order_date IS NULL, NULL, customer_id) AS wanted FROM {CURRENT_ORDERS})
    ASOF LEFT JOIN known ON wanted = known.id AND epoch_us(order_date) >= known.at_ms * 1000
    LEFT JOIN earliest ON wanted = earliest.id"""


def silver_change_feed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the net changes to silver orders since mid-month.

    A consumer with a mid-month snapshot of silver can apply these instead of doing a full reload.
    """
    return history.build_change_feed(
        read_table(spark, sf_dir, "order_log"), ORDERS, MID_MONTH
    )


CHANGE_FEED_SQL = f"""
    SELECT coalesce(o.order_id, n.order_id) AS order_id,
        CASE WHEN o.order_id IS NULL THEN 'insert' WHEN n.order_id IS NULL THEN 'delete'
            ELSE 'update' END AS change_type,
        o.customer_id AS old_customer_id, o.amount AS old_amount, o.order_date AS old_order_date,
        n.customer_id AS new_customer_id, n.amount AS new_amount, n.order_date AS new_order_date
    FROM {_MID_MONTH_ORDERS} o FULL JOIN {CURRENT_ORDERS} n ON o.order_id = n.order_id
    WHERE (o.order_id, o.customer_id, o.amount, o.order_date)
        IS DISTINCT FROM (n.order_id, n.customer_id, n.amount, n.order_date)"""


def daily_revenue_restatement(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare daily revenue as reported at mid-month with the current, restated figures."""
    return history.compute_revenue_restatement(
        read_table(spark, sf_dir, "order_log"), MID_MONTH
    )


RESTATEMENT_SQL = f"""
    SELECT order_date_day, coalesce(o.total_orders, 0) AS reported_orders,
        coalesce(n.total_orders, 0) AS restated_orders,
        coalesce(o.total_revenue, 0)::DECIMAL(20, 2) AS reported_revenue,
        coalesce(n.total_revenue, 0)::DECIMAL(20, 2) AS restated_revenue,
        (restated_revenue - reported_revenue)::DECIMAL(20, 2) AS revenue_change
    FROM ({daily_revenue_sql(_MID_MONTH_ORDERS)}) o
    FULL JOIN ({daily_revenue_sql(CURRENT_ORDERS)}) n USING (order_date_day)
    WHERE order_date_day < DATE '{MID_MONTH.date()}'
        AND (reported_orders <> restated_orders OR revenue_change <> 0)"""


def live_totals_by_version(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the silver order count, revenue and invalid amount count as of each bronze version.

    A sudden change in a metric identifies the batch to investigate.
    """
    return history.compute_totals_by_version(read_table(spark, sf_dir, "order_log"))


# An event is current from its own batch until the first batch with a newer event for that order.
TOTALS_BY_VERSION_SQL = """
    WITH reigns AS (
        SELECT *, coalesce(min(_batch_id) OVER (
            PARTITION BY order_id ORDER BY _cdc_ts_ms DESC NULLS LAST, _seq DESC
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 9223372036854775807) AS beaten_in
        FROM (SELECT DISTINCT * FROM order_log) QUALIFY _cdc_op <> 'd')
    SELECT v._batch_id, count(order_id) AS live_orders,
        coalesce(sum(amount), 0)::DECIMAL(20, 2) AS live_revenue,
        count(order_id) FILTER (coalesce(amount, 0) <= 0) AS bad_amounts
    FROM (SELECT DISTINCT _batch_id FROM order_log) v
    LEFT JOIN reigns r ON r._batch_id <= v._batch_id AND v._batch_id < beaten_in GROUP BY 1"""


def change_log_retention(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write a compacted copy of the order log, dropping events superseded before week 4.

    This shrinks the log while preserving the current state and all history from the cutoff onward.
    """
    retained_df = history.apply_retention(
        read_table(spark, sf_dir, "order_log"), ORDERS, WEEK_4
    )
    return (
        Lake.scratch(spark)
        .table("bronze", "orders_retained")
        .replace(retained_df)
        .read()
    )


RETAINED_EVENTS_SQL = f"""
    SELECT DISTINCT * FROM order_log WHERE _ingested_at >= {timestamp_literal_sql(WEEK_4)}
    UNION ALL SELECT * FROM order_log WHERE _ingested_at < {timestamp_literal_sql(WEEK_4)}
    QUALIFY row_number() OVER (
        PARTITION BY order_id ORDER BY _cdc_ts_ms DESC NULLS LAST, _seq DESC) = 1"""


def _materialize_history(spark: SparkSession, sf_dir: str, entity: Entity) -> DataFrame:
    history_df = history.build_scd2_history(
        read_table(spark, sf_dir, LOG_TABLES[entity]), entity
    )
    return (
        Lake.scratch(spark)
        .table("silver", f"{entity.name}_history")
        .replace(history_df)
        .read()
    )
