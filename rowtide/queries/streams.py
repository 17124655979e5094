"""Queries that run each streaming job to completion over a full input table."""

from pyspark.sql import DataFrame, SparkSession

from rowtide.entities import ORDERS
from rowtide.layers.gold import (
    LAST_CHANGED_COLUMN,
    IncrementalFactTable,
    IncrementalRevenueTable,
)
from rowtide.layers.silver import SilverTable
from rowtide.queries.shared import LOG_TABLES, MESSAGE_TABLES, stream_entity_tables
from rowtide.queries.sql_parts import (
    MESSAGES,
    ORDER_EVENTS,
    TOPIC_TIEBREAKERS,
    current_rows_sql,
)
from rowtide.sources.datasets import stream_table
from rowtide.storage.lake import Lake
from rowtide.streaming.first_seen import DistinctEvents, NewCustomerOrders
from rowtide.streaming.live_tables import (
    live_fact,
    live_revenue,
    create_silver_stream_job,
)
from rowtide.streaming.monitors import (
    ChangeRateMonitor,
    MessageHealth,
    create_monitoring_session,
)
from rowtide.streaming.sessions import EditSessions


def stream_orders_silver(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream the order topic directly into silver and return the current orders."""
    lake = Lake.scratch(spark)
    create_silver_stream_job(
        lake, ORDERS, stream_table(spark, sf_dir, "order_messages")
    ).drain()
    return SilverTable(lake, ORDERS).current().drop("_ingested_at")


ORDERS_FROM_TOPIC_SQL = f"""
    SELECT order_id, customer_id, amount, order_date, last_operation, _cdc_ts_ms
    FROM {current_rows_sql(ORDER_EVENTS, "order_id", ties=TOPIC_TIEBREAKERS)}"""


def stream_daily_revenue(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain daily revenue, retracting amounts when orders are updated, re-dated or deleted."""
    lake = Lake.scratch(spark)
    live_revenue(lake, stream_table(spark, sf_dir, "order_log")).drain()
    return IncrementalRevenueTable(lake).read().drop(LAST_CHANGED_COLUMN)


def stream_fact_orders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain the fact table incrementally from the order and customer streams."""
    lake = Lake.scratch(spark)
    live_fact(lake, *stream_entity_tables(spark, sf_dir, LOG_TABLES).values()).drain()
    return IncrementalFactTable(lake).read().drop(LAST_CHANGED_COLUMN)


def stream_dedup_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate redelivered and repeated order events, however late a duplicate arrives."""
    distinct_events = DistinctEvents(Lake.scratch(spark), ORDERS)
    distinct_events.follow(stream_table(spark, sf_dir, "order_log")).drain()
    return distinct_events.read()


DISTINCT_EVENTS_SQL = """
    SELECT DISTINCT order_id, customer_id, amount, order_date, _cdc_op, _cdc_ts_ms FROM order_log"""


def stream_change_rate_windows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count order changes in hourly event-time windows.

    A spike in updates or deletes is visible here before it shows up in revenue.
    """
    monitor = ChangeRateMonitor(Lake.scratch(spark))
    monitor.follow(
        stream_table(create_monitoring_session(spark), sf_dir, "order_log")
    ).drain()
    return monitor.read()


CHANGE_RATES_SQL = """
    SELECT floor(_cdc_ts_ms / 3600000)::BIGINT * 3600000 AS window_start_ms,
        count(*) AS event_count,
        count(*) FILTER (_cdc_op = 'c') AS creates, count(*) FILTER (_cdc_op = 'u') AS updates,
        count(*) FILTER (_cdc_op = 'd') AS deletes,
        coalesce(sum(amount) FILTER (_cdc_op = 'c'), 0)::DECIMAL(20, 2) AS created_amount
    FROM order_log WHERE _cdc_ts_ms IS NOT NULL GROUP BY 1"""


def stream_message_health(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Monitor both topics in sliding windows, alerting when over 1% of messages are rejected."""
    monitor = MessageHealth(Lake.scratch(spark))
    monitor.follow(
        stream_entity_tables(create_monitoring_session(spark), sf_dir, MESSAGE_TABLES)
    ).drain()
    return monitor.read()


MESSAGE_HEALTH_SQL = f"""
    SELECT table_name, to_timestamp((floor(epoch(msg_time) / 3600) - back) * 3600) AS window_start,
        count(record_id) AS accepted, count(msg_value) - accepted AS rejected,
        count(*) - count(msg_value) AS tombstones, rejected * 100 > accepted + rejected AS alert
    FROM (SELECT *, unnest([0, 1, 2]) AS back FROM {MESSAGES}) GROUP BY 1, 2"""


def stream_new_customer_orders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return orders placed within one day of the customer's sign-up.

    Each match is appended as soon as both events have arrived, regardless of arrival order.
    """
    new_customer_orders = NewCustomerOrders(Lake.scratch(spark))
    new_customer_orders.follow(
        *stream_entity_tables(spark, sf_dir, LOG_TABLES).values()
    ).drain()
    return new_customer_orders.read()


NEW_CUSTOMER_ORDERS_SQL = """
    SELECT DISTINCT order_id, customer_id, o._cdc_ts_ms AS order_ts_ms,
        c._cdc_ts_ms AS signup_ts_ms, order_ts_ms - signup_ts_ms AS delay_ms
    FROM order_log o JOIN customer_log c USING (customer_id)
    WHERE o._cdc_op = 'c' AND c._cdc_op = 'c' AND delay_ms BETWEEN 0 AND 86400000"""


def stream_order_edit_sessions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sessionize each order's changes, starting a new session after a gap of over 30 minutes.

    Long sessions identify hot keys that add merge load, such as orders from a faulty client.
    """
    sessions = EditSessions(Lake.scratch(spark), ORDERS)
    sessions.follow(stream_table(spark, sf_dir, "order_log")).drain()
    return sessions.read()


EDIT_SESSIONS_SQL = """
    WITH marked AS (
        SELECT *, coalesce(_cdc_ts_ms - lag(_cdc_ts_ms) OVER w > 1800000, true) AS opens
        FROM order_log WHERE _cdc_ts_ms IS NOT NULL
        WINDOW w AS (PARTITION BY order_id ORDER BY _cdc_ts_ms))
    SELECT order_id, min(_cdc_ts_ms) AS first_ts_ms, max(_cdc_ts_ms) AS last_ts_ms,
        count(*) AS event_count, coalesce(bool_or(_cdc_op = 'd'), false) AS has_delete
    FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY order_id ORDER BY _cdc_ts_ms) AS session_no
        FROM marked)
    GROUP BY order_id, session_no"""
