"""Shared DuckDB SQL fragments used to build the reference SQL for each query."""

from datetime import datetime


def timestamp_literal_sql(timestamp: datetime) -> str:
    return f"TIMESTAMPTZ '{timestamp.isoformat()}'"


def to_date_sql(column: str) -> str:
    return f"make_timestamp(epoch_us({column}))::DATE"


def iso_sql(column: str) -> str:
    return f"strftime(make_timestamp(epoch_us({column})), '%Y-%m-%dT%H:%M:%SZ')"


def current_rows_sql(
    events: str, key: str, where: str = "true", ties: str = "_seq DESC"
) -> str:
    """Build SQL for the latest event per key among those matching `where`, omitting deleted keys."""
    return f"""(
        SELECT *, _cdc_op AS last_operation FROM {events} WHERE {where}
        QUALIFY row_number() OVER (
            PARTITION BY {key} ORDER BY _cdc_ts_ms DESC NULLS LAST, {ties}) = 1
            AND _cdc_op <> 'd')"""


CURRENT_ORDERS = current_rows_sql("order_log", "order_id")
CURRENT_CUSTOMERS = current_rows_sql("customer_log", "customer_id")
ORDER_DAY = to_date_sql("order_date")

COMBINED_LOGS = """(
    SELECT 'orders' AS table_name, * FROM order_log
    UNION ALL BY NAME SELECT 'customers' AS table_name, * FROM customer_log)"""

# Mean rounded half up to six decimals. Uses integer arithmetic because DuckDB's avg() returns a double.
MEAN_AMOUNT = """(
    sign(sum(amount)) * ((2 * abs(sum(amount) * 1000000)::HUGEINT + count(amount))
        // (2 * count(amount)))::DECIMAL(20, 0) * 0.000001)::DECIMAL(14, 6)"""


def daily_revenue_sql(orders: str) -> str:
    return f"""
        SELECT {ORDER_DAY} AS order_date_day, count(*) AS total_orders,
            sum(amount)::DECIMAL(20, 2) AS total_revenue, {MEAN_AMOUNT} AS avg_order_value
        FROM {orders} GROUP BY 1"""


def fact_sql(orders: str, customers: str) -> str:
    return f"""
        SELECT order_id, o.customer_id, customer_name, amount, {ORDER_DAY} AS order_date,
            o.last_operation, o._ingested_at
        FROM {orders} o LEFT JOIN {customers} c ON o.customer_id = c.customer_id"""


def json_object_sql(column: str) -> str:
    """Build SQL that decodes a binary column, yielding NULL unless it is a UTF-8 JSON object."""
    text = f"decode({column}, 'replace')"
    return rf"""CASE WHEN encode({text}) = {column} AND json_valid({text})
        AND regexp_matches({text}, '^\s*[{{]') THEN {text} END"""


def json_integer_sql(field: str, doc: str = "doc") -> str:
    return f"""CASE WHEN json_type({doc}, {field}) IN ('BIGINT', 'UBIGINT')
        THEN try_cast({doc} ->> {field} AS BIGINT) END"""


def _json_timestamp_sql(field: str) -> str:
    text = f"(doc ->> '{field}')"
    return rf"""try_cast(CASE WHEN regexp_matches({text}, 'T.*(Z|[+-]\d\d:\d\d)$') THEN {text}
        WHEN regexp_matches({text}, 'T\d') THEN {text} || 'Z' END AS TIMESTAMPTZ)"""


# Union of both topics. `doc` is set for JSON objects, and `record_id` for those with a valid key.
MESSAGES = f"""(
    SELECT *, {json_integer_sql("key_field")} AS record_id FROM (
        SELECT *, {json_object_sql("msg_value")} AS doc
        FROM (SELECT 'orders' AS table_name, 'order_id' AS key_field, * FROM order_messages
            UNION ALL SELECT 'customers', 'customer_id', * FROM customer_messages)))"""

_EVENT_COLUMNS = f"""msg_partition AS _partition, msg_offset AS _seq, doc ->> '__op' AS _cdc_op,
    {json_integer_sql("'__ts_ms'")} AS _cdc_ts_ms, NULL::TIMESTAMPTZ AS _ingested_at"""


def order_events_sql(messages: str) -> str:
    return f"""(
        SELECT record_id AS order_id, {json_integer_sql("'customer_id'")} AS customer_id,
            try_cast(doc ->> 'amount' AS DECIMAL(10, 2)) AS amount,
            try_cast(doc ->> 'discount' AS DECIMAL(5, 2)) AS discount,
            {_json_timestamp_sql("order_date")} AS order_date,
            (doc ->> '__deleted') = 'true' AS _cdc_deleted, {_EVENT_COLUMNS}
        FROM {messages} WHERE table_name = 'orders' AND record_id IS NOT NULL)"""


ORDER_EVENTS = order_events_sql(MESSAGES)
CUSTOMER_EVENTS = f"""(
    SELECT record_id AS customer_id, doc ->> 'customer_name' AS customer_name,
        {_json_timestamp_sql("join_date")} AS join_date, {_EVENT_COLUMNS}
    FROM {MESSAGES} WHERE table_name = 'customers' AND record_id IS NOT NULL)"""

TOPIC_TIEBREAKERS = "_partition IS NULL, _seq DESC, _partition DESC"
