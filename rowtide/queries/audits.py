"""Audit queries that detect missing, late and malformed change events at each pipeline stage."""

from pyspark.sql import DataFrame, SparkSession

from rowtide.entities import ENTITIES, ORDERS
from rowtide.operators.combine import union_all
from rowtide.plans import audits
from rowtide.queries.capture import ROW_CHANGES
from rowtide.queries.shared import (
    MESSAGE_TABLES,
    union_entity_results,
    read_entity_tables,
)
from rowtide.queries.sql_parts import (
    MESSAGES,
    json_integer_sql,
    iso_sql,
    json_object_sql,
)
from rowtide.sources.datasets import read_table


def binlog_column_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return an audit trail of binlog updates, with the old and new value of each changed column."""
    binlog_df = read_table(spark, sf_dir, "binlog_changes")
    return union_all(
        audits.get_column_changes(binlog_df, entity) for entity in ENTITIES
    )


def _column_changes_sql(table: str, column: str) -> str:
    old_col = f"row_before.{column}"
    new_col = f"row_after.{column}"
    to_string_sql = iso_sql if column.endswith("_date") else "{}::VARCHAR".format
    return f"""
        SELECT log_pos, '{column}' AS column_name, src_table, ts_ms, record_id,
            {to_string_sql(old_col)} AS old_value, {to_string_sql(new_col)} AS new_value
        FROM {ROW_CHANGES} WHERE src_table = '{table}' AND op = 'u'
            AND row_before IS NOT NULL AND row_after IS NOT NULL AND {old_col} IS DISTINCT FROM {new_col}"""


COLUMN_CHANGES_SQL = " UNION ALL ".join(
    _column_changes_sql(entity.name, column)
    for entity in ENTITIES
    for column in entity.values
)


def binlog_continuity_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find binlog changes that are inconsistent with the previous change to the same order.

    Each continuity break means that a change between the two was lost.
    """
    return audits.find_continuity_breaks(
        read_table(spark, sf_dir, "binlog_changes"), ORDERS
    )


CONTINUITY_BREAKS_SQL = f"""
    SELECT log_pos, record_id AS order_id, lag(log_pos) OVER w AS previous_log_pos,
        CASE WHEN op = 'c' AND lag(op) OVER w <> 'd' THEN 'missed_delete'
            WHEN op IN ('u', 'd') AND lag(op) OVER w = 'd' THEN 'missed_create'
            WHEN op IN ('u', 'd') AND lag(op) OVER w <> 'd' AND b IS NOT NULL
                AND (b.customer_id, b.amount, b.order_date, b.updated_at) IS DISTINCT FROM
                    lag((a.customer_id, a.amount, a.order_date, a.updated_at)) OVER w
                THEN 'missed_update' END AS problem
    FROM (SELECT *, row_before AS b, row_after AS a FROM {ROW_CHANGES})
    WHERE src_table = 'orders' AND record_id IS NOT NULL
    WINDOW w AS (PARTITION BY record_id ORDER BY log_pos) QUALIFY problem IS NOT NULL"""


def topic_offset_gaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the offset ranges missing from each topic, which ingestion silently skips."""
    topic_dfs = read_entity_tables(spark, sf_dir, MESSAGE_TABLES)
    return union_entity_results(
        {entity: audits.find_offset_gaps(df) for entity, df in topic_dfs.items()}
    )


OFFSET_GAPS_SQL = f"""
    SELECT table_name, msg_partition, lag(msg_offset) OVER w + 1 AS first_missing,
        msg_offset - 1 AS last_missing, msg_offset - first_missing AS missing_count,
        msg_time AS resumed_at
    FROM {MESSAGES} WINDOW w AS (PARTITION BY table_name, msg_partition ORDER BY msg_offset)
    QUALIFY missing_count > 0"""


def tombstone_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find deletes without a tombstone and tombstones without a delete in both topics.

    Log compaction removes a deleted key only if the topic receives its tombstone.
    """
    topic_dfs = read_entity_tables(spark, sf_dir, MESSAGE_TABLES)
    return union_entity_results(
        {
            entity: audits.find_unpaired_tombstones(df)
            for entity, df in topic_dfs.items()
        }
    )


UNPAIRED_TOMBSTONES_SQL = f"""
    SELECT table_name, msg_partition, msg_offset,
        CASE WHEN is_delete AND NOT lead(is_tombstone, 1, false) OVER w
                THEN 'delete_without_tombstone'
            WHEN is_tombstone AND NOT lag(is_delete, 1, false) OVER w
                THEN 'tombstone_without_delete' END AS problem
    FROM (SELECT *, coalesce((doc ->> '__op') = 'd', false) AS is_delete,
        msg_value IS NULL AS is_tombstone FROM {MESSAGES} WHERE msg_key IS NOT NULL)
    WINDOW w AS (PARTITION BY table_name, msg_partition, msg_key ORDER BY msg_offset)
    QUALIFY problem IS NOT NULL"""


def topic_key_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find records whose changes may be out of order due to a missing or incorrect message key."""
    topic_dfs = read_entity_tables(spark, sf_dir, MESSAGE_TABLES)
    return union_entity_results(
        {
            entity: audits.find_message_key_violations(df, entity)
            for entity, df in topic_dfs.items()
        }
    )


MISPLACED_KEYS_SQL = f"""
    SELECT table_name, record_id, count(*) AS message_count,
        count(*) - count(msg_key) AS without_key,
        count(msg_key) FILTER ({json_integer_sql("key_field", "key_doc")} IS DISTINCT FROM record_id)
            AS wrong_key,
        count(DISTINCT msg_partition) > 1 AS several_partitions
    FROM (SELECT *, {json_object_sql("msg_key")} AS key_doc FROM {MESSAGES} WHERE record_id IS NOT NULL)
    GROUP BY 1, 2 HAVING without_key > 0 OR wrong_key > 0 OR several_partitions"""


def message_schema_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the fields and JSON types observed in each topic, and whether the schema declares them.

    Ingestion drops undeclared fields, so they are candidates for new bronze columns.
    """
    topic_dfs = read_entity_tables(spark, sf_dir, MESSAGE_TABLES)
    return union_entity_results(
        {
            entity: audits.build_field_inventory(df, entity)
            for entity, df in topic_dfs.items()
        }
    )


FIELD_INVENTORY_SQL = f"""
    SELECT table_name, field_name,
        CASE json_type(doc, '/' || field_name) WHEN 'VARCHAR' THEN 'string'
            WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' WHEN 'OBJECT' THEN 'object'
            WHEN 'ARRAY' THEN 'array' ELSE 'number' END AS json_type,
        count(*) AS message_count, min(msg_time) AS first_seen, max(msg_time) AS last_seen,
        field_name IN ('customer_id', '__op', '__ts_ms', '__db', '__table') OR if(
            table_name = 'orders', field_name IN ('order_id', 'amount', 'order_date', '__deleted'),
            field_name IN ('customer_name', 'join_date')) AS declared
    FROM (SELECT *, unnest(list_distinct(json_keys(doc))) AS field_name FROM {MESSAGES})
    GROUP BY 1, 2, 3"""


def late_event_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find late-arriving order events that would overwrite newer data in a naive upsert."""
    return audits.find_late_events(read_table(spark, sf_dir, "order_log"), ORDERS)


LATE_EVENTS_SQL = """
    SELECT e.order_id, e._seq, e._batch_id, e._cdc_op, e._cdc_ts_ms,
        max(newest_ms) - e._cdc_ts_ms AS behind_ms
    FROM order_log e JOIN (
        SELECT order_id, _batch_id, max(_cdc_ts_ms) AS newest_ms FROM order_log GROUP BY 1, 2) b
        ON b.order_id = e.order_id AND b._batch_id < e._batch_id AND newest_ms > e._cdc_ts_ms
    GROUP BY 1, 2, 3, 4, 5"""


def operation_sequence_anomalies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find order events with an invalid operation sequence, a sign of lost creates or deletes."""
    return audits.find_lifecycle_anomalies(
        read_table(spark, sf_dir, "order_log"), ORDERS
    )


LIFE_CYCLE_ANOMALIES_SQL = """
    SELECT order_id, _seq, _cdc_ts_ms, _cdc_op,
        lag(_cdc_op) OVER (PARTITION BY order_id ORDER BY _cdc_ts_ms, _seq) AS previous_op,
        CASE WHEN _cdc_op IN ('u', 'd') AND previous_op IS NULL THEN 'no_create'
            WHEN _cdc_op = 'c' AND previous_op IN ('c', 'u', 'r') THEN 'double_create'
            WHEN _cdc_op IN ('u', 'd') AND previous_op = 'd' THEN 'after_delete' END AS anomaly
    FROM (SELECT order_id, _cdc_ts_ms, _cdc_op, min(_seq) AS _seq FROM order_log
        WHERE _cdc_ts_ms IS NOT NULL AND _cdc_op IN ('c', 'u', 'd', 'r') GROUP BY 1, 2, 3)
    QUALIFY anomaly IS NOT NULL"""
