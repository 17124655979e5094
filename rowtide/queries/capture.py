"""Change data capture (CDC) queries: binlog publishing, snapshots, replication and restore."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, from_json

from rowtide.concurrency import map_concurrently
from rowtide.entities import CUSTOMERS, ENTITIES, ORDERS, Entity
from rowtide.jobs.capture import publish_changes, store_snapshot
from rowtide.jobs.ingestion import load_history, run_ingestion
from rowtide.jobs.pipeline import reload_snapshot
from rowtide.jobs.transform import merge_stored_bronze
from rowtide.layers.bronze import append_events
from rowtide.layers.gold import FACT_ORDERS
from rowtide.layers.silver import SilverTable
from rowtide.operators.combine import flatten_struct, union_all
from rowtide.plans import capture
from rowtide.queries.shared import LOG_TABLES, SOURCE_TABLES, read_entity_tables
from rowtide.queries.sql_parts import ORDER_DAY, current_rows_sql, iso_sql
from rowtide.sources.datasets import read_table
from rowtide.sources.topics import TopicFolder
from rowtide.storage.lake import Lake
from rowtide.storage.scratch import create_scratch_folder

DUMP_TS_MS = 1_707_091_200_000  # 2024-02-05 00:00 UTC
RESTORE_POINT_MS = 1_707_220_800_000  # 2024-02-06 12:00 UTC
SNAPSHOT_TS_MS = 1_707_350_400_000  # 2024-02-08 00:00 UTC

_KEY_FIELDS = "order_id bigint, customer_id bigint"
_VALUE_FIELDS = (
    "__op string, __ts_ms bigint, __db string, __table string, __deleted string, "
    "customer_id bigint, amount string, order_date string, customer_name string, join_date string"
)

ROW_CHANGES = """(
    SELECT *, if(src_table = 'orders', image.order_id, image.customer_id) AS record_id
    FROM (SELECT *, if(op = 'd', row_before, row_after) AS image FROM binlog_changes)
    WHERE db_name = 'source_db' AND src_table IN ('orders', 'customers')
        AND op IN ('c', 'u', 'd', 'r'))"""


def cdc_table_route(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the binlog changes routed to a topic or skipped, per table and operation."""
    return capture.build_routing_report(
        read_table(spark, sf_dir, "binlog_changes"), ENTITIES
    )


ROUTING_SQL = f"""
    SELECT b.db_name, b.src_table, b.op,
        if(b.db_name = 'source_db' AND b.src_table IN ('orders', 'customers'),
            'cdc.source_db.' || b.src_table, NULL) AS topic,
        count(record_id) AS published, count(*) - published AS skipped
    FROM binlog_changes b LEFT JOIN {ROW_CHANGES} r USING (log_pos) GROUP BY 1, 2, 3"""


def cdc_publish_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish the binlog to one directory per topic and return the parsed messages."""
    topics = publish_changes(
        read_table(spark, sf_dir, "binlog_changes"), _create_topic_factory(spark)
    )
    messages_df = union_all(topic.read() for topic in topics.values()).withColumns(
        {
            "key": from_json(col("msg_key").cast("string"), _KEY_FIELDS),
            "value": from_json(col("msg_value").cast("string"), _VALUE_FIELDS),
        }
    )
    return messages_df.select(
        "log_pos",
        col("msg_value").isNull().alias("is_tombstone"),
        "topic",
        coalesce("key.order_id", "key.customer_id").alias("record_id"),
        "value.*",
    )


PUBLISHED_MESSAGES_SQL = f"""
    WITH routed AS (
        SELECT *, 'cdc.source_db.' || src_table AS topic, src_table = 'orders' AS is_order
        FROM {ROW_CHANGES} WHERE record_id IS NOT NULL)
    SELECT log_pos, false AS is_tombstone, topic, record_id, op AS __op, ts_ms AS __ts_ms,
        db_name AS __db, src_table AS __table, (op = 'd')::VARCHAR AS __deleted,
        image.customer_id AS customer_id, if(is_order, image.amount::VARCHAR, NULL) AS amount,
        if(is_order, {iso_sql("image.order_date")}, NULL) AS order_date,
        if(is_order, NULL, image.customer_name) AS customer_name,
        if(is_order, NULL, {iso_sql("image.join_date")}) AS join_date
    FROM routed
    UNION ALL BY NAME
    SELECT log_pos, true AS is_tombstone, topic, record_id FROM routed WHERE op = 'd'"""


def topic_delivery_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish the binlog in two runs and return each message's partition and offset.

    The first run reads the binlog up to the restore point. The second reads the full binlog and
    publishes only the later changes. Messages for the same record share a partition and stay in order.
    """
    binlog_df = read_table(spark, sf_dir, "binlog_changes")
    topic_factory = _create_topic_factory(spark)
    (cutoff_log_pos,) = (
        binlog_df.filter(col("ts_ms") <= RESTORE_POINT_MS).agg(F.max("log_pos")).first()
    )
    publish_changes(binlog_df.filter(col("log_pos") <= cutoff_log_pos), topic_factory)
    topics = publish_changes(binlog_df, topic_factory)
    parsed_key = from_json(col("msg_key").cast("string"), _KEY_FIELDS)
    return union_all(topic.read() for topic in topics.values()).select(
        "log_pos",
        col("msg_value").isNull().alias("is_tombstone"),
        "topic",
        coalesce(parsed_key["order_id"], parsed_key["customer_id"]).alias("record_id"),
        "msg_partition",
        "msg_offset",
    )


DELIVERED_MESSAGES_SQL = f"""
    SELECT log_pos, is_tombstone, topic, record_id FROM ({PUBLISHED_MESSAGES_SQL})"""


def snapshot_reload_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build a lake from the change logs, load a fresh snapshot and return the fact table.

    This is the recovery path for a CDC outage that exceeds the binlog retention period.
    A reload deletes nothing, so orders missing from the snapshot remain with `from_snapshot` false.
    """
    lake = Lake.scratch(spark)

    def build_silver(entity: Entity) -> SilverTable:
        load_history(lake, entity, read_table(spark, sf_dir, LOG_TABLES[entity]))
        return merge_stored_bronze(lake, entity)

    silver_orders = map_concurrently(spark, ENTITIES, build_silver)[ORDERS]
    source_dfs = read_entity_tables(spark, sf_dir, SOURCE_TABLES)
    reload_snapshot(lake, source_dfs, (lake.root / "topics").path, SNAPSHOT_TS_MS)
    from_snapshot = col("_partition").isNotNull().alias("from_snapshot")
    fact_df = lake.table("gold", FACT_ORDERS).read().drop("_ingested_at")
    return fact_df.join(
        silver_orders.state.read().select(ORDERS.key, from_snapshot), ORDERS.key
    )


def _reloaded_silver_sql(entity: Entity) -> str:
    events_sql = f"""(
        FROM {LOG_TABLES[entity]} UNION ALL BY NAME
        SELECT *, 'r' AS _cdc_op, {SNAPSHOT_TS_MS} AS _cdc_ts_ms, {2**63 - 1} AS _seq, 1 AS reloaded
        FROM {SOURCE_TABLES[entity]})"""
    return current_rows_sql(events_sql, entity.key)


RELOADED_FACT_SQL = f"""
    SELECT order_id, o.customer_id, customer_name, amount, {ORDER_DAY} AS order_date,
        o.last_operation, o.reloaded IS NOT NULL AS from_snapshot
    FROM {_reloaded_silver_sql(ORDERS)} o LEFT JOIN {_reloaded_silver_sql(CUSTOMERS)} c USING (customer_id)"""


def cdc_replica_build(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bootstrap bronze from the database dump, ingest the binlog and return silver orders."""
    lake = Lake.scratch(spark)
    dump_df, binlog_df = (
        read_table(spark, sf_dir, name) for name in ("backup_orders", "binlog_changes")
    )
    append_events(
        lake, ORDERS, capture.build_snapshot_events(dump_df, ORDERS, DUMP_TS_MS), "dump"
    )
    topics = publish_changes(binlog_df, _create_topic_factory(spark), [ORDERS])
    run_ingestion(lake, {ORDERS: topics[ORDERS].stream()})
    return merge_stored_bronze(lake, ORDERS).current().drop("_ingested_at")


_DUMP_AND_BINLOG = f"""(
    SELECT *, 'r' AS _cdc_op, {DUMP_TS_MS} AS _cdc_ts_ms, -1 AS _seq FROM backup_orders
    UNION ALL BY NAME
    SELECT image.* REPLACE (to_timestamp(floor(epoch(image.order_date))) AS order_date),
        op AS _cdc_op, ts_ms AS _cdc_ts_ms, log_pos AS _seq
    FROM {ROW_CHANGES} WHERE src_table = 'orders' AND record_id IS NOT NULL)"""
REPLICA_SQL = f"""
    SELECT order_id, customer_id, amount, order_date, last_operation, _cdc_ts_ms
    FROM {current_rows_sql(_DUMP_AND_BINLOG, "order_id")}"""


def cdc_snapshot_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write each source order and customer as a snapshot-read envelope and return the after images.

    CDC starts with an initial snapshot because rows that never change do not appear in the binlog.
    """
    source_dfs = read_entity_tables(spark, sf_dir, SOURCE_TABLES)
    envelopes_df = store_snapshot(
        Lake.scratch(spark), source_dfs, SNAPSHOT_TS_MS
    ).read()
    value_columns = [
        "customer_id",
        "amount",
        "order_date",
        "customer_name",
        "join_date",
        "updated_at",
    ]
    return envelopes_df.select(
        "src_table",
        coalesce("row_after.order_id", "row_after.customer_id").alias("record_id"),
        "db_name",
        "op",
        "ts_ms",
        *flatten_struct("row_after", "", value_columns),
    )


SNAPSHOT_EVENTS_SQL = f"""
    SELECT src_table, record_id, 'source_db' AS db_name, 'r' AS op, {SNAPSHOT_TS_MS} AS ts_ms,
        customer_id, amount, order_date, customer_name, join_date, updated_at
    FROM (SELECT 'orders' AS src_table, order_id AS record_id, * FROM source_orders
        UNION ALL BY NAME
        SELECT 'customers' AS src_table, customer_id AS record_id, * FROM source_customers)"""


def cdc_json_encode(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Serialize all source orders to the JSON wire format, for a topic backfill or replay."""
    source_df = read_table(spark, sf_dir, "source_orders")
    unwrapped_df = capture.unwrap_envelopes(
        capture.build_snapshot_envelopes(source_df, ORDERS, SNAPSHOT_TS_MS), ORDERS
    )
    return capture.with_json_key_value(unwrapped_df, ORDERS).select(
        "order_id", "key_json", "value_json"
    )


ENCODED_ORDERS_SQL = f"""
    SELECT order_id, json_object('order_id', order_id)::VARCHAR AS key_json,
        json_object('order_id', order_id, 'customer_id', customer_id, 'amount', amount::VARCHAR,
            'order_date', {iso_sql("order_date")}, 'updated_at', {iso_sql("updated_at")},
            '__op', 'r', '__ts_ms', {SNAPSHOT_TS_MS}, '__db', 'source_db', '__table', 'orders',
            '__deleted', 'false')::VARCHAR AS value_json
    FROM source_orders"""


def cdc_snapshot_diff(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Diff the orders dump against the source table and return the creates, updates and deletes.

    Use these changes to backfill a period for which the binlog has expired.
    """
    old_df, new_df = (
        read_table(spark, sf_dir, name) for name in ("backup_orders", "source_orders")
    )
    value_columns = capture.get_source_value_columns(ORDERS)
    return capture.diff_snapshots(old_df, new_df, ORDERS).select(
        "order_id",
        "op",
        *flatten_struct("before", "before_", value_columns),
        *flatten_struct("after", "after_", value_columns),
    )


SNAPSHOT_DIFF_SQL = """
    SELECT coalesce(b.order_id, a.order_id) AS order_id,
        CASE WHEN b.order_id IS NULL THEN 'c' WHEN a.order_id IS NULL THEN 'd' ELSE 'u' END AS op,
        b.customer_id AS before_customer_id, b.amount AS before_amount,
        b.order_date AS before_order_date, b.updated_at AS before_updated_at,
        a.customer_id AS after_customer_id, a.amount AS after_amount,
        a.order_date AS after_order_date, a.updated_at AS after_updated_at
    FROM backup_orders b FULL JOIN source_orders a ON b.order_id = a.order_id
    WHERE b IS DISTINCT FROM a"""


def binlog_point_in_time_restore(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replay the binlog onto the orders dump up to the restore point and write the restored table."""
    dump_df, binlog_df = (
        read_table(spark, sf_dir, name) for name in ("backup_orders", "binlog_changes")
    )
    restored_df = capture.restore_to_point_in_time(
        dump_df, binlog_df, ORDERS, RESTORE_POINT_MS
    )
    return (
        Lake.scratch(spark)
        .table("source", "orders_restored")
        .replace(restored_df)
        .read()
    )


RESTORED_ORDERS_SQL = f"""
    SELECT order_id, customer_id, amount, order_date, updated_at FROM (
        SELECT *, 'r' AS op FROM backup_orders
        UNION ALL BY NAME SELECT image.*, op, log_pos FROM {ROW_CHANGES}
        WHERE src_table = 'orders' AND record_id IS NOT NULL AND ts_ms <= {RESTORE_POINT_MS})
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY log_pos DESC NULLS LAST) = 1
        AND op <> 'd'"""


def _create_topic_factory(spark: SparkSession) -> partial[TopicFolder]:
    return partial(TopicFolder, spark, create_scratch_folder(spark).path)
