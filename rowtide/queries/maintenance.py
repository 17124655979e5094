"""Table maintenance queries: schema evolution, clustering and compaction."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.types import DecimalType, LongType, StructField

from rowtide.entities import ORDERS
from rowtide.jobs.clustering import ClusteredSilver
from rowtide.jobs.compaction import compact
from rowtide.jobs.ingestion import load_history
from rowtide.jobs.preview import log_preview
from rowtide.layers.silver import SilverTable
from rowtide.queries.shared import WEEK_3
from rowtide.queries.sql_parts import (
    CURRENT_ORDERS,
    ORDER_EVENTS,
    current_rows_sql,
    timestamp_literal_sql,
)
from rowtide.sources.datasets import read_table, stream_table
from rowtide.storage.lake import Lake
from rowtide.streaming.bronze import ingest

DISCOUNT_FIELD = StructField("discount", DecimalType(5, 2))
CLUSTER_COLUMNS = ("customer_id", "order_date")
CLUSTERED_FILE_ROWS = 20_000
COMPACTED_FILE_ROWS = 50_000


def schema_add_column(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Add a discount column to the bronze orders table without rewriting any data files."""
    table = Lake.scratch(spark).table("bronze", ORDERS.name)
    evolved_df = (
        table.replace(read_table(spark, sf_dir, "order_log"))
        .add_columns([DISCOUNT_FIELD])
        .read()
    )
    log_preview(
        "widened orders", evolved_df.select("order_id", "amount", "discount"), limit=5
    )
    return evolved_df.select("order_id", "_seq", "amount", "discount")


EVOLVED_LOG_SQL = (
    "SELECT order_id, _seq, amount, NULL::DECIMAL(5, 2) AS discount FROM order_log"
)


def schema_merge_append(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append messages to bronze orders, merging their discount field into the table schema."""
    lake = Lake.scratch(spark)
    table = load_history(lake, ORDERS, read_table(spark, sf_dir, "order_log"))
    messages = stream_table(spark, sf_dir, "order_messages")
    ingest(lake, ORDERS.with_fields(DISCOUNT_FIELD), messages).drain()
    origin = when(col("_partition").isNull(), "log").otherwise("message")
    return table.read().select(
        origin.alias("origin"), "order_id", "_seq", "amount", "discount"
    )


LOG_AND_MESSAGES_SQL = f"""
    SELECT 'log' AS origin, * FROM ({EVOLVED_LOG_SQL})
    UNION ALL SELECT 'message', order_id, _seq, amount, discount FROM {ORDER_EVENTS}"""


def schema_sync_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return silver orders after two merges, with columns added, dropped and retyped in between."""
    lake = Lake.scratch(spark)
    log_df = read_table(spark, sf_dir, "order_log")
    SilverTable(lake, ORDERS).catch_up(
        log_df.filter(col("_ingested_at") < WEEK_3), "_ingested_at"
    )
    fields = (
        StructField("customer_id", LongType()),
        StructField("amount", DecimalType(12, 2)),
        StructField("_batch_id", LongType()),
    )
    evolved_silver = SilverTable(lake, replace(ORDERS, fields=fields)).catch_up(
        log_df, "_ingested_at"
    )
    return evolved_silver.current().select(
        "order_id", "customer_id", "amount", "last_operation", "_cdc_ts_ms", "_batch_id"
    )


REVISED_SILVER_SQL = f"""
    SELECT order_id, customer_id, amount::DECIMAL(12, 2) AS amount, last_operation, _cdc_ts_ms,
        if(_ingested_at < {timestamp_literal_sql(WEEK_3)}, NULL, _batch_id) AS _batch_id
    FROM {CURRENT_ORDERS}"""


def cluster_by_rewrite(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster silver orders by customer and order date, and return each order with its file name.

    A lookup by customer can then skip all but one or two files.
    """
    clustered = _create_clustered_orders(spark)
    clustered.silver.rebuild(read_table(spark, sf_dir, "order_log"))
    clustered.refresh()
    return _read_orders_with_file_names(clustered)


CLUSTERED_ORDERS_SQL = (
    f"SELECT order_id, customer_id, amount, order_date FROM {CURRENT_ORDERS}"
)


def incremental_recluster(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge and recluster each batch of corrections, then return each order with its file name.

    Only files whose key ranges are affected by a batch are rewritten. All other files remain as
    they were initially written from the log.
    """
    clustered = _create_clustered_orders(spark)
    corrections = read_table(spark, sf_dir, "order_corrections")
    clustered.silver.rebuild(read_table(spark, sf_dir, "order_log"))
    clustered.refresh()
    for (batch_id,) in sorted(corrections.select("_batch_id").distinct().collect()):
        clustered.silver.merge(corrections.filter(col("_batch_id") == batch_id))
        clustered.refresh()
    return _read_orders_with_file_names(clustered)


RECLUSTERED_ORDERS_SQL = f"""
    SELECT order_id, customer_id, amount, order_date
    FROM {current_rows_sql("(FROM order_log UNION ALL BY NAME FROM order_corrections)", "order_id")}"""


def compact_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the order log as one file per batch, compact it, and return each row with its file.

    Frequent batches produce many small files, which soon cost more to open than to read.
    """
    table = Lake.scratch(spark).table("bronze", ORDERS.name)
    table.replace(read_table(spark, sf_dir, "order_log"), partition_by=["_batch_id"])
    compact(table, COMPACTED_FILE_ROWS, keep_partitions=False)
    return table.read(file_name="file_path")


COMPACTED_LOG_SQL = "SELECT * FROM order_log"


def _create_clustered_orders(spark: SparkSession) -> ClusteredSilver:
    return ClusteredSilver(
        Lake.scratch(spark), ORDERS, CLUSTER_COLUMNS, CLUSTERED_FILE_ROWS
    )


def _read_orders_with_file_names(clustered: ClusteredSilver) -> DataFrame:
    return clustered.read(file_name="file_path").select(
        ORDERS.key, *ORDERS.values, "file_name"
    )
