"""Readers for a directory of Parquet dumps, with one `<name>.parquet` file or directory per table."""

from pyspark.sql import DataFrame, SparkSession

from rowtide.sources.topics import MESSAGE_SCHEMA, read_parquet_stream

_ORDER_DDL = (
    "order_id bigint, customer_id bigint, amount decimal(10,2), order_date timestamp"
)
_CUSTOMER_DDL = "customer_id bigint, customer_name string, join_date timestamp"
_EVENT_DDL = "_cdc_op string, _cdc_ts_ms bigint, _ingested_at timestamp, _seq bigint, _batch_id bigint"
_ROW_IMAGE_DDL = f"struct<{_ORDER_DDL}, customer_name string, join_date timestamp, updated_at timestamp>"

SCHEMAS = {
    "order_log": f"{_ORDER_DDL}, _cdc_deleted boolean, {_EVENT_DDL}",
    "order_corrections": f"{_ORDER_DDL}, _cdc_deleted boolean, {_EVENT_DDL}",
    "customer_log": f"{_CUSTOMER_DDL}, {_EVENT_DDL}",
    "order_messages": MESSAGE_SCHEMA,
    "customer_messages": MESSAGE_SCHEMA,
    "customer_snapshots": (
        "msg_offset bigint, msg_partition int, msg_time timestamp, msg_key binary, "
        "msg_value binary, snapshot_ms bigint, is_first boolean, is_last boolean"
    ),
    "binlog_changes": (
        "log_pos bigint, db_name string, src_table string, op string, ts_ms bigint, "
        f"row_before {_ROW_IMAGE_DDL}, row_after {_ROW_IMAGE_DDL}"
    ),
    "source_orders": f"{_ORDER_DDL}, updated_at timestamp",
    "backup_orders": f"{_ORDER_DDL}, updated_at timestamp",
    "source_customers": f"{_CUSTOMER_DDL}, updated_at timestamp",
    "employees": "emp_id bigint, emp_name string, dept string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, which avoids opening files for schema inference."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table's files as a streaming DataFrame."""
    return read_parquet_stream(spark, f"{data_dir}/{name}.parquet", SCHEMAS[name])
