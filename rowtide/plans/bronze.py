"""Decoding of topic messages into typed bronze rows, and time travel queries on bronze."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    count_if,
    current_timestamp,
    explode,
    get,
    lit,
    lower,
    map_from_entries,
    octet_length,
    regexp_replace,
    size,
    when,
)
from pyspark.sql.types import LongType, StringType, StructField

from rowtide.entities import (
    CREATE,
    DELETE,
    ROW_OPERATIONS,
    SNAPSHOT_READ,
    UPDATE,
    Entity,
)
from rowtide.functions.times import utc_day
from rowtide.functions.wire import (
    from_wire,
    parse_json_entries,
    parse_json_field,
    parse_json_fields,
    json_skeleton,
    infer_json_types,
)
from rowtide.operators.latest import get_top_k_distinct
from rowtide.operators.sizes import ensure_parallelism

TOMBSTONE = "tombstone"

OPERATION_FIELD = StructField("__op", StringType())
_TIMESTAMP_FIELD = StructField("__ts_ms", LongType())
_DELETED_FIELD = StructField("__deleted", StringType())
_PAYLOAD_FIELD = StructField("payload", StringType())


def get_declared_fields(entity: Entity) -> list[str]:
    """Return the message fields that ingestion recognizes. All other fields are dropped."""
    return [*(field.name for field in _get_stored_fields(entity)), "__db", "__table"]


def decode_messages(
    messages: DataFrame, entity: Entity, keep: Sequence[str] = ()
) -> DataFrame:
    """Decode each message with a valid record key into a typed row. Supports batch and streaming.

    Deletes and redelivered events are retained, and malformed non-key fields become null.
    `_partition` and `_seq` hold the message's topic partition and offset.

    Args:
        keep: Columns of `messages` to pass through.
    """
    fields = col("_fields")
    delete_flag = (from_wire(fields, _DELETED_FIELD) == "true").alias("_cdc_deleted")
    decoded = _with_parsed_fields(
        ensure_parallelism(messages), _get_stored_fields(entity)
    ).select(
        col("msg_partition").alias("_partition"),
        col("msg_offset").alias("_seq"),
        *(
            from_wire(fields, field).alias(field.name)
            for field in (entity.key_field, *entity.fields)
        ),
        *([delete_flag] if entity.keeps_delete_flag else []),
        from_wire(fields, OPERATION_FIELD).alias("_cdc_op"),
        from_wire(fields, _TIMESTAMP_FIELD).alias("_cdc_ts_ms"),
        *keep,
    )
    return decoded.filter(col(entity.key).isNotNull())


def decode_with_ingestion_time(messages: DataFrame, entity: Entity) -> DataFrame:
    """Decode messages and set `_ingested_at` to now, for merging without a bronze table."""
    return decode_messages(messages, entity).withColumn(
        "_ingested_at", current_timestamp()
    )


def with_partition_date(events: DataFrame, entity: Entity) -> DataFrame:
    """Add the bronze table's UTC date partition column, directly after its source timestamp."""
    if not entity.partition_time:
        return events
    columns: list[Column | str] = list(events.columns)
    partition_date = utc_day(entity.partition_time).alias(*entity.partition_columns)
    columns.insert(events.columns.index(entity.partition_time) + 1, partition_date)
    return events.select(*columns)


def with_reject_reason(messages: DataFrame, entity: Entity) -> DataFrame:
    """Add `reason`: why `decode_messages` drops the message, or null if it is accepted."""
    raw_key = col("_fields")[entity.key]
    reason = (
        when(col("msg_value").isNull(), TOMBSTONE)
        .when(col("_fields").isNull(), "not_json_object")
        .when(raw_key.isNull(), "missing_key")
        .when(from_wire(col("_fields"), entity.key_field).isNull(), "bad_key")
    )
    return (
        _with_parsed_fields(messages, [entity.key_field])
        .withColumn("reason", reason)
        .drop("_fields")
    )


def get_rejected_messages(messages: DataFrame, entity: Entity) -> DataFrame:
    """Return the raw messages that ingestion drops, with `reason` and `value_bytes` added."""
    rejected = with_reject_reason(ensure_parallelism(messages), entity).dropna(
        subset="reason"
    )
    return rejected.withColumn("value_bytes", octet_length("msg_value"))


def recover_rejected_events(rejects: DataFrame, entity: Entity) -> DataFrame:
    """Recover events from rejected messages that can be repaired unambiguously.

    Handles records wrapped in a `payload` envelope, as written by converters that embed schemas,
    and keys whose value is quoted or whose name differs in case. A message stays rejected unless
    all of its key fields, at the top level and in the payload, hold the same integer.
    """
    value = col("msg_value")
    payload = col("_payload")

    def extract_key_values(record: Column) -> Column:
        key_entries = F.filter(
            parse_json_entries(record), lambda entry: lower(entry["key"]) == entity.key
        )
        return coalesce(key_entries["value"], array())

    is_wrapped = (
        map_from_entries(infer_json_types(value))[_PAYLOAD_FIELD.name] == "object"
    )
    df = rejects.withColumn(
        "_payload", when(is_wrapped, parse_json_field(value, _PAYLOAD_FIELD))
    )
    key_values = array_distinct(
        concat(extract_key_values(value), extract_key_values(payload))
    )
    df = df.withColumn("_keys", explode(array(key_values)))
    key = get("_keys", 0)
    df = df.filter((size("_keys") == 1) & key.rlike(r"\A-?\d+\z"))
    # The parser keeps the last value of a duplicate field, so append the repaired key at the end.
    json_prefix = regexp_replace(
        coalesce(payload, value.cast("string")), r"\}\s*\z", ""
    )
    repaired_json = concat(json_prefix, lit(f',"{entity.key}":'), key, lit("}"))
    return decode_messages(df.withColumn("msg_value", repaired_json), entity)


def group_by_message_structure(messages: DataFrame) -> DataFrame:
    """Return one skeleton `msg_value` per JSON structure, with its message count and time range."""
    skeleton = json_skeleton(col("msg_value")).alias("msg_value")
    grouped = ensure_parallelism(messages).groupBy(skeleton)
    return grouped.agg(
        count("*").alias("message_count"),
        F.min("msg_time").alias("first_seen"),
        F.max("msg_time").alias("last_seen"),
    )


def as_of_version(bronze: DataFrame, version: int) -> DataFrame:
    """Return bronze as of `version`. The table is append-only, so a filter is sufficient."""
    return bronze.filter(col("_batch_id") <= version)


def as_of_time(bronze: DataFrame, timestamp: datetime) -> DataFrame:
    """Return bronze as of `timestamp`, by ingestion time."""
    return bronze.filter(col("_ingested_at") <= timestamp)


def get_commit_history(bronze: DataFrame) -> DataFrame:
    """Return one row per batch, with its commit time and row counts by operation."""
    operation = col("_cdc_op")
    return bronze.groupBy("_batch_id").agg(
        F.max("_ingested_at").alias("committed_at"),
        count("*").alias("row_count"),
        *count_operations(),
        count_if(operation == SNAPSHOT_READ).alias("snapshot_reads"),
        count_if(operation.isNull() | ~operation.isin(*ROW_OPERATIONS)).alias(
            "other_ops"
        ),
    )


def count_operations() -> list[Column]:
    """Return the aggregate expressions for the `creates`, `updates` and `deletes` counts."""
    aliases = {CREATE: "creates", UPDATE: "updates", DELETE: "deletes"}
    return [count_if(col("_cdc_op") == op).alias(name) for op, name in aliases.items()]


def get_last_ingested(bronze: DataFrame, entity: Entity, k: int = 1) -> DataFrame:
    """Return the `k` most recently ingested events, ignoring duplicate rows."""
    return get_top_k_distinct(bronze, ["_ingested_at", "_seq", entity.key], k)


def _get_stored_fields(entity: Entity) -> list[StructField]:
    delete_flag = [_DELETED_FIELD] if entity.keeps_delete_flag else []
    return [
        entity.key_field,
        *entity.fields,
        *delete_flag,
        OPERATION_FIELD,
        _TIMESTAMP_FIELD,
    ]


def _with_parsed_fields(
    messages: DataFrame, fields: Sequence[StructField]
) -> DataFrame:
    # The explode blocks predicate pushdown, as Spark doesn't push filters through a generator. With
    # a plain projection, every filter on a field would get its own copy of the parse expression.
    parsed = explode(array(parse_json_fields(col("msg_value"), fields)))
    return messages.withColumn("_fields", parsed)
