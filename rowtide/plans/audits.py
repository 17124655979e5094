"""Data quality audits for lost, late or malformed changes in the binlog, topics and bronze."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    inline,
    lag,
    lit,
    min_by,
    struct,
    when,
)

from rowtide.entities import CREATE, DELETE, ROW_OPERATIONS, UPDATE, Entity
from rowtide.functions.numbers import floor_to
from rowtide.functions.wire import parse_json_field, infer_json_types, to_wire
from rowtide.operators.timelines import Timeline
from rowtide.plans.bronze import (
    OPERATION_FIELD,
    get_declared_fields,
    decode_messages,
    group_by_message_structure,
)
from rowtide.plans.capture import (
    filter_row_changes,
    get_row_image,
    get_source_value_columns,
)

_OFFSETS_PER_BLOCK = 16_384


def get_column_changes(binlog: DataFrame, entity: Entity) -> DataFrame:
    """Return one row per update and changed column, with the old and new values as strings."""
    before = col("row_before")
    after = col("row_after")
    updates = filter_row_changes(binlog, entity).filter(
        (col("op") == UPDATE) & before.isNotNull() & after.isNotNull()
    )
    column_diffs = [
        when(
            ~before[field.name].eqNullSafe(after[field.name]),
            struct(
                lit(field.name).alias("column_name"),
                to_wire(before[field.name], field.dataType)
                .cast("string")
                .alias("old_value"),
                to_wire(after[field.name], field.dataType)
                .cast("string")
                .alias("new_value"),
            ),
        )
        for field in entity.fields
    ]
    return updates.select("*", inline(array_compact(array(*column_diffs)))).select(
        "log_pos",
        "column_name",
        "src_table",
        "ts_ms",
        after[entity.key].alias("record_id"),
        "old_value",
        "new_value",
    )


def find_continuity_breaks(binlog: DataFrame, entity: Entity) -> DataFrame:
    """Find binlog changes inconsistent with the key's previous change, implying a lost change."""
    value_cols = get_source_value_columns(entity)
    changes = filter_row_changes(binlog, entity).select(
        "log_pos",
        "op",
        get_row_image()[entity.key].alias(entity.key),
        col("row_before").isNotNull().alias("has_before"),
        struct(*(f"row_before.{name}" for name in value_cols)).alias("before"),
        struct(*(f"row_after.{name}" for name in value_cols)).alias("after"),
    )
    with_previous = Timeline([entity.key], "log_pos").apply(
        changes.filter(col(entity.key).isNotNull()),
        lambda events, timeline: timeline.with_neighbours(
            events, "log_pos", "op", "after"
        ),
    )
    was_deleted = col("previous.op") == DELETE
    is_update_or_delete = col("op").isin(UPDATE, DELETE)
    image_mismatch = col("has_before") & ~col("before").eqNullSafe(
        col("previous.after")
    )
    problem = (
        when((col("op") == CREATE) & ~was_deleted, "missed_delete")
        .when(is_update_or_delete & was_deleted, "missed_create")
        .when(is_update_or_delete & ~was_deleted & image_mismatch, "missed_update")
    )
    return with_previous.select(
        "log_pos",
        entity.key,
        col("previous.log_pos").alias("previous_log_pos"),
        problem.alias("problem"),
    ).dropna(subset="problem")


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Find each range of missing offsets between two messages of a topic partition.

    Offsets are first counted in blocks. Only messages in incomplete blocks are shuffled, and the
    window over each topic partition processes just one row per block.
    """
    offset = col("msg_offset")
    prev_offset = col("previous")
    block_keys = ["msg_partition", "block"]
    offsets = messages.withColumn("block", floor_to(offset, _OFFSETS_PER_BLOCK))
    block_stats = offsets.groupBy(*block_keys).agg(
        F.min(offset).alias("msg_offset"),
        min_by("msg_time", offset).alias("msg_time"),
        F.max(offset).alias("last"),
        (count("*") <= F.max(offset) - F.min(offset)).alias("has_holes"),
    )
    columns = [*block_keys, "msg_offset", "msg_time"]
    prev_block_end = lag("last").over(
        Window.partitionBy("msg_partition").orderBy("block")
    )
    between_blocks = block_stats.select(*columns, prev_block_end.alias("previous"))
    within_blocks = offsets.join(
        block_stats.filter("has_holes"), block_keys, "left_semi"
    ).select(
        *columns,
        lag(offset)
        .over(Window.partitionBy(*block_keys).orderBy(offset))
        .alias("previous"),
    )
    gaps = between_blocks.unionByName(within_blocks).filter(offset > prev_offset + 1)
    return gaps.select(
        "msg_partition",
        (prev_offset + 1).alias("first_missing"),
        (offset - 1).alias("last_missing"),
        (offset - prev_offset - 1).alias("missing_count"),
        col("msg_time").alias("resumed_at"),
    )


def find_unpaired_tombstones(messages: DataFrame) -> DataFrame:
    """Find deletes not followed by a tombstone, and tombstones not preceded by a delete."""
    # Parse only the few messages that contain the delete op code as a plain or escaped JSON string.
    raw_json = col("msg_value").cast("string")
    maybe_delete = raw_json.contains(f'"{DELETE}"') | raw_json.contains(
        rf'"\u{ord(DELETE):04x}"'
    )
    operation = when(maybe_delete, parse_json_field(raw_json, OPERATION_FIELD))
    classified = messages.filter(col("msg_key").isNotNull()).select(
        "msg_partition",
        "msg_key",
        "msg_offset",
        col("msg_value").isNull().alias("is_tombstone"),
        operation.eqNullSafe(DELETE).alias("is_delete"),
    )
    ordered = Timeline(["msg_partition", "msg_key"], "msg_offset").apply(
        classified,
        lambda events, timeline: timeline.with_neighbours(
            events, "is_tombstone", "is_delete"
        ),
    )
    unpaired_delete = col("is_delete") & ~col("next.is_tombstone").eqNullSafe(True)
    unpaired_tombstone = col("is_tombstone") & ~col("previous.is_delete").eqNullSafe(
        True
    )
    problem = when(unpaired_delete, "delete_without_tombstone").when(
        unpaired_tombstone, "tombstone_without_delete"
    )
    flagged = ordered.select("msg_partition", "msg_offset", problem.alias("problem"))
    return flagged.dropna(subset="problem")


def find_message_key_violations(messages: DataFrame, entity: Entity) -> DataFrame:
    """Find records whose messages have a missing or mismatched key, or span several partitions.

    A topic preserves the order of a record's changes only if its key routes them all to the same
    partition. Silver relies on that order for events within the same millisecond.
    """
    record_key = col(entity.key)
    message_key = parse_json_field(col("msg_key"), entity.key_field)
    events = decode_messages(messages, entity, keep=["msg_key"])
    record_stats = events.groupBy(record_key.alias("record_id")).agg(
        count("*").alias("message_count"),
        count_if(col("msg_key").isNull()).alias("without_key"),
        count_if(
            col("msg_key").isNotNull() & ~message_key.eqNullSafe(record_key)
        ).alias("wrong_key"),
        (F.min("_partition") != F.max("_partition")).alias("several_partitions"),
    )
    return record_stats.filter("without_key > 0 OR wrong_key > 0 OR several_partitions")


def build_field_inventory(messages: DataFrame, entity: Entity) -> DataFrame:
    """List each top-level field and JSON type in a topic, and whether ingestion declares it."""
    fields = group_by_message_structure(messages).select(
        "*", inline(infer_json_types(col("msg_value")))
    )
    field_stats = fields.groupBy("field_name", "json_type").agg(
        F.sum("message_count").alias("message_count"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )
    return field_stats.withColumn(
        "declared", col("field_name").isin(get_declared_fields(entity))
    )


def find_late_events(bronze: DataFrame, entity: Entity) -> DataFrame:
    """Find events that arrived in a later batch than a newer event for their key, and their lag."""
    columns = [entity.key, "_seq", "_batch_id", "_cdc_op", "_cdc_ts_ms"]

    def filter_late_events(events: DataFrame, timeline: Timeline) -> DataFrame:
        with_max_ts = timeline.with_earlier_max(
            events.distinct(), "_cdc_ts_ms", "newest_ms"
        )
        lag_ms = (col("newest_ms") - col("_cdc_ts_ms")).alias("behind_ms")
        return with_max_ts.select(*columns, lag_ms).filter(col("behind_ms") > 0)

    timestamped_events = bronze.filter(col("_cdc_ts_ms").isNotNull()).select(*columns)
    return Timeline([entity.key], "_batch_id").apply(
        timestamped_events, filter_late_events
    )


def find_lifecycle_anomalies(bronze: DataFrame, entity: Entity) -> DataFrame:
    """Find invalid operation sequences per key, after deduplicating redelivered events."""
    operation = col("_cdc_op")

    def with_previous_op(events: DataFrame, timeline: Timeline) -> DataFrame:
        deduped = events.groupBy(entity.key, "_cdc_ts_ms", "_cdc_op").agg(
            F.min("_seq").alias("_seq")
        )
        return timeline.with_neighbours(deduped, "_cdc_op")

    valid_events = bronze.filter(
        col("_cdc_ts_ms").isNotNull() & operation.isin(*ROW_OPERATIONS)
    )
    ordered = Timeline([entity.key], "_cdc_ts_ms", ties=["_seq"]).apply(
        valid_events, with_previous_op
    )

    previous_op = col("previous._cdc_op")
    is_update_or_delete = operation.isin(UPDATE, DELETE)
    anomaly = (
        when(is_update_or_delete & previous_op.isNull(), "no_create")
        .when((operation == CREATE) & (previous_op != DELETE), "double_create")
        .when(is_update_or_delete & (previous_op == DELETE), "after_delete")
    )
    return ordered.select(
        entity.key,
        "_seq",
        "_cdc_ts_ms",
        "_cdc_op",
        previous_op.alias("previous_op"),
        anomaly.alias("anomaly"),
    ).dropna(subset="anomaly")
