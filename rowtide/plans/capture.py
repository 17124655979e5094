"""Convert source rows and binlog envelopes to topic messages.

An envelope has `db_name`, `src_table`, `op`, `ts_ms` and the row images `row_before` and
`row_after`; binlog envelopes also have a `log_pos`. A message is a flattened envelope:
one row image, followed by `__op`, `__ts_ms`, `__db`, `__table` and `__deleted`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    current_timestamp,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    timestamp_millis,
    to_json,
    when,
)

from rowtide.entities import (
    CREATE,
    DELETE,
    ROW_OPERATIONS,
    SNAPSHOT_READ,
    TOPIC_PREFIX,
    UPDATE,
    Entity,
)
from rowtide.functions.wire import to_wire
from rowtide.operators.combine import (
    label_by_presence,
    filter_changed,
    join_before_after,
)
from rowtide.operators.latest import get_latest_per_key

_EVENT_FIELDS = ("__op", "__ts_ms", "__db", "__table", "__deleted")


def get_source_value_columns(entity: Entity) -> list[str]:
    """Return the source table's non-key columns, including its `updated_at` timestamp."""
    return [*entity.values, "updated_at"]


def build_snapshot_envelopes(
    source_df: DataFrame, entity: Entity, ts_ms: int
) -> DataFrame:
    """Wrap each source row in a snapshot-read envelope at `ts_ms`, to start or restart capture."""
    row_image = struct(entity.key, *get_source_value_columns(entity))
    return source_df.select(
        lit(entity.database).alias("db_name"),
        lit(entity.name).alias("src_table"),
        lit(SNAPSHOT_READ).alias("op"),
        lit(ts_ms).cast("bigint").alias("ts_ms"),
        when(lit(False), row_image).alias("row_before"),
        row_image.alias("row_after"),
    )


def diff_snapshots(old_df: DataFrame, new_df: DataFrame, entity: Entity) -> DataFrame:
    """Return the net change per key between two full snapshots as `op`, `before` and `after`."""
    changed_df = filter_changed(
        join_before_after(
            old_df, new_df, [entity.key], get_source_value_columns(entity)
        )
    )
    operation = label_by_presence(only_before=DELETE, only_after=CREATE, both=UPDATE)
    return changed_df.select(entity.key, operation.alias("op"), "before", "after")


def filter_row_changes(envelopes: DataFrame, entity: Entity) -> DataFrame:
    """Keep the row-level changes to the entity's table. Truncates are not row-level changes."""
    return envelopes.filter(_matches_entity(entity) & col("op").isin(*ROW_OPERATIONS))


def build_routing_report(
    binlog: DataFrame, entities: Sequence[Entity], prefix: str = TOPIC_PREFIX
) -> DataFrame:
    """Count published and skipped changes per table and operation, with the topic, if any."""
    topic = coalesce(
        *(when(_matches_entity(entity), entity.topic(prefix)) for entity in entities)
    )
    key = coalesce(
        *(
            when(_matches_entity(entity), get_row_image()[entity.key])
            for entity in entities
        )
    )
    is_published = col("op").isin(*ROW_OPERATIONS) & key.isNotNull()
    return binlog.groupBy("db_name", "src_table", "op", topic.alias("topic")).agg(
        count_if(is_published).alias("published"),
        count_if(~is_published).alias("skipped"),
    )


def get_row_image() -> Column:
    """Return the envelope's before image for a delete, and its after image otherwise."""
    return when(col("op") == DELETE, col("row_before")).otherwise(col("row_after"))


def unwrap_envelopes(
    envelopes: DataFrame, entity: Entity, keep: Sequence[str] = ()
) -> DataFrame:
    """Flatten the entity's envelopes. A delete becomes its before image with `__deleted` set.

    Args:
        keep: Columns of `envelopes` to pass through.
    """
    flattened_df = filter_row_changes(envelopes, entity).select(
        *keep,
        *(
            get_row_image()[name].alias(name)
            for name in [entity.key, *get_source_value_columns(entity)]
        ),
        col("op").alias("__op"),
        col("ts_ms").alias("__ts_ms"),
        col("db_name").alias("__db"),
        col("src_table").alias("__table"),
        (col("op") == DELETE).cast("string").alias("__deleted"),
    )
    return flattened_df.filter(col(entity.key).isNotNull())


def build_snapshot_events(
    source_df: DataFrame, entity: Entity, ts_ms: int, op: Column | None = None
) -> DataFrame:
    """Convert source rows to bronze events at `ts_ms`, to append directly, bypassing the topic.

    Any streamed event with the same millisecond timestamp is treated as newer.

    Args:
        op: The operation for each row. Defaults to a snapshot read.
    """
    return source_df.select(
        entity.key,
        *entity.values,
        (lit(SNAPSHOT_READ) if op is None else op).alias("_cdc_op"),
        lit(ts_ms).cast("bigint").alias("_cdc_ts_ms"),
        current_timestamp().alias("_ingested_at"),
        lit(-1).cast("bigint").alias("_seq"),
    )


def with_json_key_value(changes_df: DataFrame, entity: Entity) -> DataFrame:
    """Add `key_json` and `value_json` to unwrapped changes. Null fields are serialized too."""

    def serialize_json(columns: Sequence[str]) -> Column:
        fields = [
            to_wire(col(name), changes_df.schema[name].dataType).alias(name)
            for name in columns
        ]
        return to_json(struct(*fields), {"ignoreNullFields": "false"})

    value_json = serialize_json(
        [entity.key, *get_source_value_columns(entity), *_EVENT_FIELDS]
    )
    return changes_df.withColumns(
        {"key_json": serialize_json([entity.key]), "value_json": value_json}
    )


def build_topic_messages(
    binlog: DataFrame,
    entity: Entity,
    prefix: str = TOPIC_PREFIX,
    num_partitions: int = 3,
    keep_tombstones: bool = True,
) -> DataFrame:
    """Convert the entity's binlog changes to messages without offsets, plus delete tombstones.

    A key always maps to the same partition. Each message keeps its `log_pos`, and `place` is the
    sort key for the order in which the messages must be sent.
    """
    has_tombstone = (col("__op") == DELETE) & lit(keep_tombstones)
    changes_df = with_json_key_value(
        unwrap_envelopes(binlog, entity, keep=["log_pos"]), entity
    ).withColumn("_tombstone", explode(sequence(lit(0), has_tombstone.cast("int"))))
    return changes_df.select(
        pmod(F.hash(entity.key), lit(num_partitions)).alias("msg_partition"),
        lit(entity.topic(prefix)).alias("topic"),
        timestamp_millis("__ts_ms").alias("msg_time"),
        col("key_json").cast("binary").alias("msg_key"),
        when(col("_tombstone") == 0, col("value_json").cast("binary")).alias(
            "msg_value"
        ),
        "log_pos",
        struct("log_pos", entity.key, "_tombstone").alias("place"),
    )


def restore_to_point_in_time(
    dump_df: DataFrame, binlog: DataFrame, entity: Entity, until_ms: int
) -> DataFrame:
    """Restore the source table as of `until_ms` from an earlier dump and the subsequent binlog.

    Row images are complete, so only the latest change per key matters and no replay is needed.
    """
    columns = [entity.key, *get_source_value_columns(entity)]
    changes_df = unwrap_envelopes(
        binlog.filter(col("ts_ms") <= until_ms), entity, keep=["log_pos"]
    )
    latest_df = get_latest_per_key(changes_df, [entity.key], ["log_pos"])
    unchanged_df = dump_df.join(latest_df, entity.key, "left_anti").select(*columns)
    return unchanged_df.unionByName(
        latest_df.filter(col("__op") != DELETE).select(*columns)
    )


def _matches_entity(entity: Entity) -> Column:
    return (col("db_name") == entity.database) & (col("src_table") == entity.name)
