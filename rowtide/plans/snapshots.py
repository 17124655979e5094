"""Detect missed deletes from rows that are absent from a snapshot.

A snapshot has no event for a row that was deleted while capture was down, so silver would keep the
row forever. However, a row is also absent if its message was lost, is unreadable or is delayed.

Snapshot messages carry the snapshot timestamp, `snapshot_ms`. The `is_first` and `is_last` flags
mark the first and last message in each partition.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    lit,
    when,
)

from rowtide.entities import Entity
from rowtide.functions.wire import parse_json_field
from rowtide.operators.sizes import ensure_parallelism
from rowtide.storage.scratch import materialize

MISSED_DELETE = "missed_delete"


def find_rows_missing_from_snapshot(
    silver: DataFrame,
    messages: DataFrame,
    entity: Entity,
    source: DataFrame | None = None,
) -> DataFrame:
    """Find silver rows that predate the reference snapshot and are missing from it.

    The reference is the latest healthy snapshot, falling back to the latest finished one, then to
    the latest overall. Keys are parsed from the message value, or from `msg_key` if the value is
    rejected. Rows present in a later snapshot are excluded. With no snapshot, the result is empty.

    Args:
        source: The live source table, used to verify each delete regardless of snapshot health.

    Returns:
        The rows with `snapshot_ms` and `cause`. The cause is `missed_delete` only if the row is
        absent from the source or, without a source, if the snapshot is healthy. Otherwise it is
        the snapshot's `flaw` (see `check_snapshot_health`) or `created_again`.
    """
    keyed_messages = materialize(_extract_record_keys(messages, entity))
    health_issue = col("flaw")
    sort_order = [
        health_issue.isNotNull(),
        health_issue.eqNullSafe("unfinished_snapshot"),
        desc("snapshot_ms"),
    ]
    reference_snapshot = (
        check_snapshot_health(keyed_messages, entity)
        .orderBy(*sort_order)
        .select("snapshot_ms", "flaw")
        .first()
    )
    snapshot_ms, health_issue = (
        lit(value) for value in reference_snapshot or (None, None)
    )

    pre_snapshot_df = silver.filter(
        coalesce(col("_cdc_ts_ms") < snapshot_ms, snapshot_ms.isNotNull())
    )
    snapshot_keys_df = (
        keyed_messages.filter(col("snapshot_ms") >= snapshot_ms)
        .select(entity.key)
        .distinct()
    )
    missing_df = pre_snapshot_df.join(snapshot_keys_df, entity.key, "left_anti")
    if source is None:
        cause = coalesce(health_issue, lit(MISSED_DELETE))
    else:
        source_keys_df = source.select(entity.key, lit(True).alias("_alive"))
        missing_df = missing_df.join(source_keys_df, entity.key, "left")
        cause_if_in_source = coalesce(health_issue, lit("created_again"))
        cause = when(col("_alive"), cause_if_in_source).otherwise(MISSED_DELETE)
    return missing_df.withColumns(
        {"snapshot_ms": snapshot_ms.cast("long"), "cause": cause}
    ).drop("_alive")


def check_snapshot_health(keyed_messages: DataFrame, entity: Entity) -> DataFrame:
    """Return each snapshot's first failed health check as `flaw`, or null if it is healthy.

    In order of precedence: `unfinished_snapshot`, `lost_offset`, `unreadable_message`.
    """
    offset = col("msg_offset")
    partition_health_df = keyed_messages.groupBy("snapshot_ms", "msg_partition").agg(
        bool_or("is_last").alias("has_ended"),
        (bool_or("is_first") & (F.max(offset) - F.min(offset) < count("*"))).alias(
            "is_whole"
        ),
        bool_and(col(entity.key).isNotNull()).alias("is_readable"),
    )
    snapshot_health_df = partition_health_df.groupBy("snapshot_ms").agg(
        count_if("has_ended").alias("ended_partitions"),
        *(bool_and(name).alias(name) for name in ("is_whole", "is_readable")),
    )
    num_partitions = keyed_messages.agg(count_distinct("msg_partition")).scalar()
    health_issue = (
        when(col("ended_partitions") < num_partitions, "unfinished_snapshot")
        .when(~col("is_whole"), "lost_offset")
        .when(~col("is_readable"), "unreadable_message")
    )
    return snapshot_health_df.select("snapshot_ms", health_issue.alias("flaw"))


def _extract_record_keys(messages: DataFrame, entity: Entity) -> DataFrame:
    """Replace each message's raw key and value with the parsed record key, or null if absent."""

    def parse_key(column: str) -> Column:
        return parse_json_field(col(column), entity.key_field)

    key = coalesce(parse_key("msg_value"), parse_key("msg_key"))
    return (
        ensure_parallelism(messages)
        .withColumn(entity.key, key)
        .drop("msg_key", "msg_value")
    )
