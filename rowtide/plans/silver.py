"""Derive the current state of each key from CDC events.

The latest event per key determines its state. A delete or a null operation removes the key.
"""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from rowtide.entities import DELETE, Entity
from rowtide.operators.latest import get_latest_per_key


def get_event_ordering(events: DataFrame, event: Column | None = None) -> list[Column]:
    """Return the sort columns for a key's events: event time, then position in the topic.

    On equal timestamps, backfilled events without a topic partition sort before any message.

    Args:
        event: A struct with the columns of `events`. Defaults to the row's top-level columns.
    """
    get_field = col if event is None else event.getField
    if "_partition" not in events.columns:
        return [get_field("_cdc_ts_ms"), get_field("_seq")]
    partition = get_field("_partition")
    return [
        get_field("_cdc_ts_ms"),
        partition.isNotNull(),
        get_field("_seq"),
        partition,
    ]


def is_live(operation: Column | str = "_cdc_op") -> Column:
    """Return whether the operation is neither a delete nor null. The result is never null."""
    return coalesce(operation, lit(DELETE)) != DELETE


def get_live_values(entity: Entity) -> Column:
    """Return the entity's value columns as a struct, or null if the event deletes its key."""
    return when(is_live(), struct(*entity.values))


def build_silver_struct(entity: Entity, event: Column | None = None) -> Column:
    """Build a struct of the silver columns from a key's latest event; null if it deletes the key.

    Args:
        event: A struct containing the event. Defaults to the row's top-level columns.
    """
    get_field = col if event is None else event.getField
    return when(
        is_live(get_field("_cdc_op")), struct(*_get_silver_columns(entity, get_field))
    )


def get_latest_events(events: DataFrame, entity: Entity) -> DataFrame:
    """Return the latest event for each key, including deletes."""
    return get_latest_per_key(events, [entity.key], get_event_ordering(events))


def to_silver_rows(events: DataFrame, entity: Entity) -> DataFrame:
    """Drop events that delete their key and project the rest to the silver schema."""
    return events.filter(is_live()).select(*_get_silver_columns(entity, col))


def get_current_rows(events: DataFrame, entity: Entity) -> DataFrame:
    """Return one row per key that exists after applying all `events`."""
    return to_silver_rows(get_latest_events(events, entity), entity)


def get_before_after_states(
    events: DataFrame, entity: Entity, as_of: datetime
) -> DataFrame:
    """Return each key's values at ingestion time `as_of` (`before`) and its latest (`after`).

    Both states come from one scan and one pre-aggregated shuffle. A struct is null where the key
    didn't exist.
    """
    event = struct(*get_event_ordering(events), get_live_values(entity).alias("values"))
    return events.groupBy(entity.key).agg(
        F.max(when(col("_ingested_at") <= as_of, event))["values"].alias("before"),
        F.max(event)["values"].alias("after"),
    )


def high_watermark(target: DataFrame) -> DataFrame:
    """Return a single row with the target's maximum `_ingested_at`; null if the target is empty."""
    return target.agg(F.max("_ingested_at").alias("high_watermark"))


def get_pending_rows(bronze: DataFrame, target: DataFrame) -> DataFrame:
    """Return bronze rows ingested after the target's watermark, with a `high_watermark` column.

    If the target is empty, all rows are pending. The watermark is passed as a literal so that
    predicate pushdown can skip older files.
    """
    (watermark_micros,) = (
        high_watermark(target).select(unix_micros("high_watermark")).first()
    )
    watermark = timestamp_micros(lit(watermark_micros).cast("bigint"))
    pending_df = (
        bronze
        if watermark_micros is None
        else bronze.filter(col("_ingested_at") > watermark)
    )
    return pending_df.withColumn("high_watermark", watermark)


def _get_silver_columns(
    entity: Entity, get_field: Callable[[str], Column]
) -> list[Column]:
    columns = [entity.key, *entity.values, "_cdc_op", "_cdc_ts_ms", "_ingested_at"]
    return [
        get_field(name).alias("last_operation" if name == "_cdc_op" else name)
        for name in columns
    ]
