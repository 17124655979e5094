"""Exactly-once streaming ingestion from topics into append-only bronze tables."""

import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    get,
    lit,
    lower,
    map_filter,
    map_from_arrays,
    map_from_entries,
    size,
    struct,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from rowtide.entities import Entity
from rowtide.functions.wire import parse_json_entries
from rowtide.layers.bronze import (
    append_events,
    get_or_create_bronze_table,
    get_ingested_offsets,
)
from rowtide.plans.bronze import (
    get_declared_fields,
    decode_messages,
    group_by_message_structure,
    with_reject_reason,
)
from rowtide.storage.lake import Lake
from rowtide.storage.tables import Table
from rowtide.streaming.runner import MicroBatch, StreamJob

DISCOVERED_COLUMNS_KEY = "discovered_columns"
RESUMED_KEY = "resumed"
UNMAPPED_FIELDS_COL = "_unplaced_fields"

# A single leading underscore is reserved for the lake's metadata columns.
_COLUMN_NAME_PATTERN = re.compile(r"(__)?[A-Za-z][A-Za-z0-9_]*")


def ingest(
    lake: Lake, entity: Entity, messages: DataFrame, recover: bool = False
) -> StreamJob:
    """Decode a topic's messages and append them to `bronze/<entity>`, creating it if needed.

    Fields added to the entity since the table was created are added to its schema by the next batch.

    Args:
        recover: Recover from a lost checkpoint. Skips each partition up to the highest offset
            already in bronze, both in this run and in later runs that resume from it.
    """
    bronze = get_or_create_bronze_table(lake, entity)

    def process_batch(batch: MicroBatch) -> None:
        if not batch.is_stored_in(bronze):
            batch_df, marks = _filter_already_ingested(batch, bronze, recover)
            append_events(lake, entity, decode_messages(batch_df, entity), marks=marks)

    return StreamJob(messages, process_batch, lake.progress("bronze", entity.name))


def ingest_evolving(
    lake: Lake,
    entity: Entity,
    messages: DataFrame,
    recover: bool = False,
    max_columns: int = 5_000,
) -> StreamJob:
    """Like `ingest`, but with schema evolution: undeclared fields become columns when first seen.

    New columns are strings, so no data is lost whatever later messages put in the field. To use
    another type, add the column to the table beforehand. Fields with an invalid or conflicting
    column name stay in the `_unplaced_fields` map. The `discovered_columns` entry in the commit
    metadata maps each new column to the batch that introduced it.

    Args:
        max_columns: Maximum column count. A batch that would exceed it fails the stream before it
            is written.
    """
    bronze = get_or_create_bronze_table(lake, entity)

    def process_batch(batch: MicroBatch) -> None:
        if batch.is_stored_in(bronze):
            return
        latest, (batch_df, marks) = bronze.latest(), _filter_already_ingested(
            batch, bronze, recover
        )
        current_entity = _with_discovered_fields(entity, latest.schema)
        reserved_names = [
            *latest.schema.names,
            *get_declared_fields(entity),
            "msg_value",
        ]
        candidate_names = [
            name
            for (name,) in _discover_new_columns(
                batch_df, current_entity, reserved_names
            ).take(max_columns + 1)
        ]
        new_columns = sorted(filter(None, candidate_names))
        if len(latest.schema) + len(new_columns) > max_columns:
            raise ValueError(
                f"new fields would give {entity.name} over {max_columns} columns"
            )
        discovered_columns = latest.marks.get(
            DISCOVERED_COLUMNS_KEY, {}
        ) | dict.fromkeys(new_columns, latest.number + 1)

        evolved_entity = current_entity.with_fields(
            *(StructField(name, StringType()) for name in new_columns)
        )
        unmapped_fields = (
            _get_undeclared_fields(evolved_entity)
            if None in candidate_names
            else lit(None)
        )
        events_df = decode_messages(batch_df, evolved_entity, keep=["msg_value"])
        events_df = events_df.withColumn(
            UNMAPPED_FIELDS_COL, unmapped_fields.cast("map<string,string>")
        ).drop("msg_value")
        append_events(
            lake,
            entity,
            events_df,
            marks=marks | {DISCOVERED_COLUMNS_KEY: discovered_columns},
        )

    return StreamJob(messages, process_batch, lake.progress("bronze", entity.name))


def _filter_already_ingested(
    batch: MicroBatch, bronze: Table, recover: bool
) -> tuple[DataFrame, dict]:
    """Return the messages not ingested before a checkpoint loss, and their commit metadata."""
    recovery_state = bronze.marks().get(RESUMED_KEY, {})
    if recovery_state.get("stream") != batch.stream_id:
        if not recover:
            return batch.rows, batch.marks()
        recovery_state = {
            "stream": batch.stream_id,
            "after": sorted(get_ingested_offsets(bronze).collect()),
        }
    batch_df = batch.rows
    if max_offsets := dict(recovery_state["after"]):
        offset_map = map_from_arrays(
            lit(list(max_offsets)), lit(list(max_offsets.values()))
        )
        batch_df = batch_df.filter(
            coalesce(
                batch_df["msg_offset"] > offset_map[batch_df["msg_partition"]],
                lit(True),
            )
        )
    return batch_df, batch.marks() | {RESUMED_KEY: recovery_state}


def _with_discovered_fields(entity: Entity, bronze_schema: StructType) -> Entity:
    """Return `entity` extended with the columns that have been added to its bronze table."""
    declared_names = {entity.key, *entity.values, *entity.partition_columns}
    added_fields = (
        field
        for field in bronze_schema
        if field.name not in declared_names
        and _COLUMN_NAME_PATTERN.fullmatch(field.name)
    )
    return entity.with_fields(*added_fields)


def _get_undeclared_fields(entity: Entity) -> Column:
    """Return a map of the message fields that `entity` doesn't declare, or null if there are none."""
    all_fields = map_from_entries(parse_json_entries(col("msg_value")))
    undeclared_fields = map_filter(
        all_fields, lambda name, _: ~name.isin(get_declared_fields(entity))
    )
    return get(F.filter(array(undeclared_fields), lambda fields: size(fields) > 0), 0)


def _discover_new_columns(
    messages: DataFrame, entity: Entity, reserved_names: Iterable[str]
) -> DataFrame:
    """Return the undeclared field names in accepted messages that can become columns.

    The result also contains a null if any field can't become one. Spark column names are
    case-insensitive, so only the most frequent case variant of each name qualifies.
    """
    accepted_df = with_reject_reason(
        group_by_message_structure(messages), entity
    ).filter(col("reason").isNull())
    fields_df = accepted_df.select(
        "message_count", explode(_get_undeclared_fields(entity))
    )
    field_counts_df = fields_df.groupBy("key").agg(
        (-F.sum("message_count")).alias("rarity")
    )
    lowercase_name = lower("key")
    is_available = ~lowercase_name.isin([name.lower() for name in reserved_names])
    is_valid_name = (
        col("key").rlike(rf"\A{_COLUMN_NAME_PATTERN.pattern}\z") & is_available
    )
    case_variants_df = field_counts_df.groupBy(when(is_valid_name, lowercase_name)).agg(
        F.min(when(is_valid_name, struct("rarity", "key")))["key"].alias("name"),
        count("*").alias("count"),
    )
    return case_variants_df.selectExpr(
        "explode(if(count > 1, array(name, NULL), array(name)))"
    ).distinct()
