"""Persisted bronze tables, which store events from every origin so that silver can be rebuilt."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, lit

from rowtide.entities import Entity
from rowtide.plans.bronze import decode_messages, with_partition_date
from rowtide.sources.literals import create_literal_df
from rowtide.sources.topics import MESSAGE_SCHEMA
from rowtide.storage.lake import Lake
from rowtide.storage.tables import Table
from rowtide.storage.versions import CommitMetadata

ORIGIN_COLUMN = "_origin"


def get_or_create_bronze_table(lake: Lake, entity: Entity) -> Table:
    """Return the entity's bronze table, creating an empty one with its schema if it is missing."""
    bronze = lake.table("bronze", entity.name)
    if not bronze.exists():
        empty_events = decode_messages(
            create_literal_df(lake.spark, [], MESSAGE_SCHEMA), entity
        )
        bronze.create(
            _add_ingestion_metadata(empty_events, entity, batch_id=0).schema,
            entity.partition_columns,
        )
    return bronze


def append_events(
    lake: Lake,
    entity: Entity,
    events: DataFrame,
    origin: str | None = None,
    marks: CommitMetadata | None = None,
) -> None:
    """Append decoded events to bronze as a new batch, to be picked up by the next merge.

    Args:
        origin: Label written to the `_origin` column for events not read directly from the topic.
    """
    bronze = get_or_create_bronze_table(lake, entity)
    events = events.withColumn(ORIGIN_COLUMN, lit(origin)) if origin else events
    bronze.append(
        _add_ingestion_metadata(events, entity, bronze.next_number()), marks=marks
    )


def get_ingested_offsets(bronze: Table) -> DataFrame:
    """Return the highest ingested offset for each topic partition that has messages in bronze."""
    events = bronze.read()
    if "_partition" not in events.columns:
        events = events.withColumn("_partition", lit(None).cast("int"))
    if ORIGIN_COLUMN in events.columns:
        # Exclude replayed messages, whose offsets may be ahead of regular ingestion.
        events = events.filter(col(ORIGIN_COLUMN).isNull())
    return (
        events.dropna(subset="_partition")
        .groupBy("_partition")
        .agg(F.max("_seq").alias("_seq"))
    )


def _add_ingestion_metadata(
    events: DataFrame, entity: Entity, batch_id: int
) -> DataFrame:
    """Add the partition date, batch ID (the target table version) and ingestion timestamp."""
    return with_partition_date(events, entity).withColumns(
        {"_batch_id": lit(batch_id).cast("bigint"), "_ingested_at": current_timestamp()}
    )
