"""Persisted silver tables and their merge logic."""

from datetime import datetime
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, timestamp_micros, unix_micros
from pyspark.sql.types import TimestampType

from rowtide.entities import Entity
from rowtide.operators.combine import filter_changed
from rowtide.plans.silver import (
    get_current_rows,
    get_event_ordering,
    is_live,
    build_silver_struct,
    to_silver_rows,
    get_pending_rows,
    get_latest_events,
)
from rowtide.storage.keyed import PREVIOUS_COL, KeyedTable
from rowtide.storage.lake import Lake
from rowtide.storage.versions import CommitMetadata


class SilverTable:
    """The current state of an entity, stored as the latest event per key.

    Deletes are kept as tombstones and hidden from readers, so that a late-arriving older event can
    neither overwrite newer values nor resurrect a key. Merges are therefore idempotent and
    independent of event order and batching.
    """

    def __init__(self, lake: Lake, entity: Entity):
        self.entity = entity
        self.state: KeyedTable = lake.keyed_table(
            "silver", entity.silver_name, [entity.key]
        )

    def current(self) -> DataFrame:
        """Return one row per key, excluding deleted keys."""
        return to_silver_rows(self.state.read(), self.entity)

    def version(self) -> int:
        return self.state.latest().number

    def changes_since(self, version: int | None) -> DataFrame | None:
        """Return each key that has changed since `version`, with `before` and `after` structs.

        A struct is null if the key did not exist at that point. Only changed rows are read. Returns
        None if the table has since been rebuilt, in which case the caller must do a full refresh.
        """
        events = self.state.changes_since(version)
        if events is None:
            return None
        before = build_silver_struct(self.entity, col(PREVIOUS_COL)).alias("before")
        after = build_silver_struct(self.entity).alias("after")
        return filter_changed(events.select(self.entity.key, before, after))

    def cursor(self, column: str) -> int | None:
        """Return the high watermark of a bronze column, i.e. the maximum merged by `catch_up`."""
        return self.state.marks().get(column)

    def rebuild(self, bronze: DataFrame, marks: CommitMetadata | None = None) -> Self:
        """Rebuild the table from the full change log."""
        self.state.replace(self._winners(bronze), marks=marks)
        return self

    def catch_up(
        self,
        bronze: DataFrame,
        cursor_column: str = "_batch_id",
        *,
        full_refresh: bool = False,
    ) -> Self:
        """Merge bronze rows newer than the stored cursor, and advance it in the same commit.

        Args:
            cursor_column: An integer or timestamp column that increases with each bronze batch.
            full_refresh: Rebuild from all of `bronze`, e.g. to backfill a new column.
        """
        is_timestamp = isinstance(bronze.schema[cursor_column].dataType, TimestampType)
        last_cursor = None if full_refresh else self.cursor(cursor_column)
        if last_cursor is not None:
            lower_bound = (
                timestamp_micros(lit(last_cursor)) if is_timestamp else lit(last_cursor)
            )
            bronze = bronze.filter(col(cursor_column) > lower_bound)
        max_cursor = F.max(cursor_column)
        (new_cursor,) = bronze.agg(
            unix_micros(max_cursor) if is_timestamp else max_cursor
        ).first()
        if full_refresh:
            return self.rebuild(bronze, marks={cursor_column: new_cursor})
        if new_cursor is None and self.state.exists():
            self.state.sync_columns(self._winners(bronze).schema)
            return self
        return self.merge(bronze, marks={cursor_column: new_cursor})

    def merge(self, events: DataFrame, marks: CommitMetadata | None = None) -> Self:
        """Upsert the events that are newer than the stored row for their key.

        If the entity's columns have changed since the last merge, the table schema is synced first.
        """
        latest_events = self._winners(events)
        if not self.state.exists():
            self.state.replace(latest_events, marks=marks)
            return self
        self.state.sync_columns(latest_events.schema)
        existing_row = col(PREVIOUS_COL)
        is_newer = struct(*get_event_ordering(latest_events)) > struct(
            *get_event_ordering(latest_events, existing_row)
        )
        self.state.upsert(
            latest_events, marks=marks, only_if=existing_row.isNull() | is_newer
        )
        return self

    def forget_deletes(self, ingested_before: datetime) -> Self:
        """Purge old tombstones, which would otherwise accumulate indefinitely.

        Choose a cutoff early enough that no event older than those tombstones can still arrive.
        """
        self.state.prune(keep=is_live() | (col("_ingested_at") >= ingested_before))
        return self

    def _winners(self, events: DataFrame) -> DataFrame:
        partition = col("_partition") if "_partition" in events.columns else lit(None)
        return get_latest_events(events, self.entity).select(
            self.entity.key,
            *(col(field.name).cast(field.dataType) for field in self.entity.fields),
            "_cdc_op",
            "_cdc_ts_ms",
            "_ingested_at",
            "_seq",
            partition.cast("int").alias("_partition"),
        )


class UpsertOnlySilverTable:
    """An upsert-only silver table, for migrations that need row-level parity with a legacy one.

    It deliberately reproduces the flaws of a plain upsert: deletes never remove stored rows, the
    last run wins even if its event is older, and a table created empty never loads any data.
    """

    def __init__(self, lake: Lake, entity: Entity):
        self.entity = entity
        self.table = lake.keyed_table(
            "silver", f"{entity.silver_name}_compat", [entity.key]
        )

    def current(self) -> DataFrame:
        return self.table.read()

    def catch_up(self, bronze: DataFrame) -> Self:
        """Upsert each key's latest event past the ingestion high watermark, unless it is a delete."""
        if self.table.exists():
            bronze = get_pending_rows(bronze, self.current()).dropna(
                subset="high_watermark"
            )
        self.table.upsert(get_current_rows(bronze, self.entity))
        return self
