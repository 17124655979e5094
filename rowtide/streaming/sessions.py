"""Sessionization of CDC events by entity key.

Spark's session windows emit a session only after the watermark closes it, and drop later events.
Here sessions are stored as intervals, so arbitrarily late events can still extend or merge them.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, lit

from rowtide.entities import DELETE, Entity
from rowtide.functions.numbers import floor_to
from rowtide.functions.times import MINUTE_MS
from rowtide.operators.combine import union_all
from rowtide.operators.intervals import with_session_start
from rowtide.operators.skew import semi_join
from rowtide.storage.keyed import REMOVED_COL
from rowtide.storage.lake import Lake
from rowtide.streaming.runner import MicroBatch, StreamJob


class EditSessions:
    """Sessionizes each key's change events; inactivity longer than `gap_ms` starts a new session."""

    def __init__(self, lake: Lake, entity: Entity, gap_ms: int = 30 * MINUTE_MS):
        table_id = ("monitoring", f"{entity.name}_edit_sessions")
        self.key = entity.key
        self.gap_ms = gap_ms
        self.table = lake.keyed_table(*table_id, [entity.key, "first_ts_ms"])
        self.progress = lake.progress(*table_id)

    def read(self) -> DataFrame:
        return self.table.read()

    def follow(self, events: DataFrame) -> StreamJob:
        valid_events = events.dropna(subset="_cdc_ts_ms").select(
            self.key, "_cdc_ts_ms", "_cdc_op"
        )
        return StreamJob(valid_events, self._store, self.progress)

    def _store(self, batch: MicroBatch) -> None:
        if batch.is_stored_in(self.table):
            return
        new_intervals = self._pieces(batch.rows)
        if not self.table.exists():
            self.table.replace(
                self._sessions(self._chained(new_intervals)), marks=batch.marks()
            )
            return
        existing = semi_join(self.table.read(), batch.rows, [self.key])
        sessionized = self._chained(
            new_intervals.unionByName(existing.withColumn("is_new", lit(False)))
        )
        superseded = sessionized.filter(
            ~col("is_new") & (col("first_ts_ms") > col("chain_start"))
        )
        tombstones = superseded.select(
            self.key, "first_ts_ms", lit(True).alias(REMOVED_COL)
        )
        self.table.upsert(
            union_all([self._sessions(sessionized), tombstones]), marks=batch.marks()
        )

    def _pieces(self, events: DataFrame) -> DataFrame:
        """Pre-aggregate events per key and `gap_ms` time bucket, which never spans two sessions."""
        time_bucket = floor_to(col("_cdc_ts_ms"), self.gap_ms).alias("slot")
        intervals = events.groupBy(self.key, time_bucket).agg(
            F.min("_cdc_ts_ms").alias("first_ts_ms"),
            F.max("_cdc_ts_ms").alias("last_ts_ms"),
            count("*").alias("event_count"),
            bool_or(col("_cdc_op").eqNullSafe(DELETE)).alias("has_delete"),
        )
        return intervals.drop("slot").withColumn("is_new", lit(True))

    def _chained(self, intervals: DataFrame) -> DataFrame:
        return with_session_start(
            intervals, [self.key], "first_ts_ms", "last_ts_ms", self.gap_ms
        )

    def _sessions(self, sessionized: DataFrame) -> DataFrame:
        """Aggregate intervals into sessions and return those that contain new events."""
        sessions = sessionized.groupBy(
            self.key, col("chain_start").alias("first_ts_ms")
        ).agg(
            F.max("last_ts_ms").alias("last_ts_ms"),
            F.sum("event_count").alias("event_count"),
            bool_or("has_delete").alias("has_delete"),
            bool_or("is_new").alias("is_new"),
        )
        return sessions.filter("is_new").drop("is_new")
