"""Quarantine that preserves messages rejected by ingestion beyond the topics' retention period."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from rowtide.entities import Entity
from rowtide.layers.bronze import append_events, get_or_create_bronze_table
from rowtide.operators.combine import union_with_label
from rowtide.plans.bronze import recover_rejected_events, get_rejected_messages
from rowtide.storage.lake import Lake
from rowtide.streaming.runner import MicroBatch, StreamJob

_REPLAY_OFFSET_KEY = "replayed_up_to"


class MessageQuarantine:
    """Dead-letter table that stores every rejected message with its raw bytes and reject reason."""

    _NAME = ("quality", "message_rejects")

    def __init__(self, lake: Lake):
        self.lake = lake
        self.table = lake.table(*self._NAME)

    def read(self) -> DataFrame:
        return self.table.read()

    def follow(self, topics: Mapping[Entity, DataFrame]) -> StreamJob:
        rejected_streams = {
            entity.name: get_rejected_messages(topic_df, entity)
            for entity, topic_df in topics.items()
        }
        checkpoint_location = self.lake.progress(*self._NAME)
        return StreamJob(
            union_with_label("table_name", rejected_streams),
            self._store,
            checkpoint_location,
        )

    def replay(self, entity: Entity) -> None:
        """Append the entity's recoverable rejected messages to bronze, exactly once.

        They keep their original event times and offsets, so they never override newer events.
        """
        last_replayed_version = (
            get_or_create_bronze_table(self.lake, entity)
            .marks()
            .get(_REPLAY_OFFSET_KEY)
        )
        latest = self.table.latest()
        if last_replayed_version != latest.number:
            rejected_df = self.table.read(after=last_replayed_version).filter(
                col("table_name") == entity.name
            )
            events_df = recover_rejected_events(rejected_df, entity)
            append_events(
                self.lake,
                entity,
                events_df,
                "replay",
                {_REPLAY_OFFSET_KEY: latest.number},
            )

    def _store(self, batch: MicroBatch) -> None:
        if not batch.is_stored_in(self.table):
            # Rejects are rare, so rebalance to avoid writing one small file per task.
            self.table.append(
                batch.rows.hint("rebalance", "msg_offset"), marks=batch.marks()
            )
