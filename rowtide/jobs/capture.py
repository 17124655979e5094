"""Publish change events and snapshots from the source database to topics.

Each topic stores the last delivered binlog position and snapshot timestamp with its messages, so
reruns are idempotent.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from rowtide.concurrency import map_concurrently
from rowtide.entities import ENTITIES, TOPIC_PREFIX, Entity
from rowtide.operators.combine import union_all
from rowtide.plans.capture import build_snapshot_envelopes, build_topic_messages
from rowtide.sources.topics import Topic
from rowtide.storage.lake import Lake
from rowtide.storage.tables import Table
from rowtide.storage.versions import CommitMetadata


def publish_changes[T: Topic](
    binlog: DataFrame,
    topic_factory: Callable[[str], T],
    entities: Sequence[Entity] = ENTITIES,
    prefix: str = TOPIC_PREFIX,
    keep_tombstones: bool = True,
    partitions: int = 3,
) -> dict[Entity, T]:
    """Publish each entity's changes since the last delivered position to `<prefix>.<db>.<table>`.

    Args:
        topic_factory: Returns the Kafka or file-backed topic for a topic name.
    """
    (max_log_pos,) = binlog.agg(F.max("log_pos")).first()

    def publish_entity(entity: Entity) -> T:
        topic = topic_factory(entity.topic(prefix))
        delivered_log_pos = topic.marks().get("log_pos")
        if (
            delivered_log_pos is None
            or max_log_pos is not None
            and max_log_pos > delivered_log_pos
        ):
            # The upper bound excludes events appended to the binlog after `max_log_pos` was read.
            pending_df = binlog.filter(col("log_pos") <= max_log_pos)
            pending_df = (
                pending_df
                if delivered_log_pos is None
                else pending_df.filter(col("log_pos") > delivered_log_pos)
            )
            messages_df = build_topic_messages(
                pending_df, entity, prefix, partitions, keep_tombstones
            )
            _deliver_messages(
                topic, messages_df, {"log_pos": max_log_pos, "partitions": partitions}
            )
        return topic

    return map_concurrently(binlog.sparkSession, entities, publish_entity)


def publish_snapshot(
    source_df: DataFrame,
    entity: Entity,
    ts_ms: int,
    topic: Topic,
    prefix: str = TOPIC_PREFIX,
    partitions: int = 3,
) -> None:
    """Publish every source row as a snapshot-read event.

    Does nothing if a snapshot taken at or after `ts_ms` has already been published.
    """
    if topic.marks().get("snapshot_ms", ts_ms - 1) < ts_ms:
        envelopes_df = build_snapshot_envelopes(source_df, entity, ts_ms)
        envelopes_df = envelopes_df.withColumn("log_pos", lit(None).cast("bigint"))
        messages_df = build_topic_messages(envelopes_df, entity, prefix, partitions)
        _deliver_messages(
            topic, messages_df, {"snapshot_ms": ts_ms, "partitions": partitions}
        )


def store_snapshot(
    lake: Lake, sources: Mapping[Entity, DataFrame], ts_ms: int
) -> Table:
    """Store every source row as a snapshot-read envelope, using the binlog envelope schema."""
    envelope_dfs = (
        build_snapshot_envelopes(source_df, entity, ts_ms)
        for entity, source_df in sources.items()
    )
    return lake.table("capture", "snapshot").replace(union_all(envelope_dfs))


def _deliver_messages(
    topic: Topic, messages_df: DataFrame, metadata: CommitMetadata
) -> None:
    if (existing_partitions := topic.marks().get("partitions")) not in (
        None,
        metadata["partitions"],
    ):
        raise ValueError(
            f"the topic has {existing_partitions} partitions; with others, records would be reordered"
        )
    topic.deliver(messages_df, metadata)
