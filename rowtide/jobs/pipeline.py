"""End-to-end pipeline runs across the bronze, silver and gold layers.

Every layer commits its progress together with its data, so a run that fails at any stage can be
completed by rerunning it.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from rowtide.concurrency import map_concurrently
from rowtide.entities import ORDERS, Entity
from rowtide.jobs.capture import publish_snapshot
from rowtide.jobs.ingestion import run_ingestion
from rowtide.jobs.transform import TransformRun, merge_stored_bronze, run_transform
from rowtide.layers.bronze import append_events
from rowtide.layers.gold import rebuild_daily_revenue
from rowtide.layers.silver import SilverTable
from rowtide.plans.reconciliation import build_repair_events
from rowtide.sources.topics import TopicFolder
from rowtide.storage.lake import Lake
from rowtide.storage.tables import Table


def run_cycle(
    lake: Lake, topics: Mapping[Entity, DataFrame], gated: bool = False
) -> TransformRun:
    """Ingest pending messages from both topics, then update silver and gold."""
    map_concurrently(
        lake.spark, topics, lambda entity: run_ingestion(lake, {entity: topics[entity]})
    )
    return run_transform(lake, gated=gated)


def refresh_revenue(lake: Lake, order_messages: DataFrame | None = None) -> Table:
    """Process orders only: ingest any pending messages, merge them and rebuild daily revenue."""
    if order_messages is not None:
        run_ingestion(lake, {ORDERS: order_messages})
    return rebuild_daily_revenue(lake, merge_stored_bronze(lake, ORDERS).current())


def reload_snapshot(
    lake: Lake, sources: Mapping[Entity, DataFrame], topic_root: str, ts_ms: int
) -> TransformRun:
    """Publish a snapshot of the source tables to their topics and process it through to gold.

    The snapshot supersedes data from `ts_ms` or earlier and deletes nothing. Rerunning with the
    same timestamp appends nothing.
    """

    def publish_and_stream(entity: Entity) -> DataFrame:
        topic = TopicFolder(lake.spark, topic_root, entity.topic())
        publish_snapshot(sources[entity], entity, ts_ms, topic)
        return topic.stream()

    return run_cycle(lake, map_concurrently(lake.spark, sources, publish_and_stream))


def repair_from_source(
    lake: Lake, entity: Entity, source: DataFrame, read_at_ms: int
) -> SilverTable:
    """Append and merge a repair event for each key where silver differs from the source."""
    silver = merge_stored_bronze(lake, entity).current()
    append_events(
        lake, entity, build_repair_events(silver, source, entity, read_at_ms), "repair"
    )
    return merge_stored_bronze(lake, entity)
