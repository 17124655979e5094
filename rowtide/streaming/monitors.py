"""Windowed aggregations for monitoring the CDC streams.

Spark aggregates incrementally and emits the windows updated by each batch, which are upserted into
the table. There is no watermark, so late rows are never dropped; the state is one row per window.
"""

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when, window

from rowtide.entities import CREATE, Entity
from rowtide.functions.numbers import floor_to, money_or_zero
from rowtide.functions.times import HOUR_MS
from rowtide.operators.combine import union_with_label
from rowtide.plans.bronze import TOMBSTONE, count_operations, with_reject_reason
from rowtide.session import clone_session
from rowtide.storage.keyed import KeyedTable
from rowtide.storage.lake import Lake
from rowtide.streaming.runner import StreamJob

_STATE_STORE_PARTITIONS = 8


def create_monitoring_session(spark: SparkSession) -> SparkSession:
    """Return a session with capped shuffle partitions for reading a monitor's input streams.

    Spark keeps one state store per shuffle partition. Rows are partially aggregated before the
    shuffle, so a few stores are enough regardless of stream volume or cluster size.
    """
    if int(spark.conf.get("spark.sql.shuffle.partitions")) <= _STATE_STORE_PARTITIONS:
        return spark
    return clone_session(
        spark, {"spark.sql.shuffle.partitions": str(_STATE_STORE_PARTITIONS)}
    )


class ChangeRateMonitor:
    """Counts order changes per hour of event time, to detect spikes in updates or deletes."""

    _NAME = ("monitoring", "change_rates")

    def __init__(self, lake: Lake):
        self.table = lake.keyed_table(*self._NAME, ["window_start_ms"], buckets=1)
        self.progress = lake.progress(*self._NAME)

    def read(self) -> DataFrame:
        return self.table.read()

    def follow(self, order_events_df: DataFrame) -> StreamJob:
        created_amount = when(col("_cdc_op") == CREATE, col("amount"))
        totals_df = (
            order_events_df.filter(col("_cdc_ts_ms").isNotNull())
            .groupBy(floor_to(col("_cdc_ts_ms"), HOUR_MS).alias("window_start_ms"))
            .agg(
                count("*").alias("event_count"),
                *count_operations(),
                money_or_zero(F.sum(created_amount)).alias("created_amount"),
            )
        )
        return _create_upsert_job(totals_df, self.table, self.progress)


class MessageHealth:
    """Counts accepted and rejected messages per topic in three-hour windows that slide hourly."""

    _NAME = ("monitoring", "message_health")

    def __init__(self, lake: Lake):
        self.table = lake.keyed_table(
            *self._NAME, ["window_start", "table_name"], buckets=1
        )
        self.progress = lake.progress(*self._NAME)

    def read(self, alert_threshold: Decimal = Decimal("0.01")) -> DataFrame:
        """Return the windows, with `alert` set where the rejection rate exceeds `alert_threshold`.

        Tombstones are excluded from the rate.
        """
        rejected = col("rejected")
        alert = rejected > (col("accepted") + rejected) * alert_threshold
        return self.table.read().withColumn("alert", alert)

    def follow(self, topics: Mapping[Entity, DataFrame]) -> StreamJob:
        validated_streams = {
            entity.name: with_reject_reason(topic_df, entity)
            for entity, topic_df in topics.items()
        }
        reason = col("reason")
        window_start = window("msg_time", "3 hours", "1 hour")["start"]
        totals_df = (
            union_with_label("table_name", validated_streams)
            .groupBy("table_name", window_start.alias("window_start"))
            .agg(
                count_if(reason.isNull()).alias("accepted"),
                count_if(reason != TOMBSTONE).alias("rejected"),
                count_if(reason == TOMBSTONE).alias("tombstones"),
            )
        )
        return _create_upsert_job(totals_df, self.table, self.progress)


def _create_upsert_job(
    totals_df: DataFrame, table: KeyedTable, checkpoint_location: str
) -> StreamJob:
    return StreamJob(
        totals_df, lambda batch: table.upsert(batch.rows), checkpoint_location, "update"
    )
