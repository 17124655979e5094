"""Streaming updates to silver and gold tables, using the same merges as the scheduled jobs.

State is kept in the tables rather than in Spark's state store, because it is as large as the source
table, never expires, and is what readers query anyway. The merges are idempotent: they ignore
events that were already applied, so replaying a batch is safe.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from rowtide.concurrency import run_concurrently
from rowtide.entities import CUSTOMERS, ORDERS, Entity
from rowtide.layers.gold import IncrementalFactTable, IncrementalRevenueTable
from rowtide.layers.silver import SilverTable
from rowtide.operators.combine import union_with_label
from rowtide.plans.bronze import decode_with_ingestion_time
from rowtide.storage.lake import Lake
from rowtide.streaming.runner import MicroBatch, StreamJob


def create_silver_stream_job(
    lake: Lake, entity: Entity, messages_df: DataFrame
) -> StreamJob:
    """Create a job that merges a topic directly into the entity's silver table."""
    silver = SilverTable(lake, entity)

    def process_batch(batch: MicroBatch) -> None:
        silver.merge(decode_with_ingestion_time(batch.rows, entity))

    return StreamJob(
        messages_df, process_batch, lake.progress("silver", entity.silver_name)
    )


def live_revenue(lake: Lake, order_events_df: DataFrame) -> StreamJob:
    """Create a job that updates `IncrementalRevenueTable` from a stream of bronze order events."""
    revenue = IncrementalRevenueTable(lake)

    def process_batch(batch: MicroBatch) -> None:
        revenue.orders.merge(batch.rows)
        revenue.refresh(run_no=batch.number + 1)

    return StreamJob(
        order_events_df, process_batch, lake.progress("gold", "live_revenue")
    )


def live_fact(
    lake: Lake, order_events_df: DataFrame, customer_events_df: DataFrame
) -> StreamJob:
    """Create a job that updates `IncrementalFactTable` from bronze order and customer streams.

    Both streams run in one query so that the fact table has a single writer and a single checkpoint.
    """
    fact = IncrementalFactTable(lake)
    events_df = union_with_label(
        "_entity", {ORDERS.name: order_events_df, CUSTOMERS.name: customer_events_df}
    )

    def process_batch(batch: MicroBatch) -> None:
        merge_tasks = [
            partial(
                silver.merge, batch.rows.filter(col("_entity") == silver.entity.name)
            )
            for silver in (fact.orders, fact.customers)
        ]
        run_concurrently(lake.spark, merge_tasks)
        fact.refresh(run_no=batch.number + 1)

    return StreamJob(events_df, process_batch, lake.progress("gold", "live_fact"))
