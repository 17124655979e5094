"""Cutoff timestamps and input helpers shared by the query modules."""

from collections.abc import Iterator, Mapping
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rowtide.concurrency import map_concurrently
from rowtide.entities import CUSTOMERS, ORDERS, Entity
from rowtide.layers.silver import SilverTable
from rowtide.operators.combine import union_with_label
from rowtide.plans.silver import get_current_rows
from rowtide.sources.datasets import read_table, stream_table
from rowtide.storage.lake import Lake

LOG_TABLES = {ORDERS: "order_log", CUSTOMERS: "customer_log"}
MESSAGE_TABLES = {ORDERS: "order_messages", CUSTOMERS: "customer_messages"}
SOURCE_TABLES = {ORDERS: "source_orders", CUSTOMERS: "source_customers"}

WEEK_2 = datetime(2024, 1, 8, tzinfo=UTC)
WEEK_3 = datetime(2024, 1, 15, tzinfo=UTC)
WEEK_4 = datetime(2024, 1, 22, tzinfo=UTC)
MID_MONTH = datetime(2024, 1, 15, 12, tzinfo=UTC)
FEBRUARY = datetime(2024, 2, 1, tzinfo=UTC)


class PlannedStop(Exception):
    """Injected to abort a run midway and show the state that readers and the next run see."""


def read_entity_tables(
    spark: SparkSession, sf_dir: str, table_names: Mapping[Entity, str]
) -> dict[Entity, DataFrame]:
    return {
        entity: read_table(spark, sf_dir, name) for entity, name in table_names.items()
    }


def stream_entity_tables(
    spark: SparkSession, sf_dir: str, table_names: Mapping[Entity, str]
) -> dict[Entity, DataFrame]:
    return {
        entity: stream_table(spark, sf_dir, name)
        for entity, name in table_names.items()
    }


def union_entity_results(results: Mapping[Entity, DataFrame]) -> DataFrame:
    """Union the per-entity results, adding `table_name` as the first column."""
    return union_with_label(
        "table_name", {entity.name: df for entity, df in results.items()}
    )


def current(spark: SparkSession, sf_dir: str, entity: Entity) -> DataFrame:
    """Compute the entity's current silver rows from its change log without persisting them."""
    return get_current_rows(read_table(spark, sf_dir, LOG_TABLES[entity]), entity)


def materialize_silver(lake: Lake, sf_dir: str, entity: Entity) -> DataFrame:
    """Build the entity's silver table in `lake` and read back its current rows."""
    return (
        SilverTable(lake, entity)
        .rebuild(read_table(lake.spark, sf_dir, LOG_TABLES[entity]))
        .current()
    )


def materialize_silver_tables(lake: Lake, sf_dir: str) -> list[DataFrame]:
    """Run `materialize_silver` concurrently for orders and customers."""
    return list(
        map_concurrently(
            lake.spark,
            LOG_TABLES,
            lambda entity: materialize_silver(lake, sf_dir, entity),
        ).values()
    )


def as_seen_by_three_runs(log: DataFrame) -> Iterator[DataFrame]:
    """Yield snapshots of the change log as of the start of weeks 2 and 4, then the full log."""
    for cutoff in (WEEK_2, WEEK_4):
        yield log.filter(col("_ingested_at") < cutoff)
    yield log
