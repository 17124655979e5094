"""Scheduled transform job: merge bronze into silver, run quality checks, and rebuild gold."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from rowtide.concurrency import map_concurrently
from rowtide.entities import CUSTOMERS, ENTITIES, ORDERS, Entity
from rowtide.functions.numbers import MONEY_TOTAL_TYPE, money_sum
from rowtide.jobs.quality import run_checks
from rowtide.layers.gold import DAILY_REVENUE, FACT_ORDERS, rebuild_gold
from rowtide.layers.silver import SilverTable
from rowtide.operators.checks import Check
from rowtide.operators.combine import union_with_label
from rowtide.plans.quality import SILVER_CHECKS
from rowtide.sources.literals import create_literal_df
from rowtide.storage.lake import Lake

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TransformRun:
    run_no: int
    checks_passed: bool
    gold_published: bool


def run_transform(
    lake: Lake,
    bronze: Mapping[Entity, DataFrame] | None = None,
    *,
    cursor_column: str = "_batch_id",
    full_refresh: bool = False,
    checks: Sequence[Check] = SILVER_CHECKS,
    gated: bool = False,
    run_no: int | None = None,
    namespace: str | None = None,
) -> TransformRun:
    """Update silver, record its quality check results, and overwrite both gold tables.

    Args:
        bronze: The change log for each entity. Defaults to the lake's bronze tables.
        cursor_column: The column that separates new `bronze` rows from those already merged.
        full_refresh: Rebuild silver from all of bronze instead of merging incrementally.
        checks: The quality checks to run on silver.
        gated: Skip the gold rebuild if any check fails.
        run_no: The run number to record; see `run_checks`.
        namespace: Optional catalog namespace in which to publish gold for other tools.
    """

    def update_silver(entity: Entity) -> DataFrame:
        if bronze is None:
            return merge_stored_bronze(lake, entity, full_refresh).current()
        silver = SilverTable(lake, entity)
        return silver.catch_up(
            bronze[entity], cursor_column, full_refresh=full_refresh
        ).current()

    orders, customers = map_concurrently(lake.spark, ENTITIES, update_silver).values()
    check_run = run_checks(lake, run_no, checks)
    should_publish = check_run.passed or not gated
    if should_publish:
        rebuild_gold(lake, orders, customers, check_run.run_no, namespace)
    log.info(
        "run %d %s gold",
        check_run.run_no,
        "replaced" if should_publish else "held back",
    )
    return TransformRun(check_run.run_no, check_run.passed, should_publish)


def merge_stored_bronze(
    lake: Lake, entity: Entity, full_refresh: bool = False
) -> SilverTable:
    """Merge new batches from the lake's bronze table into silver, without listing older batches."""
    silver = SilverTable(lake, entity)
    bronze = lake.table("bronze", entity.name)
    last_merged_batch_id = None if full_refresh else silver.cursor("_batch_id")
    return silver.catch_up(
        bronze.read(after=last_merged_batch_id), full_refresh=full_refresh
    )


def compute_table_totals(lake: Lake) -> DataFrame:
    """Return the row count and total amount of each stored silver and gold table.

    The three order tables have the same total when gold is up to date.
    """
    tables = {
        ORDERS.silver_name: (SilverTable(lake, ORDERS).current(), "amount"),
        CUSTOMERS.silver_name: (SilverTable(lake, CUSTOMERS).current(), lit(None)),
        FACT_ORDERS: (lake.table("gold", FACT_ORDERS).read(), "amount"),
        DAILY_REVENUE: (lake.table("gold", DAILY_REVENUE).read(), "total_revenue"),
    }
    totals = {
        name: df.agg(
            count("*").alias("row_count"), money_sum(amount_col).alias("amount_total")
        )
        for name, (df, amount_col) in tables.items()
    }
    return union_with_label("table_name", totals)


def summarize_published_gold(lake: Lake) -> DataFrame:
    """Return a one-row summary of published gold: run number, row counts and total revenue.

    All four columns are null if nothing has been published yet.
    """
    fact_table = lake.table("gold", FACT_ORDERS)
    revenue_table = lake.table("gold", DAILY_REVENUE)
    if not (fact_table.exists() and revenue_table.exists()):
        schema = f"gold_run int, fact_rows bigint, day_rows bigint, total_revenue {MONEY_TOTAL_TYPE}"
        return create_literal_df(lake.spark, [(None, None, None, None)], schema)
    revenue_totals = revenue_table.read().agg(
        count("*").alias("day_rows"), money_sum("total_revenue").alias("total_revenue")
    )
    return revenue_totals.select(
        lit(revenue_table.marks()["run_no"]).cast("int").alias("gold_run"),
        fact_table.read().agg(count("*")).scalar().alias("fact_rows"),
        "*",
    )
