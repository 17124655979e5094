"""CSV exports of gold tables for BI tools."""

import logging
from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame

from rowtide.layers.gold import DAILY_REVENUE, FACT_ORDERS
from rowtide.plans import gold
from rowtide.storage.csv_files import write_csv
from rowtide.storage.folders import Folder
from rowtide.storage.lake import Lake

log = logging.getLogger(__name__)

ExportQuery = Callable[[Lake], DataFrame]


class ExportResult(NamedTuple):
    export_name: str
    succeeded: bool
    row_count: int | None
    error_text: str | None


def daily_revenue_summary(lake: Lake, newest_first: bool = False) -> DataFrame:
    return gold.by_day(lake.table("gold", DAILY_REVENUE).read(), newest_first)


def customer_order_detail(lake: Lake) -> DataFrame:
    return gold.sort_by_spend(
        gold.customer_order_detail(lake.table("gold", FACT_ORDERS).read())
    )


GOLD_EXPORTS: Mapping[str, ExportQuery] = {
    "daily_revenue_summary": daily_revenue_summary,
    "customer_order_detail": customer_order_detail,
}


def export(df: DataFrame, output_dir: str, name: str) -> int:
    """Overwrite the CSV export `name` with `df`, then log and return the row count."""
    row_count = write_csv(df, output_dir, name)
    log.info("exported %d rows to %s/%s", row_count, output_dir, name)
    return row_count


def run_exports(
    lake: Lake, output_dir: str, queries: Mapping[str, ExportQuery] = GOLD_EXPORTS
) -> list[ExportResult]:
    """Export each named query. Failures are reported and do not stop the remaining exports."""
    Folder(lake.spark, output_dir).create()
    results = []
    for name, query in queries.items():
        try:
            results.append(
                ExportResult(name, True, export(query(lake), output_dir, name), None)
            )
        except Exception as error:
            log.error("export %s failed: %s", name, error)
            results.append(
                ExportResult(name, False, None, f"{type(error).__name__}: {error}")
            )
    return results
