"""Jobs that run data quality checks and persist the results."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from rowtide.entities import ENTITIES, ORDERS
from rowtide.layers.gold import FACT_ORDERS
from rowtide.layers.silver import SilverTable
from rowtide.operators.checks import Check, check_report, load_checks
from rowtide.operators.combine import union_all
from rowtide.plans.quality import SILVER_CHECKS, with_quarantine_reasons
from rowtide.plans.reconciliation import amount_discrepancies
from rowtide.sources.literals import create_literal_df
from rowtide.storage.lake import Lake
from rowtide.storage.tables import Table

log = logging.getLogger(__name__)

CHECK_RESULTS_TABLE = "silver_checks"

_LAYERS = ("bronze", "silver", "gold")
_REPORT_SCHEMA = "table_name string, column_name string, check_name string, failures long, passed boolean"


@dataclass(frozen=True)
class CheckRun:
    run_no: int
    passed: bool


def run_checks(
    lake: Lake, run_no: int | None = None, checks: Sequence[Check] = SILVER_CHECKS
) -> CheckRun:
    """Validate the stored silver tables and append the results to `quality/silver_checks`.

    Args:
        run_no: The run number to record the results under. Defaults to the next number, unless
            silver and the checks are unchanged: then the last run is reused and nothing is appended.
    """
    silver_tables = {
        entity.silver_name: SilverTable(lake, entity) for entity in ENTITIES
    }
    results_table = lake.table("quality", CHECK_RESULTS_TABLE)
    last_run = results_table.marks()
    fingerprint = {
        "silver": [table.version() for table in silver_tables.values()],
        "checks": repr(checks),
    }
    if run_no is None:
        run_no = (
            last_run["run_no"]
            if last_run.get("subject") == fingerprint
            else last_run.get("run_no", 0) + 1
        )

    current_run = {"run_no": run_no, "subject": fingerprint}
    if current_run != last_run:
        report = check_report(
            {name: table.current() for name, table in silver_tables.items()}, checks
        )
        results_table.append(
            report.select(lit(run_no).alias("run_no"), "*"), marks=current_run
        )

    latest_results = results_table.read(after=results_table.latest().number - 1).filter(
        col("run_no") == run_no
    )
    failed_checks = latest_results.filter(~col("passed")).collect()
    for row in failed_checks:
        log.warning(
            "%s.%s fails %s %d times",
            row.table_name,
            row.column_name,
            row.check_name,
            row.failures,
        )
    return CheckRun(run_no, passed=not failed_checks)


def run_declared_checks(
    lake: Lake, check_file: Path | str, selection: str | None
) -> DataFrame:
    """Run the checks in a file and return their `check_report`, without modifying any table.

    Args:
        selection: A layer name, or a table name to run every check that reads it. None selects all.

    Raises:
        ValueError: If the selection is unknown, so that a typo is not reported as a success.
    """

    def read_table(layer: str, name: str) -> DataFrame:
        for entity in ENTITIES:
            if (layer, name) == ("silver", entity.silver_name):
                return SilverTable(lake, entity).current()
        return lake.table(layer, name).read()

    reports = []
    for layer, checks in load_checks(check_file).items():
        if selected_checks := [
            check
            for check in checks
            if selection in {None, layer, *check.tables_read()}
        ]:
            table_names = {
                name for check in selected_checks for name in check.tables_read()
            }
            reports.append(
                check_report(
                    {name: read_table(layer, name) for name in table_names},
                    selected_checks,
                )
            )
    if not reports and selection not in (None, *_LAYERS):
        raise ValueError(
            f"{selection} is neither a layer nor a table that {check_file} checks"
        )
    return union_all(reports or [create_literal_df(lake.spark, [], _REPORT_SCHEMA)])


def reconcile_amounts(lake: Lake, source_orders: DataFrame) -> Table:
    """Write the orders whose fact table and source amounts differ by more than one cent."""
    discrepancies = amount_discrepancies(
        lake.table("gold", FACT_ORDERS).read(), source_orders
    )
    return lake.table("quality", "amount_discrepancies").replace(discrepancies)


def quarantine_orders(
    lake: Lake, orders: DataFrame, customers: DataFrame
) -> tuple[Table, Table]:
    """Split silver orders into a clean table and a quarantine table, and return both.

    This lets gold be built from the clean orders instead of being blocked by a few invalid ones.
    """
    invalid_orders = with_quarantine_reasons(orders, customers).filter(
        col("reasons") != ""
    )
    quarantine_table = lake.table("quality", "orders_quarantine").replace(
        invalid_orders
    )
    valid_orders = orders.join(quarantine_table.read(), ORDERS.key, "left_anti")
    return lake.table("silver", "orders_clean").replace(valid_orders), quarantine_table
