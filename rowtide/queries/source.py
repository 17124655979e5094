"""Queries that bootstrap and read the source database, and reconcile the lake against it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from rowtide.entities import CUSTOMERS, ORDERS, Entity
from rowtide.jobs.bootstrap import merge_extract, seed_if_empty
from rowtide.jobs.headcount import run_headcount
from rowtide.jobs.ingestion import load_history
from rowtide.jobs.pipeline import repair_from_source
from rowtide.operators.combine import union_all
from rowtide.plans.reconciliation import (
    amount_discrepancies,
    find_mismatched_ranges,
    find_mismatches,
)
from rowtide.plans.silver import get_current_rows
from rowtide.plans.snapshots import MISSED_DELETE, find_rows_missing_from_snapshot
from rowtide.queries.capture import SNAPSHOT_TS_MS
from rowtide.queries.shared import (
    LOG_TABLES,
    SOURCE_TABLES,
    union_entity_results,
    current,
    read_entity_tables,
)
from rowtide.queries.sql_parts import CURRENT_ORDERS, current_rows_sql
from rowtide.sources.database import DataFrameSource, scan_in_ranges
from rowtide.sources.datasets import read_table
from rowtide.storage.lake import Lake


def source_bootstrap_seed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the bootstrap twice against a populated order table and a missing customer table.

    Only empty tables are seeded, so the bootstrap is idempotent: reruns never duplicate or change rows.
    """
    lake = Lake.scratch(spark)
    lake.table("source", ORDERS.name).replace(
        read_table(spark, sf_dir, "backup_orders")
    )
    reports = []
    for run_no in (1, 2):
        for entity, seed_df in read_entity_tables(spark, sf_dir, SOURCE_TABLES).items():
            table = lake.table("source", entity.name)
            inserted_count = seed_if_empty(table, seed_df.schema, seed_df)
            report_df = table.read().agg(
                lit(run_no).alias("run_no"),
                lit(entity.name).alias("table_name"),
                lit(inserted_count).cast("bigint").alias("rows_inserted"),
                count("*").alias("total_rows"),
            )
            reports.append(report_df)
    return union_all(reports)


SEED_RUNS_SQL = """
    WITH targets (table_name, held, seed) AS (
        SELECT 'orders', (SELECT count(*) FROM backup_orders), count(*) FROM source_orders
        UNION ALL SELECT 'customers', 0, count(*) FROM source_customers)
    SELECT run_no, table_name, if(run_no = 1 AND held = 0, seed, 0) AS rows_inserted,
        if(held = 0, seed, held) AS total_rows
    FROM (SELECT unnest([1, 2]) AS run_no, * FROM targets)"""


def merge_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the order backup, then upsert the live order table into it.

    No rows are deleted; `merge_action` records whether each row was updated, inserted or kept.
    """
    table = Lake.scratch(spark).table("source", ORDERS.name)
    table.replace(read_table(spark, sf_dir, "backup_orders"))
    return merge_extract(
        table, read_table(spark, sf_dir, "source_orders"), [ORDERS.key]
    ).read()


MERGED_EXTRACT_SQL = """
    SELECT *, if(order_id IN (SELECT order_id FROM backup_orders), 'updated', 'inserted')
        AS merge_action FROM source_orders
    UNION ALL SELECT *, 'kept' FROM backup_orders ANTI JOIN source_orders USING (order_id)"""


def source_database_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the live order table in eight key ranges, using its dump in place of the database."""
    source = DataFrameSource(read_table(spark, sf_dir, "source_orders"))
    return scan_in_ranges(source, split_column=ORDERS.key, ranges=8)


LIVE_ORDERS_SQL = "SELECT * FROM source_orders"


def source_reconciliation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return orders whose lake and source amounts differ by more than one cent.

    Each row is a change that CDC has missed or not yet delivered.
    """
    source_df = read_table(spark, sf_dir, "source_orders")
    return amount_discrepancies(current(spark, sf_dir, ORDERS), source_df)


AMOUNT_DISCREPANCIES_SQL = f"""
    SELECT order_id, g.amount AS gold_amount, s.amount AS source_amount,
        g.amount - s.amount AS discrepancy
    FROM {CURRENT_ORDERS} g JOIN source_orders s USING (order_id)
    WHERE abs(g.amount - s.amount) > 0.01"""


def source_full_reconciliation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return order and customer mismatches between silver and the source, flagging CDC lag."""
    source_dfs = read_entity_tables(spark, sf_dir, SOURCE_TABLES)
    mismatches = {
        entity: find_mismatches(
            get_current_rows(log_df, entity), source_dfs[entity], log_df, entity
        )
        for entity, log_df in read_entity_tables(spark, sf_dir, LOG_TABLES).items()
    }
    return union_entity_results(mismatches)


def _mismatches_sql(entity: Entity) -> str:
    key = entity.key
    diff_exprs = ", ".join(
        f"if(l.{c} IS DISTINCT FROM s.{c}, '{c}', NULL)" for c in entity.values
    )
    return f"""
        SELECT '{entity.name}' AS table_name, coalesce(l.{key}, s.{key}) AS record_id,
            CASE WHEN l.{key} IS NULL THEN 'source_only' WHEN s.{key} IS NULL THEN 'silver_only'
                ELSE 'different' END AS status,
            if(l.{key} = s.{key}, concat_ws(',', {diff_exprs}), NULL) AS differing_columns,
            coalesce(epoch_us(updated_at) > (SELECT max(_cdc_ts_ms) * 1000 FROM {LOG_TABLES[entity]}),
                false) AS pending
        FROM {current_rows_sql(LOG_TABLES[entity], key)} l FULL JOIN {SOURCE_TABLES[entity]} s ON l.{key} = s.{key}
        WHERE differing_columns IS DISTINCT FROM ''"""


MISMATCHES_SQL = f"{_mismatches_sql(ORDERS)} UNION ALL {_mismatches_sql(CUSTOMERS)}"


def reconciliation_range_drilldown(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the order ID ranges, from wide to narrow, where silver and the source differ.

    Only the narrowest ranges need to be reloaded, rather than the whole table.
    """
    source_df = read_table(spark, sf_dir, "source_orders")
    return find_mismatched_ranges(current(spark, sf_dir, ORDERS), source_df, ORDERS)


MISMATCHED_RANGES_SQL = f"""
    SELECT range_width, id & -range_width AS range_start, count(silver_id) AS silver_rows,
        count(source_id) AS source_rows
    FROM (
        SELECT unnest([16777216, 65536, 256, 16])::BIGINT AS range_width,
            coalesce(l.order_id, s.order_id) AS id,
            l.order_id AS silver_id, s.order_id AS source_id,
            (l.order_id, l.customer_id, l.amount, l.order_date)
                IS DISTINCT FROM (s.order_id, s.customer_id, s.amount, s.order_date) AS differs
        FROM {CURRENT_ORDERS} l FULL JOIN source_orders s ON l.order_id = s.order_id)
    GROUP BY 1, 2 HAVING bool_or(differs)"""


def reconciliation_repair(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return silver orders after writing a correction event to bronze for each source mismatch."""
    lake = Lake.scratch(spark)
    source_df = read_table(spark, sf_dir, "source_orders")
    load_history(lake, ORDERS, read_table(spark, sf_dir, "order_log"))
    return (
        repair_from_source(lake, ORDERS, source_df, SNAPSHOT_TS_MS)
        .current()
        .drop("_ingested_at")
    )


# Assumes that no event in the log is newer than the source snapshot.
REPAIRED_ORDERS_SQL = f"""
    SELECT s.order_id, s.customer_id, s.amount, s.order_date,
        coalesce(last_operation, 'r') AS last_operation,
        if(l.order_id IS NULL, {SNAPSHOT_TS_MS}, _cdc_ts_ms) AS _cdc_ts_ms
    FROM source_orders s LEFT JOIN {CURRENT_ORDERS} l ON s.order_id = l.order_id
        AND (s.customer_id, s.amount, s.order_date)
            IS NOT DISTINCT FROM (l.customer_id, l.amount, l.order_date)"""


def customers_missing_from_snapshot(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return silver customers missing from a new snapshot, flagging missed deletes.

    `is_deleted` is true only if the customer is also missing from the live table. Otherwise, `cause`
    explains why the customer is not in the snapshot.
    """
    messages_df = read_table(spark, sf_dir, "customer_snapshots")
    source_df = read_table(spark, sf_dir, "source_customers")
    missing_df = find_rows_missing_from_snapshot(
        current(spark, sf_dir, CUSTOMERS), messages_df, CUSTOMERS, source_df
    )
    output_columns = [
        "customer_id",
        "customer_name",
        "_cdc_ts_ms",
        "snapshot_ms",
        "cause",
    ]
    return missing_df.select(
        *output_columns, (col("cause") == MISSED_DELETE).alias("is_deleted")
    )


def department_headcount_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the headcount job's summary for each of the three departments."""
    employees_df = read_table(spark, sf_dir, "employees")
    departments = ("offices", "sales", "production")
    return union_all(run_headcount(employees_df, dept).summary for dept in departments)


HEADCOUNT_SQL = """
    SELECT dept, count(emp_id) AS employee_count,
        format('Department ''{}'' has {} employees', dept, count(emp_id)) AS summary
    FROM (VALUES ('offices'), ('sales'), ('production')) asked (dept)
    LEFT JOIN employees USING (dept) GROUP BY dept"""
