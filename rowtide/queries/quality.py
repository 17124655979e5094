"""Queries that run the silver data quality checks, individually and as a suite."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    lit,
    sort_array,
    when,
)

from rowtide.entities import CUSTOMERS, ORDERS
from rowtide.jobs.quality import quarantine_orders, run_declared_checks
from rowtide.operators.checks import RowCheck, Tables, Unique, check_report
from rowtide.operators.combine import union_with_label
from rowtide.plans import quality
from rowtide.queries.shared import (
    LOG_TABLES,
    materialize_silver_tables,
    current,
    read_entity_tables,
)
from rowtide.queries.sql_parts import CURRENT_CUSTOMERS, CURRENT_ORDERS
from rowtide.sources.datasets import read_table
from rowtide.storage.lake import Lake
from rowtide.storage.scratch import materialize


def dq_unique(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the duplicate keys in each change log, with their counts.

    A change log repeats keys by design, so this also shows how often each record has changed.
    """
    logs = {name: read_table(spark, sf_dir, name) for name in LOG_TABLES.values()}
    duplicates = {
        name: Unique(name, entity.key)
        .violations(logs)
        .withColumnRenamed(entity.key, "key_value")
        for entity, name in LOG_TABLES.items()
    }
    return union_with_label("table_name", duplicates)


DUPLICATE_KEYS_SQL = """
    SELECT table_name, key_value, count(*) AS n_records
    FROM (SELECT 'order_log' AS table_name, order_id AS key_value FROM order_log
        UNION ALL SELECT 'customer_log', customer_id FROM customer_log)
    GROUP BY 1, 2 HAVING count(key_value) > 1"""


def dq_not_null(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one row for each null in a required column of a current order or customer."""
    return quality.find_missing_values(
        _load_candidate_violations(spark, sf_dir, quality.NOT_NULL_CHECKS)
    )


MISSING_VALUES_SQL = f"""
    SELECT 'orders_silver' AS table_name, 'customer_id' AS column_name, order_id AS record_id
    FROM {CURRENT_ORDERS} WHERE customer_id IS NULL
    UNION ALL SELECT 'orders_silver', 'amount', order_id FROM {CURRENT_ORDERS} WHERE amount IS NULL
    UNION ALL SELECT 'customers_silver', 'customer_name', customer_id
    FROM {CURRENT_CUSTOMERS} WHERE customer_name IS NULL"""


def dq_relationships(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return orphan orders: current orders whose customer was deleted or never ingested.

    They have no customer name in the fact table, so per-customer reports can't attribute them.
    """
    # Materialize so the join's hot-key detection pass doesn't rank the log a second time.
    orders = materialize(
        current(spark, sf_dir, ORDERS).select("order_id", "customer_id")
    )
    silver_tables = {
        ORDERS.silver_name: orders,
        CUSTOMERS.silver_name: current(spark, sf_dir, CUSTOMERS),
    }
    return quality.KNOWN_CUSTOMER.violations(silver_tables)


ORPHAN_ORDERS_SQL = f"""
    SELECT order_id, customer_id
    FROM {CURRENT_ORDERS} o ANTI JOIN {CURRENT_CUSTOMERS} c USING (customer_id)
    WHERE customer_id IS NOT NULL"""


def dq_expression_is_true(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the current orders that violate the `amount > 0` rule."""
    violations_df = _find_violations(spark, sf_dir, quality.POSITIVE_AMOUNT)
    return violations_df.select("order_id", "customer_id", "amount", "order_date")


NON_POSITIVE_ORDERS_SQL = f"""
    SELECT order_id, customer_id, amount, order_date FROM {CURRENT_ORDERS} WHERE amount <= 0"""


def dq_no_negative_amounts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the current orders with a negative amount."""
    violations_df = _find_violations(spark, sf_dir, quality.NO_NEGATIVE_AMOUNT)
    return violations_df.select("order_id", "amount")


NEGATIVE_ORDERS_SQL = f"SELECT order_id, amount FROM {CURRENT_ORDERS} WHERE amount < 0"


def dq_accepted_values(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the invalid CDC operation codes in silver, with their counts.

    A code such as `D` was probably meant as a delete, but its order is still treated as active.
    """
    return _find_violations(spark, sf_dir, quality.KNOWN_OPERATION)


INVALID_OPERATIONS_SQL = f"""
    SELECT last_operation, count(*) AS n_records FROM {CURRENT_ORDERS}
    WHERE last_operation NOT IN ('c', 'u', 'r') GROUP BY 1"""


def dq_suite_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the failure count for each of the eleven silver checks.

    All checks run even if one fails, so a single report shows everything that needs fixing.
    """
    orders, customers = materialize_silver_tables(Lake.scratch(spark), sf_dir)
    silver_tables = {ORDERS.silver_name: orders, CUSTOMERS.silver_name: customers}
    return check_report(silver_tables, quality.SILVER_CHECKS)


CHECK_REPORT_SQL = f"""
    WITH o AS {CURRENT_ORDERS}, c AS {CURRENT_CUSTOMERS},
    order_checks (column_name, check_name, failures) AS (
        SELECT 'order_id', 'unique', count(*)
            FROM (SELECT 1 FROM o GROUP BY order_id HAVING count(*) > 1)
        UNION ALL SELECT 'order_id', 'not_null', count(*) - count(order_id) FROM o
        UNION ALL SELECT 'customer_id', 'not_null', count(*) - count(customer_id) FROM o
        UNION ALL SELECT 'customer_id', 'relationships', count(*) FROM ({ORPHAN_ORDERS_SQL})
        UNION ALL SELECT 'amount', 'not_null', count(*) - count(amount) FROM o
        UNION ALL SELECT 'amount', 'expression_is_true', count(*) FROM o WHERE amount <= 0
        UNION ALL SELECT 'amount', 'no_negative_amounts', count(*) FROM o WHERE amount < 0
        UNION ALL SELECT 'last_operation', 'accepted_values', count(*)
            FROM ({INVALID_OPERATIONS_SQL})),
    customer_checks AS (
        SELECT 'customer_id', 'unique', count(*)
            FROM (SELECT 1 FROM c GROUP BY customer_id HAVING count(*) > 1)
        UNION ALL SELECT 'customer_id', 'not_null', count(*) - count(customer_id) FROM c
        UNION ALL SELECT 'customer_name', 'not_null', count(*) - count(customer_name) FROM c)
    SELECT *, failures = 0 AS passed FROM (
        SELECT 'orders_silver' AS table_name, * FROM order_checks
        UNION ALL SELECT 'customers_silver', * FROM customer_checks)"""


def declared_checks_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the check file against a stored lake; summarize results for two layers and one table."""
    lake = Lake.scratch(spark)
    is_failed = ~col("passed")
    materialize_silver_tables(lake, sf_dir)
    failed_check_name = when(
        is_failed, concat_ws(".", "table_name", "column_name", "check_name")
    )

    def summarize_checks(selection: str) -> DataFrame:
        return run_declared_checks(lake, quality.CHECK_FILE, selection).agg(
            count("*").cast("int").alias("checks_run"),
            count_if(is_failed).cast("int").alias("checks_failed"),
            coalesce(F.sum("failures"), lit(0)).alias("total_failures"),
            array_join(sort_array(collect_list(failed_check_name)), ",").alias(
                "failed_checks"
            ),
            (count_if(is_failed) == 0).alias("succeeded"),
        )

    selections = ("silver", CUSTOMERS.silver_name, "gold")
    return union_with_label(
        "selection",
        {selection: summarize_checks(selection) for selection in selections},
    )


SELECTED_CHECKS_SQL = f"""
    SELECT selection, count(passed)::INT AS checks_run,
        (count(*) FILTER (NOT passed))::INT AS checks_failed,
        coalesce(sum(failures), 0)::BIGINT AS total_failures,
        coalesce(string_agg(name, ',' ORDER BY name) FILTER (NOT passed), '') AS failed_checks,
        checks_failed = 0 AS succeeded
    FROM (VALUES ('silver'), ('customers_silver'), ('gold')) asked (selection)
    LEFT JOIN (SELECT *, concat_ws('.', table_name, column_name, check_name) AS name
        FROM ({CHECK_REPORT_SQL}))
    ON selection IN ('silver', if(check_name = 'relationships', 'customers_silver', table_name))
    GROUP BY 1"""


def orders_quarantine(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split the current orders into a clean table and a quarantine table, and return their union.

    This keeps a few invalid orders from blocking the gold refresh for all the others.
    """
    lake = Lake.scratch(spark)
    clean_table, quarantine_table = quarantine_orders(
        lake, *materialize_silver_tables(lake, sf_dir)
    )
    orders_by_status = {
        False: clean_table.read().withColumn("reasons", lit("")),
        True: quarantine_table.read(),
    }
    return union_with_label("quarantined", orders_by_status).select(
        "order_id", "customer_id", "amount", "quarantined", "reasons"
    )


QUARANTINE_SQL = f"""
    SELECT order_id, customer_id, amount, reasons <> '' AS quarantined, reasons FROM (
        SELECT o.*, concat_ws(',',
            if(o.customer_id IS NULL, 'null_customer', NULL),
            if(o.customer_id IS DISTINCT FROM c.customer_id, 'unknown_customer', NULL),
            if(amount IS NULL, 'null_amount', NULL),
            if(amount <= 0, 'not_positive', NULL),
            if(o._cdc_op NOT IN ('c', 'u', 'r'), 'bad_operation', NULL)) AS reasons
        FROM {CURRENT_ORDERS} o LEFT JOIN {CURRENT_CUSTOMERS} c ON o.customer_id = c.customer_id)"""


def orders_awaiting_customer(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return orders whose customer reached bronze more than ten minutes after them, or never did.

    This distinguishes transient referential integrity failures from permanent ones.
    """
    return quality.find_orders_awaiting_customer(
        *read_entity_tables(spark, sf_dir, LOG_TABLES).values()
    )


AWAITING_CUSTOMER_SQL = """
    SELECT *, (epoch_us(customer_seen_at) - epoch_us(order_seen_at)) // 1000 AS wait_ms
    FROM (SELECT order_id, customer_id, min(_ingested_at) AS order_seen_at
        FROM order_log WHERE customer_id IS NOT NULL GROUP BY 1, 2)
    LEFT JOIN (SELECT customer_id, min(_ingested_at) AS customer_seen_at
        FROM customer_log GROUP BY 1) USING (customer_id)
    WHERE coalesce(epoch_us(customer_seen_at) - epoch_us(order_seen_at) > 600000000, true)"""


def _load_candidate_violations(
    spark: SparkSession, sf_dir: str, checks: Sequence[RowCheck]
) -> Tables:
    logs = read_entity_tables(spark, sf_dir, LOG_TABLES)
    return {
        entity.silver_name: quality.get_candidate_violations(log_df, entity, checks)
        for entity, log_df in logs.items()
    }


def _find_violations(spark: SparkSession, sf_dir: str, check: RowCheck) -> DataFrame:
    return check.violations(_load_candidate_violations(spark, sf_dir, [check]))
