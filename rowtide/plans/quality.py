"""Data quality checks that silver must pass before gold is built."""

from collections.abc import Sequence
from datetime import timedelta
from functools import reduce
from operator import or_
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat_ws,
    explode,
    lit,
    unix_micros,
    when,
)

from rowtide.entities import ENTITIES, Entity
from rowtide.functions.numbers import floor_div
from rowtide.operators.checks import Check, RowCheck, Tables, load_checks
from rowtide.operators.combine import union_with_label
from rowtide.operators.skew import semi_join, lookup_join
from rowtide.plans.silver import get_current_rows, to_silver_rows

CHECK_FILE = Path(__file__).with_name("silver_checks.toml")
SILVER_CHECKS = load_checks(CHECK_FILE)["silver"]


def _get_checks_by_name(name: str) -> list[Check]:
    return [check for check in SILVER_CHECKS if check.name == name]


(KNOWN_CUSTOMER,) = _get_checks_by_name("relationships")
(POSITIVE_AMOUNT,) = _get_checks_by_name("expression_is_true")
(NO_NEGATIVE_AMOUNT,) = _get_checks_by_name("no_negative_amounts")
(KNOWN_OPERATION,) = _get_checks_by_name("accepted_values")
NOT_NULL_CHECKS = _get_checks_by_name("not_null")


def get_candidate_violations(
    change_log: DataFrame, entity: Entity, checks: Sequence[RowCheck]
) -> DataFrame:
    """Return a subset of silver containing all violations of `checks`, without building the rest.

    A key's current row can fail a check only if one of its events does, so only those keys are
    deduplicated.
    """
    failure_conditions = [
        check.is_broken() for check in checks if check.table == entity.silver_name
    ]
    violations_df = to_silver_rows(change_log, entity).filter(
        reduce(or_, failure_conditions, lit(False))
    )
    return get_current_rows(
        semi_join(change_log, violations_df, [entity.key], salt_by=["_seq"]), entity
    )


def find_missing_values(silver_tables: Tables) -> DataFrame:
    """Return one row per null in a required column, scanning each silver table once."""
    violations_by_table = {}
    for entity in ENTITIES:
        checks = [
            check for check in NOT_NULL_CHECKS if check.table == entity.silver_name
        ]
        null_columns = array(
            *(when(check.is_broken(), check.column) for check in checks)
        )
        violations_by_table[entity.silver_name] = silver_tables[
            entity.silver_name
        ].select(
            explode(array_compact(null_columns)).alias("column_name"),
            col(entity.key).alias("record_id"),
        )
    return union_with_label("table_name", violations_by_table)


def with_quarantine_reasons(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Add `reasons`: each silver order's comma-separated validation failures, empty if valid."""
    customer_keys_df = customers.select("customer_id", lit(True).alias("_known"))
    customer_id = col("customer_id")
    failure_conditions = {
        "null_customer": customer_id.isNull(),
        "unknown_customer": customer_id.isNotNull() & col("_known").isNull(),
        "null_amount": col("amount").isNull(),
        "not_positive": POSITIVE_AMOUNT.is_broken(),
        "bad_operation": KNOWN_OPERATION.is_broken(),
    }
    reasons = concat_ws(
        ",",
        *(when(condition, reason) for reason, condition in failure_conditions.items())
    )
    joined_df = lookup_join(orders, customer_keys_df, ["customer_id"])
    return joined_df.select(*orders.columns, reasons.alias("reasons"))


def find_orders_awaiting_customer(
    order_log: DataFrame,
    customer_log: DataFrame,
    grace_period: timedelta = timedelta(minutes=10),
) -> DataFrame:
    """Find orders whose customer reached bronze more than `grace_period` later, or never did.

    A non-null `wait_ms` means the referential integrity violation resolved when the customer
    arrived; null means it is still open. The grace period allows for customers being ingested
    just after orders.
    """
    order_arrivals_df = (
        order_log.filter(col("customer_id").isNotNull())
        .groupBy("order_id", "customer_id")
        .agg(F.min("_ingested_at").alias("order_seen_at"))
    )
    customer_arrivals_df = customer_log.groupBy("customer_id").agg(
        F.min("_ingested_at").alias("customer_seen_at")
    )
    wait_micros = unix_micros("customer_seen_at") - unix_micros("order_seen_at")
    is_overdue = wait_micros.isNull() | (
        wait_micros > grace_period // timedelta(microseconds=1)
    )
    return (
        lookup_join(
            order_arrivals_df,
            customer_arrivals_df,
            ["customer_id"],
            skewed_like=order_log,
        )
        .filter(is_overdue)
        .select(
            *order_arrivals_df.columns,
            "customer_seen_at",
            floor_div(wait_micros, 1000).alias("wait_ms")
        )
    )
