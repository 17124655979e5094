"""Persisted gold tables, either fully rebuilt or incrementally updated from silver changes.

Incremental tables commit the silver versions they have processed together with their data.
Refreshes are therefore idempotent, and the next refresh catches up after a missed one.
"""

from collections.abc import Callable, Sequence
from contextlib import ExitStack

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from rowtide.entities import CUSTOMERS, ORDERS
from rowtide.functions.numbers import money_mean, money_sum
from rowtide.functions.times import utc_day
from rowtide.layers.silver import SilverTable
from rowtide.operators.combine import to_signed_rows, union_all
from rowtide.operators.latest import get_latest_per_key
from rowtide.operators.skew import semi_join, lookup_join
from rowtide.plans.gold import compute_daily_revenue, fact_orders
from rowtide.storage.keyed import REMOVED_COL
from rowtide.storage.lake import Lake
from rowtide.storage.scratch import materialize
from rowtide.storage.tables import Table

FACT_ORDERS = "fact_orders"
DAILY_REVENUE = "agg_daily_revenue"
LAST_CHANGED_COLUMN = "last_changed_run"


def rebuild_fact_orders(
    lake: Lake, orders: DataFrame, customers: DataFrame, run_no: int | None = None
) -> Table:
    table = lake.table("gold", FACT_ORDERS)
    return table.replace(fact_orders(orders, customers), marks={"run_no": run_no})


def rebuild_daily_revenue(
    lake: Lake, orders: DataFrame, run_no: int | None = None
) -> Table:
    table = lake.table("gold", DAILY_REVENUE)
    return table.replace(compute_daily_revenue(orders), marks={"run_no": run_no})


def rebuild_gold(
    lake: Lake,
    orders: DataFrame,
    customers: DataFrame,
    run_no: int | None = None,
    namespace: str | None = None,
    after_write: Callable[[str], None] | None = None,
) -> None:
    """Overwrite both gold tables, or neither if a write fails.

    Each table records `run_no` in its commit metadata.

    Args:
        namespace: Optional catalog namespace to publish the tables in; see `publish_gold`.
        after_write: Called with each table's name after it is written but before it is committed.
    """
    tables = {
        FACT_ORDERS: fact_orders(orders, customers),
        DAILY_REVENUE: compute_daily_revenue(orders),
    }
    with ExitStack() as staged_writes:
        for name, df in tables.items():
            staged_writes.enter_context(
                lake.table("gold", name).replacing(df, {"run_no": run_no})
            )
            if after_write:
                after_write(name)
    if namespace:
        publish_gold(lake, namespace)


def publish_gold(lake: Lake, namespace: str) -> None:
    """Create or update a catalog view `<namespace>.<table>` over each gold table's current files.

    Views are used instead of tables because reader sessions never cache their file listings, and
    a view can be altered without being temporarily unavailable.
    """
    spark = lake.spark
    namespace_path = (lake.root / "gold" / "_namespace").absolute().path
    spark.sql(
        f"CREATE NAMESPACE IF NOT EXISTS {namespace} LOCATION {{home}}",
        home=namespace_path,
    )
    for name in (FACT_ORDERS, DAILY_REVENUE):
        view = f"{namespace}.{name}"
        data_path = lake.table("gold", name).location().replace("`", "``")
        ddl_command = "ALTER" if spark.catalog.tableExists(view) else "CREATE"
        spark.sql(f"{ddl_command} VIEW {view} AS SELECT * FROM parquet.`{data_path}`")


class IncrementalRevenueTable:
    """Daily revenue, maintained by applying deltas instead of re-aggregating all orders.

    Each change subtracts the order's old values from their day and adds the new values to theirs,
    so a refresh reads only the changed orders and one stored row per day.
    """

    _DAY = "order_date_day"
    _FIGURES = ("total_orders", "total_revenue", "avg_order_value")

    def __init__(self, lake: Lake):
        self.orders = SilverTable(lake, ORDERS)
        self.table = lake.table("gold", f"{DAILY_REVENUE}_maintained")

    def read(self) -> DataFrame:
        return self.table.read().select(self._DAY, *self._FIGURES, LAST_CHANGED_COLUMN)

    def refresh(self, run_no: int) -> None:
        """Apply new silver changes and set `last_changed_run` to `run_no` on the changed days."""
        processed_version = self.table.marks().get(ORDERS.name)
        current_version = self.orders.version()
        if processed_version == current_version:
            return
        existing_df = self.table.read() if self.table.exists() else None
        changes = self.orders.changes_since(processed_version)
        if changes is None:
            deltas = self._entries(self.orders.current().withColumn("sign", lit(1)))
        else:
            deltas = union_all([existing_df, self._entries(to_signed_rows(changes))])
        # Wrap the join key in a struct so that null dates match.
        daily_totals = _add_last_changed_run(
            self._totals(deltas), existing_df, struct(self._DAY), self._FIGURES, run_no
        )
        self.table.replace(daily_totals, marks={ORDERS.name: current_version})

    def _entries(self, signed_orders: DataFrame) -> DataFrame:
        sign = col("sign")
        return signed_orders.select(
            utc_day("order_date").alias(self._DAY),
            sign.alias("total_orders"),
            when(col("amount").isNotNull(), sign).otherwise(0).alias("priced_orders"),
            (col("amount") * sign).alias("total_revenue"),
        )

    def _totals(self, deltas: DataFrame) -> DataFrame:
        priced_count = F.sum("priced_orders")
        revenue = when(priced_count > 0, money_sum("total_revenue"))
        daily_totals = deltas.groupBy(self._DAY).agg(
            F.sum("total_orders").alias("total_orders"),
            priced_count.alias("priced_orders"),
            revenue.alias("total_revenue"),
            money_mean(revenue, priced_count).alias("avg_order_value"),
        )
        return daily_totals.filter(col("total_orders") > 0)


class IncrementalFactTable:
    """Order fact table that upserts only changed orders and the orders of renamed customers."""

    def __init__(self, lake: Lake):
        self.orders = SilverTable(lake, ORDERS)
        self.customers = SilverTable(lake, CUSTOMERS)
        self.table = lake.keyed_table("gold", f"{FACT_ORDERS}_maintained", [ORDERS.key])

    def read(self) -> DataFrame:
        return self.table.read()

    def refresh(self, run_no: int) -> None:
        """Apply new silver changes and set `last_changed_run` to `run_no` on the changed rows."""
        processed_versions = self.table.marks()
        current_versions = {
            ORDERS.name: self.orders.version(),
            CUSTOMERS.name: self.customers.version(),
        }
        if processed_versions == current_versions:
            return
        order_changes = self.orders.changes_since(processed_versions.get(ORDERS.name))
        customer_changes = self.customers.changes_since(
            processed_versions.get(CUSTOMERS.name)
        )
        if order_changes is None or customer_changes is None:
            self.table.replace(self._rebuilt(run_no), marks=current_versions)
        else:
            changes = self._changes(order_changes, customer_changes)
            self.table.upsert(
                changes.withColumn(LAST_CHANGED_COLUMN, lit(run_no)),
                marks=current_versions,
            )

    def _rebuilt(self, run_no: int) -> DataFrame:
        fact_df = fact_orders(self.orders.current(), self.customers.current())
        existing_df = self.table.read() if self.table.exists() else None
        return _add_last_changed_run(
            fact_df, existing_df, col(ORDERS.key), fact_df.columns, run_no
        )

    def _changes(
        self, order_changes: DataFrame, customer_changes: DataFrame
    ) -> DataFrame:
        """Return the fact rows to upsert and the keys to delete."""
        updates = union_all(
            [self._rewritten(order_changes), self._relabelled(customer_changes)]
        )
        # If an order is in both inputs, the `_rewritten` row wins because its delete flag is not null.
        return get_latest_per_key(updates, [ORDERS.key], [REMOVED_COL])

    def _rewritten(self, order_changes: DataFrame) -> DataFrame:
        """Recompute fact rows for changed orders. Deleted orders get null values and a delete flag."""
        fact_changes = order_changes.filter(
            ~_to_fact_struct("before").eqNullSafe(_to_fact_struct("after"))
        )
        without_nested_key = fact_changes.withColumn(
            "after", col("after").dropFields(ORDERS.key)
        )
        orders = without_nested_key.select(ORDERS.key, "after.*")
        matched_customers = semi_join(self.customers.current(), orders, [CUSTOMERS.key])
        return fact_orders(orders, matched_customers).withColumn(
            REMOVED_COL, col("last_operation").isNull()
        )

    def _relabelled(self, customer_changes: DataFrame) -> DataFrame:
        """Return the existing fact rows of renamed customers, updated with the new name."""
        new_name = col("after.customer_name")
        renamed_customers = customer_changes.filter(
            ~new_name.eqNullSafe(col("before.customer_name"))
        )
        name_lookup = materialize(renamed_customers.select(CUSTOMERS.key, new_name))
        return lookup_join(
            self.table.read().drop("customer_name"),
            name_lookup,
            [CUSTOMERS.key],
            "inner",
        )


def _to_fact_struct(column_name: str) -> Column:
    """Reduce a silver order struct to the fields and date granularity used by the fact table."""
    order = col(column_name)
    return order.dropFields("_cdc_ts_ms").withField(
        "order_date", utc_day(order["order_date"])
    )


def _add_last_changed_run(
    df: DataFrame,
    existing_df: DataFrame | None,
    join_key: Column,
    compare_columns: Sequence[str],
    run_no: int,
) -> DataFrame:
    """Add `last_changed_run`: the existing value if `compare_columns` are unchanged, else `run_no`."""
    if existing_df is None:
        return df.withColumn(LAST_CHANGED_COLUMN, lit(run_no))
    values = struct(*compare_columns)
    previous_df = existing_df.select(
        join_key.alias("_key"), values.alias("_values"), LAST_CHANGED_COLUMN
    )
    last_changed_run = when(
        values == col("_values"), col(LAST_CHANGED_COLUMN)
    ).otherwise(run_no)
    joined_df = df.join(previous_df, join_key == col("_key"), "left")
    return joined_df.select(*df.columns, last_changed_run.alias(LAST_CHANGED_COLUMN))
