"""Rebuild historical state from the change log, since silver keeps only the current state."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    create_map,
    explode,
    lit,
    max_by,
    min_by,
    struct,
    unix_millis,
    when,
    zeroifnull,
)

from rowtide.entities import ORDERS, Entity
from rowtide.functions.numbers import MONEY_TOTAL_TYPE, money_or_zero
from rowtide.functions.times import utc_day
from rowtide.operators.combine import label_by_presence, filter_changed, flatten_struct
from rowtide.operators.latest import get_latest_per_key
from rowtide.operators.timelines import Timeline, as_of_join
from rowtide.plans.silver import (
    get_event_ordering,
    is_live,
    get_live_values,
    get_before_after_states,
    get_latest_events,
)
from rowtide.storage.scratch import materialize

_MIN_TIMESTAMP_MS = -(2**62)


def build_scd2_history(bronze: DataFrame, entity: Entity) -> DataFrame:
    """Build an SCD Type 2 table: one row per interval in which a key had the same values.

    Only a key's last event in each millisecond is used, and events with no timestamp are ignored.
    `valid_to_ms` is exclusive, and null for the current version.
    """

    def build_intervals(events: DataFrame, timeline: Timeline) -> DataFrame:
        states_df = get_latest_per_key(
            events, [entity.key, "_cdc_ts_ms"], ["_seq"]
        ).select(entity.key, "_cdc_ts_ms", get_live_values(entity).alias("state"))
        return timeline.stretches(states_df, "state")

    timestamped_df = bronze.filter(col("_cdc_ts_ms").isNotNull())
    versions_df = Timeline([entity.key], "_cdc_ts_ms").apply(
        timestamped_df, build_intervals
    )
    return versions_df.select(
        entity.key,
        "state.*",
        col("number").cast("int").alias("version_no"),
        col("start").alias("valid_from_ms"),
        col("end").alias("valid_to_ms"),
        col("end").isNull().alias("is_current"),
    )


def join_customer_name_as_of_order(
    orders: DataFrame, customer_log: DataFrame
) -> DataFrame:
    """Join each order to its customer's name as of the order date.

    `name_basis` is 'as_of' for a point-in-time match, 'earliest' if the order predates all of the
    customer's events and falls back to the first recorded name, and 'none' if there is no match.
    """
    events = customer_log.filter(col("_cdc_ts_ms").isNotNull())
    customer_name = when(is_live(), col("customer_name"))
    name_history_df = events.groupBy(
        "customer_id", col("_cdc_ts_ms").alias("at_ms")
    ).agg(
        max_by(customer_name, "_seq").alias("customer_name"),
        lit("as_of").alias("name_basis"),
    )
    earliest_names_df = events.groupBy("customer_id").agg(
        lit(_MIN_TIMESTAMP_MS).alias("at_ms"),
        min_by(customer_name, struct("_cdc_ts_ms", "_seq")).alias("customer_name"),
        lit("earliest").alias("name_basis"),
    )
    order_times_df = orders.select(
        ORDERS.key, *ORDERS.values, unix_millis("order_date").alias("at_ms")
    )
    joined_df = as_of_join(
        order_times_df,
        materialize(name_history_df.unionByName(earliest_names_df)),
        ["customer_id"],
        "at_ms",
    )
    return joined_df.drop("at_ms").fillna({"name_basis": "none"})


def build_change_feed(bronze: DataFrame, entity: Entity, since: datetime) -> DataFrame:
    """Return the net change per key between the ingestion time `since` and now."""
    return filter_changed(get_before_after_states(bronze, entity, since)).select(
        entity.key,
        label_by_presence(
            only_before="delete", only_after="insert", both="update"
        ).alias("change_type"),
        *flatten_struct("before", "old_", entity.values),
        *flatten_struct("after", "new_", entity.values),
    )


def compute_revenue_restatement(
    order_log: DataFrame, reported_at: datetime
) -> DataFrame:
    """Return the days closed by `reported_at` whose order count or revenue has since changed."""
    states_df = get_before_after_states(order_log, ORDERS, reported_at).select(
        explode(create_map(lit("reported"), "before", lit("restated"), "after"))
    )
    closed_days_df = states_df.withColumn(
        "order_date_day", utc_day("value.order_date")
    ).filter(col("order_date_day") < utc_day(lit(reported_at)))

    def count_orders(state: str) -> Column:
        return count_if(col("key") == state)

    def sum_revenue(state: str) -> Column:
        return money_or_zero(F.sum(when(col("key") == state, col("value.amount"))))

    daily_totals_df = closed_days_df.groupBy("order_date_day").agg(
        count_orders("reported").alias("reported_orders"),
        count_orders("restated").alias("restated_orders"),
        sum_revenue("reported").alias("reported_revenue"),
        sum_revenue("restated").alias("restated_revenue"),
        (sum_revenue("restated") - sum_revenue("reported"))
        .cast(MONEY_TOTAL_TYPE)
        .alias("revenue_change"),
    )
    return daily_totals_df.filter(
        "reported_orders != restated_orders OR revenue_change != 0"
    )


def compute_totals_by_version(order_log: DataFrame) -> DataFrame:
    """Compute silver's order count, revenue and invalid amount count after each bronze batch.

    Instead of rebuilding each version, this computes each batch's delta to the metrics of its
    orders and takes a running sum of the deltas. Each window partition holds at most one row per
    batch, regardless of how many events an order has.
    """
    amount = col("amount")
    metrics = {
        "live_orders": lit(1),
        "live_revenue": amount,
        "bad_amounts": (amount.isNull() | (amount <= 0)).cast("int"),
    }
    event = struct(
        *get_event_ordering(order_log),
        *(when(is_live(), value).alias(name) for name, value in metrics.items()),
    )
    latest_per_batch_df = order_log.groupBy("order_id", "_batch_id").agg(
        F.max(event).alias("event")
    )

    order_window = Window.partitionBy("order_id").orderBy("_batch_id")
    before_after_df = latest_per_batch_df.select(
        "_batch_id",
        F.max("event")
        .over(order_window.rowsBetween(Window.unboundedPreceding, -1))
        .alias("before"),
        F.max("event")
        .over(order_window.rowsBetween(Window.unboundedPreceding, 0))
        .alias("after"),
    )
    deltas_df = before_after_df.groupBy("_batch_id").agg(
        *(
            F.sum(zeroifnull(f"after.{name}") - zeroifnull(f"before.{name}")).alias(
                name
            )
            for name in metrics
        )
    )
    cumulative_window = Window.orderBy("_batch_id")
    totals_df = deltas_df.withColumns(
        {name: F.sum(name).over(cumulative_window) for name in metrics}
    )
    return totals_df.withColumn(
        "live_revenue", col("live_revenue").cast(MONEY_TOTAL_TYPE)
    )


def apply_retention(bronze: DataFrame, entity: Entity, cutoff: datetime) -> DataFrame:
    """Compact the log by dropping duplicate rows and events superseded before `cutoff`.

    Each key's latest event before the cutoff is retained, even a delete, so that a late-arriving
    event can't recreate the key. The state as of any ingestion time at or after the cutoff is
    therefore unchanged.
    """
    is_recent = col("_ingested_at") >= cutoff
    compacted_df = get_latest_events(bronze.filter(~is_recent), entity)
    return compacted_df.unionByName(bronze.filter(is_recent).distinct())
