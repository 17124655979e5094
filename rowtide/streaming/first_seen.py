"""Streaming deduplication and joins over unbounded event history.

Without a watermark, Spark's built-in deduplication and stream-stream join would keep all history in
the state store, and shuffle all duplicates of an event, or all orders of a customer, to one task.
Instead, history is kept in a table partitioned by event day, and each batch reads only the
partitions it needs.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, explode, lit, pmod, xxhash64

from rowtide.entities import CREATE, Entity
from rowtide.functions.numbers import floor_div
from rowtide.functions.times import DAY_MS
from rowtide.operators.combine import union_all
from rowtide.operators.intervals import interval_join
from rowtide.operators.skew import semi_join
from rowtide.storage.lake import Lake
from rowtide.storage.tables import Table
from rowtide.streaming.runner import MicroBatch, StreamJob

# Day numbers wrap around so that outlier event times can't create unboundedly many partitions.
_DAYS = 1024
_NO_DAY = -1
_DAY = "event_day"


class DeduplicatedLog:
    """An append-only table that stores each distinct row once.

    Args:
        time: Name of the event time column, in epoch milliseconds.
    """

    def __init__(self, table: Table, columns: Sequence[str], time: str):
        self.table = table
        self.columns = list(columns)
        self.time = time

    def add(self, batch: MicroBatch, df: DataFrame) -> None:
        """Append the distinct rows of `df` that aren't in the log yet. Comparison is null-safe."""
        if batch.is_stored_in(self.table):
            return
        new_df = df.select(*self.columns).distinct()
        if self.table.exists():
            # A few late rows pull in whole day partitions, so prefilter by hash to shuffle less.
            row_hash = xxhash64(*self.columns).alias("_hash")
            existing_df = self.read(days=self.days_of(df)).select("*", row_hash)
            new_df = new_df.subtract(
                semi_join(existing_df, df.select(row_hash), ["_hash"]).drop("_hash")
            )
        self.table.create(self._filed(new_df).schema, partition_by=[_DAY])
        self.table.append(self._filed(new_df), marks=batch.marks())

    def version(self) -> int:
        return self.table.latest().number

    def read(
        self,
        days: Iterable[int] | None = None,
        after: int = -1,
        up_to: int | None = None,
    ) -> DataFrame:
        """Return the rows in the `days` partitions added by versions in the range (after, up_to]."""
        df = self.table.read(after=after).filter(col("_batch_id") > after)
        if up_to is not None:
            df = df.filter(col("_batch_id") <= up_to)
        if days is not None:
            df = df.filter(col(_DAY).isin(list(days)))
        return df.select(*self.columns)

    def days_of(self, df: DataFrame, shifts: Sequence[int] = (0,)) -> list[int]:
        """Return the distinct day partitions of the rows in `df`, offset by each of `shifts` days."""
        days = explode(array(*map(self._day, shifts)))
        return [day for (day,) in df.select(days).distinct().collect()]

    def _filed(self, df: DataFrame) -> DataFrame:
        version = lit(self.table.next_number()).cast("bigint")
        return df.withColumns({"_batch_id": version, _DAY: self._day()})

    def _day(self, offset_days: int = 0) -> Column:
        day = pmod(floor_div(col(self.time), DAY_MS) + offset_days, lit(_DAYS))
        return coalesce(day, lit(_NO_DAY)).cast("int")


class DistinctEvents:
    """An entity's CDC events, with redeliveries and other duplicates removed."""

    def __init__(self, lake: Lake, entity: Entity):
        table_id = ("bronze", f"{entity.name}_distinct")
        columns = [entity.key, *entity.values, "_cdc_op", "_cdc_ts_ms"]
        self.log = DeduplicatedLog(lake.table(*table_id), columns, time="_cdc_ts_ms")
        self.progress = lake.progress(*table_id)

    def read(self) -> DataFrame:
        return self.log.read()

    def follow(self, events_df: DataFrame) -> StreamJob:
        projected_df = events_df.select(*self.log.columns)
        return StreamJob(
            projected_df, lambda batch: self.log.add(batch, batch.rows), self.progress
        )


class NewCustomerOrders:
    """Orders created within a day of the customer's sign-up, regardless of event arrival order."""

    _NAME = ("gold", "new_customer_orders")

    def __init__(self, lake: Lake):
        self.orders = DeduplicatedLog(
            lake.table("silver", "order_creations"),
            ["order_id", "customer_id", "order_ts_ms"],
            time="order_ts_ms",
        )
        self.signups = DeduplicatedLog(
            lake.table("silver", "customer_signups"),
            ["customer_id", "signup_ts_ms"],
            time="signup_ts_ms",
        )
        self.matches = lake.table(*self._NAME)
        self.progress = lake.progress(*self._NAME)

    def read(self) -> DataFrame:
        return self.matches.read()

    def follow(
        self, order_events_df: DataFrame, customer_events_df: DataFrame
    ) -> StreamJob:
        streams = [
            _get_create_events(order_events_df, self.orders),
            _get_create_events(customer_events_df, self.signups),
        ]
        return StreamJob(union_all(streams), self._store, self.progress)

    def _store(self, batch: MicroBatch) -> None:
        for log in (self.orders, self.signups):
            log.add(batch, batch.rows.filter(col(log.time).isNotNull()))
        current_versions = {
            "orders": self.orders.version(),
            "signups": self.signups.version(),
        }
        processed_versions = {
            name: version
            for name, version in self.matches.marks().items()
            if name in current_versions
        }
        if not processed_versions:
            self.matches.append(
                _join_orders_to_signups(self.orders.read(), self.signups.read()),
                marks=current_versions,
            )
        elif processed_versions != current_versions:
            self.matches.append(
                self._new_matches(**processed_versions), marks=current_versions
            )

    def _new_matches(self, orders: int, signups: int) -> DataFrame:
        """Return, without duplicates, the matches where either side is newer than these versions."""
        new_orders_df = self.orders.read(after=orders)
        new_signups_df = self.signups.read(after=signups)
        signup_days = self.orders.days_of(new_orders_df, shifts=(-1, 0))
        order_days = self.signups.days_of(new_signups_df, shifts=(0, 1))
        join_keys = ["customer_id"]
        candidate_signups_df = semi_join(
            self.signups.read(signup_days), new_orders_df, join_keys
        )
        old_orders_df = semi_join(
            self.orders.read(order_days, up_to=orders), new_signups_df, join_keys
        )
        return _join_orders_to_signups(new_orders_df, candidate_signups_df).unionByName(
            _join_orders_to_signups(old_orders_df, new_signups_df)
        )


def _get_create_events(events_df: DataFrame, log: DeduplicatedLog) -> DataFrame:
    creates_df = events_df.filter(col("_cdc_op") == CREATE).dropna(
        subset=["customer_id", "_cdc_ts_ms"]
    )
    return creates_df.withColumnRenamed("_cdc_ts_ms", log.time).select(*log.columns)


def _join_orders_to_signups(orders: DataFrame, signups: DataFrame) -> DataFrame:
    joined_df = interval_join(
        orders, signups, ["customer_id"], "order_ts_ms", "signup_ts_ms", DAY_MS
    )
    delay_ms = col("order_ts_ms") - col("signup_ts_ms")
    return joined_df.select(*orders.columns, "signup_ts_ms", delay_ms.alias("delay_ms"))
