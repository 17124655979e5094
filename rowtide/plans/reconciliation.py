"""Reconcile the lake with the source database and detect drift between merge strategies."""

from collections.abc import Sequence
from decimal import Decimal
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    concat_ws,
    count_if,
    isnull,
    lit,
    struct,
    timestamp_millis,
    when,
    xxhash64,
)

from rowtide.entities import DELETE, ORDERS, SNAPSHOT_READ, Entity
from rowtide.functions.numbers import floor_to
from rowtide.operators.combine import (
    label_by_presence,
    union_with_label,
    filter_changed,
    join_before_after,
    union_all,
)
from rowtide.operators.skew import lookup_join
from rowtide.plans.capture import build_snapshot_events
from rowtide.storage.scratch import materialize

RANGE_WIDTHS = (2**24, 2**16, 2**8, 2**4)


def amount_discrepancies(
    gold: DataFrame, source: DataFrame, tolerance: Decimal = Decimal("0.01")
) -> DataFrame:
    """Find orders in both gold and the source whose amounts differ by more than `tolerance`."""
    gold_amounts_df = gold.select("order_id", col("amount").alias("gold_amount"))
    source_amounts_df = source.select("order_id", col("amount").alias("source_amount"))
    discrepancy = col("gold_amount") - col("source_amount")
    mismatched_df = gold_amounts_df.join(source_amounts_df, "order_id").filter(
        F.abs(discrepancy) > tolerance
    )
    return mismatched_df.withColumn("discrepancy", discrepancy)


def find_mismatches(
    silver: DataFrame, source: DataFrame, bronze: DataFrame, entity: Entity
) -> DataFrame:
    """Find keys that are missing, extra or different in silver compared with the source.

    `pending` flags replication lag: the source row changed after the latest event in `bronze`.
    """
    silver_values_df = silver.select(entity.key, struct(*entity.values).alias("before"))
    source_values_df = source.select(
        entity.key, struct(*entity.values).alias("after"), "updated_at"
    )
    before, after = col("before"), col("after")
    differing_columns = [
        when(~before[name].eqNullSafe(after[name]), name) for name in entity.values
    ]
    exists_in_both = before.isNotNull() & after.isNotNull()
    latest_event_time = bronze.agg(timestamp_millis(F.max("_cdc_ts_ms"))).scalar()
    return filter_changed(
        silver_values_df.join(source_values_df, entity.key, "full_outer")
    ).select(
        col(entity.key).alias("record_id"),
        label_by_presence("silver_only", "source_only", "different").alias("status"),
        when(exists_in_both, concat_ws(",", *differing_columns)).alias(
            "differing_columns"
        ),
        coalesce(col("updated_at") > latest_event_time, lit(False)).alias("pending"),
    )


def find_mismatched_ranges(
    silver: DataFrame,
    source: DataFrame,
    entity: Entity,
    widths: Sequence[int] = RANGE_WIDTHS,
) -> DataFrame:
    """Find the key ranges, from widest to narrowest, in which silver and the source differ.

    This avoids a row-level join. Each row's key and values are hashed to a 64-bit fingerprint;
    identical rows cancel out under XOR, so a nonzero checksum indicates a mismatched range.
    Each level checks only the ranges that mismatched at the previous level.
    """
    if any(
        parent_width % child_width for parent_width, child_width in pairwise(widths)
    ):
        raise ValueError(f"each width must divide the one before it: {widths}")
    # xxhash64 skips nulls, so add null flags to distinguish (null, 5) from (5, null).
    fingerprint = xxhash64(entity.key, *entity.values, *map(isnull, entity.values))
    fingerprints_by_side = {
        side: df.select(col(entity.key).alias("key"), fingerprint.alias("fingerprint"))
        for side, df in {"silver": silver, "source": source}.items()
    }
    fingerprints_df = materialize(union_with_label("side", fingerprints_by_side))

    def with_range_start(df: DataFrame, width: int) -> DataFrame:
        return df.withColumn("range_start", floor_to(col("key"), width))

    def find_mismatches_at_width(candidates_df: DataFrame, width: int) -> DataFrame:
        range_width = lit(width).cast("bigint").alias("range_width")
        rows_by_range = with_range_start(candidates_df, width).groupBy(
            range_width, "range_start"
        )
        checksums_df = rows_by_range.agg(
            count_if(col("side") == "silver").alias("silver_rows"),
            count_if(col("side") == "source").alias("source_rows"),
            bit_xor("fingerprint").alias("residue"),
        )
        return materialize(
            checksums_df.filter("residue != 0 OR silver_rows != source_rows")
        )

    levels = [find_mismatches_at_width(fingerprints_df, widths[0])]
    for parent_width, child_width in pairwise(widths):
        in_range_df = lookup_join(
            with_range_start(fingerprints_df, parent_width),
            levels[-1],
            ["range_start"],
            "left_semi",
        )
        levels.append(find_mismatches_at_width(in_range_df, child_width))
    return union_all(levels).drop("residue")


def build_repair_events(
    silver: DataFrame, source: DataFrame, entity: Entity, read_at_ms: int
) -> DataFrame:
    """Build the events that sync silver with the source as it was read at `read_at_ms`.

    The events use that timestamp, so merging them overrides all earlier events but no later ones.
    """
    mismatched_df = filter_changed(
        join_before_after(silver, source, [entity.key], entity.values)
    )
    operation = when(col("after").isNull(), DELETE).otherwise(SNAPSHOT_READ)
    repairs_df = mismatched_df.withColumn("row", coalesce("after", "before")).select(
        "*", "row.*"
    )
    return build_snapshot_events(repairs_df, entity, read_at_ms, operation)


def find_merge_drift(stored: DataFrame, true: DataFrame) -> DataFrame:
    """Find orders that differ between a stored silver table and the true current state."""
    return filter_changed(
        join_before_after(stored, true, [ORDERS.key], ORDERS.values)
    ).select(
        ORDERS.key,
        label_by_presence(
            only_before="ghost", only_after="missing", both="stale"
        ).alias("drift"),
        col("before.amount").alias("stored_amount"),
        col("after.amount").alias("true_amount"),
    )
