"""Sequential row numbering without sorting a whole group in a single task."""

from collections import Counter
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    count,
    expr,
    monotonically_increasing_id,
    spark_partition_id,
)

from rowtide.sources.literals import create_literal_df
from rowtide.storage.scratch import materialize


def assign_sequence_numbers(
    df: DataFrame,
    group_col: str,
    order_by: Sequence[str],
    output_col: str,
    starts: Mapping[int, int],
) -> tuple[DataFrame, dict[int, int]]:
    """Add `output_col`, a gapless sequence per group that begins at the group's value in `starts`.

    `group_col` must be a low-cardinality integer column. Rows are range-partitioned, sorted and
    numbered within each partition. Only per-partition summaries are collected to the driver.

    Returns:
        The numbered DataFrame and the next sequence number for each group.
    """
    sorted_df = df.repartitionByRange(group_col, *order_by).sortWithinPartitions(
        group_col, *order_by
    )
    id_cols = {"_task": spark_partition_id(), "_place": monotonically_increasing_id()}
    indexed_df = materialize(sorted_df.withColumns(id_cols))
    partition_stats = indexed_df.groupBy("_task", group_col).agg(
        F.min("_place"), count("*")
    )
    next_seq, offsets = Counter(starts), []
    for partition_id, group_id, first_row_id, row_count in sorted(
        partition_stats.collect()
    ):
        offsets.append((partition_id, group_id, next_seq[group_id] - first_row_id))
        next_seq[group_id] += row_count
    offsets_df = create_literal_df(
        df.sparkSession, offsets, f"_task int, {group_col} bigint, _shift bigint"
    )
    joined_df = indexed_df.join(broadcast(offsets_df), ["_task", group_col])
    return joined_df.select(
        *df.columns, expr("_place + _shift").alias(output_col)
    ), dict(next_seq)
