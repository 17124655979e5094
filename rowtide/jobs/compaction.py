"""Compact the small files produced by frequent micro-batches."""

import logging
from dataclasses import dataclass
from math import ceil

from pyspark.sql.functions import col, count, count_if

from rowtide.entities import ENTITIES
from rowtide.storage.lake import Lake
from rowtide.storage.tables import Table
from rowtide.streaming.first_seen import DistinctEvents, NewCustomerOrders

log = logging.getLogger(__name__)

_COMPACTION_WATERMARK_KEY = "compacted_up_to"


@dataclass(frozen=True)
class CompactionResult:
    """The number of rows a compaction rewrote, and their file counts before and after."""

    rows: int
    files_before: int
    files_after: int


def compact(
    table: Table, rows_per_file: int, keep_partitions: bool = True
) -> CompactionResult:
    """Compact the files added since the table's last compaction into fewer, larger files.

    The new files are committed only after their row count is verified. Unpartitioned output is
    coalesced without a shuffle.

    Args:
        keep_partitions: If false, a partitioned table is fully rewritten as unpartitioned.
    """
    latest_version = table.latest()
    partition_by = table.partition_columns() if keep_partitions else []
    watermark = (
        latest_version.marks.get(_COMPACTION_WATERMARK_KEY)
        if partition_by == table.partition_columns()
        else None
    )
    row_count, files_before = _count_rows_and_files(table, after=watermark)
    if not row_count:
        return CompactionResult(rows=0, files_before=0, files_after=0)

    df = table.read(after=watermark)
    if not partition_by:
        df = df.coalesce(ceil(row_count / rows_per_file))
    write_options = {
        "marks": latest_version.marks
        | {_COMPACTION_WATERMARK_KEY: latest_version.number + 1},
        "rows_per_file": rows_per_file,
        "expected_rows": row_count,
    }
    if watermark is None:
        table.replace(df, partition_by=partition_by, **write_options)
    else:
        table.replace_after(watermark, df, **write_options)
    _, files_after = _count_rows_and_files(table, after=watermark)
    log.info(
        "compacted %s from %d to %d files", table.folder.path, files_before, files_after
    )
    return CompactionResult(row_count, files_before, files_after)


def list_streaming_tables(lake: Lake) -> list[Table]:
    """Return the existing tables that streaming jobs append files to on every micro-batch."""
    stream_join = NewCustomerOrders(lake)
    tables = [lake.table("bronze", entity.name) for entity in ENTITIES]
    tables += [DistinctEvents(lake, entity).log.table for entity in ENTITIES]
    tables += [stream_join.orders.table, stream_join.signups.table, stream_join.matches]
    return [table for table in tables if table.exists()]


def _count_rows_and_files(table: Table, after: int | None) -> tuple[int, int]:
    indexed_df = table.read(after, _row_in_file="row_index")
    row_count, file_count = indexed_df.agg(
        count("*"), count_if(col("_row_in_file") == 0)
    ).first()
    return row_count, file_count
