"""Shared helpers for reading documents, processing Arrow text batches and materializing results."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rowtide.llm.arrays import balanced_slices
from rowtide.operators.sizes import ensure_parallelism
from rowtide.session import temporary_setting
from rowtide.storage.folders import Folder
from rowtide.storage.scratch import get_scratch_root

Materializer = Callable[[DataFrame], DataFrame]

# A batch's intermediate arrays use roughly 30 times the memory of its text.
BATCH_BYTES = 3 * 2**20

_BROADCAST_NUMBERS = 2**20
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Spark sends 64 MB Arrow batches by default, which both the JVM and Python hold off-heap.
_TRANSFER_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_TRANSFER_BYTES = 2**19
# Hashes and text don't benefit from dictionary encoding. A single row can be several megabytes, so
# the writer must check its buffer sizes from the first row.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(16 * 2**20),
    "parquet.page.size.row.check.min": "1",
}


def doc_key() -> Column:
    """Build a document key that tolerates null or duplicate ids. Identical rows share a key."""
    return struct("doc_id", xxhash64("text").alias("text_hash"))


def sanitized_text() -> Column:
    """Return `text` with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return make_valid_utf8(coalesce("text", lit(""))).alias("text")


def keyed(docs: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Select an operator's input columns: `doc_key`, `extra_columns` and the sanitized `text`."""
    return ensure_parallelism(docs).select(
        doc_key().alias("doc_key"), *extra_columns, sanitized_text()
    )


def format_report(rows: DataFrame) -> DataFrame:
    """Format keyed rows as operator output, with `doc_id` first and `doc_key` last."""
    return rows.select("doc_key.doc_id", *rows.drop("doc_key").columns, "doc_key")


def exclude_documents(docs: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Anti-join `docs` with `excluded_df` on `doc_key`, returning the remaining rows unchanged."""
    keyed_df = docs.select(doc_key().alias("doc_key"), struct("*").alias("row"))
    excluded_keys = broadcast_if_small(stored(excluded_df.select("doc_key")), lit(2))
    return keyed_df.join(excluded_keys, "doc_key", "left_anti").select("row.*")


def broadcast_if_small(rows: DataFrame, values_per_row: Column) -> DataFrame:
    """Add a broadcast hint to the materialized `rows` if they hold few enough numeric values.

    This avoids shuffling all the text in a join. Spark's auto-broadcast threshold considers only
    this side of the join, however much larger the other side is.
    """
    (total_values,) = rows.agg(F.sum(values_per_row)).first()
    return broadcast(rows) if (total_values or 0) <= _BROADCAST_NUMBERS else rows


def stored(
    rows: DataFrame, below: Folder | None = None, by: Sequence[str] = ()
) -> DataFrame:
    """Write `rows` to shared scratch storage, clean up their shuffle files and read them back.

    Args:
        below: Parent scratch folder in which to create the output folder.
        by: Columns to partition the output by.
    """
    spark = rows.sparkSession
    path = (below or get_scratch_root(spark)).fresh_child().path
    with (
        temporary_setting(spark, _SHUFFLE_CLEANUP_CONF, "true"),
        temporary_setting(spark, _TRANSFER_SETTING, str(_TRANSFER_BYTES)),
    ):
        rows.write.partitionBy(list(by)).options(**_PARQUET_OPTIONS).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def temporary_store(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a `stored` whose files are deleted on exit. Don't read its results after the block."""
    with get_scratch_root(spark).temporary_child() as folder:
        yield partial(stored, below=folder)


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], target_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split or coalesce batches to about `target_bytes` of text each. Rows are never split."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        lengths = pc.binary_length(batch["text"]).to_numpy() + 1
        for chunk in balanced_slices(lengths, target_bytes):
            if buffer and buffered_bytes + lengths[chunk].sum() > target_bytes:
                yield pa.concat_batches(buffer)
                buffer, buffered_bytes = [], 0
            buffer.append(batch[chunk])
            buffered_bytes += lengths[chunk].sum()
    if buffer:
        yield pa.concat_batches(buffer)
    # Spark reuses Python workers, so Arrow's pool would otherwise retain this task's memory.
    pa.default_memory_pool().release_unused()


def map_text_batches(
    rows: DataFrame, func: Callable[[pa.Array], Sequence], output_ddl: str
) -> DataFrame:
    """Replace `text` with the `output_ddl` columns that `func` computes for each batch of texts."""
    schema = StructType([*rows.drop("text").schema, *StructType.fromDDL(output_ddl)])
    arrow_schema = to_arrow_schema(schema)

    def map_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches):
            arrays = [*batch.drop_columns("text").columns, *func(batch["text"])]
            yield pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)

    return rows.mapInArrow(map_partition, schema)


def count_by_key(
    rows: DataFrame, func: Callable[[pa.Array], Sequence], key_ddl: str
) -> DataFrame:
    """Aggregate the (keys, counts) that `func` returns per text batch into a `count` per key.

    Args:
        key_ddl: Name and type of the key column, as a DDL string.
    """
    schema = StructType.fromDDL(f"{key_ddl}, count long")
    arrow_schema = to_arrow_schema(schema)

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches):
            yield pa.RecordBatch.from_arrays(
                list(func(batch["text"])), schema=arrow_schema
            )

    partial_counts = rows.select("text").mapInArrow(count_partition, schema)
    return partial_counts.groupBy(schema[0].name).agg(F.sum("count").alias("count"))


def merge_passes(
    passes: Sequence[DataFrame],
    column: str,
    merge_func: Callable[[Column, Column], Column],
) -> DataFrame:
    """Join passes over the same documents on `doc_key`, combining `column` with `merge_func`.

    All other columns come from the first pass. This lets a model that is too large for one
    broadcast be applied one shard per pass.
    """
    merged_df, *other_passes = passes
    for pass_df in other_passes:
        deduplicated_df = pass_df.select(
            "doc_key", col(column).alias("more")
        ).dropDuplicates(["doc_key"])
        merged_df = merged_df.join(deduplicated_df, "doc_key")
        merged_df = merged_df.withColumn(
            column, merge_func(col(column), col("more"))
        ).drop("more")
    return merged_df
