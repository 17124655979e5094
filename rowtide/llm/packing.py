"""Packing of tokenized documents into training sequences, splitting only oversized documents."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    lit,
    row_number,
    shiftright,
    sort_array,
    struct,
    when,
    xxhash64,
)

from rowtide.llm.arrays import (
    sizes_to_offsets,
    segment_ids,
    ranges,
    segment_sums,
    to_binary_array,
)
from rowtide.llm.bin_packing import Placement, PackingPlan
from rowtide.llm.byte_pairs import BytePairTokenizer
from rowtide.llm.corpus import rebatch_by_bytes, keyed, stored
from rowtide.llm.words import MemoizedFunction
from rowtide.session import get_shuffle_partitions


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each text, append `end_id`, and split into chunks of at most `capacity` tokens.

    Null or empty text yields only the end token. Duplicate rows each produce their own chunks.

    Returns:
        `doc_id`, `piece` (zero-based chunk index), `start` (token offset within the document),
        `length` and `ids` (little-endian unsigned 32-bit integers).
    """
    tokenizer = BytePairTokenizer(tokenizer_path)

    def chunk_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _build_fragment_encoder(tokenizer)
        for batch in rebatch_by_bytes(batches):
            fragments = tokenizer.fragments(batch["text"])
            token_ids, sizes = _flatten_lists(encode(fragments.values), fragments.sizes)
            token_ids = np.insert(
                token_ids.astype("<u4", copy=False), np.cumsum(sizes), end_id
            )
            chunk_counts = sizes // capacity + 1
            doc_indices = segment_ids(chunk_counts)
            chunk_indices = ranges(np.zeros_like(chunk_counts), chunk_counts)
            lengths = np.minimum(
                sizes[doc_indices] + 1 - chunk_indices * capacity, capacity
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "piece": chunk_indices.astype(np.int32),
                    "start": chunk_indices * capacity,
                    "length": lengths,
                    "ids": to_binary_array(token_ids, lengths),
                }
            )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, piece int, start long, length long, ids binary"
    return keyed(docs, "doc_id").drop("doc_key").mapInArrow(chunk_batches, schema)


def pack_chunks(chunks: DataFrame, capacity: int) -> DataFrame:
    """Bin-pack chunks, adding `sequence_id` and `offset` and aiming for the fewest sequences.

    A single `PackingPlan` is built for the whole corpus from the length histogram, which has at
    most `capacity` rows. Each chunk is then placed by its rank among chunks of the same length.
    Ranks are ordered by a hash of `doc_id` and `piece`, so the result is independent of the
    partitioning. Duplicate rows are placed separately, and other columns are passed through.

    Raises:
        ValueError: If any `length` is null or outside the range 1 to `capacity`.
    """
    payload = chunks.drop("sequence_id", "offset")
    rows = stored(payload.select("length", "doc_id", "piece", struct("*").alias("row")))
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(rows.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )

    fields = Placement._fields
    placements = np.array(
        PackingPlan(histogram, capacity).placements, np.int64
    ).reshape(-1, len(fields))
    plan_df = rows.sparkSession.createDataFrame(
        pa.table(list(placements.T), names=fields)
    )
    joined = _rank_within_length(rows).join(broadcast(plan_df), "length")
    return joined.filter("first_rank <= rank AND rank < stop_rank").selectExpr(
        "row.*",
        "first_bin + (rank - first_rank) div per_bin AS sequence_id",
        "first_offset + (rank - first_rank) % per_bin * length AS offset",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with its chunks' joined `ids`, `doc_ids` and `offsets`."""
    sorted_chunks = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    sequences = packed.groupBy("sequence_id").agg(sorted_chunks)
    return sequences.select(
        "sequence_id",
        aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x)).alias("ids"),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    )


def _rank_within_length(df: DataFrame) -> DataFrame:
    """Add a zero-based `rank` among chunks of equal length, sorting each hash range separately."""
    slice_bits = get_shuffle_partitions(df.sparkSession).bit_length() + 2
    df = df.withColumn("lot", xxhash64("doc_id", "piece"))
    df = df.withColumn("slice", shiftright("lot", 64 - slice_bits))
    slice_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("slice")
    ) - col("count")
    offsets_df = (
        df.groupBy("length", "slice").count().withColumn("earlier", slice_offset)
    )
    rank_in_slice = (
        row_number().over(Window.partitionBy("length", "slice").orderBy("lot")) - 1
    )
    return df.join(offsets_df, ["length", "slice"]).withColumn(
        "rank", col("earlier") + rank_in_slice
    )


def _build_fragment_encoder(tokenizer: BytePairTokenizer) -> MemoizedFunction:
    """Build an encoder from fragments to token ID lists, caching pre-tokenization and merges."""

    def merge(pre_tokens: pa.Array) -> pa.Array:
        merged = map(tokenizer.merge, pre_tokens.to_numpy(zero_copy_only=False))
        return pa.array(merged, pa.list_(pa.uint32()))

    cached_merge = MemoizedFunction(merge)

    def encode(fragments: pa.Array) -> pa.Array:
        pre_tokens = tokenizer.pre_tokens(fragments)
        token_ids, sizes = _flatten_lists(
            cached_merge(pre_tokens.values), pre_tokens.sizes
        )
        return pa.ListArray.from_arrays(sizes_to_offsets(sizes), token_ids)

    return MemoizedFunction(encode)


def _flatten_lists(
    lists: pa.Array, segment_sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values of `lists` and the value count for each segment of lists."""
    return lists.flatten().to_numpy(), segment_sums(
        lists.value_lengths().to_numpy(), segment_sizes
    )
