"""Documents tokenized once and stored as compressed blocks, for models that need many passes."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import count
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, shiftright
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType

from rowtide.llm.arrays import (
    sizes_to_offsets,
    from_binary_array,
    splitmix64,
    to_binary_array,
)
from rowtide.llm.corpus import rebatch_by_bytes
from rowtide.llm.words import Words, tokenize

# Start and end tokens. They can't collide with words, which are non-empty and have no whitespace.
_BOUNDARY_TOKENS = ["text start", ""]
START_TOKEN, END_TOKEN = 0, 1
NUM_BLOCK_GROUPS = 4
# Larger blocks amortize the dictionary better, but processing takes about 150 bytes per token.
_BLOCK_TOKENS, _BLOCK_BYTES = 2**21, 2**25
_LOW_BYTE_MASKS = np.array([256**size - 1 for size in range(9)], np.uint64)
_BLOCK_SCHEMA = (
    "block long, half long, n_docs long, n_tokens long, n_distinct long, "
    "sizes binary, tokens binary, letters binary, lengths binary"
)


@dataclass(frozen=True)
class WordBlock:
    """A block of dictionary-encoded documents, each followed by an end token.

    Attributes:
        row: One row of `build_word_blocks` output. Columns are decoded lazily, so unused ones
            may be omitted.
    """

    row: pa.RecordBatch | pa.Table

    @classmethod
    def each_of(cls, batches: Iterable[pa.RecordBatch]) -> Iterator[Self]:
        return (cls(batch.slice(i, 1)) for batch in batches for i in range(len(batch)))

    @property
    def number(self) -> int:
        return self.row["block"][0].as_py()

    @property
    def half(self) -> int:
        return self.row["half"][0].as_py()

    @property
    def keys(self) -> pa.StructArray:
        """The non-text columns of each document."""
        return self.row["keys"][0].values

    @cached_property
    def sizes(self) -> np.ndarray:
        """The token count of each document."""
        return self._integers("sizes", "n_docs")

    @cached_property
    def words(self) -> pa.Array:
        """The start and end tokens, followed by the distinct words in first-occurrence order."""
        lengths = self._integers("lengths", "n_distinct")
        return to_binary_array(
            self._bytes("letters", int(lengths.sum())), lengths
        ).view(pa.string())

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each entry in `words`, from its 8-byte chunks and their positions."""
        word_bytes, lengths = from_binary_array(self.words, np.uint8)
        windows = np.ndarray(
            len(word_bytes) + 1, "<u8", np.pad(word_bytes, (0, 8)), strides=1
        )
        offsets = sizes_to_offsets(lengths)
        chunk_counts = lengths // 8 + 1
        chunk_offsets = sizes_to_offsets(chunk_counts)[:-1]
        starts = np.repeat(offsets[:-1] - 8 * chunk_offsets, chunk_counts) + np.arange(
            0, 8 * chunk_counts.sum(), 8
        )
        remaining = np.repeat(offsets[1:], chunk_counts) - starts
        chunks = windows[starts] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        return np.add.reduceat(
            splitmix64(splitmix64(chunks) + remaining.view(np.uint64)), chunk_offsets
        )

    @cached_property
    def tokens(self) -> np.ndarray:
        """Each token's index into `words`."""
        tokens = self._integers("tokens", "n_tokens")
        first_occurrences = np.flatnonzero(tokens == 0)
        tokens[first_occurrences] = len(_BOUNDARY_TOKENS) + np.arange(
            len(first_occurrences)
        )
        return tokens

    def word_counts(self) -> tuple[pa.Array, np.ndarray]:
        """Return the distinct words and their counts, excluding the start and end tokens."""
        return (
            self.words[len(_BOUNDARY_TOKENS) :],
            np.bincount(self.tokens)[len(_BOUNDARY_TOKENS) :],
        )

    def previous(self, token_values: np.ndarray, start_value: int) -> np.ndarray:
        """Lag `token_values` by one token, using `start_value` at the start of each document."""
        shifted = np.roll(token_values, 1)
        shifted[sizes_to_offsets(self.sizes)[:-1]] = start_value
        return shifted

    def _bytes(self, column: str, size: int) -> np.ndarray:
        return np.frombuffer(
            pa.decompress(self.row[column][0].as_buffer(), size, "zstd"), np.uint8
        )

    def _integers(self, column: str, length_column: str) -> np.ndarray:
        byte_planes = self._bytes(
            column, 4 * self.row[length_column][0].as_py()
        ).reshape(4, -1)
        return np.column_stack(list(byte_planes)).view("<i4").ravel()


def build_word_blocks(
    df: DataFrame,
    half_of: Callable[[pa.Array], np.ndarray],
    store: Callable[..., DataFrame],
) -> DataFrame:
    """Store rows with a non-null `text` as blocks, partitioned by `half` and `portion` for pruning.

    Args:
        half_of: Assigns each text in a batch to fold 0 or 1. A block never mixes folds.
    """
    schema = StructType.fromDDL(_BLOCK_SCHEMA).add(
        "keys", ArrayType(df.drop("text").schema)
    )
    blocks = df.mapInArrow(partial(_pack_blocks, half_of=half_of), schema)
    return store(blocks.withColumn("portion", block_group_id()), by=["half", "portion"])


def block_group_id() -> Column:
    """Assign each row's `block` to one of `NUM_BLOCK_GROUPS` groups of roughly equal size."""
    return pmod(col("block") + shiftright("block", 32), lit(NUM_BLOCK_GROUPS))


def count_blocks_by_key(
    blocks: DataFrame, count_fn: Callable[[WordBlock], Sequence], key_ddl: str
) -> DataFrame:
    """Apply `count_fn` to each block and sum the counts by key, like `corpus.count_by_key`."""
    schema = StructType.fromDDL(f"{key_ddl}, count long")
    arrow_schema = to_arrow_schema(schema)

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in WordBlock.each_of(batches):
            yield pa.RecordBatch.from_arrays(list(count_fn(block)), schema=arrow_schema)

    partial_counts = blocks.drop("keys").mapInArrow(count_partition, schema)
    return partial_counts.groupBy(schema[0].name).agg(F.sum("count").alias("count"))


def _pack_blocks(
    batches: Iterable[pa.RecordBatch], half_of: Callable
) -> Iterator[pa.RecordBatch]:
    block_ids = count(TaskContext.get().partitionId() << 32)
    buffers = {}
    for batch in rebatch_by_bytes(batches):
        folds = half_of(batch["text"])
        for fold in np.unique(folds).tolist():
            fold_batch, parts = batch.filter(folds == fold), buffers.setdefault(
                fold, []
            )
            parts.append(
                (
                    fold_batch.drop_columns("text").to_struct_array(),
                    tokenize(fold_batch["text"]),
                )
            )
            num_tokens = sum(len(keys) + len(words.values) for keys, words in parts)
            num_bytes = sum(keys.nbytes + words.values.nbytes for keys, words in parts)
            if num_tokens >= _BLOCK_TOKENS or num_bytes >= _BLOCK_BYTES:
                yield _serialize_block(next(block_ids), fold, buffers.pop(fold))
    for fold in sorted(buffers):
        yield _serialize_block(next(block_ids), fold, buffers.pop(fold))
    pa.default_memory_pool().release_unused()


def _serialize_block(
    block_id: int, fold: int, parts: list[tuple[pa.Array, Words]]
) -> pa.RecordBatch:
    keys = pa.concat_arrays([keys for keys, _ in parts])
    sizes = np.concatenate([words.sizes for _, words in parts])
    values = pa.concat_arrays(
        [pa.array(_BOUNDARY_TOKENS), *(words.values for _, words in parts)]
    )
    encoded = values.dictionary_encode()
    tokens = np.insert(
        encoded.indices.to_numpy()[len(_BOUNDARY_TOKENS) :], np.cumsum(sizes), END_TOKEN
    )
    # A word's first occurrence always takes the next dictionary index, so it can be stored as zero.
    tokens[np.diff(np.maximum.accumulate(tokens), prepend=END_TOKEN) > 0] = 0
    word_bytes, lengths = from_binary_array(encoded.dictionary, np.uint8)
    return pa.record_batch(
        {
            "block": [block_id],
            "half": [fold],
            "n_docs": [len(sizes)],
            "n_tokens": [len(tokens)],
            "n_distinct": [len(lengths)],
            "sizes": [_compress_integers(sizes + 1)],
            "tokens": [_compress_integers(tokens)],
            "letters": [pa.compress(word_bytes, "zstd", asbytes=True)],
            "lengths": [_compress_integers(lengths)],
            "keys": pa.ListArray.from_arrays([0, len(keys)], keys),
        }
    )


def _compress_integers(integers: np.ndarray) -> bytes:
    """Split integers into byte planes, lowest first, for a better ratio, and compress with zstd."""
    byte_planes = integers.astype("<i4").view(np.uint8).reshape(-1, 4).T
    return pa.compress(byte_planes.ravel(), "zstd", asbytes=True)
