"""Distributed corpus-wide n-gram counts, with no table that has to fit on a single machine.

Documents are packed into blocks of hashed tokens. Each block sends its distinct n-grams, with their
counts in its training documents, to shards partitioned by hash range. Each shard sums the counts
and returns the totals to the requesting blocks. This map-side aggregation limits skew: even the
most frequent n-gram is shuffled only once per block.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial, reduce
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType

from rowtide.llm.arrays import (
    sizes_to_offsets,
    unique_hashes,
    from_binary_array,
    splitmix64,
    segment_sums,
    to_binary_array,
)
from rowtide.llm.corpus import rebatch_by_bytes, stored
from rowtide.llm.words import tokenize, hash_words

# Start and end sentinels. They contain whitespace, so they cannot collide with a real word.
_BOUNDARY_TOKENS = ["text start", "text end"]
_START, _END = 0, 1
_BLOCK_SCHEMA = (
    "block long, n_tokens long, train_tokens long, train_docs long, "
    "sizes binary, training binary, hashes binary, tokens binary"
)
_REQUEST_SCHEMA = "block long, shard long, grams binary, counts binary"
# Nearly all totals fit in one byte. A 255 in `small` means the total is the next value in `large`.
_RESPONSE_SCHEMA = "block long, shard long, small binary, large binary, known long"
_OVERFLOW_MARKER = 255


@dataclass(frozen=True)
class DocumentBlock:
    """A batch of tokenized, ASCII-lowercased documents, each terminated by an end token.

    Attributes:
        keys: The `doc_key` of each document.
        sizes: The token count of each document.
        training: Whether each document is in the training set.
        hashes: The 64-bit hashes of the block's distinct tokens.
        tokens: Each token's index into `hashes`.
    """

    keys: pa.Array
    sizes: np.ndarray
    training: np.ndarray
    hashes: np.ndarray
    tokens: np.ndarray

    @classmethod
    def of_documents(cls, batch: pa.RecordBatch) -> Self:
        words = tokenize(batch["text"], fold_case=True)
        encoded = pa.concat_arrays(
            [pa.array(_BOUNDARY_TOKENS), words.values]
        ).dictionary_encode()
        tokens = encoded.indices.to_numpy()[len(_BOUNDARY_TOKENS) :]
        tokens = np.insert(tokens, np.cumsum(words.sizes), _END)
        hashes = hash_words(encoded.dictionary)
        return cls(
            batch["doc_key"],
            words.sizes + 1,
            np.asarray(batch["training"]),
            hashes,
            tokens,
        )

    @classmethod
    def from_row(cls, rows: pa.RecordBatch | pa.Table, row_index: int) -> Self:
        def get_buffer(column: str) -> pa.Buffer:
            return rows[column][row_index].as_buffer()

        sizes = np.frombuffer(get_buffer("sizes"), np.int64)
        return cls(
            rows["keys"][row_index].values,
            sizes,
            np.frombuffer(get_buffer("training"), bool),
            np.frombuffer(get_buffer("hashes"), np.uint64),
            np.frombuffer(
                pa.decompress(get_buffer("tokens"), 4 * int(sizes.sum()), "zstd"),
                np.int32,
            ),
        )

    def to_row(self, block_id: int) -> pa.RecordBatch:
        return pa.record_batch(
            {
                "block": [block_id],
                "n_tokens": [len(self.tokens)],
                "train_tokens": [self.sizes[self.training].sum()],
                "train_docs": [self.training.sum()],
                "sizes": [self.sizes.tobytes()],
                "training": [self.training.tobytes()],
                "hashes": [self.hashes.tobytes()],
                "tokens": [pa.compress(self.tokens, "zstd", asbytes=True)],
                "keys": pa.ListArray.from_arrays([0, len(self.keys)], self.keys),
            }
        )

    def per_token(self, doc_values: np.ndarray) -> np.ndarray:
        return np.repeat(doc_values, self.sizes)

    def previous(
        self, token_values: np.ndarray, fill_value: np.ndarray | int
    ) -> np.ndarray:
        """Lag `token_values` by one within each document, with `fill_value` at the first token."""
        shifted = np.roll(token_values, 1)
        shifted[sizes_to_offsets(self.sizes)[:-1]] = fill_value
        return shifted

    def ngrams(self, order: int) -> np.ndarray:
        """Return the hash of the n-gram ending at each token, left-padded with start tokens."""
        start_hash = self.hashes[[_START]]
        ngram_hashes = self._token_hashes
        padding_hash = start_hash
        for _ in range(1, order):
            ngram_hashes = (
                splitmix64(self.previous(ngram_hashes, padding_hash))
                + self._token_hashes
            )
            padding_hash = splitmix64(padding_hash) + start_hash
        return ngram_hashes

    @cached_property
    def _token_hashes(self) -> np.ndarray:
        return self.hashes[self.tokens]


@dataclass(frozen=True)
class CountedCorpus:
    """Materialised document blocks, their shard responses (`answers`) and training set sizes."""

    blocks: DataFrame
    answers: DataFrame
    train_tokens: int
    train_docs: int
    vocabulary_size: int

    @classmethod
    def count(
        cls, docs: DataFrame, order: int, block_bytes: int, shard_tokens: int
    ) -> Self:
        """Count n-grams up to `order` in the `docs` (`doc_key`, `text`) where `training` is true.

        Args:
            block_bytes: Target bytes of text per block.
            shard_tokens: Corpus tokens per shard, which bounds the size of a shard.
        """
        schema = StructType.fromDDL(_BLOCK_SCHEMA)
        schema.add("keys", ArrayType(docs.schema["doc_key"].dataType))
        blocks = stored(
            docs.mapInArrow(partial(_pack_blocks, block_bytes=block_bytes), schema)
        )
        totals = blocks.groupBy().sum("n_tokens", "train_tokens", "train_docs").first()
        total_tokens, train_tokens, train_docs = (value or 0 for value in totals)

        num_shards = max(math.ceil(total_tokens / shard_tokens), 1)
        # Materialise orders sequentially so that only one order's shuffle files exist at a time.
        responses = [
            stored(_shuffle_ngram_counts(blocks, n, num_shards))
            for n in range(1, order + 1)
        ]
        vocabulary_size = responses[0].groupBy().sum("known").first()[0] or 0
        all_responses = reduce(DataFrame.union, responses)
        return cls(blocks, all_responses, train_tokens, train_docs, vocabulary_size)

    def map_blocks(
        self,
        func: Callable[[DocumentBlock, list[np.ndarray]], list],
        schema: StructType,
    ) -> DataFrame:
        """Apply `func` to each block and its counts, returning the output columns as a DataFrame.

        The counts are one array per order, starting at 1, with the corpus-wide count of the n-gram
        ending at each token.
        """
        arrow_schema = to_arrow_schema(schema)

        def apply_to_block(block_rows: pa.Table, responses: pa.Table) -> pa.Table:
            block = DocumentBlock.from_row(block_rows, 0)
            return pa.Table.from_arrays(
                func(block, _decode_counts(block, responses)), schema=arrow_schema
            )

        cogrouped = self.blocks.groupBy("block").cogroup(self.answers.groupBy("block"))
        return cogrouped.applyInArrow(apply_to_block, schema)


def _pack_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    first_block_id = TaskContext.get().partitionId() << 32
    for block_id, batch in enumerate(
        rebatch_by_bytes(batches, block_bytes), first_block_id
    ):
        yield DocumentBlock.of_documents(batch).to_row(block_id)


def _shuffle_ngram_counts(blocks: DataFrame, order: int, num_shards: int) -> DataFrame:
    """Return the total counts of each block's n-grams, per block and shard, sorted by hash."""

    def emit_requests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index, block_id in enumerate(batch["block"].to_pylist()):
                yield _build_shard_requests(
                    DocumentBlock.from_row(batch, row_index),
                    block_id,
                    order,
                    num_shards,
                )

    requests = blocks.mapInArrow(emit_requests, _REQUEST_SCHEMA)
    responses = requests.groupBy("shard").applyInArrow(
        _aggregate_shard_requests, _RESPONSE_SCHEMA
    )
    return responses.withColumn("order", lit(order))


def _build_shard_requests(
    block: DocumentBlock, block_id: int, order: int, num_shards: int
) -> pa.RecordBatch:
    ngram_hashes, inverse = unique_hashes(block.ngrams(order))
    counts = np.bincount(
        inverse[block.per_token(block.training)], minlength=len(ngram_hashes)
    )
    shard_ids, sizes = np.unique(
        (ngram_hashes >> 32) * num_shards >> 32, return_counts=True
    )
    return pa.record_batch(
        {
            "block": np.full(len(shard_ids), block_id),
            "shard": shard_ids.astype(np.int64),
            "grams": to_binary_array(ngram_hashes, sizes),
            "counts": to_binary_array(counts.astype(np.int32), sizes),
        }
    )


def _aggregate_shard_requests(requests: pa.Table) -> pa.Table:
    """Sum one shard's n-gram counts and return a response for each request.

    In the first row, `known` holds the shard's number of distinct n-grams seen in training.
    """
    ngram_hashes, sizes = from_binary_array(requests["grams"], np.uint64)
    counts, _ = from_binary_array(requests["counts"], np.int32)
    _, inverse = unique_hashes(ngram_hashes)
    totals = np.bincount(inverse, counts).astype(np.int64)
    known_counts = np.zeros(len(sizes), np.int64)
    known_counts[0] = np.count_nonzero(totals)
    totals = totals[inverse]
    is_overflow = totals >= _OVERFLOW_MARKER
    return pa.table(
        {
            "block": requests["block"],
            "shard": requests["shard"],
            "small": to_binary_array(
                np.minimum(totals, _OVERFLOW_MARKER).astype(np.uint8), sizes
            ),
            "large": to_binary_array(
                totals[is_overflow], segment_sums(is_overflow, sizes)
            ),
            "known": known_counts,
        }
    )


def _decode_counts(block: DocumentBlock, responses: pa.Table) -> list[np.ndarray]:
    orders = responses["order"].to_numpy()
    shard_ids = responses["shard"].to_numpy()
    counts = []
    for order in np.unique(orders):
        row_indices = np.flatnonzero(orders == order)
        sorted_responses = responses.take(
            row_indices[np.argsort(shard_ids[row_indices])]
        )
        totals = from_binary_array(sorted_responses["small"], np.uint8)[0].astype(
            np.int64
        )
        totals[totals == _OVERFLOW_MARKER] = from_binary_array(
            sorted_responses["large"], np.int64
        )[0]
        counts.append(totals[unique_hashes(block.ngrams(order))[1]])
    return counts
