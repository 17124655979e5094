"""An interpolated, modified Kneser-Ney n-gram model, fitted with Spark on a full corpus.

Based on Chen and Goodman, "An Empirical Study of Smoothing Techniques for Language Modeling" (1998).

The model scores writing style rather than topic, so frequent words get their own symbol and all
other words are mapped to their word shape. N-grams over these symbols are not pruned.
"""

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import reduce
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, least, lit, shiftright, when

from rowtide.llm.arrays import sizes_to_offsets, unique_hashes, splitmix64, segment_sums
from rowtide.llm.corpus import stored, temporary_store
from rowtide.llm.word_blocks import (
    END_TOKEN,
    WordBlock,
    count_blocks_by_key,
    build_word_blocks,
)
from rowtide.llm.words import (
    SHAPE_COUNT,
    MemoizedFunction,
    Words,
    lookup_indices,
    compute_word_shapes,
)

# An n-gram is packed into a long with its last symbol in the lowest bits. Symbol IDs are nonzero,
# so n-grams of different orders never collide, and zero represents the empty context.
SYMBOL_BITS = 15
START, END, _FIRST_SHAPE = 1, 2, 3
_FIRST_WORD_ID = _FIRST_SHAPE + SHAPE_COUNT
_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)


class SymbolVocabulary:
    """Maps frequent words to their own symbol IDs and all other words to word-shape IDs."""

    def __init__(self, words: list[str]):
        self.words = pa.array(words, pa.string())
        self.size = 1 + SHAPE_COUNT + len(words)
        self._symbols_once = MemoizedFunction(self.symbols)

    def symbols(self, words: pa.Array) -> pa.Array:
        indices = lookup_indices(words, self.words)
        symbols = np.where(
            indices >= 0,
            _FIRST_WORD_ID + indices,
            _FIRST_SHAPE + compute_word_shapes(words),
        )
        return pa.array(symbols, pa.int16())

    def ngrams(self, words: Words, order: int) -> np.ndarray:
        """Return the n-gram ending at each word and each text's `END`, left-padded with `START`."""
        symbols = self._symbols_once(words.values).to_numpy().astype(np.int64)
        return _encode_ngrams(
            np.insert(symbols, np.cumsum(words.sizes), END), words.sizes + 1, order
        )

    def block_ngrams(self, block: WordBlock, order: int) -> np.ndarray:
        """Return the n-grams of the texts in a word block, encoded as in `ngrams`."""
        symbols = self.symbols(block.words).to_numpy().astype(np.int64)
        symbols[END_TOKEN] = END
        return _encode_ngrams(symbols[block.tokens], block.sizes, order)


class SortedHashIndex:
    """A key-value lookup that uses binary search over sorted key hashes."""

    def __init__(self, keys: np.ndarray, values: np.ndarray, default: float):
        sort_indices = np.argsort(hashes := splitmix64(keys))
        self._hashes = np.append(hashes[sort_indices], np.uint64(2**64 - 1))
        self._values = np.append(values[sort_indices], np.float32(default))

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        query_hashes, inverse = unique_hashes(splitmix64(keys))
        indices = np.searchsorted(self._hashes, query_hashes)
        return self._values[
            np.where(self._hashes[indices] == query_hashes, indices, -1)
        ][inverse]


@dataclass(frozen=True)
class ModelShard:
    """The model parameters for contexts whose last symbol is in the range `after`.

    Attributes:
        shares: Each n-gram's discounted count divided by its context's total count.
        backoffs: Each context's backoff weight, the probability mass left for the next lower order.
    """

    alphabet: SymbolVocabulary
    order: int
    after: range
    shares: SortedHashIndex
    backoffs: SortedHashIndex

    def probabilities(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the conditional probability of each n-gram's last symbol given its context."""
        probabilities = np.full(len(ngrams), 1 / self.alphabet.size)
        for order in range(1, self.order + 1):
            suffixes = ngrams & _symbol_bitmask(order)
            probabilities = (
                self.shares[suffixes]
                + self.backoffs[suffixes >> SYMBOL_BITS] * probabilities
            )
        return probabilities

    def log_probabilities(self, words: Words) -> np.ndarray:
        """Return each text's natural log probability, summed over the n-grams this shard covers."""
        ngrams = self.alphabet.ngrams(words, self.order)
        hashes, inverse = unique_hashes(splitmix64(ngrams))
        unique_ngrams = np.empty(len(hashes), np.int64)
        unique_ngrams[inverse] = ngrams
        prev_symbols = unique_ngrams >> SYMBOL_BITS & _symbol_bitmask(1)
        in_shard = (self.after.start <= prev_symbols) & (prev_symbols < self.after.stop)
        return segment_sums(
            (np.log(self.probabilities(unique_ngrams)) * in_shard)[inverse],
            words.sizes + 1,
        )


@dataclass(frozen=True)
class KneserNeyModel:
    """A materialized table of each `gram` of every order, its `share` and its context's `backoff`."""

    words: list[str]
    order: int
    table: DataFrame

    @classmethod
    def fit(cls, df: DataFrame, order: int = 3, word_share: float = 1 / 2048) -> Self:
        """Fit the model on all non-null values of the `text` column.

        Args:
            word_share: Minimum relative frequency for a word to get its own symbol. At most
                `1 / word_share` words qualify, regardless of corpus size.
        """
        texts_df = df.select(lit(0).alias("key"), "text")
        with temporary_store(df.sparkSession) as materialize:
            blocks_df = build_word_blocks(
                texts_df, lambda batch: np.zeros(len(batch), int), materialize
            )
            return cls.fit_blocks(blocks_df, order, word_share)

    @classmethod
    def fit_blocks(
        cls, blocks_df: DataFrame, order: int = 3, word_share: float = 1 / 2048
    ) -> Self:
        """Fit the model on texts already materialized by `build_word_blocks`. See `fit`."""
        if (
            not 2 <= order <= 63 // SYMBOL_BITS
            or _FIRST_WORD_ID + 1 / word_share > _symbol_bitmask(1)
        ):
            raise ValueError(
                "the order must be from 2 to 4, and word_share at least 1 / 32,000"
            )
        words = _find_frequent_words(blocks_df, word_share)
        vocabulary = SymbolVocabulary(words)

        def count_ngrams(block: WordBlock) -> tuple[np.ndarray, np.ndarray]:
            return np.unique(vocabulary.block_ngrams(block, order), return_counts=True)

        count_dfs = [stored(count_blocks_by_key(blocks_df, count_ngrams, "gram long"))]
        for lower_order in range(order - 1, 0, -1):
            count_dfs.append(stored(_continuation_counts(count_dfs[-1], lower_order)))
        return cls(
            words,
            order,
            stored(reduce(DataFrame.union, map(_estimate_probabilities, count_dfs))),
        )

    def parts(self, max_ngrams: int = 2**22) -> Iterator[ModelShard]:
        """Yield the model as shards of sorted hash arrays, each small enough to broadcast.

        Each shard holds all unigrams plus up to `max_ngrams` higher-order n-grams. N-grams with
        the same preceding symbol stay together, so a single-symbol shard may exceed that limit.
        """
        prev_symbol = _ngram_context().bitwiseAND(_symbol_bitmask(1))
        boundaries, shard_size = [START], 0
        for symbol, count in sorted(self.table.groupBy(prev_symbol).count().collect()):
            if symbol > boundaries[-1] and shard_size + count > max_ngrams:
                boundaries.append(symbol)
                shard_size = 0
            shard_size += count
        for symbol_range in map(
            range, boundaries, [*boundaries[1:], _symbol_bitmask(1) + 1]
        ):
            in_shard = (prev_symbol == 0) | prev_symbol.between(
                symbol_range.start, symbol_range.stop - 1
            )
            ngrams, shares, backoffs = map(
                np.asarray, self.table.filter(in_shard).toArrow().columns
            )
            contexts, first_indices = np.unique(
                ngrams >> SYMBOL_BITS, return_index=True
            )
            lookups = SortedHashIndex(ngrams, shares, 0), SortedHashIndex(
                contexts, backoffs[first_indices], 1
            )
            yield ModelShard(
                SymbolVocabulary(self.words), self.order, symbol_range, *lookups
            )


def estimate_discounts(count_of_counts: Mapping[int, int]) -> tuple[float, ...]:
    """Estimate the discounts for counts of 1, 2 and 3+, falling back to defaults on sparse data."""
    n = [count_of_counts.get(count, 0) for count in range(5)]
    if not all(n[1:]):
        return _FALLBACK_DISCOUNTS
    y = n[1] / (n[1] + 2 * n[2])
    discounts = tuple(k - (k + 1) * y * n[k + 1] / n[k] for k in (1, 2, 3))
    return discounts if min(discounts) > 0 else _FALLBACK_DISCOUNTS


def _find_frequent_words(blocks_df: DataFrame, min_freq: float) -> list[str]:
    """Return exactly the words with relative frequency >= `min_freq`, without shuffling rare words.

    A qualifying word gets over half of its required count from blocks where its local frequency
    is at least `min_freq / 2`. The first pass finds the few such candidates, and the second
    counts only those across all blocks.
    """
    min_count = min_freq * (
        blocks_df.agg(F.sum(col("n_tokens") - col("n_docs"))).first()[0] or 0
    )

    def collect_words(threshold: float, predicate: Callable) -> list[str]:
        def count_words(block: WordBlock) -> tuple[pa.Array, np.ndarray]:
            words, counts = block.word_counts()
            indices = np.flatnonzero(predicate(words, counts))
            return words.take(indices), counts[indices]

        totals_df = count_blocks_by_key(blocks_df, count_words, "word string")
        return sorted(
            word for word, _ in totals_df.filter(col("count") >= threshold).collect()
        )

    candidates = collect_words(
        min_count / 2, lambda _, counts: counts >= min_freq / 2 * counts.sum()
    )
    return collect_words(
        min_count,
        lambda words, _: lookup_indices(words, pa.array(candidates, pa.string())) >= 0,
    )


def _encode_ngrams(symbols: np.ndarray, sizes: np.ndarray, order: int) -> np.ndarray:
    ngrams = symbols.copy()
    start_offsets = sizes_to_offsets(sizes)[:-1]
    for lag in range(1, order):
        symbols = np.roll(symbols, 1)
        symbols[start_offsets] = START
        ngrams |= symbols << lag * SYMBOL_BITS
    return ngrams


def _continuation_counts(higher_order_df: DataFrame, order: int) -> DataFrame:
    """Count each n-gram's distinct preceding symbols. N-grams at a text's start keep raw counts."""
    suffixes_df = higher_order_df.withColumn(
        "gram", col("gram").bitwiseAND(_symbol_bitmask(order))
    )
    at_start = shiftright("gram", (order - 1) * SYMBOL_BITS) == START
    count = F.sum(when(at_start, col("count")).otherwise(1))
    return suffixes_df.groupBy("gram").agg(count.alias("count"))


def _estimate_probabilities(counts: DataFrame) -> DataFrame:
    """Compute `share` and `backoff` for one order. Each context has at most one row per symbol."""
    count_of_counts = counts.agg(
        *(count_if(col("count") == k) for k in range(1, 5))
    ).first()
    discounts = lit(list(estimate_discounts(dict(enumerate(count_of_counts, start=1)))))
    discount = discounts[least("count", lit(3)) - 1]
    context_window = Window.partitionBy(_ngram_context())
    total = F.sum("count").over(context_window)
    return counts.select(
        "gram",
        ((col("count") - discount) / total).cast("float").alias("share"),
        (F.sum(discount).over(context_window) / total).cast("float").alias("backoff"),
    )


def _ngram_context() -> Column:
    return shiftright("gram", SYMBOL_BITS)


def _symbol_bitmask(num_symbols: int) -> int:
    return 2 ** (num_symbols * SYMBOL_BITS) - 1
