"""Two-fold out-of-fold scoring of a corpus with modified Kneser-Ney word models.

Every word and n-gram is counted by its 64-bit hash, without pruning. Unigrams back off to a byte
bigram model, so an unseen word is penalized more the less it resembles the known vocabulary.

The models are fully distributed. As in `ngram_counts`, document blocks send their distinct n-grams
to hash-range shards, which respond with sums over all blocks. An n-gram's in-fold count is returned
to exactly one block, which propagates it to the n-gram's context and suffix at the next lower order.

The full set of n-grams takes several times the disk space of the text. Each shuffle therefore covers
only one wave of shards or one group of blocks, and its files are freed before the next starts.
Hashes are never persisted; propagated values and responses are counts, most of which fit in a byte.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rowtide.llm.arrays import (
    sizes_to_offsets,
    unique_hashes,
    from_binary_array,
    ranges,
    segment_sums,
    to_binary_array,
)
from rowtide.llm.corpus import Materializer, stored, temporary_store
from rowtide.llm.kneser_ney import estimate_discounts
from rowtide.llm.word_blocks import (
    NUM_BLOCK_GROUPS,
    START_TOKEN,
    WordBlock,
    block_group_id,
    build_word_blocks,
)

FOLD_IDS = (0, 1)
_SPACE_BYTE = ord(" ")
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# The highest order (no other order is on disk yet) and unigrams (few distinct) need fewer waves.
_HIGHEST_WAVES = 3
_MIDDLE_WAVES = 6
_WORD_WAVES = 2
# Each n-gram carries its count. Below the highest order it also carries the number of words that
# follow it once, twice and three or more times, and that last group's total count in excess of three.
_LOWER_ORDER_VALUE_COUNT = 5
_TERNARY_DIGITS = (
    np.arange(256)[:, np.newaxis] // 3 ** np.arange(_LOWER_ORDER_VALUE_COUNT) % 3
)
_OVERFLOW_MARKER = 255
_PACKED_COUNTS_TYPE = (
    "struct<width: long, digits: binary, small: binary, large: binary>"
)
# The high bits of sorted hashes change slowly, so they compress well when stored separately.
_HASH_PARTS = {
    "low": (0, np.uint32),
    "middle": (32, np.uint16),
    "high": (48, np.uint16),
}
_PACKED_HASHES_TYPE = "struct<low: binary, middle: binary, high: binary>"
_REQUEST_SCHEMA = f"block long, half long, shard long, grams {_PACKED_HASHES_TYPE}, values {_PACKED_COUNTS_TYPE}"
_RESPONSE_SCHEMA = (
    f"block long, half long, shard long, own {_PACKED_COUNTS_TYPE}, other {_PACKED_COUNTS_TYPE}, "
    "n1 long, n2 long, n3 long, n4 long, grams long, total long"
)


def score_out_of_fold(
    df: DataFrame,
    half_of: Callable[[pa.Array], np.ndarray],
    order: int = 3,
    ngrams_per_shard: int = 2**22,
) -> DataFrame:
    """Replace the non-null `text` column with its `word_log_probability` (natural log).

    Args:
        half_of: Assigns each text in a batch to fold 0 or 1. A text trains its own fold's model
            and is scored by the other fold's.
        ngrams_per_shard: Target number of corpus n-grams per shard, which bounds shard size.
    """
    with temporary_store(df.sparkSession) as store:
        return score_blocks(
            build_word_blocks(df, half_of, store), order, ngrams_per_shard
        )


def score_blocks(
    blocks: DataFrame, order: int = 3, ngrams_per_shard: int = 2**22
) -> DataFrame:
    """Like `score_out_of_fold`, for texts already stored by `build_word_blocks`."""
    if order < 2:
        raise ValueError("the order must be at least 2")
    with temporary_store(blocks.sparkSession) as store:
        return _compute_scores(blocks, order, ngrams_per_shard, store)


def _compute_scores(
    blocks: DataFrame, order: int, ngrams_per_shard: int, store: Materializer
) -> DataFrame:
    num_tokens = blocks.groupBy().sum("n_tokens").first()[0] or 0
    num_shards = max(math.ceil(order * num_tokens / ngrams_per_shard), 1)

    responses, discounts = {}, {}
    for n in range(order, 0, -1):
        responses[n] = _shuffle_ngram_counts(
            blocks.drop("keys"), n, num_shards, responses.get(n + 1), store
        )
        fold_stats = np.zeros((len(FOLD_IDS), 6))
        stats_df = (
            responses[n].groupBy("half").sum("n1", "n2", "n3", "n4", "grams", "total")
        )
        for fold, *sums in stats_df.collect():
            fold_stats[fold] = sums
        discounts[n] = np.array(
            [
                (0, *estimate_discounts(dict(enumerate(stats[:4], start=1))))
                for stats in fold_stats
            ]
        )

    n1, n2, _, _, vocab_sizes, totals = fold_stats.T
    discount_mass = (
        discounts[1][:, 1:] * np.column_stack([n1, n2, vocab_sizes - n1 - n2])
    ).sum(axis=1)
    backoff_weights = np.divide(
        discount_mass, totals, out=np.ones(len(FOLD_IDS)), where=totals > 0
    )
    byte_log_probs = _fit_byte_bigram_model(
        blocks, responses[1], min(num_shards, _WORD_WAVES), store
    )
    key_schema = blocks.schema["keys"].dataType.elementType
    output_schema = StructType(
        [*key_schema, *StructType.fromDDL("word_log_probability double")]
    )
    arrow_schema = to_arrow_schema(output_schema)

    def score_block(row: pa.Table, block_responses: pa.Table) -> pa.Table:
        block = WordBlock(row)
        other_fold, (_, ngram_indices) = 1 - block.half, _distinct(block, 1)
        ngram_values = _decode_responses(block_responses, 1, "other")
        counts = ngram_values[unique_hashes(block.hashes)[1], 0]
        unigram_probs = _apply_discounts(counts, discounts[1][other_fold]) / max(
            totals[other_fold], 1
        )
        bigrams, sizes = _extract_byte_bigrams(block)
        backoff_log_probs = segment_sums(
            byte_log_probs[other_fold][bigrams], sizes
        ) + math.log(backoff_weights[other_fold])
        # A long word's byte-level probability can underflow. For an out-of-vocabulary word it is
        # just a multiplicative factor at every order, so it can stay in log space.
        oov_log_probs = np.where(counts > 0, 0, backoff_log_probs)
        probabilities = np.where(
            counts > 0, unigram_probs + np.exp(backoff_log_probs), 1
        )[block.tokens]
        for n in range(2, order + 1):
            contexts = block.previous(ngram_indices[:-1], ngram_indices[-1])
            ngram_indices = _distinct(block, n)[1]
            total, backoff_mass = (
                stat[contexts]
                for stat in _context_totals(ngram_values, discounts[n][other_fold])
            )
            ngram_values = _decode_responses(block_responses, n, "other")
            weights = _apply_discounts(ngram_values[:, 0], discounts[n][other_fold])[
                ngram_indices[:-1]
            ]
            weights += backoff_mass * probabilities
            np.divide(weights, total, out=probabilities, where=total > 0)
            del total, backoff_mass, weights
        doc_log_probs = segment_sums(
            np.log(probabilities) + oov_log_probs[block.tokens], block.sizes
        )
        return pa.Table.from_arrays(
            [*block.keys.flatten(), doc_log_probs], schema=arrow_schema
        )

    all_responses = reduce(DataFrame.union, responses.values()).select(
        "block", "order", "shard", "other"
    )
    return _map_blocks(
        blocks,
        all_responses,
        score_block,
        output_schema,
        min(num_shards, NUM_BLOCK_GROUPS),
        stored,
    )


def _map_blocks(
    blocks: DataFrame,
    responses: DataFrame,
    func: Callable,
    schema: StructType | str,
    num_steps: int,
    store: Materializer,
) -> DataFrame:
    """Cogroup blocks with their responses, apply `func` and materialize, in `num_steps` steps."""
    responses = responses.withColumn("portion", block_group_id())

    def run_step(step: int) -> DataFrame:
        in_step = col("portion") % num_steps == step
        grouped_blocks, grouped_responses = (
            df.where(in_step).groupBy("block") for df in (blocks, responses)
        )
        return store(
            grouped_blocks.cogroup(grouped_responses).applyInArrow(func, schema)
        )

    return reduce(DataFrame.union, map(run_step, range(num_steps)))


def _shuffle_ngram_counts(
    blocks: DataFrame,
    order: int,
    num_shards: int,
    higher_responses: DataFrame | None,
    store: Materializer,
) -> DataFrame:
    """Compute and materialize the shard responses for one order, given the next higher order's.

    Below the highest order, values and n-gram hashes are sent in separate rows. Only the values
    depend on `higher_responses`, which avoids joining those to the blocks again in every wave.
    """
    is_highest = higher_responses is None
    max_waves = (
        _HIGHEST_WAVES if is_highest else _MIDDLE_WAVES if order > 1 else _WORD_WAVES
    )
    num_waves = min(num_shards, max_waves)
    arrow_schema = to_arrow_schema(StructType.fromDDL(_REQUEST_SCHEMA))

    def build_requests(
        block: WordBlock, ngrams: np.ndarray, /, **packers: Callable
    ) -> pa.RecordBatch:
        """Build one row per shard of the sorted `ngrams`. Each packer gets the per-shard sizes."""
        sizes = np.diff(
            np.searchsorted(ngrams, _shard_lower_bounds(num_shards)), append=len(ngrams)
        )
        shard_ids = np.flatnonzero(sizes)
        columns = {
            field.name: pa.nulls(len(shard_ids), field.type) for field in arrow_schema
        }
        columns |= {name: pack(sizes[shard_ids]) for name, pack in packers.items()}
        columns["block"], columns["half"] = np.repeat(
            [[block.number], [block.half]], len(shard_ids), 1
        )
        return pa.record_batch(columns | {"shard": shard_ids}, arrow_schema)

    def propagate_counts(row: pa.Table, block_responses: pa.Table) -> pa.Table:
        block = WordBlock(row)
        ngrams, values = _compute_lower_order_values(
            block, order, _decode_responses(block_responses, order + 1, "own").ravel()
        )
        return pa.table(
            build_requests(block, ngrams, values=partial(_pack_counts, values))
        )

    def emit_requests(
        batches: Iterable[pa.RecordBatch], start: int, end: int
    ) -> Iterator[pa.RecordBatch]:
        bounds = [*_shard_lower_bounds(num_shards).tolist(), 2**64]
        for block in WordBlock.each_of(batches):
            all_ngrams = _hash_ngrams(block, order)
            wave_indices = np.flatnonzero(
                (bounds[start] <= all_ngrams) & (all_ngrams <= bounds[end] - 1)
            )
            ngrams, counts = np.unique(all_ngrams[wave_indices], return_counts=True)
            packers = {"grams": partial(_pack_hashes, ngrams)}
            if is_highest:
                # The last n-gram is the start-of-text sentinel and doesn't end at a real token.
                counts -= ngrams == all_ngrams[-1]
                packers["values"] = partial(_pack_counts, counts[:, np.newaxis])
            yield build_requests(block, ngrams, **packers)

    request_blocks = blocks.drop("tokens") if order == 1 else blocks
    responses = []
    with temporary_store(blocks.sparkSession) as temp_store:
        if not is_highest:
            in_fold_counts = higher_responses.select("block", "order", "shard", "own")
            num_steps = min(num_shards, NUM_BLOCK_GROUPS)
            propagated = _map_blocks(
                blocks,
                in_fold_counts,
                propagate_counts,
                _REQUEST_SCHEMA,
                num_steps,
                temp_store,
            )
        for start, end in pairwise(
            wave * num_shards // num_waves for wave in range(num_waves + 1)
        ):
            requests = request_blocks.mapInArrow(
                partial(emit_requests, start=start, end=end), _REQUEST_SCHEMA
            )
            if not is_highest:
                requests = requests.union(
                    propagated.where(col("shard").between(start, end - 1))
                )
            wave_responses = requests.groupBy("shard").applyInArrow(
                _aggregate_shard_requests, _RESPONSE_SCHEMA
            )
            responses.append(store(wave_responses.withColumn("order", lit(order))))
    return reduce(DataFrame.union, responses)


def _compute_lower_order_values(
    block: WordBlock, order: int, higher_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Derive a block's sorted n-grams and their values from the next higher order's in-fold counts."""
    counts = _scatter_to_tokens(block, order + 1, higher_counts)
    ngrams, ngram_indices = _distinct(block, order)
    values = np.empty((len(ngrams), _LOWER_ORDER_VALUE_COUNT), np.float32)
    is_counted = counts > 0
    counted_indices = np.flatnonzero(is_counted)
    contexts = block.previous(ngram_indices[:-1], ngram_indices[-1])[counted_indices]
    counts = counts[counted_indices]
    is_frequent = counts >= 3
    for column, mask in enumerate([counts == 1, counts == 2, is_frequent], start=1):
        values[:, column] = np.bincount(contexts[mask], minlength=len(ngrams))
    values[:, 4] = np.bincount(
        contexts[is_frequent], counts[is_frequent] - 3, len(ngrams)
    )
    # Use continuation counts (one per distinct preceding word), but raw counts at the start of a text.
    is_counted[
        ranges(sizes_to_offsets(block.sizes)[:-1], np.minimum(block.sizes, order - 1))
    ] = True
    values[:, 0] = np.bincount(ngram_indices[:-1], is_counted, len(ngrams))
    return ngrams, values


def _context_totals(
    values: np.ndarray, discounts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each context's total successor count and the mass that discounting frees for backoff."""
    _, n1, n2, n3_plus, excess = values.T
    total = n1 + 2 * n2 + 3 * n3_plus + excess
    return total, discounts[1] * n1 + discounts[2] * n2 + discounts[3] * n3_plus


def _aggregate_shard_requests(sent: pa.Table) -> pa.Table:
    """Return each n-gram's `other` fold sums to all requesters, and its `own` fold count to one."""
    requests = sent.drop_columns("values").drop_null().sort_by("block")
    value_rows = sent.select(["block", "values"]).drop_null().sort_by("block")
    ngrams, sizes = _unpack_hashes(requests["grams"])
    values = _unpack_counts(value_rows["values"])
    distinct, inverse = unique_hashes(ngrams)
    slots = 2 * inverse + np.repeat(requests["half"].to_numpy(), sizes)
    # Make the lowest block ID the owner so that task retries are deterministic.
    requesters = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
    owners = np.full(2 * len(distinct), len(sizes), np.int32)
    np.minimum.at(owners, slots, requesters)
    other_fold_values = np.empty_like(values)
    other_fold_slots = slots ^ 1
    for i, column in enumerate(values.T):
        sums = np.bincount(slots, column, len(owners))
        other_fold_values[:, i] = sums[other_fold_slots]
        if i == 0:
            in_fold_counts = sums[slots] * (owners[slots] == requesters)
    return pa.table(
        {
            **{name: requests[name] for name in ("block", "half", "shard")},
            "own": _pack_counts(in_fold_counts[:, np.newaxis], sizes),
            "other": _pack_counts(other_fold_values, sizes),
            **{
                f"n{count}": segment_sums(in_fold_counts == count, sizes)
                for count in range(1, 5)
            },
            "grams": segment_sums(in_fold_counts > 0, sizes),
            "total": segment_sums(in_fold_counts, sizes).astype(np.int64),
        }
    )


def _fit_byte_bigram_model(
    blocks: DataFrame, unigrams: DataFrame, num_steps: int, store: Materializer
) -> np.ndarray:
    """Estimate byte transition log probabilities from each fold's distinct words."""

    def count_bigrams(row: pa.Table, block_responses: pa.Table) -> pa.Table:
        block = WordBlock(row)
        _, word_indices = unique_hashes(block.hashes)
        bigrams, sizes = _extract_byte_bigrams(block)
        counts = np.bincount(
            bigrams[
                np.repeat(
                    _decode_responses(block_responses, 1, "own")[word_indices, 0] > 0,
                    sizes,
                )
            ]
        )
        observed = np.flatnonzero(counts)
        folds = np.full(len(observed), block.half)
        return pa.table({"half": folds, "pair": observed, "count": counts[observed]})

    inputs = blocks.drop("keys", "tokens"), unigrams.select(
        "block", "order", "shard", "own"
    )
    partial_counts = _map_blocks(
        *inputs, count_bigrams, "half long, pair long, count long", num_steps, store
    )
    total_counts = partial_counts.groupBy("half", "pair").sum("count")
    folds, bigrams, sums = map(np.asarray, total_counts.toArrow().columns)
    counts = np.ones((len(FOLD_IDS), 256, 256))
    counts[folds, bigrams // 256, bigrams % 256] += sums
    return np.log(counts / counts.sum(axis=2, keepdims=True)).reshape(len(FOLD_IDS), -1)


def _hash_ngrams(block: WordBlock, order: int) -> np.ndarray:
    """Hash the n-gram ending at each token, followed by a start-of-text sentinel.

    For order 1, return the hashes of the block's distinct words instead.
    """
    if order == 1:
        return block.hashes
    ngrams = word_hashes = block.hashes[np.append(block.tokens, START_TOKEN)]
    for _ in range(1, order):
        start_hash = ngrams[-1]
        ngrams = np.roll(ngrams, 1)
        ngrams[sizes_to_offsets(block.sizes)] = start_hash
        ngrams *= _HASH_MULTIPLIER
        ngrams += word_hashes
    return ngrams


def _shard_lower_bounds(num_shards: int) -> np.ndarray:
    return np.arange(num_shards, dtype=np.uint64) * np.uint64((2**64 - 1) // num_shards)


def _distinct(block: WordBlock, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's sorted distinct n-grams and each token's index into them.

    The last index belongs to the start-of-text sentinel.
    """
    ngrams, indices = unique_hashes(_hash_ngrams(block, order))
    return ngrams, (
        indices[np.append(block.tokens, START_TOKEN)] if order == 1 else indices
    )


def _scatter_to_tokens(
    block: WordBlock, order: int, ngram_values: np.ndarray
) -> np.ndarray:
    """Assign each n-gram's value to one of the tokens it ends at, leaving the others zero."""
    _, ngram_indices = _distinct(block, order)
    positions = np.empty(len(ngram_values), np.int64)
    token_values = np.zeros(len(ngram_indices), ngram_values.dtype)
    positions[ngram_indices] = np.arange(len(ngram_indices))
    token_values[positions] = ngram_values
    return token_values[:-1]


def _decode_responses(responses: pa.Table, order: int, column: str) -> np.ndarray:
    """Decode one block's shard responses for the given n-gram order, sorted by ascending hash."""
    row_indices = np.flatnonzero(responses["order"].to_numpy() == order)
    row_indices = row_indices[np.argsort(responses["shard"].to_numpy()[row_indices])]
    return _unpack_counts(responses[column].take(row_indices))


def _pack_counts(counts: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Encode each segment of rows in `counts` using slightly more than one byte per row.

    That byte holds one ternary digit per count. The digit 2 escapes to the next `small` value,
    and a `small` value of `_OVERFLOW_MARKER` escapes to the next `large` value.
    """
    digits = np.minimum(counts, 2).astype(np.uint8)
    width = counts.shape[1]
    escape_indices = np.flatnonzero(digits == 2)
    escaped_counts = counts.ravel()[escape_indices]
    offsets = np.searchsorted(escape_indices, width * sizes_to_offsets(sizes))
    overflow_indices = np.flatnonzero(escaped_counts >= _OVERFLOW_MARKER)
    fields = {
        "width": np.full(len(sizes), width),
        "digits": to_binary_array(
            sum(column * 3**n for n, column in enumerate(digits.T)), sizes
        ),
        "small": to_binary_array(
            np.minimum(escaped_counts, _OVERFLOW_MARKER).astype(np.uint8),
            np.diff(offsets),
        ),
        "large": to_binary_array(
            escaped_counts[overflow_indices].astype(np.float32),
            np.diff(np.searchsorted(overflow_indices, offsets)),
        ),
    }
    return pa.record_batch(fields).to_struct_array()


def _unpack_counts(packed: pa.ChunkedArray) -> np.ndarray:
    width, digits, small, large = packed.flatten()
    escaped_counts = from_binary_array(small, np.uint8)[0].astype(np.float32)
    escaped_counts[escaped_counts == _OVERFLOW_MARKER] = from_binary_array(
        large, np.float32
    )[0]
    decode_table = _TERNARY_DIGITS[:, : width[0].as_py()].astype(np.float32)
    counts = decode_table.take(from_binary_array(digits, np.uint8)[0], axis=0)
    counts.put(np.flatnonzero(counts == 2), escaped_counts)
    return counts


def _pack_hashes(hashes: np.ndarray, sizes: np.ndarray) -> pa.Array:
    parts = [
        to_binary_array((hashes >> shift).astype(dtype), sizes)
        for shift, dtype in _HASH_PARTS.values()
    ]
    return pa.StructArray.from_arrays(parts, list(_HASH_PARTS))


def _unpack_hashes(packed: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    hashes = 0
    for blobs, (shift, dtype) in zip(packed.flatten(), _HASH_PARTS.values()):
        part, sizes = from_binary_array(blobs, dtype)
        hashes |= part.astype(np.uint64) << shift
    return hashes, sizes


def _apply_discounts(counts: np.ndarray, discounts: np.ndarray) -> np.ndarray:
    return counts - discounts[np.minimum(counts, 3).astype(np.intp)]


def _extract_byte_bigrams(block: WordBlock) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte bigrams of a block's space-padded distinct words, and the count per word."""
    word_bytes, lengths = from_binary_array(block.words, np.uint8)
    padded = np.insert(word_bytes, sizes_to_offsets(lengths), _SPACE_BYTE).astype(
        np.int32
    )
    return padded[:-1] * 256 + padded[1:], lengths + 1
