"""Document scoring with an n-gram language model smoothed by deleted interpolation.

Based on Jelinek and Mercer, "Interpolated Estimation of Markov Source Parameters from Sparse Data"
(1980). A token's probability is a mixture of a uniform distribution and the maximum-likelihood
estimate of each order. The interpolation weights depend on the token's bucket, which is determined
by the bit length of each context count.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, shiftright
from pyspark.sql.types import StructType

from rowtide.llm.arrays import splitmix64, count_occurrences, segment_sums
from rowtide.llm.corpus import keyed, format_report, stored
from rowtide.llm.ngram_counts import DocumentBlock, CountedCorpus

MAX_ORDER = 5
_SCORE_SCHEMA = (
    "training boolean, n_tokens long, n_known long, train_tokens long, "
    "unigram_score double, score double"
)
_BUCKET_BITS = 6
# Estimates are quantised for weight fitting: level 0 is zero, then levels fall from 1 by sqrt(2).
_QUANTISATION_BITS = 7
_QUANTISATION_LEVELS = np.append(0, 2 ** -(np.arange(2**_QUANTISATION_BITS - 1) / 2))
_MAX_ITERATIONS = 500
_TOLERANCE = 1e-6


def score_documents(
    docs: DataFrame,
    training: Column,
    order: int = 3,
    block_bytes: int = 5 * 2**20,
    shard_tokens: int = 2**20,
) -> DataFrame:
    """Train a model on the documents where `training` is true, then score all documents.

    Text is split on ASCII whitespace, ASCII-lowercased and terminated with an end token. Every
    n-gram in the training documents is counted by its 64-bit hash; other documents affect neither
    the counts nor the weights.

    Null or empty text yields only the end token, and a null `training` is treated as false. Rows
    are not deduplicated: each is counted and scored. With no training rows, all scores are zero.

    Args:
        block_bytes, shard_tokens: See `CountedCorpus.count`. They do not affect the results.

    Returns:
        `doc_id`, `training`, `n_tokens`, `n_known` (tokens seen in training), `train_tokens`,
        `unigram_score` (log10 probability under an add-one smoothed unigram model), `score` (log10
        probability under the interpolated model) and `doc_key`.
    """
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"the order must be from 1 to {MAX_ORDER}")
    keyed_docs = keyed(docs, coalesce(training, lit(False)).alias("training"))
    corpus = CountedCorpus.count(keyed_docs, order, block_bytes, shard_tokens)
    score_fn = partial(
        _score_block,
        weights=fit_interpolation_weights(corpus, order),
        tokens=corpus.train_tokens,
        docs=corpus.train_docs,
        vocabulary_size=corpus.vocabulary_size,
    )
    schema = StructType(
        [keyed_docs.schema["doc_key"], *StructType.fromDDL(_SCORE_SCHEMA)]
    )
    return format_report(corpus.map_blocks(score_fn, schema.toNullable()))


def fit_interpolation_weights(
    corpus: CountedCorpus, order: int
) -> dict[int, list[float]]:
    """Fit per-bucket weights for the uniform distribution and for orders 1 to `order`.

    Uses leave-one-out estimation: each training document is subtracted from the counts and
    predicted from the rest. A single pass builds a histogram of these predictions, whose size is
    bounded by the quantisation levels rather than the corpus size. Expectation-maximisation (EM)
    then runs on each bucket of the histogram.
    """
    histogram_fn = partial(
        _held_out_histogram, tokens=corpus.train_tokens, docs=corpus.train_docs
    )
    block_histograms = corpus.map_blocks(
        histogram_fn, StructType.fromDDL("cell long, count long")
    )
    histogram = block_histograms.groupBy("cell").agg(F.sum("count").alias("count"))
    uniform_prob = 1 / (corpus.vocabulary_size + 1)

    def fit_bucket(bucket: pa.Table) -> pa.Table:
        bucket = bucket.sort_by("cell")
        levels = _unpack_bit_fields(
            bucket["cell"].to_numpy(), order, _QUANTISATION_BITS
        )
        estimates = np.vstack(
            [np.full(len(bucket), uniform_prob), _QUANTISATION_LEVELS[levels]]
        )
        usable_mask = _usable_order_mask(bucket["bucket"][0].as_py(), order)
        weights = maximise_likelihood(
            estimates, bucket["count"].to_numpy(), usable_mask
        )
        return pa.table({"bucket": bucket["bucket"][:1], "weights": [weights]})

    bucketed = histogram.withColumn(
        "bucket", shiftright("cell", order * _QUANTISATION_BITS)
    )
    weights_df = bucketed.groupBy("bucket").applyInArrow(
        fit_bucket, "bucket long, weights array<double>"
    )
    return dict(stored(weights_df).collect())


def maximise_likelihood(
    estimates: np.ndarray, counts: np.ndarray, usable_mask: np.ndarray
) -> np.ndarray:
    """Fit maximum-likelihood mixture weights for the rows of `estimates` using EM.

    Each row enabled in `usable_mask` gets a pseudocount of one, so its weight is never zero.
    """
    weights = usable_mask / usable_mask.sum()
    for _ in range(_MAX_ITERATIONS):
        joint_probs = weights[:, None] * estimates
        expected_counts = (joint_probs * (counts / joint_probs.sum(axis=0))).sum(
            axis=1
        ) + usable_mask
        prev_weights = weights
        weights = expected_counts / expected_counts.sum()
        if np.abs(weights - prev_weights).max() < _TOLERANCE:
            break
    return weights


def _held_out_histogram(
    block: DocumentBlock, counts: list[np.ndarray], tokens: int, docs: int
) -> list:
    """Count training tokens by bucket and quantised leave-one-out estimates."""
    doc_salt = block.per_token(splitmix64(np.arange(len(block.sizes))))
    for order, count in enumerate(counts, start=1):
        count -= count_occurrences(block.ngrams(order) + doc_salt)
    is_training = block.per_token(block.training)
    context_counts = _context_counts(block, counts, tokens - block.sizes, docs - 1)
    context_counts = [context_count[is_training] for context_count in context_counts]
    cell_ids = _assign_buckets(context_counts)
    for estimate in _estimate_probabilities(
        (count[is_training] for count in counts), context_counts
    ):
        log2_estimate = np.log2(
            estimate, out=np.full(len(estimate), 0.5), where=estimate > 0
        )
        cell_ids = cell_ids << _QUANTISATION_BITS | np.rint(
            1 - 2 * log2_estimate
        ).astype(np.int64)
    return list(np.unique(cell_ids, return_counts=True))


def _score_block(
    block: DocumentBlock,
    counts: list[np.ndarray],
    weights: dict[int, list[float]],
    tokens: int,
    docs: int,
    vocabulary_size: int,
) -> list:
    context_counts = _context_counts(
        block, counts, np.full(len(block.sizes), tokens), docs
    )
    encoded = pa.array(_assign_buckets(context_counts)).dictionary_encode()
    distinct_buckets = encoded.dictionary.to_pylist()
    weight_table = np.array(
        [
            weights.get(bucket) or _usable_order_mask(bucket, len(counts))
            for bucket in distinct_buckets
        ]
    )
    weight_table = weight_table.T / weight_table.sum(axis=1)
    bucket_indices = encoded.indices.to_numpy()

    probabilities = weight_table[0][bucket_indices] / (vocabulary_size + 1)
    for weight, estimate in zip(
        weight_table[1:], _estimate_probabilities(counts, context_counts)
    ):
        probabilities += weight[bucket_indices] * estimate
    unigram_probs = (counts[0] + 1) / (tokens + vocabulary_size + 1)
    return [
        block.keys,
        block.training,
        block.sizes,
        segment_sums(counts[0] > 0, block.sizes),
        np.full(len(block.sizes), tokens),
        segment_sums(np.log10(unigram_probs), block.sizes),
        segment_sums(np.log10(probabilities), block.sizes),
    ]


def _context_counts(
    block: DocumentBlock, counts: list[np.ndarray], tokens: np.ndarray, docs: int
) -> list[np.ndarray]:
    """Return each token's context count for every order.

    This equals the count of the (n-1)-gram ending at the previous token, because only end tokens
    have no successor. The start padding occurs once per document, so its count is `docs`.
    """
    return [
        block.per_token(tokens),
        *(block.previous(count, docs) for count in counts[:-1]),
    ]


def _estimate_probabilities(
    counts: Iterable[np.ndarray], context_counts: list[np.ndarray]
) -> Iterator[np.ndarray]:
    return (
        count / np.maximum(context_count, 1)
        for count, context_count in zip(counts, context_counts)
    )


def _assign_buckets(context_counts: list[np.ndarray]) -> np.ndarray:
    """Pack a non-zero flag for the unigram context and each longer context count's bit length."""
    buckets = (context_counts[0] > 0).astype(np.int64)
    for context_count in context_counts[1:]:
        buckets = buckets << _BUCKET_BITS | np.frexp(context_count)[1]
    return buckets


def _usable_order_mask(bucket: int, order: int) -> np.ndarray:
    """Return a 0/1 mask selecting the uniform distribution and orders with an observed context."""
    return np.append(
        1.0, _unpack_bit_fields(np.array([bucket]), order, _BUCKET_BITS) > 0
    )


def _unpack_bit_fields(
    packed: np.ndarray, num_fields: int, field_bits: int
) -> np.ndarray:
    """Unpack the lowest `num_fields` bit fields into one row each, most significant first."""
    return packed >> field_bits * np.arange(num_fields)[::-1, None] & 2**field_bits - 1
