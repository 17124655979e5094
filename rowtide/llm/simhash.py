"""Cluster near-duplicate documents by the Hamming distance between their SimHash fingerprints.

Based on Charikar, "Similarity Estimation Techniques from Rounding Algorithms" (2002), and Manku,
Jain and Das Sarma, "Detecting Near-Duplicates for Web Crawling" (2007).
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    isnull,
    lit,
    map_from_arrays,
    struct,
)

from rowtide.llm.arrays import (
    sizes_to_offsets,
    from_binary_array,
    ranges,
    run_start_mask,
    segment_sums,
)
from rowtide.llm.bit_planes import find_hamming_pairs
from rowtide.llm.corpus import keyed, map_text_batches, format_report, stored
from rowtide.llm.words import tokenize
from rowtide.operators.components import connected_components
from rowtide.operators.skew import lookup_join

SEED = 42
_BUCKET_KEYS = ["mask", "masked"]


def cluster_by_simhash(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2, bucket_rows: int = 2**14
) -> DataFrame:
    """Cluster documents into connected components of fingerprints at most `radius` bits apart.

    The search is exact. Fingerprints are deduplicated first, and only those that match on a block
    of bits are compared. Null text and text without words get fingerprint zero and are clustered
    like any other. Every input row produces one output row, and identical rows produce identical
    results. Null IDs sort last.

    Args:
        bucket_rows: Maximum fingerprints per bucket. Larger buckets are split on additional
            blocks of bits.

    Returns:
        `doc_id`, `fingerprint` (64 bits as a long), `component_id` (the cluster's minimum ID),
        `is_first` (true for one document per cluster, which has that ID) and `doc_key`.
    """
    if not 0 <= radius < bucket_rows.bit_length():
        raise ValueError(
            "the radius must be at least 0, and bucket_rows at least 2 ** radius"
        )
    fingerprint_fn = partial(fingerprints, shingle_words=shingle_words)
    df = map_text_batches(
        keyed(docs),
        lambda texts: [fingerprint_fn(texts).view(np.int64)],
        "fingerprint long",
    )
    df = stored(df)

    edges = find_fingerprint_edges(
        stored(df.select("fingerprint").distinct()), radius, bucket_rows
    )
    components = stored(
        connected_components(edges).selectExpr("node AS fingerprint", "component")
    )
    df = lookup_join(df, components, ["fingerprint"])
    df = stored(df.withColumn("component", coalesce("component", "fingerprint")))

    min_doc_key = F.min(struct(isnull("doc_key.doc_id"), "doc_key"))["doc_key"].alias(
        "first"
    )
    clusters = df.groupBy("component").agg(min_doc_key, count("*").alias("size"))
    df = lookup_join(
        df, stored(clusters.filter("size > 1").drop("size")), ["component"]
    )
    first_key = coalesce("first", "doc_key")
    cluster_cols = [
        first_key["doc_id"].alias("component_id"),
        (first_key == col("doc_key")).alias("is_first"),
    ]
    return format_report(df.select("doc_key", "fingerprint", *cluster_cols))


def fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    """Compute each text's SimHash by a strict bitwise majority vote of its shingles' XXH64 hashes.

    A shingle is `shingle_words` consecutive words, ASCII-lowercased and joined by spaces. A text
    with fewer words forms a single shingle.
    """
    words = tokenize(texts, fold_case=True)
    word_bytes, lengths = from_binary_array(
        pc.binary_join_element_wise(words.values, "", " "), np.uint8
    )
    shingle_counts = np.maximum(words.sizes - shingle_words + 1, words.sizes > 0)
    shingle_starts = ranges(sizes_to_offsets(words.sizes)[:-1], shingle_counts)
    widths = np.repeat(np.minimum(words.sizes, shingle_words), shingle_counts)
    offsets = sizes_to_offsets(lengths)
    data = word_bytes.tobytes()
    spans = zip(
        memoryview(offsets[shingle_starts]),
        memoryview(offsets[shingle_starts + widths] - 1),
    )
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(data[start:end], SEED) for start, end in spans), np.uint64, len(widths)
    )

    result = np.zeros(len(texts), np.uint64)
    for bit in range(64):
        votes = segment_sums(hashes.view(np.int64) >> bit & 1, shingle_counts)
        result |= (2 * votes > shingle_counts).astype(np.uint64) << bit
    return result


def find_fingerprint_edges(
    distinct_fingerprints: DataFrame, radius: int, bucket_rows: int
) -> DataFrame:
    """Return edges (`left`, `right`) that give the same components as all pairs within `radius`."""
    buckets = build_bounded_buckets(distinct_fingerprints, radius, bucket_rows)
    sorted_buckets = buckets.repartition(*_BUCKET_KEYS).sortWithinPartitions(
        *_BUCKET_KEYS
    )
    return sorted_buckets.mapInArrow(
        partial(_find_edges_by_bucket, radius=radius), "left long, right long"
    )


def build_bounded_buckets(
    distinct_fingerprints: DataFrame, radius: int, bucket_rows: int
) -> DataFrame:
    """Build buckets of at most `bucket_rows` so that fingerprints within `radius` share a bucket.

    By the pigeonhole principle, such fingerprints match on at least one of any `radius + 1`
    disjoint blocks of bits. Oversized buckets are split recursively on their unmasked bits in the
    same way. This terminates because eventually too few bits remain to exceed the limit.
    """
    df, masks, completed_dfs = (
        distinct_fingerprints.withColumn("mask", lit(0).cast("long")),
        [0],
        [],
    )
    while masks:
        refined_masks = lit([_refine_mask(mask, radius + 1) for mask in masks])
        refined_by_mask = map_from_arrays(lit(masks), refined_masks).cast(
            "map<long, array<long>>"
        )
        df = df.select(
            "fingerprint", explode(refined_by_mask[col("mask")]).alias("mask")
        )
        df = df.withColumn("masked", expr("fingerprint & mask"))
        bucket_sizes = df.groupBy(*_BUCKET_KEYS).count()
        oversized = stored(
            bucket_sizes.filter(col("count") > bucket_rows).drop("count")
        )
        masks = [mask for (mask,) in oversized.select("mask").distinct().collect()]
        if masks:
            completed_dfs.append(lookup_join(df, oversized, _BUCKET_KEYS, "left_anti"))
            df = stored(lookup_join(df, oversized, _BUCKET_KEYS, "left_semi"))
    return reduce(DataFrame.unionByName, completed_dfs, df)


def _refine_mask(mask: int, n_blocks: int) -> list[int]:
    """Split the unset bits into `n_blocks` and return `mask` plus each block, as signed longs."""
    unset_bits = [
        bit
        for bit in [*(1 << position for position in range(63)), -(2**63)]
        if not mask & bit
    ]
    return [mask + sum(unset_bits[block::n_blocks]) for block in range(n_blocks)]


def _find_edges_by_bucket(
    batches: Iterable[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Yield the edges within each bucket of a sorted partition.

    The last bucket of each batch is buffered because it may continue in the next batch.
    """
    buffered = np.empty((2, 0), np.int64)
    for batch in batches:
        rows = np.hstack(
            [buffered, [batch["mask"].to_numpy(), batch["fingerprint"].to_numpy()]]
        )
        last_bucket_start = np.flatnonzero(
            run_start_mask(rows[0], rows[0] & rows[1])
        ).max(initial=0)
        yield _find_spanning_edges(*rows[:, :last_bucket_start], radius)
        buffered = rows[:, last_bucket_start:]
    yield _find_spanning_edges(*buffered, radius)


def _find_spanning_edges(
    masks: np.ndarray, simhashes: np.ndarray, radius: int
) -> pa.RecordBatch:
    """Run union-find within each bucket and return one edge per non-root fingerprint to its root."""
    bucket_ids = np.cumsum(run_start_mask(masks, masks & simhashes))
    bucket_ends = np.cumsum(np.bincount(bucket_ids))[bucket_ids]
    roots = np.arange(len(simhashes))
    for left, right in find_hamming_pairs(
        simhashes.view(np.uint64), bucket_ends, radius
    ):
        while (unmerged := roots[left] != roots[right]).any():
            left = roots[left[unmerged]]
            right = roots[right[unmerged]]
            np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
            while (roots[roots] != roots).any():
                roots = roots[roots]
    non_roots = np.flatnonzero(roots != np.arange(len(roots)))
    return pa.record_batch(
        {"left": simhashes[roots[non_roots]], "right": simhashes[non_roots]}
    )
