import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash

from rowtide.llm import queries
from rowtide.llm.bit_planes import find_hamming_pairs
from rowtide.llm.simhash import (
    build_bounded_buckets,
    find_fingerprint_edges,
    cluster_by_simhash,
)
from tests.llm.corpus import (
    collect_multiset,
    documents,
    find_connected_components,
    lower_ascii,
    prose,
    spaced_words,
)


def fingerprint(text):
    words = spaced_words(lower_ascii(text))
    shingle_starts = range(max(len(words) - 2, bool(words)))
    hashes = [
        xxhash.xxh64_intdigest(" ".join(words[i : i + 3]).encode(), 42)
        for i in shingle_starts
    ]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def within(radius):
    return lambda a, b: ((a ^ b) % 2**64).bit_count() <= radius


def generate_similar_fingerprints(size, seed=0):
    """Generate distinct signed fingerprints, each by flipping 1-3 bits of an earlier one."""
    rng = random.Random(seed)
    fingerprints = [rng.getrandbits(64)]
    while len(fingerprints) < size:
        candidate = rng.choice(fingerprints) ^ sum(
            1 << bit for bit in rng.sample(range(64), rng.randint(1, 3))
        )
        fingerprints += [candidate] * (candidate not in fingerprints)
    return np.array(fingerprints, np.uint64).view(np.int64).tolist()


def test_clusters_match_brute_force_comparison(spark, tables):
    fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in tables.docs]
    components = find_connected_components({fp for _, fp in fingerprints}, within(2))
    expected = Counter()
    for doc_id, fp in fingerprints:
        member_ids = [
            other_id
            for other_id, other_fp in fingerprints
            if components[other_fp] == components[fp] and other_id is not None
        ]
        expected[doc_id, f"{fp:016x}", min(member_ids, default=None)] += 1
    assert (
        collect_multiset(queries.simhash_near_dedup(spark, tables.folder)) == expected
    )


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 9])
def test_bit_sliced_hamming_pairs_match_brute_force_per_bucket(radius):
    fingerprints = (
        generate_similar_fingerprints(300) + generate_similar_fingerprints(10) * 2
    )
    bucket_ends = np.repeat([1, 64, 65, 200, 320], [1, 63, 1, 135, 120])
    batches = find_hamming_pairs(
        np.array(fingerprints).view(np.uint64), bucket_ends, radius
    )
    actual = sorted((i, j) for left, right in batches for i, j in zip(left, right))
    candidate_pairs = [
        (i, j)
        for i, j in combinations(range(len(fingerprints)), 2)
        if j < bucket_ends[i]
    ]
    assert actual == [
        (i, j)
        for i, j in candidate_pairs
        if within(radius)(fingerprints[i], fingerprints[j])
    ]


def test_splitting_oversized_buckets_preserves_connected_components(as_if_large):
    fingerprints = generate_similar_fingerprints(250)
    fingerprints_df = as_if_large.createDataFrame(
        np.array(fingerprints), "fingerprint long"
    )
    sizes_df = (
        build_bounded_buckets(fingerprints_df, 2, bucket_rows=30)
        .groupBy("mask", "masked")
        .count()
    )
    assert (
        sizes_df.select("mask").distinct().count() > 3
        and sizes_df.filter("count > 30").isEmpty()
    )

    edges = set(
        collect_multiset(find_fingerprint_edges(fingerprints_df, 2, bucket_rows=30))
    )
    components = find_connected_components(
        fingerprints, lambda a, b: (a, b) in edges or (b, a) in edges
    )
    assert components == find_connected_components(fingerprints, within(2))


def test_handles_corpus_of_one_third_duplicates(as_if_large):
    rows = [(n, prose(0 if n % 3 == 2 else n + 1, 30)) for n in range(150)]
    clusters_df = cluster_by_simhash(documents(as_if_large, rows))
    expected = [(n, 2, n == 2) if n % 3 == 2 else (n, n, True) for n in range(150)]
    assert collect_multiset(
        clusters_df, "doc_id", "component_id", "is_first"
    ) == Counter(expected)
