import hashlib
import math
import random
from collections import Counter, defaultdict

import duckdb
import pytest

from rowtide.llm import queries
from rowtide.llm.decontamination import find_contamination
from tests.llm.corpus import collect_multiset, documents, plain_words

BENCHMARK_SCHEMA = "item_id long, text string"


def build_ngram_index(items, ngram_size):
    index = defaultdict(set)
    for item_id, text in items:
        words = plain_words(text)
        for start in range(max(len(words) - ngram_size + 1, bool(words))):
            index[tuple(words[start : start + ngram_size])].add(item_id)
    return index


def test_hits_match_brute_force_ngram_search(spark, tables):
    ngram_index = build_ngram_index(tables.items, 10)
    expected = Counter()
    for doc_id, text in tables.docs:
        words = plain_words(text)
        hit_positions = set()
        hit_ids = set()
        for size in set(map(len, ngram_index)):
            for start in range(len(words) - size + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + size])):
                    hit_positions.update(range(start, start + size))
                    hit_ids |= item_ids - {None}
        digest = hashlib.sha256(
            ",".join(sorted(map(str, hit_ids))).encode()
        ).hexdigest()
        expected[
            doc_id,
            len(words),
            len(hit_positions),
            len(hit_ids),
            digest,
            bool(hit_positions),
        ] += 1
    assert (
        collect_multiset(queries.benchmark_decontamination(spark, tables.folder))
        == expected
    )


def test_query_matches_reference_sql(spark, given):
    connection = duckdb.connect()
    for name in ("documents", "benchmark"):
        connection.read_parquet(f"{given.folder}/{name}.parquet").create_view(name)
    expected = Counter(connection.sql(queries.BENCHMARK_HITS_SQL).fetchall())
    assert (
        collect_multiset(queries.benchmark_decontamination(spark, given.folder))
        == expected
    )


def test_overlapping_matches_merge_into_one_span_and_never_cross_documents(spark):
    items = spark.createDataFrame([(1, "a b c d e f")], BENCHMARK_SCHEMA)
    texts = ["x A, b c d-e y a b c d", "a b c", "d e f", "a b c x d e f", "b a d c"]
    result = find_contamination(
        documents(spark, enumerate(texts)), items, window_words=4
    )
    spans = {
        row.doc_id: [tuple(span) for span in row.matches] for row in result.collect()
    }
    assert spans == {0: [("1", 1, 6), ("1", 7, 11)], 1: [], 2: [], 3: [], 4: []}


@pytest.mark.parametrize("containment, block_chars", [(1.0, 60), (0.6, 10_000)])
def test_prefix_filter_and_block_splitting_preserve_all_matches(
    spark, containment, block_chars
):
    rng = random.Random(1)

    def generate_rows(count, max_words):
        return [
            (n, " ".join(rng.choices("abc", k=rng.randint(2, max_words))))
            for n in range(count)
        ]

    def meets_containment(window, candidate):
        matches = [
            window[i : i + 2] == tuple(candidate[i : i + 2])
            for i in range(len(window) - 1)
        ]
        return len(candidate) == len(window) and sum(matches) >= math.ceil(
            containment * len(matches)
        )

    items = generate_rows(10, 12)
    docs = generate_rows(80, 25)
    expected = {}
    for doc_id, text in docs:
        words = text.split()
        hit_positions = set()
        hit_ids = set()
        for window, item_ids in build_ngram_index(items, 6).items():
            for start in range(len(words)):
                if meets_containment(window, words[start : start + len(window)]):
                    hit_positions.update(range(start, start + len(window)))
                    hit_ids |= item_ids
        expected[doc_id] = len(hit_positions), sorted(map(str, hit_ids))
    result = find_contamination(
        documents(spark, docs),
        spark.createDataFrame(items, BENCHMARK_SCHEMA),
        6,
        2,
        containment,
        block_chars,
    )
    assert {
        row.doc_id: (row.n_hit, row.item_ids) for row in result.collect()
    } == expected


def test_empty_benchmark_produces_no_hits(spark):
    result = find_contamination(
        documents(spark, [(1, "a b")]), spark.createDataFrame([], BENCHMARK_SCHEMA)
    )
    assert result.select("n_words", "n_hit", "item_ids").collect() == [(2, 0, [])]
