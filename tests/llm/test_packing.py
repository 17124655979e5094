import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from rowtide.llm import queries
from rowtide.llm.bin_packing import PackingPlan, find_dominant_bin
from rowtide.llm.byte_pairs import resolve_tokenizer_path
from rowtide.llm.packing import assemble_sequences, tokenize_and_chunk, pack_chunks
from tests.llm.corpus import collect_multiset, documents, prose


def validate_and_group_bins(placements, capacity):
    """Group (bin, offset, length) tuples into lengths per bin, asserting no gaps or overlaps."""
    bins = defaultdict(list)
    for bin_id, offset, length in sorted(placements):
        assert offset == sum(bins[bin_id]) and offset + length <= capacity
        bins[bin_id].append(length)
    assert list(bins) == list(range(len(bins)))
    return list(bins.values())


def get_plan_bins(plan):
    placements = [
        (
            p.first_bin + n // p.per_bin,
            p.first_offset + n % p.per_bin * p.length,
            p.length,
        )
        for p in plan.placements
        for n in range(p.stop_rank - p.first_rank)
    ]
    return validate_and_group_bins(placements, plan.capacity)


@cache
def fewest_bins(lengths, capacity):
    if not lengths:
        return 0
    other_indices = range(1, len(lengths))
    return 1 + min(
        fewest_bins(
            tuple(lengths[i] for i in other_indices if i not in subset), capacity
        )
        for size in range(len(lengths))
        for subset in combinations(other_indices, size)
        if lengths[0] + sum(lengths[i] for i in subset) <= capacity
    )


def compute_best_fit_loads(lengths, capacity):
    loads = []
    for length in sorted(lengths, reverse=True):
        if candidates := [load for load in loads if load + length <= capacity]:
            loads[loads.index(max(candidates))] += length
        else:
            loads.append(length)
    return sorted(loads)


def test_chunks_match_reference_tokenizer_and_pack_no_worse_than_best_fit(
    spark, tables
):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.PACKING_TOKENIZER))
    expected = Counter()
    for doc_id, text in tables.docs:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for chunk_index, start in enumerate(range(0, len(token_ids), 4096)):
            chunk = token_ids[start : start + 4096]
            expected[
                doc_id, chunk_index, start, len(chunk), zlib.crc32(chunk.tobytes())
            ] += 1
    rows = queries.best_fit_packing(spark, tables.folder).collect()
    assert Counter(row[:5] for row in rows) == expected
    sequences = validate_and_group_bins(
        [(row.sequence_id, row.offset, row.length) for row in rows], 4096
    )
    assert len(sequences) <= len(
        compute_best_fit_loads([row.length for row in rows], 4096)
    )


@settings(deadline=None, max_examples=300)
@given(st.lists(st.integers(3, 20), max_size=9))
def test_fixed_bins_preserve_optimal_bin_count(lengths):
    plan = PackingPlan(Counter(lengths), 24)
    remaining = tuple(sorted(sum(get_plan_bins(plan)[plan.fixed_bins :], [])))
    assert plan.fixed_bins + fewest_bins(remaining, 24) == fewest_bins(
        tuple(sorted(lengths)), 24
    )


@settings(deadline=None)
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 25)))
def test_remaining_bins_match_best_fit_decreasing(histogram):
    plan = PackingPlan(histogram, 40)
    bins = get_plan_bins(plan)
    assert Counter(sum(bins, [])) == histogram and len(bins) == plan.bin_count
    remaining_bins = bins[plan.fixed_bins :]
    assert sorted(map(sum, remaining_bins)) == compute_best_fit_loads(
        sum(remaining_bins, []), 40
    )


@pytest.mark.parametrize(
    "lengths, expected",
    [
        ([90, 20], [90]),
        ([60, 40, 5, 5, 5], [60, 40]),
        ([60, 35, 30], [60, 35]),
        ([60, 38, 20, 15], [60, 38]),
        ([50, 30, 25, 18], [50, 30, 18]),
        ([50, 30, 25, 24], None),
        ([50, 30, 5, 5, 5], None),
    ],
)
def test_bin_is_fixed_only_if_dominant(lengths, expected):
    assert (
        find_dominant_bin(np.bincount(lengths, minlength=101), lengths[0]) == expected
    )


def test_plan_size_is_bounded_for_a_trillion_chunks():
    histogram = {length: 10**12 // (length + 200) for length in range(1, 4097)}
    plan = PackingPlan(histogram, 4096)
    assert len(plan.placements) < 10 * 4096
    assert (
        plan.bin_count
        < 1.001 * sum(n * length for length, n in histogram.items()) / 4096
    )


def test_packed_sequences_round_trip_to_original_texts(spark):
    path = resolve_tokenizer_path(queries.COUNTING_TOKENIZER)
    texts = {n: prose(n, 3 * n) for n in range(20)}
    chunks_df = tokenize_and_chunk(
        documents(spark, texts.items()), path, capacity=32, end_id=50256
    )
    packed_df = pack_chunks(chunks_df, 32)
    sequences = {
        row[0]: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(packed_df).collect()
    }
    tokens_by_doc = defaultdict(list)
    for row in packed_df.orderBy("piece").collect():
        tokens_by_doc[row.doc_id] += sequences[row.sequence_id][row.offset :][
            : row.length
        ].tolist()
    decode = Tokenizer.from_file(path).decode
    assert {doc_id: decode(tokens) for doc_id, tokens in tokens_by_doc.items()} == texts


def test_tie_breaking_is_independent_of_partitioning(spark, as_if_large):
    def run_packing(session, num_partitions):
        columns = [
            "id AS doc_id",
            "0 AS piece",
            "if(id % 3 = 0, 7, id % 19 + 1) AS length",
        ]
        return collect_multiset(
            pack_chunks(
                session.range(0, 600, 1, num_partitions).selectExpr(*columns), 20
            )
        )

    assert run_packing(spark, 1) == run_packing(as_if_large, 5)


def test_rejects_chunk_exceeding_capacity(spark):
    with pytest.raises(ValueError, match="1 pieces"):
        pack_chunks(spark.sql("SELECT 1 AS doc_id, 0 AS piece, 21 AS length"), 20)
