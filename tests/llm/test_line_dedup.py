import random
from collections import Counter, defaultdict
from itertools import combinations
from unicodedata import category

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import array_except, array_remove, col, raise_error, when

from rowtide.llm import queries, similar_lines
from rowtide.llm.corpus import stored
from rowtide.llm.line_dedup import dedup_lines
from rowtide.llm.similar_lines import (
    LineSimilarity,
    fingerprint_lines,
    shingle_blocking_keys,
    build_candidate_buckets,
    split_by_rare_words,
    within_edits,
)
from tests.llm.corpus import (
    read_column_names,
    documents,
    find_connected_components,
    prose,
    uses_python_udf,
    list_checkpoint_files,
)


def normalise_line(line):
    return tuple(
        "".join(c if category(c)[0] in "LMN" else " " for c in line.lower()).split()
    )


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, start=1):
        prev_row, row = row, [i]
        for j, y in enumerate(b):
            row.append(min(prev_row[j] + (x != y), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


def are_similar(line, other):
    a, b = normalise_line(line), normalise_line(other)
    return 5 * edit_distance(a, b) <= max(len(a), len(b))


def apply_random_edits(line, rng, n_edits):
    words = line.split()
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = [
            f"w{rng.randrange(1000)}"
        ] * rng.randint(0, 1)
    return " ".join(words)


def compute_fingerprints(spark, lines):
    lines_df = documents(spark, enumerate(lines)).selectExpr("doc_id AS line", "text")
    return dict(fingerprint_lines(lines_df).select("line", "mask").collect())


def compute_refined_buckets(spark, lines):
    """Put all lines in one bucket, split it by rare words and return each line's new buckets."""
    lines_df = documents(spark, enumerate(lines)).selectExpr("doc_id AS line", "text")
    members = lines_df.selectExpr("0L AS bucket", "line")
    buckets = defaultdict(set)
    for bucket, line in split_by_rare_words(
        members, lines_df, LineSimilarity()
    ).collect():
        buckets[line].add(bucket)
    return buckets


def test_output_has_no_duplicates_and_removed_lines_have_a_similar_line(spark, tables):
    result = queries.line_dedup(spark, tables.folder)
    rows = result.collect()
    assert not uses_python_udf(result)
    assert Counter(row.doc_id for row in rows) == Counter(
        doc_id for doc_id, _ in tables.docs
    )

    def extract_lines(texts):
        return [
            normalise_line(line) for text in texts for line in (text or "").split("\n")
        ]

    output_lines = [
        line for line in extract_lines(row.text for row in set(rows)) if line
    ]
    assert len(output_lines) == len(set(output_lines))
    input_words = {
        line: set(line)
        for line in extract_lines(text for _, text in tables.docs)
        if line
    }
    for removed in input_words.keys() - set(output_lines):
        words = input_words[removed]
        assert any(
            len(words & other) >= 0.6 * len(words)
            for k, other in input_words.items()
            if k != removed
        )


def test_keeps_first_occurrence_and_preserves_other_content(spark):
    rows = [
        (2, "Home | About\nOwn words\n\n---\nown   WORDS!", "en"),
        (1, "First\r\nhome, about\n\n---", None),
        (3, "HOME ABOUT", "de"),
        (4, None, "en"),
        (5, "Twice\ntwice", "en"),
        (5, "Twice\ntwice", "en"),
    ]
    result = dedup_lines(documents(spark, rows, clashing=True))
    columns = ["doc_id", "text", "lang", "n_lines", "removed_lines", "doc_key"]
    assert result.select(columns).orderBy("doc_id").collect() == [
        (1, "First\r\nhome, about\n\n---", None, 4, [], "clash"),
        (2, "Own words\n\n---", "en", 5, [0, 4], "clash"),
        (3, "", "de", 1, [0], "clash"),
        (4, None, "en", 0, [], "clash"),
        *[(5, "Twice", "en", 2, [1], "clash")] * 2,
    ]


@pytest.mark.parametrize("few_strays", [3, 1000])
def test_clusters_match_all_pairs_comparison_with_skewed_buckets(
    as_if_large, monkeypatch, few_strays
):
    monkeypatch.setattr("rowtide.llm.corpus._BROADCAST_NUMBERS", 0)
    monkeypatch.setattr("rowtide.llm.similar_lines._FEW_STRAYS", few_strays)
    rng = random.Random(0)
    lines = [
        apply_random_edits(prose(n % 2, 40), rng, rng.choice([0, 1, 1, 2, 5]))
        for n in range(120)
    ]
    # Reversing the words keeps the same fingerprint but exceeds the edit distance threshold.
    reversed_line = " ".join(prose(0, 40).split()[::-1])
    lines += [apply_random_edits(reversed_line, rng, n % 2) for n in range(12)] + [
        prose(n, 9) for n in range(10, 40)
    ]

    def has_edge(i, j):
        return are_similar(lines[i], lines[j])

    expected_ids = set(find_connected_components(range(len(lines)), has_edge).values())
    deduped = dedup_lines(documents(as_if_large, enumerate(lines))).filter("text != ''")
    assert {row.doc_id for row in deduped.collect()} == expected_ids
    assert {0, 1, 120} <= expected_ids and len(expected_ids) < len(set(lines)) - 30


def test_bucket_splitting_preserves_similar_pairs(spark):
    rng = random.Random(0)
    bases = [
        " ".join(rng.choices("abcdefgh", k=size)) for size in (4, 5, 9, 10, 14, 15, 20)
    ]
    lines = [
        apply_random_edits(base, rng, rng.randint(0, 3))
        for base in bases
        for _ in range(25)
    ]
    buckets = compute_refined_buckets(spark, lines)
    pairs = combinations(range(len(lines)), 2)
    similar_pairs = [(i, j) for i, j in pairs if are_similar(lines[i], lines[j])]
    assert len(similar_pairs) > 500 and all(
        buckets[i] & buckets[j] for i, j in similar_pairs
    )


def test_templated_lines_share_a_bucket_only_if_they_share_a_rare_word(spark):
    lines = [
        f"Posted by user{n} in forum{n // 3} on day{n // 5} with no reply"
        for n in range(600)
    ]
    sizes = Counter(
        bucket
        for buckets in compute_refined_buckets(spark, lines).values()
        for bucket in buckets
    )
    assert max(sizes.values()) == 5


def test_removes_lines_at_edit_threshold_and_keeps_lines_above_it(spark):
    rng, texts = random.Random(0), []
    for size in range(5, 85):
        words = [f"w{size}x{n}" for n in range(size)]
        positions = rng.sample(range(size), 2 * (size // 5) + 1)
        at_limit = [
            "new" if n in positions[: size // 5] else word
            for n, word in enumerate(words)
        ]
        over_limit = [
            "odd" if n in positions[size // 5 :] else word
            for n, word in enumerate(words)
        ]
        texts.append("\n".join(map(" ".join, (words, at_limit, over_limit))))
    rows = dedup_lines(documents(spark, enumerate(texts))).collect()
    assert [row.removed_lines for row in rows] == [[1]] * len(texts)


@pytest.mark.parametrize("percent", [30, 50, 67, 80, 100])
def test_similar_lines_always_share_a_blocking_key(spark, percent):
    rng = random.Random(0)
    bases = [prose(size, size) for size in (4, 5, 8, 9, 10, 14, 19)]
    lines = [
        apply_random_edits(base, rng, rng.randint(0, 3)).split()
        for base in bases
        for _ in range(25)
    ]
    df = spark.createDataFrame([(line,) for line in lines], "words array<string>")
    key_rows = df.select(
        shingle_blocking_keys(col("words"), LineSimilarity(percent / 100))
    ).collect()
    for (a, (keys_a,)), (b, (keys_b,)) in combinations(zip(lines, key_rows), 2):
        if not set(keys_a) & set(keys_b):
            assert 100 * edit_distance(a, b) > (100 - percent) * max(len(a), len(b))


@pytest.mark.parametrize("percent, most", [(80, 4), (80, 2), (75, 4), (30, 4)])
def test_similar_lines_share_a_rare_shingle_bucket(spark, monkeypatch, percent, most):
    monkeypatch.setattr("rowtide.llm.similar_lines._LEAST_PART_WORDS", 4000)
    rng = random.Random(0)
    similarity = LineSimilarity(percent / 100)
    bases = [prose(n, 4 + n % 40) for n in range(300)]
    pairs = [
        (base, apply_random_edits(base, rng, len(base.split()) // 4)) for base in bases
    ]
    lines = [normalise_line(line) for pair in pairs for line in pair]
    rows = [(n, " ".join(words), len(words), True) for n, words in enumerate(lines)]
    rows = stored(
        spark.createDataFrame(rows, "line long, text string, n_words int, asks boolean")
    )
    members = build_candidate_buckets(
        rows, similarity, similarity.phrase_width(most), stored
    )
    buckets = defaultdict(set)
    for bucket, line in members.select("bucket", "line").collect():
        buckets[line].add(bucket)
    for n in range(0, len(lines), 2):
        a, b = lines[n : n + 2]
        if not buckets[n] & buckets[n + 1]:
            assert 100 * edit_distance(a, b) > (100 - percent) * max(len(a), len(b))


def test_checkpoints_are_bounded_and_cleaned_up_when_lines_share_a_passage(
    spark, monkeypatch
):
    initial_files = list_checkpoint_files(spark)
    row_counts = []
    original_write = DataFrameWriter.parquet

    def write_and_count(writer, path):
        original_write(writer, path)
        row_counts.append(spark.read.schema("unread int").parquet(path).count())

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_count)
    monkeypatch.setattr("rowtide.llm.similar_lines._FEW_STRAYS", 8)
    lines = [f"{prose(n, 40 + n % 4)} {prose('quoted', 60)}" for n in range(200)]
    deduped = dedup_lines(
        documents(spark, enumerate([*lines, f"So {lines[7]}"]))
    ).filter("text != ''")
    assert {row.doc_id for row in deduped.collect()} == set(range(200))
    assert max(row_counts) <= sum(len(line.split()) for line in lines)
    assert read_column_names(list_checkpoint_files(spark) - initial_files) == {
        "doc_key",
        "removed_lines",
    }


def test_near_duplicates_dissimilar_to_pivot_avoid_all_pairs_comparison(
    spark, pairs_written
):
    passage = prose("quoted", 60)
    lines = [f"{passage} {prose('longer', 40)}"] * 2 + [
        f"{passage} w{n}" for n in range(250)
    ]
    deduped = dedup_lines(documents(spark, enumerate(lines))).filter("text != ''")
    assert {row.doc_id for row in deduped.collect()} == {0, 2}
    assert 0 < max(pairs_written) <= 25 * len(lines)


def test_finds_pairs_missed_by_initial_hubs(spark):
    # The two lines of a pair share no 4-gram except those common to all lines.
    passage = " ".join(f"p{n}" for n in range(20))
    lines = [
        " ".join(
            [
                passage,
                *(f"w{pair}x{n}" if n % 3 else f"{side}{pair}x{n}" for n in range(19)),
            ]
        )
        for pair in range(100)
        for side in "ab"
    ]
    deduped = dedup_lines(documents(spark, enumerate(lines))).filter("text != ''")
    assert {row.doc_id for row in deduped.collect()} == set(range(0, 200, 2))


def test_shared_shingles_match_reference_counts_without_sorting(
    as_if_large, monkeypatch
):
    monkeypatch.setattr(similar_lines, "_LEAST_PART_WORDS", 1000)
    monkeypatch.setattr(similar_lines, "_TASK_PHRASES", 3000, raising=False)
    rng = random.Random(0)
    plans = []
    shingle_counts = defaultdict(Counter)
    lines = [["hot"] * 4000] * 2 + [["own"] * 12, ["x"] * 12, list("axxxxbcd")]
    lines += [rng.choices("abcdefgh", k=rng.choice([4, 8, 12])) for _ in range(300)]
    for line, words in enumerate(lines):
        padded = (None, *words, None, None)
        for pos in range(len(words)):
            shingle_counts[padded[pos : pos + 4]][line] += pos % 4 == 1

    def record_plan_and_store(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return stored(df)

    rows = [(n, " ".join(words), len(words)) for n, words in enumerate(lines)]
    rows = stored(
        as_if_large.createDataFrame(rows, "line long, text string, n_words int")
    )
    actual = defaultdict(list)
    for row in similar_lines._find_shared_shingles(
        rows, LineSimilarity(), 4, record_plan_and_store
    ).collect():
        actual[row.bucket].append((row.line, row.pieces))
    expected = [
        counts.items()
        for counts in shingle_counts.values()
        if len(counts) > 1 and counts.total()
    ]
    assert sorted(map(sorted, actual.values())) == sorted(map(sorted, expected))
    assert len(plans) > 1 and not any("Sort" in plan for plan in plans)


def test_long_lines_with_different_words_are_pruned_before_edit_distance(
    spark, monkeypatch
):
    def guarded_within_edits(a, b, edits):
        dissimilar = F.size(array_except(a, b)) > 2 * edits + 1
        return when(dissimilar, raise_error("unlike lines")).otherwise(
            within_edits(a, b, edits)
        )

    def make_line(prefix, positions):
        return " ".join(f"{prefix if n in positions else 'w'}{n}" for n in range(1000))

    monkeypatch.setattr(similar_lines, "within_edits", guarded_within_edits)
    lines = [
        make_line("", ()),
        make_line("near", range(200)),
        make_line("far", range(200, 401)),
    ]
    lines += [make_line(prefix, range(600)) for prefix in "abcdef"]
    assert dedup_lines(
        documents(spark, [(1, "\n".join(lines))])
    ).first().removed_lines == [1]


@pytest.mark.parametrize("size", [50, 400])
def test_lines_with_different_word_frequencies_are_pruned_before_edit_distance(
    spark, monkeypatch, size
):
    def guarded_within_edits(a, b, edits):
        other_counts = [F.size(array_remove(words, "buy")) for words in (a, b)]
        dissimilar = F.abs(other_counts[0] - other_counts[1]) > edits
        return when(dissimilar, raise_error("unlike lines")).otherwise(
            within_edits(a, b, edits)
        )

    monkeypatch.setattr(similar_lines, "within_edits", guarded_within_edits)
    # Synthetic spam. The first two lines are at the edit threshold; later neighbours exceed it by one.
    buy_counts = [4 + n * (size // 5) + max(n - 1, 0) for n in range(4)]
    lines = [
        " ".join(["buy"] * count + ["now"] * (size - count)) for count in buy_counts
    ]
    assert dedup_lines(
        documents(spark, [(1, "\n".join(lines))])
    ).first().removed_lines == [1]


def test_fingerprint_word_counts_are_complete_or_null(spark):
    words = [f"w{n}" for n in range(100)]
    lines = [" ".join(words * 3), "w0 " * (2**15 - 1), "w0 " * 2**15, " ".join(words)]
    lines_df = documents(spark, enumerate(lines)).selectExpr("doc_id AS line", "text")
    counts = dict(fingerprint_lines(lines_df).select("line", "counts").collect())
    assert sum(counts[0]) == 300 and all(
        count and count % 3 == 0 for count in counts[0]
    )
    assert sorted(counts[1]) == [0] * 15 + [2**15 - 1]
    assert counts[2] is None and counts[3] is None


def test_normalise_lines_matches_reference_on_mixed_unicode(spark):
    rng = random.Random(0)
    # Random lines of letters, marks, digits, symbols and whitespace, including non-BMP characters.
    characters = "aZ7É\u0301²語𝐀   ,-_^]\\\t\r\x00\u00a0…😀"
    lines = [
        "".join(rng.choices(characters, k=rng.randint(0, 12))) for _ in range(3000)
    ]
    rows = similar_lines.normalise_lines(documents(spark, enumerate(lines))).collect()
    words_by_line = {
        n: words for n, line in enumerate(lines) if (words := normalise_line(line))
    }
    expected = {n: (" ".join(words), len(words)) for n, words in words_by_line.items()}
    assert {row.doc_id: (row.text, row.n_words) for row in rows} == expected


def test_fingerprint_sets_one_bit_per_word(spark):
    words = [f"w{n}" for n in range(400)]
    masks = compute_fingerprints(
        spark, [*words, "W0, w1 w1", " ".join(words[:127]), " ".join(words)]
    )
    bits = {
        n: {k for k in range(256) if mask[k // 64] >> k % 64 & 1}
        for n, mask in masks.items()
    }
    assert all(len(bits[n]) == 1 for n in range(400))
    for line, size in [(400, 2), (401, 127), (402, 400)]:
        assert bits[line] == set().union(*(bits[n] for n in range(size)))
    assert len(bits[402]) > 180


def test_within_edits_matches_reference_edit_distance(spark):
    rng = random.Random(0)

    def generate_codes():
        return rng.choices([0, 0xFEFF, 2**20 - 1], k=rng.randint(1, 9))

    cases = [
        (generate_codes(), generate_codes(), rng.randint(0, 5)) for _ in range(1500)
    ]
    df = spark.createDataFrame(cases, "a array<int>, b array<int>, edits int")
    rows = df.select(within_edits(col("a"), col("b"), col("edits"))).collect()
    assert [is_match for (is_match,) in rows] == [
        edit_distance(a, b) <= limit for a, b, limit in cases
    ]


def test_distinct_words_do_not_collide(spark):
    words = ["oren", "ñga", *(f"w{n}" for n in range(6000))]
    assert (
        dedup_lines(documents(spark, [(1, "\n".join(words))])).first().removed_lines
        == []
    )


def test_ignores_unicode_punctuation_and_whitespace(spark):
    expected_removed = {
        "Don't miss our offer\nDon’t miss our offer": [1],
        "Read more\nRead\u00a0more…\n«Read» — “more”": [1, 2],
        "你好，世界。\n你好 世界": [1],
        "café\ncafè\nकि\nकी\n…\n…": [],
    }
    rows = (
        dedup_lines(documents(spark, enumerate(expected_removed)))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.removed_lines for row in rows] == list(expected_removed.values())
