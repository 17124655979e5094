import math
import random
from collections import Counter, defaultdict
from itertools import pairwise
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrameWriter

from rowtide.llm import queries
from rowtide.llm.kneser_ney import (
    END,
    START,
    SYMBOL_BITS,
    SymbolVocabulary,
    KneserNeyModel,
    estimate_discounts,
)
from rowtide.llm.quality_rules import QualityRules, apply_quality_rules
from rowtide.llm.word_model import score_out_of_fold
from rowtide.llm.words import tokenize
from tests.llm.corpus import (
    collect_multiset,
    read_column_names,
    documents,
    prose,
    list_checkpoint_files,
    spaced_words,
)

SAMPLE_TEXTS = [prose(n) for n in range(60)]


@pytest.fixture(scope="module")
def model(spark):
    return KneserNeyModel.fit(
        documents(spark, enumerate(SAMPLE_TEXTS)), order=3, word_share=1 / 1000
    )


def compute_reference_metrics(text):
    words = spaced_words(text)
    lines = [line for line in (text or "").split("\n") if spaced_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_words = len(
        {
            i + k
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for k in range(3)
        }
    )
    symbol_count = sum(map((text or "").count, "#*$%&|<>"))
    failed = len(words) < 50 or 100 * repeated_words > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        repeated_words,
        failed,
    )


def extract_trigrams(vocabulary, text):
    symbols = [
        START,
        START,
        *vocabulary.symbols(pa.array(text.split())).to_pylist(),
        END,
    ]
    return list(zip(symbols, symbols[1:], symbols[2:]))


def build_reference_model(vocabulary):
    counts = {
        3: Counter(
            ngram
            for text in SAMPLE_TEXTS
            for ngram in extract_trigrams(vocabulary, text)
        )
    }
    for order in (2, 1):
        counts[order] = Counter()
        for ngram, count in counts[order + 1].items():
            counts[order][ngram[1:]] += count if ngram[1] == START else 1
    discounts_by_order = {
        n: (0, *estimate_discounts(Counter(counts[n].values()))) for n in counts
    }
    counts_by_context = defaultdict(list)
    for ngram, count in (counts[1] + counts[2] + counts[3]).items():
        counts_by_context[ngram[:-1]].append(count)

    def probability(ngram):
        if not ngram:
            return 1 / vocabulary.size
        if not (context_counts := counts_by_context[ngram[:-1]]):
            return probability(ngram[1:])
        count = counts[len(ngram)][ngram]
        discounts = discounts_by_order[len(ngram)]
        backoff_mass = sum(discounts[min(c, 3)] for c in context_counts)
        return (
            count - discounts[min(count, 3)] + backoff_mass * probability(ngram[1:])
        ) / sum(context_counts)

    return probability


def test_base_metrics_match_reference(spark, tables):
    rows = queries.quality_rules(spark, tables.folder).collect()
    expected = Counter(
        (doc_id, *compute_reference_metrics(text)) for doc_id, text in tables.docs
    )
    assert Counter(row[:7] for row in rows) == expected
    for row in rows:
        in_bounds = (
            not row.base_failed
            and row.min_perplexity <= row.perplexity <= row.max_perplexity
        )
        assert row.kept is (
            in_bounds and row.word_perplexity <= row.max_word_perplexity
        )


def test_perplexity_bounds_keep_good_documents_and_reject_junk(spark, given):
    labels_df = queries.read_table(spark, given.folder, "labels")
    scored_df = queries.quality_rules(spark, given.folder).filter("NOT base_failed")
    counts = collect_multiset(scored_df.join(labels_df, "doc_id"), "quality", "kept")
    assert counts[1, False] <= 0.01 * counts[1, True]
    assert counts[0, True] <= 0.1 * counts[0, False]


def test_estimates_discounts_from_counts_of_counts():
    assert estimate_discounts({1: 100, 2: 50, 3: 25, 4: 10}) == pytest.approx(
        (0.5, 1.25, 2.2)
    )
    assert (
        estimate_discounts({1: 3})
        == estimate_discounts({1: 1, 2: 1, 3: 50, 4: 1})
        == (0.5, 1.0, 1.5)
    )


@pytest.mark.parametrize("max_ngrams", [10**6, 2000])
def test_scores_match_reference_kneser_ney(model, max_ngrams):
    vocabulary = SymbolVocabulary(model.words)
    shards = list(model.parts(max_ngrams))
    probability = build_reference_model(vocabulary)
    texts = [SAMPLE_TEXTS[0], prose("unseen"), "NEVER ## seen 1234 the the"]
    expected = [
        sum(math.log(probability(ngram)) for ngram in extract_trigrams(vocabulary, t))
        for t in texts
    ]
    actual = sum(shard.log_probabilities(tokenize(pa.array(texts))) for shard in shards)
    assert actual == pytest.approx(expected, rel=1e-6)
    assert (len(shards) > 1) == (max_ngrams == 2000)


def test_probabilities_sum_to_one_for_any_context(model):
    (shard,) = model.parts()
    the, of, rare = shard.alphabet.symbols(pa.array(["the", "of", "##"])).to_pylist()
    symbols = np.arange(END, END + shard.alphabet.size)
    for first, second in [(START, START), (of, the), (rare, the), (rare, rare)]:
        ngrams = (first << SYMBOL_BITS | second) << SYMBOL_BITS | symbols
        assert shard.probabilities(ngrams).sum() == pytest.approx(1, abs=1e-5)


def test_perplexity_bounds_are_computed_per_language(as_if_large):
    rng = random.Random(0)

    def generate_codes():
        return " ".join(str(rng.randrange(10**7, 10**8)) for _ in range(100))

    # The corrupted text is synthetic test data.
    noise = " ".join(
        "".join(rng.choices("aeXY7#.,", k=rng.randint(1, 9))) for _ in range(100)
    )
    rows = [(n, prose(n), "prose") for n in range(400)]
    rows += [(n, generate_codes(), "codes") for n in range(400, 440)]
    rows += [
        (440, generate_codes(), "prose"),
        (441, noise, "codes"),
        (442, prose(442), "codes"),
    ]
    rules = QualityRules(part_ngrams=6_000)
    rejected_df = apply_quality_rules(documents(as_if_large, rows), rules).filter(
        "NOT kept"
    )
    exceeds_max_df = rejected_df.selectExpr("doc_id", "perplexity > max_perplexity")
    assert dict(exceeds_max_df.collect()) == {440: False, 441: True, 442: True}


def test_handles_corpus_of_one_third_near_duplicates_and_one_third_junk(spark):
    menu = " | ".join(map(str, range(1000, 1080)))
    texts = [
        text for n in range(100) for text in (prose(n), f"{prose('copied')} {n}", menu)
    ]
    result_df = apply_quality_rules(documents(spark, enumerate(texts))).select(
        "doc_id", "kept"
    )
    assert dict(result_df.collect()) == {n: n % 3 < 2 for n in range(300)}


def score_with_word_model(training_texts, text):
    def word_trigrams(text):
        words = [None, None, *text.split(), ""]
        return list(zip(words, words[1:], words[2:]))

    counts = {
        3: Counter(g for doc in training_texts for g in word_trigrams(doc)),
        2: Counter(),
        1: Counter(),
    }
    for order in (2, 1):
        for ngram, count in counts[order + 1].items():
            counts[order][ngram[1:]] += count if ngram[1] is None else 1
    discounts_by_order = {
        n: (0, *estimate_discounts(Counter(counts[n].values()))) for n in counts
    }
    totals, backoff_mass = Counter(), Counter()
    for ngram, count in (counts[1] + counts[2] + counts[3]).items():
        totals[ngram[:-1]] += count
        backoff_mass[ngram[:-1]] += discounts_by_order[len(ngram)][min(count, 3)]
    bigram_counts = Counter(
        pair for (word,) in counts[1] for pair in pairwise(f" {word} ".encode())
    )
    prefix_counts = Counter(first for first, _ in bigram_counts.elements())

    def probability(ngram):
        byte_bigrams = pairwise(f" {ngram[-1]} ".encode())
        byte_probs = (
            (bigram_counts[a, b] + 1) / (prefix_counts[a] + 256)
            for a, b in byte_bigrams
        )
        backoff_prob = probability(ngram[1:]) if ngram[1:] else math.prod(byte_probs)
        count = counts[len(ngram)][ngram]
        context = ngram[:-1]
        weight = (
            count
            - discounts_by_order[len(ngram)][min(count, 3)]
            + backoff_mass[context] * backoff_prob
        )
        return weight / totals[context] if totals[context] else backoff_prob

    return sum(math.log(probability(ngram)) for ngram in word_trigrams(text))


def test_word_model_matches_reference_across_blocks_and_shards(spark):
    fold_0, fold_1 = SAMPLE_TEXTS[:20], [
        f"{SAMPLE_TEXTS[0]} ",
        prose("unseen"),
        "NEVER ## sé 1234 the the",
        "",
    ]
    docs_df = (
        documents(spark, enumerate(fold_0 + fold_1))
        .select("doc_id", "text")
        .repartition(3)
    )
    scores_df = score_out_of_fold(
        docs_df, lambda t: np.isin(t.to_pylist(), fold_1) * 1, 3, 2000
    )
    expected = [
        score_with_word_model(fold_0 if t in fold_1 else fold_1, t)
        for t in fold_0 + fold_1
    ]
    assert dict(scores_df.collect()) == pytest.approx(
        dict(enumerate(expected)), rel=1e-6
    )


def test_word_model_leaves_only_scores_on_disk(spark):
    existing_files = list_checkpoint_files(spark)
    docs_df = documents(spark, enumerate(SAMPLE_TEXTS)).select("doc_id", "text")
    scores_df = score_out_of_fold(docs_df, lambda texts: np.arange(len(texts)) % 2)
    assert scores_df.count() == len(SAMPLE_TEXTS)
    assert read_column_names(list_checkpoint_files(spark) - existing_files) == {
        "doc_id",
        "word_log_probability",
    }


def test_word_model_peak_disk_usage_is_under_half_of_input_size(spark, monkeypatch):
    existing_files = list_checkpoint_files(spark)
    disk_usage = []
    original_write = DataFrameWriter.parquet

    def write_and_record_size(writer, path):
        original_write(writer, path)
        disk_usage.append(
            sum(
                file.stat().st_size
                for file in list_checkpoint_files(spark) - existing_files
            )
        )

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_record_size)
    texts = [prose(n, 500) for n in range(600)]
    docs_df = documents(spark, enumerate(texts)).select("doc_id", "text").coalesce(1)
    assert score_out_of_fold(
        docs_df, lambda batch: np.arange(len(batch)) % 2
    ).count() == len(texts)
    assert max(disk_usage) < sum(map(len, texts)) / 2


def test_counts_above_uint8_range_do_not_overflow(spark):
    fold_0 = [
        " ".join(f"so it w{n} is" for n in range(size)) for size in (254, 255, 256, 700)
    ]
    fold_0 += [f"x{size} y{size} z{size} " * size for size in (254, 255, 256, 258)]
    fold_1 = [
        "so it w3 is so it is",
        "x254 y254 z254 x255 y255 z255 x256 y256 z256 x258 y258 z258",
    ]
    docs_df = documents(spark, enumerate(fold_0 + fold_1)).select("doc_id", "text")
    scores_df = score_out_of_fold(
        docs_df, lambda texts: np.isin(texts.to_pylist(), fold_1) * 1
    )
    expected = [
        score_with_word_model(fold_0 if t in fold_1 else fold_1, t)
        for t in fold_0 + fold_1
    ]
    assert dict(scores_df.collect()) == pytest.approx(
        dict(enumerate(expected)), rel=1e-6
    )


def test_frequent_words_are_exact_with_skewed_partitions(spark):
    texts = [
        "edge " * 37 + "below " * 36 + "rest " * 27,
        *["edge below " + "rest " * 98] * 3,
    ]
    docs_df = documents(spark, enumerate(texts)).repartitionByRange(4, "doc_id")
    assert KneserNeyModel.fit(docs_df, word_share=0.1).words == ["edge", "rest"]


def test_rejects_garbled_text_with_valid_word_shapes(spark, given):
    rng = random.Random(0)
    docs_df = queries.read_table(spark, given.folder)
    good_df = docs_df.join(queries.read_table(spark, given.folder, "labels"), "doc_id")
    good_df = good_df.filter(
        "quality = 1 AND lang = 'en' AND length(text) > 1500"
    ).orderBy("doc_id")
    counts = Counter(word for _, text in given.docs for word in spaced_words(text))
    frequency_threshold = counts.total() / 4096

    # The corrupted text is synthetic test data.
    def garble_if_rare(word):
        letters = (rng.choice(ascii_lowercase) if c.islower() else c for c in word)
        return word if counts[word] >= frequency_threshold else "".join(letters)

    texts = [
        " ".join(map(garble_if_rare, spaced_words(row.text)))
        for row in good_df.take(10)
    ]
    garbled_df = documents(spark, [(-1, text, "en") for text in texts])
    result_df = apply_quality_rules(docs_df.unionByName(garbled_df)).filter(
        "doc_id = -1"
    )
    assert collect_multiset(result_df, "base_failed", "kept") == {(False, False): 10}
