import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from rowtide.llm import queries
from rowtide.llm.lm_scoring import maximise_likelihood, score_documents
from tests.llm.corpus import documents, lower_ascii, prose, spaced_words


def tokenize(text):
    return [*spaced_words(lower_ascii(text)), None]


def counted(texts):
    """Return occurrence counts for all n-grams up to trigrams and for their contexts."""
    ngrams = [
        trigram[skip:]
        for text in texts
        for trigram in extract_trigrams(text)
        for skip in range(3)
    ]
    return Counter(ngrams), Counter(ngram[:-1] for ngram in ngrams)


def extract_trigrams(text):
    padded = [0, 0, *tokenize(text)]
    return list(zip(padded, padded[1:], padded[2:]))


def compute_token_estimates(text, ngram_counts, context_counts):
    """Yield each token's context-count bucket and its unigram, bigram and trigram probabilities."""
    for trigram in extract_trigrams(text):
        ngrams = [trigram[2:], trigram[1:], trigram]
        bucket = tuple(context_counts[ngram[:-1]].bit_length() for ngram in ngrams[1:])
        yield bucket, [
            ngram_counts[ngram] / max(context_counts[ngram[:-1]], 1) for ngram in ngrams
        ]


def compute_reference_scores(train_texts, texts):
    """Score texts by deleted interpolation in plain Python, using leave-one-out training counts."""
    uniform = 1 / (len({token for text in train_texts for token in tokenize(text)}) + 1)
    events = defaultdict(list)
    for n, text in enumerate(train_texts):
        for bucket, estimates in compute_token_estimates(
            text, *counted(train_texts[:n] + train_texts[n + 1 :])
        ):
            rounded = [p and 2 ** (round(2 * math.log2(p)) / 2) for p in estimates]
            events[bucket].append([uniform, *rounded])

    model = counted(train_texts)
    weights = {}
    scores = []
    for text in texts:
        scores.append(0)
        for bucket, estimates in compute_token_estimates(text, *model):
            if bucket not in weights:
                samples = np.reshape(events[bucket], (-1, 4))
                active_mask = np.sign([1, 1, *bucket])
                weights[bucket] = maximise_likelihood(
                    samples.T, np.ones(len(samples)), active_mask
                )
            scores[-1] += math.log10(weights[bucket] @ [uniform, *estimates])
    return scores


def test_base_scores_match_reference_unigram_model(spark, tables):
    def is_held_out(doc_id):
        return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 7 == 2

    counts = Counter(
        t for n, text in tables.docs if not is_held_out(n) for t in tokenize(text)
    )
    total, expected = counts.total(), []
    for doc_id, text in tables.docs:
        token_counts = [counts[token] for token in tokenize(text)]
        score = sum(
            math.log10((count + 1) / (total + len(counts) + 1))
            for count in token_counts
        )
        expected.append(
            (
                doc_id,
                is_held_out(doc_id),
                len(token_counts),
                sum(map(bool, token_counts)),
                total,
                score,
            )
        )
    rows = sorted(
        map(tuple, queries.lm_scoring(spark, tables.folder).collect()), key=str
    )
    expected.sort(key=str)
    assert [row[:5] for row in rows] == [row[:5] for row in expected]
    assert [row[5] for row in rows] == pytest.approx(
        [row[5] for row in expected], rel=1e-9
    )
    assert all(-math.inf < row[6] < 0 for row in rows)


@pytest.mark.parametrize("block_bytes, shard_tokens", [(2**20, 2**20), (900, 300)])
def test_scores_match_reference_deleted_interpolation(spark, block_bytes, shard_tokens):
    texts = [f"{prose(n % 4, 12)} {prose(n + 10, 50)}" for n in range(28)] + [
        "",
        "unheard of",
    ]
    docs = documents(spark, enumerate(texts))
    scores = score_documents(docs, col("doc_id") < 24, 3, block_bytes, shard_tokens)
    actual = [row.score for row in sorted(scores.collect())]
    assert actual == pytest.approx(
        compute_reference_scores(texts[:24], texts), rel=1e-6
    )


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, given):
    held_out = queries.lm_scoring(spark, given.folder).filter("held_out")
    model_score, unigram_score = held_out.groupBy().sum("score", "base_score").first()
    assert model_score > 0.95 * unigram_score


def test_expectation_maximisation_recovers_mixture_weights():
    estimates = np.array([[0.25] * 4, [0.7, 0.1, 0.1, 0.1], [0, 0, 0.5, 0.5], [0] * 4])
    counts = 10**7 * np.array([0.2, 0.5, 0.3, 0]) @ estimates
    weights = maximise_likelihood(estimates, counts, np.array([1, 1, 1, 0]))
    assert weights == pytest.approx([0.2, 0.5, 0.3, 0], abs=1e-3)


def test_scores_are_zero_without_training_rows(spark):
    scores = score_documents(
        documents(spark, [(1, "a b")]), lit(None).cast("boolean"), order=2
    )
    assert scores.drop("doc_key").collect() == [(1, False, 3, 0, 0, 0.0, 0.0)]
