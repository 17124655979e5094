"""Quality filters for documents that are short, repetitive or per-language perplexity outliers."""

import operator
from dataclasses import dataclass
from functools import partial
from itertools import zip_longest

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    exp,
    greatest,
    lit,
    log,
    percentile,
    pmod,
    struct,
)

from rowtide.llm.arrays import (
    sizes_to_offsets,
    from_binary_array,
    splitmix64,
    count_occurrences,
    segment_ids,
    factorize_rows,
    segment_sums,
)
from rowtide.llm.corpus import (
    keyed,
    map_text_batches,
    merge_passes,
    format_report,
    stored,
    temporary_store,
)
from rowtide.llm.kneser_ney import KneserNeyModel, ModelShard
from rowtide.llm.word_blocks import build_word_blocks
from rowtide.llm.word_model import FOLD_IDS, score_blocks
from rowtide.llm.words import Words, tokenize
from rowtide.operators.skew import lookup_join

SYMBOLS = b"#*$%&|<>"
_METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "log_probability double, family long"
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds and model settings for `apply_quality_rules`.

    Attributes:
        min_words: Minimum word count, splitting on ASCII whitespace.
        repeat_window: A word is repeated if it is part of an n-gram of this length that occurs more
            than once in the text.
        max_repeat_percent: Maximum percentage of repeated words.
        order: The n-gram order of the language models.
        word_share: See `KneserNeyModel.fit`. Does not apply to the full-vocabulary model.
        part_ngrams: See `KneserNeyModel.parts` and `score_out_of_fold`. Does not affect results.
        fence: How many interquartile ranges a language's bounds extend beyond the quartiles of its
            log perplexities. Unlike a fixed percentile, this rejects nothing from a clean corpus.
        min_margin: Minimum factor by which the bounds extend beyond the quartiles, however similar
            the documents are.
    """

    min_words: int = 50
    repeat_window: int = 3
    max_repeat_percent: int = 50
    order: int = 3
    word_share: float = 1 / 2048
    part_ngrams: int = 2**22
    fence: float = 3.0
    min_margin: float = 1.5


def apply_quality_rules(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute quality metrics and flag documents that pass the base rules and perplexity bounds.

    All of `docs` are split into two folds, each scored by a model trained on the other. Duplicates
    and near-duplicates share a fold, so they cannot leak into training and lower the perplexity.

    Text below its language's lower bound is too predictable, like menus and spam; text above the
    upper bound is noise. Bounds are inclusive and computed per fold and `lang` from the documents
    that pass the base rules, counting each near-duplicate cluster once.

    Two models are used. `perplexity` measures a text's structure, using frequent words and the
    shapes of all other words. `word_perplexity` uses the full vocabulary, so it detects garbled and
    unlikely words. It has no lower bound, as a low value indicates passages shared across folds.

    Null or empty text has no words and fails the base rules. A null `lang` is treated as a separate
    language. Rows are not deduplicated: each is counted and gets its own result.

    Returns:
        `doc_id`, `lang`, `n_words`, `word_chars` (code points in words), `n_symbols` (any of
        `SYMBOLS`), `n_dup_lines` (non-blank lines that duplicate an earlier one), `n_repeat_words`,
        `base_failed`, `perplexity`, `min_perplexity` and `max_perplexity` (null if the whole
        language fails the base rules), `word_perplexity`, `max_word_perplexity`, `kept` and `doc_key`.
    """
    keyed_docs = keyed(docs, "lang")
    with temporary_store(docs.sparkSession) as store:
        blocks = build_word_blocks(keyed_docs.drop("lang"), _assign_fold, store)
        # Run this before materialising anything else: it needs the most disk space, then frees it.
        word_scores = score_blocks(blocks, rules.order, rules.part_ngrams)
        training_sets = (blocks.filter(col("half") != fold) for fold in FOLD_IDS)
        models = [
            KneserNeyModel.fit_blocks(train_blocks, rules.order, rules.word_share)
            for train_blocks in training_sets
        ]
    passes = [
        map_text_batches(
            keyed_docs,
            partial(_compute_metrics, models=shards, window=rules.repeat_window),
            _METRICS_SCHEMA,
        )
        for shards in zip_longest(*(model.parts(rules.part_ngrams) for model in models))
    ]
    n_words = col("n_words")
    is_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    derived_columns = {
        "base_failed": (n_words < rules.min_words) | is_repetitive,
        "perplexity": exp(-col("log_probability") / (n_words + 1)),
        "word_perplexity": exp(-col("word_log_probability") / (n_words + 1)),
        "peers": struct("lang", pmod("family", lit(len(FOLD_IDS))).alias("half")),
    }
    metrics = merge_passes(passes, "log_probability", operator.add)
    metrics = metrics.join(word_scores.dropDuplicates(["doc_key"]), "doc_key")
    metrics = stored(metrics.withColumns(derived_columns).drop("log_probability"))

    with_bounds = lookup_join(
        metrics, stored(_compute_iqr_bounds(metrics, rules)), ["peers"]
    )
    in_bounds = col("perplexity").between(col("min_perplexity"), col("max_perplexity"))
    in_bounds &= col("word_perplexity") <= col("max_word_perplexity")
    flagged = with_bounds.withColumn("kept", ~col("base_failed") & in_bounds)
    return format_report(flagged.drop("peers", "family", "word_log_probability"))


def compute_minhash(texts: pa.Array) -> np.ndarray:
    """Return the MinHash of each text's 16-byte shingles, which near-duplicates likely share."""
    data, sizes = from_binary_array(texts, np.uint8)
    uint64_windows = np.ndarray(len(data) + 9, "<u8", np.pad(data, (0, 16)), strides=1)
    multiplier_a, multiplier_b = splitmix64(np.arange(2)) | 1
    hashes = uint64_windows[:-8] * multiplier_a
    hashes += uint64_windows[8:] * multiplier_b
    starts = sizes_to_offsets(sizes)[:-1]
    shingle_counts = np.maximum(sizes - 15, 0)
    min_hashes = np.minimum.reduceat(
        hashes, np.column_stack([starts, starts + shingle_counts]).ravel()
    )[::2]
    return splitmix64(min_hashes * (shingle_counts > 0)).view(np.int64)


def _assign_fold(texts: pa.Array) -> np.ndarray:
    return compute_minhash(texts) % len(FOLD_IDS)


def _compute_iqr_bounds(metrics: DataFrame, rules: QualityRules) -> DataFrame:
    """Compute the perplexity bounds for each language and fold (`peers`).

    Values are rounded so that the exact percentile aggregation only holds a small histogram.
    """
    passing = metrics.filter(~col("base_failed"))
    cluster_means = passing.groupBy("peers", "family").agg(
        avg(log("perplexity")).alias("form"),
        avg(-col("word_log_probability") / (col("n_words") + 1)).alias("words"),
    )

    def compute_bounds(column: str) -> tuple[Column, Column]:
        quartiles = percentile(F.round(column, 3), [0.25, 0.75])
        q1, q3 = quartiles[0], quartiles[1]
        margin = greatest(exp(rules.fence * (q3 - q1)), lit(rules.min_margin))
        return exp(q1) / margin, exp(q3) * margin

    (min_perplexity, max_perplexity), (_, max_word_perplexity) = compute_bounds(
        "form"
    ), compute_bounds("words")
    return cluster_means.groupBy("peers").agg(
        min_perplexity.alias("min_perplexity"),
        max_perplexity.alias("max_perplexity"),
        max_word_perplexity.alias("max_word_perplexity"),
    )


def _compute_metrics(
    texts: pa.Array, models: tuple[ModelShard | None, ...], window: int
) -> list:
    words = tokenize(texts)
    minhashes = compute_minhash(texts)
    log_probabilities = np.zeros(len(texts))
    for fold, model in zip(FOLD_IDS, models):
        if model:
            in_fold = minhashes % len(FOLD_IDS) == fold
            fold_words = Words(
                words.values.filter(np.repeat(in_fold, words.sizes)),
                words.sizes[in_fold],
            )
            log_probabilities[in_fold] = model.log_probabilities(fold_words)
    data, sizes = from_binary_array(texts, np.uint8)
    symbol_mask = data.tobytes().translate(
        bytes(byte in SYMBOLS for byte in range(256))
    )
    return [
        words.sizes,
        segment_sums(pc.utf8_length(words.values).to_numpy(), words.sizes),
        segment_sums(np.frombuffer(symbol_mask, bool), sizes),
        _count_duplicate_lines(texts),
        _count_repeated_words(words, window),
        log_probabilities,
        minhashes,
    ]


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines_per_doc = pc.split_pattern(texts, "\n")
    lines = lines_per_doc.flatten()
    is_non_blank = pc.binary_length(pc.ascii_trim_whitespace(lines)).to_numpy() > 0
    doc_indices = lines_per_doc.value_parent_indices().to_numpy()[is_non_blank]
    codes = factorize_rows(
        [doc_indices, lines.dictionary_encode().indices.to_numpy()[is_non_blank]]
    )
    _, first_indices = np.unique(codes, return_index=True)
    return np.bincount(np.delete(doc_indices, first_indices), minlength=len(texts))


def _count_repeated_words(words: Words, window: int) -> np.ndarray:
    word_ids = words.values.dictionary_encode().indices.to_numpy()
    doc_indices = segment_ids(words.sizes)
    end_doc_indices = doc_indices[window - 1 :]
    starts = np.flatnonzero(doc_indices[: len(end_doc_indices)] == end_doc_indices)
    codes = factorize_rows(
        [doc_indices[starts], *(word_ids[starts + offset] for offset in range(window))]
    )
    repeated_starts = starts[count_occurrences(codes) > 1]
    is_repeated = np.zeros(len(word_ids), bool)
    for offset in range(window):
        is_repeated[repeated_starts + offset] = True
    return segment_sums(is_repeated, words.sizes)
