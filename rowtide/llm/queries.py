"""Queries that run each operator with its production settings on a directory of Parquet tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    col,
    concat,
    crc32,
    lower,
    lpad,
    sha2,
    size,
    when,
)

from rowtide.llm.byte_pairs import resolve_tokenizer_path
from rowtide.llm.decontamination import find_contamination
from rowtide.llm.license_signatures import BASE_LABELS
from rowtide.llm.licenses import scan_licenses
from rowtide.llm.line_dedup import dedup_lines
from rowtide.llm.lm_scoring import score_documents
from rowtide.llm.packing import tokenize_and_chunk, pack_chunks
from rowtide.llm.quality_classifier import QualityClassifier
from rowtide.llm.quality_rules import apply_quality_rules
from rowtide.llm.simhash import cluster_by_simhash
from rowtide.llm.token_counts import count_tokens

COUNTING_TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 512
PACKING_TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
END_ID = 1
SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 2
WINDOW_WORDS = 10
FOLDS, HELD_OUT_FOLD = 7, 2
JUNK, TOXIC, GOOD = GRADES = range(3)


def read_table(spark: SparkSession, sf_dir: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the bytes and tokens in each document and flag those that exceed `TOKEN_LIMIT`."""
    counts = count_tokens(
        read_table(spark, sf_dir), resolve_tokenizer_path(COUNTING_TOKENIZER)
    )
    over_limit = (col("n_tokens") > TOKEN_LIMIT).alias("over_limit")
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit, "n_whole")


def simhash_near_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's fingerprint and the minimum ID in its near-duplicate cluster."""
    clusters = cluster_by_simhash(
        read_table(spark, sf_dir), SHINGLE_WORDS, MAX_HAMMING_DISTANCE
    )
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    return clusters.select("doc_id", fingerprint_hex, "component_id")


def benchmark_decontamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report how many words of each document overlap the benchmark, and which items they match."""
    benchmark = read_table(spark, sf_dir, "benchmark")
    return find_contamination(
        read_table(spark, sf_dir), benchmark, WINDOW_WORDS
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


_WORDS_SQL = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""
BENCHMARK_HITS_SQL = f"""
    WITH docs AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
    items AS (SELECT item_id::VARCHAR AS item, {_WORDS_SQL} AS words FROM benchmark),
    windows AS (
        SELECT item, least(len(words), 10) AS size,
            unnest([words[i : i + 9] FOR i IN range(1, greatest(len(words) - 8, 2))]) AS passage
        FROM items WHERE len(words) > 0),
    stretches AS (
        SELECT doc_id, unnest(range(1, len(words) - size + 2)) AS start,
            unnest([words[i : i + size - 1] FOR i IN range(1, len(words) - size + 2)]) AS passage
        FROM docs, (SELECT DISTINCT size FROM windows)),
    hits AS (
        SELECT doc_id, item, unnest(range(start, start + size)) AS word
        FROM stretches JOIN windows USING (passage))
    SELECT doc_id, len(words) AS n_words, count(DISTINCT word) AS n_hit,
        count(DISTINCT item) AS n_items,
        sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
        n_hit > 0 AS contaminated
    FROM docs LEFT JOIN hits USING (doc_id) GROUP BY 1, 2"""


def best_fit_packing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack document chunks into training sequences and return each one's position and checksum."""
    return pack_chunks(
        chunk_with_checksums(read_table(spark, sf_dir)).drop("ids"), SEQUENCE_TOKENS
    )


def chunk_with_checksums(docs: DataFrame) -> DataFrame:
    """Tokenize and chunk documents for packing, adding a checksum of `ids` as `ids_crc32`."""
    chunks = tokenize_and_chunk(
        docs, resolve_tokenizer_path(PACKING_TOKENIZER), SEQUENCE_TOKENS, END_ID
    )
    return chunks.withColumn("ids_crc32", crc32("ids"))


def quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts, perplexity and filter result."""
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    perplexity_cols = ["lang", "perplexity", "min_perplexity", "max_perplexity"]
    perplexity_cols += ["word_perplexity", "max_word_perplexity"]
    results = apply_quality_rules(read_table(spark, sf_dir))
    return results.select(
        "doc_id", *count_cols, "base_failed", "kept", *perplexity_cols
    )


def license_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's license labels. Base phrases count even inside a longer statement."""
    base_detections = F.filter(
        "detections", lambda detection: detection["label"].isin(*BASE_LABELS)
    )
    scanned = scan_licenses(read_table(spark, sf_dir)).withColumn(
        "base", base_detections
    )

    def format_labels(labels: Column) -> Column:
        return array_join(array_sort(array_distinct(labels)), ",")

    return scanned.select(
        "doc_id",
        "n_words",
        size("base").cast("long").alias("n_base"),
        array_min("base.word").cast("long").alias("first_word"),
        array_max("base.word").cast("long").alias("last_word"),
        format_labels(col("base.label")).alias("base_labels"),
        format_labels(concat("base.label", "labels")).alias("labels"),
        "score",
    )


def lm_scoring(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's log10 probability under models trained with one fold held out."""
    return score_documents(read_table(spark, sf_dir), training=~_is_held_out()).select(
        "doc_id",
        (~col("training")).alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        col("unigram_score").alias("base_score"),
        "score",
    )


def line_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of earlier lines from each document."""
    deduplicated = dedup_lines(read_table(spark, sf_dir).select("doc_id", "text"))
    n_removed = size("removed_lines").alias("n_removed")
    return deduplicated.select("doc_id", "text", "n_lines", n_removed)


def quality_classifier(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's expected grade and whether its probability of `GOOD` exceeds 0.5.

    The labels map to three grades: junk, well written but toxic, and good. One fold's labels are
    held out, so the result also shows how well the model generalises to unseen documents.
    """
    docs = read_table(spark, sf_dir)
    quality, toxic = col("quality"), col("toxic")
    well_written_grade = when(toxic == 1, TOXIC).when(toxic == 0, GOOD)
    grade = (
        when(quality == 0, JUNK).when(quality == 1, well_written_grade).alias("grade")
    )
    train_labels = (
        read_table(spark, sf_dir, "labels")
        .filter(~_is_held_out())
        .select("doc_id", grade)
    )
    predictions = QualityClassifier.fit(docs, train_labels, len(GRADES)).grade(docs)
    tail_probs = col("tail_probabilities")
    return predictions.select(
        "doc_id",
        "score",
        "expected_grade",
        tail_probs[TOXIC].alias("p_well_written"),
        tail_probs[GOOD].alias("p_good"),
        (tail_probs[GOOD] > 0.5).alias("kept"),
        _is_held_out().alias("held_out"),
    )


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % FOLDS).eqNullSafe(HELD_OUT_FOLD)
