"""From raw documents to packed training sequences, in five stages.

    spark-submit corpus_pipeline.py TABLES OUTPUT

`TABLES` is a directory containing `documents.parquet` and `benchmark.parquet`. Each stage is
checkpointed as Parquet under `spark.checkpoint.dir` and read back by the next, so an executor
failure recomputes at most one stage. A checkpoint is deleted once the next stage is written.

All stages except the last return only `DOCUMENT_COLUMNS`. Every stage handles nulls in any column,
text of any length, duplicate rows and empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, size, struct, when

from rowtide.llm import queries
from rowtide.llm.corpus import (
    Materializer,
    doc_key,
    stored,
    temporary_store,
    exclude_documents,
)
from rowtide.llm.decontamination import find_contamination
from rowtide.llm.line_dedup import dedup_lines
from rowtide.llm.packing import pack_chunks
from rowtide.llm.quality_rules import apply_quality_rules
from rowtide.llm.simhash import cluster_by_simhash
from rowtide.session import create_session

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text.

    Duplicate rows are kept or dropped together.
    """
    return exclude_documents(
        docs.select(DOCUMENT_COLUMNS), apply_quality_rules(docs).filter("NOT kept")
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate lines and drop documents left with only whitespace as a result.

    `n_chars` is recomputed for modified text. Documents with no removed lines pass through
    unchanged, even if empty.
    """
    deduped_df = dedup_lines(docs.select(DOCUMENT_COLUMNS))
    is_modified = size("removed_lines") > 0
    deduped_df = deduped_df.withColumn(
        "n_chars", when(is_modified, length("text")).otherwise(col("n_chars"))
    )
    return deduped_df.filter(~is_modified | col("text").rlike(r"\S")).select(
        DOCUMENT_COLUMNS
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest ID in each near-duplicate cluster.

    Exact duplicate rows are also reduced to one. All documents without words form a single cluster.
    """
    docs = docs.select(DOCUMENT_COLUMNS)
    clusters_df = cluster_by_simhash(
        docs, queries.SHINGLE_WORDS, queries.MAX_HAMMING_DISTANCE
    )
    key_counts_df = clusters_df.groupBy("doc_key", "is_first").count()
    excluded_keys_df = stored(key_counts_df.filter("NOT is_first OR count > 1"))
    unique_df = exclude_documents(docs, excluded_keys_df)
    duplicate_keys_df = excluded_keys_df.filter("is_first")
    if duplicate_keys_df.isEmpty():
        return unique_df
    duplicates_df = docs.withColumn("doc_key", doc_key()).join(
        duplicate_keys_df, "doc_key", "left_semi"
    )
    deduped_df = duplicates_df.groupBy("doc_key").agg(
        F.min(struct(DOCUMENT_COLUMNS)).alias("row")
    )
    return unique_df.union(deduped_df.select("row.*"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage. Null or empty text never matches."""
    benchmark_df = queries.read_table(spark, sf_dir, "benchmark")
    contamination_df = find_contamination(docs, benchmark_df, queries.WINDOW_WORDS)
    return exclude_documents(
        docs.select(DOCUMENT_COLUMNS), contamination_df.filter("n_hit > 0")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each document's token `ids` into chunks and pack them into sequences.

    Empty text produces only the end token.
    """
    return pack_chunks(queries.chunk_with_checksums(docs), queries.SEQUENCE_TOKENS)


STAGES = [
    ("quality_rules", drop_low_quality),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all `STAGES` and return the packed chunks of the remaining documents."""

    def run_stages(stages: list, materializer: Materializer) -> DataFrame:
        if not stages:
            return queries.read_table(spark, sf_dir)
        *upstream_stages, (_, stage) = stages
        with temporary_store(spark) as temp_materializer:
            return materializer(
                stage(spark, run_stages(upstream_stages, temp_materializer), sf_dir)
            )

    return run_stages(STAGES, stored)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="a folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the result")
    arguments = parser.parse_args()
    run(create_session("corpus pipeline"), arguments.tables).write.parquet(
        arguments.output
    )
