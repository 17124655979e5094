"""Corpus-wide removal of exact and near-duplicate lines, using only built-in Spark functions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_set,
    count,
    inline,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from rowtide.llm.corpus import (
    Materializer,
    broadcast_if_small,
    doc_key,
    stored,
    temporary_store,
)
from rowtide.llm.expressions import let
from rowtide.llm.similar_lines import (
    LineSimilarity,
    find_similar_line_edges,
    normalise_lines,
)
from rowtide.operators.components import connected_components
from rowtide.operators.sizes import ensure_parallelism
from rowtide.operators.skew import lookup_join


def dedup_lines(
    docs: DataFrame, similarity: LineSimilarity = LineSimilarity()
) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence in each connected component of similar lines.

    Texts are split on line feeds, and lines are compared ignoring case, whitespace and
    punctuation. The first occurrence is the earliest line in the document with the lowest
    `doc_id` (nulls first, ties broken by text hash). Lines with no words are always kept.

    Every row is returned, even if all its lines are removed. Texts with no removed lines,
    including nulls, are unchanged. Identical rows count as one document and get the same result.

    Returns:
        The columns of `docs` with the deduplicated `text`, followed by `n_lines` (the original
        line count, 0 for a null text) and `removed_lines` (zero-based line numbers). These two
        overwrite any existing columns with the same names.
    """
    keyed_df = docs.select(doc_key().alias("doc_key"), struct("*").alias("row"))
    text = col("row.text")
    removed_lines = col("removed_lines")
    with temporary_store(docs.sparkSession) as materialize:
        removals_df = stored(_find_duplicate_lines(docs, similarity, materialize))
    keyed_df = keyed_df.join(
        broadcast_if_small(removals_df, 2 + size(removed_lines)), "doc_key", "left"
    )

    def rebuild_text(lines: Column) -> Column:
        retained_indices = array_except(
            sequence(lit(0), size(lines) - 1), removed_lines
        )
        return array_join(transform(retained_indices, lambda i: lines[i]), "\n")

    deduped_text = when(removed_lines.isNull(), text).otherwise(
        let(split(text, "\n"), rebuild_text)
    )
    newline_count = octet_length(text) - octet_length(replace(text, lit("\n")))
    row = col("row").withField("text", deduped_text)
    row = row.withField("n_lines", coalesce(newline_count + 1, lit(0)))
    row = row.withField("removed_lines", coalesce(removed_lines, array()))
    return keyed_df.select(inline(array(row)))


def _find_duplicate_lines(
    docs: DataFrame, similarity: LineSimilarity, materialize: Materializer
) -> DataFrame:
    """Return `removed_lines` for each `doc_key` that has duplicate lines to remove."""
    exploded_lines = posexplode(split("text", "\n")).alias("number", "text")
    lines_df = (
        ensure_parallelism(docs)
        .select(doc_key().alias("doc_key"), "text")
        .select("doc_key", exploded_lines)
    )
    position = struct("doc_key", "number").alias("place")
    lines_df = lines_df.select(xxhash64("text").alias("hash"), position, "text")

    # Using the text as a grouping key rather than an aggregate avoids a sort-based aggregation.
    distinct_df = lines_df.groupBy("hash", "text").agg(count("*").alias("copies"))
    # Every phrase is shuffled with its line ID, and a sequential ID takes fewer bytes than a hash.
    distinct_df = materialize(
        normalise_lines(distinct_df).withColumn("line", monotonically_increasing_id())
    )
    edges_df = find_similar_line_edges(
        distinct_df.drop("hash"), similarity, materialize
    )
    components_df = materialize(connected_components(edges_df, materialize))

    # Only lines with exact or near duplicates are needed from here on. If there are too many to
    # broadcast, adaptive query execution splits the join's skewed partitions across tasks.
    components_df = broadcast_if_small(
        components_df.selectExpr("node AS line", "component"), lit(2)
    )
    groups_df = distinct_df.join(components_df, "line", "left").filter(
        "copies > 1 OR component IS NOT NULL"
    )
    groups_df = materialize(
        groups_df.select("hash", coalesce("component", "line").alias("group"))
    )
    occurrences_df = lines_df.join(broadcast_if_small(groups_df, lit(2)), "hash")
    occurrences_df = materialize(occurrences_df.select("place", "group"))
    first_seen_df = materialize(
        occurrences_df.groupBy("group").agg(F.min("place").alias("first"))
    )
    duplicates_df = _skew_aware_join(
        occurrences_df, first_seen_df, "group", "inner", width=4
    ).filter("place != first")
    removed_lines = sort_array(collect_set("number")).alias("removed_lines")
    return duplicates_df.select("place.*").groupBy("doc_key").agg(removed_lines)


def _skew_aware_join(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str, width: int
) -> DataFrame:
    """Join to a materialized `lookup_df`, broadcasting it if small and salting hot keys otherwise.

    `width` is the number of numeric values per row of `lookup_df`, used to estimate its size.
    """
    hinted_df = broadcast_if_small(lookup_df, lit(width))
    return (
        lookup_join(df, lookup_df, [key], how)
        if hinted_df is lookup_df
        else df.join(hinted_df, key, how)
    )
