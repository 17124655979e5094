"""License detection with prioritized signature rules, using only built-in Spark functions."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_max,
    array_sort,
    arrays_overlap,
    coalesce,
    col,
    concat,
    exists,
    explode,
    flatten,
    from_json,
    greatest,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from rowtide.llm.corpus import keyed, format_report
from rowtide.llm.expressions import let, matches, prefix_scan
from rowtide.llm.license_signatures import SIGNATURES, WORD_CHARACTER, LicenseSignature

_RULE_SCHEMA = "priority: int, label: string, confidence: double, keywords: array<string>, regex: string"


def scan_licenses(
    docs: DataFrame, signatures: Sequence[LicenseSignature] = SIGNATURES
) -> DataFrame:
    """Detect the license statements in each text, in a single pass without a shuffle.

    A signature's regex runs only on texts containing one of its keywords. A detection is
    suppressed if it is contained in another, such as "CC BY" in "CC BY-NC 4.0", or if it overlaps
    a higher-priority detection that is not itself contained in another. For identical spans, the
    signature listed first takes precedence.

    Null or empty texts have no detections and a score of zero. Each input row yields one result.

    Returns:
        `doc_id`, `n_words`, `detections` in text order, the sorted `labels` of unsuppressed
        detections, their maximum confidence as `score`, and `doc_key`. Each detection has a
        `label`, `confidence`, `priority` (0 is highest), `start` and exclusive `end` offsets in
        code points, the index of its first `word`, and a `suppressed` flag.
    """
    words = regexp_extract_all(lower("text"), lit(f"{WORD_CHARACTER}+"), 0)
    df = keyed(docs).withColumn("words", words)
    detections = let(_prefilter_rules(signatures, col("words")), _detect_licenses)
    # Wrap the detections in a generator so Spark evaluates them once rather than per reference.
    detections_col = explode(array(detections)).alias("detections")
    df = df.select(
        "doc_key", size("words").cast("long").alias("n_words"), detections_col
    )
    unsuppressed = F.filter("detections", lambda d: ~d["suppressed"])
    summary_cols = {
        "labels": array_sort(array_distinct(unsuppressed["label"])),
        "score": coalesce(array_max(unsuppressed["confidence"]), lit(0.0)),
    }
    return format_report(df.withColumns(summary_cols))


def _prefilter_rules(signatures: Sequence[LicenseSignature], words: Column) -> Column:
    """Return the rules that have at least one keyword in `words`."""
    rule_records = [
        {"priority": priority, "regex": signature.regex(), **signature._asdict()}
        for priority, signature in enumerate(signatures)
    ]
    rules = _typed_literal(rule_records, f"array<struct<{_RULE_SCHEMA}>>")
    keywords = sorted(
        {keyword for signature in signatures for keyword in signature.keywords}
    )

    def filter_rules(matched_keywords: Column) -> Column:
        candidates = F.filter(
            rules, lambda rule: arrays_overlap(rule["keywords"], matched_keywords)
        )
        return when(size(matched_keywords) > 0, candidates).otherwise(array())

    return let(
        array_intersect(words, _typed_literal(keywords, "array<string>")), filter_rules
    )


def _typed_literal(value: list, schema: str) -> Column:
    """Build a single literal from a list, since `lit` would create one expression per element."""
    return from_json(lit(json.dumps(value)), schema)


def _detect_licenses(rules: Column) -> Column:
    detections = sort_array(flatten(transform(rules, _match_rule)))
    return let(
        let(detections, _mark_contained),
        lambda marked: _suppress_overlaps(marked, size(rules)),
    )


def _match_rule(rule: Column) -> Column:
    """Return a rule's matches as structs that sort by start, descending length, then priority."""

    def count_words(text: Column) -> Column:
        return regexp_count(text, lit(f"{WORD_CHARACTER}+"))

    def build_detection(match: Column, words_before_gap: Column) -> Column:
        return struct(
            match["start"].alias("start"),
            (-match["end"]).alias("longest_first"),
            rule["priority"].alias("priority"),
            match["end"].alias("end"),
            (words_before_gap + count_words(match["gap"])).alias("word"),
            rule["label"].alias("label"),
            rule["confidence"].alias("confidence"),
        )

    def build_detections(found: Column) -> Column:
        word_counts = transform(
            found, lambda m: count_words(m["gap"]) + count_words(m["text"])
        )
        return let(
            prefix_scan(word_counts),
            lambda offsets: transform(
                found, lambda m, i: build_detection(m, offsets[i])
            ),
        )

    return let(matches(col("text"), rule["regex"]), build_detections)


def _mark_contained(found: Column) -> Column:
    """Suppress each sorted detection that is contained in an earlier one (ends at or before it)."""

    def mark_suppressed(max_ends: Column) -> Column:
        return transform(
            found, lambda d, i: d.withField("suppressed", d["end"] <= max_ends[i])
        )

    return let(prefix_scan(found["end"], greatest), mark_suppressed)


def _suppress_overlaps(found: Column, rule_count: Column) -> Column:
    """Among the non-contained detections, suppress those that overlap a higher-priority one.

    At most one detection per rule covers any position, so only `rule_count` neighbours on each
    side can overlap.
    """

    def resolve_overlaps(detections: Column) -> Column:
        def mark_suppressed(current: Column, i: Column) -> Column:
            def suppresses_current(other: Column) -> Column:
                overlaps = (other["start"] < current["end"]) & (
                    current["start"] < other["end"]
                )
                return overlaps & (other["priority"] < current["priority"])

            neighbours = F.slice(
                detections, greatest(i - rule_count, lit(0)) + 1, 2 * rule_count + 1
            )
            return current.withField(
                "suppressed", exists(neighbours, suppresses_current)
            )

        return transform(detections, mark_suppressed)

    contained = F.filter(found, lambda d: d["suppressed"])
    outermost = let(F.filter(found, lambda d: ~d["suppressed"]), resolve_overlaps)
    sorted_detections = sort_array(concat(contained, outermost))
    return transform(sorted_detections, lambda d: d.dropFields("longest_first"))
