"""Find near-duplicate lines using only built-in Spark functions."""

import math
import operator
import string
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_position,
    array_remove,
    bit_count,
    bit_xor,
    bitwise_not,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    decode,
    desc,
    explode,
    expr,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    lower,
    lpad,
    octet_length,
    pmod,
    posexplode,
    regexp_replace,
    replace,
    reverse,
    row_number,
    shiftleft,
    shiftright,
    size,
    split,
    struct,
    transform,
    trim,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from rowtide.llm.corpus import Materializer, broadcast_if_small, stored, temporary_store
from rowtide.llm.expressions import let, total
from rowtide.operators.components import connected_components
from rowtide.operators.skew import HotKeys, lookup_join

_WORD_CHARACTERS = r"\p{L}\p{M}\p{N}"
# Java regexes match explicitly listed characters in one lookup, but check categories sequentially.
_SEPARATOR_PATTERN = f"[^[ {string.ascii_lowercase}{string.digits}][{_WORD_CHARACTERS}]][^{_WORD_CHARACTERS}]*+"
# Long shingles rarely match by chance. Short ones give a line more ways to avoid common passages.
_LONG_PHRASE, _SHORT_PHRASE = 4, 2
# Shingles take twice the disk space of their source text, so they are shuffled in batches.
_MOST_PARTS, _LEAST_PART_WORDS = 2, 2**22
# Shingles per task. Each task holds the distinct segments among its shingles in memory.
_TASK_PHRASES = 2**20
_MASK_SIZE_LONGS = 4
# Lines long enough to allow more edits saturate their bitmasks, making that filter ineffective.
_MAX_MASK_EDITS = 32
# Pack several counters into each long so that each word updates fewer aggregates.
_COUNT_LONGS = 4
_COUNTS_IN_LONG = 4
_COUNT_BITS = 15
_LINE_SAMPLE_INTERVAL = 16
# Comparing up to this many masks with their whole bucket is cheaper than reshuffling its words.
_FEW_STRAYS = 256
# A few hubs connect most of a bucket's similar lines, leaving little work for later, larger passes.
_FIRST_HUBS, _HUB_GROWTH = 8, 64


@dataclass(frozen=True)
class LineSimilarity:
    """Similarity threshold for treating two lines as near duplicates.

    Attributes:
        min_similarity: Minimum edit similarity, defined as one minus the ratio of the word-level
            Levenshtein distance to the word count of the longer line.
    """

    min_similarity: float = 0.8

    def __post_init__(self):
        if not 0 < self.min_similarity <= 1:
            raise ValueError("min_similarity must be above 0 and at most 1")

    def allowed_edits(self, n_words: Column) -> Column:
        return floor(n_words * (1 - self.min_similarity) + 1e-9).cast("int")

    def phrase_width(self, max_width: int) -> int:
        """Return the largest width up to `max_width` that gives more segments than allowed edits."""
        valid_widths = (
            n
            for n in range(1, max_width + 1)
            if n * (1 - self.min_similarity) < 1 - 1e-6
        )
        return max(valid_widths, default=1)


def normalise_line(line: Column | str) -> Column:
    """Lowercase a line and join its runs of Unicode letters, marks and digits with spaces."""

    def collapse_spaces(text: Column) -> Column:
        return when(text.contains("  "), regexp_replace(text, "  +", " ")).otherwise(
            text
        )

    # Most words are already single-spaced, so replacing only other separators needs far fewer matches.
    return trim(
        let(regexp_replace(lower(line), _SEPARATOR_PATTERN, " "), collapse_spaces)
    )


def tokenize_line(line: Column | str) -> Column:
    """Split the output of `normalise_line` into an array of words."""
    return array_remove(split(normalise_line(line), " "), "")


def normalise_lines(lines: DataFrame) -> DataFrame:
    """Normalise `text`, drop lines without words and add `n_words`."""
    normalised_df = lines.withColumn(
        "text", explode(array(normalise_line("text")))
    ).filter("text != ''")
    n_spaces = octet_length("text") - octet_length(replace("text", lit(" ")))
    return normalised_df.withColumn("n_words", n_spaces + 1)


def fingerprint_lines(lines: DataFrame, are_normalised: bool = False) -> DataFrame:
    """Replace the `text` of distinct lines with `n_words` and a `mask` where each word sets a bit.

    An edit clears at most one bit and sets at most one, so masks give a lower bound on edit
    distance. The bound is weak for lines with far fewer set bits than words, such as repetitive
    ones. Those also get `counts`, a histogram of word hashes in which an edit decrements at most
    one bin, by one.
    """
    key_cols = [*lines.drop("text").columns, "n_words"]
    words = split("text", " ") if are_normalised else tokenize_line("text")
    df = lines.withColumn("words", explode(array(words))).drop("text")
    df = df.withColumn("n_words", size("words")).selectExpr(
        *key_cols, "explode(words) AS word"
    )
    df = df.select(
        *key_cols, pmod(xxhash64("word"), lit(64 * _MASK_SIZE_LONGS)).alias("bit")
    )
    mask_exprs = (
        f"bit_or(if(bit div 64 = {n}, 1L << int(bit % 64), 0L))"
        for n in range(_MASK_SIZE_LONGS)
    )
    mask = array(*map(expr, mask_exprs))
    counts = _word_bin_counts(col("bit"), col("n_words"))
    fingerprints = df.groupBy(*key_cols).agg(mask.alias("mask"), counts.alias("counts"))
    n_set_bits = sum(bit_count(col("mask")[n]) for n in range(_MASK_SIZE_LONGS))
    return fingerprints.withColumn(
        "counts", when(2 * n_set_bits < col("n_words"), col("counts"))
    )


def shingle_blocking_keys(
    words: Column, similarity: LineSimilarity, width: int = _LONG_PHRASE
) -> Column:
    """Return the shingle around each word of a line. Any two similar lines share at least one.

    A shingle is a struct of consecutive words, padded with nulls past either end of the line.
    """
    width = similarity.phrase_width(width)
    return let(
        words,
        lambda tokens: transform(
            tokens, lambda _, at: struct(_shingle_at(tokens, at, width))
        ),
    )


def build_candidate_buckets(
    lines: DataFrame, similarity: LineSimilarity, width: int, store: Materializer
) -> DataFrame:
    """Assign each `line` to candidate buckets, setting `asks` where it probes the `bucket`.

    Any two similar lines share a bucket that the longer one probes.

    Each line is split into segments (non-overlapping shingles). An edit affects only one segment,
    so if a line allows k edits, at least one of any k + 1 segments is a shingle of each similar
    line that is no longer than it. Each line therefore probes its k + 1 rarest segments, and a
    bucket holds the lines that contain a probed segment. Most lines have enough unique segments
    that they need no probes.

    Args:
        lines: Materialized output of `normalise_lines`, with a `line` ID from 0 to 2 ** 62. Where
            `asks` is false, a line can be matched but does not probe for others.
        width: Shingle width, as returned by `similarity.phrase_width`.
    """
    n_words = col("n_words")
    max_edits = similarity.allowed_edits(n_words)
    lengths = lines.select("line", "n_words")
    with temporary_store(lines.sparkSession) as temp_store:
        members = _find_shared_shingles(lines, similarity, width, temp_store)
        member_hash = bit_xor(xxhash64("line")).alias("company")
        buckets = temp_store(
            members.groupBy("bucket").agg(count("*").alias("size"), member_hash)
        )
        segments = lookup_join(
            members.filter("pieces > 0"), buckets, ["bucket"], "inner"
        )
        frequency_window = Window.partitionBy("line").orderBy(
            desc("size"), "company", "bucket"
        )
        cumulative_segments = F.sum("pieces").over(frequency_window)
        n_remaining = _segment_count(n_words, similarity, width) - cumulative_segments
        probes = (
            segments.join(lengths, "line")
            .withColumn("left", n_remaining)
            .filter(col("left") <= max_edits)
        )
        probes = temp_store(probes.select("company", "bucket", "line", "n_words"))
        # Near duplicates share many buckets, so deduplicate buckets with identical members.
        probed_buckets = probes.groupBy("company").agg(
            F.min("bucket").alias("bucket"),
            F.min(n_words - max_edits).alias("shortest"),
            F.max(n_words).alias("longest"),
        )
        candidates = lookup_join(members, probed_buckets, ["bucket"], "inner")
        candidates = candidates.join(lengths, "line").filter(
            "n_words BETWEEN shortest AND longest"
        )
        candidates = candidates.selectExpr("company AS bucket", "line", "false AS asks")
        candidates = candidates.union(probes.selectExpr("company", "line", "true"))
        return store(
            candidates.groupBy("bucket", "line").agg(F.max("asks").alias("asks"))
        )


def find_similar_line_edges(
    lines: DataFrame, similarity: LineSimilarity, store: Materializer
) -> DataFrame:
    """Return edges (`left`, `right`) that give the same components as all similar line pairs.

    The search runs in passes. After each pass, connected lines are merged into a component, and
    lines in the same component are never compared again. Each near duplicate therefore costs only
    a few comparisons, regardless of how many there are.

    The first pass compares every line with the pivot (most frequent line) of each of its buckets.
    Later passes sample a growing number of hub lines, compare them with their whole bucket and
    remove them from it, until no candidate pairs remain.

    Args:
        lines: As for `build_candidate_buckets`, with a `copies` count in place of `asks`.
    """
    width, *fallback_widths = dict.fromkeys(
        map(similarity.phrase_width, (_LONG_PHRASE, _SHORT_PHRASE))
    )
    members = build_candidate_buckets(lines, similarity, width, store)
    lines = _filter_member_lines(lines, members, store)
    fingerprints = fingerprint_lines(lines.drop("n_words"), are_normalised=True)
    fingerprints = store(fingerprints.withColumn("group", col("line")))
    new_edges, members = _link_to_pivots(
        members, fingerprints, lines, similarity, store
    )
    edges, fingerprints = _merge_components(new_edges, fingerprints, store)
    unresolved = _split_hot_buckets(
        members, fingerprints, lines, similarity, fallback_widths, store
    )
    n_hubs = _FIRST_HUBS
    while not unresolved.isEmpty():
        new_edges, members = _link_to_hubs(unresolved, n_hubs, lines, similarity, store)
        if members.isEmpty():
            return edges.union(new_edges)
        merged_edges, fingerprints = _merge_components(new_edges, fingerprints, store)
        edges = edges.union(merged_edges)
        unresolved = _filter_unresolved_buckets(members, fingerprints, store)
        n_hubs *= _HUB_GROWTH
    return edges


def split_by_rare_words(
    members: DataFrame,
    texts: DataFrame,
    similarity: LineSimilarity,
    store: Materializer = stored,
) -> DataFrame:
    """Split each `bucket` by rare words so that similar lines in it still share a sub-bucket.

    This is prefix filtering. A line that allows k edits has at most k words that a similar line
    lacks, so their rarest shared word is among the k + 1 rarest words of each line.
    """
    lines = texts.join(members.select("line"), "line", "left_semi")
    lines = lines.select("line", explode(array(tokenize_line("text"))).alias("words"))
    max_edits = similarity.allowed_edits(size("words")).alias("edits")
    words = store(
        lines.select("line", max_edits, explode(array_distinct("words")).alias("word"))
    )
    words_with_counts = lookup_join(
        words, store(words.groupBy("word").count()), ["word"], "inner"
    )
    rarity_rank = (
        row_number().over(Window.partitionBy("line").orderBy("count", "word")) - 1
    )
    rare_words = words_with_counts.withColumn("rarer", rarity_rank).filter(
        "rarer <= edits AND count > 1"
    )
    return members.join(rare_words, "line").select(
        xxhash64("bucket", "word").alias("bucket"), "line"
    )


def within_edits(a: Column, b: Column, max_edits: Column) -> Column:
    """Check whether the Levenshtein distance between two word arrays is at most `max_edits`.

    The common prefix and suffix are stripped first, and the quadratic comparison runs only if
    word-for-word substitution exceeds the limit. For that comparison, each shared word is encoded
    as a distinct character from the Unicode supplementary planes. Other words can never match, so
    they need only one placeholder character per side.
    """

    def mismatches(x: Column, y: Column) -> Column:
        return zip_with(x, y, lambda p, q: ~p.eqNullSafe(q))

    def strip_prefix_and_reverse(pair: Column) -> Column:
        start = greatest(array_position(mismatches(pair[0], pair[1]), True), lit(1))
        return transform(
            pair, lambda words: reverse(F.slice(words, start, size(words)))
        )

    def encode_words(words: Column, shared_words: Column, side: int) -> Column:
        def to_hex_code_point(position: Column) -> Column:
            return lpad(
                F.hex(when(position > 0, position + 0xFFFF).otherwise(side)), 8, "0"
            )

        positions = transform(words, lambda word: array_position(shared_words, word))
        return decode(
            unhex(array_join(transform(positions, to_hex_code_point), "")), "UTF-32"
        )

    def is_within_limit(pair: Column) -> Column:
        def bounded_distance(shared_words: Column) -> Column:
            encoded = (
                encode_words(pair[side], shared_words, side) for side in range(2)
            )
            return call_function("levenshtein", *encoded, max_edits)

        n_mismatches = size(array_remove(mismatches(pair[0], pair[1]), False))
        may_match = size(array_except(pair[0], pair[1])) <= max_edits
        shared_words = array_intersect(pair[0], pair[1])
        return (n_mismatches <= max_edits) | (
            may_match & (let(shared_words, bounded_distance) >= 0)
        )

    return let(
        let(let(array(a, b), strip_prefix_and_reverse), strip_prefix_and_reverse),
        is_within_limit,
    )


def _word_bin_counts(bit: Column, n_words: Column) -> Column:
    """Aggregate a line's words into per-bin counts, or null if a counter could overflow."""
    fits_counter = n_words < 2**_COUNT_BITS
    offsets = range(0, _COUNTS_IN_LONG * _COUNT_BITS, _COUNT_BITS)
    shift = (bit / _COUNT_LONGS).cast("int") % _COUNTS_IN_LONG * _COUNT_BITS
    increment = when(
        fits_counter, call_function("shiftleft", lit(1).cast("long"), shift)
    ).otherwise(0)
    packed_sums = [
        F.sum(when(bit % _COUNT_LONGS == n, increment).otherwise(0))
        for n in range(_COUNT_LONGS)
    ]
    counts = (
        shiftright(packed, offset) % 2**_COUNT_BITS
        for packed in packed_sums
        for offset in offsets
    )
    return when(fits_counter, array(*counts).cast("array<short>"))


def _segment_count(n_words: Column, similarity: LineSimilarity, width: int) -> Column:
    return greatest(
        floor(n_words / width).cast("int"), similarity.allowed_edits(n_words) + 1
    )


def _shingle_at(words: Column, at: Column, width: int) -> list[Column]:
    return [get(words, at + offset - (width - 1) // 2) for offset in range(width)]


def _hash_shingles(
    lines: DataFrame,
    similarity: LineSimilarity,
    width: int,
    batch: int = 0,
    n_batches: int = 1,
) -> DataFrame:
    """Return each shingle's hash as `bucket`, with a `tag` of `2 * line + is_segment`.

    Shingles are split into `n_batches` by the hash of their centre word. Only those in `batch`
    are returned.
    """
    covered_words = _segment_count(col("n_words"), similarity, width) * width
    # The segments of a short line extend past both of its ends.
    first_centre = (width - 1) // 2 - shiftright(
        greatest(covered_words - col("n_words"), lit(0)), 1
    )
    words = split("text", " ").alias("words")
    # Use a generator to evaluate these once per line. Spark would recompute plain columns per shingle.
    per_line_cols = inline(
        array(
            struct(first_centre.alias("first"), covered_words.alias("covered"), words)
        )
    )
    # Do not shuffle between here and the hash, or every word would carry a copy of its whole line.
    words_df = lines.select("line", per_line_cols).select(
        "*", posexplode("words").alias("at", "word")
    )
    if n_batches > 1:
        words_df = words_df.filter(pmod(xxhash64("word"), lit(n_batches)) == batch)
    offset = col("at") - col("first")
    is_segment = (offset % width == 0) & (offset < col("covered"))
    # Collisions in this five-byte hash cost an extra comparison but do not affect the result.
    return words_df.select(
        shiftleft(xxhash64(*_shingle_at(col("words"), col("at"), width)), 24).alias(
            "bucket"
        ),
        (2 * col("line") + is_segment.cast("long")).alias("tag"),
    )


def _find_shared_shingles(
    lines: DataFrame, similarity: LineSimilarity, width: int, store: Materializer
) -> DataFrame:
    """Return `bucket`, `line` rows for segments that occur in multiple lines.

    `pieces` is the number of the line's own segments in that bucket.
    """
    (total_words,) = lines.agg(F.sum("n_words")).first()
    n_batches = min(math.ceil((total_words or 1) / _LEAST_PART_WORDS), _MOST_PARTS)
    n_partitions = math.ceil((total_words or 1) / n_batches / _TASK_PHRASES)
    # Hot buckets are assumed to be shared, so they need not be shuffled to one task to check.
    # They are detected from a sample of lines, which only affects how rows are distributed.
    sampled_lines = lines.filter(pmod("line", lit(_LINE_SAMPLE_INTERVAL)) == 0)
    hot_keys = HotKeys.find(
        _hash_shingles(sampled_lines, similarity, width), ["bucket"]
    )
    line_id = shiftright("tag", 1)
    is_segment = col("tag") % 2

    def match_segments(rows: DataFrame) -> DataFrame:
        rows = rows.repartition(n_partitions, "bucket")
        # A filter would be pushed below the shuffle, preventing exchange reuse between the join sides.
        segments = rows.select(
            "bucket", explode(when(is_segment == 1, array(line_id))).alias("of")
        )
        owners = segments.groupBy("bucket").agg(
            F.min("of").alias("least"),
            F.max("of").alias("greatest"),
            count("*").alias("owned"),
        )
        matches = rows.join(owners.hint("shuffle_hash"), "bucket")
        matches = matches.filter(
            (line_id != col("least")) | (line_id != col("greatest"))
        )
        # The sole owner of a bucket's segments was just filtered out, so each matching row re-emits it.
        match_entry = struct(
            line_id.alias("line"), is_segment.alias("piece"), lit(0).alias("owned")
        )
        owner_entry = struct(col("least").alias("line"), lit(0).alias("piece"), "owned")
        entries = when(col("least") == col("greatest"), array(match_entry, owner_entry))
        entries = matches.select(
            "bucket", inline(entries.otherwise(array(match_entry)))
        )
        n_segments = (F.sum("piece") + F.max("owned")).alias("pieces")
        return entries.groupBy("bucket", "line").agg(n_segments)

    def process_batch(batch: int) -> DataFrame:
        shingles = _hash_shingles(lines, similarity, width, batch, n_batches)
        members = match_segments(shingles.filter(~hot_keys.is_hot()))
        if hot_keys:
            hot_groups = shingles.filter(hot_keys.is_hot()).groupBy(
                "bucket", line_id.alias("line")
            )
            members = members.union(hot_groups.agg(F.sum(is_segment)))
        # Add the batch index so that hash collisions across batches stay in separate buckets.
        return members.withColumn("bucket", col("bucket") + batch)

    return reduce(
        DataFrame.union, (store(process_batch(batch)) for batch in range(n_batches))
    )


def _filter_member_lines(
    lines: DataFrame, members: DataFrame, store: Materializer
) -> DataFrame:
    line_ids = broadcast_if_small(store(members.select("line").distinct()), lit(1))
    return store(lines.join(line_ids, "line", "left_semi"))


def _merge_components(
    edges: DataFrame, fingerprints: DataFrame, store: Materializer
) -> tuple[DataFrame, DataFrame]:
    """Merge connected groups and return old-to-new `group` edges and the updated fingerprints."""
    if edges.isEmpty():
        return edges, fingerprints
    with temporary_store(edges.sparkSession) as temp_store:
        components = connected_components(edges, temp_store)
        components = store(components.select(col("node").alias("group"), "component"))
    fingerprints = lookup_join(fingerprints, components, ["group"])
    fingerprints = fingerprints.withColumn(
        "group", coalesce("component", "group")
    ).drop("component")
    return components.toDF("left", "right"), store(fingerprints)


def _filter_unresolved_buckets(
    members: DataFrame, fingerprints: DataFrame, store: Materializer
) -> DataFrame:
    """Return the members, with fingerprints, of buckets that could still connect two groups.

    Any connecting pair includes a probing line (counted in `askers`) and a line outside the
    bucket's largest group (counted in `strays`). The smaller of these two sets becomes the
    bucket's hub candidates, which are flagged by `seeks` and counted in `seekers`.
    """
    with temporary_store(members.sparkSession) as temp_store:
        fingerprinted = temp_store(members.join(fingerprints.drop("copies"), "line"))
        count_aggs = count("*").alias("size"), count_if("asks").alias("askers")
        group_stats = fingerprinted.groupBy("bucket", "group").agg(*count_aggs)
        bucket_stats = group_stats.groupBy("bucket").agg(
            F.max(struct("size", "group"))["group"].alias("largest"),
            (F.sum("size") - F.max("size")).alias("strays"),
            F.sum("askers").alias("askers"),
        )
        bucket_stats = bucket_stats.withColumn(
            "seekers", least("askers", "strays")
        ).filter("seekers > 0")
        is_hub_candidate = expr("if(askers < strays, asks, `group` != largest)").alias(
            "seeks"
        )
        unresolved = lookup_join(fingerprinted, bucket_stats, ["bucket"], "inner")
        return store(
            unresolved.select(*fingerprinted.columns, is_hub_candidate, "seekers")
        )


def _split_hot_buckets(
    members: DataFrame,
    fingerprints: DataFrame,
    lines: DataFrame,
    similarity: LineSimilarity,
    fallback_widths: list[int],
    store: Materializer,
) -> DataFrame:
    """Return the members of unresolved buckets, splitting buckets with too many hub candidates.

    Lines in these hot buckets, such as those that quote the same passage or share a template, are
    rebucketed by shingles of the shorter `fallback_widths` and then, if still hot, by rare words.
    """
    is_hot = col("seekers") > _FEW_STRAYS
    unresolved = _filter_unresolved_buckets(members, fingerprints, store)
    completed_dfs = []
    for width in (*fallback_widths, None):
        if (hot_members := unresolved.filter(is_hot)).isEmpty():
            break
        completed_dfs.append(unresolved.filter(~is_hot))
        lines = _filter_member_lines(lines, hot_members, store)
        if width:
            members = build_candidate_buckets(lines, similarity, width, store)
        else:
            single_bucket = lines.select(lit(0).alias("bucket"), "line")
            members = split_by_rare_words(single_bucket, lines, similarity, store)
            members = members.withColumn("asks", lit(True))
        unresolved = _filter_unresolved_buckets(members, fingerprints, store)
    return reduce(DataFrame.unionByName, completed_dfs, unresolved)


def _link_to_pivots(
    members: DataFrame,
    fingerprints: DataFrame,
    texts: DataFrame,
    similarity: LineSimilarity,
    store: Materializer,
) -> tuple[DataFrame, DataFrame]:
    """Return verified edges to each bucket's pivot (most frequent line) and the other members."""
    fingerprint = struct("copies", "line", "group", "n_words", "mask", "counts").alias(
        "one"
    )
    fingerprinted = members.join(fingerprints, "line").select(
        "bucket", "asks", fingerprint
    )
    pivots = fingerprinted.groupBy("bucket").agg(F.max("one").alias("other"))
    pairs = lookup_join(fingerprinted, pivots, ["bucket"], "inner", skewed_like=members)
    pairs = pairs.filter("one.line != other.line")
    candidates = store(
        pairs.select("bucket", "one.line", "asks", _candidate_pair(similarity))
    )
    return _verify_candidates(candidates, texts, store), candidates.drop("pair")


def _link_to_hubs(
    rows: DataFrame,
    n_hubs: int,
    texts: DataFrame,
    similarity: LineSimilarity,
    store: Materializer,
) -> tuple[DataFrame, DataFrame]:
    """Return verified edges to about `n_hubs` hubs per unresolved bucket and the remaining members.

    If a bucket has at most `n_hubs` hub candidates, all are selected and no members remain.
    """
    # Sample by line hash so that overlapping buckets pick the same hubs and their pairs deduplicate.
    sample_value = pmod(xxhash64("line"), lit(2**40)) / 2**40
    is_hub = col("seeks") & (sample_value * col("seekers") < n_hubs)
    fingerprint = struct("line", "group", "n_words", "mask", "counts", "asks")
    hubs = rows.filter(is_hub).select("bucket", fingerprint.alias("other"))
    pairs = lookup_join(
        rows.select("bucket", fingerprint.alias("one")), hubs, ["bucket"], "inner"
    )
    pairs = pairs.filter(
        "one.asks AND one.n_words >= other.n_words OR other.asks AND other.n_words >= one.n_words"
    )
    remaining = rows.filter(~is_hub & (col("seekers") > n_hubs)).select(
        "bucket", "line", "asks"
    )
    return (
        _verify_candidates(pairs.select(_candidate_pair(similarity)), texts, store),
        remaining,
    )


def _candidate_pair(similarity: LineSimilarity) -> Column:
    """Build a candidate `pair` from the fingerprint columns `one` and `other`.

    The result is null if the lines are already in the same group or their masks rule out a match.
    """
    one, other = col("one"), col("other")
    max_words = greatest(one["n_words"], other["n_words"])
    max_edits = similarity.allowed_edits(max_words)

    def edit_lower_bound(a: Column, b: Column) -> Column:
        """Count the bits set only in `a`, plus the insertions needed to reach the longer length."""
        mask_diffs = (
            a["mask"][n].bitwiseAND(bitwise_not(b["mask"][n]))
            for n in range(_MASK_SIZE_LONGS)
        )
        return reduce(
            operator.add, map(bit_count, mask_diffs), max_words - a["n_words"]
        )

    may_match = (edit_lower_bound(one, other) <= max_edits) & (
        edit_lower_bound(other, one) <= max_edits
    )
    counts = one["counts"].alias("a"), other["counts"].alias("b")
    pair = struct(
        least(one["line"], other["line"]).alias("first"),
        greatest(one["line"], other["line"]).alias("second"),
        least(one["group"], other["group"]).alias("left"),
        greatest(one["group"], other["group"]).alias("right"),
        max_edits.alias("edits"),
        struct(*counts, (max_words - max_edits).alias("needed")).alias("counts"),
    )
    return when((one["group"] != other["group"]) & may_match, pair).alias("pair")


def _verify_candidates(
    candidates: DataFrame, texts: DataFrame, store: Materializer
) -> DataFrame:
    """Verify each `pair` by edit distance and return materialized group edges (`left`, `right`)."""
    pairs = _filter_by_bin_counts(candidates)
    with temporary_store(texts.sparkSession) as temp_store:
        pairs = _filter_by_word_overlap(temp_store(pairs.distinct()), texts, temp_store)
        # Fetch both texts of each pair in one join, so that AQE can handle skew from hot pivots.
        endpoints = pairs.withColumn("line", explode(array("first", "second")))
        if (
            hinted_endpoints := broadcast_if_small(
                endpoints, lit(len(endpoints.columns))
            )
        ) is endpoints:
            # Many pairs may still involve few distinct lines. If so, shuffle only those texts.
            line_ids = temp_store(endpoints.select("line").distinct())
            if (hinted_ids := broadcast_if_small(line_ids, lit(1))) is not line_ids:
                texts = texts.join(hinted_ids, "line", "left_semi")
        texts_by_pair = texts.join(hinted_endpoints, "line").groupBy(*pairs.columns)
        text_pairs = texts_by_pair.agg(
            F.min("text").alias("a"), F.max("text").alias("b")
        )
        is_similar = within_edits(split("a", " "), split("b", " "), col("edits"))
        return store(text_pairs.filter(is_similar).select("left", "right"))


def _filter_by_bin_counts(candidates: DataFrame) -> DataFrame:
    """Flatten each `pair` into columns, dropping pairs whose `counts` show too few shared words."""
    # With plain columns, Spark would push this filter into the join and slow it down for every row.
    pairs = candidates.filter("pair IS NOT NULL").select(inline(array("pair")))
    max_overlap = total(zip_with("counts.a", "counts.b", lambda a, b: least(a, b)))
    return pairs.filter(coalesce(max_overlap >= col("counts.needed"), lit(True))).drop(
        "counts"
    )


def _filter_by_word_overlap(
    pairs: DataFrame, texts: DataFrame, store: Materializer
) -> DataFrame:
    """Drop pairs of long lines that differ in more than `edits` words from materialized `pairs`.

    Each line is tokenized once into 16-bit word hashes. An edit removes at most one hash and adds
    at most one, so collisions can only cause false positives, which the text comparison rejects.
    """
    is_long = col("edits") > _MAX_MASK_EDITS
    if (long_pairs := pairs.filter(is_long)).isEmpty():
        return pairs
    line_ids = long_pairs.select(explode(array("first", "second")).alias("line"))
    texts = texts.join(
        broadcast_if_small(store(line_ids.distinct()), lit(1)), "line", "left_semi"
    )
    word_hashes = transform(
        split("text", " "), lambda w: shiftright(F.hash(w), 16).cast("short")
    )
    hashed_lines = store(
        texts.select("line", array_distinct(word_hashes).alias("hashes"))
    )
    hashed_pairs = long_pairs.join(hashed_lines.toDF("first", "a"), "first").join(
        hashed_lines.toDF("second", "b"), "second"
    )
    hashed_pairs = hashed_pairs.filter(
        "greatest(size(a), size(b)) - size(array_intersect(a, b)) <= edits"
    )
    return pairs.filter(~is_long).union(store(hashed_pairs.select(pairs.columns)))
