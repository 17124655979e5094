"""Column expressions for extracting and iterating over regex matches without exploding rows."""

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    element_at,
    flatten,
    length,
    lit,
    regexp_extract_all,
    sequence,
    size,
    split,
    sqrt,
    struct,
    transform,
    when,
    zip_with,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Spark would re-evaluate it per lambda call."""
    return transform(array(value), lambda x: body(x))[0]


def total(values: Column) -> Column:
    """Return the sum of an array as a double."""
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def prefix_scan(
    values: Column, op: Callable[[Column, Column], Column] = operator.add
) -> Column:
    """Scan an array of n integers with `op`, returning n + 1 running results starting from zero.

    Appending to an array copies it, so the result is built in about sqrt(n) chunks.
    """

    def append_next(acc: Column, x: Column) -> Column:
        return array_append(acc, op(element_at(acc, -1), x))

    def scan_in_chunks(values: Column) -> Column:
        chunk_size = sqrt(size(values)).cast("int") + 8

        def scan_chunk(offset: Column) -> Column:
            initial = aggregate(
                F.slice(values, 1, offset), lit(0), lambda acc, x: op(acc, x)
            )
            return aggregate(
                F.slice(values, offset + 1, chunk_size - 1), array(initial), append_next
            )

        return flatten(
            transform(sequence(lit(0), size(values), chunk_size), scan_chunk)
        )

    return let(values, scan_in_chunks)


def matches(text: Column, pattern: Column) -> Column:
    """Return the leftmost, non-overlapping matches of `pattern`, which must not match "".

    Each match is a struct of its `text`, the `gap` text since the previous match, and its
    zero-based `start` and exclusive `end` offsets in code points.
    """

    def add_offsets(match_structs: Column) -> Column:
        def with_span(match: Column, end: Column) -> Column:
            return match.withField("start", end - length(match["text"])).withField(
                "end", end
            )

        lengths = transform(
            match_structs, lambda match: length(match["gap"]) + length(match["text"])
        )
        return let(
            prefix_scan(lengths),
            lambda ends: transform(
                match_structs, lambda m, i: with_span(m, ends[i + 1])
            ),
        )

    def add_gaps(match_texts: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(match_texts))
        gaps = when(size(match_texts) > 0, gaps).otherwise(match_texts)
        return zip_with(
            match_texts,
            gaps,
            lambda match, gap: struct(match.alias("text"), gap.alias("gap")),
        )

    return let(let(regexp_extract_all(text, pattern, 0), add_gaps), add_offsets)
