import random
import re
from collections import Counter

import pytest

from rowtide.llm import queries
from rowtide.llm.license_signatures import SIGNATURES, LicenseSignature
from rowtide.llm.licenses import scan_licenses
from tests.llm.corpus import documents, plain_words, uses_python_udf

LICENSE_PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}
LICENSE_STATEMENT_CASES = {
    "Licensed under CC BY-NC 4.0.": ["cc-by-nc-4.0"],
    "😀 Photo: cc_by, text: CC BY-SA": ["cc-by", "cc-by-sa"],
    "GNU Lesser General\n * Public License, version 2.1": ["lgpl-2.1"],
    "under the GNU General Public License, version 3.": ["gpl-3.0"],
    "// SPDX-License-Identifier: GPL-2.0-or-later": ["gpl-2.0-or-later"],
    "GPLv2+ or, released under the MIT License": ["gpl-2.0-or-later", "mit"],
    "Copyright (c) 2020 Nobody. ALL RIGHTS RESERVED": ["copyright", "reserved"],
    "Tous droits réservés": ["rights-reserved"],
    "acc by, cc bye, écc by, cc\u00a0by, general public licenses": [],
    "Sie kam mit dem General an die Apache": [],
}


def compute_reference_license_stats(text):
    words = plain_words(text)
    matches = [
        (start, label)
        for phrase, label in LICENSE_PHRASES.items()
        for start in range(len(words))
        if words[start : start + len(phrase.split())] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = {label for _, label in matches}
    first = min(starts, default=None)
    last = max(starts, default=None)
    return len(words), len(matches), first, last, ",".join(sorted(labels))


def generate_matching_text(signature, rng):
    """Generate a random text that matches the signature's pattern."""

    def choose_alternative(match):
        return rng.choice(match[1].split("|") + [""] * len(match[2]))

    text = signature.expanded()
    text = re.sub(
        r"\[(.)[^\]]*\](?:\+|\{(\d)\})?", lambda m: m[1] * int(m[2] or 1), text
    )
    text = re.sub(r"(\w)(\?)", choose_alternative, f"(?:{text})")
    while "(?:" in text:
        text = re.sub(r"\(\?:([^()]*)\)(\??)", choose_alternative, text)
    return text


def match_without_prefilter(text, regexes):
    matches = [
        (*m.span(), rank)
        for rank, regex in enumerate(regexes)
        for m in regex.finditer(text)
    ]

    def is_subsumed_by(a, b):
        return b[0] <= a[0] and a[1] <= b[1] and (a[:2] != b[:2] or b[2] < a[2])

    outermost = [a for a in matches if not any(is_subsumed_by(a, b) for b in matches)]
    outranked = [
        a
        for a in outermost
        for b in outermost
        if b[2] < a[2] and a[0] < b[1] and b[0] < a[1]
    ]
    return {
        (*a, len(plain_words(text[: a[0]])), a not in outermost or a in outranked)
        for a in matches
    }


def test_base_phrase_stats_match_reference(spark, tables):
    rows = queries.license_scan(spark, tables.folder).collect()
    expected = Counter(
        (doc_id, *compute_reference_license_stats(text)) for doc_id, text in tables.docs
    )
    assert Counter(row[:6] for row in rows) == expected
    for row in rows:
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        assert 0 < row.score <= 1 if row.labels else row.score == 0


def test_counts_base_phrases_in_longer_statements_and_repetitive_text(
    spark, write_tables
):
    repetitive_text = "x CC BY-NC; all rights reserved. " * 3000
    tables = write_tables(list(enumerate([*LICENSE_STATEMENT_CASES, repetitive_text])))
    result = queries.license_scan(spark, tables.folder)
    assert not uses_python_udf(result)
    assert {row[:6] for row in result.collect()} == {
        (n, *compute_reference_license_stats(t)) for n, t in tables.docs
    }


def test_most_specific_match_determines_label(spark):
    result = scan_licenses(
        documents(spark, enumerate(LICENSE_STATEMENT_CASES))
    ).orderBy("doc_id")
    assert [row.labels for row in result.collect()] == list(
        LICENSE_STATEMENT_CASES.values()
    )


@pytest.mark.parametrize("order, expected", [(1, "left"), (-1, "right")])
def test_priority_resolves_overlapping_detections(spark, order, expected):
    rules = [
        LicenseSignature("left", ("b",), "a b", 0.5),
        LicenseSignature("right", ("b",), "b c", 0.5),
    ][::order]
    nested_rule = LicenseSignature("within", ("b",), "b", 1)
    result = scan_licenses(documents(spark, [(1, "a b c")]), [nested_rule, *rules])
    assert result.select("labels", "score").first() == ([expected], 0.5)


def test_prefilter_preserves_all_signature_matches(spark):
    rng = random.Random(0)
    regexes = [re.compile(sig.regex(), re.ASCII) for sig in SIGNATURES]
    texts = [
        generate_matching_text(signature, rng)
        for _ in range(3)
        for signature in SIGNATURES
    ]
    assert len(SIGNATURES) > 200
    assert all(regex.fullmatch(text) for regex, text in zip(regexes * 3, texts))
    texts += [" ".join(rng.sample(texts, 6)) for _ in range(60)]

    for row in scan_licenses(documents(spark, enumerate(texts))).collect():
        actual = {
            (d.start, d.end, d.priority, d.word, d.suppressed) for d in row.detections
        }
        assert actual == match_without_prefilter(texts[row.doc_id], regexes), texts[
            row.doc_id
        ]
