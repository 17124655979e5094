"""Benchmark contamination detection using a set-similarity join with prefix filtering.

Based on Chaudhuri, Ganti and Kaushik, "A Primitive Operator for Similarity Joins in Data Cleaning"
(2006), and Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (2008).
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_sort,
    array_union,
    col,
    flatten,
    sequence,
    size,
    transform,
)

from rowtide.llm.arrays import (
    sizes_to_offsets,
    balanced_slices,
    splitmix64,
    segment_ids,
    ranges,
    run_start_mask,
)
from rowtide.llm.corpus import (
    keyed,
    map_text_batches,
    merge_passes,
    format_report,
    count_by_key,
    sanitized_text,
)
from rowtide.llm.words import (
    PUNCTUATION_AND_WHITESPACE,
    Words,
    lookup_indices,
    tokenize,
)

_MATCH_SCHEMA = (
    "n_words long, matches array<struct<item_id: string, start: long, end: long>>"
)
_CANDIDATES_PER_BATCH = 2**17
_UNKNOWN_WORD, _PADDING = -1, -2


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    window_words: int = 10,
    shingle_words: int = 3,
    containment: float = 1.0,
    block_chars: int = 2**21,
) -> DataFrame:
    """Find all document spans that match a window of a benchmark item.

    Text is tokenized on ASCII punctuation and whitespace, and A-Z are lowercased. A window is
    `window_words` consecutive words of an item, or the whole item if it is shorter. Documents are
    never shuffled: one pass counts the corpus frequency of the items' shingles, and a second joins
    each window on its rarest shingles and verifies the candidates word by word.

    Null or empty texts and items have no words and never match. Duplicate items count once. An
    item with a null id counts toward `n_hit` but is omitted from `item_ids`. The result has one
    row per input document row.

    Args:
        items: Benchmark items, with `item_id` and `text` columns.
        containment: Minimum fraction of a window's shingles that must appear at the same positions
            in a document span of equal length. A value of 1 requires an exact word-level match.
        block_chars: Approximate size, in characters, of each broadcast block of items. Each block
            needs its own passes over the documents.

    Returns:
        `doc_id`, `n_words`, `matches` (the string `item_id` and the `start` and exclusive `end`
        word offsets of each span), `n_hit` (the number of words covered by any span), the sorted
        `item_ids` and `doc_key`.
    """
    if not 0 < containment <= 1:
        raise ValueError("containment must be above 0 and at most 1")
    keyed_df, passes = keyed(docs), []
    for block in _chunk_items(items, block_chars):
        index = BenchmarkIndex(block, window_words, shingle_words, containment)
        shingle_counts = count_by_key(
            keyed_df, index.count_shingles, "shingle long"
        ).toArrow()
        index.choose_prefixes(
            shingle_counts["shingle"].to_numpy(), shingle_counts["count"].to_numpy()
        )
        passes.append(map_text_batches(keyed_df, index.find_matches, _MATCH_SCHEMA))

    matches_df = merge_passes(passes, "matches", array_union)
    hit_positions = transform(
        "matches", lambda match: sequence(match["start"], match["end"] - 1)
    )
    summary_columns = {
        "n_hit": size(array_distinct(flatten(hit_positions))).cast("long"),
        "item_ids": array_sort(array_distinct(array_compact("matches.item_id"))),
    }
    return format_report(matches_df.withColumns(summary_columns))


def _chunk_items(items: DataFrame, block_chars: int) -> Iterator[list[Row]]:
    """Yield items in blocks of about `block_chars` characters, or one empty block if none exist."""
    items_df = items.select(col("item_id").cast("string"), sanitized_text()).hint(
        "rebalance"
    )
    block, num_chars = [], 0
    for item in items_df.toLocalIterator():
        if block and num_chars + len(item.text) > block_chars:
            yield block
            block, num_chars = [], 0
        block.append(item)
        num_chars += len(item.text) + 1
    yield block


class BenchmarkIndex:
    """An inverted index of benchmark item windows, keyed by their rarest shingles.

    Words are dictionary-encoded using the items' vocabulary. Shingles are hashed, but collisions
    can only add candidates, which are then verified against the actual words.
    """

    def __init__(
        self,
        items: list[Row],
        window_words: int,
        shingle_words: int,
        containment: float,
    ):
        self._item_ids = pa.array([item.item_id for item in items], pa.string())
        words = _tokenize(pa.array([item.text for item in items], pa.string()))
        encoded = words.values.dictionary_encode()
        self._vocabulary = encoded.dictionary

        window_counts = np.maximum(words.sizes - window_words + 1, words.sizes > 0)
        starts = ranges(sizes_to_offsets(words.sizes)[:-1], window_counts)
        windows = _sliding_windows(encoded.indices.to_numpy(), window_words)[starts]
        windows[
            np.arange(window_words) >= np.repeat(words.sizes, window_counts)[:, None]
        ] = _PADDING
        first_index_of_id = lookup_indices(self._item_ids, self._item_ids)
        distinct_windows = np.unique(
            np.column_stack([np.repeat(first_index_of_id, window_counts), windows]),
            axis=0,
        )
        self._items = distinct_windows[:, 0]
        self._windows = distinct_windows[:, 1:]

        self._lengths = (self._windows != _PADDING).sum(axis=1, dtype=np.int32)
        self._widths = np.minimum(self._lengths, shingle_words)
        self._set_sizes = self._lengths - self._widths + 1
        self._needed = np.ceil(np.round(containment * self._set_sizes, 9)).astype(
            np.int32
        )
        self._shingles = np.unique(self._window_shingles())
        self.choose_prefixes(np.empty(0, int), np.empty(0, int))

    def count_shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and occurrence counts of the benchmark shingles found in `texts`."""
        words = _tokenize(texts)
        _, shingle_ids = self._probe(
            lookup_indices(words.values, self._vocabulary), words.sizes
        )
        return np.unique(shingle_ids, return_counts=True)

    def choose_prefixes(self, shingle_ids: np.ndarray, counts: np.ndarray) -> None:
        """Index each window by its k + 1 rarest shingles, where a match may miss at most k."""
        frequency = np.zeros(len(self._shingles), np.int64)
        frequency[shingle_ids] = counts
        window_shingle_ids = np.searchsorted(self._shingles, self._window_shingles())
        window_ids = segment_ids(self._set_sizes)
        positions = ranges(np.zeros_like(self._set_sizes), self._set_sizes)
        frequency_order = np.lexsort(
            [window_shingle_ids, frequency[window_shingle_ids], window_ids]
        )
        prefixes = frequency_order[
            positions <= (self._set_sizes - self._needed)[window_ids]
        ]
        postings = prefixes[np.argsort(window_shingle_ids[prefixes], kind="stable")]
        self._posted_windows, self._posted_places = (
            window_ids[postings],
            positions[postings],
        )
        self._posting_sizes = np.bincount(
            window_shingle_ids[prefixes], minlength=len(self._shingles)
        )

    def find_matches(self, texts: pa.Array) -> list:
        """Return each text's word count and the spans that match a benchmark item."""
        words = _tokenize(texts)
        word_ids = lookup_indices(words.values, self._vocabulary)
        doc_offsets = sizes_to_offsets(words.sizes)
        doc_windows = _sliding_windows(word_ids, self._windows.shape[1])
        span_batches = [np.empty((4, 0), np.int64)]
        for docs, starts, window_ids in self._candidates(word_ids, words.sizes):
            is_match = (
                self._overlaps(doc_windows[starts], window_ids)
                >= self._needed[window_ids]
            )
            starts = starts - doc_offsets[docs]
            spans = np.array(
                [
                    docs,
                    self._items[window_ids],
                    starts,
                    starts + self._lengths[window_ids],
                ]
            )
            span_batches.append(_merge_spans(spans[:, is_match]))
        docs, items, starts, ends = _merge_spans(np.hstack(span_batches))
        columns = [self._item_ids.take(items), starts, ends]
        matches = pa.StructArray.from_arrays(columns, ["item_id", "start", "end"])
        match_offsets = sizes_to_offsets(np.bincount(docs, minlength=len(texts)))
        return [words.sizes, pa.ListArray.from_arrays(match_offsets, matches)]

    def _window_shingles(self) -> np.ndarray:
        """Return the shingle hashes of all windows, concatenated in window order."""
        word_ids = self._windows.ravel()
        starts = ranges(
            np.arange(0, len(word_ids), self._windows.shape[1]), self._set_sizes
        )
        widths = np.repeat(self._widths, self._set_sizes)
        hashes = np.empty(len(starts), np.uint64)
        for width in np.unique(self._widths):
            hashes[widths == width] = _hash_shingles(
                word_ids, starts[widths == width], width
            )
        return hashes

    def _probe(self, word_ids: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Return the start position and shingle id of every benchmark shingle occurrence."""
        remaining_words = np.repeat(sizes_to_offsets(sizes)[1:], sizes) - np.arange(
            len(word_ids)
        )
        hits = [np.empty((2, 0), np.int64)]
        for width in np.unique(self._widths):
            starts = np.flatnonzero(
                (word_ids != _UNKNOWN_WORD) & (remaining_words >= width)
            )
            for offset in range(1, width):
                starts = starts[word_ids[starts + offset] != _UNKNOWN_WORD]
            shingle_ids = lookup_indices(
                _hash_shingles(word_ids, starts, width), self._shingles
            )
            hits.append(np.array([starts, shingle_ids])[:, shingle_ids >= 0])
        return np.hstack(hits)

    def _candidates(
        self, word_ids: np.ndarray, sizes: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield batches of (doc, start, window) that pass the prefix, length and position filters."""
        positions, shingle_ids = self._probe(word_ids, sizes)
        doc_offsets = sizes_to_offsets(sizes)
        posting_offsets = sizes_to_offsets(self._posting_sizes)
        candidate_counts = self._posting_sizes[shingle_ids]
        for batch in balanced_slices(candidate_counts, _CANDIDATES_PER_BATCH):
            postings = ranges(
                posting_offsets[shingle_ids[batch]], candidate_counts[batch]
            )
            hit_positions = np.repeat(positions[batch], candidate_counts[batch])
            docs = np.searchsorted(doc_offsets, hit_positions, "right") - 1
            window_ids = self._posted_windows[postings]
            starts = hit_positions - self._posted_places[postings]
            # The window, aligned on the shared shingle, must fit entirely within the document.
            max_starts = sizes[docs] - self._lengths[window_ids]
            local_starts = starts - doc_offsets[docs]
            yield np.array([docs, starts, window_ids])[
                :, (0 <= local_starts) & (local_starts <= max_starts)
            ]

    def _overlaps(self, doc_windows: np.ndarray, window_ids: np.ndarray) -> np.ndarray:
        """Count each window's shingles that appear at the same position in its document window."""
        run_lengths, overlaps = np.zeros((2, len(window_ids)), np.int64)
        for is_equal in (doc_windows == self._windows[window_ids]).T:
            run_lengths = (run_lengths + 1) * is_equal
            overlaps += run_lengths >= self._widths[window_ids]
        return overlaps


def _tokenize(texts: pa.Array) -> Words:
    return tokenize(texts, PUNCTUATION_AND_WHITESPACE, fold_case=True)


def _sliding_windows(word_ids: np.ndarray, width: int) -> np.ndarray:
    """Return a view whose row i holds the `width` word ids from position i, padded at the end."""
    return sliding_window_view(
        np.pad(word_ids, (0, width), constant_values=_UNKNOWN_WORD), width
    )


def _hash_shingles(word_ids: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(width):
        hashes = splitmix64(hashes + word_ids[starts + offset].astype(np.uint64))
    return hashes


def _merge_spans(spans: np.ndarray) -> np.ndarray:
    """Merge overlapping or adjacent (doc, item, start, end) spans for each document and item."""
    docs, items, starts, ends = spans[:, np.lexsort(spans[::-1])]
    group_offsets = np.cumsum(run_start_mask(docs, items)) * (ends.max(initial=0) + 1)
    max_ends = np.maximum.accumulate(ends + group_offsets)
    is_first = starts + group_offsets > np.append(0, max_ends)[:-1]
    return np.array(
        [
            docs[is_first],
            items[is_first],
            starts[is_first],
            (max_ends - group_offsets)[np.roll(is_first, -1)],
        ]
    )
