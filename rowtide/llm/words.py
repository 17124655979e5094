"""Batch word tokenization, and helpers that process each distinct word only once."""

import re
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from rowtide.llm.arrays import from_binary_array, segment_sums, to_binary_array

# ASCII character classes usable as word separators. All other characters are part of a word.
WHITESPACE = r"\x09-\x0D\x20"
PUNCTUATION_AND_WHITESPACE = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"

# A word's shape combines its first matching letter pattern (or none), its first matching
# punctuation pattern (or none) and its length bucket.
_LETTER_SHAPE_PATTERNS = (
    r"^\PL*$",
    r"\pN",
    r"^\P{Lu}*$",
    r"^\PL*\p{Lu}\P{Lu}*$",
    r"^\P{Ll}*$",
)
_PUNCTUATION_SHAPE_PATTERNS = (
    r"^[\pL\pM\pN]+$",
    r"^[\pL\pM\pN]+[.!?]$",
    r"^[\pL\pM\pN]+[,;:]$",
)
_LENGTH_BOUNDARIES = (3, 6, 10, 20)
SHAPE_COUNT = (
    (len(_LETTER_SHAPE_PATTERNS) + 1)
    * (len(_PUNCTUATION_SHAPE_PATTERNS) + 1)
    * (len(_LENGTH_BOUNDARIES) + 1)
)


class Words(NamedTuple):
    """The flattened words of a batch of texts, and the word count of each text."""

    values: pa.Array
    sizes: np.ndarray


def tokenize(
    texts: pa.Array, separators: str = WHITESPACE, fold_case: bool = False
) -> Words:
    """Split texts into non-empty words on `separators`. `fold_case` lowercases ASCII only."""
    byte_map = bytes(range(256)).lower() if fold_case else bytes(range(256))
    translation_table = re.sub(f"[{separators}]".encode(), b" ", byte_map)
    data, sizes = from_binary_array(texts, np.uint8)
    normalized = to_binary_array(
        np.frombuffer(data.tobytes().translate(translation_table), np.uint8), sizes
    )
    parts = pc.split_pattern(normalized, b" ")
    values = parts.flatten()
    is_word = pc.binary_length(values).to_numpy() > 0
    sizes = segment_sums(is_word, parts.value_lengths().to_numpy())
    return Words(values.filter(is_word).view(pa.string()), sizes)


def map_distinct(func: Callable[[pa.Array], np.ndarray], words: pa.Array) -> np.ndarray:
    """Return `func(words)`, evaluating `func` on the distinct words only."""
    encoded = words.dictionary_encode()
    return func(encoded.dictionary)[encoded.indices.to_numpy()]


def lookup_indices(
    values: pa.Array | np.ndarray, value_set: pa.Array | np.ndarray
) -> np.ndarray:
    """Return the index of each value in `value_set`, or -1 if it is missing."""
    value_set = value_set if isinstance(value_set, pa.Array) else pa.array(value_set)
    return pc.index_in(values, value_set).fill_null(-1).to_numpy()


def hash_words(words: pa.Array) -> np.ndarray:
    encoded = words.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(words))


def compute_word_shapes(words: pa.Array) -> np.ndarray:
    """Encode each word's case, digits, punctuation and length as an ID below `SHAPE_COUNT`."""
    shapes = np.searchsorted(_LENGTH_BOUNDARIES, pc.utf8_length(words).to_numpy())
    for patterns in (_LETTER_SHAPE_PATTERNS, _PUNCTUATION_SHAPE_PATTERNS):
        matches = [
            np.asarray(pc.match_substring_regex(words, pattern)) for pattern in patterns
        ]
        shapes = shapes * (len(matches) + 1) + np.select(
            matches, range(len(matches)), len(matches)
        )
    return shapes


class MemoizedFunction:
    """Caches the result of `func` for each string across batches.

    The cache is cleared when it exceeds `max_bytes`, which affects performance but not results.
    """

    def __init__(
        self, func: Callable[[pa.Array], pa.Array], max_bytes: int = 48 * 2**20
    ):
        self._function = func
        self._max_bytes = max_bytes
        self._known = pa.array([], pa.string())
        self._results: list[pa.Array] = []

    def __call__(self, strings: pa.Array) -> pa.Array:
        encoded = strings.dictionary_encode()
        # Probe the batch's strings with the cached keys, since the batch's hash table is much smaller.
        batch_indices = lookup_indices(self._known, encoded.dictionary)
        cache_indices = np.full(len(encoded.dictionary), -1)
        cache_indices[batch_indices[batch_indices >= 0]] = np.flatnonzero(
            batch_indices >= 0
        )
        cache_misses = encoded.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known) + np.arange(
            len(cache_misses)
        )

        results = pa.concat_arrays([*self._results, self._function(cache_misses)])
        self._known, self._results = pa.concat_arrays([self._known, cache_misses]), [
            results
        ]
        if self._known.nbytes + results.nbytes > self._max_bytes:
            self._known, self._results = pa.array([], pa.string()), []
        return results.take(cache_indices).take(encoded.indices)
