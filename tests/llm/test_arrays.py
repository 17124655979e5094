import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from rowtide.llm.arrays import unique_hashes, balanced_slices, factorize_rows
from rowtide.llm.words import (
    PUNCTUATION_AND_WHITESPACE,
    MemoizedFunction,
    tokenize,
    compute_word_shapes,
)
from tests.llm.corpus import plain_words, spaced_words

TEXT_LIST_STRATEGY = st.lists(
    st.text(st.one_of(st.sampled_from("aZ9 \n\x0b_é"), st.characters(codec="utf-8")))
)


@settings(deadline=None)
@given(TEXT_LIST_STRATEGY)
def test_tokenize_matches_regex_reference(texts):
    array = pa.array(["not in the slice", *texts], pa.string())[1:]
    results = tokenize(array), tokenize(
        array, PUNCTUATION_AND_WHITESPACE, fold_case=True
    )
    for words, reference_fn in zip(results, (spaced_words, plain_words)):
        assert words.values.to_pylist() == [
            word for text in texts for word in reference_fn(text)
        ]
        assert words.sizes.tolist() == [len(reference_fn(text)) for text in texts]


@settings(deadline=None)
@given(st.lists(st.one_of(st.integers(0, 20), st.integers(0, 2**64 - 1))))
def test_unique_hashes_distinguishes_values_differing_only_in_low_bits(values):
    distinct, inverse = unique_hashes(np.array(values, np.uint64))
    assert distinct.tolist() == sorted(set(values))
    assert distinct[inverse].tolist() == values


@settings(deadline=None)
@given(st.lists(st.integers(0, 50)), st.integers(1, 60))
def test_balanced_slices_cover_input_within_weight_limit(weights, limit):
    slices = list(balanced_slices(np.array(weights, np.int64), limit))
    assert [weight for part in slices for weight in weights[part]] == weights
    assert all(sum(weights[part][:-1]) <= limit for part in slices)


def test_factorize_rows_is_exact_beyond_64_bits():
    columns = np.array([[0, 2**30, 0, 0], [2**40 - 1] * 4, [2**40 - 1] * 3 + [0]])
    codes = factorize_rows(columns).tolist()
    assert codes[0] == codes[2] and len(set(codes)) == 3


def test_memoized_function_computes_each_string_once_unless_cache_is_full():
    for max_bytes, expected in (
        (1000, ["a", "bb", "ccc"]),
        (1, ["a", "bb", "bb", "ccc"]),
    ):
        cache_misses = []

        def compute_lengths(strings):
            cache_misses.extend(strings.to_pylist())
            return pa.array(map(len, strings.to_pylist()), pa.int64())

        memoized = MemoizedFunction(compute_lengths, max_bytes)
        assert memoized(pa.array(["a", "bb", "a"])).to_pylist() == [1, 2, 1]
        assert memoized(pa.array(["bb", "ccc"])).to_pylist() == [2, 3]
        assert cache_misses == expected


def test_word_shapes_distinguish_case_digits_punctuation_and_length():
    words = "word Word WORD wOrd w0rd 1234 word. word, wo** extraordinary".split()
    assert len(set(compute_word_shapes(pa.array(words)))) == len(words)
    assert len(set(compute_word_shapes(pa.array(["Maple", "École", "Слово"])))) == 1
