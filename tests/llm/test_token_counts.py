import json
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from rowtide.llm import queries
from rowtide.llm.byte_pairs import BytePairTokenizer, resolve_tokenizer_path
from rowtide.llm.token_counts import (
    TokenCounter,
    count_tokens,
    find_self_encoding_tokens,
)
from tests.llm.corpus import collect_multiset

TEXT_FRAGMENTS = [" ", "  ", "\n", "\u00a0", "\u2028", "\x1f"]
TEXT_FRAGMENTS += ["the", "'s", "İ", "É", "<|endoftext|>", "<", "7"]
CHARACTER_STRATEGY = st.characters(max_codepoint=0x17F) | st.characters(codec="utf-8")
TEXT_STRATEGY = st.lists(st.sampled_from(TEXT_FRAGMENTS) | CHARACTER_STRATEGY).map(
    "".join
)


@pytest.fixture(
    scope="module", params=[queries.COUNTING_TOKENIZER, queries.PACKING_TOKENIZER]
)
def counter_and_library(request):
    path = resolve_tokenizer_path(request.param)
    return TokenCounter(BytePairTokenizer(path)), Tokenizer.from_file(path)


def make_modified_tokenizer(output_dir, modify_config):
    config = json.loads(
        Path(resolve_tokenizer_path(queries.COUNTING_TOKENIZER)).read_bytes()
    )
    modify_config(config)
    (output_dir / "altered.json").write_text(json.dumps(config))
    return BytePairTokenizer(str(output_dir / "altered.json"))


def test_counts_match_reference_tokenizer(spark, tables):
    reference = Tokenizer.from_file(resolve_tokenizer_path(queries.COUNTING_TOKENIZER))
    expected = []
    for doc_id, text in tables.docs:
        num_tokens = len(reference.encode(text or "", add_special_tokens=False))
        expected.append(
            (doc_id, len((text or "").encode()), num_tokens, num_tokens > 512)
        )
    actual = collect_multiset(
        queries.token_counts(spark, tables.folder).drop("n_whole")
    )
    assert sorted(actual.elements(), key=str) == sorted(expected, key=str)


@settings(deadline=None, max_examples=200)
@given(texts=st.lists(TEXT_STRATEGY, min_size=1))
def test_counts_match_reference_tokenizer_for_arbitrary_text(
    counter_and_library, texts
):
    counter, reference = counter_and_library
    expected = [len(reference.encode(text, add_special_tokens=False)) for text in texts]
    assert counter(pa.array(texts, pa.string()))[1].tolist() == expected


def test_counts_match_reference_tokenizer_for_latin_characters(counter_and_library):
    counter, reference = counter_and_library
    texts = [f"a{c}b {c}{c} 1{c}! {c}" for c in map(chr, range(0x250))]
    expected = [len(reference.encode(text, add_special_tokens=False)) for text in texts]
    assert counter(pa.array(texts))[1].tolist() == expected


def test_vocabulary_entry_unreachable_by_merges_is_not_counted_as_one_token(tmp_path):
    def use_minimal_vocabulary(config):
        vocabulary = ["a", "b", "c", "bc", "ab", "abc", "Ġ"]
        config["model"]["vocab"] = {
            token: token_id for token_id, token in enumerate(vocabulary)
        }
        config["model"]["merges"] = [["b", "c"], ["a", "b"], ["ab", "c"]]
        config["added_tokens"] = []

    tokenizer = make_modified_tokenizer(tmp_path, use_minimal_vocabulary)
    assert find_self_encoding_tokens(tokenizer) == ["a", "ab", "b", "bc", "c", "Ġ"]
    _, token_counts, whole_word_counts = TokenCounter(tokenizer)(
        pa.array(["ab", "abc"])
    )
    assert (token_counts.tolist(), whole_word_counts.tolist()) == ([1, 2], [1, 0])


def test_rejects_tokenizer_that_can_merge_across_words(tmp_path):
    with pytest.raises(ValueError, match="before each word"):
        make_modified_tokenizer(
            tmp_path, lambda config: config["pre_tokenizer"].update(use_regex=False)
        )


def test_invalid_utf8_counts_as_replacement_character(spark):
    # The corrupted text is synthetic test data.
    docs_df = spark.sql("SELECT 1 AS doc_id, cast(X'61FF' AS string) AS text")
    counts_df = count_tokens(
        docs_df, resolve_tokenizer_path(queries.COUNTING_TOKENIZER)
    )
    assert counts_df.select("n_bytes", "n_tokens").first() == (4, 2)
