"""Exact token counts that skip BPE merges for pre-tokens known to encode to a single token."""

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from rowtide.llm.arrays import segment_sums
from rowtide.llm.byte_pairs import BytePairTokenizer
from rowtide.llm.corpus import keyed, map_text_batches, format_report
from rowtide.llm.words import MemoizedFunction, lookup_indices


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Count each text's tokens as the `tokenizers` library would, in one pass without a shuffle.

    No BOS or EOS token is added, and a special token inside a text counts as one token. Null and
    empty texts have zero bytes and zero tokens. Duplicate rows each get their own result.

    Returns:
        `doc_id`, `n_bytes` in UTF-8, `n_tokens`, `n_whole` (the tokens that needed no merging)
        and `doc_key`.
    """
    counter = TokenCounter(BytePairTokenizer(tokenizer_path))
    return format_report(
        map_text_batches(
            keyed(docs), counter, "n_bytes long, n_tokens long, n_whole long"
        )
    )


def find_self_encoding_tokens(tokenizer: BytePairTokenizer) -> list[str]:
    """Return the vocabulary entries that, in isolation, encode to exactly their own token.

    Vocabulary membership is not sufficient: an earlier merge can make the token unreachable.
    """
    vocabulary = tokenizer.vocabulary()
    return sorted(
        text
        for text, token_id in vocabulary.items()
        if tokenizer.merge(text) == [token_id]
    )


class TokenCounter:
    """Counts tokens in text batches. Self-encoding tokens are computed once, on the driver."""

    def __init__(self, tokenizer: BytePairTokenizer):
        self._tokenizer = tokenizer
        self._whole = pa.array(find_self_encoding_tokens(tokenizer), pa.string())

    def __call__(self, texts: pa.Array) -> list:
        fragments = self._tokenizer.fragments(texts)
        counts = self._of_fragments(fragments.values).flatten()
        sums = [segment_sums(column.to_numpy(), fragments.sizes) for column in counts]
        return [pc.binary_length(texts), *sums]

    @cached_property
    def _of_fragments(self) -> MemoizedFunction:
        def count_fragment_tokens(fragments: pa.Array) -> pa.Array:
            pre_tokens = self._tokenizer.pre_tokens(fragments)
            is_single_token = lookup_indices(pre_tokens.values, self._whole) >= 0
            token_counts = np.ones(len(is_single_token), np.int64)
            token_counts[~is_single_token] = self._after_merges(
                pre_tokens.values.filter(~is_single_token)
            )
            sums = [
                segment_sums(column, pre_tokens.sizes)
                for column in (token_counts, is_single_token)
            ]
            return pa.StructArray.from_arrays(sums, ["tokens", "whole"])

        return MemoizedFunction(count_fragment_tokens)

    @cached_property
    def _after_merges(self) -> MemoizedFunction:
        def count_merged_tokens(pre_tokens: pa.Array) -> pa.Array:
            merged = map(
                self._tokenizer.merge, pre_tokens.to_numpy(zero_copy_only=False)
            )
            return pa.array(map(len, merged), pa.int32())

        return MemoizedFunction(count_merged_tokens)
