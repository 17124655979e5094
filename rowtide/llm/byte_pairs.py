"""Byte-pair encoding (BPE), split into stages so that repeated words are encoded only once."""

import codecs
import json
import os
import re
import unicodedata
from collections.abc import Iterator
from functools import cached_property
from itertools import chain, count
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from rowtide.llm.arrays import (
    sizes_to_offsets,
    from_binary_array,
    segment_sums,
    to_binary_array,
)
from rowtide.llm.words import Words

# Split patterns and configs for the two supported tokenizer families: one keeps a word's leading
# space in its pre-token, the other lowercases and drops whitespace. Both split before that space.
_BYTE_LEVEL_SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?[\p{L}]+| ?[\p{N}]+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_LOWERCASE_SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_BYTE_LEVEL_CONFIG = {
    "type": "ByteLevel",
    "add_prefix_space": False,
    "trim_offsets": True,
}
_BYTE_LEVEL_STEPS = [_BYTE_LEVEL_CONFIG | {"use_regex": True}]
_LOWERCASE_STEPS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
    {
        "type": "Split",
        "pattern": {"Regex": _LOWERCASE_SPLIT_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    _BYTE_LEVEL_CONFIG | {"use_regex": False},
]
# Text that behaves the same in all Unicode versions and regex engines and is unchanged by NFC.
_PLAIN_LATIN_PATTERN = r"\A[\t\n\r\x20-\x7E\xA1-\x{17F}]*\z"
# Possible lead bytes of a UTF-8 whitespace character.
_WHITESPACE_LEAD_BYTES = bytes(range(0x21)) + b"\xc2\xe1\xe2\xe3"


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in `directory`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class BytePairTokenizer:
    """A BPE tokenizer loaded from a `tokenizers` file on the driver and serialized with the tasks.

    Raises:
        ValueError: If a pre-token's ids could be nondeterministic or depend on surrounding text.
    """

    def __init__(self, path: str):
        self._definition = Path(path).read_text(encoding="utf-8")
        config = json.loads(self._definition)
        if config["model"]["type"] != "BPE" or config["model"].get("dropout"):
            raise ValueError(f"{path} is not a deterministic byte-pair tokenizer")
        context_flags = ("single_word", "lstrip", "rstrip", "normalized")
        if any(
            token[flag] for token in config["added_tokens"] for flag in context_flags
        ):
            raise ValueError(
                f"the added tokens of {path} depend on the text around them"
            )
        self.special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        steps = _get_pipeline_steps(config["normalizer"]) + _get_pipeline_steps(
            config["pre_tokenizer"]
        )
        specials_are_printable = re.fullmatch("[!-~]*", "".join(self.special_ids))
        if (
            steps not in (_BYTE_LEVEL_STEPS, _LOWERCASE_STEPS)
            or not specials_are_printable
        ):
            raise ValueError(f"{path} is not known to split its input before each word")
        self._lowers = steps == _LOWERCASE_STEPS

    def __getstate__(self) -> dict:
        return {
            name: vars(self)[name] for name in ("_definition", "special_ids", "_lowers")
        }

    def vocabulary(self) -> dict[str, int]:
        return self._library.get_vocab()

    def fragments(self, texts: pa.Array) -> Words:
        """Split texts before each word's leading space. No token spans such a boundary."""
        data, sizes = from_binary_array(texts, np.uint8)
        # Special tokens are extracted first, so the space before one stays with the preceding text.
        special_lead_bytes = bytes(content.encode()[0] for content in self.special_ids)
        is_word_start = np.ones(256, bool)
        is_word_start[list(_WHITESPACE_LEAD_BYTES + special_lead_bytes)] = False
        is_boundary = np.zeros(len(data) + 1, bool)
        space_positions = np.flatnonzero(data[:-1] == ord(" "))
        is_boundary[space_positions] = is_word_start[data[space_positions + 1]]
        offsets = sizes_to_offsets(sizes)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        values = to_binary_array(data, np.diff(boundaries)).view(pa.string())
        return Words(values, np.diff(np.searchsorted(boundaries, offsets)))

    def pre_tokens(self, fragments: pa.Array) -> Words:
        """Split each fragment into special tokens and pre-tokens, in the byte-level alphabet."""
        # Prefer the regex: `tokenizers` also tracks offsets, which makes it several times slower.
        is_plain = pc.match_substring_regex(fragments, _PLAIN_LATIN_PATTERN)
        for special_token in self.special_ids:
            is_plain = pc.and_not(
                is_plain, pc.match_substring(fragments, special_token)
            )
        plain_texts = pc.if_else(is_plain, fragments, "").to_numpy(zero_copy_only=False)
        splits = list(
            map(
                self._pattern.findall,
                map(str.lower, plain_texts) if self._lowers else plain_texts,
            )
        )
        for index in np.flatnonzero(~np.asarray(is_plain)):
            splits[index] = list(self._split_by_library(fragments[index].as_py()))
        values = pa.array(list(chain.from_iterable(splits)), pa.string())
        return Words(
            _to_byte_level_chars(values),
            np.fromiter(map(len, splits), np.int64, len(splits)),
        )

    def merge(self, pre_token: str) -> list[int]:
        """Apply the BPE merges to a pre-token and return its token ids."""
        if pre_token in self.special_ids:
            return [self.special_ids[pre_token]]
        return [token.id for token in self._model.tokenize(pre_token)]

    def _split_by_library(self, text: str) -> Iterator[str]:
        for part in self._special.split(text):
            if part in self.special_ids:
                yield part
                continue
            normalized = (
                self._library.normalizer.normalize_str(part) if self._lowers else part
            )
            for _, (start, end) in self._library.pre_tokenizer.pre_tokenize_str(
                normalized
            ):
                yield normalized[start:end]

    @cached_property
    def _library(self) -> Tokenizer:
        return Tokenizer.from_str(self._definition)

    @cached_property
    def _model(self):
        return self._library.model

    @cached_property
    def _pattern(self) -> re.Pattern:
        """The split regex, with Unicode letter and number classes expanded for plain Latin text."""
        pattern = (
            _LOWERCASE_SPLIT_PATTERN if self._lowers else _BYTE_LEVEL_SPLIT_PATTERN
        )
        for category in "LN":
            chars = (
                c
                for c in map(chr, range(0x180))
                if unicodedata.category(c)[0] == category
            )
            pattern = pattern.replace(rf"\p{{{category}}}", "".join(chars))
        return re.compile(pattern)

    @cached_property
    def _special(self) -> re.Pattern:
        longest_first = sorted(self.special_ids, key=len, reverse=True)
        return re.compile(f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})")


def _to_byte_level_chars(texts: pa.Array) -> pa.Array:
    """Map texts to the byte-level BPE alphabet.

    Printable, non-space bytes map to themselves, and all others to code points above 255.
    """
    latin1_chars = map(chr, range(256))
    substitutes = map(chr, count(256))
    alphabet = "".join(
        c if c.isprintable() and c != " " else next(substitutes) for c in latin1_chars
    )
    utf8_widths = np.array([len(char.encode()) for char in alphabet], np.uint8)
    data, sizes = from_binary_array(texts, np.uint8)
    mapped_text, _ = codecs.charmap_decode(data.tobytes(), "strict", alphabet)
    encoded = np.frombuffer(mapped_text.encode(), np.uint8)
    return to_binary_array(encoded, segment_sums(utf8_widths[data], sizes)).view(
        pa.string()
    )


def _get_pipeline_steps(config: dict | None) -> list[dict]:
    """Return the steps in a normalizer or pre-tokenizer config."""
    return (
        config.get("normalizers", config.get("pretokenizers", [config]))
        if config
        else []
    )
