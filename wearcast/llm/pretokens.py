"""Pre-tokenization: split text into words for BPE merges, following the rules of a tokenizer file."""

import json
import re
from collections.abc import Sequence

import numpy as np
import regex
from tokenizers import Tokenizer

from wearcast.llm.words import SPACE

# Byte-level vocabularies map these bytes to the same code point, and the remaining bytes to U+0100 onwards.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
    chr(0x100 + index): byte
    for index, byte in enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)))
}

# The built-in word pattern of the ByteLevel pre-tokenizer, which tokenizer files leave implicit.
_BYTE_LEVEL_WORD_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_LOWERCASE_NORMALIZER = {
    "type": "Sequence",
    "normalizers": [
        {"type": "NFC"},
        {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
        {"type": "Lowercase"},
    ],
}
_LOWERCASE_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# Matches anything except Latin, basic Cyrillic, common punctuation, kana and the original Han block. Only those
# ranges have the same character class, case mapping and composition in every Unicode version.
_UNICODE_VERSION_DEPENDENT_PATTERN = re.compile("[^\x00-ɏЀ-џ‐-‧ぁ-ゔァ-ヺ一-龥]")
# Lookup table of the bytes that can start a UTF-8 whitespace character.
_IS_WHITESPACE_LEAD_BYTE = np.isin(
    np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
)


def find_chunk_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return offsets of independently tokenizable chunks, splitting before each space not followed by whitespace."""
    is_boundary = np.zeros(len(data) + 1, bool)
    space_positions = np.flatnonzero(data[:-1] == SPACE)
    is_boundary[
        space_positions[~_IS_WHITESPACE_LEAD_BYTE[data[space_positions + 1]]]
    ] = True
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


class PreTokenizer:
    """Applies the special tokens, normalizer and pre-tokenizer defined in a tokenizer file.

    Supports plain byte-level tokenizers and lowercasing tokenizers that drop whitespace.
    Any other configuration raises ``ValueError``.
    """

    def __init__(self, spec: dict):
        steps = (spec["pre_tokenizer"] or {}).get("pretokenizers") or [
            spec["pre_tokenizer"] or {}
        ]
        *split_steps, last_step = steps
        if last_step.get("type") != "ByteLevel" or last_step["add_prefix_space"]:
            raise ValueError("The tokenizer must be byte-level, without a prefix space")
        rules = (
            spec["normalizer"],
            [step.get("pattern") for step in split_steps],
            last_step.get("use_regex", True),
        )
        self._lower = rules == (
            _LOWERCASE_NORMALIZER,
            [{"Regex": _LOWERCASE_WORD_PATTERN}],
            False,
        )
        if not self._lower and rules != (None, [], True):
            raise ValueError("Unsupported normaliser or pre-tokenizer")
        self._pattern = regex.compile(
            _LOWERCASE_WORD_PATTERN if self._lower else _BYTE_LEVEL_WORD_PATTERN
        )

        for token in spec["added_tokens"]:
            if " " in token["content"] or any(
                token[key] for key in ("single_word", "lstrip", "rstrip", "normalized")
            ):
                raise ValueError(
                    f"Unsupported options on the added token {token['content']}"
                )
        self._special_ids = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        longest_first = sorted(self._special_ids, key=len, reverse=True)
        self._specials = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._unusual = re.compile(
            f"{self._specials.pattern}|{_UNICODE_VERSION_DEPENDENT_PATTERN.pattern}"
        )
        empty_model = {"type": "BPE", "vocab": {}, "merges": []}
        self._rules = Tokenizer.from_str(
            json.dumps(spec | {"added_tokens": [], "model": empty_model})
        )

    def split(
        self, chunks: Sequence[str]
    ) -> tuple[list[str | bytes], list[int], dict[int, int]]:
        """Split ``chunks`` and return the words, each chunk's word offsets, and special token ids by word index."""
        words, offsets, special_ids_by_index = [], [0], {}
        needs_slow_path = self._unusual.search
        find_words = self._pattern.findall
        for chunk in chunks:
            if needs_slow_path(chunk):
                for part in self._specials.split(chunk):
                    if part in self._special_ids:
                        special_ids_by_index[len(words)] = self._special_ids[part]
                        words.append(" ")
                    else:
                        words += self._split_by_own_tables(part)
            else:
                words += find_words(chunk.lower() if self._lower else chunk)
            offsets.append(len(words))
        return words, offsets, special_ids_by_index

    def _split_by_own_tables(self, text: str) -> list[bytes]:
        """Split using the tokenizers library's Unicode tables, which differ from Python's for rare letters."""
        if self._rules.normalizer:
            text = self._rules.normalizer.normalize_str(text)
        return [
            bytes(map(CHAR_TO_BYTE.get, word))
            for word, _ in self._rules.pre_tokenizer.pre_tokenize_str(text)
        ]
