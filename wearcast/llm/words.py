"""Vectorised word splitting and hashing for batches of texts, using flat arrays."""

from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash

from wearcast.llm.arrays import (
    to_binary_column,
    lengths_to_offsets,
    flatten_column,
    concat_ranges,
)

SPACE = ord(" ")

# SplitMix64 constants: the increment and the two finaliser multipliers.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are ASCII whitespace."""
    return (data == SPACE) | ((data >= 0x09) & (data <= 0x0D))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection in which every output bit depends on all input bits."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


class WordBatch:
    """A batch of texts split on ASCII whitespace, with words indexed consecutively across the batch.

    Word ``i`` is ``data[starts[i]:ends[i]]``, and text ``t`` has the words ``bounds[t]:bounds[t + 1]``.
    """

    def __init__(self, texts: pa.Array):
        self.data, self.text_bounds = flatten_column(texts)
        in_word = np.concatenate([[False], ~is_whitespace(self.data), [False]])
        prev_in_word = in_word[:-1]
        next_in_word = in_word[1:]
        is_boundary = prev_in_word != next_in_word
        is_boundary[self.text_bounds] = True
        self.starts = np.flatnonzero(is_boundary & next_in_word)
        self.ends = np.flatnonzero(is_boundary & prev_in_word)
        self.bounds = np.searchsorted(self.starts, self.text_bounds)
        self.counts = np.diff(self.bounds)
        self._inside = in_word[1:-1]

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        encoded = to_binary_column(
            self.data[self._inside], lengths_to_offsets(self.ends - self.starts)
        ).dictionary_encode()
        vocab = encoded.dictionary.to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, vocab), np.uint64, len(vocab))[
            encoded.indices.to_numpy()
        ]

    def phrase_hashes(
        self, start_indices: np.ndarray | None, length: int
    ) -> np.ndarray:
        """Hash the n-gram of ``length`` words at each of ``start_indices``, or every n-gram if it is ``None``."""
        if start_indices is None:
            count = max(len(self) - length + 1, 0)
            columns = (self.hashes[offset : offset + count] for offset in range(length))
        else:
            columns = (self.hashes[start_indices + offset] for offset in range(length))
        ngram_hashes = next(columns).copy()
        for column in columns:
            ngram_hashes *= _GOLDEN_GAMMA
            ngram_hashes += column
        return mix64(ngram_hashes) if length > 1 else ngram_hashes

    def stretches(self, starts: np.ndarray, stops: np.ndarray) -> pa.Array:
        """Return the text spanned by each word index range ``[start, stop)``."""
        sizes = self.ends[stops - 1] - self.starts[starts]
        return to_binary_column(
            self.data[concat_ranges(self.starts[starts], sizes)],
            lengths_to_offsets(sizes),
        ).view(pa.string())

    def spaced(self) -> tuple[bytes, np.ndarray]:
        """Concatenate all words, each followed by one space, and return the bytes and the words' byte offsets."""
        offsets = lengths_to_offsets(self.ends - self.starts + 1)
        in_word = np.ones(offsets[-1], bool)
        in_word[offsets[1:] - 1] = False
        joined = np.full(offsets[-1], SPACE, np.uint8)
        joined[in_word] = self.data[self._inside]
        return joined.tobytes(), offsets
