"""Split texts into passages and extract language-agnostic features that distinguish prose from low-quality text."""

import numpy as np
import pyarrow as pa

from wearcast.llm.arrays import lengths_to_offsets, parent_indices, concat_ranges
from wearcast.llm.words import WordBatch, mix64

# ASCII character classes. Three more classes follow these: other ASCII, UTF-8 lead bytes and continuation bytes.
_CHAR_CLASSES = (
    "abcdefghijklmnopqrstuvwxyz",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "0123456789",
    " ",
    "\n",
    ".",
    ",;:",
    "!?",
    "'\"()-",
    "|/\\<>[]{}=_",
    "#$%&*+@^~`",
)
_N_CHAR_CLASSES = len(_CHAR_CLASSES) + 3
_BYTE_TO_CHAR_CLASS = np.array(
    [
        next(
            (i for i, chars in enumerate(_CHAR_CLASSES) if chr(byte) in chars),
            len(_CHAR_CLASSES),
        )
        for byte in range(0x80)
    ]
    + [len(_CHAR_CLASSES) + 2] * 0x40
    + [len(_CHAR_CLASSES) + 1] * 0x40,
    np.uint8,
)
# Inclusive upper edges of the word-length histogram bins, in bytes. Longer words go into an overflow bin.
_LENGTH_BIN_EDGES = (1, 2, 3, 4, 6, 8, 11, 15, 25)
_LENGTH_TO_BIN = np.searchsorted(
    _LENGTH_BIN_EDGES, np.arange(_LENGTH_BIN_EDGES[-1] + 2)
)
_NGRAM_SIZE = 3

N_FEATURES = _N_CHAR_CLASSES + len(_LENGTH_BIN_EDGES) + 1 + 5


def extract_passage_features(
    texts: pa.Array, max_passage_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a matrix with ``N_FEATURES`` features per passage, and each text's row offsets into it.

    Each text is split evenly into passages of at most ``max_passage_words`` words; a text with no words yields one
    passage. The features are the character-class and word-length distributions, the rates of consecutive duplicate
    words, duplicate words within the passage and duplicate n-grams within the text, and the passage's word count
    and mean word length.
    """
    words = WordBatch(texts)
    passage_counts = np.maximum(-(-words.counts // max_passage_words), 1)
    text_idx = parent_indices(passage_counts)
    position = concat_ranges(0, passage_counts)
    word_offsets = (
        words.bounds[text_idx]
        + position * words.counts[text_idx] // passage_counts[text_idx]
    )
    byte_offsets = words.text_bounds[text_idx]
    byte_offsets[position > 0] = words.starts[word_offsets[position > 0]]
    n_words = np.diff(word_offsets, append=len(words))
    n_bytes = np.diff(byte_offsets, append=len(words.data))
    passage_idx = parent_indices(n_words)

    word_lengths = np.minimum(words.ends - words.starts, len(_LENGTH_TO_BIN) - 1)
    is_adjacent_repeat = (words.hashes[1:] == words.hashes[:-1]) & (
        passage_idx[1:] == passage_idx[:-1]
    )
    ngram_starts = concat_ranges(
        words.bounds[:-1], np.maximum(words.counts - _NGRAM_SIZE + 1, 0)
    )
    repeats = [
        passage_idx[1:][is_adjacent_repeat],
        _find_passages_with_repeats(words.hashes, passage_idx, passage_idx),
        _find_passages_with_repeats(
            words.phrase_hashes(None, _NGRAM_SIZE)[ngram_starts],
            text_idx[passage_idx[ngram_starts]],
            passage_idx[ngram_starts],
        ),
    ]
    word_feature_counts = np.column_stack(
        [
            _count_categories(
                _LENGTH_TO_BIN[word_lengths], n_words, len(_LENGTH_BIN_EDGES) + 1
            )
        ]
        + [np.bincount(indices, minlength=len(text_idx)) for indices in repeats]
    )
    char_class_counts = _count_categories(
        _BYTE_TO_CHAR_CLASS[words.data], n_bytes, _N_CHAR_CLASSES
    )
    ratios = np.hstack(
        [
            char_class_counts / np.maximum(n_bytes, 1)[:, None],
            word_feature_counts / np.maximum(n_words, 1)[:, None],
        ]
    )
    size_features = np.column_stack([n_words, n_bytes / np.maximum(n_words, 1)])
    return np.hstack([np.sqrt(ratios), np.log1p(size_features)]).astype(
        np.float32
    ), lengths_to_offsets(passage_counts)


def _count_categories(
    categories: np.ndarray, lengths: np.ndarray, n_categories: int
) -> np.ndarray:
    """Count the occurrences of each category in consecutive segments of the given ``lengths``."""
    flat_idx = np.repeat(np.arange(len(lengths)) * n_categories, lengths)
    flat_idx += categories
    return np.bincount(flat_idx, minlength=len(lengths) * n_categories).reshape(
        -1, n_categories
    )


def _find_passages_with_repeats(
    hashes: np.ndarray, group_idx: np.ndarray, passage_idx: np.ndarray
) -> np.ndarray:
    """Return the passage index of every duplicate hash within each group, excluding the first occurrence."""
    # Pack the passage index into the low bits of the key, so a single sort groups equal hashes in passage order.
    salts = mix64(np.arange(group_idx.max(initial=0) + 1, dtype=np.uint64))
    n_bits = int(passage_idx.max(initial=0)).bit_length()
    keys = np.sort(
        (hashes + salts[group_idx]) << n_bits | passage_idx.astype(np.uint64)
    )
    return (keys[1:][(keys[1:] ^ keys[:-1]) < 2**n_bits] & (2**n_bits - 1)).astype(
        np.int64
    )
