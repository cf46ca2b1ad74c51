"""Vectorized byte-pair encoding (BPE) merges over a batch of words."""

import numpy as np

from wearcast.llm.arrays import lengths_to_offsets, parent_indices, find_run_offsets

_NO_MERGE = np.iinfo(np.int32).max


class MergeTable:
    """BPE merge rules of a vocabulary. Row ``r`` of ``merges`` holds the left, right and merged IDs for rank ``r``."""

    def __init__(self, merges: np.ndarray):
        left, right, self._merged = merges.astype(np.int32).reshape(-1, 3).T
        keys = _pair_keys(left, right)
        order = np.argsort(keys, kind="stable")
        # Prepend a sentinel smaller than every key so the binary search always yields a valid index.
        self._keys = np.append(-1, keys[order])
        self._ranks = np.append(_NO_MERGE, order).astype(np.int32)
        token_ranks = np.full(merges.max(initial=0) + 1, -1)
        token_ranks[self._merged] = np.arange(len(keys))
        # If no merge can enable one of lower rank, all occurrences of a word's best pair can merge in one iteration.
        self._in_order = bool(
            (
                np.maximum(token_ranks[left], token_ranks[right]) < np.arange(len(keys))
            ).all()
        )
        token_lengths = [1] * len(token_ranks)
        for left_id, right_id, merged_id in merges.tolist():
            token_lengths[merged_id] = token_lengths[left_id] + token_lengths[right_id]
        self._longest_token = max(token_lengths)

    def apply(
        self, symbols: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply merges to words of the given ``lengths`` concatenated in ``symbols``. Return token IDs and offsets.

        Each iteration merges the lowest-ranked pair in every word, or in every region of a very long word. Only
        pairs adjacent to a merge are looked up again, and a word is removed from the working array once it has no
        merges left.
        """
        symbols = symbols.astype(np.int32)
        word_idx = parent_indices(lengths).astype(np.int32)
        ranks = np.full(len(symbols), _NO_MERGE, np.int32)
        stale_idx = np.arange(len(symbols))
        finished_symbols = [symbols[:0]]
        finished_word_idx = [word_idx[:0]]
        while len(symbols):
            ranks[stale_idx] = _NO_MERGE
            stale_idx = stale_idx[stale_idx < len(symbols) - 1]
            stale_idx = stale_idx[word_idx[stale_idx] == word_idx[stale_idx + 1]]
            ranks[stale_idx] = self._look_up(symbols[stale_idx], symbols[stale_idx + 1])

            word_offsets = find_run_offsets(word_idx)
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, word_offsets[:-1]), np.diff(word_offsets)
            )
            keep_mask = min_ranks != _NO_MERGE
            finished_idx = np.flatnonzero(~keep_mask)
            finished_symbols.append(symbols[finished_idx])
            finished_word_idx.append(word_idx[finished_idx])

            if self._in_order and np.diff(word_offsets).max() > 3 * self._longest_token:
                min_ranks = np.maximum(min_ranks, self._lowest_nearby(ranks))
            merge_idx = self._without_overlaps(
                np.flatnonzero((ranks == min_ranks) & (ranks != _NO_MERGE)),
                ranks,
                word_idx,
            )
            symbols[merge_idx] = self._merged[ranks[merge_idx]]
            keep_mask[merge_idx + 1] = False
            changed_mask = np.zeros(len(symbols), bool)
            changed_mask[merge_idx] = changed_mask[merge_idx - 1] = True
            keep_idx = np.flatnonzero(keep_mask)
            symbols = symbols[keep_idx]
            word_idx = word_idx[keep_idx]
            ranks = ranks[keep_idx]
            stale_idx = np.flatnonzero(changed_mask[keep_idx])
        word_idx = np.concatenate(finished_word_idx)
        token_ids = np.concatenate(finished_symbols)[
            np.argsort(word_idx, kind="stable")
        ]
        return token_ids, lengths_to_offsets(
            np.bincount(word_idx, minlength=len(lengths))
        )

    def _look_up(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = _pair_keys(left, right)
        key_idx = np.searchsorted(self._keys, keys, "right") - 1
        return np.where(self._keys[key_idx] == keys, self._ranks[key_idx], _NO_MERGE)

    def _lowest_nearby(self, ranks: np.ndarray) -> np.ndarray:
        """Return the minimum rank around each position, covering at least the maximum token length on either side.

        Only a lower-ranked pair within that distance can grow into a token that consumes one of a pair's symbols.
        A pair with no such neighbor is guaranteed to merge and can be merged immediately, so the number of
        iterations barely grows with word length.
        """
        block_mins = np.minimum.reduceat(
            ranks, np.arange(0, len(ranks), self._longest_token)
        )
        padded = np.pad(block_mins, 1, "edge")
        window_mins = np.minimum.reduce([padded[:-2], block_mins, padded[2:]])
        return np.repeat(window_mins, self._longest_token)[: len(ranks)]

    def _without_overlaps(
        self, positions: np.ndarray, ranks: np.ndarray, word_idx: np.ndarray
    ) -> np.ndarray:
        """Select non-overlapping merge positions from left to right, e.g. every other position in ``aaaaa``."""
        if not self._in_order:
            return positions[find_run_offsets(word_idx[positions])[:-1]]
        run_offsets = find_run_offsets(positions - np.arange(len(positions)))
        run_starts = np.repeat(positions[run_offsets[:-1]], np.diff(run_offsets))
        # Defer a run until its first position can merge, since that determines how the rest pair up.
        return positions[
            ((positions - run_starts) % 2 == 0)
            & (ranks[run_starts - 1] != ranks[run_starts])
        ]


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right
