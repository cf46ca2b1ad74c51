"""Exact top-k inner product search with block-max pruning (Mallia, Suel and Tonellotto, SIGIR 2024)."""

from itertools import pairwise
from typing import NamedTuple

import numpy as np

from wearcast.llm.arrays import concat_ranges, find_run_offsets

_NO_SCORE = np.iinfo(np.int64).min
# Maximum number of blocks scored per query in one step. Limits the matches held in memory.
_MAX_STEP = 64


class SearchResults(NamedTuple):
    """The top rows for each query in rank order, and the number of blocks scored."""

    query: np.ndarray
    row: np.ndarray
    score: np.ndarray
    blocks_scored: int


class BlockIndex:
    """Index of integer vectors, grouped into blocks of consecutive ids. Each dimension is treated as a term.

    A block stores its vectors as a forward index, along with the maximum and minimum weight of every term. The
    minimum bounds the score contribution of a negative query weight.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, block_size: int):
        order = np.argsort(ids, kind="stable")
        self.ids = ids[order]
        self._vectors = vectors[order]
        self._block_size = block_size
        block_starts = np.arange(0, len(ids), block_size)
        self._highest = np.maximum.reduceat(self._vectors, block_starts)
        self._lowest = np.minimum.reduceat(self._vectors, block_starts)
        self._largest = float(np.abs(self._vectors).max(initial=0))

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> SearchResults:
        """Return the top ``k`` rows for each query, excluding its own id. Ties go to the smaller id.

        Each query visits blocks in descending order of their upper bounds and stops at the first bound below its
        k-th score. Queries advance together in steps of doubling size, so a block is scored for many queries at once.
        """
        # Floating point is much faster, and exact as long as every sum stays below 2**53 in magnitude.
        fits_float64 = (
            self._largest * np.abs(queries).sum(axis=1, dtype=np.float64).max(initial=0)
            < 2**53
        )
        queries = queries.astype(np.float64 if fits_float64 else np.int64)
        bounds = (
            np.maximum(queries, 0) @ self._highest.T
            + np.minimum(queries, 0) @ self._lowest.T
        ).astype(np.int64)
        block_order = np.argsort(-bounds, axis=1, kind="stable")
        bounds = np.take_along_axis(bounds, block_order, axis=1)

        top_matches = np.empty((3, 0), np.int64)
        # Row index and score of each query's current k-th best match.
        kth = np.full((2, len(queries), 1), _NO_SCORE)
        step, blocks_scored = slice(0, 1), 0
        while (
            needs_scoring := _outranks_kth(
                block_order[:, step] * self._block_size, bounds[:, step], kth
            )
        ).any():
            query_idx, blocks = (
                np.nonzero(needs_scoring)[0],
                block_order[:, step][needs_scoring],
            )
            order = np.argsort(blocks, kind="stable")
            new_matches = [
                self._score_block(
                    blocks[order[start]],
                    query_idx[order[start:stop]],
                    query_ids,
                    queries,
                    kth,
                )
                for start, stop in pairwise(find_run_offsets(blocks[order]))
            ]
            top_matches, ranks = _top_k_per_query(
                np.hstack([top_matches, *new_matches]), k
            )
            kth[:, top_matches[0, ranks == k - 1], 0] = top_matches[1:, ranks == k - 1]
            step = slice(step.stop, step.stop + min(step.stop, _MAX_STEP))
            blocks_scored += len(blocks)
        return SearchResults(*top_matches, blocks_scored)

    def _score_block(
        self,
        block: int,
        query_idx: np.ndarray,
        query_ids: np.ndarray,
        queries: np.ndarray,
        kth: np.ndarray,
    ) -> np.ndarray:
        """Return query, row and score for the block's rows that outrank the k-th match of a query in ``query_idx``."""
        rows = np.arange(
            block * self._block_size, min((block + 1) * self._block_size, len(self.ids))
        )
        scores = (queries[query_idx] @ self._vectors[rows].T).astype(np.int64)
        query, row = np.nonzero(
            _outranks_kth(rows, scores, kth[:, query_idx])
            & (query_ids[query_idx, None] != self.ids[rows])
        )
        return np.stack([query_idx[query], rows[row], scores[query, row]])


def _outranks_kth(rows: np.ndarray, scores: np.ndarray, kth: np.ndarray) -> np.ndarray:
    """Flag rows that outrank the k-th match. Breaking ties by row allows early termination on duplicate vectors."""
    kth_row, kth_score = kth
    return (scores > kth_score) | ((scores == kth_score) & (rows < kth_row))


def _top_k_per_query(matches: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    query, row, score = matches
    matches = matches[:, np.lexsort((row, -score, query))]
    ranks = concat_ranges(0, np.diff(find_run_offsets(matches[0])))
    return matches[:, ranks < k], ranks[ranks < k]
