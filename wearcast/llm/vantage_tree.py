"""Vantage-point trees over 64-bit fingerprints under Hamming distance (Yianilos, SODA 1993).

Distances between random fingerprints have low variance, so a single tree would rarely prune a branch.
If the bits are split into enough segments, however, a close pair differs by at most one bit in some segment. Each
segment therefore gets its own tree over those bits, where the triangle inequality bounds are much tighter.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np

_VANTAGE_TRIALS = 8
# Fall back to the next metric if the smaller side of a split has less than this fraction of the points.
_MIN_SPLIT_FRACTION = 0.2


class HammingMetric(NamedTuple):
    """Hamming distance over the bits in ``mask``, with ``reach`` as the search radius."""

    mask: int
    reach: int

    def between(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return np.bitwise_count((left ^ right) & np.uint64(self.mask)).astype(np.int16)


def build_covering_metrics(max_distance: int) -> list[list[HammingMetric]]:
    """Return (segment, full-width) metrics for trees that together find every pair within ``max_distance``."""
    n_segments = max_distance // 2 + 1
    segments = pairwise(64 * i // n_segments for i in range(n_segments + 1))
    full_metric = HammingMetric(2**64 - 1, max_distance)
    return [
        [HammingMetric(2**stop - 2**start, max_distance // n_segments), full_metric]
        for start, stop in segments
    ]


@dataclass(frozen=True)
class _Node:
    """An internal node. Points within ``radius`` of ``vantage`` go ``inside``. Children are nodes or leaf indices."""

    measure: HammingMetric
    vantage: np.uint64
    radius: int
    inside: "_Node | int"
    outside: "_Node | int"
    first_outside_leaf: int


class VantageTree:
    """Partitions the fingerprint space into leaves with at most ``leaf_size`` of the distinct ``points`` each.

    Each node uses the first of ``metrics`` that gives a balanced split; the last metric must cover all bits.
    ``leaves`` holds each leaf's indices into ``points``, ordered from innermost to outermost leaf.
    """

    def __init__(
        self, points: np.ndarray, leaf_size: int, metrics: Sequence[HammingMetric]
    ):
        self.leaves: list[np.ndarray] = []
        self._leaf_size = leaf_size
        self._measures = metrics
        self._root = self._grow(
            points, np.arange(len(points)), np.random.default_rng(0)
        )

    def homes(self, queries: np.ndarray) -> np.ndarray:
        """Return the index of the leaf that contains each query."""
        leaf_indices = np.zeros(len(queries), np.int32)
        for leaf, query_indices in self.search(
            queries, np.zeros_like(leaf_indices), nearby=False
        ):
            leaf_indices[query_indices] = leaf
        return leaf_indices

    def search(
        self, queries: np.ndarray, min_leaf: np.ndarray, nearby: bool = True
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each leaf with the indices of the queries that may match one of its points under all metrics.

        By the triangle inequality, the distances from a vantage point to a query and to its match differ by
        at most the metric's ``reach``. Each query skips the leaves before its ``min_leaf``.
        """
        stack = [(self._root, np.arange(len(queries)))]
        while stack:
            node, active = stack.pop()
            if not len(active):
                continue
            if isinstance(node, int):
                yield node, active
                continue
            distances = node.measure.between(queries[active], node.vantage)
            margin = node.measure.reach * nearby
            visit_inside = (distances - margin <= node.radius) & (
                min_leaf[active] < node.first_outside_leaf
            )
            stack += [
                (node.outside, active[distances + margin > node.radius]),
                (node.inside, active[visit_inside]),
            ]

    def _grow(
        self, points: np.ndarray, indices: np.ndarray, rng: np.random.Generator
    ) -> _Node | int:
        if len(indices) <= self._leaf_size:
            self.leaves.append(indices)
            return len(self.leaves) - 1
        candidates = points[rng.choice(indices, _VANTAGE_TRIALS)]
        for metric in self._measures:
            distances = metric.between(candidates[:, None], points[indices])
            # Higher distance variance means fewer queries have to visit both children.
            best = int(distances.var(axis=1).argmax())
            radius = int(
                np.abs(
                    2 * np.cumsum(np.bincount(distances[best])) - len(indices)
                ).argmin()
            )
            is_inside = distances[best] <= radius
            if _MIN_SPLIT_FRACTION <= is_inside.mean() <= 1 - _MIN_SPLIT_FRACTION:
                break
        inside = self._grow(points, indices[is_inside], rng)
        first_outside_leaf = len(self.leaves)
        outside = self._grow(points, indices[~is_inside], rng)
        return _Node(
            metric, candidates[best], radius, inside, outside, first_outside_leaf
        )
