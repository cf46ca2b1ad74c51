"""Binned training rows, packed at three features per two bytes, and the Spark jobs that train trees on them.

MLlib copies the rows for every fit, at four bytes per feature, and aggregates all of them at every level of every
tree. Here all fits share one copy, and at most half of the rows are aggregated below the root. A node shared by
several trees of a forest has its histograms computed for all of them at once.
"""

import math
import pickle
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, pmod, xxhash64

from wearcast.functions.numbers import finite_or_null
from wearcast.models import histograms
from wearcast.session import cleanup_shuffles

# Tasks use this module for histograms and scoring. Pickle it by value so executors don't need it installed.
cloudpickle.register_pickle_by_value(histograms)

# Approximate sample size for computing candidate split points. The candidates are evaluated on all rows.
_SPLIT_SAMPLE_ROWS = 10_000
# Up to this many rows, training in a single task is faster than launching a Spark job per tree level.
_SINGLE_TASK_MAX_ROWS = 200_000
# Single-task training holds all rows in memory at once, whereas distributed tasks process theirs in chunks.
_ONE_TASK_BYTES = 100_000_000
_MIN_TASK_ROWS = 50_000
# Each task adds overhead to hundreds of passes, and its histograms are about the same size regardless of row count.
_MAX_TASK_BYTES = 400_000_000
# Cached blocks of this size stay in the CPU cache during transfer to Python, which halves the transfer time.
_BLOCK_BYTES = 400_000
# Tasks concatenate blocks up to this size before computing histograms, to amortise the per-node overhead.
_COUNT_BYTES = 80_000_000
# Each pass has a fixed overhead, so a forest batches nodes into one pass until their histograms reach this size.
_BYTES_PER_PASS = 80_000_000
# Boosting caches the residuals at this interval of trees, and applies newer trees on the fly.
_TREES_PER_COPY = 4
# At this interval of trees, the cached residuals are recomputed from the labels to keep the RDD lineage short.
_TREES_PER_LINEAGE = 100


class EmptyTrainingSetError(ValueError):
    """Raised when the training set has no usable readings."""

    def __init__(self):
        super().__init__("There are no readings to train on")


@dataclass(frozen=True)
class BinnedRows:
    """Cached row ``blocks``, the indices of their ``features``, and each feature's upper bin edges (``cuts``).

    Targets are quantised to ``step``, a power of two of at most 1 that keeps sums of up to 2**50 exact. Sampling
    depends only on row keys and ``seed``, so the same rows produce the same trees regardless of partitioning.
    """

    blocks: RDD
    features: np.ndarray
    cuts: np.ndarray
    step: float
    mean_label: float
    label_range: tuple[float, float]
    seed: int

    def forest(self, n_trees: int, max_depth: int) -> list[np.ndarray]:
        """Fit trees on bootstrap samples. A tree with an empty sample predicts the mean label."""

        def fit_partition(blocks: Iterator[histograms.Block]) -> list[np.ndarray]:
            block, features = histograms.deduplicate_features(
                histograms.concat_blocks(blocks)
            )
            trees = histograms.grow_trees(
                n_trees, max_depth, partial(histograms.of_nodes, block, bootstrap=True)
            )
            for tree in trees:
                tree["feature"] = features[tree["feature"]]
            return trees

        if self.blocks.getNumPartitions() == 1:
            trees = self.blocks.mapPartitions(fit_partition).collect()
        else:
            nodes_per_pass = histograms.max_nodes_per_pass(
                _BYTES_PER_PASS, len(self.features)
            )
            trees = histograms.grow_trees(
                n_trees,
                max_depth,
                partial(self._measure, bootstrap=True),
                nodes_per_pass,
            )
        for tree in trees:
            tree["value"] = np.nan_to_num(tree["value"], nan=self.mean_label).clip(
                *self.label_range
            )
        return self._on_values(trees)

    def boosted(
        self, learning_rates: Sequence[float], max_depth: int
    ) -> list[np.ndarray]:
        """Fit one tree per learning rate on the residuals of the previous trees, scaling its output by that rate."""
        step = self.step

        def fit_tree(histogram_fn, rate: float) -> np.ndarray:
            (tree,) = histograms.grow_trees(1, max_depth, histogram_fn)
            tree["value"] = histograms.round_to_step(rate * tree["value"], step)
            return tree

        def fit_partition(blocks: Iterator[histograms.Block]) -> Iterator[np.ndarray]:
            block, features = histograms.deduplicate_features(
                histograms.concat_blocks(blocks)
            )
            for rate in learning_rates:
                tree = fit_tree(partial(histograms.of_nodes, block), rate)
                block = histograms.compute_residuals(block, [tree])
                tree["feature"] = features[tree["feature"]]
                yield tree

        if self.blocks.getNumPartitions() == 1:
            return self._on_values(self.blocks.mapPartitions(fit_partition).collect())
        trees = []
        residuals = self
        n_applied = 0
        cached_rdds = []
        try:
            for rate in learning_rates:
                if len(trees) - n_applied == _TREES_PER_COPY:
                    base, pending = (
                        (residuals, trees[n_applied:])
                        if len(trees) % _TREES_PER_LINEAGE
                        else (self, trees[:])
                    )
                    cached_rdds.append(_cache_blocks(base._unexplained(pending)))
                    residuals, n_applied = replace(self, blocks=cached_rdds[-1]), len(
                        trees
                    )
                trees.append(
                    fit_tree(partial(residuals._measure, after=trees[n_applied:]), rate)
                )
                if len(cached_rdds) > 1:
                    cached_rdds.pop(0).unpersist()
        finally:
            for rdd in cached_rdds:
                rdd.unpersist()
        return self._on_values(trees)

    def _unexplained(self, trees: Sequence[np.ndarray]) -> RDD:
        """Return the blocks with their targets replaced by the residuals after applying ``trees``."""

        def subtract_predictions(
            blocks: Iterator[histograms.Block],
        ) -> Iterator[histograms.Block]:
            for block in histograms.iter_buffered_blocks(blocks, _COUNT_BYTES):
                yield from histograms.pieces(
                    histograms.compute_residuals(block, trees), _BLOCK_BYTES
                )

        return self.blocks.mapPartitions(subtract_predictions)

    def _measure(
        self,
        nodes: Sequence[histograms.NodeAddress],
        bootstrap: bool = False,
        after: Sequence[np.ndarray] = (),
    ) -> Iterator[np.ndarray]:
        """Compute histograms for ``nodes`` over all rows in one job, on the residuals of the trees in ``after``."""

        def compute_histograms(
            blocks: Iterator[histograms.Block],
        ) -> Iterator[tuple[int, tuple]]:
            totals = []
            for block in histograms.iter_buffered_blocks(blocks, _COUNT_BYTES):
                if len(totals):
                    totals += histograms.of_nodes(block, nodes, bootstrap, after)
                else:
                    totals = histograms.of_nodes(block, nodes, bootstrap, after)
            return enumerate(map(histograms.pack, totals))

        def merge_histograms(
            partials: Iterator[tuple[int, tuple]],
        ) -> list[tuple[int, tuple]]:
            return [
                (node, histograms.pack(total))
                for node, total in histograms.sum_histograms(partials).items()
            ]

        partials, n_tasks = (
            self.blocks.mapPartitions(compute_histograms),
            self.blocks.getNumPartitions(),
        )
        # A shuffle is only worthwhile when there are too many partial histograms for one reducer.
        if (n_reducers := math.ceil(len(nodes) * n_tasks / 256)) > 1:
            partials = partials.partitionBy(
                min(n_reducers, len(nodes)), int
            ).mapPartitions(merge_histograms)
        packed = partials.collect()
        if n_reducers > 1:
            cleanup_shuffles(partials)
        return histograms.iter_histogram_sums(packed)

    def _on_values(self, trees: list[np.ndarray]) -> list[np.ndarray]:
        """Map block-local feature indices to the original ones, and thresholds from bin indices to feature values."""
        for tree in trees:
            tree["feature"] = self.features[tree["feature"]]
            tree["threshold"] = self.cuts[
                tree["feature"], tree["threshold"].astype(int)
            ]
        return trees


@contextmanager
def binned_rows(
    design: DataFrame, key: Sequence[str], seed: int
) -> Iterator[BinnedRows]:
    """Bin the ``features`` of rows labelled with ``rul``, and cache the result until the context exits."""
    label = expr(finite_or_null("double(rul)")).alias("label")
    rows = design.select("features", label, xxhash64(*key, lit(seed)).alias("hash"))
    stats = rows.selectExpr(
        "count(*)", "count(label)", "avg(label)", "min(label)", "max(label)"
    )
    n_rows, n_labelled, mean_label, min_label, max_label = stats.first()
    if not n_rows:
        raise EmptyTrainingSetError
    if n_labelled < n_rows:
        raise ValueError("Every reading to train on needs a finite label")
    step = 2.0 ** min(math.frexp(n_rows * max(-min_label, max_label))[1] - 50, 0)
    sample = (
        rows.filter(pmod("hash", lit(n_rows)) < _SPLIT_SAMPLE_ROWS)
        .select("features")
        .toArrow()
    )
    sample_values = histograms.to_matrix(sample[0].combine_chunks()).T
    cuts = np.array([histograms.compute_cut_points(values) for values in sample_values])
    # Drop single-bin features, which can't be split on. Always keep feature 0, because leaf nodes reference it.
    features = np.union1d(
        0, np.flatnonzero(np.isfinite(cuts[:, 0]) | np.isnan(sample_values).any(axis=1))
    )

    def to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bins = histograms.bin_and_pack(
                histograms.to_matrix(batch["features"])[:, features], cuts[features]
            )
            block = (
                bins,
                histograms.round_to_step(batch["label"].to_numpy(), step),
                batch["hash"].to_numpy().view(np.uint64),
            )
            yield pa.record_batch(
                {
                    "block": list(
                        map(pickle.dumps, histograms.pieces(block, _BLOCK_BYTES))
                    )
                }
            )

    n_tasks = _task_count(
        n_rows, len(features) + 16, design.sparkSession.sparkContext.defaultParallelism
    )
    pickled_blocks = rows.mapInArrow(to_blocks, "block binary").repartition(n_tasks)
    raw_blocks = pickled_blocks.rdd.map(lambda row: pickle.loads(row.block))
    blocks = _cache_blocks(
        raw_blocks.mapPartitions(partial(histograms.regrouped, min_bytes=_BLOCK_BYTES))
    )
    try:
        blocks.count()
        yield BinnedRows(
            blocks, features, cuts, step, mean_label, (min_label, max_label), seed
        )
    finally:
        blocks.unpersist()


def _task_count(n_rows: int, row_bytes: int, n_cores: int) -> int:
    """Return a task count that respects the size limits and, above the single-task row limit, loads cores evenly."""
    n_bytes = n_rows * row_bytes
    min_tasks = max(
        math.ceil(n_bytes / _MAX_TASK_BYTES), 2 if n_bytes > _ONE_TASK_BYTES else 1
    )
    if n_rows <= _SINGLE_TASK_MAX_ROWS:
        return min_tasks
    return max(
        min_tasks,
        min(n_cores * math.ceil(min_tasks / n_cores), n_rows // _MIN_TASK_ROWS),
    )


def _cache_blocks(blocks: RDD) -> RDD:
    """Persist blocks deserialised; the default storage level would decompress them on every pass."""
    return blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)
