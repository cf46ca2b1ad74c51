"""Random forests and gradient-boosted trees, trained on histograms aggregated by Spark."""

import io
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import ClassVar

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import GBTRegressionModel, RandomForestRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, posexplode

from wearcast.models import histograms
from wearcast.models.training_set import TrainingSet
from wearcast.operators.splits import SEED
from wearcast.sources.storage import Location

FOREST_DEPTH = 8

_TREES_FILE = "trees.npz"


@dataclass(frozen=True, eq=False)
class TreeEnsemble:
    """Trees stored as node arrays, with the maximum depth and feature count used in training."""

    trees: Sequence[np.ndarray]
    max_depth: int
    n_features: int

    def getMaxDepth(self) -> int:
        """Return the maximum depth. Named to match MLlib's ensemble API."""
        return self.max_depth


@dataclass(frozen=True)
class _TreeModel:
    """Base class for tree ensembles that predict from the ``features`` array column."""

    ensemble: TreeEnsemble
    averages: ClassVar[bool]
    mllib_type: ClassVar[type]

    def predict(self, df: DataFrame, output_col: str = "predicted_rul") -> DataFrame:
        """Add a prediction column computed from each row's ``features``."""
        trees = self.ensemble.trees
        divisor = len(trees) if self.averages else 1

        @arrow_udf("double")
        def predict_batch(features: pa.Array) -> pa.Array:
            return pa.array(
                histograms.predict_trees(trees, histograms.to_matrix(features))
                / divisor
            )

        return df.withColumn(output_col, predict_batch("features"))

    def save(self, folder: Location) -> None:
        trees, buffer = self.ensemble.trees, io.BytesIO()
        limits = self.ensemble.max_depth, self.ensemble.n_features
        np.savez(
            buffer,
            nodes=np.concatenate(trees),
            sizes=list(map(len, trees)),
            limits=limits,
        )
        (folder / _TREES_FILE).write_bytes(buffer.getvalue())

    @classmethod
    def load(cls, folder: Location):
        """Load a model written by :meth:`save`, or the equivalent model type saved by MLlib."""
        if (folder / "metadata").exists():
            return cls(_load_mllib_ensemble(cls.mllib_type, folder))
        arrays = np.load(io.BytesIO((folder / _TREES_FILE).read_bytes("trees")))
        return cls(
            TreeEnsemble(
                np.split(arrays["nodes"], arrays["sizes"].cumsum()[:-1]),
                *arrays["limits"].tolist()
            )
        )


class ForestModel(_TreeModel):
    """A fitted random forest that averages the predictions of its trees."""

    averages = True
    mllib_type = RandomForestRegressionModel

    def importances(self) -> list[float]:
        """Return feature importances: each feature's normalized split gain, averaged over the trees."""
        gains = [
            np.bincount(tree["feature"], tree["gain"], self.ensemble.n_features)
            for tree in self.ensemble.trees
        ]
        scores = sum(tree_gains / (tree_gains.sum() or 1) for tree_gains in gains)
        return (scores / (scores.sum() or 1)).tolist()

    def limited_to(self, max_depth: int) -> "ForestModel":
        """Return the forest pruned to ``max_depth``. Equivalent to retraining, as no split depends on deeper ones."""
        if max_depth >= self.ensemble.max_depth:
            return self
        trees = [histograms.prune_tree(tree, max_depth) for tree in self.ensemble.trees]
        return ForestModel(TreeEnsemble(trees, max_depth, self.ensemble.n_features))


class BoostedModel(_TreeModel):
    """A fitted gradient-boosted model that sums an initial prediction and residual corrections."""

    averages = False
    mllib_type = GBTRegressionModel

    def errors_by_tree(self, df: DataFrame) -> list[float | None]:
        """Compute the RMSE on labelled rows after each boosting iteration, in a single pass."""
        trees = self.ensemble.trees

        def sum_squared_errors(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                features = histograms.to_matrix(batch["features"])
                residuals = batch["rul"].to_numpy()
                sse = []
                for tree in trees:
                    residuals = residuals - histograms.predict_trees([tree], features)
                    sse.append(np.square(residuals).sum())
                yield pa.record_batch({"n_rows": [len(features)], "squares": [sse]})

        mse_df = (
            df.select("features", col("rul").cast("double"))
            .mapInArrow(sum_squared_errors, "n_rows bigint, squares array<double>")
            .select("n_rows", posexplode("squares").alias("tree", "squares"))
            .groupBy("tree")
            .agg(F.sum("squares") / F.sum("n_rows"))
        )
        return [math.sqrt(mse) for _, mse in sorted(mse_df.collect())] or [None] * len(
            trees
        )


@dataclass(frozen=True)
class Forest:
    """A random forest regressor that uses bootstrap samples and considers every feature at each split.

    Depth must be bounded because each level doubles the number of histograms exchanged between
    tasks. Use ``tune_forest_depth`` to evaluate other depths.
    """

    n_trees: int = 100
    max_depth: int = FOREST_DEPTH
    seed: int = SEED

    def fit(self, dataset: TrainingSet) -> ForestModel:
        """Fit on the training split of ``dataset``."""
        with dataset.laid_out(self.seed) as prepared:
            trees = prepared.binned.forest(self.n_trees, self.max_depth)
        return ForestModel(
            TreeEnsemble(trees, self.max_depth, len(prepared.binned.cuts))
        )


@dataclass(frozen=True)
class Boosted:
    """A gradient-boosted tree regressor with squared error loss.

    Each tree after the first is fitted to the residuals and scaled by ``learning_rate``.
    """

    n_trees: int = 100
    max_depth: int = 6
    learning_rate: float = 0.3
    seed: int = SEED

    def fit(self, dataset: TrainingSet) -> BoostedModel:
        """Fit on the training split of ``dataset``."""
        with dataset.laid_out(self.seed) as prepared:
            trees = prepared.binned.boosted(
                [1.0] + [self.learning_rate] * (self.n_trees - 1), self.max_depth
            )
        return BoostedModel(
            TreeEnsemble(trees, self.max_depth, len(prepared.binned.cuts))
        )


def _load_mllib_ensemble(model_type: type, folder: Location) -> TreeEnsemble:
    model = model_type.load(folder.path)
    trees = [[] for _ in range(model.getNumTrees)]
    weights = model.treeWeights
    depths = {}
    # MLlib assigns node IDs so that parents come before their children.
    for tree_id, node in (
        folder.spark.read.parquet((folder / "data").path)
        .orderBy("treeID", "nodeData.id")
        .collect()
    ):
        depth = depths.get((tree_id, node.id), 0)
        split = (node.id, node.id, 0, 0.0, 0.0)
        if node.leftChild >= 0:
            depths[tree_id, node.leftChild] = depths[tree_id, node.rightChild] = (
                depth + 1
            )
            feature, (threshold,), _ = node.split
            split = (
                node.leftChild,
                node.rightChild,
                feature,
                threshold,
                node.gain * node.impurityStats[0],
            )
        trees[tree_id].append((depth, weights[tree_id] * node.prediction, *split))
    return TreeEnsemble(
        [np.array(nodes, histograms.NODE_DTYPE) for nodes in trees],
        model.getMaxDepth(),
        model.numFeatures,
    )
