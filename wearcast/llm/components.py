"""Connected components, using union-find within a task and star contraction across the cluster."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, when

from wearcast.llm.runtime import materialize
from wearcast.operators.joins import salted_join
from wearcast.sources.storage import Location


class DisjointSets:
    """Vectorized union-find over ``0..size - 1``. The root of each set is its smallest member."""

    def __init__(self, size: int):
        self._parents = np.arange(size)

    def roots(self, members: np.ndarray) -> np.ndarray:
        current = self._parents[members]
        while not np.array_equal(parents := self._parents[current], current):
            self._parents[current] = self._parents[parents]
            current = self._parents[current]
        self._parents[members] = current
        return current

    def join(self, left: np.ndarray, right: np.ndarray) -> None:
        while len(left):
            left, right = self.roots(left), self.roots(right)
            is_disjoint = left != right
            left = left[is_disjoint]
            right = right[is_disjoint]
            np.minimum.at(
                self._parents, np.maximum(left, right), np.minimum(left, right)
            )


def find_component_roots(pairs_df: DataFrame, checkpoint_dir: Location) -> DataFrame:
    """Map every non-root ``node`` to its ``root``, the smallest node in its connected component.

    ``pairs_df`` has columns ``a`` and ``b``. Large-star and small-star steps alternate until only stars remain
    (Kiveris et al., SoCC 2014); each iteration is materialized in ``checkpoint_dir``. Neighbours are aggregated
    map-side and joins are salted to handle skew from high-degree nodes, so components can be of any size.
    """
    edges_df = pairs_df.filter("a != b").select(
        greatest("a", "b").alias("node"), least("a", "b").alias("root")
    )
    while True:
        edges_df = materialize(edges_df.distinct(), "edges", checkpoint_dir)
        if _is_star_forest(edges_df):
            return edges_df
        edges_df = _small_star(
            materialize(_large_star(edges_df), "lifted", checkpoint_dir)
        )


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined_df = salted_join(
        edges,
        _min_neighbours(edges).withColumnRenamed("node", "root"),
        ["root"],
        "left",
    )
    return joined_df.select("node", coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of those neighbours."""
    source_node = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    joined_df = salted_join(edges, _min_neighbours(edges), ["node"])
    return joined_df.select(source_node.alias("node"), col("lowest").alias("root"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node that points to a root has no other edge."""
    nodes_df = edges.selectExpr("stack(2, node, true, root, false) AS (node, points)")
    return (
        nodes_df.groupBy("node")
        .agg((F.max("points") & (count("*") > 1)).alias("open"))
        .filter("open")
        .count()
        == 0
    )
