"""Linear models of remaining useful life (RUL), fitted exactly in one pass.

History features are highly collinear: the running sums of constant channels are all multiples of
one another. On a singular system, MLlib falls back to an iterative solver that stops short of the
optimum, and it fits only one model at a time. This module instead aggregates Gram matrices in Spark,
for any number of groups at once, and solves each with a rank-aware solver.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, pandas_udf, posexplode
from pyspark.sql.types import ArrayType, DoubleType

from wearcast.functions.sql import double, quoted, string
from wearcast.models import least_squares
from wearcast.models.training_set import EmptyTrainingSetError, TrainingSet
from wearcast.operators.joins import skew_safe_join
from wearcast.operators.scaling import fit_statistics
from wearcast.sources.storage import Location, checkpoint

# Executors use this module for per-group fits. Pickle it by value so that they don't need it installed.
cloudpickle.register_pickle_by_value(least_squares)

_COEFFICIENTS_FILE = "coefficients.json"
# A task with many groups flushes its partial sums whenever they exceed this many matrix cells.
_MAX_BUFFERED_CELLS = 4_000_000


@dataclass(frozen=True)
class LinearModel:
    """A fitted linear model with an intercept and one coefficient per feature."""

    intercept: float
    coefficients: Sequence[float]

    def predict(self, df: DataFrame, output_col: str = "predicted_rul") -> DataFrame:
        """Add the prediction for each row's ``features`` as ``output_col``."""
        terms = [
            f"features[{index}] * {double(weight)}"
            for index, weight in enumerate(self.coefficients)
        ]
        return df.withColumn(
            output_col, expr(_balanced_sum_sql([double(self.intercept), *terms]))
        )

    def save(self, directory: Location) -> None:
        (directory / _COEFFICIENTS_FILE).write_json(asdict(self))

    @classmethod
    def load(cls, directory: Location) -> "LinearModel":
        return cls(**(directory / _COEFFICIENTS_FILE).read_json("linear model"))


@dataclass(frozen=True)
class Linear:
    """Ordinary least squares estimator with an intercept."""

    def fit(self, data: TrainingSet) -> LinearModel:
        """Fit on the training split of ``data``."""
        points_df = data.train.selectExpr(
            "array_append(features, double(rul)) AS point"
        )
        # Mean-centering keeps the sums numerically stable for features with a large mean and low variance.
        means = np.array([feature.fill_mean for feature in data.catalog.used])
        gram = gram_matrices(points_df, [], np.append(means, 0.0)).first().gram
        if not gram:
            raise EmptyTrainingSetError
        fit = least_squares.solve(gram)
        return LinearModel(
            float(fit.intercept - means @ fit.coefficients), fit.coefficients.tolist()
        )


def gram_matrices(
    df: DataFrame, keys: Sequence[str], origin: np.ndarray | float = 0.0
) -> DataFrame:
    """Compute ``gram`` for each group: the flattened sum of ``v v'`` with ``v = (1, point - origin)``.

    ``point`` must be an array column without nulls. Each task computes partial sums for its partition,
    and Spark aggregates them by cell, so a large group is spread across all the tasks that hold its rows.
    """
    keys = list(keys)

    def compute_partial_grams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = defaultdict(float)

        def flush_sums(key_schema: pa.Schema) -> pa.RecordBatch:
            key_arrays = [
                pa.array([group[i] for group in sums], dtype)
                for i, dtype in enumerate(key_schema.types)
            ]
            grams = pa.array([sums.pop(group).ravel() for group in list(sums)])
            return pa.record_batch([*key_arrays, grams], [*keys, "gram"])

        for batch in batches:
            points = batch["point"].flatten().to_numpy().reshape(batch.num_rows, -1)
            vectors = np.column_stack([np.ones(batch.num_rows), points - origin])
            vectors_by_group = {(): vectors}
            if keys:
                indexed_keys = pa.table(batch.select(keys)).append_column(
                    "_row", [np.arange(batch.num_rows)]
                )
                groups = (
                    indexed_keys.group_by(keys, use_threads=False)
                    .aggregate([("_row", "list")])
                    .to_pylist()
                )
                vectors_by_group = {
                    tuple(group[key] for key in keys): vectors[group["_row_list"]]
                    for group in groups
                }
            for group, group_vectors in vectors_by_group.items():
                sums[group] += group_vectors.T @ group_vectors
            if len(sums) * vectors.shape[1] ** 2 > _MAX_BUFFERED_CELLS:
                yield flush_sums(batch.select(keys).schema)
        if sums:
            yield flush_sums(batch.select(keys).schema)

    schema = df.select(*keys).schema.add("gram", ArrayType(DoubleType()))
    return (
        df.select(*keys, "point")
        .mapInArrow(compute_partial_grams, schema)
        .select(*keys, posexplode("gram").alias("cell", "product"))
        .groupBy(*keys, "cell")
        .agg(F.sum("product").alias("product"))
        .groupBy(*keys)
        .agg(expr("sort_array(collect_list(struct(cell, product))).product AS gram"))
    )


def fit_per_group(df: DataFrame, group_col: str, channels: Sequence[str]) -> DataFrame:
    """Regress ``rul`` on the raw ``channels`` separately for each group, imputing nulls with the group's means.

    Returns one row per group: ``n_rows``, ``n_channels`` (non-constant only), ``rmse``, ``r2``, and the model's
    ``intercept``, with ``coefficients`` and ``fill_means`` in the order of ``channels``.
    ``df`` is scanned twice.
    """
    cols = [quoted(name) for name in channels]
    group_stats_df = checkpoint(
        df.groupBy(group_col).agg(
            count("*").alias("n_rows"),
            expr(f"array({', '.join(f'avg({col})' for col in cols)}) AS fill_means"),
            expr(
                f"array({', '.join(f'min({col}) < max({col})' for col in cols)}) AS varies"
            ),
        )
    )
    centered_exprs = [
        f"if(varies[{i}], coalesce({col} - fill_means[{i}], 0D), 0D)"
        for i, col in enumerate(cols)
    ]
    points_df = skew_safe_join(df, group_stats_df, [group_col]).selectExpr(
        quoted(group_col), f"array({', '.join(centered_exprs)}, double(rul)) AS point"
    )

    @pandas_udf(
        "intercept double, coefficients array<double>, mean_squared_error double, label_variance double"
    )
    def solve(grams: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(map(least_squares.solve, grams))

    fits_df = gram_matrices(points_df, [group_col]).select(
        group_col, solve("gram").alias("fit")
    )
    offset_sql = "aggregate(zip_with(fit.coefficients, fill_means, (a, b) -> a * b), 0D, (a, b) -> a + coalesce(b, 0D))"
    return group_stats_df.join(fits_df, group_col).selectExpr(
        quoted(group_col),
        "n_rows",
        "size(filter(varies, flag -> flag)) AS n_channels",
        "sqrt(fit.mean_squared_error) AS rmse",
        "1 - try_divide(fit.mean_squared_error, fit.label_variance) AS r2",
        f"fit.intercept - {offset_sql} AS intercept",
        f"array({', '.join(map(string, channels))}) AS channels",
        "fit.coefficients",
        "fill_means",
    )


def select_stepwise(df: DataFrame, channels: Sequence[str]) -> list[tuple[str, float]]:
    """Rank the non-constant ``channels`` by forward selection on ``rul``, with the RMSE after each step.

    Nulls are imputed with the channel's mean. ``df`` is scanned twice, regardless of the number of steps.
    """
    stats = fit_statistics(df, channels)
    candidates = [name for name in channels if stats[name].varies]
    if not candidates:
        return []
    centered_exprs = [
        f"coalesce({quoted(name)} - {double(stats[name].mean_value)}, 0D)"
        for name in candidates
    ]
    points_df = df.selectExpr(
        f"array({', '.join(centered_exprs)}, double(rul)) AS point"
    )
    steps = least_squares.forward_selection(gram_matrices(points_df, []).first().gram)
    return [(candidates[index], rmse) for index, rmse in steps]


def _balanced_sum_sql(terms: Sequence[str]) -> str:
    """Build a SQL sum that supports codegen, unlike a loop over an array. Balancing keeps the expression shallow."""
    middle = len(terms) // 2
    return (
        f"({_balanced_sum_sql(terms[:middle])} + {_balanced_sum_sql(terms[middle:])})"
        if middle
        else terms[0]
    )
