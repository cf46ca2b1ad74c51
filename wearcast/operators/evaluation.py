"""Evaluation of predicted remaining useful life (``predicted_rul``) against ground truth (``true_rul``)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    expr,
    floor,
    least,
    lit,
    posexplode,
    row_number,
    sqrt,
    stddev_pop,
    when,
)

from wearcast.functions.metrics import (
    r2_from_stats,
    mean_squared_error,
    r2,
    residual,
    rmse,
)
from wearcast.functions.numbers import is_finite
from wearcast.operators.groups import Aggregate, OrderedGroups
from wearcast.operators.joins import skew_safe_join
from wearcast.operators.ordering import get_latest_per_key
from wearcast.operators.readings import HAS_KEY
from wearcast.schema import require_columns
from wearcast.sources.storage import checkpoint


def filter_valid_predictions(predictions_df: DataFrame) -> DataFrame:
    """Keep rows that have a unit, a cycle and a finite prediction."""
    require_columns(predictions_df, ["unit_id", "cycle", "predicted_rul"])
    return predictions_df.filter(f"{HAS_KEY} AND {is_finite('predicted_rul')}")


def get_latest_predictions(log_df: DataFrame) -> DataFrame:
    """Return the latest valid prediction per model and unit, ordered by ``cycle`` and then ``prediction_id``."""
    return get_latest_per_key(
        filter_valid_predictions(log_df),
        ["model_name", "unit_id"],
        "cycle",
        "prediction_id",
    )


def join_ground_truth(
    predictions_df: DataFrame,
    truth_df: DataFrame,
    unit_cols: Sequence[str] = ("unit_id",),
) -> DataFrame:
    """Join per-unit predictions to ``true_rul`` and add ``residual``. Unmatched or unlabelled units are dropped."""
    require_columns(predictions_df, [*unit_cols, "predicted_rul"])
    require_columns(truth_df, [*unit_cols, "true_rul"])
    labels_df = truth_df.filter("true_rul IS NOT NULL").select(*unit_cols, "true_rul")
    return predictions_df.join(labels_df, list(unit_cols)).withColumn(
        "residual", residual()
    )


def join_latest_with_truth(
    predictions_df: DataFrame,
    truth_df: DataFrame,
    unit_cols: Sequence[str] = ("unit_id",),
    label: str = "true_rul",
    version: str | None = None,
) -> DataFrame:
    """Join each unit's latest valid prediction to the ``label`` column of ``truth_df``.

    Ties within a cycle are broken by the highest ``version``. Other columns of ``predictions_df``
    are dropped, so an existing RUL column can't be mistaken for the ground truth.
    """
    latest_df = get_latest_per_key(
        filter_valid_predictions(predictions_df),
        unit_cols,
        "cycle",
        *([version] if version else []),
    )
    joined_df = join_ground_truth(
        latest_df.select(*unit_cols, "cycle", "predicted_rul"),
        truth_df.withColumnRenamed(label, "true_rul"),
        unit_cols,
    )
    return joined_df.select(
        *unit_cols, "cycle", "true_rul", "predicted_rul", "residual"
    )


def compute_accuracy(
    df: DataFrame,
    keys: Sequence[str] = (),
    actual: str = "true_rul",
    count: str = "n_units",
) -> DataFrame:
    """Compute ``rmse``, ``r2`` and the row count per group. ``count`` names the row count column."""
    return df.groupBy(*keys).agg(
        F.count("*").alias(count), rmse(actual).alias("rmse"), r2(actual).alias("r2")
    )


def compute_partial_accuracy(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute per-group partial aggregates that :func:`combine_accuracy` can merge."""
    return df.groupBy(*keys).agg(
        F.count("*").alias("n_units"),
        mean_squared_error().alias("mean_squared_error"),
        *(
            expr(f"{func}(true_rul) AS {func}_truth")
            for func in ("avg", "var_pop", "min", "max")
        ),
    )


def combine_accuracy(partials_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge a few :func:`compute_partial_accuracy` rows per group into the :func:`compute_accuracy` metrics."""
    count = col("n_units")
    partial_mean = col("avg_truth")
    window = Window.partitionBy(*keys)
    group_mean = F.sum(count * partial_mean).over(window) / F.sum(count).over(window)
    variance_df = partials_df.withColumn(
        "spread", col("var_pop_truth") + (partial_mean - group_mean) ** 2
    )
    mse, variance = (
        F.sum(count * col(name)) / F.sum(count)
        for name in ("mean_squared_error", "spread")
    )
    r2_score = r2_from_stats(
        F.sum(count), mse, variance, F.min("min_truth") == F.max("max_truth")
    )
    return variance_df.groupBy(*keys).agg(
        F.sum(count).alias("n_units"), sqrt(mse).alias("rmse"), r2_score.alias("r2")
    )


def build_leaderboard(df: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Compute accuracy metrics per ``model_name`` and flag the best model with ``is_best``."""
    return flag_best_model(compute_accuracy(df, [*within, "model_name"]), within)


def flag_best_model(scores_df: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Add ``is_best`` to flag the lowest ``rmse``, breaking ties by ascending ``model_name``."""
    # The window has only one row per model. Round the RMSE so that floating-point differences
    # caused by summation order don't break ties.
    window = Window.partitionBy(*within).orderBy(F.round("rmse", 10), "model_name")
    return scores_df.withColumn("is_best", row_number().over(window) == 1)


def summarize_residuals(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute the count, mean, population standard deviation, min and max of the residuals per group."""
    return df.groupBy(*keys).agg(
        F.count("*").alias("n_units"),
        avg("residual").alias("mean_residual"),
        stddev_pop("residual").alias("std_residual"),
        F.min("residual").alias("min_residual"),
        F.max("residual").alias("max_residual"),
    )


def compute_histogram(
    df: DataFrame, keys: Sequence[str], value_col: str, n_bins: int = 20
) -> DataFrame:
    """Compute ``n_bins`` equal-width bins over each group's range of ``value_col``, including empty bins.

    ``n_units`` counts the values in ``[lo, hi)``; the last bin also includes ``hi``. If all
    values are equal, the range is extended by 0.5 in each direction.
    """
    values_df = checkpoint(
        df.select(*keys, col(value_col).alias("value")).filter("value IS NOT NULL")
    )
    ranges_df = values_df.groupBy(*keys).agg(
        F.min("value").alias("lowest"), F.max("value").alias("highest")
    )
    is_constant = col("lowest") == col("highest")
    start = when(is_constant, col("lowest") - 0.5).otherwise(col("lowest"))
    span = when(is_constant, 1.0).otherwise(col("highest") - col("lowest"))

    def get_bin_edge(index: Column) -> Column:
        return start + span * index / n_bins

    # Multiply before dividing to avoid rounding errors for integers that fall exactly on a bin edge.
    bin_index = when(is_constant, n_bins // 2).otherwise(
        floor((col("value") - start) * n_bins / span)
    )
    binned_df = skew_safe_join(values_df, ranges_df, keys).withColumn(
        "below", least(bin_index, lit(n_bins - 1))
    )
    counts_sql = ", ".join(f"count_if(below = {index})" for index in range(n_bins))
    return (
        binned_df.groupBy(*keys, "lowest", "highest")
        .agg(expr(f"array({counts_sql}) AS counts"))
        .select(
            *keys, "lowest", "highest", posexplode("counts").alias("below", "n_units")
        )
        .withColumn("bin", col("below") + 1)
        .select(
            *keys,
            "bin",
            get_bin_edge(col("below")).alias("lo"),
            get_bin_edge(col("bin")).alias("hi"),
            "n_units",
        )
    )


def label_ranges(train_df: DataFrame, truth_df: DataFrame) -> DataFrame:
    """Compare the ranges of training ``rul`` and ground-truth ``true_rul``, with one row per split (``side``).

    ``n_outside`` counts the labels in one split that fall outside the other split's range.
    """
    labels_df = train_df.selectExpr("'train' AS side", "rul").unionByName(
        truth_df.selectExpr("'test' AS side", "true_rul AS rul")
    )
    counts_df = checkpoint(
        labels_df.filter("rul IS NOT NULL")
        .groupBy("side", "rul")
        .agg(F.count("*").alias("n"))
    )
    # At most two rows, so this is safe to broadcast.
    other_range_df = counts_df.groupBy(
        expr("if(side = 'train', 'test', 'train') AS side")
    ).agg(F.min("rul").alias("other_min"), F.max("rul").alias("other_max"))
    splits_df = labels_df.sparkSession.sql("VALUES ('train'), ('test') AS sides(side)")
    return (
        splits_df.unionByName(counts_df, allowMissingColumns=True)
        .join(broadcast(other_range_df), "side", "left")
        .groupBy("side")
        .agg(
            expr("coalesce(sum(n), 0L) AS n_labels"),
            F.min("rul").alias("min_rul"),
            F.max("rul").alias("max_rul"),
            expr("sum(if(rul < other_min OR rul > other_max, n, 0L)) AS n_outside"),
        )
    )


def predict_from_age(units_df: DataFrame, failed_df: DataFrame) -> DataFrame:
    """Predict each unit's RUL from the mean lifetime of failed units that reached at least its current age.

    Both inputs have one row per unit with its highest ``cycle``. Adds ``n_peers`` and ``predicted_rul``.
    Uses cumulative sums over distinct ages to avoid joining each unit to all of its peers.
    """
    ages_df = units_df.selectExpr("cycle", "0 AS failed").unionByName(
        failed_df.selectExpr("cycle", "1 AS failed")
    )
    failure_counts_df = ages_df.groupBy("cycle").agg(F.sum("failed").alias("n_failed"))
    oldest_first_df = checkpoint(
        failure_counts_df.selectExpr("*", "0 AS population", "~cycle AS step")
    )
    peer_totals = OrderedGroups.of(
        oldest_first_df, ["population"], "step"
    ).with_windows(
        running=[
            Aggregate("n_peers", "sum", "n_failed"),
            Aggregate("lives", "sum", "n_failed * double(cycle)"),
        ]
    )
    by_age_df = peer_totals.rows().selectExpr(
        "cycle", "n_peers", "try_divide(lives, n_peers) - cycle AS predicted_rul"
    )
    return skew_safe_join(units_df, by_age_df, ["cycle"])
