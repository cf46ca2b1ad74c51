"""Pairwise channel correlations and univariate regressions of remaining useful life."""

from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, count, covar_pop, expr

from wearcast.functions.sql import quoted
from wearcast.operators.channels import unpivot_channels, fill_missing_channels
from wearcast.operators.features import label_histories
from wearcast.operators.readings import Readings
from wearcast.session import create_small_dataframe

_CORRELATION_SQL = """if(
    variance_x > 0 AND variance_y > 0,
    greatest(-1D, least(1D, try_divide(covariance, sqrt(variance_x) * sqrt(variance_y)))),
    null
) AS correlation"""


def compute_correlations(df: DataFrame, channels: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of each channel pair over the rows where both are non-null.

    Each task reduces its partition to a few channel-by-channel matrices; only those are shuffled.
    """
    partials_df = _partial_moments(df, channels)
    pair_window = Window.partitionBy("couple")
    for axis in "xy":
        global_mean = F.sum(col("n") * col(f"mean_{axis}")).over(pair_window) / F.sum(
            "n"
        ).over(pair_window)
        partials_df = partials_df.withColumn(
            f"shift_{axis}", col(f"mean_{axis}") - global_mean
        )
    moments_df = partials_df.groupBy("couple").agg(
        F.sum("n").cast("bigint").alias("n_pairs"),
        expr("sum(products + n * shift_x * shift_y) / sum(n) AS covariance"),
        expr(
            "if(min(min_x) < max(max_x), sum(squares_x + n * shift_x * shift_x) / sum(n), 0) AS variance_x"
        ),
        expr(
            "if(min(min_y) < max(max_y), sum(squares_y + n * shift_y * shift_y) / sum(n), 0) AS variance_y"
        ),
    )
    pairs_df = create_small_dataframe(
        df.sparkSession,
        [(pair_id, *pair) for pair_id, pair in enumerate(combinations(channels, 2))],
        "couple bigint, channel_a string, channel_b string",
    )
    return pairs_df.join(moments_df, "couple", "left").selectExpr(
        "channel_a", "channel_b", "coalesce(n_pairs, 0L) AS n_pairs", _CORRELATION_SQL
    )


def fit_univariate_regressions(readings: Readings) -> DataFrame:
    """Fit a separate least-squares regression of ``rul`` on each channel of run-to-failure readings."""
    channels = readings.channels
    # Centre values near the channel mean, since the intercept multiplies the slope's rounding error by
    # that mean. This costs one scan without shuffling the readings, and yields one row per channel.
    values_df = unpivot_channels(readings.clean(readings.keyed()), channels)
    origins_df = values_df.groupBy("channel").agg(avg("value").alias("origin"))
    moments_df = (
        unpivot_channels(label_histories(readings.histories()), channels, ["rul"])
        .filter("value IS NOT NULL")
        .join(broadcast(origins_df), "channel")
        .withColumn("x", col("value") - col("origin"))
        .groupBy("channel")
        .agg(
            count("*").alias("n_values"),
            (F.max("origin") + avg("x")).alias("mean_x"),
            avg("rul").alias("mean_y"),
            covar_pop("x", "rul").alias("covariance"),
            # Merging partial aggregates can give constant values a tiny variance, so compare min and max.
            expr("if(min(x) < max(x), var_pop(x), 0) AS variance_x"),
            expr("if(min(rul) < max(rul), var_pop(rul), 0) AS variance_y"),
        )
    )
    regressions_df = moments_df.selectExpr(
        "channel",
        "n_values",
        "try_divide(covariance, variance_x) AS slope",
        "mean_y - slope * mean_x AS intercept",
        _CORRELATION_SQL,
        "sqrt(abs(variance_y - slope * covariance)) AS rmse",
    )
    return fill_missing_channels(regressions_df, channels)


def _partial_moments(df: DataFrame, channels: Sequence[str]) -> DataFrame:
    """Compute the count ``n``, means, min/max and centred sums per partition and channel pair (``couple``)."""
    n_channels = len(channels)
    stat_names = ("mean", "squares", "min", "max")
    columns = [
        "n",
        "products",
        *(f"{stat}_{axis}" for stat in stat_names for axis in "xy"),
    ]

    def accumulate_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Entry [a, b] holds the statistic for channel a over the rows where channel b is also non-null.
        n, sums, squares, products = np.zeros((4, n_channels, n_channels))
        minima, maxima = np.full((2, n_channels, n_channels), np.nan)
        origin = np.full(n_channels, np.nan)
        for batch in batches:
            values = np.stack(
                [column.to_numpy(zero_copy_only=False) for column in batch.columns]
            )
            is_valid = ~np.isnan(values)
            for channel in np.flatnonzero(is_valid.any(axis=1)):
                if np.isnan(origin[channel]):
                    origin[channel] = np.nanmedian(values[channel])
                paired_values = values.compress(is_valid[channel], axis=1)
                minima[:, channel] = np.fmin(
                    minima[:, channel], np.fmin.reduce(paired_values, axis=1)
                )
                maxima[:, channel] = np.fmax(
                    maxima[:, channel], np.fmax.reduce(paired_values, axis=1)
                )
            centred = np.where(is_valid, values - origin[:, None], 0.0)
            mask = is_valid.astype(float)
            n += mask @ mask.T
            sums += centred @ mask.T
            squares += centred**2 @ mask.T
            products += centred @ centred.T
        offsets = sums / np.maximum(n, 1)
        channel_stats = [
            origin[:, None] + offsets,
            squares - sums * offsets,
            minima,
            maxima,
        ]
        matrices = [
            n,
            products - sums * offsets.T,
            *(stat for matrix in channel_stats for stat in (matrix, matrix.T)),
        ]
        pair_stats = [matrix[np.triu_indices(n_channels, 1)] for matrix in matrices]
        yield pa.record_batch(
            [np.arange(len(pair_stats[0])), *pair_stats], ["couple", *columns]
        )

    schema = ", ".join(["couple bigint", *(f"{name} double" for name in columns)])
    return (
        df.selectExpr(*map(quoted, channels))
        .mapInArrow(accumulate_moments, schema)
        .filter("n > 0")
    )
