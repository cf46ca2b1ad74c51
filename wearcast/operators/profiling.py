"""Data profiling for sensor tables: shape, missing data, distributions and drift."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    bitwise_not,
    broadcast,
    col,
    count_distinct,
    count_if,
    expr,
    inline,
    isnan,
    isnull,
    lit,
    stddev_pop,
    try_divide,
)

from wearcast.functions.numbers import finite_or_null
from wearcast.functions.sql import quoted, string
from wearcast.operators.channels import (
    unpivot_channels,
    fill_missing_channels,
    map_channel_names,
)
from wearcast.operators.distributions import QUARTILES, summarize_counts
from wearcast.operators.groups import Aggregate, OrderedGroups
from wearcast.operators.readings import Readings
from wearcast.operators.scaling import compute_value_statistics
from wearcast.sources.storage import checkpoint

# A single task merges all of a group's sketches, so cap the number of scan tasks, regardless of core count.
_MAX_SKETCHES = 10_000


class Profile(NamedTuple):
    """The results of :func:`table_shape`, :func:`preview` and :func:`describe`."""

    shape: DataFrame
    first_rows: DataFrame
    summary: DataFrame


def profile_readings(readings: Readings, n_preview_rows: int = 5) -> Profile:
    """Return the shape, a preview and per-channel statistics of raw readings, with non-finite values as null."""
    cleaned = Readings(
        readings.clean(readings.rows),
        readings.unit,
        readings.version,
        readings.channels,
    )
    return Profile(
        table_shape(cleaned.rows),
        preview(cleaned, n_preview_rows),
        describe(cleaned.rows, cleaned.channels),
    )


def table_shape(df: DataFrame) -> DataFrame:
    """Return a single row with ``n_rows`` and ``n_columns``."""
    return df.agg(F.count("*").alias("n_rows"), lit(len(df.columns)).alias("n_columns"))


def drop_empty_columns(df: DataFrame) -> DataFrame:
    """Drop columns that contain only nulls."""
    non_null_counts = df.selectExpr(
        *(f"count({quoted(name)})" for name in df.columns)
    ).first()
    return df.drop(
        *(
            name
            for name, count in zip(df.columns, non_null_counts, strict=True)
            if not count
        )
    )


def reading_order(readings: Readings) -> list[Column]:
    """Return ascending sort expressions for unit, cycle and version, with nulls last."""
    sort_cols = [
        *readings.unit,
        "cycle",
        *([readings.version] if readings.version else []),
    ]
    return [asc_nulls_last(name) for name in sort_cols]


def preview(readings: Readings, n_rows: int = 5) -> DataFrame:
    """Return the first ``n_rows`` raw rows, ordered by unit, cycle and version."""
    return readings.rows.orderBy(*reading_order(readings)).limit(n_rows)


def describe(df: DataFrame, channels: Sequence[str]) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min, max and exact quartiles of each channel."""
    counts_df = (
        unpivot_channels(df, channels)
        .groupBy("channel", "value")
        .agg(F.count("*").alias("weight"))
    )
    return fill_missing_channels(
        summarize_counts(checkpoint(counts_df), ["channel"]), channels
    )


def approximate_quartiles(
    df: DataFrame, keys: Sequence[str], channels: Sequence[str], accuracy: int = 2000
) -> DataFrame:
    """Compute the count, min, max and approximate quartiles of finite values per group and channel in one pass.

    Only sketches are shuffled. The relative rank error of a quartile is at most ``1 / accuracy``.
    """
    percentiles = ", ".join(f"{probability}D" for probability in QUARTILES.values())
    cleaned_df = df.selectExpr(
        *keys,
        *(f"{finite_or_null(quoted(name))} AS {quoted(name)}" for name in channels),
    )
    agg_templates = {
        "n_values": "count({0})",
        "min_value": "min({0})",
        "quartiles": f"percentile_approx({{0}}, array({percentiles}), {accuracy})",
        "max_value": "max({0})",
    }
    quartile_exprs = [
        f"quartiles[{index}] AS {name}" for index, name in enumerate(QUARTILES)
    ]
    summary_df = _aggregate_then_unpivot(
        cleaned_df.coalesce(_MAX_SKETCHES), keys, channels, agg_templates
    )
    return summary_df.selectExpr(
        *keys, "channel", "n_values", "min_value", *quartile_exprs, "max_value"
    )


def missing_counts(
    df: DataFrame, columns: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Count total rows and null, NaN, infinite and missing (null or NaN) values per group and ``column_name``."""
    counts_df = (
        unpivot_channels(df, columns, keys)
        .groupBy(*keys, "channel")
        .agg(
            F.count("*").alias("n_rows"),
            count_if(isnull("value")).alias("n_null"),
            count_if(isnan("value")).alias("n_nan"),
            count_if(F.abs("value") == float("inf")).alias("n_infinite"),
        )
        .withColumn("n_missing", col("n_null") + col("n_nan"))
    )
    return map_channel_names(counts_df, columns).withColumnRenamed(
        "channel", "column_name"
    )


def check_history_quality(readings: Readings) -> DataFrame:
    """Report missing cycles, duplicates, superseded versions and late arrivals for each unit."""
    version_col = readings.version

    def aggregate_by_cycle(df: DataFrame, keys: list[str]) -> DataFrame:
        return df.groupBy(*keys, "cycle").agg(
            F.count("*").alias("n_rows"),
            count_distinct(version_col).alias("n_versions"),
            F.min(version_col).alias("arrival"),
        )

    def aggregate_by_unit(cycles_df: DataFrame) -> DataFrame:
        return cycles_df.groupBy(*readings.unit).agg(
            F.sum("n_rows").alias("n_rows"),
            F.count("*").alias("n_cycles"),
            F.min("cycle").alias("first_cycle"),
            F.max("cycle").alias("last_cycle"),
            (F.max("cycle") - F.min("cycle") - F.count("*") + 1).alias("n_skipped"),
            (F.sum("n_rows") - F.sum("n_versions")).alias("n_copies"),
            (F.sum("n_versions") - F.count("*")).alias("n_replaced"),
            count_if(col("arrival") > col("earliest_from_here")).alias("n_late"),
        )

    # In descending cycle order, the running minimum is the earliest arrival of this or any later cycle.
    reversed_df = readings.keyed().select(
        *readings.unit, "cycle", version_col, bitwise_not("cycle").alias("step")
    )
    return (
        OrderedGroups.of(reversed_df, readings.unit, "step")
        .merge_ties(aggregate_by_cycle)
        .with_windows(running=[Aggregate("earliest_from_here", "min", "arrival")])
        .summarize(aggregate_by_unit)
    )


def compute_drift(
    df: DataFrame, baseline_df: DataFrame, keys: Sequence[str], channels: Sequence[str]
) -> DataFrame:
    """Compute drift metrics for each group and channel of ``df`` against all of ``baseline_df``.

    ``mean_shift`` and ``spread_ratio`` are in units of the baseline standard deviation, and are null if
    the baseline is constant. ``n_outside`` counts the values outside the baseline's range.
    """
    # Safe to broadcast: one row per channel, regardless of the baseline's size.
    baseline_stats_df = compute_value_statistics(
        unpivot_channels(baseline_df, channels)
    ).selectExpr(
        "channel",
        "mean_value",
        "min_value",
        "max_value",
        "if(min_value < max_value, std_value, null) AS scale",
    )
    drift_df = (
        unpivot_channels(df, channels, keys)
        .join(broadcast(baseline_stats_df), "channel", "left")
        .groupBy(*keys, "channel")
        .agg(
            F.count("value").alias("n_values"),
            try_divide(avg(col("value") - col("mean_value")), F.max("scale")).alias(
                "mean_shift"
            ),
            try_divide(stddev_pop("value"), F.max("scale")).alias("spread_ratio"),
            count_if(~col("value").between(col("min_value"), col("max_value"))).alias(
                "n_outside"
            ),
        )
    )
    return map_channel_names(drift_df, channels)


def _aggregate_then_unpivot(
    df: DataFrame,
    keys: Sequence[str],
    channels: Sequence[str],
    agg_templates: Mapping[str, str],
) -> DataFrame:
    """Aggregate all channels into one wide row per group, then unpivot to one row per group and channel.

    Sketch aggregates fall back to sort-based aggregation beyond 128 groups per task, so the channel
    is kept out of the grouping keys.
    """

    def build_summary_struct(channel: str) -> str:
        fields = ", ".join(
            f"{template.format(quoted(channel))} AS {name}"
            for name, template in agg_templates.items()
        )
        return f"struct({string(channel)} AS channel, {fields})"

    wide_df = df.groupBy(*keys).agg(
        expr(f"array({', '.join(map(build_summary_struct, channels))}) AS summaries")
    )
    return wide_df.select(*keys, inline("summaries"))
