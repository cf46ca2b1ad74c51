"""Helpers for aggregating all channels of a wide table with one set of expressions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from wearcast.functions.sql import quoted, string


def unpivot_channels(
    df: DataFrame, channels: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to one row per input row and channel, with ``id_cols``, the ``channel`` index and ``value``.

    Intended to feed an aggregation, which combines the exploded rows map-side. Indices are
    cheaper to group by than names; use :func:`map_channel_names` to restore the names afterwards.
    """
    values_sql = ", ".join(f"double({quoted(name)})" for name in channels)
    return df.selectExpr(
        *map(quoted, id_cols), f"posexplode(array({values_sql})) AS (channel, value)"
    )


def map_channel_names(df: DataFrame, channels: Sequence[str]) -> DataFrame:
    """Replace the indices in the ``channel`` column with the corresponding names from ``channels``."""
    return df.withColumn(
        "channel", expr(f"array({', '.join(map(string, channels))})[channel]")
    )


def fill_missing_channels(summary_df: DataFrame, channels: Sequence[str]) -> DataFrame:
    """Add a row with ``n_values`` 0 for each channel missing from the summary, then map indices to names."""
    indices_df = summary_df.sparkSession.range(0, len(channels), 1, 1).selectExpr(
        "int(id) AS channel"
    )
    return map_channel_names(
        indices_df.join(summary_df, "channel", "left").fillna(0, ["n_values"]), channels
    )
