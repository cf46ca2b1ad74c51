"""Exact summary statistics, including quantiles, for groups of any size.

Spark's built-in exact ``percentile`` holds all distinct values of a group in one task's memory. This
module instead starts from value counts and derives ranks from their cumulative sum.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, sqrt, try_divide

from wearcast.operators.groups import Aggregate, OrderedGroups

QUARTILES = {"q1": 0.25, "q2": 0.5, "q3": 0.75}


def summarize_counts(
    counts_df: DataFrame,
    keys: Sequence[str],
    quantiles: Mapping[str, float] = QUARTILES,
) -> DataFrame:
    """Compute per-group statistics from a frequency table of each ``value`` and its count (``weight``).

    Returns one row per group with a non-null value: ``n_values``, ``mean_value``, the sample standard
    deviation ``std_value``, ``min_value``, one linearly interpolated column per entry of ``quantiles``,
    and ``max_value``. ``counts_df`` is read more than once, so it should be checkpointed.
    """
    ranked = OrderedGroups.of(
        counts_df.filter("value IS NOT NULL"), keys, "value"
    ).with_windows(
        running=[Aggregate("_through", "sum", "weight")],
        totals=[
            Aggregate("_count", "sum", "weight"),
            Aggregate("_sum", "sum", "value * weight"),
        ],
    )
    deviation = col("value") - col("_sum") / col("_count")
    sum_squares = F.sum(col("weight") * deviation * deviation)
    agg_exprs = [
        F.sum("weight").alias("n_values"),
        (F.max("_sum") / F.sum("weight")).alias("mean_value"),
        sqrt(try_divide(sum_squares, F.sum("weight") - 1)).alias("std_value"),
        F.min("value").alias("min_value"),
        *(
            _weighted_quantile(probability).alias(name)
            for name, probability in quantiles.items()
        ),
        F.max("value").alias("max_value"),
    ]
    return ranked.summarize(lambda df: df.groupBy(*keys).agg(*agg_exprs))


def _weighted_quantile(probability: float) -> Column:
    rank = f"{probability!r}D * (_count - 1)"
    lower = f"min(value) FILTER (WHERE _through > floor({rank}))"
    upper = f"min(value) FILTER (WHERE _through > ceil({rank}))"
    return expr(f"{lower} + ({upper} - {lower}) * max({rank} - floor({rank}))")
