"""Hash-based random splits that depend only on keys and a seed, not on partitioning, row order or retries."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import lit, shiftrightunsigned, when, xxhash64

from wearcast.operators.distributions import summarize_counts
from wearcast.sources.storage import checkpoint

SEED = 42
HOLDOUT_FRACTION = 0.2
IS_TRAIN = "side = 'train'"
IS_HOLDOUT = "side = 'holdout'"


def split_by_condition(condition: Column) -> Column:
    """Return a ``side`` column that is ``holdout`` where ``condition`` is true and ``train`` otherwise."""
    return when(condition, "holdout").otherwise("train").alias("side")


def split_by_row(
    keys: Sequence[str], fraction: float = HOLDOUT_FRACTION, seed: int = SEED
) -> Column:
    """Return a ``side`` column that holds out each row, identified by ``keys``, with probability ``fraction``."""
    return split_by_condition(_uniform_hash(keys, seed) < fraction)


def split_by_unit(
    df: DataFrame,
    unit_cols: Sequence[str],
    fraction: float = HOLDOUT_FRACTION,
    seed: int = SEED,
    min_units: int = 1,
) -> Column:
    """Return a ``side`` column that holds out all rows of approximately ``fraction`` of the units in ``df``.

    With two or more units, neither split is empty. With fewer than ``min_units``, no unit is held out.
    """
    quantiles = _unit_hash_quantiles(df, unit_cols, seed, {"cut": fraction})
    return split_by_condition(
        _uniform_hash(unit_cols, seed) <= quantiles.cut
        if quantiles and quantiles.n_values >= min_units
        else lit(False)
    )


def assign_unit_folds(
    df: DataFrame, unit_cols: Sequence[str], n_folds: int, seed: int = SEED
) -> Column:
    """Return a ``fold`` column that assigns the units in ``df`` evenly to folds 1 through ``n_folds``."""
    probabilities = {f"cut{fold}": fold / n_folds for fold in range(1, n_folds)}
    quantiles = _unit_hash_quantiles(df, unit_cols, seed, probabilities)
    above_cutoff = (
        [
            (_uniform_hash(unit_cols, seed) > quantiles[name]).cast("int")
            for name in probabilities
        ]
        if quantiles
        else []
    )
    return sum(above_cutoff, lit(1)).alias("fold")


def _uniform_hash(keys: Sequence[str], seed: int) -> Column:
    """Hash ``keys`` to a uniformly distributed value in [0, 1)."""
    return shiftrightunsigned(xxhash64(lit(seed), *keys), 11) / float(2**53)


def _unit_hash_quantiles(
    df: DataFrame, unit_cols: Sequence[str], seed: int, probabilities: dict[str, float]
) -> Row | None:
    """Compute exact quantiles of the unit hashes. Using them as cutoffs balances a split without a join."""
    hashes_df = (
        df.select(_uniform_hash(unit_cols, seed).alias("value"))
        .distinct()
        .selectExpr("*", "1L AS weight", "0 AS pool")
    )
    return summarize_counts(checkpoint(hashes_df), ["pool"], probabilities).first()
