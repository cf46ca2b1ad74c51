"""Lookup joins that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    ceil,
    coalesce,
    count,
    desc,
    expr,
    lit,
    octet_length,
    pmod,
    spark_partition_id,
    xxhash64,
)

from wearcast.session import max_broadcast_bytes, max_group_rows
from wearcast.sources.storage import checkpoint

# Salt only the most frequent keys, to bound the size of their broadcast. Any other key accounts for less
# than 1 / _MAX_SALTED_KEYS of the rows and is joined without salting.
_MAX_SALTED_KEYS = 500_000


def skew_safe_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``lookup_df``, which has one row per key, to ``df``, whose keys may be arbitrarily skewed.

    The lookup table is checkpointed and its size estimated first. A small table is broadcast to avoid
    shuffling ``df``. Otherwise, hot keys are salted in proportion to their row counts. ``how`` is
    ``inner`` or ``left``.
    """
    lookup_df = checkpoint(lookup_df)
    if can_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), list(keys), how)
    return salted_join(df, lookup_df, keys, how)


def can_broadcast(df: DataFrame, extra_columns: int = 0) -> bool:
    """Scan ``df`` to check whether it fits the broadcast limit with ``extra_columns`` more numeric columns."""
    row_bytes = lit(8 * (len(df.columns) + extra_columns + 1))
    for name, dtype in df.dtypes:
        if dtype == "string":
            row_bytes += coalesce(octet_length(name), lit(0))
        elif dtype.startswith("array"):
            row_bytes += coalesce(8 * array_size(name), lit(0))
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= max_broadcast_bytes(
        df.sparkSession
    )


def salted_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a shuffle join that salts the hot keys in ``df`` and replicates their ``lookup_df`` rows per salt."""
    # Identify hot keys by hash so that frequent null keys are salted too.
    key_hash = xxhash64(*keys).alias("_key")
    hot_keys_df = checkpoint(
        df.groupBy(key_hash)
        .agg(ceil(count("*") / max_group_rows(df.sparkSession)).alias("_salts"))
        .filter("_salts > 1")
        .orderBy(desc("_salts"))
        .limit(_MAX_SALTED_KEYS)
    )

    def with_salt_count(input_df: DataFrame) -> DataFrame:
        return (
            input_df.select("*", key_hash)
            .join(broadcast(hot_keys_df), "_key", "left")
            .fillna(1, ["_salts"])
        )

    # Unlike a random number, a hash gives each row the same salt when its task is retried.
    row_hash = xxhash64(*df.columns, spark_partition_id())
    salted_df = with_salt_count(df).withColumn("_salt", pmod(row_hash, "_salts"))
    replicated_df = with_salt_count(lookup_df).withColumn(
        "_salt", expr("explode(sequence(0L, _salts - 1))")
    )
    joined_df = salted_df.drop("_key", "_salts").join(
        replicated_df.drop("_key", "_salts"), [*keys, "_salt"], how
    )
    return joined_df.drop("_salt")
