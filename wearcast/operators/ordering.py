"""Top-N selection, deduplication and global row numbering."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    monotonically_increasing_id,
    spark_partition_id,
)

from wearcast.session import create_small_dataframe
from wearcast.sources.storage import checkpoint


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    sort_cols: Sequence[Column | str],
    n: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their 1-based row number in ``rank_col``.

    Spark also applies the limit before the shuffle, so even a very large group shuffles few rows.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*sort_cols))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= n)


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], *version_cols: str
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row that sorts highest by ``version_cols``."""
    return top_n_per_group(
        df, keys, [desc(name) for name in version_cols], 1, "_place"
    ).drop("_place")


def sort_with_row_number(
    df: DataFrame, sort_cols: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Sort ``df`` globally and prepend a 1-based row number as ``output_col``.

    Rows are numbered within each sorted partition, then offset by the row count of the preceding partitions.
    """
    # Break ties by source partition ID so that rows with the same sort key can span multiple partitions.
    sorted_df = (
        df.withColumn("_origin", spark_partition_id())
        .orderBy(*sort_cols, "_origin")
        .drop("_origin")
    )
    indexed_df = checkpoint(
        sorted_df.withColumns(
            {"_part": spark_partition_id(), "_counter": monotonically_increasing_id()}
        )
    )
    # Collects only one row per partition, regardless of data volume.
    partitions = sorted(
        indexed_df.groupBy("_part")
        .agg(count("*").alias("size"), F.max("_counter"))
        .collect()
    )
    end_positions = accumulate(partition.size for partition in partitions)
    offsets = [
        (part_id, end - max_id)
        for (part_id, _, max_id), end in zip(partitions, end_positions, strict=True)
    ]
    offsets_df = create_small_dataframe(
        df.sparkSession, offsets, "_part int, _shift bigint"
    )
    row_number = (col("_counter") + col("_shift")).alias(output_col)
    return indexed_df.join(broadcast(offsets_df), "_part").select(
        row_number, *df.columns
    )
