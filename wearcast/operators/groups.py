"""Window functions over ordered groups of any size.

A standard window processes each group in a single task, which fails when one unit or file holds a
third of all rows. :class:`OrderedGroups` first estimates group sizes, reading only the key columns.
Groups that fit in one task use a single shuffle and a standard window. Larger groups are split into
ordered blocks; each block is windowed independently and then combined with a summary of the
preceding blocks. Both paths produce the same results.
"""

import math
from collections.abc import Callable, Sequence
from contextlib import nullcontext
from dataclasses import dataclass, replace
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array_remove,
    ceil,
    col,
    collect_set,
    count,
    desc,
    explode,
    expr,
    lit,
    spark_partition_id,
)

from wearcast.functions.sql import quoted
from wearcast.operators.joins import skew_safe_join
from wearcast.operators.ordering import top_n_per_group
from wearcast.session import cached, max_group_rows
from wearcast.sources.storage import checkpoint

_BLOCK_COLUMN = "_block"

# Expected number of sampled rows for a group at the size limit, which sets the sampling fraction. Estimates
# are accurate to a few percent near the limit, and sampling avoids counting each of very many small groups.
_SAMPLES_PER_LIMIT = 2_000
# Keep blocks well below the group size limit so that hash partitioning balances them across tasks.
_BLOCKS_PER_LIMIT = 16
# Caps the number of block summaries per group. Beyond this, the block size grows instead.
_MAX_BLOCKS = 50_000

_MIN_TASK_ROWS = 1_000
# Window columns can widen a row to kilobytes, and downstream operators run in the same tasks.
_MAX_TASK_ROWS = 50_000

# SQL templates that merge a within-block aggregate with the same aggregate over the preceding blocks.
_MERGE_TEMPLATES = {
    "sum": "coalesce({earlier} + {own}, {earlier}, {own})",
    "max": "greatest({earlier}, {own})",
    "min": "least({earlier}, {own})",
}

_RUNNING_FRAME = "ROWS UNBOUNDED PRECEDING"
_PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


class Lag(NamedTuple):
    """Specification of a column ``name`` that lags the SQL expression ``value`` by ``offset`` rows per group."""

    name: str
    value: str
    offset: int


class Aggregate(NamedTuple):
    """Specification of a column ``name`` that applies ``function`` to the SQL expression ``value``, ignoring nulls."""

    name: str
    function: Literal["sum", "max", "min"]
    value: str


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by non-null ``keys`` and ordered by the non-null numeric column ``order``.

    ``short`` holds the groups that fit in one task, partitioned by key so that subsequent windows,
    aggregations and joins on the keys need no shuffle. ``long`` holds the oversized groups, if any.
    """

    keys: tuple[str, ...]
    order: str
    short: DataFrame
    long: DataFrame | None = None
    long_keys: DataFrame | None = None
    n_long_rows: int = 0

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: str,
        counts_df: DataFrame | None = None,
    ) -> "OrderedGroups":
        """Split ``df`` into short and long groups. The split affects execution only, not results.

        Estimating sizes scans ``df``, unless the materialized table ``counts_df`` provides each group's ``n_rows``.
        """
        limit = max_group_rows(df.sparkSession)
        is_long = f"_size > {limit}"
        fraction = min(_SAMPLES_PER_LIMIT / limit, 1.0)
        if counts_df is None:
            sample_df = df.select(*keys).sample(fraction, seed=0)
            sizes_context = cached(
                sample_df.groupBy(*keys).agg(ceil(count("*") / fraction).alias("_size"))
            )
        else:
            sizes_context = nullcontext(
                counts_df.select(*keys, col("n_rows").alias("_size"))
            )
        with sizes_context as sizes_df:
            totals = sizes_df.selectExpr(
                f"sum(if({is_long}, 0, _size))", f"sum(if({is_long}, _size, 0))"
            )
            n_short, n_long = (total or 0 for total in totals.first())
            if not n_long:
                return cls(
                    tuple(keys), order, _repartition_by_row_count(df, keys, n_short)
                )
            long_sizes_df = checkpoint(sizes_df.filter(is_long))
        with_size_df = skew_safe_join(df, long_sizes_df, keys, "left")
        short_df = _repartition_by_row_count(
            with_size_df.filter("_size IS NULL").drop("_size"), keys, n_short
        )
        long_df = with_size_df.filter("_size IS NOT NULL").drop("_size")
        return cls(
            tuple(keys), order, short_df, long_df, long_sizes_df.drop("_size"), n_long
        )

    def rows(self) -> DataFrame:
        """Return the union of the short and long groups."""
        return self.summarize(lambda df: df)

    def summarize(self, agg_func: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Apply ``agg_func``, typically an aggregation by key, before the union so short groups need no shuffle."""
        if self.long is None:
            return agg_func(self.short)
        return agg_func(self.short).unionByName(agg_func(self.long.drop(_BLOCK_COLUMN)))

    def merge_ties(
        self, merge_func: Callable[[DataFrame, list[str]], DataFrame]
    ) -> "OrderedGroups":
        """Merge rows that have the same keys and order value.

        ``merge_func`` receives a DataFrame and the grouping columns, and must preserve those columns.
        """
        group_cols = [*self.keys, self.order]
        long_df = (
            None
            if self.long is None
            else merge_func(self.long.drop(_BLOCK_COLUMN), group_cols)
        )
        return replace(self, short=merge_func(self.short, group_cols), long=long_df)

    def join(self, lookup_df: DataFrame, how: str = "inner") -> "OrderedGroups":
        """Join ``lookup_df``, which has one row per key, on the group keys. ``how`` is ``inner`` or ``left``."""
        keys = list(self.keys)
        short_df = self.short.join(lookup_df, keys, how)
        if self.long is None:
            return replace(self, short=short_df)
        long_df = skew_safe_join(
            self.long, lookup_df.join(self.long_keys, keys, "left_semi"), keys, how
        )
        return replace(self, short=short_df, long=long_df)

    def with_windows(
        self,
        lags: Sequence[Lag] = (),
        running: Sequence[Aggregate] = (),
        totals: Sequence[Aggregate] = (),
    ) -> "OrderedGroups":
        """Add columns for ``lags``, cumulative aggregates (``running``) and whole-group aggregates (``totals``).

        Lags require unique order values within each group.
        """
        short_df = self.short.selectExpr(
            "*",
            *_lag_expressions(lags, self.keys, self.order),
            *_aggregate_expressions(running, self.keys, self.order, _RUNNING_FRAME),
            *_aggregate_expressions(totals, self.keys, self.order, _UNBOUNDED_FRAME),
        )
        if self.long is None:
            return replace(self, short=short_df)
        blocks_df = checkpoint(
            self.long if _BLOCK_COLUMN in self.long.columns else self._cut_into_blocks()
        )
        long_df = (
            self._lag_across_blocks(blocks_df, lags)
            if lags
            else self._by_block(blocks_df)
        )
        if running or totals:
            long_df = self._aggregate_across_blocks(
                long_df, self._block_context(blocks_df, running, totals), running
            )
        return replace(self, short=short_df, long=long_df)

    @property
    def _block_keys(self) -> list[str]:
        return [*self.keys, _BLOCK_COLUMN]

    def _cut_into_blocks(self) -> DataFrame:
        """Sort the long groups and assign increasing block IDs to fixed-size row ranges in each partition."""
        limit = max_group_rows(self.long.sparkSession)
        block_size = math.ceil(
            max(limit / _BLOCKS_PER_LIMIT, self.n_long_rows / _MAX_BLOCKS)
        )
        # Break ties by source partition ID so that rows with the same sort key can span multiple partitions.
        sort_cols = [*self.keys, self.order, "_origin"]
        return (
            self.long.withColumn("_origin", spark_partition_id())
            .repartitionByRange(
                _task_count(self.long.sparkSession, self.n_long_rows), *sort_cols
            )
            .sortWithinPartitions(*sort_cols)
            .withColumn(
                _BLOCK_COLUMN, expr(f"monotonically_increasing_id() div {block_size}")
            )
            .drop("_origin")
        )

    def _by_block(self, df: DataFrame) -> DataFrame:
        return _repartition_by_row_count(df, self._block_keys, self.n_long_rows)

    def _lag_across_blocks(self, df: DataFrame, lags: Sequence[Lag]) -> DataFrame:
        """Pad each block with the rows immediately before it, compute the lags, then drop the padding."""
        max_offset = max(lag.offset for lag in lags)
        tails_df = top_n_per_group(
            df, self._block_keys, [desc(self.order)], max_offset, "_place"
        ).drop("_place")
        # A block may have fewer rows than the maximum offset, so several later blocks can need the same row.
        lookahead = (
            Window.partitionBy(*self.keys)
            .orderBy(self.order)
            .rowsBetween(1, max_offset)
        )
        padding_df = (
            tails_df.withColumn(
                "_later",
                array_remove(
                    collect_set(_BLOCK_COLUMN).over(lookahead), col(_BLOCK_COLUMN)
                ),
            )
            .withColumn(_BLOCK_COLUMN, explode("_later"))
            .drop("_later")
        )
        padded_df = df.withColumn("_own", lit(True)).unionByName(
            padding_df.withColumn("_own", lit(False))
        )
        lagged_df = self._by_block(padded_df).selectExpr(
            "*", *_lag_expressions(lags, self._block_keys, self.order)
        )
        return lagged_df.filter("_own").drop("_own")

    def _block_context(
        self, df: DataFrame, running: Sequence[Aggregate], totals: Sequence[Aggregate]
    ) -> DataFrame:
        """Return one row per block with the ``running`` aggregates over preceding blocks and the group ``totals``."""
        block_aggs_df = df.groupBy(*self._block_keys).agg(
            *(
                expr(f"{function}({value}) AS {quoted(name)}")
                for name, function, value in [*running, *totals]
            )
        )
        preceding_aggs = [
            Aggregate(_prefix_column_name(name), function, quoted(name))
            for name, function, _ in running
        ]
        total_aggs = [
            Aggregate(name, function, quoted(name)) for name, function, _ in totals
        ]
        return block_aggs_df.selectExpr(
            *map(quoted, self._block_keys),
            *_aggregate_expressions(
                preceding_aggs, self.keys, _BLOCK_COLUMN, _PRECEDING_FRAME
            ),
            *_aggregate_expressions(
                total_aggs, self.keys, _BLOCK_COLUMN, _UNBOUNDED_FRAME
            ),
        )

    def _aggregate_across_blocks(
        self, df: DataFrame, context_df: DataFrame, running: Sequence[Aggregate]
    ) -> DataFrame:
        partial_df = df.selectExpr(
            "*",
            *_aggregate_expressions(
                running, self._block_keys, self.order, _RUNNING_FRAME
            ),
        )
        merged_cols = {
            name: expr(
                _MERGE_TEMPLATES[function].format(
                    earlier=quoted(_prefix_column_name(name)), own=quoted(name)
                )
            )
            for name, function, _ in running
        }
        return (
            partial_df.join(context_df, self._block_keys)
            .withColumns(merged_cols)
            .drop(*map(_prefix_column_name, merged_cols))
        )


def add_group_row_number(
    df: DataFrame, keys: Sequence[str], order: str, name: str
) -> DataFrame:
    """Add a column ``name`` with the 1-based row number within each group, sorted by ``order``."""
    return (
        OrderedGroups.of(df, keys, order)
        .with_windows(running=[Aggregate(name, "sum", "1")])
        .rows()
    )


def _repartition_by_row_count(
    df: DataFrame, keys: Sequence[str], n_rows: int
) -> DataFrame:
    """Repartition by ``keys``, deriving the number of partitions from the row count.

    By default, Spark sizes partitions by shuffle bytes, which underestimates the cost of window functions.
    """
    return df.repartition(_task_count(df.sparkSession, n_rows), *keys)


def _task_count(spark: SparkSession, n_rows: int) -> int:
    parallelism = min(spark.sparkContext.defaultParallelism, n_rows / _MIN_TASK_ROWS)
    return math.ceil(max(parallelism, n_rows / _MAX_TASK_ROWS, 2))


def _prefix_column_name(name: str) -> str:
    return f"_earlier_{name}"


def _over_clause(keys: Sequence[str], order: str, frame: str = "") -> str:
    return f"OVER (PARTITION BY {', '.join(map(quoted, keys))} ORDER BY {quoted(order)} {frame})"


def _lag_expressions(lags: Sequence[Lag], keys: Sequence[str], order: str) -> list[str]:
    return [
        f"lag({value}, {offset}) {_over_clause(keys, order)} AS {quoted(name)}"
        for name, value, offset in lags
    ]


def _aggregate_expressions(
    aggregates: Sequence[Aggregate], keys: Sequence[str], order: str, frame: str
) -> list[str]:
    window = _over_clause(keys, order, frame)
    return [
        f"{function}({value}) {window} AS {quoted(name)}"
        for name, function, value in aggregates
    ]
