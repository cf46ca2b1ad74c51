"""A keyed Parquet table with exactly-once upserts based on batch IDs."""

import re
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import collect_set, lit, pmod, xxhash64

from wearcast.operators.joins import skew_safe_join
from wearcast.operators.ordering import get_latest_per_key
from wearcast.session import create_small_dataframe, stream_buckets
from wearcast.sources.storage import Location, OwnFolder

_PART_PATTERN = re.compile(r"batches-(\d+)-(\d+)-\w+")
_BUCKET_COUNT_PATTERN = re.compile(r"_buckets-(\d+)")

# Number of similarly sized parts that triggers compaction into one.
_COMPACTION_FAN_IN = 4


class Buckets(NamedTuple):
    """Bucketing spec that hash-partitions tables on the ``key`` column into ``n_buckets`` directories."""

    key: str
    n_buckets: int

    @classmethod
    def of(cls, folder: Location, key: str) -> "Buckets":
        """Load the spec for tables under ``folder``. The first run permanently records the session's bucket count."""
        for marker_match in filter(
            None, map(_BUCKET_COUNT_PATTERN.fullmatch, folder.names())
        ):
            return cls(key, int(marker_match[1]))
        n_buckets = stream_buckets(folder.spark)
        (folder / f"_buckets-{n_buckets}").write_bytes(b"")
        return cls(key, n_buckets)

    @property
    def column(self) -> Column:
        """The expression for the ``bucket`` partition column."""
        return pmod(xxhash64(self.key), lit(self.n_buckets)).cast("int").alias("bucket")

    def holding(self, df: DataFrame) -> list[int]:
        """Return the distinct bucket IDs for the keys in ``df``."""
        return df.agg(collect_set(self.column)).first()[0]


class _Part(NamedTuple):
    """A directory containing the merged rows of batches ``first`` through ``last``."""

    first: int
    last: int
    folder: Location


class MergedTable:
    """A merge-on-read table that supports one writer at a time.

    ``merge_fn`` reduces each key to one row and must be associative. Plain Parquet has no in-place
    updates, and the cost of a full rewrite per batch would grow with the table. Instead, each batch
    is written as a separate part, similarly sized parts are compacted as they accumulate, and the
    remaining parts are merged on read. A part is visible only once it is complete. With
    ``bucket_by``, parts are partitioned by bucket so that readers can prune by key.
    """

    def __init__(
        self,
        folder: Location,
        schema: str,
        merge_fn: Callable[[DataFrame], DataFrame],
        bucket_by: Buckets | None = None,
    ):
        self._folder = folder
        self._schema = schema
        self._merge = merge_fn
        self._bucket_by = bucket_by
        self._parts = _list_active_parts(folder)

    def upsert(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Upsert ``df``, skipping replayed batches. ``batch_id`` defaults to the next ID in sequence."""
        next_id = self._parts[-1].last + 1 if self._parts else 0
        batch_id = next_id if batch_id is None else batch_id
        if batch_id < next_id:
            return
        self._parts.append(self._write(df, batch_id, batch_id))
        while len(self._parts) >= _COMPACTION_FAN_IN and _similar_in_size(
            self._parts[-_COMPACTION_FAN_IN:]
        ):
            self._rewrite_last(_COMPACTION_FAN_IN)

    def compact(self) -> None:
        """Compact all parts into one that any Parquet reader can read directly."""
        if len(self._parts) > 1:
            self._rewrite_last(len(self._parts))

    def read(self, buckets: Sequence[int] | None = None) -> DataFrame:
        """Return one row per key, optionally restricted to ``buckets``."""
        return (
            self._merge(self.unmerged(buckets))
            if len(self._parts) > 1
            else self.unmerged(buckets)
        )

    def unmerged(self, buckets: Sequence[int] | None = None) -> DataFrame:
        """Return the stored rows, at most one per key and part. Filter these to avoid merging unneeded keys."""
        return self._scan(self._parts, buckets)

    def _scan(
        self, parts: Sequence[_Part], buckets: Sequence[int] | None = None
    ) -> DataFrame:
        spark = self._folder.spark
        folders = [part.folder for part in parts]
        if buckets is not None:
            partition_names = {f"bucket={bucket}" for bucket in buckets}
            folders = [
                folder / name
                for folder in folders
                for name in folder.names()
                if name in partition_names
            ]
        if not folders:
            return create_small_dataframe(spark, [], self._schema)
        return spark.read.schema(self._schema).parquet(
            *(folder.path for folder in folders), recursiveFileLookup=True
        )

    def _write(self, df: DataFrame, first_batch_id: int, last_batch_id: int) -> _Part:
        folder = self._folder.new_folder(
            f"batches-{first_batch_id:08d}-{last_batch_id:08d}"
        )
        if self._bucket_by:
            bucketed_df = (
                self._merge(df)
                .select("*", self._bucket_by.column)
                .hint("rebalance", "bucket")
            )
            sorted_df = bucketed_df.sortWithinPartitions("bucket", self._bucket_by.key)
            sorted_df.write.parquet(folder.path, partitionBy="bucket")
        else:
            self._merge(df).write.parquet(folder.path)
        folder.mark_complete()
        return _Part(first_batch_id, last_batch_id, folder)

    def _rewrite_last(self, n_parts: int) -> None:
        old_parts = self._parts[-n_parts:]
        self._parts[-n_parts:] = [
            self._write(self._scan(old_parts), old_parts[0].first, old_parts[-1].last)
        ]
        for part in old_parts:
            if isinstance(part.folder, OwnFolder):
                part.folder.remove()


class UpsertTable:
    """A keyed table that keeps the row from the latest batch for each key."""

    def __init__(
        self,
        folder: Location,
        schema: str,
        keys: Sequence[str],
        bucket_by: Buckets | None = None,
    ):
        self._merge = lambda df: get_latest_per_key(df, keys, "batch_id")
        self._table = MergedTable(
            folder, f"{schema}, batch_id bigint", self._merge, bucket_by
        )

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Upsert ``df``, which must have at most one row per key.

        A replayed batch is rewritten rather than skipped: the write is idempotent, and a
        stateful stream commits its state only when the batch is consumed.
        """
        self._table.upsert(df.withColumn("batch_id", lit(batch_id).cast("bigint")))

    def read(self, buckets: Sequence[int] | None = None) -> DataFrame:
        """Return one row per key, optionally restricted to ``buckets``."""
        return self._table.read(buckets).drop("batch_id")

    def matching(
        self, keys_df: DataFrame, buckets: Sequence[int] | None = None
    ) -> DataFrame:
        """Return rows matching ``keys_df``, which must contain distinct rows over a subset of the key columns."""
        return self._merge(
            skew_safe_join(self._table.unmerged(buckets), keys_df, keys_df.columns)
        ).drop("batch_id")


def _similar_in_size(parts: Sequence[_Part]) -> bool:
    """Check that no part is much larger than the newest, so a small batch never triggers a large compaction."""
    sizes = [part.folder.size() for part in parts]
    return max(sizes) <= (_COMPACTION_FAN_IN - 1) * sizes[-1]


def _list_active_parts(folder: Location) -> list[_Part]:
    """List the complete parts not superseded by compaction, oldest first."""
    candidates = [
        _Part(int(m[1]), int(m[2]), folder / m[0])
        for m in map(_PART_PATTERN.fullmatch, folder.names())
        if m
    ]
    active_parts: list[_Part] = []
    for part in sorted(candidates, key=lambda part: (part.first, -part.last)):
        if (
            not active_parts or part.first > active_parts[-1].last
        ) and part.folder.is_complete():
            active_parts.append(part)
    return active_parts
