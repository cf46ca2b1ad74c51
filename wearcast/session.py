"""Spark session setup, library configuration and session utilities."""

import os
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import RDD, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

T = TypeVar("T")

MAX_GROUP_ROWS_KEY = "spark.wearcast.maxGroupRows"
MAX_BROADCAST_BYTES_KEY = "spark.wearcast.maxBroadcastBytes"
STREAM_BUCKETS_KEY = "spark.wearcast.streamBuckets"


def max_group_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows per key for a single task; larger groups are split."""
    return int(spark.conf.get(MAX_GROUP_ROWS_KEY, "200000"))


def max_broadcast_bytes(spark: SparkSession) -> int:
    """Return the broadcast threshold in bytes, applied to a lookup table's measured size."""
    return int(spark.conf.get(MAX_BROADCAST_BYTES_KEY, str(32 * 2**20)))


def stream_buckets(spark: SparkSession) -> int:
    """Return the number of unit buckets for a new stream. Each batch rereads only the affected buckets."""
    n_buckets = int(spark.conf.get(STREAM_BUCKETS_KEY, "32"))
    if n_buckets < 1:
        raise ValueError(f"{STREAM_BUCKETS_KEY} must be at least 1")
    return n_buckets


def is_local(master: str) -> bool:
    """Return whether ``master`` selects local mode, where all tasks run in one process."""
    return master == "local" or master.startswith("local[")


def heap_mb_per_core(spark: SparkSession) -> int:
    """Return the JVM heap available to each running task, in megabytes."""
    sc = spark.sparkContext
    if is_local(sc.master):
        return (
            spark._jvm.Runtime.getRuntime().maxMemory()
            // 2**20
            // sc.defaultParallelism
        )
    return sc._jsc.sc().executorMemory() // int(
        spark.conf.get("spark.executor.cores", "1")
    )


def build_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session tuned for wide sensor tables. ``master`` defaults to the ``spark-submit`` setting."""
    conf = {
        "spark.ui.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        # Wide projections can generate methods above this limit, which the JVM never JIT-compiles.
        "spark.sql.codegen.hugeMethodLimit": "8000",
        "spark.sql.codegen.cache.maxEntries": "1000",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        # Streaming state has one row per unit, so store it on disk rather than on the heap.
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
    }
    if master:
        conf["spark.master"] = master
    if master and is_local(master):
        conf["spark.sql.shuffle.partitions"] = str(os.cpu_count())
    return (
        SparkSession.builder.appName("wearcast")
        .config(map={**conf, **(overrides or {})})
        .getOrCreate()
    )


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few driver-side rows without starting Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache ``frame`` within a ``with`` block. Lineage is preserved, so lost partitions are recomputed."""
    try:
        yield frame.persist()
    finally:
        frame.unpersist()


def cleanup_shuffles(rdd: RDD) -> None:
    """Remove shuffle files between ``rdd`` and its cached ancestors without waiting for garbage collection."""
    if (
        rdd.context.getConf().get("spark.cleaner.referenceTracking", "true").lower()
        == "true"
    ):
        rdd.cleanShuffleDependencies()


def with_fixed_partitions(frame: DataFrame) -> DataFrame:
    """Plan ``frame`` once so that later actions use the same file splits. No data is materialized."""
    spark = frame.sparkSession
    return DataFrame(
        spark._jsparkSession.createDataFrame(frame._jdf.javaRDD(), frame._jdf.schema()),
        spark,
    )


def run_concurrently(
    spark: SparkSession,
    actions: Iterable[Callable[[], T]],
    max_workers: int | None = None,
) -> list[T]:
    """Run independent Spark actions concurrently, one thread each by default, and return results in input order."""
    targets = [inheritable_thread_target(spark)(action) for action in actions]
    with ThreadPoolExecutor(max_workers or max(len(targets), 1)) as pool:
        return [
            future.result() for future in [pool.submit(target) for target in targets]
        ]
