"""Spark runtime helpers for the corpus operators: Python worker setup, task sizing and intermediate tables."""

import io
import math
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from wearcast.sources.storage import Location, get_checkpoint_dir

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_PREPARED_CONTEXTS: WeakSet[SparkContext] = WeakSet()


def prepare_workers(spark: SparkSession) -> None:
    """Ship the package to the executors and cap the Arrow batch size unless the session already sets it."""
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, "4m")
    package_dir = Path(__file__).parents[1]
    # If the package is not a directory, it was imported from an archive that spark-submit already distributed.
    if spark.sparkContext in _PREPARED_CONTEXTS or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    target = Location(
        spark, f"{get_checkpoint_dir(spark).new_folder(package_dir.name)}.zip"
    )
    target.write_bytes(buffer.getvalue())
    spark.sparkContext.addPyFile(target.uri())
    _PREPARED_CONTEXTS.add(spark.sparkContext)


def task_count(spark: SparkSession, n_items: int, items_per_task: int) -> int:
    """Return the number of tasks needed for ``n_items``, at least ``spark.sql.shuffle.partitions``."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        math.ceil(n_items / items_per_task),
    )


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files as each query finishes. Intended for writes, whose output survives executor loss."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)


def materialize(
    df: DataFrame, name: str, base_dir: Location | None = None
) -> DataFrame:
    """Write ``df`` to a new Parquet table under ``base_dir`` (default: the checkpoint directory) and read it back."""
    spark = df.sparkSession
    target = (base_dir or get_checkpoint_dir(spark)).new_folder(name)
    with releasing_shuffles(spark):
        df.write.parquet(target.path, compression="zstd")
    return spark.read.schema(df.schema).parquet(target.path)
