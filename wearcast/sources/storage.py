"""Utilities for Hadoop-compatible file system paths and the cluster's shared checkpoint directory."""

import atexit
import json
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any
from weakref import WeakSet

from pyspark.sql import DataFrame, SparkSession

from wearcast.session import is_local

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_COMPLETE = "_COMPLETE"
_CHECKPOINTS: WeakSet[DataFrame] = WeakSet()


@dataclass(frozen=True)
class Location:
    """A file or directory accessed through the session's Hadoop FileSystem API."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{str(self.path).rstrip('/')}/{name}")

    def __str__(self) -> str:
        return str(self.path)

    def exists(self) -> bool:
        fs, path = self._resolve()
        return fs.exists(path)

    def uri(self) -> str:
        """Return the fully qualified URI, including the file system scheme."""
        fs, path = self._resolve()
        return fs.makeQualified(path).toUri().toASCIIString()

    def has_matches(self) -> bool:
        """Return whether the path, treated as a glob pattern, has any matches."""
        fs, path = self._resolve()
        return bool(fs.globStatus(path))

    def names(self) -> list[str]:
        """Return the directory's sorted entry names, or an empty list if it does not exist."""
        fs, path = self._resolve()
        if not fs.exists(path):
            return []
        return sorted(status.getPath().getName() for status in fs.listStatus(path))

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        fs, path = self._resolve()
        return fs.getContentSummary(path).getLength()

    def read_json(self, description: str) -> Any:
        """Read a small JSON file. ``description`` is used in the error message if the file is missing."""
        return json.loads(self.read_bytes(description))

    def read_bytes(self, description: str) -> bytes:
        """Read a small file. ``description`` is used in the error message if the file is missing."""
        fs, path = self._resolve()
        if not fs.exists(path):
            raise FileNotFoundError(f"Missing {description}: {self}")
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write_json(self, content: Any) -> None:
        """Write a small JSON file, failing if it already exists."""
        self.write_bytes(json.dumps(content, indent=1).encode())

    def mark_complete(self) -> None:
        """Write the completion marker. Readers skip directories left unmarked by an interrupted run."""
        (self / _COMPLETE).write_bytes(b"")

    def is_complete(self) -> bool:
        return (self / _COMPLETE).exists()

    def move_to(self, target: "Location") -> None:
        fs, path = self._resolve()
        _, destination = target._resolve()
        fs.mkdirs(destination.getParent())
        if not fs.rename(path, destination):
            raise OSError(f"Could not move {self} to {target}")

    def new_folder(self, prefix: str) -> "OwnFolder":
        """Return a unique subdirectory path owned by this run, without creating it."""
        return OwnFolder(self.spark, (self / f"{prefix}-{uuid.uuid4().hex[:12]}").path)

    def write_bytes(self, content: bytes) -> None:
        """Write a small file, failing if it already exists."""
        fs, path = self._resolve()
        stream = fs.create(path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def _resolve(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(str(self.path))
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


class OwnFolder(Location):
    """A directory owned by the current run. This is the only type of path the library deletes."""

    def remove(self) -> None:
        fs, path = self._resolve()
        fs.delete(path, True)


def get_checkpoint_dir(spark: SparkSession) -> Location:
    """The folder named by ``spark.checkpoint.dir``, which outlives any executor.

    Only a local session falls back to a temporary folder when the setting is absent; it goes when Python exits.
    """
    sc = spark.sparkContext
    path = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not path:
        if not is_local(sc.master):
            raise ValueError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        path = tempfile.mkdtemp(prefix="wearcast-")
        atexit.register(shutil.rmtree, path, ignore_errors=True)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(path)
    return Location(spark, path)


@contextmanager
def scratch(spark: SparkSession, name: str) -> Iterator[OwnFolder]:
    """Yield a shared temporary directory for intermediate tables and delete it on exit."""
    scratch_dir = get_checkpoint_dir(spark).new_folder(name)
    try:
        yield scratch_dir
    finally:
        scratch_dir.remove()


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` once in the shared checkpoint directory for reuse by downstream steps."""
    if df in _CHECKPOINTS:
        return df
    get_checkpoint_dir(df.sparkSession)
    checkpointed_df = df.checkpoint()
    _CHECKPOINTS.add(checkpointed_df)
    return checkpointed_df
