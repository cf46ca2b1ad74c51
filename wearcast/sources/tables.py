"""Readers that load a data directory's Parquet tables with their declared schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from wearcast.operators.readings import Readings
from wearcast.schema import TABLE_SCHEMAS
from wearcast.sources.storage import Location


def table_location(spark: SparkSession, data_dir: str, name: str) -> Location:
    """Return the location of table ``name``, which may be a single file or a directory."""
    return Location(spark, data_dir) / f"{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the raw table ``name`` with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(
        require_table_location(spark, data_dir, name).path
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read table ``name`` as a file stream, picking up new files as they arrive."""
    require_table_location(spark, data_dir, name)
    # The file stream source rejects a path to a single file but accepts a glob that matches one.
    pattern = Location(spark, data_dir) / f"{{{name}}}.parquet"
    return (
        file_stream_reader(spark, files_per_batch)
        .schema(TABLE_SCHEMAS[name])
        .parquet(pattern.path)
    )


def file_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    """Return a stream reader limited to ``files_per_batch`` new files per micro-batch (unlimited if unset)."""
    # By default, Spark skips late-arriving files that are more than a week older than the newest file.
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def failure_readings(spark: SparkSession, data_dir: str) -> Readings:
    """Load the run-to-failure readings used for training."""
    return Readings(read_table(spark, data_dir, "failure_readings"))


def service_readings(spark: SparkSession, data_dir: str) -> Readings:
    """Load the readings of in-service units used for scoring."""
    return Readings(read_table(spark, data_dir, "service_readings"))


def load_known_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load ``unit_id`` and ``true_rul`` for service units with a known remaining useful life."""
    return read_table(spark, data_dir, "unit_outcomes").filter("true_rul IS NOT NULL")


def require_table_location(spark: SparkSession, data_dir: str, name: str) -> Location:
    """Return the location of table ``name``, raising ``FileNotFoundError`` if it does not exist."""
    location = table_location(spark, data_dir, name)
    if not location.exists():
        raise FileNotFoundError(f"Missing table {name}: {location}")
    return location
