"""Persistent table of current readings, with upserts for new, late-arriving and corrected rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from wearcast.operators.readings import Readings
from wearcast.schema import CHANNEL_FIELDS, CHANNELS, READINGS_SCHEMA
from wearcast.session import run_concurrently
from wearcast.sources.merged_table import Buckets, MergedTable
from wearcast.sources.storage import Location

_SCHEMA = f"unit_id bigint, cycle bigint, reading_id bigint, first_reading_id bigint, fleet string, {CHANNEL_FIELDS}"


class CurrentReadingsTable:
    """Stores one row per unit and cycle in ``current_readings``; rows missing either key go to ``quarantine``.

    A row is replaced in full, and only by one with a higher ``reading_id``, so upserts are
    idempotent and independent of batch order.
    """

    def __init__(self, folder: Location, bucket_by: Buckets | None = None):
        self._current = MergedTable(
            folder / "current_readings", _SCHEMA, _merge, bucket_by
        )
        self.quarantine = MergedTable(
            folder / "quarantine", READINGS_SCHEMA, DataFrame.distinct
        )

    def upsert(self, batch_df: DataFrame, batch_id: int | None = None) -> None:
        """Upsert a batch of raw readings, quarantining rows with missing keys."""
        readings = Readings(batch_df)
        valid_df = readings.clean(readings.keyed()).withColumn(
            "first_reading_id", col("reading_id")
        )
        run_concurrently(
            batch_df.sparkSession,
            [
                lambda: self._current.upsert(valid_df, batch_id),
                lambda: self.quarantine.upsert(readings.unkeyed(), batch_id),
            ],
        )

    def compact(self) -> None:
        """Compact the table into a single directory of plain Parquet files."""
        self._current.compact()

    def read(self) -> DataFrame:
        """Return the current readings. ``first_reading_id`` is the lowest ID ever received for each key."""
        return self._current.read()

    def unmerged(self, buckets: Sequence[int] | None = None) -> DataFrame:
        """Return the stored rows without deduplicating. The highest ``reading_id`` per unit and cycle is current."""
        return self._current.unmerged(buckets)


def _merge(rows: DataFrame) -> DataFrame:
    merged_df = rows.groupBy("unit_id", "cycle").agg(
        F.max("reading_id").alias("reading_id"),
        F.min("first_reading_id").alias("first_reading_id"),
        expr(f"max_by(struct(fleet, {', '.join(CHANNELS)}), reading_id) AS newest"),
    )
    return merged_df.select("*", "newest.*").drop("newest")
