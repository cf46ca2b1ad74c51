"""Incremental updates to each unit's latest features as readings arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import shiftright

from wearcast.operators.features import (
    features_from_summaries,
    summarize_histories,
    merge_history_summaries,
)
from wearcast.operators.joins import skew_safe_join
from wearcast.operators.readings import Readings
from wearcast.schema import CHANNELS
from wearcast.sources.current_readings import CurrentReadingsTable
from wearcast.sources.merged_table import Buckets, UpsertTable
from wearcast.sources.storage import Location, checkpoint

_SEGMENT_KEYS = ["unit_id", "stretch"]


class StreamingFeatureStore:
    """Persistent feature state for streaming inference.

    Each unit has one summary per segment of ``2 ** stretch_bits`` cycles, and in-order readings are
    merged into it incrementally. A correction can invalidate a unit's maximum, so the current
    readings are also stored. They are reread only when a segment receives a late or corrected
    reading, and only from that unit's bucket.
    """

    def __init__(self, folder: Location, stretch_bits: int = 16):
        self._folder = folder
        self._stretch = shiftright("cycle", stretch_bits).alias("stretch")
        self._buckets = Buckets.of(folder, "unit_id")
        self._readings = CurrentReadingsTable(folder, self._buckets)
        self._digests: UpsertTable | None = None

    def update(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Upsert a batch of readings and return the last-cycle features of the affected units."""
        self._readings.upsert(batch_df, batch_id)
        incoming_df = Readings(batch_df).keyed().select("*", self._stretch)
        affected_segments_df = checkpoint(
            incoming_df.groupBy(_SEGMENT_KEYS).agg(F.min("cycle").alias("first_cycle"))
        )
        units_df = affected_segments_df.select("unit_id").distinct()
        bucket_ids = self._buckets.holding(affected_segments_df)

        summaries_df = _summarize_segments(incoming_df)
        schema = summaries_df.schema.toDDL()
        self._digests = self._digests or UpsertTable(
            self._folder / "digests", schema, _SEGMENT_KEYS, self._buckets
        )
        existing_df = checkpoint(
            self._digests.matching(units_df, bucket_ids).join(
                affected_segments_df, _SEGMENT_KEYS
            )
        )
        if not existing_df.isEmpty():
            summaries_df = self._continue(existing_df, summaries_df)
        self._digests.upsert(summaries_df, batch_id)
        return features_from_summaries(
            merge_history_summaries(
                self._digests.matching(units_df, bucket_ids), ["unit_id"], CHANNELS
            ),
            CHANNELS,
        )

    def _continue(self, existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
        """Return updated segment summaries. A replayed batch is treated as late data, so it is not double-counted."""
        late_segments_df = existing_df.filter("first_cycle <= cycle").select(
            _SEGMENT_KEYS
        )
        in_order_df = checkpoint(
            existing_df.drop("first_cycle")
            .unionByName(incoming_df)
            .join(late_segments_df, _SEGMENT_KEYS, "left_anti")
        )
        merged_df = merge_history_summaries(in_order_df, _SEGMENT_KEYS, CHANNELS)
        bucket_ids = self._buckets.holding(late_segments_df)
        if not bucket_ids:
            return merged_df
        stored_readings_df = self._readings.unmerged(bucket_ids).select(
            "*", self._stretch
        )
        return merged_df.unionByName(
            _summarize_segments(
                skew_safe_join(stored_readings_df, late_segments_df, _SEGMENT_KEYS)
            )
        )


def _summarize_segments(df: DataFrame) -> DataFrame:
    return summarize_histories(Readings(df, unit=tuple(_SEGMENT_KEYS)))
