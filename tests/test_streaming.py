"""Tests that stored tables and streaming results are independent of batching, arrival order, restarts and replays."""

import os
import random
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.helpers import (
    make_arrow_table,
    assert_same_rows,
    copy_tables,
    prediction,
    make_reading,
    run_sql,
    settings,
    write_raw_files,
)
from wearcast.operators.features import compute_last_cycle_features
from wearcast.plans import exports, exports_sql
from wearcast.session import STREAM_BUCKETS_KEY
from wearcast.sources.current_readings import CurrentReadingsTable
from wearcast.sources.merged_table import MergedTable
from wearcast.sources.storage import Location
from wearcast.sources.tables import service_readings
from wearcast.streaming import jobs, jobs_sql
from wearcast.streaming.live_features import StreamingFeatureStore

STREAMS = {
    jobs.stream_ingest_reading_files: (
        "test_lines",
        jobs_sql.CURRENT_TEST_READINGS,
        "quarantine",
    ),
    jobs.stream_unit_state: ("service_readings", jobs_sql.UNIT_STATES, "units"),
    jobs.stream_daily_channel_health: (
        "service_readings",
        jobs_sql.DAILY_CHANNEL_HEALTH,
        "days",
    ),
    jobs.stream_model_accuracy: ("prediction_log", jobs_sql.LIVE_LEADERBOARD, "errors"),
}


class LandingZone:
    """A data directory where one table's rows are shuffled and delivered incrementally as files."""

    def __init__(self, source_dir: str, table: str, landing_dir: Path, n_files: int):
        self.path = str(landing_dir)
        self._target = landing_dir / f"{table}.parquet"
        self._target.mkdir(parents=True)
        for table_path in Path(source_dir).glob("*.parquet"):
            if table_path.name != self._target.name:
                (landing_dir / table_path.name).symlink_to(table_path)
        rows = pq.read_table(Path(source_dir, self._target.name))
        shuffled_indices = random.Random(1).sample(range(rows.num_rows), rows.num_rows)
        self._waiting = [
            rows.take(shuffled_indices[start::n_files]) for start in range(n_files)
        ]

    def deliver(self, n_files: int) -> None:
        for _ in range(n_files):
            staging_path = self._target / "_arriving"
            pq.write_table(self._waiting.pop(), staging_path)
            # Set each file's modification time to about a year before the previous file's.
            os.utime(staging_path, (0, 1e9 + 3e7 * len(self._waiting)))
            staging_path.rename(self._target / f"part-{len(self._waiting)}.parquet")


def inject_failure_after_write(monkeypatch, table: str) -> None:
    """Make the next batch fail right after it has been written to ``table``."""
    mark_complete = Location.mark_complete

    def mark_complete_and_fail(location):
        mark_complete(location)
        if Path(location.path).parent.name == table:
            raise InterruptedError("stopped by the test")

    monkeypatch.setattr(Location, "mark_complete", mark_complete_and_fail)


def track_bucket_reads(monkeypatch, table: str) -> set[str]:
    """Return a set that records which bucket directories of ``table`` are read after this call."""
    unmerged = MergedTable.unmerged
    buckets_read = set()

    def unmerged_spy(self, buckets=None):
        df = unmerged(self, buckets)
        buckets_read.update(
            Path(file).parent.name for file in df.inputFiles() if f"/{table}/" in file
        )
        return df

    monkeypatch.setattr(MergedTable, "unmerged", unmerged_spy)
    return buckets_read


@pytest.mark.parametrize("job", STREAMS, ids=lambda job: job.__name__)
def test_stream_recovers_after_failure(spark, awkward_data, tmp_path, monkeypatch, job):
    table, sql, failing_table = STREAMS[job]
    landing = LandingZone(awkward_data, table, tmp_path / "data", 4)
    output_dir = str(tmp_path / "out")
    landing.deliver(1)
    job(spark, landing.path, output_dir)
    landing.deliver(3)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped by the test"
    ):
        inject_failure_after_write(patch, failing_table)
        job(spark, landing.path, output_dir, files_per_batch=1)
    assert_same_rows(
        job(spark, landing.path, output_dir, files_per_batch=1),
        run_sql(awkward_data, sql),
    )


def test_stream_with_trigger_interval_keeps_ingesting_files(
    spark, awkward_data, tmp_path
):
    landing = LandingZone(awkward_data, "prediction_log", tmp_path / "data", 2)
    commits_dir = tmp_path / "stream_model_accuracy/_progress/commits"
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            jobs.stream_model_accuracy,
            spark,
            landing.path,
            str(tmp_path),
            interval="1 second",
        )
        try:
            for batch_id in range(2):
                landing.deliver(1)
                deadline = time.monotonic() + 120
                while not (commits_dir / str(batch_id)).exists():
                    assert not future.done() and time.monotonic() < deadline
                    time.sleep(0.2)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert_same_rows(future.result(), run_sql(awkward_data, jobs_sql.LIVE_LEADERBOARD))


def test_raw_text_files_can_be_streamed(spark, awkward_data, tmp_path):
    raw_dir = write_raw_files(awkward_data, tmp_path, ["test_lines"])
    stored_df = jobs.stream_ingest_reading_files(spark, raw_dir, files_per_batch=2)
    expected = run_sql(awkward_data, jobs_sql.CURRENT_TEST_READINGS)
    assert_same_rows(stored_df.drop("line_id"), expected.drop_columns("line_id"))


def test_streaming_features_match_batch_features(spark, awkward_data, tmp_path):
    readings = service_readings(spark, awkward_data)
    expected_df = compute_last_cycle_features(readings)
    # The last batch replays each unit's first rows, so all units are returned but few history segments are recomputed.
    batches = [
        *(readings.rows.filter(f"reading_id % 2 = {parity}") for parity in (1, 0)),
        readings.keyed().filter("cycle < 6"),
    ]
    for batch_id, batch_df in enumerate(batches):
        latest_df = StreamingFeatureStore(
            Location(spark, str(tmp_path)), stretch_bits=1
        ).update(batch_df, batch_id)
    assert_same_rows(latest_df.selectExpr(*expected_df.columns), expected_df)


def test_stored_readings_are_read_only_for_late_data(spark, tmp_path, monkeypatch):
    history = [
        make_reading(9 * unit + cycle, unit, cycle, c2=1.0 * cycle)
        for unit in range(20)
        for cycle in range(1, 8)
    ]
    store = StreamingFeatureStore(Location(spark, str(tmp_path)))
    buckets_read = track_bucket_reads(monkeypatch, "current_readings")

    def process_batch(batch_id, rows):
        features_df = store.update(
            spark.createDataFrame(make_arrow_table("service_readings", rows)), batch_id
        )
        return features_df.select(
            "unit_id", "n_readings", "c2_cumsum", "c2_cummax", "c2_roll_mean"
        )

    process_batch(0, history)
    assert process_batch(1, [make_reading(500, 3, 8, c2=13.0)]).collect() == [
        (3, 8, 41.0, 13.0, 7.0)
    ]
    assert not buckets_read
    assert process_batch(2, [make_reading(501, 3, 8, c2=3.0)]).collect() == [
        (3, 8, 31.0, 7.0, 5.0)
    ]
    assert len(buckets_read) == 1


def test_new_prediction_rereads_only_affected_error_bucket(
    spark, small_data, tmp_path, monkeypatch
):
    landing = LandingZone(small_data, "prediction_log", tmp_path / "data", 1)
    landing.deliver(1)
    jobs.stream_model_accuracy(spark, landing.path, str(tmp_path))
    scored_sql = "SELECT model_name, unit_id FROM prediction_log JOIN unit_outcomes USING (unit_id) WHERE true_rul > 0"
    new_prediction = prediction(
        10**6,
        cycle=10**6,
        predicted_rul=900.0,
        **run_sql(small_data, scored_sql).to_pylist()[0],
    )
    pq.write_table(
        make_arrow_table("prediction_log", [new_prediction]),
        tmp_path / "data/prediction_log.parquet/newer.parquet",
    )
    buckets_read = track_bucket_reads(monkeypatch, "errors")
    leaderboard_df = jobs.stream_model_accuracy(spark, landing.path, str(tmp_path))
    assert_same_rows(leaderboard_df, run_sql(landing.path, jobs_sql.LIVE_LEADERBOARD))
    assert len(buckets_read) == 1


def test_restarted_stream_keeps_original_bucket_count(spark, tiny_data, tmp_path):
    landing = LandingZone(tiny_data, "prediction_log", tmp_path / "data", 2)
    for n_buckets in (3, 500):
        landing.deliver(1)
        with settings(spark, {STREAM_BUCKETS_KEY: n_buckets}):
            leaderboard_df = jobs.stream_model_accuracy(
                spark, landing.path, str(tmp_path)
            )
    assert_same_rows(leaderboard_df, run_sql(tiny_data, jobs_sql.LIVE_LEADERBOARD))
    assert (
        len(
            {
                bucket_dir.name
                for bucket_dir in tmp_path.glob(
                    "stream_model_accuracy/errors/*/bucket=*"
                )
            }
        )
        == 3
    )


def test_small_upsert_writes_only_incoming_rows(spark, small_data, tmp_path):
    increment_sql = "FROM service_readings WHERE unit_id + cycle IS NOT NULL ORDER BY reading_id LIMIT 5"
    exports.upsert_current_readings(spark, small_data, str(tmp_path))
    existing_parts = set(tmp_path.glob("current_readings/*"))
    increment_dir = copy_tables(
        small_data, tmp_path / "delivery", service_readings=increment_sql
    )
    exports.upsert_current_readings(spark, increment_dir, str(tmp_path))
    assert (
        0
        < sum(
            pq.read_table(part).num_rows
            for part in set(tmp_path.glob("current_readings/*")) - existing_parts
        )
        <= 5
    )


def test_streaming_scoring_raises_on_missing_model(spark, tiny_data, tmp_path):
    with pytest.raises(FileNotFoundError, match="saved models"):
        jobs.stream_score_units(spark, tiny_data, model_dir=str(tmp_path))


def test_upsert_is_idempotent_across_batch_counts(spark, awkward_data, tmp_path):
    exports.upsert_current_readings(spark, awkward_data, str(tmp_path), n_batches=2)
    stored_df = exports.upsert_current_readings(
        spark, awkward_data, str(tmp_path), n_batches=5
    )
    assert_same_rows(stored_df, run_sql(awkward_data, exports_sql.CURRENT_READINGS))
    quarantined_df = CurrentReadingsTable(
        Location(spark, str(tmp_path))
    ).quarantine.read()
    null_key_sql = "SELECT DISTINCT reading_id FROM service_readings WHERE unit_id IS NULL OR cycle IS NULL"
    assert_same_rows(
        quarantined_df.select("reading_id"), run_sql(awkward_data, null_key_sql)
    )


def test_merged_table_applies_batches_exactly_once_and_compacts_parts(spark, tmp_path):
    def sum_by_id(df):
        return df.groupBy("id").agg(F.sum("n").alias("n"))

    def open_table():
        return MergedTable(Location(spark, str(tmp_path)), "id long, n long", sum_by_id)

    batch_df = spark.range(0, 2, 1, 1).selectExpr("id", "1L AS n")
    table = open_table()
    for batch_id in [0, 1, 1, 2, 3, 4, 5, 6, 7, 8]:
        table.upsert(batch_df, batch_id)
    assert len(list(tmp_path.iterdir())) == 3

    batch_df.write.parquet(str(tmp_path / "batches-00000009-00000009-unfinished"))
    table = open_table()
    existing_dirs = set(tmp_path.iterdir())
    table.upsert(batch_df, 8)
    table.upsert(batch_df, 9)
    table.compact()
    assert sorted(open_table().read().collect()) == [(0, 10), (1, 10)]
    assert existing_dirs < set(tmp_path.iterdir())
