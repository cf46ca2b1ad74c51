"""Streaming jobs.

Each job streams the files of one input from the data directory, writes to a table in
``output_dir/<job name>``, and returns that table once all available data is processed. Late rows
are never dropped, and results are independent of ordering and batching. Rerun a job with the same
``output_dir`` to process new files or resume after an interruption. ``files_per_batch`` limits the
micro-batch size, and a trigger ``interval`` such as ``"1 minute"`` keeps the job running.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr, to_date

from wearcast.models.linear import Linear
from wearcast.models.scoring import scoring_design
from wearcast.models.store import ModelStore, Release
from wearcast.models.training_set import training_set
from wearcast.operators.channels import unpivot_channels, map_channel_names
from wearcast.operators.evaluation import (
    combine_accuracy,
    join_ground_truth,
    flag_best_model,
    compute_partial_accuracy,
    filter_valid_predictions,
)
from wearcast.operators.ordering import get_latest_per_key
from wearcast.operators.readings import Readings
from wearcast.schema import CHANNEL_FIELDS, CHANNELS
from wearcast.session import run_concurrently
from wearcast.sources.lines import TEST, stream_lines, with_line_ids
from wearcast.sources.merged_table import Buckets, UpsertTable, MergedTable
from wearcast.sources.outputs import Outputs
from wearcast.sources.reading_files import parse_lines
from wearcast.sources.storage import Location, checkpoint
from wearcast.sources.tables import failure_readings, load_known_outcomes, stream_table
from wearcast.streaming.live_features import StreamingFeatureStore
from wearcast.streaming.runner import run_stream


def stream_ingest_reading_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Parse incoming test files and upsert the latest line per unit and cycle into ``readings``.

    Non-blank lines without a valid unit or cycle are written to ``quarantine``.
    """
    folder = _job_folder(spark, output_dir, "stream_ingest_reading_files")
    key_cols = ["dataset", "unit_id", "cycle"]
    readings_table = MergedTable(
        folder / "readings",
        f"dataset string, unit_id bigint, cycle bigint, line_id bigint, {CHANNEL_FIELDS}",
        lambda df: get_latest_per_key(df, key_cols, "line_id"),
    )
    quarantine_table = MergedTable(
        folder / "quarantine",
        "dataset string, line_id bigint, line_text string",
        DataFrame.distinct,
    )

    def process_batch(lines_df: DataFrame, batch_id: int) -> None:
        readings = parse_lines(with_line_ids(lines_df, file_step=0))
        run_concurrently(
            spark,
            [
                lambda: readings_table.upsert(readings.current(), batch_id),
                lambda: quarantine_table.upsert(readings.unkeyed(), batch_id),
            ],
        )

    run_stream(
        stream_lines(spark, data_dir, TEST, files_per_batch),
        process_batch,
        folder,
        interval,
    )
    return readings_table.read()


def stream_unit_state(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain each service unit's highest cycle and latest finite value per channel in ``units``.

    Rows are ordered by cycle, then by arrival. A null in a correction does not overwrite an existing value.
    The streaming state holds one row per unit.
    """
    folder = _job_folder(spark, output_dir, "stream_unit_state")
    readings = Readings(
        stream_table(spark, data_dir, "service_readings", files_per_batch)
    )
    last_value_exprs = [
        f"max(if({name} IS NULL, null, struct(cycle, reading_id, {name}))) AS {name}"
        for name in CHANNELS
    ]
    states_df = (
        readings.clean(readings.keyed())
        .groupBy("unit_id")
        .agg(
            expr("max(struct(cycle, reading_id, fleet)) AS last_row"),
            *map(expr, last_value_exprs),
        )
        .selectExpr("unit_id", "last_row.*", *(f"{name}.{name}" for name in CHANNELS))
    )
    units_table = UpsertTable(folder / "units", states_df.schema.toDDL(), ["unit_id"])
    run_stream(states_df, units_table.upsert, folder, interval)
    return units_table.read()


def stream_score_units(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain each service unit's predicted remaining useful life in ``estimates``.

    Predictions always match scoring the unit's full history to date, including late and corrected
    readings. The first run pins a copy of the best model in ``model_dir``, or fits a linear model if
    none is given, and later runs reuse it. To score with a newer model, use a new ``output_dir``.
    """
    folder = _job_folder(spark, output_dir, "stream_score_units")
    release = _load_pinned_release(spark, data_dir, folder, model_dir)
    model = release.model()
    feature_store = StreamingFeatureStore(folder)
    predictions_table = UpsertTable(
        folder / "estimates",
        "unit_id bigint, cycle bigint, n_readings bigint, predicted_rul double",
        ["unit_id"],
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        design_df = scoring_design(
            feature_store.update(batch_df, batch_id), ["unit_id"], release.catalog
        )
        predictions_table.upsert(model.predict(design_df).drop("features"), batch_id)

    run_stream(
        stream_table(spark, data_dir, "service_readings", files_per_batch),
        process_batch,
        folder,
        interval,
    )
    return predictions_table.read()


def stream_daily_channel_health(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain missing-value counts and value ranges per day, fleet and channel in ``days``.

    Readings are deduplicated no matter how far apart duplicates arrive. Processed IDs are stored in
    the ``counted`` table rather than in streaming state, where they could never be evicted.
    """
    folder = _job_folder(spark, output_dir, "stream_daily_channel_health")
    seen_ids_table = MergedTable(
        folder / "counted", "received_day date, reading_id bigint", _sort_by_day
    )
    daily_metrics_table = MergedTable(
        folder / "days",
        "received_day date, fleet string, channel string, n_readings bigint, n_missing bigint, "
        "total double, min_value double, max_value double",
        _merge_health_metrics,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        dated_df = batch_df.withColumn("received_day", to_date("received_at"))
        # Duplicates share an arrival timestamp, so only check IDs from the dates in this batch.
        date_filter = col("received_day").isin(
            dated_df.agg(collect_set("received_day")).first()[0]
        )
        seen_ids_df = seen_ids_table.unmerged().filter(date_filter).select("reading_id")
        new_df = get_latest_per_key(dated_df, ["reading_id"], "reading_id").join(
            seen_ids_df, "reading_id", "left_anti"
        )
        metrics_df = unpivot_channels(
            Readings(new_df).clean(new_df), CHANNELS, ["received_day", "fleet"]
        ).selectExpr(
            "*",
            "1L AS n_readings",
            "bigint(value IS NULL) AS n_missing",
            *(f"value AS {name}" for name in ("total", "min_value", "max_value")),
        )
        # Write metrics before IDs so a replayed batch cannot skip rows whose metrics were never written.
        daily_metrics_table.upsert(map_channel_names(metrics_df, CHANNELS), batch_id)
        seen_ids_table.upsert(new_df.select("received_day", "reading_id"), batch_id)

    run_stream(
        stream_table(spark, data_dir, "service_readings", files_per_batch),
        process_batch,
        folder,
        interval,
    )
    mean_expr = "try_divide(total, n_readings - n_missing) AS mean_value"
    return daily_metrics_table.read().selectExpr(
        "received_day",
        "fleet",
        "channel",
        "n_readings",
        "n_missing",
        mean_expr,
        "min_value",
        "max_value",
    )


def stream_model_accuracy(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain each logged model's last-cycle accuracy in ``leaderboard`` as predictions arrive.

    The streaming state holds the latest prediction per model and unit. A newer prediction overwrites
    the previous residual in ``errors``. Only buckets with changed units are re-aggregated into ``sums``.
    """
    folder = _job_folder(spark, output_dir, "stream_model_accuracy")
    outcomes_df = load_known_outcomes(spark, data_dir)
    latest_predictions_df = (
        filter_valid_predictions(
            stream_table(spark, data_dir, "prediction_log", files_per_batch)
        )
        .groupBy("model_name", "unit_id")
        .agg(
            expr(
                "max(struct(cycle, prediction_id, predicted_rul)).predicted_rul AS predicted_rul"
            )
        )
    )
    buckets = Buckets.of(folder, "unit_id")
    errors_table = UpsertTable(
        folder / "errors",
        "model_name string, unit_id bigint, predicted_rul double, true_rul bigint, residual double",
        ["model_name", "unit_id"],
        bucket_by=buckets,
    )

    def compute_bucket_sums(bucket_ids: list[int]) -> DataFrame:
        return compute_partial_accuracy(
            errors_table.read(bucket_ids).select("*", buckets.column),
            ["model_name", "bucket"],
        )

    sums_table = UpsertTable(
        folder / "sums",
        compute_bucket_sums([]).schema.toDDL(),
        ["model_name", "bucket"],
    )
    leaderboard_table = UpsertTable(
        folder / "leaderboard",
        "model_name string, n_units bigint, rmse double, r2 double, is_best boolean",
        ["model_name"],
    )

    def process_batch(updates_df: DataFrame, batch_id: int) -> None:
        # Checkpoint to force full evaluation of the stateful aggregation, even if the join needs none of its rows.
        updates_df = checkpoint(updates_df)
        errors_table.upsert(join_ground_truth(updates_df, outcomes_df), batch_id)
        sums_table.upsert(compute_bucket_sums(buckets.holding(updates_df)), batch_id)
        leaderboard_table.upsert(
            flag_best_model(combine_accuracy(sums_table.read(), ["model_name"])),
            batch_id,
        )

    run_stream(latest_predictions_df, process_batch, folder, interval)
    return leaderboard_table.read()


def _job_folder(spark: SparkSession, output_dir: str | None, job: str) -> Location:
    return Outputs.of(spark, output_dir, job).folder / job


def _load_pinned_release(
    spark: SparkSession, data_dir: str, folder: Location, model_dir: str | None
) -> Release:
    """Load or create the job's pinned release so its output never mixes predictions from different models."""
    store = ModelStore(folder / "models")
    if store.has_release():
        return store.load()
    if model_dir:
        source = ModelStore(Location(spark, model_dir)).load()
        store.publish(
            source.catalog, {source.best_name: source.model()}, source.best_name
        )
    else:
        with training_set(
            failure_readings(spark, data_dir), split=None
        ) as training_data:
            store.publish(
                training_data.catalog, {"linear": Linear().fit(training_data)}, "linear"
            )
    return store.load()


def _sort_by_day(ids: DataFrame) -> DataFrame:
    """Sort by day to enable Parquet data skipping. IDs are already unique, so merging needs no deduplication."""
    return ids.sortWithinPartitions("received_day", "reading_id")


def _merge_health_metrics(figures: DataFrame) -> DataFrame:
    return figures.groupBy("received_day", "fleet", "channel").agg(
        *(F.sum(name).alias(name) for name in ("n_readings", "n_missing", "total")),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
    )
