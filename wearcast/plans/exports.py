"""Jobs that export files and maintain tables for downstream consumers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearcast.operators.evaluation import get_latest_predictions
from wearcast.operators.ordering import sort_with_row_number
from wearcast.operators.profiling import reading_order
from wearcast.sources.current_readings import CurrentReadingsTable
from wearcast.sources.outputs import Outputs, read_csv
from wearcast.sources.tables import read_table, service_readings


def export_predictions_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export each model's latest prediction per unit to CSV, and return the data read back from the export."""
    columns = ["model_name", "unit_id", "cycle", "fleet", "predicted_rul"]
    predictions_df = get_latest_predictions(
        read_table(spark, data_dir, "prediction_log")
    ).select(*columns)
    csv_dir = Outputs.of(spark, output_dir, "export_predictions_csv").csv(
        "latest_predictions", predictions_df
    )
    # Model and fleet names are never null, so any null read from the CSV was written as an empty string.
    return read_csv(csv_dir, predictions_df.schema).fillna("", ["model_name", "fleet"])


def export_sorted_readings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write service readings sorted by unit and cycle, with row numbers, for consumers that rely on file order.

    No rows are dropped, and null keys sort last. Reading the ``sorted_readings`` files in filename
    order preserves the sort order; ``first_rows`` contains the first five rows.
    """
    readings = service_readings(spark, data_dir)
    outputs = Outputs.of(spark, output_dir, "export_sorted_readings")
    sorted_df = outputs.table(
        "sorted_readings",
        sort_with_row_number(readings.rows, reading_order(readings), "row_no"),
    )
    outputs.table("first_rows", sorted_df.filter("row_no <= 5"))
    return sorted_df.select("row_no", "reading_id", "unit_id", "cycle")


def upsert_current_readings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_batches: int = 3,
    compact: bool = False,
) -> DataFrame:
    """Upsert service readings into the current readings table, in batches by arrival time.

    Returns the stored table. The job is idempotent: a rerun, even after an interruption, neither loses
    nor duplicates rows. Write volume is roughly equal to input volume. ``compact`` also rewrites the
    whole table into a single directory, for readers that cannot merge on read.
    """
    readings = service_readings(spark, data_dir)
    table = CurrentReadingsTable(
        Outputs.of(spark, output_dir, "upsert_current_readings").folder
    )
    for batch_df in _split_by_arrival_time(readings.rows, n_batches):
        table.upsert(batch_df)
    if compact:
        table.compact()
    return table.read()


def _split_by_arrival_time(df: DataFrame, n_batches: int) -> list[DataFrame]:
    """Split ``df`` into batches covering equal-length ``received_at`` intervals."""
    min_ts, max_ts = df.agg(F.min("received_at"), F.max("received_at")).first()
    if min_ts is None:
        return []
    boundaries = [
        f"timestamp_ntz'{min_ts + (max_ts - min_ts) * i / n_batches}'"
        for i in range(1, n_batches)
    ]
    lower_bounds = ["true", *(f"received_at >= {boundary}" for boundary in boundaries)]
    upper_bounds = [*(f"received_at < {boundary}" for boundary in boundaries), "true"]
    return [
        df.filter(f"{lower} AND {upper}")
        for lower, upper in zip(lower_bounds, upper_bounds, strict=True)
    ]
