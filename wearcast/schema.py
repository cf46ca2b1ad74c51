"""Names and schemas of the input tables."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

# Channels are named after their field index in the raw files; fields 0 and 1 are unit and cycle.
CHANNELS = tuple(f"c{field}" for field in range(2, 26))
CHANNEL_FIELDS = ", ".join(f"{channel} double" for channel in CHANNELS)

READINGS_SCHEMA = (
    f"reading_id bigint, unit_id bigint, cycle bigint, {CHANNEL_FIELDS}, "
    "fleet string, received_at timestamp_ntz"
)
OUTCOMES_SCHEMA = "unit_id bigint, true_rul bigint"
PREDICTION_LOG_SCHEMA = (
    "prediction_id bigint, model_name string, unit_id bigint, cycle bigint, "
    "predicted_rul double, fleet string, received_at timestamp_ntz"
)
LINES_SCHEMA = "line_id bigint, dataset string, line_text string"

TABLE_SCHEMAS = {
    "failure_readings": READINGS_SCHEMA,
    "service_readings": READINGS_SCHEMA,
    "unit_outcomes": OUTCOMES_SCHEMA,
    "prediction_log": PREDICTION_LOG_SCHEMA,
    "train_lines": LINES_SCHEMA,
    "test_lines": LINES_SCHEMA,
    "rul_lines": LINES_SCHEMA,
    "prediction_lines": LINES_SCHEMA,
}


def require_columns(df: DataFrame, required_cols: Iterable[str]) -> None:
    """Raise ``ValueError`` listing any required columns missing from ``df``."""
    existing_cols = set(df.columns)
    missing_cols = [name for name in required_cols if name not in existing_cols]
    if missing_cols:
        raise ValueError(f"Missing columns: {', '.join(missing_cols)}")
