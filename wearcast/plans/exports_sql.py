"""DuckDB SQL equivalents of the jobs in :mod:`wearcast.plans.exports`."""

from wearcast.plans.common_sql import (
    HAS_KEY,
    LAST_PREDICTIONS,
    cleaned_readings_sql,
    format_per_channel,
)

LATEST_PREDICTIONS = (
    f"SELECT model_name, unit_id, cycle, fleet, predicted_rul FROM {LAST_PREDICTIONS}"
)

NUMBERED_READINGS = """
SELECT row_number() OVER (ORDER BY unit_id NULLS LAST, cycle NULLS LAST, reading_id) AS row_no,
    reading_id, unit_id, cycle
FROM service_readings
"""

CURRENT_READINGS = f"""
SELECT unit_id, cycle, reading_id, min(reading_id) OVER (PARTITION BY unit_id, cycle) AS first_reading_id,
    fleet, {format_per_channel("{c}")}
FROM {cleaned_readings_sql("service_readings")} WHERE {HAS_KEY}
QUALIFY row_number() OVER (PARTITION BY unit_id, cycle ORDER BY reading_id DESC) = 1
"""
