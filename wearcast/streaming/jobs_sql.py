"""DuckDB SQL equivalents of the final tables produced by :mod:`wearcast.streaming.jobs`."""

from wearcast.plans.common_sql import (
    HAS_KEY,
    unpivot_channels_sql,
    cleaned_readings_sql,
    deduplicated_lines_sql,
    format_per_channel,
)
from wearcast.plans.evaluation_sql import MODEL_RANKING

CURRENT_TEST_READINGS = f"""
SELECT dataset, unit_id, cycle, line_id, {format_per_channel("{c}")} FROM {deduplicated_lines_sql("test_lines")}
"""

UNIT_STATES = f"""
SELECT unit_id, arg_max(cycle, place) AS cycle, arg_max(reading_id, place) AS reading_id,
    arg_max(fleet, place) AS fleet, {format_per_channel("arg_max({c}, place) FILTER ({c} IS NOT NULL) AS {c}")}
FROM (
    SELECT *, row_number() OVER (PARTITION BY unit_id ORDER BY cycle, reading_id) AS place
    FROM {cleaned_readings_sql("service_readings")} WHERE {HAS_KEY}
)
GROUP BY unit_id
"""

DAILY_CHANNEL_HEALTH = f"""
WITH readings AS (SELECT DISTINCT * FROM {cleaned_readings_sql("service_readings")})
SELECT received_at::DATE AS received_day, fleet, channel, count(*) AS n_readings,
    count(*) - count(value) AS n_missing, avg(value) AS mean_value, min(value) AS min_value,
    max(value) AS max_value
FROM {unpivot_channels_sql("readings")} GROUP BY received_day, fleet, channel
"""

LIVE_LEADERBOARD = MODEL_RANKING
