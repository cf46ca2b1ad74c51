"""DuckDB SQL equivalents of the jobs in :mod:`wearcast.plans.features`."""

from wearcast.operators.features import feature_names
from wearcast.plans.common_sql import (
    current,
    deduplicated_lines_sql,
    format_per_channel,
)
from wearcast.schema import CHANNELS

_FAILURE_READINGS = current("failure_readings")
_SERVICE_READINGS = current("service_readings")

_ROLLING = "avg({c}) OVER recent AS {c}_roll_mean, coalesce(stddev_samp({c}) OVER recent, 0) AS {c}_roll_std"
_DIFFERENCES = """
    coalesce({c} - lag({c}) OVER past, 0) AS {c}_diff1,
    coalesce(({c} - lag({c}) OVER past) - (lag({c}) OVER past - lag({c}, 2) OVER past), 0) AS {c}_diff2"""
_CUMULATIVE = """
    CASE WHEN {c} IS NOT NULL THEN sum({c}) OVER past END AS {c}_cumsum,
    CASE WHEN {c} IS NOT NULL THEN max({c}) OVER past END AS {c}_cummax,
    CASE WHEN {c} IS NOT NULL THEN min({c}) OVER past END AS {c}_cummin"""
_ZSCORE = """
    CASE WHEN min({c}) OVER peers < max({c}) OVER peers
        THEN ({c} - avg({c}) OVER peers) / stddev_pop({c}) OVER peers END AS {c}_z"""
_HISTORY = f"{_ROLLING}, {_DIFFERENCES}, {_CUMULATIVE}"
_FEATURE_COLUMNS = feature_names(CHANNELS, ["z"]) + feature_names(CHANNELS)

_TRAINING_STATISTICS = f"""(
    SELECT {format_per_channel("avg({c}) AS {c}_mean")},
        {format_per_channel("CASE WHEN min({c}) < max({c}) THEN stddev_pop({c}) END AS {c}_std")}
    FROM {_FAILURE_READINGS}
)"""


def _window_clause(partition_by: str = "unit_id") -> str:
    window_spec = f"PARTITION BY {partition_by} ORDER BY cycle"
    return f"WINDOW past AS ({window_spec}), recent AS ({window_spec} ROWS 4 PRECEDING), peers AS ()"


FAILURE_LABELS = f"""
SELECT unit_id, cycle, cycle + rul AS last_cycle, rul, cycle / nullif(cycle + rul, 0) AS cycle_norm
FROM {_FAILURE_READINGS}
"""

SERVICE_LABELS = f"""
SELECT unit_id, cycle, readings.rul AS cycles_to_end, readings.rul + true_rul AS rul
FROM {_SERVICE_READINGS} readings LEFT JOIN unit_outcomes USING (unit_id)
"""

ROLLING_STATISTICS = f"SELECT unit_id, cycle, {format_per_channel(_ROLLING)} FROM {_SERVICE_READINGS} {_window_clause()}"

DIFFERENCES = f"SELECT unit_id, cycle, {format_per_channel(_DIFFERENCES)} FROM {_SERVICE_READINGS} {_window_clause()}"

RUNNING_STATISTICS = f"SELECT unit_id, cycle, {format_per_channel(_CUMULATIVE)} FROM {_SERVICE_READINGS} {_window_clause()}"

LAST_KNOWN_VALUES = f"""
SELECT unit_id, max(cycle) AS cycle, arg_max(fleet, cycle) AS fleet, count(*) AS n_readings,
    {format_per_channel("arg_max({c}, cycle) FILTER ({c} IS NOT NULL) AS {c}")},
    ({format_per_channel("(count({c}) > 0 AND count({c}) FILTER (rul = 0) = 0)::INT", " + ")}) AS n_stale
FROM {_SERVICE_READINGS} GROUP BY unit_id
"""

FLEET_ZSCORES = f"""
SELECT unit_id, cycle, fleet, {format_per_channel(_ZSCORE)} FROM {_SERVICE_READINGS} WINDOW peers AS (PARTITION BY fleet)
"""

TRAINING_SCALED_ZSCORES = f"""
SELECT unit_id, cycle, {format_per_channel("({c} - {c}_mean) / {c}_std AS {c}_z")}
FROM {_SERVICE_READINGS}, {_TRAINING_STATISTICS}
"""

MEAN_FILLED_READINGS = f"""
SELECT unit_id, cycle, {format_per_channel("coalesce(readings.{c}, {c}_mean) AS {c}")},
    ({format_per_channel("(readings.{c} IS NULL AND {c}_mean IS NOT NULL)::INT", " + ")}) AS n_filled
FROM {_SERVICE_READINGS} readings, {_TRAINING_STATISTICS}
"""

FEATURE_TABLE = f"""
SELECT dataset, unit_id, cycle, {format_per_channel(_ZSCORE)},
    max(cycle) OVER (PARTITION BY dataset, unit_id) - cycle AS rul, {format_per_channel(_HISTORY)},
    cycle / nullif(max(cycle) OVER (PARTITION BY dataset, unit_id), 0) AS cycle_norm
FROM {deduplicated_lines_sql("train_lines")} {_window_clause("dataset, unit_id")}
"""

FEATURE_CATALOG = f"""
WITH features AS (
    SELECT {format_per_channel(_ZSCORE)}, {format_per_channel(_HISTORY)} FROM {_FAILURE_READINGS} {_window_clause()}
), cells AS (
    SELECT unnest({_FEATURE_COLUMNS}) AS feature, unnest([{", ".join(_FEATURE_COLUMNS)}]) AS value FROM features
), names AS (
    SELECT unnest({_FEATURE_COLUMNS}) AS feature, unnest(range({len(_FEATURE_COLUMNS)})) AS number
)
SELECT feature,
    CASE WHEN count(value) > 0 THEN count(avg(value)) OVER (ORDER BY number) END::INT AS place,
    count(cells.feature) - count(value) AS n_missing, avg(value) AS fill_mean
FROM names LEFT JOIN cells USING (feature) GROUP BY feature, number
"""
