"""DuckDB SQL equivalents of the jobs in :mod:`wearcast.plans.profiling`."""

from wearcast.plans.common_sql import (
    CHANNEL_NAMES,
    SUMMARY_STATISTICS,
    HAS_KEY,
    unpivot_channels_sql,
    current,
    format_per_channel,
)

_FAILURE_READINGS = current("failure_readings")
_SERVICE_READINGS = current("service_readings")

FIRST_READINGS = "FROM service_readings ORDER BY unit_id NULLS LAST, cycle NULLS LAST, reading_id LIMIT 5"

CHANNEL_SUMMARY = f"""
WITH readings AS MATERIALIZED {_SERVICE_READINGS}
SELECT channel, (SELECT count(*) FROM readings) AS n_rows,
    (SELECT count(DISTINCT unit_id) FROM readings) AS n_units, {SUMMARY_STATISTICS}
FROM {CHANNEL_NAMES} LEFT JOIN {unpivot_channels_sql("readings")} USING (channel) GROUP BY channel
"""

MISSING_VALUE_COUNTS = f"""
SELECT fleet, column_name, count(*) AS n_rows, count(*) FILTER (value IS NULL) AS n_null,
    count(*) FILTER (isnan(value)) AS n_nan, count(*) FILTER (isinf(value)) AS n_infinite,
    count(*) FILTER (value IS NULL OR isnan(value)) AS n_missing
FROM (
    SELECT fleet, unnest(['unit_id', 'cycle', {format_per_channel("'{c}'")}]) AS column_name,
        unnest([unit_id::DOUBLE, cycle::DOUBLE, {format_per_channel("{c}")}]) AS value
    FROM service_readings
)
GROUP BY fleet, column_name
"""

CHANNEL_VERDICTS = f"""
SELECT fleet, channel, count(value) AS n_values, min(value) AS min_value, max(value) AS max_value,
    CASE count(DISTINCT value) WHEN 0 THEN 'empty' WHEN 1 THEN 'constant' ELSE 'varying' END AS verdict
FROM {unpivot_channels_sql(_FAILURE_READINGS)} GROUP BY fleet, channel
"""

LABEL_RANGES = f"""
WITH lives AS (
    SELECT 'train' AS side, rul FROM {_FAILURE_READINGS}
    UNION ALL SELECT 'test', true_rul FROM unit_outcomes
    UNION ALL VALUES ('train', NULL), ('test', NULL)
), other AS (
    SELECT side, min(rul) AS lowest, max(rul) AS highest FROM lives GROUP BY side
)
SELECT lives.side, count(rul) AS n_labels, min(rul) AS min_rul, max(rul) AS max_rul,
    count(*) FILTER (rul < lowest OR rul > highest) AS n_outside
FROM lives JOIN other ON lives.side <> other.side GROUP BY lives.side
"""

HISTORY_FAULTS = f"""
WITH cycles AS (
    SELECT unit_id, cycle, count(*) AS delivered, count(DISTINCT reading_id) AS versions,
        min(reading_id) > min(min(reading_id)) OVER (
            PARTITION BY unit_id ORDER BY cycle ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING
        ) AS is_late
    FROM service_readings WHERE {HAS_KEY} GROUP BY unit_id, cycle
)
SELECT unit_id, sum(delivered)::BIGINT AS n_rows, count(*) AS n_cycles, min(cycle) AS first_cycle,
    max(cycle) AS last_cycle, max(cycle) - min(cycle) + 1 - count(*) AS n_skipped,
    sum(delivered - versions)::BIGINT AS n_copies, sum(versions - 1)::BIGINT AS n_replaced,
    count(*) FILTER (is_late) AS n_late
FROM cycles GROUP BY unit_id
"""

CHANNEL_DRIFT = f"""
WITH training AS (
    SELECT channel, avg(value) AS mean, min(value) AS lowest, max(value) AS highest,
        CASE WHEN min(value) < max(value) THEN stddev_pop(value) END AS deviation
    FROM {unpivot_channels_sql(_FAILURE_READINGS)} GROUP BY channel
)
SELECT fleet, channel, count(value) AS n_values, (avg(value) - mean) / deviation AS mean_shift,
    stddev_pop(value) / deviation AS spread_ratio,
    count(*) FILTER (value < lowest OR value > highest) AS n_outside
FROM {unpivot_channels_sql(_SERVICE_READINGS)} LEFT JOIN training USING (channel) GROUP BY fleet, channel, mean, deviation
"""

SINGLE_CHANNEL_FITS = f"""
WITH points AS (
    SELECT channel, value, rul, avg(value) OVER (PARTITION BY channel) AS origin
    FROM {unpivot_channels_sql(_FAILURE_READINGS)} WHERE value IS NOT NULL
), lines AS (
    SELECT channel, regr_slope(rul, value - origin) AS slope,
        regr_intercept(rul, value - origin) - slope * any_value(origin) AS intercept,
        CASE WHEN min(rul) < max(rul) THEN corr(rul, value) END AS correlation
    FROM points GROUP BY channel HAVING min(value) < max(value)
)
SELECT channel, count(value) AS n_values, slope, intercept, correlation,
    sqrt(avg((rul - intercept - slope * value) ** 2)) AS rmse
FROM {CHANNEL_NAMES} LEFT JOIN points USING (channel) LEFT JOIN lines USING (channel)
GROUP BY channel, slope, intercept, correlation
"""

CHANNEL_CORRELATIONS = f"""
WITH points AS MATERIALIZED (
    SELECT unit_id, cycle, channel, value FROM {unpivot_channels_sql(_FAILURE_READINGS)} WHERE value IS NOT NULL
), measured AS (
    SELECT a.channel AS channel_a, b.channel AS channel_b, count(*) AS n_pairs,
        CASE WHEN min(a.value) < max(a.value) AND min(b.value) < max(b.value)
            THEN corr(a.value, b.value) END AS correlation
    FROM points a JOIN points b USING (unit_id, cycle) GROUP BY a.channel, b.channel
), couples AS (
    SELECT a.channel AS channel_a, b.channel AS channel_b
    FROM {CHANNEL_NAMES} a JOIN {CHANNEL_NAMES} b ON a.channel[2:]::INT < b.channel[2:]::INT
)
SELECT channel_a, channel_b, coalesce(n_pairs, 0) AS n_pairs, correlation
FROM couples LEFT JOIN measured USING (channel_a, channel_b)
"""

DEGRADATION_CURVES = f"""
SELECT fleet, channel, rul // 10 * 10 AS rul_from, count(*) AS n_values, count(DISTINCT unit_id) AS n_units,
    avg(value) AS mean_value, stddev_samp(value) AS std_value
FROM {unpivot_channels_sql(_FAILURE_READINGS)} WHERE value IS NOT NULL GROUP BY fleet, channel, rul_from
"""
