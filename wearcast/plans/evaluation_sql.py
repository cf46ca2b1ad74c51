"""DuckDB SQL equivalents of the jobs in :mod:`wearcast.plans.evaluation`."""

from wearcast.plans.common_sql import (
    ACCURACY_METRICS,
    HAS_KEY,
    LAST_PREDICTIONS,
    VALID_PREDICTIONS,
)


def _last_cycles_sql(table: str) -> str:
    return f"(SELECT unit_id, max(cycle) AS last_cycle FROM {table} WHERE {HAS_KEY} GROUP BY unit_id)"


def histogram_sql(residuals_query: str, group_col: str) -> str:
    """Build SQL for a 20-bin histogram per ``group_col`` of the ``residual`` column in ``residuals_query``."""
    return f"""
    WITH residuals AS MATERIALIZED ({residuals_query}),
    ranges AS (
        SELECT {group_col}, min(residual) = max(residual) AS is_point,
            min(residual) - 0.5 * is_point::INT AS start,
            max(residual) - min(residual) + is_point::INT AS span, unnest(range(1, 21))::INT AS bin
        FROM residuals GROUP BY {group_col}
    ), bins AS (
        SELECT *, start + span * (bin - 1) / 20 AS lo, start + span * bin / 20 AS hi FROM ranges
    )
    SELECT {group_col}, bin, lo, hi,
        count(*) FILTER (if(is_point, bin = 11, residual >= lo AND (residual < hi OR bin = 20))) AS n_units
    FROM bins JOIN residuals USING ({group_col}) GROUP BY {group_col}, bin, lo, hi
    """


ACTUAL_VS_PREDICTED = f"""
SELECT model_name, unit_id, cycle, true_rul, predicted_rul, true_rul - predicted_rul AS residual
FROM {LAST_PREDICTIONS} JOIN unit_outcomes USING (unit_id) WHERE true_rul IS NOT NULL
"""

MODEL_RANKING = f"""
SELECT *, row_number() OVER (ORDER BY rmse, model_name) = 1 AS is_best
FROM (SELECT model_name, count(*) AS n_units, {ACCURACY_METRICS} FROM ({ACTUAL_VS_PREDICTED}) GROUP BY model_name)
"""

FLEET_MODEL_RANKING = f"""
SELECT *, row_number() OVER (PARTITION BY fleet ORDER BY rmse, model_name) = 1 AS is_best
FROM (
    SELECT fleet, model_name, count(*) AS n_units, {ACCURACY_METRICS}
    FROM {LAST_PREDICTIONS} JOIN unit_outcomes USING (unit_id)
    WHERE true_rul IS NOT NULL GROUP BY fleet, model_name
)
"""

RESIDUAL_STATISTICS = f"""
SELECT model_name, count(*) AS n_units, avg(residual) AS mean_residual, stddev_pop(residual) AS std_residual,
    min(residual) AS min_residual, max(residual) AS max_residual
FROM ({ACTUAL_VS_PREDICTED}) GROUP BY model_name
"""

RESIDUAL_HISTOGRAM = histogram_sql(ACTUAL_VS_PREDICTED, "model_name")

ERROR_BY_HORIZON = f"""
WITH predictions AS (
    FROM {VALID_PREDICTIONS}
    QUALIFY row_number() OVER (PARTITION BY model_name, unit_id, cycle ORDER BY prediction_id DESC) = 1
), pairs AS (
    SELECT model_name, unit_id, predicted_rul, true_rul + last_cycle - cycle AS actual
    FROM predictions JOIN {_last_cycles_sql("service_readings")} USING (unit_id) JOIN unit_outcomes USING (unit_id)
    WHERE true_rul IS NOT NULL
)
SELECT model_name, floor(actual / 10)::BIGINT * 10 AS rul_from, count(*) AS n_predictions,
    count(DISTINCT unit_id) AS n_units, avg(actual - predicted_rul) AS mean_residual,
    sqrt(avg((actual - predicted_rul) ** 2)) AS rmse
FROM pairs GROUP BY model_name, rul_from
"""

UNEVALUATED_UNITS = f"""
WITH scored AS (
    SELECT model_name, unit_id FROM {VALID_PREDICTIONS}
), expected AS (
    SELECT unnest((SELECT list(DISTINCT model_name) FROM prediction_log)) AS model_name, unit_id
    FROM unit_outcomes WHERE true_rul IS NOT NULL
)
SELECT *, 'no_truth' AS reason FROM (FROM scored EXCEPT FROM expected)
UNION ALL SELECT *, 'no_prediction' FROM (FROM expected EXCEPT FROM scored)
"""

MOST_URGENT_UNITS = f"""
SELECT model_name, fleet,
    (row_number() OVER (PARTITION BY model_name, fleet ORDER BY predicted_rul, unit_id))::INT AS place,
    unit_id, cycle, predicted_rul
FROM {LAST_PREDICTIONS} QUALIFY place <= 10
"""

AGE_ONLY_ESTIMATES = f"""
WITH estimates AS (
    SELECT unit.unit_id, unit.last_cycle AS cycle, count(peer.unit_id) AS n_peers,
        avg(peer.last_cycle) - unit.last_cycle AS predicted_rul
    FROM {_last_cycles_sql("service_readings")} unit
    LEFT JOIN {_last_cycles_sql("failure_readings")} peer ON peer.last_cycle >= unit.last_cycle
    GROUP BY unit.unit_id, unit.last_cycle
)
SELECT *, true_rul - predicted_rul AS residual FROM estimates LEFT JOIN unit_outcomes USING (unit_id)
"""
