"""DuckDB SQL equivalents of the jobs in :mod:`wearcast.plans.diagnostics`."""

from wearcast.plans.common_sql import (
    ACCURACY_METRICS,
    deduplicated_lines_sql,
    format_per_channel,
)
from wearcast.plans.evaluation_sql import histogram_sql
from wearcast.plans.ingest_sql import (
    PREDICTION_ROWS,
    TRUTH_PER_UNIT,
    WHITESPACE_READINGS,
)

_EVALUATED_UNITS = f"""
SELECT dataset, true_rul, predicted_rul, true_rul - predicted_rul AS residual
FROM (
    FROM ({PREDICTION_ROWS}) WHERE status = 'ok'
    QUALIFY row_number() OVER (PARTITION BY dataset, unit_id ORDER BY cycle DESC, line_id DESC) = 1
)
JOIN ({TRUTH_PER_UNIT}) USING (dataset, unit_id) WHERE true_rul IS NOT NULL
"""


def _unpivot_section_sql(name: str, metrics_table: str) -> str:
    return f"""
    SELECT '{name}' AS section, item, figure
    FROM (SELECT COLUMNS(*)::DOUBLE FROM {metrics_table}) UNPIVOT INCLUDE NULLS (figure FOR item IN (COLUMNS(*)))
    """


DATASET_ACCURACY = f"SELECT dataset, count(*) AS n_units, {ACCURACY_METRICS} FROM ({_EVALUATED_UNITS}) GROUP BY dataset"

POSITIONAL_PAIRS = f"""
SELECT lines.dataset, place, lines.unit_id AS stated_unit_id, true_rul, predicted_rul,
    true_rul - predicted_rul AS residual
FROM (
    SELECT *, row_number() OVER (PARTITION BY dataset ORDER BY line_id) AS place
    FROM ({PREDICTION_ROWS}) WHERE status <> 'no_column'
) lines
JOIN ({TRUTH_PER_UNIT}) truth ON lines.dataset = truth.dataset AND place = truth.unit_id
"""

PREDICTION_DIAGNOSIS = f"""
WITH pairs AS MATERIALIZED ({_EVALUATED_UNITS}),
summary AS (
    SELECT avg(residual) AS mean, stddev_pop(residual) AS std, min(residual) AS min, max(residual) AS max
    FROM pairs HAVING count(*) > 0
), metrics AS (
    SELECT count(*) AS n_units, {ACCURACY_METRICS} FROM pairs HAVING count(*) > 0
), gaps AS (
    SELECT count(*) - count(unit_id) AS unit_id, count(*) - count(cycle) AS cycle,
        {format_per_channel("count(*) - count({c}) AS {c}")}
    FROM ({WHITESPACE_READINGS})
), train_range AS (
    SELECT min(rul) AS train_min, max(rul) AS train_max
    FROM (
        SELECT max(cycle) OVER (PARTITION BY dataset, unit_id) - cycle AS rul
        FROM {deduplicated_lines_sql("train_lines")}
    )
), test_range AS (
    SELECT min(true_rul) AS test_min, max(true_rul) AS test_max FROM ({TRUTH_PER_UNIT})
)
{_unpivot_section_sql("residual", "summary")}
UNION ALL SELECT section, bin::VARCHAR, n_units::DOUBLE
    FROM ({histogram_sql("SELECT 'histogram' AS section, residual FROM pairs", "section")})
UNION ALL {_unpivot_section_sql("metric", "metrics")}
UNION ALL {_unpivot_section_sql("missing", "gaps")}
UNION ALL {_unpivot_section_sql("range", "train_range")}
UNION ALL {_unpivot_section_sql("range", "test_range")}
"""
