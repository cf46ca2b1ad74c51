"""DuckDB SQL equivalents of the jobs in :mod:`wearcast.plans.ingest`."""

from wearcast.plans.common_sql import (
    SUMMARY_STATISTICS,
    HAS_KEY,
    NON_BLANK,
    WHITE_SPACE,
    unpivot_channels_sql,
    deduplicated_lines_sql,
    parse_double_sql,
    format_per_channel,
    reading_columns_sql,
    parse_integer_sql,
    parsed_lines_sql,
)

TRAINING_FILE_STATISTICS = f"""
WITH lines AS (
    SELECT dataset, string_split(line_text, ' ') AS fields, count(*) OVER (PARTITION BY dataset) AS n_rows
    FROM train_lines WHERE {NON_BLANK}
), numbers AS (
    SELECT dataset, n_rows, field_no, {parse_double_sql("field")} AS value
    FROM (SELECT *, unnest(fields) AS field, (generate_subscripts(fields, 1) - 1)::INT AS field_no FROM lines)
)
SELECT dataset, field_no, n_rows, (count(*) OVER (PARTITION BY dataset))::INT AS n_columns, {SUMMARY_STATISTICS}
FROM numbers WHERE value IS NOT NULL GROUP BY dataset, field_no, n_rows
"""

LINE_STATUSES = f"""
SELECT kind, line_id, dataset,
    CASE
        WHEN NOT {NON_BLANK} THEN 'blank'
        WHEN NOT ({HAS_KEY}) THEN 'bad_key'
        WHEN line_id < max(line_id) OVER (PARTITION BY kind, dataset, unit_id, cycle) THEN 'superseded'
        ELSE 'accepted'
    END AS status,
    unit_id, cycle, {format_per_channel("{c}")}
FROM (
    SELECT 'train' AS kind, * FROM {parsed_lines_sql("train_lines")}
    UNION ALL SELECT 'test', * FROM {parsed_lines_sql("test_lines")}
)
"""

WHITESPACE_READINGS = rf"""
SELECT line_id, dataset, len(tokens)::INT AS n_tokens, {reading_columns_sql("tokens")}
FROM (SELECT *, regexp_extract_all(line_text, '[^ \t]+') AS tokens FROM train_lines) WHERE len(tokens) > 0
"""

TRUTH_PER_UNIT = f"""
SELECT dataset, row_number() OVER (PARTITION BY dataset ORDER BY line_id) AS unit_id,
    {parse_integer_sql(f"trim(line_text, {WHITE_SPACE})")} AS true_rul
FROM rul_lines WHERE {NON_BLANK}
"""

PREDICTION_ROWS = f"""
WITH lines AS (
    SELECT *, [trim(field, {WHITE_SPACE}) FOR field IN string_split(line_text, ',')] AS fields
    FROM prediction_lines WHERE {NON_BLANK}
), body AS (
    SELECT *, list_position(first_value(fields) OVER file, 'Predicted_RUL') AS place FROM lines
    WINDOW file AS (PARTITION BY dataset ORDER BY line_id)
    QUALIFY line_text <> first_value(line_text) OVER file
)
SELECT line_id, dataset, {parse_integer_sql("fields[1]")} AS unit_id, {parse_integer_sql("fields[2]")} AS cycle,
    {parse_double_sql("fields[place]")} AS predicted_rul,
    CASE
        WHEN place IS NULL THEN 'no_column'
        WHEN NOT ({HAS_KEY}) THEN 'bad_key'
        WHEN predicted_rul IS NULL THEN 'no_estimate'
        ELSE 'ok'
    END AS status
FROM body
"""

DATASET_READINESS = f"""
WITH train AS MATERIALIZED {deduplicated_lines_sql("train_lines")},
test AS MATERIALIZED {deduplicated_lines_sql("test_lines")},
shared AS (
    SELECT dataset, channel FROM {unpivot_channels_sql("train")} WHERE value IS NOT NULL
    INTERSECT SELECT dataset, channel FROM {unpivot_channels_sql("test")} WHERE value IS NOT NULL
), counted AS (
    SELECT dataset,
        (SELECT count(DISTINCT unit_id) FROM train WHERE dataset = d.dataset) AS n_train_units,
        (SELECT count(DISTINCT unit_id) FROM test WHERE dataset = d.dataset) AS n_test_units,
        (SELECT count(*) FROM shared WHERE dataset = d.dataset)::INT AS n_shared_channels,
        (SELECT count(*) FROM rul_lines WHERE dataset = d.dataset AND {NON_BLANK}) AS n_truth
    FROM (
        SELECT dataset FROM train_lines
        UNION SELECT dataset FROM test_lines
        UNION SELECT dataset FROM rul_lines
    ) d
), covered AS (
    SELECT *, (
        SELECT count(DISTINCT unit_id) FROM test
        WHERE dataset = counted.dataset AND unit_id NOT BETWEEN 1 AND n_truth
    ) AS n_uncovered
    FROM counted
)
SELECT *,
    CASE
        WHEN n_train_units = 0 THEN 'no_train'
        WHEN n_test_units = 0 THEN 'no_test'
        WHEN n_shared_channels = 0 THEN 'no_shared_channel'
        WHEN n_truth = 0 THEN 'no_truth'
        WHEN n_uncovered > 0 THEN 'partial_truth'
        ELSE 'ready'
    END AS status
FROM covered
"""
