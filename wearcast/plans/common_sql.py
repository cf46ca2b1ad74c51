"""DuckDB SQL fragments shared by the jobs' reference queries. They favour readability over scalability."""

from wearcast.schema import CHANNELS

WHITE_SPACE = "' ' || chr(9)"
NON_BLANK = f"trim(line_text, {WHITE_SPACE}) <> ''"
HAS_KEY = "unit_id IS NOT NULL AND cycle IS NOT NULL"
CHANNEL_NAMES = f"(SELECT unnest({list(CHANNELS)}) AS channel)"

ACCURACY_METRICS = """
    sqrt(avg((true_rul - predicted_rul) ** 2)) AS rmse,
    CASE
        WHEN count(*) < 2 THEN NULL
        WHEN min(true_rul) = max(true_rul) THEN bool_and(true_rul = predicted_rul)::DOUBLE
        ELSE 1 - avg((true_rul - predicted_rul) ** 2) / var_pop(true_rul)
    END AS r2"""

SUMMARY_STATISTICS = """
    count(value) AS n_values, avg(value) AS mean_value, stddev_samp(value) AS std_value,
    min(value) AS min_value, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS q2,
    quantile_cont(value, 0.75) AS q3, max(value) AS max_value"""

VALID_PREDICTIONS = f"(FROM prediction_log WHERE {HAS_KEY} AND isfinite(predicted_rul))"

LAST_PREDICTIONS = f"""(
    FROM {VALID_PREDICTIONS}
    QUALIFY row_number() OVER (PARTITION BY model_name, unit_id ORDER BY cycle DESC, prediction_id DESC) = 1
)"""


def format_per_channel(template: str, separator: str = ", ") -> str:
    """Format ``template`` with each channel name as ``{c}`` and join the results with ``separator``."""
    return separator.join(template.format(c=channel) for channel in CHANNELS)


def parse_double_sql(expr: str) -> str:
    """Return SQL that parses ``expr`` as a finite double, or null if it is invalid."""
    is_numeric = rf"regexp_full_match({expr}, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')"
    return f"CASE WHEN {is_numeric} AND isfinite(try_cast({expr} AS DOUBLE)) THEN try_cast({expr} AS DOUBLE) END"


def parse_integer_sql(expr: str) -> str:
    """Return SQL that parses ``expr`` and truncates it to a 64-bit integer, or null if it is invalid."""
    return f"try_cast(trunc({parse_double_sql(expr)}) AS BIGINT)"


def reading_columns_sql(fields: str) -> str:
    """Return SQL that parses the unit, cycle and channel columns from the list expression ``fields``."""
    channel_exprs = [
        f"{parse_double_sql(f'{fields}[{index}]')} AS {name}"
        for index, name in enumerate(CHANNELS, 3)
    ]
    return ", ".join(
        [
            f"{parse_integer_sql(f'{fields}[1]')} AS unit_id",
            f"{parse_integer_sql(f'{fields}[2]')} AS cycle",
            *channel_exprs,
        ]
    )


def parsed_lines_sql(table: str) -> str:
    """Return a subquery that selects each raw reading line in ``table`` with its parsed fields."""
    return f"""(
        SELECT line_id, dataset, line_text, {reading_columns_sql("fields")}
        FROM (SELECT *, string_split(line_text, ' ') AS fields FROM {table})
    )"""


def deduplicated_lines_sql(table: str) -> str:
    """Return a subquery that keeps the last line for each dataset, unit and cycle."""
    return f"""(
        FROM {parsed_lines_sql(table)} WHERE {HAS_KEY}
        QUALIFY row_number() OVER (PARTITION BY dataset, unit_id, cycle ORDER BY line_id DESC) = 1
    )"""


def cleaned_readings_sql(table: str) -> str:
    """Return a subquery that replaces non-finite channel values in ``table`` with null."""
    return f"(SELECT * REPLACE ({format_per_channel('CASE WHEN isfinite({c}) THEN {c} END AS {c}')}) FROM {table})"


def current(table: str) -> str:
    """Return a subquery for the latest cleaned reading per unit and cycle, with the remaining cycles as ``rul``."""
    return f"""(
        SELECT *, max(cycle) OVER (PARTITION BY unit_id) - cycle AS rul FROM {cleaned_readings_sql(table)} WHERE {HAS_KEY}
        QUALIFY row_number() OVER (PARTITION BY unit_id, cycle ORDER BY reading_id DESC) = 1
    )"""


def unpivot_channels_sql(relation: str) -> str:
    """Return a subquery that unpivots ``relation`` to one row per reading and channel."""
    return f"(SELECT *, unnest({list(CHANNELS)}) AS channel, unnest([{format_per_channel('{c}')}]) AS value FROM {relation})"
