"""Helpers for building small test tables and comparing results."""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from wearcast.schema import TABLE_SCHEMAS
from wearcast.session import MAX_BROADCAST_BYTES_KEY, MAX_GROUP_ROWS_KEY

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}
_FILE_NAMES = {
    "train_lines": "train_{}.txt",
    "test_lines": "test_{}.txt",
    "rul_lines": "RUL_{}.txt",
    "prediction_lines": "predictions_{}.csv",
}


def make_arrow_table(table_name: str, rows: Sequence[Mapping]) -> pa.Table:
    """Build an Arrow table with the schema of input table ``table_name``. Missing columns default to null."""
    fields = [field.split() for field in TABLE_SCHEMAS[table_name].split(", ")]
    return pa.Table.from_pylist(
        list(rows),
        pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in fields]),
    )


def write_tables(output_dir: Path, **tables: Sequence[Mapping]) -> str:
    """Write all input tables to ``output_dir`` as Parquet. Omitted tables are written empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def copy_tables(source_dir: str, output_dir: Path, **sql_overrides: str) -> str:
    """Copy a data directory, replacing the given tables with the results of SQL queries against the source."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            run_sql(source_dir, sql_overrides.get(name, f"FROM {name}")),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def write_raw_files(
    source_dir: str, output_dir: Path, tables: Iterable[str] = _FILE_NAMES
) -> str:
    """Export the line tables in ``source_dir`` as raw text files, one per table and dataset."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for table in tables:
        query = f"SELECT dataset, string_agg(line_text || chr(10), '' ORDER BY line_id) AS text FROM {table} GROUP BY 1"
        for row in run_sql(source_dir, query).to_pylist():
            (output_dir / _FILE_NAMES[table].format(row["dataset"])).write_text(
                row["text"], encoding="utf-8"
            )
    return str(output_dir)


def make_reading(
    reading_id: int,
    unit_id: int | None,
    cycle: int | None,
    fleet: str = "north",
    **channels,
) -> dict:
    """Build a readings row. ``received_at`` increases by one hour per ``reading_id``."""
    keys = {
        "reading_id": reading_id,
        "unit_id": unit_id,
        "cycle": cycle,
        "fleet": fleet,
    }
    return {
        **keys,
        "received_at": datetime(2025, 3, 1) + timedelta(hours=reading_id),
        **channels,
    }


def prediction(
    prediction_id: int,
    model_name: str,
    unit_id: int | None,
    cycle: int | None,
    predicted_rul: float | None,
    fleet: str = "north",
) -> dict:
    """Build a prediction log row."""
    row = make_reading(prediction_id, unit_id, cycle, fleet)
    return {
        **row,
        "prediction_id": prediction_id,
        "model_name": model_name,
        "predicted_rul": predicted_rul,
    }


def make_line_rows(**lines_by_dataset: Sequence[str]) -> list[dict]:
    """Build line table rows from each dataset's text lines."""
    dataset_lines = [
        (dataset, text) for dataset, lines in lines_by_dataset.items() for text in lines
    ]
    return [
        {"line_id": 3 * line_number, "dataset": dataset, "line_text": text}
        for line_number, (dataset, text) in enumerate(dataset_lines, 1)
    ]


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                connection.execute(
                    f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
                )
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order. Floats are compared with a tolerance."""
    actual, expected = (
        _sort_table(table if isinstance(table, pa.Table) else table.toArrow())
        for table in (actual, expected)
    )
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for name in expected.schema.names:
        actual_col = actual[name]
        expected_col = expected[name]
        if pa.types.is_floating(expected_col.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"nulls of {name}"
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-12,
                atol=1e-7,
                err_msg=name,
            )
        else:
            assert actual_col.to_pylist() == expected_col.to_pylist(), name


def r_squared(actual: Sequence[float], predicted: Sequence[float]) -> float:
    return 1 - root_mean_square(np.subtract(actual, predicted)) ** 2 / np.var(actual)


def least_squares_rmse(features, labels) -> float:
    """Return the RMSE of a reference NumPy least-squares fit with an intercept."""
    features = np.asarray(features, float)
    labels = np.asarray(labels, float)
    features = features[:, np.ptp(features, axis=0) > 0]
    design_matrix = np.column_stack(
        [
            np.ones(len(labels)),
            (features - features.mean(axis=0)) / features.std(axis=0),
        ]
    )
    return root_mean_square(
        labels - design_matrix @ np.linalg.lstsq(design_matrix, labels, rcond=1e-9)[0]
    )


def root_mean_square(errors: Sequence[float]) -> float:
    return math.sqrt(np.mean(np.square(errors)))


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, str(value))
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def force_large_table_paths(spark: SparkSession, max_group_rows: int = 10):
    """Lower size thresholds so small tables exercise the code paths for oversized groups and non-broadcast joins."""
    limits = {
        MAX_GROUP_ROWS_KEY: max_group_rows,
        MAX_BROADCAST_BYTES_KEY: 0,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    return settings(spark, limits)


def _sort_table(table: pa.Table) -> pa.Table:
    non_float_cols = [
        field.name for field in table.schema if not pa.types.is_floating(field.type)
    ]
    return table.sort_by([(name, "ascending") for name in non_float_cols])
