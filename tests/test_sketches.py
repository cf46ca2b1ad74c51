"""Tests that sketch-based approximations stay within their documented error bounds."""

import math

import pytest

from tests.helpers import assert_same_rows, copy_tables, run_sql
from wearcast.plans.common_sql import VALID_PREDICTIONS, unpivot_channels_sql
from wearcast.plans.evaluation import approx_scored_units
from wearcast.plans.profiling import approx_channel_quartiles

EXACT_UNIT_COUNTS_SQL = f"""
SELECT DISTINCT model_name, received_at::DATE AS day, count(*) OVER that_day AS n_rows,
    count(DISTINCT unit_id) OVER that_day AS that_day,
    count(DISTINCT unit_id) OVER (PARTITION BY model_name ORDER BY day) AS so_far
FROM {VALID_PREDICTIONS} WINDOW that_day AS (PARTITION BY model_name, day)
"""

# Far more distinct units than a sketch can count exactly.
LARGE_LOG_SQL = """
SELECT i AS prediction_id, 'm' AS model_name, i * 7 % 150000 AS unit_id, 1::BIGINT AS cycle,
    1::DOUBLE AS predicted_rul, 'north' AS fleet, TIMESTAMP '2025-03-01' + to_seconds(i) AS received_at
FROM range(250000) AS numbers(i)
"""


def assert_unit_counts_are_close(estimates_df, data_dir):
    exact = {
        (row["model_name"], row["day"]): row
        for row in run_sql(data_dir, EXACT_UNIT_COUNTS_SQL).to_pylist()
    }
    for row in estimates_df.collect():
        expected = exact.pop((row.model_name, row.received_day))
        assert row.n_rows == expected["n_rows"]
        assert row.units_that_day == pytest.approx(expected["that_day"], rel=0.03)
        assert row.units_so_far == pytest.approx(expected["so_far"], rel=0.03)
    assert not exact


@pytest.mark.parametrize("data", ["small_data", "awkward_data"])
def test_approx_quartiles_are_within_rank_error_bound(spark, request, data):
    data_dir = request.getfixturevalue(data)
    sql = f"""
    SELECT fleet, channel, coalesce(list(value ORDER BY value) FILTER (isfinite(value)), []) AS sorted
    FROM {unpivot_channels_sql("service_readings")} GROUP BY ALL
    """
    exact = {
        (row["fleet"], row["channel"]): row["sorted"]
        for row in run_sql(data_dir, sql).to_pylist()
    }
    for row in approx_channel_quartiles(spark, data_dir).collect():
        values = exact.pop((row.fleet, row.channel))
        if not values:
            assert tuple(row)[2:] == (0, None, None, None, None, None)
            continue
        n = len(values)
        assert (row.n_values, row.min_value, row.max_value) == (
            n,
            values[0],
            values[-1],
        )
        for prob, quartile in [(0.25, row.q1), (0.5, row.q2), (0.75, row.q3)]:
            min_rank = max(math.floor((prob - 0.001) * n), 1)
            max_rank = min(math.ceil((prob + 0.001) * n + 1), n)
            assert values[min_rank - 1] <= quartile <= values[max_rank - 1]
    assert not exact


@pytest.mark.parametrize("data", ["small_data", "awkward_data"])
def test_approx_unit_counts_are_within_tolerance(spark, request, data):
    data_dir = request.getfixturevalue(data)
    assert_unit_counts_are_close(approx_scored_units(spark, data_dir), data_dir)


def test_large_unit_counts_are_within_tolerance_and_ignore_duplicates(
    spark, empty_data, tmp_path
):
    original_dir = copy_tables(
        empty_data, tmp_path / "once", prediction_log=LARGE_LOG_SQL
    )
    duplicated_dir = copy_tables(
        empty_data,
        tmp_path / "twice",
        prediction_log=f"{LARGE_LOG_SQL} UNION ALL {LARGE_LOG_SQL} ORDER BY 3",
    )
    estimates_df = approx_scored_units(spark, original_dir)
    assert_unit_counts_are_close(estimates_df, original_dir)
    assert_same_rows(
        approx_scored_units(spark, duplicated_dir).drop("n_rows"),
        estimates_df.drop("n_rows"),
    )
