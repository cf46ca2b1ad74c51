"""Tests for prediction evaluation, using inputs small enough to verify by hand."""

import pytest

from wearcast.operators.evaluation import (
    compute_histogram,
    join_latest_with_truth,
    summarize_residuals,
)
from wearcast.session import create_small_dataframe


@pytest.fixture
def predictions(spark):
    rows = [
        (1, 1, 120, 1),
        (1, 2, 110, 0),
        (2, 1, 101, 1),
        (2, 2, None, 0),
        (3, 1, 63, 0),
        (9, 1, 50, 0),
    ]
    return create_small_dataframe(
        spark, rows, "unit_id long, cycle long, predicted_rul double, RUL long"
    )


@pytest.fixture
def truth(spark):
    return create_small_dataframe(
        spark, [(1, 112), (2, 98), (3, 69), (4, 82)], "unit_id long, RUL long"
    )


def get_non_empty_bins(residuals_df):
    bins = compute_histogram(
        residuals_df.selectExpr("0 AS pool", "residual"), ["pool"], "residual"
    ).collect()
    assert [row.bin for row in bins] == list(range(1, 21))
    return {row.bin: (row.lo, row.hi, row.n_units) for row in bins if row.n_units}


def test_latest_prediction_is_compared_with_ground_truth_not_its_own_rul_column(
    predictions, truth
):
    joined_df = join_latest_with_truth(predictions, truth, label="RUL")
    assert sorted(joined_df.collect()) == [
        (1, 2, 112, 110, 2),
        (2, 1, 98, 101, -3),
        (3, 1, 69, 63, 6),
    ]
    assert tuple(summarize_residuals(joined_df).first()) == pytest.approx(
        (3, 1.666667, 3.681787, -3, 6), abs=1e-6
    )


def test_missing_prediction_column_raises(predictions, truth):
    with pytest.raises(ValueError, match="predicted_rul"):
        join_latest_with_truth(predictions.drop("predicted_rul"), truth, label="RUL")


def test_last_bin_includes_max_residual(predictions, truth):
    expected = {1: (-3, -2.55, 1), 12: (1.95, 2.4, 1), 20: (5.55, 6, 1)}
    bins = get_non_empty_bins(join_latest_with_truth(predictions, truth, label="RUL"))
    assert bins == {
        bin_number: pytest.approx(bin_stats)
        for bin_number, bin_stats in expected.items()
    }


def test_constant_residuals_fall_in_middle_bin_of_widened_range(spark):
    assert get_non_empty_bins(spark.range(3).selectExpr("0.3D AS residual")) == {
        11: pytest.approx((0.3, 0.35, 3))
    }
