"""Regression metrics. The aggregates expect non-null actual and predicted values."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, sqrt, try_divide, var_pop, when


def residual(
    actual_col: str = "true_rul", predicted_col: str = "predicted_rul"
) -> Column:
    """Return actual minus predicted remaining useful life, positive when the model predicts failure too early."""
    return col(actual_col) - col(predicted_col)


def mean_squared_error(
    actual_col: str = "true_rul", predicted_col: str = "predicted_rul"
) -> Column:
    """Return an aggregate expression for the mean squared error."""
    error = residual(actual_col, predicted_col)
    return avg(error * error)


def rmse(actual_col: str = "true_rul", predicted_col: str = "predicted_rul") -> Column:
    """Return an aggregate expression for the root mean squared error."""
    return sqrt(mean_squared_error(actual_col, predicted_col))


def r2(actual_col: str = "true_rul", predicted_col: str = "predicted_rul") -> Column:
    """Return an aggregate expression for the coefficient of determination (R-squared).

    It is null for fewer than two rows. For constant actual values it is 1 if all predictions are exact, otherwise 0.
    """
    mse = mean_squared_error(actual_col, predicted_col)
    return r2_from_stats(
        count(actual_col),
        mse,
        var_pop(actual_col),
        F.min(actual_col) == F.max(actual_col),
    )


def r2_from_stats(
    row_count: Column, mse: Column, variance: Column, is_constant: Column
) -> Column:
    """Compute :func:`r2` from the row count, the mean squared error and the variance of the actual values."""
    return (
        when(row_count < 2, lit(None))
        .when(is_constant, (mse == 0).cast("double"))
        .otherwise(1 - try_divide(mse, variance))
    )
