"""Least squares from a Gram matrix, whose size depends only on the number of features.

The matrix is the sum of ``v v'`` over all rows, with ``v = (1, features..., label)``. Spark computes
it (see :mod:`wearcast.models.linear`); this module does the remaining small-matrix linear algebra.
"""

import math
from typing import NamedTuple

import numpy as np
from numpy.typing import ArrayLike

# Directions with less than this fraction of the feature variance are treated as floating-point noise.
_RANK_TOLERANCE = 1e-11
_TIE_TOLERANCE = 1e-9


class LeastSquaresFit(NamedTuple):
    """Fitted parameters and training error."""

    intercept: float
    coefficients: np.ndarray
    mean_squared_error: float
    label_variance: float


def solve(gram: ArrayLike) -> LeastSquaresFit:
    """Fit ordinary least squares with an intercept. Constant features get zero weight; collinear ones share weight."""
    means, scales, covariance = _standardize(gram)
    cov_xx = covariance[:-1, :-1]
    cov_xy = covariance[:-1, -1]
    label_variance = covariance[-1, -1]
    weights = np.linalg.pinv(cov_xx, rcond=_RANK_TOLERANCE, hermitian=True) @ cov_xy
    coefficients = weights * scales[:-1]
    mse = max(label_variance - weights @ cov_xy, 0.0)
    return LeastSquaresFit(
        float(means[-1] - means[:-1] @ coefficients), coefficients, mse, label_variance
    )


def forward_selection(gram: ArrayLike) -> list[tuple[int, float]]:
    """Rank features by greedy forward selection. Near ties go to the earlier feature.

    Returns each feature's index and the RMSE of the fit after adding it.
    """
    _, _, residual_cov = _standardize(gram)
    remaining = list(range(len(residual_cov) - 1))
    steps = []
    while remaining:
        candidates = [_residual_covariance(residual_cov, index) for index in remaining]
        errors = np.sqrt([max(candidate[-1, -1], 0.0) for candidate in candidates])
        best = int(np.argmax(errors <= errors.min() * (1 + _TIE_TOLERANCE)))
        steps.append((remaining.pop(best), float(errors[best])))
        residual_cov = candidates[best]
    return steps


def _residual_covariance(covariance: np.ndarray, index: int) -> np.ndarray:
    """Return the residual covariance after regressing every column on column ``index``."""
    variance = covariance[index, index]
    if variance <= _RANK_TOLERANCE:
        return covariance
    return covariance - np.outer(covariance[index], covariance[index]) / variance


def _standardize(gram: ArrayLike) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the means, scale factors and covariance, with features scaled to unit variance (zero if constant)."""
    gram = np.reshape(gram, (math.isqrt(np.size(gram)), -1))
    means = gram[0, 1:] / gram[0, 0]
    second_moments = gram[1:, 1:] / gram[0, 0]
    covariance = second_moments - np.outer(means, means)
    variances = np.diag(covariance)
    has_variance = variances > _RANK_TOLERANCE * np.diag(second_moments)
    scales = np.zeros(len(variances))
    scales[has_variance] = variances[has_variance] ** -0.5
    scales[-1] = has_variance[-1]
    return means, scales, covariance * np.outer(scales, scales)
