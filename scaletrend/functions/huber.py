"""Robust linear regression with the Huber loss, which is quadratic for small residuals and linear above a threshold."""

from bisect import bisect_left

import numpy as np
from pyspark.sql import Column

from scaletrend.functions.per_series import per_series

_TRACE = 1e-6
_MAX_NEWTON_STEPS = 200


def huber_line(days: Column, weights: Column, threshold: float) -> Column:
    """Fit a Huber regression line and return an array of its slope, its value at the mean day and its loss."""
    return per_series(fit_huber_line, days, weights, threshold=threshold)


def fit_huber_line(x: np.ndarray, y: np.ndarray, threshold: float) -> np.ndarray:
    """Minimize the Huber loss by Newton's method with exact line search.

    The iteration terminates at the minimum (Madsen and Nielsen 1990).
    """
    design = np.column_stack([x - x.mean(), np.ones_like(x)])

    def loss(coefs: np.ndarray) -> float:
        abs_residuals = np.abs(y - design @ coefs)
        clipped = np.minimum(abs_residuals, threshold)
        return clipped @ (abs_residuals - clipped / 2)

    coefs = np.array([0.0, np.median(y)])
    best_loss = loss(coefs)
    for _ in range(_MAX_NEWTON_STEPS):
        residuals = y - design @ coefs
        # Points beyond the threshold have zero curvature; a small epsilon keeps the Hessian non-singular.
        curvature = np.where(np.abs(residuals) <= threshold, 1.0, _TRACE)
        neg_gradient = design.T @ residuals.clip(-threshold, threshold)
        direction = np.linalg.solve((design.T * curvature) @ design, neg_gradient)
        candidate = coefs + direction * _exact_line_search(
            residuals, design @ direction, threshold
        )
        candidate_loss = loss(candidate)
        if not candidate_loss < best_loss:
            break
        coefs, best_loss = candidate, candidate_loss
    return np.append(coefs, best_loss)


def _exact_line_search(
    residuals: np.ndarray, shift: np.ndarray, threshold: float
) -> float:
    """Return the step size along ``shift`` that minimizes the Huber loss, whose gradient is piecewise linear."""
    residuals, shift = residuals[shift != 0], shift[shift != 0]
    breakpoints = np.sort(
        np.concatenate(
            [(residuals - threshold) / shift, (residuals + threshold) / shift]
        )
    )

    def gradient(step: float) -> float:
        return -shift @ (residuals - step * shift).clip(-threshold, threshold)

    crossing_index = bisect_left(breakpoints, 0.0, key=gradient)
    if crossing_index in (0, len(breakpoints)):
        return 0.0
    bracket = breakpoints[crossing_index - 1 : crossing_index + 1]
    return np.interp(0.0, [gradient(step) for step in bracket], bracket)
