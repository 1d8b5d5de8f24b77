"""Test the smoothers against a pointwise reference implementation, and the Huber fit against the minimum loss."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from scaletrend import schemas
from scaletrend.functions.huber import fit_huber_line
from scaletrend.operators.goals import get_goal_period_days
from tests.builders import (
    make_daily_means_df,
    make_df,
    reading_series,
    subject,
    to_sorted_tuples,
)


def compute_reference_smoothing(x, y, robust_passes):
    num_neighbours = max(2, 3 * len(x) // 10)
    robustness_weights = np.ones(len(x))
    for _ in range(robust_passes + 1):
        fitted = y.copy()
        for i, distance in enumerate(np.abs(x[:, None] - x)):
            fit_weights = (
                robustness_weights
                * (
                    1
                    - np.minimum(distance / np.sort(distance)[num_neighbours - 1], 1)
                    ** 3
                )
                ** 3
            )
            if np.sum(fit_weights > (1e-6 if robust_passes else 0)) >= 2:
                fitted[i] = np.polyfit(x - x[i], y, 1, w=np.sqrt(fit_weights))[1]
        scale = np.median(np.abs(y - fitted))
        if scale < 1e-6:
            break
        robustness_weights = np.where(
            np.abs(y - fitted) < 6 * scale,
            (1 - ((y - fitted) / (6 * scale)) ** 2) ** 2,
            0,
        )
    return fitted


def huber_loss(residuals):
    return np.where(
        np.abs(residuals) <= 1, residuals**2 / 2, np.abs(residuals) - 0.5
    ).sum()


def minimize_huber_loss(x, y):
    """Return the minimum Huber loss by nested bisection on slope and intercept; the loss is convex in both."""

    def find_root(decreasing_fn, low, high):
        for _ in range(45):
            middle = (low + high) / 2
            low, high = (middle, high) if decreasing_fn(middle) > 0 else (low, middle)
        return low

    def compute_residuals(slope):
        detrended = y - slope * centred
        return detrended - find_root(
            lambda intercept: (detrended - intercept).clip(-1, 1).sum(),
            detrended.min(),
            detrended.max(),
        )

    centred = x - x.mean()
    return huber_loss(
        compute_residuals(
            find_root(
                lambda slope: centred @ compute_residuals(slope).clip(-1, 1), -500, 500
            )
        )
    )


@st.composite
def daily_series(draw):
    days = sorted(draw(st.sets(st.integers(20_000, 20_400), min_size=3, max_size=45)))
    grams = st.one_of(
        st.integers(79_000, 81_000), st.sampled_from([0, 55_000, 80_000, 176_000])
    )
    return np.array(days, float), np.array([draw(grams) for _ in days]) / 1000


@settings(deadline=None, derandomize=True, database=None)
@given(daily_series())
def test_huber_fit_minimizes_loss(points):
    assert (
        fit_huber_line(*points, 1.0)[2]
        <= minimize_huber_loss(*points) * (1 + 1e-8) + 1e-8
    )


@pytest.fixture(scope="module")
def histories():
    """Generate weight series of various lengths that lose 50 g per day. Every ninth reading is an outlier (a guest's weight)."""
    rng = np.random.default_rng(0)
    series_by_subject = {}
    for length in (2, 3, 13, 14, 20, 47, 90, 150):
        x = np.sort(rng.choice(155, length, replace=False)).astype(float)
        y = 90 - 0.05 * x + rng.normal(0, 0.3, length)
        y[4::9] = 60
        series_by_subject[f"s{length}"] = x, y
    return series_by_subject


@pytest.fixture(scope="module")
def points(spark, histories):
    readings = [
        row
        for subject_id, history in histories.items()
        for row in reading_series(subject_id, *history)
    ]
    return get_goal_period_days(
        make_df(spark, schemas.SUBJECTS, map(subject, histories)),
        make_daily_means_df(spark, readings),
    )
