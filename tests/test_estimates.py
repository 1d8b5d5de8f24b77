"""Test the sketch-based approximate queries against exact counts and ranks."""

import math

import pytest

from scaletrend.plans import competitions
from scaletrend.plans.inputs_sql import FINITE_READINGS_CTE, START_WEIGHTS_CTE
from tests.builders import to_sorted_tuples
from tests.compare import run_sql


def test_approx_active_subjects_are_within_five_percent(spark, data_dir):
    daily_subjects = run_sql(
        f"WITH {FINITE_READINGS_CTE} SELECT date, list(subject_id) AS ids FROM readings GROUP BY 1",
        data_dir,
    )
    ids_by_date = {row["date"]: row["ids"] for row in daily_subjects.to_pylist()}
    estimates = to_sorted_tuples(competitions.approx_active_subjects(spark, data_dir))
    assert [row[:2] for row in estimates] == sorted(
        (date, len(ids)) for date, ids in ids_by_date.items()
    )
    for date, _, *active_counts in estimates:
        for lookback_days, estimate in zip((0, 14, 30), active_counts, strict=True):
            exact = len(
                {
                    subject_id
                    for other_date, ids in ids_by_date.items()
                    if 0 <= (date - other_date).days <= lookback_days
                    for subject_id in ids
                }
            )
            assert estimate == pytest.approx(exact, rel=0.05, abs=2)


def test_approx_loss_quantiles_are_within_one_percent_rank_error(spark, data_dir):
    weekly_losses = run_sql(
        f"""WITH {START_WEIGHTS_CTE} SELECT x // 7 AS week, list_sort(list(100 * (start_weight - weight) / start_weight)) AS losses
        FROM points JOIN starts USING (subject_id) WHERE start_weight <> 0 GROUP BY 1""",
        data_dir,
    )
    losses_by_week = {row["week"]: row["losses"] for row in weekly_losses.to_pylist()}
    estimates = to_sorted_tuples(competitions.approx_loss_quantiles(spark, data_dir))
    assert [row[:2] for row in estimates] == sorted(
        (week, len(values)) for week, values in losses_by_week.items()
    )
    for week, num_points, *quantiles in estimates:
        for probability, estimate in zip((0.1, 0.5, 0.9), quantiles, strict=True):
            min_rank = max(1, math.floor((probability - 0.01) * num_points))
            max_rank = min(num_points, math.ceil((probability + 0.01) * num_points) + 1)
            assert (
                losses_by_week[week][min_rank - 1] - 1e-9
                <= estimate
                <= losses_by_week[week][max_rank - 1] + 1e-9
            )
