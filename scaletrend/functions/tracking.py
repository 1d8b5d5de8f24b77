"""Assign the readings in a weight series to individual people, using one 1D Kalman filter per person."""

from itertools import pairwise
from math import inf, log

import numpy as np
from pyspark.sql import Column

from scaletrend.functions.per_series import per_series

# As fractions of body weight: measurement noise, daily random-walk (process) noise and daily drift.
_SCATTER, _WANDER, _DRIFT = 0.008, 0.002, 0.0005
# Cap on the predicted standard deviation, as a fraction of body weight, however long the gap between readings.
_MAX_UNCERTAINTY = 0.025
_GATE_SIGMAS = 4.0


def assign_person_ids(days: Column, weights: Column, counts: Column) -> Column:
    """Return a person id for each weight, numbered from 0 in order of first appearance.

    Each weight is the mean of ``counts`` readings. The inputs must be sorted by date and then weight.
    """
    return per_series(_assign_readings_to_people, days, weights, counts).cast(
        "array<int>"
    )


def _assign_readings_to_people(
    days: np.ndarray, weights: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Score each day's readings against all people, then update each person's filter with the mean of their readings.

    Most days have one reading and most accounts one or two people, so plain floats are much faster than arrays here.
    """
    day_bounds = [0, *(np.flatnonzero(np.diff(days)) + 1).tolist(), len(days)]
    dates = days.tolist()
    log_weights = np.log(weights).tolist()
    reading_counts = counts.tolist()
    person_ids = []
    noise_var = _SCATTER**2
    process_var = _WANDER**2
    max_var = _MAX_UNCERTAINTY**2
    gate = _GATE_SIGMAS**2
    max_sq_distance = 2 * gate * (max_var + noise_var)
    new_person_threshold = 2 * (_GATE_SIGMAS * _SCATTER) ** 2
    # Filter state per person: (estimated log weight, day of last update, variance).
    states: dict[int, tuple[float, float, float]] = {}
    for start, end in pairwise(day_bounds):
        day = dates[start]
        day_totals = {}
        last_new_id = len(states) - 1
        last_new_level = -inf
        for index in range(start, end):
            value = log_weights[index]
            count = reading_counts[index]
            best_cost = inf
            match = None
            for person_id, (level, last_day, variance) in states.items():
                if (sq_distance := (value - level) * (value - level)) > max_sq_distance:
                    continue
                gap_days = day - last_day
                prior_var = min(
                    variance
                    + process_var * gap_days
                    + (_DRIFT * gap_days) * (_DRIFT * gap_days),
                    max_var,
                )
                sq_mahalanobis = sq_distance / (prior_var + noise_var)
                if (
                    sq_mahalanobis <= gate
                    and (cost := sq_mahalanobis + log(prior_var + noise_var))
                    < best_cost
                ):
                    best_cost = cost
                    match = (person_id, level, prior_var)
            if match is None:
                # Weights ascend within a day, so of that day's new people only the latest can match this reading.
                if (value - last_new_level) * (
                    value - last_new_level
                ) > new_person_threshold:
                    last_new_id = last_new_id + 1
                    last_new_level = value
                match = last_new_id, 0.0, inf
            num_readings, residual_sum = day_totals.get(match, (0, 0.0))
            day_totals[match] = num_readings + count, residual_sum + count * (
                value - match[1]
            )
            person_ids.append(match[0])
        for (person_id, level, prior_var), (
            num_readings,
            residual_sum,
        ) in day_totals.items():
            variance = 1 / (1 / prior_var + num_readings / noise_var)
            states[person_id] = (
                level + variance * residual_sum / noise_var,
                day,
                variance,
            )
    return np.array(person_ids, float)
