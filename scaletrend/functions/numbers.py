"""Numeric expressions for missing values, rounding and medians."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, call_function, get, isnan, lit, shiftright, when

# Floating-point tolerance for comparing computed weights, so that results never depend on summation order.
TOLERANCE = 1e-9


def is_finite(value: Column) -> Column:
    """Check that a value is neither infinite nor NaN. Spark orders NaN above infinity."""
    return F.abs(value) < math.inf


def finite_or_null(value: Column) -> Column:
    """Return the value if it is finite, otherwise null."""
    return when(is_finite(value), value)


def finite_mean(value: Column) -> Column:
    """Aggregate to the mean, ignoring nulls and NaN. Returns null if no values remain or the mean is not finite."""
    return finite_or_null(avg(when(~isnan(value), value)))


def format_fixed_point(value: Column, decimals: int) -> Column:
    """Format a number with exactly ``decimals`` decimal places, rounding its exact binary value half to even."""
    return call_function("format_number", value, lit("0." + "0" * decimals))


def round_exact(value: Column, decimals: int) -> Column:
    """Round a finite double half to even, based on its exact binary value.

    ``round`` and ``bround`` use the shortest decimal representation instead, and give a different result for about
    one in twenty gram-precision values. This matters because deduplication compares rounded weights.
    """
    return format_fixed_point(value, decimals).try_cast("double")


def sorted_median(values: Column) -> Column:
    """Return the median of an ascending array, or null if empty. Even-sized arrays average the middle two values."""
    size = F.size(values)
    return (get(values, shiftright(size - 1, 1)) + get(values, shiftright(size, 1))) / 2


def clamp(value: Column, low: Column | float, high: Column | float) -> Column:
    """Clamp a value between ``low`` and ``high``, preserving nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)
