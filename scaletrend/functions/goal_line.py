"""Goal line expressions. Input rows must include the subject's settings and resolved start weight."""

from pyspark.sql import Column
from pyspark.sql.functions import col, datediff, try_divide, when

from scaletrend.functions.numbers import clamp

GOAL_SETTINGS = ("start_weight", "start_date", "end_date", "monthly_rate")

# Month length used to convert ``monthly_rate`` to a daily rate.
DAYS_PER_MONTH = 30.437


def has_goal_period() -> Column:
    """Check whether the goal period is non-empty, i.e. does not end before it starts."""
    return col("start_date") <= col("end_date")


def in_goal_period() -> Column:
    """Check whether a row's date is within the goal period, inclusive."""
    return col("date").between(col("start_date"), col("end_date"))


def goal_weight_on(day: Column) -> Column:
    """Return the goal weight on ``day``: linear within the period, constant outside it, and null without a period."""
    elapsed = datediff(clamp(day, col("start_date"), col("end_date")), "start_date")
    return when(
        has_goal_period(),
        col("start_weight") * (1 - col("monthly_rate") * elapsed / DAYS_PER_MONTH),
    )


def goal_weight() -> Column:
    """Return the goal weight at the end of the period."""
    return goal_weight_on(col("end_date"))


def pct_of_goal(weight: Column) -> Column:
    """Return the percentage of the planned loss achieved at ``weight``, or null if no loss or gain is planned."""
    start_weight = col("start_weight")
    return try_divide(100 * (start_weight - weight), start_weight - goal_weight())
