"""Features over a few weeks of daily weights that are robust to outliers and short histories."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, regr_sxx, regr_sxy

# A weight deviating from the baseline by more than this fraction is an outlier, such as a guest's reading or an error.
_TYPICAL_WEIGHT_TOLERANCE = 0.05
# Ridge penalty: the sum of squared day offsets for 15 consecutive days, so the slope of 15 daily weights is halved.
_SLOPE_RIDGE = 280.0


def is_typical_weight(weight: Column, baseline: Column) -> Column:
    return F.abs(weight - baseline) <= _TYPICAL_WEIGHT_TOLERANCE * F.abs(baseline)


def ridge_slope(weight: Column, day: Column) -> Column:
    """Return an aggregate for the ridge regression slope in kg per day. Fewer days mean more shrinkage toward zero."""
    return coalesce(
        regr_sxy(weight, day) / (regr_sxx(weight, day) + _SLOPE_RIDGE), lit(0.0)
    )
