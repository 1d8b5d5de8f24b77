"""Impute body fat for days that have only a weight measurement."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    dayofmonth,
    lit,
    regr_intercept,
    regr_slope,
    when,
)

from scaletrend.functions.numbers import clamp, finite_or_null
from scaletrend.operators.daily import calendar_window, drop_missing_weight
from scaletrend.schemas import DAY_KEY


def impute_body_fat(
    daily: DataFrame, radius_days: int = 21, hold_out_every: int = 5
) -> DataFrame:
    """Predict body fat for days with a weight but no body fat, and for held-out days to evaluate the error.

    Body fat changes slowly and its measurements are noisy, so the prediction is the mean of the subject's training
    days within ``radius_days``. The mean includes a prior as one pseudo-observation: the subject's overall mean or,
    if the subject has no training days, a linear regression of body fat on weight pooled over all subjects.

    A day is held out of training if its day of the month is a multiple of ``hold_out_every``.
    """
    train_body_fat = col("known")
    days_df = drop_missing_weight(daily).select(
        *DAY_KEY,
        "weight",
        "body_fat",
        when(dayofmonth("date") % hold_out_every != 0, col("body_fat")).alias("known"),
    )
    pooled_stats = days_df.agg(
        array(
            regr_intercept(train_body_fat, "weight"),
            regr_slope(train_body_fat, "weight"),
            avg(train_body_fat),
        )
    )
    intercept, slope, overall_mean = (col("pooled")[i] for i in range(3))
    prior = coalesce(
        "subject_mean", finite_or_null(intercept + slope * col("weight")), overall_mean
    )
    rolling_window = calendar_window(-radius_days, radius_days)
    estimate = (coalesce("nearby_sum", lit(0.0)) + prior) / (col("nearby_days") + 1)
    return (
        days_df.withColumns(
            {
                "nearby_sum": F.sum(train_body_fat).over(rolling_window),
                "nearby_days": count(train_body_fat).over(rolling_window),
                "subject_mean": avg(train_body_fat).over(
                    Window.partitionBy("subject_id")
                ),
            }
        )
        .filter(train_body_fat.isNull())
        .withColumn("pooled", pooled_stats.scalar())
        .select(
            *DAY_KEY,
            "weight",
            "body_fat",
            clamp(estimate, 0.0, 100.0).alias("predicted"),
        )
    )
