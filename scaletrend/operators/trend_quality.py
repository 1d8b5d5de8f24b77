"""Trend evaluation: forecast backtesting, LOWESS span tuning and breakpoint detection."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    datediff,
    desc,
    explode,
    greatest,
    inline,
    lit,
    map_from_arrays,
    min_by,
    regr_sxx,
    regr_sxy,
    regr_syy,
    row_number,
    stack,
    struct,
    try_divide,
    unix_date,
    when,
)

from scaletrend.functions.lowess import leave_one_out_rmse
from scaletrend.operators.daily import subject_date_window
from scaletrend.operators.trends import (
    LINEAR,
    LOWESS,
    extend_tail,
    line_on,
    trend_series,
    with_smoothed,
)

_ERROR_TIE_TOLERANCE = 1e-6


def backtest_forecasts(points: DataFrame, test_days: int = 14) -> DataFrame:
    """Hold out each subject's last ``test_days`` calendar days and score last-value, linear and LOWESS forecasts."""
    is_holdout = (
        datediff(F.max("date").over(Window.partitionBy("subject_id")), "date")
        < test_days
    )
    train_test = points.select(
        "subject_id",
        "date",
        when(~is_holdout, col("weight")).alias("weight"),
        when(is_holdout, struct("date", col("weight").alias("actual"))).alias("test"),
    )
    series = with_smoothed(
        trend_series(train_test, collect_list("test").alias("tests"))
    )
    predictions = series.select("*", inline("tests")).select(
        "subject_id",
        "actual",
        stack(
            lit(3),
            lit("last_value"),
            col("last_weight"),
            lit(LINEAR),
            line_on(col("date")),
            lit(LOWESS),
            extend_tail(datediff("date", "last_date")),
        ).alias("method", "predicted"),
    )
    error = col("predicted") - col("actual")
    return predictions.groupBy("subject_id", "method").agg(
        count("*").alias("test_days"),
        avg(F.abs(error)).alias("mae"),
        avg(error).alias("bias"),
    )


def tune_lowess_span(
    points: DataFrame,
    span_pcts: tuple[int, ...] = (10, 20, 30, 40, 50),
    min_points: int = 14,
) -> DataFrame:
    """Compute the leave-one-out RMSE per span and flag the lowest as ``is_best``. Ties go to the smallest span."""
    errors = leave_one_out_rmse(col("days"), col("weights"), span_pcts)
    rank_window = Window.partitionBy("subject_id").orderBy(
        F.round("cv_rmse", 6), "span_pct"
    )
    return (
        trend_series(
            points.select("subject_id", "date", "weight"), min_points=min_points
        )
        .select(
            "subject_id", map_from_arrays(lit(list(span_pcts)), errors).alias("errors")
        )
        .select("subject_id", explode("errors").alias("span_pct", "cv_rmse"))
        .withColumn("is_best", row_number().over(rank_window) == 1)
    )


def trend_breakpoint(points: DataFrame, min_segment_size: int = 14) -> DataFrame:
    """Find the date that best splits each series into two linear segments of at least ``min_segment_size`` points.

    Cumulative regressions from both ends score every candidate in two passes. Ties go to the earliest date.
    """
    subject_window = Window.partitionBy("subject_id")
    before = subject_date_window().rowsBetween(Window.unboundedPreceding, -1)
    after = subject_window.orderBy(desc("date")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    total_error = col("before.error") + col("after.error")
    candidates = (
        points.select(
            "subject_id",
            "date",
            _linear_fit_stats(before).alias("before"),
            _linear_fit_stats(after).alias("after"),
        )
        .filter(
            (col("before.points") >= min_segment_size)
            & (col("after.points") >= min_segment_size)
        )
        .withColumn("least_error", F.min(total_error).over(subject_window))
    )
    return (
        candidates.filter(total_error <= col("least_error") + _ERROR_TIE_TOLERANCE)
        .groupBy("subject_id")
        .agg(
            F.min("date").alias("break_date"),
            min_by("before.slope", "date").alias("slope_before"),
            min_by("after.slope", "date").alias("slope_after"),
            min_by(total_error, "date").alias("squared_error"),
        )
    )


def _linear_fit_stats(window: WindowSpec) -> Column:
    """Return a struct of the point count, least-squares slope and residual sum of squares over ``window``."""
    day, weight = unix_date("date"), col("weight")
    sxx, sxy, syy = (
        moment(weight, day).over(window) for moment in (regr_sxx, regr_sxy, regr_syy)
    )
    slope = try_divide(sxy, sxx)
    return struct(
        count("*").over(window).alias("points"),
        slope.alias("slope"),
        greatest(syy - slope * sxy, lit(0.0)).alias("error"),
    )
