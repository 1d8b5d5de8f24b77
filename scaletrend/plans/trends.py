"""Queries for trends, forecasts and goodness of fit."""

from pyspark.sql import DataFrame, SparkSession

from scaletrend.operators import trend_quality, trends
from scaletrend.plans import inputs


def linear_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend to each subject's goal period and return its rate of change and RMSE."""
    return trends.linear_fit(inputs.points(spark, data_dir))


def robust_linear_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend per subject that is robust to outliers."""
    return trends.robust_linear_fit(inputs.points(spark, data_dir))


def linear_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each subject's linear trend from its first point to the end of the goal period, with the target weight."""
    trendline_df = trends.trendline(
        trends.trend_series(inputs.points(spark, data_dir)), trends.LINEAR
    )
    return trendline_df.select("subject_id", "point_idx", "date", "value", "target")


def projected_goal_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date each subject's linear trend reaches the goal weight, and the daily loss still needed."""
    return trends.projected_goal_date(
        trends.trend_series(inputs.points(spark, data_dir))
    )


def lowess_smooth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each subject's full history smoothed with LOWESS, with the local rate of change."""
    return trends.lowess_smooth(inputs.daily(spark, data_dir))


def lowess_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth each subject's weights in the goal period and extrapolate the last slope to the end of the period."""
    trendline_df = trends.trendline(
        trends.trend_series(inputs.points(spark, data_dir)), trends.LOWESS
    )
    return trendline_df.select("subject_id", "point_idx", "segment", "date", "value")


def robust_lowess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth the goal period with three robustness passes to downweight outliers such as guest weigh-ins or typos."""
    smoothed_df = trends.lowess_smooth(inputs.points(spark, data_dir), robust_passes=3)
    return smoothed_df.select("subject_id", "date", "smoothed")


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the last-value, linear and LOWESS forecasts on each subject's last two weeks."""
    return trend_quality.backtest_forecasts(inputs.points(spark, data_dir))


def tune_lowess_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each subject's leave-one-out error at five LOWESS spans, for comparison with the fixed 30% span."""
    return trend_quality.tune_lowess_span(inputs.points(spark, data_dir))


def trend_breakpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the date on which each subject's trend changes most, such as the start of a plateau or a rebound."""
    return trend_quality.trend_breakpoint(inputs.points(spark, data_dir))
