"""Queries for the daily series: daily means, gap filling and rolling statistics."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from scaletrend.operators import daily
from scaletrend.plans import inputs
from scaletrend.schemas import DAILY_SERIES


def daily_means(
    spark: SparkSession, data_dir: str, subject_ids: Collection[str] | None = None
) -> DataFrame:
    """Return each subject's daily means indexed in date order, optionally filtered to ``subject_ids``."""
    log = inputs.log(spark, data_dir)
    if subject_ids is not None:
        log = log.filter(col("subject_id").isin(*subject_ids))
    return daily.add_point_index(daily.daily_means(log)).select(DAILY_SERIES.names)


def fill_daily_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each weight series to every calendar day, linearly interpolating gaps to match the chart."""
    return daily.fill_gaps(inputs.daily(spark, data_dir))


def rolling_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each daily weight with its trailing 14-day and 30-day rolling statistics."""
    return daily.compute_rolling_weight_stats(inputs.daily(spark, data_dir))
