"""Input DataFrames shared by most analytic queries."""

from pyspark.sql import DataFrame, SparkSession

from scaletrend.operators.daily import daily_means
from scaletrend.operators.goals import get_goal_period_days, build_subject_profiles
from scaletrend.sources.snapshot import read_table


def subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "subjects")


def markers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sync_markers")


def log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "measurements")


def daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_means(log(spark, data_dir))


def profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_subject_profiles(subjects(spark, data_dir), daily(spark, data_dir))


def points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily weights within each subject's goal period."""
    return get_goal_period_days(subjects(spark, data_dir), daily(spark, data_dir))
