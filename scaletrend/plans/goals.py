"""Queries that track each subject's progress toward its goal."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import datediff

from scaletrend.clock import Clock
from scaletrend.operators import goals, habits
from scaletrend.plans import inputs
from scaletrend.sources.snapshot import SNAPSHOT_CLOCK


def subject_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each subject's progress toward its goal weight."""
    return goals.progress(inputs.profiles(spark, data_dir))


def start_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each subject's start weight, its origin, and the nearest reading's offset in days from the start date."""
    offset_days = datediff("nearest_date", "start_date").alias("offset_days")
    profiles = inputs.profiles(spark, data_dir)
    return profiles.select(
        "subject_id",
        "start_weight",
        "origin",
        "nearest_date",
        "nearest_weight",
        offset_days,
    )


def goal_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each subject's goal curve, with one goal weight per day."""
    return goals.build_goal_curves(inputs.profiles(spark, data_dir))


def goal_gap_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the gap between each daily weight and the goal weight for that date."""
    return goals.compute_goal_gaps(
        inputs.subjects(spark, data_dir), inputs.daily(spark, data_dir)
    )


def weekly_checkins(
    spark: SparkSession, data_dir: str, clock: Clock = SNAPSHOT_CLOCK
) -> DataFrame:
    """Return each subject's goal weight and interpolated weight after each completed week of its goal period."""
    return goals.compute_weekly_checkins(
        inputs.subjects(spark, data_dir), inputs.daily(spark, data_dir), clock.today
    )


def on_track_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each subject's streaks of consecutive weigh-in days at or below the goal curve."""
    return goals.find_on_track_streaks(
        inputs.subjects(spark, data_dir), inputs.daily(spark, data_dir)
    )


def weighin_adherence(
    spark: SparkSession, data_dir: str, clock: Clock = SNAPSHOT_CLOCK
) -> DataFrame:
    """Measure each subject's weigh-in adherence during its goal period, including streaks and current inactivity."""
    return habits.compute_weighin_adherence(
        inputs.subjects(spark, data_dir), inputs.log(spark, data_dir), clock.today
    )


def monthly_loss_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each subject's month-over-month loss rate with its target rate."""
    return habits.compute_monthly_loss_rate(inputs.points(spark, data_dir))


def body_composition_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each subject's weight change over the goal period into fat and lean mass."""
    return habits.compute_body_composition_change(inputs.points(spark, data_dir))
