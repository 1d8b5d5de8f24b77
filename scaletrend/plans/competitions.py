"""Queries that compare subjects within a competition, within a cohort and across the whole population."""

from pyspark.sql import DataFrame, SparkSession

from scaletrend.clock import Clock
from scaletrend.operators import competitions, population
from scaletrend.plans import inputs
from scaletrend.sources.snapshot import SNAPSHOT_CLOCK


def competition_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each competition's members, anchors, data status and date range of readings."""
    return competitions.summarize_competitions(
        inputs.subjects(spark, data_dir), inputs.daily(spark, data_dir)
    )


def competition_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each competition's members by percentage of goal achieved."""
    return competitions.build_leaderboard(
        inputs.subjects(spark, data_dir), inputs.daily(spark, data_dir)
    )


def daily_standings(
    spark: SparkSession, data_dir: str, clock: Clock = SNAPSHOT_CLOCK
) -> DataFrame:
    """Compute each competition's standings as of each day."""
    return competitions.compute_daily_standings(
        inputs.subjects(spark, data_dir), inputs.daily(spark, data_dir), clock.today
    )


def follower_vs_anchor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescale each follower's weights to its anchor's start weight, and report the leader and lead changes."""
    return competitions.compare_followers_to_anchor(
        inputs.subjects(spark, data_dir), inputs.daily(spark, data_dir)
    )


def cohort_progress_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate weight loss by start month and role, with subtotals and a grand total."""
    return population.roll_up_cohorts(inputs.profiles(spark, data_dir))


def approx_active_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct subjects who weigh in each day and over the trailing 14 and 30 days."""
    return population.estimate_active_subjects(inputs.log(spark, data_dir))


def approx_loss_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weight loss percentiles by week of the goal period, to benchmark a subject against the population."""
    return population.estimate_loss_quantiles(inputs.points(spark, data_dir))


def heavy_writers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts that write at least 1% of a month's readings, such as kiosks and runaway clients."""
    return population.find_heavy_writers(inputs.log(spark, data_dir))
