"""Models trained on all subjects. Each result includes the held-out ground truth for evaluation."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from scaletrend.clock import Clock
from scaletrend.models import body_fat, goal_success, trajectories, weight_forecast
from scaletrend.plans import inputs
from scaletrend.sources.snapshot import SNAPSHOT_CLOCK

# Models train on data up to and including this date, leaving the snapshot's last two months as the test set.
TRAINING_CUTOFF = date(2025, 9, 30)


def pooled_weight_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Forecast each active subject's weight for the 14 days after the cutoff, with an 80% prediction interval."""
    return weight_forecast.forecast_weights(inputs.daily(spark, data_dir), cutoff)


def impute_body_fat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute body fat for days that have only a weight, and for every fifth day of the month as a holdout set."""
    return body_fat.impute_body_fat(inputs.daily(spark, data_dir))


def predict_goal_success(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = TRAINING_CUTOFF,
    clock: Clock = SNAPSHOT_CLOCK,
) -> DataFrame:
    """Predict each subject's probability of reaching the goal weight from their first four weeks of data."""
    subjects = inputs.subjects(spark, data_dir)
    daily = inputs.daily(spark, data_dir)
    return goal_success.predict_goal_success(subjects, daily, cutoff, clock.today)


def cluster_trajectories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group subjects into four clusters by their weight trajectory over the first twelve weeks."""
    features = trajectories.build_trajectories(
        inputs.subjects(spark, data_dir), inputs.daily(spark, data_dir)
    )
    return trajectories.cluster_trajectories(features)
