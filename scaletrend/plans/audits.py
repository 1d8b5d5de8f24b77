"""Data quality checks on the measurement log."""

from pyspark.sql import DataFrame, SparkSession

from scaletrend.clock import Clock
from scaletrend.models import shared_scales
from scaletrend.operators import log_audits
from scaletrend.plans import inputs
from scaletrend.sources.snapshot import SNAPSHOT_CLOCK


def doc_id_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days where a document id does not match its date, or the next count-based id would overwrite a reading."""
    return log_audits.audit_doc_ids(inputs.log(spark, data_dir))


def marker_drift(
    spark: SparkSession, data_dir: str, clock: Clock = SNAPSHOT_CLOCK
) -> DataFrame:
    """Reconcile the sync markers with the log."""
    return log_audits.compute_marker_drift(
        inputs.markers(spark, data_dir), inputs.log(spark, data_dir), clock.today
    )


def source_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the weight differences between each subject's sources on overlapping days."""
    return log_audits.compute_source_agreement(inputs.log(spark, data_dir))


def summary_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days whose summary average was revised, and show how the stale values shift the daily mean."""
    return log_audits.find_summary_revisions(inputs.log(spark, data_dir))


def outlier_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find readings far from the subject's weight on nearby dates, such as guest weigh-ins, zeros and typos."""
    return log_audits.find_outlier_readings(inputs.log(spark, data_dir))


def split_shared_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each account's readings into low and high weight groups to screen for scales shared by two people."""
    return shared_scales.cluster_account_weights(inputs.log(spark, data_dir))


def track_people_on_shared_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each reading to the most likely person on its account."""
    return shared_scales.assign_readings_to_people(inputs.log(spark, data_dir))
