"""Queries that inspect pending input: decoded contents, missing data and records a sync would skip."""

from pyspark.sql import DataFrame, SparkSession

from scaletrend.clock import Clock
from scaletrend.operators import (
    documents,
    feed_audits,
    group_feed,
    log,
    manual_entries,
    markers,
    summary_feed,
)
from scaletrend.plans import inputs
from scaletrend.schemas import DAY_KEY
from scaletrend.sources.snapshot import SNAPSHOT_CLOCK, read_table


def sync_windows(
    spark: SparkSession, data_dir: str, clock: Clock = SNAPSHOT_CLOCK
) -> DataFrame:
    """Return the date and time range that each subject's next fetch must request from each feed."""
    windows = markers.sync_windows(
        inputs.subjects(spark, data_dir), inputs.markers(spark, data_dir), clock
    )
    return windows.drop("has_marker", "marker_date")


def summary_fetch_plan(
    spark: SparkSession, data_dir: str, clock: Clock = SNAPSHOT_CLOCK
) -> DataFrame:
    """List the days in each sync window that still need to be fetched from the summary feed."""
    feed = read_table(spark, data_dir, "summary_feed")
    subjects = inputs.subjects(spark, data_dir)
    return feed_audits.plan_summary_fetches(
        feed, subjects, inputs.markers(spark, data_dir), clock
    )


def decode_summary_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each summary payload into weight in kilograms, body fat and a parse outcome."""
    return summary_feed.payload_outcomes(read_table(spark, data_dir, "summary_feed"))


def lost_summary_days(
    spark: SparkSession, data_dir: str, clock: Clock = SNAPSHOT_CLOCK
) -> DataFrame:
    """Find days whose fetches all failed and that will never be retried once the sync marker advances past them."""
    return feed_audits.find_lost_summary_days(
        read_table(spark, data_dir, "summary_feed"),
        inputs.log(spark, data_dir),
        inputs.subjects(spark, data_dir),
        inputs.markers(spark, data_dir),
        clock,
    )


def decode_group_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the group feed into a long-format table covering all measure types."""
    return group_feed.decode_measures(read_table(spark, data_dir, "group_feed"))


def group_readings_local_day(
    spark: SparkSession, data_dir: str, zone: str = "America/New_York"
) -> DataFrame:
    """Deduplicate the group feed to one reading per subject and calendar day in the given time zone."""
    return group_feed.local_day_readings(
        read_table(spark, data_dir, "group_feed"), zone
    )


def group_fetch_counts(
    spark: SparkSession, data_dir: str, clock: Clock = SNAPSHOT_CLOCK
) -> DataFrame:
    """Count each subject's group feed responses and measure groups, and flag subjects with nothing to sync."""
    feed = read_table(spark, data_dir, "group_feed")
    subjects = inputs.subjects(spark, data_dir)
    return feed_audits.count_group_fetches(
        feed, subjects, inputs.markers(spark, data_dir), clock
    )


def group_overwrite_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days where the group sync keeps a reading other than the day's latest."""
    return feed_audits.find_overwritten_days(read_table(spark, data_dir, "group_feed"))


def flag_late_rows(
    spark: SparkSession, data_dir: str, clock: Clock = SNAPSHOT_CLOCK
) -> DataFrame:
    """Find late-arriving feed data that predates its subject's sync marker and would never be synced."""
    return feed_audits.late_items(
        read_table(spark, data_dir, "summary_feed"),
        read_table(spark, data_dir, "group_feed"),
        inputs.subjects(spark, data_dir),
        inputs.markers(spark, data_dir),
        clock,
    )


def manual_entry_rejects(
    spark: SparkSession, data_dir: str, clock: Clock = SNAPSHOT_CLOCK
) -> DataFrame:
    """Return the manual entries that fail form validation, with the rejection reason."""
    return manual_entries.rejected_entries(
        read_table(spark, data_dir, "manual_entries"), clock.today
    )


def day_inventory(
    spark: SparkSession, data_dir: str, clock: Clock = SNAPSHOT_CLOCK
) -> DataFrame:
    """Return the stored row count and weights for each day with pending summary rows or manual entries."""
    entries = manual_entries.with_default_date(
        read_table(spark, data_dir, "manual_entries"), clock.today
    )
    affected_days = (
        read_table(spark, data_dir, "summary_feed")
        .select(DAY_KEY)
        .unionByName(entries.select(DAY_KEY))
    )
    return log.build_day_inventory(inputs.log(spark, data_dir), affected_days)


def document_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count exported documents by their set of fields, to profile their schemas before import."""
    return documents.count_document_shapes(read_table(spark, data_dir, "raw_documents"))
