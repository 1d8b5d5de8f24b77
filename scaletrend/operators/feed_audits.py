"""Feed audits: pending fetches, and data that a sync will skip or overwrite."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    lit,
    map_from_entries,
    sequence,
    struct,
    try_element_at,
    when,
)

from scaletrend.clock import Clock
from scaletrend.operators.bloom import bloom_prefilter
from scaletrend.operators.group_feed import decode_groups, last_group_per_day
from scaletrend.operators.markers import sync_windows, with_window_start
from scaletrend.operators.summary_feed import PAYLOAD_KEY, fetch_attempts
from scaletrend.schemas import DAY_KEY, GROUP, SUMMARY
from scaletrend.sources.scratch import materialize

_GROUP_KEY = ["subject_id", "fetch_seq", "group_pos"]


def plan_summary_fetches(
    feed: DataFrame, subjects: DataFrame, markers: DataFrame, clock: Clock
) -> DataFrame:
    """Return the days in the sync window that still need fetching, for every subject that uses the summary feed."""
    # Aggregating to one row per subject finds both the feed's users and their answered days in a single pass.
    attempt_entry = struct("date", struct("attempts", "last_fetch_seq"))
    fetch_history = (
        fetch_attempts(feed)
        .groupBy("subject_id")
        .agg(
            collect_list(when(col("answered"), col("date"))).alias("answered"),
            map_from_entries(collect_list(when(~col("answered"), attempt_entry))).alias(
                "tried"
            ),
        )
    )
    today = lit(clock.today)
    pending_dates = array_except(
        sequence("start_date", today), coalesce("answered", array())
    )
    attempt_stats = try_element_at("tried", "date")
    return (
        sync_windows(subjects, markers, clock, [SUMMARY])
        .join(fetch_history, "subject_id", "left")
        .filter((col("has_marker") | col("answered").isNotNull()) & (col("days") > 0))
        .withColumn("date", explode(pending_dates))
        .select(
            *DAY_KEY,
            coalesce(attempt_stats["attempts"], lit(0)).alias("attempts"),
            attempt_stats["last_fetch_seq"].alias("last_fetch_seq"),
        )
    )


def count_group_fetches(
    feed: DataFrame, subjects: DataFrame, markers: DataFrame, clock: Clock
) -> DataFrame:
    """Count the group feed's responses and groups per subject, and flag subjects with nothing to sync."""
    position = col("group_pos")
    groups = decode_groups(feed, clock.zone).select(
        *_GROUP_KEY,
        when(col("measured_at") <= clock.now, col("date")).alias("date"),
        col("weight").isNotNull().alias("weighed"),
    )
    daily_counts = (
        groups.dropDuplicates(_GROUP_KEY)
        .groupBy(DAY_KEY)
        .agg(
            count_if(position.isNull() | (position == 0)).alias("responses"),
            count_if(position.isNull()).alias("empty_responses"),
            count(position).alias("groups"),
            count_if("weighed").alias("weighed"),
        )
    )
    in_window = col("date") >= col("start_date")
    return (
        sync_windows(subjects, markers, clock, [GROUP])
        .join(daily_counts, "subject_id", "left")
        .groupBy("subject_id")
        .agg(
            F.sum("responses").alias("responses"),
            F.sum("empty_responses").alias("empty_responses"),
            F.sum("groups").alias("fetched_groups"),
            F.sum(when(in_window, col("groups"))).alias("window_groups"),
            F.sum(when(in_window, col("weighed"))).alias("weight_groups"),
        )
        .fillna(0)
        .withColumn("nothing_to_sync", col("window_groups") == 0)
    )


def late_items(
    summary_feed: DataFrame,
    group_feed: DataFrame,
    subjects: DataFrame,
    markers: DataFrame,
    clock: Clock,
) -> DataFrame:
    """Count late-arriving feed rows and groups (dated before their subject's sync marker) per fetch and day."""

    def filter_late(source: str, items: DataFrame) -> DataFrame:
        windows = sync_windows(subjects, markers, clock, [source])
        windowed_items = with_window_start(
            items.select(*PAYLOAD_KEY, "group_pos"), windows
        )
        return windowed_items.filter(col("date") < col("window_start")).withColumn(
            "source", lit(source)
        )

    return (
        filter_late(SUMMARY, summary_feed.withColumn("group_pos", lit(0)))
        .unionByName(filter_late(GROUP, decode_groups(group_feed, clock.zone)))
        .groupBy("subject_id", "source", "fetch_seq", "date", "window_start")
        .agg(
            datediff("window_start", "date").alias("days_late"),
            count_distinct("group_pos").alias("late_items"),
        )
    )


def find_lost_summary_days(
    feed: DataFrame,
    measurements: DataFrame,
    subjects: DataFrame,
    markers: DataFrame,
    clock: Clock,
) -> DataFrame:
    """Find days where every fetch failed and that are permanently skipped once the next sync advances the marker."""
    day = col("date")
    advances_marker = col("has_weight") & day.between(col("start_date"), clock.today)
    next_marker = coalesce(
        F.max(when(advances_marker, day)).over(Window.partitionBy("subject_id")),
        "marker_date",
    )
    # Spark greatly underestimates the size of the fetched days and would broadcast them all without the merge hints.
    skipped_days = materialize(
        fetch_attempts(feed)
        .join(
            sync_windows(subjects, markers, clock, [SUMMARY]).hint("merge"),
            "subject_id",
        )
        .withColumn("next_marker", next_marker)
        .filter(col("all_failed") & (day < col("next_marker")))
        .select(*DAY_KEY, "next_marker", "attempts")
    )
    candidates = bloom_prefilter(
        measurements, skipped_days.select(DAY_KEY), skipped_days.count()
    )
    stored_counts = candidates.groupBy(DAY_KEY).agg(
        count("*").alias("other_rows"),
        count_if(col("source") == SUMMARY).alias("summary_rows"),
    )
    return (
        skipped_days.join(stored_counts.hint("merge"), DAY_KEY, "left")
        .fillna(0, ["other_rows", "summary_rows"])
        .filter(col("summary_rows") == 0)
        .select(*DAY_KEY, "next_marker", "attempts", "other_rows")
    )


def find_overwritten_days(feed: DataFrame, timezone: str = "UTC") -> DataFrame:
    """Find days where out-of-order delivery makes the group sync keep a reading that is not the latest."""
    latest = F.max(struct("measured_at", "fetch_seq", "group_pos", "weight")).alias(
        "latest"
    )
    return (
        last_group_per_day(decode_groups(feed, timezone), latest)
        .filter(col("measured_at") < col("latest.measured_at"))
        .select(
            *DAY_KEY,
            col("measured_at").alias("kept_at"),
            col("weight").alias("kept_weight"),
            col("latest.measured_at").alias("latest_at"),
            col("latest.weight").alias("latest_weight"),
        )
    )
