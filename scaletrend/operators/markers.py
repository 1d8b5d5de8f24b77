"""Sync markers: compute each feed's sync window, detect late data, and advance the markers after a sync.

A marker is a watermark tracked per subject and feed. Spark's built-in watermark is global, so a fast subject
would cause a slower subject's rows to be treated as late.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    datediff,
    desc,
    explode,
    greatest,
    isnotnull,
    isnull,
    lit,
    map_from_entries,
    struct,
    try_element_at,
    unix_seconds,
    when,
)

from scaletrend.clock import Clock
from scaletrend.functions.dates import start_of_day
from scaletrend.operators.skew import find_hot_keys, adaptive_skew_join, salted_join
from scaletrend.schemas import DAY_KEY, FEED_KEY, FEEDS, SUMMARY

# Default sync start for a subject that has no marker yet.
SUMMARY_FIRST_DAY = date(2025, 1, 1)
GROUP_LOOKBACK = timedelta(days=300)

# Possible outcomes of classifying a feed item.
REJECTED = "rejected"
WEIGHED = "weighed"
NO_WEIGHT = "no_weight"

_FETCH_KEY = ["subject_id", "fetch_seq"]


def sync_windows(
    subjects: DataFrame,
    markers: DataFrame,
    clock: Clock,
    sources: Sequence[str] = FEEDS,
    summary_first_day: date = SUMMARY_FIRST_DAY,
    group_lookback: timedelta = GROUP_LOOKBACK,
) -> DataFrame:
    """Return the next sync window for each subject and feed, from the marker date (inclusive) until now."""
    default_start = when(col("source") == SUMMARY, summary_first_day).otherwise(
        clock.today - group_lookback
    )
    start_date = coalesce("last_date", default_start)
    stored_markers = markers.filter(col("source").isin(*sources)).withColumn(
        "has_marker", lit(True)
    )
    return (
        subjects.select("subject_id", explode(lit(list(sources))).alias("source"))
        .join(stored_markers, FEED_KEY, "left")
        .select(
            *FEED_KEY,
            col("has_marker").isNotNull().alias("has_marker"),
            col("last_date").alias("marker_date"),
            col("last_date").isNull().alias("first_run"),
            start_date.alias("start_date"),
            greatest(datediff(lit(clock.today), start_date) + 1, lit(0)).alias("days"),
            unix_seconds(start_of_day(start_date, clock.zone)).alias("start_epoch"),
            unix_seconds(lit(clock.now)).alias("end_epoch"),
        )
    )


def with_window_start(
    items: DataFrame, windows: DataFrame, *extra_cols: str
) -> DataFrame:
    """Add ``window_start`` and ``extra_cols`` from the sync window to feed items; null for an unknown subject.

    ``items`` is read twice, because hot key detection counts it first.
    """
    join_key = ["subject_id"]
    window_starts = windows.select(
        *join_key, col("start_date").alias("window_start"), *extra_cols
    )
    return salted_join(
        items,
        window_starts,
        join_key,
        find_hot_keys(items, join_key),
        ["fetch_seq", "date"],
        "left",
    )


def classify_feed_items(
    items: DataFrame, windows: DataFrame, clock: Clock, fetch_by_fetch: bool = False
) -> DataFrame:
    """Add each feed item's ``outcome`` and, for rejected items, the rejection ``reason``.

    Items must have a ``date``, a ``measured_at`` timestamp, a nullable ``defect`` from decoding, and a raw ``body``,
    which is kept only for rejected items. With ``fetch_by_fetch``, an item is also late if an earlier fetch in
    ``items`` advances the marker past its date.
    """
    defect = col("defect")
    is_future = col("measured_at") > clock.now
    is_late = col("date") < col("window_start")
    is_unreadable = defect.eqNullSafe("unreadable")
    if fetch_by_fetch:
        refetched_days = _map_refetched_days(items.filter(~is_unreadable & ~is_future))
        joined = with_window_start(
            items, windows.join(refetched_days, "subject_id", "left"), "passed_in"
        )
        is_late |= col("fetch_seq") > try_element_at("passed_in", "date")
    else:
        joined = with_window_start(items, windows)
    reason = (
        when(is_unreadable, defect)
        .when(isnull("window_start"), "unknown_subject")
        .when(is_late, "late")
        .when(is_future, "future")
        .otherwise(defect)
    )
    is_rejected = isnotnull("reason")
    outcome = (
        when(is_rejected, REJECTED).when(isnull("weight"), NO_WEIGHT).otherwise(WEIGHED)
    )
    validated = joined.withColumn("reason", reason).drop("defect", "passed_in")
    return validated.withColumns(
        {"body": when(is_rejected, col("body")), "outcome": outcome}
    )


def drop_replayed_rejections(
    rejected: DataFrame, known_fetches: DataFrame, source: str
) -> DataFrame:
    """Drop late items from previously synced fetches, since they were already stored or quarantined."""
    synced_keys = (
        known_fetches.filter(col("source") == source)
        .select(_FETCH_KEY)
        .withColumn("reason", lit("late"))
    )
    return adaptive_skew_join(rejected, synced_keys, synced_keys.columns, "anti")


def drop_replayed_readings(
    readings: DataFrame, known_fetches: DataFrame, source: str
) -> DataFrame:
    """Drop previously synced readings, since their stored rows may have been corrected in the meantime.

    Only a fetch's last date needs checking: its earlier dates are behind the marker and rejected as late.
    """
    synced_keys = known_fetches.filter(col("source") == source).select(
        *_FETCH_KEY, col("last_date").alias("date")
    )
    return adaptive_skew_join(readings, synced_keys, synced_keys.columns, "anti")


def find_new_fetches(
    classified: DataFrame, known_fetches: DataFrame, source: str
) -> DataFrame:
    """Return known subjects' fetches that are new or advance ``last_date``, the last accepted date with a weight."""
    eligible = classified.filter(
        isnotnull("window_start") & ~col("reason").eqNullSafe("unreadable")
    )
    last_date = F.max(when(col("outcome") == WEIGHED, col("date")))
    fetches = eligible.groupBy(_FETCH_KEY).agg(
        lit(source).alias("source"), last_date.alias("last_date")
    )
    same_fetch = [
        fetches[name] == known_fetches[name] for name in (*_FETCH_KEY, "source")
    ]
    not_advanced = fetches["last_date"].isNull() | (
        fetches["last_date"] <= known_fetches["last_date"]
    )
    return fetches.join(known_fetches, [*same_fetch, not_advanced], "anti")


def _map_refetched_days(items: DataFrame) -> DataFrame:
    """Per subject, map each date refetched behind the marker to the fetch that advanced the marker past it.

    That is the first fetch with a weight for any later date. This needs only one row per subject and date, regardless
    of the number of fetches, and makes the result independent of batch boundaries.
    """
    later_days = (
        Window.partitionBy("subject_id")
        .orderBy(desc("date"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    first_fetch_with_weight = F.min(when(isnotnull("weight"), col("fetch_seq")))
    return (
        items.groupBy(DAY_KEY)
        .agg(
            first_fetch_with_weight.alias("first_weighed"),
            F.max("fetch_seq").alias("last_fetch"),
        )
        .withColumn("passed_in", F.min("first_weighed").over(later_days))
        .filter(isnotnull("date") & (col("last_fetch") > col("passed_in")))
        .groupBy("subject_id")
        .agg(
            map_from_entries(collect_list(struct("date", "passed_in"))).alias(
                "passed_in"
            )
        )
    )


def advance_markers(classified: DataFrame, source: str) -> DataFrame:
    """Compute the markers to write after a sync: the latest accepted date with a weight, including duplicates.

    If the group feed responded without any weight, its marker is pinned to the window start, so that a first
    run's lookback window stops sliding with the current date.
    """
    last_date = F.max(when(col("weight").isNotNull(), col("date")))
    outcomes = [WEIGHED]
    if source != SUMMARY:
        last_date = coalesce(last_date, F.max("window_start"))
        outcomes = [WEIGHED, NO_WEIGHT]
    return (
        classified.filter(col("outcome").isin(outcomes))
        .groupBy("subject_id")
        .agg(lit(source).alias("source"), last_date.alias("last_date"))
        .filter(col("last_date").isNotNull())
    )
