"""Time-based activity aggregations: weigh-in sessions and refresh signals.

Both run in two stages. The first aggregates into fixed-length time slots, which can be kept as streaming
state and spreads a hot subject across many keys. The second combines the much smaller pre-aggregated result.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    lag,
    size,
    timestamp_seconds,
    unix_seconds,
)

from scaletrend.functions.dates import time_slot_index
from scaletrend.operators.daily import dated
from scaletrend.operators.group_feed import decode_groups, weighed_groups

SESSION_GAP_SECONDS = 600
SIGNAL_WINDOW_SECONDS = 1800
SIGNAL_KEY = ["competition_id", "window_start"]


def aggregate_weighin_slots(
    feed: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Aggregate the group feed's weigh-ins into slots of ``gap_seconds``, so that no slot spans two sessions.

    Timestamps have one-second resolution, so a slot has at most ``gap_seconds`` distinct values.
    """
    measured_at = col("measured_at")
    return (
        weighed_groups(decode_groups(feed))
        .groupBy("subject_id", time_slot_index(measured_at, gap_seconds).alias("slot"))
        .agg(
            F.min(measured_at).alias("started_at"),
            F.max(measured_at).alias("ended_at"),
            size(collect_set(measured_at)).cast("long").alias("weighins"),
            F.min("weight").alias("min_weight"),
            F.max("weight").alias("max_weight"),
        )
    )


def sessionize_weighins(
    slots: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Merge slots into sessions in which consecutive weigh-ins are at most ``gap_seconds`` apart."""
    slot_window = Window.partitionBy("subject_id").orderBy("slot")
    idle_seconds = unix_seconds("started_at") - unix_seconds(
        lag("ended_at").over(slot_window)
    )
    return (
        slots.withColumn("opens", idle_seconds > gap_seconds)
        .withColumn("session", count_if("opens").over(slot_window))
        .groupBy("subject_id", "session")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("weighins").alias("weighins"),
            F.min("min_weight").alias("min_weight"),
            F.max("max_weight").alias("max_weight"),
        )
        .drop("session")
    )


def subject_writes(
    measurements: DataFrame, window_seconds: int = SIGNAL_WINDOW_SECONDS
) -> DataFrame:
    """Return the row count and date range for each subject and ingestion-time window."""
    window_start = timestamp_seconds(
        time_slot_index(col("ingested_at"), window_seconds) * window_seconds
    )
    return (
        dated(measurements)
        .filter(col("ingested_at").isNotNull())
        .groupBy("subject_id", window_start.alias("window_start"))
        .agg(
            count("*").alias("writes"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
    )


def build_refresh_signals(writes: DataFrame, subjects: DataFrame) -> DataFrame:
    """Build one signal per competition and window, with the date range whose results must be recomputed."""
    return (
        writes.join(subjects, "subject_id")
        .groupBy(SIGNAL_KEY)
        .agg(
            F.sum("writes").alias("writes"),
            count("*").alias("changed_subjects"),
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
        )
    )
