"""Live tables maintained by streaming queries.

Each stream runs a batch operator as a streaming aggregation. Late rows are always accepted, so there is no
watermark. Spark's state store holds the running aggregates and emits only those changed by a micro-batch, which
are then upserted. Each table therefore converges to the batch result over the full input, excluding erased accounts.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    explode,
    floor,
    isnull,
    lit,
    sequence,
)
from pyspark.sql.streaming import StreamingQuery

from scaletrend import schemas
from scaletrend.functions.dates import SECONDS_PER_DAY, time_slot_index
from scaletrend.functions.goal_line import pct_of_goal
from scaletrend.jobs.closed_accounts import filter_open_accounts
from scaletrend.operators.activity import (
    SESSION_GAP_SECONDS,
    SIGNAL_KEY,
    SIGNAL_WINDOW_SECONDS,
    build_refresh_signals,
    subject_writes,
    sessionize_weighins,
    aggregate_weighin_slots,
)
from scaletrend.operators.daily import daily_means
from scaletrend.operators.goals import deciding_days, build_subject_profiles
from scaletrend.operators.summary_feed import feed_health
from scaletrend.sources.landing import (
    GROUP_FILES,
    SUMMARY_FILES,
    LandingFileSpec,
    stream_measurements,
)
from scaletrend.sources.layout import (
    any_of,
    compute_covering_ranges,
    collect_subjects_if_few,
    subject_filter,
)
from scaletrend.sources.scratch import observed, staging
from scaletrend.sources.snapshot import read_subjects
from scaletrend.sources.table import Table
from scaletrend.streaming.runner import StreamOptions, start_stream

_SESSION_KEY = ["subject_id", "started_at"]
_SLOT_KEY = ["subject_id", "slot"]
_SLOTS_PER_DAY = SECONDS_PER_DAY // SESSION_GAP_SECONDS


class LiveTables:
    """The live tables under ``root``. No two streams write to the same table, so they can all run concurrently."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.daily = Table(spark, f"{root}/daily", schemas.DAILY, schemas.DAY_KEY)
        self.progress = Table(
            spark, f"{root}/progress", schemas.LIVE_PROGRESS, ["subject_id"]
        )
        self.feed_health = Table(
            spark, f"{root}/feed_health", schemas.FEED_HEALTH, ["date"]
        )
        self.sessions = Table(
            spark,
            f"{root}/sessions",
            schemas.SLOTTED_SESSIONS,
            _SESSION_KEY,
            order=["last_slot"],
        )
        self.signals = Table(
            spark, f"{root}/signals", schemas.REFRESH_SIGNALS, SIGNAL_KEY
        )

        # Intermediate tables for two-stage aggregations, sorted by the columns that each micro-batch filters on.
        day_key = schemas.DAY_KEY
        self.progress_days = Table(
            spark, f"{root}/progress_days", schemas.DAILY, day_key, order=day_key
        )
        self.deciding_days = Table(
            spark, f"{root}/deciding_days", schemas.PROGRESS_ENDPOINTS, ["subject_id"]
        )
        self.session_slots = Table(
            spark,
            f"{root}/session_slots",
            schemas.WEIGHIN_SLOTS,
            _SLOT_KEY,
            order=["slot"],
        )
        self.subject_writes = Table(
            spark,
            f"{root}/subject_writes",
            schemas.SUBJECT_WRITES,
            _SLOT_KEY,
            order=["slot"],
        )

        # Written during account erasure; read by the streams to exclude closed accounts.
        self.closed_accounts = Table(
            spark, f"{root}/closed_accounts", schemas.CLOSED_ACCOUNTS, ["account"]
        )


def compact_live_tables(spark: SparkSession, live_path: str) -> list[str]:
    """Compact each table into one segment and return the obsolete paths. The streams must be stopped first."""
    return [
        path
        for table in vars(LiveTables(spark, live_path)).values()
        for path in table.compact()
    ]


def stream_daily_means(
    spark: SparkSession, log_path: str, live_path: str, options: StreamOptions
) -> StreamingQuery:
    """Start the stream that maintains ``daily``. A backdated reading updates the row for its measurement date."""
    tables = LiveTables(spark, live_path)
    daily_df = daily_means(
        stream_measurements(spark, log_path, options.files_per_batch)
    )
    return _start_upsert_stream(daily_df, tables.daily, tables.closed_accounts, options)


def stream_progress(
    spark: SparkSession,
    log_path: str,
    subjects_path: str,
    live_path: str,
    options: StreamOptions,
) -> StreamingQuery:
    """Start the stream that maintains ``progress`` for every subject with a daily weight.

    A late reading can change the start weight as well as the latest weight, so changed days are compared with the two
    stored endpoints (the days that supply those weights). A subject's full history is read only if an endpoint's
    weight becomes null or the subject's start date has changed.
    """
    tables = LiveTables(spark, live_path)
    subjects = read_subjects(spark, subjects_path)

    def update_progress(changed_days: DataFrame) -> None:
        changed_subjects = subjects.join(
            changed_days.select("subject_id").distinct(), "subject_id", "semi"
        )
        endpoints = _update_progress_endpoints(tables, subjects, changed_days)
        progress_df = build_subject_profiles(changed_subjects, endpoints).withColumns(
            {
                "pct_of_goal": pct_of_goal(col("latest_weight")),
                "deleted": isnull("latest_weight"),
            }
        )
        tables.progress.upsert(
            progress_df.select(*schemas.LIVE_PROGRESS.names, "deleted")
        )

    daily_df = daily_means(
        stream_measurements(spark, log_path, options.files_per_batch)
    ).select(*schemas.DAY_KEY, "weight")
    return _start_upsert_stream(
        daily_df, tables.progress_days, tables.closed_accounts, options, update_progress
    )


def stream_feed_health(
    spark: SparkSession, feed_path: str, live_path: str, options: StreamOptions
) -> StreamingQuery:
    """Start the stream that maintains ``feed_health``, deduplicating payloads across micro-batches."""
    health_df = feed_health(
        _stream_valid_records(spark, SUMMARY_FILES, feed_path, options)
    )
    return _start_upsert_stream(
        health_df, LiveTables(spark, live_path).feed_health, None, options
    )


def stream_weighin_sessions(
    spark: SparkSession, feed_path: str, live_path: str, options: StreamOptions
) -> StreamingQuery:
    """Start the stream that maintains ``sessions``.

    A late weigh-in can merge two sessions, so adjacent sessions are recomputed.
    """
    tables = LiveTables(spark, live_path)
    slots = aggregate_weighin_slots(
        _stream_valid_records(spark, GROUP_FILES, feed_path, options)
    )
    update_sessions = partial(_update_sessions, tables)
    return _start_upsert_stream(
        slots, tables.session_slots, tables.closed_accounts, options, update_sessions
    )


def stream_refresh_signals(
    spark: SparkSession,
    log_path: str,
    subjects_path: str,
    live_path: str,
    options: StreamOptions,
) -> StreamingQuery:
    """Start the stream that maintains ``signals``: one row per competition and 30-minute window with member writes.

    Each micro-batch reads earlier writes only for the windows it affects.
    """
    tables = LiveTables(spark, live_path)
    subjects = read_subjects(spark, subjects_path)

    def update_signals(changed_writes: DataFrame) -> None:
        slot_ids = changed_writes.agg(collect_set("slot")).first()[0]
        slot_filter = any_of(
            [
                col("slot").between(*bounds)
                for bounds in compute_covering_ranges(slot_ids)
            ]
        )
        writes = tables.subject_writes.read(narrow=lambda df: df.filter(slot_filter))
        changed_keys = build_refresh_signals(changed_writes, subjects).select(
            SIGNAL_KEY
        )
        tables.signals.upsert(
            build_refresh_signals(writes, subjects).join(
                changed_keys, SIGNAL_KEY, "semi"
            )
        )

    writes = subject_writes(
        stream_measurements(spark, log_path, options.files_per_batch)
    )
    slotted_writes = writes.withColumn(
        "slot", time_slot_index(col("window_start"), SIGNAL_WINDOW_SECONDS)
    )
    return _start_upsert_stream(
        slotted_writes,
        tables.subject_writes,
        tables.closed_accounts,
        options,
        update_signals,
    )


def _update_progress_endpoints(
    tables: LiveTables, subjects: DataFrame, changed_days: DataFrame
) -> DataFrame:
    """Upsert and return the start-weight and latest-weight days for the subjects in ``changed_days``."""
    day_key = schemas.DAY_KEY
    changed_ids = changed_days.select("subject_id").distinct()
    start_dates = changed_ids.join(
        subjects.select("subject_id", "start_date"), "subject_id", "left"
    )
    endpoints = (
        tables.deciding_days.read()
        .withColumnRenamed("start_date", "chosen_for")
        .join(start_dates, "subject_id")
    )
    endpoints = endpoints.join(
        changed_days.select(*day_key, isnull("weight").alias("spoilt")), day_key, "left"
    )
    is_stale = col("spoilt") | ~col("chosen_for").eqNullSafe(col("start_date"))
    with staging(subjects.sparkSession) as stage:
        endpoints, stale_count = observed(stage, endpoints, count_if(is_stale))
        candidates = changed_days.union(
            endpoints.filter(isnull("spoilt")).select(changed_days.columns)
        )
        if stale_count:
            stale_df = endpoints.filter(is_stale)
            history = tables.progress_days.read().filter(
                subject_filter(collect_subjects_if_few(stale_df))
            )
            candidates = candidates.union(
                history.join(stale_df, "subject_id", "semi").select(
                    changed_days.columns
                )
            )
        tombstones = changed_ids.withColumn("deleted", lit(True))
        updates = deciding_days(candidates.join(start_dates, "subject_id")).unionByName(
            tombstones, allowMissingColumns=True
        )
        return (
            tables.deciding_days.upsert(updates)
            .filter(isnull("deleted"))
            .select(changed_days.columns)
        )


def _update_sessions(tables: LiveTables, changed_slots: DataFrame) -> None:
    """Recompute the sessions that overlap or are adjacent to ``changed_slots``, reading only the surrounding days."""
    slot = col("slot")
    exploded_slots = explode(sequence("first_slot", "last_slot"))
    distinct_days = collect_set(floor(slot / _SLOTS_PER_DAY))

    def build_overlap_filter(
        days: list[int], first_col: str, last_col: str
    ) -> Callable[[DataFrame], DataFrame]:
        """Return a scan filter for rows whose slot range overlaps ``days``.

        Sessions only grow, so if a session matches the filter, any session that replaces it also matches.
        """
        slot_ranges = [
            (low * _SLOTS_PER_DAY, (high + 1) * _SLOTS_PER_DAY)
            for low, high in compute_covering_ranges(days)
        ]
        return lambda df: df.filter(
            any_of(
                [
                    (col(last_col) >= start) & (col(first_col) < end)
                    for start, end in slot_ranges
                ]
            )
        )

    with staging(changed_slots.sparkSession) as stage:
        nearby_slots = changed_slots.select(
            "subject_id", explode(sequence(slot - 1, slot + 1)).alias("slot")
        )
        sessions = tables.sessions.read(
            narrow=build_overlap_filter(
                nearby_slots.agg(distinct_days).first()[0], "first_slot", "last_slot"
            )
        )
        affected_df = (
            sessions.withColumn("slot", exploded_slots)
            .join(nearby_slots, _SLOT_KEY, "semi")
            .drop("slot")
            .distinct()
        )
        affected_df, days = observed(
            stage, affected_df.withColumn("slot", exploded_slots), distinct_days
        )
        existing_slots = tables.session_slots.read(
            narrow=build_overlap_filter(days, "slot", "slot")
        ).join(affected_df, _SLOT_KEY, "semi")
        first_slot, last_slot = (
            time_slot_index(col(col_name), SESSION_GAP_SECONDS)
            for col_name in ("started_at", "ended_at")
        )
        recomputed_sessions = sessionize_weighins(
            existing_slots.unionByName(changed_slots).distinct()
        )
        updates = recomputed_sessions.withColumns(
            {"first_slot": first_slot, "last_slot": last_slot}
        )
        tombstones = (
            affected_df.filter(slot == col("first_slot"))
            .drop("slot")
            .withColumn("deleted", lit(True))
        )
        tables.sessions.upsert(
            updates.unionByName(tombstones, allowMissingColumns=True)
        )


def _start_upsert_stream(
    aggregates: DataFrame,
    table: Table,
    closed_accounts: Table | None,
    options: StreamOptions,
    after_upsert: Callable[[DataFrame], None] | None = None,
) -> StreamingQuery:
    """Start a stream that upserts each micro-batch's changed aggregates and passes them to ``after_upsert``.

    Rows for ``closed_accounts`` are excluded. Replays are idempotent because they upsert the same values.
    """

    def write_batch(batch_df: DataFrame, _tag: str) -> None:
        upserted_df = table.upsert(
            batch_df
            if closed_accounts is None
            else filter_open_accounts(batch_df, closed_accounts)
        )
        if after_upsert is not None:
            after_upsert(upserted_df)

    return start_stream(aggregates, write_batch, options)


def _stream_valid_records(
    spark: SparkSession, file_spec: LandingFileSpec, path: str, options: StreamOptions
) -> DataFrame:
    """Stream the landed records that match their schema.

    Malformed records are dropped and counted as ``unreadable`` under ``landed`` in each micro-batch's observed
    metrics. The sync job is responsible for quarantining them.
    """
    records = file_spec.stream(spark, path, files_per_batch=options.files_per_batch)
    observed_df = records.observe(
        "landed", count("*").alias("lines"), count("unreadable").alias("unreadable")
    )
    return observed_df.filter(isnull("unreadable")).drop("unreadable")
