"""Run each streaming job over a snapshot, with a stop and restart halfway through, and return its final output."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from scaletrend.clock import Clock
from scaletrend.jobs.daily import refresh_daily
from scaletrend.operators.bloom import prefilter_for_join
from scaletrend.operators.log import nullify_non_finite, with_stored_version
from scaletrend.plans.rehearsal import SYNCED_TABLES, Sandbox
from scaletrend.schemas import DOC_KEY, WEIGHIN_SESSIONS
from scaletrend.sources.snapshot import SNAPSHOT_CLOCK
from scaletrend.streaming import ingest, live_tables
from scaletrend.streaming.live_tables import LiveTables


def stream_summary_sync(
    spark: SparkSession, data_dir: str, clock: Clock = SNAPSHOT_CLOCK
) -> DataFrame:
    """Return the readings appended by the summary stream, which advances the sync marker after every fetch."""
    run = Sandbox(spark, data_dir)
    log = run.seed_store().measurements
    seed_version = log.version
    _run_feed_stream(run, ingest.stream_summary_feed, clock, "summary_feed")
    return log.written_after(seed_version).select(
        *DOC_KEY, "date", "weight", "body_fat"
    )


def stream_group_sync(
    spark: SparkSession, data_dir: str, clock: Clock = SNAPSHOT_CLOCK
) -> DataFrame:
    """Return the final state of each row upserted by the group stream, and whether its id was already in the log."""
    run = Sandbox(spark, data_dir)
    log = run.seed_store().measurements
    seed_version = log.version
    _run_feed_stream(run, ingest.stream_group_feed, clock, "group_feed")
    existing_df = prefilter_for_join(
        log.read(version=seed_version), log.written_after(seed_version).select(DOC_KEY)
    )
    upserted_df = with_stored_version(
        log.read().filter(col("fetch_seq").isNotNull()), existing_df
    )
    return upserted_df.select(
        *DOC_KEY, "date", "weight", "body_fat", "fetch_seq", "replaced"
    )


def stream_manual_entries(
    spark: SparkSession, data_dir: str, clock: Clock = SNAPSHOT_CLOCK
) -> DataFrame:
    """Return the rows appended by the manual entry stream."""
    run = Sandbox(spark, data_dir)
    log = run.seed_store().measurements
    seed_version = log.version
    run.stream(
        partial(
            ingest.stream_manual_entries, store_path=run.store_path, clock=lambda: clock
        ),
        "manual_entries",
    )
    return log.written_after(seed_version).select(
        "subject_id", "entry_seq", "doc_id", "date", "weight", "body_fat"
    )


def stream_all_sources(
    spark: SparkSession, data_dir: str, clock: Clock = SNAPSHOT_CLOCK
) -> DataFrame:
    """Return the full log after one stream ingests both feeds and the manual entries, in sequence order per subject."""
    run = Sandbox(spark, data_dir)
    store = run.seed_store()
    refresh_daily(spark, run.store_path)
    _run_feed_stream(run, ingest.stream_all_sources, clock, *SYNCED_TABLES)
    log_df = nullify_non_finite(store.scan_measurements())
    return log_df.select(*DOC_KEY, "date", "weight", "body_fat", "source", "entry_seq")


def stream_daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the measurement log and return the daily means."""
    run = Sandbox(spark, data_dir)
    run.stream(
        partial(live_tables.stream_daily_means, live_path=run.output_path),
        "measurements",
    )
    return LiveTables(spark, run.output_path).daily.read()


def stream_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the measurement log and return each subject's start weight, latest weight and percentage of goal."""
    run = Sandbox(spark, data_dir)
    start = partial(
        live_tables.stream_progress,
        subjects_path=run.subjects_path,
        live_path=run.output_path,
    )
    run.stream(start, "measurements")
    return LiveTables(spark, run.output_path).progress.read()


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the summary feed and return daily counts of valid, empty and malformed payloads."""
    run = Sandbox(spark, data_dir)
    run.stream(
        partial(live_tables.stream_feed_health, live_path=run.output_path),
        "summary_feed",
    )
    return LiveTables(spark, run.output_path).feed_health.read()


def stream_weighin_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the group feed and return repeated weigh-ins grouped into sessions."""
    run = Sandbox(spark, data_dir)
    run.stream(
        partial(live_tables.stream_weighin_sessions, live_path=run.output_path),
        "group_feed",
    )
    return (
        LiveTables(spark, run.output_path)
        .sessions.read()
        .select(WEIGHIN_SESSIONS.names)
    )


def stream_refresh_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the measurement log and return one refresh signal per competition and 30-minute window."""
    run = Sandbox(spark, data_dir)
    start = partial(
        live_tables.stream_refresh_signals,
        subjects_path=run.subjects_path,
        live_path=run.output_path,
    )
    run.stream(start, "measurements")
    return LiveTables(spark, run.output_path).signals.read()


def _run_feed_stream(
    run: Sandbox, start: Callable[..., StreamingQuery], clock: Clock, *tables: str
) -> None:
    run.stream(
        partial(
            start,
            subjects_path=run.subjects_path,
            store_path=run.store_path,
            clock=lambda: clock,
        ),
        *tables
    )
