"""Queries that return the output of the batch jobs for a snapshot's measurement log and pending input."""

from collections.abc import Iterable
from datetime import date, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from scaletrend.clock import Clock
from scaletrend.jobs import (
    closed_accounts,
    daily,
    erasure,
    exports,
    feeds,
    imports,
    manual,
    reconcile,
    scheduled,
)
from scaletrend.jobs.concurrency import run_concurrently
from scaletrend.operators.bloom import bloom_left_join
from scaletrend.operators.documents import decode_documents
from scaletrend.operators.log import nullify_non_finite
from scaletrend.plans import inputs
from scaletrend.plans.rehearsal import SYNCED_TABLES, Sandbox
from scaletrend.schemas import DAY_KEY, DOC_KEY
from scaletrend.sources.scratch import staging
from scaletrend.sources.snapshot import SNAPSHOT_CLOCK, TABLES, read_table
from scaletrend.sources.store import ARCHIVED_INPUTS, Store

_READING = [*DOC_KEY, "date", "weight", "body_fat"]


def sync_summary_feed(
    spark: SparkSession, data_dir: str, clock: Clock = SNAPSHOT_CLOCK
) -> DataFrame:
    """Sync the summary feed from each subject's sync marker and return the appended daily averages."""
    sandbox = Sandbox(spark, data_dir)
    [landing_path] = sandbox.seed_and_land("summary_feed")
    appended = feeds.sync_summary_feed(
        spark, landing_path, sandbox.subjects_path, sandbox.store_path, clock
    )
    return appended.select(*_READING, "source", "ingested_at")


def sync_group_feed(
    spark: SparkSession, data_dir: str, clock: Clock = SNAPSHOT_CLOCK
) -> DataFrame:
    """Sync the group feed from each subject's sync marker and return the upserted readings, one per day."""
    sandbox = Sandbox(spark, data_dir)
    [landing_path] = sandbox.seed_and_land("group_feed")
    upserted = feeds.sync_group_feed(
        spark, landing_path, sandbox.subjects_path, sandbox.store_path, clock
    )
    return upserted.select(*_READING, "source", "replaced")


def backfill_summary_feed(
    spark: SparkSession, data_dir: str, clock: Clock = SNAPSHOT_CLOCK
) -> DataFrame:
    """Backfill summary readings dated before their sync marker and return the appended rows."""
    sandbox = Sandbox(spark, data_dir)
    [landing_path] = sandbox.seed_and_land("summary_feed")
    appended = feeds.backfill_summary_feed(
        spark, landing_path, sandbox.subjects_path, sandbox.store_path, clock
    )
    return appended.select(*_READING, "days_behind")


def ingest_manual_entries(
    spark: SparkSession, data_dir: str, clock: Clock = SNAPSHOT_CLOCK
) -> DataFrame:
    """Validate, round and store the manual entries, and return the appended rows."""
    sandbox = Sandbox(spark, data_dir)
    [landing_path] = sandbox.seed_and_land("manual_entries")
    appended = manual.ingest_manual_entries(
        spark, landing_path, sandbox.store_path, clock
    )
    return appended.select(
        "subject_id",
        "entry_seq",
        "doc_id",
        "date",
        "weight",
        "body_fat",
        "source",
        "ingested_at",
    )


def sync_all_sources(
    spark: SparkSession, data_dir: str, clock: Clock = SNAPSHOT_CLOCK
) -> DataFrame:
    """Run both feed syncs and the manual import, refresh the changed days, and return the full measurement log."""
    sandbox = Sandbox(spark, data_dir)
    landing_paths = sandbox.seed_and_land(*SYNCED_TABLES)
    daily.refresh_daily(spark, sandbox.store_path)
    log = scheduled.sync_all_sources(
        spark, *landing_paths, sandbox.subjects_path, sandbox.store_path, clock
    )
    return nullify_non_finite(log).select(*_READING, "source", "entry_seq")


def resume_stopped_sync(
    spark: SparkSession, data_dir: str, clock: Clock = SNAPSHOT_CLOCK
) -> DataFrame:
    """Interrupt each feed sync between its data and marker writes, rerun it, and return the resulting markers."""
    sandbox = Sandbox(spark, data_dir)
    store = sandbox.seed_store()
    previous_markers = store.markers.read().withColumnRenamed(
        "last_date", "previous_date"
    )
    for table, sync_cls, run_sync in (
        ("summary_feed", feeds.SummarySync, feeds.sync_summary_feed),
        ("group_feed", feeds.GroupSync, feeds.sync_group_feed),
    ):
        landing_path = sandbox.land(table)
        interrupted_sync = sync_cls(store, inputs.subjects(spark, data_dir), clock)
        with staging(spark) as stage:
            interrupted_sync.store_data(
                interrupted_sync.read_items(landing_path), stage
            )
        run_sync(spark, landing_path, sandbox.subjects_path, sandbox.store_path, clock)
    markers = store.markers.read().join(
        previous_markers, ["subject_id", "source"], "left"
    )
    return markers.select("subject_id", "source", "previous_date", "last_date")


def load_raw_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the exported documents into an empty store and return the parsed measurement log."""
    sandbox = Sandbox(spark, data_dir)
    imports.import_documents(spark, sandbox.land("raw_documents"), sandbox.store_path)
    return (
        Store(spark, sandbox.store_path)
        .scan_measurements()
        .select(*_READING, "source", "ingested_at")
    )


def merge_raw_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the exported documents into the measurement log and return every log row with its merge action."""
    sandbox = Sandbox(spark, data_dir)
    upserted = imports.import_documents(
        spark, *sandbox.seed_and_land("raw_documents"), sandbox.store_path
    )
    stored = Store(spark, sandbox.store_path).scan_measurements()
    log = bloom_left_join(
        stored,
        upserted.select(*DOC_KEY, "replaced"),
        upserted.select(DOC_KEY),
        upserted.count(),
    )
    action = (
        when(col("replaced"), "replaced")
        .when(~col("replaced"), "inserted")
        .otherwise("kept")
    )
    return nullify_non_finite(log).select(*_READING, action.alias("action"))


def refresh_changed_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily table, import the documents, and return the days rewritten by the next incremental refresh."""
    sandbox = Sandbox(spark, data_dir)
    [landing_path] = sandbox.seed_and_land("raw_documents")
    daily.refresh_daily(spark, sandbox.store_path)
    imports.ingest_documents(Store(spark, sandbox.store_path), landing_path)
    changes = daily.refresh_daily(spark, sandbox.store_path)
    return changes.select(
        *DAY_KEY, "action", "readings", "old_weight", "weight", "body_fat"
    )


def materialize_daily(
    spark: SparkSession,
    data_dir: str,
    clock: Clock = SNAPSHOT_CLOCK,
    minutes_ago: tuple[int, ...] = (60, 40, 20),
) -> DataFrame:
    """Return the daily cache after a run at each ``minutes_ago``, applying refreshes forced since the previous run."""
    sandbox = Sandbox(spark, data_dir)
    sandbox.seed_store()
    refresh_requests = read_table(spark, data_dir, "view_requests").filter(
        "force_refresh"
    )
    run_times = [clock.now - timedelta(minutes=minutes) for minutes in minutes_ago]
    for previous, now in zip([run_times[0], *run_times], run_times, strict=False):
        forced = refresh_requests.filter(
            (col("requested_at") > previous) & (col("requested_at") <= now)
        )
        daily.materialize_daily(
            spark,
            sandbox.store_path,
            sandbox.output_path,
            Clock(now, clock.zone),
            forced=forced,
        )
    return daily.cached_daily_table(spark, sandbox.output_path).read()


def quarantined_input(
    spark: SparkSession, data_dir: str, clock: Clock = SNAPSHOT_CLOCK
) -> DataFrame:
    """Run both feed syncs and both imports, and return the quarantined records with their source and reason."""
    sandbox = Sandbox(spark, data_dir)
    summaries_path, groups_path, entries_path, documents_path = sandbox.seed_and_land(
        *SYNCED_TABLES, "raw_documents"
    )
    feeds.sync_summary_feed(
        spark, summaries_path, sandbox.subjects_path, sandbox.store_path, clock
    )
    feeds.sync_group_feed(
        spark, groups_path, sandbox.subjects_path, sandbox.store_path, clock
    )
    manual.ingest_manual_entries(spark, entries_path, sandbox.store_path, clock)
    imports.import_documents(spark, documents_path, sandbox.store_path)
    quarantine = Store(spark, sandbox.store_path).quarantine.read()
    return quarantine.select(
        "source", "subject_id", "item_id", "date", "reason", "body"
    )


def reconcile_sync_run(
    spark: SparkSession, data_dir: str, clock: Clock = SNAPSHOT_CLOCK
) -> DataFrame:
    """Sync all sources and count the delivered items by outcome for each subject and source."""
    sandbox = Sandbox(spark, data_dir)
    landing_paths = sandbox.seed_and_land(*SYNCED_TABLES)
    return reconcile.reconcile_sync_run(
        spark, *landing_paths, sandbox.subjects_path, sandbox.store_path, clock
    )


def export_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the measurement log as documents and return each with the values an import would decode from it."""
    sandbox = Sandbox(spark, data_dir)
    sandbox.seed_store()
    exported = decode_documents(
        exports.export_documents(
            spark, sandbox.store_path, sandbox.output_path, gzipped=True
        )
    )
    return exported.select(
        *DOC_KEY, "shape", "body", "date", "weight", "body_fat", "ingested_at"
    )


def erase_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase accounts missing from ``subjects`` in a copy of all tables and return row counts before and after."""
    sandbox = Sandbox(spark, data_dir)
    store = Store(spark, sandbox.store_path)
    closed = _distinct_subject_ids(spark, data_dir, TABLES).join(
        inputs.subjects(spark, data_dir), "subject_id", "anti"
    )
    copy_tasks = (
        partial(store.archive(name).replace, read_table(spark, data_dir, name))
        for name in ARCHIVED_INPUTS
    )
    run_concurrently(
        spark,
        sandbox.seed_store,
        partial(closed.write.parquet, sandbox.output_path),
        *copy_tasks
    )
    daily.refresh_daily(spark, sandbox.store_path)
    report = erasure.erase_subjects(spark, sandbox.store_path, sandbox.output_path)
    return report.filter(col("table_name").isin("daily_means", *TABLES))


def screen_closed_accounts(
    spark: SparkSession,
    data_dir: str,
    clock: Clock = SNAPSHOT_CLOCK,
    ended_before: date = date(2025, 7, 24),
) -> DataFrame:
    """Erase subjects whose goal ended before ``ended_before``, ingest all input, and count blocked and stored rows."""
    sandbox = Sandbox(spark, data_dir)
    *sync_paths, documents_path = sandbox.seed_and_land(*SYNCED_TABLES, "raw_documents")
    daily.refresh_daily(spark, sandbox.store_path)
    inputs.subjects(spark, data_dir).filter(
        col("end_date") < ended_before
    ).write.parquet(sandbox.output_path)
    erasure.erase_subjects(spark, sandbox.store_path, sandbox.output_path)
    scheduled.sync_all_sources(
        spark, *sync_paths, sandbox.subjects_path, sandbox.store_path, clock
    )
    imports.import_documents(spark, documents_path, sandbox.store_path)
    accounts = _distinct_subject_ids(
        spark, data_dir, [name for name in TABLES if name != "view_requests"]
    )
    return closed_accounts.build_account_report(
        Store(spark, sandbox.store_path), accounts
    )


def _distinct_subject_ids(
    spark: SparkSession, data_dir: str, tables: Iterable[str]
) -> DataFrame:
    subject_id_dfs = (
        read_table(spark, data_dir, name).select("subject_id") for name in tables
    )
    return reduce(DataFrame.union, subject_id_dfs).distinct()
