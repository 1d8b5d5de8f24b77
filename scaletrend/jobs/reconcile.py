"""Reconcile a scheduled run's input against the store to detect silent data loss.

The expected outcome of each landed item is recomputed from the store's snapshot at the start of the run, then compared
with the current log and quarantine. Skipped items are verified independently of the sync: the store must contain a row
or an earlier delivery that justifies the skip.
"""

from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    struct,
    to_json,
    zeroifnull,
)

from scaletrend.clock import Clock
from scaletrend.functions.doc_ids import date_doc_id
from scaletrend.jobs.concurrency import run_concurrently
from scaletrend.jobs.feeds import FeedSync, GroupSync, SummarySync
from scaletrend.jobs.manual import judge_entries
from scaletrend.jobs.scheduled import Run, run_sources
from scaletrend.operators.bloom import prefilter_for_join
from scaletrend.operators.log import READING_KEY, find_new_readings, scan_stored_days
from scaletrend.operators.manual_entries import ENTRY_KEY
from scaletrend.operators.skew import adaptive_skew_join
from scaletrend.schemas import DAY_KEY, DOC_KEY, GROUP, MANUAL, RUN_REPORTS, SUMMARY
from scaletrend.sources.landing import MANUAL_FILES
from scaletrend.sources.scratch import Stage, staging
from scaletrend.sources.snapshot import read_subjects
from scaletrend.sources.store import Store

_MAX_ERROR_EXAMPLES = 5


class ReconciliationError(RuntimeError):
    """Raised when an input item of a run is missing from the store or duplicated in it."""


class _ExpectedState(NamedTuple):
    """A source's distinct ``items``, the matching ``log`` slice, and the expected ``rows`` and quarantine ``records``.

    ``unaccounted`` holds accepted readings with no matching record in the store from this run or an earlier one.
    """

    source: str
    items: DataFrame
    records: DataFrame
    rows: DataFrame
    log: DataFrame
    unaccounted: DataFrame


def reconcile_sync_run(
    spark: SparkSession,
    summary_path: str,
    group_path: str,
    entries_path: str,
    subjects_path: str,
    store_path: str,
    clock: Clock,
    file_format: str = "json",
) -> DataFrame:
    """Sync all sources, verify that every item was stored correctly, and record the run in ``run_reports``.

    The report has one row per subject and source. Each ``delivered`` item is counted once, in the first matching
    category: ``rejected``, ``no_weight``, ``inserted``, ``replaced`` or ``skipped``. Returns the latest run's rows. A
    run that fails reconciliation stays open and is checked again on the next call.
    """
    store = Store(spark, store_path)
    source_paths = {SUMMARY: summary_path, GROUP: group_path, MANUAL: entries_path}
    subjects = read_subjects(spark, subjects_path)
    reconcile_run = partial(reconcile, store, subjects)
    run = run_sources(
        store, source_paths, subjects, clock, file_format, after_run=reconcile_run
    )
    if not store.run_reports.has(_run_tag(run)):
        reconcile_run(run)
    return store.run_reports.read().filter(col("run") == run.number).drop("run")


def reconcile(store: Store, subjects: DataFrame, run: Run) -> None:
    """Verify a run that has just finished and write its report, or raise :class:`ReconciliationError`."""
    with staging(store.spark) as stage:

        def reconcile_source(build_expected) -> DataFrame:
            expected = build_expected(store, run, stage)
            _verify_expected_state(
                store, expected, store.quarantined_after(run.versions["quarantine"])
            )
            return _summarize_counts(expected)

        builders = (
            partial(_expected_feed_state, SummarySync, subjects),
            partial(_expected_feed_state, GroupSync, subjects),
            _expected_manual_state,
        )
        source_counts = run_concurrently(
            store.spark, *(partial(reconcile_source, builder) for builder in builders)
        )
        report_df = reduce(DataFrame.unionByName, source_counts).withColumn(
            "run", lit(run.number)
        )
        store.run_reports.upsert(report_df.to(RUN_REPORTS), _run_tag(run))


def _run_tag(run: Run) -> str:
    return f"run:{run.number}"


def _expected_feed_state(
    feed: type[FeedSync], subjects: DataFrame, store: Store, run: Run, stage: Stage
) -> _ExpectedState:
    sync = feed(store, subjects, run.clock)
    batch = sync.judge(sync.read_items(run.files[feed.source]), stage, run.versions)
    scan_log = partial(store.scan_dates, batch.days, subject_ids=batch.subject_ids)
    previous_log_df = scan_log(run.versions["measurements"])
    current_log_df = scan_log()
    accepted_df = batch.items.filter(isnull("reason") & isnotnull("weight"))
    new_items_df = adaptive_skew_join(
        accepted_df, batch.known, ["subject_id", "fetch_seq"], "anti"
    )
    if feed is GroupSync:
        rows_df = GroupSync.winners(batch.readings, previous_log_df)
        latest_fetch_df = new_items_df.groupBy(
            "subject_id", date_doc_id(col("date")).alias("doc_id")
        ).max("fetch_seq")
        candidates_df = prefilter_for_join(
            current_log_df,
            accepted_df.select("subject_id", date_doc_id(col("date")).alias("doc_id")),
        )
        stored_df = latest_fetch_df.toDF(*DOC_KEY, "delivered_in").join(
            candidates_df.select(*DOC_KEY, "fetch_seq"), DOC_KEY, "left"
        )
        unaccounted_df = stored_df.filter(
            isnull("fetch_seq") | (col("fetch_seq") < col("delivered_in"))
        )
    else:
        rows_df = find_new_readings(
            batch.readings, scan_stored_days(previous_log_df, batch.readings)
        ).withColumn("replaced", lit(False))
        candidates_df = prefilter_for_join(
            previous_log_df.union(current_log_df), accepted_df.select(DAY_KEY)
        )
        delivered_df, stored_df = (
            df.select(READING_KEY).distinct() for df in (new_items_df, candidates_df)
        )
        unaccounted_df = delivered_df.join(stored_df, READING_KEY, "anti")
    rejections_df = stage(batch.rejections)
    return _ExpectedState(
        feed.source,
        batch.items.distinct(),
        rejections_df,
        stage(rows_df),
        current_log_df,
        unaccounted_df,
    )


def _expected_manual_state(store: Store, run: Run, stage: Stage) -> _ExpectedState:
    records_df = MANUAL_FILES.read(store.spark, run.files[MANUAL], run.file_format)
    batch = judge_entries(
        store,
        records_df,
        run.clock,
        stage,
        submissions_version=run.versions["submissions"],
    )
    rows_df = batch.readings.withColumn("replaced", lit(False))
    log_df = store.scan_dates(batch.days, subject_ids=batch.subject_ids)
    stored_keys_df = batch.known.union(log_df.select(ENTRY_KEY).dropna())
    unaccounted_df = (
        batch.items.filter(isnull("reason")).select(ENTRY_KEY).subtract(stored_keys_df)
    )
    return _ExpectedState(
        MANUAL,
        batch.items.distinct(),
        stage(batch.rejections),
        rows_df,
        log_df,
        unaccounted_df,
    )


def _verify_expected_state(
    store: Store, expected: _ExpectedState, quarantined_df: DataFrame
) -> None:
    def find_mismatches(
        table_name: str,
        expected_df: DataFrame,
        actual_df: DataFrame,
        join_key: list[str],
        report_cols: list[str],
    ) -> DataFrame:
        counts_df = (
            actual_df.filter(col("source") == expected.source)
            .join(expected_df, join_key, "semi")
            .groupBy(join_key)
            .count()
        )
        joined_df = expected_df.join(counts_df, join_key, "left").withColumn(
            "copies", zeroifnull("count")
        )
        error_json = to_json(
            struct(lit(table_name).alias("in"), *report_cols, "copies")
        )
        return joined_df.filter(col("copies") != 1).select(error_json.alias("fault"))

    log_key = [
        "subject_id",
        "entry_seq" if expected.source == MANUAL else "fetch_seq",
        "date",
        "weight",
    ]
    log_errors_df = find_mismatches(
        "log",
        expected.rows,
        prefilter_for_join(expected.log, expected.rows.select(DAY_KEY)),
        log_key,
        log_key,
    )
    quarantine_errors_df = find_mismatches(
        "quarantine",
        expected.records,
        quarantined_df,
        ["record_id"],
        ["subject_id", "item_id"],
    )
    dropped_df = expected.unaccounted.select(
        to_json(struct(lit("no table").alias("in"), "*"))
    )
    if (
        errors := log_errors_df.union(quarantine_errors_df)
        .union(dropped_df)
        .take(_MAX_ERROR_EXAMPLES)
    ):
        examples = ", ".join(error for (error,) in errors)
        raise ReconciliationError(
            f"{expected.source} items are missing or doubled, such as {examples}"
        )


def _summarize_counts(expected: _ExpectedState) -> DataFrame:
    def select_flags(df: DataFrame, **flags) -> DataFrame:
        return df.select(
            "subject_id", *(lit(flag).alias(name) for name, flag in flags.items())
        )

    flag_dfs = [
        select_flags(
            expected.items,
            delivered=True,
            no_weight=isnull("reason") & isnull("weight"),
        ),
        select_flags(expected.records, rejected=True),
        select_flags(
            expected.rows, inserted=~col("replaced"), replaced=col("replaced")
        ),
    ]
    combined_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), flag_dfs
    )
    counts_df = combined_df.groupBy("subject_id").agg(
        *(count_if(name).alias(name) for name in combined_df.columns[1:])
    )
    skipped = expr("delivered - rejected - no_weight - inserted - replaced")
    return counts_df.withColumns({"source": lit(expected.source), "skipped": skipped})
