"""Write a batch from all three sources as if each subject's deliveries were processed one at a time in sequence order."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from scaletrend.clock import Clock
from scaletrend.jobs.concurrency import run_concurrently
from scaletrend.jobs.feeds import FeedBatch, FeedSync, GroupSync, SummarySync
from scaletrend.jobs.manual import EntryBatch, judge_entries
from scaletrend.operators.interleaving import build_rows_to_append
from scaletrend.operators.log import scan_stored_days, add_provenance
from scaletrend.schemas import DAY_KEY, GROUP, MANUAL
from scaletrend.sources.scratch import Stage, staging
from scaletrend.sources.store import Store


def write_interleaved_sources(
    store: Store,
    records: Mapping[str, DataFrame],
    subjects: DataFrame,
    clock: Clock,
    tag: str,
    later_heads: DataFrame | None = None,
) -> None:
    """Write each source's landed ``records`` to the log and quarantine, then update both feeds' sync markers last.

    All log rows are committed in a single write. That commit and the marker commit carry ``tag``, so a batch that was
    interrupted at any point can be completed by rerunning it with the same tag and clock.
    """
    if store.markers.has(tag):
        return
    with staging(store.spark) as stage:

        def validate_feed(feed_cls: type[FeedSync]) -> FeedBatch:
            sync = feed_cls(
                store, subjects, clock, fetch_by_fetch=True, later_heads=later_heads
            )
            return sync.judge(sync.items(records[feed_cls.source]), stage)

        summary, group, manual = batches = run_concurrently(
            store.spark,
            partial(validate_feed, SummarySync),
            partial(validate_feed, GroupSync),
            partial(judge_entries, store, records[MANUAL], clock, stage, later_heads),
        )
        writes = [
            partial(
                store.quarantine.upsert,
                reduce(DataFrame.union, (batch.rejections for batch in batches)),
            )
        ]
        # Skip a log write that is already committed: a retry would deduplicate against the batch's own output and
        # append summaries that were previously dropped as duplicates of rows it has since replaced.
        if not store.measurements.has(tag):
            writes.append(
                lambda: store.replace_readings(
                    _build_log_rows(store, summary, group, manual, clock, stage), tag
                )
            )
        run_concurrently(store.spark, *writes)
        store.fetches.append(summary.fetches.union(group.fetches))
        store.markers.upsert(summary.markers.union(group.markers), tag)


def _build_log_rows(
    store: Store,
    summary: FeedBatch,
    group: FeedBatch,
    manual: EntryBatch,
    clock: Clock,
    stage: Stage,
) -> DataFrame:
    append_days_df = summary.readings.select(DAY_KEY).union(
        manual.readings.select(DAY_KEY)
    )
    first_fetch = F.min("fetch_seq").alias("first_fetch")
    subject_filters = summary.subject_ids, manual.subject_ids
    append_subject_ids = (
        None if None in subject_filters else set().union(*subject_filters)
    )
    group_log_df = store.scan_dates(group.days, subject_ids=group.subject_ids)
    append_log_df = store.scan_dates(
        [*summary.days, *manual.days], subject_ids=append_subject_ids
    )
    upserts_df, stored_days_df = run_concurrently(
        store.spark,
        lambda: stage(GroupSync.winners(group.readings, group_log_df, first_fetch)),
        lambda: stage(scan_stored_days(append_log_df, append_days_df)),
    )
    appends_df = build_rows_to_append(
        summary.readings,
        group.readings,
        manual.readings,
        upserts_df,
        stored_days_df,
        stage,
    )
    timestamped_df = appends_df.withColumns(
        {"ingested_at": lit(clock.now), "replaced": lit(False)}
    )
    return add_provenance(upserts_df.drop("first_fetch"), GROUP, None).unionByName(
        timestamped_df, allowMissingColumns=True
    )
