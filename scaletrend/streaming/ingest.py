"""Streaming ingestion that runs the batch jobs on each micro-batch of newly landed files.

Each fetch must land atomically, and a subject's fetches and entries must land in ascending sequence order; duplicates
may arrive at any later time. Results then do not depend on micro-batch boundaries. The clock and the subjects are
re-read for each batch, and if the store materializes daily means, they are refreshed at the end of each batch.

A store supports only one writer at a time, so use :func:`stream_all_sources` to ingest several sources at once.
Sync markers stay in the store, where the feed clients and the batch jobs read them. A stream's keyed state identifies
deliveries that cannot be duplicates, so a batch containing only new deliveries reads no history.
"""

from collections.abc import Callable, Mapping
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from scaletrend.clock import Clock
from scaletrend.jobs.daily import refresh_daily_if_materialized
from scaletrend.jobs.feeds import FeedSync, GroupSync, SummarySync
from scaletrend.jobs.interleaved import write_interleaved_sources
from scaletrend.jobs.manual import store_entries
from scaletrend.schemas import GROUP, MANUAL, SUMMARY
from scaletrend.sources.files import Folder
from scaletrend.sources.landing import GROUP_FILES, MANUAL_FILES, SUMMARY_FILES
from scaletrend.sources.scratch import staging
from scaletrend.sources.snapshot import read_subjects
from scaletrend.sources.store import Store
from scaletrend.streaming.deliveries import (
    get_previous_high_water_marks,
    select_source_records,
    union_with_high_water_marks,
)
from scaletrend.streaming.runner import StreamOptions, start_stream


class _MicroBatch(NamedTuple):
    """A batch's ``records`` by source, prior high-water marks (``heads``), and the ``clock`` of its first attempt."""

    records: dict[str, DataFrame]
    heads: DataFrame
    clock: Clock
    tag: str


def stream_all_sources(
    spark: SparkSession,
    summary_path: str,
    group_path: str,
    entries_path: str,
    subjects_path: str,
    store_path: str,
    options: StreamOptions,
    clock: Callable[[], Clock] = Clock.current,
    file_format: str = "json",
) -> StreamingQuery:
    """Stream both feeds and the manual entries into one log, using a single query and checkpoint.

    A subject's deliveries are applied in sequence order across all sources, with ties going to the summary feed and
    then the group feed, and each sees the changes made by earlier ones. They must therefore land in that order.
    The ``files_per_batch`` limit applies to each directory separately, so it may let one source run ahead of another.
    """
    store = Store(spark, store_path)
    max_files = options.files_per_batch
    streams = {
        SUMMARY: SUMMARY_FILES.stream(spark, summary_path, files_per_batch=max_files),
        GROUP: GROUP_FILES.stream(spark, group_path, files_per_batch=max_files),
        MANUAL: MANUAL_FILES.stream(spark, entries_path, file_format, max_files),
    }

    def ingest_batch(batch: _MicroBatch) -> None:
        subjects_df = read_subjects(spark, subjects_path)
        write_interleaved_sources(
            store, batch.records, subjects_df, batch.clock, batch.tag, batch.heads
        )

    return _start(store, streams, ingest_batch, options, clock)


def stream_summary_feed(
    spark: SparkSession,
    feed_path: str,
    subjects_path: str,
    store_path: str,
    options: StreamOptions,
    clock: Callable[[], Clock] = Clock.current,
) -> StreamingQuery:
    """Append new daily averages as they land, advancing each subject's sync marker after every fetch."""
    return _stream_feed(
        SummarySync, Store(spark, store_path), feed_path, subjects_path, options, clock
    )


def stream_group_feed(
    spark: SparkSession,
    feed_path: str,
    subjects_path: str,
    store_path: str,
    options: StreamOptions,
    clock: Callable[[], Clock] = Clock.current,
) -> StreamingQuery:
    """Upsert one reading per day as responses land, advancing each subject's sync marker after every response."""
    return _stream_feed(
        GroupSync, Store(spark, store_path), feed_path, subjects_path, options, clock
    )


def stream_manual_entries(
    spark: SparkSession,
    entries_path: str,
    store_path: str,
    options: StreamOptions,
    clock: Callable[[], Clock] = Clock.current,
    file_format: str = "json",
) -> StreamingQuery:
    """Append manual entries as they land, deduplicating redelivered entries."""
    store = Store(spark, store_path)

    def ingest_batch(batch: _MicroBatch) -> None:
        store_entries(store, batch.records[MANUAL], batch.clock, batch.heads)

    entries_df = MANUAL_FILES.stream(
        spark, entries_path, file_format, options.files_per_batch
    )
    return _start(store, {MANUAL: entries_df}, ingest_batch, options, clock)


def _stream_feed(
    sync_cls: type[FeedSync],
    store: Store,
    feed_path: str,
    subjects_path: str,
    options: StreamOptions,
    clock: Callable[[], Clock],
) -> StreamingQuery:
    def ingest_batch(batch: _MicroBatch) -> None:
        if not store.markers.has(batch.tag):
            subjects_df = read_subjects(store.spark, subjects_path)
            sync = sync_cls(
                store,
                subjects_df,
                batch.clock,
                fetch_by_fetch=True,
                later_heads=batch.heads,
            )
            sync.run(sync.items(batch.records[sync_cls.source]), batch.tag)

    records_df = sync_cls.files.stream(
        store.spark, feed_path, files_per_batch=options.files_per_batch
    )
    return _start(store, {sync_cls.source: records_df}, ingest_batch, options, clock)


def _start(
    store: Store,
    streams: Mapping[str, DataFrame],
    ingest_batch: Callable[[_MicroBatch], None],
    options: StreamOptions,
    clock: Callable[[], Clock],
) -> StreamingQuery:
    clock_dir = Folder(store.spark, f"{options.checkpoint_path}/clocks")

    def get_or_create_batch_clock(tag: str) -> Clock:
        file_name = tag.replace(":", "-")
        current_clock = clock()
        if not clock_dir.has(file_name):
            clock_dir.create_file(file_name, current_clock.now.isoformat())
        return Clock(
            datetime.fromisoformat(clock_dir.read_file(file_name)), current_clock.zone
        )

    def write_batch(batch_df: DataFrame, tag: str) -> None:
        with staging(store.spark) as stage:
            batch_df = stage(batch_df)
            records_by_source = {
                source: select_source_records(batch_df, source) for source in streams
            }
            ingest_batch(
                _MicroBatch(
                    records_by_source,
                    get_previous_high_water_marks(batch_df),
                    get_or_create_batch_clock(tag),
                    tag,
                )
            )
        refresh_daily_if_materialized(store)

    # The stored high-water marks cover everything ingested so far by any writer; streaming state covers what follows.
    store.update_ledgers()
    return start_stream(union_with_high_water_marks(streams), write_batch, options)
