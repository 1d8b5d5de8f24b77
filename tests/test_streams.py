"""Streaming tests covering mid-batch failure recovery, duplicate deliveries and late data."""

import math
from itertools import pairwise
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from scaletrend import Store
from scaletrend.jobs.daily import refresh_daily
from scaletrend.jobs.maintenance import adopt_store
from scaletrend.plans import streams_sql
from scaletrend.schemas import WEIGHIN_SESSIONS
from scaletrend.sources.snapshot import SNAPSHOT_CLOCK, table_path
from scaletrend.streaming import ingest, live_tables
from scaletrend.streaming.live_tables import LiveTables
from scaletrend.streaming.runner import StreamOptions
from tests.builders import (
    CLOCK,
    at,
    day,
    entry,
    group,
    reading,
    make_response,
    stop_before_commit,
    subject,
    summary_row,
    to_sorted_tuples,
)
from tests.compare import assert_same_rows, run_sql


def snapshot_clock():
    return SNAPSHOT_CLOCK


def sample_rows(rng, rows):
    return rng.sample(rows, len(rows) // 3)


def stop_and_resume(start_query, table_name, occurrence=1):
    with stop_before_commit(table_name, occurrence), pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        start_query().awaitTermination()
    start_query().awaitTermination()


@pytest.mark.parametrize("files_per_batch", [1, None])
def test_summary_marker_advances_after_each_fetch_regardless_of_batch_size(
    spark, site, files_per_batch
):
    site.enrol(subject("fast"), subject("slow"))
    site.land(
        "feed",
        summary_row("fast", 1, 0, weight=80000),
        summary_row("fast", 1, 2, weight=81000),
    )
    feed_path = site.land(
        "feed",
        *(
            summary_row(subject_id, 2, n, weight=82000)
            for subject_id in ("fast", "slow")
            for n in (1, 2)
        ),
    )
    args = (
        feed_path,
        site.subjects_path,
        site.store_path,
        site.stream_options(files_per_batch),
        lambda: CLOCK,
    )

    stop_and_resume(lambda: ingest.stream_summary_feed(spark, *args), "sync_markers")

    assert site.log("subject_id", "doc_id") == [
        ("fast", "2025-07-24_1"),
        ("fast", "2025-07-26_1"),
        ("fast", "2025-07-26_2"),
        ("slow", "2025-07-25_1"),
        ("slow", "2025-07-26_1"),
    ]
    assert site.markers() == [("fast", "summary", day(2)), ("slow", "summary", day(2))]
    assert site.reasons() == ["late"]


@pytest.mark.parametrize(
    ("table", "sequence", "stream", "statement"),
    [
        (
            "summary_feed",
            "fetch_seq",
            ingest.stream_summary_feed,
            streams_sql.STREAM_SUMMARY_SYNC,
        ),
        (
            "group_feed",
            "fetch_seq",
            ingest.stream_group_feed,
            streams_sql.STREAM_GROUP_SYNC,
        ),
        (
            "manual_entries",
            "entry_seq",
            ingest.stream_manual_entries,
            streams_sql.STREAM_MANUAL_ENTRIES,
        ),
    ],
    ids=["summary", "group", "manual"],
)
def test_redelivered_rows_do_not_change_log_or_quarantine(
    site, awkward_dir, table, sequence, stream, statement
):
    rows = pq.read_table(table_path(awkward_dir, table)).to_pylist()
    rng = Random(0)
    for lower, upper in pairwise([-math.inf, 3, 8, math.inf, math.inf]):
        delivered_rows = [row for row in rows if row[sequence] < lower]
        feed_path = site.land(
            "feed",
            *(row for row in rows if lower <= row[sequence] < upper),
            *sample_rows(rng, delivered_rows),
        )
    log_path = table_path(awkward_dir, "measurements")
    markers_path = table_path(awkward_dir, "sync_markers")
    adopt_store(site.spark, log_path, site.store_path, markers_path)
    subjects_args = (
        [] if table == "manual_entries" else [table_path(awkward_dir, "subjects")]
    )

    stream(
        site.spark,
        feed_path,
        *subjects_args,
        site.store_path,
        site.stream_options(1),
        snapshot_clock,
    ).awaitTermination()

    columns = ["subject_id", "doc_id", "date", "weight", "body_fat"]
    written = site.store.measurements.read().exceptAll(
        site.store.measurements.read(version=1)
    )
    assert_same_rows(
        written.select(columns), run_sql(statement, awkward_dir).select(columns)
    )

    single_batch_store = Store(site.spark, site.path("at once"))
    options = StreamOptions(site.path("other checkpoint"))
    adopt_store(site.spark, log_path, single_batch_store.root, markers_path)
    stream(
        site.spark,
        feed_path,
        *subjects_args,
        single_batch_store.root,
        options,
        snapshot_clock,
    ).awaitTermination()
    assert_same_rows(site.store.quarantine.read(), single_batch_store.quarantine.read())


def test_redelivered_response_does_not_overwrite_newer_response(spark, site):
    site.enrol(subject("a"))
    older_response = make_response("a", 1, group(at(0, 8), (1, 80, 0)))
    site.land(
        "feed",
        older_response,
        make_response("a", 2, group(at(0, 7), (1, 81, 0)), group(None, (1, 82, 0))),
    )
    feed_path = site.land("feed", older_response)
    args = (
        feed_path,
        site.subjects_path,
        site.store_path,
        site.stream_options(1),
        lambda: CLOCK,
    )

    stop_and_resume(lambda: ingest.stream_group_feed(spark, *args), "sync_markers")

    assert site.log("weight", "fetch_seq") == [(81.0, 2)]
    assert site.reasons() == ["undated"]


def test_streams_sharing_a_store_detect_replays_independently(spark, site):
    site.enrol(subject("a"))
    for stream, feed_path in (
        (
            ingest.stream_summary_feed,
            site.land("summary", summary_row("a", 1, 0, weight=80000)),
        ),
        (
            ingest.stream_group_feed,
            site.land("group", make_response("a", 1, group(at(0, 8), (1, 81, 0)))),
        ),
    ):
        options = StreamOptions(f"{feed_path}-checkpoint")
        stream(
            spark,
            feed_path,
            site.subjects_path,
            site.store_path,
            options,
            lambda: CLOCK,
        ).awaitTermination()
    assert site.log("weight") == [(80.0,), (81.0,)]


def test_batch_replayed_after_marker_commit_is_not_late_and_refreshes_daily_means(
    spark, site
):
    site.enrol(subject("a"))
    site.store_readings(reading("a", 0, 80.0))
    refresh_daily(spark, site.store_path)
    feed_path = site.land(
        "feed",
        make_response("a", 1, group(at(0, 8), (1, 82, 0)), group(at(1, 8), (1, 83, 0))),
    )
    args = (
        feed_path,
        site.subjects_path,
        site.store_path,
        site.stream_options(),
        lambda: CLOCK,
    )

    stop_and_resume(lambda: ingest.stream_group_feed(spark, *args), "daily")

    assert to_sorted_tuples(site.store.daily.read(), "date", "weight") == [
        (day(0), 81.0),
        (day(1), 83.0),
    ]
    assert site.reasons() == []


def test_entry_is_stored_exactly_once_despite_duplicates_and_replay(spark, site):
    site.land("entries", entry("a", 1, 0, 80.0), entry("a", 2, 0, 8.0))
    entries_path = site.land("entries", entry("a", 1, 0, 80.0), entry("a", 3, 0, 80.0))
    args = entries_path, site.store_path, site.stream_options(1), lambda: CLOCK

    stop_and_resume(lambda: ingest.stream_manual_entries(spark, *args), "quarantine")

    assert site.log("entry_seq", "doc_id") == [(1, "2025-07-24_1"), (3, "2025-07-24_2")]
    assert site.reasons() == ["weight_too_low"]


def test_daily_means_weight_readings_equally_across_batches(spark, site):
    site.land_readings(
        reading("a", 0, 80.0), reading("a", 0, 80.0, 2), reading("a", 9, 70.0)
    )
    log_path = site.land_readings(reading("a", 0, 83.0, 3))
    args = log_path, site.path("live"), site.stream_options(1)

    stop_and_resume(lambda: live_tables.stream_daily_means(spark, *args), "daily", 2)

    daily = LiveTables(spark, site.path("live")).daily
    assert to_sorted_tuples(daily.read(), "date", "weight", "readings") == [
        (day(0), 81.0, 3),
        (day(9), 70.0, 1),
    ]
    assert to_sorted_tuples(daily.written_after(1), "date") == [(day(0),)]


def test_stream_with_trigger_interval_keeps_processing_new_files(spark, site):
    log_path = site.land_readings(reading("a", 0, 80.0))
    options = StreamOptions(site.path("checkpoint"), "1 second")
    query = live_tables.stream_daily_means(spark, log_path, site.path("live"), options)
    try:
        query.processAllAvailable()
        site.land_readings(reading("a", 0, 82.0, 2))
        query.processAllAvailable()
    finally:
        query.stop()
    assert to_sorted_tuples(
        LiveTables(spark, site.path("live")).daily.read(), "weight"
    ) == [(81.0,)]


def test_late_reading_updates_start_weight_or_removes_subject(spark, site):
    site.enrol(subject("a"), subject("spoilt"))
    site.land_readings(reading("a", 5, 80.0), reading("spoilt", 5, 80.0))
    log_path = site.land_readings(
        reading("a", -1, 82.0), reading("spoilt", 5, math.inf, 2)
    )
    args = log_path, site.subjects_path, site.path("live"), site.stream_options(1)

    stop_and_resume(lambda: live_tables.stream_progress(spark, *args), "progress", 2)

    progress = LiveTables(spark, site.path("live")).progress.read()
    assert to_sorted_tuples(
        progress, "subject_id", "start_weight", "latest_weight"
    ) == [("a", 82.0, 80.0)]


def test_feed_health_deduplicates_payloads_across_batches(spark, site):
    # The truncated payload and the malformed line are synthetic.
    site.land("feed", summary_row("a", 1, 0, weight=80000), "not json")
    feed_path = site.land(
        "feed", summary_row("a", 1, 0, weight=80000), summary_row("a", 2, 0, "{")
    )
    args = feed_path, site.path("live"), site.stream_options(1)

    stop_and_resume(
        lambda: live_tables.stream_feed_health(spark, *args), "feed_health", 2
    )

    assert to_sorted_tuples(
        LiveTables(spark, site.path("live")).feed_health.read()
    ) == [(day(0), 2, 1, 0, 1, 0.5)]


def test_malformed_lines_are_counted_in_observed_metrics(spark, site):
    feed_path = site.land(
        "feed", summary_row("a", 1, 0, weight=80000), "a made-up line that is not JSON"
    )
    query = live_tables.stream_feed_health(
        spark, feed_path, site.path("live"), site.stream_options()
    )
    query.awaitTermination()
    assert tuple(query.recentProgress[0].observedMetrics["landed"]) == (2, 1)


def test_late_weighin_merges_two_sessions(spark, site):
    def make_weighin(minute, second, kilograms):
        return group(at(0, 8, minute, second), (1, kilograms, 0))

    site.land(
        "feed",
        make_response(
            "a",
            1,
            make_weighin(5, 0, 80),
            make_weighin(25, 0, 81),
            make_weighin(35, 1, 82),
        ),
    )
    feed_path = site.land(
        "feed", make_response("a", 2, make_weighin(15, 0, 79), make_weighin(25, 0, 81))
    )
    args = feed_path, site.path("live"), site.stream_options(1)

    stop_and_resume(
        lambda: live_tables.stream_weighin_sessions(spark, *args), "sessions", 2
    )

    assert to_sorted_tuples(
        LiveTables(spark, site.path("live")).sessions.read(), *WEIGHIN_SESSIONS.names
    ) == [
        ("a", at(0, 8, 5), at(0, 8, 25), 3, 79.0, 81.0),
        ("a", at(0, 8, 35, 1), at(0, 8, 35, 1), 1, 82.0, 82.0),
    ]


def test_refresh_signal_counts_each_write_and_subject_once(spark, site):
    site.enrol(subject("a"), subject("b"))
    site.land_readings(
        reading("a", 0, 80.0, ingested_at=at(3, 8)),
        reading("b", 1, 80.0, ingested_at=at(3, 8, 1)),
    )
    log_path = site.land_readings(reading("a", 2, None, ingested_at=at(3, 8, 29, 59)))
    args = log_path, site.subjects_path, site.path("live"), site.stream_options(1)

    stop_and_resume(
        lambda: live_tables.stream_refresh_signals(spark, *args), "signals", 2
    )

    assert live_tables.compact_live_tables(spark, site.path("live"))
    assert to_sorted_tuples(LiveTables(spark, site.path("live")).signals.read()) == [
        ("c", at(3, 8), 3, 2, day(0), day(2))
    ]
