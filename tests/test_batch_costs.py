"""Rows read by a 200-subject batch must not increase when history grows tenfold. Sequence numbers are per subject."""

import pytest
from scaletrend.jobs.imports import import_documents
from scaletrend.operators import bloom
from scaletrend.streaming import ingest, live_tables
from tests.builders import (
    CLOCK,
    at,
    day,
    entry,
    group,
    reading,
    make_response,
    subject,
    summary_row,
    to_sorted_tuples,
)

SUBJECT_INDICES = range(200)


def make_record_key(subject_idx: int, delivery_idx: int) -> tuple[str, int]:
    return f"s{subject_idx}", 7 * subject_idx + delivery_idx


@pytest.fixture
def site(site):
    site.enrol(*(subject(f"s{i}") for i in SUBJECT_INDICES))
    return site


def history(spark, num_deliveries: int):
    return spark.range(len(SUBJECT_INDICES) * num_deliveries).selectExpr(
        f"concat('s', id % {len(SUBJECT_INDICES)}) AS subject_id",
        f"7 * (id % {len(SUBJECT_INDICES)}) + id div {len(SUBJECT_INDICES)} AS number",
    )


def test_stream_keeps_one_state_row_per_subject_and_reads_no_history_for_new_fetches(
    spark, site, meter
):
    def land_fetches(*fetch_indices):
        rows = (
            summary_row(*make_record_key(i, fetch_idx), fetch_idx // 100, weight=80000)
            for i in SUBJECT_INDICES
            for fetch_idx in fetch_indices
        )
        return site.land("feed", *rows)

    def run_stream(*batches):
        feed_path = [land_fetches(*fetch_indices) for fetch_indices in batches][0]
        paths = feed_path, site.subjects_path, site.store_path
        query = ingest.stream_summary_feed(
            spark, *paths, site.stream_options(1), lambda: CLOCK
        )
        query.awaitTermination()
        return [
            progress.stateOperators[0].numRowsUpdated
            for progress in query.recentProgress
        ]

    with meter() as metrics:
        assert (
            run_stream(range(10), range(10, 100), [100]) == [len(SUBJECT_INDICES)] * 3
        )
    assert metrics.rows["fetches"] == metrics.rows["fetches_heads"] == 0
    assert site.store.fetches.read().count() == 101 * len(SUBJECT_INDICES)
    run_stream([5, 100])
    assert (
        site.store.scan_measurements().count() == 2 * len(SUBJECT_INDICES)
        and site.reasons() == []
    )


@pytest.mark.parametrize(
    ("max_words", "most_passing"), [(bloom.MAX_WORDS, 3_000), (50, 100_000)]
)
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, max_words, most_passing
):
    monkeypatch.setattr(bloom, "MAX_WORDS", max_words)
    passed_ids = {
        row.id
        for row in bloom.bloom_prefilter(
            spark.range(100_000), spark.range(2_000), 2_000
        ).collect()
    }
    assert passed_ids >= set(range(2_000)) and len(passed_ids) < most_passing


def test_live_progress_does_not_rescan_earlier_days(spark, site, meter):
    def run_stream(offsets):
        log_path = site.land_readings(
            *(
                reading(f"s{i}", n, 80.0 - n / 10)
                for i in SUBJECT_INDICES
                for n in offsets
            )
        )
        paths = log_path, site.subjects_path, site.path("live")
        live_tables.stream_progress(
            spark, *paths, site.stream_options()
        ).awaitTermination()

    run_stream(range(100))
    with meter() as metrics:
        run_stream([100])
    assert metrics.rows.total() < 20 * len(SUBJECT_INDICES)
    progress_df = live_tables.LiveTables(spark, site.path("live")).progress.read()
    assert to_sorted_tuples(progress_df, "start_weight", "latest_weight") == [
        (80.0, 70.0)
    ] * len(SUBJECT_INDICES)


def test_live_sessions_read_only_days_adjacent_to_batch(spark, site, meter):
    def run_stream(fetch_idx, timestamps):
        responses = (
            make_response(
                *make_record_key(i, fetch_idx),
                *(group(ts, (1, 80, 0)) for ts in timestamps),
            )
            for i in SUBJECT_INDICES
        )
        feed_path = site.land("feed", *responses)
        live_tables.stream_weighin_sessions(
            spark, feed_path, site.path("live"), site.stream_options()
        ).awaitTermination()

    run_stream(1, [at(n, 8) for n in range(200)])
    live_tables.compact_live_tables(spark, site.path("live"))
    with meter() as metrics:
        run_stream(2, [at(199, 8, 10), at(200, 8)])
    assert 0 < metrics.rows["session_slots"] < 50 * len(
        SUBJECT_INDICES
    ) and 0 < metrics.rows["sessions"] < 50 * len(SUBJECT_INDICES)
    sessions_df = live_tables.LiveTables(spark, site.path("live")).sessions.read()
    assert to_sorted_tuples(sessions_df.groupBy("weighins").count()) == [
        (1, 200 * len(SUBJECT_INDICES)),
        (2, len(SUBJECT_INDICES)),
    ]


def test_live_signals_read_only_half_hour_windows_in_batch(spark, site, meter):
    def run_stream(timestamps):
        log_path = site.land_readings(
            *(
                reading(f"s{i}", 0, 80.0, ingested_at=ts)
                for i in SUBJECT_INDICES
                for ts in timestamps
            )
        )
        paths = log_path, site.subjects_path, site.path("live")
        live_tables.stream_refresh_signals(
            spark, *paths, site.stream_options()
        ).awaitTermination()

    run_stream([at(-n, hour) for n in range(10) for hour in range(20)])
    with meter() as metrics:
        run_stream([at(0, 19, 10)])
    assert 0 < metrics.rows["subject_writes"] < 50 * len(SUBJECT_INDICES)
    signals_df = live_tables.LiveTables(spark, site.path("live")).signals.read()
    assert to_sorted_tuples(signals_df.groupBy("writes").count()) == [
        (len(SUBJECT_INDICES), 199),
        (2 * len(SUBJECT_INDICES), 1),
    ]
