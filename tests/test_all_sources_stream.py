"""Test the all-sources stream against a reference implementation that applies deliveries sequentially."""

from collections import defaultdict
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from scaletrend import Clock
from scaletrend.jobs.daily import refresh_daily
from scaletrend.operators.skew import HOT_ROWS_SETTING
from scaletrend.plans import streams
from scaletrend.streaming.ingest import stream_all_sources
from tests.builders import (
    LocalDeployment,
    at,
    day,
    entry,
    group,
    reading,
    make_response,
    stop_before_commit,
    subject,
    summary_row,
    write_snapshot,
)
from tests.compare import assert_same_rows
from tests.plain_deliveries import one_at_a_time


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Write a snapshot where all sources conflict on three dates and three weights, and the log has ID gaps and misdated rows."""
    rng, tables = Random(3), defaultdict(list)
    for subject_id in (f"s{n}" for n in range(300)):
        tables["subjects"].append(subject(subject_id))
        for offset, seq in rng.sample(
            [(d, n) for d in range(3) for n in (None, 1, 3, 4)], rng.randrange(9)
        ):
            reading_date = rng.choice([day(offset), day(offset), day(2), day(0), None])
            tables["measurements"].append(
                reading(
                    subject_id,
                    offset,
                    rng.choice([80.0, 81.0, 82.0]),
                    seq,
                    date=reading_date,
                )
            )
        for seq in range(rng.randrange(12)):
            offsets = [rng.randrange(min(seq // 2 + 1, 3)) for _ in range(3)]
            measure_groups = (
                group(at(offset, 8), (1, rng.randint(80, 82) * 10**5, -5))
                for offset in offsets[1:]
            )
            record_by_table = {
                "summary_feed": summary_row(
                    subject_id,
                    seq,
                    offsets[0],
                    weight=rng.randint(80, 82) * 1000,
                    bodyFat=seq,
                ),
                "group_feed": make_response(subject_id, seq, *measure_groups),
                "manual_entries": entry(
                    subject_id, seq, rng.randrange(3), rng.choice([80.0, 83.0])
                ),
            }
            for name, record in record_by_table.items():
                tables[name] += [record] * rng.choice([0, 0, 1, 2])
    return write_snapshot(tmp_path_factory.mktemp("crowded"), **tables)


def test_batch_matches_sequential_reference_for_skewed_and_normal_days(
    spark, crowded_dir, spark_settings
):
    with spark_settings({HOT_ROWS_SETTING: "8"}):
        assert_same_rows(
            streams.stream_all_sources(spark, crowded_dir), one_at_a_time(crowded_dir)
        )


def test_restart_after_failure_at_each_commit_matches_uninterrupted_run(
    spark, tmp_path
):
    def deploy(name):
        site = LocalDeployment(spark, tmp_path / name)
        site.enrol(subject("a"))
        site.store_readings(reading("a", 0, 80.0, None, source="group"))
        refresh_daily(spark, site.store_path)
        # The first summary duplicates a row that the batch later overwrites, and the second is future-dated.
        summaries = summary_row("a", 1, 0, weight=80000), summary_row(
            "a", 3, 7, weight=79000
        )
        input_dirs = (
            site.land("summary", *summaries, summary_row("a", 3, 0, weight=81000)),
            site.land("group", make_response("a", 2, group(at(0, 8), (1, 82, 0)))),
            site.land(
                "entries",
                entry("a", 2, 0, 86.0),
                entry("a", 4, None, 85.0),
                "a made-up bad line",
            ),
        )

        def run_stream(now):
            paths = *input_dirs, site.subjects_path, site.store_path
            stream_all_sources(
                spark, *paths, site.stream_options(), lambda: Clock(now)
            ).awaitTermination()

        return site, run_stream

    (baseline, run_baseline), (interrupted, run_interrupted) = deploy("smooth"), deploy(
        "stopped"
    )
    run_baseline(at(6))
    for days_later, table in enumerate(
        ["measurements", "quarantine", "fetches", "sync_markers", "daily"]
    ):
        with stop_before_commit(table), pytest.raises(
            StreamingQueryException, match="Stopped"
        ):
            run_interrupted(at(6 + days_later))
    run_interrupted(at(20))

    assert interrupted.log("weight") == [(81.0,), (82.0,), (85.0,), (86.0,)]
    for name in (
        "measurements",
        "quarantine",
        "fetches",
        "sync_markers",
        "daily_means",
    ):
        assert_same_rows(
            interrupted.store.tables()[name].read(),
            baseline.store.tables()[name].read(),
        )
