"""Test shuffle volume, output files and result correctness when a batch is too large to broadcast."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from scaletrend import schemas
from scaletrend.jobs.daily import refresh_daily
from scaletrend.jobs.erasure import erase_from
from scaletrend.jobs.imports import import_documents
from scaletrend.jobs.reconcile import reconcile_sync_run
from scaletrend.operators.log import scan_stored_days
from scaletrend.plans import ingest_sql, streams_sql
from scaletrend.plans.catalog import QUERIES
from scaletrend.plans.rehearsal import Sandbox
from tests.builders import (
    CLOCK,
    at,
    day,
    document,
    entry,
    group,
    reading,
    make_response,
    subject,
    summary_row,
    to_sorted_tuples,
)
from tests.compare import assert_same_rows, run_sql

SUBJECTS, DAYS = 500, 20
NUM_ROWS = SUBJECTS * DAYS


@pytest.fixture(autouse=True)
def every_batch_is_large(spark_settings):
    with spark_settings({"spark.scaletrend.minFilteredKeys": "1"}):
        yield


@pytest.fixture
def stocked(site):
    """Return a local deployment whose log has one reading per subject and day."""
    site.store_readings(
        *(
            reading(f"s{n}", offset, 80.0)
            for n in range(SUBJECTS)
            for offset in range(DAYS)
        )
    )
    return site


def test_scan_stored_days_shuffles_few_unrelated_rows(stocked, meter):
    log = stocked.store.scan_measurements()
    with meter() as usage:
        actual = to_sorted_tuples(
            scan_stored_days(log, log.filter("subject_id = 's7'")), "subject_id", "date"
        )
    assert actual == [("s7", day(offset)) for offset in range(DAYS)]
    assert usage.shuffled < NUM_ROWS / 10


def test_sandbox_lands_gzipped_files(spark, awkward_dir):
    landed_df = spark.read.text(Sandbox(spark, awkward_dir).land("summary_feed"))
    assert {Path(file).suffix for file in landed_df.inputFiles()} == {".gz"}
    assert (
        landed_df.count()
        == spark.read.parquet(f"{awkward_dir}/summary_feed.parquet").count()
    )


def test_tables_use_zstd_compression(stocked):
    files = Path(stocked.store_path).rglob("*.parquet")
    assert {
        pq.read_metadata(file).row_group(0).column(0).compression for file in files
    } == {"ZSTD"}


def test_import_and_read_back_avoid_shuffling_unchanged_rows(spark, stocked, meter):
    documents_path = stocked.land(
        "documents", *(document("s7", f"{day(n)}_1", n, 70.0) for n in range(DAYS))
    )
    with meter() as usage:
        import_documents(spark, documents_path, stocked.store_path)
        weights = stocked.log("weight")
    assert weights == [(70.0,)] * DAYS + [(80.0,)] * (NUM_ROWS - DAYS)
    assert usage.shuffled < NUM_ROWS / 5


def test_daily_means_are_built_in_one_shuffle(spark, stocked, meter):
    with meter() as usage:
        daily = refresh_daily(spark, stocked.store_path)
    assert to_sorted_tuples(daily, "subject_id", "date", "weight") == stocked.log(
        "subject_id", "date", "weight"
    )
    assert usage.shuffled == NUM_ROWS


def test_refresh_with_recomputation_shuffles_few_unchanged_rows(spark, stocked, meter):
    stocked.store_readings(*(reading("s7", offset, 1e300, 2) for offset in range(DAYS)))
    refresh_daily(spark, stocked.store_path)
    stocked.correct_readings(
        *(reading("s7", offset, 70.0, 2) for offset in range(DAYS))
    )
    with meter() as usage:
        changes = refresh_daily(spark, stocked.store_path)
    assert to_sorted_tuples(changes, "subject_id", "weight") == [("s7", 75.0)] * DAYS
    assert usage.shuffled < NUM_ROWS / 5


def test_erasure_avoids_shuffling_open_accounts(spark, stocked, meter):
    with meter() as usage:
        erase_from(
            stocked.store.measurements,
            "measurements",
            spark.sql("SELECT 's7' AS subject_id"),
        )
    assert stocked.log("subject_id") == sorted(
        [(f"s{n}",) for n in range(SUBJECTS) if n != 7] * DAYS
    )
    assert usage.shuffled < NUM_ROWS / 2


def test_reconciliation_shuffles_few_rows_outside_delivered_days(spark, stocked, meter):
    stocked.enrol(subject("s7"))
    refresh_daily(spark, stocked.store_path)
    input_paths = (
        stocked.land(
            "summary",
            *(summary_row("s7", 1, offset, weight=81000) for offset in range(6)),
        ),
        stocked.land(
            "group",
            make_response(
                "s7", 1, *(group(at(offset), (1, 82, 0)) for offset in range(6))
            ),
        ),
        stocked.land("entries", entry("s7", 1, 1, 85.0)),
    )
    with meter() as usage:
        report = reconcile_sync_run(
            spark, *input_paths, stocked.subjects_path, stocked.store_path, CLOCK
        )
    assert to_sorted_tuples(report, "source", "inserted") == [
        ("group", 6),
        ("manual", 1),
        ("summary", 6),
    ]
    assert usage.shuffled < NUM_ROWS / 4


@pytest.mark.parametrize(
    ("name", "sql"),
    [("stream_group_sync", streams_sql), ("screen_closed_accounts", ingest_sql)],
)
def test_filtered_plans_match_sql(spark, awkward_dir, name, sql):
    assert_same_rows(
        QUERIES[name](spark, awkward_dir).toArrow(),
        run_sql(getattr(sql, name.upper()), awkward_dir),
        1e-9,
    )
