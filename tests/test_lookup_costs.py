"""Data skipping tests: a lookup's tasks must read roughly one subject's or one day's worth of log rows."""

from pathlib import Path
from shutil import copytree

import duckdb
import pytest
from pyspark.sql.functions import col, lit

from scaletrend import Clock, schemas
from scaletrend.jobs.daily import materialize_daily, refresh_daily
from scaletrend.jobs.imports import import_documents, ingest_documents
from scaletrend.sources import table
from scaletrend.sources.layout import MAX_RANGES, compute_covering_ranges
from tests.builders import (
    START,
    LocalDeployment,
    at,
    day,
    epoch_day_range,
    document,
    entry,
    group,
    reading,
    subject,
    to_sorted_tuples,
)

SUBJECTS, DAYS = 6_000, 40
LOG_ROWS = SUBJECTS * DAYS
MONTH_ROWS = SUBJECTS * 31


@pytest.fixture(scope="module")
def filled_store(spark, tmp_path_factory) -> str:
    """Build a store with one 80 kg reading per subject and day from July 1, and return its path.

    One extra row is dated on the start day but has the doc ID of a later day.
    """
    site = LocalDeployment(spark, tmp_path_factory.mktemp("filled"))
    log = spark.range(LOG_ROWS).selectExpr(
        f"concat('s', id % {SUBJECTS}) AS subject_id",
        f"date_add(DATE '2025-07-01', int(id div {SUBJECTS})) AS date",
        "concat(date, '_1') AS doc_id",
        "80d AS weight",
    )
    site.store.measurements.replace(log.to(schemas.LOG))
    site.store_readings(reading("s7", 200, 70.0, date=START))
    refresh_daily(spark, site.store_path)
    return site.store_path


@pytest.fixture
def site(site, filled_store):
    copytree(filled_store, site.store_path)
    site.enrol(
        subject("s7", is_anchor=True),
        subject("s8"),
        subject("s9", competition_id="other"),
    )
    return site


def test_subject_lookup_reads_under_a_tenth_of_log(site, meter):
    site.correct_readings(reading("s7", 1, 79.0))
    with meter() as usage:
        weights = to_sorted_tuples(
            site.store.scan_measurements(["s7", *(f"s70{n:02}" for n in range(20))]),
            "weight",
        )
    assert weights == [(70.0,), (79.0,)] + [(80.0,)] * (DAYS - 1)
    assert 0 < usage.rows["measurements"] < LOG_ROWS / 10


def test_bloom_filters_skip_missing_subject_within_min_max_range(site, meter):
    parquet_glob = str(Path(site.store_path, "measurements", "*", "*", "*.parquet"))
    bloom_sql = "SELECT bool_and(bloom_filter_offset IS NOT NULL) FROM parquet_metadata(?) WHERE path_in_schema = ?"
    assert duckdb.execute(bloom_sql, [parquet_glob, "subject_id"]).fetchone() == (True,)
    with meter() as usage:
        assert not site.store.scan_measurements(["s300x"]).collect()
    assert usage.scans["measurements"] and usage.rows["measurements"] == 0


def test_date_lookup_skips_date_mismatched_rows_of_other_days(spark, site, meter):
    mismatched_df = spark.range(LOG_ROWS).selectExpr(
        "concat('s', id % 1000) AS subject_id",
        f"concat(date_add(DATE '{day(100)}', int(id div 1000)), '_9') AS doc_id",
        f"if(id % 2 = 0, NULL, date_add(DATE '{day(101)}', int(id div 1000))) AS date",
    )
    site.store.measurements.append(mismatched_df.to(schemas.LOG))
    with meter() as usage:
        actual = to_sorted_tuples(
            site.store.scan_dates(epoch_day_range(150, 150))
            .groupBy("doc_id", "date")
            .count()
        )
    target_doc_id = f"{day(150)}_9"
    assert actual == [
        (f"{day(149)}_9", day(150), 500),
        (target_doc_id, None, 500),
        (target_doc_id, day(151), 500),
    ]
    assert 0 < usage.rows["measurements"] < LOG_ROWS / 10


def test_date_lookup_returns_only_latest_version_of_repeatedly_redated_row(
    site, monkeypatch
):
    monkeypatch.setattr(table, "MAX_SEGMENTS", 2)
    site.store.measurements.compact()
    for offset in (300, 301, 302):
        site.correct_readings(reading("s7", 200, 70.0, date=day(offset)))
    lookups = {
        n: site.store.scan_dates(epoch_day_range(n, n)).filter("weight = 70")
        for n in (0, 200, 300, 301, 302)
    }
    actual = {offset: to_sorted_tuples(df, "date") for offset, df in lookups.items()}
    assert actual == {0: [], 200: [(day(302),)], 300: [], 301: [], 302: [(day(302),)]}


def test_import_upserts_rows_with_undated_or_max_date_doc_ids(spark, site):
    doc_ids = ["0001-01-01", "9999-12-31_1", "legacy"]
    site.store_readings(*(reading("odd", 0, 70.0, doc_id=doc_id) for doc_id in doc_ids))
    for folder, batch_ids in (("dated", doc_ids[:2]), ("other", doc_ids[2:])):
        ingest_documents(
            site.store,
            site.land(
                folder, *(document("odd", doc_id, 1, 71.0) for doc_id in batch_ids)
            ),
        )
    assert site.store.scan_dates(
        [*epoch_day_range(0, 0), 10**7], subject_ids=["odd"]
    ).isEmpty()
    assert to_sorted_tuples(
        site.store.scan_measurements(["odd"]), "doc_id", "weight"
    ) == [(doc_id, 71.0) for doc_id in doc_ids]


def test_refresh_reads_only_changed_log_rows(spark, site, meter):
    site.store_readings(reading("s1", 0, 82.0, 2, ingested_at=at(1)))
    ingest_documents(
        site.store, site.land("export", document("s2", f"{START}_1", 1, 70.0))
    )
    with meter() as usage:
        changes = refresh_daily(spark, site.store_path)
    assert usage.rows["measurements"] == 3
    expected = [("s1", START, 81), ("s2", START, None), ("s2", day(1), 75)]
    assert to_sorted_tuples(changes, "subject_id", "date", "weight") == expected


def test_forced_subject_refresh_prunes_partitions_and_includes_new_subjects(
    spark, site, meter
):
    site.store_readings(
        reading("early", 0, 60.0, ingested_at=at(0, 12, 5)), reading("s1", 400, 80.0)
    )
    materialize_daily(spark, site.store_path, site.path("cache"), Clock(at(0, 12)))
    site.store_readings(reading("new", -100, 90.0))
    forced = spark.range(1).select(lit("s7").alias("subject_id"))
    with meter() as usage:
        cache = materialize_daily(
            spark,
            site.store_path,
            site.path("cache"),
            Clock(at(0, 12, 10)),
            forced=forced,
        )
    rebuilt = cache.filter(col("refreshed_at") == at(0, 12, 10))
    assert to_sorted_tuples(rebuilt.groupBy("subject_id").count()) == [
        ("early", 1),
        ("new", 1),
        ("s7", DAYS),
    ]
    assert 0 < usage.rows["measurements"] < LOG_ROWS / 10
    assert any(
        "dynamicpruning" in scan["PartitionFilters"]
        for scan in usage.scans["measurements"]
    )


def test_covering_ranges_include_all_values_and_exclude_widest_gaps():
    assert compute_covering_ranges([]) == [] and compute_covering_ranges(
        [5, 3, 4, 9, 9]
    ) == [(3, 5), (9, 9)]
    squares = [n * n for n in range(100)]
    assert compute_covering_ranges(squares) == [
        (0, squares[-MAX_RANGES]),
        *((n, n) for n in squares[1 - MAX_RANGES :]),
    ]
