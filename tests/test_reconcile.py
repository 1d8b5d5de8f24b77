"""Tests for a scheduled run's reconciliation report and mismatch errors. The truncated payload is synthetic."""

import pytest
from pyspark.sql.functions import lit
from scaletrend.jobs.reconcile import ReconciliationError, reconcile_sync_run
from scaletrend.schemas import QUARANTINE
from scaletrend.sources.table import Table
from tests.builders import (
    CLOCK,
    at,
    entry,
    group,
    reading,
    make_response,
    subject,
    summary_row,
    to_sorted_tuples,
)


def test_report_counts_each_item_once_in_first_matching_column(spark, site):
    site.enrol(subject("a"))
    site.store_readings(
        reading("a", 0, 80.0, None, source="group"), reading("a", 1, 85.0, entry_seq=1)
    )
    new_summary = summary_row("a", 1, 1, weight=81000)
    summaries = [summary_row("a", 1, 0, weight=80000), new_summary, new_summary]
    summaries += [summary_row("a", 1, 2, "{}"), summary_row("a", 1, 3, "{")]
    groups = [
        group(at(offset, hour), (1, 82, 0)) for offset, hour in ((0, 8), (0, 9), (1, 8))
    ]
    input_paths = (
        site.land("summary", *summaries),
        site.land(
            "group",
            make_response("a", 1, *groups, group(at(2, 8)), None),
            make_response("unlisted", 1, *groups),
        ),
        site.land(
            "entries",
            entry("a", 1, 1, 85.0),
            entry("a", 2, 1, 86.0),
            entry("a", 3, 1, 8.6),
        ),
    )
    assert to_sorted_tuples(
        reconcile_sync_run(
            spark, *input_paths, site.subjects_path, site.store_path, CLOCK
        )
    ) == [
        ("a", "group", 5, 1, 1, 1, 1, 1),
        ("a", "manual", 3, 1, 0, 1, 0, 1),
        ("a", "summary", 4, 1, 1, 1, 0, 1),
        ("unlisted", "group", 3, 3, 0, 0, 0, 0),
    ]


@pytest.mark.parametrize(
    ("name", "fault", "message"),
    [
        ("measurements", lambda df: df.limit(0), '"in":"log".*"copies":0'),
        (
            "measurements",
            lambda df: df.union(df.withColumn("doc_id", lit("x"))),
            '"in":"log".*"copies":2',
        ),
        ("quarantine", lambda df: df.limit(0), '"in":"quarantine".*"copies":0'),
    ],
    ids=["lost", "doubled", "not quarantined"],
)
def test_faulty_write_raises_reconciliation_error(
    spark, site, monkeypatch, name, fault, message
):
    original_write = Table._write

    def faulty_write(table, df, *args, **kwargs):
        return original_write(
            table, fault(df) if table.path.endswith(name) else df, *args, **kwargs
        )

    monkeypatch.setattr(Table, "_write", faulty_write)
    site.enrol(subject("a"))
    (site.root / "nothing").mkdir()
    input_paths = *[site.path("nothing")] * 2, site.land(
        "entries", entry("a", 1, 0, 80.0), entry("a", 2, 0, 8.0)
    )
    with pytest.raises(ReconciliationError, match=message):
        reconcile_sync_run(
            spark, *input_paths, site.subjects_path, site.store_path, CLOCK
        )
    assert site.store.run_reports.version == 0


def test_run_skips_unrelated_quarantine_rows(spark, site, meter):
    existing_df = spark.range(10_000).selectExpr(
        "'manual' AS source", "'a' AS subject_id", "string(id) AS record_id"
    )
    site.store.quarantine.upsert(existing_df.to(QUARANTINE))
    site.enrol(subject("a"))
    (site.root / "nothing").mkdir()
    for delivery in ("first", "again"):
        input_paths = *[site.path("nothing")] * 2, site.land(
            delivery, entry("a", 1, 0, 8.0)
        )
        with meter() as usage:
            report = reconcile_sync_run(
                spark, *input_paths, site.subjects_path, site.store_path, CLOCK
            )
        assert to_sorted_tuples(report, "delivered", "rejected") == [(1, 1)]
        assert 0 < usage.rows["quarantine"] < existing_df.count() / 1_000
