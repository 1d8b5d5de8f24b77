"""Tests for batch jobs that ingest landed files. The malformed lines, payloads and bodies are synthetic."""

from datetime import date

import pytest
from pytest import approx
from scaletrend.jobs.daily import refresh_daily
from scaletrend.jobs.imports import import_documents
from tests.builders import (
    Stopped,
    at,
    day,
    entry,
    group,
    reading,
    stop_before_commit,
    to_sorted_tuples,
)


def test_import_moves_row_across_months_and_recovers_from_interruption(spark, site):
    site.store_readings(reading("a", 0, 80.0, body_fat=20.0), reading("a", 1, 81.0))
    documents_path = site.land(
        "documents",
        {
            "subject_id": "a",
            "doc_id": "2025-07-24_1",
            "body": '{"date": "2025-09-01", "weight": 79}',
        },
        {
            "subject_id": "a",
            "doc_id": "2025-07-25_1",
            "body": '{"date": "2025-09-31", "weight": 1}',
        },
    )
    log_before = site.log()
    with stop_before_commit("measurements"), pytest.raises(Stopped):
        import_documents(spark, documents_path, site.store_path)
    assert site.log() == log_before
    for _ in range(2):
        import_documents(spark, documents_path, site.store_path)
        assert site.log("doc_id", "date", "weight", "body_fat") == [
            ("2025-07-24_1", date(2025, 9, 1), 79.0, None),
            ("2025-07-25_1", day(1), 81.0, None),
        ]
    rejected = to_sorted_tuples(site.store.quarantine.read(), "reason", "body")
    assert rejected == [("bad_date", '{"date": "2025-09-31", "weight": 1}')]
