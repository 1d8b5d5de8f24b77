from datetime import timedelta

import pytest

from scaletrend import Clock
from scaletrend.jobs.daily import materialize_daily, refresh_daily
from scaletrend.jobs.maintenance import compact_store
from scaletrend.operators.daily import daily_means
from scaletrend.schemas import DAILY
from scaletrend.sources import table
from tests.builders import (
    Stopped,
    at,
    day,
    reading,
    reading_series,
    stop_before_commit,
    to_sorted_tuples,
)
from tests.compare import assert_same_rows


def test_refresh_updates_only_changed_days_and_matches_full_rebuild(spark, site):
    site.store_readings(*reading_series("a", [0, 1, 2], [80, 81, 82]))
    refresh_daily(spark, site.store_path)
    site.correct_readings(reading("a", 0, 70.0, date=day(60)))
    site.store_readings(reading("a", 1, 83.0, 2))
    with stop_before_commit("daily"), pytest.raises(Stopped):
        refresh_daily(spark, site.store_path)

    assert to_sorted_tuples(
        refresh_daily(spark, site.store_path), "date", "action", "old_weight", "weight"
    ) == [
        (day(0), "delete", 80.0, None),
        (day(1), "update", 81.0, 82.0),
        (day(60), "insert", None, 70.0),
    ]
    assert_same_rows(
        site.store.daily.read().select(DAILY.names),
        daily_means(site.store.scan_measurements()),
    )
    assert refresh_daily(spark, site.store_path).isEmpty()


def test_refresh_stays_incremental_after_log_compaction(spark, site, monkeypatch):
    monkeypatch.setattr(table, "MAX_SEGMENTS", 1)
    site.store_readings(reading("a", 0, 80.0))
    refresh_daily(spark, site.store_path)
    site.store_readings(reading("a", 1, 81.0))
    assert to_sorted_tuples(
        refresh_daily(spark, site.store_path), "date", "weight"
    ) == [(day(1), 81.0)]


def test_compaction_leaves_daily_means_up_to_date(spark, site):
    site.store_readings(reading("a", 0, 80.0))
    refresh_daily(spark, site.store_path)
    site.store_readings(reading("a", 1, 81.0))
    compact_store(spark, site.store_path)
    assert refresh_daily(spark, site.store_path).isEmpty()
    assert to_sorted_tuples(site.store.daily.read(), "weight") == [(80.0,), (81.0,)]


def test_cached_rows_are_reused_until_stale_or_force_refreshed(spark, site):
    def materialize_at(minute, *forced_ids):
        forced_df = (
            spark.createDataFrame(
                [(subject_id,) for subject_id in forced_ids], "subject_id string"
            )
            if forced_ids
            else None
        )
        clock = Clock(at(0, 12, minute))
        cache_df = materialize_daily(
            spark,
            site.store_path,
            site.path("cache"),
            clock,
            timedelta(minutes=30),
            forced_df,
        )
        return [
            (*row, refreshed_at.minute)
            for *row, refreshed_at in to_sorted_tuples(
                cache_df, "subject_id", "weight", "refreshed_at"
            )
        ]

    later_readings = [
        reading(subject_id, 0, 82.0, 2, ingested_at=at(0, 12, 5))
        for subject_id in "abc"
    ]
    site.store_readings(reading("a", 0, 80.0), reading("b", 0, 80.0), *later_readings)
    assert materialize_at(0) == [("a", 80.0, 0), ("b", 80.0, 0)]
    assert materialize_at(29, "b") == [("a", 80.0, 0), ("b", 81.0, 29), ("c", 82.0, 29)]
    assert materialize_at(30) == [("a", 81.0, 30), ("b", 81.0, 29), ("c", 82.0, 29)]
