"""Skew-handling plans, forced on by low thresholds, must return the same results as the default plans."""

from itertools import count, islice
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, spark_partition_id

from scaletrend import schemas
from scaletrend.models.shared_scales import cluster_account_weights
from scaletrend.operators import competitions, log, log_audits, page_requests, skew
from scaletrend.plans import audits_sql, competitions_sql, ingest, ingest_sql, inputs
from scaletrend.sources.snapshot import SNAPSHOT_CLOCK
from tests.builders import day, entry, make_df, reading, to_sorted_tuples
from tests.compare import assert_same_rows, get_executed_plan, run_sql

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame in which half of the rows share one key."""
    return spark.range(40_000, numPartitions=8).withColumn(
        "key", expr("if(id % 2 = 0, 0, id % 1000)")
    )


def test_salted_join_distributes_hot_key_evenly(spark, lopsided, spark_settings):
    lookup = spark.range(900).select(
        col("id").alias("key"), (col("id") + 1).alias("value")
    )
    with spark_settings({**NO_BROADCAST_CONF, "spark.sql.adaptive.enabled": "false"}):
        joined = skew.salted_join(
            lopsided,
            lookup,
            ["key"],
            skew.find_hot_keys(lopsided, ["key"], 100),
            ["id"],
            "left",
        )
        assert_same_rows(joined, lopsided.join(lookup, "key", "left"))
        assert (
            max(
                size
                for _, size in to_sorted_tuples(
                    joined.groupBy(spark_partition_id()).count()
                )
            )
            < 8_000
        )


def test_adaptive_skew_join_splits_partitions_between_aggregations_on_join_key(
    lopsided, spark_settings
):
    aggressive_skew_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    with spark_settings({**NO_BROADCAST_CONF, **aggressive_skew_conf}):
        lookup = lopsided.groupBy("key").agg(F.min("id").alias("least"))
        result = (
            skew.adaptive_skew_join(lopsided, lookup, ["key"])
            .groupBy("key")
            .agg(F.sum(col("id") - col("least")))
        )
        assert "skew=true" in get_executed_plan(result)


@pytest.mark.parametrize("hot_rows", [1, 40, 1_000])
def test_doc_ids_continue_from_stored_row_count_and_skip_existing_ids(
    spark, monkeypatch, hot_rows
):
    monkeypatch.setattr(log, "_NUMBERS_PER_BLOCK", 7)
    rng = Random(0)
    stored = [
        reading(
            "a",
            offset,
            80.0,
            number,
            date=rng.choice([day(offset)] * 4 + [day(0), None]),
        )
        for offset in range(5)
        for number in [*rng.sample(range(1, 60), offset * 10), 10**30]
    ]
    entries = [
        entry("a", seq, rng.randrange(6), 80.0)
        for seq in sorted(rng.sample(range(-50, 500), 90))
    ]
    expected = []
    for date in {row["date"] for row in entries}:
        candidate_ids = (
            f"{date}_{n}" for n in count(1 + sum(row["date"] == date for row in stored))
        )
        unused_ids = (
            doc_id
            for doc_id in candidate_ids
            if doc_id not in {row["doc_id"] for row in stored}
        )
        entry_seqs = [row["entry_seq"] for row in entries if row["date"] == date]
        expected += zip(entry_seqs, islice(unused_ids, len(entry_seqs)), strict=True)

    entries_df = make_df(spark, schemas.MANUAL_ENTRIES, entries)
    stored_days = log.scan_stored_days(make_df(spark, schemas.LOG, stored), entries_df)
    numbered = log.assign_doc_ids(
        entries_df,
        stored_days,
        "entry_seq",
        log.find_hot_days(entries_df, stored_days, hot_rows),
    )
    assert to_sorted_tuples(numbered, "entry_seq", "doc_id") == sorted(expected)


def test_add_row_number_splits_sparse_sequence_into_few_balanced_bands(
    spark, monkeypatch, spark_settings
):
    running_total, band_sizes = skew.running_total, []

    def running_total_spy(df, *args):
        band_sizes.extend(
            size for _, size in to_sorted_tuples(df.groupBy("_band").count())
        )
        return running_total(df, *args)

    monkeypatch.setattr(skew, "running_total", running_total_spy)
    df = spark.range(1, 40_001).select(
        "id", lit("hot").alias("key"), expr("id * id * 100000").alias("seq")
    )
    with spark_settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert (
            skew.add_row_number(df, ["key"], "seq").filter("nth = id").count() == 40_000
        )
    assert len(band_sizes) == 8 and max(band_sizes) < 8_000


def test_request_burst_within_one_hour_keeps_scan_groups_bounded(spark, monkeypatch):
    original_scan = page_requests._latest_day_so_far
    max_group_sizes = []

    def scan_spy(totals, probes, keys, order):
        max_group_sizes.append(
            probes.groupBy(keys).count().agg(F.max("count")).first()[0]
        )
        return original_scan(totals, probes, keys, order)

    monkeypatch.setattr(page_requests, "_latest_day_so_far", scan_spy)
    # A third of the requests share one timestamp; the rest arrive one per millisecond.
    requests = spark.range(180_000).selectExpr(
        "id AS request_id",
        "'kiosk' AS subject_id",
        "timestamp_millis(greatest(id - 60000, 0)) AS requested_at",
    )
    readings = spark.range(2).selectExpr(
        "'kiosk' AS subject_id",
        "DATE '1970-01-01' AS date",
        "80d + id AS weight",
        "timestamp_millis(id * 50) AS ingested_at",
    )
    result = page_requests.get_latest_weight_at_request(requests, readings)
    assert to_sorted_tuples(result.groupBy("latest_weight").count()) == [
        (80.0, 60_050),
        (80.5, 119_950),
    ]
    assert max(max_group_sizes) <= 1_200


@pytest.mark.parametrize(
    "name",
    [
        "sync_all_sources",
        "backfill_summary_feed",
        "materialize_daily",
        "erase_subjects",
    ],
)
def test_jobs_match_sql_when_most_keys_are_hot(
    spark, awkward_dir, spark_settings, name
):
    with spark_settings({skew.HOT_ROWS_SETTING: "2"}):
        result = getattr(ingest, name)(spark, awkward_dir)
        assert_same_rows(
            result, run_sql(getattr(ingest_sql, name.upper()), awkward_dir)
        )


def test_rankings_match_sql_for_hot_competitions(spark, data_dir):
    subjects = inputs.subjects(spark, data_dir)
    daily = inputs.daily(spark, data_dir)
    leaderboard = competitions.build_leaderboard(subjects, daily, hot_rows=3)
    standings = competitions.compute_daily_standings(
        subjects, daily, SNAPSHOT_CLOCK.today, hot_rows=3
    )
    assert_same_rows(
        leaderboard, run_sql(competitions_sql.COMPETITION_LEADERBOARD, data_dir)
    )
    assert_same_rows(standings, run_sql(competitions_sql.DAILY_STANDINGS, data_dir))


def test_median_based_outliers_match_sql_for_hot_days(spark, data_dir):
    outliers = log_audits.find_outlier_readings(inputs.log(spark, data_dir), hot_rows=1)
    assert_same_rows(outliers, run_sql(audits_sql.OUTLIER_READINGS, data_dir))


def test_clustering_matches_sql_for_accounts_with_many_distinct_weights(
    spark, data_dir
):
    clusters = cluster_account_weights(inputs.log(spark, data_dir), weights_per_task=50)
    assert_same_rows(clusters, run_sql(audits_sql.SPLIT_SHARED_ACCOUNTS, data_dir))
