"""Daily means maintained incrementally through additions and retractions must match a full rebuild."""

import math
from random import Random

from scaletrend import schemas
from scaletrend.jobs.daily import refresh_daily
from scaletrend.operators.daily import daily_means
from scaletrend.operators.day_sums import aggregate_daily_sums
from tests.builders import at, day, reading, to_sorted_tuples
from tests.compare import assert_same_rows

VALUES = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    1e300,
    1e10,
    0.0,
    -3.7,
    *(70 + n / 7 for n in range(24)),
]
TIMES = [None, at(1), at(2), at(3)]


def test_random_appends_and_corrections_are_bit_identical_to_full_rebuild(spark, site):
    rng = Random(0)

    def make_random_readings(seqs, sample_fraction, vary_dates=False):
        return [
            reading(
                f"s{subject_idx}",
                offset,
                rng.choice(VALUES),
                seq,
                body_fat=rng.choice(VALUES),
            )
            | {
                "ingested_at": rng.choice(TIMES),
                "date": rng.choice(
                    [day(offset), *[None, day(0), day(40)] * vary_dates]
                ),
            }
            for subject_idx in range(150)
            for offset in (0, 1)
            for seq in seqs
            if rng.random() < sample_fraction
        ]

    site.store_readings(*make_random_readings([1, 2], 0.7))
    refresh_daily(spark, site.store_path)
    for seq in (3, 4):
        site.store_readings(*make_random_readings([seq], 0.3))
        for _ in range(2):
            site.correct_readings(
                *make_random_readings(range(1, seq + 1), 0.2, vary_dates=True)
            )
        refresh_daily(spark, site.store_path)
        daily_df = site.store.daily.read().select(schemas.DAILY.names)
        measurements_df = site.store.scan_measurements()
        assert_same_rows(daily_df, daily_means(measurements_df))
        in_normal_range = "coalesce(greatest(weight, body_fat), 0) < 100"
        assert (
            daily_df.filter(in_normal_range)
            .exceptAll(aggregate_daily_sums(measurements_df).select(daily_df.columns))
            .isEmpty()
        )


def test_single_reading_stores_no_sums_but_counts_towards_later_mean(spark, site):
    site.store_readings(reading("a", 0, 80.1, body_fat=20.3))
    refresh_daily(spark, site.store_path)
    sum_columns = "weight_high", "weight_low", "body_fat_high", "body_fat_low"
    assert to_sorted_tuples(
        site.store.daily.read(), "weight", "body_fat", *sum_columns
    ) == [(80.1, 20.3, None, None, None, None)]

    site.store_readings(reading("a", 0, 70.7, 2, body_fat=None))
    refresh_daily(spark, site.store_path)
    assert to_sorted_tuples(site.store.daily.read(), "weight", "body_fat") == [
        ((80.1 + 70.7) / 2, 20.3)
    ]
