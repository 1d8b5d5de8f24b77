"""Detect accounts whose scale is used by more than one person."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    avg,
    broadcast,
    col,
    collect_list,
    collect_set,
    dense_rank,
    exp,
    floor,
    inline,
    lit,
    log,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    unix_date,
    when,
)

from scaletrend.functions.numbers import TOLERANCE, is_finite
from scaletrend.functions.tracking import assign_person_ids
from scaletrend.operators.daily import filter_finite_readings
from scaletrend.operators.skew import apply_by_skew, find_hot_keys, adaptive_skew_join
from scaletrend.schemas import DAY_KEY, DOC_KEY
from scaletrend.sources.scratch import materialize

_MIN_SPREAD = 1e-6
# Covers the distinct weights that a scale with gram resolution can report between 0 and 250 kg.
_WEIGHTS_PER_TASK = 250_000
# A day's readings are grouped into log-scale bins about 0.5% wide, and each bin is tracked as a unit.
_BINS_PER_LOG_UNIT = 200


def cluster_account_weights(
    measurements: DataFrame,
    max_iterations: int = 20,
    weights_per_task: int = _WEIGHTS_PER_TASK,
) -> DataFrame:
    """Split each account's positive weights into a low and a high cluster using k-means with k=2.

    Centroids are initialised to the minimum and maximum, and fitted on a histogram of distinct weights. Accounts with
    at most ``weights_per_task`` distinct weights are fitted in a single row; the rest take one aggregation per iteration.
    """
    weight = col("weight")
    histogram = materialize(
        measurements.filter(is_finite(weight) & (weight > 0))
        .groupBy("subject_id", "weight")
        .count()
    )
    return apply_by_skew(
        histogram,
        find_hot_keys(histogram, ["subject_id"], weights_per_task),
        lambda bins: _two_means_in_row(bins, max_iterations),
        lambda bins: _two_means_distributed(materialize(bins), max_iterations),
    )


def _is_in_low_cluster(weight: Column, split: Column) -> Column:
    return weight <= (split["low_weight"] + split["high_weight"]) / 2 + TOLERANCE


def _make_split_struct(
    low_weight: Column, high_weight: Column, low_rows: Column, high_rows: Column
) -> Column:
    return struct(
        low_weight.alias("low_weight"),
        high_weight.alias("high_weight"),
        low_rows.cast("long").alias("low_rows"),
        high_rows.cast("long").alias("high_rows"),
    )


def _initial_splits(histogram: DataFrame, *aggregates: Column) -> DataFrame:
    """Return the initial ``split`` for each account whose weight range exceeds ``_MIN_SPREAD``."""
    initial_split = _make_split_struct(
        F.min("weight"), F.max("weight"), lit(0), lit(0)
    ).alias("split")
    spread = col("split.high_weight") - col("split.low_weight")
    return (
        histogram.groupBy("subject_id")
        .agg(initial_split, *aggregates)
        .filter(spread > _MIN_SPREAD)
    )


def _two_means_in_row(histogram: DataFrame, max_iterations: int) -> DataFrame:
    def update_centroids(split: Column) -> Column:
        def accumulate(acc: Column, entry: Column) -> Column:
            weight_sum = entry["weight"] * entry["count"]
            count = entry["count"]
            return when(
                _is_in_low_cluster(entry["weight"], split),
                array(acc[0] + weight_sum, acc[1], acc[2] + count, acc[3]),
            ).otherwise(array(acc[0], acc[1] + weight_sum, acc[2], acc[3] + count))

        def compute_centroids(acc: Column) -> Column:
            return _make_split_struct(
                try_divide(acc[0], acc[2]), try_divide(acc[1], acc[3]), acc[2], acc[3]
            )

        return aggregate("bars", lit([0.0] * 4), accumulate, compute_centroids)

    def run_iteration(last_two: Column, iteration: Column) -> Column:
        converged = (iteration > 1) & (
            last_two[0]["low_rows"] == last_two[1]["low_rows"]
        )
        return when(converged, last_two).otherwise(
            array(last_two[1], update_centroids(last_two[1]))
        )

    accounts = _initial_splits(
        histogram, collect_list(struct("weight", "count")).alias("bars")
    )
    last_two = aggregate(
        sequence(lit(1), lit(max_iterations)), array("split", "split"), run_iteration
    )
    return accounts.select("subject_id", inline(F.slice(last_two, 2, 1)))


def _two_means_distributed(histogram: DataFrame, max_iterations: int) -> DataFrame:
    """Run two-means for the accounts from :func:`find_hot_keys`. Their number is bounded, so a broadcast is safe."""
    is_low = _is_in_low_cluster(col("weight"), col("split"))
    count = col("count")
    low_rows, high_rows = (
        F.sum(when(in_cluster, count)) for in_cluster in (is_low, ~is_low)
    )
    low_sum, high_sum = (
        F.sum(when(in_cluster, col("weight") * count))
        for in_cluster in (is_low, ~is_low)
    )
    splits = _initial_splits(histogram)
    for _ in range(max_iterations):
        splits = materialize(
            histogram.join(broadcast(splits), "subject_id")
            .groupBy("subject_id")
            .agg(
                (low_rows != F.max("split.low_rows")).alias("moved"),
                _make_split_struct(
                    low_sum / low_rows, high_sum / high_rows, low_rows, high_rows
                ).alias("split"),
            )
        )
        if splits.filter("moved").isEmpty():
            break
    return splits.select("subject_id", "split.*")


def assign_readings_to_people(measurements: DataFrame, min_days: int = 3) -> DataFrame:
    """Assign every dated, positive reading to one of an unknown number of people who share its account.

    ``person_id`` numbers an account's people from 0 in order of first appearance. ``is_guest`` flags those seen on
    fewer than ``min_days`` days, and ``people`` counts the account's non-guests. Weight is the only feature, so people
    within about 4% of each other are indistinguishable; on a kiosk the IDs are effectively weight classes.

    A day's readings are pre-aggregated into 0.5% bins. The tracker's filters need only each bin's count and geometric
    mean, so every reading contributes to the result while the number of entries per account stays bounded.
    """
    bin_key = [*DAY_KEY, "cell"]
    readings = (
        filter_finite_readings(measurements)
        .filter(col("weight") > 0)
        .select(
            *DOC_KEY,
            "date",
            "weight",
            floor(log("weight") * _BINS_PER_LOG_UNIT).alias("cell"),
        )
    )
    bins = col("cells")
    epoch_days = transform(bins["date"], lambda day: unix_date(day))
    # Cast to decimal so that the sum does not depend on row order.
    geometric_mean = exp(avg(log("weight").cast("decimal(14, 9)")))
    person_window = Window.partitionBy("subject_id", "person_id")
    non_guest_ids = collect_set(when(~col("is_guest"), col("person_id")))
    assignments = (
        readings.groupBy(bin_key)
        .agg(geometric_mean.alias("mean"), F.count("*").alias("readings"))
        .groupBy("subject_id")
        .agg(
            sort_array(collect_list(struct("date", "cell", "mean", "readings"))).alias(
                "cells"
            )
        )
        .withColumn(
            "person_id", assign_person_ids(epoch_days, bins["mean"], bins["readings"])
        )
        .select("subject_id", inline(arrays_zip("cells", "person_id")))
        .select("subject_id", "cells.*", "person_id")
        .withColumn("nth_day", dense_rank().over(person_window.orderBy("date")))
        .select(
            *bin_key,
            "person_id",
            (F.max("nth_day").over(person_window) < min_days).alias("is_guest"),
        )
        .withColumn(
            "people", size(non_guest_ids.over(Window.partitionBy("subject_id")))
        )
    )
    assigned_readings = adaptive_skew_join(readings, assignments, bin_key)
    return assigned_readings.select(
        *DOC_KEY, "date", "weight", "person_id", "is_guest", "people"
    )
