"""The daily series: one row per subject and day, used as the input to nearly all analytics.

Readings are averaged by day first, with map-side partial aggregation. Even a hot subject then has at most
one row per calendar day, which makes per-subject windows and arrays safe downstream.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    coalesce,
    col,
    count,
    date_add,
    datediff,
    desc,
    isnull,
    last,
    lead,
    lit,
    row_number,
    struct,
    try_divide,
    unix_date,
    when,
)

from scaletrend.functions.dates import date_spine
from scaletrend.functions.numbers import finite_mean, is_finite
from scaletrend.schemas import DAY_KEY


def subject_date_window() -> WindowSpec:
    """Return a window partitioned by subject and ordered by ascending date."""
    return Window.partitionBy("subject_id").orderBy("date")


def calendar_window(start_offset: int, end_offset: int) -> WindowSpec:
    """Return a per-subject range window between two inclusive offsets, in calendar days, from the current row."""
    return (
        Window.partitionBy("subject_id")
        .orderBy(unix_date("date"))
        .rangeBetween(start_offset, end_offset)
    )


def dated(measurements: DataFrame) -> DataFrame:
    """Keep rows with a non-null ``subject_id`` and ``date``.

    Downstream joins imply both predicates. Applying them here keeps the scan identical in every branch of a plan,
    so that Spark reuses one shuffle instead of rescanning the log.
    """
    return measurements.filter(col("subject_id").isNotNull() & col("date").isNotNull())


def filter_finite_readings(measurements: DataFrame) -> DataFrame:
    return dated(measurements).filter(is_finite(col("weight")))


def drop_missing_weight(df: DataFrame) -> DataFrame:
    return df.filter(col("weight").isNotNull())


def daily_means(measurements: DataFrame) -> DataFrame:
    """Compute mean weight and body fat per subject and day, treating all sources equally. Supports streaming input.

    Each mean independently ignores nulls and NaN, and is null if not finite. Days without rows are not filled.
    """
    return (
        dated(measurements)
        .groupBy(DAY_KEY)
        .agg(
            finite_mean(col("weight")).alias("weight"),
            finite_mean(col("body_fat")).alias("body_fat"),
            count("*").alias("readings"),
            F.max("ingested_at").alias("last_ingested_at"),
        )
    )


def add_point_index(daily: DataFrame) -> DataFrame:
    """Add ``point_idx``, the zero-based index of each subject's rows in date order."""
    return daily.withColumn("point_idx", row_number().over(subject_date_window()) - 1)


def fill_gaps(daily: DataFrame) -> DataFrame:
    """Return every calendar day between a subject's first and last weight, linearly interpolating missing days."""
    segments = drop_missing_weight(daily).select(
        "subject_id",
        col("date").alias("from_date"),
        col("weight").alias("from_weight"),
        coalesce(
            datediff(lead("date").over(subject_date_window()), "date"), lit(1)
        ).alias("length"),
        lead("weight").over(subject_date_window()).alias("to_weight"),
    )
    start = col("from_date")
    length = col("length")
    is_observed = col("date") == start
    weight_delta = (
        (col("to_weight") - col("from_weight")) * datediff("date", start) / length
    )
    return segments.withColumn(
        "date", date_spine(start, date_add(start, length - 1))
    ).select(
        *DAY_KEY,
        (col("from_weight") + when(is_observed, 0.0).otherwise(weight_delta)).alias(
            "weight"
        ),
        is_observed.alias("observed"),
        when(is_observed, 0).otherwise(length - 1).alias("gap_days"),
    )


def interpolate_curve(daily: DataFrame, queries: DataFrame) -> DataFrame:
    """Add the interpolated ``weight`` at each query row's subject and ``date``, and whether it was ``observed``.

    Interpolation is linear between daily weights and constant beyond the first and last. Subjects without weights
    get null. Unioning the queries with the series takes a single shuffle and avoids a range join.
    """
    points = drop_missing_weight(daily).select(
        *DAY_KEY, struct("date", "weight").alias("point")
    )
    subject_window = Window.partitionBy("subject_id")
    is_query = isnull("point")

    def nearest_point(date_order: Column) -> Column:
        running_window = subject_window.orderBy(date_order, is_query).rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return last("point", ignorenulls=True).over(running_window)

    before = coalesce("before", "after")
    after = coalesce("after", "before")
    fraction = try_divide(
        datediff("date", before["date"]), datediff(after["date"], before["date"])
    )
    weight = before["weight"] + coalesce(fraction, lit(0.0)) * (
        after["weight"] - before["weight"]
    )
    return (
        queries.unionByName(points, allowMissingColumns=True)
        .withColumns(
            {"before": nearest_point(asc("date")), "after": nearest_point(desc("date"))}
        )
        .filter(is_query)
        .select(
            *queries.columns,
            weight.alias("weight"),
            before["date"].eqNullSafe(col("date")).alias("observed"),
        )
    )


def compute_rolling_weight_stats(daily: DataFrame) -> DataFrame:
    """Return each daily weight with rolling statistics over that day and the preceding 14 or 30 calendar days."""

    def rolling_agg(aggregate: Column, days: int, prefix: str) -> Column:
        return aggregate.over(calendar_window(-days, 0)).alias(f"{prefix}_{days}")

    return drop_missing_weight(daily).select(
        *DAY_KEY,
        "weight",
        rolling_agg(avg("weight"), 14, "mean"),
        rolling_agg(count("*"), 14, "days"),
        rolling_agg(avg("weight"), 30, "mean"),
        rolling_agg(count("*"), 30, "days"),
        rolling_agg(F.min("weight"), 30, "min"),
        rolling_agg(F.max("weight"), 30, "max"),
    )
