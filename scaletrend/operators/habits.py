"""Per-subject metrics over the goal period: weigh-in adherence, monthly loss rate and body composition."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    col,
    count,
    datediff,
    greatest,
    lag,
    least,
    lit,
    max_by,
    min_by,
    row_number,
    trunc,
    try_divide,
    when,
)

from scaletrend.functions.numbers import TOLERANCE
from scaletrend.operators.daily import filter_finite_readings, subject_date_window
from scaletrend.schemas import DAY_KEY


def compute_weighin_adherence(
    subjects: DataFrame, log: DataFrame, today: date
) -> DataFrame:
    """Compute the fraction of elapsed days on which each subject weighed in, and its longest streak and gap."""
    elapsed_days = datediff(least("end_date", lit(today)), "start_date") + 1
    periods = subjects.select(
        "subject_id", "start_date", greatest(elapsed_days, lit(0)).alias("elapsed_days")
    )
    day_no = datediff("date", "start_date") + 1
    prev_missed = lag("missed", 1, 0).over(
        Window.partitionBy("subject_id").orderBy("missed")
    )
    # Gaps and islands: the running count of missed days is constant within a streak and grows by each gap's length.
    streaks = (
        filter_finite_readings(log)
        .select(DAY_KEY)
        .distinct()
        .join(periods, "subject_id")
        .filter(day_no.between(1, col("elapsed_days")))
        .withColumn("missed", day_no - row_number().over(subject_date_window()))
        .groupBy("subject_id", "missed")
        .agg(count("*").cast("int").alias("length"))
        .withColumn("gap", col("missed") - prev_missed)
    )
    totals = streaks.groupBy("subject_id").agg(
        F.sum("length").cast("int").alias("weighed_days"),
        F.max("length").alias("longest_streak"),
        F.max("gap").alias("inner_gap"),
        F.max("missed").alias("missed"),
    )
    current_gap = col("elapsed_days") - col("weighed_days") - col("missed")
    return (
        periods.join(totals, "subject_id", "left")
        .fillna(0)
        .select(
            "subject_id",
            "elapsed_days",
            "weighed_days",
            try_divide("weighed_days", "elapsed_days").alias("adherence"),
            "longest_streak",
            greatest("inner_gap", current_gap).alias("longest_gap"),
            current_gap.alias("current_gap"),
        )
    )


def compute_monthly_loss_rate(points: DataFrame) -> DataFrame:
    """Compute each calendar month's mean weight, month-over-month loss rate, and whether it meets the target rate."""
    month_window = Window.partitionBy("subject_id").orderBy("month_start")
    is_consecutive = lag("month_start").over(month_window) == add_months(
        "month_start", -1
    )
    loss_rate = when(
        is_consecutive,
        1 - try_divide("mean_weight", lag("mean_weight").over(month_window)),
    )
    return (
        points.groupBy(
            "subject_id", "monthly_rate", trunc("date", "month").alias("month_start")
        )
        .agg(count("*").alias("days"), avg("weight").alias("mean_weight"))
        .withColumn("loss_rate", loss_rate)
        .withColumn("met_rate", col("loss_rate") >= col("monthly_rate") - TOLERANCE)
        .drop("monthly_rate")
    )


def compute_body_composition_change(points: DataFrame) -> DataFrame:
    """Compute the change in weight, fat mass and lean mass between a subject's first and last day with body fat."""
    weight = col("weight")
    fat_mass = weight * col("body_fat") / 100

    def net_change(mass: Column) -> Column:
        return max_by(mass, "date") - min_by(mass, "date")

    return (
        points.filter(col("body_fat").isNotNull())
        .groupBy("subject_id")
        .agg(
            count("*").alias("days"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            net_change(weight).alias("weight_change"),
            net_change(fat_mass).alias("fat_change"),
            net_change(weight - fat_mass).alias("lean_change"),
        )
        .filter(col("days") >= 2)
    )
