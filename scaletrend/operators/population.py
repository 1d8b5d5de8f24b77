"""Statistics across all subjects. Groups are few and very large, so all use mergeable partial aggregates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_if,
    date_add,
    date_format,
    datediff,
    explode,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    sequence,
    stack,
    trunc,
    when,
    xxhash64,
)

from scaletrend.functions.goal_line import goal_weight
from scaletrend.functions.numbers import TOLERANCE
from scaletrend.operators.daily import dated, filter_finite_readings
from scaletrend.operators.skew import compute_distributed_median

ROLLUP_TOTAL_LABEL = "all"

# 2^14 HLL registers give a standard error of 0.8%; a quantile accuracy of 1,000 gives a rank error of at most 0.1%.
_SKETCH_BITS = 14
_QUANTILE_ACCURACY = 1_000


def roll_up_cohorts(profiles: DataFrame) -> DataFrame:
    """Aggregate weight loss by start month and role, with a subtotal per month and a grand total."""
    group_key = ["cohort", "member_role"]
    cohort = date_format("start_date", "yyyy-MM")
    total_label = lit(ROLLUP_TOTAL_LABEL)
    role = when(col("is_anchor"), "anchor").otherwise("follower")
    latest_weight = col("latest_weight")
    # Medians are not additive, so each subject is replicated to all three rollup levels.
    members = profiles.select(
        stack(
            lit(3), cohort, role, cohort, total_label, total_label, total_label
        ).alias(*group_key),
        "subject_id",
        (col("start_weight") - latest_weight).alias("loss"),
        (latest_weight <= goal_weight() + TOLERANCE).alias("reached"),
    )
    grand_total = profiles.sparkSession.range(1, numPartitions=1).select(
        [total_label.alias(name) for name in group_key]
    )
    totals = (
        members.unionByName(grand_total, allowMissingColumns=True)
        .groupBy(group_key)
        .agg(
            count("subject_id").alias("members"),
            count("loss").alias("measured"),
            avg("loss").alias("mean_loss"),
            count_if("reached").alias("reached_goal"),
        )
    )
    return totals.join(
        compute_distributed_median(members, group_key, "loss"), group_key, "left"
    ).select(
        *group_key,
        "members",
        "measured",
        "mean_loss",
        col("median").alias("median_loss"),
        "reached_goal",
    )


def estimate_active_subjects(log: DataFrame) -> DataFrame:
    """Estimate the distinct subjects that weighed in on each day, and over that day plus the previous 14 and 30 days.

    The log is scanned once to build one HyperLogLog sketch per day; the rolling counts merge those sketches.
    """
    sketches = (
        filter_finite_readings(log)
        .groupBy(col("date").alias("day"))
        .agg(
            count("*").alias("rows"),
            hll_sketch_agg(xxhash64("subject_id"), _SKETCH_BITS).alias("sketch"),
        )
    )
    age = col("age")

    def estimate_active(lookback_days: int) -> Column:
        return hll_sketch_estimate(
            hll_union_agg(when(age <= lookback_days, col("sketch")))
        )

    return (
        sketches.withColumn("age", explode(sequence(lit(0), lit(30))))
        .groupBy(date_add("day", age).alias("date"))
        .agg(
            F.sum(when(age == 0, col("rows"))).alias("readings"),
            estimate_active(0).alias("active_1"),
            estimate_active(14).alias("active_14"),
            estimate_active(30).alias("active_30"),
        )
        .filter(col("readings").isNotNull())
    )


def estimate_loss_quantiles(points: DataFrame) -> DataFrame:
    """Estimate the 10th, 50th and 90th percentiles of percent weight loss for each week of the goal period."""
    start_weight = col("start_weight")
    quantiles = percentile_approx(
        100 * (start_weight - col("weight")) / start_weight,
        [0.1, 0.5, 0.9],
        _QUANTILE_ACCURACY,
    )
    return (
        points.filter(start_weight != 0)
        .groupBy(floor(datediff("date", "start_date") / 7).cast("int").alias("week_no"))
        .agg(
            count("*").alias("points"),
            quantiles[0].alias("p10"),
            quantiles[1].alias("p50"),
            quantiles[2].alias("p90"),
        )
    )


def find_heavy_writers(log: DataFrame, min_percent: float = 1.0) -> DataFrame:
    """Find the subjects that wrote at least ``min_percent`` of a month's rows.

    Map-side aggregation reduces a heavy writer to one row per task, so exact counts are cheap.
    """
    subject_counts = (
        dated(log)
        .groupBy(trunc("date", "month").alias("month_start"), "subject_id")
        .agg(count("*").alias("estimated_rows"))
    )
    # Safe to broadcast: one row per calendar month, regardless of log size.
    monthly_totals = broadcast(
        subject_counts.groupBy("month_start").agg(
            F.sum("estimated_rows").alias("month_rows")
        )
    )
    return (
        subject_counts.join(monthly_totals, "month_start")
        .filter(100 * col("estimated_rows") >= min_percent * col("month_rows"))
        .select("month_start", "subject_id", "month_rows", "estimated_rows")
    )
