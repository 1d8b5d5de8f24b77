"""Start weights, goal curves and progress toward the goal."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    floor,
    inline,
    least,
    lit,
    max_by,
    min_by,
    sequence,
    struct,
    when,
)

from scaletrend.functions.dates import date_spine
from scaletrend.functions.goal_line import (
    goal_weight_on,
    goal_weight,
    has_goal_period,
    in_goal_period,
    pct_of_goal,
)
from scaletrend.functions.numbers import TOLERANCE, format_fixed_point
from scaletrend.operators.daily import (
    drop_missing_weight,
    subject_date_window,
    interpolate_curve,
)
from scaletrend.schemas import DAY_KEY


def build_subject_profiles(
    subjects: DataFrame, daily: DataFrame, *aggregates: Column
) -> DataFrame:
    """Return one row per subject with its settings, ``status``, and nearest and latest daily weights.

    ``start_weight`` is the configured value, falling back to the daily weight nearest the start date; ``origin``
    records which was used. Extra ``aggregates`` over the subject's daily rows and settings are computed in the same
    pass, and are null for a subject without rows.
    """
    weighed_date = when(col("weight").isNotNull(), col("date"))
    subject_stats = (
        daily.join(subjects, "subject_id")
        .groupBy("subject_id")
        .agg(
            count("*").alias("dated_days"),
            min_by("date", _distance_from_start()).alias("nearest_date"),
            min_by("weight", _distance_from_start()).alias("nearest_weight"),
            F.max(weighed_date).alias("latest_date"),
            max_by("weight", weighed_date).alias("latest_weight"),
            *aggregates,
        )
    )
    configured_weight = col("start_weight")
    nearest_weight = col("nearest_weight")
    start_weight = coalesce(configured_weight, nearest_weight)
    origin = (
        when(configured_weight.isNotNull(), "configured")
        .when(nearest_weight.isNotNull(), "nearest")
        .otherwise("none")
    )
    status = (
        when(col("dated_days").isNull(), "no_data")
        .when(start_weight.isNull(), "no_baseline")
        .otherwise("ok")
    )
    return subjects.join(subject_stats, "subject_id", "left").withColumns(
        {"start_weight": start_weight, "origin": origin, "status": status}
    )


def deciding_days(days: DataFrame) -> DataFrame:
    """Return the daily weights a subject's profile needs: the one nearest ``start_date``, if set, and the latest."""
    daily_weight = struct("date", "weight")
    nearest_and_latest = array(
        min_by(daily_weight, _distance_from_start()), max_by(daily_weight, "date")
    )
    selected = (
        drop_missing_weight(days)
        .groupBy("subject_id", "start_date")
        .agg(array_distinct(nearest_and_latest).alias("days"))
    )
    return selected.select("subject_id", "start_date", inline("days"))


def join_subject_days(subjects: DataFrame, daily: DataFrame) -> DataFrame:
    """Join each daily weight to its subject's settings and resolved ``start_weight``, dropping unknown subjects."""
    nearest_weight = min_by("weight", _distance_from_start()).over(
        Window.partitionBy("subject_id")
    )
    days = daily.join(subjects, "subject_id").withColumn(
        "start_weight", coalesce("start_weight", nearest_weight)
    )
    return drop_missing_weight(days)


def get_goal_period_days(subjects: DataFrame, daily: DataFrame) -> DataFrame:
    """Filter :func:`join_subject_days` to the goal period. The start weight may come from outside the period."""
    return join_subject_days(subjects, daily).filter(in_goal_period())


def _distance_from_start() -> Column:
    """Return a sort key ordering days with a weight by distance from the start date; ties go to the earlier day."""
    offset = datediff("date", "start_date").cast("long")
    return when(
        col("weight").isNotNull(), 2 * F.abs(offset) + (offset > 0).cast("long")
    )


def build_goal_curves(profiles: DataFrame) -> DataFrame:
    """Return the goal weight for each day of the goal period, for every subject with a start weight."""
    return (
        profiles.filter(col("start_weight").isNotNull())
        .withColumn("date", date_spine(col("start_date"), col("end_date")))
        .select(
            *DAY_KEY,
            datediff("date", "start_date").alias("point_idx"),
            goal_weight_on(col("date")).alias("goal_weight"),
        )
    )


def progress(profiles: DataFrame) -> DataFrame:
    """Compute each subject's progress toward its goal, using the latest weight even if it is after the goal period."""
    latest_weight = col("latest_weight")
    return profiles.select(
        "subject_id",
        "status",
        "start_weight",
        latest_weight,
        goal_weight().alias("goal_weight"),
        (col("start_weight") - latest_weight).alias("loss"),
        pct_of_goal(latest_weight).alias("pct_of_goal"),
    )


def format_progress_report(progress_rows: DataFrame) -> DataFrame:
    """Format four labels, such as ``2.4 kg (39.0% of goal)``, for each subject with a weight and a goal."""

    def format_kg(col_name: str) -> Column:
        return concat(format_fixed_point(col(col_name), 1), lit(" kg"))

    pct_label = concat(
        lit("("), format_fixed_point(col("pct_of_goal"), 1), lit("% of goal)")
    )
    return progress_rows.dropna(subset=["latest_weight", "goal_weight"]).select(
        "subject_id",
        format_kg("start_weight").alias("start_label"),
        format_kg("latest_weight").alias("latest_label"),
        concat_ws(" ", format_kg("loss"), pct_label).alias("loss_label"),
        format_kg("goal_weight").alias("goal_label"),
    )


def compute_goal_gaps(subjects: DataFrame, daily: DataFrame) -> DataFrame:
    """Compare each daily weight with the goal line, which is constant before and after the goal period."""
    day = col("date")
    goal = goal_weight_on(col("date"))
    phase = (
        when(day < col("start_date"), "before")
        .when(day > col("end_date"), "after")
        .otherwise("during")
    )
    return join_subject_days(subjects.filter(has_goal_period()), daily).select(
        *DAY_KEY,
        phase.alias("phase"),
        "weight",
        goal.alias("goal_weight"),
        (col("weight") - goal).alias("gap"),
    )


def compute_weekly_checkins(
    subjects: DataFrame, daily: DataFrame, today: date
) -> DataFrame:
    """Return each subject's interpolated weight and goal weight after every completed week of its goal period.

    Sampling the weight curve at fixed intervals makes subjects comparable even if they weigh in on different days.
    Weeks are numbered from 1. A subject with no weights still gets check-ins, with a null weight.
    """
    elapsed_days = datediff(least("end_date", lit(today)), "start_date")
    week_numbers = when(
        elapsed_days >= 7, sequence(lit(1), floor(elapsed_days / 7).cast("int"))
    )
    checkin_date = date_add("start_date", 7 * col("week_no"))
    checkins = (
        build_subject_profiles(subjects, daily)
        .withColumn("week_no", explode(week_numbers))
        .select(
            "subject_id",
            "week_no",
            checkin_date.alias("date"),
            goal_weight_on(checkin_date).alias("goal_weight"),
        )
    )
    return interpolate_curve(daily, checkins)


def find_on_track_streaks(subjects: DataFrame, daily: DataFrame) -> DataFrame:
    """Find streaks of daily weights at or below the goal line. Days without a weight do not end a streak."""
    goal = goal_weight_on(col("date"))
    weight = col("weight")
    on_track = weight <= goal + TOLERANCE
    return (
        get_goal_period_days(subjects, daily)
        .withColumn("misses_so_far", count_if(~on_track).over(subject_date_window()))
        .filter(on_track)
        .groupBy("subject_id", "misses_so_far")
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            count("*").alias("days"),
            F.max(goal - weight).alias("best_margin"),
        )
        .drop("misses_so_far")
    )
