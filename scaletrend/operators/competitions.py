"""Competition summaries and rankings. An open competition may hold a large share of all subjects, causing skew."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    greatest,
    lag,
    last,
    lead,
    least,
    lit,
    when,
)

from scaletrend.functions.dates import date_spine
from scaletrend.functions.goal_line import in_goal_period, pct_of_goal
from scaletrend.functions.numbers import TOLERANCE
from scaletrend.operators.daily import subject_date_window
from scaletrend.operators.goals import join_subject_days, build_subject_profiles
from scaletrend.operators.skew import (
    find_hot_keys,
    adaptive_skew_join,
    rank_descending,
    salted_join,
)
from scaletrend.operators.trends import MIN_POINTS
from scaletrend.schemas import DAY_KEY

# Members whose scores are equal when rounded to this many decimals are tied.
_SCORE_DECIMALS = 6


def summarize_competitions(subjects: DataFrame, daily: DataFrame) -> DataFrame:
    """Return each competition's member counts by role and data status, and its reading count and date range."""
    profiles = build_subject_profiles(
        subjects,
        daily,
        count(when(in_goal_period(), col("weight"))).alias("points"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.sum("readings").alias("readings"),
    )
    return profiles.groupBy("competition_id").agg(
        count("*").alias("members"),
        count_if("is_anchor").alias("anchors"),
        count_if(col("status") == "no_data").alias("no_data"),
        count_if(col("status") == "no_baseline").alias("no_baseline"),
        count_if(col("points") >= MIN_POINTS).alias("with_trend"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        coalesce(F.sum("readings"), lit(0)).alias("readings"),
    )


def build_leaderboard(
    subjects: DataFrame, daily: DataFrame, hot_rows: int | None = None
) -> DataFrame:
    """Rank each competition's members by the percentage of their goal achieved at their latest weight."""
    key = ["competition_id"]
    score = col("pct_of_goal")
    scores = (
        build_subject_profiles(subjects, daily)
        .select(
            "subject_id", *key, pct_of_goal(col("latest_weight")).alias("pct_of_goal")
        )
        .filter(score.isNotNull())
    )
    hot_keys = find_hot_keys(subjects, key, hot_rows)
    ranked = rank_descending(scores, key, F.round(score, _SCORE_DECIMALS), hot_keys)
    competition_stats = scores.groupBy(key).agg(
        count("*").alias("ranked_members"), F.max(score).alias("best")
    )
    return salted_join(ranked, competition_stats, key, hot_keys, ["subject_id"]).select(
        "subject_id",
        *key,
        score,
        "place",
        "ranked_members",
        (col("best") - score).alias("behind_leader"),
    )


def compute_daily_standings(
    subjects: DataFrame, daily: DataFrame, today: date, hot_rows: int | None = None
) -> DataFrame:
    """Rank members on every elapsed day of the goal period, forward-filling each weight until the next one."""
    valid_until = least(
        date_sub(lead("date").over(subject_date_window()), 1),
        col("end_date"),
        lit(today),
    )
    scores = (
        join_subject_days(subjects, daily)
        .withColumns({"until": valid_until, "pct_of_goal": pct_of_goal(col("weight"))})
        .filter(col("pct_of_goal").isNotNull())
        .select(
            "subject_id",
            "competition_id",
            "weight",
            "pct_of_goal",
            date_spine(greatest("date", "start_date"), col("until")).alias("date"),
        )
    )
    hot_keys = find_hot_keys(subjects, ["competition_id"], hot_rows)
    ranked = rank_descending(
        scores,
        ["competition_id", "date"],
        F.round("pct_of_goal", _SCORE_DECIMALS),
        hot_keys,
    )
    places_gained = lag("place").over(subject_date_window()) - col("place")
    return ranked.select(
        *DAY_KEY,
        "competition_id",
        "weight",
        "pct_of_goal",
        "place",
        places_gained.alias("places_gained"),
    )


def compare_followers_to_anchor(subjects: DataFrame, daily: DataFrame) -> DataFrame:
    """Determine whether the follower or the anchor leads on each day that both weighed in.

    The follower's weight is scaled by the ratio of their start weights. If a competition has several anchors, the one
    with the smallest ID is used and the others are treated as followers.
    """
    anchors = subjects.filter("is_anchor")
    primary_anchors = anchors.groupBy("competition_id").agg(
        F.min("subject_id").alias("subject_id")
    )
    anchor_days = join_subject_days(
        anchors.join(primary_anchors, "subject_id", "semi"), daily
    ).select(
        "competition_id",
        "date",
        col("subject_id").alias("anchor_id"),
        col("start_weight").alias("anchor_start"),
        col("weight").alias("anchor_weight"),
    )
    member_days = join_subject_days(subjects, daily).filter(
        in_goal_period() & (col("start_weight") != 0)
    )
    follower_lead = col("anchor_weight") - col("scaled_weight")
    leader = when(follower_lead > TOLERANCE, "follower").when(
        follower_lead < -TOLERANCE, "anchor"
    )
    previous_leader = last(leader, ignorenulls=True).over(
        subject_date_window().rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        adaptive_skew_join(member_days, anchor_days, ["competition_id", "date"])
        .filter(col("subject_id") != col("anchor_id"))
        .withColumn(
            "scaled_weight", col("weight") * col("anchor_start") / col("start_weight")
        )
        .select(
            *DAY_KEY,
            "anchor_id",
            "scaled_weight",
            "anchor_weight",
            coalesce(leader, lit("tie")).alias("leader"),
            coalesce(leader != previous_leader, lit(False)).alias("lead_changed"),
        )
    )
