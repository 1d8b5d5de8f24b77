"""Predict from the first four weeks of data whether a subject will reach their goal weight."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    exp,
    lit,
    max_by,
    median,
    try_divide,
    when,
)

from scaletrend.functions.goal_line import GOAL_SETTINGS, goal_weight
from scaletrend.functions.numbers import TOLERANCE, clamp, finite_or_null
from scaletrend.models.features import ridge_slope, is_typical_weight
from scaletrend.operators.goals import get_goal_period_days
from scaletrend.sources.scratch import materialize

EARLY_DAYS = 28
FINAL_DAYS = 14
MIN_EARLY_POINTS = 3
MIN_PERIOD_DAYS = 56

_FEATURE_COLUMNS = ["pace_so_far", "pace_needed"]
_MAX_PACE = 5.0


def predict_goal_success(
    subjects: DataFrame, daily: DataFrame, cutoff: date, today: date
) -> DataFrame:
    """Return the probability of success for each subject with a long enough goal period and enough early weights.

    Fits a logistic regression on the pace so far and the pace still needed. Periods that ended by ``cutoff`` form the
    ``train`` split, those that ended later are ``test``, and those without an outcome are ``open``.
    """
    features_df = materialize(_build_features(subjects, daily, cutoff, today))
    assembled_df = VectorAssembler(
        inputCols=_FEATURE_COLUMNS, outputCol="features"
    ).transform(features_df)
    train_df = assembled_df.filter(col("split") == "train").withColumn(
        "label", col("reached").cast("double")
    )
    n_train, n_positive = train_df.agg(count("*"), count_if("reached")).first()
    if 0 < n_positive < n_train:
        model = LogisticRegression(regParam=0.01, maxIter=50).fit(train_df)
        # Score manually: the model references its session, which is not serialisable once it has observed metrics.
        terms = (
            col(name) * float(coef)
            for name, coef in zip(_FEATURE_COLUMNS, model.coefficients, strict=True)
        )
        scored_df = features_df.withColumn(
            "probability", 1 / (1 + exp(-sum(terms, lit(model.intercept))))
        )
    else:
        # A classifier needs both classes, so fall back to the Laplace-smoothed success rate.
        scored_df = features_df.withColumn(
            "probability", lit((n_positive + 1) / (n_train + 2))
        )
    return scored_df.select("subject_id", "split", "reached", "probability")


def _build_features(
    subjects: DataFrame, daily: DataFrame, cutoff: date, today: date
) -> DataFrame:
    """Return one row per eligible subject. Only the ``reached`` label uses weights from after the early weeks."""
    day = datediff("date", "start_date")
    weight = col("weight")
    end_date = col("end_date")
    period_days = datediff(end_date, "start_date")
    early_weight = when(day < EARLY_DAYS, weight)
    is_typical = is_typical_weight(early_weight, col("usual"))
    period_stats = (
        get_goal_period_days(subjects.filter(period_days >= MIN_PERIOD_DAYS), daily)
        .withColumn(
            "usual", median(early_weight).over(Window.partitionBy("subject_id"))
        )
        .groupBy("subject_id", *GOAL_SETTINGS)
        .agg(
            count(early_weight).alias("early_points"),
            avg(when(is_typical, weight)).alias("early_level"),
            ridge_slope(weight, when(is_typical, day)).alias("early_slope"),
            max_by(weight, when(datediff(end_date, "date") < FINAL_DAYS, day)).alias(
                "final_weight"
            ),
        )
    )
    reached = when(end_date < today, col("final_weight") <= goal_weight() + TOLERANCE)
    return period_stats.filter(col("early_points") >= MIN_EARLY_POINTS).select(
        "subject_id",
        when(reached.isNull(), "open")
        .when(end_date <= cutoff, "train")
        .otherwise("test")
        .alias("split"),
        reached.alias("reached"),
        _normalise_pace(col("early_slope")).alias("pace_so_far"),
        _normalise_pace(
            (goal_weight() - col("early_level")) / (period_days - EARLY_DAYS / 2)
        ).alias("pace_needed"),
    )


def _normalise_pace(kg_per_day: Column) -> Column:
    """Convert kg per day to percent of the start weight per four weeks, clamped so that outliers do not dominate."""
    percent = finite_or_null(
        try_divide(100 * EARLY_DAYS * kg_per_day, col("start_weight"))
    )
    return coalesce(clamp(percent, -_MAX_PACE, _MAX_PACE), lit(0.0))
