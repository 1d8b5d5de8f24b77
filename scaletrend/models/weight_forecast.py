"""Short-range weight forecasts with prediction intervals, pooled over all subjects.

Each subject's features are the level, slope and scatter of its last four weeks. Slope persistence, average
drift and the error distribution are estimated by backtesting on earlier forecast dates.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    date_add,
    datediff,
    explode,
    floor,
    greatest,
    lit,
    map_from_entries,
    max_by,
    median,
    percentile,
    regr_intercept,
    regr_slope,
    rint,
    sequence,
    struct,
    try_element_at,
    when,
)

from scaletrend.functions.numbers import clamp
from scaletrend.models.features import ridge_slope, is_typical_weight
from scaletrend.operators.daily import drop_missing_weight
from scaletrend.sources.scratch import materialize

HISTORY_DAYS = 28
MIN_HISTORY_POINTS = 3

_HALF_LIFE_DAYS = 4.0
# A prior of three pseudo-observations with a 0.4 kg deviation keeps the scatter of a short history away from zero.
_PRIOR_POINTS, _PRIOR_SCATTER = 3, 0.4
# Standardised errors are clamped to this magnitude and rounded to 0.01, which bounds the size of their histogram.
_MAX_ERROR = 100.0
_DEFAULT_ERROR_BOUNDS = (-2.0, 2.0)


def forecast_weights(
    daily: DataFrame, cutoff: date, horizon_days: int = 14, coverage: float = 0.8
) -> DataFrame:
    """Forecast the days after ``cutoff`` for every subject with enough recent weights.

    Weights after the cutoff are reported as ``actual`` but never used by the model. ``coverage`` is the target fraction
    of actual weights inside the prediction interval. The model is trained on the full history of all subjects.
    """
    features = materialize(_build_features(daily, cutoff, horizon_days))
    backtests = features.filter(col("replay") > 0).select(
        "*", explode("actuals").alias("ahead", "actual")
    )
    predicted = _fit_drift(backtests)
    lower_quantile, upper_quantile = _error_quantiles(
        backtests, (col("actual") - predicted) / col("scatter"), coverage
    )
    return (
        features.filter(col("replay") == 0)
        .withColumn("ahead", explode(sequence(lit(1), lit(horizon_days))))
        .select(
            "subject_id",
            date_add(lit(cutoff), "ahead").alias("date"),
            "last_weight",
            try_element_at("actuals", "ahead").alias("actual"),
            predicted.alias("predicted"),
            (predicted + min(lower_quantile, 0.0) * col("scatter")).alias(
                "lower_bound"
            ),
            (predicted + max(upper_quantile, 0.0) * col("scatter")).alias(
                "upper_bound"
            ),
        )
    )


def _build_features(daily: DataFrame, cutoff: date, horizon_days: int) -> DataFrame:
    """Build one row per subject and forecast origin, with its features and the actual weights that followed.

    ``replay`` n has its origin n horizons before the cutoff, so only replay 0 extends past the cutoff. Each day is
    exploded into just the few replays that cover its date, regardless of how old it is.
    """
    group_key = ["subject_id", "replay"]
    days_ahead = col("ahead")
    weight = col("weight")
    median_weight = col("usual")
    history_weight = when(days_ahead <= 0, weight)
    age_days = datediff(lit(cutoff), "date")
    first_replay = greatest(
        ceil((age_days + 1 - HISTORY_DAYS) / horizon_days), lit(0)
    ).cast("int")
    replay_days = (
        drop_missing_weight(daily)
        .filter(col("date") <= date_add(lit(cutoff), horizon_days))
        .withColumn(
            "replay",
            explode(
                sequence(first_replay, floor(age_days / horizon_days).cast("int") + 1)
            ),
        )
        .withColumn("ahead", col("replay") * horizon_days - age_days)
        .withColumn("usual", median(history_weight).over(Window.partitionBy(group_key)))
    )
    deviation = F.abs(history_weight - median_weight)
    inlier_day = when(is_typical_weight(history_weight, median_weight), days_ahead)
    decay = F.pow(2.0, inlier_day / _HALF_LIFE_DAYS)
    scatter = (F.sum(deviation) + _PRIOR_POINTS * _PRIOR_SCATTER) / (
        count(history_weight) + _PRIOR_POINTS
    )
    return (
        replay_days.groupBy(group_key)
        .agg(
            count(history_weight).alias("points"),
            max_by(weight, when(days_ahead <= 0, days_ahead)).alias("last_weight"),
            coalesce(F.sum(decay * weight) / F.sum(decay), F.max(median_weight)).alias(
                "level"
            ),
            coalesce(F.sum(decay * days_ahead) / F.sum(decay), lit(0.0)).alias(
                "level_day"
            ),
            ridge_slope(weight, inlier_day).alias("slope"),
            scatter.alias("scatter"),
            map_from_entries(
                collect_list(when(days_ahead > 0, struct(days_ahead, weight)))
            ).alias("actuals"),
        )
        .filter(col("points") >= MIN_HISTORY_POINTS)
    )


def _fit_drift(backtests: DataFrame) -> Column:
    """Regress the subsequent daily change on the historical slope and return the prediction expression."""
    level = col("level")
    lead_days = col("ahead") - col("level_day")
    change = col("actual") - level
    slope_coefficient, drift = (
        backtests.filter(is_typical_weight(col("actual"), level))
        .agg(
            regr_slope(change / lead_days, "slope"),
            regr_intercept(change / lead_days, "slope"),
        )
        .first()
    )
    return level + lead_days * (
        (drift or 0.0) + (slope_coefficient or 0.0) * col("slope")
    )


def _error_quantiles(
    backtests: DataFrame, error: Column, coverage: float
) -> tuple[float, float]:
    """Return the error quantiles that enclose ``coverage``, using a histogram so they do not depend on row order."""
    histogram = backtests.groupBy(
        (rint(100 * clamp(error, -_MAX_ERROR, _MAX_ERROR)) / 100).alias("error")
    ).count()
    tail = (1 - coverage) / 2
    bounds = histogram.agg(percentile("error", [tail, 1 - tail], col("count"))).first()[
        0
    ]
    return tuple(bounds or _DEFAULT_ERROR_BOUNDS)
