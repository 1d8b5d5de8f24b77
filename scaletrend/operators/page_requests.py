"""Reconstruct the options and displayed values for each progress page request."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_first,
    bool_and,
    coalesce,
    col,
    desc,
    floor,
    lit,
    struct,
    unix_micros,
    when,
)

from scaletrend.functions.dates import local_date, start_of_day
from scaletrend.operators.charts import (
    DAYS_AROUND_TODAY,
    DEFAULT_PRESET,
    GOAL_PERIOD,
    trend_and_target,
    weight_series,
    with_view_window,
    with_window_extrema,
)
from scaletrend.operators.daily import filter_finite_readings
from scaletrend.operators.goals import get_goal_period_days, build_subject_profiles
from scaletrend.operators.skew import find_hot_keys, adaptive_skew_join, salted_join
from scaletrend.operators.trends import LINEAR, LOWESS, trend_series, trendline

_VIEW_KEY = ["subject_id", "preset", "today"]

# Time bucket sizes in microseconds: 36,000 tenths of a second per hour, and 100,000 distinct timestamps per tenth.
_HOUR, _TENTH = 3_600_000_000, 100_000


def get_latest_trend_options(requests: DataFrame) -> DataFrame:
    """Return the trend options from each subject's latest request; null means the option was not set."""
    latest = F.max(struct("requested_at", "request_id", "trend_type", "show_trends"))
    return requests.groupBy("subject_id").agg(
        latest["trend_type"].alias("trend_type"),
        latest["show_trends"].alias("show_trends"),
    )


def build_requested_trends(
    requests: DataFrame, subjects: DataFrame, daily: DataFrame
) -> DataFrame:
    """Build each subject's trend and target lines from its latest options, defaulting to a visible LOWESS trend."""
    options = subjects.join(
        get_latest_trend_options(requests), "subject_id", "left"
    ).fillna({"show_trends": True})
    is_linear = col("trend_type").eqNullSafe(LINEAR)

    def build_lines(selected_subjects: DataFrame, method: str) -> DataFrame:
        series = trend_series(
            get_goal_period_days(selected_subjects, daily),
            bool_and("show_trends").alias("shown"),
        )
        return trend_and_target(trendline(series, method), col("shown"))

    return build_lines(options.filter(is_linear), LINEAR).unionByName(
        build_lines(options.filter(~is_linear), LOWESS)
    )


def compute_request_window_extrema(
    requests: DataFrame, subjects: DataFrame, daily: DataFrame
) -> DataFrame:
    """Compute each request's view window, its number of days with a weight, and the min and max values to display.

    The result is computed once per subject, day and preset, then joined back to the requests.
    """
    requested_preset = coalesce("time_range", lit(DEFAULT_PRESET))
    views = requests.select(
        "request_id",
        "subject_id",
        when(requested_preset.isin(*DAYS_AROUND_TODAY), requested_preset)
        .otherwise(GOAL_PERIOD)
        .alias("preset"),
        local_date(col("requested_at")).alias("today"),
    )
    profiles = build_subject_profiles(subjects, daily, weight_series())
    distinct_views = profiles.join(views.select(_VIEW_KEY).distinct(), "subject_id")
    view_extrema = with_window_extrema(
        with_view_window(distinct_views, col("today"))
    ).select(*_VIEW_KEY, "window_start", "window_end", "days", "lo", "hi")
    return adaptive_skew_join(views.distinct(), view_extrema, _VIEW_KEY).drop(
        *_VIEW_KEY
    )


def get_latest_weight_at_request(requests: DataFrame, log: DataFrame) -> DataFrame:
    """Return the latest day's mean weight for each request, using only readings ingested by the request time.

    A row without an ingestion time is treated as available from the start of its date. To keep a hot subject from
    landing in a single task, this as-of join runs as three successively finer cumulative scans over pre-aggregated
    totals. They compute the state at the start of each hour with a request, then at each such tenth of a second, then
    at each request timestamp. Each scan covers a bounded number of time buckets, and requests with the same timestamp
    share one result.
    """
    time_buckets = {
        "hour": floor(col("at") / _HOUR),
        "tenth": floor(col("at") / _TENTH),
    }
    distinct_requests = requests.select(
        "request_id", "subject_id", unix_micros("requested_at").alias("at")
    ).distinct()
    request_times = distinct_requests.drop("request_id").withColumns(time_buckets)
    available_at = unix_micros(
        coalesce("ingested_at", start_of_day(col("date")))
    ).alias("at")
    readings = filter_finite_readings(log).select(
        "subject_id",
        available_at,
        "date",
        col("weight").alias("total"),
        lit(1).alias("readings"),
    )
    readings = readings.withColumns(time_buckets)

    def aggregate_totals(df: DataFrame, *keys: str) -> DataFrame:
        return df.groupBy(*keys, "date").agg(
            *(F.sum(name).alias(name) for name in ("total", "readings"))
        )

    def compute_state(
        bucket_col: str,
        keys: list[str],
        df: DataFrame,
        initial_state: DataFrame | None,
        inclusive: bool,
    ) -> DataFrame:
        totals = aggregate_totals(df, *keys, bucket_col)
        if initial_state is not None:
            totals = totals.unionByName(initial_state, allowMissingColumns=True)
        order = [
            asc_nulls_first(bucket_col),
            asc("is_probe") if inclusive else desc("is_probe"),
        ]
        return _latest_day_so_far(
            totals, request_times.select(*keys, bucket_col).distinct(), keys, order
        )

    hour_key = ["subject_id", "hour"]
    tenth_key = ["subject_id", "hour", "tenth"]
    request_hour_totals = aggregate_totals(
        adaptive_skew_join(
            readings, request_times.select(hour_key).distinct(), hour_key, "semi"
        ),
        *tenth_key,
        "at",
    )
    hour_state = compute_state("hour", ["subject_id"], readings, None, inclusive=False)
    tenth_state = compute_state(
        "tenth", hour_key, request_hour_totals, hour_state, inclusive=False
    )
    request_state = compute_state(
        "at", tenth_key, request_hour_totals, tenth_state, inclusive=True
    )
    join_key = ["subject_id", "at"]
    return salted_join(
        distinct_requests,
        request_state,
        join_key,
        find_hot_keys(distinct_requests, join_key),
        ["request_id"],
    ).select(
        "request_id",
        "subject_id",
        col("date").alias("latest_date"),
        (col("total") / col("readings")).alias("latest_weight"),
        coalesce("readings", lit(0)).alias("readings"),
    )


def _latest_day_so_far(
    totals: DataFrame, probes: DataFrame, keys: list[str], order: list[Column]
) -> DataFrame:
    """For each probe row, return the latest ``date`` among the preceding totals and that date's running sums."""
    events = totals.withColumn("is_probe", lit(False)).unionByName(
        probes.withColumn("is_probe", lit(True)), allowMissingColumns=True
    )

    def cumulative(aggregate: Column, *partition_cols: str) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(order)
        return aggregate.over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )

    def sum_for_latest_date(col_name: str) -> Column:
        return cumulative(
            F.sum(when(col("date") == col("latest"), col(col_name))), *keys, "latest"
        )

    return (
        events.withColumn("latest", cumulative(F.max("date"), *keys))
        .withColumns(
            {name: sum_for_latest_date(name) for name in ("total", "readings")}
        )
        .filter("is_probe")
        .select(*probes.columns, col("latest").alias("date"), "total", "readings")
    )
