"""Data quality checks on the stored log: ids, marker drift, revisions, source agreement and outliers."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    concat,
    count,
    count_if,
    datediff,
    explode,
    lit,
    max_by,
    min_by,
    posexplode,
    size,
    sort_array,
    struct,
    when,
)

from scaletrend.functions.doc_ids import is_doc_id_for_date, numbered_doc_id
from scaletrend.functions.numbers import TOLERANCE, sorted_median
from scaletrend.operators.daily import calendar_window, dated, filter_finite_readings
from scaletrend.operators.skew import (
    apply_by_skew,
    compute_small_group_median,
    find_hot_keys,
    salted_join,
    compute_distributed_median,
)
from scaletrend.schemas import DAY_KEY, DOC_KEY, FEED_KEY, FEEDS, SUMMARY


def audit_doc_ids(log: DataFrame) -> DataFrame:
    """Find days that contain another day's ids, or whose next count-based id would overwrite an existing reading."""
    days = (
        dated(log)
        .groupBy(DAY_KEY)
        .agg(
            count("*").alias("stored_rows"),
            count_if(~is_doc_id_for_date(col("doc_id"), col("date"))).alias(
                "foreign_ids"
            ),
        )
        .withColumn("doc_id", numbered_doc_id(col("date"), col("stored_rows") + 1))
    )
    used_ids = log.filter(col("doc_id").contains("_")).select(
        *DOC_KEY, lit(True).alias("next_id_taken")
    )
    return (
        days.join(used_ids, DOC_KEY, "left")
        .fillna({"next_id_taken": False})
        .filter(col("next_id_taken") | (col("foreign_ids") > 0))
        .select(
            *DAY_KEY,
            "stored_rows",
            col("doc_id").alias("next_id"),
            "next_id_taken",
            "foreign_ids",
        )
    )


def compute_marker_drift(markers: DataFrame, log: DataFrame, today: date) -> DataFrame:
    """Compare each feed's marker with its latest stored date, to detect feeds that stall or skip data."""
    is_feed = col("source").isin(*FEEDS)
    latest_stored = (
        dated(log)
        .filter(is_feed)
        .groupBy(FEED_KEY)
        .agg(F.max("date").alias("stored_date"))
    )
    marker_date = col("last_date")
    stored_date = col("stored_date")
    status = (
        when(marker_date.isNull(), "no_marker")
        .when(stored_date.isNull(), "no_rows")
        .when(marker_date < stored_date, "behind")
        .when(marker_date > stored_date, "ahead")
        .otherwise("in_step")
    )
    return (
        markers.filter(is_feed)
        .join(latest_stored, FEED_KEY, "full")
        .select(
            *FEED_KEY,
            marker_date.alias("marker_date"),
            stored_date,
            status.alias("status"),
            datediff(lit(today), marker_date).alias("idle_days"),
        )
    )


def compute_source_agreement(log: DataFrame) -> DataFrame:
    """Compare daily mean weights for each subject and pair of sources, over the days present in both."""
    daily_means = (
        filter_finite_readings(log)
        .dropna(subset="source")
        .groupBy(*DAY_KEY, "source")
        .agg(avg("weight").alias("mean"))
    )
    # The collected array stays small: one element per source, not per reading.
    shared_days = (
        daily_means.groupBy(DAY_KEY)
        .agg(sort_array(collect_list(struct("source", "mean"))).alias("sources"))
        .filter(size("sources") > 1)
    )
    diff = col("a.mean") - col("b.mean")
    return (
        shared_days.select("*", posexplode("sources").alias("position", "a"))
        .withColumn(
            "b", explode(F.slice("sources", col("position") + 2, size("sources")))
        )
        .groupBy(
            "subject_id",
            col("a.source").alias("source_a"),
            col("b.source").alias("source_b"),
        )
        .agg(
            count("*").alias("shared_days"),
            avg(diff).alias("mean_diff"),
            avg(F.abs(diff)).alias("mean_abs_diff"),
            F.max(F.abs(diff)).alias("max_abs_diff"),
        )
    )


def find_summary_revisions(log: DataFrame) -> DataFrame:
    """Find days whose summary average was revised, with the daily mean before and after dropping stale versions."""
    weight = col("weight")
    is_summary = col("source").eqNullSafe(SUMMARY)
    write_order = when(is_summary, struct("ingested_at", "doc_id"))
    final_weight = max_by(weight, write_order)
    non_summary_sum = F.sum(when(is_summary, 0.0).otherwise(weight))
    return (
        filter_finite_readings(log)
        .groupBy(DAY_KEY)
        .agg(
            count_if(is_summary).alias("versions"),
            min_by(weight, write_order).alias("first_weight"),
            final_weight.alias("final_weight"),
            avg(weight).alias("mean_all"),
            ((non_summary_sum + final_weight) / (count_if(~is_summary) + 1)).alias(
                "mean_final"
            ),
        )
        .filter(col("versions") >= 2)
    )


def find_outlier_readings(
    log: DataFrame,
    radius_days: int = 7,
    min_days: int = 3,
    max_rel_deviation: float = 0.1,
    hot_rows: int | None = None,
) -> DataFrame:
    """Find readings that deviate by more than ``max_rel_deviation`` from the median of neighboring days' medians."""
    readings = filter_finite_readings(log).select(*DOC_KEY, "date", "weight")
    hot_keys = find_hot_keys(readings, DAY_KEY, hot_rows)
    daily_medians = apply_by_skew(
        readings,
        hot_keys,
        lambda df: compute_small_group_median(df, DAY_KEY, "weight"),
        lambda df: compute_distributed_median(df, DAY_KEY, "weight"),
    )

    def collect_medians(start_offset: int, end_offset: int) -> Column:
        return collect_list("median").over(calendar_window(start_offset, end_offset))

    neighbor_medians = sort_array(
        concat(collect_medians(-radius_days, -1), collect_medians(1, radius_days))
    )
    expected_weights = (
        daily_medians.withColumn("nearby", neighbor_medians)
        .select(
            *DAY_KEY,
            sorted_median(col("nearby")).alias("expected"),
            size("nearby").cast("long").alias("nearby_days"),
        )
        .filter(col("nearby_days") >= min_days)
    )
    expected = col("expected")
    return (
        salted_join(readings, expected_weights, DAY_KEY, hot_keys, ["doc_id"])
        .filter(
            F.abs(col("weight") - expected)
            > max_rel_deviation * F.abs(expected) + TOLERANCE
        )
        .select(*DOC_KEY, "date", "weight", "expected", "nearby_days")
    )
