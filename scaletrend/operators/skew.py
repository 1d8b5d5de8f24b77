"""Exact joins, running totals, ranks and medians for skewed groups that are too large for one task.

A kiosk scale or an open competition can account for a third of a table, so subject, subject-day and
competition are all unsafe partition keys for raw rows.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    isnotnull,
    last,
    least,
    lit,
    log1p,
    max_by,
    pmod,
    rint,
    sequence,
    signum,
    sort_array,
    spark_partition_id,
    when,
    xxhash64,
)

from scaletrend.functions.numbers import sorted_median
from scaletrend.sources.scratch import materialize

Transform = Callable[[DataFrame], DataFrame]

# Default row count above which a key is hot. Override it per session with the config key below.
HOT_ROWS = 50_000
HOT_ROWS_SETTING = "spark.scaletrend.hotRows"

_MAX_HOT_KEYS = 100_000
_MAX_SALTS = 100_000
_BANDS_PER_E_FOLD = 1_024


class HotKeys(NamedTuple):
    """The ``key`` columns and a broadcast DataFrame of their hot ``values``, each with a split count (``_parts``)."""

    key: list[str]
    values: DataFrame


def compute_hot_key_splits(
    rows: DataFrame, keys: list[str], hot_rows: int | None = None
) -> DataFrame:
    """Return the keys with more than ``hot_rows`` rows and the number of splits (``_parts``) each needs.

    Only the 100,000 largest keys are returned, which bounds the data collected and broadcast. Any other key holds less
    than 1/100,000 of the rows, and the default plan produces the same result for it.
    """
    return _compute_splits_from_counts(rows.groupBy(keys).count(), keys, hot_rows)


def find_hot_keys(
    rows: DataFrame, keys: list[str], hot_rows: int | None = None
) -> HotKeys | None:
    """Return the hot keys (see :func:`compute_hot_key_splits`), or None if there are none. Counts the rows eagerly."""
    return find_hot_keys_from_counts(rows.groupBy(keys).count(), keys, hot_rows)


def find_hot_keys_from_counts(
    key_counts: DataFrame, keys: list[str], hot_rows: int | None = None
) -> HotKeys | None:
    """Like :func:`find_hot_keys`, but use a precomputed ``count`` per key."""
    splits = _compute_splits_from_counts(key_counts, keys, hot_rows).toArrow()
    return (
        HotKeys(keys, broadcast(key_counts.sparkSession.createDataFrame(splits)))
        if splits.num_rows
        else None
    )


def _compute_splits_from_counts(
    key_counts: DataFrame, keys: list[str], hot_rows: int | None
) -> DataFrame:
    hot_rows = hot_rows or int(
        key_counts.sparkSession.conf.get(HOT_ROWS_SETTING, str(HOT_ROWS))
    )
    num_splits = least(ceil(col("count") / hot_rows), lit(_MAX_SALTS)).alias("_parts")
    return (
        key_counts.filter(col("count") > hot_rows)
        .orderBy(desc("count"))
        .limit(_MAX_HOT_KEYS)
        .select(*keys, num_splits)
    )


def apply_by_skew(
    rows: DataFrame, hot_keys: HotKeys | None, default: Transform, spread: Transform
) -> DataFrame:
    """Apply the skew-safe ``spread`` transform to rows with hot keys, and the cheaper ``default`` to the rest."""
    if hot_keys is None:
        return default(rows)
    return default(rows.join(hot_keys.values, hot_keys.key, "anti")).unionByName(
        spread(rows.join(hot_keys.values, hot_keys.key, "semi"))
    )


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: list[str],
    hot_keys: HotKeys | None,
    salt_by: list[str],
    how: str = "inner",
) -> DataFrame:
    """Join ``rows`` to a ``lookup`` with one row per key, salting ``hot_keys`` to distribute them across tasks.

    Only the lookup rows for hot keys are replicated. ``salt_by`` lists id columns that distinguish rows within a key;
    unlike a random number or a computed mean, they keep the salt deterministic across task retries.
    """
    if hot_keys is None:
        return rows.join(lookup, keys, how)
    num_salts = coalesce("_parts", lit(1))
    salted = rows.join(hot_keys.values, hot_keys.key, "left").withColumn(
        "_salt", pmod(xxhash64(*salt_by), num_salts)
    )
    replicated = lookup.join(hot_keys.values, hot_keys.key, "left").withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return (
        salted.drop("_parts")
        .join(replicated.drop("_parts"), [*keys, "_salt"], how)
        .drop("_salt")
    )


def adaptive_skew_join(
    rows: DataFrame, lookup: DataFrame, keys: list[str], how: str = "inner"
) -> DataFrame:
    """Join using adaptive query execution (AQE) to split hot keys, for when counting them would cost an extra pass.

    AQE splits a skewed join only if both sides come directly from a shuffle and no later step relies on that
    partitioning, which is not the case next to an aggregation on the same keys. Adding a hash of the keys to the
    join key gives the join its own shuffle.
    """
    key_hash = F.hash(*keys)
    return (
        rows.withColumn("_lane", key_hash)
        .join(lookup.withColumn("_lane", key_hash), ["_lane", *keys], how)
        .drop("_lane")
    )


def running_total(
    rows: DataFrame, keys: list[str], order: str, band: Column, amount: Column
) -> DataFrame:
    """Add ``running``, the cumulative sum of ``amount`` within each group, and the group's ``total``.

    ``order`` must be unique within a group, and the bucket expression ``band`` must be non-decreasing in ``order``.
    Each bucket is summed independently, so the group-wide window processes only one row per bucket.
    """
    bucketed = rows.withColumn("_band", band)
    group_window = Window.partitionBy(keys)
    cumulative_frame = (Window.unboundedPreceding, Window.currentRow)
    bucket_totals = bucketed.groupBy(*keys, "_band").agg(F.sum(amount).alias("_amount"))
    offsets = bucket_totals.select(
        *keys,
        "_band",
        (
            F.sum("_amount").over(
                group_window.orderBy("_band").rowsBetween(*cumulative_frame)
            )
            - col("_amount")
        ).alias("_offset"),
        F.sum("_amount").over(group_window).alias("total"),
    )
    bucket_window = (
        Window.partitionBy(*keys, "_band").orderBy(order).rowsBetween(*cumulative_frame)
    )
    return (
        bucketed.join(offsets, [*keys, "_band"])
        .withColumn("running", col("_offset") + F.sum(amount).over(bucket_window))
        .drop("_band", "_offset")
    )


def add_row_number(rows: DataFrame, keys: list[str], order: str) -> DataFrame:
    """Add ``nth``, the 1-based row number within each group, sorted by ``order``, which must be unique in the group."""
    numbered = running_total(
        _add_quantile_buckets(rows, keys, order), keys, order, col("_band"), lit(1)
    )
    return numbered.withColumnRenamed("running", "nth").drop("total")


def forward_fill(
    rows: DataFrame, keys: list[str], order: str, value: str, hot_keys: HotKeys | None
) -> DataFrame:
    """Fill each null ``value`` with the last preceding non-null value in its group."""

    def last_non_null(
        column: str,
        partition_cols: list[str],
        order_col: str,
        frame_end: int = Window.currentRow,
    ) -> Column:
        window = (
            Window.partitionBy(partition_cols)
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, frame_end)
        )
        return last(column, ignorenulls=True).over(window)

    def fill_by_bucket(hot_rows: DataFrame) -> DataFrame:
        bucketed = _add_quantile_buckets(hot_rows, keys, order)
        bucket_keys = [*keys, "_band"]
        last_values = bucketed.groupBy(bucket_keys).agg(
            max_by(value, when(isnotnull(value), col(order))).alias("_end")
        )
        carry_in = last_values.select(
            *bucket_keys,
            last_non_null("_end", keys, "_band", frame_end=-1).alias("_carried"),
        )
        filled = coalesce(last_non_null(value, bucket_keys, order), "_carried")
        return (
            bucketed.join(carry_in, bucket_keys)
            .withColumn(value, filled)
            .drop("_band", "_carried")
        )

    return apply_by_skew(
        rows,
        hot_keys,
        lambda df: df.withColumn(value, last_non_null(value, keys, order)),
        fill_by_bucket,
    )


def _add_quantile_buckets(rows: DataFrame, keys: list[str], order: str) -> DataFrame:
    """Add a bucket id, ``_band``, that is non-decreasing in ``order`` within each group.

    Range partitioning splits at the data's quantiles, so buckets are balanced for any distribution and there is at most
    one per shuffle partition. The result is materialized so that retried tasks see the same buckets.
    """
    return materialize(
        rows.repartitionByRange(*keys, order).withColumn("_band", spark_partition_id())
    )


def rank_descending(
    rows: DataFrame, keys: list[str], score: Column, hot_keys: HotKeys | None
) -> DataFrame:
    """Add ``place``, the rank by descending score: one plus the number of rows in the group with a higher score.

    ``hot_keys`` comes from :func:`find_hot_keys` and may be keyed on a subset of the ``keys`` columns.
    """

    def rank_with_window(scored: DataFrame) -> DataFrame:
        return scored.withColumn(
            "place", F.rank().over(Window.partitionBy(keys).orderBy(desc("_value")))
        )

    def rank_distributed(scored: DataFrame) -> DataFrame:
        # Materialize because scores become join keys, and a recomputed floating-point mean may differ in its last digit.
        scored = materialize(scored)
        rank = (col("total") - col("running") + 1).cast("int").alias("place")
        return adaptive_skew_join(
            scored,
            _cumulative_value_counts(scored, keys).select(*keys, "_value", rank),
            [*keys, "_value"],
        )

    return apply_by_skew(
        rows.withColumn("_value", score), hot_keys, rank_with_window, rank_distributed
    ).drop("_value")


def compute_small_group_median(
    rows: DataFrame, keys: list[str], value: str
) -> DataFrame:
    """Compute each group's ``median`` in a single shuffle. Use only for groups known to be small."""
    collected = rows.groupBy(keys).agg(sort_array(collect_list(value)).alias("_values"))
    return collected.select(*keys, sorted_median(col("_values")).alias("median"))


def compute_distributed_median(
    rows: DataFrame, keys: list[str], value: str
) -> DataFrame:
    """Compute the exact ``median`` of groups of any size, ignoring nulls and omitting all-null groups.

    For an even count, the two middle values are averaged.
    """
    values = rows.select(*keys, col(value).alias("_value")).filter(isnotnull("_value"))
    doubled_count = 2 * col("running")
    lower = F.min(when(doubled_count >= col("total"), col("_value")))
    upper = F.min(when(doubled_count > col("total"), col("_value")))
    return (
        _cumulative_value_counts(values, keys)
        .groupBy(keys)
        .agg(((lower + upper) / 2).alias("median"))
    )


def _cumulative_value_counts(values: DataFrame, keys: list[str]) -> DataFrame:
    """Return each distinct ``_value`` per group, with the cumulative (``running``) and ``total`` row counts."""
    value = col("_value")
    # Log-scale buckets handle values of any magnitude; the full range of doubles needs fewer than 1.5 million buckets.
    bucket = rint(signum(value) * log1p(F.abs(value)) * _BANDS_PER_E_FOLD)
    return running_total(
        values.groupBy(*keys, "_value").count(), keys, "_value", bucket, col("count")
    )
