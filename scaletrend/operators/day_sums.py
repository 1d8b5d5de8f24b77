"""Incremental daily means that support retractions by storing each day's underlying sums and counts.

Floating-point subtraction does not exactly undo addition, and an infinity cannot be subtracted at all. So infinities
are counted, and each finite value is split into a ``high`` multiple of 2^-16 and a ``low`` remainder. Both sums are
exact for values of ordinary magnitude, so a day's mean depends only on its current readings, not on its update history.

A sum is stored as null when it equals the corresponding part of the mean, as is always the case for a single reading.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    greatest,
    isnan,
    isnotnull,
    least,
    lit,
    struct,
    try_divide,
    when,
)

from scaletrend.functions.numbers import finite_or_null, is_finite
from scaletrend.operators.daily import dated
from scaletrend.schemas import DAILY_SUMS, DAY_KEY

_MEASURES = ("weight", "body_fat")
_QUANTIZATION_STEP = 2.0**-16
_MAX_REGULAR_MAGNITUDE = float(2**20)


def aggregate_daily_sums(
    measurements: DataFrame, partition_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute daily means with their sums and counts. ``partition_cols`` must be constant per subject and day."""
    sums = (F.sum(term).alias(name) for name, term in _terms().items())
    grouped = dated(measurements).groupBy(*DAY_KEY, *partition_cols)
    return _with_means(
        grouped.agg(*sums, F.max("ingested_at").alias("last_ingested_at"))
    )


def compute_daily_deltas(changes: DataFrame) -> DataFrame:
    """Aggregate added (``sign`` 1) and retracted (``sign`` -1) readings into a net delta per subject and day."""
    terms = _terms()
    ingested_at = col("ingested_at")
    sign = col("sign")
    is_oversized = (
        greatest(*(F.abs(finite_or_null(col(name))) for name in _MEASURES))
        > _MAX_REGULAR_MAGNITUDE
    )
    deltas_by_timestamp = (
        dated(changes)
        .groupBy(*DAY_KEY, ingested_at)
        .agg(
            *(F.sum(term * sign).alias(name) for name, term in terms.items()),
            count_if(is_oversized & (sign < 0)).alias("outsized"),
        )
    )
    return deltas_by_timestamp.groupBy(DAY_KEY).agg(
        *(F.sum(name).alias(name) for name in (*terms, "outsized")),
        F.max(when(col("timed") > 0, ingested_at)).alias("last_added"),
        F.max(when(col("timed") < 0, ingested_at)).alias("last_removed"),
        F.sum(least("timed", lit(0))).alias("timed_removed"),
    )


def apply_deltas(daily: DataFrame, deltas: DataFrame) -> DataFrame:
    """Return the changed days with ``deltas`` applied, plus ``old_weight``, the merge ``action`` and ``recount``.

    ``recount`` flags days that must be recomputed from their remaining readings: either a retracted value was large
    enough to cause precision loss in the sums, or the latest ingestion time was retracted and the new one is unknown.
    """
    # The semi join lets a small set of changed days filter the table before the shuffle.
    existing = daily.join(deltas, DAY_KEY, "semi").select(
        *DAY_KEY, struct(*DAILY_SUMS.names).alias("old")
    )
    old = col("old")
    latest_retracted = col("last_removed").eqNullSafe(
        old["last_ingested_at"]
    ) & isnotnull("last_removed")
    latest_unknown = latest_retracted & (old["timed"] + col("timed_removed") > 0)
    latest_superseded = (col("last_added") > col("last_removed")).eqNullSafe(True)
    inferred_sums = _infer_missing_sums(old)
    merged = deltas.join(existing, DAY_KEY, "left").select(
        *DAY_KEY,
        *(
            (col(name) + coalesce(old[name], inferred_sums.get(name, lit(0)))).alias(
                name
            )
            for name in _terms()
        ),
        greatest("last_added", when(~latest_retracted, old["last_ingested_at"])).alias(
            "last_ingested_at"
        ),
        old["weight"].alias("old_weight"),
        old.isNull().alias("is_new"),
        ((col("outsized") > 0) | (latest_unknown & ~latest_superseded)).alias(
            "unsettled"
        ),
    )
    is_empty = col("readings") == 0
    action = when(is_empty, "delete").when(col("is_new"), "insert").otherwise("update")
    return _with_means(
        merged,
        "old_weight",
        action.alias("action"),
        (col("unsettled") & ~is_empty).alias("recount"),
    )


def _terms() -> dict[str, Column]:
    """Return expressions for one reading's contribution to each daily sum and count."""

    def indicator(condition: Column) -> Column:
        return when(condition, 1).otherwise(0)

    terms = {"readings": lit(1), "timed": indicator(isnotnull("ingested_at"))}
    for name in _MEASURES:
        value = col(name)
        terms |= {
            f"{name}_count": indicator(is_finite(value)),
            f"{name}_infinite": indicator(~is_finite(value) & ~isnan(value)),
            **_split_high_low(name, value),
        }
    return terms


def _split_high_low(name: str, value: Column) -> dict[str, Column]:
    """Split a measure's value into high and low parts. Both are zero if the value is null or not finite."""
    finite_value = coalesce(finite_or_null(value), lit(0.0))
    low = finite_value % _QUANTIZATION_STEP
    return {f"{name}_high": finite_value - low, f"{name}_low": low}


def _infer_missing_sums(day: Column | DataFrame) -> dict[str, Column]:
    """Derive the values of sums stored as null from the means in ``day``."""
    return {
        part: value
        for name in _MEASURES
        for part, value in _split_high_low(name, day[name]).items()
    }


def _with_means(daily: DataFrame, *extra_cols: Column | str) -> DataFrame:
    def compute_mean(name: str) -> Column:
        total = col(f"{name}_high") + col(f"{name}_low")
        return when(
            col(f"{name}_infinite") == 0,
            finite_or_null(try_divide(total, f"{name}_count")),
        )

    daily = daily.withColumns({name: compute_mean(name) for name in _MEASURES})
    sums = {
        part: when(col(part) != inferred, col(part))
        for part, inferred in _infer_missing_sums(daily).items()
    }
    return daily.withColumns(sums).select(*DAILY_SUMS.names, *extra_cols)
