"""Parquet file layout for data skipping, and the pushdown filters that take advantage of it.

Spark skips row groups using statistics and Bloom filters, and skips pages using statistics.
Rows are therefore sorted by their lookup keys, and each batch selects the data it needs with pushdown predicates.
"""

from collections.abc import Collection, Sequence
from datetime import date
from itertools import batched, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    collect_set,
    date_from_unix_date,
    desc,
    floor,
    lit,
    unix_date,
    when,
)

from scaletrend.functions.dates import year_month_key
from scaletrend.sources.scratch import Stage, observed

SORTED_FILE_OPTIONS = {
    "parquet.block.row.count.limit": "100000",
    "parquet.page.row.count.limit": "1000",
    # Parquet does not write a Bloom filter for a dictionary-encoded column.
    "parquet.enable.dictionary#subject_id": "false",
    "parquet.bloom.filter.enabled#subject_id": "true",
    "parquet.bloom.filter.max.bytes": str(128 << 10),
    "parquet.bloom.filter.adaptive.enabled": "true",
    "parquet.bloom.filter.candidates.number#subject_id": "7",
}

# Days are bucketed into bands. A date lookup reads its whole band; a subject lookup reads about one page per band.
DAYS_PER_BAND = 4

# Maximum number of values or ranges in a filter. Beyond these limits it is coarser, and a join drops the extra rows.
MAX_FILTER_SUBJECTS = 250
MAX_RANGES = 16

# For a longer IN list, Parquet compares only the list's min and max with the page statistics.
_MAX_IN_LIST_SIZE = 10

_EPOCH_ORDINAL = date(1970, 1, 1).toordinal()


def day_subject_sort_keys(day: Column | str = "date") -> list[Column | str]:
    """Return sort keys that support data skipping both by ``day`` and by subject.

    Alternate bands sort subjects in descending order. Otherwise a page spanning two bands would contain both the last
    and the first subject, and its min/max statistics would match every subject in between.
    """
    band, reverse_key = _band_keys(day)
    return [band, reverse_key.desc(), "subject_id", "date"]


def repartition_by_day_range(df: DataFrame) -> tuple[DataFrame, list[str]]:
    """Range-partition by month and :func:`day_subject_sort_keys`, returning the result and the added column names.

    Grouping by those columns, the subject and the date needs no further shuffle.
    """
    band, reverse_key = _band_keys("date")
    partition_cols = {
        "_month": year_month_key(col("date")),
        "_band": band,
        "_backwards": reverse_key,
    }
    partitioned_df = df.withColumns(partition_cols).repartitionByRange(
        "_month", "_band", desc("_backwards"), "subject_id", "date"
    )
    return partitioned_df, list(partition_cols)


def _band_keys(day: Column | str) -> tuple[Column, Column]:
    band = floor(unix_date(day) / DAYS_PER_BAND)
    return band, when(band % 2 != 0, col("subject_id"))


def collect_epoch_days(day: Column) -> Column:
    """Aggregate a date expression into its distinct epoch days. The result stays small, with one value per date."""
    return collect_set(unix_date(day))


def collect_subjects_if_few(df: DataFrame) -> list[str] | None:
    """Collect the distinct subject ids of a materialized DataFrame, or return None if too many for a filter."""
    subject_rows = (
        df.select("subject_id").dropna().distinct().take(MAX_FILTER_SUBJECTS + 1)
    )
    return (
        [subject_id for (subject_id,) in subject_rows]
        if len(subject_rows) <= MAX_FILTER_SUBJECTS
        else None
    )


def stage_and_collect_subjects(
    stage: Stage, df: DataFrame
) -> tuple[DataFrame, list[str] | None]:
    """Stage ``df`` and return it with the result of :func:`collect_subjects_if_few`.

    An approximate distinct count observed during the write lets large batches skip the extra scan.
    """
    staged_df, approx_count = observed(
        stage, df, approx_count_distinct("subject_id", rsd=0.1)
    )
    return staged_df, (
        collect_subjects_if_few(staged_df)
        if approx_count <= 2 * MAX_FILTER_SUBJECTS
        else None
    )


def subject_filter(subject_ids: Collection[str] | None) -> Column:
    """Build a predicate that matches the given subjects, or all rows if ``subject_ids`` is None."""
    if subject_ids is None:
        return lit(True)
    chunk_size = (
        _MAX_IN_LIST_SIZE
        if len(subject_ids) <= MAX_FILTER_SUBJECTS
        else len(subject_ids)
    )
    return any_of(
        [
            col("subject_id").isin(*chunk)
            for chunk in batched(sorted(subject_ids), chunk_size)
        ]
    )


def date_range_filter(epoch_days: Collection[int]) -> Column:
    """Build a ``date`` predicate covering the days from :func:`collect_epoch_days`. It may also match other days."""
    date_ranges = (
        [date_from_unix_date(lit(day)) for day in bounds]
        for bounds in compute_covering_ranges(epoch_days)
    )
    return any_of([col("date").between(*bounds) for bounds in date_ranges])


def doc_id_range_filter(epoch_days: Collection[int]) -> Column:
    """Build a predicate covering every ``doc_id`` prefixed with one of the days from :func:`collect_epoch_days`.

    It may also match other ids. Range comparisons work because date-prefixed ids sort chronologically.
    """
    ordinals = [
        day + _EPOCH_ORDINAL
        for day in epoch_days
        if 0 < day + _EPOCH_ORDINAL <= date.max.toordinal()
    ]
    prefix_ranges = (
        [date.fromordinal(ordinal).isoformat() for ordinal in bounds]
        for bounds in compute_covering_ranges(ordinals)
    )
    doc_id = col("doc_id")
    return any_of(
        [
            (doc_id >= first) & (doc_id < last[:-1] + chr(ord(last[-1]) + 1))
            for first, last in prefix_ranges
        ]
    )


def compute_covering_ranges(values: Collection[int]) -> list[tuple[int, int]]:
    """Return at most :data:`MAX_RANGES` inclusive ranges that cover all ``values``, split at the widest gaps."""
    sorted_values = sorted(set(values))
    gaps = sorted(
        (gap for gap in pairwise(sorted_values) if gap[1] - gap[0] > 1),
        key=lambda gap: gap[0] - gap[1],
    )
    inner_bounds = sorted(bound for gap in gaps[: MAX_RANGES - 1] for bound in gap)
    return list(batched([*sorted_values[:1], *inner_bounds, *sorted_values[-1:]], 2))


def any_of(conditions: Sequence[Column]) -> Column:
    """Combine the conditions with OR, as a balanced expression tree."""
    if len(conditions) <= 1:
        return conditions[0] if conditions else lit(False)
    middle = len(conditions) // 2
    return any_of(conditions[:middle]) | any_of(conditions[middle:])
