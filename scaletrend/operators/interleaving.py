"""Merge deliveries from all three sources in one batch, with the same result as applying them sequentially.

The ``turn`` column is a delivery's ordering key: its sequence number, then its source's rank. Only the group feed
updates stored rows, so an earlier delivery's effect on a later one can be derived by comparing these keys within a day.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    coalesce,
    col,
    collect_list,
    collect_set,
    isnotnull,
    lit,
    max_by,
    min_by,
    struct,
    zeroifnull,
)

from scaletrend.operators.log import READING_KEY, assign_doc_ids, find_hot_days
from scaletrend.operators.skew import HotKeys, forward_fill, salted_join
from scaletrend.schemas import DAY_KEY, DOC_KEY, GROUP, MANUAL, SUMMARY
from scaletrend.sources.scratch import Stage, observed

_SOURCE_ORDER = {SUMMARY: 0, GROUP: 1, MANUAL: 2}
_MAX_SEQUENCE_NUMBER = 2**63 - 1


def build_rows_to_append(
    summaries: DataFrame,
    groups: DataFrame,
    entries: DataFrame,
    upserts: DataFrame,
    stored_days: DataFrame,
    stage: Stage,
) -> DataFrame:
    """Build the rows to append, with ``source`` and id, for accepted summary readings and manual entries.

    ``upserts`` has each id written by the batch's group readings, with its ``stored`` row and the ``first_fetch`` that
    overwrites it. ``stored_days`` has the existing log rows for the days of the summaries and entries.
    """
    day_keys = reduce(
        DataFrame.union, (df.select(DAY_KEY) for df in (summaries, groups, entries))
    )
    hot_keys = find_hot_days(day_keys, stored_days)
    manual_rows = entries.withColumns(
        {"source": lit(MANUAL), "turn": _ordering_key("entry_seq", MANUAL)}
    )
    new_summaries = _find_new_summaries(
        _drop_summaries_matching_group(summaries, groups, hot_keys),
        manual_rows,
        upserts,
        stored_days,
        hot_keys,
    )
    rows = _with_epochs(
        new_summaries.unionByName(manual_rows, allowMissingColumns=True),
        upserts,
        hot_keys,
    )
    rows, epochs = observed(stage, rows, collect_set("epoch"))

    epoch_results = []
    for epoch in sorted(epochs) or [0]:
        epoch_rows = rows.filter(col("epoch") == epoch)
        epoch_results.append(
            stage(
                assign_doc_ids(epoch_rows, stored_days, "turn", hot_keys, col("gained"))
            )
        )
        stored_days = stored_days.union(
            epoch_results[-1]
            .withColumn("dated_here", lit(True))
            .select(stored_days.columns)
        )
    return reduce(DataFrame.union, epoch_results).drop("turn", "epoch", "gained")


def _ordering_key(seq: Column | str, source: str) -> Column:
    seq = col(seq) if isinstance(seq, str) else seq
    return struct(seq.alias("number"), lit(_SOURCE_ORDER[source]).alias("rank"))


def _drop_summaries_matching_group(
    summaries: DataFrame, groups: DataFrame, hot_keys: HotKeys | None
) -> DataFrame:
    """Drop summary readings whose weight equals that of the latest preceding group response for the same day."""
    responses = groups.groupBy(*DAY_KEY, "fetch_seq").agg(
        max_by("weight", "group_pos").alias("group_weight")
    )
    group_events = responses.withColumn("turn", _ordering_key("fetch_seq", GROUP))
    summary_events = summaries.select(
        *READING_KEY,
        "body_fat",
        "fetch_seq",
        _ordering_key("fetch_seq", SUMMARY).alias("turn")
    )
    events = forward_fill(
        summary_events.unionByName(group_events, allowMissingColumns=True),
        DAY_KEY,
        "turn",
        "group_weight",
        hot_keys,
    )
    return events.filter(
        isnotnull("weight") & ~col("weight").eqNullSafe(col("group_weight"))
    )


def _find_new_summaries(
    summaries: DataFrame,
    entries: DataFrame,
    upserts: DataFrame,
    stored_days: DataFrame,
    hot_keys: HotKeys | None,
) -> DataFrame:
    """Return each weight's first reading after all matching stored rows are replaced and before any matching entry."""
    stored = stored_days.filter("dated_here").join(
        upserts.select(*DOC_KEY, "first_fetch"), DOC_KEY, "left"
    )
    replaced_at = _ordering_key(
        coalesce("first_fetch", lit(_MAX_SEQUENCE_NUMBER)), GROUP
    )
    conflicts = stored.select(*READING_KEY, replaced_at.alias("after")).unionByName(
        entries.select(*READING_KEY, col("turn").alias("before")),
        allowMissingColumns=True,
    )
    bounds = conflicts.groupBy(READING_KEY).agg(
        F.max("after").alias("after"), F.min("before").alias("before")
    )
    is_duplicate = (col("turn") < col("after")) | (col("turn") > col("before"))
    candidates = salted_join(
        summaries, bounds, READING_KEY, hot_keys, ["fetch_seq"], "left"
    ).filter(~is_duplicate.eqNullSafe(True))
    first_readings = candidates.groupBy(READING_KEY).agg(
        F.min("fetch_seq").alias("fetch_seq"),
        min_by("body_fat", "fetch_seq").alias("body_fat"),
    )
    return first_readings.withColumns(
        {"source": lit(SUMMARY), "turn": _ordering_key("fetch_seq", SUMMARY)}
    )


def _with_epochs(
    rows: DataFrame, upserts: DataFrame, hot_keys: HotKeys | None
) -> DataFrame:
    """Add the number (``epoch``) and net sum (``gained``) of earlier group-feed changes to the day's row count.

    A day's count increases when its id is first written, unless the stored row already had that date. It decreases when
    a row with that date but another day's id is replaced. Each id causes this at most once, so the number of changes
    per day is bounded by the number of calendar days.
    """
    date_changes = upserts.filter(~col("stored.date").eqNullSafe(col("date")))

    def build_deltas(date_col: str, delta: int) -> DataFrame:
        change = struct(
            _ordering_key("first_fetch", GROUP).alias("turn"), lit(delta).alias("gain")
        )
        return date_changes.select(
            "subject_id", col(date_col).alias("date"), change.alias("change")
        ).dropna()

    deltas = build_deltas("date", 1).union(build_deltas("stored.date", -1))
    deltas_by_day = deltas.groupBy(DAY_KEY).agg(collect_list("change").alias("changes"))
    prior_changes = F.filter("changes", lambda change: change["turn"] < col("turn"))
    net_delta = aggregate(
        prior_changes, lit(0), lambda acc, change: acc + change["gain"]
    )
    joined = salted_join(rows, deltas_by_day, DAY_KEY, hot_keys, ["turn"], "left")
    return joined.withColumns(
        {"epoch": zeroifnull(array_size(prior_changes)), "gained": net_delta}
    ).drop("changes")
