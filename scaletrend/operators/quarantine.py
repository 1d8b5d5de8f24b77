"""Quarantine rejected input records using a common schema for all sources."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    isnotnull,
    lit,
    sha2,
    struct,
    to_json,
    when,
)


def reject_unreadable(records: DataFrame) -> DataFrame:
    """Set ``reason`` to "unreadable" and ``body`` to the raw line for landed records that failed schema parsing.

    ``body`` is null for records that were not rejected.
    """
    unreadable = col("unreadable")
    reason = when(unreadable.isNotNull(), "unreadable").otherwise(col("reason"))
    body = coalesce(unreadable, "body") if "body" in records.columns else unreadable
    return records.withColumns(
        {"reason": reason, "body": when(reason.isNotNull(), body)}
    ).drop("unreadable")


def build_quarantine_records(
    rows: DataFrame,
    source: str,
    item_key: Sequence[str],
    value_cols: Sequence[str] = (),
) -> DataFrame:
    """Return rows that have a ``reason``, with their ``date``, raw ``body`` and ``value_cols`` as a JSON ``record``.

    ``item_id`` is the slash-separated ``item_key`` columns. ``record_id`` is a hash of the delivered content only, so
    redelivered or reprocessed rows can be deduplicated.
    """
    rejected = rows.filter(isnotnull("reason")).select(
        lit(source).alias("source"),
        "subject_id",
        concat_ws("/", *item_key).alias("item_id"),
        "date",
        "reason",
        "body",
        to_json(
            struct("subject_id", *item_key, *value_cols), {"timeZone": "UTC"}
        ).alias("record"),
    )
    return rejected.distinct().withColumn(
        "record_id", sha2(concat_ws(" ", "source", "record", "body"), 256)
    )
