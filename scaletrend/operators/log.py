"""Deduplicate incoming readings against the measurement log and assign their document ids."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_repeat,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    flatten,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    min_by,
    sequence,
    size,
    sort_array,
    struct,
    substring_index,
    transform,
    when,
    zeroifnull,
)

from scaletrend.functions.doc_ids import parse_doc_id_date, numbered_doc_id
from scaletrend.functions.numbers import finite_or_null
from scaletrend.operators.bloom import prefilter_for_join
from scaletrend.operators.skew import (
    HotKeys,
    apply_by_skew,
    find_hot_keys,
    adaptive_skew_join,
    add_row_number,
)
from scaletrend.schemas import DAY_KEY, DOC_KEY

READING_KEY = [*DAY_KEY, "weight"]
_NUMBERS_PER_BLOCK = 65_536


def scan_stored_days(log: DataFrame, rows: DataFrame) -> DataFrame:
    """Return the stored rows for the subjects and dates in ``rows``, using a single scan of the log.

    A stored row matches both its own date and the date in its id, which can differ after a correction. It is
    returned once per matching ``date``, with ``dated_here`` true for its own date.
    """
    row_date, id_date = col("dated"), col("named")
    log_dates = log.select(
        *DOC_KEY,
        "weight",
        col("date").alias("dated"),
        parse_doc_id_date(col("doc_id")).alias("named"),
    )
    match_dates = when(row_date == id_date, array(row_date)).otherwise(
        array(row_date, id_date)
    )
    candidates = prefilter_for_join(
        log_dates.withColumn("date", explode(match_dates)), rows.select(DAY_KEY)
    )
    projected = candidates.select(
        *DAY_KEY,
        "doc_id",
        "weight",
        row_date.eqNullSafe(col("date")).alias("dated_here"),
    )
    return adaptive_skew_join(
        projected, rows.select(DAY_KEY).distinct(), DAY_KEY, "semi"
    )


def find_new_readings(readings: DataFrame, stored_days: DataFrame) -> DataFrame:
    """Return the first fetch of each weight with no exact match stored for its day. Body fat is not compared."""
    incoming = readings.select(*READING_KEY, "fetch_seq", "body_fat")
    stored = stored_days.filter("dated_here").select(*READING_KEY, "dated_here")
    return (
        incoming.unionByName(stored, allowMissingColumns=True)
        .groupBy(READING_KEY)
        .agg(
            F.min("fetch_seq").alias("fetch_seq"),
            min_by("body_fat", "fetch_seq").alias("body_fat"),
            count("dated_here").alias("stored_rows"),
        )
        .filter(col("stored_rows") == 0)
        .drop("stored_rows")
    )


def assign_doc_ids(
    rows: DataFrame,
    stored_days: DataFrame,
    order_col: str,
    hot_keys: HotKeys | None,
    gained: Column | int = 0,
) -> DataFrame:
    """Assign ids ``yyyy-MM-dd_n`` in ``order_col`` order, continuing from the day's stored row count.

    Deletions and corrections can leave ids in use above that count. These are skipped, so a day's nth new row gets
    its nth unused id. ``hot_keys`` comes from :func:`find_hot_days`. ``gained`` is added to the count, and must be the
    same for all rows of a day.
    """
    row_struct = struct(
        col(order_col).alias("arrival"), *rows.drop(*DAY_KEY).columns
    ).alias("row")
    incoming = rows.select(*DAY_KEY, row_struct, lit(gained).alias("gained"))
    events = incoming.unionByName(stored_days.drop("weight"), allowMissingColumns=True)
    assignments = apply_by_skew(
        events, hot_keys, _assign_ids_by_zip, _assign_ids_by_join
    )
    return assignments.select(*DAY_KEY, "doc_id", "row.*").drop("arrival")


def find_hot_days(
    rows: DataFrame, stored_days: DataFrame, hot_rows: int | None = None
) -> HotKeys | None:
    """Find the day keys whose combined incoming and stored rows are too many for a single task."""
    return find_hot_keys(
        rows.select(DAY_KEY).unionByName(stored_days.select(DAY_KEY)), DAY_KEY, hot_rows
    )


def _stored_row_count() -> Column:
    return (count_if("dated_here") + zeroifnull(F.max("gained"))).alias("stored_rows")


def _assign_ids_by_zip(events: DataFrame) -> DataFrame:
    """Collect each day's new rows and used ids into arrays, and zip the rows with the unused ids."""
    days = events.groupBy(DAY_KEY).agg(
        sort_array(collect_list("row")).alias("rows"),
        collect_list("doc_id").alias("taken"),
        _stored_row_count(),
    )
    stored_count = col("stored_rows")
    suffixes = sequence(stored_count + 1, stored_count + size("taken") + size("rows"))
    unused_ids = array_except(
        transform(suffixes, lambda suffix: numbered_doc_id(col("date"), suffix)),
        "taken",
    )
    assignments = arrays_zip(F.slice(unused_ids, 1, size("rows")), "rows")
    return days.filter(size("rows") > 0).select(
        *DAY_KEY, inline(assignments).alias("doc_id", "row")
    )


def _assign_ids_by_join(events: DataFrame) -> DataFrame:
    """Add distributed row numbers to a hot day's new rows and unused ids, and join the two on row number."""
    new_rows = events.filter(isnotnull("row")).select(*DAY_KEY, "row")
    unused_ids = _generate_candidate_ids(events).join(
        events.select(DOC_KEY).dropna(), DOC_KEY, "anti"
    )
    assignments = add_row_number(new_rows, DAY_KEY, "row.arrival").join(
        add_row_number(unused_ids, DAY_KEY, "number"), [*DAY_KEY, "nth"]
    )
    return assignments.select(*DAY_KEY, "doc_id", "row")


def _generate_candidate_ids(events: DataFrame) -> DataFrame:
    """Generate enough ids above each day's row count to cover its new rows after used ids are removed."""
    days = events.groupBy(DAY_KEY).agg(
        count("row").alias("new_rows"),
        _stored_row_count(),
        count("doc_id").alias("stored_ids"),
        F.max(substring_index("doc_id", "_", -1).try_cast("long")).alias("top_suffix"),
    )
    stored_count = col("stored_rows")
    max_skipped = least(
        greatest("top_suffix", stored_count) - stored_count, col("stored_ids")
    )
    blocks = (
        days.filter(col("new_rows") > 0)
        .withColumn("last", stored_count + max_skipped + col("new_rows"))
        .withColumn(
            "first",
            explode(sequence(stored_count + 1, "last", lit(_NUMBERS_PER_BLOCK))),
        )
    )
    block_end = least(col("first") + (_NUMBERS_PER_BLOCK - 1), col("last"))
    # Blocks are tiny until exploded, so without an explicit partition count AQE would coalesce them into one task.
    return (
        blocks.repartition(
            events.sparkSession.sparkContext.defaultParallelism, *DAY_KEY, "first"
        )
        .select(*DAY_KEY, explode(sequence("first", block_end)).alias("number"))
        .withColumn("doc_id", numbered_doc_id(col("date"), col("number")))
    )


def add_provenance(
    rows: DataFrame, source: str, ingested_at: datetime | None
) -> DataFrame:
    """Add the source and ingestion timestamp columns."""
    return rows.withColumns(
        {"source": lit(source), "ingested_at": lit(ingested_at).cast("timestamp")}
    )


def nullify_non_finite(log: DataFrame) -> DataFrame:
    """Replace non-finite weight and body fat values with null."""
    return log.withColumns(
        {name: finite_or_null(col(name)) for name in ("weight", "body_fat")}
    )


def with_stored_version(rows: DataFrame, log: DataFrame) -> DataFrame:
    """Add ``replaced``, true if the id exists in the log, and ``stored``, a struct of that row's non-key columns."""
    stored_values = struct(*log.drop(*DOC_KEY).columns)
    stored = log.select(
        *DOC_KEY, lit(True).alias("replaced"), stored_values.alias("stored")
    )
    # The semi join lets a small batch filter the log without shuffling it; a large batch needs that shuffle anyway.
    return rows.join(stored.join(rows, DOC_KEY, "semi"), DOC_KEY, "left").fillna(
        {"replaced": False}
    )


def build_day_inventory(log: DataFrame, days: DataFrame) -> DataFrame:
    """Return the stored row count and sorted finite weights for each distinct subject and date in ``days``.

    Duplicate weights are pre-aggregated into counts for the shuffle, and expanded only in the final array.
    """
    days = days.select(DAY_KEY).distinct()
    weight = col("weight")
    weight_counts = (
        adaptive_skew_join(
            log.select(*DAY_KEY, finite_or_null(weight).alias("weight")),
            days,
            DAY_KEY,
            "semi",
        )
        .groupBy(READING_KEY)
        .count()
    )
    inventory = weight_counts.groupBy(DAY_KEY).agg(
        F.sum("count").alias("stored_rows"),
        sort_array(
            collect_list(when(weight.isNotNull(), struct("weight", "count")))
        ).alias("counted"),
    )
    weights = flatten(
        transform(
            "counted", lambda c: array_repeat(c["weight"], c["count"].cast("int"))
        )
    )
    return days.join(inventory, DAY_KEY, "left").select(
        *DAY_KEY,
        coalesce("stored_rows", lit(0)).alias("stored_rows"),
        coalesce(weights, array()).alias("weights"),
    )
