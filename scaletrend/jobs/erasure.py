"""Data erasure for closed accounts."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit, zeroifnull

from scaletrend.jobs.closed_accounts import hash_subject_id, close_accounts
from scaletrend.jobs.concurrency import run_concurrently
from scaletrend.jobs.daily import (
    cache_roster,
    cached_daily_table,
    refresh_daily_if_materialized,
)
from scaletrend.jobs.exports import export_documents, list_export_folders
from scaletrend.jobs.publish import PageTables
from scaletrend.operators.bloom import bloom_prefilter, bloom_split
from scaletrend.operators.skew import find_hot_keys_from_counts, salted_join
from scaletrend.sources.scratch import materialize, observed
from scaletrend.sources.store import LOG_VERSION, Store
from scaletrend.sources.table import Table
from scaletrend.streaming.live_tables import LiveTables

_SUBJECT_KEY = ["subject_id"]
_REPORT_SCHEMA = "table_name string, subject_id string, erased boolean, rows_before long, rows_after long"


def erase_subjects(
    spark: SparkSession,
    store_path: str,
    closed_path: str,
    page_path: str | None = None,
    cache_path: str | None = None,
    live_path: str | None = None,
    export_path: str | None = None,
) -> DataFrame:
    """Permanently erase the accounts in a Parquet table of ``subject_id`` from a store and its derived tables.

    A hash of each id is recorded first, so that all ingest jobs block further input for those accounts. Each affected
    table is then replaced in a single commit, and every table's history is truncated so that no version exposes an
    erased row. No files are deleted: old ones remain in storage until the paths from :func:`erased_files` are removed.

    An existing export is regenerated. Live table streams must be stopped while the job runs; once resumed, they skip
    the closed accounts. Landed files and streaming checkpoints are not modified.

    Returns ``(table_name, subject_id, erased, rows_before, rows_after)`` for every account that had rows in a table.
    """
    store = Store(spark, store_path)
    closed = spark.read.schema("subject_id string").parquet(closed_path).distinct()
    close_accounts(store.closed_accounts, closed.select(hash_subject_id()))
    if live_path is not None:
        close_accounts(
            LiveTables(spark, live_path).closed_accounts, store.closed_accounts.read()
        )
    # Refresh derived tables before the log's history is truncated, so they are also in sync with the rewritten log.
    refresh_daily_if_materialized(store)
    store.index_submissions()
    tables = _get_subject_tables(spark, store_path, page_path, cache_path, live_path)
    tables = {name: table for name, table in tables.items() if table.version}
    reports = (
        [erase_from(tables.pop("measurements"), "measurements", closed)]
        if "measurements" in tables
        else []
    )
    tag = f"{LOG_VERSION}:{store.measurements.version}"
    reports += run_concurrently(
        spark,
        *(
            partial(erase_from, table, name, closed, tag)
            for name, table in tables.items()
        ),
    )
    if export_path is not None and list_export_folders(spark, export_path)[0]:
        export_documents(spark, store_path, export_path)
    return reduce(
        DataFrame.unionByName, reports or [spark.createDataFrame([], _REPORT_SCHEMA)]
    )


def erased_files(
    spark: SparkSession,
    store_path: str,
    page_path: str | None = None,
    cache_path: str | None = None,
    live_path: str | None = None,
    export_path: str | None = None,
) -> list[str]:
    """List the directories that must be deleted to complete an erasure. No table references them any more."""
    tables = _get_subject_tables(spark, store_path, page_path, cache_path, live_path)
    old_exports = (
        [] if export_path is None else list_export_folders(spark, export_path)[1]
    )
    return [
        path for table in tables.values() for path in table.obsolete_paths()
    ] + old_exports


def erase_from(table: Table, name: str, closed: DataFrame, tag: str = "") -> DataFrame:
    """Erase the ``closed`` accounts from one table and return per-subject row counts labeled with ``name``.

    The table is rewritten only if its files contain any of those accounts.
    """
    before = table.read()
    flagged = (
        before.groupBy(_SUBJECT_KEY)
        .count()
        .join(closed.withColumn("erased", lit(True)), _SUBJECT_KEY, "left")
    )
    # Materialize the counts so the report does not depend on files that are about to be deleted.
    row_counts, num_erased = observed(
        materialize, flagged.fillna({"erased": False}), count_if("erased")
    )
    if (
        num_erased
        or not table.on_file()
        .select(_SUBJECT_KEY)
        .distinct()
        .join(closed, _SUBJECT_KEY, "semi")
        .isEmpty()
    ):
        # Rows that miss the Bloom filter definitely belong to open accounts and are copied without a shuffle.
        erased_ids = row_counts.filter("erased").select(_SUBJECT_KEY)
        candidates, unmatched = bloom_split(before, erased_ids, num_erased)
        # A second filter, built from the false positives, drops definite closed-account rows before the shuffle.
        false_positives = bloom_prefilter(
            row_counts.filter(~col("erased")).select(_SUBJECT_KEY),
            erased_ids,
            num_erased,
        )
        ambiguous = bloom_prefilter(candidates, false_positives, num_erased)
        retained = salted_join(
            ambiguous,
            closed,
            _SUBJECT_KEY,
            find_hot_keys_from_counts(row_counts, _SUBJECT_KEY),
            before.columns,
            "anti",
        )
        after = table.replace(unmatched.unionByName(retained), tag, arranged=True)
    else:
        table.end_history(tag)
        after = before
    remaining_counts = after.groupBy(_SUBJECT_KEY).count().toDF("id", "after")
    report = row_counts.join(
        remaining_counts, col("subject_id").eqNullSafe(col("id")), "left"
    )
    count_cols = col("count").alias("rows_before"), zeroifnull("after").alias(
        "rows_after"
    )
    return report.select(
        lit(name).alias("table_name"), *_SUBJECT_KEY, "erased", *count_cols
    )


def _get_subject_tables(
    spark: SparkSession,
    store_path: str,
    page_path: str | None,
    cache_path: str | None,
    live_path: str | None,
) -> dict[str, Table]:
    tables = Store(spark, store_path).tables()
    if page_path is not None:
        tables |= {
            f"page_{name}": table
            for name, table in vars(PageTables(spark, page_path)).items()
        }
    if cache_path is not None:
        tables["cached_daily"] = cached_daily_table(spark, cache_path)
        tables["cache_roster"] = cache_roster(spark, cache_path)
    if live_path is not None:
        tables |= {
            f"live_{name}": table
            for name, table in vars(LiveTables(spark, live_path)).items()
        }
    return {
        name: table
        for name, table in tables.items()
        if "subject_id" in table.schema.names
    }
