"""Archive landed input in the store, where it can be queried and is covered by account erasure."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull
from pyspark.sql.streaming import StreamingQuery

from scaletrend.jobs import imports
from scaletrend.jobs.closed_accounts import block_closed_account_records
from scaletrend.schemas import GROUP, MANUAL, SUMMARY
from scaletrend.sources.landing import (
    DOCUMENT_FILES,
    GROUP_FILES,
    MANUAL_FILES,
    REQUEST_FILES,
    SUMMARY_FILES,
)
from scaletrend.sources.scratch import staging
from scaletrend.sources.store import Store
from scaletrend.streaming.runner import StreamOptions, start_stream

# Source names match those used by the ingest jobs, so a record blocked by both archiving and ingestion is counted once.
_LANDING_SOURCES = {
    "summary_feed": (SUMMARY_FILES, SUMMARY),
    "group_feed": (GROUP_FILES, GROUP),
    "manual_entries": (MANUAL_FILES, MANUAL),
    "raw_documents": (DOCUMENT_FILES, imports.SOURCE),
    "view_requests": (REQUEST_FILES, "request"),
}


def archive_input(
    spark: SparkSession,
    kind: str,
    landed_path: str,
    store_path: str,
    options: StreamOptions,
    file_format: str = "json",
) -> StreamingQuery:
    """Archive each landed file of the given ``kind`` exactly once, so that landing directories need not be retained.

    Records are archived as delivered, including invalid records and duplicates. Records from closed accounts are
    blocked, and lines that do not match the schema are left for the ingest job to quarantine.
    """
    store, (file_spec, source) = Store(spark, store_path), _LANDING_SOURCES[kind]
    archive_table = store.archive(kind)

    def write_batch(batch_df: DataFrame, tag: str) -> None:
        if not archive_table.has(tag):
            with staging(spark) as stage:
                allowed_df = block_closed_account_records(
                    store, stage(batch_df), file_spec, source
                )
                archive_table.append(
                    allowed_df.filter(isnull("unreadable")).drop("unreadable"), tag
                )

    return start_stream(
        file_spec.stream(spark, landed_path, file_format, options.files_per_batch),
        write_batch,
        options,
    )
