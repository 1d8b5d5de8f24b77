"""Import a document store export into the measurement log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, isnull

from scaletrend.functions.doc_ids import parse_doc_id_date
from scaletrend.jobs.closed_accounts import block_closed_account_records
from scaletrend.jobs.concurrency import run_concurrently
from scaletrend.jobs.daily import refresh_daily_if_materialized
from scaletrend.operators.bloom import prefilter_for_join
from scaletrend.operators.documents import decode_documents
from scaletrend.operators.log import with_stored_version
from scaletrend.operators.quarantine import build_quarantine_records, reject_unreadable
from scaletrend.schemas import DOC_KEY
from scaletrend.sources.landing import DOCUMENT_FILES
from scaletrend.sources.layout import collect_epoch_days, collect_subjects_if_few
from scaletrend.sources.scratch import observed, staging
from scaletrend.sources.store import Store

SOURCE = "document"


def import_documents(
    spark: SparkSession, documents_path: str, store_path: str
) -> DataFrame:
    """Upsert valid documents from JSON files by id, and quarantine invalid ones with their raw body.

    A document overwrites the entire stored row, even if that moves it to another month or nulls out a value. If the
    store does not exist, this is an initial load. Returns the written rows, with ``replaced`` marking the updates.
    """
    store = Store(spark, store_path)
    written_df = ingest_documents(store, documents_path)
    refresh_daily_if_materialized(store)
    return written_df


def ingest_documents(store: Store, documents_path: str) -> DataFrame:
    """Import documents without refreshing the daily means."""
    records_df = block_closed_account_records(
        store, DOCUMENT_FILES.read(store.spark, documents_path), DOCUMENT_FILES, SOURCE
    )
    decoded_df = reject_unreadable(decode_documents(records_df))
    id_date = parse_doc_id_date(col("doc_id"))
    any_non_date_id = bool_or(isnull("reason") & id_date.isNull())
    with staging(store.spark) as stage:
        documents_df, id_days, has_non_date_ids = observed(
            stage, decoded_df, collect_epoch_days(id_date), any_non_date_id
        )
        valid_df = (
            documents_df.filter(isnull("reason"))
            .drop("body", "reason")
            .dropDuplicates(DOC_KEY)
        )
        log_df = store.scan_dates(
            id_days,
            subject_ids=collect_subjects_if_few(documents_df),
            other_ids=bool(has_non_date_ids),
        )
        upserts_df = with_stored_version(
            valid_df, prefilter_for_join(log_df, documents_df.select(DOC_KEY))
        )
        written_df, _ = run_concurrently(
            store.spark,
            lambda: store.replace_readings(upserts_df),
            lambda: store.quarantine.upsert(
                build_quarantine_records(documents_df, SOURCE, ["doc_id"])
            ),
        )
    return written_df
