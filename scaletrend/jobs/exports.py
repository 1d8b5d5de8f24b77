"""Export the measurement log as documents, for consumers that still read the document store."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, isnull, lit

from scaletrend.jobs.concurrency import run_concurrently
from scaletrend.operators.documents import encode_documents
from scaletrend.operators.quarantine import build_quarantine_records
from scaletrend.schemas import RAW_DOCUMENTS
from scaletrend.sources.files import Folder, Journal
from scaletrend.sources.landing import GZIP_JSON_OPTIONS
from scaletrend.sources.store import STRAY_PARTITION, Store

SOURCE = "export"

_FOLDER_PREFIX = "documents-"


def export_documents(
    spark: SparkSession, store_path: str, export_path: str, gzipped: bool | None = None
) -> DataFrame:
    """Export every dated log row as an importable JSON document, and quarantine rows without a date.

    Each run writes a new directory under ``export_path``, which becomes the :func:`current_export` once complete.
    ``gzipped`` defaults to the previous export's setting so that existing consumers keep working, and to uncompressed
    for the first export. Returns the documents read back from the export, each with its ``shape``.
    """
    store = Store(spark, store_path)
    journal = _export_journal(spark, export_path)
    folder = _FOLDER_PREFIX + uuid4().hex
    if not store.measurements.version:
        raise FileNotFoundError(
            f"{store_path} has no measurement log; exporting would blank the export"
        )
    if gzipped is None and (last_version := journal.last_number()):
        gzipped = journal.read(last_version).get("gzipped")
    documents = encode_documents(store.scan_measurements().filter(isnotnull("date")))
    undated = store.measurements.read([STRAY_PARTITION]).filter(isnull("date"))
    rejected = undated.withColumns(
        {"reason": lit("undated"), "body": lit(None).cast("string")}
    )
    run_concurrently(
        spark,
        lambda: documents.write.options(**(GZIP_JSON_OPTIONS if gzipped else {})).json(
            f"{export_path}/{folder}"
        ),
        lambda: store.quarantine.upsert(
            build_quarantine_records(
                rejected, SOURCE, ["doc_id"], ["weight", "body_fat"]
            )
        ),
    )
    journal.write(
        journal.last_number() + 1, {"folder": folder, "gzipped": bool(gzipped)}
    )
    exported = spark.read.schema(documents.schema).json(
        current_export(spark, export_path), mode="FAILFAST"
    )
    return exported.select(*RAW_DOCUMENTS.names, "shape")


def current_export(spark: SparkSession, export_path: str) -> str:
    """Return the directory of the latest completed export."""
    journal = _export_journal(spark, export_path)
    if not (last_version := journal.last_number()):
        raise FileNotFoundError(f"nothing has been exported to {export_path}")
    return f"{export_path}/{journal.read(last_version)['folder']}"


def list_export_folders(
    spark: SparkSession, export_path: str
) -> tuple[str | None, list[str]]:
    """Return the :func:`current_export`, if any, and the directories of all superseded or incomplete exports."""
    current = (
        current_export(spark, export_path)
        if _export_journal(spark, export_path).last_number()
        else None
    )
    names = (
        name
        for name in Folder(spark, export_path).names()
        if name.startswith(_FOLDER_PREFIX)
    )
    return current, sorted({f"{export_path}/{name}" for name in names} - {current})


def _export_journal(spark: SparkSession, export_path: str) -> Journal:
    return Journal(spark, f"{export_path}/_exports")
