"""Readers for snapshots: directories that hold a point-in-time copy of every table as ``<name>.parquet``."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from scaletrend import schemas
from scaletrend.clock import Clock

# Default as-of time that the predefined queries assume for a snapshot.
SNAPSHOT_CLOCK = Clock(datetime(2025, 11, 30, 18, tzinfo=UTC))

TABLES = {
    "subjects": schemas.SUBJECTS,
    "measurements": schemas.MEASUREMENTS,
    "sync_markers": schemas.SYNC_MARKERS,
    "summary_feed": schemas.SUMMARY_FEED,
    "group_feed": schemas.GROUP_FEED,
    "manual_entries": schemas.MANUAL_ENTRIES,
    "raw_documents": schemas.RAW_DOCUMENTS,
    "view_requests": schemas.VIEW_REQUESTS,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a snapshot table with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def read_subjects(spark: SparkSession, path: str) -> DataFrame:
    """Read the subjects and their competition settings, which are maintained outside the store."""
    return spark.read.schema(schemas.SUBJECTS).parquet(path)
