"""Store initialization and compaction."""

from pyspark.sql import SparkSession

from scaletrend import schemas
from scaletrend.jobs.concurrency import run_concurrently
from scaletrend.jobs.daily import refresh_daily_if_materialized
from scaletrend.sources.store import LOG_VERSION, Store, extract_submissions


def adopt_store(
    spark: SparkSession, log_path: str, store_path: str, markers_path: str | None = None
) -> None:
    """Initialize a store from an existing Parquet log and optional sync markers.

    The log is copied once into a layout optimized for lookups. Safe to rerun until anything else writes to the log.
    """
    store = Store(spark, store_path)
    version = store.measurements.version
    if version and not store.measurements.has(f"adoption:{version}"):
        raise FileExistsError(f"{store_path} has a measurement log already")
    log_df = spark.read.schema(schemas.LOG).parquet(log_path)

    def index_submissions() -> None:
        store.submissions.replace(
            extract_submissions(log_df), f"{LOG_VERSION}:{version + 1}"
        )
        store.submissions.raise_heads()

    writes = [
        lambda: store.measurements.replace(log_df, f"adoption:{version + 1}"),
        index_submissions,
    ]
    if markers_path is not None:
        writes.append(
            lambda: store.markers.replace(
                spark.read.schema(schemas.SYNC_MARKERS).parquet(markers_path)
            )
        )
    run_concurrently(spark, *writes)


def compact_store(spark: SparkSession, store_path: str) -> list[str]:
    """Compact each table in the store into a single segment and return the paths that are no longer referenced.

    Refresh any page or cache before deleting those paths, because a refresh reads them to detect changes.
    """
    store = Store(spark, store_path)
    refresh_daily_if_materialized(store)
    store.update_ledgers()
    return [path for table in store.tables().values() for path in table.compact()]
