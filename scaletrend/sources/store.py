"""Tables shared by the ingest jobs: the measurement log and its supporting tables."""

from collections.abc import Collection

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    isnotnull,
    isnull,
    lit,
    when,
)

from scaletrend import schemas
from scaletrend.functions.dates import year_month_key
from scaletrend.functions.doc_ids import parse_doc_id_date
from scaletrend.sources.layout import (
    date_range_filter,
    day_subject_sort_keys,
    doc_id_range_filter,
    subject_filter,
)
from scaletrend.sources.ledger import DeliveryLedger
from scaletrend.sources.snapshot import TABLES
from scaletrend.sources.table import Table

# Writer name under which derived tables record the log version they reflect.
LOG_VERSION = "log"

# Input types that a store can archive.
ARCHIVED_INPUTS = (
    "summary_feed",
    "group_feed",
    "manual_entries",
    "raw_documents",
    "view_requests",
)

# Partition for log rows whose date is null or does not match the date in their document ID. Isolating
# them lets both date lookups and ID lookups skip all other days.
STRAY_PARTITION = 0


class Store:
    """The tables stored under ``root``. Tables that have never been written read as empty.

    The log and the daily means are partitioned by month, with files sorted for lookups by day and subject.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        month = year_month_key(col("date"))
        sort_keys = day_subject_sort_keys()
        self.spark, self.root = spark, root
        # Rows with a null date can only be looked up by ID, so cluster them and sort by the date in the ID.
        log_sort_keys = [
            isnull("date"),
            *day_subject_sort_keys(coalesce("date", parse_doc_id_date(col("doc_id")))),
        ]
        self.measurements = Table(
            spark,
            f"{root}/measurements",
            schemas.LOG,
            schemas.DOC_KEY,
            log_partition_month(),
            log_sort_keys,
        )
        feed_key = schemas.FEED_KEY
        self.markers = Table(
            spark,
            f"{root}/sync_markers",
            schemas.SYNC_MARKERS,
            feed_key,
            order=feed_key,
        )
        self.quarantine = Table(
            spark, f"{root}/quarantine", schemas.QUARANTINE, ["record_id"]
        )
        self.daily = Table(
            spark,
            f"{root}/daily",
            schemas.DAILY_SUMS,
            schemas.DAY_KEY,
            month,
            sort_keys,
        )
        # Ledgers of past deliveries, used to detect duplicates.
        self.fetches = DeliveryLedger(
            spark, f"{root}/fetches", schemas.FETCHES, schemas.FEED_KEY, "fetch_seq"
        )
        self.submissions = DeliveryLedger(
            spark,
            f"{root}/submissions",
            schemas.SUBMISSIONS,
            ["subject_id"],
            "entry_seq",
        )
        self.run_files = Table(spark, f"{root}/run_files", schemas.RUN_FILES, ["run"])
        self.run_reports = Table(
            spark, f"{root}/run_reports", schemas.RUN_REPORTS, ["run"]
        )
        # These two tables store only hashes.
        self.closed_accounts = Table(
            spark, f"{root}/closed_accounts", schemas.CLOSED_ACCOUNTS, ["account"]
        )
        self.blocked = Table(
            spark, f"{root}/blocked", schemas.BLOCKED_RECORDS, ["record_id"]
        )

    def archive(self, name: str) -> Table:
        """Return the archive table for one of the :data:`ARCHIVED_INPUTS`."""
        return Table(self.spark, f"{self.root}/{name}", TABLES[name], ["subject_id"])

    def tables(self) -> dict[str, Table]:
        """Return all tables in the store by name, starting with the log."""
        return {
            "measurements": self.measurements,
            "sync_markers": self.markers,
            "quarantine": self.quarantine,
            "daily_means": self.daily,
            "fetches": self.fetches,
            "fetch_heads": self.fetches.heads,
            "submissions": self.submissions,
            "submission_heads": self.submissions.heads,
            "run_files": self.run_files,
            "run_reports": self.run_reports,
            "closed_accounts": self.closed_accounts,
            "blocked": self.blocked,
            **{name: self.archive(name) for name in ARCHIVED_INPUTS},
        }

    def scan_measurements(
        self,
        subject_ids: Collection[str] | None = None,
        months_df: DataFrame | None = None,
    ) -> DataFrame:
        """Read the log, optionally filtered by subject and by a DataFrame of :func:`log_partition_month` values.

        ``months_df`` drives dynamic partition pruning. There are few distinct months, so they are safe to broadcast.
        """

        def filter_scan(scan_df: DataFrame) -> DataFrame:
            filtered_df = scan_df.filter(subject_filter(subject_ids))
            return (
                filtered_df
                if months_df is None
                else filtered_df.join(
                    broadcast(months_df.toDF("part").distinct()), "part", "semi"
                )
            )

        return self.measurements.read(narrow=filter_scan)

    def scan_dates(
        self,
        epoch_days: Collection[int],
        version: int | None = None,
        subject_ids: Collection[str] | None = None,
        other_ids: bool = False,
    ) -> DataFrame:
        """Return a superset of the log rows whose date, or the date in their ID, is in ``epoch_days``.

        With ``other_ids``, also include rows whose ID has no date, which requires a full scan of ``STRAY_PARTITION``.
        """
        stray_filter = (
            lit(True)
            if other_ids
            else date_range_filter(epoch_days) | doc_id_range_filter(epoch_days)
        )

        def filter_scan(scan_df: DataFrame) -> DataFrame:
            filtered_df = scan_df.filter(subject_filter(subject_ids))
            is_stray = col("part") == STRAY_PARTITION
            return filtered_df.filter(~is_stray & date_range_filter(epoch_days)).union(
                filtered_df.filter(is_stray & stray_filter)
            )

        return self.measurements.read(
            [*_epoch_days_to_months(epoch_days), STRAY_PARTITION], version, filter_scan
        )

    def scan_daily(
        self, epoch_days: Collection[int], subject_ids: Collection[str] | None = None
    ) -> DataFrame:
        """Return a superset of the daily means for ``epoch_days``, optionally filtered by subject."""
        predicate = date_range_filter(epoch_days) & subject_filter(subject_ids)
        return self.daily.read(
            _epoch_days_to_months(epoch_days),
            narrow=lambda scan_df: scan_df.filter(predicate),
        )

    def quarantined_after(self, version: int) -> DataFrame:
        """Return a superset of the current quarantine records written after ``version``, skipping older files."""
        return self.quarantine.read(
            narrow=lambda scan_df: scan_df.filter(col("segment") > version)
        )

    def replace_readings(self, df: DataFrame, tag: str = "") -> DataFrame:
        """Upsert and return log rows that carry a ``replaced`` flag and the previous values in ``stored``.

        All updates to log rows must go through this method. Each replaced row is rewritten as a tombstone, so that
        lookups on its old date see the deletion and the daily mean can retract its values.
        """
        deleted_flags = when(col("replaced"), lit([False, True])).otherwise(
            lit([False])
        )
        new_values = {
            name: col(name) if name in df.columns else None
            for name in df.schema["stored"].dataType.names
        }
        values = {
            name: when(col("deleted"), col("stored")[name]).otherwise(value)
            for name, value in new_values.items()
        }
        changes_df = (
            df.withColumn("deleted", explode(deleted_flags))
            .withColumns(values)
            .drop("stored")
        )
        return (
            self.measurements.upsert(changes_df, tag)
            .filter(~col("deleted"))
            .drop("deleted")
        )

    def update_ledgers(self) -> None:
        """Bring both ledgers and their high-water marks up to date."""
        self.index_submissions()
        self.submissions.raise_heads()
        self.fetches.raise_heads()

    def index_submissions(self) -> None:
        """Append entries logged since the last call to ``submissions``. Corrections never remove an entry."""
        log = self.measurements
        indexed_version = int(self.submissions.position(LOG_VERSION) or 0)
        if indexed_version < log.first_version:
            new_submissions_df = extract_submissions(log.read()).join(
                self.submissions.read(), self.submissions.key, "anti"
            )
        elif indexed_version < log.version:
            new_submissions_df = extract_submissions(
                log.changes_after(indexed_version).filter(col("sign") > 0)
            )
        else:
            return
        self.submissions.append(new_submissions_df, f"{LOG_VERSION}:{log.version}")


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """Read the log from the store at ``path``, or from plain Parquet if the path ends in ``.parquet``."""
    if is_plain_table(path):
        return spark.read.schema(schemas.LOG).parquet(path)
    return Store(spark, path).scan_measurements()


def is_plain_table(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")


def extract_submissions(log_df: DataFrame) -> DataFrame:
    return log_df.select(schemas.SUBMISSIONS.names).filter(isnotnull("entry_seq"))


def log_partition_month() -> Column:
    """Return a log row's partition: its month, or ``STRAY_PARTITION`` if its date is null or does not match its ID."""
    return when(
        parse_doc_id_date(col("doc_id")) == col("date"), year_month_key(col("date"))
    ).otherwise(STRAY_PARTITION)


def _epoch_days_to_months(epoch_days: Collection[int]) -> list[int]:
    year_offsets, month_offsets = np.divmod(
        np.unique(
            np.array(list(epoch_days), "datetime64[D]").astype("datetime64[M]")
        ).astype(int),
        12,
    )
    return ((1970 + year_offsets) * 100 + month_offsets + 1).tolist()
