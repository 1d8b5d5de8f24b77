"""Builders for small test inputs. All rows in the tests are synthetic."""

import json
import os
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, date, datetime, timedelta
from itertools import count
from pathlib import Path
from unittest.mock import patch
from urllib.parse import urlparse

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from scaletrend import Clock, Store, schemas
from scaletrend.operators.daily import daily_means
from scaletrend.operators.log import with_stored_version
from scaletrend.sources.snapshot import TABLES, table_path
from scaletrend.sources.table import Table
from scaletrend.streaming.runner import StreamOptions

START, END = date(2025, 7, 24), date(2025, 12, 25)
CLOCK = Clock(datetime(2025, 7, 30, 12, tzinfo=UTC))


def day(offset: int) -> date:
    """Return the date ``offset`` days after the start of the default goal period."""
    return START + timedelta(days=int(offset))


def epoch_day_range(first: int, last: int) -> range:
    """Return the inclusive range from ``day(first)`` to ``day(last)`` as days since the Unix epoch."""
    start_epoch_day = (START - date(1970, 1, 1)).days
    return range(start_epoch_day + first, start_epoch_day + last + 1)


def at(offset: int, hour: int = 0, minute: int = 0, second: int = 0) -> datetime:
    return datetime(
        START.year, START.month, START.day, hour, minute, second, tzinfo=UTC
    ) + timedelta(days=offset)


def subject(subject_id: str, **settings: object) -> dict:
    defaults = {
        "competition_id": "c",
        "is_anchor": False,
        "start_date": START,
        "end_date": END,
        "monthly_rate": 0.015,
    }
    return {"subject_id": subject_id, **defaults, **settings}


def reading(
    subject_id: str,
    offset: int,
    weight: float | None,
    number: int | None = 1,
    **fields: object,
) -> dict:
    doc_id = f"{day(offset)}" if number is None else f"{day(offset)}_{number}"
    return {
        "subject_id": subject_id,
        "doc_id": doc_id,
        "date": day(offset),
        "weight": weight,
        **fields,
    }


def reading_series(
    subject_id: str, offsets: Sequence[int], weights: Sequence[float]
) -> list[dict]:
    return [
        reading(subject_id, offset, float(weight))
        for offset, weight in zip(offsets, weights, strict=True)
    ]


def summary_row(
    subject_id: str,
    fetch_seq: int,
    offset: int,
    payload: str | None = None,
    **averages: object,
) -> dict:
    payload = json.dumps({"totalAverage": averages}) if averages else payload
    return {
        "subject_id": subject_id,
        "fetch_seq": fetch_seq,
        "date": day(offset),
        "payload": payload,
    }


def group(time: datetime | None, *measures: tuple) -> dict:
    measure_dicts = [
        dict(zip(("type", "value", "unit"), measure, strict=True))
        for measure in measures
    ]
    return {"date": time and int(time.timestamp()), "measures": measure_dicts}


def make_response(subject_id: str, fetch_seq: int, *groups: dict | None) -> dict:
    return {
        "subject_id": subject_id,
        "fetch_seq": fetch_seq,
        "measuregrps": list(groups),
    }


def entry(
    subject_id: str,
    entry_seq: int,
    offset: int | None,
    weight: float,
    body_fat: float | None = None,
) -> dict:
    fields = {
        "date": None if offset is None else day(offset),
        "weight": weight,
        "body_fat": body_fat,
    }
    return {"subject_id": subject_id, "entry_seq": entry_seq, **fields}


def document(subject_id: str, doc_id: str, offset: int, weight: float) -> dict:
    body = json.dumps({"date": f"{day(offset)}", "weight": weight})
    return {"subject_id": subject_id, "doc_id": doc_id, "body": body}


def make_arrow_table(schema: StructType, rows: Sequence[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(spark: SparkSession, schema: StructType, rows: Sequence[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def make_daily_means_df(spark: SparkSession, readings: Sequence[dict]) -> DataFrame:
    return daily_means(make_df(spark, schemas.MEASUREMENTS, readings))


def to_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted ascending with nulls first."""
    table = (df.select(*columns) if columns else df).toArrow()
    rows = zip(*(column.to_pylist() for column in table.columns), strict=True)
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def count_scanned_rows(df: DataFrame) -> int:
    """Count the rows in the DataFrame's input files, including superseded rows."""
    return sum(
        pq.read_metadata(urlparse(file).path).num_rows for file in df.inputFiles()
    )


def write_snapshot(folder: Path, **tables: Sequence[dict]) -> str:
    """Write a snapshot to ``folder``. Omitted tables are written empty."""
    for name, schema in TABLES.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])),
            table_path(str(folder), name),
        )
    return str(folder)


class LocalDeployment:
    """A deployment in a test's temporary directory: a subjects table, landing directories and a store."""

    def __init__(self, spark: SparkSession, root: Path) -> None:
        self.spark, self.root = spark, root
        self.subjects_path, self.store_path = self.path("subjects.parquet"), self.path(
            "store"
        )
        self.store = Store(spark, self.store_path)
        self._file_numbers = count(1)

    def path(self, name: str) -> str:
        return str(self.root / name)

    def enrol(self, *subjects: dict) -> None:
        self.root.mkdir(exist_ok=True)
        pq.write_table(make_arrow_table(schemas.SUBJECTS, subjects), self.subjects_path)

    def store_readings(self, *readings: dict) -> None:
        self.store.measurements.append(make_df(self.spark, schemas.LOG, readings))

    def correct_readings(self, *readings: dict) -> None:
        corrections_df = make_df(self.spark, schemas.LOG, readings)
        self.store.replace_readings(
            with_stored_version(corrections_df, self.store.scan_measurements())
        )

    def set_marker(self, subject_id: str, source: str, last_date: date | None) -> None:
        marker = {"subject_id": subject_id, "source": source, "last_date": last_date}
        self.store.markers.upsert(make_df(self.spark, schemas.SYNC_MARKERS, [marker]))

    def land(self, folder: str, *records: dict | str) -> str:
        """Write one file of JSON records or raw lines to a landing directory and return the directory's path."""
        lines = [
            record if isinstance(record, str) else json.dumps(record, default=str)
            for record in records
        ]
        with self._new_file(folder) as file:
            file.write_text("\n".join(lines) + "\n")
        return self.path(folder)

    def land_readings(self, *readings: dict) -> str:
        with self._new_file("log") as file:
            pq.write_table(make_arrow_table(schemas.MEASUREMENTS, readings), file)
        return self.path("log")

    def stream_options(self, files_per_batch: int | None = None) -> StreamOptions:
        return StreamOptions(self.path("checkpoint"), files_per_batch=files_per_batch)

    def log(self, *columns: str) -> list[tuple]:
        return to_sorted_tuples(self.store.scan_measurements(), *columns)

    def markers(self) -> list[tuple]:
        return to_sorted_tuples(self.store.markers.read())

    def reasons(self) -> list[str]:
        return [
            reason
            for (reason,) in to_sorted_tuples(self.store.quarantine.read(), "reason")
        ]

    @contextmanager
    def _new_file(self, folder: str) -> Iterator[Path]:
        """Yield a hidden file path and rename it afterwards, so running streams never read a partial file."""
        file_number = next(self._file_numbers)
        file = self.root / folder / f".part-{file_number}"
        file.parent.mkdir(parents=True, exist_ok=True)
        yield file
        # File streams process files in modification time order, so each file needs a distinct mtime.
        mtime = file.stat().st_mtime + file_number
        os.utime(file, (mtime, mtime))
        file.rename(file.with_name(f"part-{file_number}"))


class Stopped(Exception):
    """Simulates a job crash."""


@contextmanager
def stop_before_commit(table_name: str, occurrence: int = 1) -> Iterator[None]:
    """Make the nth write to a table fail after its files are written but before it is committed."""
    original_commit = Table._commit
    commit_counter = count(1)

    def commit_or_fail(table: Table, *args: object) -> None:
        if table.path.endswith(f"/{table_name}") and next(commit_counter) == occurrence:
            raise Stopped(table_name)
        original_commit(table, *args)

    with patch.object(Table, "_commit", commit_or_fail):
        yield
