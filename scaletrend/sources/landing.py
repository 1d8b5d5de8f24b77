"""Readers for the landing files written by feed clients, the manual entry form and store exports."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    isnull,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import StringType, StructType
from pyspark.sql.streaming import DataStreamReader

from scaletrend import schemas

# JSON Lines repeats field names, so it compresses well. Gzip is not splittable, so cap the records per file.
GZIP_JSON_OPTIONS = {"compression": "gzip", "maxRecordsPerFile": "100000"}

_COMMON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "unreadable",
    "dateFormat": "yyyy-MM-dd",
}
_FORMAT_OPTIONS = {"json": {}, "csv": {"header": "true", "enforceSchema": "false"}}


@dataclass(frozen=True)
class LandingFileSpec:
    """The schema and required fields of one type of landing file, with one record per line.

    The readers add a corrupt-record column, ``unreadable``. It holds the text of any record that violates ``schema``
    or lacks a ``required`` field, and is null otherwise, so a bad line is quarantined without affecting other records.
    """

    schema: StructType
    required: tuple[str, ...]

    def read(
        self, spark: SparkSession, path: str | list[str], file_format: str = "json"
    ) -> DataFrame:
        return self._load(spark.read, path, file_format)

    def stream(
        self,
        spark: SparkSession,
        path: str,
        file_format: str = "json",
        files_per_batch: int | None = None,
    ) -> DataFrame:
        """Read the files as a stream, oldest first."""
        return self._load(_stream_reader(spark, files_per_batch), path, file_format)

    def _load(
        self,
        reader: DataFrameReader | DataStreamReader,
        path: str | list[str],
        file_format: str,
    ) -> DataFrame:
        validate_file_format(file_format)
        schema = schemas.extend_schema(self.schema, unreadable=StringType())
        records_df = reader.load(
            path, file_format, schema, **_COMMON_OPTIONS, **_FORMAT_OPTIONS[file_format]
        )
        is_incomplete = array_contains(
            array(*(isnull(name) for name in self.required)), True
        )
        record_json = to_json(struct(*self.schema.names))
        return records_df.withColumn(
            "unreadable", coalesce("unreadable", when(is_incomplete, record_json))
        )


SUMMARY_FILES = LandingFileSpec(
    schemas.SUMMARY_FEED, ("subject_id", "fetch_seq", "date")
)
GROUP_FILES = LandingFileSpec(schemas.GROUP_FEED, ("subject_id", "fetch_seq"))
MANUAL_FILES = LandingFileSpec(schemas.MANUAL_ENTRIES, ("subject_id", "entry_seq"))
DOCUMENT_FILES = LandingFileSpec(schemas.RAW_DOCUMENTS, ("subject_id", "doc_id"))
REQUEST_FILES = LandingFileSpec(schemas.VIEW_REQUESTS, ("subject_id", "request_id"))


def validate_file_format(file_format: str) -> None:
    if file_format not in _FORMAT_OPTIONS:
        raise ValueError(
            f"unknown file format {file_format!r}; choose from {sorted(_FORMAT_OPTIONS)}"
        )


def stream_measurements(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream new measurements from the Parquet files added to a directory."""
    return (
        _stream_reader(spark, files_per_batch)
        .schema(schemas.MEASUREMENTS)
        .parquet(path)
    )


def _stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    reader = spark.readStream
    return (
        reader
        if files_per_batch is None
        else reader.option("maxFilesPerTrigger", files_per_batch)
    )
