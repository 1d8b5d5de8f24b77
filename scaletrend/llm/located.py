"""Row lookup by file path and row index, which identify a row even when ids are null or duplicated."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import collect_set, expr, isnull, struct
from pyspark.sql.types import StructType

from scaletrend.llm.joins import anti_join_with_bloom_filter, join_with_bloom_filter
from scaletrend.sources.files import escape_glob_path
from scaletrend.sources.scratch import materialize, new_scratch_path

LOCATOR_TYPE = "struct<file: string, row: long>"

# File paths are hashed into this many buckets, which bounds the size of the file pruning predicate.
NUM_FILE_BUCKETS = 1 << 16


def locator(scan: DataFrame) -> Column:
    """Return a struct of the file path and row index of each row in a Parquet scan."""
    metadata = scan.metadataColumn("_metadata")
    return struct(
        metadata["file_path"].alias("file"), metadata["row_index"].alias("row")
    ).alias("locator")


def dedup_sort_key() -> Column:
    """Return a sort key whose minimum is the duplicate to keep: smallest id (nulls last), then storage order."""
    return struct(isnull("doc_id").alias("unnamed"), "doc_id", "locator")


@dataclass(frozen=True)
class ParquetSource:
    """An append-only Parquet file or directory. Files may be added, but never modified.

    If a ``pinned`` scan is set, reads see only the files that existed when it was opened. In a ``partitioned``
    directory, partition columns come from ``column=value`` subdirectories.
    """

    spark: SparkSession
    path: str
    schema: StructType
    pinned: DataFrame | None = None
    partitioned: bool = False

    @classmethod
    def of(cls, df: DataFrame, required_columns: Sequence[str] = ("*",)) -> Self:
        """Reuse the files of ``df`` if it is a plain scan of a whole path; otherwise copy the ``required_columns``."""
        for path, partitioned in _candidate_root_paths(df).items():
            if (
                source := cls(df.sparkSession, path, df.schema, df, partitioned)
            ).is_all_there_is():
                return source
        return cls.copy_of(df.select(*required_columns))

    @classmethod
    def copy_of(cls, df: DataFrame) -> Self:
        path = new_scratch_path(df.sparkSession, "rows")
        df.write.parquet(path)
        return cls(df.sparkSession, path, df.schema)

    def is_all_there_is(self) -> bool:
        """Return whether a fresh listing of the path, as a stream would see it, has the same rows as :meth:`read`."""
        if self.pinned is None:
            return True
        fresh_df = self._open()
        return fresh_df.sameSemantics(self.pinned) and set(
            fresh_df.inputFiles()
        ) == set(self.pinned.inputFiles())

    def read(self) -> DataFrame:
        return self._open() if self.pinned is None else self.pinned

    def stream(self, spark: SparkSession, files_per_batch: int | None) -> DataFrame:
        reader = spark.readStream.schema(self.schema)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        if self.partitioned:
            return reader.parquet(self.path)
        # The streaming file source accepts a single file only if its path is a glob pattern.
        parent, slash, name = self.path.rstrip("/").rpartition("/")
        return reader.parquet(parent + slash + "{" + name.replace(",", r"\,") + "}")

    def fetch(self, requests_df: DataFrame, content: Column) -> DataFrame:
        """Look up ``content`` for each ``locator`` in ``requests_df``, which should already be materialized.

        A file is opened only if it, or another file in the same hash bucket, is requested.
        """
        bucket_expr = f"pmod(hash(locator.file), {NUM_FILE_BUCKETS})"
        buckets = requests_df.agg(collect_set(expr(bucket_expr))).first()[0]
        scan = self._open()
        predicate = (
            f"{bucket_expr} IN ({', '.join(map(str, buckets))})" if buckets else "false"
        )
        return join_with_bloom_filter(
            scan.select(locator(scan), content).filter(predicate),
            requests_df,
            "locator",
        )

    def without(self, excluded_df: DataFrame) -> DataFrame:
        """Return the rows whose ``locator`` is not in ``excluded_df``, with all columns unchanged."""
        scan = self.read()
        keyed_df = scan.select(locator(scan), struct("*").alias("row"))
        return anti_join_with_bloom_filter(
            keyed_df, materialize(excluded_df.select("locator")), "locator"
        ).select("row.*")

    def _open(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self.path)


def _candidate_root_paths(df: DataFrame) -> dict[str, bool]:
    """Return the paths that ``df`` could be a plain scan of, each mapped to whether it is partitioned."""
    if not (files := df.inputFiles()):
        return {}
    file = unquote(files[0])
    uris = {file: False} if len(files) == 1 else {}
    directory = file.rpartition("/")[0]
    if len(files) > 1 or "/part-" in file:
        uris[directory] = False
    while directory.rpartition("/")[2].startswith(
        tuple(f"{name}=" for name in df.columns)
    ):
        directory = directory.rpartition("/")[0]
        # Streaming reads do not discover partition columns under a path that contains glob characters.
        if escape_glob_path(directory) == directory:
            uris[directory] = True
    return {
        escape_glob_path(path): partitioned
        for uri, partitioned in uris.items()
        for path in (uri, uri.removeprefix("file://"))
    }
