"""Sandbox for running the production jobs as is on a snapshot's data without modifying the snapshot."""

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, lit
from pyspark.sql.streaming import StreamingQuery

from scaletrend.jobs.concurrency import run_concurrently
from scaletrend.jobs.maintenance import adopt_store
from scaletrend.sources.landing import GZIP_JSON_OPTIONS
from scaletrend.sources.scratch import new_scratch_path
from scaletrend.sources.snapshot import read_table, table_path
from scaletrend.sources.store import Store
from scaletrend.streaming.runner import StreamOptions

SYNCED_TABLES = ("summary_feed", "group_feed", "manual_entries")

_ARRIVAL_ORDER_COLUMNS = {
    "summary_feed": "fetch_seq",
    "group_feed": "fetch_seq",
    "manual_entries": "entry_seq",
    "measurements": "ingested_at",
}


class Sandbox:
    """An isolated directory in the shared scratch space that holds a store, landing files and job outputs."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.spark, self.data_dir = spark, data_dir
        self.root = new_scratch_path(spark, "rehearsal")
        self.subjects_path = table_path(data_dir, "subjects")
        self.log_path = table_path(data_dir, "measurements")
        self.store_path, self.output_path = f"{self.root}/store", f"{self.root}/output"

    def seed_store(self) -> Store:
        """Initialize the store from the snapshot's measurement log and sync markers."""
        adopt_store(
            self.spark,
            self.log_path,
            self.store_path,
            table_path(self.data_dir, "sync_markers"),
        )
        return Store(self.spark, self.store_path)

    def seed_and_land(self, *tables: str) -> list[str]:
        """Seed the store and write the tables' landing files concurrently, and return the landing paths."""
        return run_concurrently(
            self.spark,
            self.seed_store,
            *(partial(self.land, table) for table in tables),
        )[1:]

    def land(self, table: str) -> str:
        """Write a table as landing files in its producer's format and return the landing path."""
        return self._land(table, read_table(self.spark, self.data_dir, table))

    def stream(self, start_query: Callable[..., StreamingQuery], *tables: str) -> None:
        """Land the tables in two batches, oldest rows first, and run ``start_query(spark, *paths, options=...)``.

        The query terminates after each batch, so the second run resumes from the checkpoint.
        """
        dfs = {table: read_table(self.spark, self.data_dir, table) for table in tables}
        arrival_cols = {
            table: col(_ARRIVAL_ORDER_COLUMNS[table]).cast("long").alias("arrival")
            for table in tables
        }
        arrivals = reduce(
            DataFrame.union,
            (dfs[table].select(arrival_cols[table]) for table in tables),
        )
        cutoff = arrivals.agg(avg("arrival")).first()[0]
        options = StreamOptions(f"{self.root}/checkpoint")
        for is_first in (True, False):
            in_batch = {
                table: (arrival_cols[table] <= lit(cutoff)).eqNullSafe(True) == is_first
                for table in tables
            }
            landing_paths = [
                self._land(table, dfs[table].filter(in_batch[table]))
                for table in tables
            ]
            start_query(self.spark, *landing_paths, options=options).awaitTermination()

    def _land(self, table: str, df: DataFrame) -> str:
        path = f"{self.root}/landed/{table}"
        file_format, options = (
            ("parquet", {}) if table == "measurements" else ("json", GZIP_JSON_OPTIONS)
        )
        df.write.save(path, format=file_format, mode="append", **options)
        return path
