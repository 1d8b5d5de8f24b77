"""Incremental exact deduplication of documents, with disk-backed streaming state. Runs entirely in the JVM.

RocksDB holds one entry per digest, with no expiry: the document count, the id and locator of the document to keep, and
the locator of the first document seen (the ``witness`` column). A digest match alone never marks a duplicate. Whenever
a document matches an entry, its text and the witness's are fetched by locator and compared byte by byte.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    current_timestamp,
    first,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    pmod,
    regexp_replace,
    sha2,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType
from pyspark.sql.streaming import StreamingQuery

from scaletrend.llm.joins import join_lookup
from scaletrend.llm.located import LOCATOR_TYPE, ParquetSource, locator, dedup_sort_key
from scaletrend.llm.texts import sanitised_text
from scaletrend.operators.skew import adaptive_skew_join
from scaletrend.sources.scratch import Stage, new_scratch_path, staging
from scaletrend.sources.table import Table
from scaletrend.streaming.runner import StreamOptions, start_stream

_STATE_STORE_CONF = {
    "providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "rocksdb.changelogCheckpointing.enabled": "true",
    "rocksdb.trackTotalNumberOfRows": "false",
    # Share one memory budget across an executor's state stores, and disable disk preallocation.
    "rocksdb.boundedMemoryUsage": "true",
    "rocksdb.allowFAllocate": "false",
    # This budget is off-heap, so it competes with idle Python workers left over from earlier jobs.
    "rocksdb.maxMemoryUsageMB": "96",
    "rocksdb.writeBufferSizeMB": "16",
}

# Matches for one digest are compared in salt buckets of about this size, each with its own copy of the witness.
_HITS_PER_SALT = 32
_MAX_SALT_BUCKETS = 50_000

_STREAM_INPUT_SCHEMA = f"digest string, doc_id long, locator {LOCATOR_TYPE}"
_INDEX_ENTRY_SCHEMA = f"digest string, group_size long, keeper struct<unnamed: boolean, doc_id: long, locator: {LOCATOR_TYPE}>"


def sha256(text: Column) -> Column:
    return sha2(text, 256)


def normalise_whitespace() -> Column:
    """Collapse each run of ASCII whitespace to one space. The regex skips single spaces, which need no replacement."""
    return regexp_replace(sanitised_text(), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")


class DedupIndex:
    """Deduplication index for the documents in ``source``, persisted under ``path`` on shared storage."""

    def __init__(
        self,
        source: ParquetSource,
        path: str,
        digest: Callable[[Column], Column] = sha256,
    ) -> None:
        def make_table(name: str, schema_ddl: str, key: str) -> Table:
            return Table(
                source.spark, f"{path}/{name}", StructType.fromDDL(schema_ddl), [key]
            )

        self._source = source
        self._checkpoint = f"{path}/checkpoint"
        self._digest = digest
        self._arrivals = make_table("arrivals", _STREAM_INPUT_SCHEMA, "locator")
        self._entries = make_table("shared_digests", _INDEX_ENTRY_SCHEMA, "digest")
        self._collisions = make_table("collisions", "digest string", "digest")

    def start(
        self, interval: str | None = None, files_per_batch: int | None = None
    ) -> StreamingQuery:
        """Ingest new files, either once or every ``interval``. A stopped stream resumes from its checkpoint."""
        stream_df = self._source.stream(
            _create_rocksdb_session(self._source.spark), files_per_batch
        )
        digest = self._digest(normalise_whitespace()).alias("digest")
        # Both branches below reuse this shuffle, so each text is read and hashed only once.
        hashed_df = stream_df.select(digest, "doc_id", locator(stream_df)).repartition(
            "locator"
        )
        timestamped_df = hashed_df.withColumn("batch_time", current_timestamp())
        entries_df = timestamped_df.groupBy("digest").agg(
            count("*").alias("group_size"),
            F.min(dedup_sort_key()).alias("keeper"),
            F.min(struct("batch_time", "locator"))["locator"].alias("witness"),
        )
        documents_df = hashed_df.select(
            "digest", struct("doc_id", "locator").alias("document")
        )
        output_df = documents_df.unionByName(
            entries_df.filter(col("group_size") > 1), allowMissingColumns=True
        )
        return start_stream(
            output_df,
            self._record,
            StreamOptions(self._checkpoint, interval, files_per_batch),
        )

    def verdicts(self) -> DataFrame:
        """Return ``(doc_id, keep_id, group_size, kept, digest, locator)`` for every document ingested so far."""
        ingested_df = self._arrivals.read()
        collisions_df = self._collisions.read()
        grouped_df = join_lookup(
            ingested_df, self._entries.read(), ["digest"], ["locator"], "left"
        )
        if not collisions_df.isEmpty():
            colliding_docs_df = join_lookup(
                ingested_df, collisions_df, ["digest"], ["locator"], "semi"
            )
            grouped_df = grouped_df.join(collisions_df, "digest", "anti").unionByName(
                self._grouped_by_text(colliding_docs_df)
            )
        canonical_doc = coalesce("keeper", dedup_sort_key())
        return grouped_df.select(
            "doc_id",
            canonical_doc["doc_id"].alias("keep_id"),
            coalesce("group_size", lit(1)).alias("group_size"),
            (canonical_doc["locator"] == col("locator")).alias("kept"),
            "digest",
            "locator",
        )

    def _record(self, batch_df: DataFrame, batch_tag: str) -> None:
        with staging(self._source.spark) as stage:
            batch_df = stage(batch_df)
            # The arrivals table is committed last, and the two preceding upserts are idempotent, so retries are safe.
            if self._arrivals.has(batch_tag):
                return
            new_docs_df = (
                batch_df.filter(isnull("group_size"))
                .select("digest", "document.*")
                .to(self._arrivals.schema)
            )
            entries_df = batch_df.filter(isnotnull("group_size"))
            first_seen_df = entries_df.select("digest", "group_size", "witness")
            matches_df = join_lookup(
                new_docs_df, first_seen_df, ["digest"], ["locator"], store=stage
            )
            collisions_df = self._false_hits(
                matches_df.filter(col("locator") != col("witness")), stage
            )
            if not collisions_df.isEmpty():
                self._collisions.upsert(collisions_df, batch_tag)
            self._entries.upsert(entries_df.to(self._entries.schema), batch_tag)
            self._arrivals.append(new_docs_df, batch_tag)

    def _false_hits(self, matches_df: DataFrame, stage: Stage) -> DataFrame:
        """Return the digests with a hash collision, where a matching document's text differs from the witness's."""
        num_buckets = least(
            ceil(col("group_size") / _HITS_PER_SALT), lit(_MAX_SALT_BUCKETS)
        )
        locator_pair = array(
            struct(col("locator"), lit(True).alias("is_hit")),
            struct(col("witness").alias("locator"), lit(False).alias("is_hit")),
        )
        salted_df = matches_df.select(
            "digest",
            pmod(xxhash64("locator"), num_buckets).alias("lane"),
            inline(locator_pair),
        )
        requests_df = stage(salted_df.distinct())
        texts_df = self._source.fetch(requests_df, col("text")).withColumn(
            "text", normalise_whitespace()
        )
        bucket_window = Window.partitionBy("digest", "lane").orderBy("is_hit")
        is_mismatch = col("text") != first("text").over(
            bucket_window.rowsBetween(Window.unboundedPreceding, 0)
        )
        counts_df = stage(
            texts_df.select(when(is_mismatch, col("digest")).alias("digest"))
            .groupBy("digest")
            .count()
        )
        if (counts_df.agg(F.sum("count")).first()[0] or 0) != requests_df.count():
            raise RuntimeError(
                f"rows of {self._source.path} have moved since they were indexed"
            )
        return counts_df.select("digest").dropna()

    def _grouped_by_text(self, colliding_docs_df: DataFrame) -> DataFrame:
        """Regroup documents by their full text when their digest has a known hash collision."""
        texts_df = self._source.fetch(colliding_docs_df, col("text")).withColumn(
            "text", normalise_whitespace()
        )
        groups_df = texts_df.groupBy("text").agg(
            count("*").alias("group_size"), F.min(dedup_sort_key()).alias("keeper")
        )
        return adaptive_skew_join(texts_df, groups_df, ["text"]).drop("text")


def find_copies(docs: DataFrame) -> DataFrame:
    """Build a new index of ``docs`` and return ``(doc_id, keep_id, group_size, kept, digest, locator)`` for each row.

    Texts are duplicates if they are identical after collapsing each run of ASCII whitespace to one space; null is
    treated as empty. Exactly one row per group is ``kept``: the one with the smallest id, nulls last, with ties broken
    by storage order. Fully identical rows are therefore treated like any other duplicate. Even very long texts are
    compared in full and must fit in one task. Files added after ``docs`` was opened are excluded. Other columns are
    ignored, and empty input produces an empty result.
    """
    return _build_dedup_index(ParquetSource.of(docs, ["doc_id", "text"]))[1]


def deduplicate_exact(docs: DataFrame) -> DataFrame:
    """Return the rows that :func:`find_copies` marks as ``kept``, with all their columns unchanged."""
    source, results_df = _build_dedup_index(ParquetSource.of(docs))
    return source.without(results_df.filter(~col("kept")))


def _build_dedup_index(source: ParquetSource) -> tuple[ParquetSource, DataFrame]:
    """Return the indexed source and its deduplication results. If new files arrive meanwhile, index a copy instead."""
    index = DedupIndex(source, new_scratch_path(source.spark, "copies"))
    index.start().awaitTermination()
    return (
        (source, index.verdicts())
        if source.is_all_there_is()
        else _build_dedup_index(ParquetSource.copy_of(source.read()))
    )


def _create_rocksdb_session(spark: SparkSession) -> SparkSession:
    """Create a session with ``spark``'s settings and the RocksDB state store, leaving ``spark`` unchanged."""
    session = spark.newSession()
    for name, value in spark.conf.getAll.items():
        if session.conf.isModifiable(name):
            session.conf.set(name, value)
    for name, value in _STATE_STORE_CONF.items():
        session.conf.set(f"spark.sql.streaming.stateStore.{name}", value)
    return session
