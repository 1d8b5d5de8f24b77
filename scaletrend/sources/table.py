"""A keyed Parquet table with atomic writes.

Parquet has no upsert, and overwriting in place loses rows if the job fails midway. Each write therefore goes to its own
directory, a *segment*, and becomes visible only once a small commit file lists it. Readers drop superseded rows with
one join (merge-on-read). Writers compact segments as they go, so read cost does not grow with the number of writes.
Stored files are never modified or deleted.

A table supports only one writer at a time.
"""

from collections.abc import Callable, Collection, Sequence
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, substring, when
from pyspark.sql.types import BooleanType, IntegerType, StringType, StructType

from scaletrend.operators.bloom import (
    bloom_prefilter,
    bloom_split,
    should_use_bloom_filter,
    bloom_left_join,
)
from scaletrend.schemas import extend_schema
from scaletrend.sources.files import Folder, Journal
from scaletrend.sources.layout import SORTED_FILE_OPTIONS, subject_filter
from scaletrend.sources.scratch import PARQUET_CODEC

RowFilter = Callable[[DataFrame], DataFrame]

# Compaction thresholds: the maximum segments per read, and the maximum ratio of upserted rows to the oldest segment's.
MAX_SEGMENTS = 12
MAX_UPSERT_RATIO = 2

# Compaction skips a segment while it is more than this many times the size of all later segments combined.
_TIER_RATIO = 4


class Segment(NamedTuple):
    """A data directory, its row count, and whether its rows supersede those of earlier segments. Names sort by age."""

    name: str
    rows: int
    replaces: bool


class Commit(NamedTuple):
    """A version's active ``segments``, newly ``written`` segments, writer positions and earliest readable version."""

    version: int
    segments: list[Segment]
    written: list[Segment]
    positions: dict[str, str]
    first_version: int


class Table:
    """A versioned table at ``path``, which reads as empty until its first write.

    ``partition`` is an optional integer expression used for partition pruning. An upsert that moves a row to another
    partition must leave a tombstone in the old one, for readers that scan only that partition. With an ``order``, files
    are sorted so that lookups benefit from Parquet data skipping, and rewrites range-partition the rows across files.

    ``rows_per_key`` is a rough estimate that only affects the query plan used to drop superseded rows.

    Every write returns its rows read back from storage, including any extra columns. Its ``tag``, of the form
    ``writer:position``, is committed with it and retained until that writer's next tag, so that a restarted job can
    tell where to resume.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: list[str],
        partition: Column | None = None,
        order: Sequence[Column | str] = (),
        rows_per_key: int = 1,
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self.key = key
        self.partition = partition
        self.order = order
        self.rows_per_key = rows_per_key
        self._journal = Journal(spark, f"{path}/_commits")

    @property
    def version(self) -> int:
        """The latest committed version, or 0 if there is none."""
        return self._journal.last_number()

    @property
    def first_version(self) -> int:
        """The earliest readable version, set when the table was last overwritten or its history was truncated."""
        return self._commit_at().first_version

    def position(self, writer: str) -> str | None:
        """Return the last position committed by ``writer``, if any."""
        return self._commit_at().positions.get(writer)

    def has(self, tag: str) -> bool:
        writer, _, position = tag.partition(":")
        return self.position(writer) == position

    def read(
        self,
        partitions: Collection[int] | None = None,
        version: int | None = None,
        narrow: RowFilter | None = None,
    ) -> DataFrame:
        """Read the latest snapshot or the one at ``version``, optionally restricted to ``partitions``.

        ``narrow`` filters the scan before superseded rows are dropped. For every row it keeps, it must also keep any
        row or tombstone that supersedes it. Filters on the key always satisfy this.
        """

        def filter_scan(scan_df: DataFrame) -> DataFrame:
            pruned_df = (
                scan_df
                if partitions is None
                else scan_df.filter(col("part").isin(*partitions))
            )
            return narrow(pruned_df) if narrow else pruned_df

        return (
            self._newest(self._commit_at(version).segments, filter_scan)
            .filter(~_is_tombstone())
            .select(self.schema.names)
        )

    def rows_of(
        self, subject_ids: Collection[str] | None, version: int | None = None
    ) -> DataFrame:
        """Read the rows for ``subject_ids``, or all rows if None. The table's key must include the subject."""
        return self.read(
            version=version,
            narrow=lambda scan_df: scan_df.filter(subject_filter(subject_ids)),
        )

    def on_file(self) -> DataFrame:
        """Return every row in the current version's files, including superseded rows and tombstones."""
        return self._scan(self._commit_at().segments).select(self.schema.names)

    def changes_after(self, version: int) -> DataFrame:
        """Return the changes after ``version``, limited to retained history. A ``sign`` of -1 marks a tombstone."""
        versions = range(max(version + 1, self.first_version), self.version + 1)
        written_segments = [
            segment
            for commit_version in versions
            for segment in self._commit_at(commit_version).written
        ]
        return self._scan(written_segments).select(
            *self.schema.names, when(_is_tombstone(), -1).otherwise(1).alias("sign")
        )

    def written_after(self, version: int) -> DataFrame:
        """Return the rows and tombstones from :meth:`changes_after`, without the ``sign`` column."""
        return self.changes_after(version).drop("sign")

    def append(self, df: DataFrame, tag: str = "") -> DataFrame:
        """Append rows whose keys are not already in the table."""
        return self._write(df, tag)

    def upsert(self, df: DataFrame, tag: str = "") -> DataFrame:
        """Upsert ``df``, replacing all stored rows with a matching key. Rows with ``deleted`` true are tombstones."""
        return self._write(df, tag, replaces=True)

    def replace(
        self, df: DataFrame, tag: str = "", arranged: bool = False
    ) -> DataFrame:
        """Overwrite the table and truncate history. ``arranged`` skips the shuffle if ``df`` is range-partitioned by ``order``."""
        return self._write(df, tag, starts_over=True, arranged=arranged)

    def end_history(self, tag: str = "") -> None:
        """Make all earlier versions unreadable with a metadata-only commit."""
        last_commit = self._commit_at()
        self._commit(
            Commit(
                last_commit.version + 1,
                last_commit.segments,
                [],
                _merge_writer_positions(last_commit, tag),
                last_commit.version + 1,
            )
        )

    def compact(self) -> list[str]:
        """Compact the table into one segment and return its :meth:`obsolete_paths`."""
        last_commit = self._commit_at()
        if len(last_commit.segments) > 1:
            version = last_commit.version + 1
            self._commit(
                last_commit._replace(
                    version=version,
                    segments=self._fold(last_commit.segments, 0, version),
                    written=[],
                )
            )
        return self.obsolete_paths()

    def obsolete_paths(self) -> list[str]:
        """Return the directories left by earlier versions and interrupted writes, which a retention job may delete."""
        segment_paths = {
            f"{self.path}/{name}"
            for name in Folder(self.spark, self.path).names()
            if "segment=" in name
        }
        return sorted(
            segment_paths
            - {self._folder(segment.name) for segment in self._commit_at().segments}
        )

    def _write(
        self,
        df: DataFrame,
        tag: str,
        replaces: bool = False,
        starts_over: bool = False,
        arranged: bool = False,
    ) -> DataFrame:
        last_commit = self._commit_at()
        version = last_commit.version + 1
        segment = self._write_segment(
            df, version, replaces, in_ranges=starts_over, arranged=arranged
        )
        written_segments = [segment] if segment.rows else []
        if written_segments or tag or starts_over or not last_commit.version:
            segments = (
                written_segments
                if starts_over
                else [*last_commit.segments, *written_segments]
            )
            start = _find_compaction_start(segments)
            if start == 0 and not self.order and 2 * segment.rows > segments[0].rows:
                segments = self._fold_behind_last(segments, version)
            elif start is not None:
                segments = self._fold(segments, start, version)
            first_version = version if starts_over else last_commit.first_version
            self._commit(
                Commit(
                    version,
                    segments,
                    written_segments,
                    _merge_writer_positions(last_commit, tag),
                    first_version,
                )
            )
        return (
            self.spark.read.schema(df.schema)
            .parquet(self._folder(segment.name))
            .select(df.columns)
        )

    def _write_segment(
        self,
        df: DataFrame,
        version: int,
        replaces: bool,
        in_ranges: bool,
        arranged: bool = False,
    ) -> Segment:
        """Write ``df`` as a segment. Range partitioning (``in_ranges``) costs an extra pass, so small writes skip it."""
        name = f"v{version:010d}-{uuid4().hex}"
        observation = Observation()
        partition_cols = []
        if self.partition is not None:
            df = df.withColumn("part", self.partition)
            partition_cols = ["part"]
        if self.order and in_ranges and not arranged:
            df = df.repartitionByRange(*partition_cols, *self.order)
        elif partition_cols and not arranged:
            df = df.hint("rebalance", *partition_cols)
        df = df.observe(observation, count("*").alias("rows"))
        options = {}
        if self.order:
            df = df.sortWithinPartitions(*partition_cols, *self.order)
            options = SORTED_FILE_OPTIONS
        df.write.options(**options).parquet(
            self._folder(name), partitionBy=partition_cols, compression=PARQUET_CODEC
        )
        return Segment(name, observation.get["rows"], replaces)

    def _fold(self, segments: list[Segment], start: int, version: int) -> list[Segment]:
        """Compact ``segments[start:]`` into one segment, keeping tombstones if older segments remain."""
        retained = segments[:start]
        to_compact = segments[start:]
        df = self._newest(to_compact).filter(~_is_tombstone())
        if replaces := bool(retained) and any(
            segment.replaces for segment in to_compact
        ):
            # Any lookup that matches a deleted row must also match its tombstone.
            dedup_cols = [
                *self.key,
                "part",
                *(name for name in self.order if isinstance(name, str)),
            ]
            df = df.unionByName(
                self._scan(to_compact)
                .filter(_is_tombstone())
                .dropDuplicates(dedup_cols)
            )
        segment = self._write_segment(
            df.drop("segment", "part"), version, replaces, in_ranges=True
        )
        return [*retained, segment] if segment.rows else retained

    def _fold_behind_last(self, segments: list[Segment], version: int) -> list[Segment]:
        """Make the large segment written by ``version`` the base, and rewrite only the live rows of the others."""
        remaining_df = self._newest(segments).filter(
            ~_is_tombstone() & (col("segment") < version)
        )
        compacted = self._write_segment(
            remaining_df.drop("segment", "part"),
            version,
            replaces=False,
            in_ranges=False,
        )
        return [segments[-1], compacted] if compacted.rows else segments[-1:]

    def _newest(
        self, segments: list[Segment], filter_scan: RowFilter = lambda scan_df: scan_df
    ) -> DataFrame:
        """Return the rows and tombstones in ``segments`` that are not superseded by a later segment."""
        upserts = [segment for segment in segments[1:] if segment.replaces]
        if not upserts:
            return filter_scan(self._scan(segments))
        last_upsert_idx = segments.index(upserts[-1])
        older_df = filter_scan(self._scan(segments[:last_upsert_idx]))
        upserted_df = filter_scan(self._scan(upserts))
        latest_versions_df = upserted_df.groupBy(self.key).agg(
            F.max("segment").alias("newest")
        )
        older_count, upserted_count = (
            sum(segment.rows for segment in group)
            for group in (segments[:last_upsert_idx], upserts)
        )
        if self.rows_per_key > 1 and should_use_bloom_filter(self.spark, older_count):
            older_df = self._sifted(
                older_df, latest_versions_df, older_count // self.rows_per_key
            )
        elif 2 * upserted_count < older_count:
            older_df = bloom_left_join(
                older_df,
                latest_versions_df,
                upserted_df.select(self.key),
                upserted_count,
            )
        else:
            older_df = older_df.join(latest_versions_df, self.key, "left")
        current_df = older_df.filter(
            col("segment") >= coalesce("newest", "segment")
        ).drop("newest")
        return current_df.unionByName(
            filter_scan(self._scan(segments[last_upsert_idx:]))
        )

    def _sifted(
        self, older_df: DataFrame, latest_versions_df: DataFrame, key_count: int
    ) -> DataFrame:
        """Return older rows that may be current. Keys are resolved first; only rows ambiguous to the Bloom filters are joined."""
        segment_key = [*self.key, "segment"]
        key_versions_df = (
            older_df.select(segment_key)
            .distinct()
            .join(latest_versions_df.hint("merge"), self.key, "left")
        )
        is_superseded = col("segment") < coalesce("newest", "segment")
        maybe_superseded_df, current_df = bloom_split(
            older_df,
            key_versions_df.filter(is_superseded).select(segment_key),
            key_count,
        )
        ambiguous_df = bloom_prefilter(
            maybe_superseded_df,
            key_versions_df.filter(~is_superseded).select(segment_key),
            key_count,
        )
        return ambiguous_df.join(
            latest_versions_df.hint("merge"), self.key, "left"
        ).unionByName(current_df, allowMissingColumns=True)

    def _scan(self, segments: Sequence[Segment]) -> DataFrame:
        """Read all rows and tombstones in ``segments``, with their version in ``segment`` and partition in ``part``."""
        storage_schema = extend_schema(
            self.schema, deleted=BooleanType(), segment=StringType(), part=IntegerType()
        )
        reader = self.spark.read.schema(storage_schema).option("basePath", self.path)
        segment_paths = [self._folder(segment.name) for segment in segments]
        df = (
            reader.parquet(*segment_paths)
            if segment_paths
            else self.spark.range(0).limit(0).to(storage_schema)
        )
        return df.withColumn("segment", substring("segment", 2, 10).cast("long"))

    def _commit_at(self, version: int | None = None) -> Commit:
        if version is not None and version < self.first_version:
            raise LookupError(f"{self.path} was replaced after version {version}")
        if not (commit_version := self.version if version is None else version):
            return Commit(0, [], [], {}, 0)
        commit = Commit(**self._journal.read(commit_version))
        segments, written_segments = (
            [Segment(*fields) for fields in entries]
            for entries in (commit.segments, commit.written)
        )
        return commit._replace(segments=segments, written=written_segments)

    def _commit(self, commit: Commit) -> None:
        self._journal.write(commit.version, commit._asdict())

    def _folder(self, segment_name: str) -> str:
        return f"{self.path}/segment={segment_name}"


def _merge_writer_positions(last_commit: Commit, tag: str) -> dict[str, str]:
    writer, _, position = tag.partition(":")
    return last_commit.positions | ({writer: position} if tag else {})


def _is_tombstone() -> Column:
    return col("deleted").eqNullSafe(True)


def _find_compaction_start(segments: list[Segment]) -> int | None:
    """Return the index of the first segment to compact, or None if the table is within its thresholds."""
    sizes = [segment.rows for segment in segments]
    if sum(
        segment.rows for segment in segments[1:] if segment.replaces
    ) > MAX_UPSERT_RATIO * sum(sizes[:1]):
        return 0
    if len(segments) <= MAX_SEGMENTS:
        return None
    candidate_starts = (
        start
        for start in range(len(sizes) - 2)
        if sizes[start] <= _TIER_RATIO * sum(sizes[start + 1 :])
    )
    return next(candidate_starts, len(sizes) - 2)
