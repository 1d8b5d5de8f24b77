"""Detect duplicate deliveries at a cost that does not grow with the size of the history."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from scaletrend.operators.bloom import bloom_prefilter
from scaletrend.operators.skew import find_hot_keys, salted_join
from scaletrend.sources.layout import (
    MAX_FILTER_SUBJECTS,
    any_of,
    compute_covering_ranges,
    collect_subjects_if_few,
    subject_filter,
)
from scaletrend.sources.scratch import Stage, observed
from scaletrend.sources.table import Table

_HISTORY_VERSION = "history"


class DeliveryLedger(Table):
    """A table of all processed deliveries, each with the sequence ``number`` assigned by its ``sender``.

    Sequence numbers increase over time, so ``heads`` stores each sender's high-water mark, and anything above it is
    known to be new without reading the history. Only the rest is looked up, so results are exact in any arrival order.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        sender: list[str],
        number: str,
    ) -> None:
        super().__init__(spark, path, schema, schema.names, order=[number, *sender])
        self.sender, self.number = sender, number
        heads_schema = StructType([schema[name] for name in (*sender, number)])
        self.heads = Table(spark, f"{path}_heads", heads_schema, sender, order=sender)

    def raise_heads(self) -> None:
        """Advance the high-water marks in ``heads`` using the rows written since the last call."""
        if (pending_df := self._unraised()) is not None:
            new_heads_df = self._highest(pending_df)
            subject_ids = (
                collect_subjects_if_few(pending_df) if self.heads.version else None
            )
            old_heads_df = self.heads.rows_of(subject_ids).join(
                new_heads_df, self.sender, "semi"
            )
            self.heads.upsert(
                self._highest(new_heads_df.unionByName(old_heads_df)),
                f"{_HISTORY_VERSION}:{self.version}",
            )

    def find(
        self,
        deliveries_df: DataFrame,
        stage: Stage,
        pending_heads_df: DataFrame | None = None,
        version: int | None = None,
        subject_ids: Collection[str] | None = None,
    ) -> DataFrame:
        """Return a superset of the ledger rows that match ``deliveries_df`` on sender and sequence number.

        Reads the latest version unless ``version`` is given. A stream that tracks high-water marks since the last
        :meth:`raise_heads` call can pass them as ``pending_heads_df`` instead of calling it again.
        If the ``subject_ids`` of the deliveries are given, other subjects' high-water marks are skipped.
        """
        if not self.version or version == 0:
            return self.read(version=version)
        heads_df = self.heads.rows_of(subject_ids)
        if (
            pending_df := (
                self._unraised() if pending_heads_df is None else pending_heads_df
            )
        ) is not None:
            heads_df = self._highest(
                heads_df.union(pending_df.select(heads_df.columns))
            )
        seq_col = col(self.number)
        keys_df = deliveries_df.select(heads_df.columns).distinct()
        hot_keys = find_hot_keys(deliveries_df, self.sender)
        joined_df = salted_join(
            keys_df,
            heads_df.toDF(*self.sender, "head"),
            self.sender,
            hot_keys,
            [self.number],
        )
        within_head_df = joined_df.filter(seq_col <= col("head")).drop("head")
        candidates_df, count, min_seq, max_seq = observed(
            stage, within_head_df, F.count("*"), F.min(seq_col), F.max(seq_col)
        )
        if not count:
            return self.read().limit(0)
        predicate = (
            self._naming(candidates_df)
            if count <= MAX_FILTER_SUBJECTS
            else seq_col.between(min_seq, max_seq)
        )
        history_df = self.rows_of(
            subject_ids if count > MAX_FILTER_SUBJECTS else None, version
        )
        matches_df, match_count = observed(
            stage,
            bloom_prefilter(history_df.filter(predicate), candidates_df, count),
            F.count("*"),
        )
        # Spark optimizes away a join with a DataFrame it knows is empty, which avoids shuffling all the deliveries.
        return matches_df if match_count else matches_df.limit(0)

    def _unraised(self) -> DataFrame | None:
        synced_version = int(self.heads.position(_HISTORY_VERSION) or 0)
        if synced_version == self.version:
            return None
        return (
            self.read()
            if synced_version < self.first_version
            else self.written_after(synced_version)
        )

    def _highest(self, df: DataFrame) -> DataFrame:
        return df.groupBy(self.sender).agg(F.max(self.number).alias(self.number))

    def _naming(self, candidates_df: DataFrame) -> Column:
        subject_ids, seq_numbers = zip(
            *candidates_df.select("subject_id", self.number).collect(), strict=True
        )
        range_filters = [
            col(self.number).between(*bounds)
            for bounds in compute_covering_ranges(seq_numbers)
        ]
        return subject_filter(set(subject_ids)) & any_of(range_filters)
