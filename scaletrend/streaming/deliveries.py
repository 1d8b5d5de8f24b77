"""Union landed records from several sources into one stream that tracks high-water marks per subject and source."""

from collections.abc import Iterator, Mapping
from functools import partial, reduce

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, lit, struct, when
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from scaletrend.schemas import FEED_KEY, MANUAL

_SEQUENCE_SCHEMA = "subject_id string, source string, number long"


def union_with_high_water_marks(streams: Mapping[str, DataFrame]) -> DataFrame:
    """Union the records, nested in one struct column per source, with rows for :func:`get_previous_high_water_marks`.

    Keyed state holds the highest sequence number delivered per subject and source. A micro-batch reads and writes state
    only for its own subjects, regardless of how many others exist or how long their history is. The records themselves
    are not shuffled, and map-side pre-aggregation reduces thousands of rows for a hot key to one.
    """

    def pre_aggregate_max(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            max_per_key = (
                pa.table(batch)
                .group_by(FEED_KEY, use_threads=False)
                .aggregate([("number", "max")])
            )
            yield from max_per_key.select([*FEED_KEY, "number_max"]).rename_columns(
                batch.schema.names
            ).to_batches()

    def update_high_water_mark(
        key: tuple[str, str], pdfs: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        previous_state = state.getOption or ()
        state.update(
            (max([*previous_state, *(int(pdf["number"].max()) for pdf in pdfs)]),)
        )
        if previous_state:
            yield pd.DataFrame([(*key, *previous_state)], columns=[*FEED_KEY, "number"])

    sequence_dfs = (
        records_df.select(
            "subject_id", lit(source), "entry_seq" if source == MANUAL else "fetch_seq"
        )
        for source, records_df in streams.items()
    )
    high_water_marks_df = (
        reduce(DataFrame.union, sequence_dfs)
        .toDF(*FEED_KEY, "number")
        .dropna()
        .mapInArrow(pre_aggregate_max, _SEQUENCE_SCHEMA)
        .groupBy(FEED_KEY)
        .applyInPandasWithState(
            update_high_water_mark,
            _SEQUENCE_SCHEMA,
            "number long",
            "update",
            GroupStateTimeout.NoTimeout,
        )
    )
    nested_dfs = (
        records_df.select(struct("*").alias(source))
        for source, records_df in streams.items()
    )
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        nested_dfs,
        high_water_marks_df,
    )


def select_source_records(batch_df: DataFrame, source: str) -> DataFrame:
    return batch_df.where(isnotnull(source)).select(f"{source}.*")


def get_previous_high_water_marks(batch_df: DataFrame) -> DataFrame:
    """Return the prior high-water mark for each subject and source in this batch, using the ledgers' column names."""
    is_manual = col("source") == MANUAL
    sequence_number = col("number")
    return batch_df.where(sequence_number.isNotNull()).select(
        *FEED_KEY,
        when(~is_manual, sequence_number).alias("fetch_seq"),
        when(is_manual, sequence_number).alias("entry_seq"),
    )
