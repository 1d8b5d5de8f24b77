"""Helpers for joining per-key results back to their source rows at any scale."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from scaletrend.operators.bloom import bloom_prefilter, bloom_split
from scaletrend.operators.skew import HotKeys, compute_hot_key_splits, salted_join
from scaletrend.sources.scratch import Stage, materialize

# Broadcast threshold for DataFrames of ids, digests and locators, checked against an actual row count.
BROADCAST_ROWS = 200_000


def join_lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: list[str],
    salt_by: list[str],
    how: str = "inner",
    store: Stage = materialize,
) -> DataFrame:
    """Join materialized ``rows`` to a narrow lookup with one row per key. Broadcast if small, else salt hot keys."""
    lookup_df = store(lookup_df)
    if lookup_df.count() <= BROADCAST_ROWS:
        return rows.join(broadcast(lookup_df), keys, how)
    return salted_join(
        rows,
        lookup_df,
        keys,
        materialize_hot_keys(rows, keys, store=store),
        salt_by,
        how,
    )


def materialize_hot_keys(
    rows: DataFrame,
    keys: list[str],
    hot_rows: int | None = None,
    store: Stage = materialize,
) -> HotKeys | None:
    """Return the bounded list of hot keys, if any. It is materialized rather than collected, so it stays in the JVM."""
    hot_keys_df = store(compute_hot_key_splits(rows, keys, hot_rows))
    return None if hot_keys_df.isEmpty() else HotKeys(keys, broadcast(hot_keys_df))


def join_with_bloom_filter(
    wide_df: DataFrame, lookup_df: DataFrame, key: str
) -> DataFrame:
    """Join a scan to a narrow, materialized lookup.

    If the lookup is too large to broadcast, a Bloom filter limits the shuffle to likely matches.
    """
    if (count := lookup_df.count()) <= BROADCAST_ROWS:
        return wide_df.join(broadcast(lookup_df), key)
    return bloom_prefilter(wide_df, lookup_df.select(key), count).join(lookup_df, key)


def anti_join_with_bloom_filter(
    wide_df: DataFrame, excluded_keys_df: DataFrame, key: str
) -> DataFrame:
    """Return the rows of a scan whose unique ``key`` is not in the materialized ``excluded_keys_df``.

    If the keys are too many to broadcast, rows that the Bloom filter rules out as matches skip the shuffle. False
    positives are identified from the keys alone and joined back afterwards, so dropped rows need not be shuffled either.
    """
    if (count := excluded_keys_df.count()) <= BROADCAST_ROWS:
        return wide_df.join(broadcast(excluded_keys_df), key, "anti")
    candidates_df, unmatched_df = bloom_split(wide_df, excluded_keys_df, count)
    false_positives_df = materialize(
        candidates_df.select(key).join(excluded_keys_df, key, "anti")
    )
    return unmatched_df.unionByName(
        join_with_bloom_filter(wide_df, false_positives_df, key)
    )


def broadcast_if_small(narrow_df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame if it is small enough; otherwise leave it to a shuffle join."""
    return broadcast(narrow_df) if narrow_df.count() <= BROADCAST_ROWS else narrow_df


def create_broadcast_df(
    spark: SparkSession, rows: list[tuple], **columns: pa.DataType
) -> DataFrame:
    """Create a broadcast DataFrame from a list whose size the caller must bound. Reading it starts no Python worker."""
    return broadcast(
        spark.createDataFrame(
            pa.Table.from_struct_array(pa.array(rows, pa.struct(columns)))
        )
    )
