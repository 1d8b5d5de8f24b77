"""Bloom filters that prefilter the large side of a join at scan time, before the shuffle."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    expr,
    floor,
    get,
    lit,
    shiftrightunsigned,
    xxhash64,
)

# Maximum filter size in 64-bit words, which bounds the broadcast. Extra keys only raise the false positive rate.
MAX_WORDS = 1 << 22

# Below this key count, skip the filter and let Spark broadcast the keys. The setting overrides it per session.
MIN_KEYS = 100_000
MIN_KEYS_SETTING = "spark.scaletrend.minFilteredKeys"

# These values give a false positive rate of about 0.5%.
_KEYS_PER_WORD = 4
_BITS_PER_KEY = 5

# Pack multiple words into each broadcast row to amortise the per-row overhead of several words.
_WORDS_PER_ROW = 16


def should_use_bloom_filter(spark: SparkSession, key_count: int) -> bool:
    return key_count >= int(spark.conf.get(MIN_KEYS_SETTING, str(MIN_KEYS)))


def prefilter_for_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return a superset of the rows in ``df`` that match the materialized ``keys``. Counts the keys eagerly.

    With many keys, the subsequent join is hinted as sort-merge: based on file size, Spark might broadcast millions.
    """
    key_count = keys.count()
    return (
        bloom_prefilter(df, keys, key_count).hint("merge")
        if should_use_bloom_filter(df.sparkSession, key_count)
        else df
    )


def bloom_left_join(
    df: DataFrame, lookup: DataFrame, keys: DataFrame, key_count: int
) -> DataFrame:
    """Left-join ``df`` to a ``lookup`` of ``keys``. Rows that cannot match are scanned separately and skip the shuffle."""
    if not should_use_bloom_filter(df.sparkSession, key_count):
        return df.join(lookup, keys.columns, "left")
    candidates, unmatched = bloom_split(df, keys, key_count)
    return candidates.join(lookup.hint("merge"), keys.columns, "left").unionByName(
        unmatched, allowMissingColumns=True
    )


def bloom_prefilter(df: DataFrame, keys: DataFrame, key_count: int) -> DataFrame:
    """Return all rows of ``df`` that match ``keys`` on the key columns, plus a few false positives."""
    return bloom_split(df, keys, key_count)[0]


def bloom_split(
    df: DataFrame, keys: DataFrame, key_count: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that may match ``keys`` and rows that definitely do not.

    Uses a blocked Bloom filter: a key's hash selects one word and several bits in it, so each probe is one lookup.
    """
    key_hash = col("_digest")
    one = lit(1).cast("long")
    df, keys = [
        side.withColumn("_digest", xxhash64(*keys.columns)) for side in (df, keys)
    ]
    word_index = shiftrightunsigned(key_hash, 6 * _BITS_PER_KEY) % min(
        key_count // _KEYS_PER_WORD + 1, MAX_WORDS
    )
    bit_positions = (
        shiftrightunsigned(key_hash, 6 * n).bitwiseAND(63).cast("int")
        for n in range(_BITS_PER_KEY)
    )
    mask = reduce(
        Column.bitwiseOR,
        (call_function("shiftleft", one, position) for position in bit_positions),
    )
    row_index = floor(word_index / _WORDS_PER_ROW)
    slot = (word_index % _WORDS_PER_ROW).cast("int")
    key_masks = keys.select(
        row_index.alias("_line"), slot.alias("slot"), mask.alias("bits")
    )
    words_sql = ", ".join(
        f"bit_or(if(slot = {index}, bits, 0))" for index in range(_WORDS_PER_ROW)
    )
    bloom_filter = key_masks.groupBy("_line").agg(
        expr(f"array({words_sql})").alias("_words")
    )
    might_contain = (row_index == col("_line")) & (
        mask.bitwiseAND(get("_words", slot)) == mask
    )
    candidates, unmatched = (
        df.join(broadcast(bloom_filter), might_contain, how).drop("_digest")
        for how in ("semi", "anti")
    )
    return candidates, unmatched
