"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002)."""

from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from scaletrend.llm.ball_hashing import VARIANTS_PER_BUCKET, link_fingerprints
from scaletrend.llm.components import find_component_roots
from scaletrend.llm.joins import join_lookup
from scaletrend.llm.located import ParquetSource, locator, dedup_sort_key
from scaletrend.llm.texts import apply_text_kernel, iter_text_chunks, sanitised_text
from scaletrend.sources.scratch import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4

_SEED = 42


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return a 64-bit fingerprint with each bit set if it is set in over half of the text's XXH64 shingle hashes.

    Text is split into words on ASCII whitespace, with A-Z lowercased. A shingle is ``shingle_words`` consecutive words
    joined by spaces, and repeated shingles count each time. A shorter text forms a single shingle, and a text with no
    words has fingerprint zero.
    """

    def compute_fingerprints(texts: pa.Array) -> dict[str, pa.Array]:
        fingerprints = [
            _compute_fingerprint(text, shingle_words)
            for text in texts.cast(pa.binary()).to_pylist()
        ]
        return {"fingerprint": pa.array(fingerprints, pa.int64())}

    return apply_text_kernel(text, compute_fingerprints, "fingerprint long")[
        "fingerprint"
    ].alias("fingerprint")


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id)``, labelling rows with the smallest id in their connected component.

    Documents are linked if their fingerprints are within Hamming distance ``max_distance``. Null, empty and blank texts
    all have fingerprint zero and are linked like any others. Every input row is returned, including duplicate rows and
    rows that share an id. Rows with null ids still link other rows, and ``component_id`` is null only if every id in
    the component is null. A very long text is hashed in full and must fit in one task. Other columns are ignored, and
    empty input gives an empty result.
    """
    fingerprints_df = docs.select("doc_id", simhash(sanitised_text(), shingle_words))
    grouped_df = with_component_min(fingerprints_df, col("doc_id"), max_distance)
    return grouped_df.select(
        "doc_id", "fingerprint", col("least").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one row per group from :func:`find_near_duplicate_groups`, with all columns unchanged.

    The row with the smallest id is kept (nulls last), and ties are broken by storage order.
    """
    source = ParquetSource.of(docs)
    scan = source.read()
    fingerprints_df = scan.select(
        "doc_id", locator(scan), simhash(sanitised_text(), shingle_words)
    )
    grouped_df = with_component_min(fingerprints_df, dedup_sort_key(), max_distance)
    return source.without(grouped_df.filter(col("least.locator") != col("locator")))


def with_component_min(
    df: DataFrame,
    value: Column,
    max_distance: int,
    variants_per_bucket: int = VARIANTS_PER_BUCKET,
) -> DataFrame:
    """Add a ``least`` column with the minimum ``value`` in each row's connected component, linked by ``fingerprint``.

    ``df`` should be narrow. Fingerprints are deduplicated before variants are generated, so any number of identical
    fingerprints forms a single graph node.
    """
    df = materialize(df)
    distinct_df = materialize(
        df.groupBy("fingerprint").agg(
            F.min(value).alias("least"), count("*").alias("copies")
        )
    )
    roots_df = find_component_roots(
        link_fingerprints(distinct_df, max_distance, variants_per_bucket)
    )
    joined_df = distinct_df.join(
        roots_df.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    members_df = materialize(
        joined_df.withColumn("root", coalesce("root", "fingerprint"))
    )
    components_df = members_df.groupBy("root").agg(
        F.min("least").alias("least"), F.sum("copies").alias("size")
    )
    # Most components are singletons, which need no lookup.
    non_singletons_df = components_df.filter(col("size") > 1).select("root", "least")
    minima_df = join_lookup(
        members_df.select("fingerprint", "root"),
        non_singletons_df,
        ["root"],
        ["fingerprint"],
    ).drop("root")
    return join_lookup(df, minima_df, ["fingerprint"], df.columns, "left").withColumn(
        "least", coalesce("least", value)
    )


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    for shingles in _iter_shingle_chunks(text, shingle_words):
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8"
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.min_scalar_type(len(hashes)))
        )
        n_shingles += len(hashes)
    return int(np.packbits(2 * bit_counts > n_shingles).view("<i8")[0])


def _iter_shingle_chunks(text: bytes, shingle_words: int) -> Iterator[Iterable[bytes]]:
    """Yield a text's shingles chunk by chunk. Trailing words that start no full shingle carry over to the next one."""
    words, has_full_shingle = [], False
    for chunk in iter_text_chunks(text):
        words += chunk.lower().split()
        if len(words) >= shingle_words:
            yield map(
                b" ".join, zip(*(words[offset:] for offset in range(shingle_words)))
            )
            words, has_full_shingle = words[len(words) - shingle_words + 1 :], True
    if words and not has_full_shingle:
        yield [b" ".join(words)]
