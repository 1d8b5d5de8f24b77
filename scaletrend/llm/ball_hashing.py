"""Link 64-bit fingerprints within a small Hamming distance using a meet-in-the-middle search.

Two fingerprints are within a given radius only if some *variant* is within half that radius of both. Each fingerprint
therefore emits all its variants (2,081 for a radius of 4), and a shuffle groups equal variants together.

Variants are shuffled in packed form. A fingerprint's variants that share a bit prefix, or *cell*, go to the same task,
so they are sent as one row and expanded after the shuffle. A cell that would receive too many variants is first split
on a longer prefix, down to single variants if necessary. This bounds the size of every task without dropping any
variants.
"""

from functools import reduce
from itertools import combinations
from math import ceil, comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    explode,
    lit,
    pmod,
    shiftleft,
    shiftrightunsigned,
    xxhash64,
)

from scaletrend.llm.components import contract_to_stars
from scaletrend.llm.joins import broadcast_if_small
from scaletrend.llm.texts import BoundedCache
from scaletrend.sources.scratch import materialize

VARIANTS_PER_BUCKET = 500_000

_FINGERPRINT_BITS = 64
_BITS_PER_SPLIT = 12
_FINGERPRINTS_PER_TASK = 250_000


def link_fingerprints(
    fingerprints_df: DataFrame,
    radius: int,
    variants_per_bucket: int = VARIANTS_PER_BUCKET,
) -> DataFrame:
    """Return ``(node, parent)`` edges with the same connected components as all fingerprint pairs within ``radius``.

    ``fingerprints_df`` must be deduplicated and materialized. ``variants_per_bucket`` is both the average bucket size
    and the maximum cell size.
    """
    reach = ceil(radius / 2)
    num_fingerprints = fingerprints_df.count()
    shuffle_partitions = int(
        fingerprints_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_buckets = max(
        ceil(
            num_fingerprints
            * _hamming_ball_size(_FINGERPRINT_BITS, reach)
            / variants_per_bucket
        ),
        4 * shuffle_partitions,
    )
    mask_cache = BoundedCache(
        lambda ball_params: np.array(_hamming_ball_masks(*ball_params), np.int64)
    )

    def link_bucket(packed: pa.Table) -> pa.Table:
        fingerprints, variants = _expand_variants(packed, reach, mask_cache)
        pairs = np.unique(_find_colliding_pairs(fingerprints, variants), axis=0)
        nodes, parents = contract_to_stars(
            pairs[_hamming_distance(pairs[:, 0], pairs[:, 1]) <= radius]
        )
        return pa.table({"node": nodes, "parent": parents})

    # Fingerprints are tiny until exploded into variants, so partition by row count rather than file size.
    num_tasks = max(
        ceil(num_fingerprints / _FINGERPRINTS_PER_TASK),
        fingerprints_df.sparkSession.sparkContext.defaultParallelism,
    )
    packed_df = _build_packed_variants(
        fingerprints_df.repartition(num_tasks, "fingerprint"),
        reach,
        variants_per_bucket,
    )
    bucket = pmod(xxhash64("free_bits", "cell"), lit(num_buckets)).alias("bucket")
    bucketed_df = packed_df.select(bucket, "fingerprint", "flips", "free_bits")
    return bucketed_df.groupBy("bucket").applyInArrow(
        link_bucket, "node long, parent long"
    )


def _build_packed_variants(
    fingerprints_df: DataFrame, reach: int, variants_per_cell: int
) -> DataFrame:
    """Return packed rows, each representing all variants with the given ``flips`` above the lowest ``free_bits`` bits."""
    packed_df = fingerprints_df.select(
        "fingerprint", lit(0).cast("long").alias("flips")
    )
    finalized_dfs, free_bits = [], _FINGERPRINT_BITS
    while True:
        split_bits = min(_BITS_PER_SPLIT, free_bits)
        free_bits -= split_bits
        masks = F.slice(
            lit(np.array(_hamming_ball_masks(split_bits, reach), np.int64)),
            1,
            _count_remaining_variants(split_bits, reach),
        )
        flips = col("flips").bitwiseOR(shiftleft("mask", free_bits))
        cell = shiftrightunsigned(col("fingerprint").bitwiseXOR(flips), free_bits)
        packed_df = packed_df.withColumn("mask", explode(masks)).select(
            "fingerprint",
            flips.alias("flips"),
            lit(free_bits).alias("free_bits"),
            cell.alias("cell"),
        )
        if not free_bits:
            break
        cell_sizes_df = packed_df.groupBy("cell").agg(
            F.sum(_count_remaining_variants(free_bits, reach)).alias("variants")
        )
        hot_cells_df = materialize(
            cell_sizes_df.filter(col("variants") > variants_per_cell).select("cell")
        )
        if hot_cells_df.isEmpty():
            break
        hot_cells_df = broadcast_if_small(hot_cells_df)
        finalized_dfs.append(packed_df.join(hot_cells_df, "cell", "anti"))
        packed_df = packed_df.join(hot_cells_df, "cell", "semi")
    return reduce(DataFrame.unionByName, [*finalized_dfs, packed_df])


def _count_remaining_variants(num_bits: int, reach: int) -> Column:
    """Count the variants of ``num_bits`` more bits that stay within ``reach``, given a row's existing ``flips``."""
    return lit(
        [
            _hamming_ball_size(num_bits, reach - num_flips)
            for num_flips in range(reach + 1)
        ]
    )[bit_count("flips")]


def _hamming_ball_size(num_bits: int, reach: int) -> int:
    return sum(comb(num_bits, num_flips) for num_flips in range(reach + 1))


def _hamming_ball_masks(num_bits: int, reach: int) -> list[int]:
    """Return all masks with up to ``reach`` of the lowest ``num_bits`` bits set, in ascending order of popcount."""
    return [
        sum(1 << bit for bit in set_bits)
        for n in range(reach + 1)
        for set_bits in combinations(range(num_bits), n)
    ]


def _hamming_distance(left: np.ndarray, right: np.ndarray | int) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64))


def _expand_variants(
    packed: pa.Table, reach: int, mask_cache: BoundedCache
) -> tuple[np.ndarray, np.ndarray]:
    """Expand a bucket's packed rows into parallel arrays of source fingerprints and their variants."""
    fingerprints, flips, free_bits = (
        packed[name].to_numpy() for name in ("fingerprint", "flips", "free_bits")
    )
    ball_keys = free_bits * _FINGERPRINT_BITS + reach - _hamming_distance(flips, 0)
    source_fingerprints, variants = [], []
    for ball_key in np.unique(ball_keys).tolist():
        has_key = ball_keys == ball_key
        masks = mask_cache[divmod(ball_key, _FINGERPRINT_BITS)]
        source_fingerprints.append(np.repeat(fingerprints[has_key], len(masks)))
        variants.append(
            ((fingerprints[has_key] ^ flips[has_key])[:, None] ^ masks).ravel()
        )
    return np.concatenate(source_fingerprints), np.concatenate(variants)


def _find_colliding_pairs(fingerprints: np.ndarray, variants: np.ndarray) -> np.ndarray:
    """Pair each fingerprint that shares a variant with the fingerprint nearest to that variant.

    Two fingerprints within the radius share a variant halfway between them, and both are within the radius of that
    variant's nearest fingerprint. These pairs therefore give the same connected components as all colliding pairs.
    """
    order = np.argsort(variants)
    equals_next = np.diff(variants[order]) == 0
    colliding = order[np.append(equals_next, False) | np.append(False, equals_next)]
    colliding = colliding[
        np.lexsort(
            (
                fingerprints[colliding],
                _hamming_distance(fingerprints[colliding], variants[colliding]),
                variants[colliding],
            )
        )
    ]
    _, nearest, group_ids = np.unique(
        variants[colliding], return_index=True, return_inverse=True
    )
    pairs = np.column_stack(
        [fingerprints[colliding], fingerprints[colliding][nearest][group_ids]]
    )
    return pairs[pairs[:, 0] != pairs[:, 1]]
