"""Exact top-k maximum inner product search, using cover trees over both the queries and the data.

The top level of the data tree is distributed across the cluster: each vector is assigned to the *cell* of its nearest
centre, and each cell has a covering radius. A query first searches its most promising (*home*) cell. The kth score
found there is a lower bound that prunes whole cells and seeds the pruning in the rest. Within a cell, a dual-tree
search runs on each pair of query and data blocks. Blocks are hash-partitioned by id, which avoids skew even if a third
of the table has the same vector.
"""

from collections.abc import Iterator
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    forall,
    greatest,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    xxhash64,
)

from scaletrend.llm.cover_tree import (
    LOWEST,
    DualTreeSearch,
    build_greedy_net,
    inner_product_upper_bound,
)
from scaletrend.llm.joins import create_broadcast_df
from scaletrend.sources.scratch import materialize

BLOCK_ROWS = 16_384

# Centres are selected from a sample of at most 8 rows per cell. They affect performance only, never the result.
MAX_CELLS = 1_024
_SAMPLE_PER_CELL = 8
_MIN_BLOCK_ROWS = 256


class _CellIndex(NamedTuple):
    """Materialised ``(vec_id, vector, cell)`` rows, with each cell's centre, radius and row count."""

    rows: DataFrame
    centres: np.ndarray
    radii: np.ndarray
    sizes: np.ndarray


def quantise_embeddings(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """Return ``(vec_id, vector)`` with each component ``x`` of ``embedding`` quantised to ``floor(scale * x)``.

    Rows are dropped if their embedding is null or contains a null, NaN or infinity. Components that overflow a long
    are clamped to the long range.
    """
    values = col("embedding").cast("array<double>")
    finite_df = embeddings.filter(forall(values, lambda x: F.abs(x) < float("inf")))
    return finite_df.select(
        "vec_id", transform(values, lambda x: floor(x * scale)).alias("vector")
    )


def search_top_k(
    queries: DataFrame, data: DataFrame, k: int = 10, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return ``(query_id, rank, vec_id, score)`` for the top ``k`` rows of ``data`` by inner product with each query.

    Both inputs hold ``(vec_id, vector)`` with integer components. A query never matches its own id, and matches all
    other rows if there are fewer than ``k``. Ties are broken by id. A task holds about ``block_rows`` of each input.

    Rows with a null id or vector are dropped, and null components are treated as zero. Duplicate ids are resolved by
    keeping the smallest vector. Shorter vectors are zero-padded, and scores that overflow a long are clamped to its
    range. Other columns are ignored. The result is empty if either input is empty.
    """
    queries = materialize(_deduplicate_vectors(queries))
    data = materialize(_deduplicate_vectors(data))
    n_rows, n_dims = data.agg(
        count("*"), greatest(F.max(F.size("vector")), lit(1))
    ).first()
    n_partitions = int(data.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    block_rows = min(block_rows, max(_MIN_BLOCK_ROWS, ceil(n_rows / n_partitions)))
    index = _build_index(
        data,
        _select_centres(data, n_rows, n_dims, min(MAX_CELLS, n_rows // block_rows + 1)),
    )

    unbounded_df = queries.withColumn("floor", lit(LOWEST))
    home_matches = materialize(
        _keep_top_k(
            _search_cells(
                _route_queries_to_cells(unbounded_df, index, home=True),
                index,
                k,
                block_rows,
            ),
            k,
        )
    )
    kth_scores = home_matches.filter(col("rank") == k).select(
        col("query_id").alias("vec_id"), "score"
    )
    bounded_df = queries.join(kth_scores, "vec_id", "left").withColumn(
        "floor", coalesce("score", lit(LOWEST))
    )
    other_matches = _search_cells(
        _route_queries_to_cells(bounded_df, index, home=False), index, k, block_rows
    )
    return _keep_top_k(home_matches.drop("rank").unionByName(other_matches), k)


def _deduplicate_vectors(vectors: DataFrame) -> DataFrame:
    valid_df = vectors.select(
        col("vec_id").cast("long"), col("vector").cast("array<long>")
    ).dropna()
    return valid_df.groupBy("vec_id").agg(F.min("vector").alias("vector"))


def _select_centres(
    data: DataFrame, n_rows: int, n_dims: int, n_cells: int
) -> np.ndarray:
    sample_size = _SAMPLE_PER_CELL * n_cells
    bucket = pmod(xxhash64("vec_id"), lit(n_rows + 1))
    sample = (
        data.filter(bucket < 2 * sample_size)
        .orderBy(bucket, "vec_id")
        .limit(sample_size)
        .toArrow()
    )
    points = (
        _to_padded_matrix(sample["vector"], n_dims).astype(float)
        if sample.num_rows
        else np.zeros((1, n_dims))
    )
    return np.array(build_greedy_net(points, points[0], 0, n_cells)[0])


def _build_index(data: DataFrame, centres: np.ndarray) -> _CellIndex:
    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = _to_padded_matrix(batch["vector"], centres.shape[1]).astype(float)
            cells = (points @ centres.T - (centres**2).sum(axis=1) / 2).argmax(axis=1)
            distances = np.linalg.norm(points - centres[cells], axis=1)
            yield batch.append_column("cell", pa.array(cells)).append_column(
                "distance", pa.array(distances)
            )

    assigned_df = materialize(
        data.mapInArrow(
            assign_cells, "vec_id long, vector array<long>, cell long, distance double"
        )
    )
    radii = np.zeros(len(centres))
    sizes = np.zeros(len(centres), int)
    for cell, radius, size in (
        assigned_df.groupBy("cell").agg(F.max("distance"), count("*")).collect()
    ):
        radii[cell], sizes[cell] = radius, size
    return _CellIndex(assigned_df.drop("distance"), centres, radii, sizes)


def _route_queries_to_cells(
    queries: DataFrame, index: _CellIndex, home: bool
) -> DataFrame:
    """Return one row per query and ``cell`` whose score upper bound reaches the query's ``floor``.

    Considers only the query's home cell if ``home`` is true, and only the other cells otherwise.
    """
    cells = np.flatnonzero(index.sizes) if index.sizes.any() else np.arange(1)
    centres = index.centres[cells]
    radii = index.radii[cells]

    @arrow_udf("array<long>")
    def find_cells(vectors: pa.Array, min_scores: pa.Array) -> pa.Array:
        points = _to_padded_matrix(vectors, centres.shape[1]).astype(float)
        products = points @ centres.T
        norms = np.linalg.norm(points, axis=1, keepdims=True)
        upper_bounds = inner_product_upper_bound(
            products, norms, 0, np.linalg.norm(centres, axis=1), radii
        )
        is_home = np.arange(len(cells)) == products.argmax(axis=1, keepdims=True)
        is_candidate = (is_home == home) & (
            upper_bounds >= min_scores.to_numpy()[:, None]
        )
        offsets = pa.array(
            np.append(0, np.cumsum(is_candidate.sum(axis=1))), pa.int32()
        )
        return pa.ListArray.from_arrays(
            offsets, pa.array(cells[np.nonzero(is_candidate)[1]])
        )

    routed_df = materialize(
        queries.select(
            "vec_id", "vector", "floor", find_cells("vector", "floor").alias("cells")
        )
    )
    return routed_df.withColumn("cell", explode("cells")).drop("cells")


def _search_cells(
    routed_df: DataFrame, index: _CellIndex, k: int, block_rows: int
) -> DataFrame:
    """Return the top matches for each routed query from each data block of its cell."""
    n_dims = index.centres.shape[1]

    def search_blocks(queries: pa.Table, data: pa.Table) -> pa.Table:
        matches = [np.empty(0, np.int64)] * 3
        if queries.num_rows and data.num_rows:
            query_args = (
                queries["vec_id"].to_numpy(),
                _to_padded_matrix(queries["vector"], n_dims),
                queries["floor"].to_numpy(),
            )
            matches = DualTreeSearch(
                *query_args,
                data["vec_id"].to_numpy(),
                _to_padded_matrix(data["vector"], n_dims),
                k,
            ).run()
        return pa.table(list(matches), names=["query_id", "vec_id", "score"])

    query_counts = routed_df.groupBy("cell").count().collect()
    block_counts = [
        (cell, ceil(n / block_rows), max(1, ceil(index.sizes[cell] / block_rows)))
        for cell, n in query_counts
    ]
    column_types = dict.fromkeys(["cell", "query_blocks", "data_blocks"], pa.int64())

    def group_by_block_pair(df: DataFrame, side: str, other: str) -> GroupedData:
        """Hash each row to one block of its own ``side``, and replicate it for every block of the ``other`` side."""
        # Build the lookup per side, because the two sides of a cogroup must not share a DataFrame.
        block_counts_df = create_broadcast_df(
            df.sparkSession, block_counts, **column_types
        )
        bucketed_df = df.join(block_counts_df, "cell").withColumn(
            f"{side}_block", _block(f"{side}_blocks")
        )
        replicated_df = bucketed_df.withColumn(
            f"{other}_block", explode(sequence(lit(0), col(f"{other}_blocks") - 1))
        )
        return replicated_df.groupBy("cell", "query_block", "data_block")

    cogrouped = group_by_block_pair(routed_df, "query", "data").cogroup(
        group_by_block_pair(index.rows, "data", "query")
    )
    return cogrouped.applyInArrow(
        search_blocks, "query_id long, vec_id long, score long"
    )


def _block(block_count_col: str) -> Column:
    return pmod(xxhash64("vec_id", "cell"), block_count_col)


def _keep_top_k(matches: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _to_padded_matrix(vectors: pa.Array | pa.ChunkedArray, n_dims: int) -> np.ndarray:
    """Zero-pad or truncate the vectors to the data's ``n_dims``. Extra components would only be multiplied by zero."""
    padded = pc.list_slice(vectors, 0, n_dims, return_fixed_size_list=True)
    return np.asarray(pc.list_flatten(padded).fill_null(0)).reshape(-1, n_dims)
