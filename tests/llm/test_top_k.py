import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from scaletrend.llm import queries, queries_sql
from scaletrend.llm.cover_tree import HIGHEST, LOWEST, DualTreeSearch
from scaletrend.llm.top_k import quantise_embeddings, search_top_k
from tests.compare import assert_same_rows
from tests.llm.corpus import rows_of, run_sql

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(query_ids, vectors: np.ndarray, k: int) -> list[tuple]:
    results = []
    for query_id in query_ids:
        scores = (vectors @ vectors[query_id]).tolist()
        top_ids = sorted(
            (vec_id for vec_id in range(len(vectors)) if vec_id != query_id),
            key=lambda vec_id: (-scores[vec_id], vec_id),
        )[:k]
        results += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    return results


def search(query_ids: np.ndarray, vectors: np.ndarray, k: int) -> DualTreeSearch:
    min_scores = np.full(len(query_ids), LOWEST)
    return DualTreeSearch(
        query_ids, vectors[query_ids], min_scores, np.arange(len(vectors)), vectors, k
    )


def generate_clustered_vectors(count: int, dim: int = 16) -> np.ndarray:
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(40, dim))
    centres *= 1_000 / np.linalg.norm(centres, axis=1, keepdims=True)
    return (
        centres[rng.integers(40, size=count)] + rng.normal(scale=15, size=(count, dim))
    ).astype(np.int64)


@settings(max_examples=150, deadline=None)
@given(
    seed=st.integers(0, 10**6),
    count=st.integers(1, 150),
    width=st.integers(1, 6),
    spread=st.sampled_from([1, 3, 1000, 10**9]),
    k=st.integers(1, 9),
)
def test_dual_tree_search_matches_brute_force(seed, count, width, spread, k):
    vectors = np.random.default_rng(seed).integers(-spread, spread + 1, (count, width))
    query_ids = np.arange(0, count, 3)
    actual = search(query_ids, vectors, k).run(leaf_size=[2, 8, 64][seed % 3])
    expected = [
        (query_id, vec_id, score)
        for query_id, _, vec_id, score in brute_force_top_k(query_ids, vectors, k)
    ]
    assert sorted(zip(*actual)) == sorted(expected)


def test_prunes_most_pairs_on_clustered_data():
    vectors = generate_clustered_vectors(10_000)
    query_ids = np.arange(0, 10_000, 5)
    tree_search = search(query_ids, vectors, 10)
    tree_search.run(leaf_size=32)
    assert tree_search.pairs_scored < 0.1 * len(vectors) * len(query_ids)


def test_query_matches_sql(spark, sample_dir):
    assert_same_rows(
        queries.nearest_vectors(spark, sample_dir),
        run_sql(queries_sql.NEAREST_VECTORS, sample_dir),
    )


def test_skewed_data_across_many_cells_and_blocks_matches_brute_force(spark):
    vectors = generate_clustered_vectors(1_500)
    vectors[1::3] = vectors[1]
    vectors_df = spark.createDataFrame(list(enumerate(vectors.tolist())), VECTOR_SCHEMA)
    result = search_top_k(
        vectors_df.filter("vec_id % 5 = 0"), vectors_df, k=7, block_rows=60
    )
    assert rows_of(result) == brute_force_top_k(range(0, 1_500, 5), vectors, 7)


def test_quantisation_drops_invalid_embeddings_and_rounds_down(spark):
    embeddings = [
        [0.5, -0.0001],
        None,
        [1.0, None],
        [float("nan"), 0.0],
        [float("-inf"), 0.0],
        [],
        [3e38, 0.0],
    ]
    schema = "vec_id long, embedding array<float>, vector int"
    embeddings_df = spark.createDataFrame(
        [(*row, 0) for row in enumerate(embeddings)], schema
    )
    assert rows_of(quantise_embeddings(embeddings_df)) == [
        (0, [512, -1]),
        (5, []),
        (6, [HIGHEST, 0]),
    ]


def test_handles_edge_case_rows_and_fewer_than_k_candidates(spark):
    rows = [
        (0, [2, 1]),
        (1, [1]),
        (1, [1]),
        (1, [5, 5]),
        (None, [9, 9]),
        (2, None),
        (3, []),
        (4, [-1, None, 7]),
    ]
    rows.append((5, [HIGHEST, 0]))
    vectors_df = spark.createDataFrame(
        [(*row, 0, 0) for row in rows], f"{VECTOR_SCHEMA}, cell int, score int"
    )
    actual = rows_of(search_top_k(vectors_df.filter("vec_id = 0"), vectors_df))
    assert actual == [(0, 1, 5, HIGHEST), (0, 2, 1, 2), (0, 3, 3, 0), (0, 4, 4, -2)]


@pytest.mark.parametrize("empty_side", [0, 1])
def test_empty_input_returns_empty_result(spark, empty_side):
    input_dfs = [
        spark.createDataFrame(
            [] if side == empty_side else [(side, [1])], VECTOR_SCHEMA
        )
        for side in (0, 1)
    ]
    assert search_top_k(*input_dfs).collect() == []
