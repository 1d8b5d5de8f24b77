import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from scaletrend.llm import queries
from scaletrend.llm.whitening import (
    fit_whitening,
    identity_error,
    load_whitening,
    save_whitening,
    whiten,
)
from scaletrend.sources.snapshot import table_path
from tests.llm.corpus import rows_of


def make_vectors_df(spark, matrix):
    return spark.createDataFrame(
        pa.table({"vec_id": np.arange(len(matrix)), "vector": list(matrix)})
    ).repartition(3)


def run_whitening_query(spark, data_dir, embeddings, ids=None):
    columns = {
        "vec_id": pa.array(range(len(embeddings)) if ids is None else ids, pa.int64()),
        "embedding": pa.array(embeddings, pa.list_(pa.float32())),
        **{
            name: pa.array(["noise"] * len(embeddings), pa.string())
            for name in ("vector", "whitened", "position")
        },
    }
    pq.write_table(pa.table(columns), table_path(str(data_dir), "embeddings"))
    return queries.whitened_embeddings(spark, str(data_dir))


def test_query_matches_eigendecomposition(spark, sample_dir):
    table = pq.read_table(table_path(sample_dir, "embeddings")).sort_by("vec_id")
    x = (
        np.floor(64 * np.array(table["embedding"].to_pylist())).astype(np.int64)
        + 1_000_000
    )
    scaled = len(x) * x - x.sum(axis=0)
    centred = scaled / len(x)
    eigenvalues, eigenvectors = (
        array[..., ::-1] for array in np.linalg.eigh(centred.T @ centred / len(x))
    )
    expected = centred @ eigenvectors[:, :32] / np.sqrt(eigenvalues[:32])

    result = (
        queries.whitened_embeddings(spark, sample_dir)
        .orderBy("vec_id", "component")
        .toArrow()
    )
    actual = {
        name: result[name].to_numpy().reshape(len(x), 32)
        for name in result.column_names
    }
    assert (actual["component"] == np.arange(1, 33)).all() and (
        actual["n"] == len(x)
    ).all()
    assert (actual["deviation"].T == (scaled**2).sum(axis=1)).all()
    assert (
        np.abs(
            actual["whitened"] * np.sign(actual["whitened"][0] * expected[0]) - expected
        ).max()
        < 1e-11
    )
    assert np.allclose(
        actual["explained"], eigenvalues[:32] / eigenvalues.sum(), rtol=1e-12, atol=0
    )
    assert 0 < actual["identity_error"].max() < 1e-13


def test_fit_preserves_low_variance_components_lost_by_covariance_method(spark):
    rng = np.random.default_rng(0)
    samples = rng.normal(size=(600, 8))
    left = np.linalg.qr(samples - samples.mean(axis=0))[0]
    right = np.linalg.qr(rng.normal(size=(8, 8)))[0]
    singular_values = np.logspace(0, -11, 8)
    matrix = left * singular_values @ right
    vectors_df = make_vectors_df(spark, matrix)
    model = fit_whitening(vectors_df)
    assert np.allclose(model.variances, singular_values**2 / 600, rtol=1e-4, atol=0)
    assert not np.allclose(
        np.linalg.eigvalsh(matrix.T @ matrix)[::-1],
        singular_values**2,
        rtol=0.5,
        atol=0,
    )
    assert identity_error(vectors_df, model) < 1e-4


@pytest.mark.parametrize("rows", [3, 200])
def test_zero_variance_components_whiten_to_zero(spark, rows):
    independent = np.random.default_rng(1).integers(-30, 30, (rows, 2)) + 1_000_000
    vectors_df = make_vectors_df(
        spark,
        np.column_stack(
            [independent, independent.sum(axis=1), np.full(rows, 7), independent[:, 0]]
        ),
    )
    model = fit_whitening(vectors_df)
    whitened = np.array(whiten(vectors_df, model).toArrow()["whitened"].to_pylist())
    assert np.allclose(
        whitened.T @ whitened / rows, np.diag([1, 1, 0, 0, 0]), atol=1e-9
    )
    assert (model.variances[2:] == 0).all()


def test_handles_invalid_rows_tied_variances_and_duplicates(spark, tmp_path):
    invalid = [None, [None, 1.0], [math.nan, 1.0], [1.0, -math.inf]]
    unit_vectors = [[1.0, 0.0], [-1.0], [0.0, 1.0], [0.0, -1.0]]
    result = run_whitening_query(
        spark,
        tmp_path,
        [*invalid, *unit_vectors, *unit_vectors, []],
        [*range(4), *[None, 5, 6, 7] * 2, 8],
    ).toArrow()
    assert result.num_rows == 9 * 2 and set(result["n"].to_pylist()) == {9}
    assert set(result["deviation"].to_pylist()) == {0, (9 * 64) ** 2}
    assert np.allclose(result["explained"], 0.5) and np.allclose(
        result["identity_error"], 0
    )
    assert np.isclose((result["whitened"].to_numpy() ** 2).sum(), 9 * 2)


def test_deviation_is_null_on_long_overflow(spark, tmp_path):
    assert (
        rows_of(
            run_whitening_query(spark, tmp_path, [[3e38], [-3e38]]),
            "deviation",
            "explained",
        )
        == [(None, 1.0)] * 2
    )


@pytest.mark.parametrize(
    ("embeddings", "expected"),
    [([], []), ([[]], []), ([[0.5]], [(0, 1, 1, 0, 0.0, 0.0, 0.0)])],
)
def test_handles_empty_and_single_row_tables(spark, tmp_path, embeddings, expected):
    assert rows_of(run_whitening_query(spark, tmp_path, embeddings)) == expected


@pytest.mark.parametrize("entry_type", [int, float])
def test_saved_model_whitens_new_vectors_and_returns_null_for_invalid_ones(
    spark, tmp_path, entry_type
):
    matrix = (100 * np.random.default_rng(2).normal(size=(50, 3))).astype(entry_type)
    model = fit_whitening(make_vectors_df(spark, matrix), fill=7)
    save_whitening(spark, model, str(tmp_path / "fit"))
    loaded_model = load_whitening(spark, str(tmp_path / "fit"))
    assert repr(loaded_model.centre) == repr(model.centre)
    assert all(
        (vars(loaded_model)[name] == vars(model)[name]).all()
        for name in ("residual", "components", "variances")
    )

    new_vectors = [
        None,
        [1.0, 2.0, 3.0],
        [None, 1.0, 1.0],
        [],
        [1.0, 1.0, math.nan],
        [4.0, 5.0],
        [math.inf],
    ]
    new_df = spark.createDataFrame(
        pa.table({"vec_id": range(len(new_vectors)), "vector": new_vectors})
    )
    expected = (
        ([[1, 2, 3], [7, 7, 7], [4, 5, 7]] - matrix.mean(axis=0))
        @ model.components.T
        / np.sqrt(model.variances)
    )
    for partitioned_df in (
        new_df.coalesce(1),
        new_df.repartitionByRange(len(new_vectors), "vec_id"),
    ):
        actual = [
            whitened
            for _, whitened in rows_of(
                whiten(partitioned_df, loaded_model), "vec_id", "whitened"
            )
        ]
        assert actual[::2] == [None] * 4 and np.allclose(actual[1::2], expected)


def test_model_fitted_on_empty_input_can_be_saved_and_loaded(spark, tmp_path):
    vectors_df = make_vectors_df(spark, np.ones((1, 2)))
    save_whitening(spark, fit_whitening(vectors_df.limit(0)), str(tmp_path / "fit"))
    assert rows_of(
        whiten(vectors_df, load_whitening(spark, str(tmp_path / "fit"))), "whitened"
    ) == [([],)]
