"""Vector whitening using shifted CholeskyQR (Fukaya et al., SIAM Journal on Scientific Computing 42, 2020).

The centred rows X are factored as QR, and the small R has the same singular values and right singular vectors as X.
Computing them from the covariance instead would square the condition number and lose the low-variance components that
whitening amplifies.

Each pass orthogonalises the rows with the factors found so far and aggregates their Gram matrix, whose Cholesky factor
becomes the next factor. Q is never materialised: tasks repeat the triangular solves, so only Gram matrices are shuffled
or collected.
"""

import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    coalesce,
    col,
    floor,
    forall,
    get,
    lit,
    posexplode_outer,
    try_add,
    try_multiply,
    try_subtract,
)
from pyspark.sql.types import IntegralType

from scaletrend.functions.numbers import clamp, is_finite

# One shifted and two unshifted passes suffice unless the data is singular; each extra pass shrinks its null directions.
MIN_PASSES, MAX_PASSES = 3, 6

_EPSILON = np.finfo(float).eps
_MAX_QUANTISED_VALUE = float(2**52)

Transform = Callable[[pa.Array], np.ndarray]


@dataclass(frozen=True)
class CentringStats:
    """Vector ``count`` and per-dimension ``sums`` used for mean centring. The sums are exact for integer vectors.

    Shorter vectors are padded with ``fill``.
    """

    count: int
    sums: list[int] | list[float]
    fill: int

    def centred(self, vectors: pa.Array) -> np.ndarray:
        """Return the vectors as a matrix with the mean, rounded to double precision, subtracted."""
        n_dims = len(self.sums)
        if not n_dims or not len(vectors):
            return np.zeros((len(vectors), n_dims))
        if pc.max(pc.list_value_length(vectors)).as_py() > n_dims:
            vectors = pc.list_slice(vectors, 0, n_dims)
        matrix = np.full((len(vectors), n_dims), float(self.fill))
        matrix[
            np.arange(n_dims) < pc.list_value_length(vectors).to_numpy()[:, None]
        ] = vectors.flatten().to_numpy()
        return matrix - [total / self.count for total in self.sums]

    def scaled_deviation(self) -> Column:
        """Return the exact sum of ``(count * entry - sum) ** 2`` over an integer ``vector``; null on long overflow."""
        divmods = [divmod(total, self.count) for total in self.sums]
        quotients, remainders = (
            lit(np.array([pair[i] for pair in divmods], np.int64)) for i in range(2)
        )

        def squared_deviation(quotient: Column, dimension: Column) -> Column:
            entry = coalesce(get("vector", dimension), lit(self.fill))
            scaled = try_multiply(try_subtract(entry, quotient), lit(self.count))
            deviation = try_subtract(scaled, get(remainders, dimension))
            return try_multiply(deviation, deviation)

        return aggregate(
            F.transform(quotients, squared_deviation), lit(0).cast("long"), try_add
        )


@dataclass(frozen=True)
class WhiteningModel:
    """Fitted whitening transform. ``components`` rows are unit covariance eigenvectors, by descending ``variances``.

    Each component's largest-magnitude entry is positive. Variances within rounding error of zero are set to 0.
    ``residual`` is the mean that remains after centring with ``centre``.
    """

    centre: CentringStats
    residual: np.ndarray
    components: np.ndarray
    variances: np.ndarray

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / (self.variances.sum() or 1)

    def project(self, vectors: pa.Array, n_components: int | None) -> np.ndarray:
        scales = np.sqrt(np.where(self.variances > 0, self.variances, np.inf))
        return (self.centre.centred(vectors) - self.residual) @ (
            self.components.T / scales
        )[:, :n_components]


def filter_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Return ``(vec_id, vector)`` for the rows whose ``embedding`` is not null and has only finite entries."""
    is_valid = forall("embedding", lambda entry: is_finite(entry).eqNullSafe(True))
    return embeddings.filter(is_valid).select(
        "vec_id", col("embedding").alias("vector")
    )


def quantise_vectors(vectors: DataFrame, scale: int, offset: int = 0) -> DataFrame:
    """Quantise each entry to the long ``floor(scale * entry) + offset``, with the floor clamped to ±2^52."""

    def quantise_entry(entry: Column) -> Column:
        return (
            floor(
                clamp(
                    entry.cast("double") * scale,
                    -_MAX_QUANTISED_VALUE,
                    _MAX_QUANTISED_VALUE,
                )
            )
            + offset
        )

    return vectors.withColumn("vector", F.transform("vector", quantise_entry))


def fit_whitening(vectors: DataFrame, fill: int = 0) -> WhiteningModel:
    """Fit a whitening model on all rows of a ``vector`` column, such as the output of :func:`filter_valid_vectors`.

    Uses the population covariance (divisor n). Duplicate rows are all counted, and shorter vectors are padded with
    ``fill``. Tied variances get an arbitrary orthonormal basis of their eigenspace. Other columns are ignored, and an
    empty input yields a model with no components.
    """
    centre = _compute_centring_stats(vectors, fill)
    n_dims, factors = len(centre.sums), []
    residual = np.zeros(n_dims)
    while n_dims and len(factors) < MAX_PASSES:
        gram, sums = _compute_gram_matrix(
            vectors, partial(_orthogonalise, centre, residual, tuple(factors)), n_dims
        )
        if not factors:
            residual = sums / centre.count
        if not gram.any():
            break
        factors.append(_shifted_cholesky(gram, centre.count, always_shift=not factors))
        if (
            len(factors) >= MIN_PASSES
            and np.linalg.norm(gram - np.eye(n_dims), 2) < 0.5
        ):
            break
    if not n_dims or not gram.any():
        return WhiteningModel(centre, residual, np.eye(n_dims), np.zeros(n_dims))

    _, singular_values, components = np.linalg.svd(reduce(np.matmul, reversed(factors)))
    singular_values[singular_values <= n_dims * _EPSILON * singular_values[0]] = 0
    signs = np.sign(components[np.arange(n_dims), np.abs(components).argmax(axis=1)])
    return WhiteningModel(
        centre, residual, components * signs[:, None], singular_values**2 / centre.count
    )


def whiten(
    vectors: DataFrame, model: WhiteningModel, n_components: int | None = None
) -> DataFrame:
    """Add ``whitened``: the centred ``vector`` projected onto the leading components and scaled to unit variance.

    The rows need not be the training data. The result is null for a vector that is null or has a null or non-finite
    entry, and 0 for zero-variance components. Entries beyond the fitted dimensions are ignored. Rows are transformed
    independently, without a shuffle, and other columns are preserved.
    """

    @arrow_udf("array<double>")
    def project(batch: pa.Array) -> pa.Array:
        is_valid = _valid_vector_mask(batch)
        matrix = model.project(batch.filter(is_valid), n_components)
        offsets = pa.array(
            np.append(0, np.cumsum(is_valid)) * matrix.shape[1], pa.int32()
        )
        return pa.ListArray.from_arrays(
            offsets, matrix.ravel(), mask=pa.array(~is_valid)
        )

    return vectors.withColumn("whitened", project("vector"))


def save_whitening(spark: SparkSession, model: WhiteningModel, path: str) -> None:
    """Write a model to a new Parquet directory, one row per dimension, so new vectors can be mapped to its space."""
    centre = model.centre
    n_dims = len(model.variances)
    columns = {
        "position": pa.array(range(n_dims), pa.int32()),
        "count": pa.array([centre.count] * n_dims, pa.int64()),
        "fill": pa.array([centre.fill] * n_dims, pa.int64()),
        # Serialise sums as JSON so that both doubles and arbitrarily large integers round-trip exactly.
        "sum": pa.array(map(json.dumps, centre.sums), pa.string()),
        "residual": model.residual,
        "component": pa.array(list(model.components), pa.list_(pa.float64())),
        "variance": model.variances,
    }
    spark.createDataFrame(pa.table(columns)).write.parquet(path)


def load_whitening(spark: SparkSession, path: str) -> WhiteningModel:
    """Load a model written by :func:`save_whitening`. The round trip is bit-exact."""
    table = spark.read.parquet(path).toArrow().sort_by("position")
    count, fill = (pc.max(table[name]).as_py() or 0 for name in ("count", "fill"))
    centre = CentringStats(
        count, [json.loads(total) for total in table["sum"].to_pylist()], fill
    )
    components = (
        pc.list_flatten(table["component"]).to_numpy().reshape(len(table), len(table))
    )
    return WhiteningModel(
        centre, table["residual"].to_numpy(), components, table["variance"].to_numpy()
    )


def identity_error(
    vectors: DataFrame, model: WhiteningModel, n_components: int | None = None
) -> float:
    """Return the maximum absolute difference between the whitened covariance and the identity matrix.

    ``vectors`` must be the data the model was fitted on. Zero-variance components are excluded.
    """
    if not (n_dims := int(np.count_nonzero(model.variances[:n_components]))):
        return 0.0
    gram, sums = _compute_gram_matrix(
        vectors, partial(model.project, n_components=n_dims), n_dims
    )
    mean = sums / model.centre.count
    return float(
        np.abs(gram / model.centre.count - np.outer(mean, mean) - np.eye(n_dims)).max()
    )


def _valid_vector_mask(vectors: pa.Array) -> np.ndarray:
    end_offsets = np.cumsum(pc.list_value_length(vectors).fill_null(0).to_numpy())
    invalid_indices = pc.indices_nonzero(
        pc.invert(pc.is_finite(vectors.flatten()).fill_null(False))
    ).to_numpy()
    is_valid = np.array(vectors.is_valid())
    is_valid[np.searchsorted(end_offsets, invalid_indices, "right")] = False
    return is_valid


def _compute_centring_stats(vectors: DataFrame, fill: int) -> CentringStats:
    is_integral = isinstance(
        vectors.schema["vector"].dataType.elementType, IntegralType
    )
    entries = vectors.select(posexplode_outer("vector").alias("dimension", "entry"))
    total = F.sum(col("entry").cast("decimal(28, 0)" if is_integral else "double"))
    stats = {
        row[0]: row[1:]
        for row in entries.groupBy("dimension").agg(F.count("*"), total).collect()
    }
    count = stats.pop(None, [0])[0] + stats.get(0, [0])[0]
    sums = [
        (int if is_integral else float)(total) + fill * (count - n)
        for _, (n, total) in sorted(stats.items())
    ]
    return CentringStats(count, sums, fill)


def _compute_gram_matrix(
    vectors: DataFrame, transform: Transform, n_dims: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the Gram matrix and column sums of the transformed vectors. Each task emits only the upper triangle."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((n_dims, n_dims))
        sums = np.zeros(n_dims)
        for rows in (transform(batch["vector"]) for batch in batches):
            gram += rows.T @ rows
            sums += rows.sum(axis=0)
        values = np.append(sums, gram[np.triu_indices(n_dims)])
        yield pa.record_batch({"cell": np.arange(len(values)), "value": values})

    partials = vectors.select("vector").mapInArrow(
        aggregate_partition, "cell long, value double"
    )
    values = (
        partials.groupBy("cell")
        .agg(F.sum("value").alias("value"))
        .toArrow()
        .sort_by("cell")["value"]
        .to_numpy()
    )
    gram = np.zeros((n_dims, n_dims))
    gram[np.triu_indices(n_dims)] = values[n_dims:]
    return gram + np.triu(gram, 1).T, values[:n_dims]


def _shifted_cholesky(gram: np.ndarray, n_rows: int, always_shift: bool) -> np.ndarray:
    """Return the upper Cholesky factor of a Gram matrix.

    The diagonal is shifted by a rounding error bound if ``always_shift`` is set or rounding could cause a breakdown.
    """
    n_dims = len(gram)
    eigenvalues = np.linalg.eigvalsh(gram)
    shift = 11 * (
        np.sqrt(n_rows) * n_dims + n_dims * (n_dims + 1)
    ) * _EPSILON * eigenvalues[-1] - min(eigenvalues[0], 0)
    if always_shift or eigenvalues[0] < shift:
        gram = gram + shift * np.eye(n_dims)
    return np.linalg.cholesky(gram, upper=True)


def _orthogonalise(
    centre: CentringStats, residual: np.ndarray, factors: tuple, vectors: pa.Array
) -> np.ndarray:
    return reduce(_solve_upper, factors, centre.centred(vectors) - residual)


def _solve_upper(rows: np.ndarray, factor: np.ndarray) -> np.ndarray:
    """Solve ``Q @ factor = rows`` for Q by forward substitution."""
    columns = np.array(rows.T, order="C")
    for i, column in enumerate(columns):
        column -= factor[:i, i] @ columns[:i]
        column /= factor[i, i]
    return columns.T
