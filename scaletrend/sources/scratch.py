"""Materialize intermediate results in the cluster's shared checkpoint directory so that they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cache
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from scaletrend.sources.files import OwnedFolder

# Takes a DataFrame, an optional partition column ``by``, and Parquet writer options.
Stage = Callable[..., DataFrame]

PARQUET_CODEC = "zstd"


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """A path that nothing uses yet, under the folder that ``spark.checkpoint.dir`` names."""
    return f"{_get_scratch_root(spark).rstrip('/')}/scaletrend-{label}-{uuid4().hex}"


def materialize(rows: DataFrame, **layout: str) -> DataFrame:
    """Write ``rows`` to Parquet and read them back. The files are kept because lazy results depend on them."""
    return _materialize_to_parquet(
        rows.sparkSession, rows, new_scratch_path(rows.sparkSession, "result"), **layout
    )


@contextmanager
def staging(spark: SparkSession) -> Iterator[Stage]:
    """Yield a function like :func:`materialize` whose files are deleted when the context exits."""
    folder = OwnedFolder(spark, new_scratch_path(spark, "staging"))
    try:
        yield lambda rows, **layout: _materialize_to_parquet(
            spark, rows, f"{folder.uri}/{uuid4().hex}", **layout
        )
    finally:
        folder.remove()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within the context. Unlike staging, this preserves partitioning, so readers share one shuffle."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def observed(stage: Stage, rows: DataFrame, *aggregates: Column) -> tuple:
    """Return the staged ``rows``, followed by the values of small ``aggregates`` observed during the write."""
    observation = Observation()
    staged_df = stage(
        rows.observe(
            observation, *(column.alias(f"_{i}") for i, column in enumerate(aggregates))
        )
    )
    return staged_df, *observation.get.values()


def _materialize_to_parquet(
    spark: SparkSession,
    rows: DataFrame,
    path: str,
    by: str | None = None,
    **options: str,
) -> DataFrame:
    rows.write.options(**options).parquet(
        path, partitionBy=by, compression=PARQUET_CODEC
    )
    return spark.read.schema(rows.schema).parquet(path)


def _get_scratch_root(spark: SparkSession) -> str:
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not context.master.startswith("local"):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return _get_local_scratch_root()


@cache
def _get_local_scratch_root() -> str:
    return tempfile.mkdtemp(prefix="scaletrend-")
