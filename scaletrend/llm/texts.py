"""Helpers for passing text to Python workers in size-bounded blocks and memoising per-word computations."""

import re
from collections.abc import Callable, Iterator
from functools import cached_property
from itertools import pairwise
from math import inf
from sys import getsizeof

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

Kernel = Callable[[pa.Array], dict[str, pa.Array]]

BLOCK_BYTES = 8 << 20
STRETCH = 100_000

WHITE_SPACE = re.compile(rb"\s")

# Approximate per-entry overhead of a dict's hash table.
_SLOT_BYTES = 48


def sanitised_text() -> Column:
    """Return the ``text`` column as valid UTF-8, with nulls replaced by empty strings."""
    return make_valid_utf8(coalesce(col("text"), lit("")))


def blocks(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into contiguous slices whose total ``sizes`` exceed ``limit`` by less than one item."""
    offsets = np.cumsum(sizes) - sizes
    block_starts = np.flatnonzero(np.diff(offsets // limit, prepend=-1))
    return (
        slice(start, end)
        for start, end in pairwise([*block_starts.tolist(), len(sizes)])
    )


def iter_text_blocks(texts: pa.Array) -> Iterator[slice]:
    yield from blocks(pc.binary_length(texts).to_numpy(), BLOCK_BYTES)
    # Python workers are reused, so Arrow would otherwise retain its peak memory allocation across later tasks.
    pa.default_memory_pool().release_unused()


def iter_text_chunks[Text: (str, bytes)](
    text: Text, boundary: re.Pattern = WHITE_SPACE
) -> Iterator[Text]:
    """Split a text into chunks, each ending before the first ``boundary`` after :data:`STRETCH` characters or bytes.

    This lets callers avoid holding all the words of a long text in memory at once.
    """
    start = 0
    while match := boundary.search(text, start + STRETCH):
        yield text[start : match.start()]
        start = match.start()
    yield text[start:]


def apply_text_kernel(text: Column, kernel: Kernel, schema: str) -> Column:
    """Apply ``kernel`` as an Arrow UDF, returning a struct with the given ``schema``. ``text`` must not be null."""

    @arrow_udf(schema)
    def apply_kernel(texts: pa.Array) -> pa.Array:
        results = (kernel(texts[block]) for block in iter_text_blocks(texts))
        return pa.concat_arrays(
            [pa.record_batch(result).to_struct_array() for result in results]
        )

    return apply_kernel(text)


def map_documents(
    docs: DataFrame, content: Column, kernel: Kernel, schema: str
) -> DataFrame:
    """Apply ``kernel`` to each document's ``content``, returning ``doc_id`` and the columns in ``schema``.

    Output is streamed back from Python one block at a time, which suits large results.
    """

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, contents in (batch.columns for batch in batches):
            for block in iter_text_blocks(contents):
                yield pa.record_batch(
                    {"doc_id": doc_ids[block], **kernel(contents[block])}
                )

    input_df = docs.select(col("doc_id").cast("long"), content.alias("content"))
    return input_df.mapInArrow(apply_kernel, f"doc_id long, {schema}")


class TaskLocalCacheMixin:
    """Mixin that excludes cached properties from pickling, so each task rebuilds them on demand."""

    def __getstate__(self) -> dict:
        cached_names = {
            name
            for name, member in vars(type(self)).items()
            if isinstance(member, cached_property)
        }
        return {
            name: value
            for name, value in vars(self).items()
            if name not in cached_names
        }


class BoundedCache(dict):
    """A dict that memoises ``compute(key)``. Only short keys are cached, and all entries are evicted when full."""

    def __init__(
        self,
        compute: Callable,
        max_entries: int = 600_000,
        max_key_length: int = 48,
        max_bytes: float = inf,
    ) -> None:
        self._compute = compute
        self._max_entries = max_entries
        self._max_key_length = max_key_length
        self._max_bytes = self._room = max_bytes

    def __missing__(self, key):
        value = self._compute(key)
        if len(key) <= self._max_key_length:
            entry_bytes = getsizeof(key) + getsizeof(value) + _SLOT_BYTES
            if len(self) >= self._max_entries or entry_bytes > self._room:
                self.clear()
                self._room = self._max_bytes
            self[key] = value
            self._room -= entry_bytes
        return value
