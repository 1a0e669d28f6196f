"""Shared operator utilities: document keys, and helpers for processing text in Python workers."""

import re
from collections.abc import Callable, Iterable, Iterator
from functools import cached_property, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from repolink.scaling import ship_package

_CHUNK_CHARS = 1 << 18
_CHUNK_PATTERN = re.compile(rf".{{1,{_CHUNK_CHARS}}}\S*", re.ASCII | re.DOTALL)


def document_key(docs: DataFrame) -> Column:
    """Return a non-null key that distinguishes documents even with null or duplicate ids."""
    text_hash = xxhash64(docs["text"], docs["text"].isNull())
    return struct(docs["doc_id"].alias("doc_id"), text_hash.alias("text_hash"))


def sanitized_text() -> Column:
    """Return ``text`` with null replaced by an empty string and invalid UTF-8 by U+FFFD."""
    return make_valid_utf8(coalesce("text", lit(""))).alias("text")


def broadcast_per_worker[T](
    spark: SparkSession, factory: Callable[..., T], *args
) -> Callable[[], T]:
    """Broadcast bounded-size model data, and return a getter for ``factory(*args)`` in tasks.

    Each Python worker builds the object once and caches it for the lifetime of the job's plan.
    """
    ship_package(spark)
    broadcast = spark.sparkContext.broadcast(_LazyValue(partial(factory, *args)))
    return lambda: broadcast.value.built


def map_texts(func: Callable[[str], object], return_type: pa.DataType) -> Column:
    """Apply ``func`` to each sanitized text using an Arrow UDF."""

    @arrow_udf(from_arrow_type(return_type))
    def per_text(texts: pa.Array) -> pa.Array:
        return pa.array([func(text.as_py()) for text in texts], return_type)

    return per_text(sanitized_text())


def chunk_text(text: str) -> Iterable[str]:
    """Split a text before ASCII whitespace into chunks small enough to tokenize in memory."""
    if len(text) <= _CHUNK_CHARS:
        return [text]
    return (match[0] for match in _CHUNK_PATTERN.finditer(text))


def slice_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], n_bytes: int = 4 << 20
) -> Iterator[pa.RecordBatch]:
    """Yield slices of about ``n_bytes`` of ``text``, as vectorized code needs far more memory."""
    for batch in batches:
        for start, stop in chunk_ranges_by_size(
            pc.binary_length(batch["text"]).to_numpy(), n_bytes
        ):
            yield batch[start:stop]
            # Arrow would otherwise retain its peak allocation for the lifetime of the worker.
            pa.default_memory_pool().release_unused()


def chunk_ranges_by_size(
    sizes: np.ndarray, target_size: int
) -> Iterator[tuple[int, int]]:
    """Split items into index ranges. Only a range's last item can push it over the target size."""
    chunk_ids = sizes_to_offsets(sizes)[:-1] // target_size
    return pairwise(
        [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist(), len(sizes)]
    )


def sizes_to_offsets(sizes: Iterable[int]) -> np.ndarray:
    """Return the start offset of each contiguous item, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


class _LazyValue[T]:
    def __init__(self, factory: Callable[[], T]):
        self._build = factory

    @cached_property
    def built(self) -> T:
        return self._build()
