"""Exact top-k search by inner product.

Vectors are packed into materialized blocks of bounded size. Candidate blocks are coalesced into one
shard per core without a shuffle, and queries are broadcast to them in bounded batches. Each tile (a
query block and a candidate block) is scored by matrix multiplication, followed by a partial top-k
selection. Each task keeps a running top-k list per query, and the lists are merged by tree reduction.
"""

import io
import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    flatten,
    floor,
    forall,
    lit,
    posexplode,
    sort_array,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from repolink.errors import InvalidSetting
from repolink.llm.documents import chunk_ranges_by_size
from repolink.scaling import materialize, scratch_path, ship_package

_SCORES_PER_PRODUCT = 1 << 21
_MAX_BIGINT = 2**63 - 1


class _Block(NamedTuple):
    """A matrix of row vectors sorted by id. ``variants`` distinguishes vectors that share an id."""

    ids: np.ndarray
    variants: np.ndarray
    matrix: np.ndarray

    def to_bytes(self) -> bytes:
        np.savez(buffer := io.BytesIO(), **self._asdict())
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, packed: bytes) -> "_Block":
        return cls(**np.load(io.BytesIO(packed)))


class _Matches(NamedTuple):
    """Candidate matches for the given ``rows`` of a query block. ``losses`` are negated scores."""

    rows: np.ndarray
    losses: np.ndarray
    ids: np.ndarray


def is_finite(vector: Column) -> Column:
    """Check that a vector is non-null and has no null, NaN or infinite components."""
    all_finite = forall(vector, lambda x: F.abs(x.cast("double")) < math.inf)
    return coalesce(all_finite, lit(False))


def search_top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    skip_own_id: bool = True,
    block_values: int = 1 << 19,
    batch_values: int = 1 << 23,
    fan_in: int = 32,
) -> DataFrame:
    """Return up to ``k`` candidates with the highest inner product for each query.

    Rows with a null id or a non-finite vector are dropped, and identical rows are deduplicated.
    Different vectors with the same id are separate queries or candidates. Shorter vectors are
    zero-padded. If both inputs hold integers, scores are exact bigints and an overflow fails the
    job; otherwise they are doubles.

    Args:
        queries, candidates: DataFrames with a bigint ``vec_id`` and a numeric array ``embedding``.
        skip_own_id: Whether to exclude candidates that have the same id as the query.
        block_values: Approximate number of vector components per block.
        batch_values: Maximum number of components per broadcast, unless one block exceeds it.
        fan_in: Number of top-k lists merged at a time.

    Returns:
        ``query_id``, one-based ``rank``, ``vec_id`` and ``score``. Ties are broken by lowest id.
    """
    if k < 1 or block_values < 1 or fan_in < 2:
        raise InvalidSetting(
            "k and block_values must be at least 1, and fan_in at least 2"
        )
    spark = queries.sparkSession
    ship_package(spark)
    element_types = [
        df.schema["embedding"].dataType.elementType for df in (queries, candidates)
    ]
    value_type = (
        "bigint"
        if all(isinstance(dtype, IntegralType) for dtype in element_types)
        else "double"
    )
    candidate_blocks = _pack_blocks(
        candidates, value_type, block_values, row_cost=2
    ).select("packed")
    n_shards = spark.sparkContext.defaultParallelism
    folder = scratch_path(spark, "lists")
    schema = f"query_id bigint, variant bigint, best array<struct<loss: {value_type}, vec_id: bigint>>"
    query_blocks = _pack_blocks(queries, value_type, block_values, row_cost=2 * k)
    for batch_index, batch in enumerate(
        _iter_block_batches(query_blocks, batch_values)
    ):
        broadcast_queries = spark.sparkContext.broadcast(batch)
        search = partial(
            _search_shard, queries=broadcast_queries, k=k, skip_own_id=skip_own_id
        )
        shard_top_k = candidate_blocks.coalesce(n_shards).mapInArrow(search, schema)
        merged = _merge_top_k(
            shard_top_k.withColumn("shard", spark_partition_id()), n_shards, k, fan_in
        )
        merged.write.parquet(f"{folder}/{batch_index}")
        broadcast_queries.destroy()

    results = (
        spark.read.schema(schema).option("recursiveFileLookup", True).parquet(folder)
    )
    ranked = results.select("query_id", posexplode("best"))
    return ranked.select(
        "query_id",
        (col("pos") + 1).alias("rank"),
        "col.vec_id",
        (0 - col("col.loss")).alias("score"),
    )


def _pack_blocks(
    df: DataFrame, value_type: str, block_values: int, row_cost: int
) -> DataFrame:
    """Materialize the distinct valid rows as ``packed`` blocks, each with its size, ``n_values``."""
    vector = col("embedding")
    valid_df = df.filter(col("vec_id").isNotNull() & is_finite(vector)).select(
        col("vec_id").cast("bigint"), vector.cast(f"array<{value_type}>")
    )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            costs = (
                batch["embedding"].value_lengths().to_numpy().astype(np.int64)
                + row_cost
            )
            for start, stop in chunk_ranges_by_size(costs, block_values):
                block = batch[start:stop].sort_by("vec_id")
                keys = block["vec_id"].to_numpy(), block["variant"].to_numpy()
                matrix = _to_padded_matrix(block["embedding"])
                sizes = {"n_values": [matrix.size + row_cost * len(block)]}
                yield pa.record_batch(
                    {"packed": [_Block(*keys, matrix).to_bytes()], **sizes}
                )

    distinct_df = valid_df.distinct().withColumn("variant", xxhash64("vec_id", vector))
    return materialize(
        distinct_df.mapInArrow(pack, "packed binary, n_values bigint"), "blocks"
    )


def _iter_block_batches(blocks: DataFrame, max_values: int) -> Iterator[list[bytes]]:
    """Yield at least one batch of blocks. The driver holds one batch and one partition at a time."""
    batch, batch_size = [], 0
    for packed, n_values in blocks.toLocalIterator():
        if batch and batch_size + n_values > max_values:
            yield batch
            batch, batch_size = [], 0
        batch.append(packed)
        batch_size += n_values
    yield batch


def _search_shard(
    batches: Iterator[pa.RecordBatch], queries: Broadcast, k: int, skip_own_id: bool
) -> Iterator[pa.RecordBatch]:
    query_blocks = list(map(_Block.from_bytes, queries.value))
    top_k = {}
    for packed in (packed for batch in batches for packed in batch["packed"]):
        candidates = _Block.from_bytes(packed.as_py())
        for block_index, block in enumerate(query_blocks):
            matches = [
                *top_k.get(block_index, []),
                *_search_tile(block, candidates, k, skip_own_id),
            ]
            top_k[block_index] = [_top_k_per_row(matches, k)]
    for block_index, ((rows, losses, ids),) in top_k.items():
        query_ids, variants, _ = query_blocks[block_index]
        entries = pa.StructArray.from_arrays([losses, ids], ["loss", "vec_id"])
        top_k_lists = pa.ListArray.from_arrays(
            np.searchsorted(rows, range(len(query_ids) + 1)), entries
        )
        yield pa.record_batch(
            {"query_id": query_ids, "variant": variants, "best": top_k_lists}
        )


def _top_k_per_row(matches: list[_Matches], k: int) -> _Matches:
    rows, losses, ids = map(np.concatenate, zip(*matches))
    order = np.lexsort((ids, losses, rows))
    top_indices = order[
        np.arange(len(rows)) - np.searchsorted(rows[order], rows[order]) < k
    ]
    return _Matches(rows[top_indices], losses[top_indices], ids[top_indices])


def _to_padded_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Build a zero-padded matrix. Integers use the narrowest dtype, as blocks are read often."""
    lengths = vectors.value_lengths().to_numpy()
    values = vectors.flatten().to_numpy()
    dtype = (
        np.min_scalar_type(-min(_max_abs(values) + 1, 2**63))
        if values.dtype.kind == "i"
        else float
    )
    matrix = np.zeros((len(lengths), lengths.max()), dtype)
    matrix[np.arange(lengths.max()) < lengths[:, None]] = values
    return matrix


def _max_abs(integers: np.ndarray) -> int:
    return max(int(integers.max(initial=0)), -int(integers.min(initial=0)))


def _select_exact_dtype(queries: np.ndarray, candidates: np.ndarray) -> type:
    """Return the fastest dtype for exact integer dot products, with no rounding or overflow."""
    bound = _max_abs(queries) * _max_abs(candidates) * queries.shape[1]
    exact_limits = {np.float32: 2**24, np.float64: 2**53, np.int64: _MAX_BIGINT}
    return next(
        (dtype for dtype, limit in exact_limits.items() if bound <= limit), object
    )


def _search_tile(
    query_block: _Block, candidate_block: _Block, k: int, skip_own_id: bool
) -> Iterator[_Matches]:
    """Yield each query's top ``k`` matches within one candidate block."""
    n_dims = min(query_block.matrix.shape[1], candidate_block.matrix.shape[1])
    queries = query_block.matrix[:, :n_dims]
    candidates = candidate_block.matrix[:, :n_dims]
    is_integral = queries.dtype.kind == "i"
    dtype = _select_exact_dtype(queries, candidates) if is_integral else np.float64
    candidates = candidates.T.astype(dtype)

    step = math.ceil(_SCORES_PER_PRODUCT / len(candidate_block.ids))
    for start in range(0, len(query_block.ids), step):
        rows = slice(start, start + step)
        scores = queries[rows].astype(dtype) @ candidates
        self_match_mask = (
            query_block.ids[rows, None] == candidate_block.ids
        ) & skip_own_id
        scores[self_match_mask] = -_MAX_BIGINT - 1 if dtype is np.int64 else -math.inf
        top_mask = _top_k_mask(scores, k) & ~self_match_mask
        top_scores = scores[top_mask]
        if dtype is object and _max_abs(top_scores) > _MAX_BIGINT:
            raise OverflowError(
                "a score is too large for a bigint; search with doubles instead"
            )
        row_indices, column_indices = np.nonzero(top_mask)
        losses = -top_scores.astype(np.int64 if is_integral else np.float64)
        yield _Matches(start + row_indices, losses, candidate_block.ids[column_indices])


def _top_k_mask(scores: np.ndarray, k: int) -> np.ndarray:
    """Return a mask of each row's top ``k`` scores without sorting. Ties go to the lowest index."""
    k = min(k, scores.shape[1])
    threshold = np.partition(scores, -k, axis=1)[:, -k]
    mask = scores >= threshold[:, None]
    n_excess = np.count_nonzero(mask, axis=1) - k
    for row in np.flatnonzero(n_excess > 0):
        mask[row, np.flatnonzero(scores[row] == threshold[row])[-n_excess[row] :]] = (
            False
        )
    return mask


def _merge_top_k(top_k: DataFrame, n_shards: int, k: int, fan_in: int) -> DataFrame:
    """Tree-reduce to one sorted list per query, merging at most ``fan_in`` lists at a time."""
    merged = F.slice(sort_array(flatten(collect_list("best"))), 1, k).alias("best")
    parent_shard = floor(col("shard") / fan_in).alias("shard")
    top_k = top_k.groupBy("query_id", "variant", parent_shard).agg(merged)
    return (
        top_k
        if n_shards <= fan_in
        else _merge_top_k(top_k, math.ceil(n_shards / fan_in), k, fan_in)
    )
