"""Skew-resistant joins for data where one key accounts for a large fraction of the rows.

Only the Bloom filter used by ``prefilter`` and the sparse joins has a broadcast hint, and its size
is bounded. Elsewhere, Spark broadcasts a side that is below the session's broadcast threshold.
"""

from collections.abc import Iterable, Sequence
from functools import reduce
from math import isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    ceil,
    col,
    count_if,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    shiftright,
    struct,
    try_divide,
    xxhash64,
)

from repolink.scaling.observing import materialize_counted

JoinKeys = str | Sequence[str]

PAIRS_PER_TASK = 100_000

_KEY_HASH_COLUMN = "_key_hash"
# With this few right rows for a key, the left side's size is a fair estimate of the output size.
_SMALL_ROW_COUNT = 8
_FILTER_SLOTS = 1 << 21
# Offsets of the Bloom filter bit indexes in a key's hash, well above the bits that select its slot.
_FILTER_BIT_SHIFTS = (40, 46, 52, 58)


def skew_join(
    left: DataFrame, right: DataFrame, on: JoinKeys, how: str = "inner"
) -> DataFrame:
    """Equi-join so that adaptive query execution (AQE) can always split hot keys across tasks.

    Spark splits a skewed partition only if both sides come directly from a shuffle and no later
    step relies on the join's partitioning. A side that was just aggregated by the join key
    breaks the first condition, and a later grouping by that key breaks the second. Adding the
    key hash to the join keys gives the join its own partitioning, which restores both. It also
    lets the sort-merge join compare a number instead of long paths with a common prefix.
    """
    keys = _as_list(on)
    left_types = dict(left.dtypes)
    right_types = dict(right.dtypes)
    if any(left_types[key] != right_types[key] for key in keys):
        raise TypeError(
            f"the types of {keys} differ, so equal values would hash differently"
        )
    key_hash = xxhash64(*keys)
    left = left.withColumn(_KEY_HASH_COLUMN, key_hash)
    right = right.withColumn(_KEY_HASH_COLUMN, key_hash)
    return left.join(right, [_KEY_HASH_COLUMN, *keys], how).drop(_KEY_HASH_COLUMN)


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: JoinKeys,
    share: int = PAIRS_PER_TASK,
    n_pairs: int = 0,
) -> DataFrame:
    """Inner-join distinct rows on a many-to-many key, salting the hot keys.

    The output can be far larger than the inputs. AQE measures only the inputs, and would leave all
    of a key's output pairs to one task. So a key with more than ``share`` pairs is split into a
    grid of cells with about that many each. Left rows are hashed to a grid row and right rows to a
    grid column. Finding hot keys takes a pass over both sides, so materialize a costly side first.

    If ``n_pairs``, the expected output size, exceeds ``share`` per core, the join uses one task per
    ``share`` pairs. The data per task then no longer grows with the tables.
    """
    keys = _as_list(on)
    spark = left.sparkSession
    min_partitions = -(-n_pairs // share)
    is_large = min_partitions > spark.sparkContext.defaultParallelism

    def get_salt_count(own: str, other: str) -> Column:
        return ceil(col(own) / greatest(lit(isqrt(share)), share / col(other))).alias(
            own
        )

    is_left = col("_is_left").isNotNull()
    all_keys = union_all(
        [left.select(*keys, lit(True).alias("_is_left")), right.select(*keys)]
    )
    counts = count_if(is_left).alias("_left"), count_if(~is_left).alias("_right")
    is_hot = col("_left") > try_divide(lit(share), "_right")
    if not is_large:
        is_hot &= col("_right") > _SMALL_ROW_COUNT
    hot_keys = all_keys.dropna(subset=keys).groupBy(*keys).agg(*counts).filter(is_hot)
    salt_counts = hot_keys.select(
        *keys, get_salt_count("_left", "_right"), get_salt_count("_right", "_left")
    )
    salt_counts, n_hot_keys = materialize_counted(salt_counts, "grids")
    if not n_hot_keys and not is_large:
        return skew_join(left, right, keys)

    n_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")), min_partitions
    )
    # If the sides differed in nullability, the join would cast them, then reshuffle and coalesce.
    salted_key = (
        struct(*salt_counts.columns)
        .cast(salt_counts.schema.toNullable())
        .alias("_cell")
    )

    def add_salt(rows: DataFrame, own: str, other: str) -> DataFrame:
        row_hash = xxhash64(*(name for name, dtype in rows.dtypes if dtype != "binary"))
        return (
            skew_join(rows.dropna(subset=keys), salt_counts, keys, "left")
            .fillna(1, [own, other])
            .withColumn(own, pmod(row_hash, col(own)))
            .withColumn(other, explode(sequence(lit(0), col(other) - 1)))
            .select(salted_key, *rows.drop(*keys).columns)
            # An explicit partition count stops AQE from coalescing small partitions.
            .repartition(n_partitions, "_cell")
        )

    joined = add_salt(left, "_left", "_right").join(
        add_salt(right, "_right", "_left"), "_cell"
    )
    return joined.select(*(col("_cell")[key].alias(key) for key in keys), "*").drop(
        "_cell"
    )


def prefilter(rows: DataFrame, other: DataFrame, on: JoinKeys) -> DataFrame:
    """Drop most rows whose key isn't in ``other``, without a shuffle. An exact join must follow.

    This is a blocked Bloom filter: a key sets four of the 64 bits in one of a fixed number of
    slots, and only non-empty slots are broadcast. The false positive rate is about 1% at ten
    million keys, and rises beyond that. The key types must match on both sides.
    """
    return _join_bloom_filter(rows, other, on, "left_semi")


def sparse_semi_join(rows: DataFrame, other: DataFrame, on: JoinKeys) -> DataFrame:
    """Semi-join to a materialized ``other`` that few rows match. Most non-matches skip the shuffle."""
    return semi_join(prefilter(rows, other, on), other, on)


def sparse_anti_join(rows: DataFrame, other: DataFrame, on: JoinKeys) -> DataFrame:
    """Anti-join counterpart of ``sparse_semi_join``. Scans the rows twice but shuffles few of them."""
    false_positives = anti_join(prefilter(rows, other, on), other, on)
    return _join_bloom_filter(rows, other, on, "left_anti").unionByName(false_positives)


def semi_join(rows: DataFrame, other: DataFrame, on: JoinKeys) -> DataFrame:
    """Return the rows whose key occurs in ``other``. Either side may have duplicate keys."""
    return skew_join(rows, _distinct_keys(other, on), on, "left_semi")


def anti_join(rows: DataFrame, other: DataFrame, on: JoinKeys) -> DataFrame:
    """Return the rows whose key is null or doesn't occur in ``other``."""
    return skew_join(rows, _distinct_keys(other, on), on, "left_anti")


def with_match_flag(
    rows: DataFrame, other: DataFrame, on: JoinKeys, flag_col: str, unique: bool = False
) -> DataFrame:
    """Add a boolean column ``flag_col`` indicating whether the row's key occurs in ``other``.

    If the key is ``unique`` in ``rows``, it can't be skewed, and a plain join saves a shuffle.
    """
    flagged_keys = _distinct_keys(other, on).withColumn(flag_col, lit(True))
    keys = _as_list(on)
    joined = (
        rows.join(flagged_keys, keys, "left")
        if unique
        else skew_join(rows, flagged_keys, keys, "left")
    )
    return joined.withColumn(flag_col, col(flag_col).isNotNull())


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _join_bloom_filter(
    rows: DataFrame, other: DataFrame, on: JoinKeys, how: str
) -> DataFrame:
    key_hash = xxhash64(*_as_list(on))

    def get_bit_mask(shift: int) -> Column:
        bit_index = shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        return call_function("shiftleft", lit(1).cast("bigint"), bit_index)

    slot = pmod(key_hash, lit(_FILTER_SLOTS))
    key_mask = reduce(
        lambda acc, mask: acc.bitwiseOR(mask), map(get_bit_mask, _FILTER_BIT_SHIFTS)
    )
    bloom_filter = other.groupBy(slot.alias("_slot")).agg(
        bit_or(key_mask).alias("_bits")
    )
    has_all_bits = key_mask.bitwiseAND(bitwise_not("_bits")) == 0
    return rows.join(
        broadcast(bloom_filter), (slot == col("_slot")) & has_all_bits, how
    )


def _distinct_keys(rows: DataFrame, on: JoinKeys) -> DataFrame:
    """Deduplicate keys before the shuffle, since AQE can't split the lookup side of the join."""
    return rows.select(*_as_list(on)).distinct()


def _as_list(on: JoinKeys) -> list[str]:
    return [on] if isinstance(on, str) else list(on)
