"""Bounded stratified sampling of training data, independent of how a table is partitioned."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, log2, shiftrightunsigned, when, xxhash64

from repolink.scaling import materialize, skew_join

# Levels are log-scale hash buckets. Each holds about 1% more hashes than the previous one,
# regardless of table size.
_LEVELS_PER_DOUBLING = 64


class StratifiedSample(NamedTuple):
    """The distinct sampled ``rows`` and the per-label ``quotas`` used to select them."""

    rows: DataFrame
    quotas: DataFrame

    @property
    def shares(self) -> dict[object, float]:
        """The sampling fraction per label. Collects to the driver, so use only with few labels."""
        return dict(self.quotas.select("label", "share").collect())


def sample_per_label(df: DataFrame, limit: int) -> StratifiedSample:
    """Sample up to ``limit`` distinct rows per non-null ``label``, or all of them if they fit.

    The rows with the lowest hashes are selected. The cutoff comes from a histogram rather than a
    sort, so no task has to hold all of a label's rows, but the sample is about 1% below the limit.
    """
    df = df.dropna(subset="label")
    row_hash = xxhash64(*df.columns)
    hashes = df.select("label", row_hash.alias("ticket")).distinct()
    histogram = hashes.groupBy(
        "label", _hash_level(col("ticket")).alias("level")
    ).count()
    cumulative_count = F.sum("count").over(Window.partitionBy("label").orderBy("level"))
    within_limit = col("so_far") <= limit
    quotas = (
        histogram.withColumn("so_far", cumulative_count)
        .groupBy("label")
        .agg(
            F.max(when(within_limit, col("level"))).alias("top_level"),
            (F.max(when(within_limit, col("so_far"))) / F.max("so_far")).alias("share"),
        )
        .dropna()
    )
    quotas = materialize(quotas, "quotas")
    sampled = skew_join(df, quotas, "label").filter(
        _hash_level(row_hash) <= col("top_level")
    )
    return StratifiedSample(sampled.select(*df.columns).distinct(), quotas)


def _hash_level(row_hash: Column) -> Column:
    return floor(_LEVELS_PER_DOUBLING * log2(shiftrightunsigned(row_hash, 1) + 1.0))
