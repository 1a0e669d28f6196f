"""Pack documents into fixed-capacity shards using best-fit-decreasing bin packing.

Groups of documents, by default those with identical text, are never split. Spark aggregates and
ranks the groups. The packing itself needs only a histogram of group sizes. Since n distinct sizes
sum to at least n^2/2 bytes, that histogram stays below 15 million rows for 100 TB.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    desc,
    explode,
    floor,
    lit,
    octet_length,
    sequence,
    sha2,
    struct,
    unhex,
)

from repolink.errors import InvalidSetting
from repolink.llm import best_fit
from repolink.scaling import materialize, skew_join, with_position

# Ranks per bucket. Bucketing turns the range join between groups and runs into an equi-join.
_STRETCH = 1024


def assign_shards(
    docs: DataFrame,
    capacity: int | None = None,
    n_shards: int | None = None,
    group: str = "text",
) -> DataFrame:
    """Return each row's ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot``.

    A row's size is the UTF-8 byte length of its text (0 if null) plus 1 for a separator. Slots are
    zero-based within each shard. A group's rows are contiguous and ordered by id, nulls first.
    Duplicate rows each get a slot. Groups of equal size are ordered by digest.

    Args:
        capacity: Maximum bytes per shard. A larger group gets its own shard.
        n_shards: Number of shards to fill evenly, instead of a capacity. No shard is empty if there
            are at least that many groups, and shard sizes differ by at most the largest group.
        group: Column whose equal values are co-located. Nulls form a single group.
    """
    checksum = crc32(coalesce("text", lit("")).cast("binary")).alias("text_crc32")
    rows = materialize(
        docs.select("doc_id", _size(), checksum, _group_digest(group)), "sizes"
    )
    assigned = skew_join(rows, pack_groups(rows, capacity, n_shards), "group")
    numbered = with_position(assigned, ["shard"], ["group", "doc_id", "text_crc32"])
    return numbered.select(
        "doc_id", "size", "text_crc32", "shard", col("position").alias("slot")
    )


def write_shards(
    docs: DataFrame,
    folder: str,
    capacity: int | None = None,
    n_shards: int | None = None,
    group: str = "text",
) -> None:
    """Write a new Parquet table partitioned by ``shard``, assigned as in ``assign_shards``.

    A large shard is written by several tasks. Reading its files in name order gives slot order.
    """
    rows = docs.select(
        _group_digest(group), _size(), struct(docs.drop("shard")["*"]).alias("row")
    )
    assigned = skew_join(rows, pack_groups(rows, capacity, n_shards), "group")
    sort_keys = ["shard", "group", "row.doc_id", crc32(col("row.text").cast("binary"))]
    ordered = assigned.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    ordered.select("row.*", "shard").write.partitionBy("shard").parquet(folder)


def pack_groups(
    rows: DataFrame, capacity: int | None, n_shards: int | None
) -> DataFrame:
    """Assign a ``shard`` to each non-null ``group``. Every row must have a positive ``size``."""
    limits = [limit for limit in (capacity, n_shards) if limit is not None]
    if len(limits) != 1 or limits[0] < 1:
        raise InvalidSetting(
            "give either a positive capacity or a positive number of shards"
        )
    groups = materialize(
        rows.groupBy("group").agg(F.sum("size").alias("size")), "groups"
    )
    counts = groups.groupBy("size").count().toArrow().sort_by([("size", "descending")])
    histogram = np.column_stack([column.to_numpy() for column in counts.columns])
    packed = (best_fit.pack if capacity else best_fit.pack_evenly)(histogram, *limits)

    columns = np.array(packed, np.int64).reshape(-1, len(best_fit.Run._fields)).T
    runs = rows.sparkSession.createDataFrame(
        pa.table(list(columns), list(best_fit.Run._fields))
    )
    first = col("first")
    last = col("stop") - 1
    rank = col("position")
    rank_buckets = sequence(floor(first / _STRETCH), floor(last / _STRETCH))
    runs = materialize(runs.withColumn("stretch", explode(rank_buckets)), "runs")
    return (
        with_position(groups, [], [desc("size"), "group"])
        .withColumn("stretch", floor(rank / _STRETCH))
        .join(runs, "stretch")
        .filter(rank.between(first, last))
        .select("group", col("bin").cast("int").alias("shard"))
    )


def _size() -> Column:
    return (coalesce(octet_length("text"), lit(0)).cast("bigint") + 1).alias("size")


def _group_digest(column: str) -> Column:
    digest = unhex(sha2(col(column).cast("string"), 256).substr(1, 32))
    return coalesce(digest, lit(b"")).alias("group")
