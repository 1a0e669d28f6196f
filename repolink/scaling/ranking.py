"""Row numbering within arbitrarily large groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
)

from repolink.scaling.scratch import materialize


def with_position(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    """Add ``position``, the zero-based row number within each ordered group.

    A window function would sort each group in one task. Range partitioning instead spreads a large
    group over many evenly sized, sorted partitions, and only their row counts go to a single task.
    Group keys must not be null.
    """
    sorted_df = df.repartitionByRange(*group_by, *order_by).sortWithinPartitions(
        *group_by, *order_by
    )
    id_columns = {"_slice": spark_partition_id(), "_row": monotonically_increasing_id()}
    # Range boundaries come from sampling, so materialize to keep them stable across both reads.
    partitioned = materialize(sorted_df.withColumns(id_columns), "slices")

    partition_stats = partitioned.groupBy(*group_by, "_slice").agg(
        F.min("_row").alias("_first"), count("*").alias("_size")
    )
    running_count = F.sum("_size").over(Window.partitionBy(*group_by).orderBy("_slice"))
    offset = running_count - col("_size") - col("_first")
    return (
        partitioned.join(
            partition_stats.select(*group_by, "_slice", offset.alias("_shift")),
            [*group_by, "_slice"],
        )
        .withColumn("position", col("_row") + col("_shift"))
        .drop("_slice", "_row", "_shift")
    )
