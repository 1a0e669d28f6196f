"""Write the link table as a tab-separated dump for a database's bulk loader."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lit,
    monotonically_increasing_id,
    when,
)

from repolink.functions.escapes import escaped
from repolink.sources.link_dump import COLUMNS, HEADER, NULL

# The lower 33 bits of monotonically_increasing_id() hold the row number within a partition.
_ROWS_PER_PARTITION = 2**33


def format_dump_lines(links: DataFrame) -> DataFrame:
    """Format each link as a tab-separated ``line``."""
    values = links.withColumn("is_default", col("is_default").cast("int"))
    fields = [
        coalesce(escaped(col(name).cast("string")), lit(NULL)) for name in COLUMNS
    ]
    return values.select(concat_ws("\t", *fields).alias("line"))


def write_dump(lines: DataFrame, folder: str) -> None:
    """Write lines to a new folder, one file per partition, each starting with the header."""
    # Prepend a null row so that an empty dump still produces a header-only file.
    placeholder = lines.sparkSession.range(1, numPartitions=1).select(
        lit(None).alias("line")
    )
    is_first_row = monotonically_increasing_id() % _ROWS_PER_PARTITION == 0
    text = concat_ws("\n", when(is_first_row, HEADER), "line")
    placeholder.union(lines).select(text).write.option("maxRecordsPerFile", 0).text(
        folder, lineSep="\n"
    )
