"""Read the link table from a database client's tab-separated dump.

Each file starts with a header line. ``\\N`` is null, booleans are 1 or 0, and line and field
delimiters inside values are escaped with a backslash. Values are not quoted or trimmed.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    get,
    is_valid_utf8,
    isnull,
    lit,
    make_valid_utf8,
    min_by,
    monotonically_increasing_id,
    nullif,
    size,
    split,
    when,
)

from repolink.errors import InvalidInput
from repolink.functions.escapes import unescape_field
from repolink.sources.text_files import read_text_files

COLUMNS = ("id", "project_id", "url", "root_url", "type", "path_encoding", "is_default")
HEADER = "\t".join(COLUMNS)
NULL = r"\N"


def read_link_dump(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per data line, with the ``line``, a reject ``reason`` and the link columns.

    Valid lines have a null ``reason``. For malformed lines, all link columns are null except the
    id, if it can be parsed.

    Raises:
        InvalidInput: The dump is empty, or a file is unreadable or lacks the expected header.
    """
    lines, n_files = read_text_files(spark, folder)
    _validate_headers(lines, n_files)

    fields = col("fields")
    raw = {name: nullif(get(fields, i), lit(NULL)) for i, name in enumerate(COLUMNS)}
    values = {name: unescape_field(field) for name, field in raw.items()} | {
        "id": raw["id"].try_cast("bigint"),
        "project_id": raw["project_id"].try_cast("bigint"),
        "is_default": raw["is_default"] == "1",
    }
    reason = (
        when(~is_valid_utf8("line"), "not_utf8")
        .when(size(fields) != len(COLUMNS), "wrong_field_count")
        .when(values["id"].isNull() | values["project_id"].isNull(), "bad_number")
        .when(~raw["is_default"].isin("0", "1"), "bad_flag")
    )
    valid_values = [
        when(isnull("reason"), values[name]).alias(name) for name in COLUMNS[1:]
    ]
    return (
        lines.filter(col("line") != HEADER)
        .withColumn("fields", split("line", "\t"))
        .withColumn("reason", reason)
        .select(
            make_valid_utf8("line").alias("line"),
            "reason",
            values["id"].alias("id"),
            *valid_values,
        )
    )


def _validate_headers(lines: DataFrame, n_files: int) -> None:
    """Check each file's header, since different or reordered columns would load silently."""
    numbered = lines.filter(col("_metadata.file_block_start") == 0).select(
        "line", "_metadata.file_path", monotonically_increasing_id().alias("number")
    )
    headers = numbered.groupBy("file_path").agg(
        min_by("line", "number").alias("header")
    )
    invalid_path = when(col("header") != HEADER, col("file_path"))
    n_headers, first_invalid_path = headers.agg(count("*"), F.min(invalid_path)).first()
    if n_headers < max(n_files, 1):
        raise InvalidInput("the dump, or a file of it, has no lines, not even a header")
    if first_invalid_path:
        raise InvalidInput(
            f"{first_invalid_path} doesn't start with the header {HEADER!r}"
        )
