"""Read the listings written to a folder by polling the repositories' tags.

Each line has tab-separated fields: a repository's root_url and a tag, both escaped as in a dump,
and optionally when the tag was created and when it was observed. Timestamps are Unix seconds, with
up to six decimals. Both ``git for-each-ref`` and ``hg tags`` can output this format.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    format_string,
    get,
    raise_error,
    split,
    timestamp_seconds,
    when,
)

from repolink.functions.escapes import unescape_field
from repolink.sources.text_files import read_text_files

_LINE_PATTERN = r"\A[^\t]*\t[^\t]*(?:\t(?:-?[0-9]{1,12}(?:\.[0-9]{1,6})?)?){0,2}\z"


def read_tag_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Return one ``repo_tags`` row per non-empty line. ``seen_at`` defaults to the file's mtime.

    A malformed line fails the read: skipping it could hide a repository's latest release and so
    replace its documentation with that of an older one.
    """
    line = col("line")
    error_message = format_string(
        "malformed tag listing %s: %s", "_metadata.file_path", line
    )
    fields = when(line.rlike(_LINE_PATTERN), split(line, "\t")).otherwise(
        raise_error(error_message)
    )
    return (
        read_text_files(spark, folder)
        .lines.filter(line != "")
        .select(fields.alias("fields"), "_metadata.file_modification_time")
        .select(
            unescape_field(get("fields", 0)).alias("root_url"),
            unescape_field(get("fields", 1)).alias("tag"),
            _parse_epoch_seconds(get("fields", 2)).alias("tagged_at"),
            coalesce(
                _parse_epoch_seconds(get("fields", 3)), "file_modification_time"
            ).alias("seen_at"),
        )
    )


def _parse_epoch_seconds(seconds: Column) -> Column:
    return timestamp_seconds(seconds.try_cast("decimal(18, 6)"))
