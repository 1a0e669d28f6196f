"""Select and transcode the files of release trees.

A *tree* is the set of files for one root_url and tag. Its *checkout* files come from the
repository, and its *tool* files are generated from them by the external documentation tools.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnull, min_by, struct, when

from repolink.functions.charsets import (
    UNKNOWN,
    decode_as,
    detect_encoding,
    is_binary,
    decode_utf8,
)
from repolink.functions.paths import is_hidden
from repolink.functions.wide_charsets import decode_wide, may_be_wide_encoded

TREE_KEYS = ("root_url", "tag")
CHECKOUT_ORIGIN = "checkout"
TOOL_ORIGIN = "tool"


def is_file(origin: str, *paths: str) -> Column:
    """Check whether a row matches ``origin`` and, if any are given, one of ``paths``."""
    matches_origin = col("origin") == origin
    return matches_origin & col("path").isin(*paths) if paths else matches_origin


def is_visible_source() -> Column:
    """Check whether a row is a checkout file that is neither hidden nor in a hidden directory."""
    return is_file(CHECKOUT_ORIGIN) & ~is_hidden(col("path"))


def with_decoded_text(files: DataFrame, fallback_encodings: Sequence[str]) -> DataFrame:
    """Add the detected ``encoding`` and decoded ``text``, which is null for unknown encodings."""
    content = col("content")
    with_encoding = files.withColumn(
        "encoding", detect_encoding(content, fallback_encodings)
    )
    return with_encoding.withColumn(
        "text", decode_as(content, col("encoding"), fallback_encodings)
    )


def transcode_files(files: DataFrame, fallback_encodings: Sequence[str]) -> DataFrame:
    """Return every visible checkout file with its encoding and decoded text."""
    return with_decoded_text(files.filter(is_visible_source()), fallback_encodings)


def decode_wide_files(files: DataFrame) -> DataFrame:
    """Return visible checkout files that may be UTF-16 or UTF-32, with encoding, has_mark and text."""
    content = col("content")
    candidates = files.filter(is_visible_source() & may_be_wide_encoded(content))
    return candidates.withColumn("wide", decode_wide(content)).select(
        *files.columns, "wide.*"
    )


def convert_wide_files_to_utf8(files: DataFrame) -> DataFrame:
    """Re-encode the ``content`` of visible UTF-16 and UTF-32 checkout files as UTF-8.

    This makes them readable by any downstream step. Other files pass through unchanged.
    """
    content = col("content")
    text = when(
        is_visible_source() & may_be_wide_encoded(content), decode_wide(content)["text"]
    )
    return files.withColumn("content", coalesce(text.cast("binary"), content))


def conversion_failure_reason() -> Column:
    """Derive the failure reason from ``encoding`` and ``content``; null if conversion succeeded."""
    reason = (
        when(isnull("content"), "unreadable")
        .when(is_binary(col("content")), "binary")
        .otherwise("no_charset_fits")
    )
    return when(col("encoding") == UNKNOWN, reason)


def get_tool_texts(files: DataFrame, *paths: str) -> DataFrame:
    """Return the root_url, tag, path and text of the given tool files, skipping invalid UTF-8."""
    text = decode_utf8(col("content")).alias("text")
    return (
        files.filter(is_file(TOOL_ORIGIN, *paths))
        .select(*TREE_KEYS, "path", text)
        .dropna(subset="text")
    )


def is_readme() -> Column:
    """Check whether a row is a top-level checkout file named "readme*" (case-insensitive)."""
    return is_file(CHECKOUT_ORIGIN) & col("path").rlike(r"(?i)\Areadme[^/]*\z")


def select_readme(files: DataFrame) -> DataFrame:
    """Return the path and content of each tree's README, taking the first by path if several exist."""
    readme = min_by(struct("path", "content"), "path").alias("readme")
    return (
        files.filter(is_readme())
        .groupBy(*TREE_KEYS)
        .agg(readme)
        .select(*TREE_KEYS, "readme.*")
    )
