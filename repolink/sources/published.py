"""Read the documentation root's entries and the last published tag of each."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    concat_ws,
    conv,
    count,
    length,
    lit,
    rtrim,
    sha2,
    substr,
    substring,
    when,
)

from repolink.functions.charsets import decode_utf8
from repolink.functions.paths import first_segment
from repolink.scaling import sparse_semi_join, union_all
from repolink.sources.snapshot import Snapshot

MARKER_FILE = "tag"
SITE_FOLDER = "html/"

PUBLISHED_SCHEMA = "identifier string, tag string, n_files bigint, n_bytes bigint"


def with_entry_columns(doc_files: DataFrame) -> DataFrame:
    """Split each path into its top-level entry (``identifier``) and the relative ``inner_path``."""
    entry = first_segment(col("path"))
    return doc_files.withColumns(
        {"identifier": entry, "inner_path": substr("path", length(entry) + 2)}
    )


def is_generated(inner_path: Column) -> Column:
    """Return whether a path within a project's folder is overwritten by its builds."""
    return inner_path.startswith(SITE_FOLDER) | (inner_path == MARKER_FILE)


def file_hash() -> Column:
    """Return the ``hash`` of a row's path and content."""
    return sha2(concat_ws("", sha2("path", 256), sha2("content", 256)), 256).alias(
        "hash"
    )


def files_digest() -> Column:
    """Aggregate file hashes into a digest, using sums to avoid collecting them in one task."""
    hash_parts = [
        conv(substring("hash", start, 16), 16, 10) for start in range(1, 64, 16)
    ]
    sums = [F.sum(part.cast("decimal(28, 0)")) for part in hash_parts]
    return sha2(concat_ws(" ", *sums), 256).alias("digest")


def summarize_entries(doc_files: DataFrame) -> DataFrame:
    """Return the ``PUBLISHED_SCHEMA`` columns, ``digest`` and ``is_bare`` for every entry.

    ``tag`` is null if the marker is missing or unreadable. ``digest`` covers the entry's paths and
    contents. ``is_bare`` is true if the entry contains only generated files (site and marker).
    """
    files = with_entry_columns(doc_files).select(
        "identifier",
        _marker_tag(),
        is_generated(col("inner_path")).alias("is_generated"),
        coalesce(length("content"), lit(0)).alias("size"),
        file_hash(),
    )
    return files.groupBy("identifier").agg(
        F.max("tag").alias("tag"),
        count("*").alias("n_files"),
        F.sum("size").alias("n_bytes"),
        files_digest(),
        bool_and("is_generated").alias("is_bare"),
    )


def get_all_entries(snapshot: Snapshot) -> DataFrame:
    """Return a snapshot's entry summaries. Scans all files unless a stored index is available."""
    root = snapshot.stored_root
    return root.doc_entries if root else summarize_entries(snapshot["doc_files"])


def get_entry_files(snapshot: Snapshot, entries: DataFrame) -> DataFrame:
    """Return the files of the given entries, with entry columns. Few other files are shuffled."""
    if snapshot.stored_root:
        return with_entry_columns(snapshot.stored_root.files_of(entries))
    return sparse_semi_join(
        with_entry_columns(snapshot["doc_files"]), entries, "identifier"
    )


def get_published_entries(snapshot: Snapshot) -> DataFrame:
    """Return the ``PUBLISHED_SCHEMA`` columns for the visible entries."""
    return filter_visible_entries(get_all_entries(snapshot)).select(
        "identifier", "tag", "n_files", "n_bytes"
    )


def get_published_markers(snapshot: Snapshot) -> DataFrame:
    """Return each visible entry's identifier and ``tag``, using only paths and marker files."""
    if snapshot.stored_root:
        entries = snapshot.stored_root.doc_entries
    else:
        files = with_entry_columns(snapshot["doc_files"])
        markers = files.filter(col("path").endswith(f"/{MARKER_FILE}"))
        combined = union_all(
            [files.select("identifier"), markers.select("identifier", _marker_tag())]
        )
        entries = combined.groupBy("identifier").agg(F.max("tag").alias("tag"))
    return filter_visible_entries(entries).select("identifier", "tag")


def filter_visible_entries(entries: DataFrame) -> DataFrame:
    """Filter out hidden entries, which a refresh never plans to purge."""
    return entries.filter(~col("identifier").startswith("."))


def _marker_tag() -> Column:
    text = rtrim(decode_utf8(col("content")), lit("\n"))
    return when(col("inner_path") == MARKER_FILE, text).alias("tag")
