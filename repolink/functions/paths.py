"""Column expressions for storage paths and paths within file trees."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    concat,
    exists,
    greatest,
    left,
    length,
    lit,
    octet_length,
    regexp_replace,
    rtrim,
    size,
    split,
    substring_index,
    transform,
    translate,
    when,
)


def non_empty(text: Column) -> Column:
    """Convert empty strings to null so that they never match as join keys."""
    return when(text != "", text)


def without_trailing_slashes(path: Column) -> Column:
    """Strip trailing slashes to match the directory inventory format. An empty result becomes null."""
    return non_empty(rtrim(path, lit("/")))


def hashed_repo_path(root: str, hashed_path: Column) -> Column:
    """Return a repository's storage path in the hashed forge."""
    return concat(lit(f"{root}/"), hashed_path, lit(".git"))


def named_repo_path(root: str, full_name: Column) -> Column:
    """Return a repository's storage path in the named forge. Links use the same unnormalized form."""
    return concat(lit(f"{root}/"), full_name)


def first_segment(path: Column) -> Column:
    """Return the segment before the first slash, or the whole path if it has no slash."""
    return substring_index(path, "/", 1)


def last_segment(path: Column) -> Column:
    """Return the segment after the last slash, or the whole path if it has no slash."""
    return substring_index(path, "/", -1)


def parent_folders(path: Column) -> Column:
    """Return an array with the paths of all ancestor directories."""
    segments = split(path, "/")
    parent_segments = F.slice(segments, 1, size(segments) - 1)
    return transform(
        parent_segments, lambda _, i: array_join(F.slice(segments, 1, i + 1), "/")
    )


def repo_basename(path: Column) -> Column:
    """Return the repository name: the last path segment, ignoring one trailing slash."""
    return last_segment(regexp_replace(path, r"/\z", ""))


def extension(path: Column) -> Column:
    """Return the text after the file name's last dot, with ASCII letters lowercased. May be empty."""
    filename = last_segment(path)
    suffix = when(filename.contains("."), substring_index(filename, ".", -1)).otherwise(
        ""
    )
    return translate(suffix, ascii_uppercase, ascii_lowercase)


def is_hidden(path: Column) -> Column:
    """Return whether any segment of a relative path starts with a dot."""
    return path.startswith(".") | path.contains("/.")


def is_normalized_relative_path(path: Column) -> Column:
    """Return whether a path is relative and has no empty, ``.`` or ``..`` segment."""
    return ~path.rlike(r"(?:\A|/)\.{0,2}(?:/|\z)")


def is_valid_fs_path(path: Column) -> Column:
    """Return whether a path is valid on a file system: no NUL byte and no segment over 255 bytes."""
    has_long_segment = exists(
        split(path, "/"), lambda segment: octet_length(segment) > 255
    )
    # The per-segment check is interpreted (no codegen), so short-circuit it for short paths.
    return ~path.contains("\0") & ((octet_length(path) <= 255) | ~has_long_segment)


def resolve_relative(page_path: Column, link: Column) -> Column:
    """Resolve a relative link against a page's path. A ``..`` segment at the root is ignored."""

    def apply_segment(acc: Column, segment: Column) -> Column:
        return (
            when(segment == "..", F.slice(acc, 1, greatest(size(acc) - 1, lit(0))))
            .when(segment.isin("", "."), acc)
            .otherwise(array_append(acc, segment))
        )

    base_dir = left(page_path, length(page_path) - length(last_segment(page_path)))
    joined_path = concat(base_dir, link)
    resolved_segments = aggregate(
        split(joined_path, "/"), array().cast("array<string>"), apply_segment
    )
    # The aggregate is interpreted (no codegen), so skip it for paths that are already normalized.
    return when(is_normalized_relative_path(joined_path), joined_path).otherwise(
        array_join(resolved_segments, "/")
    )
