"""Parsing of build manifests, which list the inputs of the Vala documentation tool."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    array_join,
    array_remove,
    coalesce,
    col,
    concat,
    instr,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    split,
    substr,
    transform,
    when,
)

from repolink.functions.paths import first_segment
from repolink.operators.files import (
    CHECKOUT_ORIGIN,
    TREE_KEYS,
    is_file,
    with_decoded_text,
)
from repolink.scaling import skew_join

MANIFEST_PATH = "valadoc_env"
SOURCE_SUFFIX = ".vala"
BINDING_SUFFIX = ".vapi"
PACKAGE_FLAG = "--pkg="

# The characters allowed in a manifest value.
_SAFE_VALUE_PATTERN = "[-+A-Za-z0-9. ]+"


def read_manifests(files: DataFrame, fallback_charsets: Sequence[str]) -> DataFrame:
    """Parse the ``basedirs`` and ``packages`` of each tree's manifest, in file order.

    The values end up on a command line, so lines that could allow path traversal or shell
    injection are ignored.
    """
    package_names = split(array_join(_extract_safe_values("PKGS"), " "), " ")
    return with_decoded_text(
        files.filter(is_file(CHECKOUT_ORIGIN, MANIFEST_PATH)), fallback_charsets
    ).select(
        *TREE_KEYS,
        _extract_safe_values("BASEDIR").alias("basedirs"),
        array_remove(package_names, "").alias("packages"),
    )


def package_flags(packages: Column) -> Column:
    """Format an array of package names as space-separated ``--pkg=`` flags."""
    flags = transform(packages, lambda name: concat(lit(PACKAGE_FLAG), name))
    return array_join(flags, " ")


def find_source_files(files: DataFrame, manifests: DataFrame) -> DataFrame:
    """Return the source and binding files under each tree's base directories, with ``n_bytes``."""
    path = col("path")
    is_source = is_file(CHECKOUT_ORIGIN) & (
        path.endswith(SOURCE_SUFFIX) | path.endswith(BINDING_SUFFIX)
    )
    sources = files.filter(is_source).select(
        *TREE_KEYS, "path", length("content").cast("bigint").alias("n_bytes")
    )
    # A valid base directory has no slash, so it is either the tree root or a top-level directory.
    in_basedir = path.contains("/") & array_contains("basedirs", first_segment(path))
    return (
        skew_join(sources, manifests, TREE_KEYS)
        .filter(array_contains("basedirs", ".") | in_basedir)
        .select(*sources.columns)
    )


def find_ignored_lines(files: DataFrame, fallback_charsets: Sequence[str]) -> DataFrame:
    """Return each manifest ``line`` that looks like a setting but is ignored, with a ``reason``."""
    line = col("line")
    key_pattern = "(?:BASEDIR|PKGS)"
    value = substr(line, instr(line, "=") + 1)
    reason = (
        when(~line.rlike(rf"\A{key_pattern}="), "misspelled_key")
        .when(value == "", "no_value")
        .when(value.contains(".."), "leaves_the_tree")
        .when(value.rlike(rf"\A{_SAFE_VALUE_PATTERN}\r\z"), "carriage_return")
        .when(~value.rlike(rf"\A{_SAFE_VALUE_PATTERN}\z"), "unsafe_character")
    )
    return (
        with_decoded_text(
            files.filter(is_file(CHECKOUT_ORIGIN, MANIFEST_PATH)), fallback_charsets
        )
        .select(*TREE_KEYS, posexplode(split("text", "\n")).alias("index", "line"))
        .filter(line.rlike(rf"(?i)\A[ \t\uFEFF]*{key_pattern}[ \t]*="))
        .select(
            *TREE_KEYS,
            (col("index") + 1).alias("line_number"),
            "line",
            reason.alias("reason"),
        )
        .dropna(subset="reason")
    )


def _extract_safe_values(key: str) -> Column:
    line_pattern = rf"(?md)^{key}=(?!.*\.\.)({_SAFE_VALUE_PATTERN})$"
    return regexp_extract_all(coalesce("text", lit("")), lit(line_pattern), 1)
