"""Release tag detection and version sort keys.

Ordering follows GNU version sort, not SemVer: ``v1.0.0`` sorts after ``9.0.0``, and
``2.0.0-rc1`` sorts after ``2.0.0``, which sorts after ``2.0.0~rc1``. Each version is encoded as a
string key whose byte order is the version order, so that Spark can sort and aggregate tags natively.

In a key, each number is stripped of leading zeros and prefixed with one ``;`` per digit and a ``:``.
So 7 is ``;:7`` and 10 is ``;;:10``, and numbers of any length compare correctly.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    ltrim,
    regexp_extract,
    regexp_replace,
    repeat,
    replace,
    substr,
    substring_index,
    when,
)

_RELEASE_PATTERN = r"\Av?[0-9]+\.[0-9]+\.[0-9]+"
_FILE_SUFFIX_PATTERN = r"(?:\.[A-Za-z~][A-Za-z0-9~]*+)++\z"


def is_release(tag: Column) -> Column:
    """Check whether a tag starts with ``[v]major.minor.patch``. Any suffix is allowed."""
    return tag.rlike(_RELEASE_PATTERN)


def is_plain_release(tag: Column) -> Column:
    """Check whether a tag is a release with no suffix after ``major.minor.patch``."""
    return tag.rlike(_RELEASE_PATTERN + r"\z")


def version_sort_key(release: Column) -> Column:
    """Build a key that sorts by version without file extensions, then full version, then bytes."""
    suffix = substr(release, length(regexp_extract(release, _RELEASE_PATTERN, 0)) + 1)
    # Most releases have no suffix, and the key for that case is constant-folded.
    suffix_key = when(suffix == "", _suffix_sort_key(lit(""))).otherwise(
        _suffix_sort_key(suffix)
    )
    prefix = when(release.startswith("v"), "v").otherwise("#")
    return concat(prefix, numeric_version_sort_key(release), suffix_key, release)


def numeric_version_sort_key(release: Column) -> Column:
    """Build a key that sorts releases by their major, minor and patch numbers only."""
    base_version = regexp_extract(release, _RELEASE_PATTERN, 0)
    parts = []
    for position in (1, 2, 3):
        number = substring_index(substring_index(base_version, ".", position), ".", -1)
        digits = ltrim(number, lit("v0"))
        parts += [repeat(lit(";"), length(digits)), lit(":"), digits]
    return concat(*parts)


def _suffix_sort_key(suffix: Column) -> Column:
    return concat(
        _natural_sort_key(regexp_replace(suffix, _FILE_SUFFIX_PATTERN, "")),
        _natural_sort_key(suffix),
    )


def _natural_sort_key(text: Column) -> Column:
    """Encode alternating text and digit runs so that byte order matches natural sort order.

    Within a text run, ``~`` becomes ``!``, the terminator is ``#``, letters are unchanged and other
    characters are prefixed with ``|``, so the four sort in that order. For example, ``-rc10``
    becomes ``|-rc#;;:10#``. The encoding is prefix-free, so keys can be concatenated.
    """
    escaped = replace(regexp_replace(text, r"[^A-Za-z0-9~]", "|$0"), lit("~"), lit("!"))
    number_or_end_pattern = r"(?=[0-9])0*([0-9]*)|\z(?<![0-9])"
    numbers_repeated = regexp_replace(escaped, number_or_end_pattern, "#$1:$1")
    length_prefixed = regexp_replace(numbers_repeated, r"(#|\G)[0-9]", "$1;")
    return concat(length_prefixed, lit("#"))
