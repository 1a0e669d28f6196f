"""Backslash escaping for storing arbitrary text in TSV fields."""

from pyspark.sql import Column
from pyspark.sql.functions import array_join, lit, replace, split, transform, when

# Escape sequences by character. The backslash itself is handled separately.
_ESCAPES = {"\t": r"\t", "\n": r"\n", "\r": r"\r", "\0": r"\0"}


def escaped(value: Column) -> Column:
    """Escape backslashes and any characters that would break a TSV line or field."""
    for char, escape in {"\\": "\\\\", **_ESCAPES}.items():
        value = replace(value, lit(char), lit(escape))
    return value


def unescape_field(field: Column) -> Column:
    """Unescape a TSV field. This is the inverse of ``escaped``."""

    def unescape_segment(segment: Column) -> Column:
        for char, escape in _ESCAPES.items():
            segment = replace(segment, lit(escape), lit(char))
        return segment

    # Split on escaped backslashes first, so that one followed by "n" isn't read as a line feed.
    segments = transform(split(field, r"\\\\"), unescape_segment)
    return when(field.contains("\\"), array_join(segments, "\\")).otherwise(field)
