"""Line-oriented edits of whole files, as JVM expressions.

Only a line feed ends a line; a carriage return is an ordinary character. Values that come from
data are always inserted literally.
"""

import re
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    concat,
    get,
    least,
    length,
    lit,
    octet_length,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substr,
    substring_index,
    transform,
    when,
)

_HTML_ESCAPES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", '"': "&quot;"}


def replace_in_lines(
    text: Column,
    pattern: Column | str,
    new: Column | str,
    first_only: Column | bool = False,
) -> Column:
    """Replace every match of a pattern in each line, or only the first."""
    regex = _with_unix_lines_flag(pattern)

    def in_line(line: Column) -> Column:
        # A line holds no line feed, so one can show where the first match begins.
        head = substring_index(regexp_replace(line, regex, lit("\n")), "\n", 1)
        match = get(regexp_extract_all(line, regex, 0), 0)
        once = concat(head, lit(new), substr(line, length(head) + length(match) + 1))
        everywhere = regexp_replace(line, regex, _escape_replacement(new))
        return when(lit(first_only), coalesce(once, line)).otherwise(everywhere)

    last_feed = when(text.endswith("\n"), "\n").otherwise("")
    return concat(array_join(transform(_split_lines(text), in_line), "\n"), last_feed)


def count_in_lines(
    text: Column, pattern: Column | str, first_only: Column | bool = False
) -> Column:
    """How many replacements ``replace_in_lines`` makes."""
    most = when(lit(first_only), 1)

    def add(total: Column, line: Column) -> Column:
        return total + least(regexp_count(line, _with_unix_lines_flag(pattern)), most)

    return aggregate(_split_lines(text), lit(0).cast("bigint"), add)


def block_pattern(first_line: str, last_line: str) -> str:
    """Matches from a ``first_line`` through the next ``last_line``, or to the end of the text.

    It means the same in Java and in Python.
    """

    def whole(line: str) -> str:
        return rf"(?<![^\n]){re.escape(line)}(?:\n|(?<=[^\n])(?!.))"

    return f"(?s){whole(first_line)}.*?(?:{whole(last_line)}|(?!.))"


def overlay_settings(text: Column, settings: Mapping[str, Column | str]) -> Column:
    """Turn each line that starts with a key into ``KEY = value``. Absent keys aren't added.

    Where one key is the beginning of another, the longer one wins.
    """

    def overlay(line: Column) -> Column:
        replacements = [
            when(line.startswith(key), concat(lit(f"{key} = "), lit(settings[key])))
            for key in sorted(settings, key=len, reverse=True)
        ]
        return coalesce(*replacements, line)

    return array_join(transform(split(text, "\n"), overlay), "\n")


def insert_after_lines(text: Column, marker: str, insert: Column) -> Column:
    """Insert a text after each line that contains ``marker``; a null or empty one does nothing."""
    replacement = concat(lit("$1\n"), _escape_replacement(insert))
    spliced = regexp_replace(text, _rest_of_line_pattern(marker), replacement)
    return when(insert != "", spliced).otherwise(text)


def count_lines_with(text: Column, marker: str) -> Column:
    """How many lines contain ``marker``."""
    return regexp_count(text, _rest_of_line_pattern(marker))


def escape_html(text: Column) -> Column:
    """Replace the characters that could open a tag or end an attribute."""
    for character, entity in _HTML_ESCAPES.items():
        text = replace(text, lit(character), lit(entity))
    return text


def linkify(text: Column) -> Column:
    """Make a link of each web address, which runs to the next space, tab or line feed."""
    return regexp_replace(text, r"https?://[^ \t\n]*", '<a href="$0">$0</a>')


def line_breaks(text: Column) -> Column:
    """End every line with ``<br>``, also a last one that has no line feed."""
    last_break = when((text == "") | text.endswith("\n"), "").otherwise("<br>")
    return concat(replace(text, lit("\n"), lit("<br>\n")), last_break)


def _with_unix_lines_flag(pattern: Column | str) -> Column:
    return concat(lit("(?d)"), lit(pattern))


def _split_lines(text: Column) -> Column:
    """Nothing after the last line feed is no line."""
    n_feeds = octet_length(text) - octet_length(replace(text, lit("\n")))
    is_open = (text != "") & ~text.endswith("\n")
    return F.slice(split(text, "\n"), 1, n_feeds + is_open.cast("int"))


def _rest_of_line_pattern(marker: str) -> Column:
    return lit(rf"({re.escape(marker)}[^\n]*)\n?")


def _escape_replacement(value: Column | str) -> Column:
    """Quote a value for a regular expression's replacement, where ``\\`` and ``$`` are special."""
    doubled = replace(lit(value), lit("\\"), lit("\\\\"))
    return replace(doubled, lit("$"), lit("\\$"))
