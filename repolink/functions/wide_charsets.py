"""Detect UTF-16 and UTF-32 from a file's raw bytes, and decode them in the JVM.

Spark's ``decode`` fails the whole task on a single malformed file. Content is therefore first read
as Latin-1, one character per byte, and a regex validates that it is well formed and has no NULs.
"""

from codecs import BOM_UTF16_BE, BOM_UTF16_LE, BOM_UTF32_BE, BOM_UTF32_LE
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    decode,
    length,
    lit,
    regexp_replace,
    startswith,
    struct,
    substr,
    when,
)

from repolink.functions.charsets import is_binary

BINARY = "binary"


class _WideEncoding(NamedTuple):
    name: str
    mark: bytes
    # Spark's charset name. Its UTF-32 decoder reads the byte order from the BOM and strips the BOM.
    charset: str
    # Regex matching the bytes of one code point.
    pattern: str

    def fits(self, content: Column) -> Column:
        valid_content_pattern = (
            rf"(?s)\A(?:(?!\x00{{{len(self.mark)}}})(?:{self.pattern}))*+\z"
        )
        return decode(content, "ISO-8859-1").rlike(valid_content_pattern)


# Listed in detection order, which matters because the UTF-32LE BOM starts with the UTF-16LE BOM.
_UTF_32 = (
    _WideEncoding(
        "utf-32le", BOM_UTF32_LE, "UTF-32", r"(?!.[\xD8-\xDF]\x00)..[\x00-\x10]\x00"
    ),
    _WideEncoding(
        "utf-32be", BOM_UTF32_BE, "UTF-32", r"\x00(?!\x00[\xD8-\xDF])[\x00-\x10].."
    ),
)
_UTF_16 = (
    _WideEncoding(
        "utf-16le", BOM_UTF16_LE, "UTF-16LE", r".[^\xD8-\xDF]|.[\xD8-\xDB].[\xDC-\xDF]"
    ),
    _WideEncoding(
        "utf-16be", BOM_UTF16_BE, "UTF-16BE", r"[^\xD8-\xDF].|[\xD8-\xDB].[\xDC-\xDF]."
    ),
)


def may_be_wide_encoded(content: Column) -> Column:
    """Check whether content contains a NUL byte or starts with a UTF-16 byte order mark (BOM)."""
    return is_binary(content) | content.substr(1, 2).isin(BOM_UTF16_LE, BOM_UTF16_BE)


def decode_wide(content: Column) -> Column:
    """Decode content into a struct of ``encoding``, ``has_mark`` and the ``text`` without its BOM.

    A BOM determines the encoding, provided the content is valid in that encoding. Otherwise, content
    is treated as UTF-16 if it decodes to mostly Latin, Greek or Cyrillic characters, which holds for
    source code but not for binary data or the wrong byte order. Anything else is classified as
    ``binary``, with null text.
    """

    def build_result(name: str, has_bom: bool, text: Column) -> Column:
        return struct(
            lit(name).alias("encoding"),
            lit(has_bom).alias("has_mark"),
            text.alias("text"),
        )

    def detect_by_bom(encoding: _WideEncoding) -> Column:
        text = substr(
            decode(content, encoding.charset), lit(1 if encoding in _UTF_32 else 2)
        )
        has_bom = startswith(content, lit(encoding.mark))
        return when(
            has_bom & encoding.fits(content), build_result(encoding.name, True, text)
        )

    def detect_by_code_points(encoding: _WideEncoding) -> Column:
        text = decode(content, encoding.charset)
        is_likely_text = 2 * length(
            regexp_replace(text, r"[^\t-\u04FF]+", "")
        ) > length(text)
        return when(
            encoding.fits(content),
            when(is_likely_text, build_result(encoding.name, False, text)),
        )

    return coalesce(
        *map(detect_by_bom, _UTF_32 + _UTF_16),
        *map(detect_by_code_points, _UTF_16),
        build_result(BINARY, False, lit(None).cast("string")),
    )
