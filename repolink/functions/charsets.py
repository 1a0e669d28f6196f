"""Charset detection and decoding for file contents.

Spark's built-in ``decode`` supports only a few charsets. Single-byte charsets are therefore
decoded as Latin-1 and then mapped with ``translate``, which runs in the JVM. Only multi-byte
charsets, such as Shift JIS, need a Python UDF.
"""

import codecs
from collections.abc import Sequence
from functools import cache

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import (
    contains,
    decode,
    is_valid_utf8,
    lit,
    pandas_udf,
    translate,
    try_validate_utf8,
    when,
)

from repolink.errors import InvalidSetting

UTF_8 = "utf-8"
UNKNOWN = "unknown"


def decode_utf8(content: Column) -> Column:
    """Decode the content as UTF-8, returning null if it is invalid."""
    return try_validate_utf8(content.cast("string"))


def is_binary(content: Column) -> Column:
    """Return whether the content contains a NUL byte, as executables, images and UTF-16 files do."""
    return contains(content, lit(b"\0"))


def detect_encoding(content: Column, fallback_charsets: Sequence[str]) -> Column:
    """Return ``utf-8``, the first fallback charset that can decode the content, or ``unknown``."""
    encoding = when(content.isNull() | is_binary(content), UNKNOWN)
    encoding = encoding.when(is_valid_utf8(content.cast("string")), UTF_8)
    for charset in fallback_charsets:
        encoding = encoding.when(_is_decodable(content, charset), charset)
    return encoding.otherwise(UNKNOWN)


def decode_as(content: Column, encoding: Column, charsets: Sequence[str]) -> Column:
    """Decode each row using its ``encoding``, returning null unless that is UTF-8 or in ``charsets``.

    Bytes that are undefined in a single-byte charset are replaced with U+FFFD.
    """
    text = when(encoding == UTF_8, content.cast("string"))
    for charset in charsets:
        text = text.when(encoding == charset, _decode(content, charset))
    return text


def get_high_byte_chars(charset: str) -> list[str | None]:
    """Return a single-byte charset's characters for bytes 128-255, with None for undefined bytes."""
    decoding_table = _single_byte_table(charset)
    if decoding_table is None:
        raise InvalidSetting(f"{charset} is no single-byte charset")
    return [
        None if char == "\N{REPLACEMENT CHARACTER}" else char
        for char in decoding_table[128:]
    ]


def _is_decodable(content: Column, charset: str) -> Column:
    decoding_table = _single_byte_table(charset)
    if decoding_table is None:
        return _decode_in_python(content, charset).isNotNull()
    decodable = lit(True)
    for byte, char in enumerate(decoding_table):
        if char == "\N{REPLACEMENT CHARACTER}":
            decodable &= ~contains(content, lit(bytes([byte])))
    return decodable


def _decode(content: Column, charset: str) -> Column:
    decoding_table = _single_byte_table(charset)
    if decoding_table is None:
        return _decode_in_python(content, charset)
    replacements = {
        chr(byte): char for byte, char in enumerate(decoding_table) if chr(byte) != char
    }
    return translate(
        decode(content, "ISO-8859-1"),
        "".join(replacements),
        "".join(replacements.values()),
    )


@cache
def _single_byte_table(charset: str) -> str | None:
    """Return the charset's 256-character decoding table, or None if it has multi-byte sequences."""
    decoder_cls = codecs.getincrementaldecoder(charset)
    decoding_table = "".join(
        decoder_cls(errors="replace").decode(bytes([byte])) for byte in range(256)
    )
    return decoding_table if len(decoding_table) == 256 else None


def _decode_in_python(content: Column, charset: str) -> Column:
    def decode_or_none(data: bytes) -> str | None:
        try:
            return data.decode(charset)
        except UnicodeDecodeError:
            return None

    @pandas_udf("string")
    def decode_batch(contents: pd.Series) -> pd.Series:
        return contents.map(decode_or_none, na_action="ignore")

    return decode_batch(content)
