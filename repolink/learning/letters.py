"""Unsupervised charset detection for legacy files, based on letter frequencies in UTF-8 files.

A site's authors write in the same languages regardless of charset. A file decoded with the wrong
charset is full of letters that are rare or absent in the site's UTF-8 files. Those files therefore
serve as training data, and each candidate charset is scored by how common its decoded letters are.

Only letter counts are shuffled. Files are scored and decoded map-side, in the JVM.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_max,
    coalesce,
    col,
    count,
    decode,
    explode,
    is_valid_utf8,
    lit,
    regexp_extract_all,
    struct,
    when,
)

from repolink.functions.charsets import (
    UNKNOWN,
    UTF_8,
    decode_as,
    is_binary,
    get_high_byte_chars,
    decode_utf8,
)
from repolink.functions.wide_charsets import decode_wide, may_be_wide_encoded
from repolink.operators.files import is_visible_source

COUNTS_SCHEMA = "letter string, n_files bigint"


def count_letters(
    files: DataFrame, previous_counts: DataFrame | None = None
) -> DataFrame:
    """Count the visible UTF-8 sources containing each non-ASCII character, as ``COUNTS_SCHEMA``.

    Each file counts once per character, so a huge table of symbols can't outweigh the prose.
    Merging with ``previous_counts`` keeps the maximum, so a run with few files loses no history.
    """
    content = col("content")
    text_files = files.filter(is_visible_source() & ~is_binary(content))
    letters = explode(array_distinct(_extract_non_ascii(decode_utf8(content)))).alias(
        "letter"
    )
    counts = (
        text_files.select(letters).groupBy("letter").agg(count("*").alias("n_files"))
    )
    if previous_counts is None:
        return counts
    return (
        counts.unionByName(previous_counts)
        .groupBy("letter")
        .agg(F.max("n_files").alias("n_files"))
    )


class LetterModel:
    """Single-byte charset classifier. Holds 128 weights per charset, derived from ``counts``."""

    def __init__(self, counts: DataFrame, charsets: Sequence[str]):
        alphabets = {charset: get_high_byte_chars(charset) for charset in charsets}
        vocabulary = {
            letter for alphabet in alphabets.values() for letter in alphabet if letter
        }
        letter_counts = dict(
            counts.filter(lit("".join(vocabulary)).contains(col("letter"))).collect()
        )
        # Integer weights keep the sums deterministic across machines.
        letter_weights = {
            letter: round(1000 * math.log1p(letter_counts.get(letter, 0)))
            for letter in vocabulary
        }
        self._weights = {
            name: list(map(letter_weights.get, alphabet))
            for name, alphabet in alphabets.items()
        }

    def encoding(self, content: Column) -> Column:
        """Return ``utf-8``, else the most likely charset that defines every byte, else ``unknown``.

        Null and binary contents are unknown. Ties go to the charset listed first, so a model
        without counts simply tries the charsets in order.
        """
        high_bytes = _extract_non_ascii(decode(content, "ISO-8859-1"))

        def compute_score(weights: list[int | None]) -> Column:
            """Sum the byte weights. An undefined byte gives null, which ranks below any number."""
            weight_lookup = lit(weights)
            zero = lit(0).cast("bigint")
            return aggregate(
                high_bytes,
                zero,
                lambda acc, byte: acc + weight_lookup[F.ascii(byte) - 128],
            )

        scores = {
            name: compute_score(weights) for name, weights in self._weights.items()
        }
        candidates = [
            struct(
                score.alias("score"), lit(-index).alias("turn"), lit(name).alias("name")
            )
            for index, (name, score) in enumerate((scores | {UNKNOWN: lit(-1)}).items())
        ]
        return (
            when(content.isNull() | is_binary(content), UNKNOWN)
            .when(is_valid_utf8(content.cast("string")), UTF_8)
            .otherwise(array_max(array(*candidates))["name"])
        )

    def transcode(self, files: DataFrame) -> DataFrame:
        """Return visible checkout files with their ``encoding`` and ``text``. Handles UTF-16/32."""
        content = col("content")
        encoding = col("encoding")
        wide = col("wide")
        detection_columns = {
            "wide": when(may_be_wide_encoded(content), decode_wide(content)),
            "encoding": self.encoding(content),
        }
        output_columns = {
            "encoding": when(wide["text"].isNull(), encoding).otherwise(
                wide["encoding"]
            ),
            "text": coalesce(
                wide["text"], decode_as(content, encoding, list(self._weights))
            ),
        }
        sources = files.filter(is_visible_source())
        return (
            sources.withColumns(detection_columns)
            .withColumns(output_columns)
            .drop("wide")
        )

    def recode(self, files: DataFrame) -> DataFrame:
        """Return all files, with the ``content`` of visible legacy sources re-encoded as UTF-8."""
        content = col("content")
        with_encoding = files.withColumn(
            "encoding", when(is_visible_source(), self.encoding(content))
        )
        utf8_content = decode_as(content, col("encoding"), list(self._weights)).cast(
            "binary"
        )
        return with_encoding.withColumn(
            "content", coalesce(utf8_content, content)
        ).drop("encoding")


def _extract_non_ascii(text: Column) -> Column:
    return regexp_extract_all(text, lit(r"[^\x00-\x7F]"), 0)
