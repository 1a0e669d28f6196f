"""Compression-based language identification.

Each language has a zstandard raw-content dictionary of its most frequent words. A text is
compressed with every dictionary and assigned the language that gives the smallest output.
"""

from collections.abc import Mapping
from typing import NamedTuple

import pyarrow as pa
import regex
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    collect_list,
    desc,
    explode_outer,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    sort_array,
    struct,
)

from repolink.llm.documents import (
    map_texts,
    broadcast_per_worker,
    chunk_text,
    sanitized_text,
)
from repolink.llm.sampling import sample_per_label

UNDETERMINED = "und"
MIN_MARGIN = 0.01

_LETTER_PATTERN = regex.compile(r"\p{L}")
_WORD_PATTERN = r"[\p{L}\p{M}]+"
_SEPARATOR_PATTERN = regex.compile(r"[^\p{L}\p{M} ]+")
_COMPRESSION_LEVEL = 6
# Compress in independent blocks, or a long text would match itself more than the dictionary.
_BLOCK_BYTES = 1024
# zstandard stores a block uncompressed unless it saves several bytes, which would make short texts
# tie. Zero padding provides those savings equally for every dictionary.
_PADDING = bytes(32)
_PREDICTION_TYPE = pa.struct(
    {"language": pa.string(), "margin": pa.float64(), "rejected": pa.bool_()}
)


class LanguagePrediction(NamedTuple):
    """The best ``language`` and its ``margin``: the fraction of bytes saved over the runner-up."""

    language: str
    margin: float
    rejected: bool


class LanguageIdentifier:
    """Identifies a text's language by compressing it with each language's dictionary."""

    def __init__(
        self, dictionaries: Mapping[str, bytes], min_margin: float = MIN_MARGIN
    ):
        self._compressors = {
            name: _build_compressor(words) for name, words in dictionaries.items()
        }
        self._min_margin = min_margin

    def guess(self, text: str) -> LanguagePrediction:
        has_letter = _LETTER_PATTERN.search(text) is not None
        if not has_letter or not self._compressors:
            return LanguagePrediction(UNDETERMINED, 0.0, rejected=not has_letter)
        (best_size, language), *rest = sorted(
            (size, name) for name, size in self.sizes(text).items()
        )
        margin = 1 - best_size / rest[0][0] if rest else 1.0
        return LanguagePrediction(language, margin, rejected=margin < self._min_margin)

    def sizes(self, text: str) -> dict[str, int]:
        """Return the compressed size in bytes of all the text's lowercased words, per language."""
        sizes = dict.fromkeys(self._compressors, 0)
        for chunk in chunk_text(text):
            words = b" ".join(
                [b"", *_SEPARATOR_PATTERN.sub(" ", chunk.lower()).encode().split(), b""]
            )
            blocks = [
                words[start : start + _BLOCK_BYTES] + _PADDING
                for start in range(0, len(words), _BLOCK_BYTES)
            ]
            for language, compressor in self._compressors.items():
                sizes[language] += sum(map(len, map(compressor.compress, blocks)))
        return sizes


def train_dictionaries(
    docs: DataFrame, max_per_language: int = 1000, dictionary_bytes: int = 64 << 10
) -> dict[str, bytes]:
    """Train a dictionary for each ``lang`` from at most ``max_per_language`` distinct texts.

    It contains the words with the highest document frequency. The most frequent come last, where
    back-references are cheapest. Rows with a null language and texts without letters add no words.
    """
    labelled = docs.select(col("lang").alias("label"), "text")
    words = array_distinct(
        regexp_extract_all(lower(sanitized_text()), lit(_WORD_PATTERN), 0)
    )
    occurrences = sample_per_label(labelled, max_per_language).rows.select(
        "label", explode_outer(words).alias("word")
    )
    counts = (
        occurrences.filter(octet_length("word") < dictionary_bytes)
        .groupBy("label", "word")
        .count()
    )
    by_frequency = Window.partitionBy("label").orderBy(
        desc("count"), length("word"), "word"
    )
    ranked = counts.withColumn(
        "filled", F.sum(octet_length("word") + 1).over(by_frequency)
    )
    entries = sort_array(collect_list(struct("filled", "word")), asc=False)
    dictionaries = (
        ranked.filter(col("filled") <= dictionary_bytes)
        .groupBy("label")
        .agg(array_join(entries["word"], " "))
    )
    return {
        language: f"{words} ".encode()
        for language, words in sorted(dictionaries.collect())
    }


def identify_languages(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Add the ``lang_pred``, ``score`` (the margin) and ``rejected`` columns.

    A prediction is rejected if its margin is below ``min_margin``, e.g. for an even language mix;
    ``lang_pred`` still holds the best language, with ties broken by name. A text that is null or
    has no letters is ``und``, scores 0 and is rejected. With a single dictionary, the margin is 1.
    With none, every text is ``und``, and only those without letters are rejected.
    """
    prediction = _predict_language(docs.sparkSession, dictionaries, min_margin)
    return docs.withColumns(
        {
            "lang_pred": prediction["language"],
            "score": prediction["margin"],
            "rejected": prediction["rejected"],
        }
    )


def drop_unidentified(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Drop the rows that ``identify_languages`` rejects, leaving the rest unchanged."""
    return docs.filter(
        ~_predict_language(docs.sparkSession, dictionaries, min_margin)["rejected"]
    )


def _predict_language(
    spark: SparkSession, dictionaries: Mapping[str, bytes], min_margin: float
) -> Column:
    get_identifier = broadcast_per_worker(
        spark, LanguageIdentifier, dict(dictionaries), min_margin
    )
    return map_texts(lambda text: get_identifier().guess(text), _PREDICTION_TYPE)


def _build_compressor(words: bytes) -> zstandard.ZstdCompressor:
    parameters = zstandard.ZstdCompressionParameters.from_level(
        _COMPRESSION_LEVEL,
        source_size=_BLOCK_BYTES,
        dict_size=len(words),
        min_match=4,
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        write_content_size=False,
    )
    dictionary = zstandard.ZstdCompressionDict(words, zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)
