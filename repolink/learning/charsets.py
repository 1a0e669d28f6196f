"""Classify legacy Cyrillic charsets with naive Bayes on a file's non-ASCII bytes.

Each of these charsets can decode almost any byte sequence, so trying them in order nearly always
picks the first. However, they map the common letters to different byte values.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    isnotnull,
    length,
    lit,
    pandas_udf,
    when,
)

from repolink.functions.charsets import decode_as, is_binary, decode_utf8
from repolink.operators.files import CHECKOUT_ORIGIN, is_file

# The first charset is the default prediction when there is no training data.
CHARSETS = ("windows-1251", "koi8-r", "ibm866")
MODEL_SCHEMA = "charset string, byte int, n bigint"

_HOLDOUT_MODULUS = 5
_FIRST_HIGH_BYTE = 128


def select_legacy_files(files: DataFrame) -> DataFrame:
    """Select the non-UTF-8 text files in checkouts, with a supported charset ``label`` or null.

    A fifth of the labelled files are flagged ``held_out``. Splitting on content length keeps all
    duplicates of a file in the same split, which prevents train/test leakage.
    """
    content = col("content")
    label = col("charset_label")
    is_labelled = coalesce(label.isin(*CHARSETS), lit(False))
    legacy_files = files.where(
        is_file(CHECKOUT_ORIGIN) & ~is_binary(content) & decode_utf8(content).isNull()
    )
    return legacy_files.withColumns(
        {
            "label": when(is_labelled, label),
            "held_out": is_labelled & (length(content) % _HOLDOUT_MODULUS == 0),
        }
    )


def train(legacy_files: DataFrame) -> DataFrame:
    """Count each non-ASCII byte per charset in the labelled files that are not held out."""

    def count_bytes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for charset, contents in batch.groupby("label")["content"]:
                counts = np.bincount(
                    np.frombuffer(b"".join(contents), np.uint8), minlength=256
                )
                yield pd.DataFrame(
                    {"charset": charset, "byte": range(256), "n": counts}
                )

    training_files = legacy_files.where(isnotnull("label") & ~col("held_out"))
    counts = training_files.select("label", "content").mapInPandas(
        count_bytes, MODEL_SCHEMA
    )
    high_byte_counts = counts.where(col("byte") >= _FIRST_HIGH_BYTE)
    return high_byte_counts.groupBy("charset", "byte").agg(F.sum("n").alias("n"))


def convert(files: DataFrame, model: DataFrame) -> DataFrame:
    """Add each file's predicted ``charset`` and its ``text`` decoded with that charset."""
    charset_names, weights = _log_likelihoods(model)

    @pandas_udf("string")
    def predict_charset(contents: pd.Series) -> pd.Series:
        histograms = [
            np.bincount(np.frombuffer(data, np.uint8), minlength=256)
            for data in contents
        ]
        return pd.Series(
            [charset_names[np.argmax(weights @ histogram)] for histogram in histograms],
            dtype=str,
        )

    predicted = files.withColumn("charset", predict_charset("content"))
    return predicted.withColumn(
        "text", decode_as(col("content"), col("charset"), CHARSETS)
    )


def held_out_accuracy(predictions: DataFrame) -> DataFrame:
    """Return the number of held-out files and the prediction accuracy for each true charset."""
    is_correct = col("charset") == col("label")
    return (
        predictions.where("held_out")
        .groupBy("label")
        .agg(count("*").alias("n_files"), avg(is_correct.cast("int")).alias("accuracy"))
        .withColumnRenamed("label", "charset")
    )


def _log_likelihoods(model: DataFrame) -> tuple[list[str], np.ndarray]:
    """Collect the model (at most 384 rows) and return its charsets and per-byte log-likelihoods."""
    counts = {(row.charset, row.byte): row.n for row in model.collect()}
    charset_names = [
        name for name in CHARSETS if (name, _FIRST_HIGH_BYTE) in counts
    ] or [CHARSETS[0]]
    high_bytes = range(_FIRST_HIGH_BYTE, 256)
    count_matrix = [
        [counts.get((name, byte), 0) for byte in high_bytes] for name in charset_names
    ]
    smoothed = np.array(count_matrix) + 1
    weights = np.log(smoothed / smoothed.sum(axis=1, keepdims=True))
    return charset_names, np.pad(weights, ((0, 0), (_FIRST_HIGH_BYTE, 0)))
