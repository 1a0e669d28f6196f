"""A toxicity classifier: a linear model over character n-grams with naive Bayes scaling.

Each n-gram feature is scaled by its log-count ratio, which measures how much more frequent it is in
toxic texts than in clean ones (Wang and Manning, "Baselines and bigrams", 2012). Words are
deduplicated before counting, so a stem shared by many insults gains weight but a repeated word does
not. Features are not length-normalized, so a few insults are still detected in a long document.
"""

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, log, when

from repolink.llm import linear
from repolink.llm.documents import chunk_text
from repolink.llm.linear import HASH_MULTIPLIER, FtrlSettings, LinearModel, SparseVector
from repolink.scaling import materialize, ship_package

_WORD_PATTERN = re.compile(r"\w+|[^\w\s]+")
_WORDS_PER_BATCH = 20_000


@dataclass(frozen=True)
class CharNgramHasher:
    """Hashes character n-grams of lowercased, space-padded words into ``2 ** bits`` buckets."""

    shortest: int = 3
    longest: int = 8
    bits: int = 22

    def count(
        self, text: str, mask: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return n-gram hashes and counts over distinct words, optionally filtered by ``mask``."""
        words = set()
        hash_arrays = [np.empty(0, np.int32)]
        for chunk in chunk_text(text):
            words.update(_WORD_PATTERN.findall(" ".join(set(chunk.lower().split()))))
        for hashes in map(self._hashes, batched(words, _WORDS_PER_BATCH)):
            hash_arrays.append(hashes if mask is None else hashes[mask.take(hashes)])
        return np.unique(np.concatenate(hash_arrays), return_counts=True)

    def _hashes(self, words: Iterable[str]) -> np.ndarray:
        chars = np.frombuffer(" ".join(["", *words, ""]).encode("utf-32-le"), "<u4")
        in_word = chars != ord(" ")
        chars = chars.astype(np.uint64)
        hashes = chars * HASH_MULTIPLIER
        is_single_word = np.ones(len(chars), bool)
        hash_arrays = []
        for length in range(1, self.longest + 1):
            if length > 1:
                hashes = (hashes[:-1] ^ chars[length - 1 :]) * HASH_MULTIPLIER
                is_single_word = is_single_word[:-1] & (
                    length == 2 or in_word[length - 2 : -1]
                )
            if length >= self.shortest:
                hash_arrays.append(hashes[is_single_word])
        return (np.concatenate(hash_arrays) >> np.uint64(64 - self.bits)).astype(
            np.int32
        )


class ScaledNgramFeaturizer:
    """Maps a text to n-gram features of ``ratio * sqrt(count)``, omitting those with ratio 0."""

    def __init__(self, grams: CharNgramHasher, ratios: np.ndarray):
        self.grams = grams
        self.ratios = ratios
        self.bits = grams.bits
        self._telling = ratios != 0

    def __call__(self, text: str) -> SparseVector:
        indices, counts = self.grams.count(text, self._telling)
        return SparseVector(
            indices, self.ratios[indices] * np.sqrt(counts, dtype=np.float32)
        )


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_per_label: int = 10_000,
    grams: CharNgramHasher = CharNgramHasher(),
    ftrl: FtrlSettings = FtrlSettings(alpha=0.3, beta=1.0, l1=2.0, l2=1.0),
) -> LinearModel:
    """Train on the documents that ``labels`` (doc_id, toxic) marks as toxic (1) or clean (0).

    At most ``max_per_label`` documents are sampled per class, and the bias is corrected for the
    sampling. Null labels are ignored, and a text with both labels counts once in each class. With
    only one class all texts get the same score, and with no labels they score 0.5.
    """
    doc_labels = labels.select("doc_id", labels["toxic"].alias("label"))
    examples = linear.sample_training_examples(docs, doc_labels, max_per_label)
    return linear.train(
        examples,
        ScaledNgramFeaturizer(grams, log_count_ratios(examples.rows, grams)),
        ftrl,
    )


def score_toxicity(
    docs: DataFrame, model: LinearModel, threshold: float = 0.7
) -> DataFrame:
    """Add a ``score`` column, and a ``predicted`` column that is 1 at or above the threshold.

    The score depends only on the text, so identical texts score the same. A null or empty text is
    scored by the model's bias alone.
    """
    return linear.with_scores(docs, model, threshold)


def drop_toxic(
    docs: DataFrame, model: LinearModel, threshold: float = 0.7
) -> DataFrame:
    """Return the rows that score below the threshold, unchanged."""
    return docs.filter(model.score(docs.sparkSession) < threshold)


def log_count_ratios(
    examples: DataFrame,
    grams: CharNgramHasher,
    min_ratio: float = 2.3,
    min_evidence: float = 10.83,
) -> np.ndarray:
    """Compute each hashed n-gram's log ratio of smoothed frequency in toxic versus clean texts.

    A long text has thousands of n-grams that correlate with one class by chance, and this noise
    would outweigh the few informative ones. A ratio is therefore set to 0 if its absolute value is
    below ``min_ratio`` or its G statistic is below ``min_evidence``. The defaults correspond to a
    tenfold difference in frequency and a p-value of 0.001.
    """
    counts = materialize(_count_ngrams(examples, grams), "gram-counts")
    total_clean, total_toxic = counts.agg(F.sum("clean"), F.sum("toxic")).first()
    if not total_clean or not total_toxic:
        return np.zeros(1 << grams.bits, np.float32)

    clean, toxic = col("clean"), col("toxic")

    def g_test_term(observed: Column, class_total: int) -> Column:
        expected = (clean + toxic) * (class_total / (total_clean + total_toxic))
        return when(observed > 0, 2 * observed * log(observed / expected)).otherwise(0)

    ratio = log((toxic + 1) / total_toxic) - log((clean + 1) / total_clean)
    g_statistic = g_test_term(clean, total_clean) + g_test_term(toxic, total_toxic)
    significant = counts.filter(
        (F.abs(ratio) >= min_ratio) & (g_statistic >= min_evidence)
    )
    return linear.collect_dense_vector(
        significant.withColumn("value", ratio), 1 << grams.bits
    )


def _count_ngrams(examples: DataFrame, grams: CharNgramHasher) -> DataFrame:
    """Count the occurrences of each hashed ``feature`` in ``clean`` and in ``toxic`` texts."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, 1 << grams.bits), np.int32)
        for batch in batches:
            for text, label in zip(batch["text"], batch["label"].to_pylist()):
                features, text_counts = grams.count(text.as_py())
                counts[label][features] += text_counts
        seen = np.flatnonzero(counts.any(axis=0))
        yield pa.record_batch(
            {"feature": seen, "clean": counts[0, seen], "toxic": counts[1, seen]}
        )

    ship_package(examples.sparkSession)
    partial_counts = examples.mapInArrow(
        count_partition, "feature bigint, clean int, toxic int"
    )
    return partial_counts.groupBy("feature").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")
    )
