"""A quality classifier: logistic regression over hashed word n-grams, trained with FTRL."""

import re
from dataclasses import dataclass
from itertools import chain

import numpy as np
from pyspark.sql import DataFrame
from xxhash import xxh3_64_intdigest

from repolink.llm import linear
from repolink.llm.documents import chunk_text
from repolink.llm.linear import HASH_MULTIPLIER, FtrlSettings, LinearModel, SparseVector

# Preserve case, symbol sequences and newlines, which distinguish prose from menus and spam.
_WORD_PATTERN = re.compile(r"\w+|[^\w\s]+|\n")


@dataclass(frozen=True)
class WordNgramFeaturizer:
    """Hash a text's word n-grams of length 1 to ``longest`` into ``2 ** bits`` features.

    The first occurrence of an n-gram counts toward its own feature. Repeats count toward a feature
    shared by all n-grams of that length, so repetition is detected regardless of the words involved.
    Values are square roots of relative frequencies, so the vector is L2-normalised.
    """

    longest: int = 2
    bits: int = 20

    def __call__(self, text: str) -> SparseVector:
        words = chain.from_iterable(map(_WORD_PATTERN.findall, chunk_text(text)))
        word_hashes = np.fromiter(
            map(xxh3_64_intdigest, map(str.encode, words)), np.uint64
        )
        hashes, features = word_hashes, []
        for length in range(1, self.longest + 1):
            buckets = np.sort((hashes >> np.uint64(64 - self.bits)).astype(np.int32))
            buckets[1:][buckets[1:] == buckets[:-1]] = length
            features.append(buckets)
            hashes = (
                hashes[:-1] * HASH_MULTIPLIER + word_hashes[length:]
            ) * HASH_MULTIPLIER
        indices, counts = np.unique(np.concatenate(features), return_counts=True)
        return SparseVector(indices, np.sqrt(counts / counts.sum(), dtype=np.float32))


def train_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_per_label: int = 10_000,
    grams: WordNgramFeaturizer = WordNgramFeaturizer(),
    ftrl: FtrlSettings = FtrlSettings(
        alpha=5.0, beta=0.01, l1=0.01, l2=0.001, passes=10
    ),
) -> LinearModel:
    """Train a classifier on ``labels`` (doc_id, quality), where 1 is good and 0 is poor.

    At most ``max_per_label`` documents are sampled per class, and the bias is corrected for the
    sampling rates. Null labels are ignored, and a text with both labels counts once per class.
    With no labels, the model scores every document 0.5.
    """
    doc_labels = labels.select("doc_id", labels["quality"].alias("label"))
    return linear.train(
        linear.sample_training_examples(docs, doc_labels, max_per_label), grams, ftrl
    )


def score_quality(
    docs: DataFrame, model: LinearModel, threshold: float = 0.3
) -> DataFrame:
    """Add a ``score`` column and a ``predicted`` column that is 1 at or above the threshold.

    The score depends only on the text. Null or empty text is scored from the model's bias alone.
    """
    return linear.with_scores(docs, model, threshold)
