"""Logistic regression over hashed features, for the quality and toxicity classifiers.

Training uses FTRL-Proximal (McMahan et al., "Ad click prediction: a view from the trenches",
2013). Its updates are sequential, so a bounded sample is split into a configured number of shards
(``lanes``), one task each, whose weights are then averaged. Only the weights are ever collected.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, pmod, xxhash64

from repolink.llm.documents import (
    map_texts,
    broadcast_per_worker,
    sanitized_text,
    slice_batches_by_bytes,
)
from repolink.llm.sampling import sample_per_label
from repolink.scaling import materialize

# Odd constant for multiplicative hashing. The high bits of the product are the best mixed.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class SparseVector(NamedTuple):
    """Distinct int32 ``indices`` and their float32 ``values``."""

    indices: np.ndarray
    values: np.ndarray


class Featurizer(Protocol):
    """Converts a text to a vector with ``2 ** bits`` dimensions."""

    bits: int

    def __call__(self, text: str) -> SparseVector: ...


class TrainingExamples(NamedTuple):
    """Materialized (text, label) ``rows``, and the ``log_odds`` shift introduced by sampling."""

    rows: DataFrame
    log_odds: float


@dataclass(frozen=True)
class LinearModel:
    """A trained classifier: a weight for each hashed feature, and a bias."""

    featurizer: Featurizer
    weights: np.ndarray
    bias: float

    def probability(self, text: str) -> float:
        """Return the probability that a text has label 1."""
        indices, values = self.featurizer(text)
        return _sigmoid(
            self.bias + float(self.weights[indices].astype(np.float64) @ values)
        )

    def score(self, spark: SparkSession) -> Column:
        """Return the probability of label 1 for the ``text`` column, treating null as empty."""
        get_model = broadcast_per_worker(
            spark, LinearModel, self.featurizer, self.weights, self.bias
        )
        return map_texts(lambda text: get_model().probability(text), pa.float64())


@dataclass(frozen=True)
class FtrlSettings:
    """Hyperparameters for FTRL-Proximal training.

    Attributes:
        alpha, beta: A feature's learning rate is alpha / (beta + the norm of its past gradients).
        l1, l2: Regularization strengths. L1 keeps weights at exactly zero.
        passes: Number of epochs over each shard.
        lanes: Number of independently trained shards. One gives the published algorithm. More give
            a similar but not identical model, and suit a sample that is too large for one task.
    """

    alpha: float
    beta: float
    l1: float
    l2: float
    passes: int = 6
    lanes: int = 1

    def run(
        self, examples: Sequence[tuple[SparseVector, int]], n_features: int
    ) -> pa.Table:
        """Train online, one example at a time.

        Returns each observed ``feature``, its ``weight``, and its gradient norm as ``say``.
        """
        z = np.zeros(n_features)
        grad_norm = np.zeros(n_features)
        for _ in range(self.passes):
            for (indices, values), label in examples:
                old_z, old_norm = z[indices], grad_norm[indices]
                weights = self._leader(old_z, old_norm)
                gradient = np.float64(_sigmoid(weights @ values) - label) * values
                new_norm = np.sqrt(old_norm**2 + gradient**2)
                z[indices] = (
                    old_z + gradient - (new_norm - old_norm) / self.alpha * weights
                )
                grad_norm[indices] = new_norm
        seen = np.flatnonzero(grad_norm)
        weights = self._leader(z[seen], grad_norm[seen])
        return pa.table({"feature": seen, "weight": weights, "say": grad_norm[seen]})

    def _leader(self, z: np.ndarray, grad_norm: np.ndarray) -> np.ndarray:
        """Return the weights that minimize the regularized cumulative linearized loss."""
        soft_thresholded = np.copysign(np.maximum(np.abs(z) - self.l1, 0), -z)
        return soft_thresholded / ((self.beta + grad_norm) / self.alpha + self.l2)


def sample_training_examples(
    docs: DataFrame, labels: DataFrame, max_per_label: int
) -> TrainingExamples:
    """Sample the texts of at most ``max_per_label`` documents for each ``label``, 0 and 1.

    Other labels, null ids and labels without a document are ignored. Texts are deduplicated per
    label. The ids are sampled first, so only the sampled texts are ever shuffled.
    """
    valid_labels = labels.filter(
        col("doc_id").isNotNull() & col("label").cast("double").isin(0, 1)
    )
    sample = sample_per_label(
        valid_labels.select("doc_id", col("label").cast("int")), max_per_label
    )
    texts = docs.select("doc_id", "text").join(broadcast(sample.rows), "doc_id")
    rows = materialize(texts.select(sanitized_text(), "label").distinct(), "examples")
    sampling_rates = sample.shares
    return TrainingExamples(
        rows, math.log(sampling_rates.get(1, 1) / sampling_rates.get(0, 1))
    )


def train(
    examples: TrainingExamples, featurizer: Featurizer, ftrl: FtrlSettings
) -> LinearModel:
    """Fit a model. The result does not depend on how the examples are partitioned.

    Shards are averaged per feature, weighted by gradient norm, so a rare feature is not diluted
    by shards that never observed it. With no examples, every score is 0.5.
    """
    rows = examples.rows
    get_featurizer = broadcast_per_worker(rows.sparkSession, _with_bias, featurizer)
    n_features = (1 << featurizer.bits) + 1

    def vectorize(batches):
        for batch in slice_batches_by_bytes(batches):
            indices, values = zip(*map(get_featurizer(), batch["text"].to_pylist()))
            vectors = {"indices": pa.array(indices), "values": pa.array(values)}
            yield pa.record_batch(
                {"turn": batch["turn"], "label": batch["label"], **vectors}
            )

    def train_shard(shard: pa.Table) -> pa.Table:
        ordered_examples = [
            (
                SparseVector(
                    *(
                        shard[name][row].values.to_numpy()
                        for name in SparseVector._fields
                    )
                ),
                shard["label"][row].as_py(),
            )
            for row in np.argsort(shard["turn"].to_numpy())
        ]
        return ftrl.run(ordered_examples, n_features)

    shard_id = pmod("turn", lit(ftrl.lanes))
    averaged_weights = (
        rows.withColumn("turn", xxhash64("text", "label"))
        .mapInArrow(
            vectorize, "turn bigint, label int, indices array<int>, values array<float>"
        )
        .groupBy(shard_id.alias("lane"))
        .applyInArrow(train_shard, "feature bigint, weight double, say double")
        .groupBy("feature")
        .agg((F.sum(col("weight") * col("say")) / F.sum("say")).alias("value"))
    )
    weights = collect_dense_vector(averaged_weights, n_features)
    return LinearModel(featurizer, weights[:-1], float(weights[-1]) - examples.log_odds)


def collect_dense_vector(entries: DataFrame, size: int) -> np.ndarray:
    """Collect (``feature``, ``value``) rows into a vector. The hash range bounds the row count."""
    table = entries.select("feature", "value").filter(col("value") != 0).toArrow()
    vector = np.zeros(size, np.float32)
    vector[table["feature"].to_numpy()] = table["value"].to_numpy()
    return vector


def with_scores(docs: DataFrame, model: LinearModel, threshold: float) -> DataFrame:
    """Add ``score`` and ``predicted``, which is 1 at or above the threshold and 0 otherwise."""
    scored = docs.withColumn("score", model.score(docs.sparkSession))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def _with_bias(featurizer: Featurizer):
    """Wrap a featurizer to append a constant bias feature of 1."""
    bias_index = np.int32(1 << featurizer.bits)
    bias_value = np.float32(1)

    def featurize(text: str) -> SparseVector:
        indices, values = featurizer(text)
        return SparseVector(
            np.append(indices, bias_index), np.append(values, bias_value)
        )

    return featurize


def _sigmoid(logit: float) -> float:
    odds = math.exp(-abs(logit))
    return (1 if logit >= 0 else odds) / (1 + odds)
