import math
import random
from dataclasses import replace

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, when

from repolink.llm import linear, quality, queries, toxicity
from repolink.llm.corpus import Corpus, held_out
from repolink.llm.linear import FtrlSettings, SparseVector
from repolink.llm.sampling import sample_per_label
from repolink.llm.toxicity import CharNgramHasher
from tests.llm.rows import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    documents,
    with_conflicting_columns,
)
from tests.support import assert_rows, create_df, collect_row_counts

LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"
FTRL_PARAMS = FtrlSettings(alpha=0.5, beta=1.0, l1=0.2, l2=0.1, passes=3)


def reference_ftrl(examples, num_features):
    """Train weights with the published FTRL-Proximal algorithm, one coordinate at a time."""
    z, n = [0.0] * num_features, [0.0] * num_features

    def compute_weight(i):
        if abs(z[i]) <= FTRL_PARAMS.l1:
            return 0.0
        denominator = (
            FTRL_PARAMS.beta + math.sqrt(n[i])
        ) / FTRL_PARAMS.alpha + FTRL_PARAMS.l2
        return -(z[i] - math.copysign(FTRL_PARAMS.l1, z[i])) / denominator

    for features, label in examples * FTRL_PARAMS.passes:
        p = 1 / (1 + math.exp(-sum(compute_weight(i) * x for i, x in features.items())))
        for i, x in features.items():
            g = (p - label) * x
            z[i] += g - (
                math.sqrt(n[i] + g * g) - math.sqrt(n[i])
            ) / FTRL_PARAMS.alpha * compute_weight(i)
            n[i] += g * g
    return [compute_weight(i) for i in range(num_features)]


@pytest.fixture(scope="module")
def marked(spark):
    """Return documents and labels. Every third document contains the made-up insult "grobnik"."""
    rng = random.Random(4)
    clean_texts = [
        " ".join(rng.choices(["sun", "rain", "wind", "snow"], k=9)) for _ in range(150)
    ]
    rows = [
        (100 + n, text + " grobnik" * (n % 3 == 0))
        for n, text in enumerate(clean_texts)
    ]
    labels = [(100 + n, int(n % 3 > 0), int(n % 3 == 0)) for n in range(150)]
    labels += [
        labels[0],
        (1, 0, 0),
        (2, None, None),
        (None, 1, 1),
        (4, 7, 7),
        (999, 1, 1),
    ]
    return documents(spark, rows + EDGE_CASE_DOCUMENTS), with_conflicting_columns(
        create_df(spark, labels, LABELS_SCHEMA)
    )


def test_ftrl_matches_reference():
    rng = random.Random(5)
    examples = [
        {i: rng.randint(-4, 4) / 4 for i in rng.sample(range(30), 5)} for _ in range(80)
    ]
    examples = [(features, int(sum(features.values()) > 0)) for features in examples]
    vectors = [
        (
            SparseVector(
                np.array([*features]), np.array([*features.values()], np.float32)
            ),
            label,
        )
        for features, label in examples
    ]
    assert FTRL_PARAMS.run(vectors, 30)["weight"].to_pylist() == pytest.approx(
        reference_ftrl(examples, 30)
    )


def test_sample_is_capped_per_label_and_independent_of_partitioning(spark):
    df = spark.range(20_000).select((col("id") % 9000).alias("key"))
    df = df.withColumn("label", when(df.key < 40, "rare").when(df.key > 99, "usual"))
    sample = sample_per_label(df, 500)
    counts = collect_row_counts(sample.rows, "label")
    assert counts["rare",] == 40 and 480 < counts["usual",] <= 500 and len(counts) == 2
    assert sample.shares == {"rare": 1.0, "usual": counts["usual",] / 8900}
    assert_rows(
        sample_per_label(df.repartition(3), 500).rows, collect_row_counts(sample.rows)
    )


def test_char_ngrams_do_not_cross_word_boundaries():
    hasher = CharNgramHasher(shortest=3, longest=4)
    assert len(hasher.count("abc")[0]) == len({" ab", "abc", "bc ", " abc", "abc "})
    expected_hashes = np.union1d(hasher.count("abc")[0], hasher.count("ab")[0])
    hashes, counts = hasher.count("ABC ab abc")
    assert hashes.tolist() == expected_hashes.tolist() and sorted(counts) == [1] * 6 + [
        2
    ]
    assert len(hasher.count("")[0]) == 0


def test_repeated_words_share_a_feature():
    indices, values = quality.WordNgramFeaturizer(longest=1)("buy buy buy now")
    assert indices[0] == 1 and (values**2).tolist() == pytest.approx([0.5, 0.25, 0.25])


def test_log_count_ratios_match_naive_bayes_formula(spark):
    hasher = CharNgramHasher(shortest=3, longest=3)
    rows = [("a b", 1), ("a a", 1), ("b c", 0), ("c", 0), ("b", 0)]
    examples_df = create_df(spark, rows, "text string, label int")
    ratios = toxicity.log_count_ratios(examples_df, hasher, min_ratio=0, min_evidence=0)
    counts = [(2, 0), (1, 2), (0, 2)]
    expected = [
        math.log((n_toxic + 1) / 3) - math.log((n_clean + 1) / 4)
        for n_toxic, n_clean in counts
    ]
    assert [ratios[hasher.count(word)[0][0]] for word in "abc"] == pytest.approx(
        expected
    )


@pytest.mark.parametrize(
    ("query", "label", "least_accuracy", "least_recall"),
    [
        (queries.quality_scores, "quality", 0.99, 0.95),
        (queries.toxicity_scores, "toxic", 0.98, 0.85),
    ],
    ids=["quality", "toxicity"],
)
def test_held_out_accuracy(spark, data_dir, query, label, least_accuracy, least_recall):
    scores = query(spark, str(data_dir / "sf0.1")).toPandas()
    assert len(scores) == 10_000 and scores.score.between(0, 1).all()
    labels = pq.read_table(data_dir / "sf0.1/labels.parquet").to_pandas()
    test_set = scores[scores.held_out].merge(labels)
    assert (test_set.predicted == test_set[label]).mean() >= least_accuracy
    true_positives = (test_set.predicted * test_set[label]).sum()
    assert true_positives >= least_recall * test_set[label].sum()
    assert true_positives >= 0.95 * test_set.predicted.sum()


def test_held_out_rows_do_not_leak_into_training(spark, corpus, tmp_path):
    flipped_labels = {
        column: when(held_out(model), 1 - col(column)).otherwise(col(column))
        for model, column in (("quality", "quality"), ("toxicity", "toxic"))
    }
    corpus["labels"].withColumns(flipped_labels).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    relabeled_lang = when(held_out("language"), "xx").otherwise(col("lang"))
    docs_df = corpus["documents"].withColumn("lang", relabeled_lang).repartition(3)
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    modified_corpus = Corpus(spark, str(tmp_path))
    assert np.array_equal(
        modified_corpus.quality_model().weights, corpus.quality_model().weights
    )
    assert np.array_equal(
        modified_corpus.toxicity_model().weights, corpus.toxicity_model().weights
    )
    assert modified_corpus.language_dictionaries() == corpus.language_dictionaries()


def test_toxicity_handles_edge_case_rows(spark, marked):
    model = toxicity.train_toxicity(*marked)
    # The insult is made up for the test.
    docs_df = documents(
        spark, [*EDGE_CASE_DOCUMENTS, (20, LONG_TEXT + " GROBNIK!"), (21, "grobniks")]
    )
    scored_df = toxicity.score_toxicity(docs_df, model)
    assert_rows(
        scored_df.where("predicted = 1 OR score IS NULL"), [(20,), (21,)], "doc_id"
    )
    assert_rows(
        toxicity.drop_toxic(docs_df, model),
        collect_row_counts(documents(spark, EDGE_CASE_DOCUMENTS)),
    )


def test_quality_handles_edge_case_rows_with_parallel_training(spark, marked):
    parallel_params = replace(
        FTRL_PARAMS, alpha=4.0, beta=0.05, l1=0.0, l2=0.0, lanes=4
    )
    model = quality.train_quality(*marked, ftrl=parallel_params)
    assert (
        model.probability("sun rain grobnik") < 0.3 < model.probability("sun rain wind")
    )
    scored_rows = quality.score_quality(
        documents(spark, EDGE_CASE_DOCUMENTS), model
    ).collect()
    expected = [model.probability(text or "") for _, text in EDGE_CASE_DOCUMENTS]
    assert [row.score for row in scored_rows] == expected
    assert all(
        row.predicted == (row.score >= 0.3) and row.label == "own"
        for row in scored_rows
    )


def test_parallel_and_sequential_training_predict_same_classes(marked):
    sequential_model, parallel_model = (
        toxicity.train_toxicity(*marked, ftrl=replace(FTRL_PARAMS, lanes=n))
        for n in (1, 5)
    )
    assert not np.array_equal(sequential_model.weights, parallel_model.weights)
    for model in (sequential_model, parallel_model):
        assert (
            model.probability("sun rain") < 0.3
            and model.probability("sun grobnik") > 0.7
        )


def test_bias_corrects_for_unequal_sampling_rates(marked):
    docs_df, labels_df = marked
    examples = linear.sample_training_examples(
        docs_df, labels_df.withColumn("label", col("toxic")), 51
    )
    assert examples.log_odds == pytest.approx(math.log(2), abs=0.1)


@pytest.mark.parametrize("train", [quality.train_quality, toxicity.train_toxicity])
def test_empty_training_set_gives_neutral_probability(spark, train):
    model = train(documents(spark, []), create_df(spark, [], LABELS_SCHEMA))
    assert model.probability("anything") == 0.5
    assert linear.with_scores(documents(spark, []), model, 0.5).isEmpty()
