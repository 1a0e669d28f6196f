"""End-to-end tests of the three model queries against independent reference implementations."""

import math
import re
import zlib
from collections import Counter, defaultdict
from functools import cache

import pyarrow.parquet as pq
import pytest
import regex
import xxhash
import zstandard

from repolink.llm import queries

GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15


@pytest.fixture(scope="module")
def folder(data_dir):
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="module")
def docs(folder):
    labels = {
        row["doc_id"]: row
        for row in pq.read_table(f"{folder}/labels.parquet").to_pylist()
    }
    rows = pq.read_table(f"{folder}/documents.parquet").sort_by("doc_id").to_pylist()
    return [labels.get(row["doc_id"], {}) | row for row in rows]


def assign_fold(doc, n_folds):
    return zlib.crc32(str(doc["doc_id"]).encode()) % n_folds


def fit_ftrl(examples, extract_features, alpha, beta, l1, l2, passes):
    """Fit FTRL-Proximal on distinct (text, label) pairs in hash order and return a scoring function."""
    z, n = defaultdict(float), defaultdict(float)

    def sort_key(example):
        seed = xxhash.xxh64_intdigest(example[0].encode(), 42)
        return xxhash.xxh64_intdigest(example[1].to_bytes(4, "little"), seed) ^ 2**63

    def weight(i):
        return -math.copysign(max(abs(z[i]) - l1, 0), z[i]) / (
            (beta + n[i] ** 0.5) / alpha + l2
        )

    @cache
    def vectorize(text):
        return (extract_features(text) | {"bias": 1}).items()

    def score(text):
        return 0.5 + math.tanh(sum(weight(i) * x for i, x in vectorize(text)) / 2) / 2

    for text, label in sorted(examples, key=sort_key) * passes:
        error = score(text) - label
        for i, x in vectorize(text):
            new_n = n[i] + (error * x) ** 2
            z[i], n[i] = (
                z[i] + error * x - (new_n**0.5 - n[i] ** 0.5) / alpha * weight(i),
                new_n,
            )
    return score


def assert_scores(result, docs, score, is_held_out, threshold):
    rows = result.orderBy("doc_id").collect()
    assert [row[:2] for row in rows] == [
        (doc["doc_id"], is_held_out(doc)) for doc in docs
    ]
    expected = [score(doc["text"]) for doc in docs]
    assert [row.score for row in rows] == pytest.approx(expected, abs=1e-4)
    assert [row.predicted for row in rows] == [
        int(probability >= threshold) for probability in expected
    ]
    assert {row.predicted for row in rows} == {0, 1}


def test_quality_scores_match_reference(spark, folder, docs):
    def extract_features(text):
        words = re.findall(r"\w+|[^\w\s]+|\n", text)
        unigrams = [xxhash.xxh3_64_intdigest(word.encode()) for word in words]
        bigrams = [
            (a * GOLDEN_RATIO_64 + b) * GOLDEN_RATIO_64 % 2**64
            for a, b in zip(unigrams, unigrams[1:])
        ]
        counts = Counter()
        for length, hashes in enumerate([unigrams, bigrams], 1):
            counts.update(distinct := {value >> 44 for value in hashes})
            counts[length] += len(hashes) - len(distinct)
        return {
            i: (count / (len(unigrams) + len(bigrams))) ** 0.5
            for i, count in (+counts).items()
        }

    examples = {
        (doc["text"], doc["quality"])
        for doc in docs
        if "quality" in doc and assign_fold(doc, 5)
    }
    score = fit_ftrl(
        examples, extract_features, alpha=5, beta=0.01, l1=0.01, l2=0.001, passes=10
    )
    result = queries.quality_scores(spark, folder)
    assert_scores(
        result, docs, score, lambda doc: assign_fold(doc, 5) == 0, threshold=0.3
    )


def test_toxicity_scores_match_reference_with_log_ratio_and_g_test_filters(
    spark, folder, docs
):
    @cache
    def hash_ngram(ngram):
        return (
            (hash_ngram(ngram[:-1]) ^ ord(ngram[-1])) * GOLDEN_RATIO_64 % 2**64
            if ngram
            else 0
        )

    def count_ngrams(text):
        return Counter(
            hash_ngram(f" {word} "[start : start + length]) >> 42
            for word in set(re.findall(r"\w+|[^\w\s]+", text.lower()))
            for length in range(3, 9)
            for start in range(len(word) + 3 - length)
        )

    examples = {
        (d["text"], d["toxic"]) for d in docs if "toxic" in d and assign_fold(d, 3) != 1
    }
    counts, log_ratios = [Counter(), Counter()], {}
    for text, label in examples:
        counts[label].update(count_ngrams(text))
    totals = [class_counts.total() for class_counts in counts]
    for ngram in counts[0] | counts[1]:
        observed = [class_counts[ngram] for class_counts in counts]
        log_ratio = math.log(
            (observed[1] + 1) / totals[1] / ((observed[0] + 1) / totals[0])
        )
        pooled_rate = sum(observed) / sum(totals)
        g_statistic = sum(
            2 * n * math.log(n / total / pooled_rate)
            for n, total in zip(observed, totals)
            if n
        )
        if abs(log_ratio) >= 2.3 and g_statistic >= 10.83:
            log_ratios[ngram] = log_ratio

    def extract_features(text):
        return {
            i: log_ratios[i] * count**0.5
            for i, count in count_ngrams(text).items()
            if i in log_ratios
        }

    score = fit_ftrl(
        examples, extract_features, alpha=0.3, beta=1, l1=2, l2=1, passes=6
    )
    result = queries.toxicity_scores(spark, folder)
    assert_scores(
        result, docs, score, lambda doc: assign_fold(doc, 3) == 1, threshold=0.7
    )


def test_language_predictions_match_reference(spark, folder, docs):
    def extract_words(text):
        return regex.findall(r"[\p{L}\p{M}]+", text.lower())

    def build_compressor(word_counts):
        content = b""
        for word in sorted(
            word_counts, key=lambda word: (-word_counts[word], len(word), word)
        ):
            if len(candidate := f"{word} ".encode() + content) > 65_536:
                break
            content = candidate
        overrides = {"min_match": 4, "format": zstandard.FORMAT_ZSTD1_MAGICLESS}
        params = zstandard.ZstdCompressionParameters.from_level(
            6,
            source_size=1024,
            dict_size=len(content),
            write_content_size=False,
            **overrides,
        )
        zstd_dict = zstandard.ZstdCompressionDict(
            content, zstandard.DICT_TYPE_RAWCONTENT
        )
        zstd_dict.precompute_compress(compression_params=params)
        return zstandard.ZstdCompressor(
            dict_data=zstd_dict, compression_params=params
        ).compress

    doc_freqs = defaultdict(Counter)
    for lang, text in {
        (doc["lang"], doc["text"]) for doc in docs if assign_fold(doc, 5)
    }:
        doc_freqs[lang].update(set(extract_words(text)))
    compressors = {lang: build_compressor(counts) for lang, counts in doc_freqs.items()}
    expected = []
    for doc in docs:
        normalized = " ".join(["", *extract_words(doc["text"]), ""]).encode()
        blocks = [
            normalized[offset : offset + 1024] + bytes(32)
            for offset in range(0, len(normalized), 1024)
        ]
        sizes = [
            (len(b"".join(map(compress, blocks))), lang)
            for lang, compress in compressors.items()
        ]
        (best_size, best_lang), (second_size, _), *_ = sorted(sizes)
        lang, margin = (
            (best_lang, 1 - best_size / second_size)
            if normalized.strip()
            else ("und", 0)
        )
        expected.append(
            (doc["doc_id"], assign_fold(doc, 5) == 0, lang, margin, margin < 0.01)
        )
    assert (
        queries.language_predictions(spark, folder).orderBy("doc_id").collect()
        == expected
    )
