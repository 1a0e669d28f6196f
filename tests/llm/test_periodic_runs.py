import random
import re

import numpy as np
import pytest

from repolink.errors import InvalidSetting
from repolink.llm.periodic_runs import (
    RepetitionRule,
    collapse_periodic_runs,
    drop_repetitive,
    find_periodic_runs,
    scan_lags,
    find_candidate_segments,
)
from tests.llm.plain_versions import (
    reference_collapse_runs,
    reference_find_runs,
    split_words,
)
from tests.llm.rows import LONG_TEXT, EDGE_CASE_DOCUMENTS, documents
from tests.support import assert_rows, get_physical_plan


def report(spark, texts, rule=RepetitionRule()):
    rows = (
        find_periodic_runs(documents(spark, list(enumerate(texts))), rule)
        .orderBy("doc_id")
        .collect()
    )
    return [(row.n_words, list(map(tuple, row.runs)), row.collapsed) for row in rows]


def reference_report(text, *rule):
    runs = reference_find_runs(words := split_words(text), *rule)
    return len(words), runs, reference_collapse_runs(words, runs)


def generate_nested_repeats(rng, depth):
    if not depth:
        return rng.choices(
            ["a", "A", "b", "é", f"rare{rng.randrange(30)}"], k=rng.randrange(4)
        )
    unit = generate_nested_repeats(rng, depth - 1)
    return (
        unit * rng.randrange(1, 6)
        + unit[: rng.randrange(5)]
        + generate_nested_repeats(rng, depth - 1)
    )


@pytest.mark.parametrize("rule", [(4, 6), (3, 1), (5, 17)])
def test_runs_match_brute_force_reference(spark, rule):
    rng = random.Random(3)
    texts = [" ".join(generate_nested_repeats(rng, i % 4)) for i in range(900)]
    texts += [" ".join(rng.choices("ab", k=length)) for length in range(200)]
    assert report(spark, texts, RepetitionRule(*rule)) == [
        reference_report(text, *rule) for text in texts
    ]


def test_runs_match_hand_computed_examples(spark):
    texts = [
        "x a a a a a",
        "a a a a a y",
        "\ta\va\fa\ra\na  a b",
        "x a b a b a b a b a y",
    ]
    assert report(spark, texts) == [
        (6, [], "x a a a a a"),
        (6, [], "a a a a a y"),
        (7, [(0, 6, 1)], "a b"),
        (11, [(1, 9, 2)], "x a b y"),
    ]


def test_segments_are_split_until_they_contain_only_frequent_words():
    words = np.frombuffer(b"aaaaaa" b"b" b"cccb" b"X" b"bb" b"dededede", np.uint8)
    segments = find_candidate_segments(
        words, np.zeros(len(words), np.int64), RepetitionRule()
    )
    assert sorted(segments) == [(0, 6), (14, 22)]


def test_finds_runs_when_segment_splitting_converges_slowly(spark):
    chain = " ".join(f"w{n} w{n} w{n + 1} w{n}" for n in range(200))
    text = chain.replace("w100 w100", "w100 " * 9)
    assert (
        report(spark, [text]) == [reference_report(text)] and reference_report(text)[1]
    )


def test_hash_collisions_are_not_reported_as_runs():
    # A Thue-Morse sequence and its complement collide under every 64-bit polynomial hash.
    words = np.bitwise_count(np.arange(1 << 14)) % 2
    assert list(scan_lags(words, RepetitionRule(min_repeats=3))) == []


def test_very_long_runs(spark):
    actual = report(spark, ["la " * 1_000_000, ("la " * 499 + "end ") * 400])
    assert actual[0] == (1_000_000, [(0, 1_000_000, 1)], "la")
    assert actual[1][1][:3] == [(0, 499, 1), (0, 200_000, 500), (500, 499, 1)]
    assert (len(actual[1][1]), actual[1][2]) == (401, "la end")


def test_handles_edge_case_documents_without_shuffle(spark):
    runs_df = find_periodic_runs(documents(spark, EDGE_CASE_DOCUMENTS))
    assert "Exchange" not in get_physical_plan(runs_df)
    *short_rows, long_row = runs_df.collect()
    assert [tuple(row) for row in short_rows] == [
        (doc_id, *reference_report(text)) for doc_id, text in EDGE_CASE_DOCUMENTS[:-1]
    ]
    assert tuple(long_row) == (
        9,
        90_000,
        [(0, 90_000, 7919)],
        " ".join(LONG_TEXT.split()[:7919]),
    )


def test_empty_input_and_blank_text(spark):
    assert report(spark, []) == []
    assert report(spark, [None, " "]) == [(0, [], "")] * 2


def test_rejects_min_repeats_of_two():
    with pytest.raises(InvalidSetting):
        RepetitionRule(min_repeats=2)


def test_collapse_preserves_whitespace_of_remaining_words(spark):
    rng = random.Random(5)
    separators = [" ", "\n", "\r\n\t", "  ", "\v", "\f"]
    word_lists = [generate_nested_repeats(rng, i % 4) for i in range(300)]
    texts = [
        "".join(word + rng.choice(separators) for word in words)[:-1]
        for words in word_lists
    ]

    def reference_collapse(text):
        runs = reference_find_runs(split_words(text))
        dropped = {
            i
            for start, length, period in runs
            for i in range(start + period, start + length)
        }
        spaced_words = re.findall(r"\s*\S+|\s+", text, re.ASCII)
        return "".join(word for i, word in enumerate(spaced_words) if i not in dropped)

    collapsed_df = collapse_periodic_runs(documents(spark, list(enumerate(texts))))
    assert_rows(
        collapsed_df, list(enumerate(map(reference_collapse, texts))), "doc_id", "text"
    )
    assert sum(
        reference_collapse(text) != text for text in texts
    ) > 50 and "Exchange" not in get_physical_plan(collapsed_df)


def test_collapse_handles_edge_cases_and_preserves_other_columns(spark):
    docs = documents(
        spark, [*EDGE_CASE_DOCUMENTS, (10, "\n go" * 400_000 + "\n\nend\n")]
    )
    assert (
        collapse_periodic_runs(docs).columns == docs.columns
        and collapse_periodic_runs(docs.limit(0)).isEmpty()
    )
    assert_rows(
        collapse_periodic_runs(docs).filter("doc_id = 10"),
        [("\n go\n\nend\n", "own")],
        "text",
        "a.b",
    )
    first_period = " ".join(LONG_TEXT.split()[:7919])
    expected = [
        (doc_id, first_period if text == LONG_TEXT else text)
        for doc_id, text in EDGE_CASE_DOCUMENTS
    ]
    assert_rows(
        collapse_periodic_runs(documents(spark, EDGE_CASE_DOCUMENTS)),
        expected,
        "doc_id",
        "text",
    )


@pytest.mark.parametrize("max_share", [0, 0.5])
def test_drops_documents_above_repetition_threshold(spark, max_share):
    def is_within_threshold(text):
        n_words, _, collapsed = reference_report(text)
        return n_words - len(split_words(collapsed)) <= max_share * n_words

    rng = random.Random(7)
    rows = [(n, " ".join(generate_nested_repeats(rng, n % 4))) for n in range(100, 400)]
    rows += [(10, "a a a a a a b c d e"), *EDGE_CASE_DOCUMENTS[:-1]]
    filtered_df = drop_repetitive(documents(spark, [*rows, (9, LONG_TEXT)]), max_share)
    expected = [(*row, "own") for row in rows if is_within_threshold(row[1])]
    assert_rows(filtered_df, expected, "doc_id", "text", "a.b")
    assert len(expected) < len(rows) - 20 and "Exchange" not in get_physical_plan(
        filtered_df
    )
    assert drop_repetitive(documents(spark, []), max_share).isEmpty()
