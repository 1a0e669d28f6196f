import random
import re
from unittest.mock import patch

import pytest
from pyspark.sql.functions import array_join, get

from repolink.llm import decontamination, queries
from repolink.llm.decontamination import ContaminationSettings
from tests.llm.plain_versions import digest
from tests.llm.rows import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    documents,
    with_conflicting_columns,
)
from tests.support import (
    assert_matches_sql,
    assert_rows,
    create_df,
    get_physical_plan,
    collect_row_counts,
)


def benchmark(spark, items):
    return with_conflicting_columns(
        create_df(spark, items, "item_id bigint, text string")
    )


def split_normalized_words(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)


def reference_report(text, items, window_size):
    words = split_normalized_words(text)
    hit_positions = set()
    matched_item_ids = set()
    for item_id, item_words in (
        (item_id, split_normalized_words(text)) for item_id, text in items
    ):
        for item_start in range(
            max(len(item_words) - window_size + 1, bool(item_words))
        ):
            window = item_words[item_start : item_start + window_size]
            for start in range(len(words)):
                if words[start : start + len(window)] == window:
                    hit_positions.update(range(start, start + len(window)))
                    matched_item_ids.add(str(item_id))
    contaminated = bool(hit_positions) and 20 * len(hit_positions) >= len(words)
    return (
        len(words),
        len(hit_positions),
        sorted(hit_positions),
        sorted(matched_item_ids),
        contaminated,
    )


def assert_reports_match_reference(spark, settings):
    rng = random.Random(3)

    def generate_text(n_words):
        words = rng.choices(
            ["a", "A", "b", "c", "d", "e", "É", "é", "1", "x\u00a0y"], k=n_words
        )
        return "".join(word + rng.choice([" ", ", ", "_", "\n"]) for word in words)

    items = [
        (item_id, generate_text(rng.choice([0, 2, 3, 4, 9]))) for item_id in range(12)
    ] + [(12, None)]
    texts = [generate_text(rng.randrange(90)) for _ in range(150)]
    docs_df = documents(spark, list(enumerate(texts)))
    rows = decontamination.find_contamination(
        docs_df, benchmark(spark, items), settings
    ).collect()
    assert {row.contaminated for row in rows if row.n_hit} == {True, False}
    for row, text in zip(sorted(rows), texts, strict=True):
        hit_positions = [position for span in row.spans for position in range(*span)]
        actual = row.n_words, row.n_hit, hit_positions, row.item_ids, row.contaminated
        assert actual == reference_report(text, items, settings.window_words)


@pytest.mark.parametrize("limit", [1 << 20, 1500], ids=["one_table", "in_parts"])
def test_reports_match_reference(spark, limit):
    assert_reports_match_reference(
        spark, ContaminationSettings(window_words=4, max_broadcast_bytes=limit)
    )


def test_windows_span_chunk_boundaries(spark):
    with patch.object(decontamination, "_STRETCH", 3):
        assert_reports_match_reference(spark, ContaminationSettings(window_words=4))


def test_query_sorts_item_ids_lexicographically(spark, tmp_path):
    documents(spark, [(1, "nine, ten"), (2, None)]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    benchmark(spark, [(9, "nine"), (10, "Ten")]).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    expected = [(1, 2, 2, 2, digest("10,9"), True), (2, 0, 0, 0, digest(""), False)]
    assert_rows(queries.benchmark_contamination(spark, str(tmp_path)), expected)


def test_hash_collisions_do_not_cause_false_positives(spark):
    with patch.object(
        decontamination, "_window_hash", lambda _: get("word_hashes", "start") % 2
    ):
        assert_reports_match_reference(spark, ContaminationSettings(window_words=4))


def test_query_matches_sql_and_uses_no_python_udfs(spark, sample):
    report_df = queries.benchmark_contamination(spark, sample)
    assert "BroadcastHashJoin" in get_physical_plan(report_df)
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(report_df))
    assert_matches_sql(report_df.toArrow(), queries.BENCHMARK_CONTAMINATION_SQL, sample)


def test_contamination_threshold_is_five_percent_of_words(spark):
    docs_df = documents(spark, [(1, "leak" + " word" * 19), (2, "leak" + " word" * 20)])
    clean_df = decontamination.drop_contaminated(
        docs_df, benchmark(spark, [(1, "Leak!")])
    )
    assert_rows(clean_df, [(2,)], "doc_id")


def test_removes_matched_spans_and_preserves_other_text(spark):
    texts = [
        "  (Keep) ONE, two! É stays; one two one two.",
        "one two",
        "one or two",
        None,
    ]
    benchmark_df = benchmark(spark, [(1, "one two")])
    actual_df = decontamination.remove_benchmark_spans(
        documents(spark, list(enumerate(texts))), benchmark_df
    )
    expected_df = documents(
        spark, list(enumerate(["  (Keep) É stays; ", "", "one or two", None]))
    )
    assert actual_df.columns == expected_df.columns
    assert_rows(actual_df, collect_row_counts(expected_df))


def test_handles_edge_case_rows(spark):
    docs_df = documents(spark, EDGE_CASE_DOCUMENTS)
    items = [
        (None, "quite another"),
        (2, "without an"),
        (2, "without an"),
        (3, LONG_TEXT),
    ]
    report_df = decontamination.find_contamination(docs_df, benchmark(spark, items))
    assert report_df.count() == len(set(EDGE_CASE_DOCUMENTS))
    matched_df = report_df.where("n_hit > 0").withColumn(
        "items", array_join("item_ids", ",")
    )
    assert_rows(
        matched_df,
        [(7, 2, ""), (None, 2, "2"), (9, 90_000, "3")],
        "doc_id",
        "n_hit",
        "items",
    )
    expected_rows = [
        row for i, row in enumerate(EDGE_CASE_DOCUMENTS) if i not in (8, 9, 12)
    ]
    clean_df = decontamination.drop_contaminated(docs_df, benchmark(spark, items))
    assert_rows(clean_df, collect_row_counts(documents(spark, expected_rows)))


def test_handles_empty_tables(spark):
    docs_df = documents(spark, [(1, "some words")])
    benchmark_df = benchmark(spark, [(1, "some words")])
    assert decontamination.find_contamination(docs_df.limit(0), benchmark_df).isEmpty()
    report_df = decontamination.find_contamination(docs_df, benchmark_df.limit(0))
    assert_rows(report_df, [(2, 0, False)], "n_words", "n_hit", "contaminated")
