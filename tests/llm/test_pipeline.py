from pathlib import Path

import pytest
from pyspark.sql.functions import xxhash64
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from repolink.llm.language import identify_languages
from repolink.scaling import materialize, scratch_path, scratch_scope
from tests.llm.rows import EDGE_CASE_DOCUMENTS, documents
from tests.support import assert_rows, collect_row_counts


def iter_doc_ids_per_stage(spark, docs, data_path):
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialize(stage(spark, docs, data_path), name)
        yield [
            doc_id for (doc_id,) in collect_row_counts(docs.select("doc_id")).elements()
        ]


def test_each_stage_drops_its_target_documents(spark, sample, corpus):
    labelled = corpus["documents"].join(corpus["labels"], "doc_id")
    clean_docs = labelled.filter(
        "quality = 1 AND toxic = 0 AND lang = 'en' AND length(text) > 3000"
    )
    first, second = [row.text for row in clean_docs.orderBy(xxhash64("text")).take(2)]
    benchmark_text = corpus["benchmark"].orderBy("item_id").first().text
    # The insults are synthetic test data.
    injected_rows = [
        (101, first),
        (102, second),
        (
            103,
            f"{first} stupid idiot, worthless moron, pathetic loser, disgusting clown",
        ),
        (104, "12345 ... 678"),
        (105, first),
        (106, second.replace(" the ", "  THE ")),
        (107, benchmark_text),
    ]
    docs = documents(spark, injected_rows + EDGE_CASE_DOCUMENTS)
    ids_per_stage = [
        sorted(doc_id for doc_id in ids if doc_id and doc_id > 100)
        for ids in iter_doc_ids_per_stage(spark, docs, sample)
    ]
    assert ids_per_stage == [
        [101, 102, 104, 105, 106, 107],
        [101, 102, 105, 106, 107],
        [101, 102, 107],
        [101, 102],
        [101, 102],
    ]


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_empty_input(spark, data_dir, name, stage):
    assert stage(spark, documents(spark, []), str(data_dir / "sf0.001")).isEmpty()


@pytest.mark.parametrize(
    ("name", "dropped"),
    [
        ("toxicity", []),
        ("simhash_near_dedup", [1, 2, 5, 6, 10]),
        ("benchmark_decontamination", []),
    ],
)
def test_edge_case_documents_pass_through_unless_duplicates(
    spark, sample, name, dropped
):
    filtered_df = dict(corpus_pipeline.STAGES)[name](
        spark, documents(spark, EDGE_CASE_DOCUMENTS), sample
    )
    expected = [row for i, row in enumerate(EDGE_CASE_DOCUMENTS) if i not in dropped]
    assert_rows(filtered_df, collect_row_counts(documents(spark, expected)))


def test_language_filter_drops_edge_cases_without_letters_or_clear_language(
    spark, sample, corpus
):
    indexed_docs = documents(
        spark, list(enumerate(text for _, text in EDGE_CASE_DOCUMENTS))
    )
    predictions = identify_languages(indexed_docs, corpus.language_dictionaries())
    rejected = {
        doc_id
        for (doc_id,) in collect_row_counts(predictions.filter("rejected"), "doc_id")
    }
    assert {0, 1, 2, 10} <= rejected and len(rejected) < len(EDGE_CASE_DOCUMENTS)
    expected = [row for i, row in enumerate(EDGE_CASE_DOCUMENTS) if i not in rejected]
    filtered_df = corpus_pipeline.remove_unidentified(
        spark, documents(spark, EDGE_CASE_DOCUMENTS), sample
    )
    assert_rows(filtered_df, collect_row_counts(documents(spark, expected)))


def test_tokenizes_all_edge_case_documents(spark, sample, piece_model):
    reference = SentencePieceProcessor(model_proto=piece_model)
    expected = [
        (doc_id, len(reference.encode(text or "")) + 1)
        for doc_id, text in EDGE_CASE_DOCUMENTS
    ]
    encoded = corpus_pipeline.tokenize(
        spark, documents(spark, EDGE_CASE_DOCUMENTS), sample
    )
    assert_rows(encoded, expected, "doc_id", "n_tokens")


def test_run_retains_most_documents_and_cleans_up_intermediate_tables(
    spark, data_dir, tmp_path
):
    with scratch_scope(spark):
        result = corpus_pipeline.run(
            spark, str(data_dir / "sf0.001"), str(tmp_path / "tokens")
        )
        scratch_dir = Path(scratch_path(spark, "unused").removeprefix("file:")).parent
        remaining_tables = {
            marker.relative_to(scratch_dir).parts[0]
            for marker in scratch_dir.rglob("_SUCCESS")
        }
    assert {name.partition("-")[0] for name in remaining_tables} <= {"documents"}
    assert (
        140
        < result.filter("n_tokens = size(begins) AND ids[n_tokens - 1] = 2").count()
        < 190
    )
