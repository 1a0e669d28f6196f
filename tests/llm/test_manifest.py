from collections import Counter

import pytest

from repolink.errors import InvalidInput
from repolink.llm.manifest import Manifest, verify_proofs, write_manifest
from repolink.llm.postorder_log import PostorderLog
from tests.llm.plain_versions import (
    digest,
    reference_root_from_proof,
    plain_leaf,
    reference_merkle_levels,
    reference_manifest,
    reference_merkle_proof,
)
from tests.llm.rows import EDGE_CASE_DOCUMENTS, with_conflicting_columns
from tests.support import assert_rows, create_df, get_physical_plan, stopping_at

LANGS = [None, "", "en", "é", "\U0001f642", "～", "Z"]
EDGE_CASE_ROWS = [
    *[
        (doc_id, "web", "en", len(text or ""), text)
        for doc_id, text in EDGE_CASE_DOCUMENTS
    ],
    *[(100 + n, None if n % 2 else "-", LANGS[n % 7], None, "1:a") for n in range(30)],
    (200, "book", "alone", -1, ""),
]


def create_dataset_df(spark, rows):
    schema = "doc_id bigint, source string, lang string, n_chars bigint, text string"
    return with_conflicting_columns(create_df(spark, rows, schema)).selectExpr(
        "*", "1 tree", "1 digest", "1 index"
    )


def traverse_postorder(levels, level, index):
    if level:
        for child in range(2 * index, min(2 * index + 2, len(levels[level - 1]))):
            yield from traverse_postorder(levels, level - 1, child)
    yield bytes.fromhex(levels[level][index])


@pytest.mark.parametrize("block_levels", [1, 2, 10])
def test_log_built_in_blocks_matches_postorder_traversal(spark, tmp_path, block_levels):
    sizes = [*range(1, 19), 31, 32, 33]
    trees = {
        str(n): reference_merkle_levels([digest(f"{n} {i}") for i in range(n)])
        for n in sizes
    }
    rows = [
        (tree, index, bytes.fromhex(leaf))
        for tree, levels in trees.items()
        for index, leaf in enumerate(levels[0])
    ]
    leaves_df = create_df(spark, rows, "tree string, index bigint, digest binary")
    log = PostorderLog(spark, str(tmp_path), block_levels)
    log.write(leaves_df)
    expected = [
        (tree, *indexed_node)
        for tree, levels in trees.items()
        for indexed_node in enumerate(traverse_postorder(levels, len(levels) - 1, 0))
    ]
    assert_rows(log.nodes(), expected)
    proofs = {
        (row.tree, row["index"]): row.proof for row in log.prove(leaves_df).collect()
    }
    assert proofs == {
        (tree, index): reference_merkle_proof(trees[tree], index)
        for tree, index, _ in rows
    }


@pytest.fixture(scope="module")
def manifest(spark, tmp_path_factory):
    manifest_dir = str(tmp_path_factory.mktemp("manifest"))
    write_manifest(
        create_dataset_df(spark, EDGE_CASE_ROWS).repartition(5),
        manifest_dir,
        block_levels=2,
    )
    return Manifest(spark, manifest_dir)


def test_proofs_match_reference_for_edge_case_rows(manifest):
    root, expected = reference_manifest(EDGE_CASE_ROWS)
    actual = [
        (*row[:3], tuple(map(tuple, row.proof))) for row in manifest.proofs().collect()
    ]
    assert manifest.root == root
    assert Counter(actual) == Counter(
        (row[0], plain_leaf(row), subroot, tuple(proof))
        for row, subroot, proof in expected
    )


def test_verify_rejects_modified_and_unknown_rows(spark, manifest):
    text_changed_row = (4, "web", "en", 3, "Two")
    lang_changed_row = (200, "book", "en", -1, "")
    unknown_rows = [(999, "web", "en", 0, ""), (None, "web", "en", 3, "new")]
    results = manifest.verify(
        create_dataset_df(
            spark, [*EDGE_CASE_ROWS, text_changed_row, lang_changed_row, *unknown_rows]
        )
    ).collect()
    verified_counts = {row.leaf: row.copies for row in results if row.verified}
    assert verified_counts == Counter(map(plain_leaf, EDGE_CASE_ROWS))
    proofs = {row[0]: proof for row, _, proof in reference_manifest(EDGE_CASE_ROWS)[1]}
    recomputed_roots = {
        row[0]: reference_root_from_proof(plain_leaf(row), proofs[row[0]])
        for row in (text_changed_row, lang_changed_row)
    }
    failed_roots = {
        row.doc_id: row.folded_root for row in results if row.verified is False
    }
    assert failed_roots == recomputed_roots | {999: None, None: None}


def test_differences_reports_missing_and_extra_rows(spark, manifest):
    unknown_rows = [
        (999, "web", "en", 0, ""),
        (None, "web", "en", 3, "new"),
        (1, "web", "en", 0, ""),
    ]
    replica_rows = [*EDGE_CASE_ROWS[1::2], *EDGE_CASE_ROWS[1::4], *unknown_rows]
    missing_rows = Counter(EDGE_CASE_ROWS) - Counter(replica_rows)
    extra_rows = Counter(replica_rows) - Counter(EDGE_CASE_ROWS)
    missing_by_id, extra_by_id = (
        Counter(row[0] for row in rows.elements())
        for rows in (missing_rows, extra_rows)
    )
    expected = [
        (doc_id, missing_by_id[doc_id], extra_by_id[doc_id])
        for doc_id in missing_by_id | extra_by_id
    ]
    assert_rows(manifest.differences(create_dataset_df(spark, replica_rows)), expected)
    assert manifest.differences(
        create_dataset_df(spark, EDGE_CASE_ROWS[::-1])
    ).isEmpty()


def test_single_row_root_equals_leaf_hash(spark, tmp_path):
    single_row_manifest = write_manifest(
        create_dataset_df(spark, EDGE_CASE_ROWS[:1]), str(tmp_path)
    )
    assert single_row_manifest.proofs().collect() == [
        (1, single_row_manifest.root, single_row_manifest.root, [])
    ]
    assert single_row_manifest.root == digest("1:1", "3:web", "2:en", "1:0", "-")


def test_empty_manifest_has_no_root(spark, tmp_path):
    empty_manifest = write_manifest(create_dataset_df(spark, []), str(tmp_path))
    assert empty_manifest.root is None and empty_manifest.proofs().isEmpty()
    assert_rows(
        empty_manifest.verify(create_dataset_df(spark, EDGE_CASE_ROWS[:1])),
        [(1, False)],
        "doc_id",
        "verified",
    )


def test_reading_incomplete_manifest_raises(spark, tmp_path):
    with stopping_at(PostorderLog, "roots"):
        write_manifest(create_dataset_df(spark, EDGE_CASE_ROWS[:2]), str(tmp_path))
    with pytest.raises(InvalidInput):
        Manifest(spark, str(tmp_path))


def test_revision_matches_reference_and_reports_append_only_groups(
    spark, manifest, tmp_path
):
    appended_rows = [
        (300 + n, "web", [None, "", "new"][n % 3], 0, None) for n in range(20)
    ]
    added_rows = [
        *appended_rows,
        appended_rows[0],
        (103, "web", "é", 0, "altered"),
        (0, "web", "Z", 0, "early"),
    ]
    removed_ids = [103, 200, 200, None, 999]
    removed_df = create_df(spark, [(doc_id,) for doc_id in removed_ids], "doc_id int")
    revised_manifest = manifest.revise(
        str(tmp_path), create_dataset_df(spark, added_rows), removed_df
    )
    revised_rows = [
        row for row in EDGE_CASE_ROWS if row[0] not in removed_ids
    ] + added_rows
    assert revised_manifest.root == reference_manifest(revised_rows)[0]
    counts_before, counts_after = (
        Counter(row[2] for row in rows) for rows in (EDGE_CASE_ROWS, revised_rows)
    )
    rewritten_langs = {"é", "Z", "alone", "en"}
    expected = [
        (lang, counts_before[lang], counts_after[lang], lang not in rewritten_langs)
        for lang in counts_before
    ]
    assert_rows(revised_manifest.growth_since(manifest), expected)


def test_subset_with_proofs_is_verified_using_only_root(spark, manifest, tmp_path):
    modified_row = (200, "book", "alone", -1, "changed")
    subset_df = create_dataset_df(
        spark, [*EDGE_CASE_ROWS[:20], modified_row]
    ).selectExpr("*", "1 proof", "1 leaf")
    manifest.with_proofs(subset_df).write.parquet(str(tmp_path / "excerpt"))
    reloaded_df = spark.read.parquet(str(tmp_path / "excerpt"))
    assert reloaded_df.columns == subset_df.columns

    result_df = verify_proofs(reloaded_df, manifest.root)
    expected = [
        *((row[0], True, "own") for row in EDGE_CASE_ROWS[:20]),
        (200, False, "own"),
    ]
    assert_rows(result_df, expected, "doc_id", "verified", "a.b")
    assert "Exchange" not in get_physical_plan(result_df)
    assert (
        verify_proofs(reloaded_df, digest("another root")).filter("verified").isEmpty()
    )
    tampered_df = reloaded_df.withColumn("doc_id", reloaded_df.n_chars + 1000).dropna(
        subset="doc_id"
    )
    assert verify_proofs(tampered_df, manifest.root).filter("verified").isEmpty()
    assert verify_proofs(reloaded_df.limit(0), manifest.root).isEmpty()


def test_rejects_forged_proof_that_treats_leaf_as_internal_node(spark):
    # Synthetic forgery for this test: the only recorded text is the forged row's digest.
    root = plain_leaf((plain_leaf(("forged",)),))
    forged_proof = [("64:", None)]
    assert reference_root_from_proof(plain_leaf(("forged",)), forged_proof) == root
    rows = [("forged", forged_proof), (plain_leaf(("forged",)), [])]
    proofs_df = create_df(
        spark, rows, "text string, proof array<struct<left: string, right: string>>"
    )
    result_df = verify_proofs(proofs_df, root, ["text"])
    assert_rows(result_df, [("forged", False), (rows[1][0], True)], "text", "verified")
