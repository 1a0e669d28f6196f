"""Tests for filtered reads of release trees from storage."""

from unittest.mock import patch
from zipfile import ZipFile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import col, expr

from repolink.jobs.doc_refresh import DocRefresh
from repolink.jobs.queries import TRIAL_DOCS
from repolink.jobs.workspace import Run
from repolink.sources import storage, tree_source
from repolink.sources.schemas import SCHEMAS
from repolink.sources.storage import scan_files
from repolink.sources.tree_source import read_trees
from tests.support import create_arrow_table, assert_rows, collect_row_counts
from tests.worked_docs import build_doc_tables

FILES = {
    "html/index.html": b"page",
    "html/_a b.css": b"",
    ".hg/Ж": b"\0",
    "README": b"hello",
}


@pytest.fixture
def locations(tmp_path):
    """Return two releases stored as archives and directories, plus one with a missing archive."""
    with ZipFile(tmp_path / "tree.zip", "w") as archive:
        for path, content in FILES.items():
            archive.writestr(path, content)
            (tmp_path / "tree" / path).parent.mkdir(parents=True, exist_ok=True)
            (tmp_path / "tree" / path).write_bytes(content)
    return [
        ("/a", "1.0.0", "tool", f"file:{tmp_path}/lost.zip"),
        ("/a", "2.0.0", "checkout", f"{tmp_path}/tree"),
        ("/a", "2.0.0", "tool", f"file:{tmp_path}/tree.zip"),
        ("/b", "2.0.0", "tool", f"file:{tmp_path}/tree"),
    ]


@pytest.fixture
def listing(spark, locations, tmp_path):
    table = create_arrow_table(locations, SCHEMAS["tree_locations"])
    pq.write_table(table, tmp_path / "trees.parquet", row_group_size=3)
    return str(tmp_path / "trees.parquet")


@pytest.mark.parametrize(
    ("condition", "n_files"),
    [
        ("root_url = '/a' AND tag = '2.0.0'", 8),
        ("tag IN ('2.0.0', '3.0.0', NULL) AND length(content) > 1", 6),
        ("tag = '2.0.0' AND path LIKE 'html/%' AND path LIKE '%.css'", 3),
        ("origin = 'checkout' AND path IN ('README', '.hg/Ж')", 2),
        ("root_url = '/c'", 0),
        ("tag != '1.0.0' AND path NOT LIKE '.%'", 9),
        ("tag > '1.0.0' AND path <= 'README'", 6),
        ("root_url LIKE '/b%' AND path LIKE '%a b%'", 1),
        ("tag NOT IN ('1.0.0', '3.0.0') AND origin < 'tool' AND path >= '.hg/Ж'", 4),
    ],
)
def test_filter_pushdown_skips_unmatched_locations(spark, listing, condition, n_files):
    row_counts = collect_row_counts(read_trees(spark, listing, expr(condition)))
    scanned_df = scan_files(spark.read.parquet(listing).filter("tag = '2.0.0'"))
    assert_rows(scanned_df.filter(condition), row_counts)
    assert row_counts.total() == n_files


def test_read_fails_when_selected_location_is_missing(spark, listing):
    with pytest.raises(PythonException, match="lost.zip"):
        read_trees(spark, listing, col("root_url") == "/a")


def test_refresh_reads_only_trees_due_for_rebuild(make_snapshot, workspace, locations):
    snapshot = make_snapshot(**build_doc_tables("a", tree_locations=locations))
    published_files = DocRefresh(
        Run(workspace, "monday"), snapshot, TRIAL_DOCS
    ).publish()
    site_files = [("a/html/index.html", b"page"), ("a/html/_a b.css", b"")]
    assert_rows(published_files, [("a/tag", b"2.0.0\n"), *site_files])
    assert workspace.table("due_files").latest().count() == 8


@pytest.mark.parametrize("n_readers", [1, 3, 8, 30])
def test_central_directory_is_partitioned_across_readers(
    tmp_path, monkeypatch, n_readers
):
    names = [f"{i:0200d}" for i in range(4000)]
    with ZipFile(tmp_path / "tree.zip", "w") as archive:
        for name in names:
            archive.writestr(name, b"")
    monkeypatch.setattr(storage, "_DIRECTORY_BYTES_PER_TASK", 100_000)
    location = f"file:{tmp_path}/tree.zip"
    with patch.object(storage, "list_members", wraps=storage.list_members) as list_spy:
        partitions = [
            list(storage.walk_location(location, n, n_readers))
            for n in range(n_readers)
        ]
    assert (
        all(partitions)
        and sorted(file["path"] for part in partitions for file in part) == names
    )
    byte_ranges = {call.args[1] for call in list_spy.call_args_list}
    assert len(byte_ranges) == 4 and list_spy.call_count == max(4, n_readers)


def test_path_filter_is_batched_across_small_trees(tmp_path):
    trees = []
    for tree_id in map(str, range(30)):
        (tmp_path / tree_id).mkdir()
        (tmp_path / tree_id / "page").write_text(tree_id)
        location = str(tmp_path / tree_id)
        trees.append(
            {"root_url": tree_id, "tag": "1", "origin": "tool", "location": location}
        )
    pq.write_table(pa.Table.from_pylist(trees), tmp_path / "trees.parquet")
    options = {
        "path": f"file:{tmp_path}/trees.parquet",
        "tasks": "1",
        "top": "file:",
        "home": "",
    }
    reader = tree_source.ReleaseTrees(options).reader(None)
    (partition,) = reader.partitions()
    with patch.object(pa, "table", wraps=pa.table) as table_spy:
        files = pa.Table.from_batches(reader.read(partition))
    assert_rows(
        files.select(["root_url", "content"]), [(f"{n}", b"%d" % n) for n in range(30)]
    )
    assert table_spy.call_count == 1
