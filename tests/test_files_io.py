"""Tests for reading snapshots, dumps, tag listings and storage, and writing dumps and files."""

import errno
import os
from unittest.mock import Mock, patch

import pytest
from pyarrow.fs import LocalFileSystem, SubTreeFileSystem
from pyspark.errors import PythonException

from repolink.errors import InvalidInput
from repolink.sinks.link_dump import format_dump_lines, write_dump
from repolink.sinks.storage import export_files, update_files
from repolink.sources import storage
from repolink.sources.link_dump import HEADER, read_link_dump
from repolink.sources.snapshot import Snapshot, read_validated_parquet
from repolink.sources.tag_listings import read_tag_listings
from tests.support import assert_rows, create_df, count_spark_jobs

EDGE_CASE_FILES = {
    "empty": b"",
    "__init__.py": b"_",
    ".hg/store/.x": b"\0\xff",
    "a b/описание [1]%20*.txt": b"text",
    "inner.zip": b"not opened",
}


@pytest.fixture
def new_snapshot(spark, tmp_path):
    return Snapshot(spark, str(tmp_path / "snapshot"))


@pytest.mark.parametrize(
    ("schema", "complaint"),
    [("path string", "no column path"), ("id string", "bigint, not string")],
)
def test_parquet_read_rejects_schema_mismatch(spark, tmp_path, schema, complaint):
    spark.range(1).write.parquet(str(tmp_path / "table"))
    with pytest.raises(InvalidInput, match=complaint):
        read_validated_parquet(spark, str(tmp_path / "table"), schema)


def test_every_dump_file_requires_header(spark, tmp_path):
    dump_dir = tmp_path / "dump"
    write_dump(format_dump_lines(create_df(spark, [], "repo_links")), str(dump_dir))
    assert read_link_dump(spark, str(dump_dir)).isEmpty()
    (dump_dir / "other.txt").write_text(f"project_id\tid\n{HEADER}\n")
    with pytest.raises(InvalidInput, match="other.txt"):
        read_link_dump(spark, str(dump_dir))


def test_export_skips_path_traversal_and_invalid_paths(spark, tmp_path):
    bad_paths = [
        "p/html/x-1.0.0/../../../../escaped.pdf",
        f"{tmp_path}/absolute",
        "я" * 128,
        "",
    ]
    files_df = create_df(
        spark, [(path, b"") for path in [*bad_paths, "p", "p/tag"]], "doc_files"
    )
    skipped_df = export_files(files_df, str(tmp_path / "site")).dropna()
    assert_rows(
        skipped_df,
        [("p", "also_a_folder"), *[(path, "bad_path") for path in bad_paths]],
    )
    assert [path for path in tmp_path.rglob("*") if path.is_file()] == [
        tmp_path / "site/p/tag"
    ]


def test_export_rejects_existing_directory(spark, tmp_path):
    with pytest.raises(FileExistsError):
        export_files(create_df(spark, [("a", b"")], "doc_files"), str(tmp_path))


def test_probe_error_is_not_treated_as_missing_directory(spark):
    # The OS rejects a path this long, even for a privileged user.
    paths_df = create_df(spark, [("/x" * 3000,)], "storage_dirs")
    with pytest.raises(PythonException, match="OSError"):
        storage.probe_dirs(paths_df).collect()


def test_probe_fails_when_mount_is_missing(spark, tmp_path):
    with pytest.raises(PythonException, match="not mounted"):
        storage.probe_dirs(
            create_df(spark, [("/a",)], "storage_dirs"), f"{tmp_path}/gone"
        ).collect()


def test_probe_requires_non_empty_storage_roots(spark, tmp_path):
    paths_df = create_df(spark, [(f"{tmp_path}/a",)], "storage_dirs")
    with pytest.raises(PythonException, match="not mounted"):
        storage.probe_dirs(paths_df, roots=[str(tmp_path)]).collect()
    (tmp_path / "a").mkdir()
    assert storage.probe_dirs(paths_df, roots=[str(tmp_path)]).count() == 1


def test_only_permanent_read_errors_return_null_content():
    def read_with_error(error_code):
        failing_reader = Mock(side_effect=OSError(error_code, os.strerror(error_code)))
        return next(storage._with_content(iter([{"name": b"a"}]), failing_reader))[
            "content"
        ]

    assert read_with_error(errno.EACCES) is None
    for error_code in (errno.EIO, errno.ESTALE, errno.ETIMEDOUT, errno.ENOENT):
        with pytest.raises(OSError):
            read_with_error(error_code)


def test_lists_and_reads_files_through_pyarrow_filesystem(tmp_path):
    (tmp_path / "tree/a").mkdir(parents=True)
    (tmp_path / "tree/a/.b").write_bytes(b"text")
    filesystem = SubTreeFileSystem(str(tmp_path), LocalFileSystem())
    with patch.object(storage, "open_store", return_value=(filesystem, "tree")):
        assert list(storage._entries("store:tree", b"")) == [(b"a/", 0, True, None)]
        assert list(storage._entries("store:tree", b"a/")) == [
            (b"a/.b", 4, False, None)
        ]
        (file,) = storage.read_location("store:tree", iter([{"name": b"a/.b"}]))
    assert file["content"] == b"text"


@pytest.mark.parametrize(
    ("name", "text", "complaint"),
    [
        ("b.tsv", "", "no lines"),
        ("_c.tsv", HEADER, "_c.tsv"),
        (".d", HEADER, "not be read"),
    ],
)
def test_dump_read_rejects_empty_and_hidden_files(
    spark, tmp_path, name, text, complaint
):
    (tmp_path / "a.tsv").write_text(HEADER)
    (tmp_path / name).write_text(text)
    with pytest.raises(InvalidInput, match=complaint):
        read_link_dump(spark, str(tmp_path))


def test_tag_listings_parse_escaped_text_and_both_timestamps(spark, tmp_path):
    (tmp_path / "poll").write_text("\t1.0.0\\n\\t\\\\\t-0.000001\t1.5\n")
    assert_rows(
        read_tag_listings(spark, str(tmp_path)), [("", "1.0.0\n\t\\", -1, 1_500_000)]
    )


def test_update_does_not_follow_symlinks_or_delete_conflicting_paths(spark, tmp_path):
    old_df = create_df(spark, [("a", b""), ("b/c", b"")], "doc_files")
    site_dir = tmp_path / "site"
    export_files(old_df, str(site_dir))
    (site_dir / "link").symlink_to(tmp_path)
    new_df = create_df(
        spark, [("a/x", b""), ("b", b""), ("link/escaped", b"")], "doc_files"
    )
    expected = [
        ("a", "stale", None),
        ("b/c", "stale", None),
        ("b", "skipped", "in_the_way"),
    ]
    expected += [
        ("a/x", "skipped", "in_the_way"),
        ("link/escaped", "skipped", "bad_path"),
    ]
    assert_rows(update_files(old_df, new_df, str(site_dir)), expected)
    assert list(tmp_path.iterdir()) == [site_dir] and (site_dir / "b/c").exists()


def test_small_tree_is_listed_in_one_pass_regardless_of_depth(spark, tmp_path):
    def count_listing_jobs(name, path):
        (tmp_path / name / path).parent.mkdir(parents=True)
        (tmp_path / name / path).write_bytes(b"x")
        return count_spark_jobs(
            spark, lambda: storage.list_folder(spark, str(tmp_path / name))
        )

    assert count_listing_jobs("deep", "a/b/c/d/page") == count_listing_jobs(
        "flat", "page"
    )


def test_scan_reads_all_files_in_large_tree(spark, tmp_path):
    files = {f"{n % 3}/{n}/html/page": str(n).encode() for n in range(1500)}
    files["0/0/big"] = bytes(17 << 20)
    for path, content in files.items():
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / path).write_bytes(content)
    assert_rows(storage.scan_folder(spark, str(tmp_path)), files.items())


def test_each_task_fetches_its_files_in_path_order(spark, tmp_path):
    (tmp_path / "site").mkdir()
    expected = {f"site/{n:03}": str(n).encode() if n % 7 else None for n in range(200)}
    for path, content in expected.items():
        if content:
            (tmp_path / path).write_bytes(content)
    paths_df = create_df(
        spark, [(path,) for path in reversed(expected)], "place string"
    )
    fetched_df = storage.fetch_files(paths_df, str(tmp_path), "site")
    assert_rows(fetched_df, expected.items())
    fetch_order = fetched_df.selectExpr("spark_partition_id()", "place").collect()
    assert fetch_order == sorted(fetch_order)


def test_export_writes_path_too_long_for_sibling_temp_file(spark, tmp_path):
    site_dir = tmp_path / "site"
    path_length = os.pathconf(tmp_path, "PC_PATH_MAX") - len(f"{site_dir}/") - 10
    path = (
        ("d" * 99 + "/") * (path_length // 100 - 1)
        + "e" * (path_length % 100 + 98)
        + "/f"
    )
    result_df = export_files(
        create_df(spark, [(path, b"deep")], "doc_files"), str(site_dir)
    )
    assert_rows(result_df, [(path, None)])
    assert (site_dir / path).read_bytes() == b"deep"
