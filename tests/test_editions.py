"""Tests for publishing sites, both as versions behind a routing manifest and in place."""

import os
from pathlib import Path
from unittest.mock import patch

import pytest

from repolink import cli
from repolink.errors import InvalidInput, InvalidSetting, DeleteLimitExceeded
from repolink.jobs import doc_refresh
from repolink.jobs.doc_refresh import DocRefresh
from repolink.jobs.queries import TRIAL_DOCS
from repolink.jobs.workspace import Run
from repolink.sinks.commit_log import CommitLog
from repolink.sinks.editions import ServingFolder
from repolink.sinks.storage import MountWriter, export_files, update_files
from tests.support import assert_rows, create_df, stopping_at
from tests.worked_docs import build_doc_tables, tree

OLD_FILES = {
    "a/tag": b"1.0.0",
    "a/html/old.html": b"old",
    "b/tag": b"2.0.0",
    "gone/_x": b"",
}
REBUILT_FILES = {"a/tag": b"2.0.0\n", "a/html/index.html": b"new"}
REFRESH_TABLES = build_doc_tables(
    "a",
    "b",
    doc_files=list(OLD_FILES.items()),
    repo_files=tree("a", "tool", {"html/index.html": b"new"}),
)


def on_disk(folder):
    files = (path for path in folder.rglob("*") if path.is_file())
    return {path: (path.stat().st_mtime_ns, path.read_bytes()) for path in files}


def create_doc_refresh(workspace, run_id, snapshot):
    run = Run(workspace, run_id)
    return DocRefresh(run, run.carry_over(snapshot), TRIAL_DOCS)


def test_later_run_completes_uncommitted_edition(
    spark, make_snapshot, workspace, tmp_path
):
    snapshot = make_snapshot(**REFRESH_TABLES)
    sites_dir = tmp_path / "a site"
    serving_folder = ServingFolder(spark, str(sites_dir))
    old_rows = [(1, path, 1, content) for path, content in OLD_FILES.items()]
    workspace.docs.take_in("import", snapshot)
    assert serving_folder.publish(workspace.docs, max_purge_fraction=0) == 1
    create_doc_refresh(workspace, "monday", snapshot).finish()
    with pytest.raises(DeleteLimitExceeded, match="33.3%"):
        serving_folder.publish(workspace.docs, max_purge_fraction=0.3)
    with stopping_at(CommitLog, "append"):
        serving_folder.publish(workspace.docs, max_purge_fraction=1)
    assert_rows(serving_folder.read(serving_folder.current()), old_rows)
    versions_before = on_disk(sites_dir / "versions")

    next_refresh = create_doc_refresh(workspace, "tuesday", snapshot)
    assert (
        next_refresh.serve_edition(str(sites_dir)) == serving_folder.current() == 2
        and next_refresh.orders.isEmpty()
    )
    new_rows = [
        (2, "b/tag", 1, b"2.0.0"),
        *[(2, path, 2, content) for path, content in REBUILT_FILES.items()],
    ]
    assert_rows(serving_folder.read(1, 2), old_rows + new_rows)
    assert on_disk(sites_dir / "versions") == versions_before

    files_before = on_disk(sites_dir)
    assert (
        next_refresh.serve_edition(str(sites_dir)) == 2
        and on_disk(sites_dir) == files_before
    )


def test_publish_retry_rewrites_truncated_file(
    spark, make_snapshot, workspace, tmp_path
):
    serving_folder = ServingFolder(spark, str(tmp_path / "sites"))
    workspace.docs.take_in("import", make_snapshot(**REFRESH_TABLES))
    with stopping_at(CommitLog, "append"):
        serving_folder.publish(workspace.docs, max_purge_fraction=0)
    (page,) = (tmp_path / "sites/versions").rglob("old.html")
    page.write_bytes(b"o")
    assert serving_folder.publish(workspace.docs, max_purge_fraction=0) == 1
    assert_rows(
        serving_folder.read(1),
        [(1, path, 1, content) for path, content in OLD_FILES.items()],
    )


def test_mount_writer_creates_each_directory_once_and_rejects_symlinks(tmp_path):
    writer = MountWriter(str(tmp_path))
    with patch("os.mkdir", wraps=os.mkdir) as mock_mkdir:
        assert all(writer.create(f"a/html/{number}", b"page") for number in range(20))
    assert mock_mkdir.call_count == 2
    (tmp_path / "link").symlink_to(tmp_path / "a")
    assert not any(
        writer.create(path, b"") for path in ("a/html/0", "a/html/0/x", "a", "link/x")
    )
    assert [content for _, content in on_disk(tmp_path / "a").values()] == [
        b"page"
    ] * 20


def test_mount_writer_replaces_file_atomically_within_its_directory(tmp_path):
    writer = MountWriter(str(tmp_path))
    page = tmp_path / "a/page"
    assert writer.exchange("a/page", b"old")
    with page.open("rb") as reader, patch("os.path.realpath") as mock_realpath:
        assert writer.exchange("a/page", b"new") and reader.read() == b"old"
    assert not mock_realpath.called
    assert not writer.exchange("a", b"") and not writer.exchange("a/page/x", b"")
    assert list(on_disk(tmp_path)) == [page] and page.read_bytes() == b"new"


def test_unservable_paths_are_reported_without_creating_new_version(
    spark, make_snapshot, workspace, tmp_path
):
    serving_folder = ServingFolder(spark, str(tmp_path / "deep/sites"))
    bad_paths = [
        "a/../../../../../escaped",
        f"{tmp_path}/escaped",
        "b/" + "я" * 128,
        "b//x",
    ]
    skip_reasons = dict.fromkeys(bad_paths, "bad_path") | {"a": "also_a_folder"}
    skip_reasons["c" + "/x" * 3000] = "too_long"
    files = dict.fromkeys([*skip_reasons, "a/tag", ".hidden", "b/.x"], b"")
    for run_index, unreadable in enumerate([{}, {"a/new": None}]):
        snapshot = make_snapshot(doc_files=list((files | unreadable).items()))
        workspace.docs.take_in(f"night-{run_index}", snapshot)
        edition = serving_folder.publish(workspace.docs, max_purge_fraction=0)
        expected_reasons = skip_reasons | dict.fromkeys(unreadable, "unreadable")
        assert_rows(serving_folder.unservable(edition), expected_reasons.items())
    assert_rows(
        serving_folder.read(2),
        [(2, path, 1, b"") for path in ("a/tag", ".hidden", "b/.x")],
    )
    assert not list(tmp_path.rglob("escaped"))


def test_read_failure_leaves_current_edition_unchanged(
    spark, make_snapshot, workspace, tmp_path
):
    serving_folder = ServingFolder(spark, str(tmp_path / "sites"))
    with pytest.raises(InvalidInput, match="no documentation root"):
        serving_folder.publish(workspace.docs, max_purge_fraction=1)
    workspace.docs.take_in("import", make_snapshot(**REFRESH_TABLES))
    # Deliberately corrupt a Parquet file in the stored root.
    next(Path(workspace.doc_root).glob("files/*/*/*.parquet")).write_bytes(
        b"no Parquet file"
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        serving_folder.publish(workspace.docs, max_purge_fraction=1)
    assert serving_folder.current() == 0
    with pytest.raises(InvalidInput, match="no edition 1"):
        serving_folder.read(1)


def collect_route_folders(routes_df):
    return {
        row.identifier: Path(row.location.removeprefix("file:"))
        for row in routes_df.collect()
    }


def test_corrupt_and_missing_sites_are_detected_and_republished(
    spark, make_snapshot, workspace, tmp_path
):
    states = dict.fromkeys(["changed", "grown", "shrunk", "swapped"], "damaged")
    states |= {"emptied": "missing", "lost": "missing", "whole": "sound"}
    files = {f"{entry}/{name}": name.encode() for entry in states for name in "xy"}
    sites_dir = tmp_path / "sites"
    serving_folder = ServingFolder(spark, str(sites_dir))
    workspace.docs.take_in("import", make_snapshot(doc_files=list(files.items())))
    folders = collect_route_folders(
        serving_folder.routes(
            serving_folder.publish(workspace.docs, max_purge_fraction=0)
        )
    )

    # Deliberately corrupt the published files.
    (folders["changed"] / "changed/x").write_bytes(b"z")
    (folders["grown"] / ".stranger").touch()
    (folders["swapped"] / "swapped/x").write_bytes(b"y")
    (folders["swapped"] / "swapped/y").write_bytes(b"x")
    for path in ("shrunk/x", "emptied/x", "emptied/y", "lost/x", "lost/y"):
        (folders[path.partition("/")[0]] / path).unlink()
    (folders["lost"] / "lost").rmdir()
    folders["lost"].rmdir()

    assert_rows(
        serving_folder.mend(workspace.docs, 0), states.items(), "identifier", "state"
    )
    repaired_rows = [
        (2, path, 1 if "whole" in path else 2, content)
        for path, content in files.items()
    ]
    assert_rows(serving_folder.read(serving_folder.current()), repaired_rows)

    files_before = on_disk(sites_dir)
    report_path = tmp_path / "report"
    options = [
        f"--sites={sites_dir}",
        f"--doc-root={workspace.doc_root}",
        f"--output={report_path}",
    ]
    assert (
        cli.main(["audit-sites", *options]) == 0 and on_disk(sites_dir) == files_before
    )
    assert_rows(
        spark.read.parquet(str(report_path)), [("sound",)] * len(states), "state"
    )


def test_rollback_writes_no_site_files_and_retains_restored_versions(
    spark, make_snapshot, workspace, tmp_path
):
    sites_dir = tmp_path / "sites"
    serving_folder = ServingFolder(spark, str(sites_dir))
    for run_index, files in enumerate([OLD_FILES, REBUILT_FILES | {"b/tag": b"2.0.0"}]):
        workspace.docs.take_in(
            f"night-{run_index}", make_snapshot(doc_files=list(files.items()))
        )
        serving_folder.publish(workspace.docs, max_purge_fraction=1)
    columns = ("identifier", "written_in")
    versions_before = on_disk(sites_dir / "versions")
    assert_rows(serving_folder.retirable(n_kept=1), [("a", 1), ("gone", 1)], *columns)
    assert (
        serving_folder.retirable(n_kept=5).isEmpty()
        and serving_folder.retirable(1, since=2).isEmpty()
    )

    assert cli.main(["roll-back-sites", f"--sites={sites_dir}", "--edition=1"]) == 0
    assert (
        serving_folder.roll_back(1) == serving_folder.current() == 3
        and on_disk(sites_dir / "versions") == versions_before
    )
    assert_rows(serving_folder.read(3), OLD_FILES.items(), "path", "content")
    options = [f"--sites={sites_dir}", "--keep=1", f"--output={tmp_path}/retirable"]
    assert cli.main(["list-retirable", *options]) == 0
    retirable_df = spark.read.parquet(f"{tmp_path}/retirable")
    assert_rows(retirable_df, [("a", 2)], *columns)

    (collect_route_folders(retirable_df)["a"] / "a/tag").unlink()
    for edition, expected_error in (
        (2, "'a' is damaged"),
        (9, "no edition 9"),
        (0, "nothing"),
    ):
        with pytest.raises(InvalidInput, match=expected_error):
            serving_folder.roll_back(edition)
    with pytest.raises(InvalidSetting):
        serving_folder.retirable(n_kept=0)
    assert serving_folder.publish(workspace.docs, max_purge_fraction=1) == 4
    assert_rows(serving_folder.routes(4), [("a", 4), ("b", 1)], *columns)


def test_in_place_update_skips_marker_when_file_path_conflicts(spark, tmp_path):
    site_dir = tmp_path / "site"
    old_df = create_df(spark, [("a/html", b""), ("a/tag", b"1")], "doc_files")
    export_files(old_df, str(site_dir))
    new_df = create_df(
        spark,
        [("a/html/index.html", b""), ("a/tag", b"2"), ("b/tag", b"2")],
        "doc_files",
    )
    skipped_df = update_files(old_df, new_df, str(site_dir)).filter(
        "change = 'skipped'"
    )
    expected_reasons = [("a/html/index.html", "in_the_way"), ("a/tag", "held_back")]
    assert_rows(skipped_df, expected_reasons, "path", "reason")
    assert [(site_dir / entry / "tag").read_text() for entry in "ab"] == ["1", "2"]


def test_in_place_update_writes_files_missed_by_interrupted_run(
    make_snapshot, workspace, tmp_path
):
    snapshot = make_snapshot(**REFRESH_TABLES)
    site_dir = tmp_path / "site"
    export_files(snapshot["doc_files"], str(site_dir))
    with stopping_at(doc_refresh, "update_files"):
        create_doc_refresh(workspace, "monday", snapshot).serve(str(site_dir))
    changes_df = create_doc_refresh(workspace, "tuesday", snapshot).serve(str(site_dir))
    assert {
        path: (site_dir / path).read_bytes() for path in REBUILT_FILES
    } == REBUILT_FILES
    assert changes_df.filter("path = 'b/tag'").isEmpty()
