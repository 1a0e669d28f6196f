"""Tests for the documentation root's version history and restores."""

from itertools import pairwise
from unittest.mock import patch

import pytest

from repolink import cli
from repolink.errors import CommitConflict, InvalidInput, DeleteLimitExceeded
from repolink.sinks.commit_log import CommitLog
from repolink.sinks.doc_root import Compaction, RootVersion
from repolink.sinks.editions import ServingFolder
from tests.support import assert_rows, create_df, stopping_at

SITE_B_FILES = {"b/tag": b"1", "b/notes": b"by hand", "b/unreadable": None}
DOC_ROOT_STATES = [
    {"a/tag": b"1", "a/html/old.html": b"", "c/tag": b"1", **SITE_B_FILES},
    {"a/tag": b"2", "a/html/new.html": b"", "c/tag": b"1", "loose": b"x"},
]


def group_files_by_entry(files):
    entries = {}
    for path, content in files.items():
        entries.setdefault(path.partition("/")[0], {})[path] = content
    return entries


def reference_history(states):
    for version, (old, new) in enumerate(pairwise([{}, *states]), 1):
        before = group_files_by_entry(old)
        after = group_files_by_entry(new)
        for name in before | after:
            if before.get(name) != after.get(name):
                change_type = (
                    "added"
                    if name not in before
                    else "changed" if name in after else "removed"
                )
                markers = [files.get(f"{name}/tag") for files in (old, new)]
                yield version, name, change_type, *(
                    marker and marker.decode() for marker in markers
                )


def named(spark, *identifiers):
    return create_df(spark, list(zip(identifiers)), "identifier string")


@pytest.fixture
def root(spark, make_snapshot, workspace):
    """Return a doc root whose second version rebuilds a, purges b and adds a top-level file."""
    snapshot = make_snapshot(doc_files=list(DOC_ROOT_STATES[0].items()))
    base_snapshot = snapshot.with_root(workspace.docs.take_in("first", snapshot))
    files_df = create_df(
        spark,
        list(DOC_ROOT_STATES[1].items() - DOC_ROOT_STATES[0].items()),
        "doc_files",
    )
    workspace.docs.commit(
        "second", 1, base_snapshot, named(spark, "a", "b", "loose"), lambda: files_df, 2
    )
    return workspace.docs


def test_retried_restore_restores_only_selected_entries(spark, root):
    selected_df = named(spark, "b", "b", "c", "unknown", None)
    with stopping_at(CommitLog, "append"):
        root.restore("undo", 1, selected_df, 0)
    assert root.begin("overtaken") == 2

    restored = root.restore("undo", 1, selected_df, 0)
    assert_rows(restored.doc_files, (DOC_ROOT_STATES[1] | SITE_B_FILES).items())
    assert [
        usage[1:] for usage in restored.usage() if usage.part.startswith("undo.")
    ] == [(3, 1, 3)]
    for run_id in ("overtaken", "undo"):
        with pytest.raises(CommitConflict):
            root.restore(run_id, 1, None, 1)

    assert root.compact("tidy", Compaction(min_live_share=1))
    expected = list(
        reference_history([*DOC_ROOT_STATES, DOC_ROOT_STATES[1] | SITE_B_FILES])
    )
    for since in (0, 2, 4):
        assert_rows(root.history(since), [row for row in expected if row[0] > since])
    assert not any("/files/" in path for path in root.history().inputFiles())


def test_restore_enforces_delete_limit_and_publishes_result(
    spark, root, workspace, tmp_path
):
    with pytest.raises(DeleteLimitExceeded, match="33.3%"):
        root.restore("back", 1, None, 0.2)
    path_args = [f"--workspace={workspace.folder}", f"--doc-root={workspace.doc_root}"]
    command = ["restore-docs", *path_args, "--max-purge-fraction=0.5"]
    assert cli.main([*command, "--run-id=back", "--version=1"]) == 0
    assert_rows(root.latest().doc_files, DOC_ROOT_STATES[0].items())

    sites_dir = tmp_path / "sites"
    assert not cli.main(
        [*command, "--run-id=on", "--version=2", "--entry=b", f"--sites={sites_dir}"]
    )
    served_df = ServingFolder(spark, str(sites_dir)).read(1)
    assert_rows(
        served_df, DOC_ROOT_STATES[0].items() - SITE_B_FILES.items(), "path", "content"
    )


def test_missing_files_or_unknown_version_prevent_commit(root):
    original_files_of = RootVersion.files_of

    def drop_some_files(version, entries):
        return original_files_of(version, entries).filter(
            "path NOT IN ('b/notes', 'c/tag')"
        )

    with patch.object(RootVersion, "files_of", drop_some_files):
        with pytest.raises(InvalidInput, match="'b' are damaged"):
            root.restore("undo", 1, None, 1)
        with pytest.raises(InvalidInput, match="'c' are damaged"):
            root.compact("tidy")
    with pytest.raises(InvalidInput, match="no version 3"):
        root.restore("early", 3, None, 1)
    with pytest.raises(InvalidInput, match="no version 3"):
        root.history(3)
    assert root.latest().number == 2
