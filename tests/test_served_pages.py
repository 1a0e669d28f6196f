"""Tests for fetching pages by route, diffing editions and rolling back individual entries."""

from pathlib import Path

import pytest

from repolink.cli import main
from repolink.errors import InvalidInput
from repolink.sinks.commit_log import CommitLog
from repolink.sinks.doc_root import DocRoot
from repolink.sinks.editions import ServingFolder
from tests.support import assert_rows, create_df, stopping_at

UNCHANGED_FILES = {"steady/tag": b"1", "a/same": b""}
FIRST_VERSION_FILES = UNCHANGED_FILES | {
    "a/tag": b"1",
    "a/html/old": b"old",
    "gone/tag": b"1",
}
SECOND_VERSION_FILES = UNCHANGED_FILES | {
    "a/tag": b"2",
    "a/html/_я.gz": b"new",
    "born/tag": b"1",
}
EXPECTED_CHANGES = {
    "a/tag": "changed",
    "a/html/old": "removed",
    "gone/tag": "removed",
    "a/html/_я.gz": "added",
    "born/tag": "added",
}


@pytest.fixture(scope="module")
def sites(spark, make_snapshot, tmp_path_factory) -> Path:
    """Publish the two file sets above as editions 1 and 2 and return the serving folder path."""
    base_dir = tmp_path_factory.mktemp("pages")
    doc_root = DocRoot(spark, str(base_dir / "docs"))
    serving_folder = ServingFolder(spark, str(base_dir / "sites"))
    for run_number, files in enumerate([FIRST_VERSION_FILES, SECOND_VERSION_FILES]):
        doc_root.take_in(
            f"night-{run_number}", make_snapshot(doc_files=list(files.items()))
        )
        serving_folder.publish(doc_root, max_purge_fraction=1)
    return base_dir / "sites"


@pytest.fixture
def served(spark, sites) -> ServingFolder:
    serving_folder = ServingFolder(spark, str(sites))
    serving_folder.roll_back(2)
    return serving_folder


def test_fetch_rejects_invalid_paths_and_never_serves_stale_pages(spark, sites, served):
    (old_page,) = sites.rglob("old")
    # Synthetic malicious paths.
    traversal_path = f"a/../../../../../{old_page.relative_to(sites)}"
    overlong_paths = ["a/" + "x" * 256, "a" + "/x" * 3000]
    invalid_paths = [
        traversal_path,
        str(old_page),
        "a//tag",
        "a/tag\0",
        *overlong_paths,
        "",
        None,
    ]
    assert (
        next(sites.rglob("_я.gz")).parents[2] / traversal_path
    ).read_bytes() == b"old"
    rejections = dict.fromkeys(invalid_paths, "bad_path") | {
        "gone/tag": "no_site",
        "A/tag": "no_site",
    }
    rejections |= dict.fromkeys(["a/html/old", "a/html", "a", "a/tag/x"], "no_page")
    requests_df = create_df(
        spark,
        [(path,) for path in [*rejections, *SECOND_VERSION_FILES] * 2],
        "path string",
    )
    served_rows = [
        (path, "served", content) for path, content in SECOND_VERSION_FILES.items()
    ]
    assert_rows(
        served.fetch(requests_df, 2),
        served_rows + [(*item, None) for item in rejections.items()],
    )


def test_changes_diffs_any_two_editions(served):
    inverse = {"added": "removed", "removed": "added", "changed": "changed"}
    assert_rows(
        served.changes(2, 1),
        [
            (path, inverse[change_type])
            for path, change_type in EXPECTED_CHANGES.items()
        ],
    )
    assert_rows(served.changes(0, 1), [(path, "added") for path in FIRST_VERSION_FILES])
    assert served.changes(2, 2).isEmpty()
    with pytest.raises(InvalidInput, match="no edition 99"):
        served.changes(1, 99)


def test_fetch_pages_accepts_list_changes_output(spark, sites, served, tmp_path):
    changes_path = f"{tmp_path}/changes"
    pages_path = f"{tmp_path}/pages"
    sites_arg = f"--sites={sites}"
    assert (
        main(["list-changes", sites_arg, "--since=1", f"--output={changes_path}"]) == 0
    )
    assert (
        main(
            [
                "fetch-pages",
                sites_arg,
                f"--paths={changes_path}",
                f"--output={pages_path}",
            ]
        )
        == 0
    )
    assert_rows(spark.read.parquet(changes_path), EXPECTED_CHANGES.items())
    fetched_df = spark.read.parquet(pages_path)
    assert_rows(
        fetched_df,
        [(path, SECOND_VERSION_FILES.get(path)) for path in EXPECTED_CHANGES],
        "path",
        "content",
    )


def test_partial_rollback_is_atomic_and_reads_only_selected_entries(sites, served):
    (marker,), initial_edition = sites.rglob("gone/tag"), served.current()
    marker.write_bytes(b"damage, made up for the test")
    try:
        with pytest.raises(InvalidInput, match="'gone' is damaged"):
            served.roll_back_entries(1, ["a", "gone"])
        with stopping_at(CommitLog, "append"):
            served.roll_back_entries(1, ["born"])
        assert served.current() == initial_edition
        options = [f"--sites={sites}", "--edition=1", "--entry=a", "--entry=born"]
        assert main(["roll-back-sites", *options]) == 0
    finally:
        marker.write_bytes(FIRST_VERSION_FILES["gone/tag"])
    expected = [file for file in FIRST_VERSION_FILES.items() if file[0] != "gone/tag"]
    assert_rows(served.read(initial_edition + 1), expected, "path", "content")
