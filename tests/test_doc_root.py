"""Tests for the stored documentation root across multiple refreshes and concurrent runs."""

from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from threading import Barrier
from unittest.mock import patch

import pytest
from hypothesis import given
from hypothesis import strategies as st

from repolink import cli
from repolink.errors import CommitConflict, InvalidSetting, DeleteLimitExceeded
from repolink.folders import Folder
from repolink.jobs.doc_refresh import DocRefresh
from repolink.jobs.queries import TRIAL_DOCS
from repolink.jobs.refresh_series import RefreshBackfill, refresh_current_root
from repolink.jobs.workspace import Run
from repolink.plans.publishing import BUILD_RESULTS_SCHEMA, get_files_to_merge
from repolink.sinks import doc_root
from repolink.sinks.commit_log import CommitLog
from repolink.sinks.doc_root import Compaction, DocRoot, PartUsage
from tests.support import (
    assert_rows,
    create_df,
    count_spark_jobs,
    collect_row_counts,
    count_shuffled_rows,
    stopping_at,
)
from tests.worked_docs import day, build_doc_tables, tree

PAGE_FILES = {"html/index.html": b"page"}


def test_exactly_one_concurrent_writer_commits(spark, tmp_path):
    log = CommitLog(spark, str(tmp_path))
    barrier = Barrier(6)
    original_move = Folder.move

    def synchronized_move(staging_folder, path):
        barrier.wait(60)
        original_move(staging_folder, path)

    with patch.object(Folder, "move", synchronized_move), ThreadPoolExecutor(6) as pool:
        futures = {f"run-{n}": pool.submit(log.append, f"run-{n}", 0) for n in range(6)}
    (winner,) = [label for label, future in futures.items() if not future.exception()]
    assert (
        sum(
            isinstance(future.exception(), CommitConflict)
            for future in futures.values()
        )
        == 5
    )
    assert (log.head(), log.label(1), log.append(winner, 0)) == (1, winner, 1)
    assert log.append("next", 1) == 2


def test_lookup_after_incremental_commits_reads_and_shuffles_only_requested_entries(
    spark, make_snapshot, tmp_path
):
    def build_site_files(entry, run_id):
        return {
            f"e{entry}/html/{run_id}-{page}.html": run_id.encode() for page in range(10)
        }

    def create_identifiers_df(*entries):
        return create_df(
            spark, [(f"e{entry}",) for entry in entries], "identifier string"
        )

    sites = {entry: build_site_files(entry, "first") for entry in range(200)}
    snapshot = make_snapshot(
        doc_files=[file for site in sites.values() for file in site.items()]
    )
    root = DocRoot(spark, str(tmp_path), bucket_entries=10)
    version = root.take_in("first", snapshot)
    for run_id, rebuilt, purged in (("second", [1, 2], 3), ("third", [2, 4], 5)):
        sites |= {entry: build_site_files(entry, run_id) for entry in rebuilt} | {
            purged: {}
        }
        files_df = create_df(
            spark, [file for n in rebuilt for file in sites[n].items()], "doc_files"
        )
        base_snapshot = snapshot.with_root(version)
        changed_df = create_identifiers_df(*rebuilt, purged)
        version = root.commit(
            run_id,
            version.number,
            base_snapshot,
            changed_df,
            lambda: files_df,
            len(rebuilt),
        )

    selected_df = root.latest().files_of(create_identifiers_df(1, 2, 3, 6))
    assert_rows(
        selected_df, [file for entry in (1, 2, 6) for file in sites[entry].items()]
    )
    scanned_paths = [
        path for path in selected_df.inputFiles() if f"{tmp_path}/files/" in path
    ]
    assert len(scanned_paths) == 3 and spark.read.parquet(*scanned_paths).count() < 250
    assert count_shuffled_rows(selected_df) < 50
    for entry in (2, 3, 6):
        assert_rows(version.entry(f"e{entry}"), sites[entry].items())
    assert len(version.entry("e6").inputFiles()) == 1 and not count_shuffled_rows(
        version.entry("e6")
    )

    assert_rows(
        version.doc_files, [file for site in sites.values() for file in site.items()]
    )
    assert count_shuffled_rows(version.doc_files) < 100
    assert root.version(1).doc_files.count() == 2000


def test_merge_skips_entries_fully_replaced_by_build(spark, make_snapshot, workspace):
    expected = [("noted/tag",), ("noted/notes",), ("host/html/x",)]
    snapshot = make_snapshot(doc_files=[("bare/tag",), ("bare/html/x",), *expected])
    stored_snapshot = snapshot.with_root(workspace.docs.take_in("import", snapshot))
    build_rows = [
        (identifier, "1.0.0", True) for identifier in ("bare", "noted", "host/nested")
    ]
    results_df = create_df(spark, build_rows, BUILD_RESULTS_SCHEMA)
    assert_rows(
        get_files_to_merge(stored_snapshot, results_df.limit(0), results_df),
        expected,
        "path",
    )


@pytest.fixture
def overlapping(make_snapshot, workspace):
    """Return two refreshes of the same root version: "early" can build only a, "late" only b."""
    early_snapshot, late_snapshot = (
        make_snapshot(
            **build_doc_tables("a", "b", repo_files=tree(name, "tool", PAGE_FILES))
        )
        for name in "ab"
    )
    workspace.docs.take_in("import", early_snapshot)
    runs = [
        (Run(workspace, "early"), early_snapshot),
        (Run(workspace, "late"), late_snapshot),
    ]
    return [
        DocRefresh(run, run.carry_over(snapshot), TRIAL_DOCS) for run, snapshot in runs
    ]


def test_commit_conflict_during_write_preserves_all_markers(overlapping, workspace):
    early, late = overlapping
    original_summarize = doc_root.summarize_entries

    def summarize_after_concurrent_commit(files_df):
        with patch.object(doc_root, "summarize_entries", original_summarize):
            early.finish()
        return original_summarize(files_df)

    with patch.object(doc_root, "summarize_entries", summarize_after_concurrent_commit):
        with pytest.raises(CommitConflict, match="early.docs came first"):
            late.finish()
    with pytest.raises(CommitConflict):
        late.commit_markers(late.results)
    assert_rows(
        workspace.docs.latest().doc_entries, [("a", "2.0.0")], "identifier", "tag"
    )

    with pytest.raises(CommitConflict):
        refresh_current_root(late.run, late.snapshot, TRIAL_DOCS, max_attempts=1)
    retried = refresh_current_root(late.run, late.snapshot, TRIAL_DOCS)
    expected_tags = [("a", "2.0.0"), ("b", "2.0.0")]
    assert_rows(retried.outcomes(), [("b", "built", None, "2.0.0", 2, 10)])
    assert_rows(workspace.docs.latest().doc_entries, expected_tags, "identifier", "tag")
    assert_rows(workspace.table("markers").latest(), expected_tags, "identifier", "tag")


def test_purge_limit_check_runs_no_spark_job_and_also_blocks_resumed_run(
    spark, make_snapshot, workspace
):
    snapshot = make_snapshot(doc_files=[("a/tag",)])
    no_purge_settings = replace(TRIAL_DOCS, max_purge_fraction=0)

    def assert_limit_exceeded(refresh):
        with pytest.raises(DeleteLimitExceeded, match="100.0%"):
            refresh.finish()

    first, resumed = (
        DocRefresh(Run(workspace, "monday"), snapshot, no_purge_settings)
        for _ in range(2)
    )
    assert_rows(first.plan, [("purge",)], "action")
    assert count_spark_jobs(spark, lambda: assert_limit_exceeded(first)) == 0
    assert count_spark_jobs(spark, lambda: assert_limit_exceeded(resumed)) > 0


def test_interrupted_backfill_resumes_remaining_refreshes(make_snapshot, workspace):
    tags = [("/a", "1.0.0", None, day(0)), ("/a", "2.0.0", None, day(1))]
    tables = build_doc_tables(
        "a", "b", repo_tags=[*tags, ("/b", "1.0.0", None, day(1))]
    )
    tables["repo_files"] = tree("a", "tool", PAGE_FILES, "1.0.0") + tree(
        "a", "tool", PAGE_FILES
    )
    tables["doc_files"] = [("a/tag", b"2.0.0"), ("a/notes", b"n"), ("gone/tag", b"1")]
    backfill_args = Run(workspace, "missed"), make_snapshot(**tables), TRIAL_DOCS
    with stopping_at(DocRefresh, "commit_markers"):
        RefreshBackfill(*backfill_args, [day(1)]).finish_all()

    assert_rows(
        RefreshBackfill(*backfill_args, [day(1)]).finish_all(),
        [
            (1, "a", "built", "2.0.0", "1.0.0", 3, 11),
            (1, "gone", "purged", "1", None, None, None),
            (2, "a", "built", "1.0.0", "2.0.0", 3, 11),
            (2, "b", "failed", None, None, None, None),
        ],
    )
    expected_counts = [
        ("missed-2", "purged", 0),
        ("missed-2", "built", 1),
        ("missed-2", "failed", 1),
    ]
    assert_rows(workspace.table("outcome_counts").latest(), expected_counts)
    assert workspace.docs.latest().number == 3
    with pytest.raises(InvalidSetting):
        RefreshBackfill(*backfill_args, [day(2), day(1)])


@given(
    st.lists(st.tuples(st.integers(1, 20), st.integers(0, 20)), max_size=12),
    st.sampled_from([0, 0.5, 1]),
    st.integers(1, 6),
)
def test_compaction_satisfies_both_limits_in_one_pass(
    file_counts, min_live_fraction, max_parts
):
    parts = [
        PartUsage(str(n), live, 1, live + dead)
        for n, (live, dead) in enumerate(file_counts)
    ]
    policy = Compaction(min_live_fraction, max_parts)
    selected = policy.choose(parts)
    retained = set(parts) - set(selected)
    n_moved = sum(part.live_files for part in selected)
    final_parts = [*retained, *[PartUsage("new", n_moved, 1, n_moved)] * bool(selected)]
    assert len(final_parts) <= max_parts and not policy.choose(final_parts)
    assert all(
        part.live_files >= min_live_fraction * part.stored_files for part in final_parts
    )
    for merged in (
        part
        for part in selected
        if part.live_files >= min_live_fraction * part.stored_files
    ):
        assert len(final_parts) == max_parts and all(
            merged.live_files <= part.live_files for part in retained
        )


def test_compaction_preserves_files_and_fails_on_concurrent_refresh(
    spark, make_snapshot, workspace, capsys
):
    files = {f"{entry}/tag": b"0" for entry in "abcde"} | {"e/unreadable": None}
    snapshot = make_snapshot(doc_files=list(files.items()))
    root = workspace.docs
    root.take_in("first", snapshot)

    def rebuild(run_id, entries):
        new_files = {f"{entry}/tag": run_id.encode() for entry in entries}
        base_version = root.latest()
        files.update(new_files)
        changed_df = create_df(
            spark, [(entry,) for entry in entries], "identifier string"
        )
        files_df = create_df(spark, list(new_files.items()), "doc_files")
        root.commit(
            run_id,
            base_version.number,
            snapshot.with_root(base_version),
            changed_df,
            lambda: files_df,
            1,
        )

    rebuild("second", "abcd")
    with stopping_at(CommitLog, "append"):
        root.compact("overtaken")
    rebuild("third", "a")
    with pytest.raises(CommitConflict):
        root.compact("overtaken")

    digests = collect_row_counts(
        root.latest().doc_entries, "identifier", "tag", "digest"
    )
    for _ in range(2):
        assert root.compact("tidy") == [("first.import", 2, 1, 6)]
    expected_usage = [
        ("second", 3, 3, 4),
        ("third", 1, 1, 1),
        ("tidy.compact", 2, 1, 2),
    ]
    assert root.latest().usage() == expected_usage
    assert root.compact("idle") == [] and root.latest().number == 4

    path_options = [
        f"--workspace={workspace.folder}",
        f"--doc-root={workspace.doc_root}",
    ]
    assert (
        cli.main(["compact-docs", *path_options, "--run-id=merge", "--max-parts=2"])
        == 0
    )
    assert "third: moved 1 of 1 files" in capsys.readouterr().out
    assert root.latest().usage() == [("merge.compact", 3, 2, 3), expected_usage[0]]
    assert_rows(root.latest().doc_files, files.items())
    assert_rows(root.latest().doc_entries, digests, "identifier", "tag", "digest")
    assert not any(
        "first.import" in path for path in root.latest().doc_files.inputFiles()
    )
