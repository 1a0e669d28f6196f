"""Tests for the documentation refresh job against hand-computed expected results."""

from dataclasses import replace

import pytest
from pyspark.sql.functions import format_string

from repolink.errors import DeleteLimitExceeded
from repolink.jobs.doc_refresh import DocRefresh
from repolink.jobs.queries import TRIAL_DOCS
from repolink.jobs.workspace import Run
from repolink.plans.docs import plan_refresh
from repolink.scaling import materialize
from repolink.sinks import doc_root
from repolink.sinks.storage import export_files
from repolink.sources.published import get_published_markers
from repolink.sources.schemas import SCHEMAS
from tests.cases import DOC_TABLES, REPLACED_DOC_FILES, UNCHANGED_DOC_FILES
from tests.support import assert_rows, create_df, count_shuffled_rows, stopping_at
from tests.worked_docs import build_doc_tables

EXPECTED_PUBLISHED_FILES = [
    *UNCHANGED_DOC_FILES,
    ("due/tag", b"2.0.0\n"),
    ("due/html/index.html", '<div class="contents">\n&lt;Ёж&gt;<br></div>\n'.encode()),
    ("due/html/repo0-2.0.0.pdf", b"%PDF"),
]
DOC_SETTINGS = replace(TRIAL_DOCS, escape_html=True)


def test_interrupted_refresh_resumes_and_next_run_changes_nothing(
    make_snapshot, workspace
):
    snapshot = make_snapshot(**DOC_TABLES)
    monday = Run(workspace, "monday")
    with stopping_at(DocRefresh, "commit_markers"):
        DocRefresh(monday, snapshot, DOC_SETTINGS).publish()
    assert_rows(workspace.docs.latest().doc_files, EXPECTED_PUBLISHED_FILES)
    assert workspace.table("markers").latest() is None

    restarted_job = DocRefresh(monday, monday.carry_over(snapshot), DOC_SETTINGS)
    assert_rows(restarted_job.publish(), EXPECTED_PUBLISHED_FILES)
    assert_rows(
        restarted_job.work_tree("failing"),
        [("html/index.html",), ("footer.html",)],
        "path",
    )
    assert_rows(
        workspace.table("markers").latest(),
        [
            ("due", "1.0.0", "2.0.0", "built"),
            ("failing", "1.0.0", "1.0.0", "failed"),
            ("current", "2.0.0", "2.0.0", "kept"),
        ],
    )
    unconverted = workspace.table("unconverted_files").latest()
    assert_rows(unconverted, [("Makefile", "binary")], "path", "problem")

    tuesday = Run(workspace, "tuesday")
    assert_rows(
        DocRefresh(tuesday, tuesday.carry_over(snapshot), DOC_SETTINGS).publish(),
        EXPECTED_PUBLISHED_FILES,
    )
    common_entries = [
        ("build", "failing"),
        ("failed", "failing"),
        ("up_to_date", "current"),
    ]
    entries_by_run = {
        "monday": [
            *common_entries,
            ("build", "due"),
            ("purge", "unlinked"),
            ("purge", "gone"),
        ],
        "tuesday": [*common_entries, ("up_to_date", "due")],
    }
    expected = [
        (run_id, *entry)
        for run_id, entries in entries_by_run.items()
        for entry in entries
    ]
    assert_rows(workspace.log.read(), expected, "run_id", "action", "subject")


def test_purge_preserves_other_files_and_is_idempotent(make_snapshot, workspace):
    snapshot = make_snapshot(**DOC_TABLES)
    purged = DocRefresh(Run(workspace, "monday"), snapshot, DOC_SETTINGS).purge_only()
    assert_rows(purged, [("unlinked", "no_link", 1, 1), ("gone", "no_project", 1, 0)])
    assert_rows(
        workspace.docs.latest().doc_files, UNCHANGED_DOC_FILES + REPLACED_DOC_FILES
    )

    tuesday = Run(workspace, "tuesday")
    assert (
        DocRefresh(tuesday, tuesday.carry_over(snapshot), DOC_SETTINGS)
        .purge_only()
        .isEmpty()
    )


@pytest.mark.parametrize("step", [DocRefresh.publish, DocRefresh.purge_only])
def test_empty_project_table_does_not_purge_everything(make_snapshot, workspace, step):
    snapshot = make_snapshot(**DOC_TABLES | {"tracker_projects": []})
    strict_settings = replace(DOC_SETTINGS, max_purge_fraction=0.5)
    with pytest.raises(DeleteLimitExceeded, match="100.0%"):
        step(DocRefresh(Run(workspace, "monday"), snapshot, strict_settings))
    assert workspace.docs.latest() is None


def test_incremental_runs_write_only_changed_entries(spark, make_snapshot, workspace):
    def read_written_files(run_id):
        reader = spark.read.schema(SCHEMAS["doc_files"]).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(f"{workspace.doc_root}/files/*-{run_id}.docs")

    def create_job(run_id, snapshot):
        run = Run(workspace, run_id)
        return DocRefresh(run, run.carry_over(snapshot), DOC_SETTINGS)

    snapshot = make_snapshot(**DOC_TABLES)
    create_job("monday", snapshot).publish()
    tuesday_job = create_job("tuesday", snapshot)
    assert all(
        "/entries/" in path
        for path in get_published_markers(tuesday_job.snapshot).inputFiles()
    )
    tuesday_job.publish()
    assert read_written_files("tuesday").isEmpty()

    page = ("/r/repo1/", "2.0.0", "tool", "html/index.html", b"mended")
    snapshot = snapshot.replacing(repo_files=create_df(spark, [page], "repo_files"))
    with stopping_at(doc_root, "summarize_entries"):
        create_job("wednesday", snapshot).publish()
    assert_rows(workspace.docs.latest().doc_files, EXPECTED_PUBLISHED_FILES)
    rebuilt_files = {"failing/tag": b"2.0.0\n", "failing/html/index.html": b"mended"}
    assert_rows(
        create_job("wednesday", snapshot).publish(),
        (dict(EXPECTED_PUBLISHED_FILES) | rebuilt_files).items(),
    )
    assert_rows(
        read_written_files("wednesday"), rebuilt_files.items(), "path", "content"
    )


def test_serve_writes_rebuilt_sites_and_reports_stale_files(
    make_snapshot, workspace, tmp_path
):
    def get_mtimes():
        files = (path for path in site_dir.rglob("*") if path.is_file())
        return {
            str(path.relative_to(site_dir)): path.stat().st_mtime_ns for path in files
        }

    snapshot = make_snapshot(**DOC_TABLES)
    site_dir = tmp_path / "site"
    export_files(snapshot["doc_files"], str(site_dir))
    initial_mtimes = get_mtimes()
    changes = DocRefresh(Run(workspace, "monday"), snapshot, DOC_SETTINGS).serve(
        str(site_dir)
    )
    written = {"due/tag": "modified", "due/html/index.html": "added"}
    written["due/html/repo0-2.0.0.pdf"] = "added"
    untouched = {"due/notes.txt": "unchanged", "gone/.x": "skipped"}
    untouched |= {"due/html/stale.html": "stale", "unlinked/tag": "stale"}
    assert_rows(changes, (written | untouched).items(), "path", "change")
    assert get_mtimes().keys() == initial_mtimes.keys() | written.keys()
    assert {
        path for path, _ in get_mtimes().items() - initial_mtimes.items()
    } == written.keys()
    assert all(
        (site_dir / path).read_bytes() == dict(EXPECTED_PUBLISHED_FILES)[path]
        for path in written
    )
    assert max(get_mtimes().values()) == get_mtimes()["due/tag"]


def test_requeued_sites_are_scheduled_for_rebuild(make_snapshot, workspace):
    snapshot = make_snapshot(**DOC_TABLES)
    monday = Run(workspace, "monday")
    requeued = DocRefresh(monday, snapshot, DOC_SETTINGS).requeue_unfinished()
    assert_rows(requeued, [("current", "no_front_page")], "identifier", "cause")
    remaining_files = [
        file for file in DOC_TABLES["doc_files"] if file[0] != "current/tag"
    ]
    assert_rows(workspace.docs.latest().doc_files, remaining_files)

    tuesday = Run(workspace, "tuesday")
    next_job = DocRefresh(tuesday, tuesday.carry_over(snapshot), DOC_SETTINGS)
    assert next_job.requeue_unfinished().isEmpty()
    assert_rows(next_job.plan.filter("identifier = 'current'"), [("build",)], "action")


def test_plan_avoids_full_shuffle_of_tags_and_directories(spark, make_snapshot):
    snapshot = make_snapshot(**build_doc_tables("a"))
    tags = snapshot["repo_tags"]
    dirs = snapshot["storage_dirs"]
    range_df = spark.range(2000)
    tags = (
        tags.crossJoin(range_df)
        .withColumn("tag", format_string("1.0.%d", "id"))
        .drop("id")
    )
    dirs = dirs.union(range_df.select(format_string("/other/%d", "id")))
    large_tables = {
        "repo_tags": materialize(tags, "tags"),
        "storage_dirs": materialize(dirs, "dirs"),
    }
    plan = plan_refresh(snapshot.replacing(**large_tables), TRIAL_DOCS)
    assert_rows(plan, [("a", "build", "1.0.1999")], "identifier", "action", "tag")
    assert count_shuffled_rows(plan) < 100
