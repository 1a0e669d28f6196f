"""Tests for the link sync jobs, using hand-computed expected results."""

from dataclasses import replace

import pytest

from repolink.errors import (
    CommitConflict,
    InvalidInput,
    InvalidSetting,
    DeleteLimitExceeded,
)
from repolink.jobs import link_sync
from repolink.jobs.link_sync import repair_links, sync_current_links, sync_links
from repolink.jobs.queries import TRIAL_SYNC
from repolink.jobs.workspace import Run
from repolink.operators.forges import HashedForge, NamedForge
from repolink.plans.guard import count_actions
from repolink.plans.links import apply_link_plan, plan_sync
from repolink.sinks.link_table import LinkTable
from repolink.sources.snapshot import Snapshot
from tests.cases import GIT, HASHED_FORGE_TABLES, HG, NAMED_FORGE_TABLES
from tests.support import (
    assert_rows,
    create_df,
    count_spark_jobs,
    collect_row_counts,
    stopping_at,
)

HASHED_LINKS = [
    (103, 8, "svn://x", "svn://x", "Repository::Subversion", None, None),
    *[(None, n, f"/g/h{n}.git", f"/g/h{n}.git", GIT, "", True) for n in range(1, 6)],
]


def test_hashed_sync_enforces_delete_limit_and_resumes_idempotently(
    make_snapshot, workspace
):
    snapshot = make_snapshot(**HASHED_FORGE_TABLES)
    run = Run(workspace, "monday")
    with pytest.raises(DeleteLimitExceeded, match="75.0%"):
        sync_links(
            run, HashedForge(snapshot, replace(TRIAL_SYNC, max_delete_fraction=0.7))
        )
    assert workspace.table("links").latest() is None
    deletes_df = workspace.table("link_plans").latest().filter("action = 'delete'")
    expected = [(101, "broken"), (102, "mislinked"), (104, "mislinked")]
    assert_rows(deletes_df, expected, "link_id", "reason")

    forge = HashedForge(snapshot, TRIAL_SYNC)
    with stopping_at(Run, "log"):
        sync_links(run, forge)
    committed_rows = collect_row_counts(workspace.table("links").latest())
    for _ in range(2):
        assert_rows(sync_links(run, forge).links, committed_rows)
    assert_rows(workspace.table("links").latest().drop("id"), HASHED_LINKS)
    inserts_df = workspace.log.read().filter("action = 'new'")
    expected_log = [
        ("monday", "hashed", "new", str(n), f"/g/h{n}.git") for n in range(1, 6)
    ]
    assert_rows(inserts_df, expected_log)


def test_named_sync_quarantines_malformed_lines_and_converges(make_snapshot, workspace):
    snapshot = make_snapshot(**NAMED_FORGE_TABLES)
    plan_df, links_df = sync_links(
        Run(workspace, "monday"), NamedForge(snapshot, TRIAL_SYNC)
    )
    assert_rows(
        plan_df,
        [
            ("delete", "broken", 201, 1, "/r/gone", "Mercurial"),
            ("delete", "mislinked", 203, 2, "/r/delta", HG),
            ("insert", "new", None, 1, "/r/team/alpha", HG),
            ("insert", "new", None, 2, "/r/beta/", GIT),
            ("insert", "new", None, 8, "/r/legacy", "svn"),
        ],
    )
    reasons = [("too_few_fields",), ("blank",), ("no_name",), ("too_many_fields",)]
    assert_rows(workspace.table("named_rejects").latest(), reasons, "reason")

    next_run = Run(workspace, "tuesday")
    next_result = sync_links(
        next_run, NamedForge(next_run.carry_over(snapshot), TRIAL_SYNC)
    )
    # The new Mercurial link has no directory, so it is deleted and reinserted with a new id.
    flapping = [("broken", "/r/team/alpha"), ("new", "/r/team/alpha")]
    assert_rows(next_result.plan, flapping, "reason", "path")
    assert_rows(
        next_result.links.drop("id", "old_id"),
        collect_row_counts(links_df.drop("id", "old_id")),
    )
    assert_rows(
        next_result.links.join(links_df, "id", "left_anti"), [("/r/team/alpha",)], "url"
    )


def test_stale_sync_fails_fast_and_replans_on_retry(spark, make_snapshot, workspace):
    snapshot = make_snapshot(**NAMED_FORGE_TABLES | HASHED_FORGE_TABLES)
    early_run = Run(workspace, "early")
    late_run = Run(workspace, "late")
    stale_forge = NamedForge(late_run.carry_over_links(snapshot), TRIAL_SYNC)
    hashed_links_df = sync_current_links(
        early_run, snapshot, HashedForge, TRIAL_SYNC
    ).links

    def assert_commit_conflict():
        with pytest.raises(CommitConflict, match="early.hashed came first"):
            sync_links(late_run, stale_forge)

    assert count_spark_jobs(spark, assert_commit_conflict) == 0
    # A plan based on the stale links would have linked project 2 to the named forge's repository.
    assert sync_current_links(late_run, snapshot, NamedForge, TRIAL_SYNC).plan.isEmpty()
    assert_rows(
        workspace.links.latest().drop("old_id"),
        collect_row_counts(hashed_links_df.drop("old_id")),
    )


def test_links_from_conflicting_commits_are_never_visible(spark, workspace):
    def create_links_df(link_id):
        return create_df(spark, [(link_id,)], workspace.table("links").schema)

    def create_links_after_concurrent_commit():
        table.commit("other", "repair", create_links_df(3))
        return create_links_df(4)

    table = workspace.links
    for link_id, job in enumerate(["hashed", "named"], 1):
        table.commit("night", job, create_links_df(link_id))
    with pytest.raises(CommitConflict):
        table.commit("slow", "hashed", create_links_after_concurrent_commit)
    assert table.at_start_of("night") is None
    assert_rows(table.at_start_of("slow"), [(2,)], "id")
    assert_rows(table.commit("night", "hashed", create_links_df(5)), [(1,)], "id")
    with pytest.raises(CommitConflict):
        table.commit("night", "repair", create_links_df(6))
    assert_rows(table.latest(), [(3,)], "id")


def test_settings_can_ignore_case_and_require_a_directory(make_snapshot):
    settings = replace(TRIAL_SYNC, ignore_case=True, require_present=True)
    inserts_df = plan_sync(
        HashedForge(make_snapshot(**HASHED_FORGE_TABLES), settings)
    ).filter("action = 'insert'")
    expected = [(n, f"/g/h{n}.git") for n in range(1, 5)] + [(7, "/g/h10.git")]
    assert_rows(inserts_df, expected, "project_id", "path")


@pytest.mark.parametrize(("forge_roles", "n_candidates"), [([], 0), ([(1,)], 8)])
def test_empty_forge_role_table_yields_no_candidates(
    make_snapshot, forge_roles, n_candidates
):
    forge = HashedForge(
        make_snapshot(**HASHED_FORGE_TABLES, hashed_roles=forge_roles), TRIAL_SYNC
    )
    assert forge.candidates.count() == n_candidates


@pytest.mark.parametrize("roots", [[], ["/r", "/s"]])
def test_named_export_requires_exactly_one_storage_root(
    make_snapshot, workspace, roots
):
    snapshot = make_snapshot(
        **NAMED_FORGE_TABLES | {"named_export": [(root, "paths") for root in roots]}
    )
    with pytest.raises(InvalidInput, match="storage root"):
        sync_links(Run(workspace, "monday"), NamedForge(snapshot, TRIAL_SYNC))


def test_run_id_cannot_be_reused_with_different_links_or_settings(
    make_snapshot, workspace
):
    snapshot = make_snapshot(**HASHED_FORGE_TABLES)
    run = Run(workspace, "monday")
    with stopping_at(LinkTable, "commit"):
        sync_links(run, HashedForge(snapshot, TRIAL_SYNC))
    other_snapshot = snapshot.replacing(
        repo_links=make_snapshot(**HASHED_FORGE_TABLES)["repo_links"]
    )
    other_settings = replace(TRIAL_SYNC, roles=("Developer",))
    for forge in (
        HashedForge(other_snapshot, TRIAL_SYNC),
        HashedForge(snapshot, other_settings),
    ):
        with pytest.raises(InvalidSetting, match="use a new id"):
            sync_links(run, forge)


def test_missing_input_table_fails_run(spark, workspace, tmp_path):
    links_df = create_df(spark, HASHED_FORGE_TABLES["repo_links"], "repo_links")
    snapshot = Snapshot(spark, str(tmp_path / "unmounted"), repo_links=links_df)
    with pytest.raises(InvalidInput, match="storage_dirs"):
        sync_links(Run(workspace, "monday"), HashedForge(snapshot, TRIAL_SYNC))
    assert workspace.table("link_plans").latest() is None


def test_repair_writes_plan_before_applying_and_is_idempotent(make_snapshot, workspace):
    unaffected_links = [
        (3, 1, "/a", "/b", "Git"),
        (4, 1, "/x", "/y", "Git"),
        (5, 1, "/a", "/x", "Subversion"),
    ]
    repairable_links = [(1, 1, "/a/", None, GIT), (2, 99, "/a", "/b", HG)]
    dirs = [("/a",), ("/a",), ("/b",), ("/b/.hg",)]
    snapshot = make_snapshot(
        repo_links=repairable_links + unaffected_links, storage_dirs=dirs
    )
    first_run = Run(workspace, "monday")
    next_run = Run(workspace, "tuesday")
    with stopping_at(link_sync, "apply_repairs"):
        repair_links(first_run, snapshot)
    expected_repairs = [(1, "root_url", None, "/a/"), (2, "url", "/a", "/b")]
    assert_rows(workspace.table("link_repairs").latest(), expected_repairs)
    assert workspace.table("links").latest() is None

    repaired_links = [(1, 1, "/a/", "/a/", GIT), (2, 99, "/b", "/b", HG)]
    columns = "id", "project_id", "url", "root_url", "type"
    assert_rows(
        repair_links(first_run, snapshot).links,
        repaired_links + unaffected_links,
        *columns,
    )
    assert repair_links(next_run, next_run.carry_over_links(snapshot)).plan.isEmpty()


def test_new_ids_are_unique_and_greater_than_deleted_ids(spark):
    links_df = create_df(spark, [(5, 1), (900, 2)], "repo_links")
    plan_df = spark.range(5001).selectExpr(
        "if(id = 0, 'delete', 'insert') AS action",
        "if(id = 0, 900, NULL) AS link_id",
        "id + 10 AS project_id",
        "string(id) AS path",
        "'git' AS type",
    )
    inserted_rows = [
        collect_row_counts(
            apply_link_plan(links_df, df).filter("old_id IS NULL"), "id", "project_id"
        )
        for df in (plan_df, plan_df.repartition(3))
    ]
    assert inserted_rows[0] == inserted_rows[1]
    ids = {link_id for link_id, _ in inserted_rows[0]}
    assert len(ids) == 5000 and min(ids) > 900


@pytest.mark.parametrize(
    ("stock", "share", "refused"), [(5, 0.2, False), (4, 0.25, True)]
)
def test_delete_limit_is_inclusive(spark, stock, share, refused):
    plan_df = create_df(spark, [("purge",)], "action string")
    counts_df = count_actions(
        plan_df, spark.range(stock), ("purge", "build"), ("purge",), 0.2
    )
    assert_rows(counts_df, [("purge", 1, share, refused), ("build", 0, share, refused)])
