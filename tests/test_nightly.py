"""Tests for the nightly run, which must match its three jobs' SQL applied in sequence."""

import sqlite3
from contextlib import closing
from dataclasses import replace
from functools import partial

import pytest
from repolink.jobs.nightly import reconcile_live
from repolink.jobs.queries import TRIAL_DOCS, TRIAL_SYNC
from repolink.jobs.workspace import Run
from repolink.sinks.database import TrackerDatabase
from repolink.sources.databases import SqliteDatabase
from tests.cases import GIT, TRACKER_DB_SQL
from tests.support import assert_rows, stopping_at


def test_nightly_run_on_live_tracker_resumes_after_interruption(
    spark, make_snapshot, workspace, tmp_path
):
    connect = partial(sqlite3.connect, tmp_path / "tracker.db", timeout=60)
    with closing(connect()) as connection:
        connection.executescript(
            TRACKER_DB_SQL + "INSERT INTO roles VALUES (3, 'Manager');"
        )
    snapshot = make_snapshot(
        hashed_users=[(5, "a@x")],
        hashed_repos=[(1, "Жук", "h", 5)],
        storage_dirs=[("/g/h.git",)],
        repo_tags=[("/g/h.git", "1.0.0")],
        repo_files=[("/g/h.git", "1.0.0", "tool", "html/index.html", b"")],
    )
    source_and_sink = SqliteDatabase(
        spark, str(tmp_path / "tracker.db")
    ), TrackerDatabase(connect)
    reconcile_args = (
        Run(workspace, "monday"),
        snapshot,
        TRIAL_SYNC,
        TRIAL_DOCS,
        *source_and_sink,
    )
    with stopping_at(Run, "log"):
        reconcile_live(*reconcile_args)

    expected = [(1, "zhuk", 1, 1, 1, "/g/h.git", GIT, "1.0.0")]
    expected += [(2, "b", 1, 0, 0, "/kept", None, None)]
    assert_rows(reconcile_live(*reconcile_args), expected)
    with closing(connect()) as connection:
        links = connection.execute("SELECT project_id, root_url FROM repositories")
        assert sorted(links) == [(1, "/g/h.git"), (2, "/kept")]
