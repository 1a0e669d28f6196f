"""Tests for database sources and sinks, using SQLite files and embedded Derby."""

import sqlite3
from contextlib import closing
from functools import partial

import pytest
from repolink.plans.links import LINK_PLAN_SCHEMA
from repolink.sinks.database import TrackerDatabase
from repolink.sources.databases import JdbcDatabase, SqliteDatabase, read_tracker_tables
from tests import cases
from tests.support import assert_rows, create_df


@pytest.fixture
def database(spark, tmp_path):
    def create_database(name, script):
        with closing(sqlite3.connect(tmp_path / name)) as connection:
            connection.executescript(script)
        return SqliteDatabase(spark, str(tmp_path / name))

    return create_database


def test_live_tables_are_not_broadcast_before_size_is_known(database):
    for name, df in read_tracker_tables(database("t", cases.TRACKER_DB_SQL)).items():
        assert (
            "Broadcast" not in df._jdf.queryExecution().executedPlan().toString()
        ), name


def test_jdbc_read_is_range_partitioned_and_cast_to_schema(spark):
    url = "jdbc:derby:memory:ranges;create=true"
    rows = [(-5, "Ж"), (None, "no id"), *[(n * 40_000, None) for n in range(10)]]
    for table, table_rows in (("USERS", rows), ("NOBODY", [])):
        writer = create_df(spark, table_rows, "ID int, EMAIL string").coalesce(1).write
        writer.jdbc(url, table)

    database = JdbcDatabase(spark, url, max_connections=3)
    users = database.read("users", "id bigint, email string")
    assert users.dtypes == [("id", "bigint"), ("email", "string")]
    assert users.rdd.getNumPartitions() == 3
    assert_rows(users, rows)
    assert_rows(database.read("nobody", "id bigint, email string"), [])


def test_applying_plan_is_idempotent(spark, database):
    path = database("t", cases.LINKS_DB_SQL).path
    # A synthetic path that would cause SQL injection if interpolated into a statement.
    injection_path = "/r/x'); DROP TABLE repositories; --"
    changes = [
        ("delete", "broken", 1, 1, "/old", "Git"),
        ("insert", "new", None, 1, injection_path, "svn"),
        ("insert", "new", None, 2, "/project-linked-meanwhile", "svn"),
        ("insert", "new", None, 3, "/kept", "svn"),
        *[("insert", "new", None, n, f"/r/{n}", "svn") for n in range(10, 20)],
    ]
    plan = create_df(spark, changes, LINK_PLAN_SCHEMA)
    connect = partial(sqlite3.connect, path, timeout=60)
    tracker = TrackerDatabase(connect, max_connections=2, batch_size=3)
    assert tracker.apply(plan) == (1, 11)
    assert tracker.apply(plan) == (0, 0)

    with closing(connect()) as connection:
        links = connection.execute(
            "SELECT * FROM repositories ORDER BY project_id"
        ).fetchall()
    assert [link[1] for link in links] == [1, 2, *range(10, 20)]
    assert links[0][1:] == (1, injection_path, injection_path, "svn", "", 1)


def test_changes_are_applied_in_key_order(spark, database):
    audit_trigger_sql = """;
        CREATE TABLE gone (id INTEGER);
        CREATE TRIGGER log AFTER DELETE ON repositories BEGIN INSERT INTO gone VALUES (old.id); END;
    """
    path = database("t", cases.LINKS_DB_SQL + audit_trigger_sql).path
    tracker = TrackerDatabase(
        partial(sqlite3.connect, path), max_connections=1, batch_size=3
    )
    unsorted_project_ids = [10 + n * 7 % 20 for n in range(20)]
    inserts = [
        ("insert", "new", None, n, f"/r/{n}", "svn") for n in unsorted_project_ids
    ]
    assert tracker.apply(create_df(spark, inserts, LINK_PLAN_SCHEMA)) == (0, 20)

    with closing(tracker.connect()) as connection:
        new_links_query = (
            "SELECT project_id, id FROM repositories WHERE project_id >= 10 ORDER BY id"
        )
        link_id_by_project = dict(connection.execute(new_links_query))
        assert list(link_id_by_project) == sorted(unsorted_project_ids)
        deletes = [
            ("delete", "broken", link_id_by_project[n], n, f"/r/{n}", "svn")
            for n in unsorted_project_ids
        ]
        assert tracker.apply(create_df(spark, deletes, LINK_PLAN_SCHEMA)) == (20, 0)
        deleted_ids = connection.execute(
            "SELECT id FROM gone ORDER BY rowid"
        ).fetchall()
    assert deleted_ids == [(link_id,) for link_id in link_id_by_project.values()]
