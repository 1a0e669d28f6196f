"""Tests for the documentation plan with links, tags and doc root history as streaming inputs."""

from uuid import uuid4

import pyarrow.parquet as pq

from repolink.settings import STANDARD_DOCS
from repolink.sources.schemas import SCHEMAS
from repolink.streaming.doc_plan import DocBacklog
from tests.support import create_arrow_table, assert_rows
from tests.worked_docs import build_doc_tables


def test_plan_clears_published_work_despite_out_of_order_events_and_restarts(
    make_snapshot, tmp_path
):
    tables = build_doc_tables("a", "b")
    snapshot = make_snapshot(**tables)
    landing_dir = tmp_path / "landing"

    def ingest_and_plan(**rows_by_table):
        for table, rows in rows_by_table.items():
            (landing_dir / table).mkdir(parents=True, exist_ok=True)
            pq.write_table(
                create_arrow_table(rows, SCHEMAS[table]),
                landing_dir / table / uuid4().hex,
            )
        job = DocBacklog(snapshot, str(tmp_path / "job"), STANDARD_DOCS)
        job.state_partitions = 2
        job.catch_up(str(landing_dir))
        return job.result().select("identifier", "action")

    early_events = [
        (2, "a", "changed", "1.0.0", "2.0.0"),
        (2, "x", "removed"),
        (1, "y", "added"),
    ]
    first_plan = ingest_and_plan(
        repo_tags=tables["repo_tags"],
        repo_links=tables["repo_links"][1:],
        doc_history=early_events,
    )
    assert_rows(first_plan, [("a", "purge"), ("b", "build"), ("y", "purge")])

    late_events = [
        (1, "a", "added", None, "1.0.0"),
        (1, "x", "added"),
        (1, ".hidden", "added"),
    ]
    completion_events = [(3, "b", "added", None, "2.0.0"), (3, "y", "removed")]
    second_plan = ingest_and_plan(
        repo_links=tables["repo_links"],
        doc_history=early_events + late_events + completion_events,
    )
    assert_rows(second_plan, [("a", "up_to_date"), ("b", "up_to_date")])

    plan_after_restore = ingest_and_plan(
        doc_history=[(4, "a", "changed", "2.0.0", "1.0.0"), (4, "x", "added")]
    )
    assert_rows(
        plan_after_restore, [("a", "build"), ("b", "up_to_date"), ("x", "purge")]
    )
