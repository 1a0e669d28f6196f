"""Tests for streaming jobs, including a failure between a batch write and its checkpoint commit."""

from datetime import UTC, date, datetime, timedelta
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from repolink.settings import STANDARD_DOCS, STANDARD_SYNC
from repolink.streaming.doc_plan import DocPlan
from repolink.streaming.links import HashedAttach, LinkChecks
from repolink.streaming.pages import FrontPages
from repolink.streaming.tags import (
    LiveReleases,
    ReleaseActivity,
    ReleaseQueue,
    TagCatalog,
)
from tests import cases
from tests.support import Stop, assert_rows, create_df, spark_settings

NOON = datetime(2024, 1, 1, 12, tzinfo=UTC)
DAY = timedelta(days=1)
ZSTANDARD_MAGIC = b"\x28\xb5\x2f\xfd"


def fail_after_batch_write(job, landing_dir):
    original_write_batch = job.write_batch

    def write_then_fail(batch, label):
        original_write_batch(batch, label)
        raise Stop

    with patch.object(job, "write_batch", write_then_fail):
        with pytest.raises(StreamingQueryException, match="Stop"):
            job.catch_up(landing_dir)


@pytest.fixture
def follow(spark, tmp_path):
    """Return a helper that runs each micro-batch on a new job instance and checks the result.

    The first attempt at the second batch fails right after the write, forcing a replay.
    """

    def run_batches(job_cls, snapshot, settings, steps):
        landing_dir = str(tmp_path / "landing")

        def create_job():
            return job_cls(snapshot, str(tmp_path / "job"), *settings)

        for batch_index, (rows, expected) in enumerate(steps):
            create_df(spark, rows, job_cls.table).write.mode("append").parquet(
                landing_dir
            )
            if batch_index == 1:
                fail_after_batch_write(create_job(), landing_dir)
            create_job().catch_up(landing_dir)
            assert_rows(create_job().result(), expected)

    return run_batches


def to_epoch_micros(*timestamps):
    return [int(ts.timestamp()) * 1_000_000 for ts in timestamps]


def test_release_queue_tracks_highest_release(follow, make_snapshot):
    def make_tag_rows(*tags):
        return [(f"/r/repo{repo}/", tag, None, NOON) for repo, tag in tags]

    due = ("due", "/r/repo0/")
    current = ("current", "/r/repo2/")
    steps = [
        (
            make_tag_rows((0, "1.0.0"), (2, "1.5.0"), (9, "1.0.0")),
            [(*current, "1.5.0", "2.0.0")],
        ),
        (make_tag_rows((0, "1.10.0"), (2, "2.0.0")), [(*due, "1.10.0", "1.0.0")]),
        (
            make_tag_rows((0, "1.9.0"), (2, "1.6.0"), (1, "tip")),
            [(*due, "1.10.0", "1.0.0")],
        ),
    ]
    follow(ReleaseQueue, make_snapshot(**cases.DOC_TABLES), [STANDARD_DOCS], steps)


def test_doc_plan_handles_links_and_tags_in_any_order(spark, make_snapshot, tmp_path):
    snapshot = make_snapshot(**cases.DOC_TABLES)
    landing_dir = str(tmp_path / "landing")
    first_url, second_url = "/r/repo0/", "/r/repo1/"

    def create_job():
        return DocPlan(snapshot, str(tmp_path / "job"), STANDARD_DOCS)

    def make_link(link_id, project_id, root_url):
        return link_id, project_id, None, root_url, "Mercurial"

    steps = [
        ({}, {}),
        ({"repo_tags": [(first_url, "2.0.0"), (first_url, "tip")]}, {}),
        (
            {
                "repo_links": [
                    make_link(10, 0, first_url),
                    make_link(11, 2, first_url),
                    make_link(12, 99, first_url),
                ]
            },
            {
                "due": ("build", "2.0.0", 10, first_url),
                "current": ("up_to_date", "2.0.0", 11, first_url),
            },
        ),
        (
            {
                "repo_links": [
                    make_link(5, 0, second_url),
                    make_link(20, 2, second_url),
                ],
                "repo_tags": [(first_url, "3.0.0")],
            },
            {
                "due": ("no_tags", None, 5, second_url),
                "current": ("build", "3.0.0", 11, first_url),
            },
        ),
        (
            {
                "repo_tags": [
                    (first_url, "4.0.0"),
                    (first_url, "1.0.0"),
                    (second_url, "1.0.0"),
                ]
            },
            {
                "due": ("up_to_date", "1.0.0", 5, second_url),
                "current": ("build", "4.0.0", 11, first_url),
            },
        ),
    ]
    entries = "due", "failing", "current", "unlinked", "gone"
    expected_plan = dict.fromkeys(entries, ("purge", None, None, None))
    for batch_index, (rows_by_table, changes) in enumerate(steps):
        for table, rows in rows_by_table.items():
            create_df(spark, rows, table).write.mode("append").parquet(
                f"{landing_dir}/{table}"
            )
        job, expected_plan = create_job(), expected_plan | changes
        if batch_index == 3:
            fail_after_batch_write(job, landing_dir)
        if batch_index == 4:
            with patch.object(job.plan, "look_up", side_effect=Stop):
                pytest.raises(StreamingQueryException, job.catch_up, landing_dir)
        create_job().catch_up(landing_dir)
        assert_rows(
            job.result(), [(entry, *row) for entry, row in expected_plan.items()]
        )


def test_withdrawal_falls_back_to_next_highest_release(follow, make_snapshot):
    def make_seen_event(tag, event_time):
        return "r", tag, False, event_time

    def make_withdrawal(tag, event_time):
        return "r", tag, True, event_time

    earlier, later = NOON - DAY, NOON + DAY
    steps = [
        (
            [
                make_seen_event("1.9.0", earlier),
                make_seen_event("1.10.0", earlier),
                make_withdrawal("2.0.0", later),
            ],
            [("r", "1.10.0", "1.10.0", 2, 0)],
        ),
        (
            [make_withdrawal("1.10.0", later), make_seen_event("2.0.0", NOON)] * 2,
            [("r", "1.9.0", "2.0.0", 1, 2)],
        ),
        (
            [make_withdrawal("1.9.0", NOON), make_seen_event("1.10.0", NOON)],
            [("r", None, "2.0.0", 0, 3)],
        ),
        (
            [make_seen_event("1.10.0", later), make_seen_event("tip", later)],
            [("r", "1.10.0", "2.0.0", 1, 2)],
        ),
    ]
    follow(LiveReleases, make_snapshot(), [], steps)


def test_large_repository_is_aggregated_in_bounded_partitions(
    spark, make_snapshot, tmp_path
):
    job = LiveReleases(make_snapshot(), str(tmp_path))
    n_tags = 40 * spark.sparkContext.defaultParallelism
    tag_rows = [("/large", f"1.0.{n}", NOON, None) for n in range(n_tags)]
    tag_rows.append(("/unmentioned", "1.0.0", NOON, None))
    schema = "root_url string, tag string, seen_at timestamp, withdrawn_at timestamp"
    job.times.upsert("first", spark.createDataFrame(tag_rows, schema))
    withdrawal_df = spark.createDataFrame(
        [("/large", f"1.0.{n_tags - 1}", None, NOON + DAY)], schema
    )
    job.times.upsert("second", withdrawal_df)

    with patch("repolink.sinks.tables.TASK_ROWS", 20):
        partition_sizes = (
            job.times.read_ranges(withdrawal_df.select("root_url"))
            .rdd.glom()
            .map(len)
            .collect()
        )
        changes_df = job.changes(withdrawal_df)
    assert sum(partition_sizes) == n_tags and max(partition_sizes) <= 25
    assert_rows(
        changes_df,
        [("/large", f"1.0.{n_tags - 2}", f"1.0.{n_tags - 1}", n_tags - 1, 1)],
    )


def test_tag_catalog_deduplicates_polls(follow, make_snapshot):
    earlier, later = NOON - DAY, NOON + DAY
    steps = [
        (
            [("r", "t", None, NOON)] * 2,
            [("r", "t", None, *to_epoch_micros(NOON, NOON), 1)],
        ),
        (
            [("r", "t", NOON, later)],
            [("r", "t", *to_epoch_micros(NOON, NOON, later), 2)],
        ),
        (
            [("r", "t", earlier, later)],
            [("r", "t", *to_epoch_micros(earlier, NOON, later), 2)],
        ),
    ]
    follow(TagCatalog, make_snapshot(), [], steps)


def test_late_arriving_rows_update_past_daily_counts(follow, make_snapshot):
    late_row = ("r", "1.0.0", NOON, NOON + 90 * DAY)
    on_time_row = ("r", "1.0.0", NOON, NOON + DAY)
    day = date(2024, 1, 1)
    steps = [
        ([late_row, ("r", "tip", NOON, NOON)], [(day, 1, 1, 1)]),
        ([late_row, ("r", "2.0.0", None, NOON)], [(day, 2, 1, 1)]),
        ([on_time_row, ("r", "2.0.0", None, NOON)], [(day, 2, 1, 0)]),
    ]
    follow(ReleaseActivity, make_snapshot(), [], steps)


def test_attachments_persist_across_batches(follow, make_snapshot):
    first_link = (1, 4, "/g/z.git")
    second_link = (2, 5, "/g/y.git")
    steps = [
        ([(1, "twin", "z", 11)], [first_link]),
        (
            [(2, "twin", "y", 11), (3, "twin", "a", 11), (4, "alpha", "b", 11)],
            [first_link, second_link],
        ),
    ]
    follow(
        HashedAttach, make_snapshot(**cases.HASHED_FORGE_TABLES), [STANDARD_SYNC], steps
    )


def test_repositories_sharing_a_path_are_evaluated_per_row(follow, make_snapshot):
    first_batch = [(1, "twin", "y", 14), (2, "alpha", "z", 11)]
    first_batch += [(3, "twin", "z", 11), (4, "twin", "x", 11)]
    attached = [(2, 1, "/g/z.git"), (4, 4, "/g/x.git")]
    steps = [
        (first_batch, attached),
        ([(8, "beta", "z", 11), (9, "twin", "y", 11)], [*attached, (9, 5, "/g/y.git")]),
    ]
    follow(
        HashedAttach,
        make_snapshot(**cases.HASHED_FORGE_TABLES | {"repo_links": []}),
        [STANDARD_SYNC],
        steps,
    )


def test_invalid_links_are_quarantined(follow, make_snapshot, tmp_path):
    snapshot = make_snapshot(**cases.HASHED_FORGE_TABLES)
    accepted_rows = [(1, 1, "ok"), (2, 1, "unchecked")]
    invalid_rows = [(3, 1, "broken"), (4, 2, "mislinked"), (5, 99, "no_project")]
    steps = [
        ([(1, 1, "/g/h1.git/", None, "Git"), (2, 1)], accepted_rows),
        (
            [(3, 1, "", None, "Git"), (4, 2, None, "/g/h1.git"), (5, 99, "/g/h1.git")],
            accepted_rows + invalid_rows,
        ),
    ]
    follow(LinkChecks, snapshot, [STANDARD_SYNC], steps)
    assert_rows(
        LinkChecks(snapshot, str(tmp_path / "job"), STANDARD_SYNC).quarantine.read(),
        invalid_rows,
    )


def test_higher_priority_readme_replaces_earlier_one(follow, make_snapshot):
    page = '<div class="contents">\n'
    first_batch = [
        ("r", "1", "tool", "html/index.html", page.encode()),
        ("r", "2", "checkout", "README", b"without a page"),
    ]
    steps = [
        (first_batch, [("r", "1", None, page)]),
        (
            [("r", "1", "checkout", "readme", b"one")],
            [("r", "1", "readme", f"{page}one<br>")],
        ),
        (
            [("r", "1", "checkout", "README", b"two")],
            [("r", "1", "README", f"{page}two<br>")],
        ),
    ]
    follow(FrontPages, make_snapshot(), [STANDARD_DOCS], steps)


def test_backfill_is_idempotent(make_snapshot, tmp_path):
    snapshot = make_snapshot(repo_links=[(1, 1), (2, 1)])
    for _ in range(2):
        result_df = LinkChecks(snapshot, str(tmp_path), STANDARD_SYNC).replay(
            n_batches=1
        )
        assert_rows(result_df, [(1, 1, "no_project"), (2, 1, "no_project")])


def test_state_store_uses_few_compressed_partitions_and_preserves_session_conf(
    spark, make_snapshot, tmp_path
):
    job = TagCatalog(make_snapshot(repo_tags=[("r", "t", None, NOON)]), str(tmp_path))
    with spark_settings(spark, {"spark.sql.shuffle.partitions": "5000"}):
        original_conf = spark.conf.getAll
        job.replay(n_batches=1)
        assert spark.conf.getAll == original_conf
    changelogs = list(tmp_path.glob("progress/state/0/*/1.changelog"))
    assert len(changelogs) == spark.sparkContext.defaultParallelism
    assert all(
        changelog.read_bytes().startswith(ZSTANDARD_MAGIC) for changelog in changelogs
    )
