"""A refresh backfill ranks tags once, and each run sees the releases known at its cutoff."""

from unittest.mock import patch

from repolink.jobs import refresh_series
from repolink.jobs.queries import TRIAL_DOCS
from repolink.jobs.workspace import Run
from repolink.operators.releases import latest_release
from tests.worked_docs import day


def test_each_run_plans_from_one_release_per_repository_and_period(
    make_snapshot, workspace
):
    tag_events = [
        *(("/a", f"1.0.{number}", day(1)) for number in range(200)),
        ("/a", "2.0.0", day(2)),
        ("/a", "1.5.0", day(3)),
        ("/a", "2.0.0~rc1", day(4)),
        ("/b", "nightly", day(1)),
        ("/b", "0.1.0", day(3)),
        ("/b", "0.1.0", day(5)),
        ("/b", "0.2.0", None),
    ]
    snapshot = make_snapshot(
        repo_tags=[(url, tag, None, seen_at) for url, tag, seen_at in tag_events]
    )
    run = Run(workspace, "series")
    cutoffs = [day(2), day(4)]
    backfill = refresh_series.RefreshBackfill(run, snapshot, TRIAL_DOCS, cutoffs)
    expected_per_run = [
        {"/a": "1.0.199"},
        {"/a": "2.0.0", "/b": "0.1.0"},
        {"/a": "2.0.0", "/b": "0.2.0"},
    ]
    for run_number, expected in enumerate(expected_per_run, 1):
        with patch.object(refresh_series, "DocRefresh") as mock_refresh:
            backfill.plan(run_number)
        tags_df = mock_refresh.call_args.args[1]["repo_tags"]
        assert dict(latest_release(tags_df).collect()) == expected
        assert tags_df.count() <= 2 * run_number
