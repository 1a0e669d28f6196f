"""Tests that non-matching rows are filtered out before a shuffle, even with large key sets."""

from repolink.jobs.queries import TRIAL_SYNC
from repolink.operators.forges import HashedForge
from repolink.plans.links import plan_deletes
from repolink.scaling import prefilter
from tests.support import count_shuffled_rows


def test_prefilter_has_few_false_positives_with_a_million_keys(spark):
    filtered_df = prefilter(spark.range(2_000_000), spark.range(1_000_000), "id")
    true_positives, false_positives = filtered_df.selectExpr(
        "count_if(id < 1e6)", "count_if(id >= 1e6)"
    ).first()
    assert true_positives == 1_000_000 and false_positives < 1000


def test_sync_does_not_shuffle_unlinked_directories(make_snapshot):
    snapshot = make_snapshot(
        repo_links=[
            (1, 1, "/d/1/", "/gone", "Git", "", True),
            (2, 2, None, "/d/2", "Repository::Git", "", True),
            (3, 3, "/gone", "/gone", "Git", "", True),
        ],
        storage_dirs=[(f"/d/{number}",) for number in range(5000)],
    )
    deletes_df = plan_deletes(HashedForge(snapshot, TRIAL_SYNC))
    assert count_shuffled_rows(deletes_df) < 100
    assert [(row.link_id, row.reason) for row in deletes_df.collect()] == [
        (3, "broken")
    ]
