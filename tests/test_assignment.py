"""Tests for greedy assignment and maximum matching against all-pairs reference implementations."""

from random import Random
from unittest.mock import patch

import pytest
from repolink.operators import assignment, matching
from repolink.operators.assignment import assign_first_come
from repolink.operators.pools import build_candidate_pools
from repolink.reports.queries import assignment_shortfall
from repolink.scaling import TASK_ROWS
from tests.support import assert_rows, create_df, collect_row_counts

REPOS_SCHEMA = "email string, name string, path string, type string, repo_id bigint"
GRANTS_SCHEMA = "email string, name string, project_id bigint, role_name string"


def get_candidate_pairs(repos, grants):
    return {
        (name, project_id, path, repo_type)
        for email, name, path, repo_type, _ in repos
        for grantee_email, project_name, project_id, _ in grants
        if (email, name) == (grantee_email, project_name)
    }


def reference_greedy_matching(pairs, sort_key=lambda pair: pair[1:]):
    matches, matched_nodes = [], set()
    for pair in sorted(pairs, key=sort_key):
        if matched_nodes.isdisjoint(pair[1:3]):
            matches.append(pair)
            matched_nodes.update(pair[1:3])
    return matches


def compute_max_matching_size(pairs):
    project_by_path = {}

    def try_augment(project_id, visited):
        for path in (
            path
            for _, candidate_id, path, _ in pairs
            if candidate_id == project_id and path not in visited
        ):
            visited.add(path)
            if path not in project_by_path or try_augment(
                project_by_path[path], visited
            ):
                project_by_path[path] = project_id
                return True
        return False

    return sum(
        try_augment(project_id, set()) for project_id in {pair[1] for pair in pairs}
    )


def group_pairs_by_name(pairs):
    return {name: [pair for pair in pairs if pair[0] == name] for name, *_ in pairs}


@pytest.fixture(scope="module")
def rivals():
    """Generate repos and grants with many small conflict groups, skew and edge cases.

    The skewed name has a bot account and a project with many members. Edge cases are a path
    shared by several names, a path without an owner, and duplicate rows.
    """
    rng = Random(3)
    repos, grants = [], []
    for group_idx, size in enumerate(
        [40, 12, *[rng.randrange(1, 6) for _ in range(150)]]
    ):
        name, owners = f"n{group_idx}", [f"u{n}" for n in range(size)] + ["robot"] * (
            size // 2
        )
        for n in range(size + rng.randrange(-1, 2)):
            path = f"/{rng.randrange(1000):03d}/{name}"
            for owner in rng.choices(owners, k=rng.choice([1, 1, 1, 2])):
                repos.append(
                    (owner, name, path, rng.choice(["", "git", "hg"]), len(repos))
                )
        for project_id in range(group_idx * 100 - 3, group_idx * 100 - 3 + size):
            members = owners if project_id == 5 else rng.choices(owners, k=2)
            grants += [(owner, name, project_id, "Manager") for owner in members]
    repos += [("u0", name, "/000/both", "git", 9000) for name in ("n5", "n6", "n7")]
    repos += [(None, "n0", "/ownerless", "git", 9001), *repos[:20]]
    return repos, grants


@pytest.fixture(scope="module")
def pools(spark, rivals):
    repos, grants = rivals
    return build_candidate_pools(
        create_df(spark, repos, REPOS_SCHEMA), create_df(spark, grants, GRANTS_SCHEMA)
    )


@pytest.mark.parametrize("task_rows", [TASK_ROWS, 24])
def test_assignment_matches_greedy_reference(rivals, pools, task_rows):
    assigned = assign_first_come(pools, task_rows=task_rows).drop("turn")
    assert_rows(assigned, reference_greedy_matching(get_candidate_pairs(*rivals)))


def test_paths_can_be_assigned_in_creation_order(rivals, pools):
    min_repo_id_by_path = {
        path: repo_id
        for _, _, path, _, repo_id in sorted(rivals[0], key=lambda r: -r[4])
    }
    expected = reference_greedy_matching(
        get_candidate_pairs(*rivals),
        lambda pair: (min_repo_id_by_path[pair[2]], pair[1], pair[3]),
    )
    assert_rows(assign_first_come(pools, queue_by="repo_id").drop("turn"), expected)


def test_skewed_owner_and_name_key_avoids_pair_explosion(spark):
    size = 30_000
    base_df = spark.range(size).selectExpr(
        "'robot' AS email", "'sandbox' AS name", "id"
    )
    repos = base_df.selectExpr(
        "email", "name", "printf('/%06d', id) AS path", "'git' AS type"
    )
    grants = base_df.selectExpr(
        "email", "name", "id AS project_id", "'Manager' AS role_name"
    )
    pools = build_candidate_pools(repos, grants)
    assert pools.claims.count() == size
    assigned = assign_first_come(pools, task_rows=2_000)
    assert_rows(assigned, [(n, f"/{n:06d}") for n in range(size)], "project_id", "path")


def test_only_names_sharing_a_path_are_grouped_together(spark):
    paths = {"a": "/1", "b": "/1", "c": "/2", "d": "/2"}
    repos = create_df(
        spark, [("u", name, path, "git") for name, path in paths.items()], REPOS_SCHEMA
    )
    grants = create_df(
        spark,
        [("u", name, n, "Manager") for n, name in enumerate(paths)],
        GRANTS_SCHEMA,
    )
    with patch.object(
        assignment, "_summarize", wraps=assignment._summarize
    ) as summarize_spy:
        assigned = assign_first_come(build_candidate_pools(repos, grants))
    assert_rows(assigned, [(0, "/1"), (2, "/2")], "project_id", "path")
    group_by_name = dict(
        list(collect_row_counts(summarize_spy.call_args.args[0], "name", "contest"))
    )
    assert (
        group_by_name["a"]
        == group_by_name["b"]
        != group_by_name["c"]
        == group_by_name["d"]
    )


def test_long_conflict_chain_is_not_reprocessed_in_every_pass(spark):
    size = 40
    pass_inputs = []
    original_play = assignment._play
    repos = [(f"u{n}", "x", f"/{n:02d}", "git") for n in range(size)]
    grants = [
        (f"u{owner}", "x", n, "Manager") for n in range(size) for owner in (n - 1, n)
    ]
    pools = build_candidate_pools(
        create_df(spark, repos, REPOS_SCHEMA), create_df(spark, grants, GRANTS_SCHEMA)
    )
    with patch.object(
        assignment, "_play", lambda df: pass_inputs.append(df) or original_play(df)
    ):
        assigned = assign_first_come(pools, task_rows=16)
    assert_rows(assigned, [(n, f"/{n:02d}") for n in range(size)], "project_id", "path")
    num_processed = sum(
        len(collect_row_counts(df.dropna(subset="project_id"), "project_id"))
        for df in pass_inputs
    )
    assert len(pass_inputs) > 4 and num_processed < 2 * size


@pytest.mark.parametrize("task_rows", [TASK_ROWS, 6])
def test_max_matching_sizes_match_reference(rivals, pools, task_rows):
    expected = {
        name: compute_max_matching_size(pairs)
        for name, pairs in group_pairs_by_name(get_candidate_pairs(*rivals)).items()
    }
    with patch.object(
        matching, "_match_across_tasks", wraps=matching._match_across_tasks
    ) as distributed_match_spy:
        assert_rows(
            matching.compute_max_matching_sizes(pools.sized_claims(), task_rows),
            expected.items(),
        )
    assert distributed_match_spy.called == (task_rows < TASK_ROWS)
