"""Tests for the edit-distance join, checked against a brute-force comparison of all pairs."""

from random import Random

import pytest

from repolink.operators.similarity import BUCKET_WIDTH, find_similar_pairs
from repolink.reports.queries import similar_project_names
from tests.support import assert_rows, create_df


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                    prev_row[j] + (left_char != right_char),
                )
            )
    return row[-1]


@pytest.mark.parametrize(
    ("max_edits", "bucket_width"), [(2, BUCKET_WIDTH), (2, 2), (1, 8)]
)
def test_similar_pairs_match_brute_force(spark, max_edits, bucket_width):
    rng = Random(6)

    def random_names():
        templates = ["{}", "lib-common-{}", "{}-main", "x{}y"]
        stems = ("".join(rng.choices("abя😀", k=rng.randrange(6))) for _ in range(220))
        return {rng.choice(templates).format(stem) for stem in stems}

    probes = random_names()
    candidates = random_names()
    all_pairs = [
        (probe, candidate, edit_distance(probe, candidate))
        for probe in probes
        for candidate in candidates
    ]
    input_dfs = [
        create_df(spark, [(name,) for name in names], "name string")
        for names in (probes, candidates)
    ]
    result_df = find_similar_pairs(*input_dfs, max_edits, bucket_width)
    assert_rows(result_df, [pair for pair in all_pairs if pair[2] <= max_edits])


def test_only_unmatched_names_get_suggestions(spark, make_snapshot):
    long_name = "very-long-name-" * 200
    projects = ["alpha", "Alpha", "alpha", "alphas", "Жук", long_name]
    snapshot = make_snapshot(
        tracker_projects=[(n, name, f"p{n}", 9) for n, name in enumerate(projects)],
        hashed_repos=[
            (1, "alpha", "h1"),
            (2, "ALPHA", "h2"),
            (3, f"x{long_name}x", "h3"),
        ],
        named_export=[
            ("/r", "paths"),
            ("t/жуки/|hg|", "repositories"),
            ("alph|hg", "repositories"),
        ],
    )
    assert_rows(
        similar_project_names(spark, snapshot.folder),
        [
            ("ALPHA", "alpha", 0),
            ("ALPHA", "Alpha", 0),
            ("ALPHA", "alphas", 1),
            ("жуки", "Жук", 1),
            (f"x{long_name}x", long_name, 2),
        ],
    )
