"""Evaluate the charset and suggestion models on held-out data and check for data leakage."""

from pyspark.sql.functions import col, length, when

from repolink.jobs.training import (
    train_charset_model,
    train_suggestion_model,
    predict_projects,
)
from repolink.jobs.workspace import Run
from repolink.learning import charsets, suggestions
from repolink.learning.queries import detect_file_charsets, suggest_repo_projects
from repolink.operators.forges import HashedForge
from repolink.settings import STANDARD_SYNC
from repolink.sources.snapshot import Snapshot
from tests.awkward import generate_edge_case_tables
from tests.support import assert_rows, create_df, collect_row_counts, run_sql

HELD_OUT_REPOS_SQL = """
SELECT r.id, list(DISTINCT p.id) AS known,
       (SELECT min(id) FROM tracker_projects WHERE name = r.name) AS namesake
FROM hashed_repos r
JOIN (SELECT project_id, unnest([url, root_url]) AS path FROM repo_links) l
    ON l.path = '/g/' || hashed_path || '.git'
JOIN tracker_projects p ON p.id = l.project_id
WHERE r.id % 5 = 0
GROUP BY r.id, r.name
"""


def test_detects_charsets_of_held_out_files(spark, data_dir, workspace):
    files_df = Snapshot(spark, str(data_dir / "sf0.01"))["repo_files"]
    held_out = (
        train_charset_model(Run(workspace, "first"), files_df)
        .filter("held_out")
        .collect()
    )
    assert len(held_out) >= 50
    assert sum(row.charset == row.label for row in held_out) >= 0.95 * len(held_out)
    report = workspace.table("charset_accuracy").latest().collect()
    assert {row.charset for row in report} == set(charsets.CHARSETS)
    assert sum(row.n_files for row in report) == len(held_out)

    model_df = workspace.table("charset_model").latest()
    wrong_label = when(length("content") % 5 == 0, "ibm866").otherwise(
        col("charset_label")
    )
    relabelled_df = charsets.select_legacy_files(
        files_df.withColumn("charset_label", wrong_label)
    )
    assert_rows(charsets.train(relabelled_df), collect_row_counts(model_df))

    sentence = "// Этот файл появился после обучения модели."
    unseen_df = create_df(
        spark,
        [(sentence.encode(charset),) for charset in charsets.CHARSETS],
        "content binary",
    )
    expected = [(charset, sentence) for charset in charsets.CHARSETS]
    assert_rows(charsets.convert(unseen_df, model_df), expected, "charset", "text")


def test_defaults_to_first_charset_without_training_data(spark, make_snapshot):
    contents = {
        ".hidden": b"\xe0\x98abc",
        "utf8": "я".encode(),
        "binary": b"\xe0\0",
        "lost": None,
    }
    files = [
        ("r", "1", "checkout", path, content, "koi8-r")
        for path, content in contents.items()
    ]
    files += [("r", "1", "tool", "x", b"\xe0", "ibm866")]
    files += [("r", "1", "checkout", "y", b"\xe0", "KOI")]
    assert_rows(
        detect_file_charsets(spark, make_snapshot(repo_files=files).folder),
        [
            (
                "r",
                "1",
                ".hidden",
                True,
                "windows-1251",
                "а\N{REPLACEMENT CHARACTER}abc",
            ),
            ("r", "1", "y", False, "windows-1251", "а"),
        ],
    )


def test_suggestions_beat_exact_name_baseline_on_held_out_repos(
    spark, data_dir, workspace, make_snapshot
):
    snapshot_dir = str(data_dir / "sf0.1")
    forge = HashedForge(Snapshot(spark, snapshot_dir), STANDARD_SYNC)
    rows = train_suggestion_model(Run(workspace, "first"), forge).collect()
    assert len(rows) == len({row.repo_id for row in rows}) == forge.repos.count()
    assert all(
        row.score is None if row.project_id is None else 0 <= row.score <= 1
        for row in rows
    )

    predictions = {row.repo_id: row.project_id for row in rows if row.held_out}
    ground_truth = run_sql(HELD_OUT_REPOS_SQL, snapshot_dir).to_pylist()
    assert len(ground_truth) >= 500 and {repo["id"] for repo in ground_truth} == set(
        predictions
    )

    def compute_hit_rate(repos, predict):
        return sum(predict(repo) in repo["known"] for repo in repos) / len(repos)

    model_hit_rate = compute_hit_rate(
        ground_truth, lambda repo: predictions[repo["id"]]
    )
    baseline_hit_rate = compute_hit_rate(ground_truth, lambda repo: repo["namesake"])
    repos_without_name_match = [
        repo for repo in ground_truth if repo["namesake"] is None
    ]
    assert model_hit_rate >= baseline_hit_rate + 0.05
    assert (
        compute_hit_rate(repos_without_name_match, lambda repo: predictions[repo["id"]])
        >= 0.25
    )
    expected = [
        ("model", len(ground_truth), model_hit_rate),
        ("exact_name", len(ground_truth), baseline_hit_rate),
    ]
    assert_rows(workspace.table("suggestion_hit_rates").latest(), expected)

    unseen_snapshot = make_snapshot(
        tracker_projects=[(7, "Alpha Beta", "a", 1), (8, "gamma", "g", 1)],
        hashed_repos=[
            (1, "alpha-beta-old", "h1"),
            (2, "gamme", "h2"),
            (3, "zeta", "h3"),
        ],
    )
    predicted_df = predict_projects(
        workspace, HashedForge(unseen_snapshot, STANDARD_SYNC)
    )
    assert_rows(predicted_df, [(1, 7), (2, 8), (3, None)], "repo_id", "project_id")


def test_links_to_held_out_repos_do_not_leak_into_suggestions(spark, make_snapshot):
    tables = generate_edge_case_tables(seed=5)
    paths = {repo[0]: f"/g/{repo[2]}.git" for repo in tables["hashed_repos"]}
    # Each injected link also references a training repository through its root_url.
    injected_links = [
        (5000 + n, n // 5, paths[n], paths[n + 1], "Git") for n in range(0, 60, 5)
    ]
    before_df, after_df = (
        suggest_repo_projects(
            spark, make_snapshot(**tables | {"repo_links": links}).folder
        )
        for links in (tables["repo_links"], tables["repo_links"] + injected_links)
    )
    assert_rows(
        after_df.drop("held_out"), collect_row_counts(before_df.drop("held_out"))
    )


def test_untrained_model_prefers_closest_name(spark):
    schema = (
        "repo_id bigint, project_id bigint, relation string, tie string, rivals int"
    )
    candidates_df = create_df(
        spark, [(1, 7, "mistyped", "none", 1), (1, 8, "respelled", "none", 1)], schema
    )
    repos_df = create_df(spark, [(1,), (2,)], "repo_id bigint")
    suggestions_df = suggestions.suggest_projects(
        repos_df, candidates_df, create_df(spark, [], suggestions.MODEL)
    )
    assert_rows(suggestions_df, [(1, 8), (2, None)], "repo_id", "project_id")
