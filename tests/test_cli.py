"""Tests for the command-line interface."""

import sqlite3
from contextlib import closing
from functools import partial
from pathlib import Path

import pytest

from repolink.cli import build_parser, main
from repolink.operators.rules import BlockDeletion, Rule
from repolink.settings import DocSettings, SyncSettings, role_list
from tests import cases
from tests.support import assert_rows


def build_run_args(snapshot, workspace):
    return [
        "--snapshot",
        snapshot.folder,
        "--workspace",
        workspace.folder,
        "--run-id",
        "monday",
    ]


def test_missing_required_settings_are_rejected(capsys):
    with pytest.raises(SystemExit):
        main(["hashed-sync", "--snapshot", "a", "--workspace", "b", "--run-id", "c"])
    assert "required: --hashed-root, --roles" in capsys.readouterr().err


def test_settings_are_validated():
    assert role_list(" Major\tМенеджер Major ") == ("Major", "Менеджер")
    with pytest.raises(ValueError, match="roles"):
        SyncSettings(roles="Manager")
    with pytest.raises(ValueError, match="between 0 and 1"):
        DocSettings(module="embedded", max_purge_fraction=20)
    with pytest.raises(ValueError, match="unknown charset"):
        DocSettings(module="embedded", fallback_charsets=("cyrilic",))


def test_dry_run_can_later_be_applied_to_database(
    make_snapshot, workspace, tmp_path, monkeypatch, capsys
):
    connect = partial(sqlite3.connect, tmp_path / "tracker.db", timeout=60)
    with closing(connect()) as connection:
        connection.executescript(cases.LINKS_DB_SQL)
    monkeypatch.setattr(cases, "connect", connect, raising=False)
    config_file = tmp_path / "site.conf"
    config_file.write_text("--hashed-root=/g\n--roles=Manager Менеджер\n")
    snapshot = make_snapshot(**cases.HASHED_FORGE_TABLES)
    sync_args = ["hashed-sync", *build_run_args(snapshot, workspace), f"@{config_file}"]
    live_args = [*sync_args, "--connect", "tests.cases:connect"]

    assert main([*sync_args, "--dry-run"]) == 0
    assert "mislinked" in capsys.readouterr().out
    assert main(live_args) == 1
    assert "75.0%" in capsys.readouterr().err
    assert main([*live_args, "--max-delete-fraction", "0.75"]) == 0
    with closing(connect()) as connection:
        new_links = connection.execute(
            "SELECT project_id FROM repositories WHERE url LIKE '/g/%'"
        )
        assert sorted(new_links) == [(3,), (4,), (5,)]


def test_refreshed_docs_can_be_exported(make_snapshot, workspace, tmp_path):
    export_args = [
        "export-docs",
        "--doc-root",
        workspace.doc_root,
        "--output",
        str(tmp_path / "site"),
    ]
    assert main(export_args) == 1
    options = build_run_args(make_snapshot(**cases.DOC_TABLES), workspace)
    options += ["--doc-root", workspace.doc_root, "--module", "embedded"]
    assert main(["refresh-docs", *options, "--max-purge-fraction", "0.4"]) == 0
    assert main(export_args) == 0
    assert "<Ёж><br>" in (tmp_path / "site/due/html/index.html").read_text()
    skipped = workspace.spark.read.parquet(str(tmp_path / "site.skipped"))
    assert_rows(skipped, [(".hidden/x", "unreadable")])


def test_refresh_applies_rules_file_and_updates_served_directory(
    make_snapshot, workspace, tmp_path
):
    (tmp_path / "site").mkdir()
    rule = '{"ending": ".html", "pattern": "</div>", "replacement": "$"}'
    (tmp_path / "rules").write_text(f"[{rule}]")
    options = [
        *build_run_args(make_snapshot(**cases.DOC_TABLES), workspace),
        "--max-purge-fraction=1",
    ]
    options += [f"--doc-root={workspace.doc_root}", "--module=embedded"]
    options += [f"--rules={tmp_path}/rules", f"--served={tmp_path}/site"]
    assert main(["refresh-docs", *options]) == 0
    assert (tmp_path / "site/due/html/index.html").read_text().endswith("<br>$\n")


def test_listed_routes_resolve_to_served_files(
    spark, make_snapshot, workspace, tmp_path
):
    sites_option = f"--sites={tmp_path}/sites"
    options = [
        *build_run_args(make_snapshot(**cases.DOC_TABLES), workspace),
        "--max-purge-fraction=1",
    ]
    options += [f"--doc-root={workspace.doc_root}", "--module=embedded"]
    assert main(["serve-docs", *options, sites_option]) == 0
    assert main(["list-routes", sites_option, f"--output={tmp_path}/routes"]) == 0
    routes = dict(spark.read.parquet(f"{tmp_path}/routes").drop("written_in").collect())
    assert routes.keys() == {"due", "failing", "current"}
    assert Path(routes["due"].removeprefix("file:"), "due/tag").read_text() == "2.0.0\n"


def test_rules_and_cutoffs_are_parsed(tmp_path):
    rules_file = tmp_path / "script"
    deletion_rule = '{"ending": "", "first_line": "<ul>", "last_line": "</ul>"}'
    rules_file.write_text(
        f'[{deletion_rule}, {{"ending": "", "pattern": "a", "replacement": "b"}}]'
    )
    required_options = [
        f"--{name}=x"
        for name in ("snapshot", "workspace", "run-id", "doc-root", "module")
    ]
    options = [
        "replay-docs",
        *required_options,
        f"--rules={rules_file}",
        "--cutoff=1970-01-02T00:00Z",
    ]
    args = build_parser().parse_args(options)
    assert args.rules == (BlockDeletion("", "<ul>", "</ul>"), Rule("", "a", "b"))
    assert [cutoff.timestamp() for cutoff in args.cutoff] == [86_400]


def test_query_accepts_settings(spark, make_snapshot, tmp_path):
    options = [
        "--snapshot",
        make_snapshot(**cases.TRACKER_TABLES).folder,
        "--roles",
        "Developer",
    ]
    assert (
        main(
            ["query", "authorized_pairs", *options, "--output", str(tmp_path / "pairs")]
        )
        == 0
    )
    assert_rows(spark.read.parquet(str(tmp_path / "pairs")), [(4, 6, "Developer")])


def test_saved_model_predicts_on_later_snapshot(
    spark, make_snapshot, workspace, tmp_path
):
    labelled_row = ("r", "1", "checkout", "a", "привет, мир".encode("koi8-r"), "koi8-r")
    later_snapshot = make_snapshot(
        repo_files=[("r", "2", "checkout", "b", "пример".encode("koi8-r"))]
    )
    predict_args = [
        "predict",
        "charsets",
        "--snapshot",
        later_snapshot.folder,
        "--workspace",
        workspace.folder,
    ]
    assert main(predict_args) == 1

    options = build_run_args(make_snapshot(repo_files=[labelled_row]), workspace)
    assert main(["train", "charsets", *options]) == 0
    assert main([*predict_args, f"--output={tmp_path}/texts"]) == 0
    assert_rows(
        spark.read.parquet(f"{tmp_path}/texts"), [("r", "2", "b", "koi8-r", "пример")]
    )
