"""Run repolink jobs and queries. Options can be stored in a file, one per line, and passed as @FILE."""

import inspect
import json
import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields, replace
from datetime import datetime
from pathlib import Path
from pkgutil import resolve_name

from pyspark.sql import DataFrame, SparkSession

from repolink.catalog import all_queries
from repolink.errors import InvalidInput, InvalidSetting, RepolinkError
from repolink.jobs import ingest, link_sync, training
from repolink.jobs.doc_refresh import DocRefresh
from repolink.jobs.nightly import reconcile, reconcile_live
from repolink.jobs.refresh_series import RefreshBackfill, refresh_current_root
from repolink.jobs.workspace import Run, Workspace
from repolink.operators.forges import Forge, HashedForge, NamedForge
from repolink.operators.rules import BlockDeletion, Edit, Rule
from repolink.session import build_session
from repolink.settings import (
    STANDARD_DOCS,
    STANDARD_SYNC,
    DocSettings,
    SyncSettings,
    role_list,
)
from repolink.sinks.database import TrackerDatabase
from repolink.sinks.doc_root import Compaction, DocRoot
from repolink.sinks.editions import ServingFolder
from repolink.sinks.storage import export_files
from repolink.sources.databases import Database, JdbcDatabase, SqliteDatabase
from repolink.sources.snapshot import Snapshot, read_validated_parquet
from repolink.streaming.doc_plan import DocBacklog, DocPlan
from repolink.streaming.links import HashedAttach, LinkChecks
from repolink.streaming.pages import FrontPages
from repolink.streaming.tags import (
    LiveReleases,
    ReleaseActivity,
    ReleaseQueue,
    TagCatalog,
)

Handler = Callable[[SparkSession, Namespace], None]
Options = dict[str, dict]

# Maps each streaming job name to its class and default settings, if any.
STREAMING_JOBS = {
    "release-queue": (ReleaseQueue, STANDARD_DOCS),
    "doc-plan": (DocPlan, STANDARD_DOCS),
    "doc-backlog": (DocBacklog, STANDARD_DOCS),
    "live-releases": (LiveReleases,),
    "tag-catalog": (TagCatalog,),
    "release-activity": (ReleaseActivity,),
    "hashed-attach": (HashedAttach, STANDARD_SYNC),
    "link-checks": (LinkChecks, STANDARD_SYNC),
    "front-pages": (FrontPages, STANDARD_DOCS),
}


def rule_file(path: str) -> tuple[Edit, ...]:
    """Load rules from a JSON file containing a list of objects with Rule or BlockDeletion fields."""
    rules = json.loads(Path(path).read_bytes())
    return tuple(
        (BlockDeletion if "first_line" in rule else Rule)(**rule) for rule in rules
    )


def override_file(path: str) -> dict[str, str]:
    """Load tool settings from a JSON file and merge them over the defaults."""
    return {**STANDARD_DOCS.overrides, **json.loads(Path(path).read_bytes())}


SNAPSHOT_OPTIONS = {
    "--snapshot": dict(required=True, help="folder of the input tables")
}
WORKSPACE_OPTIONS = {
    "--workspace": dict(required=True, help="folder for plans, results and the log")
}
RUN_ID_OPTIONS = {
    "--run-id": dict(
        required=True, help="names this run; repeat it to resume after a stop"
    )
}
RUN_OPTIONS = {
    **SNAPSHOT_OPTIONS,
    **WORKSPACE_OPTIONS,
    **RUN_ID_OPTIONS,
    "--carry-over": dict(
        action="store_true", help="start from the links and docs of earlier runs"
    ),
}
DRY_RUN_OPTIONS = {"--dry-run": dict(action="store_true", help="only store the plan")}
RETRY_OPTIONS = {
    "--attempts": dict(
        type=int, default=1, help="with --carry-over: plans if overtaken"
    )
}
HASHED_ROOT_OPTIONS = {
    "--hashed-root": dict(required=True, help="the hashed forge's storage folder")
}
SYNC_OPTIONS = {
    "--roles": dict(
        required=True, type=role_list, help="allowed roles, separated by spaces"
    ),
    "--ignore-case": dict(
        action="store_true", help="ignore the case of names and addresses"
    ),
    "--require-present": dict(
        action="store_true", help="attach only what exists on storage"
    ),
    "--max-delete-fraction": dict(
        type=float, help="refuse to delete a larger share of links"
    ),
}
LIVE_DB_OPTIONS = {
    "--connect": dict(
        type=resolve_name,
        metavar="MODULE:FUNCTION",
        help="change the live database that this function opens a DB-API connection to",
    ),
    "--placeholder": dict(
        default="?", help="how that database's client marks a bound value"
    ),
}
DOC_ROOT_OPTIONS = {
    "--doc-root": dict(
        required=True, help="folder of the documentation root's versions"
    )
}
TREES_OPTIONS = {
    "--trees": dict(
        help="a Parquet table of tree locations, to read due trees from storage"
    )
}
SITES_OPTIONS = {
    "--sites": dict(
        help="a serving folder, in which the result becomes the current edition"
    )
}
DOCS_OPTIONS = {
    "--module": dict(
        required=True, help="the tracker module that turns documentation on"
    ),
    "--fallback-charsets": dict(
        type=lambda text: tuple(text.split()), help="in order, by spaces"
    ),
    "--escape-html": dict(action="store_true", help="escape markup in READMEs"),
    "--max-purge-fraction": dict(
        type=float, help="refuse to purge a larger share of entries"
    ),
    "--rules": dict(
        type=rule_file, help="a JSON file of edits, in place of the standard ones"
    ),
    "--block-deletions": dict(
        type=rule_file, help="the same for the blocks deleted after those"
    ),
    "--decode-wide": dict(
        action="store_true", help="convert UTF-16 and UTF-32 sources too"
    ),
    "--infer-charsets": dict(
        action="store_true", help="pick each file's likeliest fallback"
    ),
    "--overrides": dict(
        type=override_file, help="a JSON file of further tool settings"
    ),
}
REQUIRED_SITES_OPTIONS = {"--sites": dict(required=True, help="the serving folder")}
CURRENT_ROOT_OPTIONS = (
    SNAPSHOT_OPTIONS
    | WORKSPACE_OPTIONS
    | RUN_ID_OPTIONS
    | DOC_ROOT_OPTIONS
    | DOCS_OPTIONS
    | TREES_OPTIONS
)
OPTIONAL_SETTINGS_OPTIONS = {
    name: spec | dict(required=False)
    for name, spec in (HASHED_ROOT_OPTIONS | SYNC_OPTIONS | DOCS_OPTIONS).items()
}
SOURCE_OPTIONS = {"--source": dict(required=True, help="where to read from")}
OUTPUT_OPTIONS = {
    "--output": dict(help="a new folder for the whole result, as Parquet")
}
JDBC_OPTIONS = {"--jdbc-option": dict(action="append", default=[], metavar="KEY=VALUE")}
MODEL_OPTIONS = {"model": dict(choices=("charsets", "suggestions"))}

_commands: dict[Handler, Options] = {}


def command(options: Options) -> Callable[[Handler], Handler]:
    """Register a function as a subcommand, using its name as the command and its docstring as help."""

    def register(handler: Handler) -> Handler:
        _commands[handler] = options
        return handler

    return register


@command(
    RUN_OPTIONS
    | DRY_RUN_OPTIONS
    | RETRY_OPTIONS
    | HASHED_ROOT_OPTIONS
    | SYNC_OPTIONS
    | LIVE_DB_OPTIONS
)
def hashed_sync(spark: SparkSession, args: Namespace) -> None:
    """Sync the tracker's links with the hashed forge."""
    _run_sync(spark, args, HashedForge)


@command(RUN_OPTIONS | DRY_RUN_OPTIONS | RETRY_OPTIONS | SYNC_OPTIONS | LIVE_DB_OPTIONS)
def named_sync(spark: SparkSession, args: Namespace) -> None:
    """Sync the tracker's links with the named forge."""
    _run_sync(spark, args, NamedForge)


@command(RUN_OPTIONS)
def repair_links(spark: SparkSession, args: Namespace) -> None:
    """Repair links with one broken path by setting both path columns to the valid one."""
    link_sync.repair_links(*_create_run_and_snapshot(spark, args)).plan.groupBy(
        "repaired"
    ).count().show()


@command(
    RUN_OPTIONS
    | DRY_RUN_OPTIONS
    | DOC_ROOT_OPTIONS
    | DOCS_OPTIONS
    | TREES_OPTIONS
    | {
        "--served": dict(
            help="a folder that serves the old root, to write the changes into"
        )
    }
)
def refresh_docs(spark: SparkSession, args: Namespace) -> None:
    """Purge orphaned documentation and publish all pending releases."""
    refresh = DocRefresh(
        *_create_run_and_snapshot(spark, args), _settings(STANDARD_DOCS, args)
    )
    if args.dry_run:
        refresh.plan.groupBy("action").count().show()
    elif args.served:
        refresh.serve(args.served).groupBy("change", "reason").count().show()
    else:
        refresh.finish()


@command(CURRENT_ROOT_OPTIONS | REQUIRED_SITES_OPTIONS)
def serve_docs(spark: SparkSession, args: Namespace) -> None:
    """Refresh the current doc root, retrying on commit conflicts, and serve it as an edition."""
    refresh = refresh_current_root(
        *_create_run_and_snapshot(spark, args), _settings(STANDARD_DOCS, args)
    )
    print(f"edition {refresh.serve_edition(args.sites)} is being served")


@command(REQUIRED_SITES_OPTIONS | OUTPUT_OPTIONS)
def list_routes(spark: SparkSession, args: Namespace) -> None:
    """List the directory that each entry of the current edition is served from."""
    serving_folder = ServingFolder(spark, args.sites)
    _write_or_show(serving_folder.routes(serving_folder.current()), args)


@command(
    REQUIRED_SITES_OPTIONS
    | OUTPUT_OPTIONS
    | {
        "--doc-root": dict(
            help="mend what isn't sound, by publishing this documentation root"
        ),
        "--max-purge-fraction": DOCS_OPTIONS["--max-purge-fraction"],
    }
)
def audit_sites(spark: SparkSession, args: Namespace) -> None:
    """Verify the current edition's stored files against their digests."""
    serving_folder = ServingFolder(spark, args.sites)
    if args.doc_root:
        purge_limit = _settings(STANDARD_DOCS, args).max_purge_fraction
        _write_or_show(
            serving_folder.mend(DocRoot(spark, args.doc_root), purge_limit), args
        )
    else:
        _write_or_show(serving_folder.audit(serving_folder.current()), args)


@command(
    REQUIRED_SITES_OPTIONS
    | {
        "--edition": dict(required=True, type=int, help="the one to return to"),
        "--entry": dict(
            action="append", help="return only this entry; may be repeated"
        ),
    }
)
def roll_back_sites(spark: SparkSession, args: Namespace) -> None:
    """Roll back all or selected entries to an earlier edition until the next publish."""
    serving_folder = ServingFolder(spark, args.sites)
    if args.entry:
        edition = serving_folder.roll_back_entries(args.edition, args.entry)
    else:
        edition = serving_folder.roll_back(args.edition)
    print(f"edition {edition} is being served")


@command(
    REQUIRED_SITES_OPTIONS
    | OUTPUT_OPTIONS
    | {
        "--since": dict(
            required=True, type=int, help="the edition that caches still hold"
        )
    }
)
def list_changes(spark: SparkSession, args: Namespace) -> None:
    """List the paths added, changed or removed between an earlier edition and the current one."""
    serving_folder = ServingFolder(spark, args.sites)
    _write_or_show(serving_folder.changes(args.since, serving_folder.current()), args)


@command(
    REQUIRED_SITES_OPTIONS
    | OUTPUT_OPTIONS
    | {"--paths": dict(required=True, help="a Parquet table with a column named path")}
)
def fetch_pages(spark: SparkSession, args: Namespace) -> None:
    """Fetch the current edition's responses for the given paths."""
    serving_folder = ServingFolder(spark, args.sites)
    paths_df = read_validated_parquet(spark, args.paths, "path string")
    _write_or_show(serving_folder.fetch(paths_df, serving_folder.current()), args)


@command(
    REQUIRED_SITES_OPTIONS
    | OUTPUT_OPTIONS
    | {
        "--keep": dict(
            required=True, type=int, help="how many of the newest editions stay whole"
        ),
        "--since": dict(
            type=int, default=1, help="the first edition that isn't cleaned up yet"
        ),
    }
)
def list_retirable(spark: SparkSession, args: Namespace) -> None:
    """List the version directories referenced only by editions outside the retention window."""
    _write_or_show(
        ServingFolder(spark, args.sites).retirable(args.keep, args.since), args
    )


@command(
    DOC_ROOT_OPTIONS
    | WORKSPACE_OPTIONS
    | RUN_ID_OPTIONS
    | {
        "--min-live-share": dict(
            type=float, help="give up parts of which less is still in use"
        ),
        "--max-parts": dict(type=int, help="merge the smallest parts beyond so many"),
    }
)
def compact_docs(spark: SparkSession, args: Namespace) -> None:
    """Compact sparse and small parts of the doc root by moving their live entries, and list those parts."""
    run = Run(Workspace(spark, args.workspace, args.doc_root), args.run_id)
    for usage in run.workspace.docs.compact(run.id, _settings(Compaction(), args)):
        print(f"{usage.part}: moved {usage.live_files} of {usage.stored_files} files")


@command(
    DOC_ROOT_OPTIONS
    | OUTPUT_OPTIONS
    | {
        "--since": dict(
            type=int, default=0, help="leave out this version and those before it"
        )
    }
)
def list_history(spark: SparkSession, args: Namespace) -> None:
    """List the entries added, changed or removed in each version of the doc root."""
    _write_or_show(DocRoot(spark, args.doc_root).history(args.since), args)


@command(
    DOC_ROOT_OPTIONS
    | WORKSPACE_OPTIONS
    | RUN_ID_OPTIONS
    | SITES_OPTIONS
    | {
        "--version": dict(
            required=True, type=int, help="the version of the root to restore from"
        ),
        "--entry": dict(
            action="append", help="restore only this entry; may be repeated"
        ),
        "--max-purge-fraction": DOCS_OPTIONS["--max-purge-fraction"],
    }
)
def restore_docs(spark: SparkSession, args: Namespace) -> None:
    """Restore all or selected entries from an earlier version of the doc root."""
    run = Run(Workspace(spark, args.workspace, args.doc_root), args.run_id)
    doc_root = run.workspace.docs
    purge_limit = _settings(STANDARD_DOCS, args).max_purge_fraction
    entries_df = args.entry and spark.createDataFrame(
        zip(args.entry), "identifier string"
    )
    print(
        f"version {doc_root.restore(run.id, args.version, entries_df, purge_limit).number} is stored"
    )
    if args.sites:
        print(
            f"edition {ServingFolder(spark, args.sites).publish(doc_root, purge_limit)} is being served"
        )


@command(
    CURRENT_ROOT_OPTIONS
    | OUTPUT_OPTIONS
    | {
        "--cutoff": dict(
            action="append",
            required=True,
            type=datetime.fromisoformat,
            help="a time such as 2024-11-01T00:00Z; give one per missed night",
        )
    }
)
def replay_docs(spark: SparkSession, args: Namespace) -> None:
    """Backfill documentation: refresh for the tags seen before each cutoff, then for all tags."""
    settings = _settings(STANDARD_DOCS, args)
    backfill = RefreshBackfill(
        *_create_run_and_snapshot(spark, args), settings, args.cutoff
    )
    _write_or_show(backfill.finish_all(), args)


@command(RUN_OPTIONS | DOC_ROOT_OPTIONS | DOCS_OPTIONS)
def purge_docs(spark: SparkSession, args: Namespace) -> None:
    """Purge orphaned documentation without building anything."""
    DocRefresh(
        *_create_run_and_snapshot(spark, args), _settings(STANDARD_DOCS, args)
    ).purge_only()


@command(RUN_OPTIONS | DOC_ROOT_OPTIONS | DOCS_OPTIONS)
def requeue_docs(spark: SparkSession, args: Namespace) -> None:
    """Requeue sites with incomplete builds by removing their markers."""
    DocRefresh(
        *_create_run_and_snapshot(spark, args), _settings(STANDARD_DOCS, args)
    ).requeue_unfinished()


@command(
    RUN_OPTIONS
    | HASHED_ROOT_OPTIONS
    | SYNC_OPTIONS
    | DOC_ROOT_OPTIONS
    | DOCS_OPTIONS
    | TREES_OPTIONS
    | SITES_OPTIONS
    | LIVE_DB_OPTIONS
    | {
        "--tracker": dict(
            help="with --connect: that database's JDBC URL or SQLite file"
        )
    }
    | JDBC_OPTIONS
)
def nightly(spark: SparkSession, args: Namespace) -> None:
    """Run both syncs and then the documentation refresh."""
    settings = _settings(STANDARD_SYNC, args), _settings(STANDARD_DOCS, args)
    if bool(args.connect) != bool(args.tracker):
        raise InvalidSetting(
            "a run on the live tracker needs both --connect and --tracker"
        )
    if args.connect:
        source_and_sink = _open_database(spark, args, args.tracker), TrackerDatabase(
            args.connect, args.placeholder
        )
        reconcile_live(
            *_create_run_and_snapshot(spark, args),
            *settings,
            *source_and_sink,
            args.sites,
        )
    else:
        reconcile(*_create_run_and_snapshot(spark, args), *settings, args.sites)


@command(
    {"name": dict(choices=all_queries(), metavar="NAME", help="one of: %(choices)s")}
    | SNAPSHOT_OPTIONS
    | OUTPUT_OPTIONS
    | OPTIONAL_SETTINGS_OPTIONS
)
def query(spark: SparkSession, args: Namespace) -> None:
    """Run a built-in query and show its first rows or write the full result."""
    query_fn = all_queries()[args.name]
    settings = {
        name: _settings(parameter.default, args)
        for name, parameter in inspect.signature(query_fn).parameters.items()
        if isinstance(parameter.default, SyncSettings | DocSettings)
    }
    _write_or_show(query_fn(spark, args.snapshot, **settings), args)


@command(
    {"name": dict(choices=STREAMING_JOBS)}
    | SNAPSHOT_OPTIONS
    | {
        "--landing": dict(required=True, help="folder in which Parquet files arrive"),
        "--output": dict(
            required=True, help="folder for the job's progress and result"
        ),
        "--interval": dict(help='such as "1 minute"; without it, stop when caught up'),
        "--files-per-batch": dict(
            type=int, help="work off a backlog in batches of this size"
        ),
    }
    | OPTIONAL_SETTINGS_OPTIONS
)
def stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job on a landing directory, resuming from its checkpoint."""
    job_cls, *default_settings = STREAMING_JOBS[args.name]
    settings = [_settings(defaults, args) for defaults in default_settings]
    job = job_cls(Snapshot(spark, args.snapshot), args.output, *settings)
    job.start(args.landing, args.interval, args.files_per_batch).awaitTermination()


@command(MODEL_OPTIONS | RUN_OPTIONS | OPTIONAL_SETTINGS_OPTIONS)
def train(spark: SparkSession, args: Namespace) -> None:
    """Train a model, save it in the workspace and report metrics on held-out data."""
    run, snapshot = _create_run_and_snapshot(spark, args)
    if args.model == "charsets":
        training.train_charset_model(run, snapshot["repo_files"])
    else:
        training.train_suggestion_model(
            run, HashedForge(snapshot, _settings(STANDARD_SYNC, args))
        )


@command(
    MODEL_OPTIONS
    | SNAPSHOT_OPTIONS
    | WORKSPACE_OPTIONS
    | OUTPUT_OPTIONS
    | OPTIONAL_SETTINGS_OPTIONS
)
def predict(spark: SparkSession, args: Namespace) -> None:
    """Run batch inference on a snapshot with the workspace's latest model."""
    workspace = Workspace(spark, args.workspace)
    snapshot = Snapshot(spark, args.snapshot)
    if args.model == "charsets":
        _write_or_show(
            training.predict_charsets(workspace, snapshot["repo_files"]), args
        )
    else:
        forge = HashedForge(snapshot, _settings(STANDARD_SYNC, args))
        _write_or_show(training.predict_projects(workspace, forge), args)


@command(
    SNAPSHOT_OPTIONS
    | {
        "--tracker": dict(
            required=True, help="a JDBC URL, or the path of a SQLite file"
        ),
        "--hashed": dict(help="the same, for the hashed forge"),
        "--named": dict(help="the same, for the named forge"),
        "--named-settings-table": dict(
            default="ui_settings", help="holds its storage root"
        ),
    }
    | JDBC_OPTIONS
)
def import_databases(spark: SparkSession, args: Namespace) -> None:
    """Copy the live databases into a new snapshot."""
    locations = args.tracker, args.hashed, args.named
    databases = [
        location and _open_database(spark, args, location) for location in locations
    ]
    ingest.copy_databases(
        Snapshot(spark, args.snapshot), *databases, args.named_settings_table
    )


@command(SNAPSHOT_OPTIONS | SOURCE_OPTIONS)
def import_links(spark: SparkSession, args: Namespace) -> None:
    """Import the link table into a snapshot from a directory of TSV dump files."""
    ingest.import_link_dump(Snapshot(spark, args.snapshot), args.source)


@command(SNAPSHOT_OPTIONS | SOURCE_OPTIONS)
def import_tags(spark: SparkSession, args: Namespace) -> None:
    """Import tags into a snapshot from a directory of tag listings."""
    ingest.import_tag_listings(Snapshot(spark, args.snapshot), args.source)


@command(SNAPSHOT_OPTIONS | SOURCE_OPTIONS)
def import_trees(spark: SparkSession, args: Namespace) -> None:
    """Import release files into a snapshot, using a Parquet table of tree locations."""
    locations_df = read_validated_parquet(spark, args.source, ingest.TREE_LOCATIONS)
    ingest.import_release_trees(Snapshot(spark, args.snapshot), locations_df)


@command(SNAPSHOT_OPTIONS | SOURCE_OPTIONS)
def import_docs(spark: SparkSession, args: Namespace) -> None:
    """Import published documentation into a snapshot from the directory being served."""
    ingest.import_doc_root(Snapshot(spark, args.snapshot), args.source)


@command(
    SNAPSHOT_OPTIONS
    | HASHED_ROOT_OPTIONS
    | {
        "--mount": dict(
            default="file:/", help="where executors find the top of that storage"
        )
    }
    | {
        "--root": dict(
            action="append", default=[], help="a further path that must be mounted"
        )
    }
)
def probe_storage(spark: SparkSession, args: Namespace) -> None:
    """Add a directory inventory to a snapshot by checking which link and forge paths exist."""
    snapshot = Snapshot(spark, args.snapshot)
    settings = _settings(STANDARD_SYNC, args)
    forges = [
        forge_cls(snapshot, settings)
        for forge_cls, table in (
            (HashedForge, "hashed_repos"),
            (NamedForge, "named_export"),
        )
        if snapshot.optional(table) is not None
    ]
    ingest.probe_storage(snapshot, forges, args.mount, [args.hashed_root, *args.root])


@command(
    DOC_ROOT_OPTIONS
    | {
        "--output": dict(
            required=True, help="a new folder that the executors can reach"
        ),
        "--skipped": dict(
            help="where to list the files left out; by default OUTPUT.skipped"
        ),
    }
)
def export_docs(spark: SparkSession, args: Namespace) -> None:
    """Export the latest version of the doc root as static files for a web server."""
    latest_version = DocRoot(spark, args.doc_root).latest()
    if latest_version is None:
        raise InvalidInput(f"nothing has been published in {args.doc_root}")
    skipped_df = export_files(latest_version.doc_files, args.output).dropna(
        subset="reason"
    )
    skipped_path = args.skipped or f"{args.output.rstrip('/')}.skipped"
    skipped_df.write.parquet(skipped_path)
    if n_skipped := skipped_df.count():
        print(
            f"repolink: {n_skipped} files were left out; see {skipped_path}",
            file=sys.stderr,
        )


def build_parser() -> ArgumentParser:
    """Build the argument parser, with one subparser per registered command."""
    parser = ArgumentParser(
        prog="repolink", description=__doc__, fromfile_prefix_chars="@"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for handler, options in _commands.items():
        name = handler.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        for option, spec in options.items():
            subparser.add_argument(option, **spec)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 0 on success, 1 on a ``RepolinkError``."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("repolink").setLevel(logging.INFO)
    try:
        args.handler(SparkSession.getActiveSession() or build_session(), args)
    except RepolinkError as error:
        print(f"repolink: {error}", file=sys.stderr)
        return 1
    return 0


def _run_sync(spark: SparkSession, args: Namespace, forge_cls: type[Forge]) -> None:
    run, snapshot = _create_run_and_snapshot(spark, args)
    forge = forge_cls(snapshot, _settings(STANDARD_SYNC, args))
    if args.dry_run:
        link_sync.store_sync_plan(run, forge).rows.groupBy(
            "action", "reason"
        ).count().show()
    elif args.connect:
        link_sync.sync_database(
            run, forge, TrackerDatabase(args.connect, args.placeholder)
        )
    elif args.carry_over:
        link_sync.sync_current_links(
            run, snapshot, forge_cls, forge.settings, args.attempts
        )
    else:
        link_sync.sync_links(run, forge)


def _open_database(spark: SparkSession, args: Namespace, location: str) -> Database:
    options = dict(option.split("=", 1) for option in args.jdbc_option)
    is_jdbc = location.startswith("jdbc:")
    return (
        JdbcDatabase(spark, location, options)
        if is_jdbc
        else SqliteDatabase(spark, location)
    )


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(truncate=60)


def _create_run_and_snapshot(
    spark: SparkSession, args: Namespace
) -> tuple[Run, Snapshot]:
    options = vars(args)
    run = Run(Workspace(spark, args.workspace, options.get("doc_root")), args.run_id)
    snapshot = Snapshot(spark, args.snapshot)
    if options.get("trees"):
        locations_df = read_validated_parquet(spark, args.trees, ingest.TREE_LOCATIONS)
        snapshot = snapshot.replacing(tree_locations=locations_df)
    if options.get("carry_over"):
        carry_over = run.carry_over if "doc_root" in options else run.carry_over_links
        snapshot = carry_over(snapshot)
    return run, snapshot


def _settings[S: (SyncSettings, DocSettings, Compaction)](
    defaults: S, args: Namespace
) -> S:
    """Return the default settings with command-line overrides applied."""
    overrides = {
        field.name: getattr(args, field.name, None) for field in fields(defaults)
    }
    return replace(
        defaults,
        **{name: value for name, value in overrides.items() if value is not None},
    )
