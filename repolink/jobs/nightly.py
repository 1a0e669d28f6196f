"""Run both syncs and the refresh as one pipeline, so new links are documented the same night."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    count_if,
    isnotnull,
    isnull,
    lit,
    max_by,
    when,
)

from repolink.jobs.doc_refresh import DocRefresh
from repolink.jobs.link_sync import sync_database, sync_links
from repolink.jobs.workspace import Run
from repolink.operators.forges import HashedForge, NamedForge
from repolink.operators.targets import get_first_link_per_project
from repolink.plans.links import build_new_link_rows
from repolink.scaling import side_by_side, skew_join, union_all
from repolink.settings import DocSettings, SyncSettings
from repolink.sinks.database import TrackerDatabase
from repolink.sources.databases import Database, tracker_links, read_tracker_tables
from repolink.sources.published import get_published_markers
from repolink.sources.snapshot import Snapshot


def reconcile(
    run: Run,
    snapshot: Snapshot,
    sync_settings: SyncSettings,
    doc_settings: DocSettings,
    serving_path: str | None = None,
) -> DataFrame:
    """Run the hashed sync, the named sync and the refresh, each on the previous step's links.

    A failed or rejected job stops the downstream jobs. If ``serving_path`` is set, the new
    documentation is then published as that serving folder's current edition.

    Returns:
        The documentation plan's identifier, action, tag and root_url, plus ``linked_by`` (the
        sync that created the project's link in this run) and whether a site was ``published``.
    """
    inserted_links = []
    for sync_index, forge_type in enumerate((HashedForge, NamedForge)):
        plan, links = sync_links(run, forge_type(snapshot, sync_settings))
        snapshot = snapshot.replacing(repo_links=links.drop("old_id"))
        lineage_columns = {"turn": lit(sync_index), "sync": lit(forge_type.label)}
        inserted_links.append(build_new_link_rows(plan).withColumns(lineage_columns))

    refresh = _run_doc_refresh(run, snapshot, doc_settings, serving_path)

    # A sync only links unlinked projects, so a project's only link is the last one inserted.
    link_sources = (
        union_all(inserted_links)
        .groupBy("project_id")
        .agg(max_by("sync", "turn").alias("sync"))
    )
    linked_by = when(isnotnull("project_id"), coalesce("sync", lit("existing")))
    return (
        skew_join(refresh.plan, link_sources, "project_id", "left")
        .join(refresh.results.select("identifier", "succeeded"), "identifier", "left")
        .select(
            "identifier",
            "action",
            "tag",
            "root_url",
            linked_by.alias("linked_by"),
            coalesce("succeeded", lit(False)).alias("published"),
        )
    )


def reconcile_live(
    run: Run,
    snapshot: Snapshot,
    sync_settings: SyncSettings,
    doc_settings: DocSettings,
    source: Database,
    target: TrackerDatabase,
    serving_path: str | None = None,
) -> DataFrame:
    """Run the nightly pipeline against the tracker's live database, modifying only its links.

    The tracker tables are copied from ``source`` when the run starts, and the links are copied again
    after each sync writes to ``target``. The copies are stored with the run, so a restart does not
    replan. The forge, storage and documentation inputs come from the snapshot.

    Returns:
        One row per project: its project_id and identifier; the final ``n_links``; this run's
        ``n_added`` and ``n_removed``; the root_url and type of its oldest link; and its ``marker``.
    """
    live_tables = read_tracker_tables(source)
    copy_steps = [
        partial(run.store, name, "live", df) for name, df in live_tables.items()
    ]
    snapshot = snapshot.replacing(
        **dict(zip(live_tables, side_by_side(snapshot.spark, copy_steps)))
    )
    old_links = snapshot["repo_links"]
    for forge_type in (HashedForge, NamedForge):
        sync_database(run, forge_type(snapshot, sync_settings), target)
        links = run.store(
            "repo_links", forge_type.label, partial(tracker_links, source)
        )
        snapshot = snapshot.replacing(repo_links=links)

    markers = get_published_markers(
        snapshot.with_root(
            _run_doc_refresh(run, snapshot, doc_settings, serving_path).root
        )
    )
    changes = _count_link_changes(old_links, snapshot["repo_links"])
    count_columns = ["n_links", "n_added", "n_removed"]
    return (
        snapshot["tracker_projects"]
        .withColumnRenamed("id", "project_id")
        .join(get_first_link_per_project(snapshot["repo_links"]), "project_id", "left")
        .join(changes, "project_id", "left")
        .join(markers.withColumnRenamed("tag", "marker"), "identifier", "left")
        .fillna(0, count_columns)
        .select(
            "project_id", "identifier", *count_columns, "root_url", "type", "marker"
        )
    )


def _run_doc_refresh(
    run: Run, snapshot: Snapshot, doc_settings: DocSettings, serving_path: str | None
) -> DocRefresh:
    refresh = DocRefresh(run, snapshot, doc_settings)
    if serving_path:
        refresh.serve_edition(serving_path)
    else:
        refresh.finish()
    return refresh


def _count_link_changes(old_links: DataFrame, new_links: DataFrame) -> DataFrame:
    """Count added and removed links per project. Relies on the database never reusing an id."""
    old_keys = old_links.select("id", "project_id", lit(True).alias("was_there"))
    new_keys = new_links.select("id", "project_id", lit(True).alias("is_there"))
    return (
        old_keys.join(new_keys, ["id", "project_id"], "full")
        .groupBy("project_id")
        .agg(
            count_if(isnull("was_there")).alias("n_added"),
            count_if(isnull("is_there")).alias("n_removed"),
        )
    )
