"""Predefined trial runs of the jobs against a snapshot folder.

A trial run writes the same outputs as a real run, but to a scratch workspace. Since it cannot
affect real data, the delete limits for links and entries are disabled by default.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, sha2

from repolink.jobs.doc_refresh import DocRefresh
from repolink.jobs.link_sync import repair_links, sync_links
from repolink.jobs.nightly import reconcile
from repolink.jobs.workspace import Run
from repolink.operators.forges import HashedForge, NamedForge
from repolink.plans.docs import build_orders
from repolink.plans.publishing import build_results
from repolink.scaling import materialize, scratch_path, skew_join, with_match_flag
from repolink.settings import STANDARD_DOCS, STANDARD_SYNC, DocSettings, SyncSettings
from repolink.sinks.doc_root import Compaction
from repolink.sinks.editions import ServingFolder
from repolink.sources.published import with_entry_columns
from repolink.sources.snapshot import Snapshot

TRIAL_SYNC = replace(STANDARD_SYNC, max_delete_fraction=1.0)
TRIAL_DOCS = replace(STANDARD_DOCS, max_purge_fraction=1.0)


def hashed_forge_sync(
    spark: SparkSession, folder: str, sync_settings: SyncSettings = TRIAL_SYNC
) -> DataFrame:
    """Sync with the hashed forge and return the resulting link table."""
    return sync_links(
        Run.trial(spark), HashedForge(Snapshot(spark, folder), sync_settings)
    ).links


def named_forge_sync(
    spark: SparkSession, folder: str, sync_settings: SyncSettings = TRIAL_SYNC
) -> DataFrame:
    """Sync with the named forge and return the resulting link table."""
    return sync_links(
        Run.trial(spark), NamedForge(Snapshot(spark, folder), sync_settings)
    ).links


def repair_link_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Repair links with one broken path and return the link table with what was replaced."""
    repairs, links = repair_links(Run.trial(spark), Snapshot(spark, folder))
    return links.join(repairs, "id", "left").drop("old_id", "live_path")


def doc_refresh(
    spark: SparkSession, folder: str, doc_settings: DocSettings = TRIAL_DOCS
) -> DataFrame:
    """Purge orphans, publish all pending releases and return the documentation root's files."""
    return _create_trial_refresh(spark, folder, doc_settings).publish()


def serve_site_versions(
    spark: SparkSession, folder: str, doc_settings: DocSettings = TRIAL_DOCS
) -> DataFrame:
    """Return the files served before a refresh (edition 1) and after it (edition 2).

    Both editions are read back at the end. ``written_in`` shows which sites edition 2 reused.
    """
    serving_folder, old_edition, new_edition = _publish_before_and_after(
        spark, folder, doc_settings
    )
    content_stats = {
        "n_bytes": length("content").cast("bigint"),
        "sha256": sha2("content", 256),
    }
    return (
        serving_folder.read(old_edition, new_edition)
        .withColumns(content_stats)
        .drop("content")
    )


def reload_changed_pages(
    spark: SparkSession, folder: str, doc_settings: DocSettings = TRIAL_DOCS
) -> DataFrame:
    """Return the paths a cache must invalidate after a refresh, refetched through the new routes.

    Each row has the ``change``, the current response ``status`` and the content's ``sha256``.
    """
    serving_folder, old_edition, new_edition = _publish_before_and_after(
        spark, folder, doc_settings
    )
    changes = materialize(serving_folder.changes(old_edition, new_edition), "changes")
    responses = serving_folder.fetch(changes, new_edition).withColumn(
        "sha256", sha2("content", 256)
    )
    return changes.join(responses.drop("content"), "path")


def compact_doc_root(
    spark: SparkSession, folder: str, doc_settings: DocSettings = TRIAL_DOCS
) -> DataFrame:
    """Refresh the stored root, then compact every part that contains superseded data.

    Returns every file, with a ``moved`` flag showing whether compaction rewrote it to a new part.
    """
    run = Run.trial(spark)
    snapshot = Snapshot(spark, folder)
    root = run.workspace.docs
    root.take_in("before", snapshot)
    refreshed_root = DocRefresh(run, run.carry_over(snapshot), doc_settings).finish()
    compacted_parts = [
        usage.part for usage in root.compact("after", Compaction(min_live_share=1))
    ]
    moved_flags = refreshed_root.doc_entries.select(
        "identifier", col("part").isin(compacted_parts).alias("moved")
    )
    files = skew_join(
        with_entry_columns(root.latest().doc_files), moved_flags, "identifier"
    )
    return files.select("path", "content", "moved")


def restore_purged_docs(
    spark: SparkSession, folder: str, doc_settings: DocSettings = TRIAL_DOCS
) -> DataFrame:
    """Refresh the stored root, then roll back the purges while keeping the newly built sites.

    Returns every file, with a ``restored`` flag for its entry derived from the root's history.
    """
    run = Run.trial(spark)
    snapshot = Snapshot(spark, folder)
    root = run.workspace.docs
    initial_version = root.take_in("before", snapshot).number
    refreshed_version = (
        DocRefresh(run, run.carry_over(snapshot), doc_settings).finish().number
    )
    purged = root.history(since=initial_version).filter(col("change") == "removed")
    files = with_entry_columns(
        root.restore(
            "undo", initial_version, purged, doc_settings.max_purge_fraction
        ).doc_files
    )
    flagged = with_match_flag(
        files, root.history(since=refreshed_version), "identifier", "restored"
    )
    return flagged.select("path", "content", "restored")


def prepare_docs(
    spark: SparkSession, folder: str, doc_settings: DocSettings = TRIAL_DOCS
) -> DataFrame:
    """Return the transcoded and edited work tree of every project with a pending build."""
    refresh = _create_trial_refresh(spark, folder, doc_settings)
    refresh.report_unconverted()
    return refresh.work_trees.select("identifier", "tag", "origin", "path", "content")


def commit_markers(
    spark: SparkSession, folder: str, doc_settings: DocSettings = TRIAL_DOCS
) -> DataFrame:
    """Return the marker table after a refresh. Only successful builds update their marker."""
    refresh = _create_trial_refresh(spark, folder, doc_settings)
    files = refresh.snapshot["repo_files"]
    return refresh.commit_markers(
        build_results(build_orders(refresh.plan, files), files)
    )


def purge_orphan_docs(
    spark: SparkSession, folder: str, doc_settings: DocSettings = TRIAL_DOCS
) -> DataFrame:
    """Purge orphaned documentation entries and return them with the reason and space freed."""
    return _create_trial_refresh(spark, folder, doc_settings).purge_only()


def requeue_unfinished_sites(
    spark: SparkSession, folder: str, doc_settings: DocSettings = TRIAL_DOCS
) -> DataFrame:
    """Requeue and return the sites marked as up to date whose build never finished."""
    return _create_trial_refresh(spark, folder, doc_settings).requeue_unfinished()


def nightly_reconcile(
    spark: SparkSession,
    folder: str,
    sync_settings: SyncSettings = TRIAL_SYNC,
    doc_settings: DocSettings = TRIAL_DOCS,
) -> DataFrame:
    """Run all three nightly jobs and return each project's documentation outcome."""
    return reconcile(
        Run.trial(spark), Snapshot(spark, folder), sync_settings, doc_settings
    )


def _create_trial_refresh(
    spark: SparkSession, folder: str, doc_settings: DocSettings
) -> DocRefresh:
    return DocRefresh(Run.trial(spark), Snapshot(spark, folder), doc_settings)


def _publish_before_and_after(
    spark: SparkSession, folder: str, doc_settings: DocSettings
) -> tuple[ServingFolder, int, int]:
    """Publish before and after a refresh; return the serving folder and both edition numbers."""
    run = Run.trial(spark)
    snapshot = Snapshot(spark, folder)
    serving_path = scratch_path(spark, "sites")
    run.workspace.docs.take_in("before", snapshot)
    serving_folder = ServingFolder(spark, serving_path)
    old_edition = serving_folder.publish(
        run.workspace.docs, doc_settings.max_purge_fraction
    )
    return (
        serving_folder,
        old_edition,
        DocRefresh(run, run.carry_over(snapshot), doc_settings).serve_edition(
            serving_path
        ),
    )
