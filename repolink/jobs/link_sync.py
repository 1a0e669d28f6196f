"""Synchronize the tracker's link table with a forge and with storage."""

import logging
from dataclasses import replace
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull

from repolink.errors import check_delete_limit
from repolink.jobs.workspace import Run
from repolink.operators.forges import Forge, NamedForge
from repolink.operators.links import apply_repairs, find_path_repairs
from repolink.plans import audit, guard
from repolink.plans.links import LINK_REASONS, apply_link_plan, link_stock, plan_sync
from repolink.scaling import side_by_side
from repolink.scaling.observing import MeasuredRows
from repolink.settings import SyncSettings
from repolink.sinks.database import AppliedCounts, TrackerDatabase
from repolink.sources.named_export import count_line_occurrences
from repolink.sources.snapshot import Snapshot

logger = logging.getLogger(__name__)

REPAIR = "repair"


class SyncResult(NamedTuple):
    """The stored plan of a sync and the resulting stored link table."""

    plan: DataFrame
    links: DataFrame


def store_export(run: Run, export: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Write a parsed export's valid records and quarantine its rejected lines."""
    lines = count_line_occurrences(export)
    job = NamedForge.label
    table_filters = {
        "named_repos": isnull("reason"),
        "named_rejects": isnotnull("reason"),
    }
    writes = [
        partial(run.store, table, job, lines.filter(condition))
        for table, condition in table_filters.items()
    ]
    return tuple(side_by_side(export.sparkSession, writes))


def store_sync_plan(run: Run, forge: Forge) -> MeasuredRows:
    """Write a dry-run plan, counted by reason. ``sync_links`` with the same run id applies it as is."""
    # The delete limit isn't pinned, so a rejected plan can be reviewed and rerun with a higher one.
    run.pin(forge.label, forge.snapshot, replace(forge.settings, max_delete_fraction=1))
    metrics = guard.build_count_metrics("reason", LINK_REASONS)
    return run.store_measured(
        "link_plans", forge.label, lambda: plan_sync(forge), metrics
    )


def get_validated_plan(run: Run, forge: Forge) -> tuple[DataFrame, int]:
    """Return the run's stored plan and the maximum link id, after checking the delete limit.

    Raises:
        InvalidInput: An input is unreadable or malformed.
        RunRefused: The plan deletes too large a fraction of the links. It remains stored.
    """
    if isinstance(forge, NamedForge):
        records, _ = store_export(run, forge.export)
        forge = NamedForge(forge.snapshot, forge.settings, records)
    links = forge.snapshot["repo_links"]
    job = f"the {forge.label} sync"
    steps = [partial(store_sync_plan, run, forge), partial(link_stock, links)]
    (plan, counts), (n_links, max_id) = side_by_side(links.sparkSession, steps)
    n_deleted = counts["broken"] + counts["mislinked"]
    check_delete_limit(forge.settings.max_delete_fraction, n_deleted, n_links, job)
    logger.info("run %s, %s: %s", run.id, job, counts)
    return plan, max_id


def sync_links(run: Run, forge: Forge) -> SyncResult:
    """Apply the validated plan by writing the next version of the workspace's link table.

    Raises:
        CommitConflict: Another run has changed the link table since this one started.
    """
    table = run.workspace.links
    table.check_turn(run.id, forge.label)
    (plan, max_id), old_links = (
        get_validated_plan(run, forge),
        forge.snapshot["repo_links"],
    )
    new_links = table.commit(
        run.id, forge.label, lambda: apply_link_plan(old_links, plan, max_id)
    )
    run.log(forge.label, audit.build_link_entries(plan))
    return SyncResult(plan, new_links)


def sync_current_links(
    run: Run,
    snapshot: Snapshot,
    forge_type: type[Forge],
    settings: SyncSettings,
    max_attempts: int = 3,
) -> SyncResult:
    """Sync the latest committed link table, retrying with a new plan on commit conflicts."""

    def sync_once(attempt: Run) -> SyncResult:
        return sync_links(
            attempt, forge_type(attempt.carry_over_links(snapshot), settings)
        )

    return run.until_committed(sync_once, max_attempts)


def sync_database(run: Run, forge: Forge, database: TrackerDatabase) -> AppliedCounts:
    """Apply the validated plan to the tracker's live database."""
    plan, _ = get_validated_plan(run, forge)
    # Skip a plan that was already applied: replaying it could restore links a later sync deleted.
    if run.workspace.log.has(run.label(forge.label)):
        return AppliedCounts(deleted=0, inserted=0)
    applied_counts = database.apply(plan)
    logger.info(
        "run %s, %s sync, in the database: %s", run.id, forge.label, applied_counts
    )
    run.log(forge.label, audit.build_link_entries(plan))
    return applied_counts


def repair_links(run: Run, snapshot: Snapshot) -> SyncResult:
    """Repair each link with one broken path by setting both path columns to its valid path.

    The syncs keep such links, but the documentation refresh reads only root_url. The repairs,
    including the old paths, are written first, then the next version of the workspace's link table.
    """
    snapshot.require("repo_links", "storage_dirs")
    run.pin(REPAIR, snapshot, settings=None)
    run.workspace.links.check_turn(run.id, REPAIR)
    old_links = snapshot["repo_links"].withColumn("old_id", col("id"))
    repairs = run.store(
        "link_repairs", REPAIR, find_path_repairs(old_links, snapshot["storage_dirs"])
    )
    new_links = run.workspace.links.commit(
        run.id, REPAIR, apply_repairs(old_links, repairs)
    )
    run.log(REPAIR, audit.build_repair_entries(repairs))
    return SyncResult(repairs, new_links)
