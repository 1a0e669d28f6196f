"""Keep the published documentation up to date with each project's latest release."""

import logging
from collections.abc import Callable
from dataclasses import replace
from functools import cached_property
from hashlib import sha256

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct

from repolink.errors import check_delete_limit
from repolink.folders import Folder, qualify_path
from repolink.jobs.training import train_letter_model
from repolink.jobs.workspace import Run
from repolink.operators.files import (
    TREE_KEYS,
    conversion_failure_reason,
    convert_wide_files_to_utf8,
)
from repolink.operators.rules import validate_rules
from repolink.operators.targets import find_orphan_docs
from repolink.plans import audit, guard, publishing
from repolink.plans.docs import (
    DOC_ACTIONS,
    PURGE,
    build_orders,
    get_pending_builds,
    manifest_orders,
    plan_refresh,
    get_entries_to_purge,
)
from repolink.plans.work_trees import prepare_work_trees
from repolink.scaling import materialize, semi_join, side_by_side
from repolink.scaling.observing import MeasuredRows
from repolink.settings import DocSettings
from repolink.sinks.doc_root import RootVersion
from repolink.sinks.editions import ServingFolder
from repolink.sinks.storage import update_files
from repolink.sinks.tables import RowSource
from repolink.sources.published import (
    MARKER_FILE,
    get_all_entries,
    get_entry_files,
    get_published_entries,
    get_published_markers,
)
from repolink.sources.snapshot import Snapshot
from repolink.sources.storage import scan_files

logger = logging.getLogger(__name__)

REQUEUE = "requeue"


class DocRefresh:
    """The steps of a refresh. Each property writes its table once, after its dependencies.

    ``plan`` is a dry run, and ``work_trees`` stops after the text transformations. ``root`` is the
    only property that changes what is published. Row counts are collected during the writes, so the
    delete limit check triggers no Spark job unless the run is resumed.
    """

    def __init__(self, run: Run, snapshot: Snapshot, settings: DocSettings):
        self.run = run
        self.snapshot = snapshot
        self.settings = settings
        validate_rules(snapshot.spark, settings.script)
        run.pin(audit.DOCS_JOB, snapshot, replace(settings, max_purge_fraction=1))
        self._docs = run.workspace.docs
        root = snapshot.stored_root
        self._parent = root.number if root else self._docs.begin(run.id)

    @property
    def published(self) -> DataFrame:
        """The root's entries and markers before this run."""
        return self._published.rows

    @property
    def plan(self) -> DataFrame:
        """The planned action for every target and every published entry."""
        return self._plan.rows

    @cached_property
    def files(self) -> DataFrame:
        """The source files. With ``tree_locations``, only trees with a pending build are read."""
        locations = self.snapshot.optional("tree_locations")
        if locations is None:
            return self.snapshot["repo_files"]
        pending_locations = semi_join(
            locations, get_pending_builds(self.plan), TREE_KEYS
        )
        return self._store(
            "due_files", lambda: scan_files(pending_locations.distinct())
        )

    @cached_property
    def orders(self) -> DataFrame:
        """One build order per project with a pending build."""
        return self._store("build_orders", lambda: build_orders(self.plan, self.files))

    @cached_property
    def manifest_orders(self) -> DataFrame:
        """The arguments for each pending manifest build."""
        charsets = self.settings.fallback_charsets
        return self._store(
            "manifest_orders",
            lambda: manifest_orders(self.orders, self._sources, charsets),
        )

    @cached_property
    def work_trees(self) -> DataFrame:
        """The transformed source trees of the projects to build."""
        return self._store(
            "work_trees",
            lambda: prepare_work_trees(self.orders, self._sources, self.settings),
        )

    @property
    def results(self) -> DataFrame:
        """The success status of each build order."""
        return self._results.rows

    @cached_property
    def root(self) -> RootVersion:
        """The new documentation root, committed if the delete limit and conflict checks pass.

        Sites and their marker files are committed in one version, so they become visible atomically.
        """
        self._docs.check_turn(self.run.label(audit.DOCS_JOB), self._parent)
        self._check_purges(self._plan.values[PURGE])
        logger.info("run %s, documentation: %s", self.run.id, self._plan.values)
        # Evaluate the shared dependencies first so that two threads don't write the same tables.
        _ = self.orders, self._sources
        steps = [lambda: self._results, lambda: self.manifest_orders]
        (results, counts), _ = side_by_side(self.snapshot.spark, steps)

        def build_new_files() -> DataFrame:
            existing_files = publishing.get_files_to_merge(
                self.snapshot, get_entries_to_purge(self.plan), results
            )
            return publishing.publish_docs(
                existing_files, results, self.work_trees, counts["nested"] > 0
            )

        return self._commit_root(
            audit.DOCS_JOB, self._changed_entries, build_new_files, counts["built"]
        )

    def report_unconverted(self) -> DataFrame:
        """Write a report of the work tree files that failed conversion, with the reasons."""
        problems = self.work_trees.select(
            *TREE_KEYS, "path", conversion_failure_reason().alias("problem")
        )
        return self._store(
            "unconverted_files", problems.dropna(subset="problem").distinct()
        )

    def work_tree(self, identifier: str) -> DataFrame:
        """Return one project's work tree. Parquet statistics let the scan skip unrelated pages."""
        return self.work_trees.filter(col("identifier") == identifier)

    def finish(self) -> RootVersion:
        """Run the full refresh: commit the new root, then write its reports and audit log.

        Raises:
            InvalidInput: An input is unreadable or malformed.
            RunRefused: The plan purges too large a fraction of the entries. It remains stored.
            CommitConflict: Another run has changed the root since this one started.
        """
        root = self.root
        audit_entries = audit.doc_entries(self.plan).unionByName(
            audit.build_failure_entries(self.results)
        )
        report_steps = [
            lambda: self.commit_markers(self.results),
            self.report_unconverted,
            self._report_counts,
            lambda: self.run.log(audit.DOCS_JOB, audit_entries),
        ]
        side_by_side(self.snapshot.spark, report_steps)
        return root

    def publish(self) -> DataFrame:
        """Run ``finish`` and return all files in the new documentation root."""
        return self.finish().doc_files

    def outcomes(self) -> DataFrame:
        """Return each identifier that was purged, built or failed to build, with its current entry."""
        current_entries = get_published_entries(self.snapshot.with_root(self.root))
        return publishing.get_run_outcomes(self.plan, self.results, current_entries)

    def serve_edition(self, folder: str) -> int:
        """Run ``finish``, publish the root as the folder's current edition, and return its number."""
        self.finish()
        serving_folder = ServingFolder(self.snapshot.spark, folder)
        return serving_folder.publish(self._docs, self.settings.max_purge_fraction)

    def serve(self, folder: str) -> DataFrame:
        """Run ``finish``, then incrementally update a serving folder in place.

        The workspace tracks the last version fully written to the folder, so changes that an
        earlier run left unwritten are also applied. Unchanged entries are not touched.

        Returns the stored ``update_files`` report for the changed entries.
        """
        spark = self.snapshot.spark
        stored_root = self.snapshot.stored_root
        folder_hash = sha256(qualify_path(spark, folder).encode()).hexdigest()
        served_versions = Folder(
            spark, f"{self.run.workspace.folder}/served_versions/{folder_hash}"
        )
        base_version = stored_root.number if stored_root else 0
        last_served_version = max(
            map(int, served_versions.names()), default=base_version
        )
        served_versions.mark(str(last_served_version))
        before = self.snapshot.with_root(self._docs.version(last_served_version))
        after = self.snapshot.with_root(self.finish())

        def apply_changes() -> DataFrame:
            entries = self._changed_entries
            if last_served_version != base_version:
                entries = publishing.find_changed_entries(
                    get_all_entries(before), get_all_entries(after)
                )
            entries = materialize(entries, "entries")
            return update_files(
                get_entry_files(before, entries),
                get_entry_files(after, entries),
                folder,
            )

        blocked_count = count_if(col("reason").isin("in_the_way", "held_back"))
        report, counts = self._store_measured(
            "served_files", apply_changes, blocked=blocked_count
        )
        if not counts["blocked"]:
            served_versions.mark(str(self.root.number))
        return report

    def commit_markers(self, results: DataFrame) -> DataFrame:
        """Write the marker table with successful builds upserted and purged entries dropped.

        Raises:
            CommitConflict: Another run has updated the markers since this one read them.
        """
        self._docs.check_turn(self.run.label(audit.DOCS_JOB), self._parent)
        merged = publishing.commit_markers(
            self.published, get_entries_to_purge(self.plan), results
        )
        return self._store("markers", merged)

    def purge_only(self) -> DataFrame:
        """Purge orphaned entries without building anything, and return them with the space freed."""
        projects = self.snapshot["tracker_projects"]
        links = self.snapshot["repo_links"]
        entries = get_published_entries(self.snapshot)
        orphans = find_orphan_docs(entries, projects, links, self.settings.module)
        orphans, counts = self.run.store_measured(
            "purges", PURGE, orphans, {"n": count("*")}
        )
        self._check_purges(counts["n"])
        empty_df = self.snapshot.spark.createDataFrame(
            [], "path string, content binary"
        ).limit(0)
        self._commit_root(PURGE, orphans, lambda: empty_df, 0)
        plan = orphans.withColumns(
            {"action": lit(PURGE), "tag": lit(None).cast("string")}
        )
        self.run.log(PURGE, audit.doc_entries(plan))
        return orphans

    def requeue_unfinished(self) -> DataFrame:
        """Return the sites whose build never finished, and drop their markers to force a rebuild.

        Legacy tools wrote the marker before building, so their failures are otherwise never retried.
        """
        files = self.snapshot["doc_files"]
        file_times = self.snapshot["doc_file_times"]
        sites = publishing.find_unfinished_sites(self.plan, files, file_times)
        sites, counts = self.run.store_measured(
            "requeued", REQUEUE, sites, {"n": count("*")}
        )

        def get_non_marker_files() -> DataFrame:
            return get_entry_files(self.snapshot, sites).filter(
                col("inner_path") != MARKER_FILE
            )

        self._commit_root(REQUEUE, sites, get_non_marker_files, counts["n"])
        return sites

    @cached_property
    def _published(self) -> MeasuredRows:
        return self._store_measured(
            "old_markers", lambda: get_published_markers(self.snapshot), n=count("*")
        )

    @cached_property
    def _plan(self) -> MeasuredRows:
        return self._store_measured(
            "doc_plans",
            lambda: plan_refresh(self.snapshot, self.settings, self.published),
            **guard.build_count_metrics("action", DOC_ACTIONS),
        )

    @cached_property
    def _results(self) -> MeasuredRows:
        succeeded = col("succeeded")
        return self._store_measured(
            "build_results",
            lambda: publishing.build_results(self.orders, self.work_trees),
            built=count_if(succeeded),
            failed=count_if(~succeeded),
            nested=count_if(succeeded & publishing.is_nested()),
        )

    @cached_property
    def _sources(self) -> DataFrame:
        files = (
            convert_wide_files_to_utf8(self.files)
            if self.settings.decode_wide
            else self.files
        )
        if not self.settings.infer_charsets:
            return files
        return train_letter_model(
            self.run, self.files, self.settings.fallback_charsets
        ).recode(files)

    @property
    def _changed_entries(self) -> DataFrame:
        return get_entries_to_purge(self.plan).union(
            publishing.get_rebuilt_entries(self.results)
        )

    def _commit_root(
        self,
        job: str,
        changed: DataFrame,
        files: Callable[[], DataFrame],
        n_entries: int,
    ) -> RootVersion:
        if not self.snapshot.stored_root:
            n_entries += self._published.values["n"]
        label = self.run.label(job)
        return self._docs.commit(
            label, self._parent, self.snapshot, changed, files, n_entries
        )

    def _check_purges(self, n_purged: int) -> None:
        limit = self.settings.max_purge_fraction
        n_entries = self._published.values["n"]
        check_delete_limit(limit, n_purged, n_entries, "the documentation refresh")

    def _report_counts(self) -> DataFrame:
        counts = {"purged": self._plan.values[PURGE], **self._results.values}
        rows = [
            struct(lit(self.run.id), lit(outcome), lit(counts[outcome]).cast("bigint"))
            for outcome in ("purged", "built", "failed")
        ]
        counts_df = self.snapshot.spark.range(1, numPartitions=1).select(
            inline(array(*rows))
        )
        return self._store("outcome_counts", counts_df.toDF("run_id", "outcome", "n"))

    def _store(self, table: str, rows: RowSource) -> DataFrame:
        return self.run.store(table, audit.DOCS_JOB, rows)

    def _store_measured(
        self, table: str, rows: RowSource, **metrics: Column
    ) -> MeasuredRows:
        return self.run.store_measured(table, audit.DOCS_JOB, rows, metrics)
