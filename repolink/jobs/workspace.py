"""Storage for job plans, results and the audit log."""

import logging
import re
from collections.abc import Callable
from dataclasses import dataclass
from hashlib import sha256
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from repolink.errors import CommitConflict, InvalidSetting
from repolink.folders import Folder
from repolink.learning import charsets, letters, suggestions
from repolink.plans.audit import AUDIT_LOG_SCHEMA
from repolink.plans.docs import (
    BUILD_ORDERS_SCHEMA,
    DOC_PLAN_SCHEMA,
    MANIFEST_ORDERS_SCHEMA,
)
from repolink.plans.links import LINK_PLAN_SCHEMA
from repolink.plans.publishing import (
    BUILD_RESULTS_SCHEMA,
    MARKERS_SCHEMA,
    REQUEUED_SCHEMA,
)
from repolink.plans.work_trees import WORK_TREES_SCHEMA
from repolink.scaling import scratch_path
from repolink.scaling.observing import MeasuredRows, Metrics
from repolink.sinks.doc_root import DocRoot
from repolink.sinks.link_table import LinkTable
from repolink.sinks.tables import AppendTable, RowSource, VersionedTable
from repolink.sources.databases import TRACKER_TABLES
from repolink.sources.published import PUBLISHED_SCHEMA
from repolink.sources.schemas import SCHEMAS
from repolink.sources.snapshot import Snapshot

logger = logging.getLogger(__name__)

TABLE_SCHEMAS = {
    # Sync jobs: the parsed export, its quarantined rows, the plans and the resulting links.
    "named_repos": (
        "line string, copies bigint, name string, path string, type string, email string"
    ),
    "named_rejects": "line string, copies bigint, reason string",
    "link_plans": LINK_PLAN_SCHEMA,
    "link_repairs": "id bigint, repaired string, old_path string, live_path string",
    "links": (
        "id bigint, old_id bigint, project_id bigint, url string, root_url string, type string, "
        "path_encoding string, is_default boolean"
    ),
    # Tracker tables before and after a run against the live database.
    **{name: SCHEMAS[name] for name in TRACKER_TABLES},
    # Documentation refresh outputs, in write order.
    "old_markers": "identifier string, tag string",
    "doc_plans": DOC_PLAN_SCHEMA,
    "due_files": "root_url string, tag string, origin string, path string, content binary",
    "build_orders": BUILD_ORDERS_SCHEMA,
    "letter_counts": letters.COUNTS_SCHEMA,
    "manifest_orders": MANIFEST_ORDERS_SCHEMA,
    "work_trees": WORK_TREES_SCHEMA,
    "unconverted_files": "root_url string, tag string, path string, problem string",
    "build_results": BUILD_RESULTS_SCHEMA,
    "markers": MARKERS_SCHEMA,
    "outcome_counts": "run_id string, outcome string, n bigint",
    # Outputs of standalone steps.
    "published": PUBLISHED_SCHEMA,
    "requeued": REQUEUED_SCHEMA,
    "served_files": "path string, change string, reason string",
    "edited_files": (
        "root_url string, tag string, path string, text string, n_blocks bigint, n_edits bigint"
    ),
    "release_history": (
        "root_url string, tag string, valid_from date, valid_to date, n_passed_over bigint"
    ),
    "purges": "identifier string, cause string, n_files bigint, n_bytes bigint",
    "violations": "rule string, subject_id bigint",
    "linked_tags": "root_url string, tag string, is_release boolean",
    "text_files": (
        "root_url string, tag string, path string, encoding string, text string, problem string"
    ),
    "wide_files": (
        "root_url string, tag string, path string, encoding string, has_mark boolean, text string"
    ),
    # The two models, each with its evaluation metrics and predictions.
    "charset_model": charsets.MODEL_SCHEMA,
    "charset_accuracy": "charset string, n_files bigint, accuracy double",
    "legacy_texts": (
        "root_url string, tag string, path string, held_out boolean, charset string, text string, "
        "label string"
    ),
    "suggestion_model": suggestions.MODEL,
    "suggestion_hit_rates": "method string, n_repos bigint, hit_rate double",
    "suggestions": "repo_id bigint, held_out boolean, project_id bigint, score double",
}


@dataclass(frozen=True)
class Workspace:
    """A folder with one versioned table per entry of ``TABLE_SCHEMAS``, plus the audit log.

    Attributes:
        doc_root: Location of the documentation root. Defaults to a path inside ``folder``.
    """

    spark: SparkSession
    folder: str
    doc_root: str | None = None

    def table(self, name: str) -> VersionedTable:
        """Return the workspace table with the given name."""
        return VersionedTable(self.spark, f"{self.folder}/{name}", TABLE_SCHEMAS[name])

    @property
    def links(self) -> LinkTable:
        """The committed versions of the link table."""
        return LinkTable(self.table("links"))

    @property
    def docs(self) -> DocRoot:
        """The versioned documentation root."""
        return DocRoot(self.spark, self.doc_root or f"{self.folder}/doc_root")

    @property
    def log(self) -> AppendTable:
        """The append-only audit log of decisions from all runs."""
        return AppendTable(self.spark, f"{self.folder}/audit_log", AUDIT_LOG_SCHEMA)


@dataclass(frozen=True)
class Run:
    """One scheduled run on one snapshot.

    Every step checkpoints its result under the run id. Restarting a job with the same id skips
    completed steps and gives the same result as an uninterrupted run. New inputs need a new id.
    """

    workspace: Workspace
    id: str

    def __post_init__(self) -> None:
        if not re.fullmatch(r"[A-Za-z0-9_-]+", self.id):
            raise InvalidSetting(
                f"a run id may hold letters, digits, '_' and '-': {self.id!r}"
            )

    @classmethod
    def trial(cls, spark: SparkSession) -> "Run":
        """Create a run in a new scratch workspace that lasts as long as the Spark application."""
        return cls(Workspace(spark, scratch_path(spark, "workspace")), "trial")

    def pin(self, job_name: str, snapshot: Snapshot, settings: object) -> None:
        """Pin a job to its input fingerprint, so a stored plan is never applied to other inputs."""
        link_files = sorted(snapshot["repo_links"].inputFiles())
        root_version = snapshot.stored_root and snapshot.stored_root.number
        inputs = repr((snapshot.folder, link_files, root_version, settings))
        fingerprint = sha256(inputs.encode()).hexdigest()
        fingerprint_folder = Folder(
            self.workspace.spark, f"{self.workspace.folder}/runs/{self.id}.{job_name}"
        )
        if fingerprint_folder.names() not in ([], [fingerprint]):
            raise InvalidSetting(
                f"run {self.id} began with other inputs or settings; use a new id"
            )
        fingerprint_folder.mark(fingerprint)

    def label(self, job_name: str) -> str:
        """Return the commit label for a job's outputs in this run."""
        return f"{self.id}.{job_name}"

    def store(self, table_name: str, job_name: str, rows: RowSource) -> DataFrame:
        """Commit a job's version of a table, unless this run already has, and read it back."""
        return self.workspace.table(table_name).commit(self.label(job_name), rows)

    def store_measured(
        self, table_name: str, job_name: str, rows: RowSource, metrics: Metrics
    ) -> MeasuredRows:
        """Like ``store``, but also collect metrics during the write."""
        return self.workspace.table(table_name).commit_measured(
            self.label(job_name), rows, metrics
        )

    def log(self, job_name: str, entries: DataFrame) -> None:
        """Append a job's entries to the audit log, unless this run already has."""
        audit_entries = entries.withColumns(
            {"run_id": lit(self.id), "job": lit(job_name)}
        )
        self.workspace.log.append(self.label(job_name), audit_entries)

    def carry_over_links(self, snapshot: Snapshot) -> Snapshot:
        """Return the snapshot with the workspace's links as of the start of this run, if any."""
        links = self.workspace.links.at_start_of(self.id)
        return (
            snapshot
            if links is None
            else snapshot.replacing(repo_links=links.drop("old_id"))
        )

    def carry_over(self, snapshot: Snapshot) -> Snapshot:
        """Return the snapshot with the links and documentation root as of the start of this run."""
        docs = self.workspace.docs
        return self.carry_over_links(snapshot).with_root(
            docs.version(docs.begin(self.id))
        )

    def until_committed[T](self, job_fn: Callable[["Run"], T], max_attempts: int) -> T:
        """Execute a job in this run, retrying under a new run id on each commit conflict.

        After a restart, attempts that already conflicted fail again before doing any work, and
        the last attempt is resumed.

        Raises:
            CommitConflict: Every attempt conflicted with a concurrent commit.
        """
        current_run = self
        for attempt in count(1):
            try:
                return job_fn(current_run)
            except CommitConflict as conflict:
                if attempt >= max_attempts:
                    raise
                logger.warning("%s; starting anew", conflict)
                current_run = Run(self.workspace, f"{self.id}-attempt-{attempt + 1}")
