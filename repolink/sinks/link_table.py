"""The workspace's link table, with optimistic concurrency control to prevent lost updates.

Each version is a full snapshot. If two runs started from the same version and both committed, the
second would restore links the first deleted, drop links it created, and reuse their ids. A version
therefore becomes visible only once it is recorded in the commit log, which rejects the second run.
"""

from pyspark.sql import DataFrame

from repolink.sinks.commit_log import CommitLog
from repolink.sinks.tables import RowSource, VersionedTable


class LinkTable:
    """Wraps a versioned table and exposes only its committed versions."""

    def __init__(self, versions: VersionedTable):
        self._versions = versions
        self._commits = CommitLog(versions.spark, f"{versions.path}/commits")

    def latest(self) -> DataFrame | None:
        """Return the current links, or None if no run has committed yet."""
        return self._version(self._commits.head())

    def at_start_of(self, run_id: str) -> DataFrame | None:
        """Return the links as of the run's first access to this table, or None."""
        return self._version(self._commits.begin(run_id))

    def check_turn(self, run_id: str, job: str) -> None:
        """Begin the run if needed, and raise ``CommitConflict`` if another run committed first."""
        self._commits.check_turn(f"{run_id}.{job}", self._parent(run_id, job))

    def commit(self, run_id: str, job: str, rows: RowSource) -> DataFrame:
        """Idempotently write and commit a job's rows as the next version, and read it back.

        Raises:
            CommitConflict: Another run committed first. Its version remains current.
        """
        self.check_turn(run_id, job)
        stored = self._versions.commit(f"{run_id}.{job}", rows)
        self._commits.append(f"{run_id}.{job}", self._parent(run_id, job))
        return stored

    def _parent(self, run_id: str, job: str) -> int:
        """Return a job's parent commit. A run's jobs are sequential, so each builds on the last."""
        commit_number = self._commits.begin(run_id)
        while True:
            next_run, _, next_job = (
                self._commits.label(commit_number + 1) or ""
            ).partition(".")
            if next_run != run_id or next_job == job:
                return commit_number
            commit_number += 1

    def _version(self, commit_number: int) -> DataFrame | None:
        label = self._commits.label(commit_number)
        return self._versions.read([label]) if label else None
