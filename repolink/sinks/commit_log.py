"""Optimistic concurrency control: of the runs that start from one version, only the first commits."""

from uuid import uuid4

from pyspark.sql import SparkSession

from repolink.errors import CommitConflict
from repolink.folders import Folder


class CommitLog:
    """A log of a dataset's labeled versions, numbered from 1. Version 0 means no commits yet.

    A version is a numbered folder containing one empty file named after the label. It is staged
    and then renamed into place, which succeeds for only one writer on HDFS and mounted file systems.
    There is no lock, so a crashed run blocks no other. A store without atomic rename, such as
    S3, still rejects a stale run, but can't detect a conflict between simultaneous commits.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, path

    def head(self) -> int:
        """Return the current version number."""
        names = Folder(self._spark, self._path).names()
        return max((int(name) for name in names if name.isdecimal()), default=0)

    def begin(self, run_id: str) -> int:
        """Return the run's base version, pinned to the current version on the first call.

        A resumed run therefore continues from the version that it planned against.
        """
        start_markers = Folder(self._spark, f"{self._path}/starts/{run_id}")
        if not start_markers.names():
            start_markers.mark(str(self.head()))
        return min(map(int, start_markers.names()))

    def label(self, version: int) -> str | None:
        """Return a version's label, or None if the version doesn't exist."""
        entries = self._record(version).entries()
        # The staging folder of a writer that lost the race ends up inside the winner's folder.
        return next(
            (name for name, is_folder in entries.items() if not is_folder), None
        )

    def check_turn(self, label: str, parent_version: int) -> None:
        """Raise ``CommitConflict`` if a different label was committed on top of ``parent_version``."""
        if (next_label := self.label(parent_version + 1)) not in (None, label):
            raise CommitConflict(
                f"{label} began at version {parent_version}, but {next_label} came first"
            )

    def append(self, label: str, parent_version: int) -> int:
        """Idempotently commit a label on top of ``parent_version`` and return its version number."""
        version = parent_version + 1
        if self.label(version) is None:
            staging_folder = Folder(self._spark, f"{self._path}/draft-{uuid4().hex}")
            staging_folder.mark(label)
            staging_folder.move(self._record(version).path)
        self.check_turn(label, parent_version)
        if self.label(version) is None:
            raise OSError(f"cannot write version {version} of {self._path}")
        return version

    def _record(self, version: int) -> Folder:
        return Folder(self._spark, f"{self._path}/{version:08d}")
