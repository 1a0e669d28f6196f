"""Versioned storage for the documentation root. A run reads and writes only the entries it changes.

``files`` gets one part per run, with a full copy of each changed entry. A part is divided into
*buckets* by a hash of the entry. ``entries`` gets one index per run: a row for every entry with its
marker, size and digest, and the part and bucket that hold it. A run plans from that index alone.

Neither is visible until the run is recorded in ``commits``. An interrupted run therefore leaves
either the old root or the new one, and a run is rejected if another has committed since it began.

Superseded copies stay in their parts. *Compaction* rewrites the live entries of the sparsest and
smallest parts, so that neither the fraction of stale files nor the part count grows over time.
Until its part is deleted, a superseded or purged copy can be found in the *history* and restored.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property
from hashlib import sha256
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    bit_xor,
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnull,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from repolink.errors import InvalidInput, InvalidSetting, check_delete_limit
from repolink.scaling import (
    anti_join,
    materialize,
    materialize_measured,
    semi_join,
    sparse_anti_join,
    sparse_semi_join,
    union_all,
)
from repolink.sinks.commit_log import CommitLog
from repolink.sinks.tables import BucketedTable, VersionedTable
from repolink.sources.published import (
    PUBLISHED_SCHEMA,
    summarize_entries,
    with_entry_columns,
)
from repolink.sources.snapshot import Snapshot

_INDEX_SCHEMA = (
    f"{PUBLISHED_SCHEMA}, digest string, is_bare boolean, part string, bucket int"
)
_FILES_SCHEMA = "identifier string, path string, content binary, part string"
_COPY_KEYS = ["identifier", "part"]
_MAX_BUCKETS = 1 << 16


class PartUsage(NamedTuple):
    """A part's live file and entry counts in one version, and its total stored file count."""

    part: str
    live_files: int
    live_entries: int
    stored_files: int


@dataclass(frozen=True)
class Compaction:
    """Thresholds that determine which parts to compact.

    Attributes:
        min_live_share: Compact a part if the fraction of its files that are live is below this.
        max_parts: Above this part count, also compact the parts with the fewest live files.
    """

    min_live_share: float = 0.5
    max_parts: int = 32

    def __post_init__(self) -> None:
        if not 0 <= self.min_live_share <= 1 or self.max_parts < 1:
            raise InvalidSetting(
                "the live share lies between 0 and 1, and a root needs a part"
            )

    def choose(self, parts: Sequence[PartUsage]) -> list[PartUsage]:
        """Select the parts whose live entries should be merged into one new part."""
        sparse_parts = [
            usage
            for usage in parts
            if usage.live_files < self.min_live_share * usage.stored_files
        ]
        dense_parts = sorted(
            set(parts) - set(sparse_parts),
            key=lambda usage: (-usage.live_files, usage.part),
        )
        is_within_limit = len(dense_parts) + bool(sparse_parts) <= self.max_parts
        return (
            sparse_parts
            if is_within_limit
            else sparse_parts + dense_parts[self.max_parts - 1 :]
        )


class RootVersion:
    """An immutable, committed version of the root.

    Attributes:
        number: The version number, starting at 1.
        doc_entries: The version's entry index.
    """

    def __init__(
        self, number: int, label: str, doc_entries: DataFrame, files: BucketedTable
    ):
        self.number = number
        self.doc_entries = doc_entries
        self._label, self._files = label, files

    @property
    def token(self) -> str:
        """A version fingerprint that is unique across roots, because Parquet file names are unique."""
        return sha256(repr(sorted(self.doc_entries.inputFiles())).encode()).hexdigest()[
            :16
        ]

    @cached_property
    def doc_files(self) -> DataFrame:
        """The path and content of every file. Few rows other than superseded copies are shuffled."""
        files = [self._files.read([self._label])]
        earlier_entries = self.doc_entries.filter(col("part") != self._label)
        # There is only one part per run, so the labels are few enough to collect.
        if self.number > 1 and (
            parts := earlier_entries.select("part").distinct().collect()
        ):
            stored_files = self._files.read([row.part for row in parts])
            superseded = anti_join(
                stored_files.select(*_COPY_KEYS).distinct(), earlier_entries, _COPY_KEYS
            )
            files.append(
                sparse_anti_join(
                    stored_files, materialize(superseded, "replaced"), _COPY_KEYS
                )
            )
        return union_all(files).select("path", "content")

    def files_of(self, entries: DataFrame) -> DataFrame:
        """Return the files of the entries with these identifiers, reading only their buckets."""
        selected = materialize(
            sparse_semi_join(self.doc_entries, entries, "identifier"), "entries"
        )
        return sparse_semi_join(
            self._buckets_of(selected), selected, _COPY_KEYS
        ).select("path", "content")

    def entry(self, identifier: str) -> DataFrame:
        """Return one entry's files from the sorted Parquet pages of one bucket, without a shuffle."""
        matches_identifier = col("identifier") == identifier
        bucket_files = self._buckets_of(self.doc_entries.filter(matches_identifier))
        return bucket_files.filter(matches_identifier).select("path", "content")

    def usage(self) -> list[PartUsage]:
        """Return the usage of each referenced part, sorted by label, without reading file content."""
        live_counts = (
            self.doc_entries.groupBy("part").agg(F.sum("n_files"), count("*")).collect()
        )
        stored_files = self._files.read([row.part for row in live_counts])
        stored_counts = dict(stored_files.groupBy("part").count().collect())
        return sorted(PartUsage(*row, stored_counts[row.part]) for row in live_counts)

    def _buckets_of(self, entries: DataFrame) -> DataFrame:
        return self._files.read_buckets(
            entries.select("part", "bucket").distinct().collect()
        )


class DocRoot:
    """All versions of a root. Parts that no retained version references may be deleted.

    Args:
        bucket_entries: Target number of entries per bucket. A bucket's entries are read together.
    """

    def __init__(self, spark: SparkSession, folder: str, bucket_entries: int = 256):
        self._spark = spark
        self._folder = folder
        self._bucket_entries = bucket_entries
        self._commits = CommitLog(spark, f"{folder}/commits")
        self._entries = VersionedTable(spark, f"{folder}/entries", _INDEX_SCHEMA)
        self._files = BucketedTable(spark, f"{folder}/files", _FILES_SCHEMA)

    def begin(self, run_id: str) -> int:
        """Return the run's base version, pinned on the first call; 0 if there were no commits."""
        return self._commits.begin(run_id)

    def check_turn(self, label: str, parent_version: int) -> None:
        """Raise ``CommitConflict`` if another run has committed on top of ``parent_version``."""
        self._commits.check_turn(label, parent_version)

    def commit(
        self,
        label: str,
        parent_version: int,
        before: Snapshot,
        changed: DataFrame,
        files: Callable[[], DataFrame],
        n_entries: int,
        originals: DataFrame | None = None,
    ) -> RootVersion:
        """Commit the version after ``parent_version``, unless it already exists under this label.

        Args:
            before: Snapshot with the previous root. If that isn't a stored root, its files are imported.
            changed: The ``identifier`` of each changed or removed entry.
            files: Returns the path and content of every file that those entries now contain.
            n_entries: Estimated number of entries written, which determines the bucket count.
            originals: If the files are copies, the identifier and ``digest`` of each source entry.

        Raises:
            CommitConflict: Another run committed first. The root stays at that run's version.
            InvalidInput: A copy's digest differs from its source's because stored files are corrupt.
        """
        n_buckets = min(
            math.ceil(max(n_entries, 1) / self._bucket_entries), _MAX_BUCKETS
        )
        bucket = pmod(xxhash64("identifier"), lit(n_buckets)).cast("int")
        location_columns = {"part": lit(label), "bucket": bucket}

        def build_files() -> DataFrame:
            new_files = with_entry_columns(files())
            if not before.stored_root:
                existing_files = with_entry_columns(before["doc_files"])
                new_files = union_all(
                    [new_files, anti_join(existing_files, changed, "identifier")]
                )
            # Rebalance so that the bucket of a very large entry is written by many tasks.
            rebalanced = new_files.withColumns(location_columns).hint(
                "rebalance", "bucket"
            )
            return rebalanced.sortWithinPartitions("bucket", "identifier")

        def build_index() -> DataFrame:
            index = summarize_entries(
                self._files.commit(label, build_files)
            ).withColumns(location_columns)
            if before.stored_root:
                unchanged_entries = anti_join(
                    before.stored_root.doc_entries, changed, "identifier"
                )
                index = union_all([index, unchanged_entries])
            return index.sortWithinPartitions("identifier")

        self.check_turn(label, parent_version)
        index = self._entries.commit(label, build_index)
        if originals is not None:
            if corrupt_entry := anti_join(
                originals, index, ["identifier", "digest"]
            ).first():
                raise InvalidInput(
                    f"the stored files of {corrupt_entry.identifier!r} are damaged"
                )
        return RootVersion(
            self._commits.append(label, parent_version), label, index, self._files
        )

    def take_in(self, run_id: str, snapshot: Snapshot) -> RootVersion:
        """Import a snapshot's documentation, unchanged, as the next version."""
        files = snapshot["doc_files"]
        n_entries = (
            with_entry_columns(files)
            .agg(approx_count_distinct("identifier"))
            .first()[0]
        )
        empty_df = with_entry_columns(files.limit(0))
        parent_version = self.begin(run_id)
        return self.commit(
            f"{run_id}.import",
            parent_version,
            snapshot,
            empty_df,
            lambda: empty_df,
            n_entries,
        )

    def compact(
        self, run_id: str, policy: Compaction = Compaction()
    ) -> list[PartUsage]:
        """Compact the parts that ``policy`` selects into a new version, and return those parts.

        Their owner may delete them once no reader uses an earlier version. Other parts are left
        untouched, and if no part qualifies, nothing is committed. An interrupted run can be rerun.

        Raises:
            CommitConflict: Another run has committed since this one began.
            InvalidInput: An entry being rewritten no longer matches its digest.
        """
        before = self.version(self.begin(run_id))
        if before is None:
            raise InvalidInput("there is no documentation root to compact")
        if selected_parts := policy.choose(before.usage()):
            entries_to_move = before.doc_entries.filter(
                col("part").isin([usage.part for usage in selected_parts])
            )
            self.commit(
                f"{run_id}.compact",
                before.number,
                Snapshot(self._spark, self._folder, before),
                entries_to_move,
                lambda: before.files_of(entries_to_move),
                sum(usage.live_entries for usage in selected_parts),
                originals=entries_to_move,
            )
        return selected_parts

    def history(self, since: int = 0) -> DataFrame:
        """Return the entry-level changes in each version after ``since``, reading only the indexes.

        Returns:
            The ``version``, the ``identifier``, its ``change`` (``added``, ``changed`` or
            ``removed``), and its ``previous_tag`` and ``tag``. Moves between parts are not reported.
        """
        head = self._commits.head()
        if not 0 <= since <= head or not head:
            raise InvalidInput(f"{self._folder} has no version {since}")
        indexes = [self._index(number) for number in range(since, head + 1)]
        return _diff_consecutive_indexes(indexes).select(
            (since + col("step")).alias("version"),
            "identifier",
            "change",
            "previous_tag",
            "tag",
        )

    def restore(
        self,
        run_id: str,
        number: int,
        entries: DataFrame | None,
        max_purge_fraction: float,
    ) -> RootVersion:
        """Commit a version that rolls the given entries back to their state in version ``number``.

        This undoes an accidental purge, including hand-written files that no build can regenerate.
        A selected entry missing from that version is removed. Only the buckets of differing entries
        are read, and their files are copied, so parts released by compaction can still be deleted.
        An interrupted run can be rerun, but a second restore needs its own run id.

        Args:
            entries: The ``identifier`` values to restore, or None for all. May be duplicated or unknown.

        Raises:
            InvalidInput: The version doesn't exist, or the required files are deleted or corrupt.
            RunRefused: More than ``max_purge_fraction`` of the current entries would be removed.
            CommitConflict: Another run has committed since this one began.
        """
        source = self.version(number)
        before = self.version(self.begin(run_id))
        if source is None or before is None:
            raise InvalidInput(
                f"{self._folder} had no version {number} when {run_id} began"
            )
        changes = _diff_consecutive_indexes([before.doc_entries, source.doc_entries])
        if entries is not None:
            changes = semi_join(changes, entries, "identifier")
        changes, metrics = materialize_measured(
            changes,
            "changes",
            copied=count("digest"),
            gone=count_if(isnull("digest")),
            # Added to the label so a different selection under this run id isn't treated as committed.
            choice=F.hex(coalesce(bit_xor(xxhash64("identifier", "digest")), lit(0))),
        )
        if metrics["gone"]:
            n_entries = before.doc_entries.count()
            check_delete_limit(
                max_purge_fraction, metrics["gone"], n_entries, "the restore"
            )
        originals = changes.dropna(subset="digest")
        return self.commit(
            f"{run_id}.restore-{metrics['choice']}",
            before.number,
            Snapshot(self._spark, self._folder, before),
            changes,
            lambda: source.files_of(originals),
            metrics["copied"],
            originals,
        )

    def version(self, number: int) -> RootVersion | None:
        """Return the committed version with this number, or None if it doesn't exist."""
        if label := self._commits.label(number):
            return RootVersion(number, label, self._entries.read([label]), self._files)
        return None

    def latest(self) -> RootVersion | None:
        """Return the current version, or None if nothing has been committed."""
        return self.version(self._commits.head())

    def _index(self, number: int) -> DataFrame:
        return self._entries.read([self._commits.label(number)] if number else [])


def _diff_consecutive_indexes(indexes: Sequence[DataFrame]) -> DataFrame:
    """Return the entries that differ between consecutive indexes, with a 1-based ``step`` per pair.

    Each row is the new state of one step and the old state of the next, so one shuffle suffices.
    """
    step = col("step")
    old = col("old")
    new = col("new")
    state = struct("digest", "tag")
    is_new = step == col("place")
    states = union_all(
        index.withColumn("place", lit(n)) for n, index in enumerate(indexes)
    )
    transitions = (
        states.withColumn("step", explode(array("place", col("place") + 1)))
        .filter(step.between(1, len(indexes) - 1))
        .groupBy(step, "identifier")
        .agg(
            F.max(when(~is_new, state)).alias("old"),
            F.max(when(is_new, state)).alias("new"),
        )
    )
    change_type = (
        when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    return transitions.filter(~old["digest"].eqNullSafe(new["digest"])).select(
        step,
        "identifier",
        change_type.alias("change"),
        old["tag"].alias("previous_tag"),
        "new.*",
    )
