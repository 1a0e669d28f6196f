"""Publish the documentation root as immutable files behind a single routing manifest.

Each *version* of an entry is stored in its own directory under ``versions``. An *edition* is a
``routes`` table that maps each entry to one version; the latest edition in ``commits`` is current.
An edition is committed only after all its files are written, so readers switch over atomically.
Replaced pages and purged entries then become unreachable, although no file is deleted.

Versions are content-addressed by the digest of their files, so the folder can be audited without
the root, and an earlier edition can be restored without rewriting any files.
"""

from collections.abc import Iterator, Sequence
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileType
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    left,
    lit,
    octet_length,
    when,
)

from repolink.errors import InvalidInput, InvalidSetting, check_delete_limit
from repolink.folders import Folder, open_store, qualify_path
from repolink.functions.paths import is_valid_fs_path, is_normalized_relative_path
from repolink.scaling import (
    materialize,
    materialize_counted,
    materialize_measured,
    semi_join,
    ship_package,
    side_by_side,
    skew_join,
    union_all,
    with_match_flag,
)
from repolink.sinks.commit_log import CommitLog
from repolink.sinks.doc_root import DocRoot, RootVersion
from repolink.sinks.storage import MountWriter, with_skip_reason, write_file
from repolink.sinks.tables import VersionedTable
from repolink.sources.published import (
    file_hash,
    files_digest,
    summarize_entries,
    with_entry_columns,
)
from repolink.sources.storage import fetch_files, probe_dirs, scan_files

# `digest` covers all of an entry's files in the root; `version` covers only the servable ones.
_ROUTES_SCHEMA = "identifier string, digest string, version string, written_in int"
_UNSERVABLE_SCHEMA = "identifier string, path string, reason string"
_HEALTHY_STATE = "sound"


class ServingFolder:
    """Manages the editions in a folder accessible to both the executors and the web server.

    Args:
        max_path_bytes: Longer paths are skipped as ``too_long``. Paths must stay within the file
            system's limit once prefixed with the version directory.
    """

    def __init__(self, spark: SparkSession, folder: str, max_path_bytes: int = 3500):
        self._spark = spark
        self._address = qualify_path(spark, folder)
        self._max_path_bytes = max_path_bytes
        self._commits = CommitLog(spark, f"{folder}/commits")
        self._routes = VersionedTable(spark, f"{folder}/routes", _ROUTES_SCHEMA)
        self._unservable = VersionedTable(
            spark, f"{folder}/unservable", _UNSERVABLE_SCHEMA
        )

    def current(self) -> int:
        """Return the current edition number, or 0 if nothing has been published."""
        return self._commits.head()

    def routes(self, edition: int) -> DataFrame:
        """Return each served ``identifier`` with its version's ``location`` and ``written_in``."""
        return self._versions(edition).drop("version")

    def unservable(self, edition: int) -> DataFrame:
        """Return each ``path`` excluded from an edition, with the ``reason``."""
        return self._read(self._unservable, edition).drop("identifier")

    def read(self, *editions: int) -> DataFrame:
        """Return the edition, path, written_in and content of each file in the given editions."""
        routes = union_all(
            self.routes(n).withColumn("edition", lit(n)) for n in editions
        )
        edition_list = collect_list("edition").alias("editions")
        files = scan_files(routes.groupBy("location", "written_in").agg(edition_list))
        return files.select(
            explode("editions").alias("edition"), "path", "written_in", "content"
        )

    def fetch(self, requests: DataFrame, edition: int) -> DataFrame:
        """Resolve each distinct ``path`` against an edition's routes, as a web server would.

        Only the requested files are opened. Paths that could escape their version directory, and
        so expose a replaced page, are never looked up.

        Returns:
            The path, its ``status`` and its ``content``. The status is ``served``, ``bad_path``
            (including null paths), ``no_site`` if the entry has no route, or otherwise ``no_page``.
        """
        self._require_edition(edition)
        path = col("path")
        is_routed = isnotnull("version")
        within_limit = octet_length(path) <= self._max_path_bytes
        is_safe = (
            path.isNotNull()
            & is_normalized_relative_path(path)
            & is_valid_fs_path(path)
            & within_limit
        )
        requested = with_entry_columns(requests.select(path).distinct())
        routed = skew_join(requested, self._versions(edition), "identifier", "left")
        file_path = when(is_safe & is_routed, concat_ws("/", _version_folder(), path))
        error = (
            when(~is_safe, "bad_path").when(~is_routed, "no_site").otherwise("no_page")
        )
        resolved = routed.select(path, file_path.alias("place"), error.alias("refusal"))
        status = (
            when(isnull("content"), col("refusal")).otherwise("served").alias("status")
        )
        return fetch_files(resolved, self._address, "commits").select(
            path, status, "content"
        )

    def changes(self, old: int, new: int) -> DataFrame:
        """Return each ``path`` that differs between two editions, for cache invalidation.

        Its ``change`` is ``added``, ``changed`` or ``removed``. Any two editions can be compared,
        in either order; 0 is the empty edition. Versions common to both are not read.
        """

        def get_exclusive_versions(edition: int, other: int) -> DataFrame:
            join_keys = ["identifier", "version"]
            exclusive = self._versions(edition).join(
                self._versions(other), join_keys, "left_anti"
            )
            return exclusive.select("location", lit(edition).alias("edition"))

        def get_hash(edition: int) -> Column:
            return F.max(when(col("edition") == edition, col("hash")))

        files = scan_files(
            get_exclusive_versions(old, new).union(get_exclusive_versions(new, old))
        )
        change = (
            when(get_hash(old).isNull(), "added")
            .when(get_hash(new).isNull(), "removed")
            .when(get_hash(old) != get_hash(new), "changed")
        )
        by_path = files.select("path", "edition", file_hash()).groupBy("path")
        return by_path.agg(change.alias("change")).dropna(subset="change")

    def publish(self, root: DocRoot, max_purge_fraction: float) -> int:
        """Publish the root's latest version, unless already current, and return the edition number.

        The root's index is diffed against the current routes, so this also catches up on missed or
        aborted publications. Only changed entries are read, and only those whose servable files
        changed are written.

        Raises:
            RunRefused: The fraction of served entries to remove exceeds ``max_purge_fraction``.
            CommitConflict: A concurrent publication committed first.
        """
        # Reading in this order ensures that a newer edition never serves an older root version.
        parent, source = self.current(), root.latest()
        if parent and source and self._commits.label(parent).startswith(source.token):
            return parent
        return self._add_edition(source, parent, max_purge_fraction)

    def audit(self, edition: int, predicate: Column | bool = True) -> DataFrame:
        """Return an edition's routes matching ``predicate``, each with the ``state`` of its files.

        The state is ``missing`` if the directory is absent or has no files, ``damaged`` if any file
        was modified, added or removed or is unreadable, and otherwise ``sound``. Large sites are
        read by multiple tasks. The job fails if an executor can't access the serving folder.
        """
        self._require_edition(edition)
        versions = self._versions(edition).filter(lit(predicate))
        folders = versions.withColumn("path", concat(lit("/"), _version_folder()))
        existing = folders.join(
            probe_dirs(folders, self._address, roots=["/commits"]), "path"
        )
        files = scan_files(existing.select("identifier", "location"))
        digests = (
            files.select("identifier", file_hash())
            .groupBy("identifier")
            .agg(files_digest())
        )
        state = (
            when(isnull("digest"), "missing")
            .when(col("digest") != col("version"), "damaged")
            .otherwise(_HEALTHY_STATE)
        )
        audited = versions.join(digests, "identifier", "left").withColumn(
            "state", state
        )
        return audited.drop("version", "digest")

    def mend(self, root: DocRoot, max_purge_fraction: float) -> DataFrame:
        """Repair the current edition and return its ``audit`` results from before the repair.

        If any versions are missing or damaged, the root is republished and those entries are fully
        rewritten. The faulty directories are left in place, but are no longer routed to.
        """
        parent = self.current()
        findings, n_faulty = materialize_counted(
            self.audit(parent), "audit", _is_faulty()
        )
        if n_faulty:
            faulty_entries = findings.filter(_is_faulty())
            self._add_edition(root.latest(), parent, max_purge_fraction, faulty_entries)
        return findings

    def roll_back(self, edition: int) -> int:
        """Restore an earlier edition's routes as a new edition and return its number.

        The rollback lasts until the next publication. It is a no-op if those routes are current.

        Raises:
            InvalidInput: The edition doesn't exist, or has missing or damaged versions.
            CommitConflict: A concurrent publication committed first.
        """
        parent = self.current()
        label = self._commits.label(edition)
        if label and label == self._commits.label(parent):
            return parent
        self._require_sound(edition)
        return self._commits.append(label, parent)

    def roll_back_entries(self, edition: int, identifiers: Sequence[str]) -> int:
        """Roll back only the given entries, for example after one project's bad release.

        Other entries keep their routes and are not read. A given entry that is absent from the
        earlier edition is no longer served. Every call creates a new edition.
        """
        parent, label = self.current(), uuid4().hex
        is_selected = col("identifier").isin(list(identifiers))
        self._require_sound(edition, is_selected)
        for table in (self._routes, self._unservable):
            unaffected = self._read(table, parent).filter(~is_selected)
            table.commit(
                label, unaffected.union(self._read(table, edition).filter(is_selected))
            )
        return self._commits.append(label, parent)

    def retirable(self, n_kept: int, since: int = 1) -> DataFrame:
        """Return the routes to versions not referenced by the latest ``n_kept`` editions.

        The folder's owner can safely delete these versions. Only editions from ``since`` onward are
        scanned, so a periodic cleanup can skip the ones it has already processed.
        """
        if n_kept < 1 or since < 1:
            raise InvalidSetting(
                "the current edition is always kept, and the first is number 1"
            )
        editions = range(1, self.current() + 1)
        candidates = (
            self._versions(*editions[since - 1 : -n_kept]).drop("version").distinct()
        )
        retained = self._versions(*editions[-n_kept:])
        return candidates.join(retained, candidates.columns, "left_anti")

    def _add_edition(
        self,
        source: RootVersion | None,
        parent: int,
        max_purge_fraction: float,
        faulty_entries: DataFrame | None = None,
    ) -> int:
        if source is None:
            raise InvalidInput("there is no documentation root to serve")
        edition = parent + 1
        label = f"{source.token}.{uuid4().hex}"
        old_routes = self._read(self._routes, parent)
        if faulty_entries is not None:
            old_routes = _invalidate_routes(old_routes, faulty_entries)
        unchanged, changed = _split_by_change(source, old_routes, max_purge_fraction)
        files = with_entry_columns(
            with_skip_reason(source.files_of(changed), self._max_path_bytes)
        )
        servable = files.filter(isnull("reason"))
        new_routes = materialize(
            _build_new_routes(changed, servable, edition), "routes"
        )
        to_write = skew_join(
            servable, new_routes.filter(col("written_in") == edition), "identifier"
        )
        unservable_dfs = [
            semi_join(self._read(self._unservable, parent), unchanged, "identifier"),
            files.dropna(subset="reason").drop("content"),
        ]
        routes = union_all([unchanged, new_routes]).sortWithinPartitions("identifier")
        writes = [
            lambda: self._write_versions(to_write),
            lambda: self._routes.commit(label, routes),
            lambda: self._unservable.commit(label, union_all(unservable_dfs)),
        ]
        side_by_side(self._spark, writes)
        return self._commits.append(label, parent)

    def _write_versions(self, files: DataFrame) -> None:
        """Write the files of new versions, in place on a mount since nothing routes to them yet.

        Versions are content-addressed, so a file fully written by another run can be reused.
        """
        base_uri = self._address

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            file_system, root = open_store(base_uri)
            if file_system.get_file_info(f"{root}/drafts").type != FileType.Directory:
                raise InvalidInput(f"{base_uri} is not shared with the executors")
            # Object store writes are atomic, so they need no staging directory.
            staging_dir = (
                f"{root}/drafts" if file_system.type_name in ("local", "hdfs") else None
            )
            writer = MountWriter(root) if file_system.type_name == "local" else None
            for batch in batches:
                rows = zip(batch["place"].to_pylist(), batch["content"].to_pylist())
                pending = [row for row in rows if not (writer and writer.create(*row))]
                file_infos = file_system.get_file_info(
                    [f"{root}/{path}" for path, _ in pending]
                )
                for (path, content), file_info in zip(pending, file_infos):
                    if file_info.size != len(content):
                        write_file(file_system, f"{root}/{path}", content, staging_dir)
            yield from ()

        ship_package(self._spark)
        Folder(self._spark, f"{base_uri}/drafts").create(exist_ok=True)
        targets = files.select(
            concat_ws("/", _version_folder(), "path").alias("place"), "content"
        )
        targets.mapInArrow(write_partition, "nothing int").write.format("noop").mode(
            "append"
        ).save()

    def _require_edition(self, edition: int) -> None:
        if not edition:
            raise InvalidInput(f"{self._address} serves nothing")

    def _require_sound(self, edition: int, predicate: Column | bool = True) -> None:
        if fault := self.audit(edition, predicate).filter(_is_faulty()).first():
            raise InvalidInput(
                f"in edition {edition}, {fault.identifier!r} is {fault.state}"
            )

    def _versions(self, *editions: int) -> DataFrame:
        location = concat(lit(f"{self._address}/"), _version_folder()).alias("location")
        served = self._read(self._routes, *editions).dropna(subset="version")
        return served.select("identifier", location, "written_in", "version")

    def _read(self, table: VersionedTable, *editions: int) -> DataFrame:
        labels = {
            self._commits.label(edition): edition for edition in editions if edition
        }
        if None in labels:
            raise InvalidInput(f"{self._address} has no edition {labels[None]}")
        return table.read(labels)


def _split_by_change(
    source: RootVersion, routes: DataFrame, max_purge_fraction: float
) -> tuple[DataFrame, DataFrame]:
    """Join the root's entries to their old routes and split into (unchanged, new or changed)."""
    digest = col("digest")
    old_digest = col("old_digest")
    old_routes = routes.withColumnRenamed("digest", "old_digest")
    entries, counts = materialize_measured(
        source.doc_entries.select("identifier", digest).join(
            old_routes, "identifier", "full"
        ),
        "entries",
        before=count(old_digest),
        gone=count_if(digest.isNull()),
    )
    check_delete_limit(
        max_purge_fraction, counts["gone"], counts["before"], "the new edition"
    )
    is_changed = digest.isNotNull() & ~digest.eqNullSafe(old_digest)
    return entries.filter(digest == old_digest), entries.filter(is_changed)


def _invalidate_routes(routes: DataFrame, entries: DataFrame) -> DataFrame:
    """Blank the digest and version in the given entries' routes to force a rewrite."""
    flagged = with_match_flag(routes, entries, "identifier", "is_lost", unique=True)
    is_invalid = col("is_lost")
    columns = ("digest", "version")
    blanked = {name: when(is_invalid, "").otherwise(col(name)) for name in columns}
    return flagged.withColumns(blanked).drop("is_lost")


def _build_new_routes(
    changed: DataFrame, servable: DataFrame, edition: int
) -> DataFrame:
    """Build routes for changed entries. Entries with no servable files get a null version."""
    version = col("version")
    versions = summarize_entries(servable).select(
        "identifier", col("digest").alias("version")
    )
    written_in = when(version == col("old_version"), col("written_in")).when(
        version.isNotNull(), edition
    )
    return (
        changed.withColumnRenamed("version", "old_version")
        .join(versions, "identifier", "left")
        .select("identifier", "digest", version, written_in.alias("written_in"))
    )


def _version_folder() -> Column:
    return concat_ws(
        "/", lit("versions"), "written_in", left("version", lit(2)), "version"
    )


def _is_faulty() -> Column:
    return col("state") != _HEALTHY_STATE
