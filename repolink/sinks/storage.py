"""Write a file table to storage as individual files, such as a web server's documentation root.

Paths are untrusted because they contain tags and file names chosen by repository owners. A path
that could escape the target folder is skipped with a ``reason`` and doesn't block other projects'
sites. This module never deletes files.
"""

import os
from collections.abc import Callable, Iterator
from posixpath import dirname
from stat import S_ISDIR
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    isnull,
    lit,
    octet_length,
    sha2,
    when,
)

from repolink.errors import InvalidInput
from repolink.folders import Folder, open_store
from repolink.functions.paths import (
    is_valid_fs_path,
    first_segment,
    is_normalized_relative_path,
    parent_folders,
)
from repolink.scaling import materialize, semi_join, ship_package, skew_join, union_all
from repolink.sources.published import MARKER_FILE

_FOLDER_CACHE_SIZE = 50_000


class MountWriter:
    """Fast path for writing many small files to a mounted file system from within a task.

    Each directory is created or checked once and then cached. Files are never renamed across
    directories, because Linux serializes such renames per file system. Symbolic links are never
    followed. Paths must be relative and normalized.
    """

    def __init__(self, root: str):
        self._root, self._folders = root, {""}

    def create(self, path: str, content: bytes) -> bool:
        """Write a new file non-atomically. Return False if the path exists or is blocked."""
        if not self._enter(path.rpartition("/")[0]):
            return False
        try:
            descriptor = os.open(
                self._place(path), os.O_WRONLY | os.O_CREAT | os.O_EXCL, 0o666
            )
        except FileExistsError:
            return False
        try:
            remaining = memoryview(content)
            while remaining:
                remaining = remaining[os.write(descriptor, remaining) :]
        finally:
            os.close(descriptor)
        return True

    def exchange(self, path: str, content: bytes) -> bool:
        """Atomically create or replace a file. Return False if the path is blocked."""
        folder, separator, _ = path.rpartition("/")
        temp_path = f"{folder}{separator}.{uuid4().hex}"
        if os.path.isdir(self._place(path)) or not self.create(temp_path, content):
            return False
        os.replace(self._place(temp_path), self._place(path))
        return True

    def _enter(self, folder: str) -> bool:
        """Create a directory and its parents. Return False if any of them is a file or symlink."""
        if len(self._folders) > _FOLDER_CACHE_SIZE:
            self._folders = {""}
        uncached = []
        while folder not in self._folders:
            uncached.append(folder)
            folder = folder.rpartition("/")[0]
        for folder in reversed(uncached):
            try:
                os.mkdir(self._place(folder))
            except FileExistsError:
                if not S_ISDIR(os.lstat(self._place(folder)).st_mode):
                    return False
            self._folders.add(folder)
        return True

    def _place(self, path: str) -> bytes:
        return f"{self._root}/{path}".encode()


def export_files(files: DataFrame, folder: str) -> DataFrame:
    """Write each unique ``path`` and its ``content`` to a new folder accessible to the executors.

    Point the web server at the folder once this returns; files being served are not touched. The
    folder has no readers until then, so files are written in place, without staging.

    Returns:
        Every ``path``, with the ``reason`` it was skipped, or null if it was written.
    """
    target = Folder(files.sparkSession, folder)
    target.create()
    return _write_files(with_skip_reason(files), target, MountWriter.create)


def update_files(old_files: DataFrame, new_files: DataFrame, folder: str) -> DataFrame:
    """Write new and modified files to a folder serving ``old_files``, with marker files last.

    Each file is replaced atomically, and an interrupted update can be completed by rerunning it.

    Returns:
        Every ``path`` in either table, with its ``change``: ``added``, ``modified``,
        ``unchanged``, ``skipped`` with a ``reason``, or ``stale``. Stale files should no longer be
        served, and are left for the folder's owner to delete. Until then they may block a new file
        (``in_the_way``), in which case its entry's marker is not written (``held_back``).
    """
    target = Folder(new_files.sparkSession, folder)
    if not target.holds("."):
        raise InvalidInput(f"there is no folder {folder} to update")
    was_served = isnull("reason")
    old_df = with_skip_reason(old_files).select(
        "path",
        when(was_served, sha2("content", 256)).alias("old_digest"),
        col("reason").alias("old_reason"),
    )
    new_df = with_skip_reason(new_files).withColumn("is_servable", isnull("reason"))
    is_servable = col("is_servable")
    old_digest = col("old_digest")
    change = (
        when(is_servable & old_digest.isNull(), "added")
        .when(is_servable & (old_digest != sha2("content", 256)), "modified")
        .when(is_servable, "unchanged")
        .when(old_digest.isNotNull(), "stale")
        .otherwise("skipped")
    )
    needs_write = col("change").isin("added", "modified")
    reason = when(is_servable.isNull(), col("old_reason")).otherwise(col("reason"))
    plan = new_df.join(old_df, "path", "full").withColumns(
        {"change": change, "reason": reason}
    )
    plan = plan.select(
        "path", "change", "reason", when(needs_write, plan.content).alias("content")
    )
    plan = materialize(plan, "file-changes")

    marker_path = concat(first_segment(col("path")), lit(f"/{MARKER_FILE}"))
    is_marker = col("path") == marker_path
    site_results = _write_files(
        plan.filter(needs_write & ~is_marker), target, MountWriter.exchange
    )
    blocked = (
        site_results.dropna(subset="reason")
        .select(marker_path, lit("held_back"))
        .distinct()
    )
    markers = plan.filter(needs_write & is_marker).drop("reason")
    markers = markers.join(blocked.toDF("path", "reason"), "path", "left")
    results = union_all(
        [site_results, _write_files(markers, target, MountWriter.exchange)]
    )
    results = results.withColumn(
        "change", when(isnull("reason"), results.change).otherwise("skipped")
    )
    return results.unionByName(plan.filter(~needs_write).drop("content"))


def with_skip_reason(files: DataFrame, max_path_bytes: int | None = None) -> DataFrame:
    """Return each path and content with the ``reason`` it can't be written, or null if it can."""
    path = col("path")
    folders = files.select(explode(parent_folders(path)).alias("path"))
    conflicts = semi_join(
        files.select("path", lit(True).alias("is_folder")), folders, "path"
    )
    reason = (
        when(~is_normalized_relative_path(path) | ~is_valid_fs_path(path), "bad_path")
        .when(col("is_folder"), "also_a_folder")
        .when(isnull("content"), "unreadable")
        .when(octet_length(path) > lit(max_path_bytes), "too_long")
    )
    flagged = skew_join(files, materialize(conflicts, "clashes"), "path", "left")
    return flagged.select("path", "content", reason.alias("reason"))


def write_file(
    file_system: FileSystem, target: str, content: bytes, staging_dir: str | None
) -> None:
    """Write a file from within a task, using an atomic rename if ``staging_dir`` is given."""
    file_system.create_dir(dirname(target))
    write_path = f"{staging_dir}/.{uuid4().hex}" if staging_dir else target
    with file_system.open_output_stream(write_path, compression=None) as stream:
        stream.write(content)
    if staging_dir:
        file_system.move(write_path, target)


def _write_files(
    files: DataFrame,
    folder: Folder,
    fast_write: Callable[[MountWriter, str, bytes], bool],
) -> DataFrame:
    """Write the files that have no skip ``reason``, and return all rows without their content.

    On a mount, the full path check runs only for files that ``fast_write`` rejects.
    """
    base_uri = folder.address()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = open_store(base_uri)
        if file_system.get_file_info(root).type != FileType.Directory:
            raise InvalidInput(f"{base_uri} is not shared with the executors")
        writer = MountWriter(root) if file_system.type_name == "local" else None

        def try_write(path: str, content: bytes) -> str | None:
            is_written = writer and fast_write(writer, path, content)
            return (
                None
                if is_written
                else _try_write_file(file_system, root, path, content)
            )

        for batch in batches:
            rows = zip(
                *(batch[name].to_pylist() for name in ("reason", "path", "content"))
            )
            reasons = [
                reason or try_write(path, content) for reason, path, content in rows
            ]
            passthrough = batch.drop_columns(["content", "reason"])
            yield passthrough.append_column("reason", pa.array(reasons, pa.string()))

    ship_package(files.sparkSession)
    schema = files.drop("content", "reason").schema.toNullable().add("reason", "string")
    return materialize(files.mapInArrow(write_partition, schema), "written")


def _try_write_file(
    file_system: FileSystem, root: str, path: str, content: bytes
) -> str | None:
    """Write one file. Return the reason if it was skipped, or None on success."""
    target = f"{root}/{path}"
    is_mounted = file_system.type_name == "local"
    parent = dirname(target)
    if is_mounted and not f"{os.path.realpath(parent)}/".startswith(
        f"{os.path.realpath(root)}/"
    ):
        return "bad_path"
    ancestors = [
        target[:i] for i in range(len(root) + 1, len(target)) if target[i] == "/"
    ]
    target_type, *ancestor_types = (
        info.type for info in file_system.get_file_info([target, *ancestors])
    )
    if target_type == FileType.Directory or FileType.File in ancestor_types:
        return "in_the_way"
    write_file(file_system, target, content, parent if is_mounted else None)
    return None
