"""Read directories and files from storage, on the executors.

Spark's ``binaryFile`` source is unsuitable here: it silently skips empty files and all names that
start with a dot or an underscore, and it doesn't report directories.

A *location* is a folder or a ``.zip`` archive, on a mount that the executors share, on HDFS or in
an object store. A potentially transient error fails the task, so that Spark retries it or aborts
the job. It is never treated as a missing file or directory.
"""

import io
import os
import zlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched, groupby, islice
from operator import itemgetter
from typing import IO, NamedTuple
from zipfile import BadZipFile

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count_if, lit, make_valid_utf8, when
from pyspark.sql.pandas.types import to_arrow_schema

from repolink.folders import open_store, qualify_path
from repolink.functions.paths import is_valid_fs_path
from repolink.scaling import materialize_measured, ship_package, union_all
from repolink.sources.zip_members import (
    Member,
    DirectorySplit,
    split_central_directory,
    list_members,
    open_member,
)

_BYTES_PER_TASK = 128 << 20
_BYTES_PER_BATCH = 16 << 20
# Opening a file takes about as long as reading this many bytes.
_OPEN_COST_BYTES = 4 << 10
_ARCHIVE_BUFFER_BYTES = 64 << 10
_DIRECTORY_BYTES_PER_TASK = 32 << 20
# A task stops recursing into a folder after listing this many entries under it.
_ENTRIES_PER_WALK = 1000
URI_SCHEME_PATTERN = r"\A[a-z][a-z0-9]*:/"


class _Entry(NamedTuple):
    name: bytes
    size: int = 0
    is_folder: bool = False
    member: Member | DirectorySplit | None = None


def probe_dirs(
    paths: DataFrame, mount: str = "file:/", roots: Sequence[str] = ()
) -> DataFrame:
    """Return the distinct ``path`` values that are directories, as an inventory for link checks.

    Args:
        paths: Paths on repository storage. Relative paths are treated as nonexistent.
        mount: The mount point of that storage on the executors; defaults to their local ``/``.
        roots: Paths at which parts of that storage are mounted. If one is missing or empty on an
            executor, the job fails instead of reporting everything under it as missing.
    """
    mount_uri = qualify_path(paths.sparkSession, mount)

    def filter_directories(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        file_system, base_path = open_store(mount_uri)
        if file_system.get_file_info(base_path).type != FileType.Directory:
            raise FileNotFoundError(f"{mount_uri} is not mounted on the executors")
        for root in roots:
            if not any(_entries(mount_uri.removesuffix("/") + root, b"")):
                raise FileNotFoundError(f"{root} is not mounted on the executors")
        for batch in batches:
            full_paths = [
                base_path.rstrip("/") + path for path in batch["path"].to_pylist()
            ]
            mask = [
                info.type == FileType.Directory
                for info in file_system.get_file_info(full_paths)
            ]
            yield batch.filter(pa.array(mask, pa.bool_()))

    ship_package(paths.sparkSession)
    path = col("path")
    candidates = (
        paths.select(path)
        .distinct()
        .where(path.startswith("/") & is_valid_fs_path(path))
    )
    return candidates.repartition(_get_num_cores(paths)).mapInArrow(
        filter_directories, "path string"
    )


def fetch_files(paths: DataFrame, mount: str, sentinel_dir: str) -> DataFrame:
    """Add the ``content`` of the file at each row's ``place``, without listing any folder.

    The content is null if ``place`` is null or isn't a file. An unreadable file fails the job.

    Args:
        paths: Each ``place`` is relative to the mount. The caller must ensure it doesn't escape it.
        sentinel_dir: A folder under the mount. The job fails if it is missing on an executor.
    """
    mount_uri = qualify_path(paths.sparkSession, mount)
    schema = paths.schema.toNullable().add("content", "binary")

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, base_path = open_store(mount_uri)
        if (
            file_system.get_file_info(f"{base_path}/{sentinel_dir}").type
            != FileType.Directory
        ):
            raise FileNotFoundError(f"{mount_uri} is not mounted on the executors")

        def read_content(path: str | None) -> bytes | None:
            if (
                not path
                or not (
                    info := file_system.get_file_info(f"{base_path}/{path}")
                ).is_file
            ):
                return None
            with _open_file(file_system, info.path) as file:
                return file.read()

        for batch in batches:
            yield from _append_content_column(
                batch, map(read_content, batch["place"].to_pylist())
            )

    ship_package(paths.sparkSession)
    return _repartition_by_path(paths, "place").mapInArrow(fetch_partition, schema)


def scan_folder(spark: SparkSession, location: str) -> DataFrame:
    """Return the relative ``path`` and ``content`` of every file at one location."""
    return scan_files(
        spark.range(1, numPartitions=1).select(lit(location).alias("location"))
    )


def list_folder(spark: SparkSession, location: str) -> DataFrame:
    """Return the relative ``path`` and ``size`` of every file at a location, without reading it."""
    ship_package(spark)
    locations = spark.range(1, numPartitions=1).select(
        lit(qualify_path(spark, location))
    )
    listing, _ = _list_files(locations.toDF("location"))
    return listing.select(_path(), "size")


def scan_files(locations: DataFrame) -> DataFrame:
    """Recursively read every regular file under each ``location``, without following symlinks.

    Returns the other columns of ``locations``, the file's relative ``path``, and its ``content``,
    which is null if permission is denied or the archive member is corrupt. A location without a
    scheme resolves to the session's default file system. One that can't be listed fails the job.
    """
    spark = locations.sparkSession
    location = col("location")
    ship_package(spark)
    uri_prefix = (
        when(location.rlike(URI_SCHEME_PATTERN), "")
        .when(location.startswith("/"), qualify_path(spark, "/").rstrip("/"))
        .otherwise(qualify_path(spark, ".") + "/")
    )
    listing, cost_bytes = _list_files(
        locations.withColumn("location", concat(uri_prefix, location))
    )
    n_tasks = max(_get_num_cores(listing), cost_bytes // _BYTES_PER_TASK)
    # Range partitioning keeps an archive's files together but splits a huge one across many tasks.
    sort_keys = ["location", col("member")[Member._fields.index("offset")], "name"]
    files = _read_files(
        listing.repartitionByRange(n_tasks, *sort_keys).sortWithinPartitions(*sort_keys)
    )
    return files.select(*locations.drop("location").columns, _path(), "content")


def walk_location(location: str, reader: int = 0, n_readers: int = 1) -> Iterator[dict]:
    """Yield one reader's shard of the files at a qualified location, with their ``path``.

    Runs inside a task. Each file is assigned to exactly one reader. For an archive with a large
    central directory, a reader lists only the splits that contain its own files.
    """
    walk = _walk_archive if location.endswith(".zip") else _walk_folder
    for entry in walk(location, reader, n_readers):
        yield entry._asdict() | {"path": entry.name.decode(errors="replace")}


def read_location(location: str, rows: Iterator[dict]) -> Iterator[dict]:
    """Add the ``content`` to each file listed at a location. Runs inside a task."""
    file_system, base_path = open_store(location)
    if location.endswith(".zip"):
        with _open_archive(location) as archive:
            yield from _with_content(
                rows, lambda row: open_member(archive, Member(*row["member"]))
            )
    elif file_system.type_name == "local":
        folder = f"{base_path}/".encode()
        yield from _with_content(rows, lambda row: io.FileIO(folder + row["name"]))
    else:
        open_file = file_system.open_input_file
        yield from _with_content(
            rows, lambda row: open_file(f"{base_path}/{row['name'].decode()}")
        )


def to_record_batches(
    files: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Group loaded files into record batches of bounded size."""
    buffer, n_bytes = [], 0
    for file in files:
        buffer.append(file)
        n_bytes += file["size"] + _OPEN_COST_BYTES
        if n_bytes >= _BYTES_PER_BATCH:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, n_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, schema)


def _list_files(locations: DataFrame) -> tuple[DataFrame, int]:
    """Return the files at all locations and their estimated read cost in bytes.

    A small tree is listed in one pass. For a larger one, unvisited folders are repartitioned across
    tasks for another pass, as are the splits of an archive's large central directory.
    Names stay bytes until their files are read, since storage may hold names that aren't UTF-8.
    """
    folders = locations.withColumns(
        {"name": lit(b""), "size": lit(0).cast("bigint"), "is_folder": lit(True)}
    ).withColumn("member", lit(None).cast("array<bigint>"))
    schema = folders.schema.toNullable()
    arrow_schema = to_arrow_schema(schema)
    split_bytes = _DIRECTORY_BYTES_PER_TASK

    def list_level(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            walk_roots = zip(
                *(batch[name].to_pylist() for name in ("location", "name", "member"))
            )
            entries = (
                (row_index, *entry)
                for row_index, walk_root in enumerate(walk_roots)
                for entry in _walk_folder_bounded(*walk_root, split_bytes)
            )
            for chunk in batched(entries, 10_000):
                row_indices, *fields = zip(*chunk)
                columns = dict(
                    zip(batch.schema.names, batch.take(pa.array(row_indices)).columns)
                )
                columns |= zip(_Entry._fields, fields)
                yield pa.RecordBatch.from_pydict(columns, arrow_schema)

    is_folder = col("is_folder")
    metrics = {
        "folders": count_if(is_folder),
        "work": F.sum(col("size") + _OPEN_COST_BYTES),
    }
    files, cost_bytes = [], 0
    while True:
        level = folders.repartition(_get_num_cores(folders)).mapInArrow(
            list_level, schema
        )
        level, stats = materialize_measured(level, "listing", **metrics)
        files.append(level.where(~is_folder))
        folders = level.where(is_folder)
        cost_bytes = cost_bytes + (stats["work"] or 0)
        if not stats["folders"]:
            return union_all(files), cost_bytes


def _read_files(listing: DataFrame) -> DataFrame:
    location_cols = ["location", "member"]
    schema = (
        listing.drop(*location_cols)
        .withColumn("content", lit(None).cast("binary"))
        .schema
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = groupby(
                batch.select([*location_cols, "name"]).to_pylist(),
                itemgetter("location"),
            )
            files = (
                file
                for location, rows in groups
                for file in read_location(location, rows)
            )
            yield from _append_content_column(
                batch.drop_columns(location_cols), map(itemgetter("content"), files)
            )

    return listing.mapInArrow(read_partition, schema)


def _append_content_column(
    rows: pa.RecordBatch, contents: Iterable[bytes | None]
) -> Iterator[pa.RecordBatch]:
    """Append a ``content`` column to the rows, yielding batches of bounded size."""
    buffer, n_bytes = [], 0
    for content in contents:
        buffer.append(content)
        n_bytes += len(content or b"")
        if n_bytes >= _BYTES_PER_BATCH or len(buffer) == len(rows):
            yield rows[: len(buffer)].append_column(
                "content", pa.array(buffer, pa.binary())
            )
            rows, buffer, n_bytes = rows[len(buffer) :], [], 0


def _walk_archive(location: str, reader: int, n_readers: int) -> Iterator[_Entry]:
    with _open_archive(location) as archive:
        splits = split_central_directory(archive, _DIRECTORY_BYTES_PER_TASK)
        shard_ids = range(max(len(splits), n_readers))
        for shard_id in shard_ids[reader::n_readers]:
            # With more readers than splits, each split's files are distributed round-robin.
            start, split_index = divmod(shard_id, len(splits))
            stride = len(shard_ids[split_index :: len(splits)])
            members = islice(
                list_members(archive, splits[split_index]), start, None, stride
            )
            yield from (
                _Entry(name, member.size, member=member) for name, member in members
            )


def _walk_folder(location: str, reader: int, n_readers: int) -> Iterator[_Entry]:
    def iter_files() -> Iterator[_Entry]:
        folders = [b""]
        while folders:
            entries = sorted(_entries(location, folders.pop()))
            folders += [entry.name for entry in entries if entry.is_folder]
            yield from (entry for entry in entries if not entry.is_folder)

    return islice(iter_files(), reader, None, n_readers)


def _walk_folder_bounded(
    location: str, prefix: bytes, split: Sequence[int] | None, split_bytes: int
) -> Iterator[_Entry]:
    """Yield the files found by a bounded traversal of a folder, and any unvisited subfolders."""
    if location.endswith(".zip"):
        yield from _list_archive_range(location, split, split_bytes)
        return
    pending = [_Entry(prefix, is_folder=True)]
    n_seen = 0
    while pending and n_seen < _ENTRIES_PER_WALK:
        for entry in _entries(location, pending.pop().name):
            n_seen += 1
            if entry.is_folder and n_seen < _ENTRIES_PER_WALK:
                pending.append(entry)
            else:
                yield entry
    yield from pending


def _list_archive_range(
    location: str, split: Sequence[int] | None, split_bytes: int
) -> Iterator[_Entry]:
    """Yield the files in one split of an archive's central directory.

    If no split is given, list the first one and yield the remaining splits as folder entries.
    """
    with _open_archive(location) as archive:
        current_split, *other_splits = (
            [DirectorySplit(*split)]
            if split
            else split_central_directory(archive, split_bytes)
        )
        for other_split in other_splits:
            yield _Entry(b"", is_folder=True, member=other_split)
        for name, member in list_members(archive, current_split):
            yield _Entry(name, member.size, member=member)


def _entries(location: str, prefix: bytes) -> Iterator[_Entry]:
    """Yield the files and subfolders directly in a folder, or all files in an archive."""
    file_system, base_path = open_store(location)
    if location.endswith(".zip"):
        with _open_archive(location) as archive:
            for name, member in list_members(archive):
                yield _Entry(name, member.size, member=member)
    elif file_system.type_name == "local":
        # Arrow would follow symbolic links, and fail on names that aren't UTF-8.
        for entry in os.scandir(f"{base_path}/".encode() + prefix):
            if entry.is_dir(follow_symlinks=False):
                yield _Entry(prefix + entry.name + b"/", is_folder=True)
            elif entry.is_file(follow_symlinks=False):
                yield _Entry(prefix + entry.name, entry.stat().st_size)
    else:
        for entry in file_system.get_file_info(
            FileSelector(f"{base_path}/{prefix.decode()}")
        ):
            name = prefix + entry.base_name.encode()
            yield (
                _Entry(name, entry.size)
                if entry.is_file
                else _Entry(name + b"/", is_folder=True)
            )


def _with_content(
    rows: Iterator[dict], open_file: Callable[[dict], IO[bytes]]
) -> Iterator[dict]:
    for row in rows:
        try:
            with open_file(row) as file:
                content = file.read()
        except (PermissionError, BadZipFile, zlib.error):
            content = None
        yield row | {"content": content}


def _open_file(file_system: FileSystem, path: str) -> IO[bytes]:
    """Open a file for reading, bypassing Arrow on local mounts to avoid its per-file overhead."""
    if file_system.type_name == "local":
        return io.FileIO(path.encode())
    return file_system.open_input_file(path)


def _open_archive(location: str) -> io.BufferedReader:
    file_system, path = open_store(location)
    return io.BufferedReader(_open_file(file_system, path), _ARCHIVE_BUFFER_BYTES)


def _path() -> Column:
    return make_valid_utf8(col("name").cast("string")).alias("path")


def _repartition_by_path(rows: DataFrame, column: str) -> DataFrame:
    """Repartition rows evenly across cores and sort each partition by path for folder locality."""
    return rows.repartition(_get_num_cores(rows)).sortWithinPartitions(column)


def _get_num_cores(rows: DataFrame) -> int:
    """Return the default parallelism.

    Path listings are small but slow to process, so they are partitioned by core count, not size.
    """
    return rows.sparkSession.sparkContext.defaultParallelism
