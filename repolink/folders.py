"""File system operations that Spark's readers and writers don't provide."""

import re
from collections.abc import Iterable
from functools import cache
from uuid import uuid4

from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

_URI_PATTERN = re.compile(r"([a-z][a-z0-9]*):(?://([^/]*))?(.*)", re.DOTALL)
# Maps Hadoop URI schemes to their Arrow equivalents where the two differ.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, with the scheme and host that Spark would read it from.

    An unqualified path resolves to the session's default file system, not an executor's local disk.
    """
    return Folder(spark, path).address()


def open_store(uri: str) -> tuple[FileSystem, str]:
    """Resolve a URI from ``qualify_path`` to an Arrow file system and path, for use on executors."""
    uri_match = _URI_PATTERN.fullmatch(uri)
    if not uri_match:
        raise ValueError(f"{uri!r} names no file system")
    file_system, root = _get_filesystem(uri_match[1], uri_match[2] or "")
    return file_system, root.rstrip("/") + uri_match[3]


@cache
def _get_filesystem(scheme: str, host: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(f"{_ARROW_SCHEMES.get(scheme, scheme)}://{host}/")


class Folder:
    """A directory on any Hadoop-compatible file system accessible to the session."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._to_hadoop = spark._jvm.org.apache.hadoop.fs.Path
        self._location = self._to_hadoop(path)
        self._fs = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def address(self) -> str:
        """Return the fully qualified path, including scheme and host."""
        return self._fs.makeQualified(self._location).toString()

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory doesn't exist."""
        return sorted(entry.getPath().getName() for entry in self._listing())

    def entries(self) -> dict[str, bool]:
        """Return a mapping from each entry's name to whether it is a directory."""
        return {
            entry.getPath().getName(): entry.isDirectory() for entry in self._listing()
        }

    def size(self) -> int:
        """Return the total size in bytes of all files at or below this path."""
        return self._fs.getContentSummary(self._location).getLength()

    def create(self, exist_ok: bool = False) -> None:
        """Create the directory. Raise ``FileExistsError`` if it exists, unless ``exist_ok`` is set."""
        if not exist_ok and self._fs.exists(self._location):
            raise FileExistsError(self.path)
        self._fs.mkdirs(self._location)

    def move(self, path: str) -> None:
        """Rename the directory to ``path``. A non-empty directory is never overwritten."""
        self._fs.rename(self._location, self._to_hadoop(path))

    def holds(self, relative_path: str) -> bool:
        """Return whether a file or directory exists at ``relative_path``."""
        return self._fs.exists(self._to_hadoop(f"{self.path}/{relative_path}"))

    def mark(self, name: str) -> None:
        """Create an empty marker file, creating the directory if needed."""
        self._fs.createNewFile(self._to_hadoop(f"{self.path}/{name}"))

    def _listing(self) -> Iterable:
        return (
            self._fs.listStatus(self._location)
            if self._fs.exists(self._location)
            else []
        )


class TemporaryFolder(Folder):
    """A uniquely named directory, created on instantiation. No other folder type is ever deleted."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/repolink-{uuid4().hex}")
        self._fs.mkdirs(self._location)

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._fs.delete(self._location, True)

    def remove_at_exit(self) -> None:
        """Schedule the directory for deletion when the application exits."""
        self._fs.deleteOnExit(self._location)
