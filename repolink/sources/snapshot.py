"""Read a snapshot: a folder of Parquet tables with the point-in-time state of all systems."""

from functools import partial
from typing import Protocol

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from repolink.errors import InvalidInput
from repolink.folders import Folder
from repolink.scaling import side_by_side
from repolink.sources.schemas import SCHEMAS

# Override the session config so that an unreadable file is never treated as empty.
STRICT_READ_OPTIONS = {"ignoreCorruptFiles": "false", "ignoreMissingFiles": "false"}


class StoredRoot(Protocol):
    """A version of the documentation root persisted by a run, with an index of its entries."""

    number: int
    doc_entries: DataFrame
    doc_files: DataFrame

    def files_of(self, entries: DataFrame) -> DataFrame: ...


class Snapshot:
    """The input tables of a run, each stored as ``<folder>/<table>.parquet``.

    ``snapshot["repo_links"]`` loads and validates a table on first access, so a job requires only
    the tables that it reads.

    Attributes:
        stored_root: If set, overrides the folder's ``doc_files``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        stored_root: StoredRoot | None = None,
        **tables: DataFrame,
    ):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.stored_root = stored_root
        self._tables = tables

    def __getitem__(self, name: str) -> DataFrame:
        if name == "doc_files" and self.stored_root:
            return self.stored_root.doc_files
        if name not in self._tables:
            self._tables[name] = read_validated_parquet(
                self.spark, self.path_of(name), SCHEMAS[name]
            )
        return self._tables[name]

    def require(self, *names: str) -> None:
        """Load and validate tables concurrently, so that a job fails fast on invalid input."""
        unloaded = [name for name in names if name not in self._tables]
        side_by_side(self.spark, [partial(self.__getitem__, name) for name in unloaded])

    def optional(self, name: str) -> DataFrame | None:
        """Return a table, or None if the snapshot doesn't contain it."""
        exists = name in self._tables or Folder(self.spark, self.folder).holds(
            f"{name}.parquet"
        )
        return self[name] if exists else None

    def path_of(self, name: str) -> str:
        """Return the storage path of a table."""
        return f"{self.folder}/{name}.parquet"

    def replacing(self, **tables: DataFrame) -> "Snapshot":
        """Return a copy with the given tables replaced, such as the links output by a sync."""
        return Snapshot(
            self.spark, self.folder, self.stored_root, **(self._tables | tables)
        )

    def with_root(self, root: StoredRoot | None) -> "Snapshot":
        """Return a copy that uses the given documentation root, or the snapshot's own if None."""
        return Snapshot(self.spark, self.folder, root, **self._tables)


def read_validated_parquet(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet table, failing on a missing table, missing column or type mismatch.

    By default, Spark fills a missing column with nulls. A directory inventory without its
    ``path`` column would then make every link look broken.
    """
    try:
        actual_schema = spark.read.options(**STRICT_READ_OPTIONS).parquet(path).schema
    except AnalysisException as error:
        raise InvalidInput(f"cannot read {path}: {error.getCondition()}") from error

    expected_schema = StructType.fromDDL(schema)
    # Timestamps are UTC, whether or not the writer recorded a time zone.
    actual_types = {
        f.name: f.dataType.simpleString().removesuffix("_ntz") for f in actual_schema
    }
    for field in expected_schema:
        expected_type = field.dataType.simpleString()
        if field.name not in actual_types:
            raise InvalidInput(f"{path} has no column {field.name}")
        if actual_types[field.name] != expected_type:
            raise InvalidInput(
                f"{path}: {field.name} is {actual_types[field.name]}, not {expected_type}"
            )
    return (
        spark.read.options(**STRICT_READ_OPTIONS).schema(expected_schema).parquet(path)
    )
