"""File sets: folders written directly by tasks, with a manifest listing the committed files.

Each task attempt writes to unique file names. The manifest is a Parquet table, so Spark commits
the rows of one attempt per task, and files from failed or duplicate attempts are never read.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, lit

from repolink.errors import InvalidInput
from repolink.folders import Folder, open_store, qualify_path
from repolink.scaling import ship_package

MANIFEST = "manifest"


def prepare_output_folder(spark: SparkSession, folder: str) -> str:
    """Return the qualified path for a new file set. It may contain files from an aborted run."""
    if Folder(spark, folder).holds(MANIFEST):
        raise InvalidInput(f"{folder} has a manifest already")
    ship_package(spark)
    return qualify_path(spark, folder)


@contextmanager
def new_file(address: str, suffix: str) -> Iterator[tuple[str, pa.NativeFile]]:
    """Create a file in a file set from a task. Yields its name and an uncompressed stream."""
    file_system, path = open_store(address)
    file_system.create_dir(path)
    name = uuid4().hex + suffix
    with file_system.open_output_stream(
        f"{path}/{name}", None, buffer_size=1 << 20
    ) as stream:
        yield name, stream


def open_file(address: str) -> pa.NativeFile:
    """Open a file for random-access reads from a task."""
    file_system, path = open_store(address)
    return file_system.open_input_file(path)


def commit(files: DataFrame, address: str) -> None:
    """Commit a file set by writing each file's ``name`` and metadata to the manifest."""
    files.write.parquet(f"{address}/{MANIFEST}")


def read_file_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read a file set's manifest and add each file's full ``path``."""
    address = qualify_path(spark, folder)
    manifest = spark.read.parquet(f"{address}/{MANIFEST}")
    return manifest.withColumn("path", concat(lit(f"{address}/"), "name"))


def repartition_by_file(files: DataFrame, *extra_cols: str) -> DataFrame:
    """Repartition a listing by ``path`` and ``extra_cols``, as its few rows are costly to process."""
    ship_package(files.sparkSession)
    return files.repartitionByRange(max(1, files.count()), "path", *extra_cols)
