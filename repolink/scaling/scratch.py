"""Intermediate tables on shared storage, where they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from repolink.errors import InvalidInput
from repolink.folders import TemporaryFolder, qualify_path

_application_folders: dict[tuple[str, str], str] = {}
_scope_folder: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    Only a session in a single process may do without the setting.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise InvalidInput(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return f"file:{tempfile.gettempdir()}"


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path, valid until the enclosing ``scratch_scope`` or the application ends."""
    return f"{_scope_folder.get() or _get_application_folder(spark)}/{purpose}-{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables created in a block on exit. Long-running streams need this."""
    folder = TemporaryFolder(spark, _get_application_folder(spark))
    token = _scope_folder.set(folder.path)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        folder.remove()


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Compute a DataFrame once and truncate its lineage by writing it to scratch storage.

    Unlike an RDD checkpoint, a Parquet table has accurate size statistics and supports pruning, so
    later joins are planned well and size estimates don't compound across loop iterations.
    """
    spark = df.sparkSession
    path = scratch_path(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _get_application_folder(spark: SparkSession) -> str:
    checkpoint_dir = get_checkpoint_folder(spark)
    cache_key = (spark.sparkContext.applicationId, checkpoint_dir)
    if cache_key not in _application_folders:
        folder = TemporaryFolder(spark, qualify_path(spark, checkpoint_dir))
        folder.remove_at_exit()
        _application_folders[cache_key] = folder.path
    return _application_folders[cache_key]
