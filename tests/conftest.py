"""Fixtures shared by all tests."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from repolink.jobs.workspace import Workspace
from repolink.session import build_session
from repolink.sources.snapshot import Snapshot
from tests.support import write_snapshot


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "3g",
            "spark.driver.extraJavaOptions": f"-Dderby.system.home={tmp_dir}",
            "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
            # Use a large UTC offset to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Kiritimati",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the directory containing the sample snapshots sf0.001, sf0.01 and sf0.1."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def make_snapshot(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> Callable[..., Snapshot]:
    """Return a factory that writes table rows as a snapshot. Omitted tables are empty."""

    def _make_snapshot(**tables: list[tuple]) -> Snapshot:
        snapshot_dir = tmp_path_factory.mktemp("snapshot")
        write_snapshot(snapshot_dir, tables)
        return Snapshot(spark, str(snapshot_dir))

    return _make_snapshot


@pytest.fixture
def workspace(spark: SparkSession, tmp_path: Path) -> Workspace:
    return Workspace(spark, str(tmp_path / "workspace"), str(tmp_path / "docs"))
