"""Make this package importable in tasks, whether or not the executors have it installed."""

from pathlib import Path
from zipfile import ZipFile

from pyspark.sql import SparkSession

from repolink.folders import TemporaryFolder, open_store
from repolink.scaling.scratch import get_checkpoint_folder

_PACKAGE_DIR = Path(__file__).parents[1]
_shipped_applications: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Distribute the package to all current and future executors, once per application."""
    sc = spark.sparkContext
    # If the package isn't a directory, it came from an archive that spark-submit already shipped.
    if sc.applicationId in _shipped_applications or not _PACKAGE_DIR.is_dir():
        return
    folder = TemporaryFolder(spark, get_checkpoint_folder(spark))
    folder.remove_at_exit()
    archive_uri = f"{folder.address()}/{Path(folder.path).name}.zip"
    file_system, path = open_store(archive_uri)
    with file_system.open_output_stream(path, None) as stream, ZipFile(
        stream, "w"
    ) as archive:
        for module in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.writestr(
                module.relative_to(_PACKAGE_DIR.parent).as_posix(), module.read_bytes()
            )
    sc.addPyFile(archive_uri)
    _shipped_applications.add(sc.applicationId)
