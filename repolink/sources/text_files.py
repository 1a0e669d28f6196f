"""Read a folder of text files, ensuring that none is silently skipped."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from repolink.errors import InvalidInput
from repolink.folders import Folder
from repolink.sources.snapshot import STRICT_READ_OPTIONS


class TextFiles(NamedTuple):
    """One row per ``line`` of the input files, and the file count, including empty files."""

    lines: DataFrame
    n_files: int


def read_text_files(spark: SparkSession, folder: str) -> TextFiles:
    """Read all files in a folder, or a single file. Line feed is the only line separator.

    Raises:
        InvalidInput: The folder contains something that Spark would silently skip: a subfolder,
            or a file whose name marks it as hidden or as still being copied.
    """
    entries = Folder(spark, folder).entries()
    entries.pop("_SUCCESS", None)
    for name, is_folder in entries.items():
        if is_folder or name.startswith(("_", ".")) or name.endswith("._COPYING_"):
            raise InvalidInput(
                f"{name} in {folder} would not be read; rename it or take it out"
            )
    reader = spark.read.options(**STRICT_READ_OPTIONS).schema("line string")
    return TextFiles(reader.text(folder, lineSep="\n"), len(entries))
