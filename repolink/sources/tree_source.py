"""A Spark data source for release trees on storage, with filter pushdown.

It reads a Parquet table of ``tree_locations``. Filters on root_url, tag and origin prune its rows,
and filters on path prune the files at a location before any of them is opened. Pushdown supports
comparisons, IN lists, prefix, suffix and substring matches, and their negations.
"""

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.dataset as ds
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    EqualTo,
    Filter,
    GreaterThan,
    GreaterThanOrEqual,
    In,
    InputPartition,
    LessThan,
    LessThanOrEqual,
    Not,
    StringContains,
    StringEndsWith,
    StringStartsWith,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from repolink.folders import open_store, qualify_path
from repolink.scaling import materialize, ship_package
from repolink.sources import storage
from repolink.sources.schemas import SCHEMAS
from repolink.sources.snapshot import read_validated_parquet

_KEY_COLUMNS = ("root_url", "tag", "origin")
_FILES_SCHEMA = pa.schema(
    {**dict.fromkeys([*_KEY_COLUMNS, "path"], pa.string()), "content": pa.binary()}
)
_FILTER_FUNCTIONS = {
    EqualTo: pc.equal,
    LessThan: pc.less,
    LessThanOrEqual: pc.less_equal,
    GreaterThan: pc.greater,
    GreaterThanOrEqual: pc.greater_equal,
    In: lambda column, values: column.isin(pa.array(values, pa.string()).drop_null()),
    StringStartsWith: pc.starts_with,
    StringEndsWith: pc.ends_with,
    StringContains: pc.match_substring,
}


def read_trees(
    spark: SparkSession, locations_path: str, condition: Column
) -> DataFrame:
    """Return the root_url, tag, origin, path and content of stored files that match a condition.

    Intended for ad hoc queries on selected trees or files. If the trees are listed in a table, join
    it with their locations and call ``scan_files``, which also balances tasks by file size.
    As a side effect, this enables filter pushdown for Python data sources in the session.

    Args:
        locations_path: The path of a Parquet table of ``tree_locations``.
    """
    read_validated_parquet(spark, locations_path, SCHEMAS["tree_locations"])
    ship_package(spark)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(ReleaseTrees)
    reader = spark.read.format(ReleaseTrees.name()).options(
        tasks=spark.sparkContext.defaultParallelism,
        top=qualify_path(spark, "/").rstrip("/"),
        home=qualify_path(spark, ".") + "/",
    )
    files = reader.load(qualify_path(spark, locations_path))
    return materialize(files.where(condition), "trees")


class ReleaseTrees(DataSource):
    """Data source for the files of release trees.

    The ``path`` option is the qualified path of the locations table, and ``tasks`` is the target
    task count. A location without a scheme resolves against ``top`` if absolute, else ``home``.

    Use it through ``read_trees``, which scans it only once. In Spark 4.1, all scans of a loaded
    Python source share the most recently pushed filters, so a second scan can miss rows.
    """

    @classmethod
    def name(cls) -> str:
        return "release_trees"

    def schema(self) -> StructType:
        return from_arrow_schema(_FILES_SCHEMA)

    def reader(self, schema: StructType) -> DataSourceReader:
        return _TreeReader(self.options)


@dataclass
class _TreePartition(InputPartition):
    """One of ``n_shares`` partitions of the files referenced by a row group of locations."""

    file: str
    row_group: int
    number: int
    n_shares: int


class _TreeReader(DataSourceReader):
    def __init__(self, options: Mapping[str, str]):
        self._address = options["path"]
        self._n_tasks = int(options["tasks"])
        self._top = options["top"]
        self._home = options["home"]
        self._is_wanted = self._is_wanted_path = pc.scalar(True)

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for spark_filter in filters:
            column, predicate = _translate_filter(spark_filter)
            if column == "path":
                self._is_wanted_path &= predicate
            elif column:
                self._is_wanted &= predicate
            # NOT IN lets nulls through in Arrow, so Spark must re-evaluate negated filters.
            if not column or isinstance(spark_filter, Not):
                yield spark_filter

    def partitions(self) -> list[_TreePartition]:
        """Plan the input partitions, reading only the Parquet footers of the locations table."""
        file_system, path = open_store(self._address)
        row_groups = [
            (file.path, group.row_groups[0].id)
            for file in ds.dataset(path, filesystem=file_system).get_fragments()
            for group in file.split_by_row_group(self._is_wanted)
        ]
        n_per_group = max(1, self._n_tasks // max(1, len(row_groups)))
        return [
            _TreePartition(*group, i, n_per_group)
            for group in row_groups
            for i in range(n_per_group)
        ]

    def read(self, partition: _TreePartition | None) -> Iterator[pa.RecordBatch]:
        return storage.to_record_batches(
            self._files(partition) if partition else [], _FILES_SCHEMA
        )

    def _files(self, partition: _TreePartition) -> Iterator[dict]:
        file_system, _ = open_store(self._address)
        with pq.ParquetFile(partition.file, filesystem=file_system) as parquet_file:
            listing = parquet_file.read_row_group(
                partition.row_group, [*_KEY_COLUMNS, "location"]
            )
        trees = listing.filter(self._is_wanted)
        # With more partitions than matching locations, each location's files are sharded.
        n_readers = max(1, partition.n_shares // max(1, len(trees)))
        shard_ids = range(partition.number, len(trees) * n_readers, partition.n_shares)
        listing = self._wanted_files(self._listed(trees, shard_ids, n_readers))
        for location, files in groupby(listing, itemgetter("location")):
            yield from storage.read_location(location, files)

    def _listed(
        self, trees: pa.Table, shard_ids: range, n_readers: int
    ) -> Iterator[dict]:
        for chunk in batched(shard_ids, 10_000):
            for shard_id, tree in zip(
                chunk, trees.take([i // n_readers for i in chunk]).to_pylist()
            ):
                location = tree["location"] = self._qualified(tree["location"])
                files = storage.walk_location(location, shard_id % n_readers, n_readers)
                yield from (tree | file for file in files)

    def _qualified(self, location: str) -> str:
        if re.match(storage.URI_SCHEME_PATTERN, location):
            return location
        return (self._top if location.startswith("/") else self._home) + location

    def _wanted_files(self, listing: Iterator[dict]) -> Iterator[dict]:
        """Apply the path filter in batches, as its setup costs more than reading a small tree."""
        for files in batched(listing, 10_000):
            paths = pa.table(
                {"path": [file["path"] for file in files], "at": range(len(files))}
            )
            yield from (
                files[i] for i in paths.filter(self._is_wanted_path)["at"].to_pylist()
            )


def _translate_filter(
    spark_filter: Filter,
) -> tuple[str, pc.Expression] | tuple[None, None]:
    """Return a filter's column and Arrow predicate, or (None, None) if it can't be pushed down."""
    if isinstance(spark_filter, Not):
        column, predicate = _translate_filter(spark_filter.child)
        return column, column and ~predicate
    if type(spark_filter) in _FILTER_FUNCTIONS and (
        column := spark_filter.attribute[0]
    ) in (*_KEY_COLUMNS, "path"):
        return column, _FILTER_FUNCTIONS[type(spark_filter)](
            pc.field(column), spark_filter.value
        )
    return None, None
