"""Parquet tables with idempotent writes that are safe to retry after a failure.

A table is a directory of numbered, labelled parts, such as ``00000007-night-42.hashed``. A part
becomes visible atomically when Spark writes its ``_SUCCESS`` file. Parts are never modified or
deleted, and each label is written only once: a retried step finds its existing part and is a
no-op. Concurrent runs write under their own labels; where only one may commit, a ``CommitLog``
resolves the conflict.
"""

import re
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, lit, max_by
from pyspark.sql.types import StructType

from repolink.errors import InvalidInput
from repolink.folders import Folder
from repolink.scaling import (
    TASK_ROWS,
    materialize,
    prefilter,
    semi_join,
    sparse_semi_join,
)
from repolink.scaling.observing import (
    MeasuredRows,
    Metrics,
    compute_metrics,
    write_with_metrics,
)
from repolink.sources.snapshot import STRICT_READ_OPTIONS

# A DataFrame, or a function that builds one and is called only if the write is still needed.
RowSource = DataFrame | Callable[[], DataFrame]
# Maps a column name to the aggregate function that merges a key's changes, such as F.sum.
MergeFunctions = Mapping[str, Callable[[str], Column]]

_LABEL_PATTERN = r"[A-Za-z0-9_.-]+"
_PART_NAME_PATTERN = re.compile(rf"([0-9]{{8}})-({_LABEL_PATTERN})")


class _Part(NamedTuple):
    number: int
    label: str

    @property
    def name(self) -> str:
        return f"{self.number:08d}-{self.label}"


class _MultipartTable:
    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path
        self.schema = schema

    def _parts(self) -> list[_Part]:
        """List all parts, oldest first, including incomplete ones left by interrupted writes."""
        matches = map(
            _PART_NAME_PATTERN.fullmatch, Folder(self.spark, self.path).names()
        )
        return [_Part(int(match[1]), match[2]) for match in matches if match]

    def _complete(self, parts: Sequence[_Part]) -> Iterator[_Part]:
        folder = Folder(self.spark, self.path)
        return (part for part in parts if folder.holds(f"{part.name}/_SUCCESS"))

    def _find(self, label: str, parts: Sequence[_Part]) -> _Part | None:
        return next(
            self._complete([part for part in parts if part.label == label]), None
        )

    def _write_once(
        self, label: str, build_rows: Callable[[_Part], DataFrame]
    ) -> _Part:
        if not re.fullmatch(_LABEL_PATTERN, label):
            raise ValueError(
                f"a label may hold letters, digits, '_', '.' and '-': {label!r}"
            )
        parts = self._parts()
        part = self._find(label, parts)
        if part is None:
            part = _Part(parts[-1].number + 1 if parts else 1, label)
            writer = self._writer(build_rows(part))
            writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
            writer.parquet(f"{self.path}/{part.name}")
        return part

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return df.to(StructType.fromDDL(self.schema)).write

    def _read(self, parts: Sequence[_Part]) -> DataFrame:
        return self._read_folders([part.name for part in parts])

    def _read_folders(self, names: Sequence[str]) -> DataFrame:
        if not names:
            return self.spark.createDataFrame([], self.schema).limit(0)
        reader = self.spark.read.options(
            recursiveFileLookup=True, **STRICT_READ_OPTIONS
        )
        return reader.schema(self.schema).parquet(
            *(f"{self.path}/{name}" for name in names)
        )


class VersionedTable(_MultipartTable):
    """A table in which each part is a full snapshot."""

    def commit(self, label: str, rows: RowSource) -> DataFrame:
        """Write a version if it doesn't already exist, and return the stored rows."""
        return self._read([self._write_once(label, lambda _: _resolve_rows(rows))])

    def commit_measured(
        self, label: str, rows: RowSource, metrics: Metrics
    ) -> MeasuredRows:
        """Commit and collect metrics, which need a separate job only if the version exists."""
        if part := self._find(label, self._parts()):
            return compute_metrics(self._read([part]), metrics)
        return write_with_metrics(
            _resolve_rows(rows), partial(self.commit, label), metrics
        )

    def latest(
        self, label_filter: Callable[[str], bool] = lambda label: True
    ) -> DataFrame | None:
        """Return the latest complete version whose label passes ``label_filter``, or None."""
        newest_first = [
            part for part in reversed(self._parts()) if label_filter(part.label)
        ]
        return next((self._read([part]) for part in self._complete(newest_first)), None)

    def read(self, labels: Collection[str]) -> DataFrame:
        """Read the given versions, which must all be complete."""
        return self._read(list(self._labelled(labels).values()))

    def _labelled(self, labels: Collection[str]) -> dict[str, _Part]:
        parts = self._parts()
        parts_by_label = {label: self._find(label, parts) for label in labels}
        if missing := [label for label, part in parts_by_label.items() if part is None]:
            raise InvalidInput(f"{self.path} lacks the part {missing[0]}")
        return parts_by_label


class BucketedTable(VersionedTable):
    """A versioned table whose parts are partitioned by a ``bucket`` column."""

    def read_buckets(self, buckets: Collection[tuple[str, int]]) -> DataFrame:
        """Read the given (label, bucket number) pairs without listing any other partitions."""
        parts = self._labelled({label for label, _ in buckets})
        return self._read_folders(
            [f"{parts[label].name}/bucket={n}" for label, n in buckets]
        )

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return df.to(
            StructType.fromDDL(f"{self.schema}, bucket int")
        ).write.partitionBy("bucket")


class _LayeredTable(_MultipartTable):
    """A table of incremental parts. Readers skip all parts before the latest compacted *base*."""

    _BASE = ".base"

    def __init__(
        self, spark: SparkSession, path: str, schema: str, compact_after: int | None
    ):
        super().__init__(spark, path, schema)
        self.compact_after = compact_after

    def has(self, label: str) -> bool:
        """Return whether a complete part with this label exists."""
        return self._find(label, self._parts()) is not None

    def _compact_if_due(self, label: str, read_all: Callable[[], DataFrame]) -> None:
        if self.compact_after and len(self._live_parts()) > self.compact_after:
            self._write_once(label + self._BASE, lambda _: read_all())

    def _live_parts(self) -> list[_Part]:
        live_parts = []
        for part in self._complete(self._parts()[::-1]):
            live_parts.append(part)
            if part.label.endswith(self._BASE):
                break
        return live_parts


class AppendTable(_LayeredTable):
    """An append-only table, compacted into a new base after ``compact_after`` parts."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        compact_after: int | None = None,
    ):
        super().__init__(spark, path, schema, compact_after)

    def append(self, label: str, rows: RowSource) -> None:
        """Append rows, unless this label has already been written."""
        self._write_once(label, lambda _: _resolve_rows(rows))
        self._compact_if_due(label, self.read)

    def read(self) -> DataFrame:
        """Return all rows appended so far."""
        return self._read(self._live_parts())


class KeyedTable(_LayeredTable):
    """A merge-on-read table with one row per key, where upserts write only the changed rows.

    Reads return the latest row for each key, except that columns in ``merge`` are aggregated over
    all of the key's rows. After ``compact_after`` upserts, the table is compacted into a new base.
    Readers skip all earlier parts, which the table's owner may then delete.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        merge: MergeFunctions | None = None,
        compact_after: int = 32,
    ):
        super().__init__(
            spark, path, f"{schema}, deleted boolean, part int", compact_after
        )
        self.key = list(key)
        self.merge = merge or {}

    def upsert(self, label: str, changes: DataFrame) -> bool:
        """Apply changes, at most one per key. A row with ``deleted`` set to true deletes its key.

        Returns False, without reading the changes, if the label has already been applied.
        """
        if self.has(label):
            return False
        if "deleted" not in changes.columns:
            changes = changes.withColumn("deleted", lit(False))
        self._write_once(
            label, lambda part: changes.withColumn("part", lit(part.number))
        )
        self._compact_if_due(label, self._current_rows)
        return True

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        return self._current_rows().drop("deleted", "part")

    def look_up(self, lookup_df: DataFrame) -> DataFrame:
        """Return the current rows matching the materialized ``lookup_df``, shuffling few others."""
        changes = self._read(self._live_parts())
        join_keys = lookup_df.columns
        if set(join_keys) <= set(self.key):
            return self._folded(sparse_semi_join(changes, lookup_df, join_keys)).drop(
                "deleted", "part"
            )
        # A key may match only on outdated values, so filter again on its current row.
        keys = materialize(
            sparse_semi_join(changes, lookup_df, join_keys).select(*self.key), "keys"
        )
        return semi_join(self.look_up(keys), lookup_df, join_keys)

    def read_ranges(self, key_prefixes: DataFrame) -> DataFrame:
        """Return the current rows matching the materialized ``key_prefixes``, range-partitioned.

        Each task gets a key range with about ``TASK_ROWS`` changes. Grouping by the prefix columns
        then shuffles little more than one row per group, while large groups are still spread over
        many tasks. The result may include a few false positives, so an exact join must follow.
        """
        changes = prefilter(
            self._read(self._live_parts()), key_prefixes, key_prefixes.columns
        )
        n_tasks = max(
            self.spark.sparkContext.defaultParallelism, -(-changes.count() // TASK_ROWS)
        )
        return self._folded(changes.repartitionByRange(n_tasks, *self.key)).drop(
            "deleted", "part"
        )

    def _current_rows(self) -> DataFrame:
        return self._folded(self._read(self._live_parts()))

    def _folded(self, changes: DataFrame) -> DataFrame:
        agg_exprs = [
            (
                self.merge[name](name) if name in self.merge else max_by(name, "part")
            ).alias(name)
            for name in changes.drop(*self.key).columns
        ]
        return changes.groupBy(*self.key).agg(*agg_exprs).filter(~col("deleted"))


def _resolve_rows(rows: RowSource) -> DataFrame:
    return rows if isinstance(rows, DataFrame) else rows()
