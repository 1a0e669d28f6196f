"""Apply a link plan to the tracker's live database.

Spark's JDBC writer supports neither deletes nor conditional inserts, so executors use a DB-API
connection. Values are always passed as bind parameters, never interpolated into the SQL.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import closing
from dataclasses import dataclass
from itertools import batched
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repolink.plans.links import get_deleted_ids, build_new_link_rows


class AppliedCounts(NamedTuple):
    """Counts of links actually deleted and inserted. Both are 0 if the plan was already applied."""

    deleted: int
    inserted: int


@dataclass(frozen=True)
class TrackerDatabase:
    """Writer for the tracker's link table, whose ids are auto-generated and never reused.

    Attributes:
        connect: Opens a DB-API connection. It is called on executors.
        placeholder: The client's bind parameter marker: "?" for SQLite, "%s" for MySQL.
        max_connections: Maximum number of tasks that write concurrently.
        batch_size: Number of links per transaction.
    """

    connect: Callable[[], Any]
    placeholder: str = "?"
    max_connections: int = 8
    batch_size: int = 500

    def apply(self, plan: DataFrame) -> AppliedCounts:
        """Apply all deletes, then all inserts.

        The plan is not applied in a single transaction, but each change is idempotent. A failed
        task can therefore be retried, and an interrupted run is completed by rerunning it.
        ``plan`` must be materialized; a lazy plan would read the table that it is modifying.
        """
        return AppliedCounts(
            self.delete_links(get_deleted_ids(plan)),
            self.insert_links(build_new_link_rows(plan)),
        )

    def delete_links(self, ids: DataFrame) -> int:
        """Delete links by ``id``, one statement per batch."""
        placeholder = self.placeholder

        def delete_batch(cursor: Any, rows: Sequence[dict]) -> None:
            placeholders = ", ".join([placeholder] * len(rows))
            statement = f"DELETE FROM repositories WHERE id IN ({placeholders})"
            cursor.execute(statement, [row["id"] for row in rows])

        return self._send(ids, "id", delete_batch)

    def insert_links(self, links: DataFrame) -> int:
        """Insert links, skipping any whose project or path has been linked since planning."""
        columns = links.columns
        conflict_columns = ["project_id", "url", "root_url"]
        not_exists_clause = " AND ".join(
            f"NOT EXISTS (SELECT 1 FROM repositories WHERE {column} = {self.placeholder})"
            for column in conflict_columns
        )
        statement = (
            f"INSERT INTO repositories ({', '.join(columns)}) "
            f"SELECT {', '.join([self.placeholder] * len(columns))} "
            f"FROM (SELECT 1) AS one_row WHERE {not_exists_clause}"
        )

        def insert_batch(cursor: Any, rows: Sequence[dict]) -> None:
            cursor.executemany(
                statement,
                [[row[c] for c in columns + conflict_columns] for row in rows],
            )

        return self._send(links, "url", insert_batch)

    def _send(
        self,
        df: DataFrame,
        key: str,
        execute_batch: Callable[[Any, Sequence[dict]], None],
    ) -> int:
        """Write in batches, with one sorted key range per connection for database page locality."""
        connect = self.connect
        batch_size = self.batch_size

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            partition_rows = (row for batch in batches for row in batch.to_pylist())
            with closing(connect()) as connection:
                for row_batch in batched(partition_rows, batch_size):
                    cursor = connection.cursor()
                    execute_batch(cursor, row_batch)
                    connection.commit()
                    yield pa.record_batch({"changed": [cursor.rowcount]})

        sorted_df = df.repartitionByRange(
            self.max_connections, key
        ).sortWithinPartitions(key)
        affected_counts = sorted_df.mapInArrow(write_partition, "changed bigint")
        return affected_counts.agg(F.sum("changed")).first()[0] or 0
