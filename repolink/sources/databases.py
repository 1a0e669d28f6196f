"""Read the live tracker and forge databases and transform them into snapshot tables.

Tables are partitioned by id range and read over parallel connections that don't share a
transaction. For a consistent snapshot of a busy system, read from a paused replica.
"""

import sqlite3
from collections.abc import Iterator, Mapping
from contextlib import closing
from dataclasses import dataclass, field
from pathlib import Path
from typing import Protocol

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, concat_ws, lit, sort_array, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from repolink.scaling import skew_join
from repolink.sources.named_export import REPO_LISTING, ROOT_LISTING
from repolink.sources.schemas import SCHEMAS

TRACKER_TABLES = (
    "tracker_projects",
    "tracker_users",
    "tracker_roles",
    "member_roles",
    "repo_links",
)
IDS_PER_CONNECTION = 50_000
MAX_CONNECTIONS_PER_TABLE = 16


class Database(Protocol):
    """A source of live tables. A failed read raises rather than returning an empty table."""

    def read(self, table: str, schema: str) -> DataFrame:
        """Read the columns listed in ``schema`` from a table. The first must be an integer."""


@dataclass(frozen=True)
class JdbcDatabase:
    """A database server, such as MySQL, whose JDBC driver is on Spark's classpath.

    Attributes:
        options: Additional options for Spark's JDBC source, such as the user and password.
    """

    spark: SparkSession
    url: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_connections: int = MAX_CONNECTIONS_PER_TABLE

    def read(self, table: str, schema: str) -> DataFrame:
        spark_schema = StructType.fromDDL(schema)
        key = spark_schema.names[0]
        bounds_query = (
            f"SELECT MIN({key}) AS lowest, MAX({key}) AS highest FROM {table}"
        )
        min_id, max_id = (
            int(bound or 0) for bound in self._load(query=bounds_query).first()
        )
        df = self._load(
            dbtable=table,
            partitionColumn=key,
            lowerBound=min_id,
            upperBound=max_id,
            numPartitions=_get_num_partitions(min_id, max_id, self.max_connections),
        )
        return df.select(
            [col(f.name).cast(f.dataType).alias(f.name) for f in spark_schema]
        )

    def _load(self, **read_options: str | int) -> DataFrame:
        options = {"fetchsize": 10_000, **self.options, "url": self.url, **read_options}
        return self.spark.read.format("jdbc").options(**options).load()


@dataclass(frozen=True)
class SqliteDatabase:
    """A SQLite file on a mount shared with the executors, opened read-only."""

    spark: SparkSession
    path: str
    max_connections: int = MAX_CONNECTIONS_PER_TABLE

    def read(self, table: str, schema: str) -> DataFrame:
        uri = f"{Path(self.path).absolute().as_uri()}?mode=ro"
        with closing(sqlite3.connect(uri, uri=True)) as connection:
            bounds = connection.execute(
                f"SELECT MIN(rowid), MAX(rowid) FROM {table}"
            ).fetchone()
        min_id, max_id = (bound or 0 for bound in bounds)
        n_ranges = _get_num_partitions(min_id, max_id, self.max_connections)
        stride = (max_id - min_id) // n_ranges + 1

        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
        query = f"SELECT {', '.join(arrow_schema.names)} FROM {table} WHERE rowid BETWEEN ? AND ?"

        def read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            starts = (
                min_id + n * stride
                for batch in batches
                for n in batch["id"].to_pylist()
            )
            with closing(sqlite3.connect(uri, uri=True)) as connection:
                for start in starts:
                    cursor = connection.execute(
                        query, (start, min(start + stride - 1, max_id))
                    )
                    while rows := cursor.fetchmany(10_000):
                        columns = [pa.array(values) for values in zip(*rows)]
                        yield pa.record_batch(columns, names=arrow_schema.names).cast(
                            arrow_schema
                        )

        # With ``spark.range``, Spark would use the range's size as the table's and broadcast it.
        # An RDD has no size estimate, so joins are planned from runtime statistics instead.
        range_ids = self.spark.sparkContext.parallelize(
            [(n,) for n in range(n_ranges)], n_ranges
        )
        return self.spark.createDataFrame(range_ids, "id bigint").mapInArrow(
            read_ranges, schema
        )


def read_tracker_tables(database: Database) -> dict[str, DataFrame]:
    """Build the tracker's five snapshot tables from its eight live tables."""
    read = database.read
    projects = read("projects", "id bigint, name string, identifier string, status int")
    modules = (
        read("enabled_modules", "project_id bigint, name string")
        .groupBy(col("project_id").alias("id"))
        .agg(sort_array(collect_set(struct("name")))["name"].alias("modules"))
    )
    users = read("users", "id bigint, type string, status int")
    emails = (
        read("email_addresses", "user_id bigint, address string, is_default boolean")
        .groupBy(col("user_id").alias("id"))
        .agg(sort_array(collect_set(struct("address", "is_default"))).alias("emails"))
    )
    members = read("members", "id bigint, user_id bigint, project_id bigint")
    member_roles = read("member_roles", "member_id bigint, role_id bigint")
    return {
        "tracker_projects": projects.join(modules, "id", "left"),
        "tracker_users": users.join(emails, "id", "left"),
        "tracker_roles": read("roles", SCHEMAS["tracker_roles"]),
        "member_roles": skew_join(
            members.withColumnRenamed("id", "member_id"),
            member_roles.distinct(),
            "member_id",
            "left",
        ),
        "repo_links": tracker_links(database),
    }


def tracker_links(database: Database) -> DataFrame:
    """Read only the tracker's link table."""
    return database.read("repositories", SCHEMAS["repo_links"])


def read_hashed_forge_tables(database: Database) -> dict[str, DataFrame]:
    """Read the hashed forge's snapshot tables."""
    db_tables = {
        "hashed_users": "users",
        "hashed_repos": "repositories",
        "hashed_roles": "roles",
    }
    return {
        name: database.read(table, SCHEMAS[name]) for name, table in db_tables.items()
    }


def read_named_forge_tables(
    database: Database, settings_table: str
) -> dict[str, DataFrame]:
    """Build the named forge's export in the output format of its database client.

    Args:
        database: The forge's database.
        settings_table: The table whose "paths" section holds the storage root.
    """
    settings = database.read(
        settings_table, "ui_id bigint, ui_section string, ui_value string"
    )
    roots = settings.where(col("ui_section") == "paths").dropna(subset="ui_value")
    repos = database.read(
        "repositories",
        "repo_id bigint, repo_name string, repo_type string, user_id bigint",
    )
    repo_owners = skew_join(
        repos, database.read("users", "user_id bigint, email string"), "user_id"
    )
    records = repo_owners.fillna("").select(
        concat_ws("|", "repo_name", "repo_type", "email"), lit(REPO_LISTING)
    )
    export = roots.select("ui_value", lit(ROOT_LISTING)).union(records)
    return {"named_export": export.toDF("line", "listing")}


def _get_num_partitions(min_id: int, max_id: int, max_connections: int) -> int:
    return min((max_id - min_id) // IDS_PER_CONNECTION + 1, max_connections)
