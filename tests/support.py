"""Helpers to write small snapshots and to compare results."""

from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from io import StringIO
from pathlib import Path
from unittest.mock import patch
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from repolink.sources.schemas import SCHEMAS

OPTIONAL_TABLES = (
    "hashed_roles",
    "link_dump_rejects",
    "tree_locations",
    "tag_events",
    "doc_history",
)
REQUIRED_TABLES = [name for name in SCHEMAS if name not in OPTIONAL_TABLES]


def create_arrow_table(rows: list[tuple], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def create_df(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from tuples and a table name or DDL schema. Short rows are null-padded."""
    return spark.createDataFrame(create_arrow_table(rows, SCHEMAS.get(schema, schema)))


def write_snapshot(directory: Path, tables: Mapping[str, list[tuple]]) -> None:
    defaults = {name: [] for name in REQUIRED_TABLES} | {
        "named_export": [("/r", "paths")]
    }
    for name, rows in (defaults | dict(tables)).items():
        pq.write_table(
            create_arrow_table(rows, SCHEMAS[name]), directory / f"{name}.parquet"
        )


def collect_row_counts(result: DataFrame | pa.Table, *columns: str) -> Counter:
    """Collect rows into a Counter of tuples, with timestamps cast to microseconds."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    values = [
        (
            column.cast("int64") if pa.types.is_timestamp(column.type) else column
        ).to_pylist()
        for column in table.select(list(columns) or table.column_names).columns
    ]
    return Counter(zip(*values))


def assert_rows(result: DataFrame | pa.Table, expected: object, *columns: str) -> None:
    """Assert that a result has exactly the expected rows, in any order."""
    actual = collect_row_counts(result, *columns)
    expected = Counter(expected)
    extra = list(actual - expected)
    missing = list(expected - actual)
    assert not extra and not missing, f"unexpected: {extra[:5]}, missing: {missing[:5]}"


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by ``explain``."""
    with redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue()


@contextmanager
def spark_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


def count_shuffled_rows(df: DataFrame) -> int:
    """Count the rows shuffled to compute a DataFrame with automatic broadcast joins disabled."""

    def sum_shuffle_records(node) -> int:
        name = node.nodeName()
        if name == "AdaptiveSparkPlan" or name.endswith("QueryStage"):
            return sum_shuffle_records(
                node.executedPlan() if name == "AdaptiveSparkPlan" else node.plan()
            )
        records_written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if name == "Exchange"
            else 0
        )
        return records_written + sum(
            sum_shuffle_records(node.children().apply(n))
            for n in range(node.children().size())
        )

    with spark_settings(
        df.sparkSession, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        replanned_df = df.select("*")
        replanned_df.toArrow()
    return sum_shuffle_records(replanned_df._jdf.queryExecution().executedPlan())


def count_spark_jobs(spark: SparkSession, step: Callable[[], object]) -> int:
    """Count the Spark jobs triggered by calling ``step``."""
    sc, job_group = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        step()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    return len(sc.statusTracker().getJobIdsForGroup(job_group))


class Stop(Exception):
    """Simulates a machine crash."""


@contextmanager
def stopping_at(owner: object, step: str) -> Iterator[None]:
    """Patch the function ``step`` on ``owner`` to raise ``Stop``, and assert that it is raised."""
    with patch.object(owner, step, side_effect=Stop), pytest.raises(Stop):
        yield


def run_sql(statement: str, directory: str | Path) -> pa.Table:
    """Run a SQL statement in DuckDB against the tables in a snapshot directory."""
    with duckdb.connect() as connection:
        for table_path in Path(directory).glob("*.parquet"):
            connection.read_parquet(str(table_path)).create_view(table_path.stem)
        return connection.sql(statement).to_arrow_table()


def assert_matches_sql(actual: pa.Table, statement: str, directory: str | Path) -> None:
    """Assert that column names, types and rows match the result of a DuckDB query."""
    expected = run_sql(statement, directory)
    assert [_get_field_signature(field) for field in actual.schema] == list(
        map(_get_field_signature, expected.schema)
    )
    assert_rows(actual, collect_row_counts(expected))


def _get_field_signature(field: pa.Field) -> tuple[str, str]:
    return field.name, (
        "timestamp" if pa.types.is_timestamp(field.type) else str(field.type)
    )
