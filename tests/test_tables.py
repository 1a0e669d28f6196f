"""Tests for table sinks and scratch storage."""

from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from repolink.errors import InvalidInput
from repolink.folders import Folder
from repolink.scaling import materialize, scratch_scope
from repolink.scaling.scratch import get_checkpoint_folder
from repolink.sinks.tables import AppendTable, KeyedTable, VersionedTable
from tests.support import assert_rows, create_df


def test_uncommitted_version_is_never_read(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), "id bigint")
    assert table.latest() is None
    table.commit("first", spark.range(2))
    # Simulate an interrupted write: data files exist, but there is no _SUCCESS marker.
    writer = spark.range(9).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    )
    writer.parquet(str(tmp_path / "00000002-second"))
    assert table.latest().count() == 2

    assert table.commit("second", spark.range(3)).count() == 3
    assert table.commit("first", lambda: pytest.fail("computed again")).count() == 2
    assert table.latest().count() == 3


def test_append_is_idempotent_per_label(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), "id bigint")
    assert table.read().isEmpty()
    for label in ("a", "b", "a"):
        table.append(label, spark.range(1))
    assert table.read().count() == 2
    with pytest.raises(ValueError, match="label"):
        table.append("../a", spark.range(1))


def test_appended_parts_are_compacted(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), "id bigint", compact_after=2)
    for label in "abcad":
        table.append(label, spark.range(1))
    assert table.read().count() == 4
    parts_read = {path.split("/")[-2] for path in table.read().inputFiles()}
    assert parts_read == {"00000004-c.base", "00000005-d"}


def test_upserts_and_deletes_survive_compaction(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), "key int, value string", ["key"], compact_after=2
    )
    batches = [
        [(1, "a", False), (2, "b", False), (3, "c", False)],
        [(1, None, False), (2, None, True), (4, None, True)],
        [(3, "d", False)],
        [(2, "e", False)],
    ]
    expected = {}
    for batch_index, changes in enumerate(batches):
        changes_df = create_df(spark, changes, "key int, value string, deleted boolean")
        assert table.upsert(f"step-{batch_index}", changes_df)
        assert not table.upsert("step-0", changes_df)
        expected |= {key: (value, deleted) for key, value, deleted in changes}
        assert_rows(
            table.read(), [(key, row[0]) for key, row in expected.items() if not row[1]]
        )
    parts_read = {path.split("/")[-2] for path in table.read().inputFiles()}
    assert parts_read == {"00000004-step-2.base", "00000005-step-3"}


def test_aggregated_columns_accumulate_across_compaction(spark, tmp_path):
    schema = "key int, total bigint, note string"
    table = KeyedTable(
        spark, str(tmp_path), schema, ["key"], {"total": F.sum}, compact_after=1
    )
    for note in ("a", "b", "b", "c"):
        table.upsert(note, create_df(spark, [(1, 10, note)], schema))
    assert_rows(table.read(), [(1, 30, "c")])


def test_scratch_tables_are_written_to_checkpoint_folder(spark):
    file_path, *_ = materialize(spark.range(3), "numbers").inputFiles()
    assert get_checkpoint_folder(spark).removeprefix("file:") in file_path


def test_scratch_scope_removes_only_its_own_tables(spark):
    def exists(file_path):
        folder, _, name = file_path.rpartition("/")
        return Folder(spark, folder).holds(name)

    unscoped_files = materialize(spark.range(3), "numbers").inputFiles()
    with scratch_scope(spark):
        scoped_files = materialize(spark.range(3), "numbers").inputFiles()
        assert all(map(exists, scoped_files))
    assert all(map(exists, unscoped_files)) and not any(map(exists, scoped_files))


def test_checkpoint_folder_is_required_except_in_local_mode():
    mock_spark = Mock(**{"conf.get.return_value": None})
    for master in ("yarn", "local-cluster[2,1,1024]"):
        mock_spark.sparkContext = Mock(
            master=master, **{"getCheckpointDir.return_value": None}
        )
        with pytest.raises(InvalidInput, match="spark.checkpoint.dir"):
            get_checkpoint_folder(mock_spark)

    mock_spark.sparkContext.master = "local[2]"
    assert get_checkpoint_folder(mock_spark).startswith("file:/")
    mock_spark.sparkContext.setCheckpointDir.assert_not_called()
