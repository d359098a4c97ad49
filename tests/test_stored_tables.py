"""Tests for table sinks that overwrite and upsert data without modifying existing files."""

import pytest
from pyspark.errors import PySparkException

from landtally.files import HadoopFolder
from landtally.sinks.tables import (
    KeyedTable,
    PartitionedTable,
    VersionedTable,
    safe_folder_name,
)
from tests.support.tables import file_states


def test_failed_write_preserves_latest_version(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "table"))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.write(spark.range(3), author="first")
    files_before = file_states(tmp_path)
    with pytest.raises(PySparkException):
        table.write(
            spark.range(6).selectExpr("IF(id < 5, id, raise_error('lost')) AS id")
        )
    assert (table.read().count(), table.remarks()) == (3, {"author": "first"})

    assert table.write(spark.range(5)).count() == 5
    table.clear()
    assert [table.read(version).count() for version in table.versions()] == [3, 5, 0]
    assert files_before.items() <= file_states(tmp_path).items()


def test_replace_overwrites_only_listed_partitions_and_can_empty_them(spark, tmp_path):
    table = PartitionedTable(spark, str(tmp_path), "year")
    table.replace(
        spark.sql("SELECT explode(array(1, 2, 3)) AS year, 'old' AS state"), [1, 2, 3]
    )
    table.replace(spark.sql("SELECT 2 AS year, 'new' AS state"), [2, 3])
    assert sorted(table.read().collect()) == [(1, "old"), (2, "new")]


def test_upsert_replaces_rows_by_key_across_compaction(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], most_layers=2)
    expected = {}
    for step, keys in enumerate((["a", None, "b"], [None], ["a", "c"], ["c"])):
        table.upsert(
            spark.createDataFrame([(key, step) for key in keys], "key string, step int")
        )
        expected.update(dict.fromkeys(keys, step))
        assert sorted(table.read().collect(), key=lambda row: str(row[0])) == sorted(
            expected.items(), key=lambda item: str(item[0])
        )
    assert table.read(
        only_keys_of=spark.sql("SELECT string(NULL) AS key")
    ).collect() == [(None, 1)]


def test_appends_are_compacted_without_losing_or_duplicating_rows(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    max_folders = 0
    for batch_id in range(66):
        table.append(spark.range(batch_id, batch_id + 1, numPartitions=1))
        max_folders = max(max_folders, len(table.folders()))
        assert table.latest_version() == batch_id + 1
    assert (max_folders, len(table.folders())) == (14, 3)
    assert sorted(row.id for row in table.read().collect()) == list(range(66))
    assert table.read(20).count() == 20


def test_write_note_does_not_overwrite_existing_file(spark, tmp_path):
    folder = HadoopFolder(spark, str(tmp_path))
    folder.write_note("note.json", {"writer": "Łu"})
    with pytest.raises(FileExistsError):
        folder.write_note("note.json", {"writer": "second"})
    assert folder.read_note("note.json") == {"writer": "Łu"}


def test_safe_folder_name_sanitises_without_collisions(spark):
    names = ["Osk / Lum", "OSK / LUM", "Osk / Lum ", "Łuʔa", "", "..", None]
    folder_names = [
        row[0]
        for row in spark.createDataFrame([(name,) for name in names], "name string")
        .selectExpr(safe_folder_name("name"))
        .collect()
    ]
    assert len(set(folder_names)) == len(names)
    assert all(
        name.isascii() and name.replace("-", "").isalnum() for name in folder_names
    )
