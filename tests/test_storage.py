"""Tests for atomic table writes and scratch data staging in the shared folder."""

from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from changeloom.sinks import folder
from changeloom.sinks.folder import FolderTable, IdempotencyKey
from changeloom.storage import ManagedFolder, scratch_scope, get_shared_folder, stage


@pytest.fixture
def table(spark, tmp_path):
    table = FolderTable(spark, str(tmp_path))
    table.replace(spark.range(3))
    return table


def ids(table) -> list[int]:
    return sorted(row.id for row in table.read().collect())


def test_replace_from_same_table_retains_previous_version(table, tmp_path):
    table.replace(table.read().filter("id > 0"))
    assert ids(table) == [1, 2]
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        "v0000000000",
        "v0000000001",
    ]


def test_failed_append_leaves_table_unchanged(spark, table):
    failing_df = spark.range(10).selectExpr(
        "IF(id < 9, id, raise_error('made-up failure')) AS id"
    )
    with pytest.raises(PySparkException):
        table.append(failing_df)
    assert ids(table) == [0, 1, 2]


def test_append_is_idempotent_per_writer_and_batch(spark, table):
    for writer_id, batch_no in ("a", 0), ("a", 1), ("a", 0), ("a", 1), ("b", 0):
        table.append(spark.range(9, 10), IdempotencyKey(writer_id, batch_no))
    table.replace(table.read())
    table.append(spark.range(9, 10), IdempotencyKey("a", 1))
    assert ids(table) == [0, 1, 2, 9, 9, 9]


def test_reading_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        FolderTable(spark, str(tmp_path)).read()


def test_publish_does_not_overwrite_existing_folder(spark, tmp_path):
    (tmp_path / "taken").mkdir()
    staging_folder = ManagedFolder(spark, str(tmp_path), "drafts")
    staging_folder.create_text(f"{staging_folder.path}/draft/file", "text")
    with pytest.raises(FileExistsError):
        staging_folder.publish("draft", str(tmp_path / "taken"))
    assert not list((tmp_path / "taken").iterdir())


def test_staged_rows_persist_in_shared_folder_until_scope_exit(spark):
    assert get_shared_folder(spark) == spark.conf.get("spark.checkpoint.dir")
    with scratch_scope():
        staged = stage(spark.range(5))
        file = Path(staged.rows.inputFiles()[0].removeprefix("file:"))
        assert (
            staged.size == 5
            and file.is_relative_to(get_shared_folder(spark))
            and file.exists()
        )
    assert not file.exists()


def test_rewrite_preserves_concurrent_appends(spark, table):
    parts = table.head().parts
    table.append(spark.range(9, 10))
    table.substitute(table.read_parts(parts).filter("id > 0"), parts)
    table.substitute(spark.range(50), parts)
    assert ids(table) == [1, 2, 9]


def test_cleanup_retains_versions_from_other_runs(spark, table, tmp_path, monkeypatch):
    monkeypatch.setattr(folder, "READER_GRACE", timedelta(0))
    next_run_table = FolderTable(spark, str(tmp_path))
    for _ in range(2):
        next_run_table.replace(spark.range(1))
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        "v0000000000",
        "v0000000002",
    ]
