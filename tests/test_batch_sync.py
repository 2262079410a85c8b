"""Tests for the batch jobs, including their side outputs and run reports."""

import pytest
from pyspark.sql.functions import isnull

from changeloom.plans import batch_sync
from changeloom.plans.inputs import read_target
from changeloom.plans.sessions import split_actions
from changeloom.plans.target import initial_load
from changeloom.sinks.archive import write_json_lines
from changeloom.sinks.folder import FolderTable
from changeloom.sources.archive import read_json_lines
from changeloom.sources.tables import read_table
from tests.support import one_by_one
from tests.support.made_up import (
    CHILD_TOPIC,
    PARENT_TOPIC,
    change,
    marker,
    record,
    write_tables,
)
from tests.support.results import (
    assert_same_rows,
    read_latest_report,
    collect_rows,
    read_table_rows,
)


def read_stored_rows(spark, table_dir, *columns) -> list[tuple]:
    return sorted(
        map(tuple, FolderTable(spark, str(table_dir)).read().select(*columns).collect())
    )


def reference_sync(data_dir: str) -> list[dict]:
    records = read_table_rows(data_dir, "change_log")
    return one_by_one.sync(records, read_table_rows(data_dir, "sample_details"))


def test_batch_sync_matches_reference(spark, odd_dir, data_root):
    for data_dir in odd_dir, str(data_root / "sf0.01"):
        synced = collect_rows(batch_sync.sync_batch(spark, data_dir))
        assert_same_rows(synced, reference_sync(data_dir))


def test_skipped_records_and_empty_sessions_are_reported(spark, tmp_path):
    changes = [
        record(PARENT_TOPIC, 0, "{"),
        change(PARENT_TOPIC, 0, "", Id=1),
        change(PARENT_TOPIC, 0, "a", Id=1),
        change(CHILD_TOPIC, 0, "b", Id=1),
    ]
    data_dir = write_tables(tmp_path / "in", change_log=changes)
    batch_sync.sync_batch(spark, data_dir, str(tmp_path))
    assert {
        name: count for name, count in read_latest_report(tmp_path).items() if count
    } == {
        "job": "sync_batch",
        "rows_read": 4,
        "skipped_malformed": 1,
        "skipped_no_tx": 1,
        "sessions": 2,
        "empty_sessions": 1,
    }
    batch_sync.sync_per_sample(spark, data_dir, str(tmp_path))
    assert read_latest_report(tmp_path)["skipped_no_key"] == 1


@pytest.mark.parametrize("job", [batch_sync.sync_batch, batch_sync.sync_per_sample])
def test_report_is_written_when_all_records_are_rejected(spark, tmp_path, job):
    data_dir = write_tables(tmp_path / "in", change_log=[record(PARENT_TOPIC, 0, "{")])
    assert job(spark, data_dir, str(tmp_path)).isEmpty()
    assert read_latest_report(tmp_path)["skipped_malformed"] == 1


def test_upserts_with_invalid_keys_are_quarantined(spark, tmp_path):
    changes = [change(PARENT_TOPIC, 0, "a", Id="x"), change(PARENT_TOPIC, 0, "b", Id=2)]
    data_dir = write_tables(tmp_path / "in", change_log=changes)
    batch_sync.sync_strict_values(spark, data_dir, str(tmp_path))
    assert read_stored_rows(
        spark, tmp_path / "quarantined_writes", "tx_id", "sample_id"
    ) == [("a", 0)]
    assert read_stored_rows(
        spark, tmp_path / "sample_details", "sample_id", "first_name"
    ) == [(2, None)]


def test_pending_transaction_is_applied_once_completed_in_later_run(spark, tmp_path):
    first_dir = write_tables(
        tmp_path / "first",
        change_log=[
            change(PARENT_TOPIC, 0, "held", lsn="1", Id=1, PatientFirstName="Ada"),
            change(PARENT_TOPIC, 0, "whole", lsn="3", Id=2, PatientFirstName="Zoë"),
        ],
        tx_markers=[marker(1, "held", "END", 2), marker(1, "whole", "END", 1)],
    )
    late_change = change(
        CHILD_TOPIC, 900, "held", lsn="2", SampleId=1, AdditionalInformation="n"
    )
    second_dir = write_tables(tmp_path / "second", change_log=[late_change])
    columns = ("sample_id", "first_name", "info")

    batch_sync.sync_complete_transactions(spark, first_dir, str(tmp_path))
    assert read_stored_rows(spark, tmp_path / "sample_details", *columns) == [
        (2, "Zoë", None)
    ]
    assert read_stored_rows(
        spark, tmp_path / "held_transactions", "tx_id", "status"
    ) == [("held", "short")]
    assert read_stored_rows(
        spark, tmp_path / "pending_events", "tx_id", "first_name"
    ) == [("held", "Ada")]

    batch_sync.sync_complete_transactions(spark, second_dir, str(tmp_path))
    assert read_stored_rows(spark, tmp_path / "sample_details", *columns) == [
        (1, "Ada", "n"),
        (2, "Zoë", None),
    ]
    assert read_stored_rows(spark, tmp_path / "pending_events", "tx_id") == []


def test_upserts_and_deletes_are_written_to_separate_tables(spark, tmp_path):
    changes = [
        change(PARENT_TOPIC, 0, "t", "d", Id=1),
        change(PARENT_TOPIC, 0, "t", "c", Id=2),
    ]
    split_actions(
        spark, write_tables(tmp_path / "in", change_log=changes), str(tmp_path)
    )
    assert read_stored_rows(spark, tmp_path / "upserts", "step", "sample_id") == [
        (1, 2)
    ]
    assert read_stored_rows(spark, tmp_path / "deletes", "step", "sample_id") == [
        (2, 1)
    ]


def test_backfill_reports_orphan_children(spark, tmp_path):
    infos = [(10, 1, "kept"), (11, 2, "lost"), (12, None, "lost")]
    samples = [(1, "Ada", "", "")]
    data_dir = write_tables(tmp_path / "in", source_samples=samples, source_infos=infos)
    initial_load(spark, data_dir, str(tmp_path))
    assert read_stored_rows(spark, tmp_path / "parentless_children", "child_id") == [
        (11,),
        (12,),
    ]


def test_json_lines_round_trip_preserves_records(spark, odd_dir, tmp_path):
    write_json_lines(
        read_table(spark, odd_dir, "change_log"), str(tmp_path / "archive")
    )
    lines_df = read_json_lines(spark, str(tmp_path / "archive"))
    valid_df = lines_df.filter(isnull("damage")).drop("damage")
    assert_same_rows(collect_rows(valid_df), read_table_rows(odd_dir, "change_log"))


def test_rebuild_quarantines_corrupt_lines(spark, odd_dir, tmp_path):
    archive_dir = tmp_path / "archive"
    write_json_lines(read_table(spark, odd_dir, "change_log"), str(archive_dir))
    # Synthetic corrupt input: one truncated line, and one with no partition or offset.
    (archive_dir / "upload.json").write_text('{"topic":\n{"topic": "x.Samples"}\n')

    target_df = read_target(spark, odd_dir)
    rebuilt_df = batch_sync.sync_from_archive(
        spark, str(archive_dir), target_df, str(tmp_path)
    )
    assert_same_rows(collect_rows(rebuilt_df), reference_sync(odd_dir))
    assert read_stored_rows(spark, tmp_path / "damaged_lines", "reason") == [
        ("incomplete",),
        ("unparsed",),
    ]
