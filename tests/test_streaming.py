"""Tests that streaming results are unaffected by micro-batch boundaries, restarts and failures."""

import json
import time
from datetime import timedelta
from zipfile import ZipFile

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from changeloom.operators import skew
from changeloom.operators.decoding import make_record_projection
from changeloom.plans import streams, target_sql
from changeloom.rules import SyncRules
from changeloom.runs import JobRun
from changeloom.sinks.archive import RecordArchive
from changeloom.sinks.target import FolderTarget, ensure_loaded
from changeloom.sources.tables import (
    RECORD_SCHEMA,
    TARGET_SCHEMA,
    read_table,
    stream_table,
)
from changeloom.streaming import journal
from changeloom.streaming.live import LiveSync
from changeloom.streaming.stalls import get_stall_statuses, build_watch_list_writer
from tests.support.made_up import (
    CHILD_TOPIC,
    PARENT_TOPIC,
    at,
    change,
    marker,
    record,
    write_tables,
)
from tests.support.results import assert_same_rows, collect_rows, query_rows


@pytest.fixture
def uploading(spark):
    """Return a session using Hadoop's default LocalFileSystem, which supports state snapshot uploads."""
    session = spark.newSession()
    session.conf.set("fs.file.impl", "org.apache.hadoop.fs.LocalFileSystem")
    session.conf.set("fs.file.impl.disable.cache", "true")
    return session


def make_stream(spark, base_dir, rows):
    return stream_table(
        spark, write_tables(base_dir / "in", change_log=rows), "change_log"
    )


def make_empty_target(spark, base_dir, target_cls=FolderTarget):
    empty_df = spark.createDataFrame([], TARGET_SCHEMA)
    return ensure_loaded(target_cls(spark, str(base_dir / "target")), empty_df)


def list_parquet_files(base_dir) -> set:
    return {(path, path.stat().st_mtime_ns) for path in base_dir.rglob("*.parquet")}


def read_latest_state_snapshots(output_dir) -> list[dict]:
    """Return each state partition's latest snapshot metadata, asserting it has no changelog to replay."""
    snapshots = []
    for partition in output_dir.glob("journal/checkpoint-0/state/*/[0-9]*"):
        assert not list(partition.glob("*.changelog"))
        with ZipFile(
            max(partition.glob("*.zip"), key=lambda path: int(path.stem))
        ) as snapshot:
            snapshots.append(json.loads(snapshot.read("metadata").splitlines()[-1]))
    return snapshots


def test_inactivity_equal_to_gap_does_not_split_session_across_batches(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(journal, "ROWS_PER_FILE", 0.5)
    log = [change(PARENT_TOPIC, seconds, "t", Id=1) for seconds in (0, 5, 10)]
    log += [
        change(PARENT_TOPIC, 4.999999, "other", Id=1),
        change(PARENT_TOPIC, 20, "later", Id=1),
    ]
    sessions = collect_rows(
        streams.stream_sessions(spark, write_tables(tmp_path, change_log=log))
    )
    assert [
        (row["close_ts"], row["n_events"]) for row in sessions if row["tx_id"] == "t"
    ] == [(at(15), 3)]


def test_session_stream_deduplicates_with_single_stateful_operator(
    uploading, tmp_path, monkeypatch
):
    monkeypatch.setattr(journal, "ROWS_PER_FILE", 8)
    log = [
        change(PARENT_TOPIC, 0, "t", Id=1),
        change(CHILD_TOPIC, 0, "t"),
        change(PARENT_TOPIC, 9, "t", "d"),
    ]
    log += [record(PARENT_TOPIC, 5, None), change(PARENT_TOPIC, 5, None, Id=1)]
    data_dir = write_tables(tmp_path / "in", change_log=log * 2 + log[:1] * 20)
    sessions = collect_rows(streams.stream_sessions(uploading, data_dir, str(tmp_path)))
    assert sorted(
        (row["close_ts"], row["n_events"], row["last_kind"]) for row in sessions
    ) == [
        (at(5), 2, "child_upsert"),
        (at(14), 1, "parent_delete"),
    ]
    assert len(list(tmp_path.glob("journal/checkpoint-0/state/[0-9]*"))) == 1
    assert {
        snapshot["numKeys"] for snapshot in read_latest_state_snapshots(tmp_path)
    } == {0}


@pytest.mark.parametrize("most_broadcast", [0, 100], ids=["shuffled", "broadcast"])
def test_joined_view_handles_edge_cases_without_redundant_scans(
    spark, tmp_path, monkeypatch, most_broadcast
):
    hot_keys_calls = []
    original_hot_keys = skew.hot_keys

    def spy_hot_keys(staged, keys):
        hot_keys_calls.append(keys)
        return original_hot_keys(staged, keys)

    monkeypatch.setattr(skew, "hot_keys", spy_hot_keys)
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", most_broadcast)
    monkeypatch.setattr(
        type(spark.range(0)),
        "repartitionByRange",
        lambda *_: pytest.fail("the log was sorted"),
    )
    source_tables = {
        "source_samples": [(key, "Ada", None, None) for key in (0, 1, 2, 3)],
        "source_infos": [
            (10, 1, "older"),
            (11, 1, "moves"),
            (12, None, "loose"),
            (13, 4, None),
        ],
    }
    log = [
        change(
            CHILD_TOPIC,
            0,
            "t",
            lsn="5",
            Id=11,
            SampleId=2,
            AdditionalInformation="moved",
        ),
        change(CHILD_TOPIC, 1, "t", lsn="5", Id=12, SampleId=0),
        change(PARENT_TOPIC, 2, "t", "d", lsn="5", Id=3),
        record(CHILD_TOPIC, 3, None),
        change(
            CHILD_TOPIC,
            4,
            "t",
            lsn="4",
            Id=11,
            SampleId=1,
            AdditionalInformation="stale",
        ),
        change(CHILD_TOPIC, 5, "t", lsn="6", Id=12, SampleId=None),
        change(PARENT_TOPIC, 6, "t", lsn="4", Id=3),
        change(PARENT_TOPIC, 7, "t", lsn="6", Id=4),
        change(PARENT_TOPIC, 8, "t", lsn="7", Id=None),
    ]
    final_child_ids = {0: None, 1: 10, 2: 11, 4: 13}
    for n_records, expected_child_ids in (
        (4, {0: 12, 1: 10, 2: 11}),
        (8, final_child_ids),
        (9, final_child_ids),
    ):
        data_dir = write_tables(
            tmp_path / "in", change_log=log[:n_records] * 2, **source_tables
        )
        rows = collect_rows(streams.stream_joined_view(spark, data_dir, str(tmp_path)))
        assert {row["sample_id"]: row["child_id"] for row in rows} == expected_child_ids
        assert_same_rows(
            rows, query_rows(data_dir, target_sql.SAMPLES_WITH_LATEST_NOTES)
        )
    assert hot_keys_calls == ([] if most_broadcast else [["sample_id"]] * 2)


def test_joined_view_recovers_versions_stored_before_crash(
    spark, tmp_path, monkeypatch
):
    original_apply = FolderTarget.apply

    def crash_in_second_batch(view, writes, idempotency_key):
        if idempotency_key.batch_no == 1:
            raise OSError("made-up crash")
        original_apply(view, writes, idempotency_key)

    monkeypatch.setattr(journal, "ROWS_PER_FILE", 2)
    log = [change(PARENT_TOPIC, key, "t", Id=key) for key in range(1, 7)]
    data_dir = write_tables(tmp_path / "in", change_log=log)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up"
    ):
        patch.setattr(FolderTarget, "apply", crash_in_second_batch)
        streams.stream_joined_view(spark, data_dir, str(tmp_path))
    rows = collect_rows(streams.stream_joined_view(spark, data_dir, str(tmp_path)))
    assert sorted(row["sample_id"] for row in rows) == [*range(1, 7)]


def test_stream_restores_spark_conf_and_stops_queries(spark, tmp_path):
    def get_spark_conf() -> dict[str, str]:
        return {
            name: value
            for name, value in spark.conf.getAll.items()
            if "variant" not in name
        }

    original_conf = get_spark_conf()
    streams.stream_actions(spark, write_tables(tmp_path))
    assert get_spark_conf() == original_conf and not spark.streams.active


@pytest.mark.parametrize("in_order", [False, True], ids=["files", "broker"])
def test_slow_sink_and_small_batches_do_not_split_pending_transaction(
    spark, tmp_path, in_order
):
    class SlowTarget(FolderTarget):
        def apply(self, writes, idempotency_key=None):
            time.sleep(1)
            applied_batches.append(idempotency_key.batch_no)
            super().apply(writes, idempotency_key)

    log = [
        change(PARENT_TOPIC, -60, "earlier", Id=2),
        change(PARENT_TOPIC, 0, "t", Id=1, PatientFirstName="Ada"),
        record(PARENT_TOPIC, 0, "made-up noise"),
        change(CHILD_TOPIC, 0.01, "t", Id=9, AdditionalInformation="n"),
    ]
    for row in log:
        record_df = spark.createDataFrame([row], RECORD_SCHEMA).coalesce(1)
        record_df.write.mode("append").parquet(str(tmp_path / "source"))
    reader = spark.readStream.schema(RECORD_SCHEMA).option("maxFilesPerTrigger", 1)

    run = JobRun(spark, str(tmp_path))
    target = make_empty_target(spark, tmp_path, SlowTarget)
    applied_batches = []
    live_sync = LiveSync(
        run, target, SyncRules(gap=timedelta(milliseconds=50)), in_order
    )
    query = live_sync.start(
        reader.parquet(str(tmp_path / "source")), timedelta(milliseconds=200)
    )
    run.report.follow(query, until=lambda: live_sync.is_idle)
    rows = sorted(target.read().select("first_name", "child_id", "info").collect())
    assert rows == [("", None, None), ("Ada", 9, "n")]
    assert applied_batches == ([1, 4] if in_order else [4])


def test_transaction_transitions_from_waiting_to_stalled_to_ended_late(spark, tmp_path):
    run = JobRun(spark, str(tmp_path))
    timeout = timedelta(minutes=1)
    watch_list = run.table("watch_list")

    def ingest_and_get_statuses(*records) -> dict[str, str]:
        existing_files = list_parquet_files(tmp_path / "watch_list")
        run.journal().play(
            make_stream(spark, tmp_path, records),
            make_record_projection(["tx_id"], SyncRules(markers=True)),
            lambda df: build_watch_list_writer(df, watch_list, timeout),
            ends=False,
        )
        current_paths = {
            path.removeprefix("file://") for path in watch_list.read().inputFiles()
        }
        assert {str(path) for path, _ in existing_files} < current_paths
        return {
            row.tx_id: row.status
            for row in get_stall_statuses(watch_list, timeout).collect()
        }

    initial_markers = (
        marker(0, "slow", "BEGIN"),
        marker(0, "quick", "BEGIN"),
        marker(1, "quick", "END"),
    )
    assert ingest_and_get_statuses(*initial_markers, record("heartbeat", 60, None)) == {
        "slow": "waiting"
    }
    assert ingest_and_get_statuses(marker(61, "quick", "BEGIN")) == {
        "slow": "never_ended"
    }
    assert ingest_and_get_statuses(marker(500, "slow", "END")) == {"slow": "ended_late"}


def test_archive_stores_each_record_exactly_once_and_unchanged(
    spark, odd_dir, tmp_path
):
    archive = RecordArchive(spark, str(tmp_path / "archive"))
    log = read_table(spark, odd_dir, "change_log")
    archive.add(log.filter("partition_no = 0"))
    for _ in range(2):
        streams.archive_change_log(spark, odd_dir, str(tmp_path))
    assert_same_rows(
        collect_rows(archive.read().select(*log.columns)), collect_rows(log.distinct())
    )
    assert (
        tmp_path / "archive" / "arrival_day=2025-03-19" / f"topic_folder={PARENT_TOPIC}"
    ).is_dir()


def test_archive_reads_only_partitions_affected_by_batch(spark, tmp_path):
    archive = RecordArchive(spark, str(tmp_path))
    unrelated_partition = tmp_path / "arrival_day=2020-01-01" / "made_up=layout"
    unrelated_partition.mkdir(parents=True)
    (unrelated_partition / "unreadable.parquet").write_text("made-up damage")
    for _ in range(2):
        archive.add(
            spark.createDataFrame(
                [(PARENT_TOPIC, 0, 7, at(0), None, "x")], RECORD_SCHEMA
            )
        )
    assert pq.read_table(tmp_path / "arrival_day=2025-03-19").num_rows == 1
