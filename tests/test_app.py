"""Tests for the entry point and its settings. All hosts and credentials are fake."""

import json
import logging
import os
import shutil
import subprocess
import sys
from pathlib import Path
from unittest.mock import Mock

import pyspark
import pytest

import changeloom
from changeloom import app
from changeloom.plans import catalog
from changeloom.runs import JobRun
from changeloom.sources import kafka
from changeloom.sources.tables import COMMIT_SCHEMA, stream_table
from tests.support.made_up import (
    CHILD_TOPIC,
    PARENT_TOPIC,
    at,
    change,
    marker,
    write_tables,
)
from tests.support.results import collect_rows

LOG = [
    change(PARENT_TOPIC, 0, "t", Id=1, PatientFirstName="Ada"),
    change(CHILD_TOPIC, 8, "t", AdditionalInformation="n"),
    change("other.Samples", 0, "u", Id=2),
]
COMMITS = [
    ("details-sync", PARENT_TOPIC, 0, 90, at(0)),
    ("details-sync", PARENT_TOPIC, 0, 40, at(1)),
    ("details-sync", CHILD_TOPIC, 1, 7, at(0)),
    ("another", PARENT_TOPIC, 0, 99, at(2)),
]


@pytest.fixture
def folders(tmp_path) -> list[str]:
    data_dir = write_tables(
        tmp_path / "in",
        change_log=LOG,
        tx_markers=[marker(4, "t", "END")],
        group_offsets=COMMITS,
    )
    return [f"-Ddata.dir={data_dir}", f"-Doutput.dir={tmp_path / 'out'}"]


def collect_target_rows(target) -> list[tuple]:
    return [
        tuple(row)
        for row in target.read().select("sample_id", "first_name", "info").collect()
    ]


@pytest.mark.parametrize(
    "setting",
    [
        "session.timeout.ms=5s",
        "session.timeout.ms=1_000",
        "session.timeout.ms=0",
        "session.timeout=5000",
        "sink.max.retries=-1",
        "sync.clear_child=yes",
        "run.mode=live",
        "database.upsert.form=replace",
    ],
)
def test_rejects_invalid_settings_before_writing_output(folders, tmp_path, setting):
    assert (
        app.main([*folders, f"-D{setting}"], {"DATABASE_URL": "jdbc:none"})
        == app.BAD_SETTINGS
    )
    assert not (tmp_path / "out").exists()


def test_cli_propagates_exit_code(folders):
    command = [
        sys.executable,
        "-m",
        "changeloom",
        *folders,
        "-Dsession.timeout.ms=soon",
    ]
    root = Path(changeloom.__file__).parent.parent
    result = subprocess.run(
        command, cwd=root, capture_output=True, text=True, timeout=120
    )
    assert (
        result.returncode == app.BAD_SETTINGS and "session.timeout.ms" in result.stderr
    )


def test_returns_failure_code_without_logging_secrets(spark, tmp_path, caplog):
    caplog.set_level(logging.INFO, "changeloom")
    arguments = [f"-Ddata.dir={tmp_path / 'nowhere'}", f"-Doutput.dir={tmp_path}"]
    assert (
        app.main(arguments, {"DATABASE_PASSWORD": "made-up-secret"}, spark)
        == app.FAILURE
    )
    assert (
        "'session.timeout.ms': '5000'" in caplog.text
        and "made-up-secret" not in caplog.text
    )


def test_logs_exception_type_without_message(spark, folders, monkeypatch, caplog):
    monkeypatch.setattr(
        app.SyncJob, "run", Mock(side_effect=OSError("refused row: Made Up"))
    )
    assert app.main(folders, {}, spark) == app.FAILURE
    assert "OSError" in caplog.text and "Made Up" not in caplog.text


def test_batch_run_reads_only_configured_topics_and_is_idempotent(
    spark, folders, tmp_path
):
    for _ in range(2):
        assert app.main(folders, {}, spark) == app.SUCCESS
        assert collect_target_rows(JobRun(spark, str(tmp_path / "out")).target()) == [
            (1, "Ada", None)
        ]


# Test-only JDBC driver that accepts "jdbc:derby-relay:" URLs and delegates to embedded Derby.
RELAY_DRIVER = """
public class Relay extends org.apache.derby.jdbc.EmbeddedDriver {
    public boolean acceptsURL(String url) { return url.startsWith("jdbc:derby-relay:"); }
    public java.sql.Connection connect(String url, java.util.Properties given)
            throws java.sql.SQLException {
        return acceptsURL(url) ? super.connect(url.replace("-relay", ""), given) : null;
    }
}"""


@pytest.mark.skipif(not shutil.which("javac"), reason="needs a Java compiler")
def test_loads_jdbc_driver_from_submitted_jar(folders, tmp_path):
    def run(*command: str) -> None:
        environment = os.environ | {
            "PYTHONPATH": str(Path(changeloom.__file__).parent.parent),
            "PYSPARK_SUBMIT_ARGS": "--master local[2] --jars relay.jar pyspark-shell",
        }
        subprocess.run(command, cwd=tmp_path, env=environment, check=True, timeout=300)

    (tmp_path / "Relay.java").write_text(RELAY_DRIVER)
    run(
        "javac",
        "-proc:none",
        "-cp",
        f"{Path(pyspark.__file__).parent}/jars/*",
        "Relay.java",
    )
    run("jar", "cf", "relay.jar", "Relay.class")
    database_args = (
        "-Ddatabase.url=jdbc:derby-relay:memory:lab;create=true",
        "-Ddatabase.driver=Relay",
    )
    run(sys.executable, "-m", "changeloom", *folders, *database_args)


def test_live_run_starts_from_committed_offsets(spark, folders, tmp_path, monkeypatch):
    subscriptions = []

    def fake_stream_topics(session, servers, topics, starting_offsets):
        subscriptions.append((servers, topics, json.loads(starting_offsets)))
        return stream_table(session, str(tmp_path / "in"), "change_log").filter(
            "topic LIKE 'lab%'"
        )

    monkeypatch.setattr(kafka, "stream_topics", fake_stream_topics)
    environment = {
        "RUN_MODE": "live",
        "STOP_WHEN_IDLE": "true",
        "KAFKA_BOOTSTRAP_SERVERS": "broker.invalid:9092",
        "SESSION_TIMEOUT_MS": "500",
        "REPORT_INTERVAL_MS": "100",
    }
    assert app.main(folders, environment, spark) == app.SUCCESS
    expected_offsets = {PARENT_TOPIC: {"0": 40}, CHILD_TOPIC: {"1": 7}}
    assert subscriptions == [
        ("broker.invalid:9092", [PARENT_TOPIC, CHILD_TOPIC], expected_offsets)
    ]
    assert collect_target_rows(JobRun(spark, str(tmp_path / "out")).target()) == [
        (1, "Ada", "n")
    ]


def test_catalog_runs_job_by_name(spark, folders, tmp_path):
    catalog.main(
        ["session_actions", str(tmp_path / "in"), str(tmp_path / "out")], spark
    )
    result = JobRun(spark, str(tmp_path / "out")).table("result")
    assert sorted(collect_target_rows(result)) == [(1, "Ada", None), (2, "", None)]


def test_starting_offsets_raises_for_topic_without_commit(spark):
    commits_df = spark.createDataFrame(COMMITS, COMMIT_SCHEMA)
    with pytest.raises(LookupError, match=CHILD_TOPIC):
        kafka.starting_offsets(commits_df, "another", [PARENT_TOPIC, CHILD_TOPIC])


def test_kafka_source_subscribes_to_topics_and_decodes_messages(spark):
    schema = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp"
    messages_df = spark.createDataFrame(
        [(None, b"a\xff", PARENT_TOPIC, 3, 4, at(0))], schema
    )
    mock_spark = Mock(**{"sparkContext.defaultParallelism": 3})
    mock_format = mock_spark.readStream.format
    mock_format.return_value.option.return_value.load.return_value = messages_df

    (row,) = collect_rows(
        kafka.stream_topics(mock_spark, "broker.invalid:9092", ["a", "b"], "earliest")
    )
    mock_format.assert_called_once_with("kafka")
    mock_format().option.assert_called_once_with(
        "kafka.bootstrap.servers", "broker.invalid:9092"
    )
    mock_format().option().load.assert_called_once_with(
        subscribe="a,b", startingOffsets="earliest", maxOffsetsPerTrigger=600_000
    )
    assert list(row.values()) == [
        PARENT_TOPIC,
        3,
        4,
        at(0),
        None,
        "a\N{REPLACEMENT CHARACTER}",
    ]
