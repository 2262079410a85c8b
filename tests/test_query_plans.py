"""Tests for physical plan properties that determine how the jobs scale."""

import re

import pytest

from changeloom.operators.decoding import to_events
from changeloom.operators.merge import apply_writes
from changeloom.operators.writes import build_writes_from_log
from changeloom.plans.audits import approx_touched_samples
from changeloom.plans.prediction import forecast_change_volume
from changeloom.sources.tables import read_table

# The JVM does not JIT-compile methods whose bytecode exceeds this size.
MAX_COMPILED_METHOD_BYTES = 8000


@pytest.fixture
def session(spark):
    """Return a session with AQE disabled, so the full plan is available before execution."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    return session


@pytest.fixture
def explain(capsys):
    def capture_plan(df, mode="formatted") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture
def sync(session, odd_dir):
    writes = build_writes_from_log(read_table(session, odd_dir, "change_log"))
    return apply_writes(read_table(session, odd_dir, "sample_details"), writes)


def test_sync_parses_once_in_jvm_and_does_not_shuffle_payload(sync, explain):
    plan = explain(sync)
    assert plan.count("from_json") == plan.count("parseJson") == 1
    assert "Python" not in plan and "msg_key" not in plan
    shuffle_inputs = re.findall(r"\) Exchange\nInput.*", plan)
    assert len(shuffle_inputs) == 4
    assert not any(
        re.search("msg_value|payload|image", columns) for columns in shuffle_inputs
    )


def test_decoding_codegen_stays_below_jit_limit(session, odd_dir, sync, explain):
    events = to_events(read_table(session, odd_dir, "change_log"))
    for df in events, sync:
        method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", explain(df, "codegen"))
        assert max(map(int, method_sizes)) < MAX_COMPILED_METHOD_BYTES


def test_forecast_pushes_down_time_filter_and_prunes_payload(session, odd_dir, explain):
    plan = explain(forecast_change_volume(session, odd_dir))
    assert "LessThan(arrival_ts" in plan and "msg_value" not in plan


def test_approx_touched_samples_does_not_shuffle_ids(session, odd_dir, explain):
    plan = explain(approx_touched_samples(session, odd_dir))
    shuffle_inputs = re.findall(r"\) Exchange\nInput.*", plan)
    assert any("partition_no" in columns for columns in shuffle_inputs)
    assert not any(re.search("sample_id|tx_id", columns) for columns in shuffle_inputs)
