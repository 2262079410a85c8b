"""Tests for session boundaries and the writes each session produces."""

from datetime import timedelta

import pytest
from pyspark.sql.functions import col

from changeloom.functions.clock import timestamp_literal
from changeloom.operators.decoding import to_events
from changeloom.operators.sessions import sessionize
from changeloom.operators.writes import build_writes_from_log
from changeloom.rules import SyncRules, UpsertRule
from changeloom.sources.tables import RECORD_SCHEMA
from tests.support.made_up import CHILD_TOPIC, PARENT_TOPIC, at, change, marker
from tests.support.results import collect_rows


def sessionize_records(spark, records, rules=SyncRules()):
    return sessionize(
        to_events(spark.createDataFrame(records, RECORD_SCHEMA), rules), {}
    )


def collect_session_bounds(sessions) -> list[tuple]:
    return sorted((row["start_ts"], row["close_ts"]) for row in collect_rows(sessions))


def test_session_splits_only_when_inactivity_exceeds_gap(spark):
    records = [
        change(PARENT_TOPIC, seconds, "t", Id=1) for seconds in (1, 1, 6, 11, 16.000001)
    ]
    assert collect_session_bounds(sessionize_records(spark, records)) == [
        (at(1), at(16)),
        (at(16.000001), at(21.000001)),
    ]


def test_close_time_filter_applies_after_sessionization(spark):
    sessions = sessionize_records(
        spark, [change(PARENT_TOPIC, seconds, "t", Id=1) for seconds in (4, 8, 12)]
    )
    assert (
        collect_session_bounds(
            sessions.filter(col("close_ts") <= timestamp_literal(at(10)))
        )
        == []
    )


def test_end_marker_extends_session_without_closing_it(spark):
    records = [
        change(PARENT_TOPIC, 0, "t", Id=1),
        marker(4, "t", "END"),
        change(PARENT_TOPIC, 8, "t", Id=1),
    ]
    assert len(collect_session_bounds(sessionize_records(spark, records))) == 2
    assert collect_session_bounds(
        sessionize_records(spark, records, SyncRules(markers=True))
    ) == [(at(0), at(13))]


def test_each_session_type_produces_expected_writes(spark):
    note = {"Id": 70, "AdditionalInformation": "n"}
    records = [
        change(PARENT_TOPIC, 0, "both", Id=1, PatientFirstName="dropped"),
        change(PARENT_TOPIC, 1, "both", Id=2, PatientFirstName="Ada"),
        change(CHILD_TOPIC, 2, "both", SampleId=3, **note),
        change(PARENT_TOPIC, 0, "borrowed key"),
        change(CHILD_TOPIC, 0, "borrowed key", SampleId=3, **note),
        change(PARENT_TOPIC, 0, "no key"),
        change(CHILD_TOPIC, 0, "child", SampleId=4, **note),
        change(CHILD_TOPIC, 0, "child", "d", SampleId=5, **note),
        change(CHILD_TOPIC, 0, "keyless child", **note),
        change(PARENT_TOPIC, 0, "delete", "d", Id=6),
        change(PARENT_TOPIC, 0, "unusable delete", "d", Id="x"),
        change(CHILD_TOPIC, 0, "unusable delete", "d", SampleId=5),
    ]
    writes = build_writes_from_log(spark.createDataFrame(records, RECORD_SCHEMA))
    actual = writes.select(
        "tx_id", "step", "write_type", "sample_id", "first_name", "info"
    )
    assert sorted(map(tuple, actual.collect())) == [
        ("borrowed key", 1, "UPSERT", 3, "", "n"),
        ("both", 1, "UPSERT", 2, "Ada", "n"),
        ("child", 1, "UPSERT", 4, None, "n"),
        ("child", 2, "UPSERT", 5, None, None),
        ("delete", 2, "DELETE", 6, None, None),
        ("no key", 1, "UPSERT", 0, "", None),
    ]


def test_invalid_rules_are_rejected():
    with pytest.raises(ValueError, match="gap"):
        SyncRules(gap=timedelta(0))
    with pytest.raises(ValueError, match="unknown columns"):
        UpsertRule({"nickname": "true"})
    with pytest.raises(ValueError, match="child columns"):
        SyncRules(clear_child=True, upsert=UpsertRule({"info": "true"}))
