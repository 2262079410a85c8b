"""Tests for decoding raw bytes into typed events. All malformed payloads are synthetic."""

import random
import re
from itertools import product

import pytest
from pyspark.sql.functions import lit, parse_json

from changeloom.functions.json_values import (
    JsonValue,
    ReadType,
    json_type,
    parse_json_document,
    scalars_differ,
)
from changeloom.operators.decoding import classify_records, to_events
from changeloom.plans.decoding import (
    decode_changes,
    decode_messages,
    quarantine_rejects,
)
from changeloom.rules import SourceMapping, SyncRules
from changeloom.sinks.folder import FolderTable
from changeloom.sources.tables import RECORD_SCHEMA
from tests.support import one_by_one
from tests.support.made_up import (
    CHILD_TOPIC,
    PARENT_TOPIC,
    at,
    change,
    record,
    write_tables,
)
from tests.support.results import assert_same_rows, collect_rows, read_table_rows

# JSON literal -> expected (type, text, integer, lenient integer, exact integer).
VALUE_DECODING_CASES = {
    None: ("absent", "", None, None, None),
    "null": ("null", "", None, None, None),
    "true": ("boolean", "true", None, 1, None),
    "false": ("boolean", "false", None, 0, None),
    "-12": ("number", "-12", -12, -12, -12),
    "-12.75": ("number", "-12.75", -12, -12, None),
    "9223372036854775807": (
        "number",
        "9223372036854775807",
        2**63 - 1,
        2**63 - 1,
        2**63 - 1,
    ),
    "9223372036854775808": ("number", "9223372036854775808", None, None, None),
    '"+007"': ("string", "+007", 7, 7, None),
    '" 7 "': ("string", " 7 ", None, 7, None),
    '"7\\n"': ("string", "7\n", None, 7, None),
    '"9007199254740993.9"': ("string", "9007199254740993.9", None, 2**53 + 1, None),
    '"1E3"': ("string", "1E3", None, None, None),
    '"true"': ("string", "true", None, None, None),
    '"{}"': ("string", "{}", None, None, None),
    '""': ("string", "", None, None, None),
    '{"n": 1}': ("object", "", None, None, None),
    "[1]": ("array", "", None, None, None),
}

_TX = '"transaction": {"id": "t"}'
CLASSIFICATION_CASES = [
    (PARENT_TOPIC, None, "malformed"),
    (PARENT_TOPIC, " ", "malformed"),
    (PARENT_TOPIC, "{'op': 'c'}", "malformed"),
    (PARENT_TOPIC, '{"after": {}, "x": NaN}', "malformed"),
    (
        PARENT_TOPIC,
        f'\N{ZERO WIDTH NO-BREAK SPACE}{{"after": {{}}, {_TX}}}',
        "malformed",
    ),
    (PARENT_TOPIC, "null", "not_object"),
    (PARENT_TOPIC, "12 and more", "not_object"),
    (PARENT_TOPIC, f'{{"after": {{}}, {_TX}}} and more', "parent_upsert"),
    (
        PARENT_TOPIC,
        f'{{"op": "d", "before": {{}}, "after": {{}}, {_TX}}}',
        "parent_upsert",
    ),
    (
        PARENT_TOPIC,
        f'{{"op":"d", "before":{{}}, "after":{{}}, "after":null, {_TX}}}',
        "parent_delete",
    ),
    (PARENT_TOPIC, f'{{"op": "D", "before": {{}}, {_TX}}}', "unclassified"),
    (PARENT_TOPIC, '{"after": []}', "bad_image"),
    (PARENT_TOPIC, '{"after": {}, "transaction": "t"}', "no_tx"),
    (PARENT_TOPIC.lower(), f'{{"after": {{}}, {_TX}}}', "unclassified"),
    (CHILD_TOPIC, f'{{"op": "u", "after": {{}}, {_TX}}}', "child_upsert"),
    (CHILD_TOPIC, f'{{"op": "r", "after": {{}}, {_TX}}}', "unclassified"),
    (
        CHILD_TOPIC,
        f'{{"op": "d", "before": {{}}, "after": {{}}, {_TX}}}',
        "child_delete",
    ),
]


@pytest.mark.parametrize(
    "column, read, reading",
    [
        (0, ReadType.TEXT, lambda field: json_type(field.variant())),
        (1, ReadType.TEXT, JsonValue.text),
        (2, ReadType.INTEGER, JsonValue.integer),
        (3, ReadType.INTEGER, JsonValue.lenient_integer),
        (4, ReadType.EXACT_INTEGER, JsonValue.exact_integer),
    ],
)
def test_fields_are_decoded_by_json_type(spark, column, read, reading):
    documents = [
        (text, "{}" if text is None else f'{{"k": {text}}}')
        for text in VALUE_DECODING_CASES
    ]
    df = spark.createDataFrame(documents, "literal string, document string")
    expected = {
        literal: values[column] for literal, values in VALUE_DECODING_CASES.items()
    }
    root = JsonValue("parsed")
    for full_parse in [True, False] if column else [True]:
        parsed_df = parse_json_document(
            df, "document", root, {"k": read, "K": ReadType.TEXT}, lit(full_parse)
        )
        assert (
            dict(parsed_df.select("literal", reading(root["k"])).collect()) == expected
        )


def test_rejects_json_path_injection_in_field_name():
    with pytest.raises(ValueError):
        JsonValue("parsed")["a'b"]


def test_numbers_are_compared_by_value(spark):
    expected = {
        ("100", "100.00"): False,
        ("100", "1e2"): False,
        ("[1]", "[2]"): False,
        ("null", "null"): False,
        ("100", '"100"'): True,
        ("{}", "[]"): True,
        (str(2**60), str(2**60 + 1)): True,
    }
    differs_col = scalars_differ(parse_json("old"), parse_json("new"))
    result_df = spark.createDataFrame(list(expected), "old string, new string").select(
        "*", differs_col
    )
    assert {
        (old, new): differs for old, new, differs in result_df.collect()
    } == expected


def test_records_are_classified_by_first_matching_rule(spark):
    rows = [record(topic, 0, text) for topic, text, _ in CLASSIFICATION_CASES]
    records_df = spark.createDataFrame(rows, RECORD_SCHEMA)
    classified_df = (
        classify_records(records_df)
        .orderBy("offset_no")
        .select("topic", "msg_value", "kind")
    )
    assert [tuple(row) for row in classified_df.collect()] == CLASSIFICATION_CASES


def test_decoded_events_match_reference(spark, odd_dir):
    expected = one_by_one.decode_events(read_table_rows(odd_dir, "change_log"))
    assert_same_rows(collect_rows(decode_changes(spark, odd_dir)), expected)


def test_decoding_fuzzed_payloads_matches_reference(spark, odd_dir, tmp_path):
    rng = random.Random(4)
    non_empty_rows = [
        row for row in read_table_rows(odd_dir, "change_log") if row["msg_value"]
    ]
    changes = []
    for row in rng.choices(non_empty_rows, k=30_000):
        # Avoid fractions and surrogates: their decoded text is unspecified after mutation.
        text = re.sub(r"\\ud...|(?<=[0-9])[.e]", "", row["msg_value"])
        index = rng.randrange(len(text))
        text = (
            text[:index]
            + rng.choice(["", *'{}[]",: 1\\\t'])
            + text[index + rng.randrange(3) :]
        )
        changes.append(record(row["topic"], 0, text))
    data_dir = write_tables(tmp_path, change_log=changes)
    expected = one_by_one.decode_events(read_table_rows(data_dir, "change_log"))
    assert_same_rows(collect_rows(decode_changes(spark, data_dir)), expected)


def test_supports_custom_source_mapping(spark):
    mapping = SourceMapping(
        parent_topic_ending=".orders", parent_key=("no",), first_name=("by",)
    )
    records_df = spark.createDataFrame(
        [change("shop.orders", 0, "t", no=4, by="Ada")], RECORD_SCHEMA
    )
    events_df = to_events(records_df, SyncRules(source=mapping)).select(
        "kind", "sample_id", "first_name"
    )
    assert tuple(events_df.first()) == ("parent_upsert", 4, "Ada")


def test_invalid_utf8_is_replaced_per_unicode_standard(spark, tmp_path):
    boundary_bytes = b"\x41\x80\x90\xa0\xbf\xc0\xc2\xe0\xed\xef\xf0\xf4\xff"
    values = [
        bytes(value)
        for size in range(4)
        for value in product(boundary_bytes, repeat=size)
    ]
    values += [b"\xef\xbb\xbf{}", b"\xf0\x9f\x98\x80", b"\xf4\x90\x80\x80", None]
    messages = [
        (PARENT_TOPIC, 0, offset, at(0), None, value)
        for offset, value in enumerate(values)
    ]
    decoded = collect_rows(
        decode_messages(spark, write_tables(tmp_path, raw_messages=messages * 2))
    )

    assert len(decoded) == len(values)
    for row in decoded:
        value = values[row["offset_no"]]
        text = None if value is None else value.decode(errors="replace")
        assert row["value_text"] == text
        assert row["was_repaired"] == (text is not None and text.encode() != value)


def test_source_table_is_last_topic_segment(spark, tmp_path):
    table_by_topic = {
        "a.b.C": "C",
        "a.b..": "b",
        "plain": "plain",
        ".x": "x",
        "...": None,
        "": "",
    }
    messages = [(topic, 0, 0, at(0), None, None) for topic in table_by_topic]
    decoded = collect_rows(
        decode_messages(spark, write_tables(tmp_path, raw_messages=messages))
    )
    assert {row["topic"]: row["source_table"] for row in decoded} == table_by_topic


def test_quarantine_is_idempotent_and_excludes_payloads(spark, odd_dir, tmp_path):
    first_run_rows = collect_rows(quarantine_rejects(spark, odd_dir, str(tmp_path)))
    assert_same_rows(
        collect_rows(quarantine_rejects(spark, odd_dir, str(tmp_path))), first_run_rows
    )

    quarantine_df = FolderTable(spark, str(tmp_path / "quarantine")).read()
    assert quarantine_df.columns == [
        "topic",
        "partition_no",
        "offset_no",
        "arrival_ts",
        "reason",
    ]
    assert quarantine_df.count() == sum(row["n_rejected"] for row in first_run_rows)


def test_reject_rates_are_cumulative_across_runs(spark, tmp_path):
    changes = [
        *(record(PARENT_TOPIC, 0, "made-up noise") for _ in range(3)),
        change(PARENT_TOPIC, 0, "t", Id=1),
    ]
    for batch in changes[:3], changes[2:]:
        data_dir = write_tables(tmp_path / "in", change_log=batch)
        (row,) = collect_rows(quarantine_rejects(spark, data_dir, str(tmp_path)))
    assert (row["n_rejected"], row["n_records"], row["reject_share"]) == (3, 4, 0.75)


def test_large_integer_keeps_precision_when_another_field_has_wrong_type(
    spark, tmp_path
):
    digits = "1234567890" * 4
    valid_fields = (
        f'"transaction":{{"id":"t"}},"after":{{"Id":1,"PatientFirstName":{digits}}}'
    )
    mistyped_fields = '"source":{"ts_ms":"soon"}', '"before":"gone"'
    payloads = [
        f"{{{a},{b}}}"
        for field in mistyped_fields
        for a, b in [(field, valid_fields), (valid_fields, field)]
    ]
    data_dir = write_tables(
        tmp_path, change_log=[record(PARENT_TOPIC, 0, text) for text in payloads]
    )
    assert [
        row["first_name"] for row in collect_rows(decode_changes(spark, data_dir))
    ] == [digits] * 4
