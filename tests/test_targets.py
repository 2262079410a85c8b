"""Tests that both target types match the result of applying writes sequentially."""

import random
from dataclasses import replace
from datetime import timedelta

import duckdb
import pytest
from changeloom.operators.merge import apply_writes
from changeloom.rules import NULL_PRESERVING, UpsertRule
from changeloom.sinks import folder
from changeloom.sinks.folder import FolderTable
from changeloom.sinks.ledger import BatchLedger
from changeloom.sinks.target import FolderTarget, ensure_loaded
from changeloom.sources.tables import TARGET_SCHEMA
from tests.support import one_by_one
from tests.support.made_up import at
from tests.support.results import assert_same_rows, collect_rows

WRITE_SCHEMA = TARGET_SCHEMA.replace(
    "updated_at", "write_order int, write_type string, write_ts"
)

PAIRED_NAMES_RULE = UpsertRule({"first_name": "last_name IS NOT NULL"})


def names_as_a_pair(write: dict, column: str) -> bool:
    return write["last_name" if column == "first_name" else column] is not None


def generate_values(rng: random.Random) -> dict:
    text_values = [None, None, "", "null", "Ada", "Zoë 😀"]
    values = {column: rng.choice(text_values) for column in one_by_one.VALUE_COLUMNS}
    return values | {"child_id": rng.choice([None, 0, 2**60])}


_rng = random.Random(3)
ROWS = [
    {"sample_id": key, "updated_at": None} | generate_values(_rng)
    for key in range(-50, 50, 2)
]
WRITES = [
    {
        "sample_id": _rng.randrange(-60, 60),
        "write_order": order,
        "write_type": _rng.choice(["UPSERT", "UPSERT", "UPSERT", "DELETE", "CLEAR"]),
        "write_ts": at(_rng.random()),
    }
    | generate_values(_rng)
    for order in range(480)
]
EXPECTED = one_by_one.apply(ROWS, WRITES)


@pytest.fixture
def rows(spark):
    return spark.createDataFrame(ROWS, TARGET_SCHEMA)


@pytest.fixture
def writes(spark):
    return spark.createDataFrame(WRITES + WRITES[::9], WRITE_SCHEMA)


@pytest.fixture
def batches(writes):
    return [
        writes.filter(f"write_order DIV 160 = {batch_no}") for batch_no in (0, 1, 9, 2)
    ]


def test_merge_matches_sequential_writes_and_is_idempotent(rows, writes):
    merged = apply_writes(rows, writes)
    assert_same_rows(collect_rows(merged), EXPECTED)
    assert_same_rows(collect_rows(apply_writes(merged, writes)), EXPECTED)


@pytest.mark.parametrize(
    "rule", [NULL_PRESERVING, PAIRED_NAMES_RULE], ids=["default", "custom"]
)
def test_small_batches_do_not_rewrite_base_snapshot(
    spark, rows, writes, tmp_path, monkeypatch, rule
):
    monkeypatch.setattr(folder, "READER_GRACE", timedelta(0))
    monkeypatch.setattr(folder, "MIN_ROWS_TO_REWRITE", 0)
    target = FolderTarget(spark, str(tmp_path), rule)
    table = FolderTable(spark, str(tmp_path))
    target.MAX_PIECES = 3
    target.load(rows)
    for batch_no in range(8):
        target.apply(writes.filter(f"write_order DIV 60 = {batch_no}"))
        head = table.head()
        assert (
            head.base.version == 0
            and len(list(tmp_path.iterdir())) == len(head.parts) <= 3
        )

    expected = (
        one_by_one.apply(ROWS, WRITES, names_as_a_pair) if rule.is_custom else EXPECTED
    )
    assert_same_rows(collect_rows(target.read()), expected)
    target.compact()
    assert_same_rows(collect_rows(table.read()), expected)
    assert len(list(tmp_path.iterdir())) == 1


def test_delivery_resumes_after_last_committed_batch(spark, tmp_path):
    class FailingTarget:
        def __init__(self):
            self.seen = []

        def apply(self, batch):
            self.seen.append(batch)
            if self.seen == ["a", "b"]:
                raise OSError("made-up crash")

    target = FailingTarget()
    with pytest.raises(OSError):
        BatchLedger(spark, str(tmp_path)).deliver("abc", target)
    BatchLedger(spark, str(tmp_path)).deliver("abc", target)
    assert target.seen == ["a", "b", "b", "c"]
