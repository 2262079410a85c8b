"""Small test tables. All names, notes and malformed payloads are synthetic."""

import json
import random
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from changeloom.sources.tables import SCHEMAS

PARENT_TOPIC = "lab.lims.dbo.Samples"
CHILD_TOPIC = "lab.lims.dbo.SamplesAdditionalInfo"
MARKER_TOPIC = "lab.transaction"

# 30 seconds before the default stop and restore timestamp of the recovery drills.
START = datetime(2025, 3, 19, 2, 0, tzinfo=UTC)

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "timestamp": pa.timestamp("us", "UTC"),
}
_offsets = count()


def at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def record(topic: str, seconds: float, value: str | None) -> tuple:
    return topic, 0, next(_offsets), at(seconds), None, value


def change(
    topic: str, seconds: float, tx_id: str, op: str = "u", lsn: str = "", **image
) -> tuple:
    image_field = "before" if op == "d" else "after"
    payload = {
        "op": op,
        image_field: image,
        "transaction": {"id": tx_id},
        "source": {"change_lsn": lsn},
    }
    return record(topic, seconds, json.dumps(payload))


def marker(
    seconds: float, tx_id: str, status: str, event_count: int | None = None
) -> tuple:
    payload = {"id": tx_id, "status": status, "event_count": event_count}
    return record(MARKER_TOPIC, seconds, json.dumps(payload))


def write_tables(data_dir: Path, **tables: Iterable[tuple]) -> str:
    """Write every table to `data_dir` as Parquet. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, ddl in SCHEMAS.items():
        columns = [column.split() for column in ddl.split(",")]
        schema = pa.schema(
            [(column, _ARROW_TYPES[data_type]) for column, data_type in columns]
        )
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(pa.Table.from_pylist(rows, schema), data_dir / f"{name}.parquet")
    return str(data_dir)


_KEYS = [0, -3, 2**53 + 1, 2**63 - 1, *range(1, 120)]
_TEXTS = [
    "Ada",
    "ada",
    " Ada ",
    "",
    "null",
    "Zoë",
    "Zoe\u0308",
    "名",
    "😀",
    "{}",
    "[x",
    'a"\n\\b',
]
_EDGE_CASE_KEYS = (
    """null true false 7.9 -0.5 1e1 99999999999999999999 9223372036854775808 {"n":1} [4]
    "" "x" "+007" "-3" "8" "5.0" "\\u00209\\u0020" "9\\n" "\\u00206.5" "99999999999999999999" "٣"
    """.split()
)
_EDGE_CASE_TEXTS = [
    "null",
    "true",
    "17",
    "-4",
    "12345678901234567890123",
    '{"a":1}',
    "[]",
]
_SIMILAR_NUMBERS = [None, "100", "100.0", "1e2", '"100"', str(2**60), str(2**60 + 1)]
_EDGE_CASE_TOPICS = [
    "x.Samples",
    "x.SamplesAdditionalInfo",
    "Samples",
    PARENT_TOPIC + ".",
    "x.samples",
]
_EDGE_CASE_TOPICS += ["", "..", "ü/=%.Samples", MARKER_TOPIC]
_ARRIVAL_GAPS_SECONDS = [
    0,
    0,
    0.000001,
    0.3,
    1,
    2,
    4.999999,
    5,
    5,
    5.000001,
    7,
    30,
    30.000001,
    60,
    61,
    1000,
]


class _EdgeCaseGenerator:
    """Generates random payloads and rows that exercise the boundary conditions of every rule."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice
        self.next_offset = 3_000_000_000

    def mostly(self, default, *alternatives, share: float = 0.15):
        return self.pick(alternatives) if self.random.random() < share else default

    def key(self) -> int:
        return self.mostly(self.pick(_KEYS), 1, share=0.3)

    def text(self) -> str | None:
        return self.mostly(self.pick(_TEXTS), None, share=0.3)

    def json_object(self, **fields: str | None) -> str:
        """Build a JSON object from serialized values in random order, sometimes with a duplicate key."""
        pairs = [(name, value) for name, value in fields.items() if value is not None]
        self.random.shuffle(pairs)
        if pairs and self.random.random() < 0.1:
            pairs.insert(
                0, (self.pick(pairs)[0], self.pick(["null", '"u"', '{"Id":2}']))
            )
        return "{" + ", ".join(f'"{name}":{value}' for name, value in pairs) + "}"

    def json_text(self, probability: float = 0.85) -> str | None:
        value = json.dumps(self.pick(_TEXTS), ensure_ascii=self.pick([True, False]))
        return self.mostly(
            None, self.mostly(value, *_EDGE_CASE_TEXTS), share=probability
        )

    def json_key(self, key: int, probability: float = 0.95) -> str | None:
        return self.mostly(
            None, self.mostly(str(key), *_EDGE_CASE_KEYS), share=probability
        )

    def image(self, topic: str, key: int) -> str:
        if topic == CHILD_TOPIC:
            image = self.json_object(
                Id=self.json_key(self.pick(_KEYS)),
                SampleId=self.json_key(key),
                AdditionalInformation=self.json_text(),
            )
        else:
            image = self.json_object(
                id=self.json_key(self.key(), 0.1),
                Id=self.json_key(key, 0.85),
                SampleId=self.json_key(self.key(), 0.3),
                PatientFirstName=self.json_text(),
                patientFirstName=self.json_text(0.3),
                PatientLastName=self.json_text(),
                patientLastName=self.json_text(0.3),
                Priority=self.pick(_SIMILAR_NUMBERS),
            )
        return self.mostly(image, "null", '"text"', "[1]", "{}", "0", share=0.05)

    def change(self, topic: str, op: str, key: int, tx_id: str) -> str:
        tx_id = self.mostly(json.dumps(tx_id), '""', "null", "77", None, share=0.04)
        tx = self.json_object(id=tx_id)
        source = self.json_object(
            change_lsn=self.mostly(
                f'"{self.random.randrange(900):03d}"', None, "5", share=0.05
            ),
            ts_ms=self.mostly(
                str(1742349600000 + self.random.randrange(10**6)), "-1", "5.0", '"5"'
            ),
        )
        return self.json_object(
            op=self.mostly(
                f'"{op}"', '"r"', '"r"', '"U"', "null", "1", "{}", None, share=0.1
            ),
            before=self.image(topic, key) if op in "ud" else "null",
            after=self.image(topic, key) if op in "cu" else self.pick(["null", None]),
            transaction=self.mostly(tx, "null", '"t1"', None, share=0.06),
            source=self.mostly(source, None, share=0.03),
        )

    def record(self, topic: str, seconds: float, payload: str) -> tuple:
        malformed = [
            None,
            "",
            " ",
            "null",
            "7",
            '"x"',
            "{'a':1}",
            "\ufeff" + payload,
            f"[{payload}]",
        ]
        malformed += [payload[:-1], f"{payload} #again", f"\n {payload}{{}}"]
        self.next_offset += self.mostly(1, 2, 9)
        return (
            self.mostly(topic, *_EDGE_CASE_TOPICS, share=0.06),
            self.random.randrange(2),
            self.next_offset,
            at(seconds),
            self.pick([None, "", '{"Id":1}']),
            self.mostly(payload, *malformed, share=0.06),
        )

    def with_copies(self, rows: list[tuple]) -> list[tuple]:
        rows = rows + self.random.choices(rows, k=len(rows) // 10) + [rows[0]] * 40
        return self.random.sample(rows, len(rows))

    def topics(self) -> tuple[list[tuple], list[tuple]]:
        changes, markers = [], []
        for index in range(400):
            tx_id = self.mostly(
                f"t{index:03d}", "hot", "T001", "😀", "\uffff", "77", share=0.1
            )
            seconds = self.random.randrange(-40, 80)
            seconds += self.mostly(0, -7200, 3600, 600_000, share=0.4)
            key = self.key()
            operations = [
                (
                    self.pick([PARENT_TOPIC, CHILD_TOPIC]),
                    self.pick("cuud"),
                    self.mostly(key, self.key()),
                )
                for _ in range(self.pick([1, 1, 2, 3, 5, 9]))
            ]
            operations = self.mostly(
                operations,
                [(PARENT_TOPIC, "d", key), (PARENT_TOPIC, "c", key % 30 + 1)],
            )
            begin_seconds = seconds - self.pick(_ARRIVAL_GAPS_SECONDS)
            for topic, op, key in operations:
                changes.append(
                    self.record(topic, seconds, self.change(topic, op, key, tx_id))
                )
                seconds += self.pick(_ARRIVAL_GAPS_SECONDS)
            for marker_seconds, status in (begin_seconds, '"BEGIN"'), (
                seconds,
                '"END"',
            ):
                payload = self.json_object(
                    id=self.mostly(json.dumps(tx_id), '""', None, "77", share=0.05),
                    status=self.mostly(status, '"end"', '" END"', None),
                    event_count=self.mostly(
                        str(len(operations)), "null", "0", "-1", "2.0", '"2"'
                    ),
                )
                markers.append(self.record(MARKER_TOPIC, marker_seconds, payload))
        return self.with_copies(changes), self.with_copies(markers)

    def raw(self, row: tuple) -> tuple:
        *metadata, _, value = row
        replacement = self.pick([b"Ada", b"\xff", b"\xe2\x82", b"\xed\xa0\x80"])
        raw_value = (
            None if value is None else value.encode().replace(b"Ada", replacement)
        )
        return *metadata, b"\xfe", raw_value

    def values(self) -> tuple:
        return (
            self.text(),
            self.text(),
            self.mostly(self.pick(_KEYS), None, share=0.4),
            self.text(),
        )

    def backlog(self) -> list[tuple]:
        writes = [
            (
                index * 7 - 50,
                self.mostly(
                    "UPSERT",
                    "DELETE",
                    "DELETE",
                    "DELETE",
                    "CLEAR",
                    "upsert",
                    share=0.35,
                ),
                self.key(),
                *self.values(),
                at(self.pick([0, 0.05, 0.2, 0.200001, 0.4, 9])),
            )
            for index in range(500)
        ]
        long_note = (9000, "UPSERT", 500, None, None, 1, "é" * 60_000, at(0))
        return self.with_copies([*writes, long_note])

    def commits(self, changes: list[tuple]) -> list[tuple]:
        groups = ["details-sync", "Details-Sync", "audit"]
        committed = self.random.sample(changes, 60) + [("elsewhere", 0, 1)]
        return self.with_copies(
            [
                (
                    self.pick(groups),
                    topic,
                    partition,
                    offset + self.pick([0, 1]),
                    at(self.pick([0, 9])),
                )
                for topic, partition, offset, *_ in committed
            ]
        )


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate all tables with ties, boundary gaps, duplicates, hot keys, nulls and malformed payloads."""
    generator = _EdgeCaseGenerator(seed)
    changes, markers = generator.topics()

    def random_keys() -> list[int]:
        return generator.random.sample(_KEYS + list(range(200, 230)), 100)

    return {
        "change_log": changes,
        "tx_markers": markers,
        "raw_messages": generator.with_copies(
            [generator.raw(row) for row in dict.fromkeys(changes)]
        ),
        "group_offsets": generator.commits(changes),
        "sample_details": [
            (key, *generator.values(), generator.mostly(at(0), None))
            for key in random_keys()
        ],
        "write_backlog": generator.backlog(),
        "source_samples": [
            (key, generator.text(), generator.text(), None) for key in random_keys()
        ],
        "source_infos": [
            (key, generator.mostly(generator.key(), None), generator.text())
            for key in random_keys()
        ],
    }
