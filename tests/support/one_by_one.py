"""Sequential pure-Python reference implementation of the sync, used to verify the Spark code."""

import json
import re
from collections import defaultdict
from collections.abc import Callable, Iterable
from datetime import timedelta
from decimal import Decimal

VALUE_COLUMNS = ("first_name", "last_name", "child_id", "info")
ORIGIN_COLUMNS = ("arrival_ts", "topic", "partition_no", "offset_no")
SESSION_GAP = timedelta(seconds=5)


def _text(value) -> str:
    if isinstance(value, str):
        return value
    return json.dumps(value) if isinstance(value, int) else ""


def _parse_integer(value) -> int | None:
    is_number = isinstance(value, int | Decimal) and not isinstance(value, bool)
    if is_number or (isinstance(value, str) and re.fullmatch("[+-]?[0-9]+", value)):
        return int(value) if -(2**63) <= int(value) < 2**63 else None
    return None


def _parse_integer_lenient(value) -> int:
    if isinstance(value, str) and re.fullmatch(r"\s*[+-]?[0-9]+(\.[0-9]*)?\s*", value):
        value = Decimal(value)
    return 1 if value is True else _parse_integer(value) or 0


def _first_non_null(image: dict, *field_names: str):
    return next(
        (image[name] for name in field_names if image.get(name) is not None), None
    )


def _classify_record(topic: str, payload: dict) -> str | None:
    role_by_suffix = {".Samples": "parent", ".SamplesAdditionalInfo": "child"}
    role = next(
        (role for suffix, role in role_by_suffix.items() if topic.endswith(suffix)),
        None,
    )
    op = _text(payload.get("op"))
    if (
        role
        and payload.get("after") is not None
        and (role == "parent" or op in ("c", "u"))
    ):
        return f"{role}_upsert"
    return (
        f"{role}_delete"
        if role and payload.get("before") is not None and op == "d"
        else None
    )


def _extract_fields(kind: str, image: dict) -> dict:
    fields = dict.fromkeys(("sample_id", *VALUE_COLUMNS))
    if kind.startswith("parent"):
        key = _first_non_null(
            image, "id", "Id", *(["SampleId"] if kind == "parent_upsert" else [])
        )
        fields["sample_id"] = None if key is None else _parse_integer(key) or 0
    else:
        fields["sample_id"] = _parse_integer(image.get("SampleId"))
        fields["child_id"] = (
            _parse_integer_lenient(image["Id"]) if "Id" in image else None
        )
    if kind == "parent_upsert":
        fields["first_name"] = _text(
            _first_non_null(image, "PatientFirstName", "patientFirstName")
        )
        fields["last_name"] = _text(
            _first_non_null(image, "PatientLastName", "patientLastName")
        )
    if kind == "child_upsert" and "AdditionalInformation" in image:
        note = image["AdditionalInformation"]
        fields["info"] = "null" if note is None else _text(note)
    return fields


def decode_events(records: Iterable[dict]) -> list[dict]:
    """Decode valid records into deduplicated events, sorted in arrival order."""
    events = {}
    for record in records:
        try:
            text = (record["msg_value"] or "").lstrip(" \t\r\n")
            payload, _ = json.JSONDecoder(parse_float=Decimal).raw_decode(text)
        except ValueError:
            continue
        if not isinstance(payload, dict) or not (
            kind := _classify_record(record["topic"], payload)
        ):
            continue
        image = payload["after" if kind.endswith("upsert") else "before"]
        transaction = payload.get("transaction")
        tx_id = _text(transaction.get("id")) if isinstance(transaction, dict) else ""
        if isinstance(image, dict) and tx_id:
            origin = {name: record[name] for name in ORIGIN_COLUMNS}
            header = {"op": _text(payload.get("op")), "tx_id": tx_id, "kind": kind}
            events[tuple(origin.values())] = (
                origin | header | _extract_fields(kind, image)
            )
    return [events[position] for position in sorted(events)]


def build_writes(events: Iterable[dict]) -> list[dict]:
    """Sessionize arrival-ordered events and return their writes in the order they are applied."""
    sessions = defaultdict(list)
    for event in events:
        tx_sessions = sessions[event["tx_id"]]
        if not tx_sessions or event["arrival_ts"] > tx_sessions[-1]["close_ts"]:
            tx_sessions.append({"tx_id": event["tx_id"]})
        tx_sessions[-1] |= {
            "close_ts": event["arrival_ts"] + SESSION_GAP,
            event["kind"]: event,
        }

    sorted_sessions = sorted(
        sum(sessions.values(), []), key=lambda s: (s["close_ts"], s["tx_id"])
    )
    return [
        dict.fromkeys(VALUE_COLUMNS)
        | {"write_type": "UPSERT", "write_ts": session["close_ts"]}
        | write
        for session in sorted_sessions
        for write in (_upsert(session), _build_delete(session))
        if write["sample_id"] is not None
    ]


def _upsert(session: dict) -> dict:
    write = {"sample_id": 0 if "parent_upsert" in session else None}
    for kind in "child_upsert", "parent_upsert":
        fields = {
            name: session.get(kind, {}).get(name)
            for name in ("sample_id", *VALUE_COLUMNS)
        }
        write |= {name: value for name, value in fields.items() if value is not None}
    return write


def _build_delete(session: dict) -> dict:
    if "parent_delete" not in session:
        return {"sample_id": session.get("child_delete", {}).get("sample_id")}
    key = session["parent_delete"]["sample_id"] or 0
    return {"write_type": "DELETE", "sample_id": key if key > 0 else None}


def apply(
    target: Iterable[dict],
    writes: Iterable[dict],
    should_overwrite: Callable[[dict, str], bool] = lambda write, column: write[column]
    is not None,
) -> list[dict]:
    """Apply the writes sequentially and return the resulting target rows."""
    table = {row["sample_id"]: dict(row) for row in target}
    for write in writes:
        key = write["sample_id"]
        audit_fields = {"updated_at": write["write_ts"]}
        if write["write_type"] == "DELETE":
            table.pop(key, None)
        elif write["write_type"] == "CLEAR":
            table.get(key, {}).update(audit_fields, child_id=None, info=None)
        elif key in table:
            table[key] |= {
                name: write[name]
                for name in VALUE_COLUMNS
                if should_overwrite(write, name)
            }
            table[key] |= audit_fields
        else:
            table[key] = audit_fields | {
                name: write[name] for name in ("sample_id", *VALUE_COLUMNS)
            }
    return list(table.values())


def sync(records: Iterable[dict], target: Iterable[dict]) -> list[dict]:
    return apply(target, build_writes(decode_events(records)))
