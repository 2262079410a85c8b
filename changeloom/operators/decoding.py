"""Decode raw text records into typed change events and transaction markers.

All transformations are row-level, so they work in both batch and streaming and never shuffle.
Duplicate records are preserved: most downstream steps are unaffected by them, and the rest
deduplicate with :mod:`changeloom.operators.records` after projecting the columns they need.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, upper, when, zeroifnull

from changeloom.functions.expressions import with_pushdown_barrier, is_kind
from changeloom.functions.json_values import (
    JsonValue,
    ReadType,
    Shape,
    parse_json_document,
)
from changeloom.model import (
    BAD_IMAGE,
    CHILD_DELETE,
    CHILD_KINDS,
    CHILD_UPSERT,
    EVENT_COLUMNS,
    MALFORMED,
    NO_TX,
    NOT_OBJECT,
    PARENT_DELETE,
    PARENT_KINDS,
    PARENT_UPSERT,
    POSITION_COLUMNS,
    REJECT_KINDS,
    TX_END,
    TX_OTHER,
    UNCLASSIFIED,
    UPSERT_KINDS,
)
from changeloom.reporting import MetricsReport, observe_counts
from changeloom.rules import DEFAULT_RULES, SourceMapping, SyncRules

PAYLOAD = JsonValue("payload")
BEFORE = PAYLOAD["before"]
AFTER = PAYLOAD["after"]
IMAGE = JsonValue("image")


def is_marker_topic(source: SourceMapping = DEFAULT_RULES.source) -> Column:
    return col("topic").endswith(source.marker_topic_ending)


def union_marker_topic(changes: DataFrame, markers: DataFrame) -> DataFrame:
    """Union the data topics of ``changes`` with the marker topic of ``markers``."""
    return changes.filter(~is_marker_topic()).unionByName(
        markers.filter(is_marker_topic())
    )


def _message_shape(rules: SyncRules) -> Shape:
    source = rules.source
    key_fields = (
        *source.parent_key,
        *source.spare_upsert_key,
        source.child_id,
        source.child_parent_key,
    )
    text_fields = (*source.first_name, *source.last_name, source.info)
    image_shape = dict.fromkeys(text_fields, ReadType.TEXT) | dict.fromkeys(
        key_fields, ReadType.INTEGER
    )
    change_shape = {
        "op": ReadType.TEXT,
        "before": image_shape,
        "after": image_shape,
        "transaction": {"id": ReadType.TEXT},
        "source": {"change_lsn": ReadType.TEXT, "ts_ms": ReadType.EXACT_INTEGER},
    }
    marker_shape = {
        "id": ReadType.TEXT,
        "status": ReadType.TEXT,
        "event_count": ReadType.EXACT_INTEGER,
    }
    return change_shape | marker_shape if rules.markers else change_shape


def _parse_messages(records: DataFrame, rules: SyncRules, whole: bool) -> DataFrame:
    # Null and missing fields only need to be distinguished for a child's id and note.
    child_id = rules.source.child_id
    info = rules.source.info
    has_unset_field = (
        AFTER.is_object() & ~(AFTER[child_id].is_set() & AFTER[info].is_set())
    ) | (BEFORE.is_object() & ~BEFORE[child_id].is_set())
    is_child = col("topic").endswith(rules.source.child_topic_ending)
    needs_variant = lit(True) if whole else is_child & has_unset_field
    return parse_json_document(
        records, "msg_value", PAYLOAD, _message_shape(rules), needs_variant
    )


def classify_records(
    records: DataFrame, rules: SyncRules = DEFAULT_RULES, whole: bool = False
) -> DataFrame:
    """Add ``kind``, the record type or reject reason, and the columns it is derived from.

    These are ``op``, ``tx_id`` and the ``PAYLOAD`` and ``IMAGE`` documents. ``IMAGE`` is the after
    image of an upsert or the before image of a delete. If ``whole`` is set, both documents are
    also available as a VARIANT for every record.
    """
    is_object = PAYLOAD.is_object()
    tx_id = PAYLOAD["transaction"]["id"].text()
    is_tx_missing = col("tx_id") == ""
    event_kind = col("change")
    kind = when(~PAYLOAD.is_present(), MALFORMED).when(~is_object, NOT_OBJECT)
    if rules.markers:
        is_marker = is_marker_topic(rules.source)
        is_end = upper(PAYLOAD["status"].text()) == "END"
        tx_id = when(is_marker, PAYLOAD["id"].text()).otherwise(tx_id)
        marker_kind = (
            when(is_tx_missing, NO_TX).when(is_end, TX_END).otherwise(TX_OTHER)
        )
        kind = kind.when(is_marker, marker_kind)
    kind = kind.when(event_kind.isNull(), UNCLASSIFIED).when(
        ~IMAGE.is_object(), BAD_IMAGE
    )
    if not rules.lone_records:
        kind = kind.when(is_tx_missing, NO_TX)

    header_columns = {
        "op": when(is_object, PAYLOAD["op"].text()),
        "tx_id": when(is_object, tx_id),
    }
    is_upsert = event_kind.isin(*UPSERT_KINDS)
    image_columns = {
        "image": when(is_upsert, AFTER.variant()).otherwise(BEFORE.variant()),
        "image_texts": when(is_upsert, AFTER.texts()).otherwise(BEFORE.texts()),
    }
    return (
        _parse_messages(records, rules, whole)
        .select("*", with_pushdown_barrier(**header_columns))
        .withColumn("change", _infer_event_kind(rules))
        .select("*", with_pushdown_barrier(**image_columns))
        .select("*", with_pushdown_barrier(kind=kind.otherwise(event_kind)))
        .drop("change")
    )


def _infer_event_kind(rules: SyncRules) -> Column:
    """Infer the event kind from a record's topic, op and images; null if no kind matches."""
    topic, op = col("topic"), col("op")
    is_parent = topic.endswith(rules.source.parent_topic_ending)
    is_child = topic.endswith(rules.source.child_topic_ending)
    child_ops = ["c", "u", "r"] if rules.snapshot_children else ["c", "u"]
    is_upsert = (is_parent | (is_child & op.isin(child_ops))) & AFTER.is_anything()
    is_delete = (is_parent | is_child) & (op == "d") & BEFORE.is_anything()
    return when(is_upsert, when(is_parent, PARENT_UPSERT).otherwise(CHILD_UPSERT)).when(
        is_delete, when(is_parent, PARENT_DELETE).otherwise(CHILD_DELETE)
    )


def extract_patient_names(
    image: JsonValue, rules: SyncRules = DEFAULT_RULES
) -> dict[str, Column]:
    """Extract ``first_name`` and ``last_name`` from a parent image."""
    default = lit(None if rules.strict_values else "")

    def coalesce_fields(fields: tuple[str, ...]) -> Column:
        return coalesce(*(image[field].text_if_set() for field in fields), default)

    return {
        "first_name": coalesce_fields(rules.source.first_name),
        "last_name": coalesce_fields(rules.source.last_name),
    }


def _extract_parent_key(source: SourceMapping) -> Column:
    """Extract the key from the first candidate field that is set; a non-integer value yields 0."""

    def parse_key(field: str) -> Column:
        return coalesce(IMAGE[field].integer(), when(IMAGE[field].is_set(), 0))

    fallback_keys = (
        when(is_kind(PARENT_UPSERT), parse_key(field))
        for field in source.spare_upsert_key
    )
    return coalesce(*map(parse_key, source.parent_key), *fallback_keys)


def _extract_child_id(source: SourceMapping) -> Column:
    """Extract the child id: null only if the field is missing, 0 if it cannot be parsed."""
    child_id = IMAGE[source.child_id]
    return when(child_id.is_present(), zeroifnull(child_id.lenient_integer()))


def _extract_note(rules: SyncRules) -> Column:
    note = IMAGE[rules.source.info]
    if rules.strict_values:
        return note.text_if_set()
    return coalesce(note.text_if_set(), when(note.is_present(), "null"))


def with_event_fields(
    classified: DataFrame, rules: SyncRules = DEFAULT_RULES
) -> DataFrame:
    """Add the typed fields for each event kind.

    The fields are ``sample_id``, the four value columns and ``change_lsn``, the change's position
    in the source log ('' if missing). Catalyst prunes any that are not used downstream.
    """
    source = rules.source
    is_parent = is_kind(*PARENT_KINDS)
    is_child = is_kind(*CHILD_KINDS)
    foreign_key = IMAGE[source.child_parent_key].integer()
    names = extract_patient_names(IMAGE, rules)
    return classified.withColumns(
        {
            "sample_id": when(is_parent, _extract_parent_key(source)).when(
                is_child, foreign_key
            ),
            **{
                column: when(is_kind(PARENT_UPSERT), name)
                for column, name in names.items()
            },
            "child_id": when(is_child, _extract_child_id(source)),
            "info": when(is_kind(CHILD_UPSERT), _extract_note(rules)),
            "change_lsn": PAYLOAD["source"]["change_lsn"].text(),
        }
    )


def observe_rejects(classified: DataFrame, report: MetricsReport | None) -> DataFrame:
    """Report the total row count and reject counts by reason, leaving the rows unchanged."""
    reject_conditions = {f"skipped_{kind}": is_kind(kind) for kind in REJECT_KINDS}
    return observe_counts(classified, report, rows_read=lit(True), **reject_conditions)


def is_usable() -> Column:
    return ~is_kind(*REJECT_KINDS)


def to_events(
    records: DataFrame,
    rules: SyncRules = DEFAULT_RULES,
    report: MetricsReport | None = None,
) -> DataFrame:
    """Classify records, filter out rejects and add the typed event fields."""
    return with_event_fields(
        observe_rejects(classify_records(records, rules), report).filter(is_usable()),
        rules,
    )


def make_record_projection(
    columns: Sequence[str] = EVENT_COLUMNS,
    rules: SyncRules = DEFAULT_RULES,
    report: MetricsReport | None = None,
) -> Callable[[DataFrame], DataFrame]:
    """Return a transform that selects each record's position, arrival time, kind and ``columns``.

    Rejected records are included.
    """
    output_columns = dict.fromkeys([*POSITION_COLUMNS, "arrival_ts", "kind", *columns])

    def project_records(records: DataFrame) -> DataFrame:
        return with_event_fields(
            observe_rejects(classify_records(records, rules), report), rules
        ).select(*output_columns)

    return project_records


def to_images(records: DataFrame, rules: SyncRules = DEFAULT_RULES) -> DataFrame:
    """Return valid records with their full row images, including fields that are not synced."""
    return classify_records(records, rules, whole=True).filter(is_usable())


def to_markers(
    records: DataFrame, source: SourceMapping = DEFAULT_RULES.source
) -> DataFrame:
    """Return valid records from the marker topic, with ``tx_id``, ``kind`` and ``event_count``."""
    rules = SyncRules(source=source, markers=True)
    markers = classify_records(records.filter(is_marker_topic(source)), rules).filter(
        is_usable()
    )
    return markers.withColumn("event_count", PAYLOAD["event_count"].exact_integer())
