"""DuckDB reference queries for the decoding jobs, used to cross-check the Spark code."""


def text_if_set(value: str) -> str:
    return f"IF(json_type({value}) IN ('OBJECT', 'ARRAY'), '', ({value}) ->> '$')"


def text(value: str) -> str:
    return f"coalesce({text_if_set(value)}, '')"


def is_set(value: str) -> str:
    return f"coalesce(json_type({value}) <> 'NULL', false)"


def exact_integer(value: str) -> str:
    number = f"TRY_CAST(({value}) ->> '$' AS BIGINT)"
    return f"IF(json_type({value}) IN ('BIGINT', 'UBIGINT'), {number}, NULL)"


def integer(value: str) -> str:
    literal = f"(({value}) ->> '$')"
    return f"""CASE
        WHEN regexp_full_match({literal}, '[+-]?[0-9]+') THEN TRY_CAST({literal} AS BIGINT)
        WHEN json_type({value}) = 'DOUBLE' THEN TRY_CAST(trunc({literal}::DOUBLE) AS BIGINT) END"""


def utc_date(ts: str) -> str:
    return f"make_timestamp(epoch_us({ts}))::DATE"


def _reverse_json_fields(value: str, lambda_var: str, field_value: str) -> str:
    """Build SQL that reverses an object's fields, as DuckDB reads the first of duplicate keys."""
    fields = f"list_reverse(list_zip(json_keys({value}), json_extract({value}, '$.*')))"
    pair = f"to_json({lambda_var}[1]) || ':' || {field_value}"
    serialized_fields = f"list_transform({fields}, lambda {lambda_var}: {pair})"
    reversed_json = f"concat('{{', array_to_string({serialized_fields}, ','), '}}')"
    return f"IF(json_type({value}) = 'OBJECT', {reversed_json}, {value}::VARCHAR)"


def parse_records_sql(records: str) -> str:
    """Build SQL that deduplicates records and parses the first JSON value of each message.

    ``written`` holds the original value. ``payload`` has its fields reversed, two levels deep,
    so that the last duplicate key takes precedence.
    """
    payload = _reverse_json_fields(
        "written", "m", _reverse_json_fields("m[2]", "n", "n[2]")
    )
    return f"""
        SELECT *, ({payload})::JSON AS payload
        FROM (
            SELECT *, IF(json_valid(msg_value), msg_value, left(msg_value, list_filter(
                range(1, length(msg_value)),
                lambda n: IF(msg_value[n] IN ('}}', ']'), json_valid(left(msg_value, n)), false)
            )[1]))::JSON AS written
            FROM (SELECT DISTINCT * FROM {records}))"""


def classify_records_sql(
    records: str = "change_log", child_ops: str = "'c', 'u'"
) -> str:
    return f"""
        WITH headers AS MATERIALIZED (
            SELECT *,
                IF(json_type(payload) = 'OBJECT', {text("payload -> 'op'")}, NULL) AS op,
                IF(op IS NULL, NULL, {text("payload -> '$.transaction.id'")}) AS tx_id,
                payload -> 'before' AS row_before,
                payload -> 'after' AS row_after
            FROM ({parse_records_sql(records)})),
        changes AS (
            SELECT *,
                CASE WHEN ends_with(topic, '.Samples') THEN CASE
                        WHEN {is_set("row_after")} THEN 'parent_upsert'
                        WHEN {is_set("row_before")} AND op = 'd' THEN 'parent_delete' END
                    WHEN ends_with(topic, '.SamplesAdditionalInfo') THEN CASE
                        WHEN {is_set("row_after")} AND op IN ({child_ops}) THEN 'child_upsert'
                        WHEN {is_set("row_before")} AND op = 'd' THEN 'child_delete' END
                END AS change,
                IF(ends_with(change, 'upsert'), row_after, row_before) AS image
            FROM headers)
        SELECT *,
            CASE WHEN written IS NULL THEN 'malformed'
                WHEN op IS NULL THEN 'not_object'
                WHEN change IS NULL THEN 'unclassified'
                WHEN json_type(image) <> 'OBJECT' THEN 'bad_image'
                WHEN tx_id = '' THEN 'no_tx'
                ELSE change END AS kind
        FROM changes"""


def decode_records_sql(
    valid_records: str, unset_name: str = "''", null_note: str = "'null'"
) -> str:
    """Build SQL that extracts the row image fields from classified records."""

    def key_clause(field: str, condition: str = "true") -> str:
        value = f"image -> '{field}'"
        return (
            f"WHEN {condition} AND {is_set(value)} THEN coalesce({integer(value)}, 0)"
        )

    def name_expr(*fields: str) -> str:
        candidates = ", ".join(text_if_set(f"image -> '{field}'") for field in fields)
        return f"IF(kind = 'parent_upsert', coalesce({candidates}, {unset_name}), NULL)"

    note = "image -> 'AdditionalInformation'"
    return rf"""
        SELECT *,
            CASE WHEN starts_with(kind, 'child') THEN {integer("image -> 'SampleId'")}
                {key_clause("id")} {key_clause("Id")} {key_clause("SampleId", "kind = 'parent_upsert'")}
            END AS sample_id,
            {name_expr("PatientFirstName", "patientFirstName")} AS first_name,
            {name_expr("PatientLastName", "patientLastName")} AS last_name,
            CASE WHEN starts_with(kind, 'parent') OR NOT json_exists(image, 'Id') THEN NULL
                WHEN (image -> 'Id')::VARCHAR = 'true' THEN 1
                ELSE coalesce({integer("image -> 'Id'")}, TRY_CAST(regexp_extract(
                    image ->> 'Id', '^\s*([+-]?[0-9]+)(\.[0-9]*)?\s*$', 1) AS BIGINT), 0)
            END AS child_id,
            CASE WHEN kind = 'child_upsert' AND json_exists(image, 'AdditionalInformation')
                THEN coalesce({text_if_set(note)}, {null_note}) END AS info,
            {text("payload -> '$.source.change_lsn'")} AS change_lsn
        FROM ({valid_records})"""


def events_sql(records: str = "change_log", **placeholders: str) -> str:
    return decode_records_sql(
        f"FROM ({classify_records_sql(records)}) WHERE kind = change", **placeholders
    )


ORIGIN_COLUMNS = "topic, partition_no, offset_no, arrival_ts"
EVENTS = events_sql()

CLASSIFIED_CHANGES = (
    f"SELECT {ORIGIN_COLUMNS}, op, tx_id, kind FROM ({classify_records_sql()})"
)

DECODED_CHANGES = f"""
    SELECT {ORIGIN_COLUMNS}, op, tx_id, kind, sample_id, first_name, last_name, child_id, info
    FROM ({EVENTS})"""

DECODED_MARKERS = f"""
    SELECT {ORIGIN_COLUMNS},
        {text("payload -> 'id'")} AS tx_id,
        IF(upper({text("payload -> 'status'")}) = 'END', 'tx_end', 'tx_other') AS kind,
        {exact_integer("payload -> 'event_count'")} AS event_count
    FROM ({parse_records_sql("tx_markers")})
    WHERE ends_with(topic, '.transaction') AND tx_id <> ''"""

REJECT_RATES = f"""
    SELECT *, n_rejected / n_records AS reject_share
    FROM (
        SELECT {utc_date("arrival_ts")} AS arrival_day, topic, kind AS reason,
            count(*) AS n_rejected,
            (sum(count(*)) OVER (PARTITION BY arrival_day, topic))::BIGINT AS n_records
        FROM ({CLASSIFIED_CHANGES})
        GROUP BY 1, 2, 3)
    WHERE reason IN ('malformed', 'not_object', 'unclassified', 'bad_image', 'no_tx')"""
