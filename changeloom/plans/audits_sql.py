"""DuckDB SQL reference implementations of the audits, used to cross-check the Spark code.

The queries target small tables and favor readability, using self-joins that the Spark code avoids.
"""

from changeloom.plans.decoding_sql import (
    DECODED_MARKERS,
    EVENTS,
    integer,
    is_set,
    text_if_set,
)
from changeloom.plans.delivery_sql import QUEUED_WRITES
from changeloom.plans.sessions_sql import (
    ARRIVAL_ORDER,
    LAST_SESSION_EVENTS,
    SESSION_EVENTS,
    SESSION_SIZES,
    WRITES,
    sessionize_sql,
)

_RECORDS = "SELECT DISTINCT topic, partition_no, offset_no, arrival_ts FROM change_log"
_PARENT_EVENTS_WITH_LSN = f"""
    FROM ({EVENTS}) WHERE starts_with(kind, 'parent') AND sample_id > 0 AND change_lsn <> ''"""


def _json_field(image: str, name_col: str) -> str:
    """Return SQL that extracts the image field whose name is stored in column ``name_col``."""
    return (
        f"json_extract({image}, '$.*')[list_position(json_keys({image}), {name_col})]"
    )


def _json_type(value: str) -> str:
    return f"regexp_replace(coalesce(json_type({value}), 'ABSENT'), 'U?BIGINT|DOUBLE', 'NUMBER')"


def _before_image_name(part: str) -> str:
    name_exprs = (
        text_if_set(f"row_before -> '{initial}atient{part}Name'") for initial in "Pp"
    )
    return f"coalesce({', '.join(name_exprs)}, '')"


SESSIONS_WITHOUT_UPSERT = f"""
    SELECT tx_id, close_ts, n_events, child_upsert IS NOT NULL AS has_child_upsert,
        CASE any_value(write_type) WHEN 'DELETE' THEN 'delete' WHEN 'UPSERT' THEN 'touch'
            ELSE 'nothing' END AS outcome
    FROM ({LAST_SESSION_EVENTS}) LEFT JOIN ({WRITES}) USING (tx_id, close_ts)
    GROUP BY 1, 2, 3, 4 HAVING min(step) IS DISTINCT FROM 1"""

COLLAPSED_EVENTS = f"""
    SELECT tx_id, close_ts, kind, len(ids) - 1 AS n_dropped, ids[-1] AS kept_sample_id,
        len(list_distinct(list_filter(ids, lambda id: id IS DISTINCT FROM ids[-1])))
            AS n_lost_samples
    FROM (
        SELECT tx_id, close_ts, kind, list(sample_id ORDER BY {ARRIVAL_ORDER}) AS ids
        FROM ({SESSION_EVENTS}) GROUP BY 1, 2, 3)
    WHERE len(ids) > 1"""

MISMATCHED_CHILDREN = f"""
    SELECT tx_id, close_ts, parent_upsert.sample_id AS written_sample_id,
        child_upsert.sample_id AS named_sample_id, child_upsert.child_id,
        list_contains(named, parent_upsert.sample_id) AS had_own_child
    FROM ({LAST_SESSION_EVENTS}) JOIN (
        SELECT tx_id, close_ts, list(sample_id) AS named
        FROM ({SESSION_EVENTS}) WHERE kind = 'child_upsert' GROUP BY 1, 2) USING (tx_id, close_ts)
    WHERE parent_upsert.sample_id <> child_upsert.sample_id"""

SPLIT_TRANSACTIONS = f"""
    SELECT tx_id, count(*) AS n_sessions, sum(n)::BIGINT AS n_events,
        max(pause_us) // 1000 AS longest_pause_ms,
        bool_or(parent) AND bool_or(child) AND NOT bool_or(parent AND child) AS parted
    FROM (
        SELECT tx_id, count(*) AS n, max(pause_us) AS pause_us,
            bool_or(kind = 'parent_upsert') AS parent, bool_or(kind = 'child_upsert') AS child
        FROM ({SESSION_EVENTS}) GROUP BY tx_id, close_ts)
    GROUP BY tx_id HAVING count(*) > 1"""

_PER_GAP_STATS = " UNION ALL ".join(
    f"""SELECT {gap} AS gap_seconds, count(DISTINCT (tx_id, close_ts)) AS n_sessions,
            count(DISTINCT tx_id) AS n_transactions,
            count(DISTINCT tx_id) FILTER (session_no > 0) AS n_split,
            avg(epoch_us(close_ts) - epoch_us(arrival_ts)) / 1e6 AS mean_wait_seconds
        FROM ({sessionize_sql("FROM arrivals", gap)})"""
    for gap in (1, 2, 5, 10, 30, 60, 300)
)
GAP_COMPARISON = f"""
    WITH arrivals AS MATERIALIZED (SELECT tx_id, arrival_ts FROM ({EVENTS})) {_PER_GAP_STATS}"""

HOURLY_SESSION_PEAKS = f"""
    WITH sessions AS MATERIALIZED ({SESSION_SIZES})
    SELECT to_timestamp(epoch_us(start_ts) // 3600000000 * 3600) AS hour_start,
        count(*) AS n_started, max(n_open) AS peak_open,
        first(start_ts ORDER BY n_open DESC, start_ts) AS peak_ts
    FROM (
        SELECT s.start_ts, count(*) AS n_open
        FROM sessions s JOIN sessions o ON o.start_ts <= s.start_ts AND s.start_ts < o.close_ts
        GROUP BY s.tx_id, s.start_ts)
    GROUP BY 1"""

PARENT_FIELD_LISTS = f"""
    SELECT coalesce(array_to_string(
            list_filter(names, lambda name, place: list_position(names, name) = place), ','), '')
            AS member_names,
        count(*) AS n_records, min(arrival_ts) AS first_ts, max(arrival_ts) AS last_ts
    FROM (
        SELECT arrival_ts, json_keys(
            json_extract(written, '$.*')[-list_position(json_keys(payload), 'after')]) AS names
        FROM ({EVENTS}) WHERE kind = 'parent_upsert')
    GROUP BY 1"""

FIELD_TYPES = f"""
    WITH images AS MATERIALIZED (SELECT kind, image FROM ({EVENTS})),
    members AS (SELECT DISTINCT kind, unnest(json_keys(image)) AS member_name FROM images)
    SELECT kind, member_name,
        count(*) FILTER (type = 'VARCHAR') AS n_string,
        count(*) FILTER (type = 'NUMBER') AS n_number,
        count(*) FILTER (type = 'BOOLEAN') AS n_boolean,
        count(*) FILTER (type IN ('OBJECT', 'ARRAY')) AS n_nested,
        count(*) FILTER (type = 'NULL') AS n_null,
        count(*) FILTER (type = 'ABSENT') AS n_absent
    FROM (
        SELECT *, {_json_type(_json_field("image", "member_name"))} AS type
        FROM images JOIN members USING (kind))
    GROUP BY 1, 2"""

KEY_SOURCES = f"""
    SELECT kind, key_member,
        CASE WHEN key_member = 'none' THEN 'none'
            WHEN {integer("key")} IS NULL THEN 'unparsed'
            WHEN {integer("key")} <= 0 THEN 'not_positive'
            WHEN json_type(key) = 'VARCHAR' THEN 'string' ELSE 'number' END AS key_state,
        count(*) AS n_events, count(DISTINCT tx_id) AS n_transactions
    FROM (
        SELECT kind, tx_id,
            CASE WHEN starts_with(kind, 'parent') AND {is_set("image -> 'id'")} THEN 'id'
                WHEN starts_with(kind, 'parent') AND {is_set("image -> 'Id'")} THEN 'Id'
                WHEN kind <> 'parent_delete' AND {is_set("image -> 'SampleId'")} THEN 'SampleId'
                ELSE 'none' END AS key_member,
            {_json_field("image", "key_member")} AS key
        FROM ({EVENTS}))
    GROUP BY 1, 2, 3"""

CHANGED_FIELDS = f"""
    SELECT kind, member_name, count(*) AS n_present,
        count(*) FILTER (CASE
            WHEN old_type <> new_type THEN true
            WHEN 'DOUBLE' IN (json_type(old), json_type(new)) THEN old::DOUBLE <> new::DOUBLE
            ELSE {text_if_set("old")} <> {text_if_set("new")} END) AS n_changed,
        count(*) FILTER ({is_set("old")} AND NOT {is_set("new")}) AS n_nulled
    FROM (
        SELECT kind, member_name,
            {_json_field("row_before", "member_name")} AS old, {_json_type("old")} AS old_type,
            {_json_field("row_after", "member_name")} AS new, {_json_type("new")} AS new_type
        FROM (
            SELECT *, unnest(list_distinct(json_keys(row_before) || json_keys(row_after)))
                AS member_name
            FROM ({EVENTS})
            WHERE ends_with(kind, 'upsert') AND op = 'u' AND json_type(row_before) = 'OBJECT'))
    GROUP BY 1, 2"""

TRANSACTION_COMPLETENESS = f"""
    SELECT tx_id, max(event_count) FILTER (kind = 'tx_end') AS n_declared,
        count(DISTINCT change_lsn) AS n_received,
        CASE WHEN n_declared IS NULL THEN 'no_end' WHEN n_received < n_declared THEN 'short'
            WHEN n_received = n_declared THEN 'complete' ELSE 'surplus' END AS status
    FROM (({EVENTS}) UNION ALL BY NAME ({DECODED_MARKERS})) GROUP BY tx_id"""

INDEPENDENT_GROUPS = f"""
    WITH RECURSIVE touches AS MATERIALIZED (
        SELECT DISTINCT tx_id, sample_id, min(sample_id) OVER (PARTITION BY tx_id) AS anchor
        FROM ({EVENTS}) WHERE sample_id > 0),
    links AS MATERIALIZED (
        SELECT sample_id AS a, anchor AS b FROM touches
        UNION SELECT anchor, sample_id FROM touches),
    labels (sample_id, group_key) USING KEY (sample_id) AS (
        SELECT DISTINCT sample_id, sample_id FROM touches
        UNION ALL
        SELECT b, min(changed.group_key)
        FROM labels changed JOIN links ON a = changed.sample_id
            JOIN recurring.labels known ON known.sample_id = b
        WHERE changed.group_key < known.group_key GROUP BY b)
    SELECT DISTINCT tx_id, group_key,
        count(DISTINCT tx_id) OVER (PARTITION BY group_key) AS n_transactions,
        count(DISTINCT sample_id) OVER (PARTITION BY group_key) AS n_samples
    FROM touches JOIN labels USING (sample_id)"""

KEY_CHANGES = f"""
    WITH RECURSIVE links AS MATERIALIZED (
        SELECT old[1] AS sample_id, arg_max(new[1], tx_id) AS next_id
        FROM (
            SELECT tx_id, list(DISTINCT sample_id) FILTER (kind = 'parent_delete') AS old,
                list(DISTINCT sample_id) FILTER (kind = 'parent_upsert' AND op = 'c') AS new
            FROM ({EVENTS}) WHERE sample_id > 0 GROUP BY tx_id)
        WHERE len(old) = 1 AND len(new) = 1 AND old <> new GROUP BY 1),
    walks AS (
        SELECT sample_id, next_id AS final_id, [sample_id] AS visited FROM links
        UNION ALL
        SELECT walks.sample_id, next_id, list_append(visited, final_id)
        FROM walks JOIN links ON links.sample_id = final_id
        WHERE NOT list_contains(visited, final_id))
    SELECT sample_id, next_id, final_id, len(visited) AS n_hops
    FROM links LEFT JOIN (FROM walks WHERE final_id NOT IN (SELECT sample_id FROM links))
        USING (sample_id)"""

ORPHAN_CHILDREN = f"""
    WITH changes AS MATERIALIZED (
        SELECT {ARRIVAL_ORDER}, kind, sample_id, child_id, row_number() OVER (ORDER BY {ARRIVAL_ORDER}) AS place
        FROM ({EVENTS}) WHERE sample_id IS NOT NULL)
    SELECT * EXCLUDE (decider, is_upserted),
        CASE WHEN decider = 'parent_delete' THEN 'parent_deleted'
            WHEN is_upserted THEN 'parent_late' ELSE 'parent_unknown' END AS reason
    FROM (
        SELECT c.topic, c.partition_no, c.offset_no, c.sample_id, c.child_id,
            arg_max(p.kind, p.place) FILTER (p.arrival_ts <= c.arrival_ts + INTERVAL 5 SECONDS)
                AS decider,
            bool_or(p.kind = 'parent_upsert') AS is_upserted
        FROM changes c
            LEFT JOIN changes p ON p.sample_id = c.sample_id AND starts_with(p.kind, 'parent')
        WHERE c.kind = 'child_upsert' GROUP BY ALL)
    WHERE decider = 'parent_delete'
        OR (decider IS NULL AND sample_id NOT IN (SELECT sample_id FROM source_samples))"""

DUPLICATE_CHANGES = f"""
    SELECT topic, change_lsn, count(*) AS n_copies, min(arrival_ts) AS first_ts,
        max(arrival_ts) AS last_ts, count(DISTINCT (tx_id, close_ts)) AS n_sessions
    FROM ({SESSION_EVENTS}) WHERE change_lsn <> '' GROUP BY 1, 2 HAVING count(*) > 1"""

STALE_CHANGES = f"""
    SELECT topic, partition_no, offset_no, sample_id, kind, change_lsn,
        max(change_lsn) OVER (PARTITION BY sample_id ORDER BY {ARRIVAL_ORDER}) AS newest_lsn
    {_PARENT_EVENTS_WITH_LSN} QUALIFY newest_lsn > change_lsn"""

BROKEN_IMAGE_CHAINS = f"""
    SELECT sample_id, change_lsn, lag(change_lsn) OVER chain AS previous_lsn,
        CASE WHEN lag(kind) OVER chain = 'parent_delete' THEN 'after_delete'
            WHEN lag(first_name) OVER chain <> {_before_image_name("First")}
                OR lag(last_name) OVER chain <> {_before_image_name("Last")} THEN 'names_differ'
        END AS problem
    FROM ({_PARENT_EVENTS_WITH_LSN}
        QUALIFY row_number() OVER (PARTITION BY sample_id, change_lsn ORDER BY {ARRIVAL_ORDER}) = 1)
    WINDOW chain AS (PARTITION BY sample_id ORDER BY change_lsn)
    QUALIFY problem IS NOT NULL AND op IN ('u', 'd') AND json_type(row_before) = 'OBJECT'"""

MISSING_OFFSETS = f"""
    SELECT topic, partition_no, lag(offset_no) OVER log + 1 AS first_missing,
        offset_no - 1 AS last_missing, offset_no - first_missing AS n_missing,
        lag(arrival_ts) OVER log AS before_ts, arrival_ts AS after_ts
    FROM ({_RECORDS})
    WINDOW log AS (PARTITION BY topic, partition_no ORDER BY offset_no)
    QUALIFY n_missing > 0"""

LATEST_COMMITS = """
    SELECT group_id, topic, partition_no,
        last(next_offset ORDER BY committed_ts, next_offset) AS next_offset
    FROM group_offsets GROUP BY 1, 2, 3"""

CONSUMER_GROUP_LAG = f"""
    SELECT group_id, topic, partition_no, next_offset, max(offset_no) + 1 AS end_offset,
        count(*) FILTER (coalesce(offset_no >= next_offset, true)) AS n_pending,
        min(arrival_ts) FILTER (coalesce(offset_no >= next_offset, true)) AS oldest_pending_ts
    FROM (
        SELECT *, unnest((SELECT list(DISTINCT group_id) FROM group_offsets)) AS group_id
        FROM ({_RECORDS}))
        LEFT JOIN ({LATEST_COMMITS}) USING (group_id, topic, partition_no)
    GROUP BY 1, 2, 3, 4"""

LATENESS = f"""
    SELECT topic, delay_seconds, count(*) AS n_records,
        count(*) FILTER (behind_us > delay_seconds::BIGINT * 1000000) AS n_late,
        n_late / n_records AS late_share
    FROM (
        SELECT topic, unnest([0, 5, 60, 600, 3600, 86400]) AS delay_seconds,
            max(epoch_us(arrival_ts)) OVER (PARTITION BY topic, partition_no ORDER BY offset_no)
                - epoch_us(arrival_ts) AS behind_us
        FROM ({_RECORDS}))
    GROUP BY 1, 2"""

IDLE_PERIODS = f"""
    SELECT last_ts, resumed_ts, silent_us // 1000000 AS silent_seconds, count(*) AS n_catch_up
    FROM (
        SELECT lag(arrival_ts) OVER (ORDER BY arrival_ts) AS last_ts, arrival_ts AS resumed_ts,
            epoch_us(resumed_ts) - epoch_us(last_ts) AS silent_us
        FROM change_log QUALIFY silent_us > 900000000)
        JOIN ({_RECORDS})
            ON arrival_ts >= resumed_ts AND arrival_ts < resumed_ts + INTERVAL 2 MINUTES
    GROUP BY 1, 2, 3"""

ORDER_RACES = f"""
    SELECT write_seq, sample_id, write_type, previous_seq, gap_us // 1000 AS gap_ms, is_last
    FROM (
        SELECT *, lag(write_seq) OVER queue AS previous_seq,
            abs(epoch_us(queued_ts) - lag(epoch_us(queued_ts)) OVER queue) AS gap_us,
            lead(write_seq) OVER queue IS NULL AS is_last
        FROM ({QUEUED_WRITES})
        WINDOW queue AS (PARTITION BY sample_id ORDER BY write_seq)
        QUALIFY write_type <> lag(write_type) OVER queue AND gap_us <= 200000)"""
