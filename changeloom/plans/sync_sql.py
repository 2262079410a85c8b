"""DuckDB reference queries for batch and streaming syncs, used to cross-check the Spark code."""

from changeloom.plans.audits_sql import LATEST_COMMITS, TRANSACTION_COMPLETENESS
from changeloom.plans.decoding_sql import (
    EVENTS,
    classify_records_sql,
    decode_records_sql,
    events_sql,
)
from changeloom.plans.delivery_sql import merge_sql
from changeloom.plans.sessions_sql import (
    ARRIVAL_ORDER,
    LAST_SESSION_EVENTS,
    SESSION_EVENTS,
    SESSION_EVENTS_AND_MARKERS,
    WRITES,
    sessionize_sql,
    last_events_sql,
    writes_sql,
)


def _session_writes_sql(events: str, gap_seconds: int = 5) -> str:
    return writes_sql(last_events_sql(sessionize_sql(events, gap_seconds)))


def _merge_in_commit_order_sql(events: str) -> str:
    last_events = last_events_sql(events, "tx_id", f"change_lsn, {ARRIVAL_ORDER}")
    return merge_sql(writes_sql(last_events, order="tx_id", dated="start_ts"))


SYNCED_TARGET = merge_sql(WRITES)

TARGET_WITH_MARKERS = merge_sql(writes_sql(last_events_sql(SESSION_EVENTS_AND_MARKERS)))

_UNREAD_RECORDS = f"""(
    SELECT change_log.* FROM change_log JOIN ({LATEST_COMMITS}) USING (topic, partition_no)
    WHERE group_id = 'details-sync' AND offset_no >= next_offset)"""
TARGET_FROM_COMMITTED_OFFSETS = merge_sql(
    _session_writes_sql(events_sql(_UNREAD_RECORDS))
)

_RECORDS_BY_RUN = f"""(
    SELECT change_log.*, coalesce(offset_no < next_offset, false) AS is_early
    FROM change_log LEFT JOIN (FROM ({LATEST_COMMITS}) WHERE group_id = 'details-sync')
        USING (topic, partition_no))"""
_AFTER_FIRST_RUN = merge_sql(
    _session_writes_sql(events_sql(f"(FROM {_RECORDS_BY_RUN} WHERE is_early)"))
)
TARGET_AFTER_SCHEDULED_RUNS = merge_sql(
    _session_writes_sql(events_sql(f"(FROM {_RECORDS_BY_RUN} WHERE NOT is_early)")),
    target=f"({_AFTER_FIRST_RUN})",
)

TARGET_WITH_WRITTEN_FLAGS = f"""
    SELECT * EXCLUDE (updated_at), sample_id IN (SELECT sample_id FROM ({WRITES})) AS was_written
    FROM ({SYNCED_TARGET})"""

_DELIVERED_RECORDS = """(
    SELECT DISTINCT *, arrival_ts + INTERVAL 1 MINUTE
        < max(arrival_ts) OVER (PARTITION BY topic, partition_no ORDER BY offset_no) AS is_late
    FROM change_log)"""
TARGET_WITHOUT_LATE_RECORDS = f"""
    SELECT *, (SELECT count(*) FROM {_DELIVERED_RECORDS} WHERE is_late) AS n_dropped_late
    FROM ({merge_sql(_session_writes_sql(events_sql(f"(FROM {_DELIVERED_RECORDS} WHERE NOT is_late)")))})"""

_SUBSCRIBED_RECORDS = """(
    FROM change_log
    WHERE topic IN ('lab.lims.dbo.Samples', 'lab.lims.dbo.SamplesAdditionalInfo'))"""
TARGET_WITH_LONG_GAP = merge_sql(
    _session_writes_sql(events_sql(_SUBSCRIBED_RECORDS), gap_seconds=30)
)

_KEYED_EVENTS = (
    f"SELECT *, sample_id AS key FROM ({SESSION_EVENTS}) WHERE sample_id IS NOT NULL"
)
TARGET_PER_SAMPLE = merge_sql(
    writes_sql(last_events_sql(_KEYED_EVENTS, "tx_id, close_ts, key"))
)

_MATCHING_CHILDREN = f"""
    SELECT * REPLACE (IF(
        child_upsert.sample_id = coalesce(parent_upsert.sample_id, child_upsert.sample_id),
        child_upsert, NULL) AS child_upsert)
    FROM ({LAST_SESSION_EVENTS})"""
TARGET_WITH_MATCHING_CHILDREN = merge_sql(writes_sql(_MATCHING_CHILDREN))

TARGET_WITH_CLEARED_CHILDREN = merge_sql(f"""
    SELECT * REPLACE (IF(step = 2 AND write_type = 'UPSERT', 'CLEAR', write_type) AS write_type)
    FROM ({WRITES})""")

TARGET_WITHOUT_PLACEHOLDERS = merge_sql(
    f"""
    FROM ({_session_writes_sql(events_sql(unset_name="NULL", null_note="NULL"))}) WHERE sample_id > 0"""
)

_ALL_CHANGES = decode_records_sql(f"""
    SELECT * REPLACE (change AS kind) FROM ({classify_records_sql(child_ops="'c', 'u', 'r'")})
    WHERE kind IN (change, 'no_tx')""")
_EVENTS_WITH_SINGLETON_SESSIONS = f"""
    WITH changes AS MATERIALIZED ({_ALL_CHANGES})
    ({sessionize_sql("FROM changes WHERE tx_id <> ''")})
    UNION ALL BY NAME
    SELECT *, arrival_ts + INTERVAL 5 SECONDS AS close_ts,
        row_number() OVER (ORDER BY topic, partition_no, offset_no) AS lone
    FROM changes WHERE tx_id = ''"""
TARGET_WITH_SNAPSHOT_RECORDS = merge_sql(
    writes_sql(
        last_events_sql(_EVENTS_WITH_SINGLETON_SESSIONS, "tx_id, close_ts, lone"),
        "close_ts, tx_id, lone",
    )
)

TARGET_IN_COMMIT_ORDER = _merge_in_commit_order_sql(EVENTS)

TARGET_OF_COMPLETE_TRANSACTIONS = _merge_in_commit_order_sql(f"""
    FROM ({EVENTS}) JOIN ({TRANSACTION_COMPLETENESS}) USING (tx_id)
    WHERE status IN ('complete', 'surplus')""")
