"""DuckDB reference queries for the session jobs, used to cross-check the Spark code."""

from changeloom.plans.decoding_sql import DECODED_MARKERS, EVENTS, utc_date

ARRIVAL_ORDER = "arrival_ts, topic, partition_no, offset_no"


def sessionize_sql(events: str, gap_seconds: int = 5) -> str:
    """Build SQL that tags each event with its session's ``close_ts``."""
    gap = f"INTERVAL {gap_seconds} SECONDS"
    return f"""
        SELECT *, max(arrival_ts) OVER (PARTITION BY tx_id, session_no) + {gap} AS close_ts
        FROM (
            SELECT *, count(*) FILTER (pause_us > {gap_seconds * 1_000_000})
                OVER (PARTITION BY tx_id ORDER BY arrival_ts) AS session_no
            FROM (
                SELECT *, epoch_us(arrival_ts) - lag(epoch_us(arrival_ts))
                    OVER (PARTITION BY tx_id ORDER BY arrival_ts) AS pause_us
                FROM ({events})))"""


def last_events_sql(
    events: str, group_keys: str = "tx_id, close_ts", order: str = ARRIVAL_ORDER
) -> str:
    """Build SQL for each group's event count, start time and last event struct of each kind."""
    event_struct = "struct_pack(sample_id, first_name, last_name, child_id, info)"
    last_event_exprs = ", ".join(
        f"last({event_struct} ORDER BY {order}) FILTER (kind = '{kind}') AS {kind}"
        for kind in ("parent_upsert", "child_upsert", "parent_delete", "child_delete")
    )
    return f"""
        SELECT {group_keys}, count(*) AS n_events, min(arrival_ts) AS start_ts, {last_event_exprs}
        FROM ({events}) GROUP BY {group_keys}"""


def writes_sql(
    last_events: str, order: str = "close_ts, tx_id", dated: str = "close_ts"
) -> str:
    """Build SQL that derives ordered writes from each group's last events."""
    return f"""
        WITH kept AS MATERIALIZED (SELECT *, {dated} AS write_ts FROM ({last_events}))
        SELECT *, row_number() OVER (ORDER BY {order}, step) AS write_seq
        FROM (
            SELECT {order}, write_ts, 1 AS step, 'UPSERT' AS write_type,
                coalesce(parent_upsert.sample_id, child_upsert.sample_id, 0) AS sample_id,
                parent_upsert.first_name, parent_upsert.last_name,
                child_upsert.child_id, child_upsert.info
            FROM kept WHERE parent_upsert IS NOT NULL OR child_upsert.sample_id IS NOT NULL
            UNION ALL
            SELECT {order}, write_ts, 2, 'DELETE', parent_delete.sample_id, NULL, NULL, NULL, NULL
            FROM kept WHERE parent_delete.sample_id > 0
            UNION ALL
            SELECT {order}, write_ts, 2, 'UPSERT', child_delete.sample_id, NULL, NULL, NULL, NULL
            FROM kept WHERE parent_delete IS NULL AND child_delete.sample_id IS NOT NULL)"""


SESSION_EVENTS = sessionize_sql(EVENTS)
SESSION_EVENTS_AND_MARKERS = sessionize_sql(
    f"({EVENTS}) UNION ALL BY NAME ({DECODED_MARKERS})"
)
LAST_SESSION_EVENTS = last_events_sql(SESSION_EVENTS)
WRITES = writes_sql(LAST_SESSION_EVENTS)

SESSION_SIZES = f"""
    SELECT tx_id, close_ts, min(arrival_ts) AS start_ts, count(*) AS n_events,
        count(*) FILTER (kind = 'parent_upsert') AS n_parent_upserts,
        count(*) FILTER (kind = 'child_upsert') AS n_child_upserts,
        count(*) FILTER (kind = 'parent_delete') AS n_parent_deletes,
        count(*) FILTER (kind = 'child_delete') AS n_child_deletes
    FROM ({SESSION_EVENTS}) GROUP BY tx_id, close_ts"""

SESSION_SIZES_WITH_MARKERS = f"""
    SELECT tx_id, close_ts, min(arrival_ts) AS start_ts,
        count(*) FILTER (NOT starts_with(kind, 'tx')) AS n_events,
        count(*) FILTER (starts_with(kind, 'tx')) AS n_markers,
        bool_or(kind = 'tx_end') AS has_end
    FROM ({SESSION_EVENTS_AND_MARKERS}) GROUP BY tx_id, close_ts"""

PIVOTED_LAST_EVENTS = f"""
    SELECT tx_id, close_ts,
        CASE WHEN parent_upsert IS NULL THEN IF(child_upsert IS NULL, 'neither', 'child')
            ELSE IF(child_upsert IS NULL, 'parent', 'both') END AS upsert_sides,
        parent_upsert.sample_id AS parent_sample_id,
        parent_upsert.first_name, parent_upsert.last_name,
        child_upsert.sample_id AS child_sample_id, child_upsert.child_id, child_upsert.info,
        parent_delete.sample_id AS deleted_sample_id,
        child_delete.sample_id AS deleted_child_sample_id
    FROM ({LAST_SESSION_EVENTS})"""

ACTIONS = f"""
    SELECT tx_id, close_ts, step, write_type, sample_id, first_name, last_name, child_id, info
    FROM ({WRITES})"""

ACTION_MANIFEST = f"""
    SELECT {utc_date("close_ts")} AS close_day, write_type,
        count(*) AS n_writes, count(DISTINCT sample_id) AS n_samples,
        count(*) FILTER (coalesce(first_name, last_name, info) IS NULL AND child_id IS NULL)
            AS n_key_only
    FROM ({WRITES}) GROUP BY 1, 2"""
