"""DuckDB reference queries for the final streaming results, used to cross-check the Spark code."""

from changeloom.plans.decoding_sql import (
    CLASSIFIED_CHANGES,
    DECODED_CHANGES,
    DECODED_MARKERS,
    EVENTS,
    ORIGIN_COLUMNS,
    utc_date,
)
from changeloom.plans.sessions_sql import ARRIVAL_ORDER, SESSION_EVENTS

CLOSED_SESSIONS = f"""
    SELECT tx_id, close_ts, min(arrival_ts) AS start_ts, count(*) AS n_events,
        last(kind ORDER BY {ARRIVAL_ORDER}) AS last_kind
    FROM ({SESSION_EVENTS}) GROUP BY tx_id, close_ts"""

TOPIC_RATES = f"""
    SELECT topic, to_timestamp(epoch_us(arrival_ts) // 60000000 * 60) AS minute_start,
        count(*) AS n_records,
        count(*) FILTER (ends_with(kind, 'upsert')) AS n_upserts,
        count(*) FILTER (ends_with(kind, 'delete')) AS n_deletes,
        n_records - n_upserts - n_deletes AS n_rejected
    FROM ({CLASSIFIED_CHANGES}) GROUP BY 1, 2"""

ENRICHED_CHILDREN = f"""
    WITH changes AS MATERIALIZED ({DECODED_CHANGES})
    SELECT c.topic, c.partition_no, c.offset_no, c.tx_id, c.sample_id, c.child_id, c.info,
        p.first_name, p.last_name, p.arrival_ts AS parent_ts
    FROM changes c LEFT JOIN (FROM changes WHERE kind = 'parent_upsert' AND sample_id > 0) p
        ON p.tx_id = c.tx_id AND p.sample_id = c.sample_id
        AND abs(epoch_us(p.arrival_ts) - epoch_us(c.arrival_ts)) <= 5000000
    WHERE c.kind = 'child_upsert'
    QUALIFY row_number() OVER (
        PARTITION BY c.topic, c.partition_no, c.offset_no
        ORDER BY p.arrival_ts DESC, p.topic DESC, p.partition_no DESC, p.offset_no DESC) = 1"""

DEDUPLICATED_CHANGES = f"""
    SELECT {ORIGIN_COLUMNS}, change_lsn, tx_id, kind, sample_id FROM ({EVENTS})
    QUALIFY change_lsn = ''
        OR row_number() OVER (PARTITION BY topic, change_lsn ORDER BY {ARRIVAL_ORDER}) = 1"""

STALLED_TRANSACTIONS = f"""
    SELECT tx_id, min(arrival_ts) FILTER (kind = 'tx_other') AS begin_ts,
        min(arrival_ts) FILTER (kind = 'tx_end') AS end_ts,
        IF(end_ts IS NULL, 'never_ended', 'ended_late') AS status
    FROM ({DECODED_MARKERS}) GROUP BY tx_id
    HAVING begin_ts IS NOT NULL AND (end_ts IS NULL OR end_ts > begin_ts + INTERVAL 60 SECONDS)"""

ARCHIVE_MANIFEST = f"""
    SELECT {utc_date("arrival_ts")} AS arrival_day, topic, partition_no, count(*) AS n_records,
        min(offset_no) AS first_offset, max(offset_no) AS last_offset,
        coalesce(sum(strlen(msg_value)), 0)::BIGINT AS value_bytes
    FROM (SELECT DISTINCT * FROM change_log) GROUP BY 1, 2, 3"""
