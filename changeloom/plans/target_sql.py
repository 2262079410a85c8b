"""DuckDB SQL versions of the target table jobs, used to independently verify the Spark code."""

from changeloom.plans.decoding_sql import EVENTS
from changeloom.plans.delivery_sql import VALUE_COLUMNS, merge_sql
from changeloom.plans.sessions_sql import ARRIVAL_ORDER, WRITES
from changeloom.plans.sync_sql import SYNCED_TARGET


def _denormalize_sql(samples: str, infos: str) -> str:
    return f"""
        SELECT sample_id, first_name, last_name, child_id, info
        FROM {samples} LEFT JOIN (
            FROM {infos} QUALIFY child_id = max(child_id) OVER (PARTITION BY sample_id)
        ) USING (sample_id)"""


def _mirror_table_sql(
    export_table: str, kind_prefix: str, key: str, value_columns: str
) -> str:
    return f"""
        WITH deciding AS (
            FROM ({EVENTS}) WHERE starts_with(kind, '{kind_prefix}') AND {key} > 0
            QUALIFY lead(kind) OVER (PARTITION BY {key} ORDER BY change_lsn, {ARRIVAL_ORDER}) IS NULL)
        SELECT {key}, {value_columns}, change_lsn AS last_lsn FROM deciding WHERE kind = '{kind_prefix}_upsert'
        UNION ALL
        SELECT {key}, {value_columns}, NULL FROM {export_table} ANTI JOIN deciding USING ({key})"""


def _diff_sql(expected: str, actual: str) -> str:
    return f"""
        SELECT sample_id,
            CASE WHEN a.sample_id IS NULL THEN 'missing' WHEN e.sample_id IS NULL THEN 'extra'
            END AS absence,
            concat_ws(',',
                IF(coalesce(e.first_name, '') <> coalesce(a.first_name, ''), 'first_name', NULL),
                IF(coalesce(e.last_name, '') <> coalesce(a.last_name, ''), 'last_name', NULL),
                IF(e.child_id IS DISTINCT FROM a.child_id, 'child_id', NULL),
                IF(coalesce(e.info, 'null') <> coalesce(a.info, 'null'), 'info', NULL)) AS unequal
        FROM ({expected}) e FULL JOIN {actual} a USING (sample_id)"""


_EXPORTED_ROWS = _denormalize_sql("source_samples", "source_infos")
_VALUE_LIST = ", ".join(VALUE_COLUMNS)

BACKFILLED_TARGET = merge_sql(f"""
    SELECT *, 'UPSERT' AS write_type, 1 AS write_seq, TIMESTAMPTZ '2025-03-03 00:00:00Z' AS write_ts
    FROM ({_EXPORTED_ROWS})""")

MISMATCHED_ROWS = f"""
    SELECT sample_id, coalesce(absence, 'differs') AS problem,
        IF(absence IS NULL, unequal, NULL) AS differing_columns
    FROM ({_diff_sql(_EXPORTED_ROWS, "sample_details")})
    WHERE absence IS NOT NULL OR unequal <> ''"""

MIRRORED_SAMPLES = _mirror_table_sql(
    "source_samples", "parent", "sample_id", "first_name, last_name"
)

MIRRORED_INFOS = _mirror_table_sql(
    "source_infos", "child", "child_id", "sample_id, info"
)

SAMPLES_WITH_LATEST_NOTES = _denormalize_sql(
    f"({MIRRORED_SAMPLES})", f"({MIRRORED_INFOS})"
)
DRIFT_STATUSES = f"""
    SELECT CASE WHEN absence IS NOT NULL THEN absence WHEN unequal = '' THEN 'equal'
            WHEN contains(unequal, 'name') THEN 'wrong_names' ELSE 'wrong_child' END AS verdict,
        coalesce(sample_id IN (SELECT sample_id FROM ({EVENTS})), false) AS in_log,
        count(*) AS n_samples
    FROM ({_diff_sql(SAMPLES_WITH_LATEST_NOTES, f"({SYNCED_TARGET})")}) GROUP BY 1, 2"""

ROW_VERSIONS = f"""
    WITH steps AS (
        SELECT *, count(*) FILTER (write_type = 'DELETE')
            OVER (PARTITION BY sample_id ORDER BY write_seq) AS life
        FROM (
            SELECT *, 'UPSERT' AS write_type, 0 AS write_seq FROM sample_details
            UNION ALL BY NAME ({WRITES}))),
    states AS (
        SELECT sample_id, write_seq, write_type, write_ts,
            {", ".join(f"last_value({name} IGNORE NULLS) OVER alive AS {name}" for name in VALUE_COLUMNS)}
        FROM steps WINDOW alive AS (PARTITION BY sample_id, life ORDER BY write_seq)),
    new_states AS (
        FROM states QUALIFY (write_type, {_VALUE_LIST}) IS DISTINCT FROM
            lag((write_type, {_VALUE_LIST})) OVER (PARTITION BY sample_id ORDER BY write_seq))
    SELECT sample_id, count(*) FILTER (write_type = 'UPSERT') OVER history AS version_no,
        {_VALUE_LIST}, write_ts AS valid_from, lead(write_ts) OVER history AS valid_to
    FROM new_states WINDOW history AS (PARTITION BY sample_id ORDER BY write_seq)
    QUALIFY write_type = 'UPSERT'"""

RESTORED_TARGET = merge_sql(
    f"FROM ({WRITES}) WHERE close_ts <= TIMESTAMPTZ '2025-03-19 02:00:30Z'"
)

CHANGE_FEED = f"""
    SELECT sample_id,
        CASE WHEN o.sample_id IS NULL THEN 'insert' WHEN n.sample_id IS NULL THEN 'delete'
            WHEN {" OR ".join(f"o.{name} IS DISTINCT FROM n.{name}" for name in VALUE_COLUMNS)}
            THEN 'update' END AS change_type,
        {", ".join(f"o.{name} AS old_{name}" for name in VALUE_COLUMNS)},
        {", ".join(f"n.{name} AS new_{name}" for name in VALUE_COLUMNS)}
    FROM sample_details o FULL JOIN ({SYNCED_TARGET}) n USING (sample_id)
    WHERE change_type IS NOT NULL"""

COLUMN_LINEAGE = f"""
    SELECT sample_id,
        arg_max(tx_id, write_seq) FILTER (first_name IS NOT NULL) AS names_tx_id,
        arg_max(tx_id, write_seq) FILTER (child_id IS NOT NULL) AS child_tx_id,
        arg_max(tx_id, write_seq) FILTER (info IS NOT NULL) AS info_tx_id,
        arg_max(tx_id, write_seq) AS touched_tx_id,
        count(*) AS n_upserts, max(last_delete) > 0 AS was_deleted
    FROM (
        SELECT *, max(IF(write_type = 'DELETE', write_seq, 0)) OVER (PARTITION BY sample_id)
            AS last_delete
        FROM ({WRITES}))
    WHERE write_seq > last_delete GROUP BY sample_id"""

REINSERTED_ROWS = f"""
    SELECT tx_id, close_ts, step, sample_id,
        lag(tx_id) OVER history AS deleted_tx_id, lag(close_ts) OVER history AS deleted_ts,
        bool_and(write_type = 'UPSERT' AND first_name IS NULL)
            OVER (PARTITION BY sample_id ORDER BY write_seq DESC) AS still_nameless
    FROM ({WRITES}) WINDOW history AS (PARTITION BY sample_id ORDER BY write_seq)
    QUALIFY write_type = 'UPSERT' AND first_name IS NULL
        AND lag(write_type) OVER history = 'DELETE'"""
