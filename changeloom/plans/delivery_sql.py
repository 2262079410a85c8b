"""DuckDB reference queries for the delivery jobs, used to cross-check the Spark code."""

VALUE_COLUMNS = ("first_name", "last_name", "child_id", "info")


def _last_value_sql(column: str, condition: str) -> str:
    return f"last({column} ORDER BY write_seq NULLS FIRST) FILTER ({condition}) AS {column}"


def merge_sql(
    writes: str, sets_child: str | None = None, target: str = "sample_details"
) -> str:
    """The target after the writes. ``sets_child`` says when an upsert sets both child columns."""
    name_exprs = [
        _last_value_sql(column, f"{column} IS NOT NULL") for column in VALUE_COLUMNS[:2]
    ]
    child_exprs = [
        _last_value_sql(
            column,
            f"inserts OR write_type = 'CLEAR' OR {sets_child or column + ' IS NOT NULL'}",
        )
        for column in VALUE_COLUMNS[2:]
    ]
    return f"""
        WITH steps AS (
            SELECT * RENAME (updated_at AS write_ts), 'UPSERT' AS write_type FROM {target}
            UNION ALL BY NAME ({writes})),
        since_last_delete AS (
            FROM steps QUALIFY NOT bool_or(write_type = 'DELETE')
                OVER (PARTITION BY sample_id ORDER BY write_seq DESC NULLS LAST)),
        since_insert AS (
            SELECT *, count(*) FILTER (write_type = 'UPSERT') OVER so_far = 1 AS inserts
            FROM since_last_delete
            WINDOW so_far AS (PARTITION BY sample_id ORDER BY write_seq NULLS FIRST)
            QUALIFY bool_or(write_type = 'UPSERT') OVER so_far)
        SELECT sample_id, {", ".join(name_exprs + child_exprs)},
            last(write_ts ORDER BY write_seq NULLS FIRST) AS updated_at
        FROM since_insert GROUP BY sample_id"""


QUEUED_WRITES = """
    SELECT DISTINCT *, queued_ts AS write_ts FROM write_backlog
    WHERE write_type IN ('UPSERT', 'DELETE')"""
_QUEUED_UPSERTS = f"FROM ({QUEUED_WRITES}) WHERE write_type = 'UPSERT'"

COMPACTED_UPSERTS = f"""
    SELECT sample_id, {", ".join(_last_value_sql(column, f"{column} IS NOT NULL") for column in VALUE_COLUMNS)},
        arg_max(queued_ts, write_seq) AS updated_at, count(*) AS n_writes
    FROM ({_QUEUED_UPSERTS}) GROUP BY sample_id"""

TARGET_AFTER_UPSERTS = f"""
    SELECT *,
        CASE WHEN sample_id NOT IN (SELECT sample_id FROM sample_details) THEN 'inserted'
            WHEN sample_id IN (SELECT sample_id FROM ({_QUEUED_UPSERTS})) THEN 'updated'
            ELSE 'untouched' END AS outcome
    FROM ({merge_sql(_QUEUED_UPSERTS)})"""

TARGET_AFTER_DELETES = """
    SELECT * FROM sample_details
    WHERE sample_id NOT IN (SELECT sample_id FROM write_backlog WHERE write_type = 'DELETE')"""

TARGET_AFTER_BACKLOG = merge_sql(QUEUED_WRITES)

TARGET_WITH_PAIRED_CHILD_COLUMNS = merge_sql(
    QUEUED_WRITES, sets_child="child_id IS NOT NULL"
)
