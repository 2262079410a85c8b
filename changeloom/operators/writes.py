"""Convert change records into write operations for the target table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, isnull, lit, stack, struct, when

from changeloom.functions.expressions import is_write_type
from changeloom.model import (
    CHILD_COLUMNS,
    CLEAR,
    DELETE,
    EVENT_COLUMNS,
    NAME_COLUMNS,
    POSITION_COLUMNS,
    SOURCE_ORDER,
    UPSERT,
)
from changeloom.operators.decoding import to_events
from changeloom.operators.records import deduplicate_records
from changeloom.operators.sessions import (
    build_agg_exprs,
    last_of_each_kind,
    sessionize,
    with_close_ts,
)
from changeloom.reporting import MetricsReport, observe_counts
from changeloom.rules import DEFAULT_RULES, SyncRules


def build_session_writes(
    events: DataFrame,
    rules: SyncRules = DEFAULT_RULES,
    report: MetricsReport | None = None,
) -> DataFrame:
    """Sessionize batch or streaming events and build the writes for each session.

    Each session keeps its last event of each kind in arrival order. Writes are applied in
    ``close_ts``, ``tx_id``, ``step`` order and timestamped with ``close_ts``.
    """
    events, keys = with_session_keys(events, rules)
    if rules.per_sample:
        groups = _group_sessions_by_sample(events, rules, keys, report)
    else:
        groups = sessionize(events, last_of_each_kind(), rules.gap, keys)
    return build_closed_session_writes(groups, keys, rules, report)


def with_session_keys(
    events: DataFrame, rules: SyncRules
) -> tuple[DataFrame, list[str]]:
    """Return the events with any derived session key added, and the session key column names."""
    if not rules.lone_records:
        return events, ["tx_id"]
    fallback_key = when(col("tx_id") == "", struct(*POSITION_COLUMNS))
    return events.withColumn("lone_record", fallback_key), ["tx_id", "lone_record"]


def build_closed_session_writes(
    groups: DataFrame,
    keys: Sequence[str],
    rules: SyncRules,
    report: MetricsReport | None,
) -> DataFrame:
    """Build writes from session rows that contain ``close_ts`` and the last event of each kind."""
    groups = observe_counts(
        groups, report, sessions=lit(True), empty_sessions=upsert_key().isNull()
    )
    writes = resolve_writes(groups, ["close_ts", *keys], "close_ts", rules)
    if rules.positive_keys:
        return observe_counts(writes, report, skipped_writes=has_invalid_key()).filter(
            ~has_invalid_key()
        )
    return writes


def build_writes_from_log(
    records: DataFrame,
    rules: SyncRules = DEFAULT_RULES,
    report: MetricsReport | None = None,
) -> DataFrame:
    """Decode raw change log records and pass the events to :func:`build_session_writes`."""
    return build_session_writes(to_events(records, rules, report), rules, report)


def _group_sessions_by_sample(
    events: DataFrame,
    rules: SyncRules,
    keys: Sequence[str],
    report: MetricsReport | None,
) -> DataFrame:
    """Group events by session and sample. Null-key events only affect session boundaries."""
    if events.isStreaming:
        raise ValueError("per_sample is available for batch runs only")
    deduplicated_df = deduplicate_records(
        events, *dict.fromkeys([*keys, *EVENT_COLUMNS])
    )
    deduplicated_df = observe_counts(
        deduplicated_df, report, skipped_no_key=isnull("sample_id")
    )
    return (
        with_close_ts(deduplicated_df, rules.gap, keys)
        .filter(isnotnull("sample_id"))
        .groupBy(*keys, "close_ts", "sample_id")
        .agg(*build_agg_exprs(last_of_each_kind()))
    )


def group_by_transaction(events: DataFrame) -> DataFrame:
    """Return one row per transaction, with its last change of each kind in source log order."""
    return events.groupBy("tx_id").agg(
        F.min("arrival_ts").alias("start_ts"),
        *build_agg_exprs(last_of_each_kind(SOURCE_ORDER)),
    )


def build_commit_order_writes(
    groups: DataFrame, rules: SyncRules = DEFAULT_RULES
) -> DataFrame:
    """Build writes from the output of :func:`group_by_transaction`.

    Writes are applied in ``tx_id`` order and timestamped with the transaction's first arrival.
    """
    return resolve_writes(groups, ["tx_id"], "start_ts", rules)


def upsert_key() -> Column:
    """Return a group's upsert key, or null if it has nothing to upsert.

    A null parent key falls back to the child's key, then to 0.
    """
    return expr(
        """coalesce(
        parent_upsert.sample_id, child_upsert.sample_id, IF(parent_upsert IS NULL, NULL, 0))"""
    )


def delete_key() -> Column:
    """Return a group's delete key, or null if it has no valid one.

    A parent delete takes precedence over a child delete, even if the parent's key is invalid.
    """
    return expr("""CASE
        WHEN parent_delete IS NULL THEN child_delete.sample_id
        WHEN parent_delete.sample_id > 0 THEN parent_delete.sample_id END""")


def resolve_writes(
    groups: DataFrame, order_cols: Sequence[str], timestamp_col: str, rules: SyncRules
) -> DataFrame:
    """Convert each group's last events into writes for its upsert (step 1) and delete (step 2).

    Args:
        groups: Rows with the columns of :func:`last_of_each_kind`.
        order_cols: The columns that define the write order; included in the output.
        timestamp_col: The column to use as ``write_ts``.
        rules: Control the handling of child deletes and children with a mismatched sample id.
    """
    child_condition = "child_upsert.sample_id = key" if rules.matching_child else "true"
    child_delete_type = CLEAR if rules.clear_child else UPSERT
    steps = stack(lit(2), lit(1), upsert_key(), lit(2), delete_key())
    return (
        groups.select("*", steps.alias("step", "key"))
        .filter("key IS NOT NULL")
        .selectExpr(
            *order_cols,
            "step",
            f"struct({', '.join(order_cols)}, step) AS write_order",
            f"{timestamp_col} AS write_ts",
            f"""CASE WHEN step = 1 THEN '{UPSERT}' WHEN parent_delete IS NOT NULL THEN '{DELETE}'
                ELSE '{child_delete_type}' END AS write_type""",
            "key AS sample_id",
            *(
                f"IF(step = 1, parent_upsert.{name}, NULL) AS {name}"
                for name in NAME_COLUMNS
            ),
            *(
                f"IF(step = 1 AND {child_condition}, child_upsert.{name}, NULL) AS {name}"
                for name in CHILD_COLUMNS
            ),
        )
    )


def build_backlog_writes(backlog: DataFrame) -> DataFrame:
    """Select the upserts and deletes from a write backlog.

    Writes are applied in ``write_seq`` order and timestamped with ``queued_ts``.
    """
    return backlog.filter(is_write_type(UPSERT, DELETE)).withColumns(
        {"write_order": col("write_seq"), "write_ts": col("queued_ts")}
    )


def has_invalid_key() -> Column:
    """Return a predicate matching upserts with a non-positive key, which is never a valid sample id."""
    return is_write_type(UPSERT) & (col("sample_id") <= 0)
