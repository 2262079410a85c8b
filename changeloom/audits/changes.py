"""Detect duplicate, out-of-order, orphaned and missing change events."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    isnotnull,
    lit,
    struct,
    when,
)

from changeloom.functions.clock import shift_timestamp
from changeloom.functions.expressions import is_kind, named_struct
from changeloom.model import (
    ARRIVAL_ORDER,
    CHILD_UPSERT,
    NAME_COLUMNS,
    PARENT_DELETE,
    PARENT_KINDS,
    PARENT_UPSERT,
    POSITION_COLUMNS,
    SESSION_KEYS,
)
from changeloom.operators.decoding import BEFORE, extract_patient_names
from changeloom.operators.records import deduplicate_records
from changeloom.operators.running import (
    first_after,
    last_before,
    max_before,
    with_running_aggregates,
)
from changeloom.operators.sessions import with_close_ts
from changeloom.rules import DEFAULT_GAP


def _filter_parents_with_lsn(events: DataFrame) -> DataFrame:
    """Return parent changes with a positive key and a non-empty log sequence number (LSN)."""
    return events.filter(is_kind(*PARENT_KINDS)).filter(
        "sample_id > 0 AND change_lsn <> ''"
    )


def find_republished_changes(
    events: DataFrame, gap: timedelta = DEFAULT_GAP
) -> DataFrame:
    """Find changes published at multiple offsets and count the sessions each appears in."""
    deduped = deduplicate_records(events, "arrival_ts", "tx_id", "change_lsn")
    changes = (
        with_close_ts(deduped, gap)
        .filter("change_lsn <> ''")
        .groupBy("topic", "change_lsn")
        .agg(
            count("*").alias("n_copies"),
            F.min("arrival_ts").alias("first_ts"),
            F.max("arrival_ts").alias("last_ts"),
            count_distinct(*SESSION_KEYS).alias("n_sessions"),
        )
    )
    return changes.filter("n_copies > 1")


def find_out_of_order_changes(events: DataFrame) -> DataFrame:
    """Find parent changes that arrived after a higher LSN (``newest_lsn``) for the same sample."""
    columns = ("sample_id", "kind", "change_lsn")
    parents = deduplicate_records(
        _filter_parents_with_lsn(events), "arrival_ts", *columns
    )
    max_lsn = max_before(col("change_lsn"))
    ordered = with_running_aggregates(
        parents, ["sample_id"], ARRIVAL_ORDER, newest_lsn=max_lsn
    )
    return ordered.filter("newest_lsn > change_lsn").select(
        *POSITION_COLUMNS, *columns, "newest_lsn"
    )


def find_before_image_mismatches(events: DataFrame) -> DataFrame:
    """Find updates and deletes whose before image does not match the sample's previous state."""
    has_before_image = col("op").isin("u", "d") & BEFORE.is_object()
    names_by_arrival = struct(
        *ARRIVAL_ORDER,
        when(has_before_image, named_struct(**extract_patient_names(BEFORE))).alias(
            "found"
        ),
        when(is_kind(PARENT_UPSERT), struct(*NAME_COLUMNS)).alias("left"),
    )
    changes = (
        _filter_parents_with_lsn(events)
        .groupBy("sample_id", "change_lsn")
        .agg(F.min(names_by_arrival).alias("names"))
        .select("sample_id", "change_lsn", "names.found", "names.left")
    )
    previous = last_before(struct("change_lsn", "left"))
    return (
        with_running_aggregates(
            changes, ["sample_id"], ["change_lsn"], previous=previous
        )
        .filter("found IS NOT NULL AND previous IS NOT NULL")
        .filter("found IS DISTINCT FROM previous.left")
        .selectExpr(
            "sample_id",
            "change_lsn",
            "previous.change_lsn AS previous_lsn",
            "IF(previous.left IS NULL, 'after_delete', 'names_differ') AS problem",
        )
    )


def find_orphan_upserts(
    events: DataFrame, samples: DataFrame, grace: timedelta = DEFAULT_GAP
) -> DataFrame:
    """Find child upserts with no parent sample ``grace`` after arrival, and report the reason.

    Each child is sorted into its sample's timeline at the end of its grace period and checked
    against the adjacent parent changes. This avoids joining it to every change of that sample.
    """
    is_child = is_kind(CHILD_UPSERT)
    due_ts = when(is_child, shift_timestamp("arrival_ts", grace)).otherwise(
        col("arrival_ts")
    )
    keyed_events = events.filter(
        is_kind(CHILD_UPSERT, *PARENT_KINDS) & isnotnull("sample_id")
    )
    sort_columns = due_ts.alias("due_ts"), is_child.alias("is_child")
    changes = deduplicate_records(
        keyed_events, "sample_id", "child_id", "kind", *sort_columns
    )
    # Snapshot rows have a null timestamp, so they act as upserts that sort before all changes.
    snapshot = samples.select("sample_id", lit(PARENT_UPSERT).alias("kind"))
    timeline = with_running_aggregates(
        changes.unionByName(snapshot, allowMissingColumns=True),
        ["sample_id"],
        ["due_ts", "is_child", *POSITION_COLUMNS],
        parent_kind=last_before(when(~is_child, col("kind"))),
        upserted_later=first_after(when(is_kind(PARENT_UPSERT), True)),
    )
    parent_kind = col("parent_kind")
    reason = (
        when(parent_kind == PARENT_DELETE, "parent_deleted")
        .when(col("upserted_later"), "parent_late")
        .otherwise("parent_unknown")
    )
    orphans = timeline.filter(is_child & ~parent_kind.eqNullSafe(PARENT_UPSERT))
    return orphans.select(
        *POSITION_COLUMNS, "sample_id", "child_id", reason.alias("reason")
    )
