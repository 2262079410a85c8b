"""Audit sessionization for dropped events, split transactions, key mismatches and gap tuning."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    expr,
    inline,
    isnotnull,
    lag,
    lit,
    max_by,
    min_by,
    pmod,
    struct,
    unix_micros,
    when,
)

from changeloom.functions.clock import (
    HOUR,
    MILLISECOND,
    SECOND,
    to_micros,
    micros_between,
    period_start,
    floor_to_units,
)
from changeloom.functions.expressions import is_kind
from changeloom.model import (
    ARRIVAL_ORDER,
    CHILD_UPSERT,
    EVENT_KINDS,
    PARENT_DELETE,
    PARENT_UPSERT,
    SESSION_KEYS,
    UPSERT_KINDS,
)
from changeloom.operators.records import deduplicate_records
from changeloom.operators.running import sum_before, with_running_aggregates
from changeloom.operators.sessions import (
    Measure,
    build_agg_exprs,
    count_of,
    last_of,
    sessionize,
    aggregate_time_buckets,
    with_close_ts,
)
from changeloom.operators.writes import delete_key, upsert_key
from changeloom.rules import DEFAULT_GAP


def _deduplicate_events(events: DataFrame, *columns: str) -> DataFrame:
    return deduplicate_records(events, "arrival_ts", "tx_id", "kind", *columns)


def find_sessions_without_upsert(
    events: DataFrame, gap: timedelta = DEFAULT_GAP
) -> DataFrame:
    """Find sessions that produce no upsert and classify each as 'delete', 'touch' or 'nothing'."""
    measures = {kind: last_of(kind, "sample_id") for kind in EVENT_KINDS}
    measures["n_events"] = count_of(*EVENT_KINDS)
    outcome = (
        when(delete_key().isNull(), "nothing")
        .when(isnotnull(PARENT_DELETE), "delete")
        .otherwise("touch")
    )
    sessions = sessionize(_deduplicate_events(events, "sample_id"), measures, gap)
    return sessions.filter(upsert_key().isNull()).select(
        *SESSION_KEYS,
        "n_events",
        isnotnull(CHILD_UPSERT).alias("has_child_upsert"),
        outcome.alias("outcome"),
    )


def count_superseded_events(
    events: DataFrame, gap: timedelta = DEFAULT_GAP
) -> DataFrame:
    """Count events and samples dropped by keeping only the latest event per session and kind."""
    per_sample = (
        with_close_ts(_deduplicate_events(events, "sample_id"), gap)
        .groupBy(*SESSION_KEYS, "kind", "sample_id")
        .agg(count("*").alias("n_events"), F.max(struct(*ARRIVAL_ORDER)).alias("last"))
    )
    latest_sample_id = max_by("sample_id", "last")
    per_kind = per_sample.groupBy(*SESSION_KEYS, "kind").agg(
        (F.sum("n_events") - 1).alias("n_dropped"),
        latest_sample_id.alias("kept_sample_id"),
        (count("sample_id") - latest_sample_id.isNotNull().cast("int")).alias(
            "n_lost_samples"
        ),
    )
    return per_kind.filter("n_dropped > 0")


def find_sample_id_mismatches(
    events: DataFrame, gap: timedelta = DEFAULT_GAP
) -> DataFrame:
    """Find sessions whose latest child and parent upserts reference different samples."""
    measures = {
        "parent": last_of(PARENT_UPSERT, "sample_id"),
        "child": last_of(CHILD_UPSERT, "sample_id", "child_id"),
    }
    per_sample = (
        with_close_ts(_deduplicate_events(events, "sample_id", "child_id"), gap)
        .filter(is_kind(*UPSERT_KINDS))
        .groupBy(*SESSION_KEYS, "sample_id")
        .agg(*build_agg_exprs(measures))
    )
    sessions = per_sample.groupBy(*SESSION_KEYS).agg(
        F.max("parent")["sample_id"].alias("written_sample_id"),
        F.max("child")["sample_id"].alias("named_sample_id"),
        F.max("child")["child_id"].alias("child_id"),
        max_by(isnotnull("child"), "parent").alias("had_own_child"),
    )
    return sessions.filter("written_sample_id <> named_sample_id")


def split(events: DataFrame, gap: timedelta = DEFAULT_GAP) -> DataFrame:
    """Find transactions split across sessions, flagging separated parent and child upserts."""
    measures = {
        "n_events": count_of(*EVENT_KINDS),
        "has_parent": Measure(F.max, is_kind(PARENT_UPSERT)),
        "has_child": Measure(F.max, is_kind(CHILD_UPSERT)),
    }
    # The window holds at most one session per gap interval, regardless of transaction size.
    previous_close = lag("close_ts").over(
        Window.partitionBy("tx_id").orderBy("close_ts")
    )
    idle_micros = micros_between(previous_close, "start_ts") + to_micros(gap)
    is_separated = (
        "any(has_parent) AND any(has_child) AND NOT any(has_parent AND has_child)"
    )
    sessions = sessionize(_deduplicate_events(events), measures, gap).withColumn(
        "pause", idle_micros
    )
    transactions = sessions.groupBy("tx_id").agg(
        count("*").alias("n_sessions"),
        F.sum("n_events").alias("n_events"),
        floor_to_units(F.max("pause"), MILLISECOND).alias("longest_pause_ms"),
        expr(is_separated).alias("parted"),
    )
    return transactions.filter("n_sessions > 1")


def compare_session_gaps(events: DataFrame, gap_seconds: Sequence[int]) -> DataFrame:
    """Compute session count, split transaction count and mean event wait for each candidate gap.

    Events are bucketed by the smallest gap, so all candidates share a single sort.
    """
    width = min(gap_seconds) * SECOND
    bucket_offset = pmod(unix_micros("arrival_ts"), lit(to_micros(width))).cast(
        "double"
    )
    measures = {
        "n_events": count_of(*EVENT_KINDS),
        "into_cell": Measure(F.sum, bucket_offset),
    }
    desc_window = Window.partitionBy("tx_id").orderBy(desc("cell"))
    idle_micros = micros_between("last_ts", lag("first_ts").over(desc_window))
    buckets = aggregate_time_buckets(
        _deduplicate_events(events), width, measures
    ).withColumn("pause", idle_micros)

    bucket_columns = {}
    transaction_aggs = [F.sum("n_events").alias("n_events")]
    gap_aggs = []
    for seconds in gap_seconds:
        gap = to_micros(seconds * SECOND)
        ends_session = expr(f"pause IS NULL OR pause > {gap}")
        close_micros = F.min(when(ends_session, unix_micros("last_ts") + gap)).over(
            desc_window
        )
        bucket_columns[f"close_{seconds}"] = close_micros
        wait_sql = f"double(n_events) * (close_{seconds} - cell * {to_micros(width)}) - into_cell"
        transaction_aggs.append(count_if(ends_session).alias(f"sessions_{seconds}"))
        transaction_aggs.append(F.sum(expr(wait_sql)).alias(f"wait_{seconds}"))
        gap_aggs.append(
            f"""struct(
                {seconds} AS gap_seconds,
                zeroifnull(sum(sessions_{seconds})) AS n_sessions,
                count(*) AS n_transactions,
                count_if(sessions_{seconds} > 1) AS n_split,
                sum(wait_{seconds}) / sum(n_events) / {to_micros(SECOND)} AS mean_wait_seconds)"""
        )
    transactions = (
        buckets.withColumns(bucket_columns).groupBy("tx_id").agg(*transaction_aggs)
    )
    return transactions.agg(array(*map(expr, gap_aggs)).alias("gaps")).select(
        inline("gaps")
    )


def compute_hourly_peak_sessions(
    events: DataFrame, gap: timedelta = DEFAULT_GAP
) -> DataFrame:
    """Compute hourly session starts and peak concurrency, measured at each session start."""
    boundaries = sessionize(events, {}, gap).selectExpr(
        "stack(2, start_ts, 1, close_ts, -1) AS (ts, change)"
    )
    deltas = boundaries.groupBy("ts").agg(
        F.sum("change").alias("change"), count_if(col("change") > 0).alias("n_started")
    )
    running = with_running_aggregates(
        deltas, [], ["ts"], open_before=sum_before(col("change"))
    )
    n_open = col("open_before") + col("change")
    return (
        running.filter("n_started > 0")
        .groupBy(period_start("ts", HOUR).alias("hour_start"))
        .agg(
            F.sum("n_started").alias("n_started"),
            F.max(n_open).alias("peak_open"),
            min_by("ts", struct(-n_open, "ts")).alias("peak_ts"),
        )
    )
