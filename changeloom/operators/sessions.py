"""Group each transaction's events into sessions that close after an inactivity gap."""

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    make_interval,
    sequence,
    session_window,
)

from changeloom.functions.clock import (
    format_interval,
    to_micros,
    micros_between,
    period_index,
    shift_timestamp,
)
from changeloom.functions.expressions import is_kind
from changeloom.model import (
    ARRIVAL_ORDER,
    CHILD_COLUMNS,
    CHILD_DELETE,
    CHILD_UPSERT,
    NAME_COLUMNS,
    PARENT_DELETE,
    PARENT_UPSERT,
)
from changeloom.operators.skew import salted_lookup
from changeloom.rules import DEFAULT_GAP
from changeloom.storage import stage

_VALUE_COLUMNS_BY_KIND = {
    PARENT_UPSERT: NAME_COLUMNS,
    CHILD_UPSERT: CHILD_COLUMNS,
    PARENT_DELETE: (),
    CHILD_DELETE: (),
}


class Measure(NamedTuple):
    """A value and an aggregate function that can merge its own partial results: sum, min or max."""

    aggregate: Callable[[Column | str], Column]
    value: Column


def count_of(*kinds: str) -> Measure:
    """Return a measure counting rows of the given kinds. Duplicates count, so deduplicate first."""
    return Measure(F.sum, is_kind(*kinds).cast("bigint"))


def last_of(kind: str, *columns: str, order: Sequence[str] = ARRIVAL_ORDER) -> Measure:
    """Return a measure for the last event of ``kind``, as a struct of ``order`` and ``columns``.

    The result is null if there is no such event.
    """
    fields = ", ".join([*order, *columns])
    return Measure(F.max, expr(f"IF(kind = '{kind}', struct({fields}), NULL)"))


def last_of_each_kind(order: Sequence[str] = ARRIVAL_ORDER) -> dict[str, Measure]:
    """Map each event kind to a measure for the key and values of its last event."""
    return {
        kind: last_of(kind, "sample_id", *value_columns, order=order)
        for kind, value_columns in _VALUE_COLUMNS_BY_KIND.items()
    }


def build_agg_exprs(measures: Mapping[str, Measure]) -> list[Column]:
    return [
        measure.aggregate(measure.value).alias(name)
        for name, measure in measures.items()
    ]


def _time_bound_measures() -> dict[str, Measure]:
    arrival_ts = col("arrival_ts")
    return {
        "first_ts": Measure(F.min, arrival_ts),
        "last_ts": Measure(F.max, arrival_ts),
    }


def aggregate_time_buckets(
    events: DataFrame,
    bucket_width: timedelta,
    measures: Mapping[str, Measure],
    keys: Sequence[str] = ("tx_id",),
) -> DataFrame:
    """Aggregate events by key and time bucket into ``first_ts``, ``last_ts`` and the measures.

    Events in a bucket no wider than the session gap belong to the same session, so buckets can be
    sessionized instead of events. This avoids skew from bulk transactions: their events are
    partially aggregated before the shuffle and yield at most one row per ``bucket_width``,
    regardless of event count.
    """
    buckets = events.groupBy(
        *keys, period_index("arrival_ts", bucket_width).alias("cell")
    )
    return buckets.agg(*build_agg_exprs({**_time_bound_measures(), **measures}))


def sessionize(
    events: DataFrame,
    measures: Mapping[str, Measure],
    gap: timedelta = DEFAULT_GAP,
    keys: Sequence[str] = ("tx_id",),
) -> DataFrame:
    """Return one row per session with the keys, ``close_ts``, ``start_ts`` and the measures.

    A session closes ``gap`` after its last event; events exactly ``gap`` apart share a session.
    Streaming input requires a watermark on ``clock`` and keeps one state row per open session.
    """
    if events.isStreaming:
        window = session_window("clock", format_interval(gap))
        sessions = events.groupBy(*keys, window).agg(
            *build_agg_exprs({**_time_bound_measures(), **measures})
        )
    else:
        duration_micros = (micros_between("first_ts", "last_ts") + to_micros(gap)).cast(
            "decimal(18, 0)"
        )
        window = session_window(
            "first_ts", make_interval(secs=duration_micros / 1_000_000)
        )
        final_aggs = (
            measure.aggregate(name).alias(name)
            for name, measure in {**_time_bound_measures(), **measures}.items()
        )
        sessions = (
            aggregate_time_buckets(events, gap, measures, keys)
            .groupBy(*keys, window)
            .agg(*final_aggs)
        )
    # Avoid the window's end field: Catalyst would push a filter on it down to the unmerged events.
    close_ts = shift_timestamp("last_ts", gap).alias("close_ts")
    return sessions.select(
        *keys, close_ts, col("first_ts").alias("start_ts"), *measures
    )


def with_close_ts(
    events: DataFrame, gap: timedelta = DEFAULT_GAP, keys: Sequence[str] = ("tx_id",)
) -> DataFrame:
    """Add the session's ``close_ts`` to each of the deduplicated ``events``.

    A session covers consecutive time buckets, and sessions of the same transaction never share one.
    This allows an equi-join on the bucket instead of a range join over a transaction's sessions.
    """
    staged = stage(events.withColumn("cell", period_index("arrival_ts", gap)))
    bucket_ids = sequence(
        period_index("start_ts", gap), period_index("close_ts", gap) - 1
    )
    session_buckets = sessionize(staged.rows, {}, gap, keys).select(
        *keys, explode(bucket_ids).alias("cell"), "close_ts"
    )
    return salted_lookup(staged, session_buckets, [*keys, "cell"]).drop("cell")
