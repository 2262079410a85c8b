"""Enrich child upserts with the patient name from the matching parent upsert in their transaction.

A stream-stream join would pair every child with every parent in its time range, which is quadratic
when a transaction changes one sample many times. Instead, events are buffered in streaming state
until all candidate parents for a minute's children have arrived, then matched with a single sort.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    col,
    expr,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from changeloom.functions.clock import MINUTE, format_interval, to_micros
from changeloom.functions.expressions import is_kind
from changeloom.model import (
    CHILD_COLUMNS,
    CHILD_UPSERT,
    NAME_COLUMNS,
    PARENT_UPSERT,
    POSITION_COLUMNS,
    VALUE_COLUMNS,
)
from changeloom.operators.running import last_before, with_running_aggregates
from changeloom.rules import DEFAULT_GAP
from changeloom.sinks.folder import FolderTable, IdempotencyKey
from changeloom.streaming.runtime import build_foreach_batch_writer

_JOIN_KEYS = ("tx_id", "sample_id")


def build_enrichment_writer(
    events: DataFrame, output: FolderTable, tolerance: timedelta = DEFAULT_GAP
) -> DataStreamWriter:
    """Append each child upsert of a watermarked stream with its latest parent within ``tolerance``."""

    def write_batch(batch_df: DataFrame, idempotency_key: IdempotencyKey) -> None:
        output.append(_enrich_with_patients(batch_df, tolerance), idempotency_key)

    return build_foreach_batch_writer(_window_by_minute(events, tolerance), write_batch)


def _window_by_minute(events: DataFrame, tolerance: timedelta) -> DataFrame:
    """Emit each minute's children and their candidate parents, deduplicated, in the same batch."""
    is_child = is_kind(CHILD_UPSERT)
    window = F.window(
        "clock", format_interval(MINUTE + 2 * tolerance), format_interval(MINUTE)
    )
    micros_into_minute = (
        col("instant") - unix_micros("window.start") - to_micros(tolerance)
    )
    event = struct(
        unix_micros("arrival_ts").alias("arrival"), *_JOIN_KEYS, *VALUE_COLUMNS
    )
    windowed = events.filter(
        is_child | (is_kind(PARENT_UPSERT) & (col("sample_id") > 0))
    ).select(
        window,
        unix_micros("clock").alias("instant"),
        is_child.alias("is_child"),
        *POSITION_COLUMNS,
        event.alias("event"),
    )
    return (
        windowed.filter(
            ~col("is_child") | micros_into_minute.between(0, to_micros(MINUTE) - 1)
        )
        .groupBy("window", "is_child", *POSITION_COLUMNS)
        .agg(any_value("event").alias("event"))
        .select("is_child", *POSITION_COLUMNS, "event.*")
    )


def _enrich_with_patients(events: DataFrame, tolerance: timedelta) -> DataFrame:
    """As-of join: sort each child at ``arrival + tolerance`` and take the last parent in range."""
    sort_time = expr(f"IF(is_child, arrival + {to_micros(tolerance)}, arrival)")
    parent = when(~col("is_child"), struct("arrival", *NAME_COLUMNS))
    matched = with_running_aggregates(
        events.withColumn("due", sort_time),
        _JOIN_KEYS,
        ["due", "is_child", *POSITION_COLUMNS],
        parent=last_before(parent),
    )
    parent_in_range = expr(
        f"IF(parent.arrival >= arrival - {to_micros(tolerance)}, parent, NULL)"
    )
    return (
        matched.filter("is_child")
        .withColumn("parent", parent_in_range)
        .select(
            *POSITION_COLUMNS,
            *_JOIN_KEYS,
            *CHILD_COLUMNS,
            *(f"parent.{name}" for name in NAME_COLUMNS),
            timestamp_micros("parent.arrival").alias("parent_ts"),
        )
    )
