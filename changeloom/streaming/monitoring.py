"""Streaming metrics over a watermarked stream of classified records, for append output mode."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, window

from changeloom.functions.clock import MINUTE, period_start
from changeloom.functions.expressions import is_kind
from changeloom.model import (
    ARRIVAL_ORDER,
    DELETE_KINDS,
    EVENT_KINDS,
    REJECT_KINDS,
    SESSION_KEYS,
    UPSERT_KINDS,
)
from changeloom.operators.decoding import is_usable
from changeloom.operators.records import count_records_where, build_offset_bitmaps
from changeloom.operators.sessions import Measure, count_of, sessionize
from changeloom.rules import DEFAULT_GAP
from changeloom.streaming.runtime import deduplicate_record_stream


def closed_sessions(
    records: DataFrame, gap: timedelta = DEFAULT_GAP, has_copies: bool = True
) -> DataFrame:
    """Emit each session when it closes, with its event count and the kind of its last event.

    ``has_copies`` enables deduplication, which costs a shuffle and one state row per record.
    """
    measures = {
        "n_events": count_of(*EVENT_KINDS),
        "last": Measure(F.max, struct(*ARRIVAL_ORDER, "kind")),
    }
    events = records.filter(is_usable())
    if has_copies:
        events = deduplicate_record_stream(events, "tx_id", "kind")
    sessions = sessionize(events, measures, gap)
    return sessions.select(
        *SESSION_KEYS, "start_ts", "n_events", col("last.kind").alias("last_kind")
    )


def topic_rates(records: DataFrame) -> DataFrame:
    """Count records, upserts, deletes and rejects per topic for each closed one-minute window."""
    kinds_by_metric = {
        "n_upserts": UPSERT_KINDS,
        "n_deletes": DELETE_KINDS,
        "n_rejected": REJECT_KINDS,
    }
    minute_start = period_start("arrival_ts", MINUTE).alias("minute_start")
    return (
        build_offset_bitmaps(records, window("clock", "1 minute"), minute_start, "kind")
        .groupBy("topic", "window", "minute_start")
        .agg(
            F.sum("n_records").alias("n_records"),
            *(
                count_records_where(is_kind(*kinds)).alias(name)
                for name, kinds in kinds_by_metric.items()
            ),
        )
        .drop("window")
    )


def sum_topic_rates(rates: DataFrame) -> DataFrame:
    """Sum :func:`topic_rates` across runs, since late records add rows for an emitted minute."""
    group_keys = ("topic", "minute_start")
    return rates.groupBy(*group_keys).agg(
        *(F.sum(name).alias(name) for name in rates.drop(*group_keys).columns)
    )
