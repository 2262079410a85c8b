"""Alert on transactions whose END marker does not arrive within a timeout of their BEGIN.

Streaming state holds each transaction's earliest begin and end times. It is never evicted, since a
BEGIN re-sent days later must not raise an alert. The watch list is append-only: each batch adds
transactions not known to have ended on time, updates to earlier ones, and the latest arrival time.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    isnull,
    lit,
    unix_micros,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from changeloom.functions.clock import to_micros
from changeloom.functions.expressions import is_kind
from changeloom.model import MARKER_KINDS, TX_END, TX_OTHER
from changeloom.sinks.folder import FolderTable
from changeloom.streaming.runtime import build_foreach_batch_writer


def build_watch_list_writer(
    records: DataFrame, watch_list: FolderTable, timeout: timedelta
) -> DataStreamWriter:
    """Build a writer that appends to the watch list from classified marker records in any order.

    Non-marker records are grouped under a null ``tx_id`` and only advance the latest arrival time.
    """
    arrival_ts = col("arrival_ts")
    batch_ts = current_timestamp()
    tx_times = (
        records.withColumn("batch_ts", batch_ts)
        .groupBy(when(is_kind(*MARKER_KINDS), col("tx_id")).alias("tx_id"))
        .agg(
            F.min(when(is_kind(TX_OTHER), arrival_ts)).alias("begin_ts"),
            F.min(when(is_kind(TX_END), arrival_ts)).alias("end_ts"),
            F.max(unix_micros(arrival_ts)).alias("latest"),
            F.min("batch_ts").alias("known_since"),
        )
    )
    ended_on_time = coalesce(unix_micros("end_ts") <= _deadline(timeout), lit(False))
    updates = tx_times.filter(~ended_on_time | (col("known_since") != batch_ts)).drop(
        "known_since"
    )
    return build_foreach_batch_writer(updates, watch_list.append).outputMode("update")


def get_stall_statuses(
    watch_list: FolderTable, timeout: timedelta, has_ended: bool = False
) -> DataFrame:
    """Return the transactions with status 'waiting', 'never_ended' or 'ended_late'.

    If ``has_ended`` is set, the log is complete, so 'waiting' transactions become 'never_ended'.
    """
    entries = watch_list.read()
    latest_arrival_micros = lit(entries.agg(F.max("latest")).first()[0]).cast("bigint")
    missing_end_status = when(
        lit(has_ended) | (latest_arrival_micros > _deadline(timeout)), "never_ended"
    )
    status = when(isnull("end_ts"), missing_end_status.otherwise("waiting")).when(
        unix_micros("end_ts") > _deadline(timeout), "ended_late"
    )
    return (
        entries.groupBy("tx_id")
        .agg(F.min("begin_ts").alias("begin_ts"), F.min("end_ts").alias("end_ts"))
        .withColumn("status", status)
        .filter("begin_ts IS NOT NULL AND status IS NOT NULL")
    )


def _deadline(timeout: timedelta) -> Column:
    return unix_micros("begin_ts") + to_micros(timeout)
