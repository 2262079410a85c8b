"""Shared streaming utilities: watermarking, query settings and ``foreachBatch`` writers.

A watermark advances only when rows arrive. To advance it without new changes, a stream may include
*heartbeats* (the ``ticks`` metric): rows with a ``clock`` and no topic, dropped after watermarking.
"""

import math
from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_if, isnull
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from changeloom.functions.clock import MILLISECOND, format_interval
from changeloom.model import POSITION_COLUMNS
from changeloom.session import temporary_settings
from changeloom.sinks.folder import IdempotencyKey
from changeloom.storage import FileSystemClient, can_copy_from_local, scratch_scope

NO_DELAY = timedelta(0)

_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_MIN_RECORDS_PER_PARTITION = 20_000

_STREAM_SETTINGS = {
    # Pre-aggregate the events of a bulk transaction before they are shuffled to a single task.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
    # Keep state off-heap and checkpoint only each batch's changes.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# RocksDB keeps a tombstone for each deleted row until compaction, and looking up a key's sessions
# scans all tombstones up to the next live key. Spark compacts only when snapshotting, and recovery
# from changelogs would restore the tombstones, so each batch commits a compacted snapshot.
_SESSION_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "false",
    "spark.sql.streaming.stateStore.rocksdb.compactOnCommit": "true",
}

# On a local file system, Hadoop spawns subprocesses for each file it creates, and several more for
# Spark's default rename implementation. It also writes checksums, making Spark's redundant.
_LOCAL_DISK_SETTINGS = {
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    ),
}


def with_record_watermark(stream: DataFrame, delay: timedelta = NO_DELAY) -> DataFrame:
    """Watermark journal rows on ``clock``, allowing records to be up to ``delay`` late."""
    is_heartbeat = isnull("topic")
    # The extra millisecond keeps rows with equal timestamps from being late when they span batches.
    watermarked = stream.withWatermark("clock", format_interval(delay + MILLISECOND))
    # observe() blocks predicate pushdown, so heartbeats and rejects still advance the watermark.
    return watermarked.observe("clock", count_if(is_heartbeat).alias("ticks")).filter(
        ~is_heartbeat
    )


def deduplicate_record_stream(stream: DataFrame, *columns: str) -> DataFrame:
    """Emit each record's position, timestamps and ``columns`` once, after the watermark passes it.

    Unlike ``dropDuplicates``, an aggregation combines duplicates before the shuffle. Batch input
    needs no watermark, and no shuffle if it is already partitioned by time and position.
    """
    dedup_keys = dict.fromkeys([*POSITION_COLUMNS, "arrival_ts", "clock", *columns])
    return stream.groupBy(*dedup_keys).count().drop("count")


def build_foreach_batch_writer(
    stream: DataFrame, batch_handler: Callable[[DataFrame, IdempotencyKey], None]
) -> DataStreamWriter:
    """Build a writer that handles each micro-batch with a restart-stable idempotency key."""
    sc = stream.sparkSession.sparkContext

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            batch_handler(
                batch_df,
                IdempotencyKey(sc.getLocalProperty("sql.streaming.queryId"), batch_id),
            )

    return stream.writeStream.foreachBatch(process_batch)


def choose_partition_count(n_records: int, max_partitions: int) -> int:
    """Return a partition count suited to ``n_records``, capped at ``max_partitions``."""
    return min(
        max_partitions, max(2, math.ceil(n_records / _MIN_RECORDS_PER_PARTITION))
    )


def get_stream_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count if set, otherwise one partition per core."""
    return int(
        spark.conf.get(_SHUFFLE_PARTITIONS_SETTING, None)
        or spark.sparkContext.defaultParallelism
    )


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint_path: str,
    n_records: int | None = None,
    keeps_sessions: bool = False,
) -> StreamingQuery:
    """Start or resume a streaming query.

    Args:
        spark: The Spark session. Its settings override the library defaults.
        writer: The stream writer to start.
        checkpoint_path: Checkpoint location for the query's offsets and state.
        n_records: Total input record count, if known. Small inputs get fewer partitions, because
            a stream cannot coalesce them and each partition writes files in every batch.
        keeps_sessions: Whether the state holds open sessions. If so, each batch compacts the state
            to purge closed sessions, which would be too costly for state that grows with the log.
    """
    state_settings = (
        _SESSION_STATE_SETTINGS if keeps_sessions and can_copy_from_local(spark) else {}
    )
    disk_settings = (
        _LOCAL_DISK_SETTINGS
        if FileSystemClient(spark, checkpoint_path).is_local()
        else {}
    )
    defaults = {
        **_STREAM_SETTINGS,
        **state_settings,
        **disk_settings,
        _SHUFFLE_PARTITIONS_SETTING: str(get_stream_shuffle_partitions(spark)),
    }
    settings = {
        name: spark.conf.get(name, None) or value for name, value in defaults.items()
    }
    if n_records is not None:
        settings[_SHUFFLE_PARTITIONS_SETTING] = str(
            choose_partition_count(
                n_records, int(settings[_SHUFFLE_PARTITIONS_SETTING])
            )
        )
    with temporary_settings(spark, settings):
        return writer.option("checkpointLocation", checkpoint_path).start()
