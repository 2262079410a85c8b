"""Incrementally feed new log records to a stateful query in timestamp order.

A stored log is unordered, so a watermark would treat most of its records as late. Each run
therefore uses two queries. The first reads the records past the stored offsets and decodes them in
their input partitions. The projected rows are sorted by time into a journal *segment* (stored under
``legs/``), which is committed together with the new offsets. The second query reads that segment
in bounded batches. No record is late, no payload is copied or shuffled, and state is bounded by the
batch size rather than the log size. If the query needs no ordering, the segment is left unsorted.
"""

import json
import math
from collections.abc import Callable
from dataclasses import asdict, dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, lit, timestamp_micros, unix_micros
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from changeloom.functions.clock import to_micros
from changeloom.model import POSITION_COLUMNS
from changeloom.operators.offsets import (
    filter_unprocessed_records,
    get_high_water_marks,
)
from changeloom.reporting import MetricsReport
from changeloom.session import temporary_settings
from changeloom.storage import (
    FileSystemClient,
    ManagedFolder,
    Staged,
    create_scratch_folder,
    scratch_scope,
    write_and_count,
)
from changeloom.streaming.runtime import (
    deduplicate_record_stream,
    start,
    get_stream_shuffle_partitions,
    choose_partition_count,
)

ROWS_PER_FILE = 500_000

# Watermarks start at the Unix epoch, so ``clock`` is shifted this far ahead of the record time.
_CLOCK_OFFSET = timedelta(days=1_000_000)
# In epoch microseconds; greater than the ``clock`` value for any four-digit year.
_END_OF_TIME = 2**59

type Step = Callable[[DataFrame], DataFrame]
type Consumer = Callable[[DataFrame], DataStreamWriter]


@dataclass(frozen=True)
class _RunSegment:
    """Metadata for one run's input. Segments share a ``stream`` and state until one ``ends`` it."""

    number: int
    stream: int
    ends: bool
    n_rows: int
    n_positions: int
    schema: dict
    distinct: bool = False
    is_sorted: bool = True


class Journal:
    """Stores the offsets, pending rows and checkpoints of one streaming job in ``folder``."""

    def __init__(
        self, spark: SparkSession, folder: str, report: MetricsReport | None = None
    ):
        self._spark = spark
        self._folder = folder
        self._report = report or MetricsReport()
        self._files = FileSystemClient(spark, folder)

    def play(
        self,
        records: DataFrame,
        decode: Step,
        build_writer: Consumer,
        ends: bool = True,
        preprocess: Step = lambda df: df,
        order: str | None = "arrival_ts",
        keeps_sessions: bool = False,
        distinct: bool = False,
    ) -> None:
        """Resume any unfinished segment, then process the new records and stop.

        Args:
            records: The log as a stream. Records ingested by earlier runs are skipped by offset.
            decode: Row-wise projection that preserves the position columns and ``arrival_ts``.
            build_writer: Builds the query from the decoded rows plus a ``clock`` column. When
                a stream resumes, late rows have their ``clock`` clamped to its current time.
            ends: Whether to end the stream after the last record by advancing the watermark to
                flush all open state. The next run then starts with empty state.
            preprocess: Batch transformation applied to the decoded rows before sorting.
            order: Timestamp column to sort by. If None, the decoded rows are passed through
                without a ``clock`` column, preprocessing or deduplication.
            keeps_sessions: Whether the query's state holds open sessions; see :func:`start`.
            distinct: Whether to deduplicate the records. Sorting co-locates duplicates, so this
                needs no extra shuffle or state.
        """
        last = self._last_leg()
        if last and not self._files.exists(f"{self._path(last.number)}/done"):
            self._process(last, build_writer, keeps_sessions)
        with scratch_scope():
            offsets = self._positions(last) if last else None
            decoded = decode(
                filter_unprocessed_records(records, offsets) if last else records
            )
            # Unsorted files are renamed into the segment, so must match its file system and file size.
            ingest_folder = create_scratch_folder(
                self._spark, "intake", None if order else self._folder
            )
            file_size_settings = (
                {}
                if order
                else {"spark.sql.files.maxRecordsPerFile": str(ROWS_PER_FILE)}
            )
            with temporary_settings(self._spark, file_size_settings):
                new = self._take_in(ingest_folder, decoded)
            if last and not new.size and (last.ends or not ends):
                return
            staging_folder = create_scratch_folder(self._spark, "draft", self._folder)
            new = Staged(preprocess(new.rows), new.size)
            segment = self._draft_leg(staging_folder, new, order, last, ends, distinct)
            if not segment.is_sorted:
                ingest_folder.publish(
                    "rows", f"{staging_folder.path}/leg/stream-{segment.stream}"
                )
            self._files.make_folder(f"{self._folder}/legs")
            published = staging_folder.publish("leg", self._path(segment.number))
            self._process(segment, build_writer, keeps_sessions)
            published.remove(f"stream-{segment.stream}")

    def _path(self, number: int) -> str:
        return f"{self._folder}/legs/{number:010d}"

    def _last_leg(self) -> _RunSegment | None:
        name = self._files.last_name(f"{self._folder}/legs/[0-9]*")
        if name is None:
            return None
        return _RunSegment(
            **json.loads(self._files.read_text(f"{self._path(int(name))}/leg.json"))
        )

    def _positions(self, segment: _RunSegment) -> Staged:
        offsets = self._spark.read.parquet(f"{self._path(segment.number)}/positions")
        return Staged(offsets, segment.n_positions)

    def _take_in(self, ingest_folder: ManagedFolder, stream: DataFrame) -> Staged:
        path = f"{ingest_folder.path}/rows"
        row_counts = []
        ingest_folder.make_folder(path)

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            row_counts.append(write_and_count(batch_df, f"{path}/{batch_id}"))

        self._run(
            stream.writeStream.foreachBatch(write_batch),
            f"{ingest_folder.path}/checkpoint",
        )
        ingested = self._spark.read.schema(stream.schema).parquet(
            path, recursiveFileLookup=True
        )
        return Staged(ingested, sum(row_counts))

    def _draft_leg(
        self,
        staging_folder: ManagedFolder,
        new: Staged,
        order: str | None,
        last: _RunSegment | None,
        ends: bool,
        distinct: bool,
    ) -> _RunSegment:
        previous_offsets = self._positions(last).rows if last else None
        df = new.rows
        if order:
            df = self._with_clock(
                df, order, previous_offsets if last and not last.ends else None, ends
            )

        folder = f"{staging_folder.path}/leg"
        segment = _RunSegment(
            number=last.number + 1 if last else 0,
            stream=last.stream + last.ends if last else 0,
            ends=ends,
            n_rows=new.size,
            n_positions=write_and_count(
                get_high_water_marks(new.rows, previous_offsets), f"{folder}/positions"
            ),
            schema=df.schema.jsonValue(),
            distinct=distinct,
            is_sorted=bool(order),
        )
        if order:
            self._write_sorted(staging_folder, df, order, segment)
        staging_folder.create_text(f"{folder}/leg.json", json.dumps(asdict(segment)))
        return segment

    def _with_clock(
        self, df: DataFrame, order: str, resume_offsets: DataFrame | None, ends: bool
    ) -> DataFrame:
        clock = unix_micros("arrival_ts")
        if resume_offsets is not None:
            max_seen_micros = resume_offsets.agg(unix_micros(F.max("last_ts"))).first()[
                0
            ]
            clock = greatest(clock, lit(max_seen_micros))
        df = df.withColumn("clock", timestamp_micros(clock + to_micros(_CLOCK_OFFSET)))
        if ends:
            end_ts = timestamp_micros(lit(_END_OF_TIME))
            heartbeat = self._spark.range(0, 1, 1, 1).select(
                end_ts.alias(order), end_ts.alias("clock")
            )
            df = df.unionByName(heartbeat, allowMissingColumns=True)
        return df

    def _write_sorted(
        self,
        staging_folder: ManagedFolder,
        df: DataFrame,
        order: str,
        segment: _RunSegment,
    ) -> None:
        files_per_batch = self._files_per_batch(segment)
        rows_per_file = ROWS_PER_FILE * self._cores / files_per_batch
        n_files = max(
            choose_partition_count(segment.n_rows, files_per_batch),
            math.ceil(segment.n_rows / rows_per_file),
        )
        partitioned = df.repartitionByRange(n_files, order, *POSITION_COLUMNS)
        if segment.distinct:
            partitioned = deduplicate_record_stream(partitioned, *df.columns)
        partitioned.write.parquet(f"{staging_folder.path}/leg/stream-{segment.stream}")
        # The file source reads files in modification time order, oldest first.
        staging_folder.date_by_name(f"leg/stream-{segment.stream}/part-*")

    def _files_per_batch(self, segment: _RunSegment) -> int:
        """Return one file per core, or per shuffle partition if higher, to spread in-memory dedup."""
        return (
            max(self._cores, get_stream_shuffle_partitions(self._spark))
            if segment.distinct
            else self._cores
        )

    def _bytes_per_batch(self, segment: _RunSegment) -> int:
        """Estimate a byte limit matching a sorted batch's row count; unsorted files vary in size."""
        n_bytes = self._files.size(
            f"{self._path(segment.number)}/stream-{segment.stream}"
        )
        return max(1, n_bytes * self._cores * ROWS_PER_FILE // max(1, segment.n_rows))

    def _process(
        self, segment: _RunSegment, build_writer: Consumer, keeps_sessions: bool
    ) -> None:
        files_per_batch = self._files_per_batch(segment)
        reader = self._spark.readStream.schema(StructType.fromJson(segment.schema))
        reader = reader.options(maxFileAge="36500d")
        if segment.is_sorted:
            reader = reader.options(maxFilesPerTrigger=files_per_batch)
        else:
            n_bytes = self._bytes_per_batch(segment)
            reader = reader.options(
                maxBytesPerTrigger=n_bytes, recursiveFileLookup=True
            )
        writer = build_writer(
            reader.parquet(f"{self._folder}/legs/*/stream-{segment.stream}")
        )
        checkpoint_path = f"{self._folder}/checkpoint-{segment.stream}"
        # By default, Spark would pack a batch's files into one task per core.
        partition_settings = (
            {"spark.sql.files.minPartitionNum": str(files_per_batch)}
            if files_per_batch > self._cores
            else {}
        )
        with temporary_settings(self._spark, partition_settings):
            self._run(
                writer,
                checkpoint_path,
                segment.n_rows if segment.ends else None,
                keeps_sessions,
            )
        self._files.create_text(f"{self._path(segment.number)}/done", "")

    def _run(
        self,
        writer: DataStreamWriter,
        checkpoint_path: str,
        n_rows: int | None = None,
        keeps_sessions: bool = False,
    ) -> None:
        writer = writer.trigger(availableNow=True)
        self._report.follow(
            start(self._spark, writer, checkpoint_path, n_rows, keeps_sessions)
        )

    @property
    def _cores(self) -> int:
        return self._spark.sparkContext.defaultParallelism
