"""Streaming jobs that write to sinks other than the target and return their accumulated output.

Rerunning with the same ``output`` processes new records incrementally, regardless of how old
their timestamps are.
"""

from collections.abc import Sequence
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from changeloom.model import ACTION_COLUMNS, EVENT_COLUMNS
from changeloom.operators.decoding import is_usable, make_record_projection
from changeloom.operators.writes import build_session_writes
from changeloom.plans.inputs import read_exports
from changeloom.rules import SyncRules
from changeloom.runs import JobRun, job_run
from changeloom.sinks.archive import RecordArchive
from changeloom.sources.tables import stream_table
from changeloom.streaming.dedupe import deduplicate_events
from changeloom.streaming.enrichment import build_enrichment_writer
from changeloom.streaming.joined_view import VERSION_COLUMNS, JoinedView
from changeloom.streaming.journal import Consumer, Step
from changeloom.streaming.monitoring import (
    closed_sessions,
    topic_rates,
    sum_topic_rates,
)
from changeloom.streaming.runtime import (
    build_foreach_batch_writer,
    with_record_watermark,
    start,
)
from changeloom.streaming.stalls import get_stall_statuses, build_watch_list_writer


def _replay_changes(
    run: JobRun,
    data_dir: str,
    columns: Sequence[str],
    build_writer: Consumer,
    **options
) -> None:
    records = stream_table(run.spark, data_dir, "change_log")
    run.journal().play(
        records,
        make_record_projection(columns, report=run.report),
        build_writer,
        **options
    )


def _append_results(
    run: JobRun,
    data_dir: str,
    columns: Sequence[str],
    transform: Step,
    name: str,
    **options
) -> DataFrame:
    table = run.table(name)

    def build_writer(records: DataFrame) -> DataStreamWriter:
        return build_foreach_batch_writer(
            transform(with_record_watermark(records)), table.append
        )

    _replay_changes(run, data_dir, columns, build_writer, **options)
    return table.read()


def stream_sessions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Emit each transaction session after 5 seconds of inactivity."""
    with job_run(spark, "stream_sessions", output) as run:
        build_sessions = partial(closed_sessions, has_copies=False)
        return _append_results(
            run,
            data_dir,
            ["tx_id"],
            build_sessions,
            "sessions",
            keeps_sessions=True,
            distinct=True,
        )


def stream_actions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the writes of each closed session exactly once, for downstream sinks to consume."""
    with job_run(spark, "stream_actions", output) as run:

        def build_actions(records: DataFrame) -> DataFrame:
            events = records.filter(is_usable())
            return build_session_writes(events, report=run.report).select(
                *ACTION_COLUMNS
            )

        return _append_results(run, data_dir, EVENT_COLUMNS, build_actions, "actions")


def stream_topic_rates(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count records, upserts, deletes and rejects per topic and minute, without logging records."""
    with job_run(spark, "stream_topic_rates", output) as run:
        return sum_topic_rates(_append_results(run, data_dir, [], topic_rates, "rates"))


def stream_parent_child_join(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Enrich each child upsert with the patient name from the latest matching parent upsert.

    The join keys are ``tx_id`` and ``sample_id``. The parent must arrive within 5 seconds before
    or after the child, in the same run. Unmatched children get null patient names.
    """
    with job_run(spark, "stream_parent_child_join", output) as run:
        table = run.table("enriched_children")
        _replay_changes(
            run,
            data_dir,
            EVENT_COLUMNS,
            lambda records: build_enrichment_writer(
                with_record_watermark(records), table
            ),
        )
        return table.read()


def stream_joined_view(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain a materialized view of each sample joined to its latest note.

    Handles notes that are deleted, are reassigned or arrive before their sample. Unlike the sync,
    this mirrors the source exactly: each row reflects its last change in source log order,
    regardless of transactions. The first run bootstraps from both exports.
    """
    with job_run(spark, "stream_joined_view", output) as run:
        view = JoinedView(run)
        view.ensure_loaded(*read_exports(spark, data_dir))
        _replay_changes(
            run, data_dir, VERSION_COLUMNS, view.writer, ends=False, order=None
        )
        view.compact()
        return view.read()


def stream_dedupe_changes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate source changes, dropping redeliveries and copies republished at new offsets."""
    with job_run(spark, "stream_dedupe_changes", output) as run:
        changes = run.table("changes")

        def build_writer(records: DataFrame) -> DataStreamWriter:
            deduplicated = deduplicate_events(records.filter(is_usable()))
            return build_foreach_batch_writer(deduplicated, changes.append).outputMode(
                "update"
            )

        _replay_changes(
            run,
            data_dir,
            ["change_lsn", "tx_id", "sample_id"],
            build_writer,
            ends=False,
        )
        return changes.read()


def stream_stalled_transactions(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    timeout: timedelta = timedelta(minutes=1),
) -> DataFrame:
    """Alert on transactions whose END marker did not arrive within ``timeout`` of their start."""
    with job_run(spark, "stream_stalled_transactions", output) as run:
        watch_list = run.table("watch_list")
        run.journal().play(
            stream_table(spark, data_dir, "tx_markers"),
            make_record_projection(["tx_id"], SyncRules(markers=True), run.report),
            lambda markers: build_watch_list_writer(markers, watch_list, timeout),
            ends=False,
        )
        return get_stall_statuses(watch_list, timeout, has_ended=True)


def archive_change_log(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Archive the deduplicated stream, partitioned by day and topic, and return the manifest."""
    with job_run(spark, "archive_change_log", output) as run:
        archive = RecordArchive(spark, run.path("archive"))
        records = stream_table(spark, data_dir, "change_log")
        writer = build_foreach_batch_writer(
            records, lambda batch, _: archive.add(batch)
        ).trigger(availableNow=True)
        start(spark, writer, run.path("stream/checkpoint")).awaitTermination()
        return archive.manifest()
