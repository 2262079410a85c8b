"""CLI for the sync job. Run with ``python -m changeloom -D name=value ...`` or spark-submit."""

import argparse
import logging
import os
import traceback
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext
from dataclasses import dataclass
from datetime import timedelta

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from changeloom.operators.merge import apply_writes
from changeloom.operators.writes import build_writes_from_log
from changeloom.rules import SyncRules
from changeloom.runs import JobRun, job_run
from changeloom.session import build_session
from changeloom.settings import Settings, SettingsError
from changeloom.sinks.database import Database, DatabaseTarget
from changeloom.sinks.target import Target, ensure_loaded
from changeloom.sources import kafka
from changeloom.sources.tables import (
    TARGET_SCHEMA,
    read_for_parsing,
    read_table,
    stream_table,
)
from changeloom.streaming.live import LiveSync
from changeloom.streaming.sync import sync_new_records

log = logging.getLogger(__name__)

SUCCESS, FAILURE, BAD_SETTINGS = 0, 1, 2

_COMPACTION_INTERVAL_SECONDS = 60


@dataclass(frozen=True)
class SyncJob:
    """The sync with all of its settings checked.

    In mode 'batch' it merges a stored log in one pass, in 'replay' it streams what is new in it,
    and in 'live' it follows the broker until it is stopped.
    """

    mode: str
    data_dir: str | None
    output: str
    topics: list[str]
    rules: SyncRules
    database: Database | None
    flush_interval: timedelta
    report_interval: timedelta
    servers: str | None
    group_id: str
    starting_offsets: str | None
    stops_when_idle: bool

    @classmethod
    def from_settings(cls, settings: Settings) -> "SyncJob":
        mode = settings.choice("run.mode", "batch", "replay", "live")
        starting_offsets = settings.get("kafka.starting.offsets")
        needs_tables = mode != "live" or not starting_offsets
        rules = settings.rules()
        if rules.per_sample and mode != "batch":
            raise SettingsError("sync.per_sample needs run.mode=batch")
        return cls(
            mode=mode,
            data_dir=(
                settings.require("data.dir")
                if needs_tables
                else settings.get("data.dir")
            ),
            output=settings.require("output.dir"),
            topics=settings.topics(),
            rules=rules,
            database=settings.database() if settings.get("database.url") else None,
            flush_interval=settings.duration("sink.flush.interval.ms"),
            report_interval=settings.duration("report.interval.ms"),
            servers=(
                settings.require("kafka.bootstrap.servers") if mode == "live" else None
            ),
            group_id=settings.require("kafka.group.id"),
            starting_offsets=starting_offsets,
            stops_when_idle=settings.flag("stop.when.idle"),
        )

    def run(self, spark: SparkSession) -> None:
        modes = {
            "batch": self._merge_log,
            "replay": self._replay_log,
            "live": self._follow_broker,
        }
        with job_run(spark, "sync", self.output) as run:
            if self.database:
                target_context = DatabaseTarget(spark, self.database, self.rules.upsert)
            else:
                target_context = nullcontext(run.target(self.rules.upsert))
            with target_context as target:
                modes[self.mode](run, target)

    def _first_rows(self, spark: SparkSession) -> DataFrame:
        """Return the rows for the initial load of a new target."""
        if self.data_dir:
            return read_table(spark, self.data_dir, "sample_details")
        return spark.createDataFrame([], TARGET_SCHEMA)

    def _stored_records(
        self, spark: SparkSession, reader: Callable[..., DataFrame]
    ) -> DataFrame:
        records = reader(spark, self.data_dir, "change_log")
        if self.rules.markers:
            records = records.unionByName(reader(spark, self.data_dir, "tx_markers"))
        return records.filter(col("topic").isin(self.topics))

    def _merge_log(self, run: JobRun, target: Target) -> None:
        records = self._stored_records(run.spark, read_for_parsing)
        writes = build_writes_from_log(records, self.rules, run.report)
        if target.exists():
            target.apply(writes)
        else:
            target.load(
                apply_writes(self._first_rows(run.spark), writes, self.rules.upsert)
            )

    def _replay_log(self, run: JobRun, target: Target) -> None:
        ensure_loaded(target, self._first_rows(run.spark))
        sync_new_records(
            run, self._stored_records(run.spark, stream_table), target, self.rules
        )
        target.compact()

    def _follow_broker(self, run: JobRun, target: Target) -> None:
        offsets = self.starting_offsets or kafka.starting_offsets(
            read_table(run.spark, self.data_dir, "group_offsets"),
            self.group_id,
            self.topics,
        )
        records = kafka.stream_topics(run.spark, self.servers, self.topics, offsets)
        ensure_loaded(target, self._first_rows(run.spark))
        live = LiveSync(run, target, self.rules, in_order=True)
        query = live.start(records, self.flush_interval)

        def compact_periodically() -> None:
            while not query.awaitTermination(_COMPACTION_INTERVAL_SECONDS):
                target.compact()

        with ThreadPoolExecutor(max_workers=1) as pool:
            compaction = pool.submit(compact_periodically)
            run.report.follow(
                query,
                self.report_interval,
                until=lambda: compaction.done()
                or (self.stops_when_idle and live.is_idle),
            )
            compaction.result()


def _format_redacted_error(error: Exception) -> str:
    """Format an error's type and traceback, omitting the message as it may hold patient data."""
    condition = error.getCondition() if isinstance(error, PySparkException) else None
    error_type = (
        f"{type(error).__name__} ({condition})" if condition else type(error).__name__
    )
    return f"{error_type} at\n{''.join(traceback.format_tb(error.__traceback__))}"


def _parse_property(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError("a property is written name=value")
    return name, value


def main(
    arguments: Sequence[str] | None = None,
    environment: Mapping[str, str] = os.environ,
    spark: SparkSession | None = None,
) -> int:
    """Run the sync job and return its exit code. Settings are validated before Spark starts."""
    parser = argparse.ArgumentParser(prog="changeloom", description=SyncJob.__doc__)
    parser.add_argument(
        "-D",
        dest="properties",
        metavar="name=value",
        type=_parse_property,
        action="append",
        default=[],
    )
    try:
        settings = Settings(dict(parser.parse_args(arguments).properties), environment)
        job = SyncJob.from_settings(settings)
    except ValueError as error:
        log.error("the sync was not started: %s", error)
        return BAD_SETTINGS

    log.info("settings in force: %s", settings.describe())
    try:
        job.run(spark or build_session("changeloom"))
    except Exception as error:
        log.error("the sync failed with %s", _format_redacted_error(error))
        return FAILURE
    return SUCCESS
