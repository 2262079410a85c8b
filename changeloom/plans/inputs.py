"""Shared readers that load the stored tables as job inputs."""

from collections.abc import Iterator
from contextlib import contextmanager, nullcontext
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from changeloom.operators.decoding import (
    to_events,
    to_images,
    to_markers,
    union_marker_topic,
)
from changeloom.operators.writes import build_writes_from_log, build_backlog_writes
from changeloom.reporting import MetricsReport
from changeloom.runs import JobRun
from changeloom.settings import Settings
from changeloom.sinks.database import DatabaseTarget, embedded_database
from changeloom.sources.tables import read_for_parsing, read_table


def read_events(
    spark: SparkSession, data_dir: str, report: MetricsReport | None = None
) -> DataFrame:
    return to_events(read_for_parsing(spark, data_dir), report=report)


def read_images(spark: SparkSession, data_dir: str) -> DataFrame:
    return to_images(read_for_parsing(spark, data_dir))


def read_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    return to_markers(read_for_parsing(spark, data_dir, "tx_markers"))


def read_all_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the union of the data topics and the marker topic."""
    markers = read_for_parsing(spark, data_dir, "tx_markers")
    return union_marker_topic(read_for_parsing(spark, data_dir), markers)


def read_writes(
    spark: SparkSession, data_dir: str, report: MetricsReport | None = None
) -> DataFrame:
    return build_writes_from_log(read_for_parsing(spark, data_dir), report=report)


def read_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_backlog_writes(read_table(spark, data_dir, "write_backlog"))


def read_target(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sample_details")


def read_exports(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the parent and child table exports."""
    samples = read_table(spark, data_dir, "source_samples")
    return samples, read_table(spark, data_dir, "source_infos")


@contextmanager
def open_database(
    run: JobRun, settings: Settings, own_clock: bool
) -> Iterator[DatabaseTarget]:
    """Open the configured target database, falling back to an embedded one in the run directory."""
    url = settings.get("database.url")
    with (
        nullcontext(url) if url else embedded_database(run.spark, run.path("database"))
    ) as url:
        db_config = replace(settings.database(url), own_clock=own_clock)
        with DatabaseTarget(run.spark, db_config, settings.upsert_rule()) as target:
            yield target
