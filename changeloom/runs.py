"""Run context for jobs that write output: the output folder and the metrics report."""

import json
import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from changeloom.operators.merge import apply_writes
from changeloom.reporting import MetricsReport
from changeloom.rules import NULL_PRESERVING, UpsertRule
from changeloom.sinks.folder import FolderTable
from changeloom.sinks.target import FolderTarget
from changeloom.storage import (
    FileSystemClient,
    scratch_scope,
    get_shared_folder,
    unique_path,
)
from changeloom.streaming.journal import Journal

log = logging.getLogger(__name__)

TARGET = "sample_details"

_ROUTINE_COUNTS = ("rows_read", "sessions")


@dataclass(frozen=True)
class JobRun:
    """Provides access to the tables in a job's output folder."""

    spark: SparkSession
    folder: str
    report: MetricsReport = field(default_factory=MetricsReport)

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def table(self, name: str) -> FolderTable:
        return FolderTable(self.spark, self.path(name))

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the table ``name`` with ``df`` and return the stored rows."""
        table = self.table(name)
        table.replace(df)
        return table.read()

    def set_aside(self, name: str, df: DataFrame) -> None:
        """Quarantine ``df`` in the table ``name`` and add its row count to the report."""
        table = self.table(name)
        table.replace(df)
        self.report.add(**{name: table.head().base.n_rows})

    def journal(self) -> Journal:
        return Journal(self.spark, self.path("journal"), self.report)

    def target(self, rule: UpsertRule = NULL_PRESERVING) -> FolderTarget:
        return FolderTarget(self.spark, self.path(TARGET), rule)

    def target_rows(self, initial_df: DataFrame) -> DataFrame:
        """Read the existing target in this folder, or return ``initial_df`` if there is none."""
        target = self.target()
        return target.read() if target.exists() else initial_df

    def merge(
        self,
        initial_df: DataFrame,
        writes: DataFrame,
        rule: UpsertRule = NULL_PRESERVING,
    ) -> DataFrame:
        """Merge ``writes`` into :meth:`target_rows` in one pass; store and return the result."""
        return self.store(
            TARGET, apply_writes(self.target_rows(initial_df), writes, rule)
        )


def resolve_output_folder(spark: SparkSession, job: str, output: str | None) -> str:
    """Return ``output`` if set, otherwise a unique path under the shared folder."""
    return output or unique_path(get_shared_folder(spark), job)


@contextmanager
def job_run(spark: SparkSession, job: str, output: str | None) -> Iterator[JobRun]:
    """Yield a :class:`JobRun`, then clean up its scratch data and log and save its metrics."""
    run = JobRun(spark, resolve_output_folder(spark, job, output))
    with scratch_scope():
        yield run
        counts = run.report.totals()
    log.info("%s stored its output in %s; counts: %s", job, run.folder, counts)
    if warning_counts := {
        name: n for name, n in counts.items() if n and name not in _ROUTINE_COUNTS
    }:
        log.warning("%s could not use all of its input: %s", job, warning_counts)
    if counts:
        report_path = unique_path(
            run.path("reports"), f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}"
        )
        FileSystemClient(spark, run.folder).create_text(
            f"{report_path}.json", json.dumps({"job": job, **counts})
        )
