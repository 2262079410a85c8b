"""Run metrics. They hold only counts, never row contents, as payloads contain patient names."""

import logging
import time
import uuid
from collections import Counter
from collections.abc import Callable
from datetime import timedelta

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import count_if
from pyspark.sql.streaming import StreamingQuery

log = logging.getLogger(__name__)

DROPPED_BY_WATERMARK = "dropped_by_watermark"
_STREAM_METRIC = "counts_"
# A query retains progress for only its last 100 batches, so poll frequently.
_POLL_SECONDS = 0.25


class MetricsReport:
    """Collects row counts through Spark observations, avoiding an extra pass over the data."""

    def __init__(self) -> None:
        self._counts: Counter[str] = Counter()
        self._observations: list[tuple[Observation, DataFrame]] = []
        self._last_batch: dict[str, int] = {}

    def add(self, **counts: int) -> None:
        self._counts.update(counts)

    def watch(self, df: DataFrame, **conditions: Column) -> DataFrame:
        """Return ``df`` with an observation that counts the rows matching each condition."""
        counts = [
            count_if(condition).alias(name) for name, condition in conditions.items()
        ]
        if df.isStreaming:
            return df.observe(f"{_STREAM_METRIC}{uuid.uuid4().hex}", *counts)
        observation = Observation()
        self._observations.append((observation, df.agg(*counts)))
        return df.observe(observation, *counts)

    def follow(
        self,
        query: StreamingQuery,
        log_interval: timedelta = timedelta(minutes=1),
        until: Callable[[], bool] = lambda: False,
    ) -> None:
        """Collect and periodically log metrics until the query ends, fails or ``until`` is met."""
        logged_at = time.monotonic()
        logged_counts = {}
        is_finished = False
        try:
            while not is_finished:
                is_finished = query.awaitTermination(_POLL_SECONDS) or until()
                self._catch_up(query)
                is_log_due = (
                    time.monotonic() - logged_at >= log_interval.total_seconds()
                )
                if is_log_due and self._counts != logged_counts:
                    logged_at, logged_counts = time.monotonic(), dict(self._counts)
                    log.info("counts so far: %s", logged_counts)
        finally:
            query.stop()

    def _catch_up(self, query: StreamingQuery) -> None:
        """Accumulate metrics from the micro-batches completed since the last call."""
        run_id = query.runId
        last_progress = query.lastProgress
        if last_progress is None or last_progress.batchId <= self._last_batch.get(
            run_id, -1
        ):
            return
        for progress in query.recentProgress:
            is_new = progress.batchId > self._last_batch.get(run_id, -1)
            if not is_new or "addBatch" not in progress.durationMs:
                continue
            self._last_batch[run_id] = progress.batchId
            for name, counts in progress.observedMetrics.items():
                if name.startswith(_STREAM_METRIC):
                    self._counts.update(counts.asDict())
            for operator in progress.stateOperators:
                self._counts[DROPPED_BY_WATERMARK] += operator.numRowsDroppedByWatermark

    def totals(self) -> dict[str, int]:
        """Return the counts so far. Blocks until every observed batch DataFrame is computed."""
        while self._observations:
            observation, fallback_df = self._observations.pop(0)
            try:
                self._counts.update(observation.get)
            except Py4JJavaError:
                # Spark drops an observation when it prunes an empty part of the plan.
                self._counts.update(fallback_df.first().asDict())
        return dict(self._counts)


def observe_counts(
    df: DataFrame, report: MetricsReport | None, **conditions: Column
) -> DataFrame:
    """Apply :meth:`MetricsReport.watch`, or return ``df`` unchanged if ``report`` is None."""
    return df if report is None else report.watch(df, **conditions)


def log_to_console() -> None:
    """Log the library's progress messages to the console. Intended for entry points."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("changeloom").setLevel(logging.INFO)
