"""Real-time sync that closes sessions on processing-time inactivity and treats no record as late.

A timeout alone would split a transaction whenever the job lags, since its remaining records may
still be unread. A session therefore closes only once the gap has elapsed *and* none of its records
can be pending: either the source is drained, or every partition has advanced past the session.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, least, lit, unix_micros
from pyspark.sql.streaming import StreamingQuery

from changeloom.functions.clock import format_interval, to_micros, shift_timestamp
from changeloom.model import PARTITION_KEYS
from changeloom.operators.decoding import is_usable, make_record_projection
from changeloom.operators.sessions import Measure, build_agg_exprs, last_of_each_kind
from changeloom.operators.writes import build_closed_session_writes, with_session_keys
from changeloom.reporting import MetricsReport
from changeloom.rules import DEFAULT_RULES, SyncRules
from changeloom.runs import JobRun
from changeloom.sinks.folder import IdempotencyKey
from changeloom.sinks.target import Target
from changeloom.storage import stage
from changeloom.streaming.runtime import build_foreach_batch_writer, start


class LiveSync:
    """Continuously syncs a record stream to the target, stamping each row with its write time.

    Open sessions are stored one per row in a table next to the checkpoint. Set ``in_order`` if each
    partition is delivered oldest first and appears in every batch while it has a backlog, as with
    a message broker. Sessions can then close during a backlog and on a stream that is never idle.

    Attributes:
        is_idle: Whether the last batch found the source empty and left no session open.
    """

    def __init__(
        self,
        run: JobRun,
        target: Target,
        rules: SyncRules = DEFAULT_RULES,
        in_order: bool = False,
    ):
        if rules.per_sample:
            raise ValueError("per_sample is available for batch runs only")
        self.is_idle = False
        self._run = run
        self._target = target
        self._rules = rules
        self._in_order = in_order
        self._sessions = run.table("live/sessions")
        max_ts_measures = {
            name: Measure(F.max, col(name)) for name in ("read_ts", "arrival_ts")
        }
        self._measures = last_of_each_kind() | max_ts_measures

    def start(self, records: DataFrame, flush_interval: timedelta) -> StreamingQuery:
        """Start or resume the query. A heartbeat every second triggers batches on an idle source."""
        spark = self._run.spark
        heartbeats = (
            spark.readStream.format("rate").option("numPartitions", 1).load().select()
        )
        decoded = make_record_projection(rules=self._rules, report=self._run.report)(
            records
        )
        stream = decoded.unionByName(heartbeats, allowMissingColumns=True)
        writer = build_foreach_batch_writer(
            stream.withColumn("read_ts", current_timestamp()), self._deliver
        )
        triggered_writer = writer.trigger(
            processingTime=format_interval(flush_interval)
        )
        return start(spark, triggered_writer, self._run.path("live/checkpoint"))

    def _deliver(self, batch_df: DataFrame, idempotency_key: IdempotencyKey) -> None:
        staged_df = stage(batch_df, self._run.spark).rows
        latest_arrivals = staged_df.groupBy(*PARTITION_KEYS, "read_ts").agg(
            F.max("arrival_ts").alias("arrival_ts")
        )
        now_micros, watermark_micros = latest_arrivals.selectExpr(
            "unix_micros(max(read_ts))", "unix_micros(min(arrival_ts))"
        ).first()
        is_drained = watermark_micros is None
        if now_micros is None or (is_drained and self.is_idle):
            return

        events, session_keys = with_session_keys(
            staged_df.filter(is_usable()), self._rules
        )
        if not is_drained or not self._sessions.exists():
            self.is_idle = False
            partial_sessions = events.groupBy(*session_keys).agg(
                *build_agg_exprs(self._measures)
            )
            self._sessions.append(
                partial_sessions.withColumn("is_closed", lit(False)), idempotency_key
            )

        gap_micros = to_micros(self._rules.gap)
        is_timed_out = unix_micros("read_ts") + gap_micros < now_micros
        if is_drained:
            self._close(is_timed_out, session_keys, idempotency_key)
            self.is_idle = self._sessions.read().filter("NOT is_closed").isEmpty()
        elif self._in_order:
            is_behind_watermark = (
                unix_micros(least("arrival_ts", "read_ts")) + gap_micros
                < watermark_micros
            )
            self._close(
                is_timed_out & is_behind_watermark, session_keys, idempotency_key
            )

    def _close(
        self,
        is_expired: Column,
        session_keys: list[str],
        idempotency_key: IdempotencyKey,
    ) -> None:
        """Close expired sessions. The selection is persisted first so a replayed batch reuses it."""
        close_key = IdempotencyKey(
            f"{idempotency_key.sender}/closing", idempotency_key.batch_no
        )
        if not self._sessions.head().covers(close_key):
            merge_exprs = (
                measure.aggregate(name).alias(name)
                for name, measure in self._measures.items()
            )
            sessions = (
                self._sessions.read()
                .filter("NOT is_closed")
                .groupBy(*session_keys)
                .agg(*merge_exprs)
            )
            if sessions.filter(is_expired).isEmpty():
                return
            self._sessions.replace(
                sessions.withColumn("is_closed", is_expired), close_key
            )

        closed_sessions = self._sessions.read().filter("is_closed")
        timestamped_sessions = closed_sessions.withColumn(
            "close_ts", shift_timestamp("arrival_ts", self._rules.gap)
        )
        batch_metrics = MetricsReport()
        writes = stage(
            build_closed_session_writes(
                timestamped_sessions, session_keys, self._rules, batch_metrics
            )
        ).rows
        self._target.apply(
            writes.withColumn("write_ts", current_timestamp()), idempotency_key
        )
        self._run.report.add(**batch_metrics.totals())
