"""Incrementally maintain a view of each sample joined with its latest info (child) row.

Each source row is tracked as a set of *versions*, of which the latest in source log order wins, so
late and duplicate versions are harmless. Each batch appends its versions, finds the affected
samples, and rewrites only those rows of the view.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, lit, struct, when
from pyspark.sql.streaming import DataStreamWriter

from changeloom.functions.expressions import is_kind
from changeloom.model import (
    CHILD_UPSERT,
    DELETE,
    PARENT_KINDS,
    PARENT_UPSERT,
    SOURCE_ORDER,
    UPSERT,
    UPSERT_KINDS,
    VALUE_COLUMNS,
)
from changeloom.operators.decoding import is_usable
from changeloom.operators.exports import denormalize_samples
from changeloom.operators.skew import (
    can_broadcast,
    lookup_with_auto_broadcast,
    salted_join,
)
from changeloom.runs import JobRun
from changeloom.sinks.folder import IdempotencyKey
from changeloom.sinks.target import FolderTarget, ensure_loaded
from changeloom.sources.tables import ORIGIN_SCHEMA
from changeloom.storage import Staged, stage
from changeloom.streaming.runtime import build_foreach_batch_writer

VERSION_COLUMNS = (*SOURCE_ORDER, "kind", "sample_id", *VALUE_COLUMNS)

_SOURCE_ROW_KEY = ["is_parent", "key"]


class JoinedView:
    """The materialized view and its source row versions, stored in the run's folder."""

    def __init__(self, run: JobRun):
        self._spark = run.spark
        self._versions = run.table("versions")
        self._view = FolderTarget(run.spark, run.path("view"))

    def ensure_loaded(self, samples: DataFrame, infos: DataFrame) -> None:
        """Bootstrap from exported rows. They have no log position, so any change supersedes them."""
        if not self._versions.exists():
            position_schema = f"change_lsn string, {ORIGIN_SCHEMA}"
            snapshot = self._spark.createDataFrame([], position_schema).limit(0)
            for df, kind in (samples, PARENT_UPSERT), (infos, CHILD_UPSERT):
                snapshot = snapshot.unionByName(df.withColumn("kind", lit(kind)), True)
            self._versions.replace(_to_versions(snapshot))
        null_ts = lit(None).cast("timestamp")
        ensure_loaded(
            self._view,
            denormalize_samples(samples, infos).withColumn("updated_at", null_ts),
        )

    def writer(self, records: DataFrame) -> DataStreamWriter:
        """Build a writer that updates the view from a stream with the ``VERSION_COLUMNS``."""
        return build_foreach_batch_writer(
            _to_versions(records.filter(is_usable())).filter("key > 0"), self._apply
        )

    def read(self) -> DataFrame:
        return self._view.read().drop("updated_at")

    def compact(self) -> None:
        """Drop superseded versions once enough accumulate. Keep deletes to override late upserts."""
        self._view.compact()
        if self._versions.head().is_overgrown():
            self._versions.replace(_get_latest_versions(self._versions.read()))

    def _apply(self, versions: DataFrame, idempotency_key: IdempotencyKey) -> None:
        previous_versions = self._versions.read()
        self._versions.append(_get_latest_versions(versions), idempotency_key)
        head = self._versions.head()
        # An empty batch records no idempotency key; any other is the last part, even on replay.
        if not head.covers(idempotency_key):
            return
        changes = Staged(
            self._versions.read_parts(head.parts[-1:]), head.parts[-1].n_rows
        )
        all_versions = self._versions.read()
        affected_samples = stage(_get_affected_samples(previous_versions, changes))
        source_keys = stage(_get_source_row_keys(all_versions, affected_samples))
        latest_versions = _get_latest_versions(
            _filter_by_keys(all_versions, source_keys, _SOURCE_ROW_KEY)
        )
        active_rows = stage(latest_versions.filter(is_kind(*UPSERT_KINDS))).rows

        view_rows = denormalize_samples(
            active_rows.filter("is_parent"), active_rows.filter("NOT is_parent")
        )
        deletes = affected_samples.rows.selectExpr(
            "*", f"'{DELETE}' AS write_type", "0 AS write_order"
        )
        upserts = view_rows.selectExpr(
            "*", f"'{UPSERT}' AS write_type", "1 AS write_order"
        )
        writes = upserts.unionByName(deletes, allowMissingColumns=True)
        self._view.apply(
            writes.withColumn("write_ts", current_timestamp()), idempotency_key
        )


def _to_versions(df: DataFrame) -> DataFrame:
    is_parent = is_kind(*PARENT_KINDS)
    key = when(is_parent, col("sample_id")).otherwise(col("child_id"))
    return df.select(is_parent.alias("is_parent"), key.alias("key"), *VERSION_COLUMNS)


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    latest = versions.groupBy(*_SOURCE_ROW_KEY).agg(
        F.max(struct(*VERSION_COLUMNS)).alias("last")
    )
    return latest.select(*_SOURCE_ROW_KEY, "last.*")


def _get_affected_samples(previous_versions: DataFrame, changes: Staged) -> DataFrame:
    """Return affected sample IDs, including a child's past parents so reparenting updates both."""
    child_history = _filter_by_keys(
        previous_versions.filter("NOT is_parent"), changes, _SOURCE_ROW_KEY
    )
    return (
        changes.rows.select("sample_id")
        .union(child_history.select("sample_id"))
        .dropna()
        .distinct()
    )


def _get_source_row_keys(versions: DataFrame, samples: Staged) -> DataFrame:
    """Return the keys of the samples and of every child row that has ever referenced them."""
    children = _filter_by_keys(versions.filter("NOT is_parent"), samples, ["sample_id"])
    parents = samples.rows.selectExpr("true AS is_parent", "sample_id AS key")
    return parents.unionByName(children.select(*_SOURCE_ROW_KEY).distinct())


def _filter_by_keys(
    df: DataFrame, key_values: Staged, join_keys: list[str]
) -> DataFrame:
    lookup = Staged(
        key_values.rows.select(*join_keys, lit(True).alias("is_wanted")),
        key_values.size,
    )
    if join_keys == _SOURCE_ROW_KEY and not can_broadcast(lookup):
        # Skip hot key detection: a source row has at most one version per batch.
        joined = salted_join(df, lookup.rows, join_keys, hot=None)
    else:
        joined = lookup_with_auto_broadcast(df, lookup, join_keys)
    return joined.filter("is_wanted").drop("is_wanted")
