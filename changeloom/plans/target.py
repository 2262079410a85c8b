"""Jobs that load the target table, reconcile it against the source and track its history."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, isnotnull

from changeloom.functions.clock import timestamp_literal
from changeloom.model import EVENT_COLUMNS, POSITION_COLUMNS
from changeloom.operators import exports, history
from changeloom.operators.merge import (
    apply_writes,
    build_change_feed,
    compute_net_changes,
)
from changeloom.operators.writes import build_writes_from_log, build_session_writes
from changeloom.plans.inputs import read_events, read_exports, read_target, read_writes
from changeloom.runs import job_run
from changeloom.sources.tables import read_for_parsing, read_table
from changeloom.storage import stage


def initial_load(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    load_time: datetime = datetime(2025, 3, 3, tzinfo=UTC),
) -> DataFrame:
    """Backfill the target from the source exports, since CDC starts without a snapshot.

    Each sample is upserted with its latest note. Orphan notes are excluded and recorded in the
    ``parentless_children`` output.
    """
    with job_run(spark, "initial_load", output) as run:
        samples, infos = read_exports(spark, data_dir)
        run.set_aside(
            "parentless_children", exports.parentless_children(samples, infos)
        )
        upserts = exports.to_upserts(
            exports.denormalize_samples(samples, infos), load_time
        )
        return run.merge(read_target(spark, data_dir), upserts)


def reconcile_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the target rows that are missing, extra or mismatched against the source exports."""
    expected = exports.denormalize_samples(*read_exports(spark, data_dir))
    reconciled = exports.reconcile_rows(expected, read_target(spark, data_dir))
    return reconciled.filter(isnotnull("problem")).select(
        "sample_id", "problem", array_join("differing", ",").alias("differing_columns")
    )


def mirror_samples(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replicate the current state of the parent table by applying change events to its export."""
    with job_run(spark, "mirror_samples", output) as run:
        export = read_table(spark, data_dir, "source_samples")
        return run.store(
            "samples",
            exports.apply_parent_changes(export, read_events(spark, data_dir)),
        )


def mirror_infos(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replicate the current state of the child table, keeping all notes for each sample."""
    with job_run(spark, "mirror_infos", output) as run:
        export = read_table(spark, data_dir, "source_infos")
        return run.store(
            "infos", exports.apply_child_changes(export, read_events(spark, data_dir))
        )


def sync_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize drift between the session merge result and the source state by mismatch type."""
    columns = (*POSITION_COLUMNS, *EVENT_COLUMNS, "change_lsn")
    events = stage(read_events(spark, data_dir).select(*columns)).rows
    samples, infos = read_exports(spark, data_dir)
    expected = exports.denormalize_samples(
        exports.apply_parent_changes(samples, events),
        exports.apply_child_changes(infos, events),
    )
    synced = apply_writes(read_target(spark, data_dir), build_session_writes(events))
    return exports.summarize_reconciliation(
        exports.reconcile_rows(expected, synced), events
    )


def target_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store every version of each target row with its validity interval (SCD Type 2)."""
    with job_run(spark, "target_history", output) as run:
        writes = read_writes(spark, data_dir, run.report)
        return run.store(
            "history", history.build_row_versions(read_target(spark, data_dir), writes)
        )


def target_as_of(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    moment: datetime = datetime(2025, 3, 19, 2, 0, 30, tzinfo=UTC),
) -> DataFrame:
    """Restore a point-in-time snapshot of the target as of ``moment`` into a separate table."""
    with job_run(spark, "target_as_of", output) as run:
        # Skip records after the cutoff: they cannot belong to a session that had closed by then.
        records = read_for_parsing(spark, data_dir).filter(
            col("arrival_ts") <= timestamp_literal(moment)
        )
        writes = build_writes_from_log(records).filter(
            col("close_ts") <= timestamp_literal(moment)
        )
        return run.store("restored", apply_writes(read_target(spark, data_dir), writes))


def target_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a sync's net changes: inserted, updated and deleted rows with old and new values."""
    return build_change_feed(
        read_target(spark, data_dir), compute_net_changes(read_writes(spark, data_dir))
    )


def column_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transactions that supplied each synced row's names, child ID and note."""
    return history.compute_column_lineage(read_writes(spark, data_dir))


def revived_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find deleted samples that a later child change reinserted without patient names."""
    return history.find_resurrecting_upserts(read_writes(spark, data_dir))
