"""Batch jobs that merge a stored change log into the target table.

Each job starts from ``sample_details`` unless ``output`` already contains a target. It leaves its
inputs unchanged, writes the merged table, reports skipped records, and returns the persisted table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from changeloom import app
from changeloom.model import ACTION_COLUMNS, EVENT_COLUMNS, POSITION_COLUMNS, TX_END
from changeloom.operators.decoding import (
    classify_records,
    observe_rejects,
    is_usable,
    with_event_fields,
)
from changeloom.operators.transactions import (
    get_declared_event_counts,
    release_complete_transactions,
)
from changeloom.operators.writes import (
    build_commit_order_writes,
    has_invalid_key,
    build_writes_from_log,
    build_session_writes,
    group_by_transaction,
)
from changeloom.plans.inputs import read_events, read_markers, read_target
from changeloom.rules import DEFAULT_RULES, SyncRules
from changeloom.runs import JobRun, job_run, resolve_output_folder
from changeloom.sources.archive import read_json_lines
from changeloom.sources.tables import read_for_parsing
from changeloom.storage import stage


def sync_batch(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    rules: SyncRules = DEFAULT_RULES,
) -> DataFrame:
    """Decode and sessionize the raw JSON change log, and merge it into one wide row per sample."""
    with job_run(spark, "sync_batch", output) as run:
        writes = build_writes_from_log(
            read_for_parsing(spark, data_dir), rules, run.report
        )
        return run.merge(read_target(spark, data_dir), writes, rules.upsert)


def sync_per_sample(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Sync every sample in a session, each with its own child record."""
    return sync_batch(spark, data_dir, output, SyncRules(per_sample=True))


def sync_matching_child(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Sync so that a session's note is merged only into the sample it references."""
    return sync_batch(spark, data_dir, output, SyncRules(matching_child=True))


def sync_clear_child(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Sync so that a child delete empties the child columns and never inserts a bare row."""
    return sync_batch(spark, data_dir, output, SyncRules(clear_child=True))


def sync_snapshot_records(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Sync including child snapshot reads and changes without a transaction id."""
    return sync_batch(
        spark, data_dir, output, SyncRules(snapshot_children=True, lone_records=True)
    )


def sync_strict_values(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Sync without placeholders: missing names and null notes leave existing values unchanged.

    Upserts with a non-positive key are written to ``quarantined_writes`` instead of the target.
    """
    with job_run(spark, "sync_strict_values", output) as run:
        records = read_for_parsing(spark, data_dir)
        writes = stage(
            build_writes_from_log(records, SyncRules(strict_values=True), run.report)
        ).rows
        is_invalid = has_invalid_key()
        run.set_aside(
            "quarantined_writes", writes.filter(is_invalid).select(*ACTION_COLUMNS)
        )
        return run.merge(read_target(spark, data_dir), writes.filter(~is_invalid))


def sync_commit_order(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Sync whole transactions in commit order, unaffected by delayed or redelivered changes."""
    with job_run(spark, "sync_commit_order", output) as run:
        writes = build_commit_order_writes(
            group_by_transaction(read_events(spark, data_dir, run.report))
        )
        return run.merge(read_target(spark, data_dir), writes)


def sync_complete_transactions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Sync only transactions whose declared changes have all arrived.

    Transactions are applied as in :func:`sync_commit_order`. Incomplete ones are written to
    ``held_transactions`` and their events to ``pending_events``. A later run with the same
    ``output`` reprocesses them together with its own input.
    """
    with job_run(spark, "sync_complete_transactions", output) as run:
        events, markers = read_events(spark, data_dir, run.report), read_markers(
            spark, data_dir
        )
        if (held_table := run.table("held_transactions")).exists():
            end_markers = held_table.read().selectExpr(
                "tx_id", f"'{TX_END}' kind", "n_declared event_count"
            )
            markers = markers.unionByName(end_markers, allowMissingColumns=True)
            pending_events = run.table("pending_events").read()
            events = events.unionByName(pending_events, allowMissingColumns=True)
        release = release_complete_transactions(
            events, get_declared_event_counts(markers)
        )
        merged_df = run.merge(
            read_target(spark, data_dir), build_commit_order_writes(release.groups)
        )
        run.set_aside("pending_events", release.pending)
        run.set_aside("held_transactions", release.held)
        return merged_df


def sync_from_archive(
    spark: SparkSession, archive: str, target: DataFrame, output: str | None = None
) -> DataFrame:
    """Backfill ``target`` from JSON Lines files under ``archive`` after broker retention expires.

    Corrupt lines are written to ``damaged_lines``. The files are read only once.
    """
    with job_run(spark, "sync_from_archive", output) as run:
        is_corrupt = isnotnull("damage")
        decoded_df = with_event_fields(
            observe_rejects(
                classify_records(read_json_lines(spark, archive)), run.report
            )
        )
        staged_df = stage(
            decoded_df.filter(is_usable() | is_corrupt).select(
                *POSITION_COLUMNS, *EVENT_COLUMNS, "damage"
            )
        ).rows
        run.set_aside("damaged_lines", staged_df.filter(is_corrupt).select("damage.*"))
        writes = build_session_writes(staged_df.filter(~is_corrupt), report=run.report)
        return run.merge(target, writes)


def sync_configured(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the sync through its entry point, as a deployment with a 30-second session gap would.

    Environment variables supply the topics and a session gap; the job property overrides that gap.
    """
    output = resolve_output_folder(spark, "sync_configured", output)
    properties = {
        "data.dir": data_dir,
        "output.dir": output,
        "session.timeout.ms": "30000",
    }
    environment = {
        "SESSION_TIMEOUT_MS": "1000",
        "PARENT_TOPIC": "lab.lims.dbo.Samples",
        "CHILD_TOPIC": "lab.lims.dbo.SamplesAdditionalInfo",
    }
    arguments = [f"-D{name}={value}" for name, value in properties.items()]
    if (exit_code := app.main(arguments, environment, spark)) != app.SUCCESS:
        raise RuntimeError(
            f"the sync ended with exit code {exit_code}; its log says why"
        )
    return JobRun(spark, output).target().read()
