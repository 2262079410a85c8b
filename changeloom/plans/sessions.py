"""Jobs that expose the intermediate merge results: sessions, their last events and their writes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, expr, lit, when

from changeloom.functions.clock import utc_date
from changeloom.functions.expressions import is_kind, is_write_type
from changeloom.model import (
    ACTION_COLUMNS,
    CHILD_DELETE,
    CHILD_UPSERT,
    DELETE,
    EVENT_KINDS,
    MARKER_KINDS,
    PARENT_DELETE,
    PARENT_UPSERT,
    SESSION_KEYS,
    TX_END,
    UPSERT,
    VALUE_COLUMNS,
)
from changeloom.operators.decoding import to_events
from changeloom.operators.records import deduplicate_records
from changeloom.operators.sessions import (
    Measure,
    count_of,
    last_of_each_kind,
    sessionize,
)
from changeloom.plans.inputs import read_all_topics, read_events, read_writes
from changeloom.rules import SyncRules
from changeloom.runs import job_run
from changeloom.storage import stage


def tx_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each transaction with a 5-second inactivity gap and count events by kind."""
    events = deduplicate_records(
        read_events(spark, data_dir), "arrival_ts", "tx_id", "kind"
    )
    counts_by_kind = {f"n_{kind}s": count_of(kind) for kind in EVENT_KINDS}
    return sessionize(events, {"n_events": count_of(*EVENT_KINDS), **counts_by_kind})


def tx_sessions_with_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize events and markers together. A marker can extend a session but never closes it."""
    events = to_events(read_all_topics(spark, data_dir), SyncRules(markers=True))
    measures = {
        "n_events": count_of(*EVENT_KINDS),
        "n_markers": count_of(*MARKER_KINDS),
        "has_end": Measure(F.max, is_kind(TX_END)),
    }
    return sessionize(
        deduplicate_records(events, "arrival_ts", "tx_id", "kind"), measures
    )


def session_last_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each session's last parent and child changes into columns, before sync rules apply."""
    parent = col(PARENT_UPSERT)
    child = col(CHILD_UPSERT)
    upsert_sides = (
        when(parent.isNotNull() & child.isNotNull(), "both")
        .when(parent.isNotNull(), "parent")
        .when(child.isNotNull(), "child")
        .otherwise("neither")
    )
    columns = {
        "upsert_sides": upsert_sides,
        "parent_sample_id": parent["sample_id"],
        "first_name": parent["first_name"],
        "last_name": parent["last_name"],
        "child_sample_id": child["sample_id"],
        "child_id": child["child_id"],
        "info": child["info"],
        "deleted_sample_id": col(PARENT_DELETE)["sample_id"],
        "deleted_child_sample_id": col(CHILD_DELETE)["sample_id"],
    }
    sessions = sessionize(read_events(spark, data_dir), last_of_each_kind())
    return sessions.withColumns(columns).select(*SESSION_KEYS, *columns)


def session_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's writes: step 1 from its upsert events, step 2 from its deletes."""
    return read_writes(spark, data_dir).select(*ACTION_COLUMNS)


def split_actions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write upserts and deletes to separate tables for two sinks, and return a daily manifest."""
    with job_run(spark, "split_actions", output) as run:
        writes = stage(
            read_writes(spark, data_dir, run.report).select(*ACTION_COLUMNS)
        ).rows
        upserts = run.store("upserts", writes.filter(is_write_type(UPSERT)))
        deletes = run.store(
            "deletes",
            writes.filter(is_write_type(DELETE)).select(
                *SESSION_KEYS, "step", "sample_id"
            ),
        )

    stored_writes = upserts.unionByName(
        deletes.withColumn("write_type", lit(DELETE)), allowMissingColumns=True
    )
    is_key_only = expr(" AND ".join(f"{column} IS NULL" for column in VALUE_COLUMNS))
    return stored_writes.groupBy(
        utc_date("close_ts").alias("close_day"), "write_type"
    ).agg(
        count("*").alias("n_writes"),
        count_distinct("sample_id").alias("n_samples"),
        count_if(is_key_only).alias("n_key_only"),
    )
