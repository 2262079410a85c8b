"""Transaction completeness checks and dependency analysis, independent of session boundaries."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    max_by,
    when,
)

from changeloom.functions.expressions import is_kind
from changeloom.model import EVENT_COLUMNS, PARENT_DELETE, PARENT_UPSERT, TX_END
from changeloom.operators.graph import connected_components, resolve_chains
from changeloom.operators.records import deduplicate_records
from changeloom.operators.skew import salted_lookup
from changeloom.operators.writes import group_by_transaction
from changeloom.storage import stage


def get_declared_event_counts(markers: DataFrame) -> DataFrame:
    """Return ``n_declared``, the maximum END marker event count, per transaction with a marker."""
    end_event_count = when(is_kind(TX_END), col("event_count"))
    return markers.groupBy("tx_id").agg(F.max(end_event_count).alias("n_declared"))


def check_completeness(events: DataFrame, declared_counts: DataFrame) -> DataFrame:
    """Return each transaction's received change count and completeness ``status``.

    ``declared_counts`` is the result of :func:`get_declared_event_counts`. Changes are deduplicated
    by LSN, so a redelivered change counts once.
    """
    received_counts = events.groupBy("tx_id").agg(
        count_distinct("change_lsn").alias("n_received")
    )
    n_declared = col("n_declared")
    n_received = col("n_received")
    status = (
        when(n_declared.isNull(), "no_end")
        .when(n_received < n_declared, "short")
        .when(n_received == n_declared, "complete")
        .otherwise("surplus")
    )
    joined_df = declared_counts.join(received_counts, "tx_id", "full")
    return joined_df.fillna(0, ["n_received"]).withColumn("status", status)


class TransactionRelease(NamedTuple):
    """Transactions split into those ready to apply and those held until complete.

    Attributes:
        groups: The :func:`group_by_transaction` rows of the released transactions.
        held: The :func:`check_completeness` rows of the incomplete transactions.
        pending: The events of the incomplete transactions.
    """

    groups: DataFrame
    held: DataFrame
    pending: DataFrame


def release_complete_transactions(
    events: DataFrame, declared_counts: DataFrame
) -> TransactionRelease:
    """Release the transactions that have received at least their declared number of changes."""
    staged = stage(deduplicate_records(events, *EVENT_COLUMNS, "change_lsn"))
    incomplete_df = stage(
        check_completeness(staged.rows, declared_counts).filter(
            "status IN ('no_end', 'short')"
        )
    ).rows
    return TransactionRelease(
        groups=group_by_transaction(staged.rows).join(
            incomplete_df, "tx_id", "left_anti"
        ),
        held=incomplete_df,
        pending=salted_lookup(staged, incomplete_df, ["tx_id"])
        .filter(isnotnull("status"))
        .select(*staged.rows.columns),
    )


def group_linked_transactions(events: DataFrame) -> DataFrame:
    """Return each transaction's connected component, linked by shared samples, and its size.

    Graph nodes are samples. Each transaction links its samples to its minimum sample id (the
    anchor). This gives the same components as linking all pairs, and most transactions add no edges.
    """
    tx_samples = stage(
        events.filter("sample_id > 0").select("tx_id", "sample_id").distinct()
    )
    anchors = tx_samples.rows.groupBy("tx_id").agg(F.min("sample_id").alias("anchor"))
    edges = stage(salted_lookup(tx_samples, anchors, ["tx_id"]))
    components = connected_components(
        edges.rows.selectExpr("sample_id AS a", "anchor AS b")
    )

    is_anchor = col("sample_id") == col("anchor")
    samples = stage(
        edges.rows.groupBy("sample_id")
        .agg(count_if(is_anchor).alias("n_anchored"))
        .join(
            components.rows.withColumnRenamed("node", "sample_id"), "sample_id", "left"
        )
        .withColumn("component", coalesce("component", "sample_id"))
    )
    component_stats = samples.rows.groupBy("component").agg(
        F.min("sample_id").alias("group_key"),
        F.sum("n_anchored").alias("n_transactions"),
        count("*").alias("n_samples"),
    )
    sample_groups = salted_lookup(samples, component_stats, ["component"])
    return (
        salted_lookup(edges, sample_groups, ["sample_id"])
        .filter(is_anchor)
        .select("tx_id", "group_key", "n_transactions", "n_samples")
    )


def resolve_key_changes(events: DataFrame) -> DataFrame:
    """Return the next key, final key and hop count for each sample whose primary key changed.

    A key change is a transaction that deletes exactly one sample and creates exactly one other.
    If the same key was changed more than once, the latest commit is used.
    """
    is_delete = is_kind(PARENT_DELETE)
    is_create = is_kind(PARENT_UPSERT) & (col("op") == "c")
    single_key_exprs = []
    for name, condition in {"node": is_delete, "next": is_create}.items():
        key = when(condition, col("sample_id"))
        single_key_exprs.append(when(F.min(key) == F.max(key), F.min(key)).alias(name))
    key_changes = (
        events.filter(is_delete | is_create)
        .filter("sample_id > 0")
        .groupBy("tx_id")
        .agg(*single_key_exprs)
        .filter("node <> next")
        .groupBy("node")
        .agg(max_by("next", "tx_id").alias("next"))
    )
    return resolve_chains(key_changes).toDF(
        "sample_id", "next_id", "final_id", "n_hops"
    )
