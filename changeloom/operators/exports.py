"""Apply changes to source table exports, load them, and reconcile the target against them."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    arrays_overlap,
    coalesce,
    col,
    count,
    equal_null,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from changeloom.functions.clock import timestamp_literal
from changeloom.functions.expressions import is_kind, named_struct
from changeloom.model import (
    CHILD_COLUMNS,
    CHILD_KINDS,
    DELETE_KINDS,
    NAME_COLUMNS,
    PARENT_KINDS,
    SOURCE_ORDER,
    UPSERT,
    VALUE_COLUMNS,
)
from changeloom.operators.skew import salted_lookup
from changeloom.storage import as_staged

# Values that the sync writes in place of source nulls.
_PLACEHOLDERS = {"first_name": "", "last_name": "", "child_id": None, "info": "null"}


def apply_parent_changes(export: DataFrame, events: DataFrame) -> DataFrame:
    """Apply change events to the parent export, setting ``last_lsn`` on upserted rows."""
    return _apply_latest_changes(
        export, events.filter(is_kind(*PARENT_KINDS)), "sample_id", NAME_COLUMNS
    )


def apply_child_changes(export: DataFrame, events: DataFrame) -> DataFrame:
    """Apply change events to the child export, setting ``last_lsn`` on upserted rows."""
    return _apply_latest_changes(
        export, events.filter(is_kind(*CHILD_KINDS)), "child_id", ("sample_id", "info")
    )


def _apply_latest_changes(
    export: DataFrame, events: DataFrame, key: str, value_columns: Sequence[str]
) -> DataFrame:
    """Apply the latest change per key in source log order, regardless of arrival order."""
    latest_changes = (
        events.groupBy(key)
        .agg(F.max(struct(*SOURCE_ORDER, "kind", *value_columns)).alias("change"))
        .filter(col(key) > 0)
    )
    change = col("change")
    return (
        export.join(latest_changes, key, "full")
        .filter(change.isNull() | ~change["kind"].isin(*DELETE_KINDS))
        .selectExpr(
            key,
            *(
                f"IF(change IS NULL, {name}, change.{name}) AS {name}"
                for name in value_columns
            ),
            "change.change_lsn AS last_lsn",
        )
    )


def denormalize_samples(samples: DataFrame, notes: DataFrame) -> DataFrame:
    """Join each sample to its latest note to build the expected target row."""
    latest_notes = notes.groupBy("sample_id").agg(
        F.max(struct(*CHILD_COLUMNS)).alias("child")
    )
    return samples.join(latest_notes, "sample_id", "left").select(
        "sample_id", *NAME_COLUMNS, "child.*"
    )


def parentless_children(samples: DataFrame, notes: DataFrame) -> DataFrame:
    """Return ``child_id`` and ``sample_id`` for exported notes with no matching exported sample."""
    children = as_staged(notes.select("child_id", "sample_id"))
    parents = samples.select("sample_id", lit(True).alias("has_parent"))
    unmatched = salted_lookup(children, parents, ["sample_id"]).filter(
        isnull("has_parent")
    )
    return unmatched.select("child_id", "sample_id")


def to_upserts(df: DataFrame, write_ts: datetime) -> DataFrame:
    """Convert each denormalized row to an upsert with timestamp ``write_ts``."""
    return df.withColumns(
        {
            "write_type": lit(UPSERT),
            "write_order": lit(0),
            "write_ts": timestamp_literal(write_ts),
        }
    )


def reconcile_rows(expected: DataFrame, actual: DataFrame) -> DataFrame:
    """Compare expected and actual rows, returning a ``problem`` for each key on either side.

    ``problem`` is 'missing' (only in ``expected``), 'extra' (only in ``actual``), 'differs' (with
    the mismatched columns in ``differing``), or null if the rows match. A null is treated as equal
    to the placeholder that the sync writes for it.
    """

    def normalize_values(df: DataFrame, alias: str) -> DataFrame:
        values = {
            column: coalesce(column, lit(placeholder))
            for column, placeholder in _PLACEHOLDERS.items()
        }
        return df.select("sample_id", named_struct(**values).alias(alias))

    def name_if_mismatched(column: str) -> Column:
        return when(~equal_null(f"expected.{column}", f"actual.{column}"), column)

    has_mismatch = col("expected") != col("actual")
    problem = when(isnull("actual"), "missing").when(isnull("expected"), "extra")
    mismatched_columns = array_compact(array(*map(name_if_mismatched, VALUE_COLUMNS)))
    joined = normalize_values(expected, "expected").join(
        normalize_values(actual, "actual"), "sample_id", "full"
    )
    return joined.select(
        "sample_id",
        problem.when(has_mismatch, "differs").alias("problem"),
        when(has_mismatch, mismatched_columns).alias("differing"),
    )


def summarize_reconciliation(reconciled: DataFrame, events: DataFrame) -> DataFrame:
    """Count keys from :func:`reconcile_rows` by verdict and by whether they occur in ``events``."""
    verdict = (
        when(isnull("problem"), "equal")
        .when(isnull("differing"), col("problem"))
        .when(arrays_overlap("differing", lit(list(NAME_COLUMNS))), "wrong_names")
        .otherwise("wrong_child")
    )
    event_keys = events.select("sample_id").distinct().withColumn("is_named", lit(True))
    return (
        reconciled.join(event_keys, "sample_id", "left")
        .groupBy(verdict.alias("verdict"), isnotnull("is_named").alias("in_log"))
        .agg(count("*").alias("n_samples"))
    )
