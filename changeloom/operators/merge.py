"""Merge ordered writes into a target table in one pass, equivalent to applying them sequentially.

Each key's writes are first reduced to a *net change*: ``sample_id``, ``updated_at``, the value
columns with their overwrite flags (see :func:`overwrite_flag_name`), and a ``write_type``. DELETE
removes the row, UPSERT inserts or updates it, and CLEAR only updates it. An insert sets all
columns; an update sets only the flagged ones.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    isnull,
    last,
    max_by,
    struct,
    when,
)

from changeloom.functions.expressions import is_write_type
from changeloom.model import (
    CHILD_COLUMNS,
    CLEAR,
    DELETE,
    TARGET_COLUMNS,
    UPSERT,
    VALUE_COLUMNS,
    WRITE_COLUMNS,
)
from changeloom.operators.running import last_before, with_running_aggregates
from changeloom.rules import NULL_PRESERVING, UpsertRule


def overwrite_flag_name(column: str) -> str:
    """Return the name of the flag indicating whether a net change overwrites ``column``."""
    return f"sets_{column}"


def last_write(condition: Column, *columns: Column | str) -> Column:
    """Aggregate to a struct of ``write_order`` and ``columns`` from the last matching write."""
    return F.max(when(condition, struct("write_order", *columns)))


def compute_net_changes(
    writes: DataFrame, rule: UpsertRule = NULL_PRESERVING
) -> DataFrame:
    """Reduce each key's writes to a single net change with the same effect on any target.

    Every aggregate is a max, so partial aggregation reduces a hot key to one row per task before
    the shuffle, and duplicate writes do not affect the result.
    """
    writes = writes.select(*WRITE_COLUMNS).withColumnRenamed("write_ts", "updated_at")
    if rule.is_custom:
        previous_type = last_before(_upsert_or_delete_type())
        writes = with_running_aggregates(
            writes.distinct(), ["sample_id"], ["write_order"], previous=previous_type
        )
    select_exprs = []
    for name in VALUE_COLUMNS:
        flag_expr = f"IF(write_type = '{UPSERT}', {rule.condition(name)}, false)"
        if name in CHILD_COLUMNS:
            flag_expr += f" OR write_type = '{CLEAR}'"
        select_exprs += [
            f"{flag_expr} AS {overwrite_flag_name(name)}",
            f"IF(write_type = '{UPSERT}', {name}, NULL) {name}",
        ]
    flagged = writes.selectExpr(f"* EXCEPT ({', '.join(VALUE_COLUMNS)})", *select_exprs)
    return _aggregate_changes(flagged, finds_inserts=rule.is_custom)


def combine_changes(changes: DataFrame) -> DataFrame:
    """Combine net changes from multiple batches, ordered by ``write_order``, into one per key."""
    # A key has at most one change per batch, so a plain window cannot be skewed.
    key_window = Window.partitionBy("sample_id").orderBy("write_order")
    preceding_window = key_window.rowsBetween(Window.unboundedPreceding, -1)
    previous_type = last(_upsert_or_delete_type(), ignorenulls=True).over(
        preceding_window
    )
    return _aggregate_changes(
        changes.withColumn("previous", previous_type), finds_inserts=True
    )


def _upsert_or_delete_type() -> Column:
    return when(is_write_type(UPSERT, DELETE), col("write_type"))


def _aggregate_changes(changes: DataFrame, finds_inserts: bool) -> DataFrame:
    """Aggregate flagged changes into one net change per key.

    An upsert may insert the row if it is the key's first or follows a delete, in which case it
    also sets the unflagged columns. ``finds_inserts`` detects these upserts using the ``previous``
    column; this is unnecessary when all unflagged values are null.
    """
    is_upsert = is_write_type(UPSERT)
    is_delete = is_write_type(DELETE)
    agg_exprs = {
        "delete": last_write(is_delete),
        "touch": last_write(~is_delete, "updated_at"),
        **{
            column: last_write(col(overwrite_flag_name(column)), column)
            for column in VALUE_COLUMNS
        },
    }
    if finds_inserts:
        may_insert = is_upsert & ~col("previous").eqNullSafe(UPSERT)
        agg_exprs["upsert"] = last_write(may_insert, *VALUE_COLUMNS)
    else:
        agg_exprs["upsert"] = last_write(is_upsert)
    aggregated = changes.groupBy("sample_id").agg(
        *(expr.alias(name) for name, expr in agg_exprs.items())
    )

    def is_after_sql(name: str, other: str) -> str:
        return f"coalesce({name}.write_order > {other}.write_order, {name} IS NOT NULL)"

    def final_value_sql(column: str) -> str:
        # The last insert follows the last delete, so it supersedes every write the delete does.
        reset_write, initial_value = (
            ("upsert", f"upsert.{column}") if finds_inserts else ("delete", "NULL")
        )
        return f"IF({is_after_sql(column, reset_write)}, {column}.{column}, {initial_value}) AS {column}"

    return aggregated.selectExpr(
        "sample_id",
        f"""CASE WHEN {is_after_sql("upsert", "delete")} THEN '{UPSERT}'
            WHEN delete IS NOT NULL THEN '{DELETE}' ELSE '{CLEAR}' END AS write_type""",
        *map(final_value_sql, VALUE_COLUMNS),
        *(
            f"delete IS NOT NULL OR {name} IS NOT NULL AS {overwrite_flag_name(name)}"
            for name in VALUE_COLUMNS
        ),
        "touch.updated_at",
    )


def merge_changes(target: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge net changes into the target and add ``outcome``: inserted, updated or untouched.

    Both sides have one row per key, so the join cannot be skewed.
    """
    outcome = """CASE WHEN old IS NULL THEN 'inserted' WHEN write_type IS NULL THEN 'untouched'
        ELSE 'updated' END AS outcome"""
    merged = _join_old_and_new(target, changes, "full").filter("new IS NOT NULL")
    return merged.selectExpr("sample_id", "new.*", outcome)


def _join_old_and_new(
    target: DataFrame, changes: DataFrame, join_type: str
) -> DataFrame:
    """Return each key's before and after images as structs, null where the row does not exist."""
    value_exprs = ", ".join(
        f"IF(old IS NULL OR {overwrite_flag_name(name)}, {name}, old.{name}) AS {name}"
        for name in VALUE_COLUMNS
    )
    updated_at = "IF(write_type IS NULL, old.updated_at, updated_at) AS updated_at"
    exists_after = f"IF(old IS NULL, write_type = '{UPSERT}', write_type IS DISTINCT FROM '{DELETE}')"
    existing_rows = target.select(
        "sample_id", struct(*VALUE_COLUMNS, "updated_at").alias("old")
    )
    return existing_rows.join(changes, "sample_id", join_type).selectExpr(
        "sample_id",
        "write_type",
        "old",
        f"IF({exists_after}, struct({value_exprs}, {updated_at}), NULL) AS new",
    )


def apply_writes(
    target: DataFrame, writes: DataFrame, rule: UpsertRule = NULL_PRESERVING
) -> DataFrame:
    """Return the target with all writes applied in ``write_order``."""
    return merge_changes(target, compute_net_changes(writes, rule)).select(
        *TARGET_COLUMNS
    )


def build_change_feed(target: DataFrame, changes: DataFrame) -> DataFrame:
    """Return ``change_type`` and the old and new values for each key the net changes modify."""
    old_values, new_values = (
        [col(f"{side}.{name}") for name in VALUE_COLUMNS] for side in ("old", "new")
    )
    change_type = (
        when(isnull("old"), when(isnotnull("new"), "insert"))
        .when(isnull("new"), "delete")
        .when(struct(*old_values) != struct(*new_values), "update")
    )
    feed = _join_old_and_new(target, changes, "right").select(
        "sample_id",
        change_type.alias("change_type"),
        *(value.alias(f"old_{name}") for name, value in zip(VALUE_COLUMNS, old_values)),
        *(value.alias(f"new_{name}") for name, value in zip(VALUE_COLUMNS, new_values)),
    )
    return feed.filter(isnotnull("change_type"))


def aggregate_upserts(writes: DataFrame) -> DataFrame:
    """Aggregate distinct upserts per key into each column's last non-null value and a count."""
    upserts = writes.filter(is_write_type(UPSERT)).select(*WRITE_COLUMNS).distinct()
    return upserts.groupBy("sample_id").agg(
        *(
            last_write(isnotnull(name), name)[name].alias(name)
            for name in VALUE_COLUMNS
        ),
        max_by("write_ts", "write_order").alias("updated_at"),
        count("*").alias("n_writes"),
    )


def remove_deleted(target: DataFrame, writes: DataFrame) -> DataFrame:
    """Remove target rows whose key has any delete in ``writes``."""
    deleted_keys = writes.filter(is_write_type(DELETE)).select("sample_id").distinct()
    return target.join(deleted_keys, "sample_id", "left_anti")
