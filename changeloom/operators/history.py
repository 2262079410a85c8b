"""Derive target row history from writes: row versions, column lineage and resurrected rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from changeloom.functions.expressions import is_write_type, named_struct
from changeloom.model import DELETE, SESSION_KEYS, UPSERT, VALUE_COLUMNS, WRITE_COLUMNS
from changeloom.operators.merge import last_write
from changeloom.operators.running import (
    RunningAggregate,
    first_after,
    last_before,
    sum_before,
    with_running_aggregates,
)
from changeloom.operators.skew import salted_lookup
from changeloom.storage import stage

_KEY, _ORDER = ["sample_id"], ["write_order"]


def build_row_versions(target: DataFrame, writes: DataFrame) -> DataFrame:
    """Build SCD Type 2 row versions, numbered per key, with ``valid_from`` and ``valid_to``.

    Rows in ``target`` are the initial versions and have a null ``valid_from``. No-op upserts do
    not create a version, and the current version has a null ``valid_to``.
    """
    # With a null order and timestamp, an existing row acts as an upsert that precedes all writes.
    initial_rows = target.select(
        "sample_id", *VALUE_COLUMNS, lit(UPSERT).alias("write_type")
    )
    all_writes = writes.select(*WRITE_COLUMNS).unionByName(
        initial_rows, allowMissingColumns=True
    )

    def get_previous_value(column: str) -> RunningAggregate:
        return last_before(
            when(is_write_type(DELETE) | isnotnull(column), struct(column))
        )

    all_writes = with_running_aggregates(
        all_writes,
        _KEY,
        _ORDER,
        was_present=last_before(is_write_type(UPSERT)),
        **{f"old_{column}": get_previous_value(column) for column in VALUE_COLUMNS},
    )
    old_values = {column: col(f"old_{column}.{column}") for column in VALUE_COLUMNS}
    new_values = {
        column: coalesce(column, value) for column, value in old_values.items()
    }
    existence_changed = is_write_type(UPSERT) != col("was_present").eqNullSafe(True)
    effective_writes = all_writes.filter(
        existence_changed | (named_struct(**old_values) != named_struct(**new_values))
    )

    versions = with_running_aggregates(
        effective_writes.withColumns(new_values).select(*WRITE_COLUMNS),
        _KEY,
        _ORDER,
        n_earlier=sum_before(is_write_type(UPSERT).cast("bigint")),
        valid_to=first_after(col("write_ts")),
    )
    return versions.filter(is_write_type(UPSERT)).selectExpr(
        "sample_id",
        "n_earlier + 1 AS version_no",
        *VALUE_COLUMNS,
        "write_ts AS valid_from",
        "valid_to",
    )


def compute_column_lineage(writes: DataFrame) -> DataFrame:
    """For each key that exists after the writes, return the transactions that set its values."""
    lineage_columns = {"names": "first_name", "child": "child_id", "info": "info"}
    flags = [
        isnotnull(column).alias(f"has_{group}")
        for group, column in lineage_columns.items()
    ]
    staged = stage(
        writes.select("sample_id", "write_order", "write_type", "tx_id", *flags)
    )
    deletes = staged.rows.filter(is_write_type(DELETE))
    last_deletes = deletes.groupBy("sample_id").agg(
        F.max("write_order").alias("last_delete")
    )
    live_writes = salted_lookup(staged, last_deletes, _KEY).filter(
        "last_delete IS NULL OR write_order > last_delete"
    )

    def get_last_tx_id(condition: Column) -> Column:
        return last_write(condition, "tx_id")["tx_id"]

    return live_writes.groupBy("sample_id").agg(
        *(
            get_last_tx_id(col(f"has_{group}")).alias(f"{group}_tx_id")
            for group in lineage_columns
        ),
        get_last_tx_id(lit(True)).alias("touched_tx_id"),
        count("*").alias("n_upserts"),
        bool_or(isnotnull("last_delete")).alias("was_deleted"),
    )


def find_resurrecting_upserts(writes: DataFrame) -> DataFrame:
    """Find upserts with no patient name that immediately follow a delete of the same key."""
    is_nameless = is_write_type(UPSERT) & isnull("first_name")
    projected = writes.select(
        *SESSION_KEYS,
        "step",
        "sample_id",
        "write_order",
        "write_type",
        is_nameless.alias("is_nameless"),
    )
    windowed = with_running_aggregates(
        projected,
        _KEY,
        _ORDER,
        previous=last_before(struct("write_type", *SESSION_KEYS)),
        settled_later=first_after(when(~col("is_nameless"), True)),
    )
    return windowed.filter(
        f"is_nameless AND previous.write_type = '{DELETE}'"
    ).selectExpr(
        *SESSION_KEYS,
        "step",
        "sample_id",
        "previous.tx_id AS deleted_tx_id",
        "previous.close_ts AS deleted_ts",
        "settled_later IS NULL AS still_nameless",
    )
