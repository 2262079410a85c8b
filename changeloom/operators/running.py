"""Skew-resistant running aggregates over ordered windows."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    get,
    greatest,
    last,
    least,
    lit,
    max_by,
    min_by,
    struct,
    when,
    zeroifnull,
)

from changeloom.operators.skew import compute_chunk_bounds
from changeloom.storage import stage


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over the preceding or following rows of a key, excluding the current row.

    Attributes:
        value: The expression to aggregate; nulls are ignored.
        over: The window function, applied to rows ordered from farthest to nearest.
        total: Aggregates an entire chunk, given the value and the row's sort key.
        combine: Merges the result within a chunk with that of the preceding or following chunks.
        looks_ahead: Whether to aggregate following rows instead of preceding rows.
    """

    value: Column
    over: Callable[[Column], Column]
    total: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]
    looks_ahead: bool = False

    def frame(
        self, partition_columns: Sequence[str], order: Sequence[str]
    ) -> WindowSpec:
        direction = desc if self.looks_ahead else asc
        window = Window.partitionBy(*partition_columns).orderBy(*map(direction, order))
        return window.rowsBetween(Window.unboundedPreceding, -1)


def _nearest_non_null(value: Column, looks_ahead: bool) -> RunningAggregate:
    agg_func = min_by if looks_ahead else max_by
    return RunningAggregate(
        value,
        over=lambda values: last(values, ignorenulls=True),
        total=lambda values, sort_key: agg_func(
            values, when(values.isNotNull(), sort_key)
        ),
        combine=coalesce,
        looks_ahead=looks_ahead,
    )


def _null_safe_add(near: Column, far: Column) -> Column:
    return zeroifnull(near) + zeroifnull(far)


def last_before(value: Column) -> RunningAggregate:
    """Return an aggregate for the last non-null value in the preceding rows."""
    return _nearest_non_null(value, looks_ahead=False)


def first_after(value: Column) -> RunningAggregate:
    """Return an aggregate for the first non-null value in the following rows."""
    return _nearest_non_null(value, looks_ahead=True)


def max_before(value: Column) -> RunningAggregate:
    return RunningAggregate(value, F.max, lambda values, _: F.max(values), greatest)


def min_after(value: Column) -> RunningAggregate:
    return RunningAggregate(
        value, F.min, lambda values, _: F.min(values), least, looks_ahead=True
    )


def sum_before(value: Column) -> RunningAggregate:
    return RunningAggregate(
        value, F.sum, lambda values, _: F.sum(values), _null_safe_add
    )


def sum_after(value: Column) -> RunningAggregate:
    return RunningAggregate(
        value, F.sum, lambda values, _: F.sum(values), _null_safe_add, looks_ahead=True
    )


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running aggregates per key, without sending all rows of a key to one task.

    Rows are range-partitioned by (key, order) into chunks of roughly equal size, and the window is
    evaluated within each chunk. For keys that span a chunk boundary, the same window also runs over
    per-chunk totals, and the result is joined back with a broadcast. The rows are shuffled once.

    ``order`` must be unique within a key wherever ties would affect the result. If ``keys`` is
    empty, the aggregates run over the whole table.
    """
    staged = stage(df)
    key = struct(*keys) if keys else lit(0)
    sort_key = struct(key.alias("key"), *order)
    bounds = compute_chunk_bounds(staged, sort_key)
    chunked = bounds.number(staged.rows, sort_key, "_chunk").withColumn("_key", key)

    chunk_id = col("_chunk")
    boundary_keys = bounds.values["key"]
    chunk_totals = (
        chunked.filter(
            col("_key").isin(
                get(boundary_keys, chunk_id - 1), get(boundary_keys, chunk_id)
            )
        )
        .groupBy("_key", "_chunk")
        .agg(
            *(
                agg.total(agg.value, sort_key).alias(f"_far_{name}")
                for name, agg in aggregates.items()
            )
        )
    )
    cross_chunk_aggs = chunk_totals.withColumns(
        {
            f"_far_{name}": agg.over(col(f"_far_{name}")).over(
                agg.frame(["_key"], ["_chunk"])
            )
            for name, agg in aggregates.items()
        }
    )
    within_chunk_aggs = chunked.withColumns(
        {
            f"_near_{name}": agg.over(agg.value).over(
                agg.frame([*keys, "_chunk"], order)
            )
            for name, agg in aggregates.items()
        }
    )
    joined = within_chunk_aggs.withColumn("_key", key).join(
        broadcast(cross_chunk_aggs), ["_key", "_chunk"], "left"
    )
    return joined.select(
        *df.columns,
        *(
            agg.combine(col(f"_near_{name}"), col(f"_far_{name}")).alias(name)
            for name, agg in aggregates.items()
        ),
    )
