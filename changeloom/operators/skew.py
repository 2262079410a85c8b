"""Estimate key distributions and mitigate data skew in joins.

Bounded samples are used only to choose partition boundaries and salting. All rows are processed,
and the result does not depend on the sample.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    from_json,
    lit,
    percentile_approx,
    pmod,
    sequence,
    sort_array,
    to_json,
    try_element_at,
    when,
    xxhash64,
)

from changeloom.functions.expressions import with_pushdown_barrier
from changeloom.session import get_shuffle_partitions
from changeloom.storage import Staged, as_staged

# Limits the chunk metadata that is collected or broadcast (at most two rows per chunk).
MAX_CHUNKS = 32_768
MAX_BROADCAST_ROWS = 200_000

_CHUNKS_PER_TASK = 4
_SAMPLES_PER_CHUNK = 16
_SAMPLES_PER_EVEN_RANGE = 2_000
_LOSSLESS_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


def _sample_values(staged: Staged, value: Column, size: int) -> DataFrame:
    """Randomly sample about ``size`` values from the table, capped at ``2 * size``."""
    fraction = min(1.0, size / max(staged.size, 1))
    return (
        staged.rows.select(value.alias("value"))
        .sample(fraction, seed=0)
        .limit(2 * size)
    )


def _sample_for_chunks(staged: Staged, value: Column) -> DataFrame:
    """Sample about ``_SAMPLES_PER_CHUNK`` values per target chunk."""
    n_chunks = min(
        _CHUNKS_PER_TASK * get_shuffle_partitions(staged.rows.sparkSession),
        MAX_CHUNKS // 2,
    )
    return _sample_values(staged, value, n_chunks * _SAMPLES_PER_CHUNK)


class RangeBounds(NamedTuple):
    """Range partition boundaries as a constant array in ascending order, and the array's length."""

    values: Column
    size: int

    def number(self, df: DataFrame, value: Column, name: str) -> DataFrame:
        """Add each row's range index as column ``name``: the number of boundaries <= ``value``.

        The binary search is unrolled into projections because higher-order functions lack codegen.
        """
        range_index = col("_below")
        search_df = df.withColumns({"_value": value, "_below": lit(0)})
        for bit in reversed(range(self.size.bit_length())):
            probe_index = range_index + 2**bit
            should_advance = try_element_at(self.values, probe_index) <= col("_value")
            search_df = search_df.withColumn(
                "_below", when(should_advance, probe_index).otherwise(range_index)
            )
        return search_df.select(
            *df.columns, with_pushdown_barrier(**{name: range_index})
        )


def compute_chunk_bounds(staged: Staged, sort_key: Column) -> RangeBounds:
    """Compute boundaries on any sortable ``sort_key`` that yield several chunks per task."""
    bounds_expr = F.filter(
        sort_array(collect_list("value")),
        lambda _, index: (index + 1) % _SAMPLES_PER_CHUNK == 0,
    )
    bounds_df = _sample_for_chunks(staged, sort_key).agg(bounds_expr.alias("cuts"))
    bounds_json, size = bounds_df.select(
        to_json("cuts", _LOSSLESS_JSON_OPTIONS), F.size("cuts")
    ).first()
    return RangeBounds(
        sort_array(
            from_json(
                lit(bounds_json), bounds_df.schema[0].dataType, _LOSSLESS_JSON_OPTIONS
            )
        ),
        size,
    )


def compute_quantile_bounds(
    staged: Staged, value: Column, n_ranges: int
) -> RangeBounds:
    """Compute boundaries on an integer column that yield ranges with similar row counts.

    Equal values fall in the same range, so some ranges may be empty.
    """
    quantiles = [i / n_ranges for i in range(1, n_ranges)]
    sampled_df = _sample_values(staged, value, n_ranges * _SAMPLES_PER_EVEN_RANGE)
    bounds = (
        quantiles and sampled_df.agg(percentile_approx("value", quantiles)).first()[0]
    ) or []
    return RangeBounds(lit(bounds).cast("array<bigint>"), len(bounds))


def hot_keys(staged: Staged, keys: Sequence[str]) -> DataFrame | None:
    """Return the hash and salt bucket count of each key that fills several chunks, or None."""
    n_buckets = (count("*") / _SAMPLES_PER_CHUNK).cast("int").alias("_ways")
    hashes = _sample_for_chunks(staged, xxhash64(*keys)).toDF("_hash")
    hot = hashes.groupBy("_hash").agg(n_buckets).filter(col("_ways") > 1).toArrow()
    return staged.rows.sparkSession.createDataFrame(hot) if hot.num_rows else None


def salted_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], hot: DataFrame | None
) -> DataFrame:
    """Left-join ``df`` (distinct rows) to ``lookup_df`` (one row per key), salting the hot keys.

    ``hot`` is the result of :func:`hot_keys` for ``df``. Only lookup rows with a hot key are
    replicated, so the join is barely larger than an unsalted one.
    """
    if hot is None:
        return df.join(lookup_df, list(keys), "left")

    def with_salt(input_df: DataFrame, salt: Column) -> DataFrame:
        hashed_df = input_df.withColumn("_hash", xxhash64(*keys))
        joined_df = hashed_df.join(broadcast(hot), "_hash", "left")
        return joined_df.select(*input_df.columns, salt.alias("_salt"))

    n_buckets = coalesce("_ways", lit(1))
    salted_df = with_salt(df, pmod(F.hash(*df.columns), n_buckets))
    replicated_df = with_salt(lookup_df, explode(sequence(lit(0), n_buckets - 1)))
    return salted_df.join(replicated_df, [*keys, "_salt"], "left").drop("_salt")


def salted_lookup(
    staged: Staged, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Detect hot keys in a staged DataFrame and apply :func:`salted_join`."""
    return salted_join(staged.rows, lookup_df, keys, hot_keys(staged, keys))


def can_broadcast(table: Staged) -> bool:
    """Return whether a narrow table is small enough to broadcast."""
    return table.size <= MAX_BROADCAST_ROWS


def lookup_with_auto_broadcast(
    df: DataFrame, lookup: Staged, keys: Sequence[str]
) -> DataFrame:
    """Left-join a materialized ``df`` to a narrow lookup table, broadcasting it if small enough."""
    if can_broadcast(lookup):
        return df.join(broadcast(lookup.rows), list(keys), "left")
    return salted_lookup(as_staged(df), lookup.rows, keys)
