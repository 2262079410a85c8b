"""Exact nearest-neighbour search over binary codes using incremental multi-index hashing.

Codes are split into ``m`` segments, each with its own hash table. If a code differs from the query
by more than the search radius in every segment, its distance is at least the sum of all radii
plus ``m``. The radii are incremented round-robin until that bound exceeds the ``k``-th verified
distance (Norouzi, Punjani and Fleet: "Fast exact search in Hamming space with multi-index
hashing", 2014).
"""

from collections.abc import Iterator
from itertools import count, pairwise
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    explode,
    forall,
    get,
    isnan,
    length,
    lit,
    lpad,
    pmod,
    row_number,
    sequence,
    transform,
    unhex,
    when,
    xxhash64,
)

from changeloom.llm.frames import deduplicate_by_id
from changeloom.llm.words import concat_ranges, run_starts
from changeloom.storage import stage

_MATCH_SCHEMA = pa.schema(
    [("query_id", pa.int64()), ("vec_id", pa.int64()), ("distance", pa.int32())]
)
_MAX_SEGMENT_BITS = 22
# Number of buckets probed, or candidates verified, per batch.
_BATCH_SIZE = 2**18
# A match is packed into one integer: distance in the high bits, shard row index in the low bits.
_INDEX_BITS = 32
_NO_MATCH = np.iinfo(np.int64).max


def binary_quantize(vector: Column) -> Column:
    """Encode a vector as one bit per component, set if positive, zero-padded to whole bytes.

    Return null if the vector is null or empty, or contains a null or NaN.
    """

    def encode_byte(byte_index: Column) -> Column:
        bits = (get(vector, byte_index * 8 + bit) > 0 for bit in range(8))
        value = sum(
            when(is_set, 128 >> bit).otherwise(0) for bit, is_set in enumerate(bits)
        )
        return lpad(F.hex(value), 2, "0")

    byte_indices = sequence(lit(0), ((F.size(vector) - 1) / 8).cast("int"))
    is_valid = (F.size(vector) > 0) & forall(
        vector, lambda x: x.isNotNull() & ~isnan(x)
    )
    return when(is_valid, unhex(array_join(transform(byte_indices, encode_byte), "")))


def find_nearest_codes(
    codes: DataFrame,
    queries: DataFrame,
    k: int,
    shard_size: int = 2**21,
    block_size: int = 2**18,
) -> DataFrame:
    """Return each query's ``k`` nearest codes as ``query_id``, ``rank``, ``vec_id``, ``distance``.

    Both inputs have ``vec_id`` and a binary ``code``. Ranks start at 1, ties go to the smaller
    id, and a query present in ``codes`` matches itself. Only codes of the query's length are
    compared, so a query may return fewer than ``k`` rows. Null or empty codes and null ids are
    ignored, and both inputs are deduplicated by id.

    Codes are hash-partitioned by id into shards, which avoids skew from identical codes, and
    queries into blocks. Each task indexes one shard for one block and emits ``k`` rows per query.
    """
    if min(k, shard_size, block_size) < 1:
        raise ValueError("k, shard_size and block_size must be at least 1")
    min_partitions = ceil(sqrt(codes.sparkSession.sparkContext.defaultParallelism))

    def assign_partitions(
        df: DataFrame, partition_col: str, size: int
    ) -> tuple[DataFrame, Column]:
        deduplicated = deduplicate_by_id(df, "vec_id").select(
            col("vec_id").cast("long"), "code"
        )
        staged = stage(deduplicated)
        n_partitions = max(min_partitions, ceil(staged.size / size))
        keys = {
            partition_col: pmod(xxhash64("vec_id"), n_partitions).cast("int"),
            "width": length("code"),
        }
        all_partitions = explode(sequence(lit(0), lit(n_partitions - 1)))
        return staged.rows.withColumns(keys).filter("width > 0"), all_partitions

    shards, all_shards = assign_partitions(codes, "shard", shard_size)
    blocks, all_blocks = assign_partitions(queries, "block", block_size)
    schema = "query_id long, vec_id long, distance int"
    group_keys = "width", "shard", "block"
    matches = (
        shards.withColumn("block", all_blocks)
        .groupBy(*group_keys)
        .cogroup(blocks.withColumn("shard", all_shards).groupBy(*group_keys))
        .applyInArrow(lambda shard, block: _search_shard(shard, block, k), schema)
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy("distance", "vec_id")
    )
    ranked = matches.select("query_id", rank.alias("rank"), "vec_id", "distance")
    return ranked.filter(col("rank") <= k)


def _to_uint64_matrix(table: pa.Table) -> np.ndarray:
    """Convert a table's equal-length codes to rows of 64-bit words."""
    code_bytes = np.frombuffer(b"".join(table["code"].to_pylist()), np.uint8).reshape(
        len(table), -1
    )
    return np.pad(code_bytes, ((0, 0), (0, -code_bytes.shape[1] % 8))).view("<u8")


class _SegmentIndex:
    """Index that buckets a shard's codes by the value of one bit segment."""

    def __init__(self, codes: np.ndarray, bits: np.ndarray):
        self._bits = bits.tolist()
        values = self._values(codes)
        self._places = np.argsort(values).astype(np.int32)
        self._sizes = np.bincount(values, minlength=2 ** len(bits)).astype(np.int32)
        self._starts = np.cumsum(self._sizes, dtype=np.int32) - self._sizes

    def _values(self, codes: np.ndarray) -> np.ndarray:
        bits = (
            (codes[:, bit // 64] >> bit % 64 & 1) << shift
            for shift, bit in enumerate(self._bits)
        )
        return sum(bits).astype(np.int64)

    def at_radius(
        self, queries: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of query and code indices that differ in exactly ``radius`` segment bits."""
        masks = np.flatnonzero(np.bitwise_count(np.arange(len(self._sizes))) == radius)
        values = self._values(queries)
        step = 1 + _BATCH_SIZE // (1 + len(masks))
        for offset in range(0, len(values), step):
            buckets = (values[offset : offset + step, None] ^ masks).ravel()
            hits = np.flatnonzero(self._sizes[buckets])
            starts = self._starts[buckets[hits]]
            sizes = self._sizes[buckets[hits]]
            for low, high in pairwise(
                [*run_starts(np.cumsum(sizes) // _BATCH_SIZE), len(hits)]
            ):
                query_indices = np.repeat(
                    offset + hits[low:high] // len(masks), sizes[low:high]
                )
                yield query_indices, self._places[
                    concat_ranges(starts[low:high], sizes[low:high])
                ]


def _search_shard(shard: pa.Table, block: pa.Table, k: int) -> pa.Table:
    if not len(shard) or not len(block):
        return _MATCH_SCHEMA.empty_table()
    shard = shard.sort_by("vec_id")
    codes = _to_uint64_matrix(shard)
    queries = _to_uint64_matrix(block)
    n_bits = 8 * shard["width"][0].as_py()
    n_segments = ceil(n_bits / min(max(len(shard).bit_length(), 4), _MAX_SEGMENT_BITS))
    segments = [
        _SegmentIndex(codes, bits)
        for bits in np.array_split(np.arange(n_bits), n_segments)
    ]

    top_k = np.full((len(queries), min(k, len(codes))), _NO_MATCH)
    pending = np.arange(len(queries))
    for search_distance in count():
        radius, segment_index = divmod(search_distance, n_segments)
        for pending_indices, code_indices in segments[segment_index].at_radius(
            queries[pending], radius
        ):
            query_indices = pending[pending_indices]
            distances = np.bitwise_count(
                codes[code_indices] ^ queries[query_indices]
            ).sum(1, np.int64)
            _merge_top_k(top_k, query_indices, distances << _INDEX_BITS | code_indices)
        # Every code within this distance has now been checked.
        pending = pending[top_k[pending, -1] >> _INDEX_BITS > search_distance]
        if not len(pending):
            break

    distances, code_indices = np.divmod(top_k.ravel(), 2**_INDEX_BITS)
    query_ids = np.repeat(block["vec_id"].to_numpy(), top_k.shape[1])
    return pa.table(
        [query_ids, shard["vec_id"].take(code_indices), distances], schema=_MATCH_SCHEMA
    )


def _merge_top_k(
    top_k: np.ndarray, query_indices: np.ndarray, matches: np.ndarray
) -> None:
    """Merge matches into each query's sorted row of ``top_k`` in place, dropping duplicates."""
    k = top_k.shape[1]
    is_better = matches < top_k[query_indices, -1]
    query_indices = query_indices[is_better]
    matches = matches[is_better]
    improved = query_indices[run_starts(query_indices)]
    query_indices = np.concatenate([query_indices, np.repeat(improved, k)])
    matches = np.concatenate([matches, top_k[improved].ravel()])
    order = np.lexsort((matches, query_indices))
    query_indices = query_indices[order]
    matches = matches[order]
    is_new = (np.diff(query_indices, prepend=-1) != 0) | (
        np.diff(matches, prepend=-1) != 0
    )
    query_indices = query_indices[is_new]
    matches = matches[is_new]
    rank = np.arange(len(query_indices)) - query_indices.searchsorted(query_indices)
    top_k[query_indices[rank < k], rank[rank < k]] = matches[rank < k]
