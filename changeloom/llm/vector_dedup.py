"""Find near-duplicate embeddings with random-projection LSH and a sorted-neighbourhood search.

Each *pass* packs the signs of random projections into a key and sorts the vectors by it. Similar
vectors share many leading bits, so they sort close together. Each vector is compared with a bounded
window of neighbours. If the vectors sharing a long prefix do not fit in that window, as with a large
group of near-duplicates, the whole bucket is also compared, in tiles of bounded size. A pair is
counted only in the first pass that compares it, so passes can be combined without materializing
any pairs.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import batched
from math import acos, ceil, log, log2, pi

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    col,
    collect_list,
    exists,
    expr,
    forall,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    shiftright,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from changeloom.llm.frames import deduplicate_by_id, phase
from changeloom.llm.links import (
    TILE_KEYS,
    TILE_REPORT_SCHEMA,
    in_tiles,
    assign_components,
    summarize_tile_links,
    split_tile,
)
from changeloom.operators.running import sum_before, with_running_aggregates
from changeloom.operators.skew import lookup_with_auto_broadcast
from changeloom.storage import stage

_KEY_BITS = 62
# Each pass shuffles every vector, so passes are verified in batches to limit disk usage.
_PASSES_PER_BATCH = 2


@dataclass(frozen=True)
class LshConfig:
    """Similarity threshold and search settings for locality-sensitive hashing (LSH).

    Attributes:
        threshold: Minimum cosine similarity for a link, strictly between 0 and 1.
        recall: Minimum probability of finding a pair exactly at the threshold; it is higher for
            more similar pairs. This and the number of vectors determine the number of passes.
        window: Number of neighbours on each side that a vector is always compared with.
        block_size: Number of vectors on one side of a tile. Does not affect results.
    """

    threshold: float = 0.98
    recall: float = 0.999
    window: int = 16
    block_size: int = 256
    seed: int = 0

    def __post_init__(self):
        if not (0 < self.threshold < 1 and 0 < self.recall < 1):
            raise ValueError("threshold and recall must lie between 0 and 1")
        if min(self.window, self.block_size) < 1:
            raise ValueError("window and block_size must be at least 1")

    def prefix_bits(self, n_vectors: int) -> int:
        """Return a prefix length at which a bucket of unrelated vectors fits in one window."""
        return max(8, ceil(log2(max(n_vectors, 1) / self.window)))

    def count(self, prefix_bits: int) -> int:
        collision_prob = (1 - acos(self.threshold) / pi) ** prefix_bits
        return ceil(log(1 - self.recall) / log(1 - collision_prob))


def find_near_duplicate_vectors(
    vectors: DataFrame, passes: LshConfig = LshConfig()
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and a ``kept`` flag for each vector.

    Only embeddings with the same dimension and ``label`` are compared; use a constant label to
    compare across the whole dataset. Every link is verified by cosine similarity in double
    precision. ``component_id`` is the smallest id in the connected component, and that vector is
    kept. Identical vectors are always linked.

    A vector has no links if its label is null, or if it is null, empty, all zeros or contains a
    null or non-finite element. Rows are deduplicated by id, and null ids are dropped.
    """
    is_finite = forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    is_valid = isnotnull("label") & is_finite & exists("embedding", lambda x: x != 0)
    digest = struct(*(xxhash64(lit(salt), "label", "embedding") for salt in (0, 1)))
    hashed = deduplicate_by_id(vectors, "vec_id").select(
        col("vec_id").cast("long").alias("id"),
        when(is_valid, digest).alias("digest"),
        xxhash64("label", size("embedding")).alias("space"),
        "embedding",
    )
    nodes = _distinct_vectors(hashed)
    prefix_bits = passes.prefix_bits(nodes.size)
    ranked_nodes = _placed(
        nodes.rows, _places(nodes.rows, passes, prefix_bits).rows
    ).rows
    pass_batches = batched(range(passes.count(prefix_bits)), _PASSES_PER_BATCH)
    reports = reduce(
        DataFrame.union,
        (_verified(ranked_nodes, batch, passes).rows for batch in pass_batches),
    )
    return assign_components(
        stage(hashed.select("id", "digest")), nodes.rows, reports
    ).selectExpr("id AS vec_id", "n_links", "component_id", "id = component_id AS kept")


@phase
def _distinct_vectors(named: DataFrame) -> DataFrame:
    return (
        named.filter(isnotnull("digest"))
        .groupBy("digest", "space")
        .agg(
            F.min("id").alias("node"),
            F.count("*").alias("copies"),
            any_value("embedding").alias("embedding"),
        )
    )


def _to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.asarray(pc.list_flatten(lists)).reshape(len(lists), -1)


def _normalize_vectors(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """L2-normalize vectors of equal dimension, rescaling first to avoid overflow when squaring."""
    vectors = _to_matrix(embeddings).astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _compute_lsh_keys(
    n_passes: int, seed: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    bit_values = 2 ** np.arange(_KEY_BITS)
    for batch in batches:
        dims = batch["embedding"].value_lengths().to_numpy()
        for dim in np.unique(dims):
            dim_batch = batch.filter(dims == dim)
            unit_vectors = _normalize_vectors(dim_batch["embedding"])
            for pass_no in range(n_passes):
                hyperplanes = np.random.default_rng([seed, pass_no]).normal(
                    size=(dim, _KEY_BITS)
                )
                yield pa.record_batch(
                    {
                        "pass_no": np.full(len(dim_batch), pass_no, np.int32),
                        "space": dim_batch["space"],
                        "signs": (unit_vectors @ hyperplanes > 0) @ bit_values,
                        "node": dim_batch["node"],
                    }
                )


@phase
def _places(nodes: DataFrame, passes: LshConfig, prefix_bits: int) -> DataFrame:
    """Compute each vector's rank and the rank range of its candidates in every pass."""
    keys = nodes.select("node", "space", "embedding").mapInArrow(
        partial(_compute_lsh_keys, passes.count(prefix_bits), passes.seed),
        "pass_no int, space long, signs long, node long",
    )
    ordered = with_running_aggregates(
        keys, ["pass_no", "space"], ["signs", "node"], rank=sum_before(lit(1))
    )
    prefix = shiftright("signs", _KEY_BITS - prefix_bits)
    ranked = stage(ordered.withColumn("prefix", prefix).drop("signs")).rows
    bucket_keys = ["pass_no", "space", "prefix"]
    large_buckets = (
        ranked.groupBy(*bucket_keys)
        .agg(F.min("rank").alias("first"), F.max("rank").alias("last"))
        .filter(col("last") - col("first") > passes.window)
    )
    assignment = struct(
        "pass_no",
        "rank",
        greatest(least("first", col("rank") - passes.window), lit(0)).alias("first"),
        greatest("last", col("rank") + passes.window).alias("last"),
    )
    with_bounds = lookup_with_auto_broadcast(ranked, stage(large_buckets), bucket_keys)
    return with_bounds.groupBy("node").agg(
        sort_array(collect_list(assignment)).alias("places")
    )


@phase
def _placed(nodes: DataFrame, places: DataFrame) -> DataFrame:
    return nodes.select("node", "copies", "space", "embedding").join(places, "node")


@phase
def _verified(
    placed: DataFrame, pass_numbers: tuple[int, ...], passes: LshConfig
) -> DataFrame:
    current = array(*(col("places")[pass_no] for pass_no in pass_numbers))
    earlier = F.slice("places", 1, col("pass_no"))
    block, first_block, last_block = (
        expr(f"`{rank_col}` DIV {passes.block_size}")
        for rank_col in ("rank", "first", "last")
    )
    assignments = (
        placed.select("*", inline(current))
        .withColumns(
            {
                "block": block,
                "earlier_ranks": earlier["rank"],
                "earlier_lasts": earlier["last"],
            }
        )
        .drop("places")
    )
    tiles = in_tiles(assignments, first_block, last_block).groupBy(
        "pass_no", "space", *TILE_KEYS
    )
    return tiles.applyInArrow(
        lambda tile: _join_tile(tile, passes.threshold), TILE_REPORT_SCHEMA
    )


def _join_tile(tile: pa.Table, threshold: float) -> pa.Table:
    low, high = split_tile(tile)
    rank = tile["rank"].to_numpy()
    last = tile["last"].to_numpy()
    unit_vectors = _normalize_vectors(tile["embedding"])
    is_candidate = (rank[low, None] < rank[high]) & (rank[high] <= last[low, None])
    left, right = np.nonzero(
        is_candidate & (unit_vectors[low] @ unit_vectors[high].T >= threshold)
    )
    left, right = low[left], high[right]
    for rank, last in zip(
        _to_matrix(tile["earlier_ranks"]).T, _to_matrix(tile["earlier_lasts"]).T
    ):
        is_new_pair = (rank[left] > last[right]) | (rank[right] > last[left])
        left = left[is_new_pair]
        right = right[is_new_pair]
    return summarize_tile_links(tile, left, right)
