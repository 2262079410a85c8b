"""An exact, size-aware Jaccard similarity join on word shingles.

Two sets that meet the threshold share two of their rarest shingles, their *prefix*. Small sets
enumerate the two-element subsets of their prefix and use them as join keys. Large sets would have
too many subsets, so they use the inverted lists of single shingles. The size boundary minimizes
the estimated cost (after Deng, Tao and Li: "Overlap set similarity joins with theoretical
guarantees", 2018).

Pairs are never shuffled. Lists with the same minimum member merge into one *cell*, so
near-duplicates are compared in a few cells instead of in one list per shingle. Cells are split
into bounded tiles, and a pair is counted only in the first cell that contains both sets. Tiles are
prefiltered on small bitmaps with no false negatives, so only texts that are very likely to match
are shuffled for verification. Near-duplicates in an oversized cell are first checked for a clique,
whose members need no pairwise comparison.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import accumulate
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    element_at,
    explode,
    flatten,
    greatest,
    isnotnull,
    length,
    lit,
    pmod,
    sequence,
    shiftrightunsigned,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from changeloom.llm.cliques import build_clique_reports
from changeloom.llm.frames import join_decisions, deduplicate_by_id, phase
from changeloom.llm.links import (
    TILE_KEYS,
    TILE_REPORT_SCHEMA,
    in_tiles,
    assign_components,
    summarize_tile_links,
    split_tile,
)
from changeloom.llm.shingles import (
    COMMON_RANK,
    N_SLOTS,
    RANK_SHIFT,
    symmetric_difference_lower_bounds,
    intersection_sizes,
    build_parity_bitmap,
    build_ranked_shingle_sets,
    build_shingle_sets,
)
from changeloom.llm.words import run_starts, split_batches, split_words, to_utf8_bytes
from changeloom.operators.skew import (
    can_broadcast,
    salted_lookup,
    lookup_with_auto_broadcast,
)
from changeloom.storage import Staged, stage

# A shingle is common if _COMMON_COUNT documents contain it within a chunk of _STRETCH shingles.
# Up to _MAX_COMMON of the most frequent ones are sorted last. The order does not affect results.
_COMMON_COUNT = 4
_STRETCH = 2**21
_MAX_COMMON = 2**19
# Comparing this many pairs in a tile costs about as much as shuffling one inverted list entry.
_PAIRS_PER_ENTRY = 32
_BLOCK_SHINGLES = 2**19
# Columns that assign a set to a tile.
_ASSIGNMENT_COLUMNS = [
    "node",
    "copies",
    "clique",
    "cell",
    "earlier_cells",
    "block",
    *TILE_KEYS,
]


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings that determine when two documents are linked as near-duplicates.

    Attributes:
        n_words: Number of words per shingle.
        threshold: Minimum Jaccard similarity, above 0.5. Compared as an exact fraction.
        block_size: Approximate number of documents per side of a tile. Does not affect results.
    """

    n_words: int = 5
    threshold: float = 0.8
    block_size: int = 256

    def __post_init__(self):
        if min(self.n_words, self.block_size) < 1 or not 0.5 < self.threshold <= 1:
            raise ValueError(
                "sizes must be positive, and the threshold above 0.5 and at most 1"
            )

    @property
    def ratio(self) -> tuple[int, int]:
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()


def cluster_similar_documents(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``n_links`` and ``component_id`` for each document.

    ``n_links`` counts the other documents that meet the threshold, and ``component_id`` is the
    minimum id in the connected component. A-Z are lower-cased. A text shorter than a shingle counts
    as one shingle; a null text or one without words has no links. Shingles are compared by 64-bit
    hashes. Documents are deduplicated by id, and null ids are dropped.

    Identical sets are compared once, and a large group of near-duplicates takes linear time for
    members within half the maximum distance of its centre. The remaining members are compared with
    the whole group, using one task per tile.
    """
    texts = deduplicate_by_id(docs, "doc_id").select(
        col("doc_id").cast("long").alias("id"), "text"
    )
    return _classes(texts, similarity).rows


@phase
def _classes(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    profiles = _profiles(texts, similarity)
    nodes = _distinct_sets(profiles.rows).rows
    cells = _cells(nodes, size_boundary(nodes, similarity)).rows
    assignments = _seats(nodes, cells, similarity).rows
    cliques = _cliques(texts, assignments, similarity)
    candidates = _screened(nodes, assignments, cliques, similarity).rows
    reports = _verified(texts, candidates, similarity).rows.unionByName(cliques.rows)
    items = Staged(profiles.rows.select("id", "n_shingles", "digest"), profiles.size)
    return assign_components(items, nodes, reports).selectExpr(
        "id AS doc_id", "n_shingles", "n_links", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the minimum id in each cluster of near-duplicates."""
    docs = deduplicate_by_id(docs, "doc_id")
    canonical_ids = (
        cluster_similar_documents(docs, similarity)
        .filter("doc_id = component_id")
        .select("doc_id")
    )
    return join_decisions(docs, canonical_ids, "doc_id").select("row.*")


def _rank_common_shingles(texts: DataFrame, n_words: int) -> np.ndarray:
    """Build a fixed-size lookup table that ranks the most common shingles by frequency."""
    counts = texts.select("text").mapInArrow(
        partial(_count_common_shingles, n_words), "slot int, n long"
    )
    totals = counts.groupBy("slot").agg(F.sum("n").alias("n"))
    common = totals.orderBy(desc("n"), "slot").limit(_MAX_COMMON).toArrow()
    ranks = np.zeros(N_SLOTS, np.uint8)
    ranks[common["slot"].to_numpy()] = COMMON_RANK + np.log2(common["n"].to_numpy())
    return ranks


def _count_common_shingles(
    n_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def count_chunk(sets: list[np.ndarray]) -> pa.RecordBatch:
        hashes = np.concatenate(sets)
        hashes.sort()
        lag = _COMMON_COUNT - 1
        repeats = hashes[lag:][hashes[lag:] == hashes[:-lag]]
        starts = run_starts(repeats)
        slots = (repeats[starts] % N_SLOTS).astype(np.int32)
        return pa.record_batch(
            {"slot": slots, "n": np.diff(starts, append=len(repeats)) + lag}
        )

    chunk: list[np.ndarray] = []
    for batch in split_batches(batches):
        chunk.append(np.concatenate(build_shingle_sets(batch["text"], n_words)))
        if sum(map(len, chunk)) >= _STRETCH:
            yield count_chunk(chunk)
            chunk = []
    if chunk:
        yield count_chunk(chunk)


@phase
def _profiles(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    ranks = texts.sparkSession.sparkContext.broadcast(
        _rank_common_shingles(texts, similarity.n_words)
    )
    base_fields = "id long, n_shingles long, least_overlap long"
    schema = f"{base_fields}, digest binary, bitmap binary, prefix array<long>"
    return texts.mapInArrow(partial(_profile_batches, similarity, ranks), schema)


def _profile_batches(
    similarity: SimilarityConfig, ranks: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    numerator, denominator = similarity.ratio
    for batch in split_batches(batches):
        words = split_words(to_utf8_bytes(batch["text"]), lower=True)
        sets = build_ranked_shingle_sets(words, similarity.n_words, ranks.value)
        sizes = np.array([len(shingles) for shingles in sets])
        min_overlap = -(-sizes * numerator // denominator)
        prefixes = [
            shingles[:n].view(np.int64)
            for shingles, n in zip(sets, sizes - min_overlap + 2)
        ]
        yield pa.record_batch(
            {
                "id": batch["id"],
                "n_shingles": sizes,
                "least_overlap": min_overlap,
                "digest": [xxhash.xxh128_digest(shingles) for shingles in sets],
                "bitmap": [build_parity_bitmap(shingles) for shingles in sets],
                "prefix": pa.array(prefixes, pa.list_(pa.int64())),
            }
        )


@phase
def _distinct_sets(profiles: DataFrame) -> DataFrame:
    return (
        profiles.filter("n_shingles > 0")
        .groupBy("digest", "n_shingles", "least_overlap")
        .agg(
            F.min("id").alias("node"),
            count("*").alias("copies"),
            any_value("bitmap").alias("bitmap"),
            any_value("prefix").alias("prefix"),
        )
    )


def _explode_size_classes(nodes: DataFrame) -> DataFrame:
    """Emit each set in its size class (its size's bit length) and its smallest possible match's."""
    min_class, max_class = (
        length(F.bin(size)) for size in ("least_overlap", "n_shingles")
    )
    return nodes.select(
        "node", "prefix", explode(sequence(min_class, max_class)).alias("size_class")
    )


def size_boundary(nodes: DataFrame, similarity: SimilarityConfig) -> int:
    """Return the largest size class that should enumerate subsets to minimize the join cost.

    Enumerating costs one entry per subset. Scanning costs one per shingle, plus a comparison with
    each member of the longest inverted list. Classes with more subsets than shingles always scan.
    """
    n_lists = F.size("prefix").cast("double") - 1
    last_rank = shiftrightunsigned(element_at("prefix", -1), RANK_SHIFT)
    max_list_size = F.pow(2.0, greatest(last_rank - COMMON_RANK, lit(0)))
    saving = n_lists + max_list_size / _PAIRS_PER_ENTRY - n_lists * (n_lists + 1) / 2
    savings = dict(
        _explode_size_classes(nodes).groupBy("size_class").agg(F.sum(saving)).collect()
    )

    def can_enumerate(size_class: int) -> bool:
        return (
            comb(int(2**size_class * (1 - similarity.threshold)) + 2, 2)
            <= 2**size_class
        )

    classes = [0, *filter(can_enumerate, sorted(savings))]
    return max(
        zip(accumulate(savings.get(size_class, 0) for size_class in classes), classes)
    )[1]


def _prefix_pair_hashes(prefix: Column) -> Column:
    """Hash each pair of shingles in a prefix, preserving the rank of the rarer one."""

    def hash_pairs(first: Column, index: Column) -> Column:
        return transform(
            F.slice(prefix, index + 2, F.size(prefix)),
            lambda second: first.bitwiseXOR(
                shiftrightunsigned(xxhash64(second), 64 - RANK_SHIFT)
            ),
        )

    return flatten(transform(prefix, hash_pairs))


@phase
def _cells(nodes: DataFrame, boundary: int) -> DataFrame:
    """Return each set's cells: the minimum node of each inverted list it shares with another set."""
    prefix = col("prefix")
    size_class = col("size_class")
    shingle_keys = F.slice(prefix, 1, F.size(prefix) - 1)
    keys = when(size_class <= boundary, _prefix_pair_hashes(prefix)).otherwise(
        shingle_keys
    )
    entries = (
        _explode_size_classes(nodes)
        .select("node", size_class, explode(keys).alias("key"))
        .select("node", col("key").bitwiseXOR(size_class).alias("key"))
    )
    # A common shingle's rank sets the sign bit. Only these hot keys can overload a single task.
    hot_entries = stage(entries.filter("key < 0"))
    cold_entries = entries.filter("key >= 0")
    hot_key_stats = hot_entries.rows.groupBy("key").agg(
        F.min("node").alias("cell"), count("*").alias("n")
    )
    key_window = Window.partitionBy("key")
    entries_with_cell = cold_entries.withColumns(
        {"cell": F.min("node").over(key_window), "n": count("*").over(key_window)}
    ).unionByName(salted_lookup(hot_entries, hot_key_stats, ["key"]))
    memberships = entries_with_cell.filter("n > 1").select("node", "cell").distinct()
    return memberships.groupBy("node").agg(collect_list("cell").alias("cells"))


@phase
def _seats(
    nodes: DataFrame, cells: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return one row per set and cell, where ``load`` is the fraction of a block the set uses."""
    load = greatest(lit(1 / similarity.block_size), col("n_shingles") / _BLOCK_SHINGLES)
    members = cells.join(nodes.select("node", "copies", "n_shingles"), "node")
    return members.withColumn("load", load).withColumn("cell", explode("cells"))


@phase
def _cliques(
    texts: DataFrame, seats: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Find links within cliques. Each set is tested in its largest cell, if that exceeds a block."""
    cell_sizes = seats.groupBy("cell").agg(ceil(F.sum("load")).alias("n_blocks"))
    oversized_cells = stage(cell_sizes.filter("n_blocks > 1"))
    if not oversized_cells.size:
        return oversized_cells.rows.selectExpr(
            "cell AS node", "0L AS n_links", "cell AS leader"
        )
    members = stage(
        lookup_with_auto_broadcast(
            seats.select("node", "copies", "cell"), oversized_cells, ["cell"]
        )
        .filter(isnotnull("n_blocks"))
        .groupBy("node", "copies")
        .agg(F.max(struct("n_blocks", col("cell").alias("crowd"))).alias("fullest"))
        .select(col("node").alias("id"), "copies", "fullest.*")
    )
    member_texts = texts.join(
        members.rows.hint("broadcast" if can_broadcast(members) else "merge"), "id"
    )
    staged_texts = stage(member_texts.withColumnRenamed("id", "node")).rows
    return build_clique_reports(staged_texts, similarity.n_words, similarity.ratio)


def _assign_blocks(seats: DataFrame) -> DataFrame:
    """Add each cell assignment's ``block`` and the ``last_block`` it must be compared with.

    A cell's largest clique occupies the last blocks, which are not compared with each other.
    """
    loads = seats.groupBy("cell", "clique").agg(F.sum("load").alias("load"))
    largest_clique = F.max(when(isnotnull("clique"), struct("load", "clique")))
    layouts = (
        loads.groupBy("cell")
        .agg(F.sum("load").alias("total"), largest_clique.alias("largest"))
        .filter("total > 1")
        .selectExpr(
            "cell",
            "largest.clique AS largest",
            "ceil(zeroifnull(largest.load)) AS n_inner",
            "ceil(total - zeroifnull(largest.load)) AS n_outer",
        )
    )
    in_largest_clique = col("clique") == col("largest")
    node_hash = xxhash64("node")
    n_inner = zeroifnull("n_inner")
    n_outer = coalesce("n_outer", lit(1))
    block = when(in_largest_clique, n_outer + pmod(node_hash, n_inner)).otherwise(
        pmod(node_hash, n_outer)
    )
    last_block = when(in_largest_clique, n_outer).otherwise(n_outer + n_inner) - 1
    with_layout = lookup_with_auto_broadcast(seats, stage(layouts), ["cell"])
    return with_layout.withColumns({"block": block, "last_block": last_block}).filter(
        "last_block >= 0"
    )


@phase
def _screened(
    nodes: DataFrame, seats: DataFrame, cliques: Staged, similarity: SimilarityConfig
) -> DataFrame:
    """Return the tile assignments for which the bitmap filter leaves a candidate match."""
    clique_ids = Staged(
        cliques.rows.selectExpr("node", "leader AS clique"), cliques.size
    )
    assignments = (
        _assign_blocks(lookup_with_auto_broadcast(seats, clique_ids, ["node"]))
        .join(nodes.select("node", "bitmap"), "node")
        .withColumn(
            "earlier_cells", F.filter("cells", lambda other: other < col("cell"))
        )
        .withColumn("clique", coalesce("clique", "node"))
    )
    tiled = in_tiles(assignments, lit(0), col("last_block")).select(
        *_ASSIGNMENT_COLUMNS, "n_shingles", "bitmap"
    )
    return tiled.groupBy("cell", *TILE_KEYS).applyInArrow(
        lambda tile: _prefilter_tile(tile, similarity),
        tiled.select(*_ASSIGNMENT_COLUMNS).schema,
    )


def _get_owned_pairs(tile: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row indices of both blocks and a mask of the pairs counted only in this tile."""
    low, high = split_tile(tile)
    earlier_cells = [cells.values.to_numpy() for cells in tile["earlier_cells"]]
    cliques = tile["clique"].to_numpy()
    is_owned = (intersection_sizes(earlier_cells, low, high) == 0) & (
        cliques[low, None] != cliques[high]
    )
    return low, high, np.triu(is_owned, 1) if np.array_equal(low, high) else is_owned


def _prefilter_tile(tile: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    (low, high, is_candidate), (numerator, denominator) = (
        _get_owned_pairs(tile),
        similarity.ratio,
    )
    if is_candidate.any():
        sizes = tile["n_shingles"].to_numpy()
        min_diffs = symmetric_difference_lower_bounds(
            tile["bitmap"].to_pylist(), low, high
        )
        is_candidate &= (denominator + numerator) * min_diffs <= (
            denominator - numerator
        ) * (sizes[low, None] + sizes[high])
    return tile.select(_ASSIGNMENT_COLUMNS).take(
        np.union1d(low[is_candidate.any(axis=1)], high[is_candidate.any(axis=0)])
    )


@phase
def _verified(
    texts: DataFrame, seats: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    # Shuffle the text instead of its shingles, since it is half the size.
    candidate_texts = texts.withColumnRenamed("id", "node").join(
        seats.hint("merge"), "node"
    )
    tiles = candidate_texts.groupBy("cell", *TILE_KEYS)
    return tiles.applyInArrow(
        lambda tile: _join_tile(tile, similarity), TILE_REPORT_SCHEMA
    )


def _join_tile(tile: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    (low, high, is_owned), (numerator, denominator) = (
        _get_owned_pairs(tile),
        similarity.ratio,
    )
    sets = build_shingle_sets(tile["text"], similarity.n_words)
    sizes = np.array([len(shingles) for shingles in sets])
    overlaps = intersection_sizes(sets, low, high)
    is_similar = denominator * overlaps >= numerator * (
        sizes[low, None] + sizes[high] - overlaps
    )
    left, right = np.nonzero(is_owned & is_similar)
    return summarize_tile_links(tile, low[left], high[right])
