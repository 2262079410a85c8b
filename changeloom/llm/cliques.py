"""Detect cliques of near-duplicates without pairwise comparisons.

Jaccard distance is a metric, so sets within half the maximum distance of a common *centre* are
within the maximum distance of each other. They form a *clique*, whose link count follows from its
size. The result is correct for any centre. The shingles present in most of the first block of a
candidate group (``crowd``) are a good choice, since they approximate the group's original text.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pmod, xxhash64

from changeloom.llm.shingles import build_shingle_sets
from changeloom.operators.skew import lookup_with_auto_broadcast
from changeloom.storage import Staged, stage


def build_clique_reports(
    members: DataFrame, n_words: int, ratio: tuple[int, int]
) -> DataFrame:
    """Return each clique ``node`` with its ``n_links`` and the clique's minimum node as ``leader``.

    ``members`` has one row per ``node``, with its ``copies``, ``text``, candidate group (``crowd``)
    and the number of bounded-size blocks in that group (``n_blocks``). ``ratio`` is the similarity
    threshold as a fraction. The cost is linear, and each task processes at most one block.
    """
    blocks = members.withColumn("block", pmod(xxhash64("node"), "n_blocks"))
    centres = (
        blocks.filter("block = 0")
        .groupBy("crowd")
        .applyInArrow(
            lambda block: _compute_centre(block, n_words),
            "crowd long, n_blocks long, centre binary",
        )
        .selectExpr("crowd", "explode(sequence(0, n_blocks - 1)) AS block", "centre")
    )
    clique_members = stage(
        blocks.groupBy("crowd", "block")
        .cogroup(centres.groupBy("crowd", "block"))
        .applyInArrow(
            lambda block, centre: _filter_near_centre(block, centre, n_words, ratio),
            "crowd long, node long, copies long",
        )
    )
    totals = clique_members.rows.groupBy("crowd").agg(
        F.min("node").alias("leader"), F.sum("copies").alias("all_copies")
    )
    return lookup_with_auto_broadcast(
        clique_members.rows, Staged(totals, clique_members.size), ["crowd"]
    ).selectExpr("node", "all_copies - copies AS n_links", "leader")


def _compute_centre(block: pa.Table, n_words: int) -> pa.Table:
    hashes, counts = np.unique(
        np.concatenate(build_shingle_sets(block["text"], n_words)), return_counts=True
    )
    centre = pa.array([hashes[2 * counts > len(block)].tobytes()], pa.binary())
    return (
        block.select(["crowd", "n_blocks"]).slice(0, 1).append_column("centre", centre)
    )


def _filter_near_centre(
    block: pa.Table, centre: pa.Table, n_words: int, ratio: tuple[int, int]
) -> pa.Table:
    members = block.select(["crowd", "node", "copies"])
    if not len(block) or not len(centre):
        return members.slice(0, 0)
    numerator, denominator = ratio
    centre_hashes = np.frombuffer(centre["centre"][0].as_py(), np.uint64)
    sets = build_shingle_sets(block["text"], n_words)
    overlaps = np.array(
        [
            len(np.intersect1d(shingles, centre_hashes, assume_unique=True))
            for shingles in sets
        ]
    )
    union_sizes = (
        np.array([len(shingles) for shingles in sets]) + len(centre_hashes) - overlaps
    )
    return members.filter(
        2 * denominator * (union_sizes - overlaps)
        <= (denominator - numerator) * union_sizes
    )
