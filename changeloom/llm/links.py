"""Aggregate links verified in tiles into one row per item, without materializing the pairs.

Identical items are first deduplicated into one *node*. A *tile* compares two bounded blocks of
nodes. It emits one row per linked node, with its link count and minimum connected node in the tile.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    explode,
    greatest,
    least,
    sequence,
    zeroifnull,
)

from changeloom.operators.graph import connected_components
from changeloom.operators.skew import salted_lookup
from changeloom.storage import Staged

TILE_REPORT_SCHEMA = "node bigint, n_links bigint, leader bigint"
TILE_KEYS = ("low_block", "high_block")


def in_tiles(df: DataFrame, first_block: Column, last_block: Column) -> DataFrame:
    """Replicate each row to the tiles that pair its ``block`` with a range of blocks."""
    paired = df.withColumn("other_block", explode(sequence(first_block, last_block)))
    key_columns = least("block", "other_block"), greatest("block", "other_block")
    return paired.withColumns(dict(zip(TILE_KEYS, key_columns))).drop("other_block")


def split_tile(tile: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of a tile's two blocks, which are identical for a diagonal tile."""
    blocks = tile["block"].to_numpy()
    low, high = (np.flatnonzero(blocks == tile[key][0].as_py()) for key in TILE_KEYS)
    return low, high


def summarize_tile_links(
    tile: pa.Table, left: np.ndarray, right: np.ndarray
) -> pa.Table:
    """Aggregate links between rows ``left`` and ``right`` by node. Each link must appear once."""
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    src = np.concatenate([left, right])
    dst = np.concatenate([right, left])
    n_links = np.zeros(len(nodes), np.int64)
    np.add.at(n_links, src, copies[dst])
    leaders = nodes.copy()
    while (leaders[left] != leaders[right]).any():
        np.minimum.at(leaders, src, leaders[dst])
    is_linked = n_links > 0
    return pa.table(
        {
            "node": nodes[is_linked],
            "n_links": n_links[is_linked],
            "leader": leaders[is_linked],
        }
    )


def assign_components(items: Staged, nodes: DataFrame, reports: DataFrame) -> DataFrame:
    """Add ``n_links`` and ``component_id`` to items with an ``id`` and a ``digest``.

    ``nodes`` has the minimum id of each digest as ``node``, and its number of ``copies``. An item
    whose digest is not in ``nodes`` has no links.
    """
    components = connected_components(
        reports.selectExpr("node AS a", "leader AS b")
    ).rows
    link_counts = reports.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    digest_components = (
        nodes.join(link_counts, "node", "left")
        .join(components, "node", "left")
        .selectExpr(
            "digest",
            "zeroifnull(n_links) + copies - 1 AS n_links",
            "coalesce(component, node) AS component_id",
        )
    )
    return salted_lookup(items, digest_components, ["digest"]).withColumns(
        {
            "n_links": zeroifnull("n_links"),
            "component_id": coalesce("component_id", "id"),
        }
    )
