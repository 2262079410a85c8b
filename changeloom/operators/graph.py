"""Connected components and chain resolution in O(log n) iterations.

Each iteration is staged to shared storage, which truncates lineage and limits recomputation after
executor loss to one iteration.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from changeloom.operators.skew import (
    can_broadcast,
    hot_keys,
    salted_lookup,
    lookup_with_auto_broadcast,
    salted_join,
)
from changeloom.reporting import MetricsReport
from changeloom.storage import Staged, stage

_ROWS_PER_FILE = 500_000


def connected_components(edges: DataFrame) -> Staged:
    """Label each node with the minimum node id in its connected component.

    Takes undirected edges as bigint columns ``a`` and ``b``, and returns ``node`` and ``component``
    for nodes that have a neighbour. Each iteration merges every node into the lowest-ranked of
    itself and its neighbours, until no edges remain. Ranking by a new hash each time shrinks any
    graph by a constant factor (Bögeholz, Brand and Todor: "In-database
    connected component analysis", 2020). The first two iterations rank by id instead, which
    immediately collapses star graphs centred on their minimum node.
    """
    graph = stage(_normalize_edges(edges))
    leader_mappings: list[Staged] = []
    while graph.size:
        n_files = 2 + graph.size // _ROWS_PER_FILE
        leader_mappings.append(
            stage(_select_leaders(graph.rows, len(leader_mappings)).coalesce(n_files))
        )
        graph = stage(
            _normalize_edges(_contract_graph(graph, leader_mappings[-1])).coalesce(
                n_files
            )
        )

    labels = Staged(graph.rows.toDF("node", "component"), 0)
    for leaders in reversed(leader_mappings):
        leader_labels = Staged(labels.rows.toDF("leader", "component"), labels.size)
        labelled = lookup_with_auto_broadcast(leaders.rows, leader_labels, ["leader"])
        component = coalesce("component", "leader").alias("component")
        labels = Staged(labelled.select("node", component), leaders.size)
    return _relabel_by_min_node(stage(labels.rows))


def _normalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = least("a", "b").alias("a"), greatest("a", "b").alias("b")
    return edges.filter("a <> b").select(*endpoints).distinct()


def _node_rank(node_column: str, iteration: int) -> Column:
    return col(node_column) if iteration < 2 else xxhash64(lit(iteration), node_column)


def _select_leaders(edges: DataFrame, iteration: int) -> DataFrame:
    rank_a = _node_rank("a", iteration)
    rank_b = _node_rank("b", iteration)
    candidates = edges.select(
        explode(array("a", "b")).alias("node"),
        when(rank_a <= rank_b, col("a")).otherwise(col("b")).alias("leader"),
        least(rank_a, rank_b).alias("rank"),
    )
    return candidates.groupBy("node").agg(min_by("leader", "rank").alias("leader"))


def _contract_graph(graph: Staged, leaders: Staged) -> DataFrame:
    edges = graph.rows
    for endpoint in "ab":
        leader_lookup = leaders.rows.toDF(endpoint, "leader")
        if can_broadcast(leaders):
            joined = edges.join(broadcast(leader_lookup), endpoint)
        else:
            joined = salted_join(
                edges, leader_lookup, [endpoint], hot_keys(graph, [endpoint])
            )
        edges = joined.drop(endpoint).withColumnRenamed("leader", endpoint)
    return edges


def _relabel_by_min_node(labels: Staged) -> Staged:
    min_nodes = labels.rows.groupBy("component").agg(F.min("node").alias("smallest"))
    joined = lookup_with_auto_broadcast(
        labels.rows, Staged(min_nodes, labels.size // 2), ["component"]
    )
    return stage(joined.select("node", col("smallest").alias("component")))


def resolve_chains(links: DataFrame) -> DataFrame:
    """Add ``end`` and ``n_hops`` to ``links``, which maps each ``node`` to a single ``next``.

    ``end`` is the first node on the path with no outgoing link. Both columns are null if the path
    leads into a cycle. Uses pointer jumping, doubling the lookahead distance in each iteration. A
    finite path has a node at every shorter distance from its end, so once an iteration resolves no
    new paths, all remaining paths lead into cycles.
    """
    paths = stage(
        links.selectExpr(
            "node", "next", "next AS end", "1L AS n_hops", "false AS is_ended"
        )
    )
    n_unresolved, prev_n_unresolved = paths.size, None
    while n_unresolved not in (0, prev_n_unresolved):
        successors = paths.rows.selectExpr(
            "node AS end", "struct(end, n_hops, is_ended) AS onward"
        )
        extended_paths = salted_lookup(paths, successors, ["end"]).selectExpr(
            "node",
            "next",
            "coalesce(onward.end, end) AS end",
            "n_hops + zeroifnull(onward.n_hops) AS n_hops",
            "coalesce(onward.is_ended, true) AS is_ended",
        )
        metrics = MetricsReport()
        paths = stage(metrics.watch(extended_paths, n_open=~col("is_ended")))
        prev_n_unresolved = n_unresolved
        n_unresolved = metrics.totals()["n_open"]
    return paths.rows.selectExpr(
        "node",
        "next",
        "IF(is_ended, end, NULL) AS end",
        "IF(is_ended, n_hops, NULL) AS n_hops",
    )
