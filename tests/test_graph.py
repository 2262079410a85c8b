"""Compare the graph operators with Python references on graphs that need many iterations."""

import random
from collections import defaultdict

import pytest

from changeloom.operators import skew
from changeloom.operators.graph import connected_components, resolve_chains


def reference_components(edges) -> set[frozenset]:
    component_by_node = {}
    for a, b in edges:
        if a != b:
            merged = component_by_node.get(a, frozenset([a])) | component_by_node.get(
                b, frozenset([b])
            )
            component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


@pytest.mark.parametrize("most_broadcast", [0, 100, 10_000])
def test_components_match_reference_and_are_labeled_by_min_node(
    spark, monkeypatch, most_broadcast
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", most_broadcast)
    rng = random.Random(2)
    path = rng.sample(range(2**62, 2**62 + 300), 300)
    edges = [
        *zip(path, path[1:]),
        *((-1, leaf) for leaf in range(1000, 1300)),
        (5000, 5000),
    ]
    edges += [(rng.randrange(300), rng.randrange(300)) for _ in range(160)] * 2

    labels_df = connected_components(
        spark.createDataFrame(edges, "a bigint, b bigint")
    ).rows
    nodes_by_component = defaultdict(list)
    for node, component in labels_df.collect():
        nodes_by_component[component].append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, reference_components(edges))
    )
    assert all(
        component == min(nodes) for component, nodes in nodes_by_component.items()
    )


def test_graph_with_only_self_loops_has_no_labels(spark):
    assert (
        connected_components(spark.createDataFrame([(1, 1)], "a bigint, b bigint")).size
        == 0
    )


def test_chains_resolve_to_terminal_node_unless_cyclic(spark):
    successors = {node: node + 1 for node in range(70)}
    successors |= {100: 101, 101: 102, 102: 103, 103: 100, 104: 100, 105: 104}
    successors |= {node: 30 for node in range(200, 500)}

    def follow_chain(node):
        for n_hops in range(len(successors) + 1):
            if node not in successors:
                return node, n_hops
            node = successors[node]
        return None, None

    paths_df = resolve_chains(
        spark.createDataFrame(list(successors.items()), "node bigint, next bigint")
    )
    assert sorted(paths_df.collect()) == [
        (node, successors[node], *follow_chain(node)) for node in sorted(successors)
    ]
