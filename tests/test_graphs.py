"""Tests for graph operators on chains, stars and cycles, checked against plain Python results."""

import random
from collections import defaultdict

from fleetloom.operators.graphs import connected_components, roll_up_forest
from tests.support import collect_sorted_rows


def test_connected_components_with_long_chain_star_and_edge_cases(spark):
    chain = [(n, n + 1) for n in range(300)]
    star = [(9999, n) for n in range(1000, 1200)] + [
        (n, n + 500) for n in range(1000, 1200)
    ]
    edge_cases = [
        (-1, -2),
        (-2, -1),
        (-3, -3),
        (-4, None),
        (-5, -6),
        (-6, -7),
        (-7, -5),
    ]
    nodes_by_component = defaultdict(set)
    for node, component in connected_components(
        spark.createDataFrame(chain + star + edge_cases, "a long, b long")
    ).collect():
        nodes_by_component[component].add(node)
    expected = [
        {-1, -2},
        {-5, -6, -7},
        set(range(301)),
        {node for edge in star for node in edge},
    ]
    assert sorted(nodes_by_component.values(), key=len) == expected


def test_roll_up_forest_with_deep_chain_hub_and_cycles(spark, large_inputs):
    rng = random.Random(5)
    parents = {
        0: None,
        **{n: n - 1 for n in range(1, 65)},
        **dict.fromkeys(range(100, 200), 7),
        200: 404,
    }
    parents |= {300: 300, 301: 300, 310: 311, 311: 312, 312: 310}
    parents |= {n: rng.choice(list(parents)) for n in range(500, 560)}
    weights = {node: rng.randrange(5) for node in parents}

    def get_path_to_root(node):
        path = [node]
        while parents[path[-1]] in parents:
            path.append(parents[path[-1]])
            if len(path) > len(parents):
                return []
        return path

    paths = {node: get_path_to_root(node) for node in parents}
    expected = []
    for node, path in sorted(paths.items()):
        subtree_weight = sum(
            weights[other] for other in parents if node in paths[other]
        )
        rollup = (
            (path[-1], len(path) - 1, subtree_weight) if path else (None, None, None)
        )
        expected.append((node, parents[node], weights[node], *rollup))
    nodes_df = spark.createDataFrame(
        [row[:3] for row in expected], "node long, parent long, weight long"
    )
    assert collect_sorted_rows(roll_up_forest(nodes_df)) == expected
