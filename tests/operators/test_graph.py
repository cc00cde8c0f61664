import random
from itertools import pairwise

from pyspark.sql import functions as F

from celltide.operators.graph import find_nearest_source, with_component_totals
from tests.support import make_df, sort_rows, collect_sorted

CHAIN_NODES = [f"c{i:02d}" for i in random.Random(6).sample(range(30), 30)]
STAR_EDGES = [("hub", f"s{i}") for i in range(12)]
EDGES = [
    *pairwise(CHAIN_NODES),
    *STAR_EDGES,
    *STAR_EDGES,
    ("s1", "hub"),
    ("s1", "s2"),
    ("x", "x"),
    ("x", None),
]
NODES = sorted({node for edge in EDGES for node in edge if node} | {"alone"})


def shortest_distances(start, edges):
    distances, frontier = {start: 0}, [start]
    for node in frontier:
        for neighbor in {
            end for edge in edges if node in edge for end in edge if end
        } - set(distances):
            distances[neighbor] = distances[node] + 1
            frontier.append(neighbor)
    return distances


def test_connected_components_are_computed_per_scope(spark, any_size):
    graphs = {1: EDGES, 2: EDGES[::2], 3: []}
    nodes = [(scope, node) for scope in graphs for node in NODES]
    edges = [
        (scope, *edge) for scope, scope_edges in graphs.items() for edge in scope_edges
    ]
    components_df = with_component_totals(
        make_df(spark, "scope int, node string", nodes),
        make_df(spark, "scope int, node string, other string", edges),
        ["scope"],
        first=F.min("node"),
        size=F.count("*"),
    )
    reachable = {
        (scope, node): shortest_distances(node, graphs[scope]) for scope, node in nodes
    }
    expected = [
        (*node, min(members), len(members)) for node, members in reachable.items()
    ]
    assert collect_sorted(components_df, "scope", "node", "first", "size") == sort_rows(
        expected
    )


def test_finds_nearest_source_and_breaks_ties_by_smallest_label(spark, any_size):
    sources = {CHAIN_NODES[0]: "Z", CHAIN_NODES[14]: "A", "s3": "M"}
    nearest_df = find_nearest_source(
        make_df(spark, "node string, label string", list(sources.items())),
        make_df(spark, "node string, other string", EDGES),
    )
    expected = {}
    for source, label in sources.items():
        for node, hops in shortest_distances(source, EDGES).items():
            expected[node] = min(expected.get(node, (hops, label)), (hops, label))
    assert collect_sorted(nearest_df) == sort_rows(
        (node, *nearest) for node, nearest in expected.items()
    )
