"""Connected components and breadth-first search on undirected graphs, using DataFrame joins.

Edges are rows of ``node`` and ``other``, listed in either direction. Each iteration materializes
its result to shared scratch storage, which truncates the query plan and limits recomputation after
an executor failure to one iteration. Joins are salted to spread the edges of high-degree nodes and
the nodes of very large components across tasks.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from celltide.operators.joins import join_dimension, salt_buckets_per_key
from celltide.operators.skew import find_hot_keys
from celltide.storage.scratch import materialize, materialize_and_measure

HOPS_PER_PASS = 5


def symmetrize_edges(edges: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Return distinct edges in both directions, dropping self-loops and null endpoints."""
    forward = F.struct("node", "other")
    backward = F.struct(F.col("other").alias("node"), F.col("node").alias("other"))
    valid_edges = edges.filter(F.col("node") != F.col("other"))
    return valid_edges.select(
        *group_cols, F.inline(F.array(forward, backward))
    ).distinct()


def with_component(
    nodes: DataFrame, edges: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add a ``component`` column that identifies each node's connected component.

    Each group defined by ``group_cols`` is treated as a separate graph. Uses randomised
    contraction (Bögeholz, Brand and Todor, 2020): every node merges into the one with the lowest
    hash among itself and its neighbors. The graph shrinks by a constant factor per iteration
    regardless of its shape, so even long paths need only a logarithmic number of iterations.
    """
    node_key = [*group_cols, "node"]
    mappings = []
    for iteration in count():
        edges, metrics = materialize_and_measure(
            symmetrize_edges(edges, group_cols), "edges", edges=F.count("*")
        )
        if not metrics.edges:
            break
        min_priority = F.min(
            F.least(
                _hash_priority("node", iteration), _hash_priority("other", iteration)
            )
        )
        mapping = edges.groupBy(node_key).agg(min_priority["node"].alias("component"))
        mappings.append(materialize(mapping, "merges"))
        # Relabel one endpoint and swap the endpoints; doing this twice relabels both.
        for _ in range(2):
            edges = join_dimension(
                edges, mappings[-1], node_key, salt_by="other"
            ).select(
                *group_cols,
                F.col("other").alias("node"),
                F.col("component").alias("other")
            )

    def follow(
        next_mapping: DataFrame, df: DataFrame, salt_by: str | None = "node"
    ) -> DataFrame:
        lookup = next_mapping.select(
            *group_cols,
            F.col("node").alias("component"),
            F.col("component").alias("_onward")
        )
        joined = join_dimension(
            df, lookup, [*group_cols, "component"], "left", salt_by=salt_by
        )
        return joined.withColumn("component", F.coalesce("_onward", "component")).drop(
            "_onward"
        )

    labelled = nodes.withColumn("component", F.col("node"))
    if mappings:
        labelled = follow(reduce(follow, reversed(mappings)), labelled, salt_by=None)
    return materialize(labelled, "components")


def with_component_totals(
    nodes: DataFrame,
    edges: DataFrame,
    group_cols: Sequence[str] = (),
    **aggregations: Column
) -> DataFrame:
    """Compute ``aggregations`` per connected component and join the results onto each node."""
    component_key = [*group_cols, "component"]
    labelled = with_component(nodes, edges, group_cols)
    totals = labelled.groupBy(component_key).agg(
        *(expr.alias(name) for name, expr in aggregations.items())
    )
    return join_dimension(labelled, totals, component_key, salt_by="node").drop(
        "component"
    )


def find_nearest_source(sources: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each reachable ``node`` with the ``label`` of its nearest source and ``hops`` to it.

    ``sources`` has the columns ``node`` and ``label``; ties are broken by the smallest label.
    Runs a multi-source breadth-first search with no depth limit. An edge spans at most one BFS
    level, so each iteration needs only the two deepest levels of the previous iteration.
    """
    symmetric_edges = materialize(symmetrize_edges(edges), "edges")
    hot_keys = find_hot_keys(symmetric_edges, "node")
    visited = sources.select("node", F.lit(0).alias("hops"), "label")
    results, depth = [], 0
    while True:
        min_new_depth = depth + 1 if results else 0
        for _ in range(HOPS_PER_PASS):
            visited = _expand_frontier(visited, symmetric_edges, hot_keys, depth)
            depth += 1
        frontier_size = F.count_if(F.col("hops") == depth)
        visited, metrics = materialize_and_measure(
            visited, "hops", on_rim=frontier_size
        )
        results.append(visited.filter(F.col("hops") >= min_new_depth))
        if not metrics.on_rim:
            return reduce(DataFrame.unionByName, results)
        visited = visited.filter(F.col("hops") >= depth - 1)


def _expand_frontier(
    visited: DataFrame, edges: DataFrame, hot_keys: Mapping[object, float], depth: int
) -> DataFrame:
    """Return ``visited`` extended with the neighbors of the nodes at ``depth``."""
    current = F.struct("node", "hops")
    neighbor = F.struct(F.col("other").alias("node"), F.lit(depth + 1).alias("hops"))
    join_keys = ["node"]
    is_frontier = F.col("hops") == depth
    if hot_keys:
        salt_buckets = salt_buckets_per_key(edges, F.col("node"), hot_keys)
        visited = visited.withColumn(
            "_part", F.explode(F.sequence(F.lit(0), salt_buckets - 1))
        )
        edges = edges.withColumn("_part", F.pmod(F.hash("other"), salt_buckets))
        join_keys.append("_part")
    joined = join_dimension(
        visited, edges, join_keys, "left", salt_by=None, condition=is_frontier
    )
    return (
        joined.select(F.inline(F.array(current, neighbor)), "label")
        .dropna(subset="node")
        .groupBy("node")
        .agg(F.min(F.struct("hops", "label")).alias("_best"))
        .select("node", "_best.*")
    )


def _hash_priority(col_name: str, seed: int) -> Column:
    return F.struct(
        F.xxhash64(F.lit(str(seed)), col_name).alias("hash"),
        F.col(col_name).alias("node"),
    )
