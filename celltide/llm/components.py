"""Connected components of the sparse graphs produced by similarity joins."""

import math
from collections.abc import Iterator
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from celltide.llm.arrays import batch_by_size, splitmix64
from celltide.llm.frames import store, materialize_with_metrics
from celltide.operators.joins import join_dimension


def connected_components(
    edges_df: DataFrame, edges_per_task: int = 500_000
) -> DataFrame:
    """Return ``node`` and ``component`` for each node of an integer (``node``, ``other``) edge list.

    Nodes that have only self-loops are omitted. Each component is labeled with the id of one of its
    nodes.

    Each iteration ranks the nodes pseudorandomly. Every task finds the components of its partition
    of the edges, and each node is contracted into the lowest-ranked node that any task connects it
    to. That node ranks no higher than any of its neighbors, so the graph shrinks geometrically
    regardless of its shape.
    """
    root_mappings = []
    for iteration in count():
        simple_edges_df = (
            edges_df.select("node", "other")
            .filter(F.col("node") != F.col("other"))
            .distinct()
        )
        edges_df, metrics = materialize_with_metrics(
            simple_edges_df, "edges", edges=F.count("*")
        )
        if not metrics.edges:
            break
        coalesced_df = edges_df.coalesce(math.ceil(metrics.edges / edges_per_task))
        roots_df = _find_local_roots(coalesced_df, iteration, edges_per_task)
        min_rank_root = F.min_by("root", "rank").alias("component")
        root_mappings.append(
            store(roots_df.groupBy("node").agg(min_rank_root), "merges")
        )
        # Each pass relabels one endpoint and swaps the two, so two passes relabel both.
        for _ in range(2):
            edges_df = join_dimension(
                edges_df, root_mappings[-1], ["node"], salt_by="other"
            ).select(F.col("other").alias("node"), F.col("component").alias("other"))
    return (
        reduce(_compose_root_mappings, reversed(root_mappings))
        if root_mappings
        else edges_df.toDF("node", "component")
    )


def _compose_root_mappings(later: DataFrame, earlier: DataFrame) -> DataFrame:
    next_roots_df = later.toDF("component", "onward")
    joined_df = join_dimension(
        earlier, next_roots_df, ["component"], "left", salt_by="node"
    )
    final_component = F.coalesce("onward", "component").alias("component")
    return store(joined_df.select("node", final_component), "components")


def _find_local_roots(edges_df: DataFrame, seed: int, edges_per_task: int) -> DataFrame:
    def find_partition_roots(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch_group in batch_by_size(batches, len, edges_per_task):
            edge_table = pa.Table.from_batches(batch_group)
            endpoints = np.concatenate([edge_table["node"], edge_table["other"]])
            hashes = splitmix64(splitmix64(endpoints.view(np.uint64)) + seed).view(
                np.int64
            )
            ranks, first_indices, node_indices = np.unique(
                hashes, return_index=True, return_inverse=True
            )
            nodes = endpoints[first_indices]
            roots = _union_find_roots(len(ranks), *np.split(node_indices, 2))
            yield pa.record_batch(
                {"node": nodes, "root": nodes[roots], "rank": ranks[roots]}
            )

    return edges_df.mapInArrow(find_partition_roots, "node long, root long, rank long")


def _union_find_roots(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Run vectorized union-find: link each root to its lowest neighbor, then compress all paths."""
    parent = np.arange(num_nodes)
    while (is_unmerged := left != right).any():
        left = left[is_unmerged]
        right = right[is_unmerged]
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        left, right = parent[left], parent[right]
    return parent
