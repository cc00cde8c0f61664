"""Queries over the cell neighbor graph."""

from pyspark.sql import DataFrame, SparkSession

from celltide.jobs.loads import derive_neighbor_lists
from celltide.plans import neighbors
from celltide.schemas import HISTORY, NEIGHBORS, TOPOLOGY
from celltide.storage.scratch import new_scratch_path
from celltide.storage.warehouse import open_tables


def nearest_neighbor_edges(
    spark: SparkSession, source: str, folder: str | None = None
) -> DataFrame:
    """Find each cell's six nearest neighbors by great-circle distance and export the lists."""
    topology_df = open_tables(spark, source).read(TOPOLOGY)
    return derive_neighbor_lists(
        topology_df, folder or new_scratch_path(spark, "neighbor-export")
    )


def neighbor_list_audit(spark: SparkSession, source: str) -> DataFrame:
    """Report each link's distance and flag duplicates, self-loops, unknown cells and one-way links."""
    tables = open_tables(spark, source)
    return neighbors.audit_links(tables.read(NEIGHBORS), tables.read(TOPOLOGY))


def neighbor_graph_islands(spark: SparkSession, source: str) -> DataFrame:
    """Find the connected components of the neighbor graph, which have no handover path between them."""
    tables = open_tables(spark, source)
    return neighbors.find_cell_components(tables.read(TOPOLOGY), tables.read(NEIGHBORS))


def venue_hop_distance(spark: SparkSession, source: str) -> DataFrame:
    """Find each cell's nearest venue by hop count in the neighbor graph."""
    tables = open_tables(spark, source)
    return neighbors.compute_hops_to_venue(
        tables.read(TOPOLOGY), tables.read(NEIGHBORS)
    )


def congestion_clusters(spark: SparkSession, source: str) -> DataFrame:
    """Find connected components of cells that are saturated in the same 15-minute slot."""
    tables = open_tables(spark, source)
    return neighbors.find_congestion_areas(tables.read(HISTORY), tables.read(NEIGHBORS))


def offload_candidates(spark: SparkSession, source: str) -> DataFrame:
    """Find the best neighbor to offload traffic to for each saturated cell and 15-minute slot."""
    tables = open_tables(spark, source)
    return neighbors.find_offload_candidates(
        tables.read(HISTORY), tables.read(NEIGHBORS)
    )


def neighbor_load_correlation(spark: SparkSession, source: str) -> DataFrame:
    """Correlate each cell's load with each neighbor's load lagged by 15 minutes."""
    tables = open_tables(spark, source)
    return neighbors.compute_lagged_correlation(
        tables.read(HISTORY), tables.read(NEIGHBORS)
    )
