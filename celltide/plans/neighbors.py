"""Cell neighbor graph: construction, connectivity and load propagation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from celltide.functions.clock import DAY, QUARTER_HOUR
from celltide.functions.geo import great_circle_km
from celltide.functions.numeric import clamp
from celltide.functions.radio import SATURATED_LOAD
from celltide.operators.graph import find_nearest_source, with_component_totals
from celltide.operators.joins import join_dimension
from celltide.operators.layout import with_columns_evaluated_once
from celltide.operators.nearest import nearest_neighbors
from celltide.operators.quality import all_not_null
from celltide.plans.history import SLOT, SLOT_LOAD, slot_loads, slot_start
from celltide.plans.network import VENUE_ID
from celltide.schemas import CELL, NEIGHBOR_CELL_ID
from celltide.storage.scratch import materialize

NEIGHBORS_PER_CELL = 6
LINK_KEY = [CELL, NEIGHBOR_CELL_ID]


def get_valid_links(neighbors: DataFrame) -> DataFrame:
    """Return the distinct directed links, excluding self-loops."""
    return neighbors.filter(F.col(CELL) != F.col(NEIGHBOR_CELL_ID)).distinct()


def find_nearest_cells(
    topology: DataFrame, num_neighbors: int = NEIGHBORS_PER_CELL
) -> DataFrame:
    """Build neighbor lists from the nearest other cells of each cell that has coordinates."""
    nearest = nearest_neighbors(
        topology.withColumnRenamed(CELL, "point"), num_neighbors
    )
    return nearest.toDF(CELL, "neighbor_rank", NEIGHBOR_CELL_ID, "distance_km")


def audit_links(neighbors: DataFrame, topology: DataFrame) -> DataFrame:
    """Report each link's occurrence count, distance and data quality flags."""
    links = neighbors.dropna().groupBy(LINK_KEY).agg(F.count("*").alias("copies"))
    reverse_links = links.toDF(NEIGHBOR_CELL_ID, CELL, "reverse_copies")
    audited = links.join(reverse_links, LINK_KEY, "left")
    coordinates = topology.select(CELL, "latitude", "longitude", F.lit(True))
    for join_key, salt_column, suffix in (
        (CELL, NEIGHBOR_CELL_ID, "a"),
        (NEIGHBOR_CELL_ID, CELL, "b"),
    ):
        endpoint_coordinates = coordinates.toDF(
            join_key, f"lat_{suffix}", f"lon_{suffix}", f"known_{suffix}"
        )
        audited = join_dimension(
            audited, endpoint_coordinates, [join_key], "left", salt_by=salt_column
        )
    return audited.select(
        *LINK_KEY,
        "copies",
        (F.col(CELL) == F.col(NEIGHBOR_CELL_ID)).alias("is_self"),
        (F.isnotnull("known_a") & F.isnotnull("known_b")).alias("is_known"),
        F.isnotnull("reverse_copies").alias("is_mutual"),
        great_circle_km("lat_a", "lon_a", "lat_b", "lon_b").alias("distance_km"),
    )


def find_cell_components(topology: DataFrame, neighbors: DataFrame) -> DataFrame:
    """Assign each cell to its connected component (``island_id``) in the handover graph."""
    cells = with_component_totals(
        topology.select(F.col(CELL).alias("node"), "market"),
        _get_inventory_edges(topology, neighbors),
        island_id=F.min("node"),
        island_cells=F.count("*"),
        island_markets=F.count_distinct("market"),
    )
    return cells.drop("market").withColumnRenamed("node", CELL)


def compute_hops_to_venue(topology: DataFrame, neighbors: DataFrame) -> DataFrame:
    """Return each cell's nearest venue and the hop count to it, or nulls if none is reachable."""
    venue_cells = (
        topology.select(CELL, "special_venue_id").dropna().toDF("node", "label")
    )
    reachable = find_nearest_source(
        venue_cells, _get_inventory_edges(topology, neighbors)
    )
    return topology.select(CELL).join(
        reachable.toDF(CELL, "hops", VENUE_ID), CELL, "left"
    )


def find_congestion_areas(history: DataFrame, neighbors: DataFrame) -> DataFrame:
    """Group the saturated cells of each 15-minute slot into connected components."""
    congested = materialize(_filter_saturated(slot_loads(history)), "congested")
    endpoints = congested.select(CELL, SLOT)
    edges = join_dimension(
        endpoints, get_valid_links(neighbors), [CELL], salt_by=None
    ).join(
        endpoints.toDF(NEIGHBOR_CELL_ID, SLOT), [NEIGHBOR_CELL_ID, SLOT], "left_semi"
    )
    areas = with_component_totals(
        congested.withColumnRenamed(CELL, "node"),
        edges.withColumnsRenamed({CELL: "node", NEIGHBOR_CELL_ID: "other"}),
        [SLOT],
        cluster_id=F.min("node"),
        cluster_size=F.count("*"),
    )
    cell = F.col("node").alias(CELL)
    return areas.select(slot_start(), cell, SLOT_LOAD, "cluster_id", "cluster_size")


def find_offload_candidates(history: DataFrame, neighbors: DataFrame) -> DataFrame:
    """Find the least loaded unsaturated neighbor for each saturated cell and 15-minute slot."""
    loads = slot_loads(history)
    neighbor_load = F.col("neighbor_load")
    has_capacity = neighbor_load < SATURATED_LOAD
    best_neighbor = F.min(
        F.when(has_capacity, F.struct(neighbor_load, NEIGHBOR_CELL_ID))
    )
    return (
        join_dimension(
            _filter_saturated(loads),
            get_valid_links(neighbors),
            [CELL],
            "left",
            salt_by=None,
        )
        .join(
            loads.toDF(NEIGHBOR_CELL_ID, SLOT, "neighbor_load"),
            [NEIGHBOR_CELL_ID, SLOT],
            "left",
        )
        .groupBy(CELL, slot_start(), SLOT_LOAD)
        .agg(
            F.count(neighbor_load).alias("reporting_neighbors"),
            F.count_if(has_capacity).alias("free_neighbors"),
            best_neighbor[NEIGHBOR_CELL_ID].alias("best_neighbor"),
            best_neighbor["neighbor_load"].alias("best_neighbor_load"),
        )
    )


def compute_lagged_correlation(history: DataFrame, neighbors: DataFrame) -> DataFrame:
    """Correlate the cell's load with the neighbor's load 15 minutes earlier, for each link.

    Loads are joined to the links as one array per cell and day rather than one row per slot.
    """
    links = get_valid_links(neighbors)
    loads = slot_loads(history)
    cell_loads = _build_daily_load_arrays(loads).toDF(CELL, "day", "own")
    lagged_loads = _build_daily_load_arrays(
        loads.withColumn(SLOT, F.col(SLOT) + 1)
    ).toDF(NEIGHBOR_CELL_ID, "day", "earlier")
    load_columns = ["own", "earlier"]
    # The built-in ``corr`` fails with a division by zero when either series is constant.
    cell_stddev, neighbor_stddev = (
        F.when(F.min(c) < F.max(c), F.stddev_pop(c)) for c in load_columns
    )
    correlation = F.try_divide(
        F.covar_pop(*load_columns), cell_stddev * neighbor_stddev
    )
    link_correlations = (
        join_dimension(cell_loads, links, [CELL], salt_by=None)
        .join(lagged_loads, [NEIGHBOR_CELL_ID, "day"])
        .select(*LINK_KEY, F.inline(F.arrays_zip(*load_columns)))
        .filter(all_not_null(*load_columns))
        .groupBy(LINK_KEY)
        .agg(
            F.count("*").alias("points"),
            clamp(correlation, -1.0, 1.0).alias("correlation"),
        )
    )
    return links.join(link_correlations, LINK_KEY, "left").fillna({"points": 0})


def _build_daily_load_arrays(loads: DataFrame) -> DataFrame:
    """Collect slot loads into one ordered array per cell and day, with nulls for missing slots."""
    slots_per_day = DAY // QUARTER_HOUR
    entries = F.collect_list(F.struct(F.pmod(SLOT, F.lit(slots_per_day)), SLOT_LOAD))
    daily_loads = loads.groupBy(
        CELL, F.floor(F.col(SLOT) / slots_per_day).alias("day")
    ).agg(F.map_from_entries(entries).alias("known"))
    series = F.transform(
        F.sequence(F.lit(0), F.lit(slots_per_day - 1)),
        lambda slot: F.col("known")[slot],
    )
    return with_columns_evaluated_once(daily_loads, series=series).drop("known")


def _filter_saturated(loads: DataFrame) -> DataFrame:
    return loads.filter(F.col(SLOT_LOAD) >= SATURATED_LOAD)


def _get_inventory_edges(topology: DataFrame, neighbors: DataFrame) -> DataFrame:
    """Return the links whose endpoints are both in the inventory."""
    edges = neighbors.select(LINK_KEY).toDF("node", "other")
    for endpoint in edges.columns:
        edges = edges.join(
            topology.select(F.col(CELL).alias(endpoint)), endpoint, "left_semi"
        )
    return edges
