"""Exact k-nearest-neighbor search on the sphere, without a cross join.

Points are indexed in a hierarchical voxel grid around the unit sphere. Each distinct location
descends the hierarchy, one join per level, and prunes the voxels that cannot contain any of its
nearest neighbors. This bounds the number of candidates in both dense and sparse regions.
"""

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from celltide.functions.geo import great_circle_km, unit_vector
from celltide.operators.joins import join_dimension
from celltide.operators.ranking import top_n_per_key
from celltide.operators.skew import get_shuffle_partitions
from celltide.storage.scratch import materialize, materialize_and_measure

MAX_LEAF_POINTS = 64
_SPLITS_PER_AXIS = 8
_MAX_DEPTH = 14  # Voxels at this depth are a few micrometers wide.
_EPSILON = 1e-12  # Floating-point tolerance, so that ties are never pruned.
_AXES = ("x", "y", "z")
_COORDINATE_COLUMNS = ["latitude", "longitude"]


def nearest_neighbors(
    points: DataFrame, k: int, leaf_points: int = MAX_LEAF_POINTS
) -> DataFrame:
    """Return the ``k`` nearest neighbors per ``point`` as ``rank``, ``neighbor``, ``distance_km``.

    ``points`` has a unique ``point`` column plus ``latitude`` and ``longitude``; rows with a null
    coordinate are dropped. Ties go to the smaller neighbor ID.
    """
    points = points.select("point", *_COORDINATE_COLUMNS).dropna()
    # Allow one extra result per location for the query point itself. Co-located points always tie
    # on distance, so only the first k + 1 at each location can appear in any result.
    limit = k + 1
    targets = top_n_per_key(points, _COORDINATE_COLUMNS, ["point"], limit, "_nth")
    targets = materialize(
        targets.withColumns(unit_vector(*_COORDINATE_COLUMNS)), "targets"
    )
    voxels, metrics = materialize_and_measure(
        _summarize_voxels(targets),
        "cubes",
        level=F.max(F.when(F.col("_points") > leaf_points, F.col("_level"))),
    )
    leaf_level = min((metrics.level or 0) + 1, _MAX_DEPTH)

    queries = targets.filter(F.col("_nth") == 1).select(
        *_COORDINATE_COLUMNS, *_AXES, _voxel_id(0).alias("_cube")
    )
    # The queries start small but fan out in the joins, which adaptive query execution cannot predict.
    queries = queries.repartition(get_shuffle_partitions(queries), *_COORDINATE_COLUMNS)
    for level in range(1, leaf_level + 1):
        queries = _expand_candidate_voxels(
            queries, voxels.filter(F.col("_level") == level), limit
        )
    leaves = targets.select(
        _voxel_id(leaf_level).alias("_cube"),
        F.col("point").alias("neighbor"),
        F.col("latitude").alias("_latitude"),
        F.col("longitude").alias("_longitude"),
    )
    distance = great_circle_km(*_COORDINATE_COLUMNS, "_latitude", "_longitude")
    candidates = join_dimension(queries, leaves, ["_cube"], salt_by="x").select(
        *_COORDINATE_COLUMNS, "neighbor", distance.alias("distance_km")
    )
    nearest_first = ["distance_km", "neighbor"]
    top_candidates = top_n_per_key(
        candidates, _COORDINATE_COLUMNS, nearest_first, limit, "_nth"
    )
    neighbors = points.join(top_candidates, _COORDINATE_COLUMNS).filter(
        F.col("point") != F.col("neighbor")
    )
    ranked = top_n_per_key(neighbors, ["point"], nearest_first, k, "rank")
    return ranked.select("point", "rank", "neighbor", "distance_km")


def _voxel_id(level: int | str) -> Column:
    """Return a point's voxel ID at ``level``. Level 0 is one voxel just larger than the sphere."""
    cells_per_axis = f"pow({_SPLITS_PER_AXIS}, {level})"
    indices = ", ".join(
        f"floor(({axis} + 1.0625) / 2.125 * {cells_per_axis}) AS {axis}"
        for axis in _AXES
    )
    return F.expr(f"struct({indices})")


def _summarize_voxels(targets: DataFrame) -> DataFrame:
    """Compute the point count and bounding box of every non-empty voxel at every level."""
    levels = F.explode(F.sequence(F.lit(1), F.lit(_MAX_DEPTH)))
    return (
        targets.withColumn("_level", levels)
        .groupBy(
            "_level",
            _voxel_id("_level - 1").alias("_cube"),
            _voxel_id("_level").alias("_child"),
        )
        .agg(
            F.count("*").alias("_points"),
            *(F.min(axis).alias(f"low_{axis}") for axis in _AXES),
            *(F.max(axis).alias(f"high_{axis}") for axis in _AXES),
        )
    )


def _expand_candidate_voxels(
    queries: DataFrame, children: DataFrame, k: int
) -> DataFrame:
    """Replace each query's voxels with the children that may contain its ``k`` nearest points."""

    def euclidean_norm(template: str) -> Column:
        return F.sqrt(
            reduce(add, (F.expr(template.format(a=axis)) ** 2 for axis in _AXES))
        )

    with_bounds = join_dimension(queries, children, ["_cube"], salt_by="x").withColumns(
        {
            "_nearest": euclidean_norm("greatest(low_{a} - {a}, {a} - high_{a}, 0)"),
            "_farthest": euclidean_norm("greatest({a} - low_{a}, high_{a} - {a})"),
        }
    )
    window = Window.partitionBy(_COORDINATE_COLUMNS)
    with_counts = with_bounds.withColumn(
        "_within", F.sum("_points").over(window.orderBy("_farthest"))
    )
    radius = F.min(F.when(F.col("_within") >= k, F.col("_farthest"))).over(window)
    return (
        with_counts.withColumn("_radius", radius)
        .filter(
            F.isnull("_radius") | (F.col("_nearest") <= F.col("_radius") + _EPSILON)
        )
        .select(*_COORDINATE_COLUMNS, *_AXES, F.col("_child").alias("_cube"))
    )
