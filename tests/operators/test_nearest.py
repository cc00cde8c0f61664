import math
import random

import pytest

from celltide.operators.nearest import nearest_neighbors
from tests.support import make_df, collect_sorted

SCHEMA = "point string, latitude double, longitude double"


def haversine_km(a, b):
    sin_half_dlat, sin_half_dlon = (
        math.sin(math.radians(end - start) / 2) for start, end in zip(a, b, strict=True)
    )
    cos_lat_product = math.cos(math.radians(a[0])) * math.cos(math.radians(b[0]))
    return (
        2
        * 6371
        * math.asin(math.sqrt(sin_half_dlat**2 + cos_lat_product * sin_half_dlon**2))
    )


def test_knn_is_exact_in_dense_and_sparse_regions_and_across_antimeridian(spark):
    rng = random.Random(7)
    coords = [
        (47.6 + rng.gauss(0, 0.01), -122.3 + rng.gauss(0, 0.01)) for _ in range(120)
    ]
    coords += [(rng.uniform(-17, -16), rng.choice([-1, 1]) * 179.99) for _ in range(12)]
    coords += [(rng.uniform(-80, 80), rng.uniform(-180, 180)) for _ in range(15)]
    coords += [(0.0, 0.0)] * 40 + [(89.9, 10.0), (89.9, -170.0)]
    coords_by_name = {f"p{i:03d}": coord for i, coord in enumerate(coords)}
    rows = [(name, *coord) for name, coord in coords_by_name.items()] + [
        ("lost", None, 5.0)
    ]

    expected = []
    for name, coord in coords_by_name.items():
        candidates = sorted(
            (haversine_km(coord, other), n)
            for n, other in coords_by_name.items()
            if n != name
        )
        for rank, (distance, neighbor) in enumerate(candidates[:6], 1):
            expected.append((name, rank, neighbor, pytest.approx(distance)))
    assert (
        collect_sorted(
            nearest_neighbors(make_df(spark, SCHEMA, rows), 6, leaf_points=16)
        )
        == expected
    )


def test_returns_all_neighbors_when_fewer_than_k_exist(spark):
    points = make_df(spark, SCHEMA, [("a", 0.0, 0.0), ("b", 0.0, 180.0)])
    assert collect_sorted(nearest_neighbors(points, 6), "point", "neighbor") == [
        ("a", "b"),
        ("b", "a"),
    ]
