"""Distances on a spherical Earth."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from celltide.functions.numeric import clamp

EARTH_RADIUS_KM = 6371.0


def great_circle_km(lat_a: str, lon_a: str, lat_b: str, lon_b: str) -> Column:
    """Return the haversine distance between two points in degrees; null if any input is null."""
    sin_half_dlat = F.sin(F.radians(F.col(lat_b) - F.col(lat_a)) / 2)
    sin_half_dlon = F.sin(F.radians(F.col(lon_b) - F.col(lon_a)) / 2)
    haversine = (
        sin_half_dlat**2
        + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * sin_half_dlon**2
    )
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(clamp(haversine, 0.0, 1.0)))


def unit_vector(latitude: str, longitude: str) -> dict[str, Column]:
    """Convert a position to a 3D unit vector, avoiding edge cases at the poles and antimeridian."""
    lat = F.radians(latitude)
    lon = F.radians(longitude)
    return {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
