"""Distances and spatial grid coordinates on a spherical earth. Arguments name columns with values in degrees."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000


def distance_m(
    latitude: str, longitude: str, other_latitude: str, other_longitude: str
) -> Column:
    """Return the great-circle distance in metres between two positions, using the haversine formula."""
    lat_term = f"sin(radians({other_latitude} - {latitude}) / 2)"
    lon_term = f"sin(radians({other_longitude} - {longitude}) / 2)"
    haversine = f"pow({lat_term}, 2) + cos(radians({latitude})) * cos(radians({other_latitude})) * pow({lon_term}, 2)"
    return F.expr(f"2 * {EARTH_RADIUS_M} * asin(sqrt(least({haversine}, 1D)))")


def to_cartesian(latitude: str, longitude: str) -> dict[str, Column]:
    """Return earth-centred coordinates in metres. A grid over these is continuous at the poles and the antimeridian."""
    parallel_radius = f"{EARTH_RADIUS_M} * cos(radians({latitude}))"
    return {
        "x": F.expr(f"{parallel_radius} * cos(radians({longitude}))"),
        "y": F.expr(f"{parallel_radius} * sin(radians({longitude}))"),
        "z": F.expr(f"{EARTH_RADIUS_M} * sin(radians({latitude}))"),
    }
