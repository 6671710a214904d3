"""Geospatial functions using a spherical Earth model."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asin, col, cos, least, lit, radians, sin, sqrt

EARTH_RADIUS_KM = 6371.0


def has_valid_coordinates() -> Column:
    """Return whether a row's ``lat`` and ``lon`` are within their valid ranges."""
    return col("lat").between(-90, 90) & col("lon").between(-180, 180)


def distance_km(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Compute the great-circle distance using the haversine formula."""

    def haversine(degrees: Column) -> Column:
        return F.pow(sin(radians(degrees) / 2), 2)

    cos_lat_product = cos(radians(lat_a)) * cos(radians(lat_b))
    hav_central_angle = haversine(lat_b - lat_a) + cos_lat_product * haversine(
        lon_b - lon_a
    )
    return 2 * EARTH_RADIUS_KM * asin(sqrt(least(hav_central_angle, lit(1.0))))


def cartesian_km(lat: Column, lon: Column) -> dict[str, Column]:
    """Return Earth-centred ``x``, ``y`` and ``z``, continuous at the poles and antimeridian."""
    axis_distance = EARTH_RADIUS_KM * cos(radians(lat))
    return {
        "x": axis_distance * cos(radians(lon)),
        "y": axis_distance * sin(radians(lon)),
        "z": EARTH_RADIUS_KM * sin(radians(lat)),
    }


def chord_km(arc_km: float) -> float:
    """Return the chord length of a great-circle arc."""
    return 2 * EARTH_RADIUS_KM * math.sin(arc_km / (2 * EARTH_RADIUS_KM))
