"""Coordinates and distances on a spherical Earth. Angles are in degrees."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import asin, cos, radians, sin, sqrt, when

EARTH_RADIUS_KM = 6371.0


def is_valid_coordinate(lat: Column, lon: Column) -> Column:
    """Check whether latitude and longitude are both within range."""
    return lat.between(-90, 90) & lon.between(-180, 180)


def distance_km(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Compute the great-circle distance using the haversine formula."""
    sin_half_dlat = sin(radians(lat_b - lat_a) / 2)
    sin_half_dlon = sin(radians(lon_b - lon_a) / 2)
    haversine = (
        sin_half_dlat**2 + cos(radians(lat_a)) * cos(radians(lat_b)) * sin_half_dlon**2
    )
    # Clamp to 1, which rounding can exceed for antipodal points. `least` would turn null into 1.
    half_chord = when(haversine > 1, 1.0).otherwise(sqrt(haversine))
    return 2 * EARTH_RADIUS_KM * asin(half_chord)


def to_cartesian_km(lat: Column, lon: Column) -> list[Column]:
    """Convert latitude and longitude to Earth-centred x, y and z coordinates."""
    lat, lon = radians(lat), radians(lon)
    xy_radius = EARTH_RADIUS_KM * cos(lat)
    return [xy_radius * cos(lon), xy_radius * sin(lon), EARTH_RADIUS_KM * sin(lat)]
