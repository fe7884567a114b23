"""Distances and directions on a spherical earth. Coordinates are in degrees."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.columns import ColumnOrName, column

EARTH_RADIUS_KM = 6371.0


def has_coordinates(
    latitude: ColumnOrName = "latitude", longitude: ColumnOrName = "longitude"
) -> Column:
    """Return whether both coordinates are non-null."""
    return column(latitude).isNotNull() & column(longitude).isNotNull()


def great_circle_km(
    latitude: ColumnOrName,
    longitude: ColumnOrName,
    to_latitude: ColumnOrName,
    to_longitude: ColumnOrName,
) -> Column:
    """Return the great-circle distance between two points in kilometers, or null if any coordinate is null.

    The haversine formula gives exactly 0 for identical points, whereas the law of cosines can give NaN.
    """
    sin_half_dlat = F.sin(F.radians(column(to_latitude) - column(latitude)) / 2)
    sin_half_dlon = F.sin(F.radians(column(to_longitude) - column(longitude)) / 2)
    haversine = (
        sin_half_dlat * sin_half_dlat
        + F.cos(F.radians(latitude))
        * F.cos(F.radians(to_latitude))
        * sin_half_dlon
        * sin_half_dlon
    )
    half_chord = F.sqrt(F.abs(haversine))
    return F.asin(F.when(half_chord > 1, 1.0).otherwise(half_chord)) * (
        2 * EARTH_RADIUS_KM
    )


def unit_vector(
    latitude: ColumnOrName, longitude: ColumnOrName
) -> tuple[Column, Column, Column]:
    """Convert a point to Cartesian (x, y, z) coordinates on the unit sphere."""
    lat_rad = F.radians(latitude)
    lon_rad = F.radians(longitude)
    return (
        F.cos(lat_rad) * F.cos(lon_rad),
        F.cos(lat_rad) * F.sin(lon_rad),
        F.sin(lat_rad),
    )
