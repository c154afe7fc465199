"""Geometry on a spherical Earth. Coordinates are in degrees and must not be null."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asin, cos, least, lit, radians, sin, sqrt

from stationlab.functions import ColumnLike, as_column

EARTH_RADIUS_KM = 6367.0


def haversine(degrees: Column) -> Column:
    """Return the squared sine of half an angle."""
    return F.pow(sin(radians(degrees) / 2), 2)


def cos_degrees(degrees: ColumnLike) -> Column:
    """Return the cosine of an angle given in degrees."""
    return cos(radians(degrees))


def great_circle_km(
    latitude: ColumnLike,
    longitude: ColumnLike,
    other_latitude: ColumnLike,
    other_longitude: ColumnLike,
) -> Column:
    """Return the great-circle distance between two points in km, using the haversine formula."""
    dlat = as_column(other_latitude) - as_column(latitude)
    dlon = as_column(other_longitude) - as_column(longitude)
    hav = haversine(dlat) + cos_degrees(latitude) * cos_degrees(
        other_latitude
    ) * haversine(dlon)
    return 2 * EARTH_RADIUS_KM * asin(sqrt(least(hav, lit(1.0))))


def unit_vector(latitude: ColumnLike, longitude: ColumnLike) -> list[Column]:
    """Convert to x, y, z on the unit sphere, avoiding edge cases at the poles and date line."""
    return [
        cos_degrees(latitude) * cos_degrees(longitude),
        cos_degrees(latitude) * sin(radians(longitude)),
        sin(radians(latitude)),
    ]


def unit_chord_length(distance_km: float) -> float:
    """Convert a great-circle distance to the corresponding chord length on the unit sphere."""
    return 2 * math.sin(min(distance_km / EARTH_RADIUS_KM, math.pi) / 2)
