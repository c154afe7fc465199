"""Column validation helpers. Each check returns null or false on bad input and never raises."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import array_contains, array_max, size, when

from stationlab.functions import ColumnLike, as_column


def is_full_match(text: ColumnLike, pattern: str) -> Column:
    """Check that the entire string, including any trailing newline, matches ``pattern``."""
    return as_column(text).rlike(rf"\A(?:{pattern})\z")


def is_finite(value: ColumnLike) -> Column:
    """Check that a value is not null, NaN or infinite.

    Spark orders NaN above infinity, so two comparisons suffice.
    """
    value = as_column(value)
    return (value > -math.inf) & (value < math.inf)


def finite_or_null(value: ColumnLike) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(value), as_column(value))


def is_valid_coordinate(latitude: ColumnLike, longitude: ColumnLike) -> Column:
    """Check that latitude is in [-90, 90] degrees and longitude is in [-180, 180]."""
    return as_column(latitude).between(-90, 90) & as_column(longitude).between(
        -180, 180
    )


def all_finite(vector: ColumnLike) -> Column:
    """Check that an array is non-empty and contains only finite numbers.

    Null elements are caught by ``array_contains``, which then returns null instead of false.
    """
    return ~array_contains(vector, -math.inf) & (array_max(vector) < math.inf)


def is_valid_vector(vector: ColumnLike, width: int) -> Column:
    """Check that a vector has exactly ``width`` elements, all finite."""
    return (size(vector) == width) & all_finite(vector)
