"""Gaussian kernels and kernel-weighted means."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import exp, get, try_divide, when

from stationlab.functions import ColumnLike, as_column
from stationlab.functions.dates import MAX_SEASON_GAP
from stationlab.functions.vectors import vector_literal

# Below this, doubles approach underflow and lose precision, making weight ratios unreliable.
MIN_WEIGHT = 1e-300


def gaussian_kernel(distance: ColumnLike, bandwidth: Column | float) -> Column:
    """Return ``exp(-(distance / bandwidth)^2)``: 1 at zero distance, 0.37 at one bandwidth."""
    return exp(-F.pow(as_column(distance) / bandwidth, 2))


def season_kernel(day_gap: ColumnLike, bandwidth: float) -> Column:
    """Look up the ``gaussian_kernel`` weight of a season gap, precomputed for all 183 values."""
    weights = [math.exp(-((gap / bandwidth) ** 2)) for gap in range(MAX_SEASON_GAP + 1)]
    return get(vector_literal(weights), as_column(day_gap))


def zero_below(value: ColumnLike, threshold: float) -> Column:
    """Replace values below ``threshold`` with 0."""
    value = as_column(value)
    return when(value < threshold, 0.0).otherwise(value)


def weighted_mean(weighted_sum: ColumnLike, total_weight: ColumnLike) -> Column:
    """Return ``weighted_sum / total_weight``, or null if the weight is below ``MIN_WEIGHT``."""
    total_weight = as_column(total_weight)
    return when(total_weight >= MIN_WEIGHT, try_divide(weighted_sum, total_weight))
