"""Forecast parameters and helpers for selecting and weighting historical readings.

A forecast is a weighted mean of all readings taken strictly before the forecast time. Each
reading gets three Gaussian kernel weights, based on its distance from the target location, the
day-of-year difference, and the time-of-day difference. ``pred_sum`` weights readings by the sum
of the three kernels and ``pred_product`` by their product.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import astuple, dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, explode, lit

from stationlab.functions.dates import (
    parse_hhmmss,
    time_of_day_gap,
    season_gap,
    second_of_day,
)
from stationlab.functions.geo import great_circle_km
from stationlab.functions.kernels import (
    MIN_WEIGHT,
    gaussian_kernel,
    season_kernel,
    weighted_mean,
    zero_below,
)
from stationlab.functions.validity import is_valid_coordinate
from stationlab.lookup import LookupTable
from stationlab.operators.readings import (
    filter_valid_station_readings,
    filter_valid_times,
)

# Hour 24 is midnight at the end of the forecast date.
DEFAULT_FORECAST_HOURS = tuple(range(4, 25, 2))
# Sufficient statistics for a forecast: the count, plus sum(w) and sum(w * v) for both weightings.
TOTAL_COLUMNS = (
    "n_readings",
    "sum_weight",
    "sum_total",
    "product_weight",
    "product_total",
)


@dataclass(frozen=True)
class Bandwidths:
    """Kernel bandwidths: the distance at which each kernel decays to 1/e."""

    km: float = 100.0
    days: float = 25.0
    hours: float = 3.0

    def __post_init__(self) -> None:
        if not all(bandwidth > 0 for bandwidth in astuple(self)):
            raise ValueError(f"Bandwidths must be positive: {self}")


DEFAULT_BANDWIDTHS = Bandwidths()


class Target(NamedTuple):
    """A location and date to forecast."""

    latitude: float
    longitude: float
    target_date: dt.date


def filter_valid_targets(targets: DataFrame) -> DataFrame:
    """Return targets with a non-null date and valid coordinates."""
    is_valid = col("target_date").isNotNull() & is_valid_coordinate(
        "latitude", "longitude"
    )
    return targets.filter(is_valid).select("target_id", *Target._fields)


def validate_hours(hours: Sequence[int]) -> list[int]:
    """Validate the forecast hours and return them sorted and deduplicated."""
    if not hours or not all(0 <= hour <= 24 for hour in hours):
        raise ValueError(f"Forecast hours must lie from 0 to 24: {list(hours)}")
    return sorted(set(hours))


def explode_hours(hours: Sequence[int]) -> Column:
    """Return a generator column that produces one row per forecast hour."""
    return explode(lit(validate_hours(hours)))


def build_distance_lookup(
    positions: DataFrame, latitude: float, longitude: float, bandwidths: Bandwidths
) -> LookupTable:
    """Build a lookup of each station's ``distance_km`` to a location and its weight ``k_dist``."""
    if not (abs(latitude) <= 90 and abs(longitude) <= 180):
        raise ValueError(f"({latitude}, {longitude}) is no place on the globe.")
    distance_km = great_circle_km(
        lit(latitude), lit(longitude), "latitude", "longitude"
    )
    distances = positions.select("station", distance_km.alias("distance_km"))
    weights = distances.withColumn(
        "k_dist", gaussian_kernel("distance_km", bandwidths.km)
    )
    return LookupTable(weights, ["station"])


def kernel_sums(first_kernel: Column, second_kernel: Column) -> list[Column]:
    """Return partial aggregates over two kernels, for groups in which the third is constant."""
    value = col("temperature")
    return [
        count("*").alias("n_readings"),
        F.sum(value).alias("plain_total"),
        F.sum(first_kernel + second_kernel).alias("sum_weight"),
        F.sum((first_kernel + second_kernel) * value).alias("sum_total"),
        F.sum(first_kernel * second_kernel).alias("product_weight"),
        F.sum(first_kernel * second_kernel * value).alias("product_total"),
    ]


def apply_third_kernel(kernel: Column) -> list[Column]:
    """Apply the third kernel to a group's ``kernel_sums`` to produce its ``TOTAL_COLUMNS``."""
    return [
        col("n_readings"),
        (col("sum_weight") + kernel * col("n_readings")).alias("sum_weight"),
        (col("sum_total") + kernel * col("plain_total")).alias("sum_total"),
        (kernel * col("product_weight")).alias("product_weight"),
        (kernel * col("product_total")).alias("product_total"),
    ]


def with_predictions(totals: DataFrame) -> DataFrame:
    """Replace the four sums in ``TOTAL_COLUMNS`` with ``pred_sum`` and ``pred_product``."""
    predictions = {
        "pred_sum": weighted_mean("sum_total", "sum_weight"),
        "pred_product": weighted_mean("product_total", "product_weight"),
    }
    return totals.withColumns(predictions).drop(*TOTAL_COLUMNS[1:])


def get_history_before(readings: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Return valid readings strictly before ``cutoff``, with ``day_gap`` and ``hour_gap`` to it."""
    date, time = cutoff.date(), f"{cutoff:%H:%M:%S}"
    is_earlier_same_day = (col("obs_date") == date) & (col("obs_time") < time)
    is_before_cutoff = (col("obs_date") < date) | is_earlier_same_day
    return (
        filter_valid_times(
            filter_valid_station_readings(readings, "temperature").filter(
                is_before_cutoff
            )
        )
        .withColumn("day_gap", season_gap(datediff(lit(date), "obs_date")))
        .withColumn(
            "hour_gap",
            time_of_day_gap("second", second_of_day(parse_hhmmss(lit(time)))),
        )
    )


def compute_kernel_weights(
    readings: DataFrame,
    positions: DataFrame,
    latitude: float,
    longitude: float,
    forecast_time: dt.datetime,
    bandwidths: Bandwidths = DEFAULT_BANDWIDTHS,
) -> DataFrame:
    """Return each reading used in a forecast, with its three distances and kernel weights."""
    return (
        build_distance_lookup(positions, latitude, longitude, bandwidths)
        .join(get_history_before(readings, forecast_time))
        .withColumns(
            {
                "k_date": season_kernel("day_gap", bandwidths.days),
                "k_time": gaussian_kernel("hour_gap", bandwidths.hours),
            }
        )
        .select(
            "station",
            "obs_date",
            "obs_time",
            "temperature",
            "distance_km",
            "day_gap",
            "hour_gap",
            *(
                zero_below(k, MIN_WEIGHT).alias(k)
                for k in ("k_dist", "k_date", "k_time")
            ),
        )
    )
