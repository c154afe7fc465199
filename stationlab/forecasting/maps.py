"""Forecasts for many locations at a single timestamp.

For a fixed timestamp, only the distance kernel depends on the location. Readings are therefore
pre-aggregated to one row per station before being combined with the locations.
"""

from __future__ import annotations

import datetime as dt
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    ceil,
    col,
    degrees,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sqrt,
    when,
    xxhash64,
)

from stationlab.forecasting.history import (
    DEFAULT_BANDWIDTHS,
    TOTAL_COLUMNS,
    Bandwidths,
    get_history_before,
    kernel_sums,
    with_predictions,
    apply_third_kernel,
)
from stationlab.functions.geo import (
    EARTH_RADIUS_KM,
    cos_degrees,
    great_circle_km,
    haversine,
)
from stationlab.functions.kernels import gaussian_kernel, season_kernel, weighted_mean
from stationlab.lookup import LookupTable
from stationlab.session import get_shuffle_partitions

# Smoothing lattice spacing and per-station cutoff radius, in units of the distance bandwidth.
# They reproduce the kernel to 0.1% (1% next to a pole) out to seven bandwidths, where it is 5e-22.
LATTICE_SPACING = 0.4
LATTICE_RADIUS = 5.0


@dataclass(frozen=True)
class Grid:
    """A grid with ``step``-degree spacing, indexed by row and column from the southwest corner."""

    south: float
    west: float
    step: float
    rows: int
    columns: int

    def describe(self, node: Column) -> dict[str, Column]:
        """Return a point's row, column and coordinates from its row-major index."""
        row = (node / self.columns).cast("int")
        column = (node % self.columns).cast("int")
        return {
            "grid_row": row,
            "grid_col": column,
            "latitude": self.south + row * float(self.step),
            "longitude": self.west + column * float(self.step),
        }


def compute_station_totals(
    readings: DataFrame,
    positions: DataFrame,
    forecast_time: dt.datetime,
    bandwidths: Bandwidths,
) -> DataFrame:
    """Aggregate history using season and time-of-day kernels, per station with a known position."""
    k_date = season_kernel("day_gap", bandwidths.days)
    k_time = gaussian_kernel("hour_gap", bandwidths.hours)
    totals = (
        get_history_before(readings, forecast_time)
        .groupBy("station")
        .agg(*kernel_sums(k_date, k_time))
    )
    return totals.join(positions, "station")


def forecast_grid(
    readings: DataFrame,
    positions: DataFrame,
    forecast_time: dt.datetime,
    grid: Grid,
    bandwidths: Bandwidths = DEFAULT_BANDWIDTHS,
) -> DataFrame:
    """Compute both exact forecasts per grid point. Each task sums its stations into one grid."""
    spark = readings.sparkSession
    num_points = grid.rows * grid.columns
    point = grid.describe(col("node"))
    distance_km = great_circle_km(
        point["latitude"], point["longitude"], "latitude", "longitude"
    )
    contributions = (
        _repartition_stations(
            compute_station_totals(readings, positions, forecast_time, bandwidths)
        )
        .withColumn("node", explode(sequence(lit(0), lit(num_points - 1))))
        .withColumn("k_dist", gaussian_kernel(distance_km, bandwidths.km))
        .select("node", *apply_third_kernel(col("k_dist")))
    )
    totals = (
        contributions.unionByName(
            spark.range(num_points).toDF("node"), allowMissingColumns=True
        )
        .groupBy("node")
        .agg(*(F.sum(name).alias(name) for name in TOTAL_COLUMNS))
    )
    return (
        with_predictions(totals)
        .withColumns(point)
        .select(*point, "pred_sum", "pred_product")
    )


def forecast_stations(
    readings: DataFrame,
    positions: DataFrame,
    forecast_time: dt.datetime,
    bandwidths: Bandwidths = DEFAULT_BANDWIDTHS,
) -> DataFrame:
    """Approximate ``pred_product`` at every station from all stations, in O(stations) time.

    A Gaussian kernel is the convolution of two narrower ones, so each station scatters its totals
    to nearby nodes of a fixed lattice with one narrow kernel, then gathers the node sums with the
    other. This avoids a station self-join regardless of station density. All terms are positive,
    so the error is relative: a weak, distant signal is as accurate as a nearby one.
    """
    scatter_weight = col("kernel") * col("area")
    node_totals = (
        _explode_lattice_nodes(
            compute_station_totals(readings, positions, forecast_time, bandwidths),
            bandwidths.km,
        )
        .groupBy("ring", "slot")
        .agg(
            F.sum(scatter_weight * col("product_weight")).alias("weight"),
            F.sum(scatter_weight * col("product_total")).alias("total"),
        )
    )
    station_nodes = _explode_lattice_nodes(positions, bandwidths.km)
    gathered = LookupTable(node_totals, ["ring", "slot"]).join(station_nodes, "left")
    total, weight = (F.sum(col("kernel") * col(name)) for name in ("total", "weight"))
    return gathered.groupBy("station").agg(
        weighted_mean(total, weight).alias("pred_product")
    )


def _repartition_stations(stations: DataFrame) -> DataFrame:
    """Repartition the small station table so the following explode runs at full parallelism."""
    return stations.repartition(
        get_shuffle_partitions(stations.sparkSession), xxhash64("station")
    )


def _explode_lattice_nodes(stations: DataFrame, bandwidth: float) -> DataFrame:
    """Explode each station into its nearby lattice nodes, with ``kernel`` and relative ``area``.

    The lattice consists of evenly spaced latitude rings, each with evenly spaced longitude slots.
    """
    max_ring = math.ceil(math.pi * EARTH_RADIUS_KM / (LATTICE_SPACING * bandwidth))
    step = 180 / max_ring
    radius_deg = min(math.degrees(LATTICE_RADIUS * bandwidth / EARTH_RADIUS_KM), 180.0)
    latitude = col("latitude")
    longitude = col("longitude")
    ring = col("ring")
    slots = col("slots")
    ring_latitude = col("ring") * step - 90

    first_ring = greatest(ceil((latitude + 90 - radius_deg) / step), lit(0))
    last_ring = least(floor((latitude + 90 + radius_deg) / step), lit(max_ring))
    station_rings = (
        _repartition_stations(stations)
        .withColumn("ring", explode(sequence(first_ring, last_ring)))
        .withColumn(
            "slots", greatest(ceil(2 * max_ring * cos_degrees(ring_latitude)), lit(1))
        )
    )

    # Solve the haversine formula for longitude to get the arc of each ring within the radius.
    lon_haversine = (
        haversine(lit(radius_deg)) - haversine(ring_latitude - latitude)
    ) / F.abs(cos_degrees(latitude) * cos_degrees(ring_latitude))
    half_arc = degrees(2 * asin(sqrt(least(F.abs(lon_haversine), lit(1.0)))))
    first_slot = floor((longitude - half_arc) / 360 * slots)
    last_slot = least(
        floor((longitude + half_arc) / 360 * slots), first_slot + slots - 1
    )
    # Trapezoidal rule weights, with the standard endpoint correction for each polar cap.
    pole_area = when(ring.isin(0, max_ring), math.radians(step) / 12)
    distance_km = great_circle_km(
        latitude, longitude, ring_latitude, col("slot") * 360 / slots
    )
    return (
        station_rings.withColumn(
            "area", pole_area.otherwise(cos_degrees(ring_latitude) / slots)
        )
        .withColumn("slot", explode(sequence(first_slot, last_slot)))
        .withColumn("slot", pmod("slot", slots))
        .withColumn("kernel", gaussian_kernel(distance_km, bandwidth / math.sqrt(2)))
    )
