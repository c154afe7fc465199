"""Station network jobs: the station register, spatial queries and data quality checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stationlab.forecasting.history import filter_valid_targets
from stationlab.neighbors import stations as geometry
from stationlab.operators import quality, register
from stationlab.session import new_scratch_path
from stationlab.sources.stored import write_table
from stationlab.sources.tables import DataLocation, load


def load_station_register(
    spark: SparkSession, data: DataLocation, output: str | None = None
) -> DataFrame:
    """Write the register as a lookup table with one current row per station."""
    current_register = register.get_current_register(load(spark, data, "stations"))
    return write_table(current_register, output or new_scratch_path(spark, "register"))


def readings_with_coordinates(
    spark: SparkSession, data: DataLocation, strict: bool = False
) -> DataFrame:
    """Join temperature readings to station coordinates; ``strict`` fails on unknown stations."""
    readings = load(spark, data, "temperature_readings")
    return register.with_coordinates(readings, load(spark, data, "stations"), strict)


def nearest_stations(spark: SparkSession, data: DataLocation, k: int = 5) -> DataFrame:
    """Find each station's ``k`` nearest neighbors by great-circle distance."""
    return geometry.find_nearest_stations(_load_positions(spark, data), k)


def stations_near_targets(
    spark: SparkSession, data: DataLocation, km: float = 100.0
) -> DataFrame:
    """Find the stations within ``km`` of each forecast target and count their earlier readings."""
    readings = load(spark, data, "temperature_readings")
    targets = filter_valid_targets(load(spark, data, "forecast_targets"))
    return geometry.get_history_near_targets(
        readings, _load_positions(spark, data), targets, km
    )


def neighbor_consistency(
    spark: SparkSession,
    data: DataLocation,
    k: int = 10,
    km: float = 300.0,
    tolerance: float = 5.0,
) -> DataFrame:
    """Flag station-days whose temperature deviates from the nearest stations on the same day."""
    neighbors = nearest_stations(spark, data, k).filter(col("distance_km") <= km)
    readings = load(spark, data, "temperature_readings")
    return quality.compare_with_neighbors(readings, neighbors, tolerance=tolerance)


def station_data_audit(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Report invalid rows, duplicates, conflicts and the longest gap per feed and station."""
    stations = load(spark, data, "stations")
    temperature_audit, precipitation_audit = (
        quality.audit_feed(load(spark, data, f"{feed}_readings"), feed, stations)
        for feed in ("temperature", "precipitation")
    )
    return temperature_audit.unionByName(precipitation_audit)


def _load_positions(spark: SparkSession, data: DataLocation) -> DataFrame:
    return register.get_station_positions(load(spark, data, "stations"))
