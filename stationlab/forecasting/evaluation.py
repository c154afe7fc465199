"""Forecast backtesting and grid search over kernel bandwidths."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    date_add,
    desc,
    format_string,
    lit,
    row_number,
    sqrt,
    struct,
)

from stationlab.forecasting.history import (
    DEFAULT_FORECAST_HOURS,
    DEFAULT_BANDWIDTHS,
    Bandwidths,
    explode_hours,
    filter_valid_targets,
)
from stationlab.forecasting.targets import forecast_targets, forecast_bandwidth_grid
from stationlab.forecasting.weighing import BANDWIDTH_KEY, CASE_KEY, BandwidthGrid
from stationlab.functions.geo import great_circle_km
from stationlab.lookup import LookupTable
from stationlab.operators.readings import filter_valid_station_readings
from stationlab.session import create_small_dataframe

SEARCH_GRID = BandwidthGrid(km=(50, 100, 200), days=(10, 25, 50), hours=(1, 3, 6))


def get_nearest_observations(
    readings: DataFrame,
    positions: DataFrame,
    targets: DataFrame,
    hours: Sequence[int] = DEFAULT_FORECAST_HOURS,
) -> DataFrame:
    """Return the nearest reporting ``station`` and its ``observed`` value per target and hour."""
    hour = col("hour")
    join_keys = ["obs_date", "obs_time"]
    cases = (
        filter_valid_targets(targets)
        .withColumn("hour", explode_hours(hours))
        .select(
            *CASE_KEY,
            col("latitude").alias("target_latitude"),
            col("longitude").alias("target_longitude"),
            date_add("target_date", (hour / 24).cast("int")).alias("obs_date"),
            format_string("%02d:00:00", hour % 24).alias("obs_time"),
        )
    )
    case_lookup = LookupTable(cases, join_keys)
    # Push the cases' date range down to the scan so it skips the rest of the archive.
    min_date, max_date = map(
        lit, case_lookup.table.agg(F.min("obs_date"), F.max("obs_date")).first()
    )
    readings_in_range = filter_valid_station_readings(readings, "temperature").filter(
        col("obs_date").between(min_date, max_date)
    )
    observations = (
        case_lookup.join(readings_in_range)
        .groupBy(*CASE_KEY, "target_latitude", "target_longitude", "station")
        .agg(avg("temperature").alias("observed"))
    )
    distance_km = great_circle_km(
        "target_latitude", "target_longitude", "latitude", "longitude"
    )
    return (
        observations.join(positions, "station")
        .groupBy(CASE_KEY)
        .agg(F.min(struct(distance_km, "station", "observed")).alias("nearest"))
        .select(*CASE_KEY, "nearest.station", "nearest.observed")
    )


def backtest(
    readings: DataFrame,
    positions: DataFrame,
    targets: DataFrame,
    hours: Sequence[int] = DEFAULT_FORECAST_HOURS,
    bandwidths: Bandwidths = DEFAULT_BANDWIDTHS,
) -> DataFrame:
    """Join both forecasts to the nearest observations and add errors (predicted - observed)."""
    forecasts = forecast_targets(readings, positions, targets, hours, bandwidths).drop(
        "n_readings"
    )
    return (
        get_nearest_observations(readings, positions, targets, hours)
        .join(forecasts, CASE_KEY)
        .withColumn("error_sum", col("pred_sum") - col("observed"))
        .withColumn("error_product", col("pred_product") - col("observed"))
    )


def search_bandwidths(
    readings: DataFrame,
    positions: DataFrame,
    targets: DataFrame,
    grid: BandwidthGrid = SEARCH_GRID,
    hours: Sequence[int] = DEFAULT_FORECAST_HOURS,
) -> DataFrame:
    """Compute the backtest error of ``pred_product`` for every combination of bandwidths.

    ``best`` flags the combination that forecasts the most cases, breaking ties by lowest ``rmse``.
    """
    forecasts = forecast_bandwidth_grid(readings, positions, targets, grid, hours)
    errors = forecasts.join(
        get_nearest_observations(readings, positions, targets, hours), CASE_KEY
    ).select(*BANDWIDTH_KEY, (col("pred_product") - col("observed")).alias("error"))
    schema = "h_distance double, h_date double, h_time double"
    combinations = create_small_dataframe(readings.sparkSession, product(*grid), schema)
    # An unpartitioned window is safe here: aggregation leaves only one row per combination.
    rank_window = Window.orderBy(desc("n_cases"), "rmse", *BANDWIDTH_KEY)
    return (
        errors.unionByName(combinations, allowMissingColumns=True)
        .groupBy(BANDWIDTH_KEY)
        .agg(
            count("error").alias("n_cases"),
            avg(F.abs("error")).alias("mae"),
            sqrt(avg(F.pow("error", 2))).alias("rmse"),
        )
        .withColumn("best", row_number().over(rank_window) == 1)
    )
