"""Kernel forecast jobs: single-target, multi-target and gridded forecasts, plus backtesting."""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from stationlab.forecasting import evaluation, gaps, history, maps
from stationlab.forecasting.day import DayForecaster
from stationlab.forecasting.history import (
    DEFAULT_FORECAST_HOURS,
    DEFAULT_BANDWIDTHS,
    Bandwidths,
    Target,
)
from stationlab.forecasting.targets import forecast_targets
from stationlab.forecasting.weighing import BANDWIDTH_KEY
from stationlab.operators.register import get_station_positions
from stationlab.operators.sampling import sample_fraction
from stationlab.session import new_scratch_path
from stationlab.sources import files
from stationlab.sources.sinks import (
    fail_if_exists,
    sort_in_single_partition,
    write_text,
)
from stationlab.sources.stored import write_table
from stationlab.sources.tables import DataLocation, load

# Default forecast location, date and timestamp.
DEFAULT_TARGET = Target(
    latitude=58.4274, longitude=14.826, target_date=dt.date(2013, 7, 4)
)
DEFAULT_TARGET_NOON = dt.datetime.combine(DEFAULT_TARGET.target_date, dt.time(12))
# Half-degree steps from 55 to 69 degrees north and from 11 to 24 degrees east.
NETWORK_GRID = maps.Grid(south=55.0, west=11.0, step=0.5, rows=29, columns=27)

log = logging.getLogger(__name__)


def kernel_day_profile(
    spark: SparkSession,
    data: DataLocation,
    output: str | None = None,
    target: Target = DEFAULT_TARGET,
    hours: Sequence[int] = DEFAULT_FORECAST_HOURS,
    bandwidths: Bandwidths = DEFAULT_BANDWIDTHS,
) -> DataFrame:
    """Forecast one day at one location and write it to a text file, sorted by hour descending.

    Readings without station coordinates are excluded. Their count is logged and written to
    ``_UNPLACED_READINGS`` in the output directory.
    """
    readings, positions = _load_readings_and_positions(spark, data)
    output_dir = output or new_scratch_path(spark, "day-forecast")
    fail_if_exists(spark, output_dir)
    forecaster = DayForecaster(positions, target, hours, bandwidths)
    profile, n_missing_position = forecaster.forecast_and_count_unplaced(readings)
    written = write_text(sort_in_single_partition(profile, [desc("hour")]), output_dir)
    log.info("%d readings have no known station position.", n_missing_position)
    files.write_text_atomic(
        spark, f"{output_dir}/_UNPLACED_READINGS", f"{n_missing_position}\n"
    )
    return written


def kernel_weights(
    spark: SparkSession,
    data: DataLocation,
    latitude: float = DEFAULT_TARGET.latitude,
    longitude: float = DEFAULT_TARGET.longitude,
    moment: dt.datetime = DEFAULT_TARGET_NOON,
) -> DataFrame:
    """Return each reading before a forecast with its distance, day and hour gaps, and weights."""
    return history.compute_kernel_weights(
        *_load_readings_and_positions(spark, data), latitude, longitude, moment
    )


def kernel_forecast_targets(
    spark: SparkSession,
    data: DataLocation,
    output: str | None = None,
    hours: Sequence[int] = DEFAULT_FORECAST_HOURS,
    bandwidths: Bandwidths = DEFAULT_BANDWIDTHS,
) -> DataFrame:
    """Forecast the target date of each ``forecast_targets`` row and write the results as a table."""
    forecasts = forecast_targets(
        *_load_readings_and_positions(spark, data),
        _load_targets(spark, data),
        hours,
        bandwidths,
    )
    return write_table(forecasts, output or new_scratch_path(spark, "forecasts"))


def kernel_forecast_sampled(
    spark: SparkSession,
    data: DataLocation,
    target: Target = DEFAULT_TARGET,
    fraction: float = 0.1,
    seed: int = 1,
) -> DataFrame:
    """Preview the day forecast from a reproducible sample of the readings (10% by default)."""
    readings, positions = _load_readings_and_positions(spark, data)
    preview = DayForecaster(positions, target).forecast(
        sample_fraction(readings, fraction, seed)
    )
    return preview.withColumnRenamed("n_readings", "n_sampled")


def kernel_forecast_grid(
    spark: SparkSession,
    data: DataLocation,
    moment: dt.datetime = DEFAULT_TARGET_NOON,
    grid: maps.Grid = NETWORK_GRID,
) -> DataFrame:
    """Forecast each grid point, by default at noon on a half-degree grid covering the network."""
    return maps.forecast_grid(*_load_readings_and_positions(spark, data), moment, grid)


def kernel_forecast_all_stations(
    spark: SparkSession, data: DataLocation, moment: dt.datetime = DEFAULT_TARGET_NOON
) -> DataFrame:
    """Forecast each station's temperature (at noon by default) from the history of all stations."""
    return maps.forecast_stations(*_load_readings_and_positions(spark, data), moment)


def kernel_backtest(
    spark: SparkSession, data: DataLocation, bandwidths: Bandwidths = DEFAULT_BANDWIDTHS
) -> DataFrame:
    """Backtest the sum- and product-kernel forecasts against the nearest reporting station."""
    return evaluation.backtest(
        *_load_readings_and_positions(spark, data),
        _load_targets(spark, data),
        bandwidths=bandwidths,
    )


def kernel_bandwidth_search(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Grid-search the distance, date and time bandwidths by backtest error."""
    scores = evaluation.search_bandwidths(
        *_load_readings_and_positions(spark, data), _load_targets(spark, data)
    )
    return scores.withColumns({name: col(name).cast("int") for name in BANDWIDTH_KEY})


def kernel_fill_missing(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Impute missing temperatures from the same station's readings in the surrounding hours."""
    return gaps.fill_gaps(load(spark, data, "temperature_readings"))


def _load_readings_and_positions(
    spark: SparkSession, data: DataLocation
) -> tuple[DataFrame, DataFrame]:
    positions = get_station_positions(load(spark, data, "stations"))
    return load(spark, data, "temperature_readings"), positions


def _load_targets(spark: SparkSession, data: DataLocation) -> DataFrame:
    return load(spark, data, "forecast_targets")
