"""Hourly forecasts for one location and date, computed in a single scan of the readings.

Only the time-of-day kernel and the cutoff depend on the forecast hour, so readings are
pre-aggregated by time of day. Only those partial aggregates (at most two rows per second of the
day) are exploded by forecast hour.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, lit, when

from stationlab.forecasting.history import (
    DEFAULT_FORECAST_HOURS,
    DEFAULT_BANDWIDTHS,
    TOTAL_COLUMNS,
    Bandwidths,
    Target,
    build_distance_lookup,
    explode_hours,
    kernel_sums,
    with_predictions,
    apply_third_kernel,
)
from stationlab.functions.dates import SECONDS_PER_HOUR, time_of_day_gap, season_gap
from stationlab.functions.kernels import gaussian_kernel, season_kernel
from stationlab.functions.validity import is_finite
from stationlab.operators.readings import (
    filter_valid_station_readings,
    filter_valid_times,
)
from stationlab.session import checkpoint_and_measure


class DayForecaster:
    """Forecasts one target from a table of readings, or incrementally from micro-batches."""

    def __init__(
        self,
        positions: DataFrame,
        target: Target,
        hours: Sequence[int] = DEFAULT_FORECAST_HOURS,
        bandwidths: Bandwidths = DEFAULT_BANDWIDTHS,
    ) -> None:
        self._each_hour = explode_hours(hours)
        self._date = target.target_date
        self._bandwidths = bandwidths
        self._stations = build_distance_lookup(
            positions, target.latitude, target.longitude, bandwidths
        )

    def forecast(self, readings: DataFrame) -> DataFrame:
        """Return ``n_readings``, ``pred_sum`` and ``pred_product`` for each ``hour``."""
        return with_predictions(self.totals(readings))

    def forecast_and_count_unplaced(self, readings: DataFrame) -> tuple[DataFrame, int]:
        """Return the forecast and the count of readings with no station position, in one scan."""
        has_position = col("k_dist").isNotNull()
        is_history = (
            has_position & is_finite("temperature") & (col("obs_date") <= self._date)
        )
        # Null out the date and time of all other readings so they are counted but affect no forecast.
        masked_columns = {
            name: when(is_history, col(name)) for name in ("obs_date", "obs_time")
        }
        masked_readings = self._stations.join(readings, "left").withColumns(
            masked_columns
        )
        by_time, unmatched_count = checkpoint_and_measure(
            self._sums_by_time(masked_readings, has_position.alias("placed")),
            F.sum(when(~col("placed"), col("n_readings"))),
        )
        return with_predictions(self._sums_by_hour(by_time)), unmatched_count

    def totals(
        self, readings: DataFrame, previous_totals: DataFrame | None = None
    ) -> DataFrame:
        """Aggregate ``readings`` into hourly ``TOTAL_COLUMNS``, adding any ``previous_totals``."""
        history = filter_valid_station_readings(readings, "temperature").filter(
            col("obs_date") <= self._date
        )
        return self._sums_by_hour(
            self._sums_by_time(self._stations.join(history)), previous_totals
        )

    def _sums_by_time(self, history: DataFrame, *keys: Column) -> DataFrame:
        days_apart = datediff(lit(self._date), "obs_date")
        k_date = season_kernel(season_gap(days_apart), self._bandwidths.days)
        grouped = history.groupBy(
            "obs_time", (days_apart == 0).alias("same_day"), *keys
        )
        return grouped.agg(*kernel_sums(col("k_dist"), k_date))

    def _sums_by_hour(
        self, by_time: DataFrame, previous_totals: DataFrame | None = None
    ) -> DataFrame:
        cutoff = col("hour") * SECONDS_PER_HOUR
        k_time = gaussian_kernel(
            time_of_day_gap("second", cutoff), self._bandwidths.hours
        )
        by_hour = (
            filter_valid_times(by_time)
            .withColumn("hour", self._each_hour)
            .filter(~col("same_day") | (col("second") < cutoff))
            .select("hour", *apply_third_kernel(k_time))
        )
        if previous_totals is None:
            hours = by_time.sparkSession.range(0, 1, 1, 1).select(
                self._each_hour.alias("hour")
            )
            previous_totals = hours.withColumns(dict.fromkeys(TOTAL_COLUMNS, lit(0)))
        sums = (F.sum(name).alias(name) for name in TOTAL_COLUMNS)
        return by_hour.unionByName(previous_totals).groupBy("hour").agg(*sums)
