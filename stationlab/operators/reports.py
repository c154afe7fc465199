"""The standard station reports. Year ranges are inclusive, and ``None`` means all years."""

from __future__ import annotations

from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, count_distinct, lit, signum, year

from stationlab.functions.dates import YearRange, year_and_month
from stationlab.functions.validity import is_finite
from stationlab.lookup import LookupTable
from stationlab.operators.readings import (
    daily_precipitation,
    daily_temperatures,
    filter_valid_readings,
    round_precipitation,
    monthly_means,
    monthly_precipitation,
)
from stationlab.session import checkpoint, new_scratch_path

Bounds = tuple[float, float]

WARM_DEGREES = 10.0
SCREEN_TEMPERATURE: Bounds = (25.0, 30.0)
SCREEN_PRECIPITATION: Bounds = (100.0, 200.0)


class Temperatures(NamedTuple):
    """Report inputs that produce the same results as the raw temperature readings.

    ``weighted`` contains each station-day's extremes, with a ``copies`` column giving the number of
    readings each row represents. ``candidates`` includes every reading equal to a yearly extreme.
    """

    weighted: DataFrame
    candidates: DataFrame

    @classmethod
    def of(cls, readings: DataFrame) -> Temperatures:
        """Wrap the raw readings without pre-aggregating, for running a single report."""
        return cls(readings.withColumn("copies", lit(1)), readings)

    @classmethod
    def condensed(cls, readings: DataFrame, threshold: float) -> Temperatures:
        """Materialize reduced inputs in two scans, for reuse by reports with this ``threshold``."""
        spark = readings.sparkSession
        temperature = col("temperature")
        daily_stats = (
            readings.filter(is_finite(temperature))
            .groupBy(
                "station", "obs_date", signum(temperature - threshold).alias("side")
            )
            .agg(F.min(temperature), F.max(temperature), F.count("*"))
            .toDF("station", "obs_date", "side", "low", "high", "copies")
        )
        daily_stats.write.parquet(path := new_scratch_path(spark, "station-days"))
        unpivot_expr = "stack(2, low, 0L, high, copies) AS (temperature, copies)"
        weighted = spark.read.schema(daily_stats.schema).parquet(path)
        weighted = weighted.selectExpr("station", "obs_date", unpivot_expr)
        same_year = year("obs_date") == col("year")
        is_extreme = same_year & temperature.isin(col("max_value"), col("min_value"))
        candidates = readings.join(
            broadcast(yearly_extremes(weighted)), is_extreme, "left_semi"
        )
        return cls(
            weighted, checkpoint(candidates.select("station", "obs_date", temperature))
        )


def yearly_extremes(readings: DataFrame, years: YearRange | None = None) -> DataFrame:
    """Return the maximum and minimum temperature for each year."""
    return (
        filter_valid_readings(readings, "temperature", years)
        .groupBy(year("obs_date").alias("year"))
        .agg(
            F.max("temperature").alias("max_value"),
            F.min("temperature").alias("min_value"),
        )
    )


def find_extreme_readings(
    readings: DataFrame, kind: Literal["max", "min"], years: YearRange | None = None
) -> DataFrame:
    """Return every reading equal to its year's extreme, including ties and duplicates.

    The extremes have one row per year and are broadcast-joined to a second scan. Ranking with a
    window function would instead shuffle a whole year of readings into a single task.
    """
    value_col = f"{kind}_value"
    extremes = yearly_extremes(readings, years).select("year", value_col)
    candidates = filter_valid_readings(readings, "temperature", years).select(
        year("obs_date").alias("year"), "station", col("temperature").alias(value_col)
    )
    extreme_readings = candidates.join(
        broadcast(extremes), ["year", value_col], "left_semi"
    )
    return extreme_readings.select("year", "station", value_col)


def filter_warm_readings(
    readings: DataFrame,
    threshold: float = WARM_DEGREES,
    inclusive: bool = True,
    years: YearRange | None = None,
) -> DataFrame:
    """Return dated readings above the threshold, or at or above it if ``inclusive`` is true."""
    temperature = col("temperature")
    is_warm = temperature >= threshold if inclusive else temperature > threshold
    return filter_valid_readings(readings, "temperature", years).filter(is_warm)


def monthly_reading_counts(
    readings: DataFrame, weight_col: str | None = None
) -> DataFrame:
    """Count the readings in each month with data, weighting rows by ``weight_col`` if given."""
    count = F.count("*") if weight_col is None else F.sum(weight_col)
    return readings.groupBy(*year_and_month()).agg(count.alias("n_readings"))


def monthly_station_counts(readings: DataFrame) -> DataFrame:
    """Return the exact distinct station count for each month with data."""
    return (
        readings.filter(col("station").isNotNull())
        .groupBy(*year_and_month())
        .agg(count_distinct("station").alias("n_stations"))
    )


def monthly_mean(readings: DataFrame, years: YearRange | None = None) -> DataFrame:
    """Return each station's monthly mean of daily midranges, over the days that have data."""
    return monthly_means(daily_temperatures(readings, years)).drop("n_days")


def passes_screen(
    temperature_bounds: Bounds = SCREEN_TEMPERATURE,
    precipitation_bounds: Bounds = SCREEN_PRECIPITATION,
) -> Column:
    """Check that ``max_temp`` and ``max_daily_precip`` are within their inclusive bounds."""
    temperature_in_range = col("max_temp").between(*temperature_bounds)
    return temperature_in_range & col("max_daily_precip").between(*precipitation_bounds)


def screen_stations(
    temperatures: DataFrame,
    precipitation: DataFrame,
    temperature_bounds: Bounds = SCREEN_TEMPERATURE,
    precipitation_bounds: Bounds = SCREEN_PRECIPITATION,
) -> DataFrame:
    """Return stations whose maximum temperature and maximum daily precipitation are in bounds."""
    max_temperatures = (
        temperatures.filter(is_finite("temperature"))
        .groupBy("station")
        .agg(F.max("temperature").alias("max_temp"))
    )
    max_precipitation = (
        daily_precipitation(precipitation)
        .groupBy("station")
        .agg(round_precipitation(F.max("total")).alias("max_daily_precip"))
    )
    station_maxima = max_temperatures.join(max_precipitation, "station")
    return station_maxima.filter(
        passes_screen(temperature_bounds, precipitation_bounds)
    )


def regional_monthly_precipitation(
    readings: DataFrame, stations: DataFrame, years: YearRange | None = None
) -> DataFrame:
    """Average the monthly precipitation totals of the ``stations`` that reported in each month."""
    station_lookup = LookupTable(stations.select("station").distinct(), ["station"])
    if station_lookup.is_broadcast:
        totals = monthly_precipitation(
            station_lookup.join(readings, "left_semi"), years
        )
    else:
        # The lookup is too large to broadcast, so aggregate first to avoid shuffling raw readings.
        # Unlike a semi-join, an inner join is not pushed below the aggregation, which avoids skew.
        totals = monthly_precipitation(readings, years).join(
            station_lookup.table, "station"
        )
    return totals.groupBy("year", "month").agg(avg("total").alias("avg_precip"))
