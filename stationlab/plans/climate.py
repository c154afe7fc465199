"""Jobs for climate summaries, extremes, trends and estimates over the full archive."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from stationlab.functions.dates import YearRange
from stationlab.functions.validity import is_finite
from stationlab.operators import climate, readings, sketches
from stationlab.operators.reports import WARM_DEGREES, filter_warm_readings
from stationlab.operators.sampling import sample_fraction
from stationlab.session import new_scratch_path
from stationlab.sources.stored import write_table
from stationlab.sources.tables import DataLocation, load, register_views

# Spark SQL. Both readings tables are aggregated by station and year before any join.
STATION_YEAR_SUMMARY = """
WITH temperatures AS (
    SELECT station, year(obs_date) AS year, count(*) AS n, avg(temperature) AS mean
    FROM temperature_readings
    WHERE station IS NOT NULL AND obs_date IS NOT NULL AND abs(temperature) < double('inf')
    GROUP BY ALL
), precipitation AS (
    SELECT station, year(obs_date) AS year, count(*) AS n, sum(precipitation) AS total
    FROM precipitation_readings
    WHERE station IS NOT NULL AND obs_date IS NOT NULL AND abs(precipitation) < double('inf')
    GROUP BY ALL
), names AS (
    SELECT station, max_by(station_name, entry_id) AS station_name FROM stations GROUP BY station
)
SELECT station, year, station_name,
       coalesce(t.n, 0) AS n_temperature, t.mean AS avg_temperature,
       coalesce(p.n, 0) AS n_precipitation, round(p.total, 3) AS total_precip
FROM temperatures t
FULL JOIN precipitation p USING (station, year)
LEFT JOIN names USING (station)
"""


def sql_station_year_summary(
    spark: SparkSession, data: DataLocation, question: str = STATION_YEAR_SUMMARY
) -> DataFrame:
    """Run a SQL query on the readings and stations tables, by default a yearly station summary."""
    register_views(
        spark, data, ["temperature_readings", "precipitation_readings", "stations"]
    )
    return spark.sql(question)


def daily_temperature_summary(
    spark: SparkSession, data: DataLocation, output: str | None = None
) -> DataFrame:
    """Write the minimum, maximum and midrange temperature for each station and day."""
    daily_stats = readings.daily_temperatures(_load_temperatures(spark, data))
    return write_table(
        daily_stats, output or new_scratch_path(spark, "daily-temperatures")
    )


def precip_period_totals(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Return daily and monthly precipitation totals for each station."""
    return readings.period_totals(_load_precipitation(spark, data))


def station_records(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Return each station's record high, record low and wettest day, with their dates."""
    return climate.station_records(
        _load_temperatures(spark, data), _load_precipitation(spark, data)
    )


def precip_by_temperature(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Aggregate daily precipitation by five-degree bins of the same day's temperature."""
    temperatures = _load_temperatures(spark, data)
    precipitation = _load_precipitation(spark, data)
    return climate.precipitation_by_temperature(temperatures, precipitation)


def regional_monthly_climate(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Return the monthly mean temperature and precipitation for each region."""
    regions = load(spark, data, "region_stations")
    temperatures = _load_temperatures(spark, data)
    precipitation = _load_precipitation(spark, data)
    return climate.regional_climate(temperatures, precipitation, regions)


def monthly_anomalies(
    spark: SparkSession,
    data: DataLocation,
    normal_years: YearRange = climate.NORMAL_YEARS,
) -> DataFrame:
    """Compute monthly temperature anomalies relative to each station's climate normal."""
    return climate.monthly_anomalies(_load_temperatures(spark, data), normal_years)


def station_warming_trend(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Estimate each station's warming in degrees per decade, controlling for calendar month."""
    return climate.warming_trends(_load_temperatures(spark, data))


def warm_spells(
    spark: SparkSession,
    data: DataLocation,
    threshold: float = WARM_DEGREES,
    min_days: int = 5,
) -> DataFrame:
    """Find each station's runs of at least ``min_days`` consecutive days reaching ``threshold``."""
    return climate.warm_spells(_load_temperatures(spark, data), threshold, min_days)


def wettest_five_days(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Find the five-day window with the most precipitation for each station and year."""
    return climate.wettest_periods(_load_precipitation(spark, data), days=5)


def season_hour_profile(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Return the mean temperature across stations by calendar month and hour of day."""
    return climate.season_hour_profile(_load_temperatures(spark, data))


def approx_monthly_stations(
    spark: SparkSession, data: DataLocation, threshold: float = WARM_DEGREES
) -> DataFrame:
    """Estimate the number of distinct stations reaching ``threshold`` per month and per year."""
    return sketches.estimate_station_counts(
        filter_warm_readings(_load_temperatures(spark, data), threshold)
    )


def approx_temperature_quantiles(
    spark: SparkSession,
    data: DataLocation,
    percents: Sequence[int] = (1, 5, 50, 95, 99),
    years: YearRange = climate.NORMAL_YEARS,
) -> DataFrame:
    """Estimate yearly temperature percentiles, an outlier-robust measure of extremes."""
    return sketches.estimate_yearly_percentiles(
        _load_temperatures(spark, data), percents, years
    )


def sample_readings(
    spark: SparkSession, data: DataLocation, fraction: float = 0.1, seed: int = 1
) -> DataFrame:
    """Return a deterministic sample of the finite temperature readings, 10% by default."""
    finite_readings = _load_temperatures(spark, data).filter(is_finite("temperature"))
    return sample_fraction(finite_readings, fraction, seed)


def _load_temperatures(spark: SparkSession, data: DataLocation) -> DataFrame:
    return load(spark, data, "temperature_readings")


def _load_precipitation(spark: SparkSession, data: DataLocation) -> DataFrame:
    return load(spark, data, "precipitation_readings")
