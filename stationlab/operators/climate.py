"""Climate statistics over daily and monthly station aggregates.

Window functions always run over one station's daily or monthly aggregates, never raw readings, so
partition size is bounded by the date range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    covar_pop,
    floor,
    month,
    struct,
    try_divide,
    unix_date,
    var_pop,
    when,
    year,
)

from stationlab.functions.dates import SECONDS_PER_HOUR, YearRange
from stationlab.operators.readings import (
    filter_valid_station_readings,
    daily_precipitation,
    daily_temperatures,
    round_precipitation,
    monthly_means,
    monthly_precipitation,
    filter_valid_times,
)
from stationlab.operators.register import get_region_members
from stationlab.operators.reports import WARM_DEGREES

NORMAL_YEARS: YearRange = (1950, 2014)
WET_DAY_MM = 1.0


def station_records(temperatures: DataFrame, precipitation: DataFrame) -> DataFrame:
    """Return each station's record high, low and wettest day, with the earliest date of each."""
    extremes = (
        daily_temperatures(temperatures)
        .groupBy("station")
        .agg(
            F.max("max_value").alias("max_temp"),
            F.min(struct(-col("max_value"), "obs_date"))["obs_date"].alias(
                "max_temp_date"
            ),
            F.min("min_value").alias("min_temp"),
            F.min(struct("min_value", "obs_date"))["obs_date"].alias("min_temp_date"),
        )
    )
    wettest_days = (
        daily_precipitation(precipitation)
        .withColumn("total", round_precipitation("total"))
        .groupBy("station")
        .agg(
            F.max("total").alias("max_daily_precip"),
            F.min(struct(-col("total"), "obs_date"))["obs_date"].alias("wettest_date"),
        )
    )
    return extremes.join(wettest_days, "station", "full")


def precipitation_by_temperature(
    temperatures: DataFrame, precipitation: DataFrame, band_degrees: int = 5
) -> DataFrame:
    """Aggregate daily precipitation by the midrange temperature band of the same station-day."""
    # Both sides are co-partitioned after aggregation, so a sort-merge join needs no extra shuffle.
    daily_weather = daily_temperatures(temperatures).join(
        daily_precipitation(precipitation).hint("merge"), ["station", "obs_date"]
    )
    band = floor(F.round("midrange", 3) / band_degrees) * float(band_degrees)
    return (
        daily_weather.select(
            band.try_cast("int").alias("band_start"),
            round_precipitation("total").alias("total"),
        )
        .groupBy("band_start")
        .agg(
            count("*").alias("n_days"),
            count_if(col("total") >= WET_DAY_MM).alias("n_wet_days"),
            avg("total").alias("avg_precip"),
            F.max("total").alias("max_precip"),
        )
    )


def regional_climate(
    temperatures: DataFrame, precipitation: DataFrame, region_stations: DataFrame
) -> DataFrame:
    """Average monthly temperature and precipitation across the stations in each region."""
    monthly_weather = monthly_means(daily_temperatures(temperatures)).unionByName(
        monthly_precipitation(precipitation), allowMissingColumns=True
    )
    return (
        monthly_weather.join(get_region_members(region_stations), "station")
        .groupBy("region_name", "year", "month")
        .agg(
            count("avg_value").alias("n_temp_stations"),
            avg("avg_value").alias("avg_temp"),
            count("total").alias("n_precip_stations"),
            avg("total").alias("avg_precip"),
        )
    )


def monthly_anomalies(
    readings: DataFrame, normal_years: YearRange = NORMAL_YEARS
) -> DataFrame:
    """Compute monthly anomalies from each station's calendar-month mean over ``normal_years``."""
    month_window = Window.partitionBy("station", "month")
    baseline_value = when(col("year").between(*normal_years), col("avg_value"))
    return (
        monthly_means(daily_temperatures(readings))
        .select(
            "station",
            "year",
            "month",
            "avg_value",
            count(baseline_value).over(month_window).cast("int").alias("n_years"),
            avg(baseline_value).over(month_window).alias("normal_value"),
        )
        .withColumn("anomaly", col("avg_value") - col("normal_value"))
    )


def warming_trends(readings: DataFrame) -> DataFrame:
    """Fit each station's least-squares trend per decade, with one intercept per calendar month.

    Controlling for calendar month prevents seasonal gaps in the data from creating a false trend.
    """
    n_months = count("*")
    by_calendar_month = (
        monthly_means(daily_temperatures(readings))
        .groupBy("station", "month")
        .agg(
            n_months.alias("n_months"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            (n_months * covar_pop("year", "avg_value")).alias("covariation"),
            (n_months * var_pop("year")).alias("variation"),
        )
    )
    return by_calendar_month.groupBy("station").agg(
        F.sum("n_months").alias("n_months"),
        F.min("first_year").alias("first_year"),
        F.max("last_year").alias("last_year"),
        (10 * try_divide(F.sum("covariation"), F.sum("variation"))).alias(
            "trend_per_decade"
        ),
    )


def warm_spells(
    readings: DataFrame, threshold: float = WARM_DEGREES, min_days: int = 5
) -> DataFrame:
    """Find runs of at least ``min_days`` consecutive days with a high at or above ``threshold``."""
    row_number = F.row_number().over(Window.partitionBy("station").orderBy("obs_date"))
    return (
        daily_temperatures(readings.filter(col("temperature") >= threshold))
        # Gaps and islands: date minus row number is constant within a run of consecutive days.
        .withColumn("run", unix_date("obs_date") - row_number)
        .groupBy("station", "run")
        .agg(
            F.min("obs_date").alias("start_date"),
            F.max("obs_date").alias("end_date"),
            count("*").cast("int").alias("n_days"),
            F.max("max_value").alias("max_value"),
        )
        .filter(col("n_days") >= min_days)
        .drop("run")
    )


def wettest_periods(readings: DataFrame, days: int = 5) -> DataFrame:
    """Find the wettest ``days``-day period per station and year that ends on a day with data."""
    station_window = Window.partitionBy("station").orderBy(unix_date("obs_date"))
    rolling_window = station_window.rangeBetween(1 - days, 0)
    rolling_totals = daily_precipitation(readings).select(
        "station",
        col("obs_date").alias("end_date"),
        round_precipitation(F.sum("total").over(rolling_window)).alias("total_precip"),
        count("*").over(rolling_window).cast("int").alias("n_days"),
    )
    wettest_first = struct(-col("total_precip"), "end_date", "total_precip", "n_days")
    return (
        rolling_totals.groupBy("station", year("end_date").alias("year"))
        .agg(F.min(wettest_first).alias("best"))
        .select("station", "year", "best.end_date", "best.total_precip", "best.n_days")
    )


def season_hour_profile(readings: DataFrame) -> DataFrame:
    """Compute mean temperature by calendar month and hour of day, weighting stations equally."""
    hour = (col("second") / SECONDS_PER_HOUR).cast("int")
    return (
        filter_valid_times(filter_valid_station_readings(readings, "temperature"))
        .groupBy("station", month("obs_date").alias("month"), hour.alias("hour"))
        .agg(count("*").alias("n_readings"), avg("temperature").alias("avg_value"))
        .groupBy("month", "hour")
        .agg(
            count("*").alias("n_stations"),
            F.sum("n_readings").alias("n_readings"),
            avg("avg_value").alias("avg_value"),
        )
    )
