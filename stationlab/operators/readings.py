"""Daily and monthly station aggregates used by most reports.

Spark partially aggregates within each task, so even a heavily skewed station produces at most one
row per task and day. Downstream operations, such as a window partitioned by station, are therefore
bounded by the date range rather than by the number of readings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, datediff, lead, lit, trunc, when

from stationlab.functions import ColumnLike, evaluate_once
from stationlab.functions.dates import (
    YearRange,
    parse_hhmmss,
    in_years,
    second_of_day,
    year_and_month,
)
from stationlab.functions.validity import is_finite


def filter_valid_readings(
    readings: DataFrame, value_column: str, years: YearRange | None = None
) -> DataFrame:
    """Keep readings with a non-null date, within ``years`` if given, and a finite value."""
    return readings.filter(in_years("obs_date", years) & is_finite(value_column))


def filter_valid_station_readings(
    readings: DataFrame, value_column: str, years: YearRange | None = None
) -> DataFrame:
    """Apply ``filter_valid_readings`` and also require a non-null station."""
    return filter_valid_readings(readings, value_column, years).filter(
        col("station").isNotNull()
    )


def with_second_of_day(df: DataFrame) -> DataFrame:
    """Add ``obs_time`` as ``second`` of the day; null unless it is a valid ``HH:MM:SS``."""
    parsed = df.withColumn("second", evaluate_once(parse_hhmmss("obs_time")))
    return parsed.withColumn("second", second_of_day("second"))


def filter_valid_times(df: DataFrame) -> DataFrame:
    """Keep rows with a valid ``obs_time`` and add its ``second`` of the day."""
    return with_second_of_day(df).filter(col("second").isNotNull())


def round_precipitation(total: ColumnLike) -> Column:
    """Round a precipitation total to three decimals to remove floating-point summation error."""
    return F.round(total, 3)


def daily_temperatures(
    readings: DataFrame, years: YearRange | None = None
) -> DataFrame:
    """Compute ``n_readings``, ``min_value``, ``max_value`` and ``midrange`` per station and day."""
    return (
        filter_valid_station_readings(readings, "temperature", years)
        .groupBy("station", "obs_date")
        .agg(
            count("*").alias("n_readings"),
            F.min("temperature").alias("min_value"),
            F.max("temperature").alias("max_value"),
        )
        .withColumn("midrange", (col("min_value") + col("max_value")) / 2)
    )


def monthly_means(days: DataFrame) -> DataFrame:
    """Aggregate ``daily_temperatures`` to ``n_days`` and mean midrange per station and month."""
    return days.groupBy(*year_and_month(), "station").agg(
        count("*").cast("int").alias("n_days"), avg("midrange").alias("avg_value")
    )


def daily_precipitation(readings: DataFrame) -> DataFrame:
    """Compute ``n_readings`` and the unrounded precipitation ``total`` per station and day."""
    return (
        filter_valid_station_readings(readings, "precipitation")
        .groupBy("station", "obs_date")
        .agg(count("*").alias("n_readings"), F.sum("precipitation").alias("total"))
    )


def monthly_precipitation(
    readings: DataFrame, years: YearRange | None = None
) -> DataFrame:
    """Compute the unrounded precipitation ``total`` per station and month."""
    return (
        filter_valid_station_readings(readings, "precipitation", years)
        .groupBy("station", *year_and_month())
        .agg(F.sum("precipitation").alias("total"))
    )


def period_totals(readings: DataFrame) -> DataFrame:
    """Return each station's daily precipitation totals and their monthly rollups."""
    daily_totals = daily_precipitation(readings)
    monthly_totals = daily_totals.groupBy(
        "station", trunc("obs_date", "month").alias("obs_date")
    ).agg(F.sum("n_readings").alias("n_readings"), F.sum("total").alias("total"))
    totals = daily_totals.withColumn("period", lit("day")).unionByName(
        monthly_totals.withColumn("period", lit("month"))
    )
    return totals.select(
        "station",
        "period",
        col("obs_date").alias("period_start"),
        "n_readings",
        round_precipitation("total").alias("total_precip"),
    )


def with_next_day(days: DataFrame, value_column: str, output_column: str) -> DataFrame:
    """Add the next calendar day's value as ``output_column``, dropping station-days without one."""
    station_window = Window.partitionBy("station").orderBy("obs_date")
    has_next_day = datediff(lead("obs_date").over(station_window), "obs_date") == 1
    return days.withColumn(
        output_column, when(has_next_day, lead(value_column).over(station_window))
    ).dropna(subset=output_column)
