"""Data quality checks to run on the readings before relying on the reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    dayofmonth,
    get,
    lag,
    lit,
    posexplode,
    when,
)

from stationlab.functions.kernels import gaussian_kernel, weighted_mean
from stationlab.functions.validity import is_finite
from stationlab.operators.readings import daily_temperatures, with_second_of_day
from stationlab.session import checkpoint


def audit_feed(readings: DataFrame, feed: str, stations: DataFrame) -> DataFrame:
    """Report a feed's invalid rows, duplicates, conflicting values and date gaps per station.

    Rows are aggregated by timestamp, then by day, then by station, so no step holds more than one
    day's timestamps or one row per day for a station.
    """
    is_valid = col("obs_date").isNotNull() & col("second").isNotNull() & is_finite(feed)
    has_date = col("obs_date").isNotNull()
    n_rows = col("n_rows")
    timestamp_stats = (
        with_second_of_day(readings.filter(col("station").isNotNull()))
        # All invalid rows of a station fall into one group with a null date and time.
        .groupBy(
            "station",
            *(when(is_valid, col(c)).alias(c) for c in ("obs_date", "second")),
        ).agg(count("*").alias("n_rows"), (F.min(feed) < F.max(feed)).alias("conflict"))
    )
    previous_date = lag("obs_date").over(
        Window.partitionBy("station").orderBy("obs_date")
    )
    daily_stats = (
        timestamp_stats.groupBy("station", "obs_date")
        .agg(
            F.sum(n_rows).alias("n_rows"),
            count("*").alias("n_instants"),
            count_if("conflict").alias("n_conflicts"),
        )
        .withColumn("gap", datediff("obs_date", previous_date) - 1)
    )
    station_stats = daily_stats.groupBy("station").agg(
        F.sum(n_rows).alias("n_rows"),
        F.sum(when(has_date, 0).otherwise(n_rows)).alias("n_unusable"),
        F.sum(when(has_date, n_rows - col("n_instants")).otherwise(0)).alias(
            "n_repeats"
        ),
        F.sum(when(has_date, col("n_conflicts")).otherwise(0)).alias("n_conflicts"),
        count("obs_date").alias("n_days"),
        F.min("obs_date").alias("first_date"),
        F.max("obs_date").alias("last_date"),
        coalesce(F.max("gap"), lit(0)).alias("longest_gap"),
    )
    registered_stations = (
        stations.select("station").distinct().withColumn("registered", lit(True))
    )
    audit = station_stats.join(registered_stations, "station", "left").fillna(
        {"registered": False}
    )
    return audit.select(lit(feed).alias("feed"), "*")


def compare_with_neighbors(
    readings: DataFrame,
    neighbors: DataFrame,
    bandwidth_km: float = 100.0,
    tolerance: float = 5.0,
) -> DataFrame:
    """Compare each station's daily midrange with its neighbors' distance-weighted mean that day.

    ``neighbors`` has a few rows of ``neighbor`` and ``distance_km`` for each ``station``. A day
    is flagged as ``suspect`` if the two values differ by more than ``tolerance`` degrees.

    Daily values are shuffled as monthly arrays, and joined only for months the station has data.
    """
    day_index = col("day")
    daily_midranges = (F.max(when(day_index == n, col("midrange"))) for n in range(31))
    station_months = checkpoint(
        daily_temperatures(readings)
        .withColumn("day", dayofmonth("obs_date") - 1)
        .groupBy("station", date_sub("obs_date", day_index).alias("month"))
        .agg(array(*daily_midranges).alias("days"))
    ).hint("merge")
    weight = gaussian_kernel("distance_km", bandwidth_km).alias("weight")
    expected = weighted_mean(
        F.sum(col("weight") * col("other_midrange")), F.sum("weight")
    )
    return (
        station_months.drop("days")
        .join(neighbors.select("station", "neighbor", weight), "station")
        .join(
            station_months.toDF("neighbor", "month", "other_days"),
            ["neighbor", "month"],
        )
        .join(station_months, ["station", "month"])
        .select("*", posexplode("days").alias("day", "midrange"))
        .withColumn("other_midrange", get("other_days", day_index))
        .dropna(subset=["midrange", "other_midrange"])
        .groupBy(
            "station",
            "month",
            date_add("month", day_index).alias("obs_date"),
            "midrange",
        )
        .agg(count("*").cast("int").alias("n_neighbors"), expected.alias("expected"))
        .withColumn(
            "suspect", F.round(F.abs(col("midrange") - col("expected")), 6) > tolerance
        )
        .drop("month")
    )
