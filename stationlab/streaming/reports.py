"""Station reports that are updated incrementally as readings arrive.

Readings may be years late and must still count, so there are no watermarks. State is kept per
station-month or coarser, and each micro-batch reads and writes only the groups it affects.
Spark cannot chain aggregations that late rows may update, so each report uses a single aggregation.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_max,
    col,
    count,
    dayofmonth,
    lit,
    max_by,
    pmod,
    size,
    struct,
    trunc,
    when,
    xxhash64,
    year,
    zip_with,
)

from stationlab.functions.dates import year_and_month
from stationlab.functions.validity import is_finite
from stationlab.lookup import LookupTable
from stationlab.operators.readings import (
    filter_valid_station_readings,
    round_precipitation,
)
from stationlab.operators.register import get_region_members
from stationlab.operators.reports import (
    SCREEN_PRECIPITATION,
    SCREEN_TEMPERATURE,
    WARM_DEGREES,
    Bounds,
    passes_screen,
    filter_warm_readings,
)
from stationlab.session import checkpoint
from stationlab.sources.revisions import VersionedTable
from stationlab.streaming.live_table import (
    LiveTable,
    create_result_table,
    publish_aggregate,
    store_changes,
)

STATION_BUCKETS = 16
MONTH_KEYS = ["year", "month"]
STATION_MONTH_KEYS = [*MONTH_KEYS, "station"]


def yearly_extremes(readings: DataFrame, folder: str) -> LiveTable:
    """Track yearly max and min temperatures and their stations, breaking ties by lowest ID."""
    extremes = (
        filter_valid_station_readings(readings, "temperature")
        .groupBy(year("obs_date").alias("year"))
        .agg(
            count("*").alias("n_readings"),
            F.max("temperature").alias("max_value"),
            F.min(struct(-col("temperature"), "station"))["station"].alias(
                "max_station"
            ),
            F.min("temperature").alias("min_value"),
            F.min(struct("temperature", "station"))["station"].alias("min_station"),
        )
    )
    return publish_aggregate(extremes, ["year"], folder)


def monthly_warm_counts(
    readings: DataFrame, folder: str, threshold: float = WARM_DEGREES
) -> LiveTable:
    """Count readings at or above ``threshold`` per month, with an exact distinct station count."""
    warm_readings = filter_warm_readings(readings, threshold).select(
        *year_and_month(), "station", "temperature"
    )
    counts = (
        _add_first_report_markers(warm_readings)
        .groupBy(MONTH_KEYS)
        .agg(
            count("temperature").alias("n_readings"),
            count("is_first").alias("n_stations"),
        )
    )
    return publish_aggregate(counts, MONTH_KEYS, folder)


def monthly_mean(readings: DataFrame, folder: str) -> LiveTable:
    """Average daily temperature midranges per station-month. Late readings update their day."""
    lows, highs = (
        _aggregate_per_day(agg_fn, "temperature") for agg_fn in (F.min, F.max)
    )
    midranges = array_compact(
        zip_with("lows", "highs", lambda low, high: (low + high) / 2)
    )
    total = aggregate(midranges, lit(0.0), lambda acc, midrange: acc + midrange)
    means = (
        filter_valid_station_readings(readings, "temperature")
        .withColumn("day", dayofmonth("obs_date"))
        .groupBy(*year_and_month(), "station")
        .agg(lows.alias("lows"), highs.alias("highs"))
        .withColumn("n_days", size(midranges))
        .select(
            *STATION_MONTH_KEYS, "n_days", (total / col("n_days")).alias("avg_value")
        )
    )
    return publish_aggregate(means, STATION_MONTH_KEYS, folder)


def station_screen(
    temperatures: DataFrame,
    precipitation: DataFrame,
    folder: str,
    temperature_bounds: Bounds = SCREEN_TEMPERATURE,
    precipitation_bounds: Bounds = SCREEN_PRECIPITATION,
) -> LiveTable:
    """Track the stations whose maxima are within bounds, deleting any that move out of bounds.

    Both feeds are unioned into one aggregation, where a station's temperatures are grouped under a
    null month. This avoids a stream-stream join and lets the feeds share a checkpoint. The months
    changed by a batch are then compared with the stored per-station maxima.
    """
    valid_temps = temperatures.filter(
        col("station").isNotNull() & is_finite("temperature")
    )
    max_daily_precip = array_max(_aggregate_per_day(F.sum, "precipitation"))
    monthly_maxima = (
        filter_valid_station_readings(precipitation, "precipitation")
        .unionByName(
            valid_temps.select("station", "temperature"), allowMissingColumns=True
        )
        .withColumn("day", dayofmonth("obs_date"))
        .groupBy("station", trunc("obs_date", "month").alias("month"))
        .agg(F.max("temperature").alias("max_temp"), max_daily_precip.alias("wettest"))
    )
    spark = monthly_maxima.sparkSession
    bucket = pmod(xxhash64("station"), lit(STATION_BUCKETS))
    monthly_table = VersionedTable(
        spark, f"{folder}/months", ["station", "month"], partition=bucket
    )
    maxima_table = VersionedTable(spark, f"{folder}/records", ["station"])
    result_table = create_result_table(monthly_maxima, folder, ["station"])
    output_cols = [
        "station",
        "max_temp",
        round_precipitation("wettest").alias("max_daily_precip"),
    ]
    in_bounds = passes_screen(temperature_bounds, precipitation_bounds)

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        store_changes(monthly_table, batch_df, batch_id)
        maxima_table.upsert(
            _compute_updated_maxima(monthly_table, maxima_table, batch_id), batch_id
        )
        result_table.upsert(
            maxima_table.changes(batch_id).select(output_cols), batch_id, in_bounds
        )

    return LiveTable(monthly_maxima, folder, result_table, apply_batch)


def regional_precipitation(
    readings: DataFrame, region_stations: DataFrame, folder: str
) -> LiveTable:
    """Count reporting stations and average their precipitation totals per region and month."""
    group_keys = ["region_name", *MONTH_KEYS]
    precip_df = filter_valid_station_readings(readings, "precipitation")
    precip_df = _add_first_report_markers(
        precip_df.select(*year_and_month(), "station", "precipitation")
    )
    n_stations = count("is_first")
    mean = F.sum("precipitation") / n_stations
    means = (
        LookupTable(get_region_members(region_stations), ["station"])
        .join(precip_df)
        .groupBy(group_keys)
        .agg(n_stations.alias("n_stations"), mean.alias("avg_precip"))
    )
    return publish_aggregate(means, group_keys, folder)


def _aggregate_per_day(agg_fn: Callable[[Column], Column], value_col: str) -> Column:
    """Return an array with one aggregate per ``day``, so that a month needs only one state row."""
    return array(
        *(agg_fn(when(col("day") == day, col(value_col))) for day in range(1, 32))
    )


def _add_first_report_markers(readings: DataFrame) -> DataFrame:
    """Add one ``is_first`` marker row per station-month, for counting distinct stations."""
    station_months = (
        readings.filter(col("station").isNotNull())
        .select(STATION_MONTH_KEYS)
        .dropDuplicates()
    )
    markers = station_months.withColumn("is_first", lit(True))
    return readings.unionByName(markers, allowMissingColumns=True)


def _compute_updated_maxima(
    monthly_table: VersionedTable, maxima_table: VersionedTable, batch_id: int
) -> DataFrame:
    """Return the maxima of each station in a batch, with the ``month`` of its wettest day.

    A station's other months are read only if a negative reading lowered its precipitation maximum.
    """
    candidates = changes = monthly_table.changes(batch_id)
    if maxima_table.exists():
        previous = checkpoint(
            maxima_table.read(matching=changes.select("station").distinct())
        )
        current = changes.select("station", "month", col("wettest").alias("now"))
        decreased = (
            previous.join(current, ["station", "month"])
            .filter("now < wettest")
            .select("station")
        )
        still_valid = previous.join(decreased, "station", "left_anti")
        candidates = changes.unionByName(still_valid).unionByName(
            monthly_table.read(matching=decreased)
        )
    return candidates.groupBy("station").agg(
        max_by("month", "wettest").alias("month"),
        F.max("max_temp").alias("max_temp"),
        F.max("wettest").alias("wettest"),
    )
