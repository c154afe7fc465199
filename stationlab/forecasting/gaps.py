"""Imputation of missing temperatures from the same station's readings at nearby times."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    date_from_unix_date,
    explode,
    floor,
    lit,
    unix_date,
)

from stationlab.forecasting.history import DEFAULT_BANDWIDTHS
from stationlab.functions.dates import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    build_timestamp_ntz,
)
from stationlab.functions.kernels import gaussian_kernel, weighted_mean
from stationlab.functions.validity import is_finite
from stationlab.lookup import LookupTable
from stationlab.operators.readings import filter_valid_times
from stationlab.session import checkpoint


def fill_gaps(
    readings: DataFrame,
    radius_hours: int = 12,
    bandwidth_hours: float = DEFAULT_BANDWIDTHS.hours,
) -> DataFrame:
    """Impute a value for each timestamp at which a station has rows but no finite temperature.

    The estimate is the kernel-weighted mean of the station's finite readings within
    ``radius_hours``. Time is split into buckets as wide as that window, so each gap's window
    overlaps exactly two and the range join becomes an equi-join on station and bucket (``slice``).
    Only buckets near a missing value are kept. Their readings are pre-aggregated by timestamp, so
    the join fan-out per gap is bounded by the number of seconds in the window.
    """
    radius_sec = radius_hours * SECONDS_PER_HOUR
    bucket_keys = ["station", "slice"]
    has_temperature = coalesce(is_finite("temperature"), lit(False))
    first_bucket = floor((col("at") - radius_sec) / (2 * radius_sec))
    missing_lookup = LookupTable(
        _with_epoch_seconds(readings.filter(~has_temperature))
        .select("station", "at")
        .distinct()
        .withColumn("slice", explode(array(first_bucket, first_bucket + 1))),
        bucket_keys,
    )
    valid_readings = _with_epoch_seconds(readings.filter(has_temperature))
    timestamp_totals = checkpoint(
        missing_lookup.join(
            valid_readings.withColumn("slice", floor(col("at") / (2 * radius_sec))),
            "left_semi",
        )
        .groupBy(*bucket_keys, "at")
        .agg(count("*").alias("n"), F.sum("temperature").alias("total"))
    ).hint("merge")
    gaps = missing_lookup.table.join(
        timestamp_totals, ["station", "at"], "left_anti"
    ).alias("gap")
    offset = col("near.at") - col("gap.at")
    join_conditions = [col(f"gap.{key}") == col(f"near.{key}") for key in bucket_keys]
    weight = gaussian_kernel(offset / SECONDS_PER_HOUR, bandwidth_hours)
    estimate = weighted_mean(F.sum(weight * col("total")), F.sum(weight * col("n")))
    observed_at = build_timestamp_ntz(date_from_unix_date(lit(0)), "at")
    return (
        gaps.join(
            timestamp_totals.alias("near"),
            [*join_conditions, F.abs(offset) <= radius_sec],
            "left",
        )
        .groupBy("gap.station", "gap.at")
        .agg(
            coalesce(F.sum("n"), lit(0)).alias("n_support"), estimate.alias("estimate")
        )
        .select("station", observed_at.alias("observed_at"), "n_support", "estimate")
    )


def _with_epoch_seconds(readings: DataFrame) -> DataFrame:
    """Convert date and time to epoch seconds, keeping rows with a station, date and valid time."""
    epoch_seconds = unix_date("obs_date").cast("long") * SECONDS_PER_DAY + col("second")
    has_station_and_date = col("station").isNotNull() & col("obs_date").isNotNull()
    return filter_valid_times(readings.filter(has_station_and_date)).select(
        "station", epoch_seconds.alias("at"), "temperature"
    )
