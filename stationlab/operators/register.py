"""Deduplicate and clean the station register and region memberships for use in joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    assert_true,
    coalesce,
    col,
    count,
    format_string,
    lit,
    max_by,
    when,
)

from stationlab.functions.validity import finite_or_null, is_finite, is_valid_coordinate
from stationlab.lookup import LookupTable
from stationlab.operators.readings import (
    filter_valid_station_readings,
    filter_valid_times,
)


def _get_latest_entries(stations: DataFrame) -> DataFrame:
    fields = [name for name in stations.columns if name not in ("station", "entry_id")]
    is_located = col("located")
    return (
        stations.filter(col("station").isNotNull())
        .groupBy("station")
        .agg(
            *(max_by(f, "entry_id").alias(f) for f in fields),
            count("*").alias("n_entries"),
        )
        .withColumn(
            "located",
            coalesce(is_valid_coordinate("latitude", "longitude"), lit(False)),
        )
        .withColumns(
            {name: when(is_located, col(name)) for name in ("latitude", "longitude")}
        )
    )


def get_current_register(stations: DataFrame) -> DataFrame:
    """Return the latest entry for each station, without filling nulls from earlier entries."""
    return _get_latest_entries(stations).select(
        "station",
        "station_name",
        finite_or_null("measurement_height").alias("measurement_height"),
        "latitude",
        "longitude",
        "readings_from",
        "readings_to",
        finite_or_null("elevation").alias("elevation"),
        "located",
        "n_entries",
    )


def get_station_positions(stations: DataFrame) -> DataFrame:
    """Return ``station``, ``latitude`` and ``longitude`` where the latest position is valid."""
    return (
        _get_latest_entries(stations)
        .filter("located")
        .select("station", "latitude", "longitude")
    )


def with_coordinates(
    readings: DataFrame, stations: DataFrame, strict: bool = False
) -> DataFrame:
    """Return finite temperature readings enriched with station coordinates and a ``status``.

    The status is ``located``, ``no_position`` or ``unknown_station``. With ``strict``, a reading
    from an unknown station fails the job instead.
    """
    register = _get_latest_entries(stations).select(
        "station", "latitude", "longitude", "located"
    )
    joined = LookupTable(register, ["station"]).join(
        readings.filter(is_finite("temperature")), "left"
    )
    is_registered = col("located").isNotNull()
    if strict:
        error_message = format_string("Station %s is not in the register.", "station")
        joined = joined.filter(assert_true(is_registered, error_message).isNull())
    status = when(col("located"), "located").when(is_registered, "no_position")
    return joined.select(
        "station",
        "obs_date",
        "obs_time",
        "temperature",
        "latitude",
        "longitude",
        status.otherwise("unknown_station").alias("status"),
    )


def get_region_members(region_stations: DataFrame) -> DataFrame:
    """Return distinct station-region pairs. A station may belong to several regions."""
    return region_stations.select("station", "region_name").dropna().distinct()


def readings_by_region(precipitation: DataFrame, members: DataFrame) -> DataFrame:
    """Join valid precipitation readings to each named region from ``get_region_members``."""
    valid_readings = filter_valid_times(
        filter_valid_station_readings(precipitation, "precipitation")
    ).drop("second")
    return LookupTable(members.filter(col("region_name") != ""), ["station"]).join(
        valid_readings
    )
