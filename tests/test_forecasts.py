import numpy as np
import pytest

from stationlab.forecasting.history import Bandwidths
from stationlab.forecasting.targets import forecast_targets
from stationlab.operators.register import get_station_positions
from stationlab.plans import climate, forecasts, forecasts_sql
from stationlab.plans.shared_sql import POSITIONS
from stationlab.sources.tables import load
from tests.awkward_tables import generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    read_output_lines,
    query,
    make_reading,
    to_tuples,
    station,
)
from tests.test_reports import TEMPERATURES

STATIONS = [
    station(1, 1, 58.4274, 14.826),
    station(2, 2, 58.4274, 15.826),
    station(3, 10, 59.4274, 14.826),
]


def test_hourly_forecast_uses_only_earlier_readings(spark, tables):
    data = tables(temperature_readings=TEMPERATURES, stations=STATIONS)
    expected = [
        (0, 5, 26.223627, 20.000116),
        (12, 6, 25.264594, 29.857658),
        (24, 7, 24.067518, 17.330592),
    ]
    profile = forecasts.kernel_day_profile(spark, data, hours=[0, 12, 24])
    assert_same_rows(profile, expected, abs_tol=1e-6)


def test_day_profile_writes_unmatched_count_and_rejects_overwrite(
    spark, tables, tmp_path
):
    unmatched = [
        make_reading(station_id, "2013-07-01", "12:00:00", 99.0)
        for station_id in (None, 4, 5)
    ]
    data = tables(
        temperature_readings=TEMPERATURES + unmatched,
        stations=[*STATIONS, station(4, 4, None, 1.0)],
    )
    output = tmp_path / "out"
    forecasts.kernel_day_profile(spark, data, str(output))
    assert [int(line.split(";")[0]) for line in read_output_lines(output)] == list(
        range(24, 3, -2)
    )
    assert (output / "_UNPLACED_READINGS").read_text() == "3\n"
    with pytest.raises(FileExistsError, match="already exists"):
        forecasts.kernel_day_profile(spark, data, str(output))


def test_unmatched_readings_are_counted_regardless_of_date_or_value(
    spark, tables, tmp_path
):
    unusable = [("2014-01-01", "12:00:00", 1.0), ("2013-07-01", None, None)]
    readings = [
        make_reading(station_id, *fields)
        for station_id in (1, 2)
        for fields in unusable
    ]
    data = tables(temperature_readings=readings, stations=[station(1, 1, 58.0, 15.0)])
    profile = forecasts.kernel_day_profile(
        spark, data, str(tmp_path / "out"), hours=[12]
    )
    assert_same_rows(profile, [(12, 0, None, None)])
    assert (tmp_path / "out" / "_UNPLACED_READINGS").read_text() == "2\n"


def test_batched_target_forecasts_match_reference_sql(spark, tables):
    data = tables(**generate_edge_case_tables())
    readings, stations, targets = (
        load(spark, data, name)
        for name in ("temperature_readings", "stations", "forecast_targets")
    )
    batched = forecast_targets(
        readings, get_station_positions(stations), targets, targets_per_scan=3
    )
    assert_matches_sql(batched, data, forecasts_sql.KERNEL_FORECAST_TARGETS)


def test_sampled_forecast_matches_exact_forecast_on_sample(spark, archive, tables):
    sample = tables(
        temperature_readings=to_tuples(climate.sample_readings(spark, archive)),
        stations=to_tuples(query(archive, "FROM stations")),
    )
    expected = query(sample, forecasts_sql.KERNEL_DAY_PROFILE)
    assert_same_rows(forecasts.kernel_forecast_sampled(spark, archive), expected)


def test_rejects_invalid_parameters(spark, tables):
    with pytest.raises(ValueError, match="positive"):
        Bandwidths(km=0)
    with pytest.raises(ValueError, match="from 0 to 24"):
        forecasts.kernel_day_profile(spark, tables(), hours=[25])
    with pytest.raises(ValueError, match="no place on the globe"):
        forecasts.kernel_weights(spark, tables(), latitude=158.4)


def station_forecast_errors(spark, data):
    """Return lattice minus exact pairwise forecasts, skipping stations with negligible weight."""
    sql = f"""
        SELECT station, latitude, longitude, coalesce(sum(k_date * k_time), 0),
               coalesce(sum(k_date * k_time * temperature), 0)
        FROM {POSITIONS} LEFT JOIN ({forecasts_sql.KERNEL_WEIGHTS}) USING (station) GROUP BY ALL
    """
    station_ids, *coords, weights, totals = (
        np.array(c) for c in query(data, sql).columns
    )
    lat, lon = np.radians(coords)
    unit_vectors = np.array(
        [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)]
    ).T
    km = (
        2
        * 6367
        * np.arcsin(
            np.linalg.norm(unit_vectors[:, None] - unit_vectors, axis=2).clip(max=2) / 2
        )
    )
    kernel = np.exp(-((km / 100) ** 2))
    actual = dict(forecasts.kernel_forecast_all_stations(spark, data).collect())
    assert sorted(actual) == sorted(station_ids)
    exact = zip(station_ids, kernel @ totals, kernel @ weights)
    return np.array(
        [
            actual[station_id] - total / weight
            for station_id, total, weight in exact
            if weight >= 1e-3
        ]
    )


def test_station_forecasts_are_within_tolerance_on_archive(spark, archive):
    errors = station_forecast_errors(spark, archive)
    assert len(errors) > 100 and np.abs(errors).max() < 0.005


@pytest.mark.parametrize(
    ("latitudes", "longitudes"),
    [
        pytest.param((87, 90), (-180, 180), id="north pole"),
        pytest.param((-90, -88), (-180, 180), id="south pole"),
        pytest.param((-3, 3), (177, 183), id="date line"),
        pytest.param((55, 62), (11, 20), id="mid-latitudes"),
    ],
)
def test_station_forecasts_handle_steep_gradients(spark, tables, latitudes, longitudes):
    rng = np.random.default_rng(3)
    coords = [(latitudes[0], 0.0), (latitudes[1], 180.0)]
    coords += zip(
        rng.uniform(*latitudes, 60), (rng.uniform(*longitudes, 60) + 180) % 360 - 180
    )
    readings = [
        make_reading(station_id, "2013-07-03", "12:00:00", 30.0 * (station_id % 2))
        for station_id in range(12)
        for _ in range(5000 if station_id == 3 else 1)
    ]
    stations = [
        station(i, i, float(lat), float(lon)) for i, (lat, lon) in enumerate(coords)
    ]
    errors = station_forecast_errors(
        spark, tables(temperature_readings=readings, stations=stations)
    )
    assert len(errors) > 30 and np.abs(errors).max() < 0.1
