from pathlib import Path

import pytest

from stationlab.cli import main
from stationlab.plans import reports
from stationlab.plans.reports import REPORTS, ReportOptions
from tests.support import read_output_lines, make_reading, write_rows

TEMPERATURES = [
    make_reading(1, "1949-07-01", "12:00:00", 40.0),
    make_reading(1, "1955-07-01", "12:00:00", 20.0),
    make_reading(2, "2013-07-03", "06:00:00", 10.0),
    make_reading(2, "2013-07-03", "12:00:00", 30.0),
    make_reading(2, "2013-07-03", "18:00:00", 30.0, "Y"),
    make_reading(2, "2013-07-04", "06:00:00", 12.0),
    make_reading(10, "2013-07-04", "12:00:00", 25.0),
    make_reading(10, "2013-12-31", "23:00:00", -5.0),
    make_reading(10, "2015-07-01", "12:00:00", 15.0),
]
PRECIPITATION = [
    make_reading(1, "2013-07-03", "06:00:00", 150.0),
    make_reading(2, "2013-07-03", "06:00:00", 60.0),
    make_reading(2, "2013-07-03", "07:00:00", 40.0),
    make_reading(2, "2013-07-04", "06:00:00", 20.0),
    make_reading(10, "2013-07-03", "06:00:00", 80.0),
    make_reading(10, "1992-07-03", "06:00:00", 5.0),
]
EXPECTED_OUTPUT_LINES = {
    "yearly_extremes": ["2013;30.0;-5.0", "1955;20.0;20.0"],
    "yearly_max_stations": [
        "year,station,max_value",
        "2013,2,30.0",
        "2013,2,30.0",
        "1955,1,20.0",
    ],
    "yearly_min_stations": ["year,station,min_value", "1955,1,20.0", "2013,10,-5.0"],
    "monthly_readings_at_least": ["2013;7;5", "1955;7;1"],
    "monthly_readings_above": [
        "year,month,n_readings",
        "2013,7,4",
        "2015,7,1",
        "1955,7,1",
        "1949,7,1",
    ],
    "monthly_stations_at_least": ["2013;7;2", "1955;7;1"],
    "monthly_stations_above": [
        "year,month,n_stations",
        "2013,7,2",
        "2015,7,1",
        "1955,7,1",
        "1949,7,1",
    ],
    "monthly_mean_by_station": ["2013;12;10;-5.0", "2013;7;10;25.0", "2013;7;2;16.0"],
    "monthly_mean_ranked": [
        "year,month,station,avg_value",
        "2013,7,10,25.0",
        "1955,7,1,20.0",
        "2013,7,2,16.0",
        "2013,12,10,-5.0",
    ],
    "station_screen": ["station,max_temp,max_daily_precip", "2,30.0,100.0"],
    "regional_monthly_precip": ["year,month,avg_precip", "2013,7,100.0"],
}


@pytest.fixture
def data(tables):
    return tables(
        temperature_readings=TEMPERATURES,
        precipitation_readings=PRECIPITATION,
        region_stations=[(station_id, "ostmere") for station_id in (2, 10, 10, 99)],
    )


def get_modification_times(output_dir: Path) -> dict[str, int]:
    return {
        part.parent.name: part.stat().st_mtime_ns
        for part in output_dir.glob("*/part-*")
    }


def test_each_report_is_written_as_single_sorted_file(spark, data, tmp_path):
    assert main(["reports", "--data", data, "--output", str(tmp_path)]) == 0
    assert {
        name: read_output_lines(tmp_path / name) for name in REPORTS
    } == EXPECTED_OUTPUT_LINES


def test_precipitation_threshold_tolerates_floating_point_error(spark, tables):
    data = tables(
        temperature_readings=[make_reading(1, None, None, 25.0)],
        precipitation_readings=[make_reading(1, "2013-07-03", None, 0.1)] * 1000,
    )
    assert reports.station_screen(spark, data).collect() == [(1, 25.0, 100.0)]


def test_text_reports_reject_existing_output_dir(spark, data, tmp_path):
    with pytest.raises(FileExistsError, match="already exists"):
        reports.yearly_extremes(spark, data, ReportOptions(output=str(tmp_path)))


def test_restart_skips_completed_reports_and_rebuilds_incomplete_ones(
    spark, data, tmp_path
):
    options = ReportOptions(output=str(tmp_path))
    names = ["station_screen", "yearly_extremes"]
    reports.run_station_reports(spark, data, options, names[:1])
    original_mtime = get_modification_times(tmp_path)["station_screen"]
    # Simulate an interrupted run: a staging directory and a part file with no completion marker.
    (tmp_path / "yearly_extremes" / "_draft-0").mkdir(parents=True)
    for stale_file in ("_draft-0/part-0.txt", "part-000000.txt"):
        (tmp_path / "yearly_extremes" / stale_file).write_text("2013;30")

    counts = reports.run_station_reports(spark, data, options, names).collect()

    assert dict(counts) == {"station_screen": 1, "yearly_extremes": 2}
    assert get_modification_times(tmp_path)["station_screen"] == original_mtime
    assert (
        read_output_lines(tmp_path / "yearly_extremes")
        == EXPECTED_OUTPUT_LINES["yearly_extremes"]
    )


def test_report_is_rebuilt_when_its_options_change(spark, data, tmp_path):
    command = ["reports", "yearly_extremes", "--data", data, "--output", str(tmp_path)]
    assert main(command) == 0
    assert main([*command, "--years", "1940", "1950"]) == 0
    assert read_output_lines(tmp_path / "yearly_extremes") == ["1949;40.0;40.0"]


def test_report_is_rebuilt_when_its_own_input_changes(spark, data, tmp_path):
    names = ["yearly_extremes", "regional_monthly_precip"]
    command = ["reports", *names, "--data", data, "--output", str(tmp_path)]
    assert main(command) == 0
    original_mtime = get_modification_times(tmp_path)["regional_monthly_precip"]
    updated_readings = [*TEMPERATURES, make_reading(1, "2014-07-01", None, 35.0)]
    write_rows(
        Path(data, "temperature_readings.parquet"),
        "temperature_readings",
        updated_readings,
    )
    assert main(command) == 0
    assert read_output_lines(tmp_path / "yearly_extremes") == [
        "2014;35.0;35.0",
        *EXPECTED_OUTPUT_LINES["yearly_extremes"],
    ]
    assert get_modification_times(tmp_path)["regional_monthly_precip"] == original_mtime


def test_failed_report_fails_run_without_blocking_other_reports(spark, data, tmp_path):
    temperature_arg = f"temperature_readings={data}/temperature_readings.parquet"
    names = ["station_screen", "yearly_extremes"]
    assert (
        main(["reports", *names, "--table", temperature_arg, "--output", str(tmp_path)])
        == 1
    )
    assert list(get_modification_times(tmp_path)) == ["yearly_extremes"]


def test_malformed_csv_fails_dependent_reports_until_fixed(spark, data, tmp_path):
    csv_path = tmp_path / "temperatures.csv"
    output = tmp_path / "out"
    command = [
        "reports",
        "yearly_extremes",
        "monthly_readings_at_least",
        "regional_monthly_precip",
    ]
    command += [
        "--data",
        data,
        "--table",
        f"temperature_readings={csv_path}",
        "--output",
        str(output),
    ]
    csv_path.write_text("1;2013-07-04;;made-up nonsense;G\n")
    assert main(command) == 1
    assert list(get_modification_times(output)) == ["regional_monthly_precip"]
    csv_path.write_text("1;2013-07-04;;12.5;G\n")
    assert main(command) == 0
    assert read_output_lines(output / "yearly_extremes") == ["2013;12.5;12.5"]
