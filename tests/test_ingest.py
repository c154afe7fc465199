"""Tests for ingest job outputs. All input lines are synthetic."""

import datetime as dt
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from stationlab.operators.corrections import MONTH_KEY
from stationlab.plans import ingest, network
from stationlab.sources.deliveries import ERROR_TYPES
from stationlab.sources.revisions import VersionedTable
from tests.awkward_tables import generate_edge_case_tables
from tests.support import (
    assert_same_rows,
    read_output_lines,
    make_reading,
    to_tuples,
    station,
    write_rows,
)


def make_delivery(line_id, feed, raw_line, received_day=1):
    return line_id, "file", feed, dt.datetime(2018, 1, received_day), raw_line


def test_every_reading_line_is_accepted_or_quarantined_once(spark, tables, tmp_path):
    lines = generate_edge_case_tables()["reading_lines"]
    data = tables(reading_lines=lines)
    for _ in range(2):
        accepted = ingest.ingest_reading_files(spark, data, str(tmp_path)).collect()
        quarantined = spark.read.parquet(str(tmp_path / "quarantine")).collect()
        assert sorted(row.line_id for row in accepted + quarantined) == [
            line[0] for line in lines
        ]
    assert all(row.raw_line == lines[row.line_id][-1] for row in quarantined)
    assert {row.fault for row in quarantined} == {*ERROR_TYPES, "feed"}


@pytest.mark.parametrize(
    ("job", "layouts"),
    [
        (ingest.ingest_point_files, {"unlabeled", "label_first", "label_last"}),
        (ingest.ingest_category_files, {"categories"}),
    ],
)
def test_every_training_line_is_accepted_or_quarantined_once(
    spark, tables, tmp_path, job, layouts
):
    lines = generate_edge_case_tables()["point_lines"]
    accepted = job(spark, tables(point_lines=lines), str(tmp_path)).collect()
    quarantined = spark.read.parquet(str(tmp_path / "quarantine")).collect()
    expected = [line_id for line_id, _, layout, _ in lines if layout in layouts]
    assert accepted and quarantined
    assert sorted(row.line_id for row in accepted + quarantined) == expected


def test_delivery_upsert_is_idempotent(spark, tables, tmp_path):
    lines = [
        make_delivery(1, "temperature", "1;2013-07-04;06:00:00;7;", received_day=2),
        make_delivery(2, "temperature", "1;2013-07-04;06:00:00;8;G"),
        make_delivery(3, "temperature", "1;2013-07-05;06:00:00;9;G"),
    ]
    undated = make_reading(1, None, "06:00:00", 3.0)
    archive = [make_reading(1, "2013-07-04", "06:00:00", 1.0)] * 2 + [undated] * 2
    data = tables(temperature_readings=archive, reading_lines=lines)
    merged = to_tuples(ingest.upsert_temperature_deliveries(spark, data, str(tmp_path)))
    expected = [
        (*make_reading(1, "2013-07-04", "06:00:00", 7.0, None), "updated"),
        (*make_reading(1, "2013-07-05", "06:00:00", 9.0), "inserted"),
        *[(*undated, "kept")] * 2,
    ]
    assert_same_rows(merged, expected)

    readings = [row[:-1] for row in merged]
    in_place_paths = {
        "temperature_readings": tmp_path,
        "reading_lines": f"{data}/reading_lines.parquet",
    }
    rerun = ingest.upsert_temperature_deliveries(spark, in_place_paths, str(tmp_path))
    assert_same_rows(rerun.drop("origin"), readings)


def test_refresh_writes_only_affected_months_and_is_idempotent(spark, tables, tmp_path):
    data = tables(
        precipitation_readings=[
            make_reading(1, "2013-06-30", "06:00:00", 4.0),
            make_reading(1, "2013-07-01", "06:00:00", 1.0),
            *[make_reading(1, "2013-07-02", "06:00:00", 2.0)] * 2,
        ],
        reading_lines=[
            make_delivery(1, "precipitation", "1;2013-07-02;06:00:00;0.5;G"),
            make_delivery(2, "precipitation", "2;2013-07-02;06:00:00;3;G"),
        ],
    )
    table = VersionedTable(spark, str(tmp_path), MONTH_KEY)
    first = ingest.refresh_monthly_precip(spark, data, table.folder)
    second = ingest.refresh_monthly_precip(spark, data, table.folder)
    assert_same_rows(first, [(1, 2013, 7, 5.0, 1.5), (2, 2013, 7, None, 3.0)])
    assert_same_rows(second, [(1, 2013, 7, 1.5, 1.5), (2, 2013, 7, 3.0, 3.0)])
    assert_same_rows(
        table.read(), [(1, 2013, 6, 4.0), (1, 2013, 7, 1.5), (2, 2013, 7, 3.0)]
    )
    assert table.changes(1).count() == 2


def test_refresh_includes_earlier_deliveries_and_archive_changes(
    spark, tables, tmp_path
):
    archive = [make_reading(1, "2013-07-01", "06:00:00", 1.0)]
    data = tables(precipitation_readings=archive)

    def refresh(raw_line, received_day):
        lines = [make_delivery(1, "precipitation", raw_line, received_day)]
        write_rows(Path(data, "reading_lines.parquet"), "reading_lines", lines)
        return ingest.refresh_monthly_precip(spark, data, str(tmp_path)).first()[3:]

    assert refresh("1;2013-07-02;06:00:00;10;G", 2) == (1, 11)
    assert refresh("1;2013-07-03;06:00:00;5;G", 3) == (11, 16)
    write_rows(
        Path(data, "precipitation_readings.parquet"),
        "precipitation_readings",
        archive * 2,
    )
    assert refresh("1;2013-07-02;06:00:00;99;G", 1) == (17, 17)


def test_export_partitions_by_region_and_rejects_overwrite(spark, tables, tmp_path):
    data = tables(
        precipitation_readings=[make_reading(1, "2013-07-04", "06:00:00", 0.5, "a;b")],
        region_stations=[(1, "north"), (1, "north"), (1, "south")],
    )
    output = tmp_path / "export"
    ingest.export_region_readings(spark, data, str(output))
    with pytest.raises(AnalysisException, match="already exists"):
        ingest.export_region_readings(spark, data, str(output))
    for region in ("north", "south"):
        assert read_output_lines(output / f"region={region}") == [
            "1;2013-07-04;06:00:00;0.5;"
        ]


@pytest.mark.parametrize("unknown", [2, None])
def test_strict_coordinate_lookup_fails_on_unknown_station(spark, tables, unknown):
    stations = [station(1, 1, None, None)]
    matched_reading = make_reading(1, None, None, 5.0)
    data = tables(temperature_readings=[matched_reading], stations=stations)
    enriched = network.readings_with_coordinates(spark, data, strict=True)
    assert enriched.first().status == "no_position"
    data = tables(
        temperature_readings=[matched_reading, make_reading(unknown, None, None, 5.0)],
        stations=stations,
    )
    with pytest.raises(Exception, match="is not in the register"):
        network.readings_with_coordinates(spark, data, strict=True).count()
