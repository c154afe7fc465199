"""Tests for streaming restarts and incremental file ingestion. All input lines are synthetic."""

import datetime as dt
import itertools
from pathlib import Path

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException

from stationlab.plans import streams
from stationlab.plans.catalog import JOBS
from stationlab.sources.revisions import VersionedTable
from tests.awkward_tables import generate_edge_case_tables
from tests.support import (
    SQL_STATEMENTS,
    assert_matches_sql,
    assert_same_rows,
    query,
    make_reading,
    write_rows,
)


def add_stream_input_file(base_dir: Path, table_name: str, rows) -> dict[str, str]:
    """Add a Parquet file to a stream's input directory and return the table-to-path mapping."""
    input_dir = base_dir / table_name
    write_rows(
        input_dir / f"{len(list(input_dir.glob('*')))}.parquet", table_name, rows
    )
    return {table_name: str(input_dir)}


@pytest.mark.parametrize(
    "name", [name for name in SQL_STATEMENTS if name.startswith("stream_")]
)
def test_batch_replay_is_idempotent_after_failure_at_each_write(
    spark, tables, tmp_path, monkeypatch, name
):
    data_dir = tables(**generate_edge_case_tables())
    original_store = VersionedTable._store

    def store_then_fail(table, df, revision, *args):
        original_store(table, df, revision, *args)
        if revision == 1:
            raise InterruptedError("made-up stop")

    monkeypatch.setattr(VersionedTable, "_store", store_then_fail)
    for restarts in itertools.count():
        try:
            result_df = JOBS[name](spark, data_dir, str(tmp_path))
            break
        except StreamingQueryException as error:
            assert "made-up stop" in str(error) and restarts < 3
    assert (
        restarts > 0
        and len(list((tmp_path / "checkpoint" / "commits").glob("[0-9]*"))) >= 3
    )
    assert_matches_sql(result_df, data_dir, SQL_STATEMENTS[name])


def test_rejected_and_late_lines_are_recorded_exactly_once(spark, tables, tmp_path):
    data_dir = tables(**generate_edge_case_tables())
    valid_ids_sql = f"SELECT line_id FROM ({SQL_STATEMENTS['ingest_reading_files']})"
    for _ in range(2):
        streams.stream_upsert_readings(spark, data_dir, str(tmp_path / "a"))
        totals_df = streams.stream_daily_precip_deadline(
            spark, data_dir, str(tmp_path / "b")
        )
    rejected_sql = f"""
        SELECT line_id, file_name, raw_line FROM reading_lines WHERE line_id NOT IN ({valid_ids_sql})
    """
    quarantine_df = VersionedTable(spark, str(tmp_path / "a" / "quarantine")).read()
    assert_same_rows(quarantine_df.drop("fault"), query(data_dir, rejected_sql))
    late_ids = [
        row.line_id
        for row in VersionedTable(spark, str(tmp_path / "b" / "late")).read().collect()
    ]
    assert (
        len(late_ids)
        == len(set(late_ids))
        == sum(row.n_late for row in totals_df.collect())
        > 0
    )


def test_station_screen_drops_stations_that_exceed_a_threshold(spark, tmp_path):
    temperature_rows = [
        make_reading(station, "2013-07-04", None, 27.0) for station in (1, 2)
    ]
    precip_rows = [
        make_reading(station, "2013-07-04", None, 60.0 * station) for station in (1, 2)
    ]
    sources = add_stream_input_file(tmp_path, "temperature_readings", temperature_rows)
    sources |= add_stream_input_file(tmp_path, "precipitation_readings", precip_rows)
    output_dir = str(tmp_path / "out")
    assert streams.stream_station_screen(spark, sources, output_dir).collect() == [
        (2, 27.0, 120.0)
    ]
    add_stream_input_file(tmp_path, "precipitation_readings", precip_rows)
    assert streams.stream_station_screen(spark, sources, output_dir).collect() == [
        (1, 27.0, 120.0)
    ]
    add_stream_input_file(
        tmp_path, "temperature_readings", [make_reading(1, None, None, 30.1)]
    )
    assert streams.stream_station_screen(spark, sources, output_dir).collect() == []


def test_negative_precipitation_recomputes_maximum_across_months(spark, tmp_path):
    precip_rows = [
        make_reading(1, "2013-07-04", None, 250.0),
        make_reading(1, "1999-01-01", None, 110.0),
    ]
    sources = add_stream_input_file(
        tmp_path, "temperature_readings", [make_reading(1, None, None, 27.0)]
    )
    sources |= add_stream_input_file(tmp_path, "precipitation_readings", precip_rows)
    assert streams.stream_station_screen(
        spark, sources, str(tmp_path / "out")
    ).isEmpty()
    add_stream_input_file(
        tmp_path,
        "precipitation_readings",
        [make_reading(1, "2013-07-04", None, -200.0)],
    )
    result_df = streams.stream_station_screen(spark, sources, str(tmp_path / "out"))
    assert result_df.collect() == [(1, 27.0, 110.0)]


def test_single_month_batch_reads_only_its_partition(spark, tmp_path):
    def ingest_days(*id_date_pairs):
        lines = [
            (
                n,
                "a",
                "precipitation",
                dt.datetime.fromisoformat(day),
                f"1;{day};0{n}:00:00;1.5;G",
            )
            for n, day in id_date_pairs
        ]
        sources = add_stream_input_file(tmp_path, "reading_lines", lines)
        return streams.stream_daily_precip_deadline(
            spark, sources, str(tmp_path / "out")
        )

    ingest_days((1, "2018-01-05"), (2, "2018-02-05"))
    (january_file,) = tmp_path.glob("out/timely/revisions/*/part=201801/*.parquet")
    january_file.write_text(
        "made-up damage, which any reader of this file would fail on"
    )
    totals_df = ingest_days((3, "2018-02-05")).select("n_readings", "total_precip")
    assert_same_rows(totals_df, [(1, 1.5), (2, 3.0)])


def test_single_file_source_allows_inserts_but_rejects_deletes_between_runs(
    spark, tmp_path
):
    def run(*temperatures):
        rows = [make_reading(1, "2013-07-04", None, value) for value in temperatures]
        write_rows(
            tmp_path / "temperature_readings.parquet", "temperature_readings", rows
        )
        return streams.stream_yearly_extremes(
            spark, str(tmp_path), str(tmp_path / "out")
        ).first()

    assert run(20.0) == (2013, 1, 20.0, 1, 20.0, 1)
    assert run(20.0, 35.0, 20.0) == run(20.0, 20.0, 35.0) == (2013, 3, 35.0, 1, 20.0, 1)
    with pytest.raises(ValueError, match="have changed"):
        run(20.0, 35.0)


def test_late_text_file_updates_only_affected_monthly_mean(spark, tmp_path):
    input_dir = tmp_path / "temperature_readings.csv"
    output_dir = str(tmp_path / "out")
    input_dir.mkdir()
    (input_dir / "a").write_text(
        "1;1960-07-01;;10;\n1;1960-07-02;;20;\n1;2013-01-01;;0;\n"
    )
    streams.stream_monthly_mean(spark, str(tmp_path), output_dir)
    (input_dir / "b").write_text("1;1960-07-01;;14;\n")
    result_df = streams.stream_monthly_mean(spark, str(tmp_path), output_dir)
    assert_same_rows(result_df, [(1960, 7, 1, 2, 16.0), (2013, 1, 1, 1, 0.0)])
    assert_same_rows(
        VersionedTable(spark, f"{output_dir}/result").changes(1),
        [(1960, 7, 1, 2, 16.0)],
    )
    assert {path.name for path in Path(output_dir).iterdir()} == {
        "checkpoint",
        "result",
    }


def test_classifier_reuses_model_after_restart(spark, tmp_path):
    examples = [
        (1, "a", "x", 0),
        (2, "a", "x", 0),
        (3, "a", "x", 1),
        (4, "a", "x", None),
    ]
    sources = add_stream_input_file(tmp_path, "category_examples", examples)
    output_dir = str(tmp_path / "out")
    streams.stream_naive_bayes_classify(spark, sources, output_dir)
    add_stream_input_file(
        tmp_path,
        "category_examples",
        [(5, "a", "x", None), (6, "a", "x", 1), (7, "a", "x", 1)],
    )
    result_df = streams.stream_naive_bayes_classify(spark, sources, output_dir)
    assert_same_rows(result_df, [(4, 1 / 3, 0), (5, 1 / 3, 0)])


def test_streaming_kmeans_centroids_match_means_of_separated_clusters(spark, tmp_path):
    noise = np.random.default_rng(2).normal(size=(3, 300, 3))
    clusters = noise + np.array([[-40.0], [0.0], [40.0]])[:, None]
    sources = add_stream_input_file(tmp_path, "cluster_points", [(0, None)])
    output_dir = str(tmp_path / "out")
    assert streams.stream_kmeans_update(spark, sources, output_dir).isEmpty()
    for batch in np.split(clusters, [50, 120], axis=1):
        add_stream_input_file(
            tmp_path, "cluster_points", enumerate(batch.reshape(-1, 3).tolist())
        )
        rows = streams.stream_kmeans_update(spark, sources, output_dir).collect()
    np.testing.assert_allclose(
        sorted(row.centre for row in rows), clusters.mean(axis=1)
    )
    assert [row.weight for row in rows] == [300] * 3


def test_streaming_kmeans_starts_from_one_distinct_vector_and_applies_decay(
    spark, tmp_path
):
    def update(*positions):
        sources = add_stream_input_file(
            tmp_path, "cluster_points", enumerate([x] for x in positions)
        )
        return streams.stream_kmeans_update(
            spark, sources, str(tmp_path / "out"), 1, k=2, decay=0.5
        )

    assert_same_rows(update(0.0, 0.0), [(0, [0.0], 2.0)])
    assert_same_rows(update(0.0), [(0, [0.0], 2.0)])
    assert_same_rows(update(9.0, 9.0), [(0, [0.0], 1.0), (1, [9.0], 2.0)])
    assert_same_rows(update(11.0), [(0, [0.0], 0.5), (1, [10.0], 2.0)])
