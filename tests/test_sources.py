"""Tests for text readers, writers and versioned tables. Malformed lines are synthetic."""

import gzip
import itertools
from pathlib import Path

import pytest
from pyspark.sql.functions import col, raise_error, xxhash64

from stationlab.plans import classifiers, clustering, forecasts, reports
from stationlab.session import session_setting, create_small_dataframe
from stationlab.sources import files, sinks
from stationlab.sources.revisions import VersionedTable
from stationlab.sources.stored import read_table, write_table
from stationlab.sources.tables import load, load_region
from tests.support import (
    INF,
    NAN,
    assert_same_rows,
    read_output_lines,
    query,
    make_reading,
    to_tuples,
    write_rows,
)

VALID_LINE = "1;2013-07-04;06:00:00;1.5;G"


def write_text_table(directory: Path, table_name: str, *lines: str) -> str:
    (directory / f"{table_name}.csv").write_text("".join(f"{line}\n" for line in lines))
    return str(directory)


def test_empty_fields_are_null_and_strings_are_preserved(spark, tmp_path):
    lines = [
        VALID_LINE,
        ";;;;",
        '007;2013-07-04;6:00;NaN; "g" ',
        "2;2013-07-04;;-1.0E-5;",
    ]
    data_dir = write_text_table(tmp_path, "temperature_readings", *lines)
    expected = [
        make_reading(1, "2013-07-04", "06:00:00", 1.5),
        (None,) * 5,
        make_reading(7, "2013-07-04", "6:00", NAN, ' "g" '),
        make_reading(2, "2013-07-04", None, -1e-5, None),
    ]
    assert_same_rows(load(spark, data_dir, "temperature_readings"), expected)


@pytest.mark.parametrize(
    "line",
    [
        "",
        "1;1900-01-01;06:00:00;1.5",
        "1;1900-01-01;06:00:00;1.5;G;more",
        "one;1900-01-01;06:00:00;1.5;G",
        "1;1900-01-01;06:00:00;1,5;G",
        "1;2013-02-30;06:00:00;1.5;G",
        "1;2013-07;06:00:00;1.5;G",
        "1;2010-07-04 junk-xx-yy;06:00:00;1.5;G",
        "1;2010-07-04;06:00:00;68F;G",
        "1;2010-07-04;06:00:00;12d;G",
        "1;2010-07-04;06:00:00;0x1p4;G",
    ],
)
def test_malformed_line_raises_even_if_unused_by_query(spark, tmp_path, line):
    data_dir = write_text_table(tmp_path, "temperature_readings", VALID_LINE, line)
    with pytest.raises(
        Exception, match="Unreadable line in .*temperature_readings.csv"
    ):
        reports.yearly_extremes(spark, data_dir)
    with pytest.raises(Exception, match="Unreadable line"):
        load(spark, data_dir, "temperature_readings").count()


def test_line_numbers_are_consecutive_across_files_and_splits(spark, tmp_path):
    table_dir = tmp_path / "cluster_points.csv"
    table_dir.mkdir()
    (table_dir / "a").write_text("".join(f"{n}\n" for n in range(1, 101)))
    (table_dir / "b").write_text("".join(f"{n}\n" for n in range(101, 3001)))
    (table_dir / "c.gz").write_bytes(gzip.compress(b"3001\n3002\n"))
    with session_setting(spark, "spark.sql.files.maxPartitionBytes", "1000"):
        points = load(spark, str(tmp_path), "cluster_points").collect()
    assert_same_rows(points, [(n, [float(n)]) for n in range(1, 3003)])


def test_parses_label_first_and_label_last_layouts(spark, tmp_path):
    data_dir = write_text_table(tmp_path, "labeled_points", "1; 2.5 ;0", "0;;1", ";3;")
    expected_label_first = [
        (1, 1, [2.5, 0.0]),
        (2, 0, [None, 1.0]),
        (3, None, [3.0, None]),
    ]
    expected_label_last = [
        (1, 0, [1.0, 2.5]),
        (2, 1, [0.0, None]),
        (3, None, [None, 3.0]),
    ]
    assert_same_rows(load(spark, data_dir, "labeled_points"), expected_label_first)
    assert_same_rows(
        load(spark, data_dir, "labeled_points", "label_last"), expected_label_last
    )


def test_parses_numeric_formats_and_label_only_lines(spark, tmp_path):
    data_dir = write_text_table(
        tmp_path, "signed_points", "-1;+.5;3.;1e2;-2E-1;NaN;-Infinity", "1", ""
    )
    expected = [(1, -1, [0.5, 3.0, 100.0, -0.2, NAN, -INF]), (2, 1, []), (3, None, [])]
    assert_same_rows(load(spark, data_dir, "signed_points"), expected)


def test_detects_format_of_extensionless_files_from_content(spark, tmp_path):
    (tmp_path / "text" / "region=north").mkdir(parents=True)
    (tmp_path / "text" / "_SUCCESS").touch()
    (tmp_path / "text" / "region=north" / "data").write_text("1;2\n")
    write_rows(tmp_path / "table" / "data", "cluster_points", [(1, [1.0, 2.0])])
    for path in ("text", "text/region=north/data", "text/reg*", "table", "table/data"):
        points_df = load(
            spark, {"cluster_points": f"{tmp_path}/{path}"}, "cluster_points"
        )
        assert_same_rows(points_df, [(1, [1.0, 2.0])])


@pytest.mark.parametrize("line", ["1;two;3", "0.5;2;3", "1f;2d;3F", "1;0x1p4"])
def test_malformed_point_raises(spark, tmp_path, line):
    with pytest.raises(Exception, match="Unreadable line"):
        load(
            spark, write_text_table(tmp_path, "signed_points", line), "signed_points"
        ).count()


def test_category_examples_are_split_on_whitespace(spark, tmp_path):
    data_dir = write_text_table(
        tmp_path, "category_examples", "clear  site;1\t0", " fog x 1 "
    )
    expected = [(1, "clear", "site;1", 0), (2, "fog", "x", 1)]
    assert_same_rows(load(spark, data_dir, "category_examples"), expected)


def test_load_region_uses_first_field_of_region_list_unless_region_is_given(
    spark, tmp_path
):
    data_dir = write_text_table(tmp_path, "region_stations", "1;north", "2;south")
    assert_same_rows(load_region(spark, data_dir, "north"), [(1,)])
    write_text_table(tmp_path, "region_list", "5;Made-up Hill;2.0", "6")
    assert_same_rows(load_region(spark, data_dir), [(5,), (6,)])
    assert_same_rows(load_region(spark, data_dir, "south"), [(2,)])


def test_list_names_returns_visible_files_in_descending_order(spark, tmp_path):
    directory = tmp_path / "odd [name] {1}*"
    assert list(files.list_names(spark, str(directory))) == []
    for name in ("b", "_hidden", "c", "a"):
        files.write_text_atomic(spark, f"{directory}/{name}", "")
    assert list(files.list_names(spark, str(directory))) == ["c", "b", "a"]


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="stations"):
        load(spark, str(tmp_path), "stations")


def as_fields(value) -> str:
    if isinstance(value, tuple | list):
        return ";".join(map(as_fields, value))
    return "" if value is None else str(value)


@pytest.fixture(scope="module")
def as_text(data_root, tmp_path_factory):
    """Export the smallest sample dataset to text and return the Parquet and text directories."""
    parquet_dir = str(data_root / "sf0.001")
    text_dir = tmp_path_factory.mktemp("text")
    queries = {
        "temperature_readings": "FROM temperature_readings",
        "precipitation_readings": "FROM precipitation_readings",
        "stations": "SELECT * EXCLUDE entry_id FROM stations ORDER BY entry_id",
        "region_list": "FROM region_stations WHERE region_name = 'ostmere'",
        "signed_points": "SELECT class_label, features FROM signed_points",
        "cluster_points": "SELECT features FROM cluster_points",
    }
    for name, sql in queries.items():
        write_text_table(
            text_dir, name, *map(as_fields, to_tuples(query(parquet_dir, sql)))
        )
    return parquet_dir, str(text_dir)


@pytest.mark.parametrize(
    "job",
    [
        reports.monthly_mean_by_station,
        reports.regional_monthly_precip,
        forecasts.kernel_day_profile,
        classifiers.svm_fit,
        clustering.kmeans_fit,
    ],
)
def test_text_and_parquet_give_the_same_result(spark, as_text, job):
    parquet_dir, text_dir = as_text
    expected = job(spark, parquet_dir).collect()
    assert expected
    assert_same_rows(job(spark, text_dir), expected)


def test_write_text_rejects_existing_output_and_write_csv_overwrites_it(
    spark, tmp_path
):
    df = create_small_dataframe(
        spark, [(1, None), (2, 0.5)], "a int, b double"
    ).coalesce(1)
    text_dir = str(tmp_path / "text")
    csv_dir = str(tmp_path / "csv")
    assert_same_rows(sinks.write_text(df, text_dir), df)
    with pytest.raises(FileExistsError, match="already exists"):
        sinks.write_text(df.limit(1), text_dir)
    assert read_output_lines(text_dir) == ["1;", "2;0.5"]
    sinks.write_csv(df, csv_dir)
    sinks.write_csv(df.limit(1), csv_dir)
    assert read_output_lines(csv_dir) == ["a,b", "1,"]


def test_overwrite_preserves_unrelated_files_and_keeps_output_on_failure(
    spark, tmp_path
):
    (tmp_path / "notes.csv").write_text("kept")
    sinks.write_csv(spark.range(0, 30, numPartitions=3), str(tmp_path))
    latest_df = sinks.write_csv(spark.range(0, 2, numPartitions=1), str(tmp_path))
    with pytest.raises(Exception, match="made-up failure"):
        failing_df = spark.range(1).select(raise_error("made-up failure").cast("int"))
        sinks.write_csv(failing_df, str(tmp_path))
    assert_same_rows(latest_df, [(0,), (1,)])
    assert (tmp_path / "notes.csv").read_text() == "kept" and not list(
        tmp_path.glob("_draft*")
    )


def test_parallel_sort_order_is_preserved_in_single_file_and_part_files(
    spark, tmp_path
):
    df = sinks.sort_in_parallel(
        spark.range(600_000).select(xxhash64("id")).toDF("n"), ["n"]
    )
    sinks.write_csv(df, str(tmp_path / "one"))
    sinks.write_text(df, str(tmp_path / "many"), parts=True)
    header, *lines = read_output_lines(tmp_path / "one")
    assert header == "n" and len(lines) == 600_000 and lines == sorted(lines, key=int)
    parts = sorted((tmp_path / "many").glob("part-*"))
    assert (
        len(parts) > 1
        and [line for part in parts for line in part.read_text().split()] == lines
    )


def test_part_files_from_another_writer_block_write_and_are_preserved(spark, tmp_path):
    spark.range(0, 3, 1, 1).write.csv(output_dir := str(tmp_path / "out"))
    for write in (sinks.write_csv, write_table):
        with pytest.raises(FileExistsError, match="part-00000-"):
            write(spark.range(1), output_dir)
    assert read_output_lines(output_dir) == ["0", "1", "2"]


def test_overwritten_table_is_readable_as_plain_parquet(spark, tmp_path):
    original_df = write_table(spark.range(0, 6, 1, 3), str(tmp_path))
    write_table(original_df.filter("id > 3"), str(tmp_path))
    for recursive in (False, True):
        result_df = spark.read.parquet(str(tmp_path), recursiveFileLookup=recursive)
        assert_same_rows(result_df, [(4,), (5,)])


@pytest.mark.parametrize("moves", [0, 1, 3])
def test_table_recovers_from_interrupted_publish(spark, tmp_path, monkeypatch, moves):
    path = str(tmp_path)
    original_publish = files.publish
    call_counter = itertools.count()

    def publish_or_fail(*args):
        if next(call_counter) == moves:
            raise InterruptedError("made-up stop")
        original_publish(*args)

    write_table(spark.range(0, 2, 1, 2), path)
    monkeypatch.setattr(files, "publish", publish_or_fail)
    with pytest.raises(InterruptedError):
        write_table(spark.range(2, 4, 1, 2), path)
    assert_same_rows(
        write_table(read_table(spark, path, "id long"), path), [(2,), (3,)]
    )


class TestVersionedTable:
    @pytest.fixture
    def rows(self, spark):
        return lambda *pairs: create_small_dataframe(spark, pairs, "key int, value int")

    def test_read_returns_latest_revision_per_key(self, spark, tmp_path, rows):
        table = VersionedTable(spark, str(tmp_path), ["key"])
        table.replace(rows((1, 10), (2, 20), (None, 30)))
        table.upsert(rows((2, None), (None, 31), (3, 40)))
        table.upsert(rows((1, 0), (3, 41)), present=col("value") > 0)
        reopened = VersionedTable(spark, str(tmp_path))
        assert_same_rows(reopened.read(), [(2, None), (None, 31), (3, 41)])

    def test_precedence_columns_override_write_order(self, spark, tmp_path, rows):
        table = VersionedTable(spark, str(tmp_path), ["key"], precedence=["value"])
        table.upsert(rows((1, 9)))
        table.upsert(rows((1, 3)))
        assert_same_rows(table.read(), [(1, 9)])

    def test_append_is_idempotent_per_revision(self, spark, tmp_path, rows):
        table = VersionedTable(spark, str(tmp_path))
        for revision in (0, 1, 1, 0):
            table.append(rows((revision, 5)), revision)
        assert_same_rows(table.read(), [(0, 5), (1, 5)])

    def test_failed_write_leaves_table_unchanged_and_can_be_retried(
        self, spark, tmp_path, rows
    ):
        table = VersionedTable(spark, str(tmp_path))
        table.replace(rows((1, 10)))
        with pytest.raises(Exception, match="made-up failure"):
            table.replace(
                spark.range(1).select(raise_error("made-up failure").cast("int"))
            )
        assert_same_rows(table.read(), [(1, 10)])
        table.replace(table.read().withColumn("value", col("value") + 1))
        assert_same_rows(table.read(), [(1, 11)])

    def test_compaction_merges_and_deletes_only_recent_revisions(
        self, spark, tmp_path, rows
    ):
        VersionedTable(spark, str(tmp_path), ["key"]).upsert(rows((9, 9)))
        (previous_run_revision,) = tmp_path.glob("revisions/0*")
        table = VersionedTable(spark, str(tmp_path), ["key"], compact_every=2)
        for write_count in range(2, 8):
            table.upsert(
                rows((write_count % 3, write_count)), present=col("value") != 6
            )
            scanned_dirs = {Path(file).parent for file in table.read().inputFiles()}
            assert len(scanned_dirs) == write_count.bit_count()
        assert_same_rows(table.read(), [(9, 9), (1, 7), (2, 5)])
        assert (
            previous_run_revision.exists()
            and len(list(tmp_path.glob("revisions/0*"))) == 6
        )

    def test_read_by_key_prunes_partitions(self, spark, tmp_path, rows):
        table = VersionedTable(spark, str(tmp_path), ["key"], partition=col("key") % 10)
        for updates_df in (
            rows(),
            rows((1, 10), (2, 20), (11, 30)),
            rows((1, 11), (3, 40)),
        ):
            table.upsert(updates_df)
        matched_df = table.read(matching=rows((1, 0)).select("key"))
        assert {Path(file).parent.name for file in matched_df.inputFiles()} == {
            "part=1"
        }
        assert_same_rows(matched_df, [(1, 11)])
        assert table.read(matching=rows((5, 0)).select("key")).isEmpty()
