"""Tests for the physical plan properties that determine how jobs scale to a large archive."""

import re

import pytest

from stationlab.forecasting.day import DayForecaster
from stationlab.operators import corrections, reports
from stationlab.operators.register import get_station_positions
from stationlab.plans import classifiers, climate, clustering, forecasts, network
from stationlab.plans.reports import run_station_reports
from stationlab.sources.deliveries import parse_reading_lines
from stationlab.sources.tables import load, load_region


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count_plan_operators(plan: str, name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {name}\b", plan, re.MULTILINE))


def test_year_filter_is_pushed_down_and_columns_are_pruned(spark, archive, plan_of):
    readings = load(spark, archive, "temperature_readings")
    plan = plan_of(reports.yearly_extremes(readings, (1950, 2014)))
    assert (
        "GreaterThanOrEqual(obs_date,1950-01-01), LessThanOrEqual(obs_date,2014-12-31)"
        in plan
    )
    assert "ReadSchema: struct<obs_date:date,temperature:double>" in plan
    assert count_plan_operators(plan, "Exchange") == 1 and "partial_max" in plan


def test_extreme_readings_plan_has_no_window_or_sort(spark, archive, plan_of):
    plan = plan_of(
        reports.find_extreme_readings(
            load(spark, archive, "temperature_readings"), "max"
        )
    )
    assert (
        count_plan_operators(plan, "Window") == count_plan_operators(plan, "Sort") == 0
    )


def test_region_filter_is_applied_before_shuffle(spark, archive, plan_of):
    readings = load(spark, archive, "precipitation_readings")
    plan = plan_of(
        reports.regional_monthly_precipitation(readings, load_region(spark, archive))
    )
    nodes = re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)
    assert (
        nodes.index("BroadcastHashJoin")
        < nodes.index("HashAggregate")
        < nodes.index("Exchange")
    )


@pytest.mark.usefixtures("no_broadcast")
def test_merge_shuffles_only_affected_months_once(spark, archive, monkeypatch, capsys):
    checkpointed = []
    original_checkpoint = corrections.checkpoint
    monkeypatch.setattr(
        corrections,
        "checkpoint",
        lambda df: checkpointed.append(df) or original_checkpoint(df),
    )
    readings = load(spark, archive, "temperature_readings")
    updates = parse_reading_lines(load(spark, archive, "reading_lines")).accepted
    merged = corrections.merge_deliveries(readings, updates, "temperature")

    def count_shuffles_per_archive_scan(df) -> list[int]:
        counts, node_path = [], []
        df.explain()
        for line in (
            capsys.readouterr().out.partition("== Initial Plan ==")[0].splitlines()
        ):
            depth = len(line) - len(node := line.lstrip(" :+-"))
            node_path = [entry for entry in node_path if entry[0] < depth] + [
                (depth, node)
            ]
            if node.startswith("FileScan") and "temperature#" in node:
                counts.append(sum(name.startswith("Exchange") for _, name in node_path))
        return counts

    assert list(map(count_shuffles_per_archive_scan, [*checkpointed, merged])) == [
        [],
        [1],
        [0],
    ]
    assert 0 < checkpointed[-1].count() < readings.count() / 2


def forecast_one_day(spark, data):
    forecaster = DayForecaster(
        get_station_positions(load(spark, data, "stations")), forecasts.DEFAULT_TARGET
    )
    return forecaster.forecast(forecasts.load(spark, data, "temperature_readings"))


@pytest.mark.parametrize(
    ("job", "scans"),
    [
        (forecast_one_day, 1),
        (forecasts.kernel_day_profile, 1),
        (forecasts.kernel_forecast_grid, 1),
        (forecasts.kernel_forecast_all_stations, 1),
        (forecasts.kernel_forecast_targets, 1),
        (forecasts.kernel_forecast_sampled, 1),
        # These need an extra scan to find the observations and the extreme readings, respectively.
        (forecasts.kernel_bandwidth_search, 2),
        (run_station_reports, 2),
    ],
)
def test_jobs_avoid_redundant_scans(spark, archive, monkeypatch, job, scans):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    def load_with_row_counter(spark, data, name):
        df = load(spark, data, name)
        return (
            df.mapInArrow(count_rows, df.schema)
            if name == "temperature_readings"
            else df
        )

    monkeypatch.setattr(forecasts, "load", load_with_row_counter)
    monkeypatch.setattr("stationlab.plans.reports.load", load_with_row_counter)
    job(spark, archive).collect()
    assert (
        rows_read.value == scans * load(spark, archive, "temperature_readings").count()
    )


@pytest.mark.parametrize(
    "job",
    [
        climate.sample_readings,
        network.readings_with_coordinates,
        forecasts.kernel_weights,
        classifiers.naive_bayes_classify,
        classifiers.svm_predict,
        clustering.kmeans_assign,
        clustering.gmm_responsibilities,
        clustering.gaussian_outliers,
    ],
)
def test_row_wise_jobs_avoid_shuffles_and_python_udfs(spark, archive, plan_of, job):
    plan = plan_of(job(spark, archive))
    assert count_plan_operators(plan, "Exchange") == 0 and not re.search(
        "Python|Arrow|Pandas", plan
    )


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize(
    "job",
    [
        network.stations_near_targets,
        network.neighbor_consistency,
        forecasts.kernel_backtest,
        forecasts.kernel_fill_missing,
        forecasts.kernel_forecast_all_stations,
        classifiers.approx_neighbor_graph,
    ],
)
def test_distance_and_time_joins_are_equi_joins(spark, archive, plan_of, job):
    assert not re.search("CartesianProduct|NestedLoop", plan_of(job(spark, archive)))
