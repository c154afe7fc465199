"""Check that samples and sketches stay within their error bounds relative to exact results."""

import math
from collections import Counter

import numpy as np
from pyspark.sql.functions import col, desc, lit

from stationlab.operators import sketches
from stationlab.operators.sampling import sample_fixed_size, sample_fraction
from stationlab.plans import climate, clustering
from stationlab.plans.shared_sql import TEMPERATURES
from tests.support import assert_same_rows, day, query, to_tuples, load_valid_points


def test_approx_station_counts_are_within_tolerance(spark, archive):
    sql = f"""
        SELECT year(obs_date), coalesce(month(obs_date), 0), count(*), count(DISTINCT station)
        FROM {TEMPERATURES} WHERE temperature >= 10
        GROUP BY year(obs_date), ROLLUP (month(obs_date))
    """
    exact = {
        (year, month): counts for year, month, *counts in to_tuples(query(archive, sql))
    }
    estimates = climate.approx_monthly_stations(spark, archive).collect()
    assert sorted(row[:2] for row in estimates) == sorted(exact)
    for year, month, n_readings, n_stations in estimates:
        true_readings, true_stations = exact[year, month]
        assert n_readings == true_readings
        assert n_stations >= 1 and abs(n_stations - true_stations) <= max(
            2, 0.05 * true_stations
        )


def test_high_cardinality_estimate_is_accurate_and_ignores_duplicates(spark):
    readings = spark.range(200_000).select(
        col("id").alias("station"), lit(day("2013-07-04")).alias("obs_date")
    )
    estimate = sketches.estimate_station_counts(readings.coalesce(1)).first().n_stations
    with_duplicates = (
        sketches.estimate_station_counts(readings.union(readings)).first().n_stations
    )
    assert estimate == with_duplicates and abs(estimate - 200_000) < 0.03 * 200_000


def test_approx_percentiles_are_observed_values_within_rank_error(spark, archive):
    sql = """
        SELECT year(obs_date) AS year, list(temperature) FROM temperature_readings
        WHERE year BETWEEN 1950 AND 2014 AND isfinite(temperature) GROUP BY year
    """
    values_by_year = {
        year: np.array(values) for year, values in to_tuples(query(archive, sql))
    }
    rows = climate.approx_temperature_quantiles(spark, archive).collect()
    assert len(rows) == 5 * len(values_by_year)
    for year, percent, n, value in rows:
        assert n == len(values_by_year[year]) and value in values_by_year[year]
        assert (values_by_year[year] < value).sum() <= (percent / 100 + 0.002) * n + 1
        assert (values_by_year[year] <= value).sum() >= (percent / 100 - 0.002) * n - 1


def test_samples_about_ten_percent_of_each_station_and_year(spark, archive):
    population = to_tuples(
        query(archive, "FROM temperature_readings WHERE isfinite(temperature)")
    )
    sample = to_tuples(climate.sample_readings(spark, archive))
    assert not Counter(sample) - Counter(population)
    for key_fn in (
        lambda row: None,
        lambda row: row[0],
        lambda row: row[1] and row[1].year,
    ):
        sample_counts = Counter(map(key_fn, sample))
        for key, n in Counter(map(key_fn, population)).items():
            assert abs(sample_counts[key] - n / 10) <= 2 * math.sqrt(n) + 5


def test_row_sampling_is_independent_of_table_size(spark):
    duplicates = spark.range(20_000).select((-1 - col("id") % 500).alias("id"))
    sample_counts = Counter(to_tuples(sample_fraction(duplicates, 0.1, 1)))
    union_sample = sample_fraction(
        duplicates.union(spark.range(2_000_000)), 0.1, 1
    ).filter("id < 0")
    assert sample_counts == Counter(to_tuples(union_sample))
    assert set(sample_counts.values()) == {40} and abs(len(sample_counts) - 50) < 20


def test_fixed_size_sample_has_exact_size_and_is_uniform(spark, archive):
    points = load_valid_points(archive, "cluster_points", 3)
    sample = dict(clustering.sample_points(spark, archive).collect())
    vectors = dict(zip(points["point_id"].tolist(), points["features"].tolist()))
    assert len(sample) == 200 and all(
        vectors[point_id] == v for point_id, v in sample.items()
    )
    assert (
        65
        <= sum(point_id < np.median(points["point_id"]) for point_id in sample)
        <= 135
    )
    assert (
        65
        <= sum(v[0] < np.median(points["features"][:, 0]) for v in sample.values())
        <= 135
    )


def test_samples_depend_on_the_seed_but_not_on_row_order(spark):
    df = spark.range(2000)
    shuffled = df.orderBy(desc("id")).repartition(5)
    assert_same_rows(sample_fraction(df, 0.1, 1), sample_fraction(shuffled, 0.1, 1))
    assert_same_rows(
        sample_fixed_size(df, "id", 9, 1), sample_fixed_size(shuffled, "id", 9, 1)
    )
    assert (
        sample_fixed_size(df, "id", 9, 1).collect()
        != sample_fixed_size(df, "id", 9, 2).collect()
    )
    assert sample_fixed_size(df, "id", 5000, 1).count() == 2000
