import datetime as dt
import math
import re

import numpy as np
import pytest
from pyspark.sql.functions import struct

from stationlab.functions import dates, geo, kernels, validity, vectors
from stationlab.session import session_setting, create_small_dataframe
from tests.support import INF, NAN, day


def evaluate_expression(spark, schema, rows, expression):
    rows = [row if isinstance(row, tuple) else (row,) for row in rows]
    return [
        row[0]
        for row in create_small_dataframe(spark, rows, schema)
        .select(expression)
        .collect()
    ]


def test_season_gap_wraps_around_the_year_and_rounds_half_to_even(spark):
    gaps = evaluate_expression(
        spark, "d int", [0, 182, 183, 365, 366, 731, 733, -366], dates.season_gap("d")
    )
    assert gaps == [0, 182, 182, 0, 1, 0, 2, 1]


def test_season_gap_over_two_leap_cycles(spark):
    day_of_year = np.rint(np.arange(2922) % 365.25)
    expected = np.minimum(day_of_year, 365 - day_of_year).tolist()
    assert (
        evaluate_expression(spark, "d int", range(2922), dates.season_gap("d"))
        == expected
    )


def test_time_of_day_gap_wraps_around_midnight(spark):
    pairs = [(0, 86400), (82800, 3600), (0, 43200), (5400, 0)]
    assert evaluate_expression(
        spark, "a int, b int", pairs, dates.time_of_day_gap("a", "b")
    ) == [0, 2, 12, 1.5]


def test_second_of_day_is_null_unless_time_is_valid_hhmmss(spark):
    valid_times = ["00:00:00", "23:59:59", "19:05:30"]
    mutated_times = [
        time[:position] + replacement + time[position + 1 :]
        for time in valid_times
        for position in range(9)
        for replacement in ["", "00", *"0469:+-. \n\x7f\x00é٣"]
    ]
    time_strings = [*mutated_times, None, "", "::::::::", "1:900:00"]
    expected = [
        (
            int(text[:2]) * 3600 + int(text[3:5]) * 60 + int(text[6:])
            if re.fullmatch("([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]", text or "")
            else None
        )
        for text in time_strings
    ]
    seconds_col = dates.second_of_day(dates.parse_hhmmss("t"))
    assert evaluate_expression(spark, "t string", time_strings, seconds_col) == expected


def test_timestamp_ntz_ignores_session_time_zone(spark):
    with session_setting(spark, "spark.sql.session.timeZone", "Europe/Stockholm"):
        dst_gap_rows = [(day("2013-03-31"), "02:30:05")]
        timestamp_col = dates.build_timestamp_ntz(
            "d", dates.second_of_day(dates.parse_hhmmss("t"))
        )
        actual = evaluate_expression(
            spark, "d date, t string", dst_gap_rows, timestamp_col
        )
    assert actual == [dt.datetime(2013, 3, 31, 2, 30, 5)]


def test_great_circle_distances(spark):
    coord_pairs = [
        (58.4274, 14.826, 58.4274, 15.826),
        (58.4274, 14.826, 59.4274, 14.826),
        (0.0, 179.5, 0.0, -179.5),
        (12.3, 45.6, -12.3, -134.4),
    ]
    km = evaluate_expression(
        spark,
        "a double, b double, c double, d double",
        coord_pairs,
        geo.great_circle_km(*"abcd"),
    )
    assert km == pytest.approx([58.182188, 111.125113, 111.125113, math.pi * 6367])


def test_kernel_is_one_over_e_at_one_bandwidth(spark):
    expected = pytest.approx([1, math.exp(-1), math.exp(-4)])
    assert (
        evaluate_expression(
            spark, "d int", [0, 25, 50], kernels.gaussian_kernel("d", 25)
        )
        == expected
    )
    assert (
        evaluate_expression(spark, "d int", [0, 25, 50], kernels.season_kernel("d", 25))
        == expected
    )


def test_weighted_mean_is_null_for_negligible_or_null_weight(spark):
    sums = [(6.0, 2.0), (0.0, 0.0), (1e-301, 1e-301), (None, None)]
    means = evaluate_expression(
        spark, "t double, w double", sums, kernels.weighted_mean("t", "w")
    )
    assert means == [3, None, None, None]


def test_valid_vector_requires_expected_length_and_finite_values(spark):
    rows = [
        [1.0, -2.0],
        None,
        [],
        [1.0],
        [1.0] * 3,
        [1.0, None],
        [NAN, 1.0],
        [INF, 1.0],
        [1.0, -INF],
    ]
    valid_flags = evaluate_expression(
        spark, "v array<double>", rows, validity.is_valid_vector("v", 2)
    )
    assert [bool(flag) for flag in valid_flags] == [True] + [False] * 8


@pytest.mark.parametrize("width", [1, 3, vectors.MAX_UNROLLED_WIDTH + 24])
def test_vector_arithmetic_at_any_width(spark, width):
    vector, constant = np.random.default_rng(width).normal(size=(2, width))
    results = struct(
        vectors.dot("v", constant),
        vectors.squared_distance("v", constant),
        vectors.subtract_vector("v", constant),
    )
    ((dot, distance, diff),) = evaluate_expression(
        spark, "v array<double>", [vector.tolist()], results
    )
    assert (dot, distance) == pytest.approx(
        (vector @ constant, ((vector - constant) ** 2).sum())
    )
    assert diff == (vector - constant).tolist()
    matrix = np.tril(np.add.outer(constant, constant))
    squared_norm = evaluate_expression(
        spark, "v array<double>", [diff], vectors.transformed_squared_norm(matrix, "v")
    )
    assert squared_norm == pytest.approx([np.square(matrix @ diff).sum()])


def test_sigmoid_saturates(spark):
    assert evaluate_expression(
        spark, "z double", [-1e6, 0.0, 1e6], vectors.sigmoid("z")
    ) == [0, 0.5, 1]
