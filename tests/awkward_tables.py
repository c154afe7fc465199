"""A small test dataset of edge cases. All rows, including the corrupt ones, are synthetic."""

from __future__ import annotations

import datetime as dt
import random

from tests.support import INF, NAN, day, make_reading, station

STATIONS = [
    station(1, 1, 58.4274, 14.826),
    station(2, 2, 58.4274, 15.826, ' "Quoted" Näs '),
    station(3, 10, 59.4274, 14.826, None),
    station(4, 3, 10.0, 10.0),
    station(5, 3, 58.4274, 14.826),
    station(6, 4, 58.0, 14.0),
    station(7, 4, None, 14.0, None),
    station(8, 5, NAN, 14.0),
    station(9, 6, -999.0, -999.0),
    station(10, None, 58.0, 14.0),
    station(11, 7, 90.0, 0.0),
    station(12, 8, -16.0, 180.0),
    station(13, 9, -16.1, -179.9),
    station(14, 11, 58.5, 14.9),
    station(15, 11, 58.5, 14.9),
    (16, 999_999_999_999_999_999, "", INF, 58.9, 15.1, "", " ", NAN),
]

REGION_STATIONS = [
    (2, "ostmere"),
    (10, "ostmere"),
    (10, "ostmere"),
    (99, "ostmere"),
    (None, "ostmere"),
    (1, "Ostmere"),
    (1, "ostmere "),
    (2, "nörr/myre=1%~*"),
    (3, "007"),
    (3, "__HIVE_DEFAULT_PARTITION__"),
    (11, "ö" * 300),
    (4, ""),
    (4, None),
]

FORECAST_TARGETS = [
    (1, 58.4274, 14.826, day("2013-07-04")),
    (2, 58.4274, 14.826, day("2013-07-04")),
    (3, 59.0, 15.0, day("2012-12-31")),
    (4, -16.05, 179.95, day("2012-02-29")),
    (5, -60.0, 20.0, day("2013-07-03")),
    (6, 89.9, 120.0, day("2015-01-02")),
    (7, 58.0, 14.0, day("1900-01-01")),
    (8, NAN, 14.0, day("2013-07-04")),
    (9, 91.0, 14.0, day("2013-07-04")),
    (10, 58.0, 14.0, None),
]

MALFORMED_READING_LINES = [
    "",
    ";;;;",
    "Station;Date;Time;Value;Quality",
    "1;2013-07-04;06:00:00;1.5",
    "1;2013-07-04;06:00:00;1.5;G;more",
    "﻿1;2013-07-04;06:00:00;1.5;G",
    " 1;2013-07-04;06:00:00;1.5;G",
    "1\n;2013-07-04;06:00:00;1.5;G",
    "١;2013-07-04;06:00:00;1.5;G",
    "1234567890123456789;2013-07-04;06:00:00;1.5;G",
    "1;2013-02-29;06:00:00;1.5;G",
    "1;0000-01-01;06:00:00;1.5;G",
    "1;2013-7-4;06:00:00;1.5;G",
    "1;2013-07-04;24:00:00;1.5;G",
    "1;2013-07-04;06:00;1.5;G",
    *(
        f"1;2013-07-04;06:00:00;{value};G"
        for value in ("", "1,5", "1e3", "NaN", "+1", "1.", "−1")
    ),
]

POINT_LINES = {
    ("plain", "unlabeled"): [
        "1;2",
        " +1.5e2 ; -2E-1 ",
        "1;2",
        "1;2;3",
        "1;2;",
        "",
        "1;NaN",
        "1e999;1",
    ],
    ("tied", "label_first"): [
        "1;2;3",
        "-1;2",
        "0 ;4;5",
        " 1;7",
        "2;3",
        "1",
        "+1;2",
        "1.0;2",
        "1;\t2",
    ],
    ("last", "label_last"): ["0.5;1", "2;-1", "1", ".5;1", "1,5;0", "3;1\n", "007;0"],
    ("wide", "label_last"): [";".join(["1.25"] * 5000 + ["1"])],
    ("hopeless", "unlabeled"): ["one;two"],
    ("words", "categories"): [
        "a b 1",
        " \ta\x0bB\f0\r",
        "a b 1",
        "a;b c 0",
        "a b 2",
        "a b c 1",
        "",
    ],
    ("other", "Unlabeled"): ["1;2"],
}

CATEGORIES = ["a", "a", "a", "A", "", " ", "a ", "é", "é", "x" * 2000, None]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate all tables. Small value sets make ties, duplicates and boundary values common."""
    rng = random.Random(seed)
    point_lines = [
        (*file, line) for file, lines in POINT_LINES.items() for line in lines
    ]
    return {
        "temperature_readings": _readings(
            rng, [-5.0, -0.1, -0.0, 0.0, 9.9, 10.0, 10.1, 25.0, 30.0]
        ),
        "precipitation_readings": _readings(
            rng, [0.0, 0.0, 0.0, 0.1, 0.3, 0.7, -0.1, 33.3, 66.7]
        ),
        "stations": STATIONS,
        "region_stations": REGION_STATIONS,
        "forecast_targets": FORECAST_TARGETS,
        "reading_lines": _generate_reading_lines(rng),
        "point_lines": [(line_id, *line) for line_id, line in enumerate(point_lines)],
        "cluster_points": list(enumerate(_generate_vectors(rng, 300, 3))),
        "query_points": list(enumerate(_generate_vectors(rng, 30, 5, step=10.0))),
        "labeled_points": _assign_random_labels(
            rng, _generate_vectors(rng, 300, 5, step=10.0), [0, 1]
        ),
        "signed_points": _assign_random_labels(
            rng, _generate_vectors(rng, 300, 4), [-1, 1]
        ),
        "category_examples": [
            (
                example_id,
                rng.choice(CATEGORIES),
                rng.choice([*CATEGORIES, str(example_id)]),
                label,
            )
            for example_id, label in enumerate(
                rng.choices([0, 0, 1, 1, 2, None], k=200)
            )
        ],
        "embeddings": [
            (vector_id, vector, rng.choice([-3, 0, 0, None]) if vector_id else 77)
            for vector_id, vector in enumerate(_generate_vectors(rng, 20, 64))
        ],
    }


def _random_reading_key(rng: random.Random) -> tuple:
    start_dates = [
        "1949-12-29",
        "1959-12-29",
        "2012-02-26",
        "2012-12-29",
        "2013-07-01",
        "2014-12-29",
    ]
    date = day(rng.choice(start_dates)) + dt.timedelta(rng.randrange(7))
    time = rng.choice(
        ["00:00:00", "04:00:00", "11:59:59", "12:00:00", "18:30:15", "23:59:59"]
    )
    return rng.choice([1, 1, 1, 2, 2, 3, 4, 7, 8, 9, 10, 11, 99]), date, time


def _readings(rng: random.Random, values: list[float]) -> list[tuple]:
    bad_values = [
        [None],
        [None],
        [None, "", "24:00:00", "6:00:00", "06:00", "12:00:00\n", "ab:cd:ef"],
        [None, NAN, INF, -INF],
        [None, "", " g ", '"G"', "a;b", "two\nlines", "\r"],
    ]
    rows = []
    for _ in range(1500):
        fields = zip(
            (*_random_reading_key(rng), rng.choice(values), "G"),
            bad_values,
            strict=True,
        )
        rows.append(
            tuple(rng.choice(bad) if rng.random() < 0.07 else ok for ok, bad in fields)
        )
    duplicate_readings = [make_reading(3, "2013-07-03", "12:00:00", values[-1])] * 700
    return rows + duplicate_readings + [make_reading(12, None, None, 26.0)]


def _generate_reading_lines(rng: random.Random) -> list[tuple]:
    lines = [(text, day("2013-07-04")) for text in MALFORMED_READING_LINES]
    lines.append(("1;1500-03-01;06:00:00;1;G", day("2013-07-04")))
    for _ in range(500):
        station_id, date, time = _random_reading_key(rng)
        value = rng.choice(["0", "-0.0", "007.50", "12.3"])
        quality = rng.choice(["G", "", ' "y"'])
        lines.append(
            (
                f"{station_id:0{rng.choice([1, 18])}d};{date};{time};{value};{quality}",
                date,
            )
        )
    rng.shuffle(lines)
    rows = []
    for line_id, (text, date) in enumerate(lines):
        delay = dt.timedelta(
            days=rng.choice([0, 1, 8, 8, 400]), seconds=rng.choice([-1, 0])
        )
        feed = rng.choice(["temperature", "precipitation"] * 6 + ["Temperature"])
        received_at = dt.datetime.combine(date, dt.time()) + delay
        rows.append((line_id, f"file-{line_id // 15}", feed, received_at, text))
    return rows


def _generate_vectors(
    rng: random.Random, count: int, n_features: int, step: float = 1.0
) -> list:
    """Generate grid points, duplicate zero vectors, an outlier and each kind of invalid vector."""
    grid_points = [
        [step * rng.randint(-2, 2) for _ in range(n_features)] for _ in range(count)
    ]
    padding = [1.0] * (n_features - 1)
    invalid = [
        None,
        [],
        padding,
        [*padding, 1.0, 1.0],
        *([*padding, last] for last in (None, NAN, INF, -INF)),
    ]
    return (
        grid_points
        + [[0.0] * n_features] * (count // 2)
        + [[-0.0] * n_features, [4000.0, *padding]]
        + invalid
    )


def _assign_random_labels(
    rng: random.Random, vectors: list, labels: list[int]
) -> list[tuple]:
    ids = rng.sample(range(-1000, 1000), len(vectors))
    choices = labels * 8 + [None, 5]
    return [
        (point_id, rng.choice(choices), vector)
        for point_id, vector in zip(ids, vectors)
    ]
