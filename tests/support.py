"""Helpers for building small test tables and comparing results."""

from __future__ import annotations

import datetime as dt
import importlib
import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from stationlab.plans.catalog import JOBS
from stationlab.sources.schemas import SCHEMAS

NAN, INF = math.nan, math.inf
TABLES = [name for name in SCHEMAS if name != "region_list"]

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<double>": pa.list_(pa.float64()),
    "array<float>": pa.list_(pa.float32()),
}

# Reference SQL keyed by job name, for jobs that define it.
SQL_STATEMENTS = {
    name: statement
    for name, job in JOBS.items()
    if (
        statement := vars(importlib.import_module(f"{job.__module__}_sql")).get(
            name.upper()
        )
    )
}


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def make_reading(station, date, time, value, quality="G") -> tuple:
    return station, date and day(date), time, value, quality


def station(entry_id, station_id, latitude, longitude, name="Made-up Hill") -> tuple:
    return entry_id, station_id, name, 2.0, latitude, longitude, None, None, 10.0


def write_rows(path: Path, table_name: str, rows: Iterable[Sequence]) -> None:
    """Write rows to a single Parquet file using the schema of ``table_name``."""
    fields = [field.split() for field in SCHEMAS[table_name].split(",")]
    schema = pa.schema([(column, ARROW_TYPES[dtype]) for column, dtype in fields])
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(folder: Path, **rows: Iterable[Sequence]) -> str:
    for table_name in {*TABLES, *rows}:
        write_rows(
            folder / f"{table_name}.parquet", table_name, rows.get(table_name, [])
        )
    return str(folder)


def query(data_dir: str, statement: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for table_name in TABLES:
            conn.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                table_name
            )
        return conn.sql(statement).to_arrow_table()


def to_tuples(result: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        return list(
            zip(*(column.to_pylist() for column in result.columns), strict=True)
        )
    return [tuple(row) for row in result]


def assert_same_rows(
    actual, expected, rel: float = 1e-9, abs_tol: float = 1e-9
) -> None:
    """Assert that rows match in any order, with a float tolerance because summation order can vary."""

    def is_close(a, b) -> bool:
        if isinstance(a, list | tuple) and isinstance(b, list | tuple):
            return len(a) == len(b) and all(map(is_close, a, b))
        if isinstance(a, float) and isinstance(b, float | int):
            return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol) or (
                a != a and b != b
            )
        return a == b

    def sort_key(row: tuple) -> tuple:
        exact_values = [
            repr(value)
            for value, is_float in zip(row, float_mask, strict=True)
            if not is_float
        ]
        float_values = [
            value for value, is_float in zip(row, float_mask, strict=True) if is_float
        ]
        return exact_values, [
            INF if value is None or value != value else value for value in float_values
        ]

    actual, expected = to_tuples(actual), to_tuples(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    float_mask = [
        any(isinstance(v, float) for v in column) for column in zip(*actual, *expected)
    ]
    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key), strict=True
    ):
        assert actual_row == expected_row or is_close(
            actual_row, expected_row
        ), f"{actual_row} instead of {expected_row}"


def assert_matches_sql(result_df: DataFrame, data_dir: str, statement: str) -> None:
    actual = result_df.toArrow()
    expected = query(data_dir, statement)
    assert actual.column_names == expected.column_names
    for actual_field, expected_field in zip(
        actual.schema, expected.schema, strict=True
    ):
        assert (
            actual_field.type.id == expected_field.type.id
        ), f"{actual_field} instead of {expected_field}"
    assert_same_rows(actual, expected)


def load_valid_points(
    data_dir: str, table_name: str, n_features: int, labels: Sequence[int] | None = None
) -> dict:
    """Load a table's valid points as a dict of NumPy arrays keyed by column name."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    rows = [
        row
        for row in table.to_pylist()
        if len(row["features"] or []) == n_features
        and all(value is not None and math.isfinite(value) for value in row["features"])
        and (labels is None or row["class_label"] in labels)
    ]
    columns = {
        column: np.array([row[column] for row in rows]) for column in table.column_names
    }
    return columns | {"features": columns["features"].reshape(-1, n_features)}


def read_output_lines(folder: Path | str) -> list[str]:
    """Read the lines of the single part file in an output directory."""
    (part_file,) = Path(folder).glob("part-*")
    return part_file.read_text().splitlines()
