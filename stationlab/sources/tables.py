"""Path resolution and loading for input tables stored as Parquet or text."""

from __future__ import annotations

import os
from collections.abc import Mapping
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from stationlab.sources import files
from stationlab.sources.delimited import (
    PointLayout,
    with_line_numbers,
    parse_points,
    parse_records,
    split_words,
)
from stationlab.sources.revisions import VersionedTable
from stationlab.sources.schemas import SCHEMAS
from stationlab.sources.stored import read_table

# A folder with each table as NAME.parquet, NAME.csv, NAME.txt or NAME, or a name-to-path mapping.
DataLocation = str | os.PathLike | Mapping[str, str]

TEXT_SUFFIXES = (".csv", ".txt", ".csv.gz", ".txt.gz")
PARQUET_MAGIC = b"PAR1"
DEFAULT_REGION = "ostmere"


def is_text(spark: SparkSession, path: str) -> bool:
    """Return whether a file, folder or glob is text, by suffix or else by Parquet magic bytes."""
    if path.rstrip("/").endswith((".parquet", *TEXT_SUFFIXES)):
        return path.rstrip("/").endswith(TEXT_SUFFIXES)
    return files.read_first_bytes(spark, path, len(PARQUET_MAGIC)) not in (
        None,
        PARQUET_MAGIC,
    )


def resolve_table_path(spark: SparkSession, data: DataLocation, name: str) -> str:
    """Return the path of table ``name``, or raise ``FileNotFoundError``."""
    if isinstance(data, Mapping):
        if name not in data:
            raise FileNotFoundError(f"No path was given for the table {name}.")
        return str(data[name])
    for suffix in (".parquet", *TEXT_SUFFIXES, ""):
        path = f"{os.fspath(data).rstrip('/')}/{name}{suffix}"
        if files.exists(spark, path):
            return path
    raise FileNotFoundError(f"There is no table {name} in {data}.")


def resolve_table_paths(spark: SparkSession, data: DataLocation) -> dict[str, str]:
    """Return a mapping of table name to path, skipping missing tables."""
    paths = {}
    for name in SCHEMAS:
        with suppress(FileNotFoundError):
            paths[name] = resolve_table_path(spark, data, name)
    return paths


def load(
    spark: SparkSession,
    data: DataLocation,
    name: str,
    layout: PointLayout = "label_first",
) -> DataFrame:
    """Load a table with its declared schema from Parquet, text or another job's output.

    Text files of stations, points and examples have no ID column, so the line number is used.
    ``layout`` gives the label position in text files of labeled points or point lines.
    """
    path = resolve_table_path(spark, data, name)
    schema = SCHEMAS[name]
    if not is_text(spark, path):
        versioned_table = VersionedTable(spark, path)
        if versioned_table.exists():
            return versioned_table.read().to(StructType.fromDDL(schema))
        return read_table(spark, path, schema)
    return _parse_text_table(
        spark.read.text(path, recursiveFileLookup=True), name, layout
    )


def load_region(
    spark: SparkSession, data: DataLocation, region: str | None = None
) -> DataFrame:
    """Load the stations in ``region``. Defaults to ``region_list``, then to ``DEFAULT_REGION``."""
    if region is None:
        with suppress(FileNotFoundError):
            return load(spark, data, "region_list")
    in_region = col("region_name") == (DEFAULT_REGION if region is None else region)
    return load(spark, data, "region_stations").filter(in_region).select("station")


def register_views(spark: SparkSession, data: DataLocation, names: list[str]) -> None:
    """Register each table as a temporary view of the same name."""
    for name in names:
        load(spark, data, name).createOrReplaceTempView(name)


def _parse_text_table(lines: DataFrame, name: str, layout: PointLayout) -> DataFrame:
    """Parse raw lines using the text format of table ``name``."""
    schema_without_id = SCHEMAS[name].partition(",")[2]
    match name:
        case "stations":
            return parse_records(
                with_line_numbers(lines, "entry_id"), schema_without_id
            )
        case "category_examples":
            return parse_records(
                with_line_numbers(lines, "example_id"),
                schema_without_id,
                split_words("value"),
            )
        case "labeled_points" | "signed_points":
            return parse_points(with_line_numbers(lines, "point_id"), layout)
        case "cluster_points":
            return parse_points(with_line_numbers(lines, "point_id"), "unlabeled")
        case "query_points":
            return parse_points(with_line_numbers(lines, "query_id"), "unlabeled")
        case "point_lines":
            return with_line_numbers(lines, "line_id").select(
                "line_id",
                col("_metadata.file_path").alias("file_name"),
                lit(layout).alias("layout"),
                col("value").alias("raw_line"),
            )
        case _:
            return parse_records(
                lines, SCHEMAS[name], ignore_extra=name == "region_list"
            )
