"""Export precipitation readings in the archive text format, partitioned by region."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    left,
    lit,
    lower,
    regexp_replace,
    sha2,
    when,
)

from stationlab.functions.validity import is_full_match
from stationlab.lookup import LookupTable
from stationlab.sources import files
from stationlab.sources.delimited import join_fields, parse_records
from stationlab.sources.schemas import SCHEMAS

FIELDS = ("station", "obs_date", "obs_time", "precipitation", "quality")


def with_folder_names(regions: DataFrame) -> DataFrame:
    """Add ``region``, a file-system-safe partition value derived from ``region_name``.

    Safe names are unchanged. Others become truncated ASCII slugs, with a hash to avoid collisions.
    """
    name = col("region_name")
    slug = left(regexp_replace(lower(name), "[^a-z0-9]", "-"), lit(64))
    slug_with_hash = concat_ws(".", slug, left(sha2(name, 256), lit(16)))
    name_if_safe = when(is_full_match(name, "[a-z0-9-]{1,64}"), name)
    return regions.withColumn("region", name_if_safe.otherwise(slug_with_hash))


def write_region_folders(readings: DataFrame, export_dir: str) -> None:
    """Write five-field lines to ``region=NAME`` partitions, failing if ``export_dir`` exists.

    Each task writes its own rows, so a large region causes no shuffle or oversized task. A quality
    flag that contains a delimiter or line break is written as an empty field.
    """
    quality = when(~col("quality").rlike(r"[;\r\n]"), col("quality"))
    lines = readings.withColumn("quality", quality).select(
        "region", join_fields(*FIELDS)
    )
    lines.write.mode("errorifexists").partitionBy("region").text(export_dir)


def read_region_folders(
    spark: SparkSession, export_dir: str, regions: DataFrame
) -> DataFrame:
    """Read an export with strict parsing. ``regions`` supplies each partition's ``region_name``."""
    if any(files.list_names(spark, export_dir)):
        lines = spark.read.schema("value string, region string").text(export_dir)
    else:
        # An empty export has no directories from which Spark could discover the partition column.
        lines = spark.read.text(export_dir).withColumn("region", lit(""))
    readings = parse_records(lines, SCHEMAS["precipitation_readings"])
    region_lookup = with_folder_names(regions.select("region_name").distinct())
    return (
        LookupTable(region_lookup, ["region"])
        .join(readings, "left")
        .select("region_name", *FIELDS)
    )
