"""Crash-safe full overwrites of tables stored as plain Parquet folders.

Spark's overwrite mode clears the target first, so a failed job loses the data and a job cannot
overwrite its own input. Here new files are staged in a hidden folder and swapped in once complete.
The old files are retained under ``_superseded`` until their owner clears that folder.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from stationlab.sources import files

INCOMING, SUPERSEDED = "_incoming", "_superseded"
MANAGED_FILE_PATTERN = re.compile(r"\d{6}-[0-9a-f]{12}-part-")


def write_table(rows: DataFrame, folder: str) -> DataFrame:
    """Overwrite ``folder`` with ``rows`` and read it back. Fails if it contains unmanaged files."""
    spark = rows.sparkSession
    existing_files = list(files.list_names(spark, folder))
    if unmanaged := [
        name for name in existing_files if not MANAGED_FILE_PATTERN.match(name)
    ]:
        raise FileExistsError(
            f"{folder} holds files of another writer, such as {unmanaged[0]}."
        )
    version_number = (
        int((_get_latest_version(spark, folder) or "0").partition("-")[0]) + 1
    )
    version = files.unique_name(f"{version_number:06d}")
    staging_dir = f"{folder}/{INCOMING}/{version}"
    rows.write.options(**files.SUCCESS_MARKER_OPTIONS).parquet(staging_dir)
    for name in existing_files:
        files.publish(spark, f"{folder}/{name}", f"{folder}/{SUPERSEDED}/{name}")
    for name in list(files.list_names(spark, staging_dir)):
        files.publish(spark, f"{staging_dir}/{name}", f"{folder}/{version}-{name}")
    return spark.read.schema(rows.schema).parquet(folder)


def read_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read any Parquet table, including one left mid-swap by an interrupted ``write_table``."""
    paths = [path]
    version = _get_latest_version(spark, path)
    if version and any(
        files.list_names(spark, staging_dir := f"{path}/{INCOMING}/{version}")
    ):
        paths = [
            staging_dir,
            *(f"{path}/{name}" for name in files.list_names(spark, path, version)),
        ]
    return spark.read.schema(schema).parquet(*paths)


def is_replaceable(spark: SparkSession, path: str) -> bool:
    """Return whether ``write_table`` manages ``path``, so a later run may replace all its files."""
    return _get_latest_version(spark, path) is not None


def _get_latest_version(spark: SparkSession, path: str) -> str | None:
    versions = (
        files.list_names(spark, f"{path}/{INCOMING}")
        if files.is_folder(spark, path)
        else ()
    )
    return next(
        (v for v in versions if files.is_complete(spark, f"{path}/{INCOMING}/{v}")),
        None,
    )
