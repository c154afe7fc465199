"""Streaming sources for the input tables."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from stationlab.sources import files
from stationlab.sources.delimited import parse_records
from stationlab.sources.revisions import VersionedTable
from stationlab.sources.schemas import SCHEMAS
from stationlab.sources.stored import is_replaceable
from stationlab.sources.tables import DataLocation, is_text, load, resolve_table_path

# Target number of micro-batches for processing a backlog, subject to MAX_FILES_PER_BATCH.
BACKLOG_BATCHES = 3
MAX_FILES_PER_BATCH = 10_000


def read_folder_stream(
    spark: SparkSession, folder: str, name: str, files_per_batch: int
) -> DataFrame:
    """Stream the files that appear in ``folder`` as rows of the table ``name``."""
    reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    # By default Spark skips files that are a week older than the newest one it has seen.
    reader = reader.option("maxFileAge", "36500d")
    if is_text(spark, folder):
        return parse_records(reader.text(folder), SCHEMAS[name])
    return reader.schema(SCHEMAS[name]).parquet(folder)


def open_stream(
    spark: SparkSession,
    data: DataLocation,
    name: str,
    workspace: str,
    n_batches: int = BACKLOG_BATCHES,
) -> DataFrame:
    """Read a table as a stream of several micro-batches.

    A folder is streamed in place, so later runs pick up newly added files. Other sources, such as
    a single file, are staged in ``workspace``, and later runs append any new rows to that copy.
    Deleted or updated rows raise ``ValueError``, because a stream cannot retract them.
    """
    folder = resolve_table_path(spark, data, name)
    if not _is_streamable(spark, folder, name):
        fingerprint = files.fingerprint_files(spark, folder)
        folder = _stage_table_files(
            load(spark, data, name), fingerprint, f"{workspace}/input/{name}", n_batches
        )
    files_per_batch = max(files.count_files(spark, folder) // n_batches, 1)
    return read_folder_stream(
        spark, folder, name, min(files_per_batch, MAX_FILES_PER_BATCH)
    )


def _is_streamable(spark: SparkSession, path: str, name: str) -> bool:
    """Return whether ``path`` is a folder that can be streamed in place.

    Among text tables only readings qualify, since the others derive their IDs from line numbers.
    """
    if is_text(spark, path) and not name.endswith("_readings"):
        return False
    is_rewritten = VersionedTable(spark, path).exists() or is_replaceable(spark, path)
    return files.is_folder(spark, path) and not is_rewritten


def _stage_table_files(
    source_df: DataFrame, fingerprint: str, staging_root: str, min_files: int
) -> str:
    """Sync ``source_df`` to an append-only folder of at least ``min_files`` files and return it."""
    spark = source_df.sparkSession
    existing_paths = (
        f"{staging_root}/{name}" for name in files.list_names(spark, staging_root)
    )
    folder = next(
        (path for path in existing_paths if files.is_complete(spark, path)), None
    )
    if folder is None:
        folder = f"{staging_root}/{files.unique_name('split')}"
        rows_per_file = math.ceil(source_df.count() / min_files)
        source_df.write.options(
            maxRecordsPerFile=rows_per_file, **files.SUCCESS_MARKER_OPTIONS
        ).parquet(folder)
    elif files.read_text_if_exists(spark, f"{staging_root}/_SOURCE") != fingerprint:
        staged_df = spark.read.schema(source_df.schema).parquet(folder)
        if not staged_df.exceptAll(source_df).isEmpty():
            raise ValueError(
                "Rows that were streamed have changed since; use a new output folder."
            )
        source_df.exceptAll(staged_df).write.options(
            **files.SUCCESS_MARKER_OPTIONS
        ).parquet(folder, "append")
    files.write_text_atomic(spark, f"{staging_root}/_SOURCE", fingerprint)
    return folder
