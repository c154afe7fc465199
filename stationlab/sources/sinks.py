"""Text and CSV sinks. Each writer returns a DataFrame that reads back the written files.

Spark's overwrite mode is avoided because it deletes everything in the target folder first, so a
failed job leaves no output. Here the previous output stays readable until the new one is complete.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from stationlab.session import checkpoint
from stationlab.sources import files
from stationlab.sources.delimited import SEPARATOR, join_fields


def sort_in_single_partition(rows: DataFrame, sort_cols: Sequence[Column]) -> DataFrame:
    """Sort in one partition. Use for results bounded in size by the calendar or job parameters."""
    return rows.repartition(1).sortWithinPartitions(*sort_cols)


def sort_in_parallel(rows: DataFrame, sort_cols: Sequence[Column]) -> DataFrame:
    """Sort a result of any size, checkpointing first since a global sort reads its input twice."""
    return checkpoint(rows).orderBy(*sort_cols)


def fail_if_exists(spark: SparkSession, folder: str) -> None:
    """Raise ``FileExistsError`` if the output ``folder`` already exists."""
    if files.exists(spark, folder):
        raise FileExistsError(f"The output folder {folder} already exists.")


def write_text(
    rows: DataFrame, folder: str, replace: bool = False, parts: bool = False
) -> DataFrame:
    """Write a single headerless ``;``-delimited file, or one file per task if ``parts`` is set.

    Raises ``FileExistsError`` if the folder exists, unless ``replace`` is set.
    """
    spark = rows.sparkSession
    lines = rows.select(join_fields(*rows.columns))
    if not replace:
        fail_if_exists(spark, folder)
    _write_files(spark, folder, "txt", lines.write.text, parts)
    return spark.read.csv(
        folder, rows.schema, sep=SEPARATOR, quote="", **_part_file_read_options("txt")
    )


def write_csv(rows: DataFrame, folder: str, parts: bool = False) -> DataFrame:
    """Write a CSV file with a header (one per task if ``parts``), replacing the previous output."""
    spark = rows.sparkSession
    write_fn = rows.write.option("header", parts).csv
    _write_files(spark, folder, "csv", write_fn, parts, header=",".join(rows.columns))
    return spark.read.csv(
        folder, rows.schema, header=True, **_part_file_read_options("csv")
    )


def _write_files(
    spark: SparkSession,
    folder: str,
    suffix: str,
    write_fn: Callable[[str], None],
    parts: bool,
    header: str | None = None,
) -> None:
    """Stage part files in parallel, concatenate them in order unless ``parts``, and publish them.

    Raises ``FileExistsError`` if any existing ``part-*`` file would not be overwritten, because
    readers of the folder would treat its stale rows as part of the result.
    """
    with files.draft_folder(spark, folder) as staging_dir:
        write_fn(f"{staging_dir}/parts")
        names = files.list_names(spark, f"{staging_dir}/parts")
        sorted_names = sorted(names, key=lambda name: (int(name.split("-")[1]), name))
        staged_paths = [f"{staging_dir}/parts/{name}" for name in sorted_names]
        if not parts and (header or len(staged_paths) != 1):
            files.concatenate(
                spark,
                staged_paths,
                f"{staging_dir}/joined",
                f"{header}\n" if header else "",
            )
            staged_paths = [f"{staging_dir}/joined"]
        output_files = {
            f"part-{i:06d}.{suffix}": path for i, path in enumerate(staged_paths)
        }
        if (
            stale_files := set(files.list_names(spark, folder, "part-"))
            - output_files.keys()
        ):
            raise FileExistsError(
                f"{folder} holds {min(stale_files)}, which this job does not replace."
            )
        for name, path in output_files.items():
            files.publish(spark, path, f"{folder}/{name}")


def _part_file_read_options(suffix: str) -> dict[str, str]:
    return {"mode": "FAILFAST", "pathGlobFilter": f"part-??????.{suffix}"}
