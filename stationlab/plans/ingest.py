"""Jobs that ingest delivered files, upsert corrections into the archive and export readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stationlab.functions.dates import year_and_month
from stationlab.functions.validity import finite_or_null
from stationlab.operators import corrections
from stationlab.operators.readings import round_precipitation, monthly_precipitation
from stationlab.operators.register import readings_by_region, get_region_members
from stationlab.session import new_scratch_path
from stationlab.sources import deliveries, files, region_export
from stationlab.sources.delimited import PointLayout
from stationlab.sources.revisions import VersionedTable
from stationlab.sources.stored import write_table
from stationlab.sources.tables import DataLocation, load, resolve_table_path


def ingest_reading_files(
    spark: SparkSession, data: DataLocation, output: str | None = None
) -> DataFrame:
    """Parse delivered reading lines into a typed table and quarantine invalid lines."""
    accepted, rejected = deliveries.parse_reading_lines(
        load(spark, data, "reading_lines")
    )
    readings = accepted.select(
        "line_id", "feed", "station", "observed_at", "reading_value", "quality"
    )
    return _store(deliveries.ParsedLines(readings, rejected), output)


def validate_reading_files(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Accept or reject each delivered file as a whole and count its validation errors by type."""
    return deliveries.check_reading_files(load(spark, data, "reading_lines"))


def ingest_point_files(
    spark: SparkSession,
    data: DataLocation,
    output: str | None = None,
    layout: PointLayout = "label_first",
) -> DataFrame:
    """Parse numeric training files into vectors of any dimension and quarantine invalid lines.

    ``layout`` applies only when ``point_lines`` refers to raw text files instead of a table.
    """
    return _store(
        deliveries.parse_point_lines(load(spark, data, "point_lines", layout)), output
    )


def ingest_category_files(
    spark: SparkSession, data: DataLocation, output: str | None = None
) -> DataFrame:
    """Parse training files with two categorical features and a label; quarantine invalid lines."""
    return _store(
        deliveries.parse_category_lines(load(spark, data, "point_lines")), output
    )


def upsert_temperature_deliveries(
    spark: SparkSession, data: DataLocation, output: str | None = None
) -> DataFrame:
    """Upsert new, late and corrected temperatures into the archive, keeping the latest per key.

    The merged archive overwrites the table at ``output``, which may be the source archive. Readers
    see the previous version until the write completes.
    """
    archive = load(spark, data, "temperature_readings")
    merged = corrections.merge_deliveries(
        archive, _load_accepted_deliveries(spark, data), "temperature"
    )
    stored = write_table(merged, output or new_scratch_path(spark, "merged-archive"))
    return stored.withColumn("temperature", finite_or_null("temperature"))


def refresh_monthly_precip(
    spark: SparkSession, data: DataLocation, output: str | None = None
) -> DataFrame:
    """Incrementally refresh the stored monthly precipitation totals from the deliveries.

    The totals at ``output`` are fully rebuilt on the first run and whenever the archive changes.
    Each run then upserts only the station-months affected by its deliveries and returns their old
    and new totals. The latest delivery per key is also stored, so earlier corrections still apply.
    """
    archive = load(spark, data, "precipitation_readings")
    keys = list(corrections.MONTH_KEY)
    totals_table = VersionedTable(
        spark, output or new_scratch_path(spark, "monthly-precipitation"), keys
    )
    deliveries_table = VersionedTable(
        spark,
        f"{totals_table.folder}/deliveries",
        keys=[*keys, "obs_date", "obs_time"],
        precedence=corrections.DELIVERY_ORDER,
        partition=col("year"),
    )
    fingerprint = files.fingerprint_files(
        spark, resolve_table_path(spark, data, "precipitation_readings")
    )
    if (
        files.read_text_if_exists(spark, f"{totals_table.folder}/_ARCHIVE")
        != fingerprint
    ):
        readings = archive
        if deliveries_table.exists():
            readings = corrections.merge_deliveries(
                archive, deliveries_table.read(), "precipitation"
            )
        totals_table.replace(monthly_precipitation(readings))
        files.write_text_atomic(spark, f"{totals_table.folder}/_ARCHIVE", fingerprint)

    incoming = _load_accepted_deliveries(spark, data).filter(
        col("feed") == "precipitation"
    )
    deliveries_table.upsert(
        corrections.get_latest_deliveries(incoming).select("*", *year_and_month())
    )
    affected_keys = (
        deliveries_table.changes(deliveries_table.last_revision())
        .select(keys)
        .distinct()
    )
    old_totals = totals_table.read(matching=affected_keys).select(
        *keys, col("total").alias("old_total")
    )
    totals_table.upsert(
        corrections.recompute_monthly_totals(
            archive, deliveries_table.read(matching=affected_keys)
        )
    )
    new_totals = totals_table.changes(totals_table.last_revision()).withColumnRenamed(
        "total", "new_total"
    )
    rounded_totals = (
        round_precipitation(name).alias(name) for name in ("old_total", "new_total")
    )
    return new_totals.join(old_totals, keys, "left").select(*keys, *rounded_totals)


def export_region_readings(
    spark: SparkSession, data: DataLocation, output: str | None = None
) -> DataFrame:
    """Export precipitation readings as text, one directory per region, and read them back."""
    output_dir = output or new_scratch_path(spark, "region-export")
    readings = load(spark, data, "precipitation_readings")
    regions = load(spark, data, "region_stations")
    members = region_export.with_folder_names(get_region_members(regions))
    region_export.write_region_folders(
        readings_by_region(readings, members), output_dir
    )
    return region_export.read_region_folders(spark, output_dir, regions)


def _load_accepted_deliveries(spark: SparkSession, data: DataLocation) -> DataFrame:
    return deliveries.parse_reading_lines(load(spark, data, "reading_lines")).accepted


def _store(lines: deliveries.ParsedLines, output: str | None) -> DataFrame:
    """Overwrite the ``accepted`` and ``quarantine`` tables so that reruns are idempotent."""
    output_dir = output or new_scratch_path(lines.accepted.sparkSession, "ingest")
    write_table(lines.rejected, f"{output_dir}/quarantine")
    return write_table(lines.accepted, f"{output_dir}/accepted")
