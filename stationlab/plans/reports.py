"""The eleven station reports, written as sorted files, and a runner for any subset of them."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from dataclasses import dataclass, replace
from functools import cache

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import desc

from stationlab.functions.dates import YearRange
from stationlab.operators import reports
from stationlab.session import new_scratch_path, create_small_dataframe
from stationlab.sources import files
from stationlab.sources.sinks import (
    sort_in_single_partition,
    sort_in_parallel,
    write_csv,
    write_text,
)
from stationlab.sources.tables import (
    DataLocation,
    load,
    load_region,
    resolve_table_path,
)

RECORD_YEARS = (1950, 2014)
MEAN_YEARS = (1960, 2014)
PRECIPITATION_YEARS = (1993, 2016)
MAX_PARALLEL_REPORTS = 4
RECEIPT_FILE = "_RECEIPT"
TEMPERATURE_TABLE = "temperature_readings"
# Inputs of the reports that read tables other than the temperature table.
INPUT_TABLES = {
    "station_screen": (TEMPERATURE_TABLE, "precipitation_readings"),
    "regional_monthly_precip": (
        "precipitation_readings",
        "region_stations",
        "region_list",
    ),
}

# Temperature inputs preloaded by the runner and shared across its reports.
SharedTemperatures = reports.Temperatures | None

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ReportOptions:
    """Output and filter options for a report.

    ``years`` overrides each report's default range. CSV reports always overwrite existing output;
    text reports fail if the directory exists, unless ``overwrite`` is set. Each report is a single
    file; ``parts`` keeps the sorted part files instead, avoiding the merge cost for large reports.
    If ``region`` is unset, the ``region_list`` table is used when present, otherwise ``ostmere``.
    """

    output: str | None = None
    overwrite: bool = False
    parts: bool = False
    years: YearRange | None = None
    threshold: float = reports.WARM_DEGREES
    temperature_bounds: reports.Bounds = reports.SCREEN_TEMPERATURE
    precipitation_bounds: reports.Bounds = reports.SCREEN_PRECIPITATION
    region: str | None = None


DEFAULT_OPTIONS = ReportOptions()


def yearly_extremes(
    spark: SparkSession,
    data: DataLocation,
    options: ReportOptions = DEFAULT_OPTIONS,
    shared: SharedTemperatures = None,
) -> DataFrame:
    """Report each year's maximum and minimum temperature, 1950 to 2014, highest maximum first."""
    readings = _load_temperatures(spark, data, shared).weighted
    rows = reports.yearly_extremes(readings, options.years or RECORD_YEARS)
    sort_columns = _descending("max_value", "min_value", "year")
    return _write_text_report(sort_in_single_partition(rows, sort_columns), options)


def yearly_max_stations(
    spark: SparkSession,
    data: DataLocation,
    options: ReportOptions = DEFAULT_OPTIONS,
    shared: SharedTemperatures = None,
) -> DataFrame:
    """Report the readings with each year's maximum temperature, 1950 to 2014, highest first."""
    years = options.years or RECORD_YEARS
    rows = reports.find_extreme_readings(
        _load_temperatures(spark, data, shared).candidates, "max", years
    )
    return _write_csv_report(
        sort_in_parallel(rows, _descending("max_value", "year", "station")), options
    )


def yearly_min_stations(
    spark: SparkSession,
    data: DataLocation,
    options: ReportOptions = DEFAULT_OPTIONS,
    shared: SharedTemperatures = None,
) -> DataFrame:
    """Report the readings with each year's minimum temperature, 1950 to 2014, highest first."""
    years = options.years or RECORD_YEARS
    rows = reports.find_extreme_readings(
        _load_temperatures(spark, data, shared).candidates, "min", years
    )
    return _write_csv_report(
        sort_in_parallel(rows, _descending("min_value", "year", "station")), options
    )


def monthly_readings_at_least(
    spark: SparkSession,
    data: DataLocation,
    options: ReportOptions = DEFAULT_OPTIONS,
    shared: SharedTemperatures = None,
) -> DataFrame:
    """Count readings of at least 10 degrees per month, 1950 to 2014, sorted by calendar month."""
    rows = reports.monthly_reading_counts(
        _load_readings_at_least(spark, data, options, shared), "copies"
    )
    return _write_text_report(
        sort_in_single_partition(rows, _descending("month", "year")), options
    )


def monthly_readings_above(
    spark: SparkSession,
    data: DataLocation,
    options: ReportOptions = DEFAULT_OPTIONS,
    shared: SharedTemperatures = None,
) -> DataFrame:
    """Rank months across the whole archive by the number of readings above 10 degrees."""
    rows = reports.monthly_reading_counts(
        _load_readings_above(spark, data, options, shared), "copies"
    )
    return _write_csv_report(
        sort_in_single_partition(rows, _descending("n_readings", "year", "month")),
        options,
    )


def monthly_stations_at_least(
    spark: SparkSession,
    data: DataLocation,
    options: ReportOptions = DEFAULT_OPTIONS,
    shared: SharedTemperatures = None,
) -> DataFrame:
    """Count stations that reached 10 degrees per month, 1950 to 2014, sorted by calendar month."""
    rows = reports.monthly_station_counts(
        _load_readings_at_least(spark, data, options, shared)
    )
    return _write_text_report(
        sort_in_single_partition(rows, _descending("month", "year")), options
    )


def monthly_stations_above(
    spark: SparkSession,
    data: DataLocation,
    options: ReportOptions = DEFAULT_OPTIONS,
    shared: SharedTemperatures = None,
) -> DataFrame:
    """Rank months across the whole archive by the number of stations that exceeded 10 degrees."""
    rows = reports.monthly_station_counts(
        _load_readings_above(spark, data, options, shared)
    )
    return _write_csv_report(
        sort_in_single_partition(rows, _descending("n_stations", "year", "month")),
        options,
    )


def monthly_mean_by_station(
    spark: SparkSession,
    data: DataLocation,
    options: ReportOptions = DEFAULT_OPTIONS,
    shared: SharedTemperatures = None,
) -> DataFrame:
    """Report each station's monthly mean of daily midranges, 1960 to 2014, latest first."""
    readings = _load_temperatures(spark, data, shared).weighted
    rows = reports.monthly_mean(readings, options.years or MEAN_YEARS)
    return _write_text_report(
        sort_in_parallel(rows, _descending("year", "month", "station")), options
    )


def monthly_mean_ranked(
    spark: SparkSession,
    data: DataLocation,
    options: ReportOptions = DEFAULT_OPTIONS,
    shared: SharedTemperatures = None,
) -> DataFrame:
    """Rank all station-months from 1950 to 2014 by mean temperature, highest first."""
    readings = _load_temperatures(spark, data, shared).weighted
    rows = reports.monthly_mean(readings, options.years or RECORD_YEARS)
    sort_columns = _descending("avg_value", "year", "month", "station")
    return _write_csv_report(sort_in_parallel(rows, sort_columns), options)


def station_screen(
    spark: SparkSession,
    data: DataLocation,
    options: ReportOptions = DEFAULT_OPTIONS,
    shared: SharedTemperatures = None,
) -> DataFrame:
    """Report stations with max temperature 25-30 degrees and max daily precipitation 100-200 mm."""
    rows = reports.screen_stations(
        _load_temperatures(spark, data, shared).weighted,
        load(spark, data, "precipitation_readings"),
        options.temperature_bounds,
        options.precipitation_bounds,
    )
    return _write_csv_report(sort_in_parallel(rows, _descending("station")), options)


def regional_monthly_precip(
    spark: SparkSession, data: DataLocation, options: ReportOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Report one region's mean monthly precipitation per reporting station, 1993 to 2016."""
    rows = reports.regional_monthly_precipitation(
        load(spark, data, "precipitation_readings"),
        load_region(spark, data, options.region),
        options.years or PRECIPITATION_YEARS,
    )
    return _write_csv_report(
        sort_in_single_partition(rows, _descending("year", "month")), options
    )


REPORTS = {
    report.__name__: report
    for report in (
        yearly_extremes,
        yearly_max_stations,
        yearly_min_stations,
        monthly_readings_at_least,
        monthly_readings_above,
        monthly_stations_at_least,
        monthly_stations_above,
        monthly_mean_by_station,
        monthly_mean_ranked,
        station_screen,
        regional_monthly_precip,
    )
}


def run_station_reports(
    spark: SparkSession,
    data: DataLocation,
    options: ReportOptions = DEFAULT_OPTIONS,
    names: Sequence[str] = tuple(REPORTS),
) -> DataFrame:
    """Write each report to its own directory, skipping up-to-date ones, and return row counts.

    A report is up to date if it completed with the same options and its input files have not
    changed since. The temperature table is scanned twice in total across all reports. A failed
    report does not stop the others; all failures are raised at the end as an ``ExceptionGroup``.
    """
    if unknown := sorted(set(names) - set(REPORTS)):
        raise ValueError(f"Unknown reports: {', '.join(unknown)}")
    output = options.output or new_scratch_path(spark, "reports")
    fingerprints = _build_request_fingerprints(spark, data, options, names)
    row_counts = {
        name: _read_completed_row_count(spark, f"{output}/{name}", fingerprints[name])
        for name in names
    }
    pending = [name for name, n_rows in row_counts.items() if n_rows is None]
    log.info("Keeping %d finished reports.", len(row_counts) - len(pending))
    shared, temperature_reports = None, [
        name for name in pending if TEMPERATURE_TABLE in _get_input_tables(name)
    ]
    if len(temperature_reports) > 1:
        try:
            readings = load(spark, data, TEMPERATURE_TABLE)
            shared = reports.Temperatures.condensed(readings, options.threshold)
        except (FileNotFoundError, PySparkException):
            log.warning(
                "The temperatures cannot be read; reports that need them will fail."
            )

    def run_report(name: str) -> int:
        report_dir = f"{output}/{name}"
        files.write_text_atomic(spark, f"{report_dir}/{RECEIPT_FILE}", "unfinished")
        arguments = (spark, data, replace(options, output=report_dir, overwrite=True))
        n_rows = REPORTS[name](
            *arguments, *([shared] if name in temperature_reports else [])
        ).count()
        files.write_text_atomic(
            spark, f"{report_dir}/{RECEIPT_FILE}", f"{n_rows}\n{fingerprints[name]}"
        )
        return n_rows

    inherit_job_group = inheritable_thread_target(spark)
    with ThreadPoolExecutor(MAX_PARALLEL_REPORTS) as pool:
        futures = {
            name: pool.submit(inherit_job_group(run_report), name) for name in pending
        }
    if failures := {
        name: error for name, future in futures.items() if (error := future.exception())
    }:
        raise ExceptionGroup(
            f"Reports failed: {', '.join(failures)}", list(failures.values())
        )
    row_counts |= {name: future.result() for name, future in futures.items()}
    return create_small_dataframe(
        spark, row_counts.items(), "report string, n_rows bigint"
    )


def _read_completed_row_count(
    spark: SparkSession, folder: str, request: str
) -> int | None:
    """Return the completion marker's row count if its fingerprint matches ``request``, else None."""
    n_rows, _, stored_fingerprint = (
        files.read_text_if_exists(spark, f"{folder}/{RECEIPT_FILE}") or ""
    ).partition("\n")
    return int(n_rows) if stored_fingerprint == request else None


def _get_input_tables(report_name: str) -> Sequence[str]:
    return INPUT_TABLES.get(report_name, [TEMPERATURE_TABLE])


def _build_request_fingerprints(
    spark: SparkSession,
    data: DataLocation,
    options: ReportOptions,
    names: Sequence[str],
) -> dict[str, str]:
    """Fingerprint the options and input files that determine each report's content."""

    @cache
    def fingerprint_table(table: str) -> str | None:
        with suppress(FileNotFoundError, AnalysisException):
            return files.fingerprint_files(
                spark, resolve_table_path(spark, data, table)
            )
        return None

    content_options = replace(options, output=None, overwrite=False)
    return {
        name: repr((content_options, *map(fingerprint_table, _get_input_tables(name))))
        for name in names
    }


def _load_temperatures(
    spark: SparkSession, data: DataLocation, shared: SharedTemperatures
) -> reports.Temperatures:
    return shared or reports.Temperatures.of(load(spark, data, TEMPERATURE_TABLE))


def _load_readings_at_least(
    spark: SparkSession,
    data: DataLocation,
    options: ReportOptions,
    shared: SharedTemperatures,
) -> DataFrame:
    readings = _load_temperatures(spark, data, shared).weighted
    years = options.years or RECORD_YEARS
    return reports.filter_warm_readings(
        readings, options.threshold, inclusive=True, years=years
    )


def _load_readings_above(
    spark: SparkSession,
    data: DataLocation,
    options: ReportOptions,
    shared: SharedTemperatures,
) -> DataFrame:
    readings = _load_temperatures(spark, data, shared).weighted
    return reports.filter_warm_readings(
        readings, options.threshold, inclusive=False, years=options.years
    )


def _descending(*names: str) -> list[Column]:
    return [desc(name) for name in names]


def _write_text_report(rows: DataFrame, options: ReportOptions) -> DataFrame:
    output_dir = options.output or new_scratch_path(rows.sparkSession, "report")
    return write_text(rows, output_dir, options.overwrite, options.parts)


def _write_csv_report(rows: DataFrame, options: ReportOptions) -> DataFrame:
    output_dir = options.output or new_scratch_path(rows.sparkSession, "report")
    return write_csv(rows, output_dir, options.parts)
