"""Climate reports, kernel forecasts and learners for weather-station archives."""

from __future__ import annotations

import argparse
import ast
import datetime as dt
import inspect
import logging
from collections.abc import Sequence
from contextlib import suppress
from dataclasses import astuple

from pyspark.sql import DataFrame, SparkSession

from stationlab.forecasting.history import (
    DEFAULT_FORECAST_HOURS,
    DEFAULT_BANDWIDTHS,
    Bandwidths,
    Target,
)
from stationlab.plans import classifiers, climate, forecasts, reports
from stationlab.plans.catalog import JOBS
from stationlab.session import build_session
from stationlab.sources.tables import DataLocation, resolve_table_paths

log = logging.getLogger("stationlab")


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 0 on success, 1 on failure."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, job in JOBS.items():
            print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(
        args.master, dict(args.conf)
    )
    try:
        args.action(spark, _resolve_tables(spark, args), args).show(
            args.show, truncate=False
        )
    except Exception:
        log.exception("The command %s failed.", args.command)
        return 1
    return 0


def _run_reports(
    spark: SparkSession, data: DataLocation, args: argparse.Namespace
) -> DataFrame:
    options = reports.ReportOptions(
        output=args.output,
        parts=args.parts,
        years=tuple(args.years) if args.years else None,
        threshold=args.threshold,
        temperature_bounds=tuple(args.temperature_bounds),
        precipitation_bounds=tuple(args.precipitation_bounds),
        region=args.region,
    )
    return reports.run_station_reports(
        spark, data, options, args.names or list(reports.REPORTS)
    )


def _run_forecast(
    spark: SparkSession, data: DataLocation, args: argparse.Namespace
) -> DataFrame:
    bandwidths = Bandwidths(*args.bandwidths)
    if not args.place:
        return forecasts.kernel_forecast_targets(
            spark, data, args.output, args.hours, bandwidths
        )
    latitude, longitude, date = args.place
    target = Target(float(latitude), float(longitude), dt.date.fromisoformat(date))
    return forecasts.kernel_day_profile(
        spark, data, args.output, target, args.hours, bandwidths
    )


def _run_classify(
    spark: SparkSession, data: DataLocation, args: argparse.Namespace
) -> DataFrame:
    return classifiers.classify_given_examples(
        spark, data, [(args.model, args.example)]
    )


def _sql(
    spark: SparkSession, data: DataLocation, args: argparse.Namespace
) -> DataFrame:
    return _save_if_requested(
        climate.sql_station_year_summary(spark, data, args.question), args.output
    )


def _run_job(
    spark: SparkSession, data: DataLocation, args: argparse.Namespace
) -> DataFrame:
    job = JOBS[args.job]
    job_kwargs = {name: _parse_literal(text) for name, text in args.set}
    parameters = inspect.signature(job).parameters
    if "options" in parameters:
        return job(spark, data, reports.ReportOptions(output=args.output, **job_kwargs))
    if "output" in parameters:
        return job(spark, data, output=args.output, **job_kwargs)
    return _save_if_requested(job(spark, data, **job_kwargs), args.output)


def _save_if_requested(df: DataFrame, output_path: str | None) -> DataFrame:
    """Return ``df``, writing it to a new Parquet table and reading it back if a path is given."""
    if output_path is None:
        return df
    df.write.parquet(output_path, mode="errorifexists")
    return df.sparkSession.read.schema(df.schema).parquet(output_path)


def _resolve_tables(spark: SparkSession, args: argparse.Namespace) -> DataLocation:
    """Resolve table locations from ``--data``, applying any ``--table`` overrides."""
    if args.data and not args.table:
        return args.data
    return resolve_table_paths(spark, args.data or {}) | dict(args.table)


def _parse_key_value(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _parse_literal(text: str) -> object:
    """Parse ``text`` as a Python literal, then as an ISO datetime, or return it unchanged."""
    for parse in (ast.literal_eval, dt.datetime.fromisoformat):
        with suppress(ValueError, SyntaxError):
            return parse(text)
    return text


def _build_parser() -> argparse.ArgumentParser:
    key_value_opts = {"type": _parse_key_value, "action": "append", "default": []}
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--data", help="folder with each table as NAME.parquet or NAME.csv"
    )
    common.add_argument(
        "--table", metavar="NAME=PATH", help="where one table lies", **key_value_opts
    )
    common.add_argument(
        "--master", help="Spark master, unless spark-submit has set one"
    )
    common.add_argument(
        "--conf", metavar="NAME=VALUE", help="a Spark setting", **key_value_opts
    )
    common.add_argument(
        "--show", type=int, default=30, metavar="ROWS", help="rows to print"
    )

    parser = argparse.ArgumentParser(prog="stationlab", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="describe all jobs")

    command = commands.add_parser(
        "reports", parents=[common], help="write station reports"
    )
    command.set_defaults(action=_run_reports)
    command.add_argument(
        "names", nargs="*", help=f"any of {', '.join(reports.REPORTS)}; or all"
    )
    command.add_argument("--output", required=True, help="gets one folder per report")
    command.add_argument("--years", type=int, nargs=2, metavar=("FIRST", "LAST"))
    command.add_argument(
        "--threshold", type=float, default=reports.DEFAULT_OPTIONS.threshold
    )
    command.add_argument(
        "--region", help="instead of the table region_list or the default region"
    )
    command.add_argument(
        "--parts", action="store_true", help="leave reports in ordered parts"
    )
    for measure in ("temperature", "precipitation"):
        default = getattr(reports.DEFAULT_OPTIONS, f"{measure}_bounds")
        command.add_argument(
            f"--{measure}-bounds",
            type=float,
            nargs=2,
            default=default,
            metavar=("LOW", "HIGH"),
        )

    command = commands.add_parser(
        "forecast", parents=[common], help="forecast temperatures"
    )
    command.set_defaults(action=_run_forecast)
    command.add_argument("--output", required=True)
    command.add_argument(
        "--place",
        nargs=3,
        metavar=("LATITUDE", "LONGITUDE", "DATE"),
        help="one target, instead of the table forecast_targets",
    )
    command.add_argument("--hours", type=int, nargs="+", default=DEFAULT_FORECAST_HOURS)
    command.add_argument(
        "--bandwidths",
        type=float,
        nargs=3,
        default=astuple(DEFAULT_BANDWIDTHS),
        metavar=("KM", "DAYS", "HOURS"),
    )

    command = commands.add_parser(
        "classify", parents=[common], help="classify one example"
    )
    command.set_defaults(action=_run_classify)
    command.add_argument("model", choices=classifiers.EXAMPLE_MODELS)
    command.add_argument("example", help="its features, joined by semicolons")

    command = commands.add_parser(
        "sql", parents=[common], help="query readings and stations"
    )
    command.set_defaults(action=_sql)
    command.add_argument("question", help="Spark SQL")
    command.add_argument("--output", help="a new folder for the answer")

    command = commands.add_parser("run", parents=[common], help="run any one job")
    command.set_defaults(action=_run_job)
    command.add_argument("job", choices=JOBS, metavar="JOB")
    command.add_argument(
        "--set", metavar="NAME=VALUE", help="a parameter of the job", **key_value_opts
    )
    command.add_argument(
        "--output", help="where the job writes, or a new folder for its result"
    )
    return parser
