"""Streaming jobs that process all available input and then stop.

Each job stores its checkpoint and tables under ``output``. Rerunning it with the same ``output``
resumes from the checkpoint and processes the files or rows added since the previous run.
To run a job continuously, call ``start`` on the ``LiveTable`` from ``stationlab.streaming``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stationlab.forecasting.day import DayForecaster
from stationlab.forecasting.history import Target
from stationlab.learners.points import filter_valid_points
from stationlab.operators.register import get_station_positions
from stationlab.plans.classifiers import CATEGORY_FEATURES
from stationlab.plans.forecasts import DEFAULT_TARGET
from stationlab.session import new_scratch_path
from stationlab.sources.tables import DataLocation, load
from stationlab.streaming import deliveries, models, reports
from stationlab.streaming.inputs import open_stream


def stream_yearly_extremes(
    spark: SparkSession, data: DataLocation, output: str | None = None
) -> DataFrame:
    """Update each year's maximum and minimum temperature and the stations that recorded them."""
    readings, output_dir = _open_input_stream(
        spark, data, "temperature_readings", output
    )
    return reports.yearly_extremes(readings, output_dir).catch_up()


def stream_monthly_warm_counts(
    spark: SparkSession, data: DataLocation, output: str | None = None
) -> DataFrame:
    """Update the monthly counts of warm readings and of distinct stations reporting them."""
    readings, output_dir = _open_input_stream(
        spark, data, "temperature_readings", output
    )
    return reports.monthly_warm_counts(readings, output_dir).catch_up()


def stream_monthly_mean(
    spark: SparkSession, data: DataLocation, output: str | None = None
) -> DataFrame:
    """Update each station's monthly mean, revising daily aggregates when late readings arrive."""
    readings, output_dir = _open_input_stream(
        spark, data, "temperature_readings", output
    )
    return reports.monthly_mean(readings, output_dir).catch_up()


def stream_station_screen(
    spark: SparkSession, data: DataLocation, output: str | None = None
) -> DataFrame:
    """Update the list of stations whose temperature and precipitation records are within bounds."""
    temperatures, output_dir = _open_input_stream(
        spark, data, "temperature_readings", output
    )
    precipitation, _ = _open_input_stream(
        spark, data, "precipitation_readings", output_dir
    )
    return reports.station_screen(temperatures, precipitation, output_dir).catch_up()


def stream_regional_precip(
    spark: SparkSession, data: DataLocation, output: str | None = None
) -> DataFrame:
    """Update each region's mean monthly precipitation per station."""
    readings, output_dir = _open_input_stream(
        spark, data, "precipitation_readings", output
    )
    regions = load(spark, data, "region_stations")
    return reports.regional_precipitation(readings, regions, output_dir).catch_up()


def stream_upsert_readings(
    spark: SparkSession, data: DataLocation, output: str | None = None
) -> DataFrame:
    """Upsert delivered lines into a table of the latest value per station and timestamp."""
    lines, output_dir = _open_input_stream(spark, data, "reading_lines", output)
    return deliveries.latest_readings(lines, output_dir).catch_up().drop("received_at")


def stream_daily_precip_deadline(
    spark: SparkSession,
    data: DataLocation,
    output: str | None = None,
    deadline_days: int = 7,
) -> DataFrame:
    """Sum daily precipitation received within ``deadline_days``; count late lines separately."""
    lines, output_dir = _open_input_stream(spark, data, "reading_lines", output)
    return deliveries.daily_precipitation_by_deadline(
        lines, output_dir, deadline_days
    ).catch_up()


def stream_kernel_forecast(
    spark: SparkSession,
    data: DataLocation,
    output: str | None = None,
    target: Target = DEFAULT_TARGET,
) -> DataFrame:
    """Update the day forecast for one target location as readings arrive."""
    readings, output_dir = _open_input_stream(
        spark, data, "temperature_readings", output
    )
    positions = get_station_positions(load(spark, data, "stations"))
    return models.forecast(
        readings, DayForecaster(positions, target), output_dir
    ).catch_up()


def stream_naive_bayes_classify(
    spark: SparkSession, data: DataLocation, output: str | None = None
) -> DataFrame:
    """Classify unlabeled examples as they arrive, using a model trained on the labeled ones."""
    examples, output_dir = _open_input_stream(spark, data, "category_examples", output)
    training_df = load(spark, data, "category_examples")
    return models.naive_bayes_predictions(
        examples, training_df, CATEGORY_FEATURES, output_dir
    ).catch_up()


def stream_kmeans_update(
    spark: SparkSession,
    data: DataLocation,
    output: str | None = None,
    width: int = 3,
    k: int = 3,
    decay: float = 1.0,
) -> DataFrame:
    """Update k-means centroids incrementally, without rereading earlier points."""
    points, output_dir = _open_input_stream(spark, data, "cluster_points", output)
    return models.cluster_centres(
        filter_valid_points(points, width), width, k, output_dir, decay
    ).catch_up()


def _open_input_stream(
    spark: SparkSession, data: DataLocation, name: str, output: str | None
) -> tuple[DataFrame, str]:
    output_dir = output or new_scratch_path(spark, "stream")
    return open_stream(spark, data, name, output_dir), output_dir
