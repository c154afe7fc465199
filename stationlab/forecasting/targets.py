"""Forecasts for a table of target locations and dates, for any number of bandwidths.

Every earlier reading contributes to every forecast, but a join would multiply the archive's row
count by the number of targets. Instead, a bounded batch of targets is serialized with each task,
which aggregates its partition into partial totals for that batch. Only the totals are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_date

from stationlab.forecasting.history import (
    DEFAULT_FORECAST_HOURS,
    DEFAULT_BANDWIDTHS,
    TOTAL_COLUMNS,
    Bandwidths,
    validate_hours,
    with_predictions,
    filter_valid_targets,
)
from stationlab.forecasting.weighing import (
    BANDWIDTH_KEY,
    CASE_KEY,
    BandwidthGrid,
    KernelWeigher,
)
from stationlab.functions.geo import unit_vector
from stationlab.functions.matrices import raise_malloc_trim_threshold
from stationlab.lookup import LookupTable
from stationlab.operators.readings import (
    filter_valid_station_readings,
    filter_valid_times,
)
from stationlab.session import new_scratch_path, session_setting

# Maximum number of targets processed per scan of the readings.
TARGETS_PER_SCAN = 1024


def forecast_targets(
    readings: DataFrame,
    positions: DataFrame,
    targets: DataFrame,
    hours: Sequence[int] = DEFAULT_FORECAST_HOURS,
    bandwidths: Bandwidths = DEFAULT_BANDWIDTHS,
    targets_per_scan: int = TARGETS_PER_SCAN,
) -> DataFrame:
    """Return ``n_readings``, ``pred_sum`` and ``pred_product`` for each valid target and hour."""
    grid = BandwidthGrid([bandwidths.km], [bandwidths.days], [bandwidths.hours])
    forecasts = forecast_bandwidth_grid(
        readings, positions, targets, grid, hours, targets_per_scan
    )
    return forecasts.drop(*BANDWIDTH_KEY)


def forecast_bandwidth_grid(
    readings: DataFrame,
    positions: DataFrame,
    targets: DataFrame,
    grid: BandwidthGrid,
    hours: Sequence[int] = DEFAULT_FORECAST_HOURS,
    targets_per_scan: int = TARGETS_PER_SCAN,
) -> DataFrame:
    """Forecast the targets for every (``h_distance``, ``h_date``, ``h_time``) in ``grid``.

    Each batch's results are appended to a table in the shared scratch directory, so neither the
    query plan nor the serialized task size grows with the number of targets.
    """
    spark = readings.sparkSession
    hours = validate_hours(hours)
    xyz_columns = dict(zip("xyz", unit_vector("latitude", "longitude"), strict=True))
    stations = LookupTable(
        positions.withColumns(xyz_columns).select("station", *xyz_columns), ["station"]
    )
    valid_targets = filter_valid_targets(targets).withColumns(
        xyz_columns | {"day": unix_date("target_date")}
    )

    scratch_path = new_scratch_path(spark, "forecasts")
    for batch in _iter_target_batches(valid_targets, targets_per_scan):
        last_date = lit(max(batch["target_date"].to_pylist(), default=None))
        valid_readings = filter_valid_times(
            filter_valid_station_readings(readings, "temperature").filter(
                col("obs_date") <= last_date
            )
        )
        day = unix_date("obs_date").alias("day")
        history = stations.join(valid_readings).select(
            "station", *xyz_columns, day, "second", "temperature"
        )
        forecasts = with_predictions(
            _aggregate_totals(history, KernelWeigher(batch, hours, grid))
        )
        # Rows are small and fixed-width. Skip Spark's per-row size check, as costly as the scan.
        with session_setting(
            spark, "spark.sql.execution.arrow.maxBytesPerBatch", str(2**31 - 1)
        ):
            forecasts.write.parquet(scratch_path, mode="append")
    return spark.read.schema(forecasts.schema).parquet(scratch_path)


def _iter_target_batches(targets: DataFrame, batch_size: int) -> Iterator[pa.Table]:
    """Yield one or more batches of up to ``batch_size`` rows, ordered by unique ``target_id``."""
    remaining = targets
    while True:
        batch = remaining.orderBy("target_id").limit(batch_size).toArrow()
        yield batch
        if batch.num_rows < batch_size:
            return
        remaining = targets.filter(col("target_id") > batch["target_id"][-1].as_py())


def _aggregate_totals(history: DataFrame, weigher: KernelWeigher) -> DataFrame:
    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        raise_malloc_trim_threshold()
        totals = weigher.zeros()
        for batch in batches:
            weigher.add(totals, batch)
        yield from weigher.as_table(totals).to_batches()

    # Union with zero totals so forecasts with no history still get a row.
    zero_totals = history.sparkSession.createDataFrame(
        weigher.as_table(weigher.zeros())
    ).coalesce(1)
    return (
        history.mapInArrow(aggregate_partition, zero_totals.schema)
        .union(zero_totals)
        .groupBy(*BANDWIDTH_KEY, *CASE_KEY)
        .agg(*(F.sum(name).alias(name) for name in TOTAL_COLUMNS))
    )
