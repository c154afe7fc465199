"""Approximate aggregations using sketches, which stay small regardless of input size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    year,
)

from stationlab.functions.dates import YearRange, year_and_month
from stationlab.operators.readings import filter_valid_readings

# 2^15 HyperLogLog registers: nearly exact up to about 3,000 stations, then a 0.6% standard error.
SKETCH_BITS = 15
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def estimate_station_counts(readings: DataFrame) -> DataFrame:
    """Count readings and estimate distinct stations per month, with yearly rollups as month 0."""
    monthly_sketches = (
        readings.filter(col("station").isNotNull())
        .groupBy(*year_and_month())
        .agg(
            count("*").alias("n"),
            hll_sketch_agg("station", SKETCH_BITS).alias("sketch"),
        )
    )
    period_sketches = (
        monthly_sketches.withColumn("month", explode(array("month", lit(0))))
        .groupBy("year", "month")
        .agg(F.sum("n").alias("n_readings"), hll_union_agg("sketch").alias("sketch"))
    )
    # An unmerged sketch's estimate depends on insertion order. Union each sketch with itself so
    # that the estimate depends only on the set of stations.
    estimate = hll_sketch_estimate(hll_union("sketch", "sketch"))
    return period_sketches.select(
        "year", "month", "n_readings", estimate.alias("n_stations")
    )


def estimate_yearly_percentiles(
    readings: DataFrame, percents: Sequence[int], years: YearRange | None = None
) -> DataFrame:
    """Estimate temperature percentiles for each year. Each estimate is an observed value."""
    quantiles = [percent / 100 for percent in percents]
    estimates = percentile_approx("temperature", quantiles, QUANTILE_ACCURACY)
    return (
        filter_valid_readings(readings, "temperature", years)
        .groupBy(year("obs_date").alias("year"))
        .agg(count("*").alias("n_readings"), estimates.alias("temperature"))
        .withColumn("pct", lit(list(percents)))
        .select("year", "n_readings", inline(arrays_zip("pct", "temperature")))
        .select("year", "pct", "n_readings", "temperature")
    )
