"""Models trained on the weather archive: climate zones, a rain outlook and a frost warning."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, get, lit, when

from stationlab.learners import kmeans, linear
from stationlab.learners.bayes import NaiveBayes
from stationlab.operators.climate import WET_DAY_MM
from stationlab.operators.readings import (
    daily_precipitation,
    daily_temperatures,
    round_precipitation,
    with_next_day,
)
from stationlab.session import checkpoint, create_small_dataframe

SEASON_MONTHS = {"winter_mean": (12, 1, 2), "summer_mean": (6, 7, 8)}
FROST_TERMS = ("constant", "min_today", "max_today")


def climate_zones(readings: DataFrame, n_zones: int = 3) -> DataFrame:
    """Cluster stations by mean winter and summer temperature. Zone 0 has the coldest winter."""
    month = F.month("obs_date")
    in_season = month.isin([m for months in SEASON_MONTHS.values() for m in months])
    stations = checkpoint(
        daily_temperatures(readings.filter(in_season))
        .groupBy("station")
        .agg(
            *(
                avg(when(month.isin(*months), col("midrange"))).alias(name)
                for name, months in SEASON_MONTHS.items()
            )
        )
        .dropna()
        .withColumn("features", array(*SEASON_MONTHS))
    )
    # Also fit smaller values of k, in case there are too few distinct station vectors.
    fits = kmeans.sweep_kmeans(stations, len(SEASON_MONTHS), range(1, n_zones + 1))
    if not fits:
        return stations.select("station", *SEASON_MONTHS, lit(0).alias("zone"))
    winter, summer = fits[-1].means.T
    cluster_to_zone = np.argsort(np.lexsort((summer, winter))).tolist()
    zone = get(lit(cluster_to_zone), col("cluster")).alias("zone")
    return kmeans.assign_clusters(stations, fits[-1].centres).select(
        "station", *SEASON_MONTHS, zone
    )


def rain_outlook(readings: DataFrame) -> DataFrame:
    """Return observed and naive Bayes probabilities of next-day rain by month and ``wet_today``."""
    feature_cols = ["month", "wet_today"]
    n = col("count")
    daily_df = daily_precipitation(readings).withColumn(
        "wet_today", round_precipitation("total") >= WET_DAY_MM
    )
    training_df = checkpoint(
        with_next_day(daily_df, "wet_today", "wet_tomorrow")
        .groupBy(
            F.month("obs_date").alias("month"),
            "wet_today",
            col("wet_tomorrow").cast("int").alias("class_label"),
        )
        .count()
    )
    observed_df = training_df.groupBy(feature_cols).agg(
        F.sum(n).alias("n_examples"),
        (F.sum(n * col("class_label")) / F.sum(n)).alias("observed_share"),
    )
    predictions_df = NaiveBayes.fit(training_df, feature_cols, weight=n).classify(
        observed_df
    )
    return predictions_df.select(*observed_df.columns, "probability")


def frost_warning(readings: DataFrame, penalty: float = 1.0) -> DataFrame:
    """Fit logistic regression weights for next-day frost from daily min and max temperature."""
    training_df = with_next_day(
        daily_temperatures(readings), "min_value", "min_tomorrow"
    ).select(
        when(col("min_tomorrow") < 0, 1).otherwise(-1).alias("class_label"),
        array(lit(1.0), "min_value", "max_value").alias("features"),
    )
    fit = linear.train(training_df, len(FROST_TERMS), linear.logistic(penalty))
    rows = [
        (term, w, fit.n_points)
        for term, w in zip(FROST_TERMS, fit.weights, strict=True)
    ]
    return create_small_dataframe(
        readings.sparkSession, rows, "term string, weight double, n_examples bigint"
    )
