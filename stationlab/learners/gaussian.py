"""Multivariate normal distributions: per-class moments, densities and outlier detection."""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, least, lit, when

from stationlab.functions import ColumnLike, as_column
from stationlab.functions.matrices import as_matrix
from stationlab.functions.vectors import subtract_vector, transformed_squared_norm

# Added to the diagonal of every fitted covariance, so that rank-deficient data still has a density.
RIDGE = 1e-6
# A task flushes its running moments once they hold more than this many values.
VALUES_PER_TASK = 2**22

PARTIAL_SCHEMA = (
    "label bigint, dim_i bigint, dim_j bigint, n bigint,"
    " mean_i double, mean_j double, scatter double"
)


class MultivariateNormal:
    """A multivariate normal distribution, evaluated using its whitening matrix."""

    def __init__(self, mean: np.ndarray, covariance: np.ndarray) -> None:
        try:
            factor = np.linalg.cholesky(covariance)
        except np.linalg.LinAlgError:
            # On rank-deficient data with very large variance, the ridge can be lost to rounding.
            eigenvalues, eigenvectors = np.linalg.eigh(covariance)
            factor = eigenvectors * np.sqrt(np.maximum(eigenvalues, RIDGE))
        self.mean = mean
        self.whitening = np.linalg.inv(factor)
        self.log_peak = -len(mean) / 2 * math.log(2 * math.pi) - float(
            np.linalg.slogdet(factor)[1]
        )

    def squared_distance(self, vector: ColumnLike) -> Column:
        """Return the squared Mahalanobis distance, capped at the largest finite double."""
        squared_norm = transformed_squared_norm(
            self.whitening, subtract_vector(vector, self.mean)
        )
        return least(squared_norm, lit(sys.float_info.max))

    def log_density(self, squared_distance: ColumnLike) -> Column:
        """Return the log density at a given ``squared_distance``."""
        return self.log_peak - as_column(squared_distance) / 2

    def block_log_density(self, block: np.ndarray) -> np.ndarray:
        """Return the log density of each row of a NumPy matrix, for use inside a task."""
        whitened = self.whitening @ (block - self.mean).T
        return (
            self.log_peak
            - np.fmin(np.square(whitened).sum(axis=0), sys.float_info.max) / 2
        )


class _Moments(NamedTuple):
    """Running count, mean and scatter matrix (the sum of outer products about the mean)."""

    n: int
    mean: np.ndarray
    scatter: np.ndarray

    def including(self, block: np.ndarray) -> _Moments:
        """Return the moments updated with a block of rows.

        For numerical stability, raw values are never squared (Chan, Golub and LeVeque, 1979).
        """
        block_mean = block.mean(axis=0)
        n = self.n + len(block)
        centred = block - block_mean
        delta = block_mean - self.mean
        correction = np.outer(delta * (self.n * len(block) / n), delta)
        scatter = self.scatter + centred.T @ centred + correction
        return _Moments(n, self.mean + delta * (len(block) / n), scatter)


def compute_class_moments(
    points: DataFrame, width: int, label: str = "class_label", vector: str = "features"
) -> DataFrame:
    """Compute each label's means and population covariance, one row per pair ``dim_i <= dim_j``.

    Labels must be integers and vectors must be valid. Tasks pre-aggregate their rows into moments
    per label using matrix products, and only these partial aggregates are shuffled.
    """
    i, j = np.triu_indices(width)

    def to_record_batches(moments: dict[int, _Moments]) -> Iterator[pa.RecordBatch]:
        names = [field.split()[0] for field in PARTIAL_SCHEMA.split(",")]
        for class_id, (n, mean, scatter) in moments.items():
            labels = np.full(len(i), class_id)
            counts = np.full(len(i), n)
            yield pa.record_batch(
                [labels, i, j, counts, mean[i], mean[j], scatter[i, j]], names
            )

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        empty_moments = _Moments(0, np.zeros(width), np.zeros((width, width)))
        moments = {}
        for batch in batches:
            order = np.argsort(batch[0].to_numpy(), kind="stable")
            class_ids, offsets = np.unique(
                batch[0].to_numpy()[order], return_index=True
            )
            blocks = np.split(as_matrix(batch[1], width)[order], offsets[1:])
            for class_id, block in zip(class_ids.tolist(), blocks, strict=True):
                moments[class_id] = moments.get(class_id, empty_moments).including(
                    block
                )
                if len(moments) * width**2 > VALUES_PER_TASK:
                    yield from to_record_batches(moments)
                    moments = {}
        yield from to_record_batches(moments)

    group_cols = ["label", "dim_i", "dim_j"]
    n = col("n")
    window = Window.partitionBy(group_cols)
    overall_means = {
        f"overall_{d}": F.sum(n * col(f"mean_{d}")).over(window) / F.sum(n).over(window)
        for d in "ij"
    }
    correction = (
        n * (col("mean_i") - col("overall_i")) * (col("mean_j") - col("overall_j"))
    )
    return (
        points.select(label, vector)
        .mapInArrow(aggregate_partition, PARTIAL_SCHEMA)
        .withColumns(overall_means)
        .groupBy(group_cols)
        .agg(
            F.sum(n).alias("n_points"),
            F.max("overall_i").alias("mean_i"),
            F.max("overall_j").alias("mean_j"),
            (F.sum(col("scatter") + correction) / F.sum(n)).alias("covariance"),
        )
        .withColumn("label", col("label").cast(points.schema[label].dataType))
        .withColumns({dim: col(dim).cast("int") for dim in ("dim_i", "dim_j")})
    )


def flag_outliers(
    points: DataFrame,
    width: int,
    labels: tuple[int, ...] = (0, 1),
    threshold: float = 25.0,
) -> DataFrame:
    """Fit a normal distribution to each class in ``labels`` and score that class's points.

    Adds ``squared_distance`` (Mahalanobis), ``log_density``, and ``outlier`` for a squared
    distance above ``threshold``.
    """
    points = points.filter(col("class_label").isin(*labels))
    means = {label: np.zeros(width) for label in labels}
    covariances = {label: np.zeros((width, width)) for label in labels}
    for label, i, j, _, mean_i, _, covariance in compute_class_moments(
        points, width
    ).collect():
        means[label][i] = mean_i
        covariances[label][i, j] = covariances[label][j, i] = covariance
    ridge = RIDGE * np.eye(width)
    models = [
        (
            col("class_label") == label,
            MultivariateNormal(means[label], covariances[label] + ridge),
        )
        for label in labels
    ]
    distances = (
        when(mask, model.squared_distance("features")) for mask, model in models
    )
    log_densities = (
        when(mask, model.log_density("squared_distance")) for mask, model in models
    )
    return (
        points.withColumn("squared_distance", coalesce(*distances))
        .withColumn("log_density", coalesce(*log_densities))
        .withColumn("outlier", col("squared_distance") > threshold)
    )
