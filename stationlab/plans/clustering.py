"""Jobs for k-means, Gaussian mixtures and class statistics over the point tables."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from stationlab.functions.validity import is_valid_vector
from stationlab.learners import gaussian, kmeans, mixture, saved, weather
from stationlab.learners.mixture import Mixture
from stationlab.learners.points import filter_valid_points
from stationlab.operators.sampling import sample_fixed_size
from stationlab.session import new_scratch_path, create_small_dataframe
from stationlab.sources.tables import DataLocation, load

Centres = Sequence[Sequence[float]]

# Default models for prediction and warm starts, used when the caller provides none.
KNOWN_CENTRES = ((0, 0, 0), (6, 4, -2), (-4, 8, 6))
WARM_START_CENTRES = ((0, 0, 0), (2, 0, 0), (0, 2, 0), (500, 500, 500))
KNOWN_MIXTURE = Mixture(
    weights=np.array([0.5, 0.3, 0.2]),
    means=np.array(KNOWN_CENTRES, dtype=float),
    covariances=np.array(
        [
            [[2, 1, 0], [1, 2, 0], [0, 0, 1]],
            np.eye(3),
            [[3, 1, 1], [1, 1, 0], [1, 0, 2]],
        ]
    ),
)


def sample_points(
    spark: SparkSession, data: DataLocation, width: int = 3, k: int = 200, seed: int = 1
) -> DataFrame:
    """Return a seeded sample of exactly ``k`` points, as candidates for initial centres."""
    return sample_fixed_size(_load_points(spark, data, width), "point_id", k, seed)


def kmeans_assign(
    spark: SparkSession, data: DataLocation, centres: Centres | str = KNOWN_CENTRES
) -> DataFrame:
    """Assign each point to its nearest cluster, using the given or saved centres."""
    if isinstance(centres, str):
        centres = saved.read_centres(spark, centres)
    return kmeans.assign_clusters(
        _load_points(spark, data, len(centres[0])), centres
    ).drop("features")


def kmeans_fit(
    spark: SparkSession,
    data: DataLocation,
    width: int = 3,
    k: int = 2,
    seed: int = 1,
    output: str | None = None,
) -> DataFrame:
    """Fit k-means with ``k`` clusters to convergence, using seeded initialization."""
    fit = kmeans.fit_kmeans(_load_points(spark, data, width), width, k, seed)
    model = fit and kmeans.Clustering(fit.centres, fit.counts)
    return saved.save(saved.centres_to_df(spark, model), output)


def kmeans_warm_start(
    spark: SparkSession,
    data: DataLocation,
    output: str | None = None,
    centres: Centres = WARM_START_CENTRES,
) -> DataFrame:
    """Warm-start k-means from ``centres``, checkpointing each iteration so training can resume."""
    checkpoint_dir = output or new_scratch_path(spark, "kmeans")
    points = _load_points(spark, data, len(centres[0]))
    model, iterations = kmeans.refit_kmeans(points, centres, folder=checkpoint_dir)
    return saved.centres_to_df(spark, model).withColumn("n_rounds", lit(iterations))


def kmeans_choose_k(
    spark: SparkSession, data: DataLocation, width: int = 3, max_k: int = 6
) -> DataFrame:
    """Fit k-means for k from 1 to ``max_k`` and return the size and cost of each cluster."""
    fits = kmeans.sweep_kmeans(
        _load_points(spark, data, width), width, range(1, max_k + 1)
    )
    rows = [
        (len(fit.centres), cluster, *centre, fit.counts[cluster], fit.costs[cluster])
        for fit in fits
        for cluster, centre in enumerate(fit.centres)
    ]
    centre_fields = ", ".join(f"centre_{dim} double" for dim in range(width))
    schema = f"k int, cluster int, {centre_fields}, n_points bigint, cost double"
    return create_small_dataframe(spark, rows, schema)


def station_climate_zones(
    spark: SparkSession, data: DataLocation, n_zones: int = 3
) -> DataFrame:
    """Cluster stations into ``n_zones`` climate zones by their winter and summer temperatures."""
    return weather.climate_zones(load(spark, data, "temperature_readings"), n_zones)


def gmm_responsibilities(
    spark: SparkSession, data: DataLocation, model: Mixture | str = KNOWN_MIXTURE
) -> DataFrame:
    """Compute each point's component membership probabilities under a given or saved mixture."""
    if isinstance(model, str):
        model = saved.read_mixture(spark, model)
    points = _load_points(spark, data, model.means.shape[1])
    return mixture.compute_responsibilities(points, model).drop("features")


def gmm_fit(
    spark: SparkSession,
    data: DataLocation,
    width: int = 3,
    k: int = 3,
    seed: int = 0,
    output: str | None = None,
) -> DataFrame:
    """Fit a Gaussian mixture with ``k`` components to convergence, using seeded initialization."""
    model = mixture.fit_mixture(_load_points(spark, data, width), width, k, seed)
    return saved.save(saved.mixture_to_df(spark, model), output)


def gmm_warm_start(
    spark: SparkSession,
    data: DataLocation,
    output: str | None = None,
    means: Centres = KNOWN_CENTRES,
) -> DataFrame:
    """Warm-start a mixture from ``means``, checkpointing each iteration so training can resume."""
    points = _load_points(spark, data, len(means[0]))
    model, iterations = None, 0
    if not points.isEmpty():
        checkpoint_dir = output or new_scratch_path(spark, "mixture")
        model, iterations = mixture.refit_mixture(
            points, Mixture.around(means), folder=checkpoint_dir
        )
    return saved.mixture_to_df(spark, model).withColumn("n_rounds", lit(iterations))


def apply_stored_clusterings(
    spark: SparkSession,
    data: DataLocation,
    output: str | None = None,
    models: str | None = None,
) -> DataFrame:
    """Fit and save both warm-started models, then reload them and label every point with each.

    Writes the ``kmeans`` and ``mixture`` tables under ``output``. To skip fitting, pass a directory
    that already contains these tables as ``models``.
    """
    if models is None:
        models = output or new_scratch_path(spark, "clusterings")
        for name, fit_model in {
            "kmeans": kmeans_warm_start,
            "mixture": gmm_warm_start,
        }.items():
            saved.save(
                fit_model(spark, data, f"{models}/{name}-progress"), f"{models}/{name}"
            )
    centres = saved.read_centres(spark, f"{models}/kmeans")
    points = _load_points(spark, data, centres.shape[1])
    # Empty input produces no saved mixture, so use a placeholder; the result is empty regardless.
    is_empty = points.isEmpty()
    model = (
        Mixture.around(centres)
        if is_empty
        else saved.read_mixture(spark, f"{models}/mixture")
    )
    return mixture.assign_components(
        kmeans.assign_clusters(points, centres), model
    ).drop("features")


def gmm_choose_components(
    spark: SparkSession, data: DataLocation, width: int = 3, max_k: int = 4
) -> DataFrame:
    """Fit mixtures with 1 to ``max_k`` components and flag the one with the lowest BIC."""
    fits = mixture.sweep_mixtures(_load_points(spark, data, width), width, max_k)
    best_fit = min(fits, key=lambda fit: fit.bic, default=None)
    rows = []
    for fit in fits:
        model = fit.mixture
        metrics = (fit.log_likelihood, fit.bic, fit is best_fit)
        for c, weight in enumerate(model.weights):
            component_params = (
                model.means[c].tolist(),
                model.covariances[c].ravel().tolist(),
            )
            rows.append((len(model.weights), c, weight, *component_params, *metrics))
    schema = (
        "k int, component int, weight double, mean array<double>, covariance array<double>,"
        " log_likelihood double, bic double, best boolean"
    )
    return create_small_dataframe(spark, rows, schema)


def gaussian_outliers(
    spark: SparkSession, data: DataLocation, width: int = 5, threshold: float = 25.0
) -> DataFrame:
    """Flag training points that are outliers under a Gaussian fitted to their class."""
    points = filter_valid_points(load(spark, data, "labeled_points"), width)
    return gaussian.flag_outliers(points, width, threshold=threshold).drop("features")


def wide_class_moments(
    spark: SparkSession, data: DataLocation, width: int = 64
) -> DataFrame:
    """Compute each class's mean and full covariance matrix for high-dimensional ``embeddings``."""
    is_valid = col("label").isNotNull() & is_valid_vector("embedding", width)
    points = load(spark, data, "embeddings").filter(is_valid)
    return gaussian.compute_class_moments(
        points, width, label="label", vector="embedding"
    )


def _load_points(spark: SparkSession, data: DataLocation, width: int) -> DataFrame:
    return filter_valid_points(load(spark, data, "cluster_points"), width)
