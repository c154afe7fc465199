"""Gaussian mixtures with full covariances, fitted by expectation-maximisation (EM)."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import astuple, dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    col,
    exp,
    inline,
    lit,
    log,
    struct,
)

from stationlab.functions.kernels import zero_below
from stationlab.functions.matrices import squared_distances
from stationlab.functions.vectors import sum_columns
from stationlab.learners.gaussian import RIDGE, MultivariateNormal
from stationlab.learners.kmeans import rehearse
from stationlab.learners.points import PointBlocks
from stationlab.learners.progress import MAX_ITERATIONS, NotConverged, iterate
from stationlab.learners.seeding import sample_candidate_pool, choose_initial_centres

# Convergence threshold on the sum of absolute parameter changes in one iteration.
TOLERANCE = 1e-3
MIN_RESPONSIBILITY = 1e-200


@dataclass(frozen=True)
class Mixture:
    """Gaussian mixture parameters, with each array indexed by component along its first axis."""

    weights: np.ndarray
    means: np.ndarray
    covariances: np.ndarray

    @classmethod
    def around(cls, means: Sequence[Sequence[float]], variance: float = 1.0) -> Mixture:
        """Create a mixture of equally weighted, spherical components at the given means."""
        means = np.array(means, dtype=np.float64)
        k, width = means.shape
        return cls(
            np.full(k, 1 / k), means, np.tile(variance * np.eye(width), (k, 1, 1))
        )

    def components(self) -> list[tuple[float, MultivariateNormal]]:
        """Return the log weight and distribution of each component."""
        return [
            (
                math.log(weight) if weight > 0 else -math.inf,
                MultivariateNormal(mean, covariance),
            )
            for weight, mean, covariance in zip(*astuple(self), strict=True)
        ]

    def change_from(self, other: Mixture) -> float:
        """Return the L1 distance between the parameters of this mixture and ``other``."""
        pairs = zip(astuple(self), astuple(other), strict=True)
        return float(sum(np.abs(left - right).sum() for left, right in pairs))


class Evaluation(NamedTuple):
    """Result of one EM step: the input mixture, its fit statistics and the updated mixture."""

    mixture: Mixture
    n_points: int
    log_likelihood: float
    improved: Mixture

    @property
    def bic(self) -> float:
        """The Bayesian information criterion; lower is better."""
        k, width = self.mixture.means.shape
        free_parameters = k * (1 + width + width * (width + 1) // 2) - 1
        return free_parameters * math.log(self.n_points) - 2 * self.log_likelihood


def compute_responsibilities(points: DataFrame, mixture: Mixture) -> DataFrame:
    """Return one row per point and ``component``, with ``log_density`` and ``responsibility``."""
    component_structs = (
        struct(
            lit(c).alias("component"),
            col(f"log_{c}").alias("log_density"),
            (col(f"odds_{c}") / col("all_odds")).alias("responsibility"),
        )
        for c in range(len(mixture.weights))
    )
    return (
        _with_relative_densities(points, mixture)
        .select(*points.columns, inline(array(*component_structs)))
        .withColumn("responsibility", zero_below("responsibility", MIN_RESPONSIBILITY))
    )


def assign_components(points: DataFrame, mixture: Mixture) -> DataFrame:
    """Add the most likely ``component``, its ``responsibility``, and the total ``log_density``."""
    return _with_relative_densities(points, mixture).select(
        *points.columns,
        (array_position("joint", col("largest")) - 1).cast("int").alias("component"),
        (1 / col("all_odds")).alias("responsibility"),
        (col("largest") + log("all_odds")).alias("log_density"),
    )


def _with_relative_densities(points: DataFrame, mixture: Mixture) -> DataFrame:
    """Add the weighted densities, divided by their maximum so that they cannot all underflow."""
    log_weights, normals = zip(*mixture.components(), strict=True)
    indices = range(len(normals))
    log_pdfs = [
        normal.log_density(normal.squared_distance("features")) for normal in normals
    ]
    return (
        points.withColumns({f"log_{c}": log_pdfs[c] for c in indices})
        .withColumn(
            "joint", array(*(col(f"log_{c}") + log_weights[c] for c in indices))
        )
        .withColumn("largest", array_max("joint"))
        .withColumns(
            {f"odds_{c}": exp(col("joint")[c] - col("largest")) for c in indices}
        )
        .withColumn("all_odds", sum_columns(col(f"odds_{c}") for c in indices))
    )


def run_em_step(blocks: PointBlocks, mixtures: Sequence[Mixture]) -> list[Evaluation]:
    """Run one EM step for several mixtures in a single pass over the data."""
    components = [mixture.components() for mixture in mixtures]
    sums = blocks.total(
        lambda block: np.vstack([_expectation_step(block, c) for c in components])
    )
    parts = np.split(sums, np.cumsum([len(c) for c in components])[:-1])
    return [
        _maximisation_step(mixture, part)
        for mixture, part in zip(mixtures, parts, strict=True)
    ]


def fit_mixture(
    points: DataFrame,
    width: int,
    k: int = 3,
    seed: int = 0,
    tolerance: float = TOLERANCE,
    max_iterations: int = MAX_ITERATIONS,
) -> Mixture | None:
    """Fit a mixture initialised with ``k`` unit-variance components at k-means++ centres.

    Return None if there are fewer than ``k`` distinct vectors.
    """
    pool = sample_candidate_pool(points, width, k, seed)
    if len(pool) < k:
        return None
    start = Mixture.around(choose_initial_centres(pool, k, seed))
    model, iterations, change = _run_em(points, start, tolerance, max_iterations)
    if change > tolerance:
        raise NotConverged(iterations)
    return model


def refit_mixture(
    points: DataFrame,
    start: Mixture,
    tolerance: float = TOLERANCE,
    max_iterations: int = 50,
    folder: str | None = None,
) -> tuple[Mixture, int]:
    """Run up to ``max_iterations`` EM steps from ``start``; return the mixture and step count.

    If ``folder`` is set, each iteration is checkpointed there and an interrupted fit resumes.
    """
    return _run_em(points, start, tolerance, max_iterations, folder)[:2]


def _run_em(
    points: DataFrame,
    start: Mixture,
    tolerance: float,
    max_iterations: int,
    folder: str | None = None,
) -> tuple[Mixture, int, float]:
    with PointBlocks(points, start.means.shape[1]) as blocks:

        def update_mixture(mixture: Mixture) -> tuple[Mixture, float]:
            updated = run_em_step(blocks, [mixture])[0].improved
            return updated, updated.change_from(mixture)

        return iterate(points, start, update_mixture, tolerance, max_iterations, folder)


def sweep_mixtures(
    points: DataFrame, width: int, max_k: int, seed: int = 0, min_gain: float = 5e-4
) -> list[Evaluation]:
    """Fit mixtures with 1 to ``max_k`` components, sharing each pass over the data.

    The component count is capped at the number of distinct vectors. A fit stops when the next step
    would gain less than ``min_gain`` log-likelihood per point. A fit that does not improve on the
    previous one is restarted from that one with an extra component, so likelihood increases with k.
    """
    pool = sample_candidate_pool(points, width, max_k, seed)
    warm_starts = [
        _warm_start(pool, k, seed) for k in range(1, min(max_k, len(pool)) + 1)
    ]
    if not warm_starts:
        return []
    fits: list[Evaluation] = []
    with PointBlocks(points, width) as blocks:
        starts = [
            evaluation.improved for evaluation in run_em_step(blocks, warm_starts)
        ]
        for fit in _iterate_until_converged(blocks, starts, min_gain):
            if fits and not _is_improvement(fit, fits[-1]):
                (fit,) = _iterate_until_converged(
                    blocks, [_add_outlier_component(points, fits[-1])], min_gain
                )
            fits.append(fit)
    return fits


def _expectation_step(
    block: np.ndarray, components: list[tuple[float, MultivariateNormal]]
) -> np.ndarray:
    """Compute a block's sufficient statistics, with one row per component.

    Each row holds the point count, log-likelihood, total responsibility, and weighted first and
    second moments about the component mean.
    """
    log_joint = np.array(
        [
            log_weight + normal.block_log_density(block)
            for log_weight, normal in components
        ]
    )
    max_log_joint = log_joint.max(axis=0)
    relative_densities = np.exp(log_joint - max_log_joint)
    normaliser = relative_densities.sum(axis=0)
    log_likelihood = (max_log_joint + np.log(normaliser)).sum()
    rows = []
    for responsibility, (_, normal) in zip(
        relative_densities / normaliser, components, strict=True
    ):
        centred = block - normal.mean
        weighted = centred.T * responsibility
        moments = [
            responsibility.sum(),
            weighted.sum(axis=1),
            (weighted @ centred).ravel(),
        ]
        rows.append(np.hstack([len(block), log_likelihood, *moments]))
    return np.array(rows)


def _maximisation_step(mixture: Mixture, sums: np.ndarray) -> Evaluation:
    """Update the mixture parameters from the sufficient statistics in ``sums``.

    A component with zero total responsibility keeps its mean and covariance.
    """
    width = mixture.means.shape[1]
    n_points = int(sums[0, 0])
    log_likelihood = float(sums[0, 1])
    soft_counts = sums[:, 2]
    means = mixture.means.copy()
    covariances = mixture.covariances.copy()
    for c in np.flatnonzero(soft_counts):
        mean_delta, second_moments = np.split(sums[c, 3:] / soft_counts[c], [width])
        covariance = second_moments.reshape(width, width) - np.outer(
            mean_delta, mean_delta
        )
        means[c] += mean_delta
        covariances[c] = (covariance + covariance.T) / 2 + RIDGE * np.eye(width)
    weights = soft_counts / n_points if n_points else mixture.weights
    return Evaluation(
        mixture, n_points, log_likelihood, Mixture(weights, means, covariances)
    )


def _warm_start(pool: np.ndarray, k: int, seed: int, iterations: int = 30) -> Mixture:
    """Fit an initial mixture locally on the sampled pool to reduce passes over the full table."""
    centres = rehearse(pool, k, seed)
    variance = np.median(squared_distances(centres, pool).min(axis=0)) + RIDGE
    mixture = Mixture.around(centres, variance)
    for _ in range(iterations):
        mixture = _maximisation_step(
            mixture, _expectation_step(pool, mixture.components())
        ).improved
    return mixture


def _iterate_until_converged(
    blocks: PointBlocks, starts: Sequence[Mixture], min_gain: float
) -> list[Evaluation]:
    """Run EM on several mixtures in shared passes until all have converged.

    Each fit stops before the first step that gains less than ``min_gain`` per point.
    """
    fits = run_em_step(blocks, starts)
    active = list(range(len(fits)))
    for _ in range(MAX_ITERATIONS):
        steps = zip(
            active, run_em_step(blocks, [fits[i].improved for i in active]), strict=True
        )
        active = []
        for i, step in steps:
            if step.log_likelihood - fits[i].log_likelihood >= min_gain * step.n_points:
                fits[i] = step
                active.append(i)
        if not active:
            return fits
    raise NotConverged(MAX_ITERATIONS)


def _is_improvement(fit: Evaluation, baseline: Evaluation) -> bool:
    """Return whether ``fit`` improves on ``baseline``, which has one component fewer.

    It must have a higher log-likelihood, non-zero weights and distinct means.
    """
    weights, means, _ = astuple(fit.mixture)
    gain = fit.log_likelihood - baseline.log_likelihood
    return gain > 1e-3 and weights.all() and len(np.unique(means, axis=0)) == len(means)


def _add_outlier_component(points: DataFrame, fit: Evaluation) -> Mixture:
    """Return the mixture with an extra single-point component at its worst-fitting point."""
    weights, means, covariances = astuple(fit.mixture)
    log_joint = (
        log_weight + normal.log_density(normal.squared_distance("features"))
        for log_weight, normal in fit.mixture.components()
    )
    outlier = points.orderBy(array_max(array(*log_joint)), "features").first().features
    outlier_weight = 1 / fit.n_points
    return Mixture(
        np.append(weights * (1 - outlier_weight), outlier_weight),
        np.vstack([means, outlier]),
        np.concatenate([covariances, [RIDGE * np.eye(len(outlier))]]),
    )
