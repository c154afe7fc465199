"""k-means clustering with Lloyd's algorithm. Input rows must have valid ``features`` vectors."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_min, array_position, desc

from stationlab.functions.matrices import squared_distances
from stationlab.functions.vectors import squared_distance
from stationlab.learners.points import PointBlocks
from stationlab.learners.progress import MAX_ITERATIONS, NotConverged, iterate
from stationlab.learners.seeding import sample_candidate_pool, choose_initial_centres

# A fit has converged once the sum of squared centre shifts is at most this value.
TOLERANCE = 1e-3


@dataclass(frozen=True)
class Clustering:
    """Cluster centres, one per row, and the number of points assigned to each."""

    centres: np.ndarray
    counts: np.ndarray


class Assignment(NamedTuple):
    """Per-cluster statistics from one pass assigning each point to its nearest centre."""

    centres: np.ndarray
    counts: np.ndarray
    costs: np.ndarray
    means: np.ndarray

    @property
    def shift(self) -> float:
        """The sum of squared distances between the current centres and the cluster means."""
        return float(np.square(self.means - self.centres).sum())


def assign_clusters(points: DataFrame, centres: Sequence[Sequence[float]]) -> DataFrame:
    """Add the nearest ``cluster`` (lowest index on a tie) and the ``squared_distance`` to it."""
    distances = array(*(squared_distance("features", centre) for centre in centres))
    min_distance = array_min("distances")
    return points.withColumn("distances", distances).select(
        *points.columns,
        (array_position("distances", min_distance) - 1).cast("int").alias("cluster"),
        min_distance.alias("squared_distance"),
    )


def evaluate_centres(
    blocks: PointBlocks, candidates: Sequence[np.ndarray]
) -> list[Assignment]:
    """Compute cluster statistics for several candidate sets of centres in one pass."""
    sums = blocks.total(
        lambda block: np.vstack([_cluster_sums(block, c) for c in candidates])
    )
    parts = np.split(sums, np.cumsum([len(centres) for centres in candidates])[:-1])
    return [
        _build_assignment(centres, part)
        for centres, part in zip(candidates, parts, strict=True)
    ]


def fit_kmeans(
    points: DataFrame,
    width: int,
    k: int = 2,
    seed: int = 1,
    tolerance: float = TOLERANCE,
    max_iterations: int = MAX_ITERATIONS,
) -> Assignment | None:
    """Fit k-means from ``k`` sampled initial centres and return the final cluster statistics.

    Returns None if there are fewer than ``k`` distinct vectors.
    """
    pool = sample_candidate_pool(points, width, k, seed)
    if len(pool) < k:
        return None
    with PointBlocks(points, width) as blocks:
        (fit,) = _iterate_until_converged(
            blocks, [choose_initial_centres(pool, k, seed)], tolerance, max_iterations
        )
        return fit if fit.shift == 0 else evaluate_centres(blocks, [fit.means])[0]


def refit_kmeans(
    points: DataFrame,
    centres: Sequence[Sequence[float]],
    tolerance: float = TOLERANCE,
    max_iterations: int = 100,
    folder: str | None = None,
) -> tuple[Clustering, int]:
    """Refine ``centres`` for up to ``max_iterations`` and return the model and iteration count.

    If ``folder`` is set, each iteration is checkpointed there so an interrupted fit can resume.
    """
    initial = Clustering(
        np.array(centres, dtype=np.float64), np.zeros(len(centres), np.int64)
    )
    with PointBlocks(points, initial.centres.shape[1]) as blocks:

        def update_centres(model: Clustering) -> tuple[Clustering, float]:
            (assignment,) = evaluate_centres(blocks, [model.centres])
            return Clustering(assignment.means, assignment.counts), assignment.shift

        return iterate(
            points, initial, update_centres, tolerance, max_iterations, folder
        )[:2]


def sweep_kmeans(
    points: DataFrame,
    width: int,
    k_values: Sequence[int],
    seed: int = 1,
    tolerance: float = TOLERANCE,
    max_iterations: int = MAX_ITERATIONS,
) -> list[Assignment]:
    """Fit k-means for each of ``k_values`` up to the number of distinct vectors, in shared passes.

    No fit has an empty cluster, and cost decreases as k grows. A fit that violates either rule is
    reinitialized from its non-empty clusters or the previous fit, adding the farthest points as
    new centres.
    """
    pool = sample_candidate_pool(points, width, max(k_values), seed)
    warm_starts = [
        rehearse(pool, k, seed) for k in sorted(set(k_values)) if k <= len(pool)
    ]
    if not warm_starts:
        return []
    fits: list[Assignment] = []
    with PointBlocks(points, width) as blocks:

        def extend_and_refit(centres: np.ndarray, k: int) -> Assignment:
            while len(centres) < k:
                centres = np.vstack([centres, _find_farthest_point(points, centres)])
            return _iterate_until_converged(
                blocks, [centres], tolerance, max_iterations
            )[0]

        # Even with a good warm start, final centres must come from all points, not just the sample.
        initial_centres = [
            assignment.means for assignment in evaluate_centres(blocks, warm_starts)
        ]
        for fit in _iterate_until_converged(
            blocks, initial_centres, tolerance, max_iterations
        ):
            k = len(fit.centres)
            if fits and fit.costs.sum() >= fits[-1].costs.sum():
                fit = extend_and_refit(fits[-1].centres, k)
            for _ in range(k):
                if not fit.counts.all():
                    fit = extend_and_refit(fit.centres[fit.counts > 0], k)
            fits.append(fit)
    return fits


def update_streaming_kmeans(
    model: Clustering, points: DataFrame, decay: float = 1.0
) -> Clustering:
    """Update each centre to the weighted mean of its previous and newly assigned points.

    Previous points are weighted by ``decay``: 1 keeps the full history and 0 discards it.
    """
    with PointBlocks(points, model.centres.shape[1]) as blocks:
        (assignment,) = evaluate_centres(blocks, [model.centres])
    counts = model.counts * decay + assignment.counts
    weights = assignment.counts / np.maximum(counts, 1)
    return Clustering(
        model.centres + weights[:, None] * (assignment.means - model.centres), counts
    )


def rehearse(pool: np.ndarray, k: int, seed: int, iterations: int = 30) -> np.ndarray:
    """Compute warm-start centres on the sampled pool to reduce passes over the full dataset."""
    centres = choose_initial_centres(pool, k, seed)
    for _ in range(iterations):
        centres = _build_assignment(centres, _cluster_sums(pool, centres)).means
    return centres


def _iterate_until_converged(
    blocks: PointBlocks,
    centre_sets: Sequence[np.ndarray],
    tolerance: float,
    max_iterations: int,
) -> list[Assignment]:
    """Run several fits in shared passes, stopping each once its shift is within ``tolerance``."""
    fits, active = {}, dict(enumerate(centre_sets))
    for _ in range(max_iterations):
        fits |= zip(
            active, evaluate_centres(blocks, list(active.values())), strict=True
        )
        active = {i: fits[i].means for i in active if fits[i].shift > tolerance}
        if not active:
            return list(fits.values())
    raise NotConverged(max_iterations)


def _cluster_sums(block: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return one row per centre: point count, sum of squared distances and sum of offsets."""
    distances = squared_distances(centres, block)
    nearest = distances.argmin(axis=0)
    terms = [np.ones(len(block)), distances.min(axis=0), *(block - centres[nearest]).T]
    return (
        np.column_stack([np.bincount(nearest, term, len(centres)) for term in terms])
        * 1.0
    )


def _build_assignment(centres: np.ndarray, sums: np.ndarray) -> Assignment:
    """Build an ``Assignment`` from per-cluster sums.

    An empty cluster has no offsets, so its centre is unchanged.
    """
    counts = sums[:, 0].astype(np.int64)
    means = centres + sums[:, 2:] / np.maximum(counts, 1)[:, None]
    return Assignment(centres, counts, sums[:, 1], means)


def _find_farthest_point(points: DataFrame, centres: np.ndarray) -> list[float]:
    return (
        assign_clusters(points, centres)
        .orderBy(desc("squared_distance"), "features")
        .first()
        .features
    )
