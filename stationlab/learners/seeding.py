"""Seeded cluster initialisation that depends only on vector values, not on ids or row order."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from stationlab.functions.matrices import as_matrix, squared_distances
from stationlab.operators.sampling import sample_fixed_size

POOL_SIZE = 4096
NUM_INIT_TRIALS = 24


def sample_candidate_pool(
    points: DataFrame, width: int, k: int, seed: int
) -> np.ndarray:
    """Return a bounded sample of distinct vectors, at least ``k`` if the table has that many."""
    size = max(POOL_SIZE, 8 * k)
    # Use a single-precision sampling key so upstream summation order does not affect the sample.
    key = col("features").cast("array<float>")

    def collect_sample(vectors: DataFrame) -> np.ndarray:
        return as_matrix(
            sample_fixed_size(vectors, key, size, seed).toArrow()["features"], width
        )

    sample = collect_sample(points.select("features"))
    if len(sample) == size and len(np.unique(sample, axis=0)) < size // 4:
        # Deduplicating requires a shuffle, so only do it when duplicates dominate the sample.
        sample = collect_sample(points.select("features").distinct())
    return np.unique(sample, axis=0)


def choose_initial_centres(pool: np.ndarray, k: int, seed: int) -> np.ndarray:
    """Choose ``k`` distinct pool vectors, using the lowest-cost of several k-means++ trials."""
    rng = np.random.default_rng(seed)

    def run_trial() -> tuple[float, list[int]]:
        chosen = []
        min_sq_dists = np.full(len(pool), np.inf)
        while len(chosen) < k:
            weights = np.clip(min_sq_dists, 1e-150, 1e150)
            weights[chosen] = 0
            chosen.append(int(rng.choice(len(pool), p=weights / weights.sum())))
            min_sq_dists = np.minimum(
                min_sq_dists, squared_distances(pool[chosen[-1:]], pool)[0]
            )
        return min_sq_dists.sum(), chosen

    return pool[min(run_trial() for _ in range(NUM_INIT_TRIALS))[1]]
