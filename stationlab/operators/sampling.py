"""Deterministic hash-based sampling, independent of row order, partitioning and task retries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from stationlab.functions import ColumnLike

RESOLUTION = 2**53
# Lower bound on parallelism, since a cluster that is still starting up reports too few cores.
MIN_TASKS = 200


def uniform_hash(seed: int, *columns: ColumnLike) -> Column:
    """Hash the seed and columns to a deterministic value uniformly distributed on [0, 1)."""
    return pmod(xxhash64(lit(seed), *columns), lit(RESOLUTION)) / RESOLUTION


def sample_fraction(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Sample each row with probability ``fraction``. Duplicates are kept or dropped together."""
    return df.filter(uniform_hash(seed, *df.columns) < fraction)


def sample_fixed_size(
    df: DataFrame, key: ColumnLike, size: int, seed: int
) -> DataFrame:
    """Sample ``size`` rows without replacement, or return all rows if there are fewer.

    Each task keeps the ``size`` rows with the lowest hashes, avoiding a full sort or shuffle. The
    input is first coalesced to one partition per core, which bounds the size of the final merge.
    """
    n_partitions = max(df.sparkSession.sparkContext.defaultParallelism, MIN_TASKS)
    return (
        df.coalesce(n_partitions)
        .orderBy(uniform_hash(seed, key), *df.columns)
        .limit(size)
    )
