"""Feature vector validation and block caching for iterative algorithms."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, posexplode

from stationlab.functions import ColumnLike
from stationlab.functions.matrices import as_matrix, raise_malloc_trim_threshold
from stationlab.functions.validity import is_valid_vector

# Above this many partitions, partial sums are combined with a shuffle instead of on the driver.
FETCHED_SUMS = 256


def filter_valid_points(
    points: DataFrame, width: int, labels: Sequence[int] | None = None
) -> DataFrame:
    """Keep rows with ``width`` finite ``features`` and a ``class_label`` in ``labels``, if set."""
    valid_df = points.filter(is_valid_vector("features", width))
    return (
        valid_df
        if labels is None
        else valid_df.filter(col("class_label").isin(*labels))
    )


class PointBlocks:
    """Vectors cached as dense blocks that NumPy can read without per-row conversion.

    The cache keeps its lineage, so Spark can recompute blocks after an executor is lost. Each pass
    builds a new single-step plan on the cache, so plans do not grow with the number of iterations.
    """

    def __init__(
        self, points: DataFrame, width: int, vector: ColumnLike = "features"
    ) -> None:
        def serialise_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield pa.record_batch(
                    {"block": [as_matrix(batch[0], width).tobytes(order="F")]}
                )

        self.width = width
        self._blocks = points.select(vector).mapInArrow(
            serialise_blocks, "block binary"
        )

    def __enter__(self) -> Self:
        self._blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)
        self._tasks = self._blocks.rdd.getNumPartitions()
        return self

    def __exit__(self, *_: object) -> None:
        self._blocks.unpersist()

    def total(self, statistic: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """Sum ``statistic`` over all blocks (matrices with one row per point) in a single pass."""
        width = self.width
        zero_value = statistic(np.empty((0, width)))

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            raise_malloc_trim_threshold()
            total = zero_value.copy()
            for batch in batches:
                for block in batch[0]:
                    total += statistic(
                        np.frombuffer(block.as_buffer()).reshape(width, -1).T
                    )
            yield pa.record_batch({"sums": [total.ravel()]})

        partials_df = self._blocks.mapInArrow(sum_partition, "sums array<double>")
        if self._tasks <= FETCHED_SUMS:
            return sum(
                (
                    np.reshape(row.sums, zero_value.shape)
                    for row in partials_df.collect()
                ),
                zero_value,
            )
        totals_df = partials_df.select(posexplode("sums")).groupBy("pos").sum("col")
        return np.reshape(
            [value for _, value in sorted(totals_df.collect())], zero_value.shape
        )
