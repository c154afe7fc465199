"""Helpers for processing text columns with NumPy in size-bounded Arrow batches."""

from __future__ import annotations

import ctypes
import pickle
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stationlab.functions.matrices import raise_malloc_trim_threshold

# Intermediate arrays use tens of bytes per byte of text; this size keeps them CPU cache-friendly.
SLICE_BYTES = 2**19
ROW_BYTES = 64
ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
# The JVM holds several off-heap copies of each batch, in buffers that grow by doubling.
ARROW_BATCH_BYTES = 1_000_000

Batches = Iterator[pa.RecordBatch]
Columns = Sequence[Any]


def map_batches(
    df: DataFrame,
    func: Callable[[Batches], Iterable[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields columns as arrays or lists, in schema order.

    If the session has no Arrow batch size configured, it is set to a value suited to long texts.
    Output is split into similarly small batches, and workers release unused memory between tasks.
    """
    if df.sparkSession.conf.get(ARROW_BATCH_SETTING, None) is None:
        df.sparkSession.conf.set(ARROW_BATCH_SETTING, ARROW_BATCH_BYTES)
    spark_schema = (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    ).toNullable()
    arrow_schema = to_arrow_schema(spark_schema)

    def iter_output_batches(batches: Batches) -> Batches:
        for columns in func(batch for batch in batches if batch.num_rows):
            result = pa.record_batch(list(columns), schema=arrow_schema)
            step = result.num_rows * ARROW_BATCH_BYTES // (result.nbytes + 1) or 1
            yield from (
                result.slice(start, step) for start in range(0, result.num_rows, step)
            )

    def process_partition(batches: Batches) -> Batches:
        raise_malloc_trim_threshold()
        yield from iter_output_batches(batches)
        _release_freed_memory()

    return df.mapInArrow(process_partition, spark_schema)


def map_slices(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str | StructType
) -> DataFrame:
    """Apply ``func`` to batch slices of roughly ``SLICE_BYTES`` bytes each."""
    return map_batches(df, lambda batches: map(func, slice_batches(batches)), schema)


def broadcast(spark: SparkSession, value: Any) -> Broadcast:
    """Broadcast an object with its class definition, so executors need not have it installed."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(cloudpickle.dumps(value)))


def slice_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Batches:
    """Split batches into slices of about ``target_bytes`` of text. Rows are never split."""
    for batch in batches:
        row_sizes = np.full(batch.num_rows, ROW_BYTES)
        for column in batch.columns:
            if column.type in (pa.string(), pa.large_string()):
                row_sizes += pc.binary_length(column).fill_null(0).to_numpy()
        for start, end in split_ranges_by_size(row_sizes, target_bytes):
            yield batch.slice(start, end - start)


def split_ranges_by_size(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Return consecutive index ranges, each totalling under ``limit`` excluding its first item."""
    starts = np.flatnonzero(is_run_start(np.cumsum(sizes) // limit))
    return pairwise([*starts.tolist(), len(sizes)])


def rebatch_columns(
    chunks: Iterable[Sequence[np.ndarray]], min_rows: float
) -> Iterator[list[np.ndarray]]:
    """Concatenate chunks of equal-length columns into batches of at least ``min_rows`` rows.

    The final batch may be smaller.
    """
    pending, n_rows = [], 0
    for chunk in chunks:
        pending.append(chunk)
        n_rows += len(chunk[0])
        if n_rows >= min_rows:
            yield [np.concatenate(column) for column in zip(*pending, strict=True)]
            pending, n_rows = [], 0
    if n_rows:
        yield [np.concatenate(column) for column in zip(*pending, strict=True)]


def iter_records(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield rows as tuples from a stream of batches with scalar columns."""
    for batch in slice_batches(batches):
        yield from zip(*map(_to_pylist, batch.columns), strict=True)


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element and each one that differs from its predecessor."""
    starts = np.ones(len(values), bool)
    starts[1:] = values[1:] != values[:-1]
    return starts


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each concatenated segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def owners(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the segment offsets."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of all ranges ``[start, start + length)``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def to_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and per-text offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points and per-text offsets. Nulls are treated as empty."""
    utf32 = str(to_utf8_buffer(texts)[0].data, "utf-8").encode("utf-32-le")
    return np.frombuffer(utf32, "<u4"), lengths_to_offsets(
        pc.utf8_length(texts).fill_null(0).to_numpy()
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array by splitting ``data`` at ``offsets``."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(
    values: np.ndarray | pa.Array, offsets: Sequence[int] | np.ndarray
) -> pa.ListArray:
    """Build an Arrow list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def _release_freed_memory() -> None:
    """Release unused memory held by Arrow and, where available, glibc to the operating system."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def _to_pylist(column: pa.Array) -> list:
    """Convert a column to a list, using the much faster NumPy path when it has no nulls."""
    return column.to_pylist() if column.null_count else column.to_numpy(False).tolist()


class _CloudpickleWrapper:
    """Wraps a cloudpickle payload so that unpickling returns the original object."""

    def __init__(self, payload: bytes) -> None:
        self.packed = payload

    def __reduce__(self) -> tuple:
        return pickle.loads, (self.packed,)
