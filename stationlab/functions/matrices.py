"""NumPy helpers for code that runs inside tasks, on one Arrow batch or one bounded group."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

CACHE_LINE_BYTES = 64


def as_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert an Arrow column of valid vectors to a matrix with one row per vector."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return np.asarray(vectors.flatten(), dtype=np.float64).reshape(-1, width)


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise squared distances between rows of two matrices, one dimension at a time."""
    distances = np.zeros((len(left), len(right)))
    diff = np.empty_like(distances)
    for left_col, right_col in zip(left.T, np.ascontiguousarray(right.T), strict=True):
        np.subtract(left_col[:, None], right_col, out=diff)
        distances += np.square(diff, out=diff)
    return distances


def empty_aligned(size: int, dtype: np.dtype | type) -> np.ndarray:
    """Allocate an uninitialized vector, aligned to a cache line for fast SIMD loads and stores."""
    n_bytes = size * np.dtype(dtype).itemsize
    buffer = np.empty(n_bytes + CACHE_LINE_BYTES, np.uint8)
    return buffer[-buffer.ctypes.data % CACHE_LINE_BYTES :][:n_bytes].view(dtype)


def raise_malloc_trim_threshold() -> None:
    """Stop malloc from releasing the memory of temporary arrays to the OS after every tile.

    glibc retains freed memory up to twice the size of the largest block freed so far. Until a
    large block has been freed, tiled NumPy code spends half its time on page faults.
    """
    np.empty(30 * 2**20, np.uint8)
