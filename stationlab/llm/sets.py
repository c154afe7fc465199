"""Sets of 64-bit integers with a bitmap prefilter that quickly rejects most dissimilar pairs."""

from __future__ import annotations

from functools import cached_property

import numpy as np

from stationlab.llm.batches import is_run_start

BITMAP_BITS = 4096


class NumberSet:
    """A non-empty set of unsigned integers."""

    def __init__(self, values: np.ndarray) -> None:
        sorted_values = np.sort(values)
        self.elements = sorted_values[is_run_start(sorted_values)]
        self._has_missed = False

    @cached_property
    def outline(self) -> int:
        """A bitmap of the set, indexed by the low bits of each element."""
        bitmap = np.zeros(BITMAP_BITS, bool)
        bitmap[self.elements.view(np.int64) & (BITMAP_BITS - 1)] = True
        return int.from_bytes(np.packbits(bitmap))

    def reaches(self, other: NumberSet, threshold: float) -> bool:
        """Return whether the exact Jaccard similarity of the two sets is at least ``threshold``.

        A set that fails one comparison is likely to fail again, so later calls check bitmaps first.
        Each bit set in only one bitmap implies at least one element in the symmetric difference.
        """
        left, right = self.elements, other.elements
        total = len(left) + len(right)
        if self._has_missed:
            min_difference = (self.outline ^ other.outline).bit_count()
            if (total - min_difference) / (total + min_difference) < threshold:
                return False
        merged = np.concatenate((left, right))
        merged.sort(kind="stable")
        intersection_size = np.count_nonzero(merged[1:] == merged[:-1])
        meets_threshold = intersection_size / (total - intersection_size) >= threshold
        self._has_missed |= not meets_threshold
        return meets_threshold
