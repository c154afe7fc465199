"""Adding readings into the totals of many forecasts at once, inside a task.

The distance and season kernels form a matrix of targets by readings, and the clock kernel one of
hours by readings. Every total is a product of two such matrices.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from stationlab.forecasting.history import TOTAL_COLUMNS
from stationlab.functions.dates import DAYS_PER_LEAP_CYCLE, SECONDS_PER_HOUR
from stationlab.functions.geo import EARTH_RADIUS_KM

# How many weights are held per kernel at a time; few enough to stay in the processor's cache.
TILE_SIZE = 32_768

BANDWIDTH_KEY = ["h_distance", "h_date", "h_time"]
CASE_KEY = ["target_id", "hour"]


class BandwidthGrid(NamedTuple):
    """The bandwidths to try for each kernel, in every combination."""

    km: Sequence[float]
    days: Sequence[float]
    hours: Sequence[float]


class KernelWeigher:
    """Weighs readings for one batch of targets.

    Targets have a ``target_id``; readings have a ``station``, a ``second`` and a ``temperature``.
    Both have a ``day`` number and a unit vector ``x``, ``y``, ``z``. Totals have one axis for each
    column of ``BANDWIDTH_KEY`` and ``CASE_KEY``, and a last one for the ``TOTALS``.
    """

    def __init__(
        self, targets: pa.Table, hours: Sequence[int], grid: BandwidthGrid
    ) -> None:
        self._ids = targets["target_id"].to_numpy()
        self._days = targets["day"].to_numpy()
        self._places = np.column_stack([targets[axis] for axis in "xyz"])
        self._hours = np.array(hours, np.int32)
        self._grid = BandwidthGrid(*(np.unique(np.array(h, np.float64)) for h in grid))
        # The season kernel repeats with the leap cycle, so it is tabulated by days apart.
        into_year = np.rint(np.arange(DAYS_PER_LEAP_CYCLE) % (DAYS_PER_LEAP_CYCLE / 4))
        self._seasons = _gaussian_kernels(
            np.minimum(into_year, 365 - into_year), self._grid.days
        )

    def zeros(self) -> np.ndarray:
        """The totals of no readings."""
        return np.zeros(
            [len(axis) for axis in (*self._grid, self._ids, self._hours, TOTAL_COLUMNS)]
        )

    def add(self, totals: np.ndarray, readings: pa.RecordBatch) -> None:
        """Add each reading to the totals of every target and hour that it precedes."""
        step = max(TILE_SIZE // max(len(self._ids), 1), 256)
        for start in range(0, readings.num_rows, step):
            tile = readings.slice(start, step)
            self._add_tile(totals, tile, same_day=False)
            on_a_target_day = np.isin(tile["day"].to_numpy(), self._days)
            if on_a_target_day.any():
                self._add_tile(totals, tile.filter(on_a_target_day), same_day=True)

    def as_table(self, totals: np.ndarray) -> pa.Table:
        """The totals with one row per combination of bandwidths, target and hour."""
        keys = np.meshgrid(*self._grid, self._ids, self._hours, indexing="ij")
        counts, *sums = totals.reshape(-1, len(TOTAL_COLUMNS)).T
        columns = [*(key.ravel() for key in keys), counts.astype(np.int64), *sums]
        return pa.table(columns, [*BANDWIDTH_KEY, *CASE_KEY, *TOTAL_COLUMNS])

    def _add_tile(
        self, totals: np.ndarray, tile: pa.RecordBatch, same_day: bool
    ) -> None:
        """Add readings to the targets of their own day, or else to those of all later days."""
        day = tile["day"].to_numpy()
        value = tile["temperature"].to_numpy()
        hours_ahead = (
            self._hours[:, None] - tile["second"].to_numpy() / SECONDS_PER_HOUR
        )
        if same_day:
            for_target, for_hour = 1.0 * (self._days[:, None] == day), 1.0 * (
                hours_ahead > 0
            )
        else:
            for_target, for_hour = 1.0 * (self._days[:, None] > day), np.ones_like(
                hours_ahead
            )

        _, firsts, station = np.unique(
            tile["station"], return_index=True, return_inverse=True
        )
        cosines = self._places @ np.array(
            [tile[axis].to_numpy()[firsts] for axis in "xyz"]
        )
        km = EARTH_RADIUS_KM * np.arccos(cosines.clip(-1, 1))
        days_apart = (
            self._days[:, None] % DAYS_PER_LEAP_CYCLE - day % DAYS_PER_LEAP_CYCLE
        )
        k_dist = (
            _gaussian_kernels(km, self._grid.km).take(station, axis=-1) * for_target
        )[:, None]
        k_date = self._seasons.take(days_apart, axis=1) * for_target
        k_time = (
            _gaussian_kernels(12 - np.abs(np.abs(hours_ahead) - 12), self._grid.hours)
            * for_hour
        )

        plain, by_clock = (
            np.stack([w, w * value], axis=-2) for w in (for_hour[None], k_time)
        )
        totals[..., 0] += for_target @ for_hour.T
        totals[..., 1:3] += _sum_over_readings(k_dist, plain) + _sum_over_readings(
            k_date, plain
        )
        totals[..., 1:3] += _sum_over_readings(for_target, by_clock)
        totals[..., 3:5] += _sum_over_readings(k_dist * k_date, by_clock)


def _gaussian_kernels(gaps: np.ndarray, bandwidths: np.ndarray) -> np.ndarray:
    """The Gaussian kernel of all gaps, once for each bandwidth."""
    exponents = np.multiply.outer(-1 / bandwidths**2, np.square(gaps))
    return np.exp(exponents, out=exponents)


def _sum_over_readings(by_target: np.ndarray, by_hour: np.ndarray) -> np.ndarray:
    """Sum over the readings: [..., target, reading] and [h_time, hour, kind, reading]."""
    return np.tensordot(by_target, by_hour, (-1, -1)).swapaxes(-4, -3)
