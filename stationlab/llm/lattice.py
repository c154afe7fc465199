"""N-best path search over a subword lattice, using forward Viterbi and backward A*."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property
from itertools import count, pairwise

import numpy as np

from stationlab.llm.batches import lengths_to_offsets, owners, is_run_start

INFINITE_COST = 2**62


class Lattice:
    """A lattice of scored arcs, sorted by end position and then start position.

    ``cuts`` are chunk boundaries. No arc crosses one, so every path visits all of them. Scores are
    integers so that ties are exact. ``forward`` holds the score of the best path from the first
    position to each other position.
    """

    def __init__(
        self,
        cuts: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        pieces: np.ndarray,
        piece_scores: np.ndarray,
    ) -> None:
        order = np.argsort(ends << 32 | starts, kind="stable")
        self.starts = starts[order]
        self.ends = ends[order]
        self.pieces = pieces[order]
        self.cuts, self.scores = cuts, piece_scores[self.pieces]
        self.chunks = owners(cuts)[self.starts]
        self._first_into = lengths_to_offsets(
            np.bincount(self.ends, minlength=cuts[-1] + 1)
        )
        self.forward = self._viterbi()

    def best_path(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the best path's arcs and each chunk's score margin over its second-best path.

        The path matches the first result of ``ranked_paths``. With an exact heuristic, the backward
        search finds it without exploring alternatives, so all chunks are traced back at once.
        A chunk with only one path has a margin of ``INFINITE_COST``.
        """
        arc_costs = self.forward[self.ends] - self.forward[self.starts] - self.scores
        best_arcs = np.flatnonzero(arc_costs == 0)
        best_arcs = best_arcs[is_run_start(self.ends[best_arcs])]
        backpointers = np.zeros(len(self.forward), np.intp)
        backpointers[self.ends[best_arcs]] = best_arcs

        is_on_path = np.zeros(len(self.forward), bool)
        positions = self.cuts[1:]
        chunk_starts = self.cuts[:-1]
        while len(positions):
            is_on_path[positions] = True
            positions = self.starts[backpointers[positions]]
            positions, chunk_starts = (
                positions[positions > chunk_starts],
                chunk_starts[positions > chunk_starts],
            )
        path = backpointers[is_on_path]

        arc_costs[path] = arc_costs[~is_on_path[self.ends]] = INFINITE_COST
        margins = np.full(len(self.cuts) - 1, INFINITE_COST)
        np.minimum.at(margins, self.chunks, arc_costs)
        return path, margins

    def ranked_paths(
        self, start: int, end: int, n_best: int
    ) -> Iterator[tuple[int, list[int]]]:
        """Yield up to ``n_best`` paths between two chunk boundaries as ``(cost, arcs)``.

        The cost is the score gap to the best path. A* runs backwards from ``end`` with the forward
        scores as an exact heuristic, so no expansion is wasted and the frontier can be pruned to
        the number of paths still needed. Ties go to the partial path closest to ``start``.
        """
        forward, incoming_offsets, starts, scores = self._as_lists
        tiebreaker = count()
        frontier = [(0, end, next(tiebreaker), None)]
        while frontier:
            cost, position, _, tail = frontier.pop(0)
            if position == start:
                path = []
                while tail:
                    arc, tail = tail
                    path.append(arc)
                yield cost, path
                n_best -= 1
                continue
            for arc in range(
                incoming_offsets[position], incoming_offsets[position + 1]
            ):
                arc_cost = forward[position] - forward[starts[arc]] - scores[arc]
                frontier.append(
                    (cost + arc_cost, starts[arc], next(tiebreaker), (arc, tail))
                )
            frontier = sorted(frontier)[:n_best]

    def _viterbi(self) -> np.ndarray:
        """Compute forward scores for all chunks in lockstep, then add cumulative chunk totals."""
        chunk_starts = self.cuts[self.chunks]
        depths = self.ends - chunk_starts
        order = np.argsort(
            depths.astype(np.min_scalar_type(depths.max(initial=0))), kind="stable"
        )
        # Arcs that begin a chunk use position 0, whose score is 0, as their source.
        sources = np.where(self.starts == chunk_starts, 0, self.starts)[order]
        ends = self.ends[order]
        scores = self.scores[order]
        forward = np.append(0, np.full(self.cuts[-1], -INFINITE_COST))
        for low, high in pairwise(lengths_to_offsets(np.bincount(depths)).tolist()):
            np.maximum.at(
                forward, ends[low:high], forward[sources[low:high]] + scores[low:high]
            )
        forward[1:] += np.repeat(
            lengths_to_offsets(forward[self.cuts[1:]])[:-1], np.diff(self.cuts)
        )
        return forward

    @cached_property
    def _as_lists(self) -> list[list[int]]:
        arrays = (self.forward, self._first_into, self.starts, self.scores)
        return [array.tolist() for array in arrays]
