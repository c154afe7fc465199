"""Corpus-wide token counts, arranged as a hierarchical softmax tree with one leaf per token.

Tokens are split on ASCII whitespace, preserving case and punctuation.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    lit,
    monotonically_increasing_id,
    shiftright,
)

from stationlab.llm.batches import (
    Batches,
    Columns,
    rebatch_columns,
    map_batches,
    lengths_to_offsets,
    slice_batches,
    expand_ranges,
    is_run_start,
)
from stationlab.llm.network import SoftmaxPaths
from stationlab.llm.words import split_words
from stationlab.session import checkpoint, checkpoint_and_measure

TOKEN_BATCH_SIZE = 2**22
# Prime number of hash buckets, used for both rare-token embeddings and their internal-node rows.
NUM_HASH_BUCKETS = 2**17 - 1
# monotonically_increasing_id stores the row number in this many low bits and the partition id above.
ROW_BITS = 33


class Vocabulary(NamedTuple):
    """All tokens ranked by descending count, plus a final rank for out-of-vocabulary tokens.

    ``ranks`` lists only the common tokens. A class is the range of ranks between consecutive
    ``class_bounds``, and the bits of a token's position in its class encode its path. An internal
    node is identified by the first rank in its 1-branch. ``run_bounds`` delimits runs of equally
    frequent tokens, and ``run_masses`` holds the cumulative count before each bound, from which
    the counts under any node can be derived.

    ``row_priors`` holds the prior of each node row, or NaN if nodes hashed to that row may have
    different priors. Of those nodes, only the few in ``uneven_forks`` have a nonzero prior.
    ``uneven_priors`` lists their priors, followed by a default of 0 for all other nodes.
    """

    ranks: pd.Index
    classes: np.ndarray
    class_bounds: np.ndarray
    run_bounds: np.ndarray
    run_masses: np.ndarray
    row_priors: np.ndarray | None = None
    uneven_forks: pd.Index | None = None
    uneven_priors: np.ndarray | None = None

    @property
    def rows(self) -> int:
        """The number of rows a network needs for embeddings and for internal nodes."""
        return 1 + len(self.ranks) + NUM_HASH_BUCKETS

    @property
    def unseen(self) -> int:
        """The rank assigned to out-of-vocabulary tokens."""
        return int(self.class_bounds[-1]) - 1

    @property
    def class_shares(self) -> np.ndarray:
        """The relative frequency of each class, smoothed to be positive even for empty classes."""
        smoothed = np.diff(self._mass_before(self.class_bounds)) + 1 / (
            len(self.class_bounds) - 1
        )
        return smoothed / smoothed.sum()

    def rank(self, hashes: np.ndarray) -> np.ndarray:
        """Return the rank of each token hash, or -1 for rare and out-of-vocabulary tokens."""
        return self.ranks.get_indexer(hashes.view(np.int64))

    def inputs(self, ranks: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """Return 1-based embedding ids: a dedicated id for common tokens, otherwise a hash bucket."""
        input_ids = ranks + 1
        rare_indices = np.flatnonzero(ranks < 0)
        input_ids[rare_indices] = (
            1 + len(self.ranks) + hashes[rare_indices] % NUM_HASH_BUCKETS
        )
        return input_ids

    def paths(self, ranks: np.ndarray) -> SoftmaxPaths:
        """Return the path from the class root to each rank, by level. Rank -1 has an empty path.

        A node with an empty 1-branch maps to row 0, where the other branch has probability 1.
        """
        return self.paths_by_step(ranks, [len(ranks)])[0]

    def paths_by_step(
        self, ranks: np.ndarray, lengths: Sequence[int]
    ) -> list[SoftmaxPaths]:
        """Return ``paths`` for consecutive steps of the given ``lengths``, vectorized across steps."""
        int_dtype = np.int32 if max(self.unseen, len(ranks)) < 2**30 else np.int64
        classes = self.classes.take(ranks, mode="clip")
        starts = self.class_bounds.take(classes)
        ends = self.class_bounds[1:].take(classes)
        class_depths = np.frexp(np.diff(self.class_bounds) - 1)[1]
        depths = class_depths.take(classes) * (ranks >= 0)
        num_steps = len(lengths)
        max_depth = int(depths.max(initial=0))
        step_offsets = lengths_to_offsets(lengths)
        steps = np.arange(num_steps).repeat(lengths)
        positions = np.arange(len(ranks)) - step_offsets.take(steps)

        # Sort each step's tokens by descending depth, so every level covers a prefix of them.
        sort_keys = steps * (max_depth + 1) + (max_depth - depths)
        order = np.argsort(
            sort_keys.astype(np.min_scalar_type(num_steps * (max_depth + 1))),
            kind="stable",
        )
        sizes = np.bincount(sort_keys, minlength=num_steps * (max_depth + 1)).reshape(
            num_steps, -1
        )
        sizes = sizes.cumsum(axis=1)[:, -2::-1]
        tokens = np.array([ranks - starts, starts, ends], int_dtype).take(order, axis=1)
        token_indices = expand_ranges(
            step_offsets[:-1].repeat(max_depth), sizes.ravel()
        )
        token_positions = positions.take(order).take(token_indices, mode="clip")
        bit_masks = np.tile(
            1 << np.arange(max_depth, dtype=int_dtype), num_steps
        ).repeat(sizes.ravel())
        nodes, branches = _get_tree_nodes_and_branches(
            *tokens.take(token_indices, axis=1, mode="clip"), bit_masks
        )

        (rare_indices,) = (ranks.take(order) >= len(self.ranks)).nonzero()
        level_starts = (
            lengths_to_offsets(sizes.ravel())[:-1]
            .reshape(sizes.shape)
            .T[: class_depths[-1]]
        )
        hashed_indices = level_starts.take(
            steps.take(rare_indices), axis=1
        ) + positions.take(rare_indices)
        priors = self.row_priors.take(rows := nodes.astype(np.intp), mode="clip")
        rows[hashed_indices], priors[hashed_indices] = self._hashed_rows_and_priors(
            nodes.take(hashed_indices)
        )

        bounds = lengths_to_offsets(sizes.sum(axis=1))
        rare_bounds = rare_indices.searchsorted(step_offsets)
        step_paths = []
        for step, level_sizes in enumerate(sizes[:, 1:].tolist()):
            span = slice(*bounds[step : step + 2].tolist())
            shared_indices = (
                hashed_indices[:, rare_bounds[step] : rare_bounds[step + 1]]
                - span.start
            )
            step_paths.append(
                SoftmaxPaths(
                    token_positions[span],
                    rows[span],
                    branches[span],
                    priors[span],
                    level_sizes,
                    shared_indices,
                )
            )
        return step_paths

    def paths_by_length(
        self, ranks: np.ndarray, batch_size: int
    ) -> Iterator[tuple[np.ndarray, SoftmaxPaths]]:
        """Yield (indices, paths) for batches of up to ``batch_size`` ranks with equal path length."""
        int_dtype = np.int32 if self.unseen < 2**30 else np.int64
        rare_class = self.classes[-1]
        classes = self.classes.take(ranks, mode="clip").astype(
            np.min_scalar_type(rare_class)
        )
        order = np.argsort(classes, kind="stable")
        bounds = self.class_bounds.astype(int_dtype)
        sizes = np.bincount(classes, minlength=rare_class + 1)
        depths = np.frexp(np.diff(bounds) - 1)[1]
        starts = bounds[:-1].repeat(sizes)
        ends = bounds[1:].repeat(sizes)
        positions = ranks.take(order).astype(int_dtype) - starts
        offsets = lengths_to_offsets(sizes)
        for start_class, end_class in pairwise(
            [
                *np.flatnonzero(is_run_start(depths[:rare_class])),
                rare_class,
                rare_class + 1,
            ]
        ):
            bit_masks = 1 << np.arange(depths[start_class], dtype=int_dtype)[:, None]
            for start in range(offsets[start_class], offsets[end_class], batch_size):
                span = slice(start, min(start + batch_size, offsets[end_class]))
                nodes, branches = _get_tree_nodes_and_branches(
                    positions[span], starts[span], ends[span], bit_masks
                )
                if start_class == rare_class:
                    rows, priors = self._hashed_rows_and_priors(nodes)
                else:
                    priors = self.row_priors.take(
                        rows := nodes.astype(np.intp), mode="clip"
                    )
                yield order[span], SoftmaxPaths(None, rows, branches, priors)

    def with_priors(self) -> Vocabulary:
        """Return a copy with prior tables populated. A node is unbalanced only if a run ends in it."""
        num_common = len(self.ranks)
        row_priors = np.zeros(self.rows, np.float32)
        nodes = 1 + np.flatnonzero(self.classes[1:] == self.classes[:-1])
        row_priors[0], row_priors[nodes] = -np.inf, self.priors(nodes)
        run_ends = (
            self.run_bounds[self.run_bounds > num_common].astype(np.int64)
            - 1
            - num_common
        )
        bit_masks = 1 << np.arange((self.unseen - num_common).bit_length())
        unbalanced_nodes = np.unique(
            num_common + (run_ends[:, None] & -bit_masks | bit_masks)
        )
        unbalanced_nodes = unbalanced_nodes[unbalanced_nodes <= self.unseen]
        row_priors[self._fork_rows(unbalanced_nodes)] = np.nan
        unbalanced_nodes, priors = pd.Index(unbalanced_nodes), np.append(
            self.priors(unbalanced_nodes), 0
        ).astype(np.float32)
        return self._replace(
            row_priors=row_priors, uneven_forks=unbalanced_nodes, uneven_priors=priors
        )

    def priors(self, nodes: np.ndarray) -> np.ndarray:
        """Return the log odds of each node's 1-branch, from the token counts in its two subtrees."""
        classes = self.classes.take(nodes, mode="clip")
        positions = nodes - self.class_bounds[classes]
        widths = positions & -positions
        ends = np.minimum(nodes + widths, self.class_bounds[classes + 1])
        low, middle, high = map(self._mass_before, (nodes - widths, nodes, ends))
        return np.log((high - middle) / (middle - low))

    def _hashed_rows_and_priors(
        self, nodes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index and prior of each given node in the rare-token class."""
        rows = self._fork_rows(nodes).astype(np.intp)
        priors = self.row_priors.take(rows, mode="clip")
        nan_indices = np.flatnonzero(np.isnan(priors))
        prior_indices = self.uneven_forks.get_indexer(
            nodes.take(nan_indices).astype(np.int64)
        )
        priors.put(nan_indices, self.uneven_priors.take(prior_indices))
        return rows, priors

    def _fork_rows(self, nodes: np.ndarray) -> np.ndarray:
        """Map common-token nodes to dedicated rows and all other nodes to hash buckets.

        The remainder is computed with ``//``, which is faster than ``%`` in NumPy.
        """
        buckets = nodes - nodes // NUM_HASH_BUCKETS * NUM_HASH_BUCKETS
        return np.where(nodes > len(self.ranks), len(self.ranks) + buckets, nodes)

    def _mass_before(self, ranks: np.ndarray) -> np.ndarray:
        return np.interp(ranks, self.run_bounds, self.run_masses)


def count_tokens(texts: DataFrame) -> DataFrame:
    """Return each distinct ``token`` hash in the ``text`` column with its ``count``."""

    def count_partition(batches: Batches) -> Iterator[Columns]:
        hashes = (
            [split_words(batch["text"]).hashes()] for batch in slice_batches(batches)
        )
        for (hash_batch,) in rebatch_columns(hashes, TOKEN_BATCH_SIZE):
            yield np.unique(hash_batch.view(np.int64), return_counts=True)

    partial_counts = map_batches(
        texts.select("text"), count_partition, "token long, count long"
    )
    # Each task's tokens are already nearly distinct, so map-side aggregation would gain little.
    return (
        partial_counts.repartition("token")
        .groupBy("token")
        .agg(F.sum("count").alias("count"))
    )


def build_vocabulary(
    texts: DataFrame, max_common_tokens: int, num_classes: int
) -> tuple[Vocabulary, DataFrame]:
    """Group common tokens into classes of roughly equal frequency, and rank the rare tokens.

    A token is common if its relative frequency is at least ``1 / max_common_tokens``, so at most
    ``max_common_tokens`` qualify. Rare tokens form the last class and are returned as a DataFrame
    of ``token`` and ``rank``. The out-of-vocabulary rank ends that class, with a count of 1.
    """
    counts, total = checkpoint_and_measure(count_tokens(texts), F.sum("count"))
    is_common = col("count") >= total / max_common_tokens
    common_tokens = counts.where(is_common).toArrow()
    common_tokens = common_tokens.sort_by(
        [("count", "descending"), ("token", "ascending")]
    )
    common_counts = common_tokens["count"].to_numpy()
    rare_ranks, rare_runs = _rank_tokens(counts.where(~is_common), len(common_counts))
    common_runs = np.column_stack(np.unique(common_counts, return_counts=True))[::-1]
    run_counts, run_sizes = np.array([*common_runs, *rare_runs, (1, 1)], np.int64).T
    class_ids = np.append(
        _split_by_frequency(common_counts, num_classes - 1), num_classes - 1
    )
    vocabulary = Vocabulary(
        pd.Index(common_tokens["token"].to_numpy()),
        class_ids,
        np.append(np.searchsorted(class_ids, np.arange(num_classes)), run_sizes.sum()),
        lengths_to_offsets(run_sizes).astype(float),
        lengths_to_offsets(run_sizes * run_counts).astype(float),
    )
    return vocabulary.with_priors(), rare_ranks


def _get_tree_nodes_and_branches(
    positions: np.ndarray, starts: np.ndarray, ends: np.ndarray, bit_masks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the node and branch (-1 or +1) encoded by one bit of each position within a class."""
    branches = np.minimum(
        positions & bit_masks, np.ones(positions.shape[-1], positions.dtype)
    ).astype(np.float32)
    branches += branches
    branches -= 1
    nodes = positions & -bit_masks
    nodes |= bit_masks
    nodes += starts
    nodes[nodes >= ends] = 0
    return nodes, branches


def _rank_tokens(
    counts: DataFrame, start_rank: int
) -> tuple[DataFrame, list[tuple[int, int]]]:
    """Return each ``token`` with its ``rank`` from ``start_rank``, and (count, number of tokens) runs."""
    sorted_counts = counts.orderBy(desc("count"), "token")
    indexed_counts = checkpoint(
        sorted_counts.withColumn("place", monotonically_increasing_id())
    )
    partition_id = shiftright("place", ROW_BITS).cast("int")
    runs = indexed_counts.groupBy(partition_id, "count").agg(count("*")).collect()
    runs.sort(key=lambda run: (run[0], -run[1]))
    run_partitions, _, run_sizes = np.array(runs, np.int64).reshape(-1, 3).T
    partition_offsets = start_rank + lengths_to_offsets(
        np.bincount(run_partitions, run_sizes).astype(np.int64)
    )
    rank = lit(partition_offsets.tolist())[partition_id] + col("place") % 2**ROW_BITS
    return indexed_counts.select("token", rank.alias("rank")), [run[1:] for run in runs]


def _split_by_frequency(counts: np.ndarray, num_bins: int) -> np.ndarray:
    """Assign descending counts to bins, each taking an equal share of the remaining total."""
    bin_ids = np.zeros(len(counts), np.int64)
    start = 0
    for bin_id in range(num_bins):
        bin_ids[start:] = bin_id
        cumulative_counts = np.cumsum(counts[start:])
        start += (
            np.searchsorted(
                cumulative_counts, counts[start:].sum() / (num_bins - bin_id)
            )
            + 1
        )
    return bin_ids
