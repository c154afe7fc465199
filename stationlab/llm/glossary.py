"""Join rare token occurrences to their ranks, using packed rows to reduce shuffle overhead.

An entry is a few 64-bit integers, the first of which is a hash that determines its bucket. A packed
row holds a batch of one task's entries for one bucket, so Spark sorts and shuffles far fewer rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from stationlab.llm.batches import (
    Batches,
    Columns,
    to_binary_array,
    rebatch_columns,
    to_list_array,
    map_batches,
    is_run_start,
    to_utf8_buffer,
)
from stationlab.llm.vocabulary import Vocabulary

ENTRIES_AT_ONCE = 2**18
TOKENS_PER_TASK = 2**20
# Hash partitioning balances the load only if each task gets many buckets.
BUCKETS_PER_TASK = 16
PACKED_ENTRIES_SCHEMA = "bucket long, entries binary"

Entries = Iterable[np.ndarray]


class RareTokenRanks(NamedTuple):
    """Ranks of all rare tokens, as packed rows in ``parcels``. A task loads one bucket at a time."""

    parcels: DataFrame
    tasks: int
    unseen: int

    @classmethod
    def of(
        cls, ranks: DataFrame, vocabulary: Vocabulary, min_tasks: int
    ) -> RareTokenRanks:
        """Pack a DataFrame of ``token`` and ``rank``, scaling the number of tasks to its size."""

        def extract_entries(batches: Batches) -> Entries:
            return (
                np.column_stack([batch["token"], batch["rank"]]) for batch in batches
            )

        required_tasks = math.ceil(
            (vocabulary.unseen - len(vocabulary.ranks)) / TOKENS_PER_TASK
        )
        num_tasks = max(min_tasks, required_tasks, 1)
        return cls(
            _to_packed_df(ranks, extract_entries, num_tasks),
            num_tasks,
            vocabulary.unseen,
        )

    def join(
        self,
        rows: DataFrame,
        extract_entries: Callable[[Batches], Entries],
        width: int,
        transform: Callable[
            [Iterator[tuple[np.ndarray, np.ndarray]]], Iterable[Columns]
        ],
        schema: str,
    ) -> DataFrame:
        """Extract entries from ``rows``, join them to their ranks, and apply ``transform``.

        Each entry from ``extract_entries`` has ``width`` integers and starts with its token.
        """
        unseen_rank = self.unseen

        def lookup_ranks(batches: Batches) -> Iterator[tuple[np.ndarray, np.ndarray]]:
            for _, bucket_runs in groupby(
                _unpack_entries(batches), lambda run: run[0] // 2
            ):
                token_index = pd.Index([], np.int64)
                ranks = np.array([unseen_rank])
                for sort_key, runs in groupby(bucket_runs, itemgetter(0)):
                    if sort_key % 2:
                        for entries in _iter_entry_matrices(runs, width):
                            yield entries, ranks[token_index.get_indexer(entries[:, 0])]
                    else:
                        rank_entries = np.concatenate([*_iter_entry_matrices(runs, 2)])
                        token_index = pd.Index(rank_entries[:, 0])
                        ranks = np.append(rank_entries[:, 1], unseen_rank)

        # Sort each bucket's ranks (build side, even key) just before its entries (probe side, odd key).
        build_side = self.parcels.withColumn("turn", 2 * col("bucket"))
        probe_side = _to_packed_df(rows, extract_entries, self.tasks).withColumn(
            "turn", 2 * col("bucket") + 1
        )
        partitioned = (
            build_side.union(probe_side)
            .repartition(self.tasks, "bucket")
            .sortWithinPartitions("turn")
        )
        return map_batches(
            partitioned.select("turn", "entries"),
            lambda batches: transform(lookup_ranks(batches)),
            schema,
        )

    def glossaries(
        self, rows: DataFrame, extract_entries: Callable[[Batches], Entries]
    ) -> DataFrame:
        """Aggregate ``(token, key)`` entries into a ``glossary`` of tokens and ranks per ``key``."""
        num_tasks, unseen_rank = self.tasks, self.unseen

        def pack_by_key(
            lookup_results: Iterator[tuple[np.ndarray, np.ndarray]],
        ) -> Iterator[Columns]:
            matched_entries = (
                np.column_stack([entries[:, 1], entries[:, 0], ranks]).compress(
                    ranks < unseen_rank, 0
                )
                for entries, ranks in lookup_results
            )
            return _pack_entries(matched_entries, num_tasks)

        def build_glossaries(batches: Batches) -> Iterator[Columns]:
            for _, runs in groupby(_unpack_entries(batches), itemgetter(0)):
                bucket_entries = np.empty((0, 3), np.int64)
                for entries in _iter_entry_matrices(runs, 3):
                    bucket_entries = np.concatenate([bucket_entries, entries])
                    dedup_keys = (
                        pd.factorize(bucket_entries[:, 0])[0] * unseen_rank
                        + bucket_entries[:, 2]
                    )
                    order = dedup_keys.argsort()
                    bucket_entries = bucket_entries.take(
                        order[is_run_start(dedup_keys[order])], axis=0
                    )
                keys, *fields = np.ascontiguousarray(bucket_entries.T)
                run_starts = np.flatnonzero(is_run_start(keys))
                token_ranks = pa.StructArray.from_arrays(fields, ["token", "rank"])
                yield keys[run_starts], to_list_array(
                    token_ranks, np.append(run_starts, len(keys))
                )

        packed = self.join(rows, extract_entries, 2, pack_by_key, PACKED_ENTRIES_SCHEMA)
        packed = packed.repartition(num_tasks, "bucket").sortWithinPartitions("bucket")
        schema = "key long, glossary array<struct<token long, rank long>>"
        return map_batches(packed, build_glossaries, schema)


def _to_packed_df(
    rows: DataFrame, extract_entries: Callable[[Batches], Entries], num_tasks: int
) -> DataFrame:
    return map_batches(
        rows,
        lambda batches: _pack_entries(extract_entries(batches), num_tasks),
        PACKED_ENTRIES_SCHEMA,
    )


def _pack_entries(parts: Entries, num_tasks: int) -> Iterator[Columns]:
    num_buckets = BUCKETS_PER_TASK * num_tasks
    for (entries,) in rebatch_columns(zip(parts), ENTRIES_AT_ONCE):
        bucket_ids = (entries[:, 0] % num_buckets).astype(
            np.min_scalar_type(num_buckets)
        )
        order = np.argsort(bucket_ids, kind="stable")
        bucket_ids = bucket_ids[order]
        data = entries.take(order, axis=0).view(np.uint8)
        run_starts = np.flatnonzero(is_run_start(bucket_ids))
        packed = to_binary_array(
            data.ravel(), data.shape[1] * np.append(run_starts, len(bucket_ids))
        )
        yield bucket_ids[run_starts].astype(np.int64), packed.cast(pa.binary())


def _unpack_entries(batches: Batches) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the key and int64 values of each run of packed rows with the same first column."""
    for batch in batches:
        keys, (data, offsets) = batch[0].to_numpy(), to_utf8_buffer(batch["entries"])
        for start, end in pairwise([*np.flatnonzero(is_run_start(keys)), len(keys)]):
            yield keys[start], data[offsets[start] : offsets[end]].view(np.int64)


def _iter_entry_matrices(runs: Iterable[tuple[int, np.ndarray]], width: int) -> Entries:
    parts = ([values.reshape(-1, width)] for _, values in runs)
    return (entries for (entries,) in rebatch_columns(parts, ENTRIES_AT_ONCE))
