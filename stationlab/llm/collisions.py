"""Find duplicate hash keys in a large dataset where most keys are unique."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from stationlab.llm.batches import (
    Batches,
    Columns,
    to_binary_array,
    rebatch_columns,
    map_batches,
    slice_batches,
    is_run_start,
    to_utf8_buffer,
)
from stationlab.session import get_shuffle_partitions

ENTRIES_AT_ONCE = 2**19
ENTRIES_PER_RECEIVER = 2**21
PACKED_SCHEMA = "target int, keys binary, items binary, shared binary"
PACKED_TYPES = (np.int64, np.int64, np.bool_)

# Returns 64-bit keys for a batch of texts, and the index of each key's source text.
KeyExtractor = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


def find_shared_keys(
    texts: DataFrame,
    extract_keys: KeyExtractor,
    expected_keys: int,
    count_repeats: bool = False,
) -> DataFrame:
    """Return the ``(key, item)`` pairs whose key occurs in at least two items.

    ``texts`` has the columns ``item`` and ``text``. With ``count_repeats``, a key repeated within
    one item also counts as shared. Without it, an item that appears in several rows is returned
    with itself as the key. The output may contain duplicate pairs. ``expected_keys`` determines
    the number of partitions, which bounds the memory used per task.

    Each text has many keys, so they are shuffled as packed rows, one per target partition. For
    each key in a map-side batch, only the first entry goes to the key's partition. The rest are
    already known to be shared and are salted by item, so hot keys do not cause skew.
    """
    num_partitions = max(
        get_shuffle_partitions(texts.sparkSession),
        expected_keys // ENTRIES_PER_RECEIVER,
    )

    def extract_entries(batch: pa.RecordBatch) -> Columns:
        keys, row_indices = extract_keys(batch["text"])
        items = batch["item"].to_numpy()
        identity_keys = items[:0] if count_repeats else items
        keys = np.concatenate([keys.view(np.int64), identity_keys])
        return (
            keys,
            np.concatenate([items[row_indices], identity_keys]),
            np.zeros(len(keys), bool),
        )

    def pack_by_partition(batches: Batches) -> Iterator[Columns]:
        for entries in rebatch_columns(
            map(extract_entries, slice_batches(batches)), ENTRIES_AT_ONCE
        ):
            keys, items, is_shared = _deduplicate_entries(*entries, count_repeats)
            partition_ids = (
                np.where(is_run_start(keys), keys, keys + items) % num_partitions
            )
            order = np.argsort(
                partition_ids.astype(np.min_scalar_type(num_partitions)), kind="stable"
            )
            run_starts = np.flatnonzero(is_run_start(partition_ids[order]))
            offsets = np.append(run_starts, len(order))
            columns = (keys[order], items[order], is_shared[order])
            packed_columns = (
                to_binary_array(column, offsets * column.itemsize) for column in columns
            )
            yield partition_ids[order[run_starts]], *packed_columns

    def reduce_partition(batches: Batches) -> Iterator[Columns]:
        unpacked = (
            [
                to_utf8_buffer(column)[0].view(dtype)
                for column, dtype in zip(batch.columns[1:], PACKED_TYPES)
            ]
            for batch in batches
        )
        for entries in rebatch_columns(unpacked, np.inf):
            keys, items, is_shared = _deduplicate_entries(*entries, count_repeats)
            yield keys[is_shared], items[is_shared]

    packed = map_batches(texts.select("item", "text"), pack_by_partition, PACKED_SCHEMA)
    partitioned = packed.repartitionById(num_partitions, col("target"))
    return map_batches(partitioned, reduce_partition, "key long, item long")


def _deduplicate_entries(
    keys: np.ndarray, items: np.ndarray, is_shared: np.ndarray, count_repeats: bool
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return distinct ``(key, item)`` pairs sorted by key, flagging keys known to be shared so far."""
    # Sort each key's high bits packed with its index, so only the few ties need the slower lexsort.
    index_bits = len(keys).bit_length()
    packed = np.sort(keys >> index_bits << index_bits | np.arange(len(keys)))
    order = packed & (2**index_bits - 1)
    ties = np.flatnonzero(_is_duplicated(packed >> index_bits))
    order[ties] = order[ties][np.lexsort((items[order[ties]], keys[order[ties]]))]
    keys = keys[order]
    items = items[order]
    is_shared = is_shared[order]
    is_first = is_run_start(keys) | is_run_start(items)
    is_shared |= ~is_first & (count_repeats or keys == items)
    keys, items = keys[is_first], items[is_first]
    has_shared_key = _is_duplicated(keys)
    has_shared_key[np.cumsum(is_first)[is_shared] - 1] = True
    return keys, items, has_shared_key


def _is_duplicated(sorted_values: np.ndarray) -> np.ndarray:
    equals_previous = ~is_run_start(sorted_values)
    return equals_previous | np.roll(equals_previous, -1)
