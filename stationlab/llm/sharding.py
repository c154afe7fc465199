"""Sharding with Maglev consistent hashing (Eisenbud et al., 2016).

Rows are assigned with built-in Spark functions and a broadcast join; no Python runs on executors.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Iterator
from itertools import cycle, islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit, pmod, posexplode, split, xxhash64

TABLE_SLOTS = 65_537
# Limit the broadcast size: a table with this many slots takes about 50 MB.
MAX_SLOTS = 2**21


def build_maglev_table(shards: Iterable[int], slots: int = TABLE_SLOTS) -> list[int]:
    """Return the shard for each slot. Shards claim their next preferred free slot round-robin.

    Slot counts per shard therefore differ by at most one. A shard's preference list depends only
    on its id, so adding or removing a shard reassigns few slots besides its own, provided the
    table size is unchanged. At least 100 slots per shard are recommended.
    """
    shards = sorted(set(shards))
    if not 2 <= slots <= MAX_SLOTS or any(
        slots % d == 0 for d in range(2, math.isqrt(slots) + 1)
    ):
        raise ValueError(f"The number of slots must be a prime of at most {MAX_SLOTS}.")
    if not 0 < len(shards) <= slots:
        raise ValueError(
            "There must be at least one shard, and no more shards than slots."
        )
    table: list[int | None] = [None] * slots
    round_robin = cycle([(shard, _preferences(shard, slots)) for shard in shards])
    for shard, preferred_slots in islice(round_robin, slots):
        table[next(slot for slot in preferred_slots if table[slot] is None)] = shard
    return table


def build_lookup_df(
    spark: SparkSession, shards: Iterable[int], slots: int = TABLE_SLOTS
) -> DataFrame:
    """Return the Maglev lookup table as a DataFrame with ``slot`` and ``shard`` columns."""
    shards_csv = lit(",".join(map(str, build_maglev_table(shards, slots))))
    entries = posexplode(split(shards_csv, ",").cast("array<int>")).alias(
        "slot", "shard"
    )
    return spark.range(0, 1, 1, 1).select(entries)


def assign_shards(
    rows: DataFrame,
    shards: int | Iterable[int],
    key: str = "doc_id",
    slots: int = TABLE_SLOTS,
) -> DataFrame:
    """Add the ``slot`` that each row's ``key`` hashes to and that slot's ``shard``.

    ``shards`` is a shard count or an iterable of shard ids. No shuffle is needed. Keys are hashed
    as strings, so equal keys share a shard regardless of type, as do all null keys. Existing
    ``slot`` and ``shard`` columns are replaced. Other columns, texts of any length and duplicate
    rows pass through unchanged, and empty input produces empty output.
    """
    shard_ids = range(shards) if isinstance(shards, int) else shards
    lookup_df = build_lookup_df(rows.sparkSession, shard_ids, slots)
    slot = pmod(xxhash64(col(key).cast("string")), lit(slots)).cast("int")
    return (
        rows.withColumn("slot", slot).drop("shard").join(broadcast(lookup_df), "slot")
    )


def write_shards(
    rows: DataFrame,
    folder: str,
    shards: int | Iterable[int],
    key: str = "doc_id",
    slots: int = TABLE_SLOTS,
) -> DataFrame:
    """Write ``rows`` to a new ``folder`` as Parquet partitioned by ``shard``, and read it back.

    Shards too large for one task, such as those skewed by a hot key, are split across tasks.
    """
    sharded_df = assign_shards(rows, shards, key, slots)
    sharded_df.hint("rebalance", "shard").write.partitionBy("shard").parquet(folder)
    return rows.sparkSession.read.schema(sharded_df.schema).parquet(folder)


def _preferences(shard: int, slots: int) -> Iterator[int]:
    """Return the shard's slot permutation. ``slots`` is prime, so any stride visits every slot."""
    shard_hash = int.from_bytes(hashlib.sha256(str(shard).encode()).digest())
    quotient, offset = divmod(shard_hash, slots)
    stride = quotient % (slots - 1) + 1
    return ((offset + i * stride) % slots for i in range(slots))
