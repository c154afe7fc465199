"""Cluster near-duplicate texts using locality-sensitive hashing (LSH) and exact verification.

Two texts share an edge if they share an LSH bucket and pass the similarity check; a class is a
connected component. Candidate pairs are never materialized. Texts are compared in tiles of bounded
size, skipping pairs already in the same class, so a group of near-duplicates costs about one
comparison per text.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import groupby
from typing import Any, NamedTuple, Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_or,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    nullif,
    octet_length,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from stationlab.llm.batches import (
    Batches,
    Columns,
    rebatch_columns,
    map_batches,
    iter_records,
)
from stationlab.llm.collisions import find_shared_keys
from stationlab.llm.documents import digest
from stationlab.llm.union_find import EDGE_SCHEMA, EDGE_BATCH_SIZE, components
from stationlab.lookup import LookupTable
from stationlab.session import checkpoint

# A tile holds two blocks, each of about this many texts or bytes.
BLOCK_TEXTS = 256
BLOCK_BYTES = 4 * 2**20
# In a ring of up to three blocks, every pair of blocks is adjacent.
MAX_COMPLETE_RING_BLOCKS = 3
# Number of leading bucket key bits that encode the band index. Larger indexes wrap around.
BAND_BITS = 6


class Similarity(Protocol):
    """Candidate generation and pairwise verification for a similarity measure."""

    def buckets(self, texts: pa.Array) -> np.ndarray:
        """Return one row per text, with an unsigned 64-bit bucket key for each band."""

    def profile(self, text: str) -> Any:
        """Extract the text features that ``alike`` compares."""

    def alike(self, left: Any, right: Any) -> bool:
        """Return whether two profiles are similar enough to count as near-duplicates."""


class TileMember(NamedTuple):
    """A text assigned to a tile. Texts with the same non-null ``side`` are compared in another tile."""

    group: int
    tile: int
    side: int | None
    node: int
    root: int
    bands: int
    text: str


def find_class_representatives(
    rows: DataFrame, similarity: Similarity, expected_rows: int
) -> DataFrame:
    """Map the ``place`` of each row in a non-singleton class to the class's minimum, ``first``.

    Exact duplicates always share a class. They are detected by digest and compared only once. Rows
    without candidates are never shuffled, and a text is shuffled only if it shares a bucket.
    """

    def extract_bucket_keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        keys = similarity.buckets(texts) >> BAND_BITS | band_prefixes
        return keys.ravel(), np.repeat(np.arange(len(keys)), num_bands)

    num_bands = similarity.buckets(pa.array([""])).size
    band_prefixes = np.arange(num_bands, dtype=np.uint64) << (64 - BAND_BITS)
    rows = rows.select("place", "text", xxhash64("text").alias("node"))
    shared_keys = find_shared_keys(
        rows.withColumnRenamed("node", "item"),
        extract_bucket_keys,
        expected_rows * num_bands,
    )
    shared_keys = checkpoint(shared_keys.withColumnRenamed("item", "node"))

    is_bucket_key = col("key") != col("node")
    candidate_lookup = LookupTable(
        shared_keys.groupBy("node").agg(F.max(is_bucket_key).alias("has_bucket")),
        ["node"],
    )
    text = when(col("has_bucket"), col("text")).alias("text")
    candidates = candidate_lookup.join(rows).select(
        "place", "node", digest("text").alias("digest"), text
    )
    candidates = checkpoint(candidates)
    distinct_texts = checkpoint(
        candidates.dropna(subset="text").drop("place").dropDuplicates(["node"])
    )

    classes = _find_near_duplicate_classes(
        shared_keys.filter(is_bucket_key), distinct_texts, similarity
    )
    # Both sides are freshly shuffled, so AQE can split partitions skewed by a frequent text.
    labeled_rows = candidates.join(classes, "digest", "left").select(
        "place",
        coalesce("root", "node").alias("high"),
        when(col("root").isNull(), col("digest.low")).otherwise(0).alias("low"),
    )
    labeled_rows = checkpoint(labeled_rows)
    representatives = labeled_rows.groupBy("high", "low")
    representatives = representatives.agg(
        F.min("place").alias("first"), count("*").alias("n")
    )
    representatives = LookupTable(
        representatives.filter(col("n") > 1).drop("n"), ["high", "low"]
    )
    return representatives.join(labeled_rows).select("place", "first")


def _find_near_duplicate_classes(
    bucket_members: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return the ``digest`` and class ``root`` of every text with an edge to a different text."""
    # Buckets with the same minimum node mostly hold the same texts, so shuffle them as one group.
    # That node has one bucket per band, so a band bitmask identifies the buckets within a group.
    bucket_groups = LookupTable(
        bucket_members.groupBy("key").agg(F.min("node").alias("group")), ["key"]
    )
    band_bit = expr(f"shiftleft(1L, int(shiftrightunsigned(key, {64 - BAND_BITS})))")
    block_fraction = greatest(lit(1 / BLOCK_TEXTS), octet_length("text") / BLOCK_BYTES)
    members = (
        bucket_groups.join(bucket_members)
        .groupBy("group", "node")
        .agg(bit_or(band_bit).alias("bands"))
    )
    members = checkpoint(
        members.join(texts.select("node", block_fraction.alias("load")), "node")
    )
    group_sizes = members.groupBy("group").agg(ceil(F.sum("load")).alias("blocks"))
    large_groups = LookupTable(group_sizes.filter(col("blocks") > 2), ["group"])
    members = large_groups.join(members, "left").fillna({"blocks": 1})

    classes = components(_links(_build_ring_tiles(members), texts, similarity))
    needs_second_pass = col("blocks") > MAX_COMPLETE_RING_BLOCKS
    if not large_groups.table.filter(needs_second_pass).isEmpty():
        remaining_edges = _links(
            _build_remaining_tiles(members.filter(needs_second_pass), classes),
            texts,
            similarity,
        )
        classes = components(classes.union(remaining_edges))
    return classes.join(texts.select("node", "digest"), "node").select("digest", "root")


def _build_ring_tiles(members: DataFrame) -> DataFrame:
    """Pair each block of a group with the next, which suffices to connect a dense cluster."""
    block = _block_id(col("blocks"))
    tile = explode(array_distinct(array(block, (block + 1) % col("blocks"))))
    initial_columns = {"side": lit(None).cast("long"), "root": col("node")}
    return members.withColumn("tile", tile).withColumns(initial_columns)


def _build_remaining_tiles(members: DataFrame, classes: DataFrame) -> DataFrame:
    """Pair texts outside a group's largest class with the whole group, so no edge is missed."""
    members = members.join(classes, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
    members = checkpoint(members)
    class_sizes = members.groupBy("group", "root").agg(F.sum("load").alias("load"))
    group_stats = class_sizes.groupBy("group").agg(
        F.max(struct("load", "root"))["root"].alias("main"),
        ceil(F.max("load")).alias("inside"),
        ceil(F.sum("load") - F.max("load")).alias("outside"),
    )
    members = LookupTable(group_stats.filter(col("outside") > 0), ["group"]).join(
        members
    )
    is_main = col("root") == col("main")
    main_blocks = col("inside")
    other_blocks = col("outside")
    block = when(is_main, other_blocks + _block_id(main_blocks)).otherwise(
        _block_id(other_blocks)
    )
    num_partners = when(is_main, other_blocks).otherwise(other_blocks + main_blocks)
    members = members.withColumn("partner", explode(sequence(lit(0), num_partners - 1)))
    tile = greatest(block, "partner") * other_blocks + least(block, "partner")
    return members.withColumns({"tile": tile, "side": nullif(block, col("partner"))})


def _block_id(blocks: Column) -> Column:
    return pmod(xxhash64("node"), blocks)


def _links(members: DataFrame, texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Repartition texts by tile and return the similarity edges found within each tile."""

    def find_edges(batches: Batches) -> Iterator[Columns]:
        tiles = groupby(
            map(TileMember._make, iter_records(batches)),
            lambda member: (member.group, member.tile),
        )
        edges_per_tile = (
            list(_find_spanning_edges(list(tile), similarity)) for _, tile in tiles
        )
        return rebatch_columns(
            (np.array(edges).T for edges in edges_per_tile if edges),
            EDGE_BATCH_SIZE // 16,
        )

    partitioned = (
        members.join(texts, "node")
        .select(*TileMember._fields)
        .repartition("group", "tile")
    )
    return map_batches(
        partitioned.sortWithinPartitions("group", "tile"), find_edges, EDGE_SCHEMA
    )


def _find_spanning_edges(
    members: list[TileMember], similarity: Similarity
) -> Iterator[tuple[int, int]]:
    """Yield only the edges that merge classes within a tile. Member sets are stored as bitmasks."""
    profiles = [similarity.profile(member.text) for member in members]
    bucket_masks = defaultdict(int)
    class_masks = defaultdict(int)
    side_masks = defaultdict(int)
    parents: dict[int, int] = {}

    def find_root(root: int) -> int:
        while root in parents:
            root = parents[root]
        return root

    for index, member in enumerate(members):
        member_bit = 1 << index
        current_root = find_root(member.root)
        candidate_mask = 0
        class_masks[current_root] |= member_bit
        band_mask = member.bands % 2**64
        while band_bit := band_mask & -band_mask:
            candidate_mask |= bucket_masks[band_bit]
            bucket_masks[band_bit] |= member_bit
            band_mask ^= band_bit
        if member.side is not None:
            side_masks[member.side] |= member_bit
            candidate_mask &= ~side_masks[member.side]
        while candidate_mask := candidate_mask & ~class_masks[current_root]:
            other_index = candidate_mask.bit_length() - 1
            candidate_mask ^= 1 << other_index
            if similarity.alike(profiles[index], profiles[other_index]):
                parents[current_root] = other_root = find_root(
                    members[other_index].root
                )
                class_masks[other_root] |= class_masks.pop(current_root)
                yield current_root, other_root
                current_root = other_root
