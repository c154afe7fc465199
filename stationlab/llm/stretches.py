"""Extract candidate stretches: runs of consecutive word windows that may be duplicated in a corpus.

A window's anchor is its winnowing fingerprint, the minimum hash of its word n-grams (Schleimer et
al., 2003). Identical windows have the same anchor, so a window with a unique anchor cannot be a
duplicate, and grouping by anchor co-locates all occurrences of any other window.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count_distinct,
    octet_length,
    xxhash64,
)

from stationlab.llm.batches import (
    Columns,
    map_slices,
    lengths_to_offsets,
    owners,
    expand_ranges,
    is_run_start,
)
from stationlab.llm.collisions import find_shared_keys
from stationlab.llm.words import Words, hash_ngrams, split_words
from stationlab.lookup import LookupTable
from stationlab.session import checkpoint

# Anchors with more distinct stretches than this are skewed, and are re-keyed by full-window hash.
CROWDED_STRETCHES = 1000
STRETCHES_SCHEMA = """
    source struct<high long, low long>, start int, weight int, anchor long, n_words int, text string
"""


class Windows(NamedTuple):
    """Per-window text index, first word index, anchor hash and first word index of the anchor."""

    text: np.ndarray
    start: np.ndarray
    anchor: np.ndarray
    anchor_start: np.ndarray


def candidate_stretches(texts: DataFrame, width: int) -> DataFrame:
    """Return runs of consecutive windows that share a repeated anchor, as ``STRETCHES_SCHEMA``.

    ``texts`` has the columns ``source``, ``start``, ``weight`` and ``text``. Every occurrence of a
    repeated window of ``width`` words belongs to exactly one stretch. No anchor has more than
    ``CROWDED_STRETCHES`` distinct stretches, regardless of how frequent its words are.
    """
    stretches = checkpoint(_extract_candidate_stretches(texts, width, (width + 2) // 3))
    distinct_counts = stretches.groupBy("anchor").agg(
        count_distinct(xxhash64("text")).alias("n")
    )
    skewed_anchors = LookupTable(
        distinct_counts.filter(col("n") > CROWDED_STRETCHES).select("anchor"),
        ["anchor"],
    )
    if skewed_anchors.is_empty:
        return stretches
    rekeyed = _extract_candidate_stretches(
        checkpoint(skewed_anchors.join(stretches, "left_semi")), width, width
    )
    return skewed_anchors.join(stretches, "left_anti").unionByName(checkpoint(rekeyed))


def _extract_candidate_stretches(
    texts: DataFrame, width: int, ngram_size: int
) -> DataFrame:
    """Find anchors that occur at least twice and extract their stretches from the texts."""

    def extract_anchors(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        windows = _build_windows(split_words(column), width, ngram_size)
        is_new_anchor = is_run_start(windows.anchor_start)
        return windows.anchor[is_new_anchor], windows.text[is_new_anchor]

    def extract_stretches(batch: pa.RecordBatch) -> Columns:
        words = split_words(batch["text"])
        text_indices, starts, anchors, _ = _build_windows(words, width, ngram_size)
        run_starts = np.flatnonzero(is_run_start(anchors) | is_run_start(text_indices))
        lengths = np.diff(run_starts, append=len(anchors)) + width - 1
        is_shared = np.asarray(pc.is_in(anchors[run_starts], batch["shared"].flatten()))
        run_starts = run_starts[is_shared]
        lengths = lengths[is_shared]
        text_indices = text_indices[run_starts]
        starts = starts[run_starts]
        return (
            batch["source"].take(text_indices),
            batch["start"].to_numpy()[text_indices]
            + starts
            - words.offsets[text_indices],
            batch["weight"].take(text_indices),
            anchors[run_starts],
            lengths,
            words.joined(expand_ranges(starts, lengths), lengths_to_offsets(lengths)),
        )

    texts = texts.select(
        "source", "start", "weight", "text", xxhash64("text").alias("item")
    )
    # An anchor is selected by about half of the windows that contain it, and a word is several bytes.
    total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    estimated_anchors = total_bytes // (width - ngram_size + 2) // 2
    shared_anchors = find_shared_keys(
        texts, extract_anchors, estimated_anchors, count_repeats=True
    ).groupBy("item")
    shared_anchors = LookupTable(
        shared_anchors.agg(collect_set("key").alias("shared")), ["item"]
    )
    return map_slices(shared_anchors.join(texts), extract_stretches, STRETCHES_SCHEMA)


def _build_windows(words: Words, width: int, ngram_size: int) -> Windows:
    ngram_hashes = hash_ngrams(words.hashes(), ngram_size)
    counts = np.maximum(words.counts() - width + 1, 0)
    starts = expand_ranges(words.offsets[:-1], counts)
    # Sliding-window minimum by doubling. The low 32 bits hold the position, so ties go to the leftmost.
    min_keys = ngram_hashes >> 32 << 32 | np.arange(len(ngram_hashes), dtype=np.uint64)
    covered = 1
    while step := min(covered, width - ngram_size + 1 - covered):
        min_keys = np.minimum(min_keys[:-step], min_keys[step:])
        covered = covered + step
    anchor_starts = (min_keys[starts] & 0xFFFFFFFF).view(np.int64)
    return Windows(
        owners(lengths_to_offsets(counts)),
        starts,
        ngram_hashes[anchor_starts].view(np.int64),
        anchor_starts,
    )
