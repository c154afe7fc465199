"""Exact substring deduplication, by matching texts against suffix automata of reference shards."""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, collect_set, inline, lit, struct, xxhash64

from stationlab.llm.automaton import SuffixAutomaton, find_maximal_spans
from stationlab.llm.batches import (
    Batches,
    Columns,
    broadcast,
    rebatch_columns,
    to_list_array,
    map_batches,
    map_slices,
    owners,
    iter_records,
    expand_ranges,
    is_run_start,
)
from stationlab.llm.documents import digest, select_id_and_text, text_or_empty
from stationlab.llm.stretches import candidate_stretches
from stationlab.llm.words import split_words
from stationlab.lookup import LookupTable
from stationlab.session import get_shuffle_partitions

# Task-local shards are kept small enough for their automaton to fit in the CPU cache.
SHARD_WORDS = 200
SPANS_PER_BATCH = 10_000
# An automaton uses about 400 bytes per word, and every Python worker holds all broadcast automata.
BROADCAST_WORDS = 400_000
BROADCAST_SHARDS = 4
RESULT_SCHEMA = """
    doc_id long, n_words long, n_removed long, text string, spans array<struct<start int, end int>>
"""


def remove_repeated_spans(
    docs: DataFrame, min_words: int = 35, reference: DataFrame | None = None
) -> DataFrame:
    """Remove every span of at least ``min_words`` words that also occurs at another position.

    Repeats within the same text count, as do duplicate rows, and all occurrences are removed. If
    ``reference`` is given, spans that occur in its ``text`` column are removed instead. Words are
    split on ASCII whitespace and compared exactly.

    Each output row has ``doc_id``, ``n_words``, ``n_removed``, ``text`` (the remaining words joined
    by single spaces) and ``spans`` (the maximal removed spans, as 0-based word offsets ``start``
    and exclusive ``end``). Null and blank texts have no words, and texts are never truncated. Rows
    with null ids are processed, other columns are dropped, and empty input gives empty output.

    Candidate passages are partitioned into shards, and tasks build one automaton per shard. Up to
    ``BROADCAST_WORDS`` words, the automata are broadcast and every document is matched against
    them. Above that, they stay task-local and each candidate stretch is matched against the only
    shard that can contain it. Both strategies give the same results and scale linearly.
    """
    if min_words < 1:
        raise ValueError("A span needs at least one word.")
    # A word sequence counts as a match once the weights of its occurrences sum to at least 2.
    if reference is None:
        texts = _select_weighted_texts(docs, 1)
    else:
        texts = _select_weighted_texts(docs, 0).union(
            _select_weighted_texts(reference, 2)
        )
    stretches = candidate_stretches(texts, min_words)
    reference_stretches = stretches.filter(col("weight") > 0)
    size = (
        reference_stretches.select(xxhash64("text"), "n_words")
        .distinct()
        .agg(F.sum("n_words"))
        .first()[0]
    )
    if (size or 0) <= BROADCAST_WORDS:
        return _match_by_broadcast(
            select_id_and_text(docs), reference_stretches, min_words
        )
    return _match_by_shard(select_id_and_text(docs), stretches, min_words)


def _select_weighted_texts(docs: DataFrame, weight: int) -> DataFrame:
    columns = {"source": digest("text"), "start": lit(0), "weight": lit(weight)}
    return docs.select(text_or_empty().alias("text")).withColumns(columns)


def _match_by_broadcast(
    docs: DataFrame, stretches: DataFrame, min_words: int
) -> DataFrame:
    """Broadcast the automata of all shards and match whole documents without shuffling them."""

    def build_automata(batches: Batches) -> Iterator[Columns]:
        for shard in _iter_shards(batches, BROADCAST_WORDS):
            yield [[cloudpickle.dumps(_build_automaton(shard))]]

    passages = _aggregate_passages(stretches, BROADCAST_SHARDS)
    serialized_automata = map_batches(
        passages, build_automata, "automaton binary"
    ).collect()
    broadcast_automata = broadcast(
        docs.sparkSession, [pickle.loads(row[0]) for row in serialized_automata]
    )

    def deduplicate_batch(batch: pa.RecordBatch) -> Columns:
        texts = batch["text"].cast(pa.binary()).to_pylist()
        spans = [
            (row, *span)
            for row, words in enumerate(map(bytes.split, texts))
            for automaton in broadcast_automata.value
            for span in find_maximal_spans(
                automaton.matching_statistics(words), min_words
            )
        ]
        return _remove_spans(batch, *np.array(spans, np.int64).reshape(-1, 3).T)

    return map_slices(docs, deduplicate_batch, RESULT_SCHEMA)


def _match_by_shard(docs: DataFrame, stretches: DataFrame, min_words: int) -> DataFrame:
    """Match each distinct stretch once within its shard, then join the spans back to the documents."""

    def match_shard(shard: list[tuple]) -> np.ndarray:
        automaton = _build_automaton(shard)
        matches = [
            (high, low, *span)
            for words, _, high, low in shard
            for span in find_maximal_spans(
                automaton.matching_statistics(words), min_words
            )
        ]
        return np.array(matches, np.int64).reshape(-1, 4).T

    def match_partition(batches: Batches) -> Iterator[Columns]:
        return rebatch_columns(
            map(match_shard, _iter_shards(batches, SHARD_WORDS)), SPANS_PER_BATCH
        )

    def deduplicate_batch(batch: pa.RecordBatch) -> Columns:
        bounds = (field.to_numpy() for field in batch["spans"].flatten().flatten())
        return _remove_spans(
            batch, batch["spans"].value_parent_indices().to_numpy(), *bounds
        )

    passages = _aggregate_passages(stretches, get_shuffle_partitions(docs.sparkSession))
    matches = map_batches(
        passages, match_partition, "high long, low long, first int, last int"
    )
    occurrences = stretches.select(
        "source", "start", inline(array(digest("text")))
    ).distinct()
    start, end = (col("start") + col(name) for name in ("first", "last"))
    # Both join sides were just shuffled, so AQE can split partitions skewed by a frequent passage.
    spans = occurrences.join(matches, ["high", "low"]).groupBy("source")
    span = struct(start.alias("start"), end.alias("end"))
    spans = spans.agg(collect_set(span).alias("spans"))
    joined = LookupTable(spans, ["source"]).join(
        docs.withColumn("source", digest("text")), "left"
    )
    return map_slices(
        joined.select("doc_id", "text", "spans"), deduplicate_batch, RESULT_SCHEMA
    )


def _aggregate_passages(stretches: DataFrame, num_partitions: int) -> DataFrame:
    """Return distinct stretches with their total weights, partitioned and sorted by anchor."""
    passages = stretches.groupBy("anchor", "text").agg(F.sum("weight").alias("weight"))
    passages = passages.repartition(num_partitions, "anchor").sortWithinPartitions(
        "anchor"
    )
    return passages.select("*", inline(array(digest("text"))))


def _iter_shards(batches: Batches, size: int) -> Iterator[list[tuple]]:
    """Split the output of ``_aggregate_passages`` into shards at anchor boundaries.

    Each shard is a list of (words, weight, digest high, digest low) tuples.
    """
    shard, word_count, previous_anchor = [], 0, None
    for anchor, text, *rest in iter_records(batches):
        if word_count >= size and anchor != previous_anchor:
            yield shard
            shard, word_count = [], 0
        shard.append((words := text.encode().split(), *rest))
        word_count = word_count + len(words)
        previous_anchor = anchor
    if shard:
        yield shard


def _build_automaton(shard: list[tuple]) -> SuffixAutomaton:
    return SuffixAutomaton((words, weight) for words, weight, *_ in shard if weight)


def _remove_spans(
    batch: pa.RecordBatch, rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> Columns:
    """Remove possibly overlapping spans from the batch and return the ``RESULT_SCHEMA`` columns."""
    words = split_words(batch["text"])
    keep_mask = np.ones(len(words.starts), bool)
    text_indices = owners(words.offsets)
    keep_mask[expand_ranges(words.offsets[rows] + starts, ends - starts)] = False
    kept_indices = np.flatnonzero(keep_mask)
    kept_offsets = np.searchsorted(kept_indices, words.offsets)

    run_starts = np.flatnonzero(is_run_start(keep_mask) | is_run_start(text_indices))
    spans = np.array([run_starts, np.append(run_starts, len(text_indices))[1:]])[
        :, ~keep_mask[run_starts]
    ]
    merged_spans = pa.StructArray.from_arrays(
        spans - words.offsets[text_indices[spans[0]]], ["start", "end"]
    )
    merged_spans = to_list_array(merged_spans, np.searchsorted(spans[0], words.offsets))
    n_removed = words.counts() - np.diff(kept_offsets)
    return (
        batch["doc_id"],
        words.counts(),
        n_removed,
        words.joined(kept_indices, kept_offsets),
        merged_spans,
    )
