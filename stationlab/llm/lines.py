"""Remove exact and near-duplicate lines across a corpus."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    collect_set,
    concat_ws,
    lit,
    ltrim,
    octet_length,
    posexplode,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from stationlab.functions import evaluate_once
from stationlab.llm.batches import to_code_points, expand_ranges
from stationlab.llm.classes import find_class_representatives
from stationlab.llm.documents import (
    document_key,
    select_id_and_text,
    join_decisions,
    text_or_empty,
)
from stationlab.llm.sets import NumberSet
from stationlab.llm.words import mix64, hash_ngrams, generate_seeds

EMPTY_BIN = np.uint32(2**32 - 1)
TYPICAL_LINE_BYTES = 128
WHITESPACE = " \t\n\r\x0b\x0c"


@dataclass(frozen=True)
class LineSimilarity:
    """Jaccard similarity over character shingles, with MinHash LSH for candidate generation.

    A line shorter than the shingle size is treated as a single shingle. With the defaults, a pair
    shares a band with probability 0.996 at the threshold, and 0.9998 at a similarity of 0.85.
    """

    threshold: float = 0.8
    shingle: int = 5
    bands: int = 18
    band_rows: int = 6

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle, self.bands, self.band_rows) < 1
        ):
            raise ValueError(
                "The threshold must be in (0, 1], and all sizes at least 1."
            )

    def buckets(self, texts: pa.Array) -> np.ndarray:
        """Return one LSH bucket key per band of each line's signature."""
        bands = self.signatures(texts).reshape(len(texts), self.bands, self.band_rows)
        return hash_ngrams(bands, self.band_rows)[..., 0] ^ generate_seeds(self.bands)

    def signatures(self, texts: pa.Array) -> np.ndarray:
        """Compute one-permutation MinHash signatures, hashing each shingle once into one bin."""
        n_bins = self.bands * self.band_rows
        hashes, counts = self._shingle_hashes(texts)
        flat_idx = np.repeat(np.arange(len(texts)) * n_bins, counts)
        flat_idx += (hashes >> 16) * np.uint32(n_bins) >> 16
        min_hashes = np.full(len(texts) * n_bins, EMPTY_BIN)
        np.minimum.at(min_hashes, flat_idx, np.minimum(hashes, EMPTY_BIN - 1))
        return _fill_empty_bins(min_hashes, self._lenders).reshape(len(texts), n_bins)

    def profile(self, text: str) -> NumberSet:
        """Return the line's shingle set, encoded as 64-bit integers with one digit per character.

        For five-character shingles, the base exceeds the code points of all European and most other
        alphabets, so their shingles never collide. Higher code points are hashed first.
        """
        base, powers = self._number_system
        utf32_bytes = text.ljust(self.shingle, "\0").encode("utf-32-le")
        digits = np.frombuffer(utf32_bytes, "<u4").astype(np.uint64)
        if not text.isascii() and digits.max() >= base:
            digits = np.where(digits < base, digits, mix64(digits))
        return NumberSet(np.correlate(digits, powers))

    def alike(self, left: NumberSet, right: NumberSet) -> bool:
        """Return whether the Jaccard similarity of the full shingle sets meets the threshold."""
        return left.reaches(right, self.threshold)

    @cached_property
    def _number_system(self) -> tuple[int, np.ndarray]:
        base = int(2 ** (63 / self.shingle)) | 1
        return base, base ** np.arange(self.shingle, dtype=np.uint64)

    @cached_property
    def _lenders(self) -> np.ndarray:
        """Relative offsets of the bins to probe during densification, indexed by (attempt, bin)."""
        n_bins = self.bands * self.band_rows
        return np.argsort(
            generate_seeds(n_bins * n_bins).reshape(n_bins, n_bins), axis=0
        ) - np.arange(n_bins)

    def _shingle_hashes(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a 32-bit hash of every shingle and the number of shingles per line."""
        code_points, offsets = to_code_points(texts)
        padding = np.maximum(self.shingle - np.diff(offsets), 0)
        if padding.any():
            code_points = np.insert(code_points, np.repeat(offsets[1:], padding), 0)
            offsets[1:] += np.cumsum(padding)
        hashes = np.zeros(len(code_points), np.uint32)
        for shift in range(self.shingle):
            hashes[: len(code_points) - shift] += code_points[shift:]
            hashes *= np.uint32(0x9E3779B1)
        for multiplier in (0x85EBCA6B, 0xC2B2AE35):
            hashes ^= hashes >> 15
            hashes *= np.uint32(multiplier)
        overlap = self.shingle - 1
        cross_line_idx = expand_ranges(
            offsets[1:] - overlap, np.full(len(texts), overlap)
        )
        return np.delete(hashes, cross_line_idx), np.diff(offsets) - overlap


def repeated_lines(
    docs: DataFrame, similarity: LineSimilarity = LineSimilarity()
) -> DataFrame:
    """Return each ``document`` with lines to drop, and their sorted line numbers as ``removed``.

    Lines are split on ``\\n`` and numbered from 0. Similar lines form connected components, and
    only the line with the lowest ``doc_id`` and line number in each is kept, so duplicates within
    a document are also dropped. Blank lines are always kept. Rows with the same ID and text are
    treated as one document and share its result.
    """
    keyed = docs.select(
        document_key().alias("document"), text_or_empty().alias("whole")
    )
    lines = keyed.select(
        "document", posexplode(split("whole", "\n")).alias("number", "text")
    )
    lines = lines.filter(_is_not_blank(col("text")))
    keyed_lines = lines.select(struct("document.*", "number").alias("place"), "text")
    total_bytes = docs.agg(F.sum(octet_length(text_or_empty()))).first()[0] or 0
    clustered = find_class_representatives(
        keyed_lines, similarity, total_bytes // TYPICAL_LINE_BYTES
    )
    duplicates = clustered.filter(col("place") != col("first"))
    doc_key = struct("place.doc_id", "place.text_hash").alias("document")
    return duplicates.groupBy(doc_key).agg(
        sort_array(collect_set("place.number")).alias("removed")
    )


def deduplicate_lines(
    docs: DataFrame, similarity: LineSimilarity = LineSimilarity()
) -> DataFrame:
    """Remove duplicate lines and report what was removed from each row.

    Returns ``doc_id``, the remaining ``text``, ``n_lines``, ``n_removed`` and ``removed``. See
    ``repeated_lines`` for the deduplication rules. Empty or null text has zero lines.
    """
    joined = join_decisions(
        select_id_and_text(docs), repeated_lines(docs, similarity), "left"
    )
    removed = coalesce("removed", array().cast("array<int>"))
    n_lines = regexp_count("row.text", lit("\n")) + (col("row.text") != "").cast("int")
    return joined.select(
        "row.doc_id",
        _remaining_text().alias("text"),
        n_lines.cast("long").alias("n_lines"),
        size(removed).cast("long").alias("n_removed"),
        removed.alias("removed"),
    )


def remove_repeated_lines(
    docs: DataFrame, similarity: LineSimilarity = LineSimilarity()
) -> DataFrame:
    """Remove ``repeated_lines`` from ``docs``, dropping documents that become blank as a result."""
    joined = join_decisions(docs, repeated_lines(docs, similarity), "left")
    deduped = joined.withColumn("remaining", evaluate_once(_remaining_text()))
    rewritten = deduped.withColumn(
        "row", col("row").withField("text", col("remaining"))
    )
    has_text = _is_not_blank(col("row.text"))
    return rewritten.filter(col("removed").isNull() | has_text).select("row.*")


def _remaining_text() -> Column:
    """Return ``row.text`` without the lines in ``removed``, in time linear in the text length."""

    def join_remaining_lines(lines: Column) -> Column:
        remaining_idx = array_except(sequence(lit(0), size(lines) - 1), col("removed"))
        return concat_ws("\n", transform(remaining_idx, lambda i: lines[i]))

    # The one-element array binds the split text to a lambda variable, so it is split only once.
    rewritten = transform(array(split("row.text", "\n")), join_remaining_lines)[0]
    return when(col("removed").isNull(), col("row.text")).otherwise(rewritten)


def _is_not_blank(text: Column) -> Column:
    """Check for non-blank text. Whitespace sorts before ``!``, so most values skip the trim."""
    return (text >= "!") | (ltrim(text, lit(WHITESPACE)) != "")


def _fill_empty_bins(min_hashes: np.ndarray, probe_offsets: np.ndarray) -> np.ndarray:
    """Fill each empty bin from the first non-empty bin in its own fixed random probe sequence.

    This is optimal densification (Shrivastava, 2017): the probability that two lines match in a
    bin still equals their Jaccard similarity.
    """
    densified = min_hashes.copy()
    empty_idx = np.flatnonzero(min_hashes == EMPTY_BIN)
    bin_ids = empty_idx % len(probe_offsets)
    for offsets in probe_offsets:
        if not len(empty_idx):
            break
        densified[empty_idx] = probed_hashes = min_hashes[empty_idx + offsets[bin_ids]]
        still_empty = np.flatnonzero(probed_hashes == EMPTY_BIN)
        empty_idx = empty_idx[still_empty]
        bin_ids = bin_ids[still_empty]
    return densified
