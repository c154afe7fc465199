"""Positional postings and phrase search for a single index segment."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stationlab.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    owners,
    split_ranges_by_size,
    expand_ranges,
    is_run_start,
    to_utf8_buffer,
)
from stationlab.llm.words import ALPHANUMERIC, Words, split_words

POSITION_DTYPE = np.dtype("<u4")
CANDIDATES_AT_ONCE = 2**20
NO_TERM = -1


def split_terms(texts: pa.Array) -> Words:
    """Tokenize into runs of ASCII alphanumerics and non-ASCII characters, lowercasing A-Z."""
    return split_words(pc.ascii_lower(texts), ALPHANUMERIC)


def build_inverted_index(terms: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Return the distinct terms and each term's ascending positions, packed as bytes."""
    encoded = pc.dictionary_encode(terms)
    term_ids = encoded.indices.to_numpy().astype(np.int64)
    positions = np.sort(term_ids << 32 | np.arange(len(term_ids))).astype(
        POSITION_DTYPE
    )
    bounds = lengths_to_offsets(np.bincount(term_ids)) * POSITION_DTYPE.itemsize
    return encoded.dictionary, to_binary_array(positions, bounds)


class Phrases(NamedTuple):
    """Phrases as rows of indices into ``terms``, padded with ``NO_TERM``, and their item ids."""

    terms: pa.Array
    rows: np.ndarray
    item_ids: pa.Array

    @classmethod
    def windows(cls, item_ids: pa.Array, texts: pa.Array, width: int) -> Phrases:
        """Build each text's sliding windows of ``width`` terms. A shorter text is one window."""
        words = split_terms(texts)
        encoded = pc.dictionary_encode(words.strings())
        counts = np.where(
            words.counts() > 0, np.maximum(words.counts() - width + 1, 1), 0
        )
        item_idx = owners(lengths_to_offsets(counts))
        positions = expand_ranges(words.offsets[:-1], counts)[:, None] + np.arange(
            width
        )
        term_ids = encoded.indices.to_numpy().take(positions, mode="clip")
        term_ids[positions >= words.offsets[item_idx + 1, None]] = NO_TERM
        distinct = np.unique(
            np.column_stack([item_idx.astype(term_ids.dtype), term_ids]), axis=0
        )
        return cls(encoded.dictionary, distinct[:, 1:], item_ids.take(distinct[:, 0]))


class Postings:
    """One segment's postings for the query terms, stored as a single sorted array.

    Positions are segment-wide; ``document_starts`` holds the first position of each document.
    """

    def __init__(
        self,
        query_terms: pa.Array,
        terms: pa.Array,
        positions: pa.Array,
        document_starts: np.ndarray,
    ) -> None:
        data, bounds = to_utf8_buffer(
            positions.take(pc.index_in(query_terms, terms.cast(query_terms.type)))
        )
        self._offsets = bounds // POSITION_DTYPE.itemsize
        self._document_starts = document_starts
        entries = owners(self._offsets) << 32 | data.view(POSITION_DTYPE)
        self._entries = np.append(entries, np.iinfo(np.int64).max)

    def search(
        self, phrases: np.ndarray, slop: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield matches as arrays of phrase index, document index, and in-document start and end.

        A match has the phrase's terms in order, with at most ``slop`` other words among them.
        Candidate starts come from the rarest term's postings, minus that term's offset in the
        phrase. Other postings lists are checked, rarest first, only for the remaining candidates.
        """
        sentinel = np.iinfo(np.int64).max
        frequencies = np.append(np.diff(self._offsets), sentinel)[phrases]
        matchable = np.flatnonzero(frequencies.min(axis=1) > 0)
        for lo, hi in split_ranges_by_size(
            frequencies[matchable].min(axis=1), CANDIDATES_AT_ONCE
        ):
            batch = matchable[lo:hi]
            phrase_idx, start = self._intersect(
                phrases[batch], frequencies[batch].argsort(), slop
            )
            end = self._end_in_order(phrases[batch], phrase_idx, start)
            doc_idx = np.searchsorted(self._document_starts, start, side="right") - 1
            max_length = (phrases[batch] != NO_TERM).sum(axis=1)[phrase_idx] + slop
            is_match = (end - start <= max_length) & (
                end <= self._document_starts[doc_idx + 1]
            )
            doc_start = self._document_starts[doc_idx]
            columns = (batch[phrase_idx], doc_idx, start - doc_start, end - doc_start)
            yield tuple(column[is_match] for column in columns)

    def _intersect(
        self, phrases: np.ndarray, rarest_first: np.ndarray, slop: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find phrases and starts where every term occurs at its offset or up to ``slop`` later."""
        rarest = np.take_along_axis(phrases, rarest_first[:, :1], axis=1).ravel()
        counts = self._offsets[rarest + 1] - self._offsets[rarest]
        phrase_idx = owners(lengths_to_offsets(counts))
        start = self._entries[expand_ranges(self._offsets[rarest], counts)] & 0xFFFFFFFF
        start = (start - rarest_first[phrase_idx, 0])[:, None] - np.arange(slop + 1)
        candidates = np.sort((phrase_idx[:, None] << 32 | start)[start >= 0])
        phrase_idx, start = np.divmod(candidates[is_run_start(candidates)], 2**32)
        for offsets in rarest_first.T:
            offset = offsets[phrase_idx]
            term = phrases[phrase_idx, offset]
            expected = start + offset
            is_match = (term == NO_TERM) | (
                self._next(term, expected) <= expected + slop * (offset > 0)
            )
            phrase_idx = phrase_idx[is_match]
            start = start[is_match]
        return phrase_idx, start

    def _end_in_order(
        self, phrases: np.ndarray, phrase_idx: np.ndarray, start: np.ndarray
    ) -> np.ndarray:
        """Return the earliest exclusive end position at which all terms have matched in order."""
        end = start
        for terms in phrases.T:
            term = terms[phrase_idx]
            end = np.where(term == NO_TERM, end, self._next(term, end) + 1)
        return end

    def _next(self, term: np.ndarray, position: np.ndarray) -> np.ndarray:
        """Return each term's first position at or after ``position``, or a past-the-end value."""
        base = term.astype(np.int64) << 32
        next_entry = self._entries[np.searchsorted(self._entries, base + position)]
        return np.minimum(next_entry, base + 2**31) - base
