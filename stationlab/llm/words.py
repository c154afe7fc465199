"""Vectorized word splitting, word hashing and n-gram hashing."""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from stationlab.llm.batches import to_binary_array, to_list_array, to_utf8_buffer

GOLDEN_GAMMA = 0x9E3779B97F4A7C15
# Words up to this many bytes are hashed in vectorized 8-byte chunks; longer words individually.
SHORT_WORD_BYTES = 32
LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def build_byte_class_table(*patterns: bytes) -> bytes:
    """Map each byte value to the 1-based index of the first matching pattern, or 0 if none match."""

    def classify_byte(byte: bytes) -> int:
        return next(
            (n for n, pattern in enumerate(patterns, 1) if re.match(pattern, byte)), 0
        )

    return bytes(classify_byte(bytes([value])) for value in range(256))


NOT_SPACE = build_byte_class_table(rb"\S")
ALPHANUMERIC = build_byte_class_table(rb"[0-9A-Za-z\x80-\xff]")


class Words(NamedTuple):
    """Words as byte ranges of ``data``. Text ``i`` contains words ``offsets[i]:offsets[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.offsets)

    def strings(self, indices: np.ndarray | None = None) -> pa.Array:
        """Return the words at ``indices`` (all words by default) as byte strings."""
        indices = np.arange(len(self.starts)) if indices is None else indices
        bounds = np.append(np.column_stack([self.starts, self.ends]), len(self.data))
        return to_binary_array(self.data, bounds).take(2 * indices)

    def joined(self, indices: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Join the words at ``indices`` with single spaces into texts delimited by ``offsets``."""
        space = pa.scalar(b" ", pa.large_binary())
        return pc.binary_join(to_list_array(self.strings(indices), offsets), space)

    def hashes(self) -> np.ndarray:
        """Return a well-mixed 64-bit hash of each word that depends only on its bytes."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        lengths = self.ends - self.starts
        hashes = uint64_view[self.starts]
        hashes &= LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        hashes += lengths.view(np.uint64) * GOLDEN_GAMMA
        hashes = mix64(hashes)
        pending = np.flatnonzero(lengths > 8)
        for byte_offset in range(8, SHORT_WORD_BYTES, 8):
            remaining_bytes = lengths[pending] - byte_offset
            masks = LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
            hashes[pending] = mix64(
                hashes[pending]
                ^ (uint64_view[self.starts[pending] + byte_offset] & masks)
            )
            pending = pending[remaining_bytes > 8]
        for index in pending:
            hashes[index] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[index] : self.ends[index]]
            )
        return hashes


def split_words(texts: pa.Array, class_table: bytes = NOT_SPACE) -> Words:
    """Split texts into maximal runs of bytes of the same class. Class 0 bytes are delimiters."""
    data, offsets = to_utf8_buffer(texts)
    # Whitespace is bytes 9 to 13 and 32; direct comparison is much faster than a table lookup.
    byte_classes = (
        (data - 9 > 4) & (data != 32)
        if class_table == NOT_SPACE
        else classify_bytes(data, class_table)
    )
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = byte_classes[1:] != byte_classes[:-1]
    is_boundary[offsets] = True
    in_word = byte_classes.view(np.uint8) != 0
    starts = np.flatnonzero(is_boundary[:-1] & in_word)
    ends = np.flatnonzero(is_boundary[1:] & in_word) + 1
    return Words(data, starts, ends, np.searchsorted(starts, offsets))


def classify_bytes(data: np.ndarray, class_table: bytes) -> np.ndarray:
    """Return the class of each byte, using a lookup table from ``build_byte_class_table``."""
    return np.frombuffer(data.tobytes().translate(class_table), np.uint8)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function, to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def hash_ngrams(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Return an order-sensitive hash of each n-gram of ``ngram_size`` along the last axis."""
    num_ngrams = max(hashes.shape[-1] - ngram_size + 1, 0)
    ngram_hashes = np.zeros((*hashes.shape[:-1], num_ngrams), np.uint64)
    for offset in range(ngram_size):
        ngram_hashes *= GOLDEN_GAMMA
        ngram_hashes += hashes[..., offset : offset + num_ngrams]
    return mix64(ngram_hashes)


def generate_seeds(count: int) -> np.ndarray:
    """Return ``count`` deterministic, pseudorandom, odd 64-bit seeds."""
    return mix64(np.arange(1, count + 1, dtype=np.uint64) * GOLDEN_GAMMA) | 1
