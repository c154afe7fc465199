"""Document-level statistics that separate prose from low-quality text in space-delimited languages."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from stationlab.llm.batches import owners, is_run_start, to_utf8_buffer
from stationlab.llm.words import (
    build_byte_class_table,
    classify_bytes,
    hash_ngrams,
    split_words,
)

BYTE_CLASSES = {
    "lower": rb"[a-z]",
    "upper": rb"[A-Z]",
    "digit": rb"[0-9]",
    "beyond_ascii": rb"[\x80-\xff]",
    "space": rb"\s",
    "stop": rb"[.,;:]",
    "exclamation": rb"[!?]",
    "symbol": rb"[\x00-\x7f]",
}
CLASS_OF_BYTE = build_byte_class_table(*BYTE_CLASSES.values())
CLASS_NUMBER = {name: number for number, name in enumerate(BYTE_CLASSES, 1)}
NOT_LINE_END = build_byte_class_table(rb"[^\n]")
# A text index and a hash are packed into one sort key, with the hash in the low bits.
HASH_BITS = 44


def compute_text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Return named statistics with one finite value per text. All are 0 for empty or null texts."""
    return (
        _compute_byte_statistics(texts)
        | _compute_word_statistics(texts)
        | _compute_line_statistics(texts)
    )


def _compute_byte_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    data, offsets = to_utf8_buffer(texts)
    sizes = np.diff(offsets)
    num_classes = len(BYTE_CLASSES) + 1
    bin_indices = np.repeat(
        np.arange(len(texts)) * num_classes, sizes
    ) + classify_bytes(data, CLASS_OF_BYTE)
    counts = np.bincount(bin_indices, minlength=len(texts) * num_classes).reshape(
        -1, num_classes
    )
    ratios = counts / np.maximum(sizes, 1)[:, None]
    return {"bytes": sizes} | {
        f"{name}_bytes": ratios[:, n] for name, n in CLASS_NUMBER.items()
    }


def _compute_word_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    words = split_words(texts)
    text_indices = owners(words.offsets)
    hashes = words.hashes()
    lengths = words.ends - words.starts
    first_byte_class = classify_bytes(words.data[words.starts], CLASS_OF_BYTE)
    last_byte_class = classify_bytes(words.data[words.ends - 1], CLASS_OF_BYTE)
    starts_alphanumeric = first_byte_class < CLASS_NUMBER["space"]

    def mean_per_text(values: np.ndarray) -> np.ndarray:
        return np.bincount(text_indices, values, len(texts)) / np.maximum(
            words.counts(), 1
        )

    within_text = text_indices[:-2] == text_indices[2:]
    trigrams = hash_ngrams(hashes, 3)[within_text]
    repeated_words, top_word = _compute_repetition_ratios(
        hashes, text_indices, len(texts)
    )
    repeated_trigrams, top_trigram = _compute_repetition_ratios(
        trigrams, text_indices[2:][within_text], len(texts)
    )
    return {
        "words": words.counts(),
        "word_length": mean_per_text(lengths),
        "short_words": mean_per_text(starts_alphanumeric & (lengths <= 3)),
        "long_words": mean_per_text(lengths > 20),
        "spelled_words": mean_per_text(starts_alphanumeric),
        "capitalized_words": mean_per_text(first_byte_class == CLASS_NUMBER["upper"]),
        "words_before_stop": mean_per_text(last_byte_class == CLASS_NUMBER["stop"]),
        "words_before_symbol": mean_per_text(last_byte_class > CLASS_NUMBER["stop"]),
        "repeated_words": repeated_words,
        "top_word": top_word,
        "repeated_triples": repeated_trigrams,
        "top_triple": top_trigram,
    }


def _compute_line_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    lines = split_words(texts, NOT_LINE_END)
    text_indices = owners(lines.offsets)
    line_counts = np.maximum(lines.counts(), 1)
    ends_with_stop = (
        classify_bytes(lines.data[lines.ends - 1], CLASS_OF_BYTE)
        == CLASS_NUMBER["stop"]
    )
    return {
        "lines": lines.counts(),
        "line_length": np.bincount(text_indices, lines.ends - lines.starts, len(texts))
        / line_counts,
        "lines_with_stop": np.bincount(text_indices, ends_with_stop, len(texts))
        / line_counts,
        "repeated_lines": _compute_repetition_ratios(
            lines.hashes(), text_indices, len(texts)
        )[0],
    }


def _compute_repetition_ratios(
    hashes: np.ndarray, text_indices: np.ndarray, num_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's fraction of duplicate elements and the top element's relative frequency."""
    sorted_keys = np.sort(
        text_indices << HASH_BITS | (hashes >> (64 - HASH_BITS)).view(np.int64)
    )
    run_starts = np.flatnonzero(is_run_start(sorted_keys))
    run_text_indices = sorted_keys[run_starts] >> HASH_BITS
    run_lengths = np.diff(run_starts, append=len(sorted_keys))
    max_counts = np.zeros(num_texts, np.int64)
    np.maximum.at(max_counts, run_text_indices, run_lengths)
    totals = np.maximum(np.bincount(run_text_indices, run_lengths, num_texts), 1)
    return (
        np.bincount(run_text_indices, run_lengths - 1, num_texts) / totals,
        max_counts / totals,
    )
