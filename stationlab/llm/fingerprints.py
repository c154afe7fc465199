"""Fingerprints, span equality and longest common extensions from prefix polynomial hashes."""

from __future__ import annotations

import copy
from bisect import bisect_left
from collections import Counter
from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from stationlab.llm.batches import (
    Columns,
    to_code_points,
    to_list_array,
    map_slices,
    lengths_to_offsets,
    owners,
    expand_ranges,
)

# (prime, base) for two independent hashes. Each prime is below 2**31, giving 62 bits in total.
HASH_PARAMS = ((2_147_483_647, 1_103_515_245), (2_147_483_629, 1_664_525_017))
# The lengths at which a fingerprint samples prefixes and suffixes: eight for each doubling.
PREFIX_LENGTHS = np.unique(
    [step << shift for shift in range(28) for step in range(1, 16)]
)
TRUNCATED_HASH_BYTES = 3
# Content-defined chunking: an inner span ends where the rolling hash is a multiple of the mean length.
BOUNDARY_WINDOW = 8
MEAN_SPAN_LENGTH = 32
# Longer spans are split so that each length fits in one byte.
MAX_SPAN_LENGTH = 255


class PowerTable:
    """A cache of the powers of a base modulo a prime, extended on demand."""

    def __init__(self, base: int, prime: int) -> None:
        self.base = base
        self.prime = prime
        self.table = np.ones(1, np.uint64)

    def first(self, count: int) -> np.ndarray:
        """Return the powers for exponents 0 to ``count - 1``."""
        while len(self.table) < count:
            next_powers = (
                self.table * pow(self.base, len(self.table), self.prime) % self.prime
            )
            self.table = np.concatenate([self.table, next_powers])
        return self.table[:count]


def build_power_tables() -> list[tuple[PowerTable, PowerTable]]:
    """Build power tables for each hash function's base and its modular inverse."""
    return [
        (PowerTable(base, prime), PowerTable(pow(base, -1, prime), prime))
        for prime, base in HASH_PARAMS
    ]


class PrefixHashes:
    """Prefix sums of code point times power of the base, modulo a prime, for a column of texts.

    A span's hash is the difference of two prefix sums, divided by the power at its start. It takes
    constant time and depends only on the span's characters. Distinct spans of equal length collide
    with probability about 2**-62. The bases are public, so adversarial input can force collisions.
    """

    def __init__(
        self, texts: pa.Array, power_tables: list[tuple[PowerTable, PowerTable]]
    ) -> None:
        code_points, offsets = to_code_points(texts)
        self.starts = offsets[:-1]
        self.lengths = np.diff(offsets)
        self._lanes = []
        for powers, inverse_powers in power_tables:
            sums = np.zeros(len(code_points) + 1, np.uint64)
            np.multiply(code_points + 1, powers.first(len(code_points)), out=sums[1:])
            sums -= sums // powers.prime * powers.prime
            self._lanes.append(
                (
                    np.cumsum(sums, out=sums),
                    inverse_powers.first(len(sums)),
                    powers.prime,
                )
            )

    def of(self, indices: np.ndarray) -> PrefixHashes:
        """Return a view of the texts at ``indices``, which may contain duplicates."""
        view = copy.copy(self)
        view.starts, view.lengths = self.starts[indices], self.lengths[indices]
        return view

    def span(self, start: np.ndarray | int, length: np.ndarray) -> np.ndarray:
        """Return the hash of one span within each text."""
        offsets = self.starts + start
        high, low = (
            (sums[offsets + length] - sums[offsets])
            % prime
            * inverse_powers[offsets]
            % prime
            for sums, inverse_powers, prime in self._lanes
        )
        return high << 31 | low

    def extension(
        self,
        start: np.ndarray,
        other: PrefixHashes,
        other_start: np.ndarray,
        backward: bool = False,
    ) -> np.ndarray:
        """Find each text pair's longest common extension from the given offsets by binary search."""
        remaining = (
            (start, other_start)
            if backward
            else (self.lengths - start, other.lengths - other_start)
        )
        low = np.zeros_like(self.lengths)
        high = np.minimum(*remaining)
        while (low < high).any():
            mid = (low + high + 1) // 2
            shift = mid if backward else 0
            is_match = self.span(start - shift, mid) == other.span(
                other_start - shift, mid
            )
            low = np.where(is_match, mid, low)
            high = np.where(is_match, high, mid - 1)
        return low

    def fingerprints(self) -> list[str]:
        """Encode each text as ``length:hash:prefix hashes:suffix hashes:inner spans`` in hex.

        Prefix and suffix hashes are truncated and sampled at ``PREFIX_LENGTHS``. The inner spans
        cover the whole text, each encoded as a truncated hash and a length, and take about one hex
        digit per four characters.
        """
        counts = np.searchsorted(PREFIX_LENGTHS, self.lengths, side="right")
        offsets = lengths_to_offsets(counts)
        samples = self.of(owners(offsets))
        sample_lengths = PREFIX_LENGTHS[expand_ranges(np.zeros_like(counts), counts)]
        prefix_hex = _encode_truncated_hashes(samples.span(0, sample_lengths))
        suffix_hex = _encode_truncated_hashes(
            samples.span(samples.lengths - sample_lengths, sample_lengths)
        )
        full_hashes = self.span(0, self.lengths).tolist()
        hex_offsets = (2 * TRUNCATED_HASH_BYTES * offsets).tolist()
        return [
            f"{length:x}:{full_hash:016x}:{prefix_hex[start:end]}:{suffix_hex[start:end]}:{spans_hex}"
            for length, full_hash, (start, end), spans_hex in zip(
                self.lengths, full_hashes, pairwise(hex_offsets), self._inner_spans()
            )
        ]

    def _inner_spans(self) -> list[str]:
        """Encode each text's spans. Boundaries are content-defined, so an edit moves only nearby ones."""
        sums, inverse_powers, prime = self._lanes[0]
        window_hashes = sums[BOUNDARY_WINDOW:] - sums[:-BOUNDARY_WINDOW]
        window_hashes -= window_hashes // prime * prime
        window_hashes *= inverse_powers[: len(window_hashes)]
        window_hashes -= window_hashes // prime * prime
        boundaries = np.append(
            0,
            np.flatnonzero(window_hashes & (MEAN_SPAN_LENGTH - 1) == 0)
            + BOUNDARY_WINDOW,
        )
        first_boundary = np.searchsorted(boundaries, self.starts + BOUNDARY_WINDOW)
        counts = (
            np.maximum(
                np.searchsorted(boundaries, self.starts + self.lengths)
                - first_boundary,
                0,
            )
            + 1
        )
        offsets = lengths_to_offsets(counts)
        starts = boundaries[
            expand_ranges(first_boundary - 1, counts)
        ] - self.starts.repeat(counts)
        starts[offsets[:-1]] = 0
        ends = np.roll(starts, -1)
        ends[offsets[1:] - 1] = self.lengths
        split_counts = -((starts - ends) // MAX_SPAN_LENGTH)
        starts = starts.repeat(split_counts) + MAX_SPAN_LENGTH * expand_ranges(
            np.zeros_like(split_counts), split_counts
        )
        lengths = np.minimum(ends.repeat(split_counts) - starts, MAX_SPAN_LENGTH)
        offsets = lengths_to_offsets(split_counts)[offsets]
        hashes = self.of(owners(offsets)).span(starts, lengths)
        spans_hex = (
            (hashes << 8 | lengths.astype(np.uint64)).astype("<u4").tobytes().hex()
        )
        return [spans_hex[start:end] for start, end in pairwise((8 * offsets).tolist())]


def likeness(left: str, right: str) -> float:
    """Estimate similarity from two fingerprints, as the fraction of the longer text that is shared.

    Only identical texts score 1. Otherwise the common prefix and suffix are each estimated as the
    longest sampled length whose hashes match, which underestimates by at most one ninth. Between
    them, the multiset intersection of the inner spans is counted, regardless of order.
    """
    if left == right:
        return 1.0
    left_length, _, *left_affixes, left_spans = left.split(":")
    right_length, _, *right_affixes, right_spans = right.split(":")
    min_length, max_length = sorted((int(left_length, 16), int(right_length, 16)))
    affix_lengths = list(
        map(_estimate_common_prefix_length, left_affixes, right_affixes)
    )
    left_counts = _count_inner_spans(left_spans, *affix_lengths)
    right_counts = _count_inner_spans(right_spans, *affix_lengths)
    shared_spans = left_counts.keys() & right_counts.keys()
    overlap = sum(affix_lengths) + sum(
        (span & MAX_SPAN_LENGTH) * min(left_counts[span], right_counts[span])
        for span in shared_spans
    )
    return min(overlap, min_length, max_length - 1) / max_length


def fingerprint_texts(
    df: DataFrame,
    against: Sequence[str] = (),
    keep_columns: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return ``keep_columns`` plus the ``n_chars`` and ``fingerprint`` of each row's ``text``.

    Each column NAME in ``against`` holds another text to compare with. It adds NAME_fingerprint,
    near_NAME (the ``likeness`` of the two fingerprints), and NAME_prefix and NAME_suffix (the exact
    common prefix and suffix lengths in code points). Null texts are treated as empty, and two empty
    texts have a similarity of 1. Texts are never truncated. Rows are processed independently, so
    duplicates each produce a row, empty input returns no rows, and no shuffle is needed.
    """
    power_tables = build_power_tables()

    def fingerprint_batch(batch: pa.RecordBatch) -> Columns:
        passthrough, (text, *other_texts) = (
            batch.columns[: len(keep_columns)],
            batch.columns[len(keep_columns) :],
        )
        hashes = PrefixHashes(text, power_tables)
        start = np.zeros_like(hashes.lengths)
        fingerprints = hashes.fingerprints()
        columns = [*passthrough, hashes.lengths, fingerprints]
        for other_hashes in (
            PrefixHashes(column, power_tables) for column in other_texts
        ):
            other_fingerprints = other_hashes.fingerprints()
            columns += [
                other_fingerprints,
                list(map(likeness, fingerprints, other_fingerprints)),
            ]
            columns.append(hashes.extension(start, other_hashes, start))
            columns.append(
                hashes.extension(
                    hashes.lengths, other_hashes, other_hashes.lengths, backward=True
                )
            )
        return columns

    added_fields = ["n_chars long, fingerprint string"] + [
        f"`{name}_fingerprint` string, `near_{name}` double, "
        f"`{name}_prefix` long, `{name}_suffix` long"
        for name in against
    ]
    texts = (col(name).cast("string") for name in ("text", *against))
    return map_slices(
        df.select(*keep_columns, *texts),
        fingerprint_batch,
        _build_output_schema(df, keep_columns, ", ".join(added_fields)),
    )


def compare_spans(
    df: DataFrame, keep_columns: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Compare any number of spans of ``text`` and ``other``, hashing each text only once.

    ``spans`` is an array of ``(start, other_start, length)`` in zero-based code points. The result
    has ``keep_columns`` and two arrays: whether the two spans are ``equal``, and the longest common
    ``extension`` from the two starts. A span that is out of bounds or has a null field never matches,
    and an out-of-bounds or null start has an extension of 0. Null texts and arrays are treated as empty.
    """
    power_tables = build_power_tables()

    def compare_batch(batch: pa.RecordBatch) -> Columns:
        *passthrough, text, other, spans = batch.columns
        offsets = lengths_to_offsets(spans.value_lengths().fill_null(0).to_numpy())
        *starts, length = (
            field.fill_null(-1).to_numpy() for field in spans.flatten().flatten()
        )
        left, right = (
            PrefixHashes(column, power_tables).of(owners(offsets))
            for column in (text, other)
        )
        remaining = np.minimum(left.lengths - starts[0], right.lengths - starts[1])
        is_valid_start = (np.minimum(*starts) >= 0) & (remaining >= 0)
        is_valid_span = is_valid_start & (length >= 0) & (length <= remaining)
        left_start = starts[0] * is_valid_start
        right_start = starts[1] * is_valid_start
        equal = is_valid_span & (
            left.span(left_start, length * is_valid_span)
            == right.span(right_start, length * is_valid_span)
        )
        extension = left.extension(left_start, right, right_start) * is_valid_start
        return (
            *passthrough,
            to_list_array(equal, offsets),
            to_list_array(extension, offsets),
        )

    span_queries = col("spans").cast(
        "array<struct<start long, other_start long, length long>>"
    )
    schema = _build_output_schema(
        df, keep_columns, "equal array<boolean>, extension array<long>"
    )
    return map_slices(
        df.select(*keep_columns, "text", "other", span_queries), compare_batch, schema
    )


def _build_output_schema(
    df: DataFrame, keep_columns: Sequence[str], added_ddl: str
) -> StructType:
    return StructType(
        [*df.select(*keep_columns).schema, *StructType.fromDDL(added_ddl)]
    )


def _encode_truncated_hashes(hashes: np.ndarray) -> str:
    return (
        hashes.astype("<u8")
        .view(np.uint8)
        .reshape(-1, 8)[:, :TRUNCATED_HASH_BYTES]
        .tobytes()
        .hex()
    )


def _count_inner_spans(
    spans_hex: str, prefix_length: int, suffix_length: int
) -> Counter[int]:
    """Count occurrences of each inner span that overlaps neither the prefix nor the suffix."""
    spans = np.frombuffer(bytes.fromhex(spans_hex), "<u4")
    offsets = lengths_to_offsets(spans & MAX_SPAN_LENGTH)
    return Counter(
        spans[
            (offsets[:-1] >= prefix_length)
            & (offsets[1:] <= offsets[-1] - suffix_length)
        ].tolist()
    )


def _estimate_common_prefix_length(left: str, right: str) -> int:
    width = 2 * TRUNCATED_HASH_BYTES

    def is_mismatch(offset: int) -> bool:
        return left[offset : offset + width] != right[offset : offset + width]

    num_matches = bisect_left(
        range(0, min(len(left), len(right)), width), True, key=is_mismatch
    )
    return int(PREFIX_LENGTHS[num_matches - 1]) if num_matches else 0
