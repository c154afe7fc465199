"""Banded alignment of two integer sequences, using only insertions and deletions."""

from __future__ import annotations

from collections import defaultdict

import numpy as np

STRIPE_ROWS = 512
FIRST_BAND = 32


def has_alignment(left: np.ndarray, right: np.ndarray, min_matches: int) -> bool:
    """Return whether the longest common subsequence (LCS) has at least ``min_matches`` elements.

    The threshold bounds the number of unmatched elements, which confines the alignment to a band
    around the diagonal, so the result is exact. Narrower bands usually suffice and are tried first.
    """
    shorter, longer = sorted((left, right), key=len)
    max_band = len(shorter) - min_matches
    if max_band < 0:
        return False
    band = min(FIRST_BAND, max_band)
    while _banded_lcs_length(shorter, longer, band) < min_matches:
        if band == max_band:
            return False
        band = min(8 * band, max_band)
    return True


def _banded_lcs_length(shorter: np.ndarray, longer: np.ndarray, band: int) -> int:
    """Return the length of a common subsequence at least as long as any within the band.

    Each dynamic programming row is a bit vector whose zero bits mark where the LCS length increases
    (Hyyrö, 2004). It covers only the columns that the band reaches in the current stripe of rows.
    """
    prefix_matches = row = prev_start = prev_end = 0
    for row_offset in range(0, len(shorter), STRIPE_ROWS):
        stripe = shorter[row_offset : row_offset + STRIPE_ROWS]
        start = max(row_offset - band, 0)
        end = min(
            row_offset + len(stripe) + len(longer) - len(shorter) + band, len(longer)
        )
        shift = start - prev_start
        prefix_matches += shift - (row & ((1 << shift) - 1)).bit_count()
        window_mask = (1 << (end - start)) - 1
        row = row >> shift | window_mask >> (prev_end - start) << (prev_end - start)
        prev_start, prev_end = start, end

        match_masks, alphabet = defaultdict(int), set(symbols := stripe.tolist())
        for column, symbol in enumerate(longer[start:end].tolist()):
            if symbol in alphabet:
                match_masks[symbol] |= 1 << column
        for symbol in symbols:
            match_bits = row & match_masks[symbol]
            row = ((row + match_bits) | (row - match_bits)) & window_mask
    return prefix_matches + prev_end - prev_start - row.bit_count()
