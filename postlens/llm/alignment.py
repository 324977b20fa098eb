"""Banded alignment of two numeric sequences."""

from math import ceil

import numpy as np

_ROWS_AT_ONCE = 512


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    length = min(len(left), len(right))
    mismatches = np.flatnonzero(left[:length] != right[:length])
    return int(mismatches[0]) if len(mismatches) else length


def _banded_lcs_length(
    rows: np.ndarray, columns: np.ndarray, lower_band: int, upper_band: int
) -> int:
    """Return the longest common subsequence (LCS) length in a diagonal band, using bit vectors (Hyyrö, 2004).

    ``state`` has one bit per column in the current band, cleared where the LCS length increases. Rows are processed in
    blocks. Once the band moves past a column, its contribution is final.
    """
    matches = state = low = high = 0
    for block_start in range(0, len(rows), _ROWS_AT_ONCE):
        block = rows[block_start : block_start + _ROWS_AT_ONCE]
        new_low = min(max(block_start - lower_band, 0), high)
        new_high = min(block_start + len(block) + upper_band, len(columns))
        matches += new_low - low - (state & ((1 << new_low - low) - 1)).bit_count()
        state = state >> new_low - low | ((1 << new_high - high) - 1) << high - new_low
        low, high = new_low, new_high
        band_mask = (1 << high - low) - 1
        match_masks = dict.fromkeys(block.tolist(), 0)
        match_positions = np.flatnonzero(np.isin(columns[low:high], block))
        for position, symbol in zip(
            match_positions.tolist(), columns[low + match_positions].tolist()
        ):
            match_masks[symbol] |= 1 << position
        for symbol in block.tolist():
            matched_bits = state & match_masks[symbol]
            state = ((state + matched_bits) | (state - matched_bits)) & band_mask
    return matches + high - low - state.bit_count()


def alignment_similarity(
    left: np.ndarray, right: np.ndarray, threshold: float
) -> float | None:
    """Return the alignment similarity of two non-empty sequences, or None if it is below ``threshold``.

    The similarity is matches divided by alignment length for the best alignment, i.e. the Jaccard similarity counting
    only order-preserving matches. Any alignment that meets the threshold has few enough gaps to stay within a narrow
    band, so the result is exact.
    """
    total_length = len(left) + len(right)
    min_matches = ceil(total_length * threshold / (1 + threshold) - 1e-9)
    lower_band = len(left) - min_matches
    upper_band = len(right) - min_matches
    if min(lower_band, upper_band) < 0:
        return None
    n_prefix = _common_prefix_length(left, right)
    left = left[n_prefix:][::-1]
    right = right[n_prefix:][::-1]
    n_suffix = _common_prefix_length(left, right)
    matches = (
        n_prefix
        + n_suffix
        + _banded_lcs_length(left[n_suffix:], right[n_suffix:], lower_band, upper_band)
    )
    return matches / (total_length - matches) if matches >= min_matches else None
