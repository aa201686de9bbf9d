"""Suffix arrays, longest-common-prefix (LCP) intervals and maximal repeats for integer sequences."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from panelmend.llm.arrays import lengths_to_offsets, run_start_mask


@dataclass(frozen=True)
class Repeats:
    """Maximal repeats: substrings that occur at least twice and lose an occurrence if extended in either direction."""

    starts: np.ndarray
    """The start position of one occurrence of each repeat."""

    lengths: np.ndarray

    span_lengths: np.ndarray
    """For each position, the length of a repeat that starts there, or 0. These spans cover every occurrence."""

    def covered(self, min_length: int) -> np.ndarray:
        """Return a mask of the positions covered by any occurrence of a repeat of at least `min_length` symbols."""
        positions = np.arange(len(self.span_lengths))
        ends = np.where(
            self.span_lengths >= min_length, positions + self.span_lengths, 0
        )
        return np.maximum.accumulate(ends) > positions


def find_maximal_repeats(symbols: np.ndarray, min_length: int) -> Repeats:
    """Find the maximal repeats of at least `min_length` symbols. Symbols must be non-negative.

    Each LCP interval is a right-maximal repeat. It is also left-maximal if its suffixes are not all preceded by the
    same symbol (Abouelhoda et al., "Replacing suffix trees with enhanced suffix arrays", 2004).
    """
    suffix_array = build_suffix_array(symbols)
    lcp = build_lcp_array(symbols, suffix_array)
    rows = np.flatnonzero(lcp >= min_length)
    interval_ids, first_rows, last_rows, lengths = _find_lcp_intervals(rows, lcp[rows])
    cumulative_changes = lengths_to_offsets(
        _preceding_symbol_differs(symbols, suffix_array)
    )
    is_maximal = cumulative_changes[last_rows + 1] > cumulative_changes[first_rows + 1]

    rows = rows[is_maximal[interval_ids]]
    span_lengths = np.zeros(len(symbols), np.int64)
    np.maximum.at(span_lengths, suffix_array[rows], lcp[rows])
    np.maximum.at(span_lengths, suffix_array[rows - 1], lcp[rows])
    return Repeats(
        suffix_array[first_rows[is_maximal]], lengths[is_maximal], span_lengths
    )


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only the suffixes that are still tied."""
    size = len(symbols)
    suffix_array = np.arange(size)
    tied = np.arange(size)
    rank = np.zeros(size + 1, np.int64)
    keys, prefix_length = symbols, 1
    while len(tied):
        key_order = np.argsort(keys)
        suffixes = suffix_array[tied][key_order]
        is_first = run_start_mask(keys[key_order])
        suffix_array[tied] = suffixes
        rank[suffixes] = np.maximum.accumulate(tied * is_first) + 1
        still_tied = np.flatnonzero(~(is_first & np.append(is_first[1:], True)))
        tied = tied[still_tied]
        suffixes = suffixes[still_tied]
        keys = rank[suffixes] * (size + 1) + rank.take(
            suffixes + prefix_length, mode="clip"
        )
        prefix_length *= 2
    return suffix_array


def build_lcp_array(symbols: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return the LCP length of each suffix and its predecessor in `suffix_array`.

    Only adjacent suffixes preceded by different symbols are compared. Every other value is one less than the value at
    the previous text position (Kärkkäinen et al., "Permuted longest-common-prefix array", 2009).
    """
    rows = np.flatnonzero(
        _preceding_symbol_differs(symbols, suffix_array)
        & ~run_start_mask(symbols[suffix_array])
    )
    match_ends = np.arange(len(symbols))
    match_ends[suffix_array[rows]] += (
        _common_prefix_lengths(
            np.append(symbols, -1), suffix_array[rows - 1] + 1, suffix_array[rows] + 1
        )
        + 1
    )
    return np.maximum.accumulate(match_ends)[suffix_array] - suffix_array


def _preceding_symbol_differs(
    symbols: np.ndarray, suffix_array: np.ndarray
) -> np.ndarray:
    return run_start_mask(np.append(-1, symbols)[suffix_array])


def _common_prefix_lengths(
    symbols: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the common prefix length for each pair of positions, comparing blocks that double in size.

    `symbols` must end with a unique sentinel.
    """
    lengths, width = np.zeros(len(left), np.int64), 2
    matching = np.flatnonzero(symbols[left] == symbols[right])
    while len(matching):
        offsets = lengths[matching, None] + np.arange(width)
        left_block, right_block = (
            symbols.take(side[matching, None] + offsets, mode="clip")
            for side in (left, right)
        )
        mismatches = left_block != right_block
        has_mismatch = mismatches.any(axis=1)
        lengths[matching] += np.where(has_mismatch, mismatches.argmax(axis=1), width)
        matching, width = matching[~has_mismatch], 2 * width
    return lengths


def _find_lcp_intervals(
    rows: np.ndarray, lcp_values: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the interval id of each LCP value, and each interval's first row, last row and prefix length."""
    interval_ids = []
    first_rows = []
    last_rows = []
    lengths = []
    stack: list[int] = []

    def close_intervals_above(length: int, last_row: int) -> int:
        first_row = last_row
        while stack and lengths[stack[-1]] > length:
            interval_id = stack.pop()
            last_rows[interval_id], first_row = last_row, first_rows[interval_id]
        return first_row

    previous_row = 0
    for row, length in zip(rows.tolist(), lcp_values.tolist()):
        if row > previous_row + 1:
            close_intervals_above(0, previous_row)
        first_row = close_intervals_above(length, row - 1)
        if not stack or lengths[stack[-1]] < length:
            stack.append(len(first_rows))
            first_rows.append(first_row)
            last_rows.append(row)
            lengths.append(length)
        interval_ids.append(stack[-1])
        previous_row = row
    close_intervals_above(0, previous_row)
    return tuple(
        np.array(column, np.int64)
        for column in (interval_ids, first_rows, last_rows, lengths)
    )
