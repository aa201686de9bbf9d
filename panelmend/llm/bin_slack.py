"""Bin packing by minimum bin slack (Gupta and Ho, 1999), on a histogram of lengths.

The packing plan lists the multisets of lengths that fill a window and the number of windows that use each. Plan size
and running time depend on the window capacity, not on the number of items.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple


class PackingPattern(NamedTuple):
    """Item counts by length for one window, and the number of windows that use this pattern."""

    copies: dict[int, int]
    n_windows: int

    @property
    def fill(self) -> int:
        return sum(length * count for length, count in self.copies.items())


def minimum_slack_patterns(
    histogram: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Return patterns that pack all items. Each starts with the longest remaining item, then minimises the slack."""
    if not all(0 < length <= capacity for length in histogram):
        raise ValueError(f"Lengths must be from 1 to {capacity}.")
    remaining = {
        length: count
        for length, count in sorted(histogram.items(), reverse=True)
        if count
    }
    patterns = []
    while remaining:
        longest = next(iter(remaining))
        item_counts = solve_bounded_subset_sum(
            {**remaining, longest: remaining[longest] - 1}, capacity - longest
        )
        item_counts[longest] = item_counts.get(longest, 0) + 1
        n_windows = min(
            remaining[length] // count for length, count in item_counts.items()
        )
        patterns.append(
            PackingPattern(dict(sorted(item_counts.items(), reverse=True)), n_windows)
        )
        for length, count in item_counts.items():
            remaining[length] -= count * n_windows
            if not remaining[length]:
                del remaining[length]
    return patterns


def solve_bounded_subset_sum(
    available: Mapping[int, int], capacity: int
) -> dict[int, int]:
    """Return the item counts by length that maximise the sum within `capacity`, preferring lengths listed first.

    Uses dynamic programming over a bitset in which bit `s` is set if the sum `s` is reachable. Each count is split into
    chunks of 1, 2, 4 and so on, each applied with a shift and an OR. Backtracking uses the bitset saved before each chunk.
    """
    capacity_mask = (2 << capacity) - 1
    reachable = 1
    history = []
    for length, count in available.items():
        if reachable >> capacity:
            break
        remaining = min(count, capacity // length)
        chunk_size = 1
        while remaining:
            chunk_size = min(chunk_size, remaining)
            history.append((length, chunk_size, reachable))
            reachable |= (reachable << length * chunk_size) & capacity_mask
            remaining = remaining - chunk_size
            chunk_size = 2 * chunk_size

    total = reachable.bit_length() - 1
    item_counts = {}
    for length, chunk_size, prev_reachable in reversed(history):
        if not prev_reachable >> total & 1:
            item_counts[length] = item_counts.get(length, 0) + chunk_size
            total -= length * chunk_size
    return item_counts
