"""Multikey quicksort (Bentley and Sedgewick, 1997) for byte strings, comparing eight bytes at a time."""

from __future__ import annotations

import numpy as np

from panelmend.llm.arrays import lengths_to_offsets, concat_ranges

_TOKEN_BYTES = 8


def sort_strings(
    strings: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort indices and longest common prefix (LCP) array for the rows of a zero-padded byte matrix."""
    n_rows, width = strings.shape
    tokens = np.zeros((n_rows, -(-width // _TOKEN_BYTES) + 1), ">u8")
    tokens.view(np.uint8)[:, :width] = strings
    # Break ties by length, so a string sorts before the same string with trailing zero bytes.
    tokens[:, -1] = lengths
    order = multikey_quicksort(tokens.astype(np.uint64))

    strings, lengths = strings[order], lengths[order]
    mismatches = np.ones((n_rows, width + 1), bool)
    np.not_equal(strings[1:], strings[:-1], out=mismatches[1:, :width])
    return order, np.minimum(
        mismatches.argmax(axis=1), np.minimum(lengths, np.roll(lengths, 1))
    )


def multikey_quicksort(tokens: np.ndarray) -> np.ndarray:
    """Return the indices that sort the rows of a matrix lexicographically.

    Each partition is split three ways around a random pivot in one column. Only rows equal to the pivot advance to the
    next column, so a long common prefix is read once. All unsorted partitions are split in the same pass.
    """
    n_rows, width = tokens.shape
    flat_tokens = tokens.ravel()
    order = np.arange(n_rows)
    rng = np.random.default_rng(0)
    starts = np.array([0])
    sizes = np.array([n_rows])
    depths = np.array([0])
    while len(active := np.flatnonzero((sizes > 1) & (depths < width))):
        starts = starts[active]
        sizes = sizes[active]
        depths = depths[active]
        positions = concat_ranges(starts, sizes)
        rows = order[positions]
        keys = flat_tokens[rows * width + np.repeat(depths, sizes)]
        pivots = np.repeat(
            keys[lengths_to_offsets(sizes)[:-1] + rng.integers(sizes)], sizes
        )
        bucket_ids = (
            np.repeat(np.arange(0, 3 * len(sizes), 3), sizes)
            + (keys >= pivots)
            + (keys > pivots)
        )
        order[positions] = np.sort(bucket_ids << 32 | rows) & 0xFFFFFFFF
        bucket_sizes = np.bincount(bucket_ids, minlength=3 * len(sizes)).reshape(-1, 3)
        starts = (starts[:, None] + bucket_sizes.cumsum(axis=1) - bucket_sizes).ravel()
        sizes = bucket_sizes.ravel()
        depths = (depths[:, None] + [0, 1, 0]).ravel()
    return order
