"""Word n-gram shingling, and pairwise intersection sizes computed by sparse matrix multiplication."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from panelmend.llm.arrays import (
    RaggedArray,
    splitmix64_mix,
    concat_ranges,
    run_start_mask,
    iter_slices_by_size,
)
from panelmend.llm.words import WordSpans

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Dense multiplication is cheaper for columns that contribute to more than this fraction of the output cells.
_DENSITY_THRESHOLD = 1 / 256
_MAX_DENSE_CELLS_PER_BATCH = 1 << 21
_MAX_PAIRS_PER_BATCH = 1 << 21


def build_shingle_sets(
    column: pa.Array | pa.ChunkedArray, ngram_size: int
) -> RaggedArray:
    """Return each text's distinct word n-grams as sorted 64-bit hashes, after lowercasing ASCII letters.

    A text with fewer than `ngram_size` words yields one shingle of all its words. A text with no words yields none.
    """
    texts = RaggedArray.of_bytes(column)
    words = WordSpans(
        RaggedArray(
            np.frombuffer(texts.values.tobytes().lower(), np.uint8), texts.offsets
        )
    ).hashes()
    words_remaining = np.repeat(words.offsets[1:], words.lengths) - np.arange(
        len(words.values)
    )
    hashes = words.values.copy()
    for shift in range(1, ngram_size):
        hashes ^= hashes >> np.uint64(29)
        hashes *= _HASH_MULTIPLIER
        hashes[:-shift] += words.values[shift:] * (words_remaining[:-shift] > shift)
    is_shingle_start = words_remaining >= ngram_size
    is_shingle_start[words.offsets[:-1][words.lengths > 0]] = True

    sets = RaggedArray(splitmix64_mix(hashes), words.offsets).where(is_shingle_start)
    for shingles in sets:
        shingles.sort()
    is_first_occurrence = run_start_mask(sets.values)
    is_first_occurrence[sets.offsets[:-1][sets.lengths > 0]] = True
    return sets.where(is_first_occurrence)


def count_overlaps(sets: RaggedArray, n_left: int, right_start: int) -> np.ndarray:
    """Return the matrix of intersection sizes between the first `n_left` sets and the sets from `right_start` on.

    Multiplies the left incidence matrix by the transpose of the right one. Columns that occur in only one set are
    skipped, so the diagonal is not meaningful when sets are compared with themselves.
    """
    order = np.argsort(sets.values, kind="stable")
    columns = RaggedArray(
        sets.owners[order],
        np.append(np.flatnonzero(run_start_mask(sets.values[order])), len(order)),
    )
    left_nnz = columns.count(columns.values < n_left)
    right_nnz = columns.count(columns.values >= right_start)
    n_pairs = left_nnz * right_nnz * (columns.lengths > 1)
    overlaps = np.zeros((n_left, len(sets) - right_start), np.int64)
    is_dense = n_pairs > _DENSITY_THRESHOLD * overlaps.size

    sparse_cols = np.flatnonzero((n_pairs > 0) & ~is_dense)
    for batch in (
        sparse_cols[part]
        for part in iter_slices_by_size(n_pairs[sparse_cols], _MAX_PAIRS_PER_BATCH)
    ):
        fanout = np.repeat(right_nnz[batch], left_nnz[batch])
        left = np.repeat(
            columns.values[concat_ranges(columns.offsets[batch], left_nnz[batch])],
            fanout,
        )
        right = columns.values[
            concat_ranges(
                np.repeat(columns.offsets[batch + 1], left_nnz[batch]) - fanout, fanout
            )
        ]
        np.add.at(overlaps.ravel(), left * overlaps.shape[1] + right - right_start, 1)

    dense_cols = np.flatnonzero(is_dense)
    for batch in np.array_split(
        dense_cols, len(dense_cols) * len(sets) // _MAX_DENSE_CELLS_PER_BATCH + 1
    ):
        members = columns.take(batch)
        block = np.zeros((len(batch), len(sets)), np.float32)
        block[members.owners, members.values] = 1
        overlaps += (block[:, :n_left].T @ block[:, right_start:]).astype(np.int64)
    return overlaps
