"""Nearest-neighbour search of one vector shard for a block of queries, with early pruning on partial distances.

After a random rotation, the fraction of a squared distance in the first `d` of `D` dimensions follows a beta
distribution with mean `d / D`. A candidate is pruned when its partial distance makes it unlikely to be as close as the
query's current k-th best (Gao and Long, "High-dimensional approximate nearest neighbor search with
reliable and efficient distance comparison operations", 2023). Vectors are stored in column blocks, so each
test needs only one small matrix product (Kuffo et al., "PDX: a data layout for vector similarity search", 2025).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np

from panelmend.llm.arrays import RaggedArray, run_start_mask

BLOCK_DIMENSIONS = 16

# Above this fraction of active pairs, a dense matrix product is cheaper than gathering individual pairs.
_DENSITY_THRESHOLD = 0.05
_ROUNDING_MARGIN = 1e-9
_MAX_VALUES_PER_BATCH = 1 << 21


@lru_cache(maxsize=2)
def random_rotation(n_dimensions: int, seed: int) -> np.ndarray:
    q, r = np.linalg.qr(
        np.random.default_rng(seed).standard_normal((n_dimensions, n_dimensions))
    )
    return q * np.sign(np.diag(r))


@dataclass(frozen=True)
class ColumnBlocks:
    """Rotated vectors indexed by `[block, vector, dimension]`, with their cumulative squared norms per block."""

    values: np.ndarray
    energy: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray, rotation: np.ndarray) -> ColumnBlocks:
        padded = np.pad(
            vectors @ rotation, [(0, 0), (0, -len(rotation) % BLOCK_DIMENSIONS)]
        )
        values = np.ascontiguousarray(
            padded.reshape(len(vectors), -1, BLOCK_DIMENSIONS).swapaxes(0, 1)
        )
        return cls(values, np.einsum("bvd,bvd->bv", values, values).cumsum(axis=0))

    def take(self, indices: np.ndarray) -> ColumnBlocks:
        return ColumnBlocks(
            self.values.take(indices, axis=1), self.energy.take(indices, axis=1)
        )


def compute_pruning_thresholds(n_dimensions: int, sigmas: float) -> np.ndarray:
    """Return each block's partial-distance pruning threshold, as a fraction of the full squared distance."""
    mean = np.arange(BLOCK_DIMENSIONS, n_dimensions, BLOCK_DIMENSIONS) / n_dimensions
    stddev = np.sqrt(mean * (1 - mean) / (n_dimensions / 2 + 1))
    return np.append(np.minimum(mean + sigmas * stddev, 1.0), 1.0)


def prune_candidate_pairs(
    queries: ColumnBlocks,
    candidates: ColumnBlocks,
    active: np.ndarray,
    kth_scores: np.ndarray,
    thresholds: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the unpruned `active` pairs. Queries have unit norm, and `kth_scores` holds their k-th best dot products.

    With the query scaled to the candidates' RMS norm `s`, a candidate `x` scores at least `t` if and only if
    its squared distance is at most `s * s + x . x - 2 * s * t`. This hypothesis is tested after each block.
    """
    squared_norms = candidates.energy[-1]
    scale = np.sqrt(squared_norms.mean()) or 1.0
    products, pairs = np.zeros(active.shape), None
    for block, threshold in enumerate(thresholds):
        query_terms = (
            scale * (queries.energy[block] - threshold) / 2
            + threshold * kth_scores
            - _ROUNDING_MARGIN * scale
        )
        candidate_terms = (candidates.energy[block] - threshold * squared_norms) / (
            2 * scale
        )
        if pairs is None:
            products += queries.values[block] @ candidates.values[block].T
            active = active & (products - candidate_terms >= query_terms[:, None])
            if np.count_nonzero(active) < _DENSITY_THRESHOLD * active.size:
                pairs = np.nonzero(active)
                products = products[pairs]
        else:
            query_idx, candidate_idx = pairs
            products += np.einsum(
                "pd,pd->p",
                queries.values[block][query_idx],
                candidates.values[block][candidate_idx],
            )
            passed = products - candidate_terms[candidate_idx] >= query_terms[query_idx]
            pairs = (query_idx[passed], candidate_idx[passed])
            products = products[passed]
    if pairs is not None:
        return pairs
    if active.shape[1] > k:
        kth_best = np.partition(np.where(active, products, -np.inf), -k, axis=1)[
            :, -k, None
        ]
        active &= products >= kth_best - _ROUNDING_MARGIN * scale
    return np.nonzero(active)


class TopKCandidates:
    """Tracks the top `k` candidates per query, scored on the original vectors. Ties are broken by ascending id."""

    def __init__(
        self, queries: np.ndarray, candidates: np.ndarray, ids: np.ndarray, k: int
    ) -> None:
        self._queries = queries
        self._candidates = candidates
        self._ids = ids
        self.scores = np.full((len(queries), k), -np.inf)
        self.rows = np.full((len(queries), k), -1)

    def offer(self, query_indices: np.ndarray, row_indices: np.ndarray) -> None:
        k = self.rows.shape[1]
        batch_size = _MAX_VALUES_PER_BATCH // self._queries.shape[1] + 1
        for start in range(0, len(row_indices), batch_size):
            query_idx = query_indices[start : start + batch_size]
            row_idx = row_indices[start : start + batch_size]
            scores = (self._queries[query_idx] * self._candidates[row_idx]).sum(axis=1)
            affected = np.unique(query_idx)
            query_idx = np.append(query_idx, np.repeat(affected, k))
            row_idx = np.append(row_idx, self.rows[affected])
            scores = np.append(scores, self.scores[affected])
            order = np.lexsort((self._ids[row_idx], -scores, query_idx))
            top_k = order[
                np.flatnonzero(run_start_mask(query_idx[order]))[:, None] + np.arange(k)
            ]
            self.scores[affected], self.rows[affected] = scores[top_k], row_idx[top_k]


def drop_excess_duplicates(vectors: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Return indices of rows that can rank in a top `k`: among identical vectors, those with the `k + 1` lowest ids."""
    rows = RaggedArray.of_lengths(
        vectors.ravel(), np.full(len(vectors), vectors.shape[1])
    )
    group_ids = rows.to_binary().dictionary_encode().indices.to_numpy()
    order = np.lexsort((ids, group_ids))
    is_group_start = run_start_mask(group_ids[order])
    dense_ranks = np.cumsum(is_group_start | run_start_mask(ids[order]))
    return order[dense_ranks - np.maximum.accumulate(dense_ranks * is_group_start) <= k]
