"""Matrix operations over the max-plus semiring, where a product gives the best path scores across two stages."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np


def product(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the associative max-plus product: entry `(i, k)` is the maximum of `left[i, j] + right[j, k]` over `j`."""
    return (left[:, :, None] + right[None, :, :]).max(axis=1)


def find_best_state_path(matrices: Sequence[np.ndarray]) -> list[int]:
    """Return the state at each stage boundary along a highest-scoring path that starts and ends in state 0.

    The up-sweep builds a tree by multiplying adjacent matrices pairwise. The down-sweep then recovers each node's
    midpoint state from its start and end states.
    """
    levels = [list(matrices)]
    while len(level := levels[-1]) > 1:
        products = [
            product(left, right) for left, right in zip(level[::2], level[1::2])
        ]
        levels.append(products + level[2 * len(products) :])
    states = [0, 0]
    for level in reversed(levels[:-1]):
        refined_states = [0]
        for node, (start, end) in enumerate(zip(states, states[1:])):
            if 2 * node + 1 < len(level):
                refined_states.append(
                    int(np.argmax(level[2 * node][start] + level[2 * node + 1][:, end]))
                )
            refined_states.append(end)
        states = refined_states
    return states
