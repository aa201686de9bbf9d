"""Viterbi decoding over the pieces that match a text, vectorised across many independent text spans."""

from __future__ import annotations

from itertools import pairwise

import numpy as np

from panelmend.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    iter_slices_by_size,
)
from panelmend.llm.piece_model import PieceModel

# Batch sizes: symbols per lattice built by callers, and transitions scored at a time.
LATTICE_SYMBOLS = 1 << 17
_MAX_TRANSITIONS_PER_BATCH = 1 << 19


class Lattice:
    """A graph of all piece matches and the allowed transitions between adjacent matches.

    A span runs from the matches covering its entry position to those covering its exit position. Spans must not
    overlap. They are processed in lockstep, one symbol at a time, so the longest determines the number of NumPy calls.
    """

    def __init__(
        self,
        model: PieceModel,
        symbols: np.ndarray,
        entries: np.ndarray,
        exits: np.ndarray,
    ) -> None:
        self.starts, self.ends, self.pieces = model.matches(symbols)
        self._longest = model.longest
        end_counts = np.bincount(self.ends, minlength=len(symbols) + 1)
        self._first_ending = lengths_to_offsets(end_counts)

        lengths = exits - entries
        timestep_at = np.zeros(len(symbols), np.min_scalar_type(lengths.max(initial=0)))
        timestep_at[concat_ranges(entries + 1, lengths)] = concat_ranges(
            np.ones_like(entries), lengths
        )
        timesteps = timestep_at[self.starts]
        targets = np.argsort(timesteps, kind="stable")[
            np.count_nonzero(timesteps == 0) :
        ]
        fan_in = end_counts[self.starts[targets]]

        transitions = [(targets[:0], targets[:0], np.empty(0))]
        for batch in iter_slices_by_size(fan_in, _MAX_TRANSITIONS_PER_BATCH):
            source = concat_ranges(
                self._first_ending[self.starts[targets[batch]]], fan_in[batch]
            )
            target = np.repeat(targets[batch], fan_in[batch])
            scores = model.worth(self.pieces[source], self.pieces[target])
            allowed = np.flatnonzero(scores > -np.inf)
            transitions.append((source[allowed], target[allowed], scores[allowed]))
        self._source, self._target, self._worth = map(np.concatenate, zip(*transitions))
        self._turn_bounds = [
            *np.flatnonzero(run_start_mask(timesteps[self._target])).tolist(),
            len(self._target),
        ]

    def covering(self, position: int) -> np.ndarray:
        """Return the matches that cover a position. Their order depends only on the nearby text."""
        start, stop = self._first_ending.take(
            [position + 1, position + self._longest + 1], mode="clip"
        )
        return start + np.flatnonzero(self.starts[start:stop] <= position)

    def single(self, positions: np.ndarray) -> np.ndarray:
        """Return the single-symbol match at each position."""
        return self._first_ending[positions + 1]

    def forward(
        self, start_matches: np.ndarray, initial_scores: np.ndarray | float = 0.0
    ) -> np.ndarray:
        """Return the best path score from `start_matches` to every match, or -inf for unreachable matches."""
        scores = np.full(len(self.pieces), -np.inf)
        scores[start_matches] = initial_scores
        for start, stop in pairwise(self._turn_bounds):
            np.maximum.at(
                scores,
                self._target[start:stop],
                scores[self._source[start:stop]] + self._worth[start:stop],
            )
        return scores

    def best_paths(
        self, start_matches: np.ndarray, end_matches: np.ndarray
    ) -> np.ndarray:
        """Return the matches on each span's best path in text order, excluding its start and including its end."""
        scores = self.forward(start_matches)
        best_transitions = np.flatnonzero(
            scores[self._source] + self._worth == scores[self._target]
        )
        backpointers = np.full(len(self.pieces), -1)
        backpointers[self._target[best_transitions]] = self._source[best_transitions]
        on_path = np.zeros(len(self.pieces), bool)
        frontier = end_matches
        while len(frontier := frontier[backpointers[frontier] >= 0]):
            on_path[frontier] = True
            frontier = backpointers[frontier]
        return np.flatnonzero(on_path)
