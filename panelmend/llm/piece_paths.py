"""Executor-side SentencePiece encoding, for whole texts and for chunks of oversized texts.

The state at a chunk boundary is the piece that covers the boundary character. A chunk's transfer matrix holds the
best path score from each entry state to each exit state.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from panelmend.llm import max_plus
from panelmend.llm.arrays import (
    RaggedArray,
    lengths_to_offsets,
    row_sizes,
    iter_slices_by_size,
)
from panelmend.llm.lattice import LATTICE_SYMBOLS, Lattice
from panelmend.llm.piece_model import PieceModel, to_code_points, utf8_lengths
from panelmend.llm.words import deduplicate_segments, is_continuation

# Pads both ends of each text in a lattice. It is outside Unicode, so it maps to the unknown symbol and emits no bytes.
_BOUNDARY_SENTINEL = 0x110000


class Chunk(NamedTuple):
    """Text between two boundary characters, with enough overlap to include every piece that covers them."""

    text: str

    entry: int
    """Index of the entry boundary character in `text`, or -1 if the chunk has no left context."""

    exit: int
    """Index of the exit boundary character in `text`, or `len(text)` if the chunk has no right context."""


def encode_texts(model: PieceModel, texts: RaggedArray) -> RaggedArray:
    """Encode normalised texts by splitting at positions that no piece spans and encoding each distinct segment once."""
    segments, segment_indices = deduplicate_segments(
        texts, model.cut_before(texts.values)
    )
    segments, parts = segments.to_binary(), []
    for batch_slice in iter_slices_by_size(row_sizes(segments) + 2, LATTICE_SYMBOLS):
        batch = _LatticeBatch(model, segments[batch_slice])
        parts.append(
            batch.ids(*map(batch.lattice.single, (batch.entries, batch.exits)))
        )
    return (
        RaggedArray.concatenate(parts, np.int32)
        .take(segment_indices.values)
        .joined(segment_indices.offsets)
    )


def split_into_chunks(
    model: PieceModel, text: str, chunk_chars: int
) -> Iterator[Chunk]:
    """Yield chunks with boundaries every `chunk_chars` characters, which must be at least the maximum piece length."""
    boundaries = [-1, *range(chunk_chars, len(text), chunk_chars), len(text)]
    for entry, end in zip(boundaries, boundaries[1:]):
        start = max(entry - model.longest + 1, 0)
        yield Chunk(text[start : end + model.longest], entry - start, end - start)


def compute_transfer_matrices(
    model: PieceModel, chunks: Sequence[Chunk]
) -> list[np.ndarray]:
    """Compute each chunk's transfer matrix. The middle is skipped because it adds the same score to every path."""
    heads, _, tails = zip(*[_split_head_middle_tail(model, chunk) for chunk in chunks])
    distinct_chunks = list(dict.fromkeys(heads + tails))
    matrices = (
        matrix
        for _, batch in _iter_lattice_batches(model, distinct_chunks)
        for matrix in batch.matrices()
    )
    matrix_by_chunk = dict(zip(distinct_chunks, matrices))
    return [
        (
            max_plus.product(matrix_by_chunk[head], matrix_by_chunk[tail])
            if tail.text
            else matrix_by_chunk[head]
        )
        for head, tail in zip(heads, tails)
    ]


def backtrace(
    model: PieceModel, chunks: Sequence[Chunk], states: Sequence[tuple[int, int]]
) -> list[np.ndarray]:
    """Return each chunk's piece ids from its entry state (exclusive) to its exit state (inclusive)."""
    heads, middles, tails = zip(
        *[_split_head_middle_tail(model, chunk) for chunk in chunks]
    )
    state_pairs = [
        (entry_state, 0 if tail.text else exit_state)
        for tail, (entry_state, exit_state) in zip(tails, states)
    ]
    state_pairs += [
        (0, exit_state if tail.text else 0)
        for tail, (_, exit_state) in zip(tails, states)
    ]
    head_tail_ids = [
        ids
        for batch_slice, batch in _iter_lattice_batches(model, heads + tails)
        for ids in batch.between(state_pairs[batch_slice])
    ]
    middle_ids = encode_texts(
        model, RaggedArray.of_bytes(pa.array(middles, pa.large_string()))
    )
    return [
        np.concatenate(parts)
        for parts in zip(head_tail_ids, middle_ids, head_tail_ids[len(chunks) :])
    ]


def _split_head_middle_tail(
    model: PieceModel, chunk: Chunk
) -> tuple[Chunk, str, Chunk]:
    """Split at the first and last positions that no piece spans. If there are none, the head is the whole chunk."""
    data = np.frombuffer(chunk.text.encode(), np.uint8)
    split_points = np.flatnonzero(model.cut_before(data)[~is_continuation(data)])
    split_points = split_points[
        (split_points > chunk.entry) & (split_points <= chunk.exit)
    ]
    if not len(split_points):
        return chunk, "", Chunk("", -1, 0)
    first = int(split_points[0])
    last = int(split_points[-1])
    text = chunk.text
    return (
        Chunk(text[:first], chunk.entry, first),
        text[first:last],
        Chunk(text[last:], -1, chunk.exit - last),
    )


def _iter_lattice_batches(
    model: PieceModel, chunks: Sequence[Chunk]
) -> Iterator[tuple[slice, _LatticeBatch]]:
    for batch_slice in iter_slices_by_size(
        np.array([len(chunk.text) + 2 for chunk in chunks]), LATTICE_SYMBOLS
    ):
        texts, entries, exits = zip(*chunks[batch_slice])
        yield batch_slice, _LatticeBatch(
            model,
            pa.array(texts, pa.large_string()),
            np.array(entries),
            np.array(exits),
        )


class _LatticeBatch:
    """Texts concatenated into one lattice. Each text's entry and exit default to its boundary sentinels."""

    def __init__(
        self,
        model: PieceModel,
        texts: pa.Array,
        entries: np.ndarray | int = -1,
        exits: np.ndarray | None = None,
    ) -> None:
        code_points = to_code_points(RaggedArray.of_bytes(texts))
        self._model = model
        self._offsets = lengths_to_offsets(code_points.lengths + 2)
        self._points = np.full(self._offsets[-1], _BOUNDARY_SENTINEL, "<i4")
        self._points[
            np.arange(len(code_points.values)) + 2 * code_points.owners + 1
        ] = code_points.values
        self.entries = self._offsets[:-1] + 1 + entries
        self.exits = (
            self._offsets[:-1] + 1 + (code_points.lengths if exits is None else exits)
        )
        self.lattice = Lattice(
            model, model.symbols(self._points), self.entries, self.exits
        )

    def matrices(self) -> list[np.ndarray]:
        """Compute each text's transfer matrix. Each forward pass fills the same row of every matrix."""
        sources, targets = (
            [self.lattice.covering(pos) for pos in positions]
            for positions in (self.entries, self.exits)
        )
        matrices = [
            np.empty((len(rows), len(columns)))
            for rows, columns in zip(sources, targets)
        ]
        for state in range(max(map(len, sources))):
            best_scores = self.lattice.forward(
                np.concatenate([rows[state : state + 1] for rows in sources])
            )
            for matrix, columns in zip(matrices, targets):
                matrix[state : state + 1] = best_scores[columns]
        return matrices

    def between(self, states: Sequence[tuple[int, int]]) -> RaggedArray:
        """Return each text's piece ids between the given entry and exit states."""
        sources = [
            self.lattice.covering(pos)[entry_state]
            for pos, (entry_state, _) in zip(self.entries, states)
        ]
        targets = [
            self.lattice.covering(pos)[exit_state]
            for pos, (_, exit_state) in zip(self.exits, states)
        ]
        return self.ids(np.array(sources), np.array(targets))

    def ids(self, sources: np.ndarray, targets: np.ndarray) -> RaggedArray:
        """Return each text's piece ids from its source to its target match, with byte fallback for unknown characters."""
        path = self.lattice.best_paths(sources, targets)
        path = path[self._points[self.lattice.starts[path]] != _BOUNDARY_SENTINEL]
        starts = self.lattice.starts[path]
        pieces = self.lattice.pieces[path].astype(np.int32)
        is_unknown = pieces == self._model.unknown
        unknown_code_points = self._points[starts[is_unknown]]
        n_ids = np.ones(len(path), np.int64)
        n_ids[is_unknown] = utf8_lengths(unknown_code_points)
        ids = np.repeat(pieces, n_ids)
        fallback_bytes = np.frombuffer(
            unknown_code_points.tobytes().decode("utf-32-le").encode(), np.uint8
        )
        ids[ids == self._model.unknown] = self._model.byte_ids[fallback_bytes]
        return RaggedArray.of_lengths(ids, n_ids).joined(
            np.searchsorted(starts, self._offsets)
        )
