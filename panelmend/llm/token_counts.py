"""Exact token counts for every prefix of every document, computed in one pass over the text.

Truncating a text changes its last tokens, so prefix counts cannot be read from the full encoding, and a longer prefix
may even have fewer tokens. However, the BPE encoding of a prefix is that of a shorter prefix plus one piece that can
follow its last piece, so dynamic programming can compute all counts from left to right. Counts are delta-encoded as
one signed byte per character, and token budget queries read only those deltas.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from panelmend.llm.arrays import RaggedArray
from panelmend.llm.lattice import LATTICE_SYMBOLS, Lattice
from panelmend.llm.piece_encoding import ENCODING_SLICE_BYTES, normalised_text
from panelmend.llm.piece_model import PieceModel, to_code_points, utf8_lengths
from panelmend.llm.tasks import Columns, make_arrow_udf, with_struct_fields
from panelmend.llm.words import deduplicate_segments


def with_prefix_counts(
    docs: DataFrame, model: PieceModel, text: str = "text"
) -> DataFrame:
    """Add `n_tokens`, the total count, and `token_steps`, the deltas used by `prefix_tokens` and `longest_prefix`.

    Counts match a SentencePiece BPE model, excluding BOS and EOS tokens. Null or empty texts have no tokens and no
    deltas, and invalid UTF-8 bytes count as U+FFFD. Texts of any length are counted in full, in one scan without a
    shuffle. Duplicate rows get identical counts.
    """
    if not model.is_bpe:
        raise ValueError("Prefix counts need a BPE model.")
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def count_tokens(texts: pa.Array) -> Columns:
        deltas = token_steps(broadcast_model.value, texts)
        return {
            "n_tokens": [row.sum() for row in deltas],
            "token_steps": deltas.to_binary(),
        }

    count_tokens_udf = make_arrow_udf(
        count_tokens, "n_tokens long, token_steps binary", ENCODING_SLICE_BYTES
    )
    return with_struct_fields(docs, count_tokens_udf(normalised_text(model, text)))


def prefix_tokens(token_deltas: Column, n_chars: Column | int) -> Column:
    """Count the tokens in the first `n_chars` characters, encoded on their own. A null length means the whole text."""

    def count_tokens(deltas: pa.Array, lengths: pa.Array) -> list[int]:
        rows = zip(RaggedArray.of_bytes(deltas, np.int8), lengths.to_pylist())
        return [
            row[: None if length is None else max(length, 0)].sum()
            for row, length in rows
        ]

    return make_arrow_udf(count_tokens, "long")(token_deltas, lit(n_chars).cast("long"))


def longest_prefix(token_deltas: Column, max_tokens: Column | int) -> Column:
    """Return the character length of the longest prefix with at most `max_tokens` tokens, or 0 if none fits.

    A null `max_tokens` means no limit.
    """

    def find_prefix_length(row: np.ndarray, limit: int | None) -> int:
        if limit is None or row.sum() <= limit:
            return len(row)
        return np.flatnonzero(row.cumsum() <= limit).max(initial=-1) + 1

    def find_prefix_lengths(deltas: pa.Array, limits: pa.Array) -> list[int]:
        return list(
            map(
                find_prefix_length,
                RaggedArray.of_bytes(deltas, np.int8),
                limits.to_pylist(),
            )
        )

    return make_arrow_udf(find_prefix_lengths, "long")(
        token_deltas, lit(max_tokens).cast("long")
    )


def token_steps(model: PieceModel, column: pa.Array) -> RaggedArray:
    """Return the token count delta for each character of each normalised text.

    Counts are additive across boundaries that no piece spans, so texts are split there and each distinct segment is
    processed only once.
    """
    texts = RaggedArray.of_bytes(column)
    segments, segment_ids = deduplicate_segments(texts, model.cut_before(texts.values))
    deltas = (
        _compute_token_deltas(model, to_code_points(segments))
        .take(segment_ids.values)
        .joined(segment_ids.offsets)
    )
    if model.adds_space:
        # The dummy prefix space is not part of the text, so add its delta to the first real character.
        space_positions = deltas.offsets[:-1][deltas.lengths > 0]
        values = np.delete(deltas.values, space_positions)
        values[space_positions - np.arange(len(space_positions))] += deltas.values[
            space_positions
        ]
        deltas = RaggedArray.of_lengths(values, np.maximum(deltas.lengths - 1, 0))
    return deltas


def _compute_token_deltas(model: PieceModel, segments: RaggedArray) -> RaggedArray:
    symbols = model.symbols(segments.values)
    positions = np.arange(len(symbols)) + segments.owners + 1
    delimited_symbols = np.full(len(symbols) + len(segments) + 1, model.unknown)
    delimited_symbols[positions] = symbols
    deltas = np.diff(_counts_since_unknown(model, delimited_symbols))[positions]
    is_unknown = symbols == model.unknown
    deltas[is_unknown] = utf8_lengths(segments.values[is_unknown])
    return RaggedArray(pa.array(deltas).cast(pa.int8()).to_numpy(), segments.offsets)


def _counts_since_unknown(model: PieceModel, symbols: np.ndarray) -> np.ndarray:
    """Count the tokens since the last unknown symbol for every prefix. The first and last symbols must be unknown.

    The table is filled one window at a time. Only the counts of pieces that cover a window boundary are carried over,
    so memory stays bounded even for millions of characters without a split point.
    """
    counts = np.zeros(len(symbols) + 1, np.int32)
    boundary_scores = 0.0
    for start in range(0, len(symbols) - 1, LATTICE_SYMBOLS):
        end = min(start + LATTICE_SYMBOLS, len(symbols) - 1)
        offset = max(start - model.longest + 1, 0)
        restarts = (
            start + 1 + np.flatnonzero(symbols[start + 1 : end + 1] == model.unknown)
        )
        entries = np.append(start, restarts) - offset
        exits = np.append(restarts - 1, end) - offset
        lattice = Lattice(model, symbols[offset : end + model.longest], entries, exits)
        source_nodes = np.append(
            lattice.covering(start - offset), lattice.single(restarts - offset)
        )
        scores = lattice.forward(
            source_nodes, np.append(boundary_scores, np.zeros(len(restarts)))
        )
        reachable = np.flatnonzero(scores > -np.inf)
        counts[lattice.ends[reachable] + offset] = -scores[reachable]
        boundary_scores = scores[lattice.covering(end - offset)]
    return counts
