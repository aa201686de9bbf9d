"""An array-backed SentencePiece model, with vectorised piece matching and transition scoring.

Both model types reduce to a best-path problem. In a unigram model, a transition has the score of its piece. For BPE,
a piece sequence is the encoding of its text if and only if every adjacent pair is the encoding of its own concatenated
text (Berglund and van der Merwe, "Formalizing BPE tokenization", 2023). Such pairs get a transition score of -1 and
all others are disallowed, so the only valid path is the encoding, and its score is the negative of its length.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, make_valid_utf8, replace
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from panelmend.llm.arrays import RaggedArray
from panelmend.llm.words import is_continuation

SPACE_MARK = "▁"

_PieceType = ModelProto.SentencePiece
_UTF8_LIMITS = np.array([0x80, 0x800, 0x10000])


class PieceModel:
    """A lossless BPE or unigram model, which preserves its input and uses byte fallback for unknown characters.

    Pieces are stored with plain spaces. A symbol is the id of a single-character piece, or `unknown`.
    """

    def __init__(self, serialized: bytes) -> None:
        proto = ModelProto.FromString(serialized)
        pieces = [piece.piece.replace(SPACE_MARK, " ") for piece in proto.pieces]
        piece_types = [piece.type for piece in proto.pieces]
        ids = {
            piece: piece_id
            for piece_id, piece in enumerate(pieces)
            if piece_types[piece_id] == _PieceType.NORMAL
        }
        _check_lossless(proto, piece_types, ids)

        self.is_bpe = proto.trainer_spec.model_type == TrainerSpec.BPE
        self.adds_space = proto.normalizer_spec.add_dummy_prefix
        self.size = len(pieces)
        self.unknown = piece_types.index(_PieceType.UNKNOWN)
        self.longest = max(map(len, ids))
        self.byte_ids = np.array(
            [pieces.index(f"<0x{byte:02X}>") for byte in range(256)], np.int32
        )
        self.begins_word = np.array(
            [piece in ids and piece[0] == " " for piece in pieces]
        )
        surfaces = [
            _get_surface_bytes(piece, piece_type, proto)
            for piece, piece_type in zip(pieces, piece_types)
        ]
        self.surfaces = RaggedArray.of_bytes(pa.array(surfaces, pa.binary()))

        self._scores = np.array([piece.score for piece in proto.pieces])
        code_point_to_id = {
            ord(piece): piece_id for piece, piece_id in ids.items() if len(piece) == 1
        }
        self._symbols = np.full(max(code_point_to_id) + 2, self.unknown)
        self._symbols[list(code_point_to_id)] = list(code_point_to_id.values())
        self._may_cut = np.tile(~is_continuation(np.arange(256)), 256)
        self._may_cut[
            [
                left << 8 | right
                for piece in ids
                for left, right in pairwise(piece.encode())
            ]
        ] = False
        self._trie_steps, self._trie_nodes = _build_trie(ids, self.size)
        self._merges = _MergeHistories(ids, self._scores) if self.is_bpe else None

    @staticmethod
    def load(path: str) -> PieceModel:
        """Load a `.model` file. The file only needs to exist on the driver."""
        return _parse_model(Path(path).read_bytes())

    def normalised(self, text: Column) -> Column:
        """Normalise text for the model. Character offsets are preserved, apart from the dummy prefix space."""
        text = replace(make_valid_utf8(text), lit(SPACE_MARK), lit(" "))
        return concat(lit(" "), text) if self.adds_space else text

    def cut_before(self, data: np.ndarray) -> np.ndarray:
        """Flag split points: bytes that no piece joins to the previous byte. Each side can be encoded independently."""
        is_split_point = np.zeros(len(data), bool)
        is_split_point[1:] = self._may_cut[data[:-1].astype(np.uint16) << 8 | data[1:]]
        return is_split_point

    def symbols(self, code_points: np.ndarray) -> np.ndarray:
        return self._symbols.take(code_points, mode="clip")

    def matches(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, end and id of every piece match or unknown symbol, sorted by end and then by length."""
        starts, nodes = np.arange(len(symbols)), symbols
        matches = [(starts, starts + 1, nodes)]
        symbols = np.append(symbols, self.unknown)
        for length in range(2, self.longest + 1):
            edges = self._trie_steps.get_indexer(
                nodes * self.size + symbols[starts + length - 1]
            )
            active = np.flatnonzero(edges >= 0)
            starts = starts[active]
            nodes = self._trie_nodes[edges[active]]
            terminal = np.flatnonzero(nodes < self.size)
            matches.append(
                (starts[terminal], starts[terminal] + length, nodes[terminal])
            )
            if not len(starts):
                break
        starts, ends, piece_ids = map(np.concatenate, zip(*matches))
        order = np.argsort(ends, kind="stable")
        return starts[order], ends[order], piece_ids[order]

    def worth(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the transition score from each left piece to its right piece, or -inf if it is disallowed."""
        if not self.is_bpe:
            return self._scores[right]
        inverse, unique_pairs = pd.factorize(
            left * self.size + right, size_hint=1 << 16
        )
        return np.where(
            self._merges.stay_apart(*np.divmod(unique_pairs, self.size)), -1.0, -np.inf
        )[inverse]


def to_code_points(texts: RaggedArray) -> RaggedArray:
    """Decode UTF-8 texts to Unicode code points."""
    code_points = np.frombuffer(
        texts.values.tobytes().decode().encode("utf-32-le"), "<i4"
    )
    return RaggedArray.of_lengths(
        code_points, texts.lengths - texts.count(is_continuation(texts.values))
    )


def utf8_lengths(code_points: np.ndarray) -> np.ndarray:
    return np.searchsorted(_UTF8_LIMITS, code_points, "right") + 1


class _MergeHistories:
    """The BPE merge sequence of each piece. Each stage records the next merge's score and the first and last symbol."""

    def __init__(self, ids: dict[str, int], scores: np.ndarray) -> None:
        self._size = len(scores)
        score_by_piece = dict(zip(ids, scores[list(ids.values())].tolist()))
        merges = {
            ids[piece[:split]] * self._size + ids[piece[split:]]: score
            for piece, score in score_by_piece.items()
            for split in range(1, len(piece))
            if piece[:split] in ids and piece[split:] in ids
        }
        self._pairs = pd.Index(list(merges), np.int64)
        self._pair_scores = np.array([*merges.values(), -np.inf])

        histories = [[(-np.inf, piece_id, piece_id)] for piece_id in range(self._size)]
        self._is_built = np.ones(self._size, bool)
        for piece, piece_id in ids.items():
            parts, history = list(piece), []
            while True:
                merge_scores = [
                    score_by_piece.get(left + right, -np.inf)
                    for left, right in pairwise(parts)
                ]
                best_score = max(merge_scores, default=-np.inf)
                history.append((best_score, ids[parts[0]], ids[parts[-1]]))
                if best_score == -np.inf:
                    break
                pos = merge_scores.index(best_score)
                parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
            histories[piece_id], self._is_built[piece_id] = history, len(parts) == 1
        self._first_stage = np.cumsum([0, *map(len, histories)])
        stages = zip(*[stage for history in histories for stage in history])
        self._next_score, self._first_symbol, self._last_symbol = map(np.array, stages)

    def stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Check whether BPE encodes the concatenated text of each pair as exactly those two pieces.

        Replays both merge histories together, highest score first and leftmost on ties, and checks at each stage
        whether a merge across the boundary between the pieces would take priority.
        """
        is_valid = self._is_built[left] & self._is_built[right]
        pending = np.arange(len(left))
        left = self._first_stage[left]
        right = self._first_stage[right]
        while len(pending):
            left_score = self._next_score[left]
            right_score = self._next_score[right]
            boundary_pairs = (
                self._last_symbol[left] * self._size + self._first_symbol[right]
            )
            boundary_score = self._pair_scores[self._pairs.get_indexer(boundary_pairs)]
            merges_across = (boundary_score > left_score) & (
                boundary_score >= right_score
            )
            is_valid[pending[merges_across]] = False
            active = np.flatnonzero(
                ~merges_across & (np.maximum(left_score, right_score) > -np.inf)
            )
            advance_left = (left_score >= right_score)[active]
            pending = pending[active]
            left = left[active] + advance_left
            right = right[active] + ~advance_left
        return is_valid


@lru_cache(maxsize=4)
def _parse_model(serialized: bytes) -> PieceModel:
    return PieceModel(serialized)


def _check_lossless(
    proto: ModelProto, piece_types: list[int], ids: dict[str, int]
) -> None:
    trainer = proto.trainer_spec
    normaliser = proto.normalizer_spec
    requirements = {
        "the BPE or unigram type": trainer.model_type
        in (TrainerSpec.BPE, TrainerSpec.UNIGRAM),
        "byte fallback": trainer.byte_fallback,
        "no normalisation": not (
            normaliser.precompiled_charsmap or normaliser.remove_extra_whitespaces
        ),
        "spaces that lead their words": normaliser.escape_whitespaces
        and not trainer.treat_whitespace_as_suffix,
        "no user-defined or unused pieces": {
            _PieceType.USER_DEFINED,
            _PieceType.UNUSED,
        }.isdisjoint(piece_types),
        "a piece for every character that it uses": set("".join(ids)) <= ids.keys(),
    }
    if unmet := [
        requirement for requirement, is_met in requirements.items() if not is_met
    ]:
        raise ValueError(f"The model must have {', '.join(unmet)}.")


def _get_surface_bytes(piece: str, piece_type: int, proto: ModelProto) -> bytes:
    if piece_type == _PieceType.BYTE:
        return bytes.fromhex(piece[3:5])
    return (
        {_PieceType.UNKNOWN: proto.trainer_spec.unk_surface, _PieceType.CONTROL: ""}
        .get(piece_type, piece)
        .encode()
    )


def _build_trie(ids: dict[str, int], vocab_size: int) -> tuple[pd.Index, np.ndarray]:
    """Return edge keys (`node * vocab_size + symbol`) and their target nodes. Nodes below `vocab_size` are piece ids."""
    nodes = dict(ids)
    for piece in ids:
        for end in range(2, len(piece)):
            nodes.setdefault(piece[:end], vocab_size + len(nodes))
    edges = {
        nodes[prefix[:-1]] * vocab_size + ids[prefix[-1]]: node
        for prefix, node in nodes.items()
        if len(prefix) > 1
    }
    return pd.Index(list(edges), np.int64), np.array(list(edges.values()), np.int64)
