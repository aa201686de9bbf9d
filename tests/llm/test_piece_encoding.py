"""Tests for SentencePiece encoding and decoding against the library, with and without the parallel scan."""

from __future__ import annotations

import itertools
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from panelmend.llm import max_plus, piece_paths
from panelmend.llm.arrays import RaggedArray
from panelmend.llm.piece_encoding import decode_pieces, with_piece_ids
from panelmend.llm.piece_model import PieceModel
from tests.llm.corpus import (
    many_examples,
    random_prose,
    make_documents_df,
    count_rows,
    tricky_text,
    with_edge_case_rows,
)

# Texts with no safe split point, so each chunk's token IDs depend on the chunks before and after it.
LONG_UNSPLITTABLE_TEXTS = [
    "a" * 301,
    " " * 277,
    "-" * 150 + "=" * 99,
    "thethenthere" * 30,
    "ab" * 100 + "a",
]


def normalised(text: str) -> str:
    return " " + text.replace("▁", " ") if text else ""


def encode_whole(model, texts):
    texts = RaggedArray.of_bytes(pa.array(map(normalised, texts), pa.string()))
    return [ids.tolist() for ids in piece_paths.encode_texts(model, texts)]


def encode_in_chunks(model, text, chunk_chars):
    chunks = list(piece_paths.split_into_chunks(model, normalised(text), chunk_chars))
    states = max_plus.find_best_state_path(
        piece_paths.compute_transfer_matrices(model, chunks)
    )
    return np.concatenate(
        piece_paths.backtrace(model, chunks, list(zip(states, states[1:])))
    ).tolist()


@pytest.mark.parametrize("n_stages", [1, 2, 3, 6, 7])
def test_scan_finds_optimal_path(n_stages):
    rng = np.random.default_rng(n_stages)
    sizes = [1, *rng.integers(1, 4, n_stages - 1), 1]
    matrices = [
        rng.integers(9, size=shape).astype(float) for shape in zip(sizes, sizes[1:])
    ]

    def score_path(states):
        return sum(
            matrix[transition]
            for matrix, transition in zip(
                matrices, zip(states, states[1:]), strict=True
            )
        )

    assert score_path(max_plus.find_best_state_path(matrices)) == max(
        map(score_path, itertools.product(*map(range, sizes)))
    )


@many_examples
@given(st.lists(tricky_text | st.text(), max_size=5))
def test_whole_text_encoding_matches_library(piece_model, piece_library, texts):
    assert encode_whole(piece_model, texts) == [
        piece_library.encode(text) for text in texts
    ]


def test_encoding_matches_library_on_concatenated_random_pieces(
    piece_model, piece_library
):
    rng = random.Random(1)
    texts = [
        "".join(piece_library.id_to_piece(rng.sample(range(259, 32_000), 4)))
        for _ in range(20_000)
    ]
    texts += [text.replace("▁", "") for text in texts]
    assert encode_whole(piece_model, texts) == piece_library.encode(texts)


@many_examples
@given(tricky_text | st.sampled_from(LONG_UNSPLITTABLE_TEXTS), st.integers(16, 40))
def test_chunked_encoding_matches_library_for_any_chunk_size(
    piece_model, piece_library, text, chunk_chars
):
    assert encode_in_chunks(piece_model, text, chunk_chars) == piece_library.encode(
        text
    )


def test_unigram_encoding_finds_highest_scoring_segmentation(piece_library):
    # The synthetic scores sum exactly in floating point, so paths can be compared without a tolerance.
    proto = ModelProto.FromString(piece_library.serialized_model_proto())
    rng = random.Random(2)
    proto.trainer_spec.model_type = TrainerSpec.UNIGRAM
    for piece in proto.pieces[259:]:
        piece.score = -rng.randint(256, 4096) / 256
    serialized = proto.SerializeToString()
    model = PieceModel(serialized)
    library = SentencePieceProcessor(model_proto=serialized)
    for text in [random_prose(1, 60), "unknown 🙂𝒳 signs\n", *LONG_UNSPLITTABLE_TEXTS]:
        for ids in (encode_whole(model, [text])[0], encode_in_chunks(model, text, 17)):
            assert library.decode(ids) == text
            assert sum(library.get_score(ids)) == sum(
                library.get_score(library.encode(text))
            )


def test_edge_case_and_oversized_rows_round_trip(
    either_spark, piece_model, piece_library
):
    documents = with_edge_case_rows(
        [
            random_prose(1, 300),
            random_prose(2, 20_000),
            random_prose(3, 5),
            *LONG_UNSPLITTABLE_TEXTS,
            *[random_prose(4, 40)] * 30,
        ]
    )
    docs = with_piece_ids(
        make_documents_df(either_spark, documents, ["ids"]),
        piece_model,
        giant_bytes=100,
        chunk_chars=64,
    )
    docs = docs.withColumn("decoded", decode_pieces(col("ids"), piece_model))
    texts = [(doc_id, text or "") for doc_id, text in documents]
    expected = [
        (doc_id, tuple(piece_library.encode(text)), text.replace("▁", " "))
        for doc_id, text in texts
    ]
    assert count_rows(docs, "doc_id", "ids", "decoded") == Counter(expected)


def test_decoding_matches_library_on_arbitrary_ids(spark, piece_model, piece_library):
    rng = random.Random(3)
    candidate_ids = [0, 1, 2, 35, 259, 272, 28705, 28706, *range(125, 259, 3)]
    id_lists = [rng.choices(candidate_ids, k=rng.randint(0, 6)) for _ in range(500)]
    ids_df = spark.createDataFrame(
        [(ids,) for ids in [*id_lists, None, [None, -1, 32_000]]], "ids array<int>"
    )
    decoded = [
        text
        for (text,) in ids_df.select(decode_pieces(col("ids"), piece_model)).collect()
    ]
    assert decoded == [
        piece_library.decode(ids) if ids else "" for ids in [*id_lists, [], [0, 0, 0]]
    ]


def test_empty_input_returns_no_rows(spark, piece_model):
    assert with_piece_ids(make_documents_df(spark, []), piece_model).collect() == []


def test_rejects_model_with_text_normalisation(piece_library):
    proto = ModelProto.FromString(piece_library.serialized_model_proto())
    proto.normalizer_spec.remove_extra_whitespaces = True
    with pytest.raises(ValueError, match="no normalisation"):
        PieceModel(proto.SerializeToString())
