"""Tests for tokenisation (against the library), bin packing (against brute force) and sequence assembly."""

from __future__ import annotations

import itertools
import random
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from panelmend.llm.bin_slack import (
    PackingPattern,
    solve_bounded_subset_sum,
    minimum_slack_patterns,
)
from panelmend.llm.byte_bpe import BatchTokenizer
from panelmend.llm.packing import assemble_sequences, pack_documents
from panelmend.llm.queries import BYTE_TOKENIZER, tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    many_examples,
    random_prose,
    make_documents_df,
    tricky_text,
    with_edge_case_rows,
)

histograms = st.dictionaries(st.integers(1, 30), st.integers(0, 5), max_size=5)


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path(BYTE_TOKENIZER))


@pytest.fixture(scope="module")
def tokenizer() -> BatchTokenizer:
    return BatchTokenizer(
        Path(tokenizer_path(BYTE_TOKENIZER)).read_text(encoding="utf-8")
    )


def assert_same_ids(tokenizer, library, texts):
    actual = [ids.tolist() for ids in tokenizer.encode(pa.array(texts, pa.string()))]
    assert actual == [
        library.encode(text, add_special_tokens=False).ids for text in texts
    ]


def sequence_lengths(pieces) -> list[int]:
    """Return the token count of each sequence, asserting that sequence IDs and offsets are contiguous."""
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        assert (
            piece.offset == lengths[piece.sequence_id]
            and piece.length == len(piece.ids) // 4 > 0
        )
        lengths[piece.sequence_id] += piece.length
    assert list(lengths) == list(range(len(lengths)))
    return list(lengths.values())


@many_examples
@given(st.lists(tricky_text | st.text(), max_size=5))
def test_batch_encoding_matches_library(tokenizer, library, texts):
    assert_same_ids(tokenizer, library, texts)


def test_encoding_matches_library_on_concatenated_random_tokens(tokenizer, library):
    rng = random.Random(1)
    texts = [library.decode(rng.sample(range(50_000), 3)) for _ in range(10_000)]
    assert_same_ids(
        tokenizer,
        library,
        [*texts, *[text.replace(" ", "") for text in texts], "a" * 31, "Ökönömie жук"],
    )


def test_encoding_matches_library_on_mixed_whitespace_letters_and_symbols(
    tokenizer, library
):
    rng = random.Random(1)
    parts = [
        *"astd  \n\n\r\t.,'|<>é×÷ÿªЖ҂1²漢\x00\x0b\x1c\x7f\x85\xa0\u0301\u2028\u3000",
        "'re",
        "ll",
        "<|endoftext|>",
    ]
    assert_same_ids(
        tokenizer,
        library,
        ["".join(rng.choices(parts, k=rng.randrange(14))) for _ in range(60_000)],
    )


def test_other_tokenizers_fall_back_to_library():
    path = tokenizer_path("word_bpe_49k.json")
    assert_same_ids(
        BatchTokenizer(Path(path).read_text(encoding="utf-8")),
        Tokenizer.from_file(path),
        EDGE_CASE_TEXTS[1:],
    )


@many_examples
@given(histograms, st.integers(0, 60))
def test_bounded_subset_sum_is_optimal(available, capacity):
    selected = solve_bounded_subset_sum(available, capacity)
    candidates = itertools.product(
        *[range(0, length * count + 1, length) for length, count in available.items()]
    )
    assert all(0 < count <= available[length] for length, count in selected.items())
    assert PackingPattern(selected, 1).fill == max(
        total for total in map(sum, candidates) if total <= capacity
    )


@many_examples
@given(histograms)
def test_patterns_use_every_item_once(histogram):
    used = Counter()
    for pattern in minimum_slack_patterns(histogram, 30):
        assert pattern.fill <= 30
        used.update(
            {
                length: count * pattern.n_windows
                for length, count in pattern.copies.items()
            }
        )
    assert used == Counter(histogram)


def test_packing_plan_beats_first_fit_and_has_bounded_size():
    assert minimum_slack_patterns({5: 1, 4: 1, 3: 3, 2: 1}, 10) == [
        ({5: 1, 3: 1, 2: 1}, 1),
        ({4: 1, 3: 2}, 1),
    ]
    rng = random.Random(2)
    assert (
        len(
            minimum_slack_patterns(
                {length: rng.randrange(10**9) for length in range(1, 1024)}, 1024
            )
        )
        < 3000
    )


def test_packs_every_token_exactly_once_on_edge_case_rows(either_spark, library):
    boundary_texts = [" a" * 63, " a" * 127, " a" * 64]
    documents = with_edge_case_rows(
        [
            *[random_prose(n, 3 + n) for n in range(40)],
            *boundary_texts,
            random_prose(0, 9000),
            *["copy"] * 40,
        ]
    )
    pieces = pack_documents(
        make_documents_df(either_spark, documents, ["ids"]),
        tokenizer_path(BYTE_TOKENIZER),
        64,
    ).collect()
    encoded = [
        (doc_id, [*library.encode(text or "", add_special_tokens=False).ids, 0])
        for doc_id, text in documents
    ]
    assert Counter(
        (piece.doc_id, piece.doc_tokens, position, token)
        for piece in pieces
        for position, token in enumerate(
            np.frombuffer(piece.ids, "<u4").tolist(), piece.start
        )
    ) == Counter(
        (doc_id, len(ids), position, token)
        for doc_id, ids in encoded
        for position, token in enumerate(ids)
    )
    *other_lengths, last_length = sequence_lengths(pieces)
    assert set(other_lengths) <= {63, 64} and last_length <= 64


def test_splits_remainders_only_when_max_padding_is_exceeded(spark):
    docs = make_documents_df(spark, [(n, " a" * 9) for n in range(8)])
    path = tokenizer_path(BYTE_TOKENIZER)
    assert sequence_lengths(pack_documents(docs, path, 16).collect()) == [16] * 5
    assert (
        sequence_lengths(pack_documents(docs, path, 16, max_padding=1).collect())
        == [10] * 8
    )


def test_pads_sequences_unless_length_is_power_of_two(spark):
    docs = make_documents_df(spark, [(1, " a" * 10), (2, " a" * 7), (3, " a" * 2)])
    pieces = pack_documents(docs, tokenizer_path(BYTE_TOKENIZER), 16, max_padding=1)
    sequences = sorted(assemble_sequences(pieces, 16, pad_id=9).collect())
    assert [
        (row.n_tokens, row.offsets, np.frombuffer(row.ids, "<u4").tolist())
        for row in sequences
    ] == [
        (14, [0, 11], [257] * 10 + [0, 257, 257, 0, 9, 9]),
        (8, [0], [257] * 7 + [0]),
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        pack_documents(
            make_documents_df(spark, []), tokenizer_path(BYTE_TOKENIZER)
        ).collect()
        == []
    )
