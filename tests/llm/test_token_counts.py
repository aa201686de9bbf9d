"""Tests for prefix token counts, verified by encoding every prefix with the SentencePiece library."""

from __future__ import annotations

from collections import Counter
from unittest import mock

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, explode, length, lit

from panelmend.llm import token_counts
from panelmend.llm.token_counts import (
    longest_prefix,
    prefix_tokens,
    token_steps,
    with_prefix_counts,
)
from tests.llm.corpus import (
    many_examples,
    random_prose,
    make_documents_df,
    count_rows,
    tricky_text,
    with_edge_case_rows,
)
from tests.llm.test_piece_encoding import LONG_UNSPLITTABLE_TEXTS, normalised


def reference_prefix_token_counts(library, text):
    return [len(library.encode(text[:end])) for end in range(1, len(text) + 1)]


@many_examples
@given(
    st.lists(
        tricky_text | st.text() | st.sampled_from(LONG_UNSPLITTABLE_TEXTS), max_size=3
    ),
    st.sampled_from([23, 1000]),
)
def test_prefix_counts_match_library_for_any_window_size(
    piece_model, piece_library, texts, window_size
):
    with mock.patch.object(token_counts, "LATTICE_SYMBOLS", window_size):
        deltas = token_steps(piece_model, pa.array(map(normalised, texts), pa.string()))
    assert [np.cumsum(doc_deltas).tolist() for doc_deltas in deltas] == [
        reference_prefix_token_counts(piece_library, text) for text in texts
    ]


def test_counts_tokens_in_edge_case_and_oversized_rows(
    spark, piece_model, piece_library
):
    documents = with_edge_case_rows(
        [random_prose(1, 300), random_prose(2, 60_000), "la" * 70_000]
    )
    docs = with_prefix_counts(
        make_documents_df(spark, documents, extra=["n_tokens"]), piece_model
    )
    expected = [
        (doc_id, len(piece_library.encode(text or "")), len(text or ""))
        for doc_id, text in documents
    ]
    assert count_rows(
        docs.withColumn("n", length("token_steps")), "doc_id", "n_tokens", "n"
    ) == Counter(expected)


def test_stored_counts_support_prefix_queries_without_text(
    spark, piece_model, piece_library
):
    text = "An international 🙂 understanding"
    counts = [0, *reference_prefix_token_counts(piece_library, text)]
    assert counts != sorted(counts), "some longer prefix should have fewer tokens"
    deltas_df = with_prefix_counts(
        make_documents_df(spark, [(1, text)]), piece_model
    ).select("token_steps")
    limits_df = deltas_df.withColumn("n", explode(lit([None, *range(-1, 40)])))
    deltas, limit = col("token_steps"), col("n")
    for n, n_tokens, n_chars in limits_df.select(
        "n", prefix_tokens(deltas, limit), longest_prefix(deltas, limit)
    ).collect():
        assert n_tokens == (
            counts[-1] if n is None else counts[min(max(n, 0), len(text))]
        )
        assert n_chars == max(
            [0] + [end for end, count in enumerate(counts) if n is None or count <= n]
        )


def test_empty_input_returns_no_rows(spark, piece_model):
    assert with_prefix_counts(make_documents_df(spark, []), piece_model).collect() == []
