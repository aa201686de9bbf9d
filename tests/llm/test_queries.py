"""Tests for the built-in queries on realistic tables, against SQL, the tokenizer libraries and brute force."""

from __future__ import annotations

import html
import re
import zlib
from hashlib import sha256

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from panelmend.llm import queries
from panelmend.plans.statements import get_query_sql
from tests.llm.test_suffix_dedup import expected_rows
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    simulate_executor_loss,
    get_scale_folder,
)


@pytest.fixture(scope="module")
def folder() -> str:
    return get_scale_folder("sf0.001")


@pytest.fixture(scope="module")
def texts(folder) -> dict[int, str]:
    return read_column_by_id(folder, "documents", "doc_id", "text")


def read_column_by_id(folder: str, table: str, *columns: str) -> dict:
    return dict(
        zip(
            *pq.read_table(f"{folder}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.repetition_verdicts,
        queries.shared_line_removal,
        queries.near_duplicate_groups,
    ],
)
def test_matches_sql(spark, folder, query):
    assert_matches_sql(query(spark, folder), get_query_sql(query), folder)


def test_extracts_text_blocks_from_article_element(spark, folder):
    def extract_article(markup):
        blocks = re.split(
            r"</?(?:p|h1)>", re.search(r"<article>(.*)</article>", markup, re.DOTALL)[1]
        )
        blocks = [
            " ".join(html.unescape(re.sub(r"<[^>]*>", "", block)).split())
            for block in blocks
        ]
        return "\n\n".join(filter(None, blocks))

    pages = read_column_by_id(folder, "pages", "page_id", "html")
    expected = [
        (page_id, extract_article(markup), len(extract_article(markup)))
        for page_id, markup in pages.items()
    ]
    assert_same_rows(
        queries.page_articles(spark, folder).select("page_id", "text", "n_chars"),
        expected,
    )


def test_piece_ids_and_token_counts_match_library(spark, folder, texts, piece_library):
    ids_by_doc = {doc_id: piece_library.encode(text) for doc_id, text in texts.items()}
    actual = queries.piece_round_trip(spark, folder).select(
        "doc_id", "ids", "is_lossless"
    )
    assert_same_rows(
        actual, [(doc_id, ids, True) for doc_id, ids in ids_by_doc.items()]
    )
    expected_counts = [
        (doc_id, len(texts[doc_id].encode()), len(ids), len(ids) > 4096)
        for doc_id, ids in ids_by_doc.items()
    ]
    assert_same_rows(
        queries.token_budgets(spark, folder).drop("chars_within_limit"), expected_counts
    )


def test_repeated_span_removal_matches_brute_force(spark, folder, texts):
    sizes = {doc_id: len(text.encode()) for doc_id, text in texts.items()}
    expected = [
        (
            doc_id,
            sizes[doc_id],
            sizes[doc_id] - len(deduped_bytes),
            len(spans),
            sha256(deduped_bytes).hexdigest(),
        )
        for doc_id, spans, deduped_bytes in expected_rows(list(texts.items()), 200)
    ]
    assert_same_rows(queries.repeated_span_removal(spark, folder), expected)


def test_embedding_neighbours_meet_recall_target(spark, folder):
    vectors = read_column_by_id(folder, "embeddings", "vec_id", "embedding")
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()))
    similarities = matrix @ matrix.T - np.diag(np.full(len(ids), np.inf))
    nearest = ids[np.argsort(-similarities, axis=1)[:, :20]]
    expected = {
        (query_id, vec_id)
        for query_id, neighbours in zip(ids, nearest)
        if query_id % 20 == 0
        for vec_id in neighbours
    }
    actual = {
        (row.query_id, row.vec_id)
        for row in queries.embedding_neighbours(spark, folder).collect()
    }
    assert len(actual) == len(expected) and len(actual & expected) >= 0.95 * len(
        expected
    )


def test_packed_pieces_have_correct_checksums_and_low_padding(spark, folder, texts):
    tokenizer = Tokenizer.from_file(queries.tokenizer_path(queries.BYTE_TOKENIZER))
    encodings = tokenizer.encode_batch(list(texts.values()), add_special_tokens=False)
    ids_by_doc = {
        doc_id: np.array([*encoding.ids, 0], "<u4")
        for doc_id, encoding in zip(texts, encodings)
    }
    pieces = queries.packed_pieces(spark, folder).collect()
    assert all(
        row.ids_crc32
        == zlib.crc32(ids_by_doc[row.doc_id][row.start : row.start + row.length])
        for row in pieces
    )
    n_tokens = sum(map(len, ids_by_doc.values()))
    assert (
        sum(row.length for row in pieces)
        == n_tokens
        > 0.99 * 1024 * len({row.sequence_id for row in pieces})
    )


@pytest.mark.parametrize("query", [queries.packed_pieces, queries.embedding_neighbours])
def test_queries_with_row_numbering_are_deterministic_after_executor_loss(
    large_spark, folder, query
):
    result = query(large_spark, folder)
    rows_before_loss = result.collect()
    simulate_executor_loss(large_spark)
    assert_same_rows(result, rows_before_loss)
