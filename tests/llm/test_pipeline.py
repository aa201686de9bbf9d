"""Tests for the five pipeline stages, using a synthetic corpus with one targeted case per stage."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
from pyspark.sql.functions import length
from tokenizers import Tokenizer

import corpus_pipeline
from panelmend.llm.queries import BYTE_TOKENIZER, tokenizer_path
from panelmend.sources.storage import materialise
from tests.llm.corpus import random_prose, make_documents_df, count_rows

PASSAGE = random_prose(100, 60)
CLEAN_DOCS = [(doc_id, random_prose(doc_id, 80)) for doc_id in range(1, 11)]
BANNER_DOCS = [(doc_id, f"Subscribe today!\n{text}") for doc_id, text in CLEAN_DOCS]
LOW_QUALITY_DOCS = [
    (20, None),
    (21, ""),
    (22, random_prose(22, 49)),
    (23, random_prose(23, 30) * 3),
]
DUPLICATE_DOCS = [
    (30, random_prose(30, 200)),
    (30, random_prose(30, 200)),
    (31, random_prose(30, 200) + " more"),
    (None, random_prose(30, 199)),
]
SHARED_PASSAGE_DOCS = [
    (40, f"{random_prose(40, 70)}[{PASSAGE}]"),
    (41, f"({PASSAGE}){random_prose(41, 20_000)}"),
]
EXPECTED_DOCS = [
    *CLEAN_DOCS,
    DUPLICATE_DOCS[0],
    (40, f"{random_prose(40, 70)}[]"),
    (41, f"(){random_prose(41, 20_000)}"),
]


def documents_of(spark, rows):
    docs = make_documents_df(
        spark, rows, extra=["kept", "kept_text", "n_lines", "repeated_spans", "others"]
    )
    return docs.withColumn("n_chars", length("text").cast("long"))


def test_stages_clean_documents_and_preserve_schema(spark):
    docs = input_df = documents_of(
        spark, [*BANNER_DOCS, *LOW_QUALITY_DOCS, *DUPLICATE_DOCS, *SHARED_PASSAGE_DOCS]
    )
    row_counts = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialise(stage(spark, docs, ""))
        assert docs.dtypes == input_df.dtypes
        row_counts.append(docs.count())
    assert row_counts == [16, 16, 13, 13]
    expected = [
        (doc_id, text, len(text), "kept_text", "repeated_spans")
        for doc_id, text in EXPECTED_DOCS
    ]
    assert (
        sorted(
            count_rows(docs, "doc_id", "text", "n_chars", "kept_text", "repeated_spans")
        )
        == expected
    )


def test_packed_ids_decode_to_cleaned_documents(spark, tmp_path):
    documents_of(
        spark, [*BANNER_DOCS, *LOW_QUALITY_DOCS, *DUPLICATE_DOCS, *SHARED_PASSAGE_DOCS]
    ).write.parquet(str(tmp_path / "documents.parquet"))
    ids_by_doc = defaultdict(list)
    for piece in (
        corpus_pipeline.run(spark, str(tmp_path)).orderBy("doc_id", "start").collect()
    ):
        ids_by_doc[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    tokenizer = Tokenizer.from_file(tokenizer_path(BYTE_TOKENIZER))
    assert [
        (doc_id, tokenizer.decode(ids[:-1])) for doc_id, ids in ids_by_doc.items()
    ] == EXPECTED_DOCS


def test_fully_filtered_corpus_returns_no_rows(spark, tmp_path):
    documents_of(spark, LOW_QUALITY_DOCS).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
