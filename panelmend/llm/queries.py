"""Predefined queries over a directory of Parquet tables: `documents`, `pages` and `embeddings`.

Each query applies one operator to a full table and summarises the output in a form that is easy to store and compare.
Tokenizer files are read from `tokenizer_dir`, which defaults to the `TOKENIZER_DIR` environment variable.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, octet_length, sha2, size

from panelmend.llm.html_extraction import with_main_text
from panelmend.llm.jaccard_join import jaccard_groups
from panelmend.llm.line_dedup import with_shared_lines_dropped
from panelmend.llm.neighbours import nearest_neighbours
from panelmend.llm.packing import pack_documents
from panelmend.llm.piece_encoding import decode_pieces, with_piece_ids
from panelmend.llm.piece_model import PieceModel
from panelmend.llm.rare_prefixes import JaccardThreshold
from panelmend.llm.repetition import with_repetition_report
from panelmend.llm.suffix_dedup import remove_span_bytes, with_repeated_spans
from panelmend.llm.tasks import text_or_empty
from panelmend.llm.token_counts import longest_prefix, with_prefix_counts
from panelmend.sources.storage import join_path

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 4096
QUERY_ID_STEP = 20


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(join_path(data_dir, f"{table_name}.parquet"))


def tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def repetition_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the quality rules."""
    return with_repetition_report(_read_document_texts(spark, data_dir)).drop("text")


def shared_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines found in ten or more documents. Return per-document line counts and a hash of the remaining text."""
    docs = with_shared_lines_dropped(
        _read_document_texts(spark, data_dir), min_documents=10
    )
    return docs.select(
        "doc_id", "n_lines", "n_dropped", sha2("kept_text", 256).alias("kept_sha256")
    )


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page and the path of its container element."""
    pages = with_main_text(read_corpus_table(spark, data_dir, "pages"))
    n_chars = length("text").cast("long").alias("n_chars")
    return pages.select("page_id", "url", "text", n_chars, "path", "by_consensus")


def piece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    model = PieceModel.load(tokenizer_path(PIECE_MODEL, tokenizer_dir))
    docs = with_piece_ids(
        _read_document_texts(spark, data_dir).withColumn(
            "text_sha256", sha2(text_or_empty("text"), 256)
        ),
        model,
    )
    docs = docs.withColumn(
        "decoded_sha256", sha2(decode_pieces(col("ids"), model), 256)
    )
    is_lossless = (col("decoded_sha256") == col("text_sha256")).alias("is_lossless")
    return docs.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        "ids",
        "decoded_sha256",
        is_lossless,
    )


def token_budgets(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and the number of characters that fit within `TOKEN_LIMIT`."""
    docs = with_prefix_counts(
        _read_document_texts(spark, data_dir),
        PieceModel.load(tokenizer_path(PIECE_MODEL, tokenizer_dir)),
    )
    return docs.select(
        "doc_id",
        octet_length(text_or_empty("text")).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
        longest_prefix(col("token_steps"), TOKEN_LIMIT).alias("chars_within_limit"),
    )


def repeated_span_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated spans of at least 200 bytes. Return per-document counts and a hash of the remaining bytes."""
    docs = with_repeated_spans(_read_document_texts(spark, data_dir), min_bytes=200)
    docs = docs.withColumn(
        "kept", remove_span_bytes(text_or_empty("text"), col("repeated_spans"))
    )
    n_bytes = octet_length(text_or_empty("text")).cast("long")
    return docs.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept")).alias("n_removed"),
        size("repeated_spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all vectors for the 20 nearest neighbours of each vector whose id is a multiple of `QUERY_ID_STEP`."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        vectors, vectors.where(col("vec_id") % QUERY_ID_STEP == 0), k=20
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 1,024-token sequences. Return each document piece's position and a checksum of its ids."""
    pieces = pack_documents(
        _read_document_texts(spark, data_dir),
        tokenizer_path(BYTE_TOKENIZER, tokenizer_dir),
        capacity=1024,
    )
    return pieces.withColumn("ids", crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and match count, at a Jaccard threshold of 0.9 on 3-word shingles."""
    return jaccard_groups(
        _read_document_texts(spark, data_dir), JaccardThreshold(n_words=3, percent=90)
    )


def _read_document_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
