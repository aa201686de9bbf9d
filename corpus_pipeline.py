"""Clean, deduplicate and pack raw documents into training sequences using five `panelmend.llm` stages.

Each stage consumes the output of the previous one. All but the last preserve the input columns and recompute
`n_chars` when the text changes; null text stays null. See each stage's operator for how it handles null ids, empty or
very long texts, duplicate rows, empty tables and extra columns.

    python corpus_pipeline.py /data/tables /data/packed
"""

from __future__ import annotations

import argparse
from contextlib import ExitStack

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, struct, when

from panelmend.llm.jaccard_join import drop_near_duplicates
from panelmend.llm.line_dedup import with_shared_lines_dropped
from panelmend.llm.packing import pack_documents
from panelmend.llm.queries import BYTE_TOKENIZER, read_corpus_table, tokenizer_path
from panelmend.llm.rare_prefixes import JaccardThreshold
from panelmend.llm.repetition import drop_repetitive_documents
from panelmend.llm.suffix_dedup import remove_span_chars, with_repeated_spans
from panelmend.operators.names import quoted
from panelmend.session import build_session
from panelmend.sources.storage import materialise, materialised


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short or repetitive, including null and empty ones."""
    return drop_repetitive_documents(docs)


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in ten or more documents. Documents are retained even if they become empty."""
    deduped_df = with_shared_lines_dropped(
        _nest_non_text_columns(docs), min_documents=10
    )
    return _restore_columns_with_text(deduped_df, col("kept_text"), docs.columns)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest-id document in each near-duplicate cluster (Jaccard threshold 0.8, five-word shingles)."""
    return drop_near_duplicates(docs, JaccardThreshold(n_words=5, percent=80))


def remove_repeated_spans(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every character that overlaps a repeated 200-byte substring. No documents are dropped."""
    spans_df = with_repeated_spans(_nest_non_text_columns(docs), min_bytes=200)
    return _restore_columns_with_text(
        spans_df, remove_span_chars(col("text"), col("repeated_spans")), docs.columns
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences. Return one row per chunk, with its token ids and their checksum."""
    chunks_df = pack_documents(docs, tokenizer_path(BYTE_TOKENIZER), capacity=1024)
    return chunks_df.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", remove_shared_lines),
    ("jaccard_join", keep_one_per_group),
    ("suffix_dedup", remove_repeated_spans),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply `STAGES` to the `documents` table in `sf_dir`.

    Each stage's output is materialised as Parquet in shared storage and deleted once the next output is written.
    """
    docs, (_, last_stage) = read_corpus_table(spark, sf_dir, "documents"), STAGES[-1]
    with ExitStack() as stack:
        for _, stage in STAGES[:-1]:
            with stack.pop_all():
                docs = stack.enter_context(materialised(stage(spark, docs, sf_dir)))
        return materialise(last_stage(spark, docs, sf_dir))


def _nest_non_text_columns(docs: DataFrame) -> DataFrame:
    """Nest all columns except `text` in a struct so that operator outputs cannot overwrite them."""
    other_columns = [col(quoted(name)) for name in docs.columns if name != "text"]
    return docs.select("doc_id", "text", struct(*other_columns).alias("others"))


def _restore_columns_with_text(
    df: DataFrame, new_text: Column, columns: list[str]
) -> DataFrame:
    df = df.withColumn("text", when(col("text").isNotNull(), new_text))
    updated_columns = {"text": col("text"), "n_chars": length("text").cast("long")}
    return df.select(
        *[
            updated_columns.get(name, col("others")[name]).alias(name)
            for name in columns
        ]
    )


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Clean, deduplicate and pack a table of documents."
    )
    parser.add_argument("tables", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the packed pieces")
    args = parser.parse_args()
    run(build_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
